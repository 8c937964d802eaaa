"""Near-duplicate detection for embeddings: cross-polytope LSH generates candidates, and exact cosine verifies them.

Only bucket hashes and ids are shuffled for all vectors. A full vector is shuffled only to the blocks it shares with
other candidates, and `linking` splits a block of any size across many tasks, so bucket size is never capped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    md5,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from clickweir.llm.batches import prepare_workers
from clickweir.llm.cross_polytope import CrossPolytope, unit_rows
from clickweir.llm.linking import (
    Pairs,
    Tile,
    count_common_bits,
    route_nodes_to_blocks,
    search_tiles,
    with_components,
)
from clickweir.operators.skew import Salting
from clickweir.session import materialize

_VECTOR_BATCH_SIZE = 1_024
_COSINE_BATCH_SIZE = 256


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    probes: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Link `embeddings` `(vec_id, embedding, label)` with the same label and cosine similarity of at least `threshold`.

    Returns `(vec_id, n_links, component_id, kept)` for every row: `component_id` is the smallest id in the connected
    component, and that row is `kept`. No pair below the threshold is linked. A pair exactly at the threshold is found
    with probability `recall`, closer pairs with higher probability, and identical vectors always. Every row is indexed.

    A row is never linked if its label is null or its vector is null, zero, or has a null or non-finite element.
    Neither is a row with a null id, which gets a null component and is kept. Vectors of different dimensions are never
    linked. Duplicate rows are linked to each other and get the same result. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    fingerprint = concat_ws(
        " ",
        *[xxhash64(lit(salt), "label", "embedding").cast("string") for salt in (0, 1)],
    )
    digest = when(_is_valid_embedding(), unhex(md5(fingerprint))).alias("digest")
    hashed = embeddings.select(col("vec_id").cast("long"), "label", "embedding", digest)
    content = struct(
        first("label").alias("label"), first("embedding").alias("embedding")
    ).alias("content")
    grouped = hashed.filter(col("digest").isNotNull()).groupBy(
        "digest", size("embedding").alias("cost")
    )
    vectors = materialize(
        grouped.agg(F.min("vec_id").alias("node"), count("*").alias("copies"), content),
        "vectors",
    )
    nodes = vectors.drop("content")

    max_label_count = (
        vectors.groupBy("content.label").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = CrossPolytope.sized_for(max_label_count, threshold, recall, probes, seed)
    routed = route_nodes_to_blocks(_assign_blocks(vectors, lsh), nodes).join(
        vectors.select("digest", "content"), "digest"
    )
    links = search_tiles(routed, lambda tile: _find_similar_pairs(tile, threshold))
    linked = with_components(
        materialize(hashed.select("vec_id", "digest"), "members"),
        "vec_id",
        nodes,
        links,
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id"))
    return linked.select("vec_id", "n_links", "component_id", is_kept.alias("kept"))


def _is_valid_embedding() -> Column:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    return col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero


def _assign_blocks(vectors: DataFrame, lsh: CrossPolytope) -> DataFrame:
    """Return `(block, node)` rows that assign each node to the block of every bucket it probes.

    A bucket's block id is the smallest node that has it as a primary bucket.
    """

    def probe_buckets(batches):
        for batch in batches:
            for offset in range(0, len(batch), _VECTOR_BATCH_SIZE):
                chunk = batch.slice(offset, _VECTOR_BATCH_SIZE)
                for indices, normalized in _normalize_by_dimension(chunk["embedding"]):
                    buckets = (
                        lsh.buckets(normalized).view(np.int64)
                        ^ chunk["space"].to_numpy()[indices, None, None]
                    )
                    nodes = np.repeat(
                        chunk["node"].to_numpy()[indices], buckets[0].size
                    )
                    is_primary = np.arange(buckets.size) % buckets.shape[2] == 0
                    yield pa.record_batch(
                        {
                            "bucket": buckets.ravel(),
                            "node": nodes,
                            "at_home": is_primary,
                        }
                    )

    prepare_workers(vectors.sparkSession)
    namespaced = vectors.select(
        "node", "content.embedding", xxhash64("content.label", "cost").alias("space")
    )
    postings = materialize(
        namespaced.mapInArrow(probe_buckets, "bucket long, node long, at_home boolean"),
        "buckets",
    )
    bucket_blocks = (
        postings.filter("at_home").groupBy("bucket").agg(F.min("node").alias("block"))
    )
    assignments = Salting.of(postings, ["bucket"]).join(
        postings.drop("at_home"), bucket_blocks
    )
    candidates = assignments.filter(col("node") != col("block"))
    return candidates.select("block", explode(array("node", "block")).alias("node"))


def _normalize_by_dimension(
    embeddings: pa.ListArray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group the vectors by dimension and return each group's row indices and L2-normalized vectors."""
    dims = embeddings.value_lengths().to_numpy()
    groups = [np.flatnonzero(dims == dim) for dim in np.unique(dims)]
    return [
        (
            idx,
            unit_rows(embeddings.take(idx).flatten().to_numpy().reshape(len(idx), -1)),
        )
        for idx in groups
    ]


def _find_similar_pairs(tile: Tile, threshold: float) -> Pairs:
    labels = tile.contents.field("label").dictionary_encode().indices.to_numpy()
    for indices, vectors in _normalize_by_dimension(tile.contents.field("embedding")):
        split = (
            len(indices) if tile.split is None else np.searchsorted(indices, tile.split)
        )
        for i in range(0, split, _COSINE_BATCH_SIZE):
            j = i if tile.split is None else split
            left, right = np.nonzero(
                vectors[i : min(i + _COSINE_BATCH_SIZE, split)] @ vectors[j:].T
                >= threshold
            )
            left = indices[i + left]
            right = indices[j + right]
            is_new = (
                (left < right)
                & (labels[left] == labels[right])
                & (count_common_bits(tile.met, left, right) == 0)
            )
            yield left[is_new], right[is_new]
