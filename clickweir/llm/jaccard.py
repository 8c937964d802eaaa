"""An exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

A single tree over the whole corpus would have saturated bitmaps a few levels above its leaves and prune nothing there.
So Spark first splits the corpus into blocks by prefix filtering, which loses no pairs: two similar sets must share one
of their rarest few shingles (Chaudhuri, Ganti and Kaushik, ICDE 2006). `signature_tree` then finds every pair by
traversing each block's trees. Only prefix shingles and the texts of documents that share a block are shuffled.
"""

from fractions import Fraction
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    least,
    log2,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from clickweir.llm.batches import (
    lengths_to_offsets,
    apply_batch_udf,
    prepare_workers,
    iter_slices,
)
from clickweir.llm.frames import (
    filter_documents_by_listing,
    apply_dedup_verdicts,
    text_hash,
    text_or_empty,
)
from clickweir.llm.linking import (
    Pairs,
    Tile,
    route_nodes_to_blocks,
    search_tiles,
    with_components,
)
from clickweir.llm.shingles import shingle_sets
from clickweir.llm.signature_tree import find_similar_pairs
from clickweir.operators.skew import Salting, with_group_totals
from clickweir.session import materialize

# The shingle frequency table has a fixed number of one-byte cells, and only the most frequent ones are populated.
CELL_BITS = 23
MARKED_CELLS = 1 << 19

# A set may skip one in this many of its shingles, if those alone would assign it to a block.
SPARE_EVERY = 64

_CELL_MASK = np.uint64((1 << CELL_BITS) - 1)
_SUMMARY_SCHEMA = (
    "struct<n_shingles long, digest binary, rare array<long>, common array<long>>"
)


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link the `docs` whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns `(doc_id, n_shingles, component_id, n_links, text_hash)` for every row: `component_id` is the smallest id
    in the connected component, and `n_links` counts directly linked rows. Words are split on ASCII whitespace, with A-Z
    lowercased. A text shorter than `width` words is a single shingle. Shingles are compared by their 64-bit hashes.

    The threshold is inclusive. Null, empty and blank texts are never linked. Neither are rows with a null id, which get
    a null component. Duplicate rows are linked to each other, and linked rows with the same id share a component. Other
    columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    summaries = materialize(
        _summarize_shingle_sets(texts, width, ratio), "shingle-summaries"
    )
    min_doc = F.min(struct("doc_id", "text_hash"))
    nodes = summaries.filter(col("digest").isNotNull()).groupBy(
        "digest", col("n_shingles").alias("cost")
    )
    nodes = nodes.agg(
        min_doc.doc_id.alias("node"),
        min_doc.text_hash.alias("text_hash"),
        count("*").alias("copies"),
    )
    nodes = materialize(nodes, "distinct-sets")

    routes = route_nodes_to_blocks(
        _assign_blocks(summaries.withColumnRenamed("doc_id", "node"), nodes, ratio),
        nodes,
    )
    candidates = filter_documents_by_listing(
        texts, routes.withColumnRenamed("node", "doc_id")
    )
    contents = candidates.select("doc_id", text_hash(), "text").toDF(
        "node", "text_hash", "content"
    )
    routed = contents.dropDuplicates(["node", "text_hash"]).join(
        routes, ["node", "text_hash"]
    )

    def find_pairs(tile: Tile) -> Pairs:
        sets = [
            shingles
            for chunk in iter_slices(tile.contents)
            for shingles in shingle_sets(chunk, width)
        ]
        return find_similar_pairs(sets, tile.split, tile.met, ratio)

    members = summaries.select("doc_id", "n_shingles", "text_hash", "digest")
    linked = with_components(members, "doc_id", nodes, search_tiles(routed, find_pairs))
    return linked.select("doc_id", "n_shingles", "component_id", "n_links", "text_hash")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the document with the smallest id in each of the `jaccard_components`, with all columns.

    Unlinked documents are kept, and duplicate rows are kept once.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return apply_dedup_verdicts(
        docs, jaccard_components(docs, width, threshold).withColumn("kept", is_kept)
    )


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Return a table with the approximate log document frequency of repeated shingles in each hash cell, or 0.

    Every text is read, but a task emits only the shingles that recur among the distinct texts of one slice. The table
    is only used to order shingles so that boilerplate does not generate candidate pairs. It does not affect results.
    """

    def count_repeats(batches):
        for batch in batches:
            for chunk in iter_slices(batch.column(0)):
                hashes = np.sort(np.concatenate(shingle_sets(chunk.unique(), width)))
                cells, repeats = np.unique(
                    hashes[1:][hashes[1:] == hashes[:-1]] & _CELL_MASK,
                    return_counts=True,
                )
                yield pa.record_batch(
                    {"cell": cells.astype(np.int32), "repeats": repeats}
                )

    prepare_workers(texts.sparkSession)
    counts = texts.select("text").mapInArrow(count_repeats, "cell int, repeats long")
    level = (log2(F.sum("repeats")) + 1).cast("byte").alias("level")
    cells = materialize(counts.groupBy("cell").agg(level), "common-shingles")
    histogram = dict(cells.groupBy("level").count().collect())
    top_levels = [
        low
        for low in histogram
        if sum(n for high, n in histogram.items() if high >= low) <= MARKED_CELLS
    ]
    top_cells = cells.filter(col("level").isin(top_levels)).toArrow()
    table = np.zeros(1 << CELL_BITS, np.int8)
    table[top_cells["cell"].to_numpy()] = top_cells["level"].to_numpy()
    return table


def _summarize_shingle_sets(texts: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Return each row's shingle set size and digest, and the `rare` and `common` shingles of its prefix."""
    spark = texts.sparkSession
    frequency_table = spark.sparkContext.broadcast(common_shingles(texts, width))

    def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
        offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))

    def summarize_batch(batch: pa.Array) -> pa.StructArray:
        sets = shingle_sets(batch, width)
        rare = []
        common = []
        for shingles in sets:
            levels = frequency_table.value[shingles & _CELL_MASK]
            prefix = np.argsort(levels, kind="stable")[
                : _prefix_length(len(shingles), ratio)
            ]
            is_common = levels[prefix] > 0
            rare.append(shingles[prefix[~is_common]])
            common.append(shingles[prefix[is_common]])
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "digest": pa.array(
                [
                    xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                pa.binary(),
            ),
            "rare": to_list_array(rare),
            "common": to_list_array(common),
        }
        return pa.record_batch(fields).to_struct_array()

    summary = apply_batch_udf(
        spark, summarize_batch, col("text"), _SUMMARY_SCHEMA
    ).alias("summary")
    summarized = texts.select("doc_id", text_hash().alias("text_hash"), summary)
    summaries = summarized.select("doc_id", "text_hash", "summary.*")
    return summaries.withColumn(
        "digest", when(col("doc_id").isNotNull(), col("digest"))
    )


@cache
def _prefix_length(size: int, ratio: Fraction) -> int:
    """Return the maximum number of shingles a similar set can lack, plus both sets' skip budgets, plus one."""
    max_missing = size - ceil(size * ratio)
    return max_missing + ceil(size / SPARE_EVERY) + ceil(size / ratio / SPARE_EVERY) + 1


def _assign_blocks(
    summaries: DataFrame, nodes: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return `(block, node)` rows that assign nodes to blocks by their prefix shingles.

    A shingle's block id is its smallest node, so the many shingles shared by near-duplicates map to only a few blocks.
    """

    def build_postings(df: DataFrame, column: str) -> DataFrame:
        return df.select(
            explode(column).alias("shingle"), "node", col("n_shingles").alias("size")
        )

    prefixes = summaries.join(nodes, ["node", "digest"], "left_semi").dropDuplicates(
        ["node", "digest"]
    )
    rare = build_postings(prefixes, "rare")
    common = build_postings(prefixes, "common")
    # A shingle is classed as rare if no slice contains it twice, so long texts or small files can hide a hot key.
    salting = Salting.of(build_postings(summaries, "rare"), ["shingle"])
    if salting.hot:
        rare, common = rare.filter(~salting.is_hot), common.union(
            rare.filter(salting.is_hot)
        )

    # Length filter: a rare shingle has few nodes, so they can be sorted to drop those with no peer of similar size.
    by_size = Window.partitionBy("shingle").orderBy("size")
    size = col("size")
    prev_size = lag("size").over(by_size)
    next_size = lead("size").over(by_size)
    numerator, denominator = ratio.as_integer_ratio()
    has_peer = (prev_size * denominator >= size * numerator) | (
        size * denominator >= next_size * numerator
    )
    min_node = F.min("node").over(
        by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rare = (
        rare.withColumns({"block": min_node, "has_peer": has_peer})
        .filter("has_peer")
        .drop("has_peer")
    )
    common = with_group_totals(common, ["shingle"], F.min, block="node")

    # Long texts share a few shingles by chance, so drop each node from the blocks where it has the fewest, up to its
    # skip budget. The budget is under half of its overlap with any similar set, so the two still share a block.
    hits = (
        rare.unionByName(common)
        .groupBy("node", "block")
        .agg(count("*").alias("ties"), F.min(size).alias("size"))
    )
    skip_budget = least(
        F.ceil(size / SPARE_EVERY), floor((size * numerator - 1) / (2 * denominator))
    )
    by_node = Window.partitionBy("node")
    is_needed = F.sum("ties").over(by_node.orderBy("ties", "block")) > F.min(
        skip_budget
    ).over(by_node)
    return (
        hits.withColumn("is_needed", is_needed)
        .filter("is_needed")
        .select("block", "node")
    )
