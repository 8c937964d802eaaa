"""Shared similarity search framework: from candidate blocks to link counts and connected components.

A *node* represents all rows with the same content, so exact duplicates are compared once. A search first assigns nodes
to overlapping *blocks* such that every candidate pair shares a block. This module splits each block into slices of
bounded size, and every pair of slices is a *tile* processed by one task. A pair of nodes belongs to the lowest block
they share, so it is counted once. Tasks never emit pairs, only each node's link count and one edge of a spanning
forest, so a large cluster of near-duplicates produces few rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickweir.llm.batches import prepare_workers
from clickweir.operators.graphs import connected_components
from clickweir.operators.skew import Salting, with_group_totals
from clickweir.session import materialize, get_int_setting

# Approximate maximum number of nodes per slice. Slices hold fewer if the nodes are large.
SLICE_NODES_SETTING = "spark.clickweir.sliceNodes"
DEFAULT_SLICE_NODES = 2_000
SLICE_COST = 1_000_000

_WORD_BATCH_SIZE = 1 << 20

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tile:
    """The `contents` of the nodes compared in one task.

    Nodes before `split` are compared with the remaining nodes. If `split` is None, all pairs are compared.
    `met` holds one bitset per node. Two nodes that share a bit are already covered by a lower block.
    """

    contents: pa.Array
    split: int | None
    met: np.ndarray


def route_nodes_to_blocks(assignments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add `blocks` to `nodes` `(node, cost, ...)` from `assignments` `(block, node)`.

    Nodes that share no block with another node are dropped.
    """
    nodes_per_slice = get_int_setting(
        nodes.sparkSession, SLICE_NODES_SETTING, DEFAULT_SLICE_NODES
    )
    assigned = materialize(
        _merge_overlapping_blocks(assignments).join(nodes, "node"), "placements"
    )
    sized = with_group_totals(
        assigned, ["block"], F.sum, members=lit(1), total_cost="cost"
    )
    num_slices = ceil(
        greatest(col("members") / nodes_per_slice, col("total_cost") / SLICE_COST)
    )
    blocks = sort_array(
        collect_list(struct("block", least(num_slices, col("members")).alias("slices")))
    )
    return materialize(
        sized.filter(col("members") > 1)
        .groupBy(*nodes.columns)
        .agg(blocks.alias("blocks")),
        "routes",
    )


def search_tiles(
    routed_nodes: DataFrame, find_pairs: Callable[[Tile], Pairs]
) -> DataFrame:
    """Run `find_pairs` on each tile of `routed_nodes` `(node, digest, copies, blocks, content)`.

    `find_pairs` must yield each linked pair not covered by a lower block exactly once, as two arrays of indices into
    the tile. Returns `(node, digest, root, links)` for each node and tile in which that node has links.
    """

    def search_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("second")
        split = (
            None
            if rows["within"][0].as_py()
            else len(rows) - pc.sum(rows["second"]).as_py()
        )
        earlier = rows["earlier"].combine_chunks()
        seen = encode_shared_values(
            earlier.flatten().to_numpy(),
            earlier.value_parent_indices().to_numpy(),
            len(rows),
        )
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        if split not in (0, len(rows)):
            for left, right in find_pairs(
                Tile(rows["content"].combine_chunks(), split, seen)
            ):
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                roots = _union_pairs(roots, left, right)
        min_node_ids = nodes.copy()
        np.minimum.at(min_node_ids, roots, nodes)
        result = {
            "node": nodes,
            "digest": rows["digest"],
            "root": min_node_ids[roots],
            "links": link_counts,
        }
        return pa.table(result).filter(link_counts > 0)

    prepare_workers(routed_nodes.sparkSession)
    block_rows = routed_nodes.select("*", posexplode("blocks").alias("nth", "at"))
    slice_id = pmod(xxhash64("digest"), col("at.slices"))
    tile_rows = block_rows.withColumn(
        "other", explode(sequence(lit(0), col("at.slices") - 1))
    ).select(
        "at.block",
        least(slice_id, "other").alias("low"),
        greatest(slice_id, "other").alias("high"),
        (slice_id == col("other")).alias("within"),
        (slice_id > col("other")).alias("second"),
        F.slice("blocks.block", 1, col("nth")).alias("earlier"),
        *["node", "digest", "copies", "content"],
    )
    tiles = tile_rows.groupBy("block", "low", "high")
    return materialize(
        tiles.applyInArrow(
            search_tile, "node long, digest binary, root long, links long"
        ),
        "links",
    )


def with_components(
    members: DataFrame, id_column: str, nodes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to `members`, using the `matches` from `search_tiles` for their `nodes`.

    Members with the same `digest` are linked to each other. Members with a null `digest` have no links.
    """
    components = connected_components(
        matches.select(col("node").alias("src"), col("root").alias("dst"))
    )
    duplicates = nodes.filter(col("copies") > 1).select(
        "node", "digest", (col("copies") - 1).alias("links")
    )
    totals = (
        duplicates.unionByName(matches.drop("root"))
        .groupBy("node", "digest")
        .agg(F.sum("links").alias("links"))
    )
    linked = totals.join(components, "node", "left").select(
        "digest", "links", coalesce("component", "node")
    )
    joined = Salting.of(members, ["digest"]).join(
        members, linked.toDF("digest", "links", "component"), "left"
    )
    return joined.select(
        *members.columns,
        coalesce("links", lit(0)).alias("n_links"),
        coalesce("component", id_column).alias("component_id"),
    )


def build_bit_matrix(
    bits: np.ndarray, row_ids: np.ndarray, num_rows: int, width: int
) -> np.ndarray:
    """Build a matrix of 64-bit words, at least `width` bits wide, in which row `row_ids[i]` has bit `bits[i]` set."""
    words_per_row = max(1, -(-width // 64))
    matrix = np.zeros(num_rows * words_per_row, np.uint64)
    np.bitwise_or.at(
        matrix,
        row_ids * words_per_row + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return matrix.reshape(num_rows, words_per_row)


def encode_shared_values(
    values: np.ndarray, row_ids: np.ndarray, num_rows: int
) -> np.ndarray:
    """Encode sets as bitsets, with one bit per value found in at least two sets. Intersection sizes stay exact."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    mask = is_shared[codes]
    return build_bit_matrix(
        (np.cumsum(is_shared) - 1)[codes[mask]],
        row_ids[mask],
        num_rows,
        int(is_shared.sum()),
    )


def count_common_bits(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the set bits shared by each pair of rows, in batches to bound memory use."""
    counts = np.empty(len(left), np.int64)
    batch_size = max(1, _WORD_BATCH_SIZE // matrix.shape[1])
    for start in range(0, len(left), batch_size):
        part = slice(start, start + batch_size)
        counts[part] = np.bitwise_count(
            matrix.take(left[part], axis=0) & matrix.take(right[part], axis=0)
        ).sum(axis=1)
    return counts


def _merge_overlapping_blocks(assignments: DataFrame) -> DataFrame:
    """Merge a block into a lower block if that is the lowest block for a majority of its nodes.

    A cluster of near-duplicates produces many blocks with almost the same nodes. Merging preserves every candidate
    pair and shuffles those nodes only once.
    """
    min_block = F.min("block").over(Window.partitionBy("node"))
    with_min_block = materialize(
        assignments.distinct().withColumn("home", min_block), "homes"
    )
    votes = with_min_block.groupBy("block", "home").agg(count("*").alias("votes"))
    majority = when(2 * F.max("votes") > F.sum("votes"), max_by("home", "votes"))
    merge_targets = (
        votes.groupBy("block")
        .agg(majority.alias("into"))
        .filter(col("into") != col("block"))
    )
    joined = Salting.of(with_min_block, ["block"]).join(
        with_min_block, merge_targets, "left"
    )
    return joined.select(coalesce("into", "block").alias("block"), "node").distinct()


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach higher roots to lower ones and compress paths until each pair shares a root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
