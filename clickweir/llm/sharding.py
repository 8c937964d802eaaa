"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", WSDM 2013. Linked
documents start evenly distributed. In each pass, a document proposes a move to the most common shard among its
neighbours, and quotas per shard pair accept the highest-gain moves that keep shards within capacity. Unlinked documents
are excluded from propagation and assigned at the end to equalize shard sizes.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    from_json,
    lit,
    log2,
    struct,
    when,
)

from clickweir.llm.frames import with_offsets
from clickweir.operators.skew import Salting, with_group_totals
from clickweir.session import materialize


def assign_balanced_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 8,
    slack: float = 0.01,
    max_passes: int = 20,
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard, to `docs` `(doc_id, size)`.

    `docs` is scanned several times. `links` are undirected `(src, dst)` edges. A shard holds at most `1 + slack` times
    the mean shard size, apart from the few documents that straddle a quota or shard boundary. Propagation stops when
    the edge cut is zero, after two consecutive passes without improvement, or after `max_passes`, and the best
    assignment is used. Ties are broken by lowest shard, then by a hash of the id.

    A null size counts as 0. Rows that share a linked id move together, and every row gets its own slot. Rows with a
    null id have no links. Duplicate links count once, and links to unknown ids are ignored. Other columns are
    preserved, but existing `shard` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = coalesce(col("size").cast("long"), lit(0)).alias("size")
    rows = docs.drop("shard", "slot").select("doc_id", size, struct("*").alias("row"))
    symmetric = links.select("src", "dst").union(links.select("dst", "src"))
    edges = materialize(
        symmetric.filter(col("src") != col("dst"))
        .distinct()
        .toDF("doc_id", "neighbour"),
        "links",
    )
    linked_ids = edges.select("doc_id").distinct()
    nodes = materialize(
        rows.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .join(linked_ids, "doc_id"),
        "linked",
    )
    total_size = rows.agg(F.sum("size")).first()[0] or 0

    initial_assignments = materialize(
        _assign_to_least_loaded(nodes, np.zeros(shards)), "shards"
    )
    assignments = _propagate_labels(
        initial_assignments,
        edges,
        shards,
        (1 + slack) * total_size / shards,
        max_passes,
    )
    joined = materialize(
        Salting.of(rows, ["doc_id"]).join(rows, assignments.drop("size"), "left"),
        "located",
    )
    assigned = joined.filter(col("shard").isNotNull())
    unassigned = joined.filter(col("shard").isNull()).drop("shard")
    # Assign small documents last to correct the imbalance left by the large ones.
    is_large = col("size") > (unassigned.agg(avg("size")).first()[0] or 0)
    for batch in (unassigned.filter(is_large), unassigned.filter(~is_large)):
        assigned = assigned.unionByName(
            materialize(
                _assign_to_least_loaded(batch, _compute_shard_loads(assigned, shards)),
                "filling",
            )
        )
    with_slots = with_offsets(assigned, "slot", lit(1), ["shard"], ["doc_id", "size"])
    return with_slots.select("row.*", "shard", "slot")


def build_group_edges(docs: DataFrame, key: str) -> DataFrame:
    """Build `(src, dst)` edges from each document to the lowest id with the same non-null `key`.

    Each group forms a star graph rather than a clique.
    """
    with_min_id = with_group_totals(
        docs.select("doc_id", col(key).alias("key")), ["key"], F.min, dst="doc_id"
    )
    return with_min_id.select(col("doc_id").alias("src"), "dst").filter(
        col("src") != col("dst")
    )


def compute_move_quotas(requested: np.ndarray, headroom: np.ndarray) -> np.ndarray:
    """Compute how much of `requested[i, j]` may move from shard `i` to `j`, given that `j` may grow by `headroom[j]`.

    Reciprocal requests between two shards are swapped. The remaining requests share the target's headroom, and a shard
    over capacity receives less than it sends.
    """
    swapped = np.minimum(requested, requested.T)
    weights = np.where(headroom >= 0, requested - swapped, swapped)
    return np.clip(
        swapped + np.floor(headroom * weights / np.maximum(weights.sum(axis=0), 1)),
        0,
        requested,
    )


def _propagate_labels(
    current: DataFrame, edges: DataFrame, shards: int, capacity: float, max_passes: int
) -> DataFrame:
    """Run label propagation from `current` and return the `(doc_id, size, shard)` with the smallest edge cut found."""
    salting = Salting.of(edges, ["neighbour"])
    best = current
    best_cut = float("inf")
    stalled_passes = 0
    for pass_index in range(max_passes + 1):
        moves = materialize(
            _propose_moves(current, edges, salting, follow_lower=pass_index % 2 == 0),
            "wishes",
        )
        flows = (
            moves.groupBy("shard", "target")
            .agg(F.sum("size").alias("size"), F.sum("cut").alias("cut"))
            .collect()
        )
        cut = sum(flow.cut for flow in flows)
        best, best_cut, stalled_passes = (
            (current, cut, 0)
            if cut < best_cut
            else (best, best_cut, stalled_passes + 1)
        )
        if cut == 0 or stalled_passes == 2 or pass_index == max_passes:
            break
        requested = np.zeros((shards, shards))
        for flow in flows:
            requested[flow.shard, flow.target] = flow.size
        headroom = capacity - requested.sum(axis=1)
        np.fill_diagonal(requested, 0)
        current = materialize(
            _apply_moves(moves, compute_move_quotas(requested, headroom)), "shards"
        )
    return best


def _propose_moves(
    current: DataFrame, edges: DataFrame, salting: Salting, follow_lower: bool
) -> DataFrame:
    """Add each node's `cut` edge count and the `target` shard with the highest `gain` in co-located neighbours.

    Two neighbours moving at the same time would just swap shards. To prevent this, a node may only move to a shard
    where it has a neighbour with a lower id or, on alternate passes, a higher id.
    """
    neighbours = salting.join(
        edges,
        current.select(col("doc_id").alias("neighbour"), col("shard").alias("there")),
    )
    can_follow = (col("neighbour") < col("doc_id")) == follow_lower
    votes = neighbours.groupBy("doc_id", "there").agg(
        F.count("*").alias("votes"), F.max(can_follow).alias("leads")
    )
    is_same_shard = col("there") == col("shard")
    node_stats = votes.join(current, "doc_id").groupBy("doc_id", "size", "shard")
    node_stats = node_stats.agg(
        F.sum(when(is_same_shard, col("votes")).otherwise(0)).alias("uncut"),
        F.sum(when(is_same_shard, 0).otherwise(col("votes"))).alias("cut"),
        F.min(
            when(col("leads"), struct((-col("votes")).alias("against"), "there"))
        ).alias("best"),
    )
    gain = -col("best.against") - col("uncut")
    target = when(gain > 0, col("best.there")).otherwise(col("shard"))
    return node_stats.select(
        "doc_id", "size", "shard", "cut", gain.alias("gain"), target.alias("target")
    )


def _apply_moves(moves: DataFrame, quotas: np.ndarray) -> DataFrame:
    """Apply the proposed moves for each shard pair, highest gain first, up to the pair's quota."""
    is_unchanged = col("target") == col("shard")
    candidates = moves.filter(~is_unchanged).withColumn("rank", -floor(log2("gain")))
    queued = with_offsets(
        candidates,
        "ahead",
        col("size"),
        ["shard", "target"],
        ["doc_id"],
        first=["rank"],
    )
    quota = _numbers(quotas.ravel())[col("shard") * len(quotas) + col("target")]
    new_shard = when(col("ahead") + col("size") <= quota, col("target")).otherwise(
        col("shard")
    )
    return (
        moves.filter(is_unchanged)
        .select("doc_id", "size", "shard")
        .union(queued.select("doc_id", "size", new_shard))
    )


def _assign_to_least_loaded(df: DataFrame, loads: np.ndarray) -> DataFrame:
    """Add `shard` by water-filling: split hash-ordered rows into ranges that equalize the least loaded shards."""
    total_size = df.agg(F.sum("size")).first()[0] or 0
    target_load = min(
        (total_size + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = np.cumsum(np.maximum(target_load - loads, 0))[:-1]
    midpoint = col("ahead") + col("size") / 2
    shard = F.size(
        F.filter(_numbers(boundaries), lambda boundary: boundary <= midpoint)
    )
    return (
        with_offsets(df, "ahead", col("size"), [], ["doc_id", "size"])
        .withColumn("shard", shard)
        .drop("ahead")
    )


def _compute_shard_loads(assignments: DataFrame, shards: int) -> np.ndarray:
    sizes = dict(assignments.groupBy("shard").sum("size").collect())
    return np.array([sizes.get(shard, 0) for shard in range(shards)], float)


def _numbers(values: Sequence[float]) -> Column:
    """Build an array literal that stays a single query plan node regardless of its length."""
    return from_json(lit(str([float(value) for value in values])), "array<double>")
