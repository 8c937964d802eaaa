"""Iterative graph algorithms on DataFrames of edges.

Each runs to convergence, with no iteration limit. Neighbours are only aggregated or joined, never
collected, and every join distributes the edges of high-degree nodes across many tasks.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from clickweir.operators.skew import Salting, with_group_totals
from clickweir.session import materialize, new_scratch_path
from clickweir.sources.files import FileSystem


class _IterationCheckpointer:
    """Checkpoints each iteration's state to the shared scratch directory and deletes the previous checkpoint."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest: str | None = None

    def save(self, state: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint `state` and return it with the values of `metrics` observed during the write."""
        spark = state.sparkSession
        path = new_scratch_path(spark, self._label)
        observation = Observation()
        state.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ).write.parquet(path)
        if self._latest:
            FileSystem(spark, path).remove(self._latest)
        self._latest = path
        return spark.read.schema(state.schema).parquet(path), observation.get


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its connected component, given undirected edges `(src, dst)`.

    Returns `(node, component)` for every node except the minimum node itself. Long chains converge in a
    logarithmic number of iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    checkpointer = _IterationCheckpointer("components")
    oriented = edges.select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    graph, metrics = checkpointer.save(
        oriented.filter(col("high") != col("low")).distinct(), edges=count("*")
    )
    while metrics["edges"] and not _is_star_forest(graph):
        graph, metrics = checkpointer.save(
            _small_star(_large_star(graph)), edges=count("*")
        )
    return graph.select(col("high").alias("node"), col("low").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether each component is a star centred on its minimum node.

    This holds when every node with a smaller neighbour has degree 1.
    """
    endpoints = edges.withColumn("node", explode(array("high", "low")))
    is_unconverged = F.max(col("node") == col("high")) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    endpoints = edges.withColumn("node", explode(array("high", "low")))
    with_min = with_group_totals(endpoints, ["node"], F.min, lowest="low")
    return (
        with_min.filter(col("node") == col("low"))
        .select("high", col("lowest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = with_group_totals(edges, ["high"], F.min, lowest="low")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return with_min.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def bipartite_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Filter distinct `edges` to the largest subgraph in which every node meets its side's minimum degree.

    `min_degrees` maps each side's column name to that minimum.
    """
    checkpointer = _IterationCheckpointer("core")
    core_edges, metrics = checkpointer.save(edges, edges=count("*"))
    saltings = {side: Salting.of(core_edges, [side]) for side in min_degrees}
    previous_metrics = None
    while metrics != previous_metrics:
        previous_metrics = metrics
        for side, min_degree in min_degrees.items():
            core_nodes = (
                core_edges.groupBy(side)
                .count()
                .filter(col("count") >= min_degree)
                .select(side)
            )
            core_edges = saltings[side].join(core_edges, core_nodes)
        core_edges, metrics = checkpointer.save(
            core_edges.select(*edges.columns), edges=count("*")
        )
    return core_edges


def shortest_depths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search over directed edges `(src, dst)` from every `node` in `sources`.

    Returns `(node, depth)` with the minimum number of hops to each reachable node.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    checkpointer = _IterationCheckpointer("depths")
    depth = 0
    visited, metrics = checkpointer.save(
        sources.select("node", lit(0).alias("depth")), found=count("*")
    )
    with Salting.of(edges, ["src"]).repeated_joins(edges) as join_edges:
        while metrics["found"]:
            frontier = visited.filter(col("depth") == depth).select(
                col("node").alias("src")
            )
            depth += 1
            neighbours = join_edges(frontier).select(
                col("dst").alias("node"), lit(depth).alias("depth")
            )
            min_depths = (
                visited.unionByName(neighbours)
                .groupBy("node")
                .agg(F.min("depth").alias("depth"))
            )
            visited, metrics = checkpointer.save(
                min_depths, found=count_if(col("depth") == depth)
            )
    return visited


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    checkpoint_interval: int = 6,
) -> DataFrame:
    """Compute PageRank as `(node, score)` over edges `(src, dst, share)`, where `share` sums to 1 per `src`.

    Dangling nodes teleport uniformly to all nodes. The teleport mass is computed once per checkpoint and held
    constant for `checkpoint_interval` iterations, which has the same fixed point as recomputing it every
    iteration. Stops when the L1 change between checkpoints is at most `tolerance` times the total score.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    nodes, edges = _index_nodes(
        materialize(edges.select("src", "dst", "share"), "edges")
    )
    initial_state = nodes.select(
        "node", "leads_on", lit(1.0).alias("score"), lit(0.0).alias("earlier")
    )
    node_aggs = (
        F.max("leads_on").alias("leads_on"),
        F.sum("score").alias("score"),
        F.max("earlier").alias("earlier"),
    )
    metric_exprs = {
        "nodes": count("*"),
        "total": F.sum("score"),
        "linked": F.sum(when(col("leads_on"), col("score")).otherwise(0.0)),
        "moved": F.sum(F.abs(col("score") - col("earlier"))),
    }
    checkpointer = _IterationCheckpointer("page-rank")
    state, metrics = checkpointer.save(initial_state, **metric_exprs)
    with Salting.of(edges, ["src"]).repeated_joins(edges) as join_edges:
        while metrics["nodes"] and metrics["moved"] > tolerance * metrics["total"]:
            teleport_mass = (metrics["total"] - damping * metrics["linked"]) / metrics[
                "nodes"
            ]
            teleports = state.select(
                "node",
                "leads_on",
                col("score").alias("earlier"),
                lit(teleport_mass).alias("score"),
            )
            for _ in range(checkpoint_interval):
                contributions = join_edges(
                    state.select(col("node").alias("src"), "score")
                ).select(
                    col("dst").alias("node"),
                    (col("score") * col("share") * damping).alias("score"),
                )
                state = (
                    teleports.unionByName(contributions, allowMissingColumns=True)
                    .groupBy("node")
                    .agg(*node_aggs)
                )
            state, metrics = checkpointer.save(state, **metric_exprs)
    with_names = state.join(nodes.hint("merge"), "node", "left")
    return with_names.select(
        col("name").alias("node"),
        (col("score") / (metrics["total"] or 1.0)).alias("score"),
    )


def _index_nodes(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign numeric `node` ids and return the nodes `(name, leads_on, node)` and the materialized, reindexed edges.

    Numeric ids are much cheaper than names such as URLs to hash, compare and shuffle in every iteration.
    """
    endpoints = edges.withColumn("name", explode(array("src", "dst")))
    distinct_nodes = endpoints.groupBy("name").agg(
        F.max(col("name") == col("src")).alias("leads_on")
    )
    node_id = when(col("name").isNotNull(), monotonically_increasing_id())
    nodes = materialize(distinct_nodes.withColumn("node", node_id), "nodes")
    indexed = edges
    for side in ("src", "dst"):
        node_ids = nodes.select(col("name").alias(side), "node").hint("merge")
        indexed = (
            Salting.of(edges, [side])
            .join(indexed, node_ids, "left")
            .drop(side)
            .withColumnRenamed("node", side)
        )
    return nodes, materialize(indexed, "numbered-edges")
