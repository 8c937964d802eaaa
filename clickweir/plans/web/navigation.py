"""Site navigation analysis: page transitions, PageRank and click depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickweir.functions.time import add_seconds
from clickweir.operators.graphs import page_rank, shortest_depths
from clickweir.operators.ordered import with_lag_rows
from clickweir.operators.sequences import BY_EVENT_TIME
from clickweir.operators.skew import with_group_totals
from clickweir.plans.events import read_requests
from clickweir.plans.web.reports import filter_page_requests
from clickweir.plans.web.rules import SESSION_GAP_SECONDS


def count_page_transitions(
    requests: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count `(from_page, to_page)` transitions: an IP's consecutive requests for different pages within `gap` seconds."""
    previous = col("previous_1")
    return (
        with_lag_rows(
            requests.select("ip", "page", "ts", "seq"),
            ["ip"],
            BY_EVENT_TIME,
            ["page", "ts"],
        )
        .filter(
            (previous.page != col("page"))
            & (col("ts") <= add_seconds(previous.ts, gap))
        )
        .groupBy(previous.page.alias("from_page"), col("page").alias("to_page"))
        .agg(count("*").alias("moves"))
    )


def page_transitions(
    spark: SparkSession, data_dir: str, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each page transition's count and its share of the source page's outgoing transitions."""
    transitions = count_page_transitions(_read_page_requests(spark, data_dir), gap)
    with_totals = with_group_totals(transitions, ["from_page"], F.sum, outgoing="moves")
    return with_totals.withColumn("share", col("moves") / col("outgoing")).drop(
        "outgoing"
    )


def page_importance(
    spark: SparkSession,
    data_dir: str,
    gap: int = SESSION_GAP_SECONDS,
    damping: float = 0.85,
) -> DataFrame:
    """Score pages by PageRank over the page transition graph. The scores sum to 1."""
    return page_rank(
        _to_edges(page_transitions(spark, data_dir, gap)), damping
    ).withColumnRenamed("node", "page")


def page_click_depth(
    spark: SparkSession, data_dir: str, gap: int = SESSION_GAP_SECONDS, home: str = "/"
) -> DataFrame:
    """Return the shortest path length from `home` to each page in the transition graph, or null if unreachable."""
    requests = _read_page_requests(spark, data_dir)
    source_nodes = (
        requests.filter(col("page") == home)
        .select(col("page").alias("node"))
        .distinct()
    )
    depths = shortest_depths(
        _to_edges(count_page_transitions(requests, gap)), source_nodes
    ).withColumnRenamed("node", "page")
    page_counts = requests.groupBy("page").agg(count("*").alias("requests"))
    return page_counts.join(depths, "page", "left").select("page", "depth", "requests")


def _read_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_page_requests(read_requests(spark, data_dir, "ip", "url"))


def _to_edges(transitions: DataFrame) -> DataFrame:
    return transitions.withColumnsRenamed({"from_page": "src", "to_page": "dst"})
