"""Batch reports on item views, from the behaviour archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    unix_seconds,
)

from clickweir.functions.time import (
    HOUR,
    MINUTE,
    window_last_second,
    period_end,
    add_seconds,
    truncated_mean,
)
from clickweir.operators.funnels import compute_funnel
from clickweir.operators.ordered import with_lag_rows
from clickweir.operators.ranking import leaderboards, top_n
from clickweir.operators.sequences import BY_EVENT_TIME
from clickweir.operators.windows import (
    SlidingWindows,
    distinct_spans,
    event_spans,
    spans_to_maximal_runs,
    sliding_top_n,
    find_window_streaks,
)
from clickweir.plans.events import (
    BUY,
    CART,
    FAVOURITE,
    VIEW,
    has_behavior,
    drop_nulls,
    read_views,
)
from clickweir.plans.items.rules import LEADERBOARD_STYLE, SIZE, SLIDE, TOP
from clickweir.session import materialize
from clickweir.sources.sinks import Days, write_leaderboards, write_by_day
from clickweir.sources.tables import read_table


def rank_hot_items(
    item_views: DataFrame,
    windows: SlidingWindows = SlidingWindows(SIZE, SLIDE),
    top: int = TOP,
) -> DataFrame:
    """Return the `top` most viewed items per window, from rows with `item_id` and `ts` columns."""
    return sliding_top_n(
        event_spans(item_views, ["item_id"], windows), "item_id", windows, top
    )


def hot_items_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Days | None = None,
    size: int = SIZE,
    slide: int = SLIDE,
    top: int = TOP,
) -> DataFrame:
    """Backfill hot item rankings, for all history or the given `days`, into a table partitioned by UTC day."""
    item_views = read_views(spark, data_dir, "item_id", days=days, lead_in=size)
    return write_by_day(
        rank_hot_items(item_views, SlidingWindows(size, slide), top),
        output,
        window_last_second(),
        days,
    )


def hot_items_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = SIZE,
    slide: int = SLIDE,
    top: int = TOP,
) -> DataFrame:
    """Render every window's most viewed items as a leaderboard and write the leaderboards as text."""
    ranking = rank_hot_items(
        read_views(spark, data_dir, "item_id"), SlidingWindows(size, slide), top
    )
    return write_leaderboards(
        leaderboards(ranking, "item_id", LEADERBOARD_STYLE), output
    )


def hot_items_by_visitors(
    spark: SparkSession,
    data_dir: str,
    size: int = SIZE,
    slide: int = SLIDE,
    top: int = TOP,
) -> DataFrame:
    """Rank items by exact distinct viewers per window, so that reloads and bots cannot inflate an item's rank."""
    windows = SlidingWindows(size, slide)
    spans = distinct_spans(
        read_views(spark, data_dir, "user_id", "item_id"),
        ["item_id"],
        "user_id",
        windows,
    )
    materialized_spans = materialize(spans, "spans")
    return sliding_top_n(materialized_spans, "item_id", windows, top).withColumnRenamed(
        "cnt", "visitors"
    )


def hot_item_spells(
    spark: SparkSession,
    data_dir: str,
    size: int = SIZE,
    slide: int = SLIDE,
    top: int = TOP,
) -> DataFrame:
    """Return each item's streaks of consecutive windows in the ranking, with start, end, best rank and peak count."""
    windows = SlidingWindows(size, slide)
    ranking = rank_hot_items(read_views(spark, data_dir, "item_id"), windows, top)
    streaks = find_window_streaks(ranking, ["item_id"], windows, rank=F.min, cnt=F.max)
    return _with_window_ends(streaks, windows).withColumnsRenamed(
        {"rank": "best_rank", "cnt": "peak_cnt"}
    )


def item_view_count_history(
    spark: SparkSession, data_dir: str, size: int = SIZE, slide: int = SLIDE
) -> DataFrame:
    """Return every item's sliding view count, run-length encoded as ranges of windows with the same count."""
    windows = SlidingWindows(size, slide)
    runs = spans_to_maximal_runs(
        event_spans(read_views(spark, data_dir, "item_id"), ["item_id"], windows),
        ["item_id"],
    )
    return _with_window_ends(runs, windows)


def hot_items_per_category(
    spark: SparkSession, data_dir: str, size: int = HOUR, top: int = TOP
) -> DataFrame:
    """Return the most viewed items per category and tumbling window, with the category's total views."""
    group_keys = ["window_end", "category_id"]
    counts = _count_views_per_period(
        read_views(spark, data_dir, "item_id", "category_id"),
        size,
        "category_id",
        "item_id",
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("cnt").alias("category_views"))
    ranked = top_n(counts, group_keys, [desc("cnt"), "item_id"], top)
    return ranked.join(totals, group_keys).select(
        *group_keys, "rank", "item_id", "cnt", "category_views"
    )


def rising_items(
    spark: SparkSession, data_dir: str, size: int = HOUR, top: int = TOP
) -> DataFrame:
    """Return the items with the largest increase in views over the previous tumbling window."""
    counts = _count_views_per_period(
        read_views(spark, data_dir, "item_id"), size, "item_id"
    )
    previous_period = (
        Window.partitionBy("item_id")
        .orderBy(unix_seconds("window_end"))
        .rangeBetween(-size, -size)
    )
    gains = (
        counts.withColumn(
            "prev_cnt", coalesce(F.sum("cnt").over(previous_period), lit(0))
        )
        .withColumn("gain", col("cnt") - col("prev_cnt"))
        .filter(col("gain") > 0)
    )
    ranked = top_n(gains, ["window_end"], [desc("gain"), "item_id"], top)
    return ranked.select("window_end", "rank", "item_id", "cnt", "prev_cnt", "gain")


def mean_event_time(spark: SparkSession, data_dir: str, size: int = HOUR) -> DataFrame:
    """Return the mean view timestamp per item and tumbling window, truncated to whole epoch seconds."""
    return (
        read_views(spark, data_dir, "item_id")
        .groupBy(period_end("ts", size).alias("window_end"), "item_id")
        .agg(
            count("*").alias("cnt"),
            truncated_mean(unix_seconds("ts")).alias("mean_epoch_s"),
        )
    )


def next_viewed_items(
    spark: SparkSession, data_dir: str, gap: int = 30 * MINUTE, top: int = 5
) -> DataFrame:
    """For each item, rank the items viewed directly after it, within `gap` seconds, by distinct users."""
    item_views = read_views(spark, data_dir, "user_id", "item_id").select(
        "user_id", "item_id", "ts", "seq"
    )
    previous_view = col("previous_1")
    transitions = (
        with_lag_rows(item_views, ["user_id"], BY_EVENT_TIME, ["item_id", "ts"])
        .filter(
            (previous_view.item_id != col("item_id"))
            & (col("ts") <= add_seconds(previous_view.ts, gap))
        )
        .select(
            previous_view.item_id.alias("item_id"),
            col("item_id").alias("next_item_id"),
            "user_id",
        )
    )
    counts = transitions.groupBy("item_id", "next_item_id").agg(
        count_distinct("user_id").alias("users")
    )
    ranked = top_n(counts, ["item_id"], [desc("users"), "next_item_id"], top)
    return ranked.select("item_id", "rank", "next_item_id", "users")


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per item, the users who viewed it, then added it to cart or favourited it, and then bought it."""
    events = drop_nulls(
        read_table(spark, data_dir, "behavior_log"), "user_id", "item_id", "ts"
    )
    steps = {
        "viewers": has_behavior(VIEW),
        "interested": has_behavior(CART, FAVOURITE),
        "buyers": has_behavior(BUY),
    }
    return compute_funnel(
        events, ["user_id", "item_id"], BY_EVENT_TIME, steps, by="item_id"
    )


def _with_window_ends(runs: DataFrame, windows: SlidingWindows) -> DataFrame:
    window_ends = {name: windows.end(col(name)) for name in ("first", "last")}
    return runs.withColumns(window_ends).withColumnsRenamed(
        {name: f"{name}_window_end" for name in window_ends}
    )


def _count_views_per_period(item_views: DataFrame, size: int, *keys: str) -> DataFrame:
    return item_views.groupBy(period_end("ts", size).alias("window_end"), *keys).agg(
        count("*").alias("cnt")
    )
