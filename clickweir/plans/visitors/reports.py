"""Batch reports on page views and visitors, built from the behaviour archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    try_divide,
    when,
)

from clickweir.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    window_last_second,
    period_end,
    utc_day,
)
from clickweir.operators.sessions import (
    session_block,
    aggregate_partial_sessions,
    with_session_start,
)
from clickweir.operators.windows import SlidingWindows, distinct_spans, sliding_counts
from clickweir.plans.events import BUY, VIEW, has_behavior, drop_nulls, read_views
from clickweir.session import new_shared_path
from clickweir.sources.sinks import Days, overwrite_day_partitions, write_by_day
from clickweir.sources.tables import read_parquet, read_table

DAYS_PER_WEEK = 7


def aggregate_hourly_traffic(page_views: DataFrame) -> DataFrame:
    """Count page views and exact distinct visitors per UTC hour, from rows with a `ts` and a nullable `user_id`."""
    by_hour = page_views.groupBy(period_end("ts", HOUR).alias("window_end"))
    return by_hour.agg(count("*").alias("pv"), count_distinct("user_id").alias("uv"))


def hourly_traffic_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Days | None = None,
) -> DataFrame:
    """Backfill hourly page views and unique visitors into a table partitioned by UTC day, optionally only for `days`."""
    traffic = aggregate_hourly_traffic(read_views(spark, data_dir, days=days))
    return write_by_day(
        traffic.withColumn("views_per_visitor", try_divide("pv", "uv")),
        output,
        window_last_second(),
        days,
    )


def sliding_unique_visitors(
    spark: SparkSession, data_dir: str, size: int = HOUR, slide: int = 5
) -> DataFrame:
    """Count exact distinct visitors in windows of `size` seconds that slide every `slide` seconds."""
    return _count_sliding_visitors(
        read_views(spark, data_dir, "user_id"), SlidingWindows(size, slide)
    )


def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active visitors, split into new and returning, along with rolling seven-day active visitors."""
    page_views = read_views(spark, data_dir, "user_id")
    is_new = col("event_day") == col("cohort_day")
    daily = (
        _get_visit_days(page_views)
        .groupBy("event_day")
        .agg(
            count("*").alias("visitors"),
            count_if(is_new).alias("new_visitors"),
            count_if(~is_new).alias("returning_visitors"),
        )
    )
    weekly = _count_sliding_visitors(
        page_views, SlidingWindows(DAYS_PER_WEEK * DAY, DAY)
    )
    rolling_7d = weekly.select(
        utc_day(window_last_second()).alias("event_day"), col("uv").alias("visitors_7d")
    )
    return daily.join(rolling_7d, "event_day")


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    cohort_activity = (
        _get_visit_days(read_views(spark, data_dir, "user_id"))
        .groupBy("cohort_day", datediff("event_day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("visitors"))
    )
    cohort_size = first("visitors").over(
        Window.partitionBy("cohort_day").orderBy("days_later")
    )
    with_cohort_size = cohort_activity.withColumn("cohort_size", cohort_size)
    return with_cohort_size.withColumn(
        "retention", col("visitors") / col("cohort_size")
    )


def visitor_sessions(
    spark: SparkSession, data_dir: str, gap: int = 30 * MINUTE
) -> DataFrame:
    """Sessionise each user's events on inactivity gaps of over `gap` seconds, and summarise each session."""
    events = drop_nulls(read_table(spark, data_dir, "behavior_log"), "user_id", "ts")
    sessions = with_session_start(
        aggregate_partial_sessions(events, ["user_id"], gap), ["user_id"], gap
    )
    item_counts = events.groupBy("user_id", session_block(gap), "item_id").agg(
        count("*").alias("actions"),
        count_if(has_behavior(VIEW)).alias("views"),
        count_if(has_behavior(BUY)).alias("buys"),
    )
    return (
        item_counts.join(sessions, ["user_id", "block"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("end").alias("session_end"),
            *[F.sum(name).alias(name) for name in ("actions", "views", "buys")],
            count_distinct("item_id").alias("distinct_items"),
        )
    )


def approx_category_reach(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Days | None = None,
    precision: int = 14,
) -> DataFrame:
    """Estimate each category's daily and weekly visitors from stored daily sketches.

    One HyperLogLog sketch of at most 2 ** `precision` bytes per day and category is written to `output`.
    Weekly estimates come from unions of the stored sketches, so an incremental run reads only the events for `days`.
    """
    output = output or new_shared_path(spark, "reach")
    sketches = (
        read_views(spark, data_dir, "user_id", "category_id", days=days)
        .groupBy(utc_day("ts").alias("event_day"), "category_id")
        .agg(hll_sketch_agg("user_id", precision).alias("visitors"))
    )
    overwrite_day_partitions(sketches, output, days)
    return estimate_weekly_reach(
        read_parquet(spark, output, "event_day date, category_id int, visitors binary")
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day visitors for each `(event_day, category_id, visitors)` sketch row."""
    daily_estimate = when(col("days_later") == 0, hll_sketch_estimate("visitors"))
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
        )
        .groupBy(date_add("event_day", "days_later").alias("event_day"), "category_id")
        .agg(
            F.max(daily_estimate).alias("day_estimate"),
            hll_sketch_estimate(
                hll_union_agg("visitors", allowDifferentLgConfigK=True)
            ).alias("week_estimate"),
        )
        .filter(col("day_estimate").isNotNull())
    )


def _count_sliding_visitors(
    page_views: DataFrame, windows: SlidingWindows
) -> DataFrame:
    spans = distinct_spans(page_views, [], "user_id", windows)
    return sliding_counts(spans, [], windows).withColumnRenamed("cnt", "uv")


def _get_visit_days(page_views: DataFrame) -> DataFrame:
    """Return one row per user and day with a view, with the user's first such day as `cohort_day`."""
    user_days = page_views.select(
        "user_id", utc_day("ts").alias("event_day")
    ).distinct()
    return user_days.withColumn(
        "cohort_day", F.min("event_day").over(Window.partitionBy("user_id"))
    )
