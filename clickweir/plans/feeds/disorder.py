"""Reports on out-of-order event arrival, used to choose lateness bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, percentile_approx

from clickweir.functions.time import HOUR, period_end, seconds_between
from clickweir.operators.lateness import with_max_prior_event_time
from clickweir.operators.stacking import union_by_name
from clickweir.plans.events import drop_nulls
from clickweir.sources.tables import read_table

ARCHIVES = ("behavior_log", "access_log", "ad_click_log", "login_log")
PERCENTILES = (50, 90, 95, 99)


def out_of_order_events(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] = ("behavior_log", "ad_click_log"),
) -> DataFrame:
    """Return events that arrived after a newer one, with their delay and whether their hourly window had closed."""
    feed_dfs = [
        read_table(spark, data_dir, name).select(lit(name).alias("feed"), "seq", "ts")
        for name in feeds
    ]
    events_with_max_ts = union_by_name(
        with_max_prior_event_time(drop_nulls(events, "ts")) for events in feed_dfs
    )
    return events_with_max_ts.filter(col("ts") < col("newest_ts")).withColumns(
        {
            "behind_s": seconds_between("ts", "newest_ts"),
            "hour_closed": col("newest_ts") >= period_end("ts", HOUR),
        }
    )


def approx_arrival_delay_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate delay percentiles for each archive's late events, with relative rank error at most 1 / `accuracy`."""
    delay_percentiles = percentile_approx(
        "behind_s", [p / 100 for p in PERCENTILES], accuracy
    )
    late_events = out_of_order_events(spark, data_dir, ARCHIVES)
    feed_stats = late_events.groupBy("feed").agg(
        delay_percentiles.alias("delay_s"), count("*").alias("late_rows")
    )
    percentile_pairs = arrays_zip(lit(list(PERCENTILES)).alias("percentile"), "delay_s")
    return feed_stats.select("feed", inline(percentile_pairs), "late_rows")
