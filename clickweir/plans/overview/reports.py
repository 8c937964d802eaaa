"""Batch reports across the event sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from clickweir.functions.time import HOUR, period_end, utc_day
from clickweir.operators.sequences import BY_EVENT_TIME
from clickweir.operators.stacking import union_by_name
from clickweir.plans import events
from clickweir.plans.ads.reports import count_daily_dropped_clicks
from clickweir.plans.logins.reports import find_failure_pairs
from clickweir.plans.logins.rules import PATTERN_WITHIN_SECONDS
from clickweir.plans.visitors.reports import aggregate_hourly_traffic
from clickweir.sources.tables import read_table


def hourly_site_overview(
    spark: SparkSession, data_dir: str, limit: int = events.DAILY_CLICK_LIMIT
) -> DataFrame:
    """Aggregate key metrics from all five sources into one row per UTC hour, with ad clicks capped at `limit`."""
    events_by_metric = {
        "requests": events.read_requests(spark, data_dir),
        "marketing_cnt": events.read_promotions(spark, data_dir).filter(
            events.is_counted_promotion()
        ),
        "ad_clicks": events.click_cap(limit).passing(
            events.read_clicks(spark, data_dir)
        ),
        "login_fails": events.drop_nulls(
            read_table(spark, data_dir, "login_log"), "ts"
        ).filter(events.is_failed_login()),
    }
    window_end = period_end("ts", HOUR).alias("window_end")
    hourly_counts = [
        df.groupBy(window_end).agg(count("*").alias(metric))
        for metric, df in events_by_metric.items()
    ]
    return _outer_join_counts(
        [aggregate_hourly_traffic(events.read_views(spark, data_dir)), *hourly_counts],
        ["window_end"],
    )


def user_risk_report(
    spark: SparkSession,
    data_dir: str,
    limit: int = events.DAILY_CLICK_LIMIT,
    within: int = PATTERN_WITHIN_SECONDS,
) -> DataFrame:
    """Count click-fraud warnings and login alerts per user and UTC day, omitting days with neither."""
    fraud_counts = (
        count_daily_dropped_clicks(events.read_clicks(spark, data_dir), limit)
        .filter(col("dropped") > 0)
        .groupBy("user_id", "event_day")
        .agg(
            count("*").alias("blacklisted_ads"),
            F.sum("dropped").alias("dropped_clicks"),
        )
    )
    alert_counts = (
        find_failure_pairs(events.read_logins(spark, data_dir), BY_EVENT_TIME, within)
        .groupBy("user_id", utc_day("last_fail_ts").alias("event_day"))
        .agg(count("*").alias("login_alerts"))
    )
    return _outer_join_counts([fraud_counts, alert_counts], ["user_id", "event_day"])


def _outer_join_counts(
    count_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Full outer join the count DataFrames on `keys` in a single shuffle, filling missing counts with 0."""
    unioned = union_by_name(count_dfs)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*totals)
