"""Definitions of views, clicks, failed logins and promotion events, shared by all jobs and reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, timestamp_millis, when

from clickweir.functions.time import DAY, is_valid_epoch_seconds
from clickweir.operators.capping import Cap
from clickweir.sources.sinks import Days
from clickweir.sources.tables import read_table

# Values of `behavior` in the behaviour log.
VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"
# Values of `behavior` in the promotion events.
CLICK = "CLICK"
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"
# Values of `event_type` in the login log.
SUCCESS, FAIL = "success", "fail"

DAILY_CLICK_LIMIT = 100

# Default train/test split: the predictive jobs train on data before this date and are evaluated on the rest.
DEFAULT_CUTOFF = date(2024, 3, 7)


def drop_nulls(events: DataFrame, *columns: str) -> DataFrame:
    """Drop events with a null in any of `columns`."""
    for column in columns:
        events = events.filter(col(column).isNotNull())
    return events


def has_behavior(*behaviors: str) -> Column:
    """Check whether an event's `behavior` exactly matches one of `behaviors`."""
    return col("behavior").isin(*behaviors)


def filter_views(events: DataFrame, *required_columns: str) -> DataFrame:
    """Filter a behaviour log to page views with non-null `ts` and `required_columns`."""
    return drop_nulls(events.filter(has_behavior(VIEW)), "ts", *required_columns)


def read_views(
    spark: SparkSession,
    data_dir: str,
    *required_columns: str,
    days: Days | None = None,
    lead_in: int = 0
) -> DataFrame:
    """Read the archived behaviour log and apply `filter_views`."""
    return filter_views(
        read_table(spark, data_dir, "behavior_log", days, lead_in), *required_columns
    )


def read_requests(
    spark: SparkSession,
    data_dir: str,
    *required_columns: str,
    days: Days | None = None,
    lead_in: int = 0
) -> DataFrame:
    """Read the archived web requests with non-null `ts` and `required_columns`."""
    return drop_nulls(
        read_table(spark, data_dir, "access_log", days, lead_in),
        "ts",
        *required_columns
    )


def filter_valid_clicks(events: DataFrame) -> DataFrame:
    """Keep ad clicks with non-null `user_id`, `ad_id` and `ts`, which the cap requires."""
    return drop_nulls(events, "user_id", "ad_id", "ts")


def read_clicks(
    spark: SparkSession, data_dir: str, days: Days | None = None
) -> DataFrame:
    """Read the archived ad click log and apply `filter_valid_clicks`."""
    return filter_valid_clicks(read_table(spark, data_dir, "ad_click_log", days))


def click_cap(limit: int = DAILY_CLICK_LIMIT, period: int = DAY) -> Cap:
    """Build the click-fraud cap: `limit` clicks per user, ad and `period` (a UTC day by default)."""
    return Cap(("user_id", "ad_id"), limit, period)


def is_failed_login() -> Column:
    """Check whether a login attempt failed. False for any other outcome, including null."""
    return col("event_type").eqNullSafe(FAIL)


def read_logins(
    spark: SparkSession, data_dir: str, days: Days | None = None, lead_in: int = 0
) -> DataFrame:
    """Read the archived login attempts with non-null `user_id` and `ts`."""
    return drop_nulls(
        read_table(spark, data_dir, "login_log", days, lead_in), "user_id", "ts"
    )


def filter_valid_promotions(events: DataFrame) -> DataFrame:
    """Keep promotion events whose `ts_ms` is in the valid range, and convert it to the timestamp column `ts`."""
    has_valid_ts = is_valid_epoch_seconds(floor(col("ts_ms") / 1000))
    return (
        events.filter(has_valid_ts)
        .withColumn("ts", when(has_valid_ts, timestamp_millis("ts_ms")))
        .drop("ts_ms")
    )


def read_promotions(
    spark: SparkSession, data_dir: str, days: Days | None = None
) -> DataFrame:
    """Read the valid promotion events. `days` filters on the raw `ts_ms` column to allow predicate pushdown."""
    events = read_table(spark, data_dir, "marketing_events")
    if days:
        start, end = days.seconds()
        events = events.filter(
            (col("ts_ms") >= start * 1000) & (col("ts_ms") < end * 1000)
        )
    return filter_valid_promotions(events)


def is_counted_promotion() -> Column:
    """Check whether marketing reports count an event. Only uninstalls are excluded; null and unknown values count."""
    return ~col("behavior").eqNullSafe(UNINSTALL)
