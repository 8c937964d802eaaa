"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_dt_interval,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# 2099-12-31 23:59:59 UTC. Larger values are nearly always epoch milliseconds sent as seconds.
MAX_VALID_EPOCH_SECONDS = 4_102_444_799


def is_valid_epoch_seconds(epoch_seconds: Column) -> Column:
    """Return whether `epoch_seconds` falls within the years 1970 to 2099."""
    return epoch_seconds.between(0, MAX_VALID_EPOCH_SECONDS)


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period that contains `ts`."""
    return floor(unix_seconds(ts) / period_seconds)


def period_end(ts: Column | str, period_seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned period that contains `ts`."""
    return timestamp_seconds((period_index(ts, period_seconds) + 1) * period_seconds)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return pmod(period_index(ts, HOUR), lit(24)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def start_of_day(day: date) -> Column:
    """Return the timestamp of 00:00:00 UTC on `day`."""
    return timestamp_seconds(unix_date(lit(day)).cast("bigint") * DAY)


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add `seconds` to `ts`."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def window_last_second(window_end: Column | str = "window_end") -> Column:
    """Return the last whole second of a window, which determines the hour and day the window is assigned to."""
    return add_seconds(window_end, -1)


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the elapsed seconds from `start_ts` to `end_ts`, rounded down."""
    return floor((unix_micros(end_ts) - unix_micros(start_ts)) / MICROS_PER_SECOND)


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format `ts` as `yyyy-MM-dd HH:mm:ss` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + make_dt_interval(secs=unix_seconds(ts))).cast("string")


def truncated_mean(value: Column) -> Column:
    """Aggregate integers into their mean, truncated toward zero. Values are summed as decimals to avoid overflow."""
    return call_function("div", F.sum(value.cast("decimal(28,0)")), count(value)).cast(
        "double"
    )
