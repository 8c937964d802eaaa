"""Identity resolution: attribute anonymous access log requests to accounts by login IP address."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from clickweir.functions.time import DAY, period_index, add_seconds
from clickweir.operators.ordered import with_running_aggregate
from clickweir.operators.stacking import union_by_name
from clickweir.plans.events import SUCCESS, read_logins
from clickweir.session import materialize
from clickweir.sources.sinks import Days, write_by_day
from clickweir.sources.tables import read_table

# Placeholders that the logs use for an unknown IP address.
MISSING_IP_VALUES = ("", "-")

# Tie-break order for events with the same timestamp.
_SIGN_IN, _REQUEST, _EXPIRY = range(3)


def request_identity_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Days | None = None,
    lookback: int = DAY,
) -> DataFrame:
    """Attribute each request to the account that last logged in from its IP within `lookback` seconds, inclusive.

    `accounts` counts the distinct accounts that logged in during that interval; more than 1 indicates a shared IP.
    All requests, including unmatched ones, are written to a table partitioned by UTC day. Requests and logins are
    unioned and sorted, which avoids a many-to-many join explosion on busy proxy IPs.
    """
    has_ip = coalesce(~col("ip").isin(*MISSING_IP_VALUES), lit(False))
    has_ip_and_ts = has_ip & col("ts").isNotNull()
    requests = read_table(spark, data_dir, "access_log", days).drop("user_id")
    logins = read_logins(spark, data_dir, days, lookback).filter(
        has_ip & (col("event_type") == SUCCESS)
    )
    candidates = logins.select(
        "ip", "ts", "seq", struct("ts", "seq", "user_id").alias("offer")
    )
    timeline = union_by_name(
        [
            requests.filter(has_ip_and_ts).withColumn("turn", lit(_REQUEST)),
            candidates.withColumn("turn", lit(_SIGN_IN)),
            materialize(_compute_presence_deltas(logins, lookback), "presence"),
        ]
    )
    order_by = ["ts", "turn", "seq"]
    with_latest_login = with_running_aggregate(
        timeline, ["ip"], order_by, "latest", F.max, col("offer")
    )
    with_account_count = with_running_aggregate(
        with_latest_login, ["ip"], order_by, "accounts", F.sum, col("change")
    )

    matched_login = when(col("accounts") > 0, col("latest"))
    identity_columns = (
        matched_login.user_id.alias("user_id"),
        matched_login.seq.alias("login_seq"),
        "accounts",
    )
    enriched = with_account_count.filter(col("turn") == _REQUEST).select(
        *requests.columns, *identity_columns
    )
    return write_by_day(
        union_by_name([enriched, requests.filter(~has_ip_and_ts)]).fillna(
            0, "accounts"
        ),
        output,
        col("ts"),
        days,
    )


def _compute_presence_deltas(logins: DataFrame, lookback: int) -> DataFrame:
    """Emit a `change` of 1 when an account becomes active on an IP and -1 when its lookback expires.

    An account's logins within one `lookback`-second bucket have overlapping intervals, so they collapse to one row.
    """
    by_bucket = logins.groupBy("ip", "user_id", period_index("ts", max(lookback, 1)))
    intervals = by_bucket.agg(
        F.min("ts").alias("since"), add_seconds(F.max("ts"), lookback).alias("until")
    )
    account_window = Window.partitionBy("ip", "user_id").orderBy("since")
    start_delta = when(lag("until").over(account_window) >= col("since"), 0).otherwise(
        1
    )
    end_delta = when(lead("since").over(account_window) <= col("until"), 0).otherwise(
        -1
    )
    boundaries = [
        struct(
            col(ts_column).alias("ts"),
            lit(tie_breaker).alias("turn"),
            delta.alias("change"),
        )
        for ts_column, tie_breaker, delta in (
            ("since", _SIGN_IN, start_delta),
            ("until", _EXPIRY, end_delta),
        )
    ]
    return (
        intervals.select("ip", array(*boundaries).alias("ends"))
        .select("ip", inline("ends"))
        .filter(col("change") != 0)
    )
