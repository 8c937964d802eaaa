"""Batch reports on the login archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
)

from clickweir.functions.time import MINUTE, add_seconds
from clickweir.operators.graphs import connected_components
from clickweir.operators.sequences import (
    BY_ARRIVAL,
    BY_EVENT_TIME,
    detect_bursts,
    match_sequence,
    find_consecutive_runs,
)
from clickweir.operators.skew import Salting, with_group_totals
from clickweir.operators.windows import (
    SlidingWindows,
    add_up,
    spans_to_runs,
    distinct_spans,
    event_spans,
    explode_windows,
    combine_spans,
)
from clickweir.plans.events import SUCCESS, is_failed_login, drop_nulls, read_logins
from clickweir.plans.logins import rules
from clickweir.session import materialize
from clickweir.sources.sinks import Days, write_by_day
from clickweir.sources.tables import read_table


def find_failure_pairs(
    attempts: DataFrame, order_by: Sequence[str], within: int
) -> DataFrame:
    """Find each user's pairs of failures that are consecutive by `order_by`.

    The second failure must occur less than `within` seconds after the first.
    """
    outcomes = attempts.select(
        "seq", "user_id", "ts", is_failed_login().alias("failed")
    )
    matches = match_sequence(
        outcomes, ["user_id"], order_by, [col("failed")] * 2, within
    )
    first_failure = col("matched")[0]
    return matches.select(
        first_failure.seq.alias("first_seq"),
        col("seq").alias("last_seq"),
        "user_id",
        first_failure.ts.alias("first_fail_ts"),
        col("ts").alias("last_fail_ts"),
    )


def login_alerts_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Days | None = None,
    arrival_within: int = rules.CONSECUTIVE_WITHIN_SECONDS,
    event_time_within: int = rules.PATTERN_WITHIN_SECONDS,
) -> DataFrame:
    """Run both failure detectors over the archive and flag which of them raised each alert.

    The output is partitioned by the UTC day of the last failure. The attempt that arrived just before a failure can
    be arbitrarily old, so setting `days` still scans the full archive, but sorts only users with failures on those days.
    """
    attempts = read_logins(spark, data_dir)
    if days:
        users_with_failures = (
            read_logins(spark, data_dir, days)
            .filter(is_failed_login())
            .select("user_id")
            .distinct()
        )
        attempts = Salting.of(attempts, ["user_id"]).join(
            attempts.drop("ip"), materialize(users_with_failures, "failing")
        )
        attempts = materialize(attempts, "attempts")
    by_arrival = find_failure_pairs(attempts, BY_ARRIVAL, arrival_within)
    attempts_in_range = read_logins(spark, data_dir, days, lead_in=event_time_within)
    by_event_time = find_failure_pairs(
        attempts_in_range, BY_EVENT_TIME, event_time_within
    )
    alerts = (
        by_arrival.withColumn("by_arrival", lit(True))
        .join(
            by_event_time.withColumn("by_event_time", lit(True)),
            by_arrival.columns,
            "full",
        )
        .fillna(False)
    )
    return write_by_day(alerts, output, col("last_fail_ts"), days)


def find_failure_bursts(
    attempts: DataFrame, is_failure: Column, span: int, at_least: int
) -> DataFrame:
    """Find each user's uninterrupted bursts of `at_least` failures within `span` seconds and add an alert message."""
    return detect_bursts(attempts, ["user_id"], is_failure, span, at_least).select(
        "first_seq",
        "user_id",
        col("first_ts").alias("first_fail_ts"),
        col("last_ts").alias("last_fail_ts"),
        col("size").alias("fails"),
        format_string(rules.BURST_MESSAGE, lit(span), "size").alias("msg"),
    )


def login_fail_bursts(
    spark: SparkSession,
    data_dir: str,
    span: int = rules.BURST_SPAN_SECONDS,
    failures: int = rules.FAILURE_THRESHOLD,
) -> DataFrame:
    """Report each burst of `failures` or more within `span` seconds once, unless another outcome interrupts it."""
    return find_failure_bursts(
        read_logins(spark, data_dir).drop("ip"), is_failed_login(), span, failures
    )


def login_fail_streaks(
    spark: SparkSession, data_dir: str, failures: int = 5, within: int = 10
) -> DataFrame:
    """Alert on `failures` consecutive failed logins in under `within` seconds, with their distinct IP count."""
    attempts = read_logins(spark, data_dir)
    matches = match_sequence(
        attempts,
        ["user_id"],
        BY_EVENT_TIME,
        [is_failed_login()] * failures,
        within,
        keep=["ip"],
    )
    return matches.select(
        "seq",
        "user_id",
        col("matched")[0].ts.alias("first_fail_ts"),
        col("ts").alias("last_fail_ts"),
        F.size(array_distinct(array_compact("matched.ip"))).alias("ips"),
    )


def login_takeover_pattern(
    spark: SparkSession, data_dir: str, failures: int = 3, within: int = MINUTE
) -> DataFrame:
    """Find likely account takeovers: successful logins that directly follow consecutive failures.

    At least `failures` of the failed attempts must occur less than `within` seconds before the success.
    """
    success = col("ended_by")
    return (
        find_consecutive_runs(
            read_logins(spark, data_dir),
            ["user_id"],
            is_failed_login(),
            keep=["event_type", "ip"],
        )
        .filter(success.event_type == SUCCESS)
        .groupBy(
            success.seq.alias("seq"),
            "user_id",
            success.ip.alias("ip"),
            success.ts.alias("success_ts"),
        )
        .agg(
            F.min("ts").alias("first_fail_ts"),
            count("*").alias("fails"),
            count_if(success.ts < add_seconds("ts", within)).alias("recent"),
        )
        .filter(col("recent") >= failures)
        .drop("recent")
    )


def password_spray_ips(
    spark: SparkSession,
    data_dir: str,
    size: int = 10 * MINUTE,
    slide: int = MINUTE,
    accounts: int = 10,
) -> DataFrame:
    """Find windows where one IP failed to log in to at least `accounts` accounts, which per-user detectors miss."""
    windows = SlidingWindows(size, slide)
    failures = drop_nulls(read_logins(spark, data_dir).filter(is_failed_login()), "ip")
    spans = combine_spans(
        ["ip"],
        accounts=distinct_spans(failures, ["ip"], "user_id", windows),
        fails=event_spans(failures, ["ip"], windows),
    )
    runs = spans_to_runs(add_up(spans, ["ip"]), ["ip"], windows)
    return explode_windows(runs.filter(col("accounts") >= accounts), windows)


def login_attack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts transitively linked by failed logins from shared IPs to identify attack campaigns."""
    failures = drop_nulls(
        read_table(spark, data_dir, "login_log").filter(
            is_failed_login() & (col("ip") != "")
        ),
        "user_id",
    )
    # Represent each IP by its minimum user ID, so its other accounts need only one edge each.
    user_ips = with_group_totals(
        failures.select("user_id", "ip").distinct(), ["ip"], F.min, lowest="user_id"
    )
    edges = materialize(
        user_ips.select(col("user_id").alias("src"), col("lowest").alias("dst")),
        "edges",
    )
    accounts = edges.groupBy(col("src").alias("node")).agg(
        count_if(col("src") == col("dst")).alias("ips")
    )
    members = accounts.join(connected_components(edges), "node", "left").select(
        col("node").alias("user_id"),
        coalesce("component", "node").alias("cluster_id"),
        "ips",
    )
    return with_group_totals(
        members, ["cluster_id"], F.sum, cluster_users=lit(1), cluster_ips="ips"
    ).drop("ips")
