"""Streaming jobs on login attempts."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from clickweir.functions.time import MICROS_PER_SECOND, MINUTE, add_seconds
from clickweir.operators.ordered import with_running_aggregate
from clickweir.operators.ranking import top_n
from clickweir.operators.sequences import with_period_start
from clickweir.plans.events import is_failed_login, drop_nulls
from clickweir.plans.logins import rules
from clickweir.plans.logins.reports import find_failure_bursts
from clickweir.sources.feeds import LOGIN_FEED
from clickweir.streaming.job import FeedJob, StreamJob
from clickweir.streaming.matching import ArrivalStreakMatcher, ReorderBuffer

ALERTS_SCHEMA = "seq bigint, user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, msg string"
BURSTS_SCHEMA = "first_seq bigint, user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, fails bigint, msg string"
INCIDENTS_SCHEMA = "first_seq bigint, user_id bigint, opened_ts timestamp, last_alert_ts timestamp, alerts bigint"


@dataclass(kw_only=True)
class ConsecutiveFailures(FeedJob):
    """Write to `alerts` when a user has `failures` consecutive failed logins in under `within` seconds.

    Attempts are processed in arrival order, so alerts are raised immediately and nothing is dropped as late; a
    failure with an earlier timestamp than the previous one always satisfies the time limit.
    """

    failures: int = rules.FAILURE_THRESHOLD
    within: int = rules.CONSECUTIVE_WITHIN_SECONDS

    feed = LOGIN_FEED
    follows_arrival = True

    def open_tables(self) -> None:
        self.streaks = ArrivalStreakMatcher(
            self, "user_id", is_failed_login(), self.failures, self.within
        )
        self.alerts = self.append_table("alerts", ALERTS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        alerts = _to_alerts(
            self.streaks.add(batch, batch_id),
            rules.CONSECUTIVE_MESSAGE.format(seconds=self.within),
        )
        self.alerts.append(alerts, batch_id)
        self.print(alerts.orderBy("seq"), "alert")

    def result(self) -> DataFrame:
        return self.alerts.read()


def login_fail_consecutive_job(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the stored login lines through `ConsecutiveFailures` and return the alerts."""
    return ConsecutiveFailures.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class _EventTimeLoginDetector(FeedJob):
    """Base class for event-time detectors, which reorder attempts that are under `disorder` seconds late.

    An attempt is dropped if one that is `disorder` or more seconds newer arrived before it. An alert is appended to
    `alerts` once it is final. Until then it is held in `pending_alerts`, where it remains if the input ends first.
    The state holds the last few seconds of attempts.
    """

    failures: int = rules.FAILURE_THRESHOLD
    disorder: int = rules.PATTERN_LATENESS_SECONDS

    feed = LOGIN_FEED
    follows_arrival = True
    alert_schema: ClassVar[str]

    def open_tables(self) -> None:
        self.reordering = ReorderBuffer(
            self, "user_id", is_failed_login(), self.disorder
        )
        self.alerts = self.append_table("alerts", self.alert_schema)
        self.pending = self.versioned_table("pending_alerts", self.alert_schema)

    def result(self) -> DataFrame:
        return self.alerts.read().unionByName(self.pending.read())

    def report(self, alerts: DataFrame, is_pending: Column, batch_id: int) -> None:
        """Append final alerts and overwrite pending ones. `alerts` must exclude those already final in earlier batches."""
        self.alerts.append(alerts.filter(~is_pending), batch_id)
        self.meanwhile(self.pending.replace, alerts.filter(is_pending), batch_id)
        self.print(
            alerts.filter(~is_pending)
            .select(*self.alerts.columns)
            .orderBy("last_fail_ts"),
            "alert",
        )


@dataclass(kw_only=True)
class FailurePattern(_EventTimeLoginDetector):
    """Alert when a user has `failures` consecutive failed logins, in event-time order, in under `within` seconds.

    Attempts that are `disorder` or more seconds late are dropped. A match stays in `pending_alerts` while an
    out-of-order attempt can still fall between its failures, and then moves to `alerts`.
    """

    within: int = rules.PATTERN_WITHIN_SECONDS

    alert_schema = ALERTS_SCHEMA

    def process(self, batch: DataFrame, batch_id: int) -> None:
        matches = self.reordering.streaks(batch, batch_id, self.failures, self.within)
        self.report(
            self.cached(_to_alerts(matches, rules.PATTERN_MESSAGE, "settled")),
            ~col("settled"),
            batch_id,
        )


def login_fail_pattern_job(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the stored login lines through `FailurePattern` and return the alerts, including pending ones."""
    return FailurePattern.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class FailureBursts(_EventTimeLoginDetector):
    """Emit one alert, with the failure count, per burst of at least `failures` failed logins within `span` seconds.

    Attempts that are `disorder` or more seconds late are dropped. A burst stays in `pending_alerts` while it can
    still grow or be cancelled by a non-failure, and then moves to `alerts`.
    """

    span: int = rules.BURST_SPAN_SECONDS

    alert_schema = BURSTS_SCHEMA

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_open = self.reordering.is_open
        time_progress, attempts = self.reordering.admit(batch, batch_id)
        bursts = self.cached(
            find_failure_bursts(attempts, col("meets"), self.span, at_least=1)
        )
        is_pending = is_open(
            add_seconds("first_fail_ts", self.span), time_progress.after
        )
        self.report(bursts.filter(col("fails") >= self.failures), is_pending, batch_id)

        # Evict the failures of finished bursts from the state, or the trailing ones would start a new burst.
        burst_start = struct(
            col("first_fail_ts").alias("ts"), col("first_seq").alias("seq")
        )
        pending_starts = (
            bursts.filter(is_pending)
            .groupBy("user_id")
            .agg(F.min(burst_start).alias("opening"))
        )
        recent_attempts = attempts.filter(
            is_open(add_seconds("ts", self.span), time_progress.after)
        ).join(pending_starts, "user_id", "left")
        should_retain = is_open("ts", time_progress.after) | (
            struct("ts", "seq") >= col("opening")
        )
        self.reordering.recent.replace(recent_attempts.filter(should_retain), batch_id)


def login_fail_bursts_job(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the stored login lines through `FailureBursts` and return the bursts, including pending ones."""
    return FailureBursts.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class LoginIncidents(StreamJob):
    """Group the alerts of `ConsecutiveFailures` into `incidents`, at most one per user every `quiet` seconds.

    An alert is added to the user's current incident unless it is `quiet` or more seconds after the incident opened.
    An incident is inserted when it opens and updated as alerts are added.
    """

    quiet: int = 15 * MINUTE
    failures: int = rules.FAILURE_THRESHOLD
    within: int = rules.CONSECUTIVE_WITHIN_SECONDS

    inputs = ("login_log",)
    follows_arrival = True

    def open_tables(self) -> None:
        self.streaks = ArrivalStreakMatcher(
            self, "user_id", is_failed_login(), self.failures, self.within
        )
        self.current = self.keyed_table("state/current", INCIDENTS_SCHEMA, ["user_id"])
        self.incidents = self.keyed_table("incidents", INCIDENTS_SCHEMA, ["first_seq"])

    def prepare(self, attempts: DataFrame) -> DataFrame:
        return drop_nulls(attempts, "user_id", "ts").drop("ip")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        alerts = self.cached(
            self.streaks.add(batch, batch_id).select("seq", "user_id", "ts")
        )
        current_incidents = self.current.lookup(
            alerts.select("user_id"), before=batch_id
        )
        candidate_incidents = alerts.select(
            col("seq").alias("first_seq"),
            "user_id",
            col("ts").alias("opened_ts"),
            col("ts").alias("last_alert_ts"),
            lit(1).alias("alerts"),
        )
        incidents = self.cached(
            merge_incidents(
                self.cached(candidate_incidents.unionByName(current_incidents)),
                self.quiet,
            ),
            eager=True,
        )
        self.meanwhile(self.incidents.upsert, incidents, batch_id)
        self.current.upsert(
            top_n(incidents, ["user_id"], [desc("first_seq")], 1), batch_id
        )
        self.print(incidents.orderBy("last_alert_ts"), "incident")

    def result(self) -> DataFrame:
        return self.incidents.read()


def merge_incidents(incidents: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Merge each user's incidents, in `first_seq` order, into the last one opened under `cooldown_seconds` earlier.

    Only a row with a later `opened_ts` than all preceding rows can open an incident; every other row belongs to the
    same incident as the last such row. Rows are therefore pre-aggregated by the running maximum of `opened_ts`,
    which leaves one row per user and distinct timestamp.
    """
    aggregations = [
        F.min("first_seq").alias("first_seq"),
        F.max("last_alert_ts").alias("last_alert_ts"),
        F.sum("alerts").alias("alerts"),
    ]
    with_max_ts = with_running_aggregate(
        incidents, ["user_id"], ["first_seq"], "ts", F.max, col("opened_ts")
    )
    pre_aggregated = with_max_ts.groupBy("user_id", "ts").agg(*aggregations)
    return (
        with_period_start(
            pre_aggregated, ["user_id"], cooldown_seconds * MICROS_PER_SECOND
        )
        .groupBy("user_id", "opened_ts")
        .agg(*aggregations)
    )


def login_incidents_stream(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the login archive through `LoginIncidents` and return the incidents."""
    return LoginIncidents.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class FailingAccounts(StreamJob):
    """Maintain `failing`, the accounts whose last login failed, and append its change feed to `changes`.

    A failure inserts an account or increments its `fails`, and any other outcome deletes it. Replaying the changes in
    `seq` order rebuilds the table. A micro-batch looks up and writes only the accounts that it has events for.
    """

    inputs = ("login_log",)
    follows_arrival = True

    def open_tables(self) -> None:
        failing_schema = (
            "user_id bigint, fails bigint, last_fail_ts timestamp, last_seq bigint"
        )
        self.failing = self.keyed_table("failing", failing_schema, ["user_id"])
        changes_schema = "seq bigint, user_id bigint, change string, fails bigint, last_fail_ts timestamp, prev_seq bigint"
        self.changes = self.append_table("changes", changes_schema)

    def prepare(self, attempts: DataFrame) -> DataFrame:
        return drop_nulls(attempts, "user_id", "ts").select(
            "seq", "user_id", "ts", is_failed_login().cast("bigint").alias("fails")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing_accounts = self.cached(
            self.failing.lookup(batch.select("user_id"), before=batch_id)
        )
        previous_state = existing_accounts.withColumnsRenamed(
            {"last_seq": "seq", "last_fail_ts": "ts"}
        )
        history = previous_state.withColumn("is_new", lit(False)).unionByName(
            batch.withColumn("is_new", lit(True))
        )
        changes = self.cached(
            compute_streak_changes(history)
            .filter("is_new")
            .select(*self.changes.columns),
            eager=True,
        )
        self.meanwhile(self.changes.append, changes, batch_id)
        upserts = top_n(changes, ["user_id"], [desc("seq")], 1).filter(
            col("change") != "delete"
        )
        self.failing.upsert(
            upserts.withColumnRenamed("seq", "last_seq"),
            batch_id,
            instead_of=existing_accounts,
        )
        self.print(changes.orderBy("seq"), "change")

    def result(self) -> DataFrame:
        return self.changes.read()


def compute_streak_changes(history: DataFrame) -> DataFrame:
    """Derive inserts, updates and deletes of each user's failure streak from `(seq, user_id, ts, fails)` rows.

    A row with 0 `fails` ends the streak, and no-op rows are dropped. In the result, `fails` and `last_fail_ts`
    describe the streak.
    """
    is_failure = col("fails") > 0
    previous = col("previous")
    with_totals = with_running_aggregate(
        history, ["user_id"], ["seq"], "total", F.sum, col("fails")
    )
    for name, value in {
        "previous": struct("seq", "ts"),
        "forgiven": when(~is_failure, col("total")),
    }.items():
        with_totals = with_running_aggregate(
            with_totals, ["user_id"], ["seq"], name, F.max, value, include_current=False
        )
    streaks = with_totals.withColumn(
        "streak", col("total") - col("fails") - coalesce("forgiven", lit(0))
    )
    has_active_streak = col("streak") > 0
    return streaks.filter(is_failure | has_active_streak).withColumns(
        {
            "change": when(~is_failure, "delete")
            .when(has_active_streak, "update")
            .otherwise("insert"),
            "fails": col("streak") + col("fails"),
            "last_fail_ts": when(is_failure, col("ts")).otherwise(previous.ts),
            "prev_seq": when(has_active_streak, previous.seq),
        }
    )


def failing_accounts_feed_job(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the login archive through `FailingAccounts` and return the change feed."""
    return FailingAccounts.for_backlog(spark, **parameters).run_stored(data_dir)


def _to_alerts(matches: DataFrame, message: str, *extra_columns: str) -> DataFrame:
    first_failure = col("matched")[0]
    timestamp_columns = first_failure.ts.alias("first_fail_ts"), col("ts").alias(
        "last_fail_ts"
    )
    return matches.select(
        "seq", "user_id", *timestamp_columns, lit(message).alias("msg"), *extra_columns
    )
