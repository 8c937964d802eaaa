"""Streaming jobs that combine finalized results from several sources into one append-only table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    format_string,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickweir.functions.time import HOUR
from clickweir.operators.capping import PASS, WARN
from clickweir.operators.stacking import union_by_name
from clickweir.operators.windows import SlidingWindows
from clickweir.plans.ads.live import WARNING_TEXT, CapJob
from clickweir.plans.events import (
    VIEW,
    filter_valid_clicks,
    has_behavior,
    is_failed_login,
    drop_nulls,
)
from clickweir.plans.items import rules as item_rules
from clickweir.plans.logins import rules as login_rules
from clickweir.plans.web import rules as web_rules
from clickweir.sources.sinks import print_lines, replace_text
from clickweir.streaming.matching import ArrivalStreakMatcher, ReorderBuffer
from clickweir.streaming.sliding import SlidingCounts, SlidingRanking, SlidingResult

# Output formats for a blacklist warning (user, ad, message) and a login alert (user, first time, last time, message).
BLACKLIST_ALERT_FORMAT = "BlackListWarning(%d,%d,%s)"
LOGIN_ALERT_FORMAT = "Warning(%d,%d,%d,%s)"


@dataclass(kw_only=True)
class ClosedWindows(CapJob):
    """Append each window's top items, top URLs and capped province clicks to `published` once, when it closes.

    A window closes on the first event in its stream with an event time at or after the window end (plus `url_grace`
    seconds for URLs). Only events that arrived before that event are counted. Published windows are immutable, and
    any Parquet reader sees each exactly once. Open windows remain in the tables under `items/`, `urls/` and
    `provinces/`, even when the input ends.
    """

    slide: int = item_rules.SLIDE
    item_size: int = item_rules.SIZE
    top_items: int = item_rules.TOP
    url_size: int = web_rules.SIZE
    top_urls: int = web_rules.TOP
    url_grace: int = web_rules.DISORDER + web_rules.LATENESS
    province_size: int = HOUR

    inputs = ("behavior_log", "access_log", "ad_click_log")

    def open_tables(self) -> None:
        super().open_tables()
        item_windows, url_windows, province_windows = (
            SlidingWindows(size, self.slide)
            for size in (self.item_size, self.url_size, self.province_size)
        )
        self.items = SlidingRanking(
            self,
            item_windows,
            "item_id bigint",
            self.top_items,
            grace=0,
            scope="items/",
        )
        self.urls = SlidingRanking(
            self,
            url_windows,
            "url string",
            self.top_urls,
            self.url_grace,
            scope="urls/",
        )
        self.provinces = SlidingCounts(
            self, province_windows, "province string", grace=0, scope="provinces/"
        )
        schema = "report string, window_end timestamp, closed_seq bigint, subjects array<string>, counts array<bigint>"
        self.published = self.append_table("published", schema)

    def prepare(
        self, behavior: DataFrame, requests: DataFrame, ad_clicks: DataFrame
    ) -> DataFrame:
        ad_clicks = drop_nulls(ad_clicks, "ts").drop("city")
        return self.mixed(
            drop_nulls(behavior, "ts").select(
                "seq", "ts", when(has_behavior(VIEW), col("item_id")).alias("item_id")
            ),
            drop_nulls(requests, "ts").select("seq", "ts", "url"),
            ad_clicks.unionByName(
                self.click_totals(filter_valid_clicks(ad_clicks)),
                allowMissingColumns=True,
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def advance_windows(
            report: str, sliding: SlidingResult, events: DataFrame, key: str
        ) -> DataFrame:
            update = sliding.add(
                events.select("seq", "ts", key), batch_id, counted=col(key).isNotNull()
            )
            ranked = sort_array(collect_list(struct(-col("cnt"), key, "cnt")))
            agg_exprs = ranked[key].cast("array<string>").alias(
                "subjects"
            ), ranked.cnt.alias("counts")
            closed_windows = (
                update.closed.groupBy("window_end")
                .agg(*agg_exprs)
                .join(sliding.closers(update), "window_end")
            )
            return closed_windows.withColumn("report", lit(report)).select(
                *self.published.columns
            )

        behavior, requests, ad_clicks = self.unmixed(batch)
        classified_clicks = self.judge(filter_valid_clicks(ad_clicks), batch_id)
        province_clicks = classified_clicks.select(
            "seq", "ts", when(col("verdict") == PASS, col("province")).alias("province")
        )
        # Clicks with a null user or ad ID cannot be capped. They are not counted but still advance event time.
        null_key_clicks = ad_clicks.filter(
            col("user_id").isNull() | col("ad_id").isNull()
        ).select("seq", "ts")
        futures = [
            self.meanwhile(advance_windows, "items", self.items, behavior, "item_id"),
            self.meanwhile(advance_windows, "urls", self.urls, requests, "url"),
            self.meanwhile(
                advance_windows,
                "provinces",
                self.provinces,
                union_by_name([province_clicks, null_key_clicks]),
                "province",
            ),
        ]
        windows = union_by_name(future.result() for future in futures)
        self.published.append(windows, batch_id)
        self.print(windows.orderBy("window_end", "report"), "closed")

    def result(self) -> DataFrame:
        return self.published.read()


def closed_windows_job(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Stream the behaviour, access and ad click archives through `ClosedWindows` and return the published windows."""
    return ClosedWindows.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class AlertOutbox(CapJob):
    """Append each finalized blacklist warning and login alert to `outbox` exactly once, as a formatted line.

    The `blacklist`, `consecutive` and `pattern` detectors match their standalone jobs, with timestamps truncated to
    seconds. A pattern alert is buffered until no late attempt can fall between its failures, even when the input
    ends. The lines are also written to `lines/` as text.
    """

    failures: int = login_rules.FAILURE_THRESHOLD
    consecutive_within: int = login_rules.CONSECUTIVE_WITHIN_SECONDS
    pattern_within: int = login_rules.PATTERN_WITHIN_SECONDS
    disorder: int = login_rules.PATTERN_LATENESS_SECONDS

    inputs = ("ad_click_log", "login_log")

    def open_tables(self) -> None:
        super().open_tables()
        self.streaks = ArrivalStreakMatcher(
            self, "user_id", is_failed_login(), self.failures, self.consecutive_within
        )
        self.reordering = ReorderBuffer(
            self, "user_id", is_failed_login(), self.disorder
        )
        self.outbox = self.append_table(
            "outbox", "detector string, seq bigint, user_id bigint, line string"
        )

    def prepare(self, ad_clicks: DataFrame, logins: DataFrame) -> DataFrame:
        return self.mixed(
            self.with_totals(
                filter_valid_clicks(ad_clicks).select("seq", "user_id", "ad_id", "ts")
            ),
            drop_nulls(logins, "user_id", "ts")
            .drop("ip")
            .withColumn("ts", timestamp_seconds(unix_seconds("ts"))),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def to_outbox_rows(alerts: DataFrame, detector: str, line: Column) -> DataFrame:
            return alerts.select(
                lit(detector).alias("detector"), "seq", "user_id", line.alias("line")
            )

        def format_login_alert(message: str) -> Column:
            failure_times = unix_seconds(col("matched")[0].ts), unix_seconds("ts")
            return format_string(
                LOGIN_ALERT_FORMAT, "user_id", *failure_times, lit(message)
            )

        ad_clicks, logins = self.unmixed(batch)
        warnings = self.judge(ad_clicks, batch_id).filter(col("verdict") == WARN)
        warning_line = format_string(
            BLACKLIST_ALERT_FORMAT,
            "user_id",
            "ad_id",
            lit(WARNING_TEXT.format(limit=self.limit)),
        )
        consecutive_message = login_rules.CONSECUTIVE_MESSAGE.format(
            seconds=self.consecutive_within
        )
        pattern_matches = self.reordering.streaks(
            logins, batch_id, self.failures, self.pattern_within
        )
        detector_alerts = [
            to_outbox_rows(warnings, "blacklist", warning_line),
            to_outbox_rows(
                self.streaks.add(logins, batch_id),
                "consecutive",
                format_login_alert(consecutive_message),
            ),
            to_outbox_rows(
                pattern_matches.filter("settled"),
                "pattern",
                format_login_alert(login_rules.PATTERN_MESSAGE),
            ),
        ]
        alerts = self.cached(
            union_by_name(detector_alerts).hint("rebalance"), eager=True
        )
        alert_lines = alerts.select("line", lit(batch_id).alias("batch"))
        self.meanwhile(replace_text, alert_lines, f"{self.output}/lines", "batch")
        self.outbox.append(alerts, batch_id)
        if self.console:
            print_lines(alerts.orderBy("detector", "seq").select("line"))

    def result(self) -> DataFrame:
        return self.outbox.read()


def alert_outbox_job(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Stream the ad click and login archives through `AlertOutbox` and return the outbox."""
    return AlertOutbox.for_backlog(spark, **parameters).run_stored(data_dir)
