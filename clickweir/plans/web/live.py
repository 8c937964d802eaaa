"""Streaming jobs on the access log."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from clickweir.functions.time import period_index, seconds_between, add_seconds
from clickweir.operators.sessions import aggregate_partial_sessions, with_session_start
from clickweir.operators.windows import (
    SlidingWindows,
    event_spans,
    explode_windows,
    combine_spans,
)
from clickweir.plans.events import drop_nulls
from clickweir.plans.web.rules import (
    LEADERBOARD_STYLE,
    DISORDER,
    LATENESS,
    SIZE,
    SLIDE,
    TOP,
    SESSION_GAP_SECONDS,
)
from clickweir.sources.feeds import ACCESS_FEED
from clickweir.streaming.clock import EventTimeClock, is_recent
from clickweir.streaming.job import FeedJob, StreamJob
from clickweir.streaming.sliding import RankingOutputs, SlidingRanking, SpanStore


@dataclass(kw_only=True)
class TopUrls(FeedJob):
    """Rank the `top` most requested URLs in windows of `size` seconds that slide every `slide` seconds.

    Writes `rankings`, plus one text report per window to `leaderboards`. A late request is dropped only from windows
    that ended at least `disorder` + `lateness` seconds before the maximum event time seen when it arrived; its other
    windows are fully re-ranked. Past that threshold, a ranking is final and is appended to `closed`. Log timestamps
    are parsed in time zone `zone`.
    """

    size: int = SIZE
    slide: int = SLIDE
    top: int = TOP
    disorder: int = DISORDER
    lateness: int = LATENESS
    zone: str = "UTC"

    feed = ACCESS_FEED
    follows_arrival = True

    def open_tables(self) -> None:
        self.feed = replace(ACCESS_FEED, zone=self.zone)
        windows = SlidingWindows(self.size, self.slide)
        self.ranking = SlidingRanking(
            self, windows, "url string", self.top, self.disorder + self.lateness
        )
        self.outputs = RankingOutputs(
            self, self.ranking.table, "url", LEADERBOARD_STYLE
        )
        self.rankings, self.leaderboards = self.ranking.table, self.outputs.leaderboards
        self.closed = self.outputs.closed

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.outputs.write(
            self.ranking.add(batch.select("seq", "ts", "url"), batch_id), batch_id
        )

    def result(self) -> DataFrame:
        return self.rankings.read()


def top_urls_job(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Stream the stored access log lines through `TopUrls` and return every window's ranking."""
    return TopUrls.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class UrlCountRevisions(StreamJob):
    """Publish URL counts as soon as a window closes, and revise them for requests within the allowed lateness.

    `published` returns the counts of all closed windows by window end and URL; they are stored run-length encoded,
    which is over 100x smaller. `revisions` holds the counts that changed after their window closed, and
    `rankings` holds each window's `top` URLs by revised count.
    """

    size: int = SIZE
    slide: int = SLIDE
    top: int = TOP
    disorder: int = DISORDER
    lateness: int = LATENESS

    inputs = ("access_log",)
    follows_arrival = True

    def open_tables(self) -> None:
        counts_schema = "first_cnt bigint, final_cnt bigint"
        self.windows = SlidingWindows(self.size, self.slide)
        self.clock = EventTimeClock(self)
        self.store = SpanStore(self, self.windows, "url string", counts_schema)
        runs_schema = (
            f"url string, block bigint, first bigint, last bigint, {counts_schema}"
        )
        self.runs = self.keyed_table("counts", runs_schema, ["url", "block"])
        revisions_schema = f"window_end timestamp, url string, {counts_schema}"
        self.revisions = self.keyed_table(
            "revisions", revisions_schema, ["url", "window_end"]
        )
        self.rankings = self.store.result_table(
            "rankings", "window_end timestamp, rank int, url string, cnt bigint"
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return drop_nulls(requests, "ts", "url").select("seq", "ts", "url")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter(
            is_recent(
                "ts",
                self.clock.reading(batch_id),
                self.size + self.disorder + self.lateness,
            )
        )
        extent = self.store.extent_of(batch)
        requests = self.cached(
            self.clock.advance_to(extent.newest_micros, batch_id).stamped(batch)
        )
        spans = combine_spans(
            ["url"],
            first_cnt=event_spans(requests, ["url"], self.windows, self.disorder),
            final_cnt=event_spans(
                requests, ["url"], self.windows, self.disorder + self.lateness
            ),
        )
        span_update = self.store.add(spans, batch, extent, batch_id, changes_only=True)
        runs = self.cached(self.store.runs(span_update), eager=True)
        revised_counts = explode_windows(
            runs.filter(col("final_cnt") > col("first_cnt")), self.windows
        )
        final_counts = runs.select(
            "url", "first", "last", col("final_cnt").alias("cnt")
        )

        self.meanwhile(
            self.runs.upsert,
            runs.withColumn("block", self.store.block_of(col("first"))),
            batch_id,
        )
        self.meanwhile(self.revisions.upsert, revised_counts, batch_id)
        prior_rankings = (
            self.rankings.read(span_update.periods, before=batch_id)
            if span_update.is_partial
            else None
        )
        self.rankings.replace(
            self.store.ranking(final_counts, self.top, prior_rankings),
            batch_id,
            span_update.periods,
        )
        self.print(revised_counts.orderBy("window_end"), "revised")

    def published(self) -> DataFrame:
        """Return the current count for each URL in each closed window."""
        counts = explode_windows(self.runs.read(), self.windows)
        closed = counts.filter(
            add_seconds("window_end", self.disorder) <= self.clock.reading()
        )
        return closed.select("window_end", "url", col("final_cnt").alias("cnt"))

    def result(self) -> DataFrame:
        return self.revisions.read()


def url_count_revisions_stream(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the access archive through `UrlCountRevisions` and return the counts revised by late requests."""
    return UrlCountRevisions.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class SiteVisits(StreamJob):
    """Sessionise requests by IP into `visits`, which end after more than `gap` seconds of inactivity.

    A late request can extend a stored visit or merge two visits. The table is partitioned by visit end time, so a
    micro-batch reads only the partitions from `gap` before each request to `gap` plus the maximum visit duration
    after it, and sorts only the visits for IPs in the batch.
    """

    gap: int = SESSION_GAP_SECONDS

    inputs = ("access_log",)

    def open_tables(self) -> None:
        schema = """ip string, visit_start timestamp, visit_end timestamp, requests bigint,
            entry_url string, exit_url string, entry_seq bigint, exit_seq bigint"""
        self.visits = self.versioned_table(
            "visits", schema, period_index("visit_end", self.partition_seconds)
        )
        self.longest = self.batch_value("state/longest_visit")

    def prepare(self, requests: DataFrame) -> DataFrame:
        return drop_nulls(requests, "ip", "ts", "url").select("seq", "ip", "ts", "url")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        request = struct("ts", "seq", "url")
        aggs = (
            count("*").alias("requests"),
            F.min(request).alias("entry"),
            F.max(request).alias("exit"),
        )
        new_sessions = (
            aggregate_partial_sessions(batch, ["ip"], self.gap, *aggs)
            .drop("block")
            .withColumn("is_new", lit(True))
        )
        max_duration = self.longest.read(before=batch_id) or 0
        candidate_visits = self.visits.read(
            self._periods_in_reach(batch, max_duration), before=batch_id
        )
        stored_visits = candidate_visits.join(
            batch.select("ip").distinct(), "ip", "left_semi"
        )

        sessionised = with_session_start(
            new_sessions.unionByName(self._as_pieces(stored_visits)), ["ip"], self.gap
        )
        visit_window = Window.partitionBy("ip", "session_start")
        partial_sessions = self.cached(
            sessionised.withColumn(
                "changed", F.max("is_new").over(visit_window)
            ).filter("changed")
        )
        partitions = self.visits.partitions_of(
            partial_sessions.withColumnRenamed("end", "visit_end")
        )
        updated_visits = self.cached(self._as_visits(partial_sessions))
        replaced_keys = partial_sessions.filter(~col("is_new")).select(
            "ip", col("start").alias("visit_start")
        )
        unchanged_visits = self.visits.read(partitions, before=batch_id).join(
            replaced_keys, replaced_keys.columns, "left_anti"
        )
        self.visits.replace(
            updated_visits.unionByName(unchanged_visits), batch_id, partitions
        )
        (batch_max_duration,) = updated_visits.select(
            F.max(seconds_between("visit_start", "visit_end")) + 1
        ).first()
        self.longest.write(max(max_duration, batch_max_duration), batch_id)
        self.print(updated_visits.orderBy("visit_end"), "visit")

    def result(self) -> DataFrame:
        return self.visits.read().drop("entry_seq", "exit_seq")

    def _periods_in_reach(self, requests: DataFrame, max_duration: int) -> list[int]:
        """Return the stored partitions that could contain a visit that one of `requests` merges into."""
        stored_partitions = self.visits.partitions()
        bounds = [
            period_index(add_seconds("ts", offset), self.partition_seconds)
            for offset in (-self.gap, self.gap + max_duration)
        ]
        ranges = (
            requests.select(*bounds).distinct().collect() if stored_partitions else []
        )
        return [
            partition
            for partition in stored_partitions
            if any(first <= partition <= last for first, last in ranges)
        ]

    @staticmethod
    def _as_pieces(visits: DataFrame) -> DataFrame:
        def build_request_struct(ts_column: str, prefix: str) -> Column:
            fields = {"ts": ts_column, "seq": f"{prefix}_seq", "url": f"{prefix}_url"}
            return struct(
                *[col(column).alias(name) for name, column in fields.items()]
            ).alias(prefix)

        bounds = col("visit_start").alias("start"), col("visit_end").alias("end")
        boundary_requests = build_request_struct(
            "visit_start", "entry"
        ), build_request_struct("visit_end", "exit")
        return visits.select(
            "ip", *bounds, "requests", *boundary_requests, lit(False).alias("is_new")
        )

    @staticmethod
    def _as_visits(partial_sessions: DataFrame) -> DataFrame:
        return partial_sessions.groupBy(
            "ip", col("session_start").alias("visit_start")
        ).agg(
            F.max("end").alias("visit_end"),
            F.sum("requests").alias("requests"),
            F.min("entry").url.alias("entry_url"),
            F.max("exit").url.alias("exit_url"),
            F.min("entry").seq.alias("entry_seq"),
            F.max("exit").seq.alias("exit_seq"),
        )


def site_visits_stream(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Stream the access archive through `SiteVisits` and return all visits, including open ones."""
    return SiteVisits.for_backlog(spark, **parameters).run_stored(data_dir)
