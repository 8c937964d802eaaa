"""Streaming jobs on ad clicks. All of them count clicks in arrival order."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    lit,
    when,
)

from clickweir.functions.time import DAY, HOUR, utc_day
from clickweir.operators.capping import PASS, WARN, Cap
from clickweir.operators.windows import SlidingWindows
from clickweir.plans.events import (
    BUY,
    DAILY_CLICK_LIMIT,
    click_cap,
    filter_valid_clicks,
    has_behavior,
    drop_nulls,
)
from clickweir.sources.feeds import AD_CLICK_FEED
from clickweir.streaming.capping import (
    RUNNING_TOTAL_COL,
    compute_cap_decisions,
    aggregate_cap_totals,
    apply_cap_to_batch,
)
from clickweir.streaming.job import (
    FeedJob,
    StreamJob,
    find_late_events,
    with_optional_watermark,
)
from clickweir.streaming.matching import StreamingAsOfJoin
from clickweir.streaming.sliding import SlidingCounts

WARNING_TEXT = "Click over {limit} times today."


@dataclass(kw_only=True)
class CapJob(StreamJob):
    """Base job that allows `limit` clicks per user and ad every `period` seconds. A period of 0 never resets.

    If `lateness` is set, a period's counters expire that many seconds after it ends, and clicks that arrive after
    that are written to `late`. Otherwise the counters never expire and every click is checked against the cap.
    """

    limit: int = DAILY_CLICK_LIMIT
    period: int = DAY
    lateness: int | None = None

    follows_arrival = True

    @property
    def cap(self) -> Cap:
        return click_cap(self.limit, self.period)

    def open_tables(self) -> None:
        self.late = self.append_table(
            "late", "seq bigint, user_id bigint, ad_id bigint, ts timestamp"
        )

    def click_totals(self, ad_clicks: DataFrame) -> DataFrame:
        return aggregate_cap_totals(
            with_optional_watermark(ad_clicks, self.lateness), self.cap
        )

    def with_totals(self, ad_clicks: DataFrame) -> DataFrame:
        """Union the click stream with its `click_totals` to build the input for `judge`."""
        return ad_clicks.unionByName(
            self.click_totals(ad_clicks), allowMissingColumns=True
        )

    def judge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Apply the cap to a micro-batch and return its clicks with a `verdict` column."""
        if self.lateness is not None and self.period:
            late_clicks = find_late_events(
                batch.filter(col(RUNNING_TOTAL_COL).isNull()),
                drop_nulls(batch, RUNNING_TOTAL_COL),
            )
            self.meanwhile(self.late.append, late_clicks, batch_id)
        return compute_cap_decisions(self, batch, self.cap)


@dataclass(kw_only=True)
class _CappedClicksJob(CapJob, FeedJob):
    """Base job that caps the raw ad click feed. The first click over the limit is written to `warnings`."""

    feed = AD_CLICK_FEED

    def open_tables(self) -> None:
        super().open_tables()
        schema = "seq bigint, user_id bigint, ad_id bigint, ts timestamp, msg string"
        self.warnings = self.append_table("warnings", schema)

    def running_totals(self, events: DataFrame) -> DataFrame:
        return self.click_totals(events)

    def warn(self, decisions: DataFrame, batch_id: int) -> None:
        message = WARNING_TEXT.format(limit=self.limit)
        warnings = decisions.filter(col("verdict") == WARN).withColumn(
            "msg", lit(message)
        )
        self.meanwhile(self.warnings.append, warnings, batch_id)
        self.print(warnings.select(*self.warnings.columns).orderBy("seq"), "blacklist")


@dataclass(kw_only=True)
class AdBlacklist(_CappedClicksJob):
    """Warn once when a user clicks one ad more than `limit` times in a day, and emit the clicks within the limit.

    Writes `warnings` and `passed`.
    """

    def open_tables(self) -> None:
        super().open_tables()
        self.passed = self.append_table("passed", self.feed.schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decisions = self.judge(batch, batch_id)
        self.warn(decisions, batch_id)
        self.passed.append(decisions.filter(col("verdict") == PASS), batch_id)

    def result(self) -> DataFrame:
        return self.warnings.read()


def ad_blacklist_job(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Stream the stored ad click lines through `AdBlacklist` and return the warnings."""
    return AdBlacklist.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class AdClicksByProvince(_CappedClicksJob):
    """Count the clicks that pass the cap per province, in windows of `size` seconds sliding every `slide` seconds.

    Writes `counts`, where a late click updates the windows that contain it, and the blacklist `warnings`. A snapshot
    of each window's counts is also appended to `closed` when the feed's event time passes the window end.
    """

    size: int = HOUR
    slide: int = 5

    def open_tables(self) -> None:
        super().open_tables()
        self.sliding = SlidingCounts(
            self, SlidingWindows(self.size, self.slide), "province string"
        )
        self.counts = self.sliding.table
        self.closed = self.append_table("closed", self.counts.schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decisions = self.judge(batch, batch_id)
        self.warn(decisions, batch_id)
        closed_windows = self.sliding.add(
            decisions, batch_id, counted=col("verdict") == PASS
        ).closed
        self.closed.append(closed_windows, batch_id)
        self.print(closed_windows.orderBy("window_end"), "count")

    def result(self) -> DataFrame:
        return self.counts.read()


def ad_clicks_by_province_job(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the stored ad click lines through `AdClicksByProvince` and return every window's counts."""
    return AdClicksByProvince.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class WallClockCap(_CappedClicksJob):
    """Apply the daily click cap by processing time instead of event time.

    Counters and warnings reset at UTC midnight in processing time, when the old counters are
    evicted. A retried micro-batch keeps its original timestamp. Writes `verdicts` and `warnings`.
    """

    lateness: int | None = 0

    def open_tables(self) -> None:
        super().open_tables()
        schema = f"{self.feed.schema}, counted_since timestamp, click_no bigint, verdict string"
        self.verdicts = self.append_table("verdicts", schema)

    def running_totals(self, events: DataFrame) -> DataFrame:
        return self.click_totals(events.withColumn("ts", current_timestamp()))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The whole micro-batch shares one processing time, so each key has a single counter in it.
        decisions = self.cached(
            apply_cap_to_batch(batch, replace(self.cap, period=0)), eager=True
        )
        self.warn(decisions, batch_id)
        period_start = drop_nulls(batch, RUNNING_TOTAL_COL).agg(F.min("ts")).scalar()
        verdicts = decisions.withColumns(
            {"counted_since": period_start, "click_no": col("position")}
        )
        self.verdicts.append(verdicts, batch_id)

    def result(self) -> DataFrame:
        return self.verdicts.read()


def ad_cap_wall_clock_reset(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the stored ad click lines through `WallClockCap` and return every click with its verdict."""
    return WallClockCap.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class BlacklistRegister(CapJob):
    """Maintain a `register` of users who exceeded the cap, with counts of violations and of distinct ads and days.

    Each micro-batch looks up and upserts only the users with dropped clicks in that batch.
    """

    inputs = ("ad_click_log",)

    def open_tables(self) -> None:
        super().open_tables()
        violations_schema = "user_id bigint, ad_id bigint, period bigint, warn_ts timestamp, dropped bigint"
        self.offences = self.keyed_table(
            "state/offences", violations_schema, ["user_id", "ad_id", "period"]
        )
        register_schema = """user_id bigint, warnings bigint, warned_ads bigint, warned_days bigint,
            first_warn_ts timestamp, last_warn_ts timestamp, dropped_clicks bigint"""
        self.register = self.keyed_table("register", register_schema, ["user_id"])

    def prepare(self, events: DataFrame) -> DataFrame:
        return self.with_totals(
            filter_valid_clicks(events).select("seq", "user_id", "ad_id", "ts")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dropped_clicks = (
            self.judge(batch, batch_id)
            .filter(col("verdict") != PASS)
            .select(
                "user_id",
                "ad_id",
                self.cap.period_number().cast("bigint").alias("period"),
                when(col("verdict") == WARN, col("ts")).alias("warn_ts"),
                lit(1).alias("dropped"),
                lit(True).alias("is_new"),
            )
        )
        prior_violations = self.offences.lookup(
            dropped_clicks.select("user_id"), before=batch_id
        ).withColumn("is_new", lit(False))
        agg_exprs = (
            F.max("warn_ts").alias("warn_ts"),
            F.sum("dropped").alias("dropped"),
            F.max("is_new").alias("is_new"),
        )
        violations = self.cached(
            dropped_clicks.unionByName(prior_violations)
            .groupBy("user_id", "ad_id", "period")
            .agg(*agg_exprs)
        )
        self.offences.upsert(violations.filter("is_new"), batch_id)
        register_updates = violations.groupBy("user_id").agg(
            count("*").alias("warnings"),
            count_distinct("ad_id").alias("warned_ads"),
            count_distinct(utc_day("warn_ts")).alias("warned_days"),
            F.min("warn_ts").alias("first_warn_ts"),
            F.max("warn_ts").alias("last_warn_ts"),
            F.sum("dropped").alias("dropped_clicks"),
        )
        self.register.upsert(register_updates, batch_id)
        self.print(register_updates.orderBy("last_warn_ts"), "register")

    def result(self) -> DataFrame:
        return self.register.read()


def blacklist_register_upsert(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the ad click archive through `BlacklistRegister` and return the register."""
    return BlacklistRegister.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class AdConversions(CapJob):
    """Attribute each purchase to the buyer's last click in the preceding `lookback` seconds. Writes `conversions`.

    Clicks over the cap are excluded. Either stream may lag: matching purchases are reattributed to a late click.
    """

    lookback: int = HOUR

    inputs = ("behavior_log", "ad_click_log")

    def open_tables(self) -> None:
        super().open_tables()
        purchase_schema = "seq bigint, user_id bigint, item_id bigint, ts timestamp"
        click_schema = "seq bigint, user_id bigint, ad_id bigint, ts timestamp"
        self.join = StreamingAsOfJoin(
            self, purchase_schema, click_schema, ["user_id"], self.lookback
        )
        conversion_schema = """buy_seq bigint, user_id bigint, item_id bigint, buy_ts timestamp,
            click_seq bigint, ad_id bigint, click_ts timestamp"""
        self.conversions = self.join.result_table(
            "conversions", conversion_schema, "buy_ts"
        )

    def prepare(self, behavior_events: DataFrame, ad_clicks: DataFrame) -> DataFrame:
        purchases = drop_nulls(
            behavior_events.filter(has_behavior(BUY)), "user_id", "ts"
        ).select("seq", "user_id", "item_id", "ts")
        return self.mixed(
            purchases,
            self.with_totals(
                filter_valid_clicks(ad_clicks).select("seq", "user_id", "ad_id", "ts")
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        purchases, ad_clicks = self.unmixed(batch)
        passed_clicks = self.judge(ad_clicks.drop("item_id"), batch_id).filter(
            col("verdict") == PASS
        )
        partitions, joined_purchases = self.join.add(purchases, passed_clicks, batch_id)
        conversions = drop_nulls(joined_purchases, "match").select(
            col("seq").alias("buy_seq"),
            "user_id",
            "item_id",
            col("ts").alias("buy_ts"),
            col("match.seq").alias("click_seq"),
            "match.ad_id",
            col("match.ts").alias("click_ts"),
        )
        self.conversions.replace(conversions, batch_id, partitions)
        if self.console:
            new_conversions = self.conversions.read(partitions).exceptAll(
                self.conversions.read(partitions, before=batch_id)
            )
            self.print(new_conversions.orderBy("buy_ts"), "conversion")

    def result(self) -> DataFrame:
        return self.conversions.read()


def ad_conversions_stream(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the behaviour and ad click archives through `AdConversions` and return the attributed purchases."""
    return AdConversions.for_backlog(spark, **parameters).run_stored(data_dir)
