"""Streaming jobs on app promotion events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from clickweir.functions.time import HOUR
from clickweir.operators.windows import SlidingWindows
from clickweir.plans.events import (
    INSTALL,
    UNINSTALL,
    has_behavior,
    drop_nulls,
    is_counted_promotion,
    filter_valid_promotions,
)
from clickweir.plans.marketing.rules import ALL_BEHAVIORS, ALL_CHANNELS
from clickweir.streaming.job import StreamJob
from clickweir.streaming.sliding import SlidingCounts


@dataclass(kw_only=True)
class MarketingByChannel(StreamJob):
    """Count promotion events per channel and behaviour over the past `size` seconds, every `slide` seconds.

    Uninstalls are excluded. The result is `counts`, where late events update the windows they belong to. A snapshot
    of each window's counts is also appended to `closed` when event time passes the window end.
    """

    size: int = HOUR
    slide: int = 10

    inputs = ("marketing_events",)

    def open_tables(self) -> None:
        key_schema = "channel string, behavior string"
        self.sliding = SlidingCounts(
            self, SlidingWindows(self.size, self.slide), key_schema, with_start=True
        )
        self.counts = self.sliding.table
        self.closed = self.append_table("closed", self.counts.schema)

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_valid_promotions(events).select(
            "channel", "behavior", "ts", is_counted_promotion().alias("counts")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        closed_windows = self.sliding.add(batch, batch_id, counted=col("counts")).closed
        self.closed.append(closed_windows, batch_id)
        self.print(closed_windows.orderBy("window_end"), "marketing")

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass(kw_only=True)
class MarketingTotal(MarketingByChannel):
    """Count all promotion events except uninstalls over the past `size` seconds, every `slide` seconds."""

    def prepare(self, events: DataFrame) -> DataFrame:
        return (
            super()
            .prepare(events)
            .withColumns({"channel": lit(ALL_CHANNELS), "behavior": lit(ALL_BEHAVIORS)})
        )


def marketing_by_channel_job(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the stored promotion events through `MarketingByChannel` and return every window's counts."""
    return MarketingByChannel.for_backlog(spark, **parameters).run_stored(data_dir)


def marketing_total_job(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Stream the stored promotion events through `MarketingTotal` and return every window's total."""
    return MarketingTotal.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class InstallState(StreamJob):
    """Upsert each user's current install state into `installs`, based on their latest install or uninstall.

    Events are ordered by event time, so a late-arriving older event has no effect. Ties prefer uninstalls,
    then the lowest channel. Spark's state store holds each user's latest event, and each micro-batch
    writes only the users with events in that batch.
    """

    inputs = ("marketing_events",)

    def open_tables(self) -> None:
        schema = (
            "user_id string, installed boolean, channel string, changed_ts timestamp"
        )
        self.installs = self.keyed_table("installs", schema, ["user_id"])

    def prepare(self, events: DataFrame) -> DataFrame:
        changes = drop_nulls(filter_valid_promotions(events), "user_id").filter(
            has_behavior(INSTALL, UNINSTALL)
        )
        sortable_event = struct(
            (-unix_micros("ts")).alias("age"),
            has_behavior(INSTALL).alias("installed"),
            col("channel").isNull().alias("has_no_channel"),
            "channel",
            col("ts").alias("changed_ts"),
            # Carry the key in the struct: Spark fails to cache a micro-batch still sorted by its grouping key.
            "user_id",
        )
        latest = changes.groupBy("user_id").agg(F.min(sortable_event).alias("latest"))
        return latest.select(
            "latest.user_id", "latest.installed", "latest.channel", "latest.changed_ts"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.installs.upsert(batch, batch_id)
        self.print(batch, "install")

    def result(self) -> DataFrame:
        return self.installs.read()


def install_state_upsert(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Stream the stored promotion events through `InstallState` and return each user's final state."""
    return InstallState.for_backlog(spark, **parameters).run_stored(data_dir)
