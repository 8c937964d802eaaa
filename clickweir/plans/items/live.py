"""Streaming jobs on item views."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from clickweir.functions.time import utc_day
from clickweir.operators.windows import SlidingWindows
from clickweir.plans.events import VIEW, has_behavior, filter_views
from clickweir.plans.items.rules import LEADERBOARD_STYLE, SIZE, SLIDE, TOP
from clickweir.sources.feeds import BEHAVIOR_FEED
from clickweir.sources.tables import read_table
from clickweir.streaming.job import NO_BATCH_ID, FeedJob
from clickweir.streaming.sliding import RankingOutputs, SlidingRanking


@dataclass(kw_only=True)
class HotItems(FeedJob):
    """Rank the `top` most viewed items of the past `size` seconds, every `slide` seconds.

    Writes `rankings` and one text leaderboard per window to `leaderboards`; late views update the affected windows.
    A snapshot of each ranking is appended to `closed` when event time passes the window's end. With `lateness`, a
    window closes that many seconds later and is then final: it ignores views that arrive afterwards.
    """

    size: int = SIZE
    slide: int = SLIDE
    top: int = TOP
    lateness: int | None = None

    feed = BEHAVIOR_FEED

    @property
    def follows_arrival(self) -> bool:
        return self.lateness is not None

    def open_tables(self) -> None:
        windows = SlidingWindows(self.size, self.slide)
        self.ranking = SlidingRanking(
            self, windows, "item_id bigint", self.top, self.lateness
        )
        self.outputs = RankingOutputs(
            self, self.ranking.table, "item_id", LEADERBOARD_STYLE
        )
        self.rankings, self.leaderboards = self.ranking.table, self.outputs.leaderboards
        self.closed = self.outputs.closed

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.outputs.write(
            self.ranking.add(batch, batch_id, counted=has_behavior(VIEW)), batch_id
        )

    def result(self) -> DataFrame:
        return self.rankings.read()


def hot_items_job(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Stream the stored behaviour lines through `HotItems` and return every window's ranking."""
    return HotItems.for_backlog(spark, **parameters).run_stored(data_dir)


def hot_items_on_time_job(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return every window's ranking without late views, as a live leaderboard would have shown it."""
    return hot_items_job(spark, data_dir, lateness=0, **parameters)


@dataclass(kw_only=True)
class ItemDailyStats(FeedJob):
    """Incrementally maintain `stats`: each item's view count and latest view time per UTC day.

    A micro-batch rewrites only the day partitions that it has views for. `archive` is a data directory whose
    behaviour log seeds the table once, before the feed is merged in.
    """

    archive: str | None = None

    feed = BEHAVIOR_FEED
    # The aggregates are order-independent, but a stored feed is split into increments by `seq` range.
    follows_arrival = True

    def open_tables(self) -> None:
        schema = "event_day date, item_id bigint, views bigint, last_view_ts timestamp"
        self.stats = self.versioned_table("stats", schema, unix_date("event_day"))

    def seed(self) -> None:
        if self.archive:
            self._merge(
                read_table(self.spark, self.archive, "behavior_log"), NO_BATCH_ID
            )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self.stats.read()

    def _merge(self, events: DataFrame, batch_id: int) -> None:
        def aggregate_daily_stats(df: DataFrame) -> DataFrame:
            aggregations = F.sum("views").alias("views"), F.max("last_view_ts").alias(
                "last_view_ts"
            )
            return df.groupBy("event_day", "item_id").agg(*aggregations)

        updates = filter_views(events, "item_id").select(
            utc_day("ts").alias("event_day"),
            "item_id",
            lit(1).alias("views"),
            col("ts").alias("last_view_ts"),
        )
        self.stats.merge(updates, batch_id, aggregate_daily_stats)


def item_daily_stats_merge(
    spark: SparkSession, data_dir: str, increments: int = 2, **parameters
) -> DataFrame:
    """Seed `ItemDailyStats` from the archive, merge the stored feed in `increments`, and return the table."""
    return ItemDailyStats.for_backlog(spark, archive=data_dir, **parameters).run_stored(
        data_dir, increments
    )
