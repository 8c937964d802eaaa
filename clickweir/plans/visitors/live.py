"""Streaming jobs for page view and visitor metrics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    timestamp_seconds,
    transform,
    window,
    zip_with,
)

from clickweir.functions.time import (
    DAY,
    HOUR,
    hour_of_day,
    window_last_second,
    period_end,
    period_index,
    add_seconds,
    utc_day,
)
from clickweir.plans.events import BUY, CART, has_behavior, drop_nulls, filter_views
from clickweir.sources.feeds import BEHAVIOR_FEED
from clickweir.streaming.clock import EventTimeClock
from clickweir.streaming.job import (
    FeedJob,
    StreamJob,
    find_late_events,
    with_optional_watermark,
)
from clickweir.streaming.matching import StreamingAsOfJoin

LATE_VIEWS_SCHEMA = "user_id bigint, item_id bigint, ts timestamp"


@dataclass(kw_only=True)
class PageViews(FeedJob):
    """Count page views per tumbling window of `size` seconds and upsert them into `counts`.

    The state is one counter per window, and by default all late views are counted. Setting `lateness` adds a
    watermark that expires old counters; views that arrive after their counter has expired are written to `late`.
    """

    size: int = HOUR
    lateness: int | None = None

    feed = BEHAVIOR_FEED

    def open_tables(self) -> None:
        day_partition = period_index(window_last_second(), DAY)
        self.counts = self.versioned_table(
            "counts", "window_end timestamp, pv bigint", day_partition
        )
        self.late = self.append_table("late", LATE_VIEWS_SCHEMA)

    def running_totals(self, events: DataFrame) -> DataFrame:
        counts = (
            with_optional_watermark(filter_views(events), self.lateness)
            .groupBy(window("ts", f"{self.size} seconds"))
            .count()
        )
        return counts.select(
            col("window.end").alias("window_end"), col("count").alias("pv")
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        event_columns = (
            [] if self.lateness is None else ["behavior", *self.late.columns]
        )
        return (
            super()
            .prepare(lines)
            .select(*lines.columns, "reason", "window_end", "pv", *event_columns)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = drop_nulls(batch, "pv").select("window_end", "pv")
        if self.lateness is not None:
            window_starts = updates.select(
                add_seconds("window_end", -self.size).alias("ts")
            )
            self.meanwhile(
                self.late.append,
                find_late_events(filter_views(batch), window_starts),
                batch_id,
            )
        self.counts.upsert(updates, batch_id, ["window_end"])
        self.print(updates.orderBy("window_end"), "pv count")

    def result(self) -> DataFrame:
        return self.counts.read()


def page_views_job(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Stream the stored behaviour log lines through `PageViews` and return the hourly counts."""
    return PageViews.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class UniqueVisitors(FeedJob):
    """Maintain exact distinct visitor counts per tumbling window of `size` seconds in `counts`.

    Spark's state store keeps a view count per visitor and window, so no task holds a window's full visitor set. A
    visitor is new if all their views are in the current micro-batch. New visitors are added to the stored count.
    """

    size: int = HOUR

    feed = BEHAVIOR_FEED

    def open_tables(self) -> None:
        partition = period_index(window_last_second(), self.partition_seconds)
        self.counts = self.versioned_table(
            "counts", "window_end timestamp, uv bigint", partition
        )

    def running_totals(self, events: DataFrame) -> DataFrame:
        return (
            self._sightings(events)
            .groupBy("window_end", "user_id")
            .agg(F.count("*").alias("views"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def sum_by_window(counts: DataFrame) -> DataFrame:
            return counts.groupBy("window_end").agg(F.sum("uv").alias("uv"))

        negated_views = self._sightings(batch).withColumn("views", lit(-1))
        combined = (
            drop_nulls(batch, "views")
            .select(*negated_views.columns)
            .unionByName(negated_views)
        )
        prior_views = combined.groupBy("window_end", "user_id").agg(
            F.sum("views").alias("views")
        )
        deltas = self.cached(
            sum_by_window(
                prior_views.filter(col("views") == 0).withColumn("uv", lit(1))
            )
        )
        partitions = self.counts.merge(deltas, batch_id, sum_by_window)
        if self.console:
            self.print(
                self.counts.read(partitions)
                .join(deltas, "window_end", "left_semi")
                .orderBy("window_end"),
                "uv count",
            )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _sightings(self, events: DataFrame) -> DataFrame:
        return filter_views(events).select(
            period_end("ts", self.size).alias("window_end"), "user_id"
        )


def unique_visitors_job(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Stream the stored behaviour log lines through `UniqueVisitors` and return the hourly counts."""
    return UniqueVisitors.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class EstimatedVisitors(StreamJob):
    """Maintain approximate distinct visitors and exact page views per window of `size` seconds in `estimates`.

    The state is one HyperLogLog sketch of at most 2 ** `precision` bytes per window, regardless of user
    cardinality. The default precision gives a standard error of 0.8%. Setting `lateness` adds a watermark that
    expires old sketches; views that arrive after their sketch has expired are written to `late`.
    """

    size: int = HOUR
    precision: int = 14
    lateness: int | None = None

    inputs = ("behavior_log",)

    def open_tables(self) -> None:
        schema = "window_end timestamp, pv bigint, uv_estimate bigint"
        self.estimates = self.versioned_table(
            "estimates", schema, period_index(window_last_second(), DAY)
        )
        self.late = self.append_table("late", LATE_VIEWS_SCHEMA)

    def prepare(self, events: DataFrame) -> DataFrame:
        page_views = filter_views(events, "user_id").select(*self.late.columns)
        estimates = (
            with_optional_watermark(page_views, self.lateness)
            .groupBy(window("ts", f"{self.size} seconds"))
            .agg(
                F.count("*").alias("pv"),
                hll_sketch_agg("user_id", self.precision).alias("users"),
            )
            .select(
                col("window.end").alias("window_end"),
                "pv",
                hll_sketch_estimate("users").alias("uv_estimate"),
            )
        )
        return (
            estimates
            if self.lateness is None
            else estimates.unionByName(page_views, allowMissingColumns=True)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = drop_nulls(batch, "pv").select(*self.estimates.columns)
        if self.lateness is not None:
            window_starts = updates.select(
                add_seconds("window_end", -self.size).alias("ts")
            )
            self.meanwhile(
                self.late.append,
                find_late_events(drop_nulls(batch, "ts"), window_starts),
                batch_id,
            )
        self.estimates.upsert(updates, batch_id, ["window_end"])
        self.print(updates.orderBy("window_end"), "uv estimate")

    def result(self) -> DataFrame:
        return self.estimates.read()


def approx_unique_visitors_stream(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the behaviour archive through `EstimatedVisitors` and return the hourly estimates."""
    return EstimatedVisitors.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class RunningDailyVisitors(StreamJob):
    """Maintain each day's cumulative page views and exact distinct visitors in `totals`, one row per hour.

    A visitor is counted from the hour of their first view of the day, which a late view can move earlier. Spark's state
    store holds each visitor's view counts by hour of day. Subtracting the current micro-batch's views from those
    counts recovers the visitor's previous first hour.
    """

    inputs = ("behavior_log",)

    def open_tables(self) -> None:
        day_partition = period_index(window_last_second(), DAY)
        self.hours = self.versioned_table(
            "state/hours",
            "window_end timestamp, pv bigint, first_views bigint",
            day_partition,
        )
        self.totals = self.versioned_table(
            "totals",
            "window_end timestamp, event_day date, pv_so_far bigint, uv_so_far bigint",
            day_partition,
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        page_views = filter_views(events).select(
            "user_id",
            period_index("ts", DAY).alias("day"),
            hour_of_day("ts").alias("hour"),
        )
        totals = (
            drop_nulls(page_views, "user_id")
            .groupBy("day", "user_id")
            .agg(_count_views_by_hour().alias("by_hour"))
        )
        return page_views.unionByName(totals, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def sum_by_window(counts: DataFrame) -> DataFrame:
            return counts.groupBy("window_end").agg(
                *[F.sum(name).alias(name) for name in ("pv", "first_views")]
            )

        def build_first_view_delta(hourly_counts: Column, delta: int) -> Column:
            first_hour = (
                array_position(transform(hourly_counts, lambda count: count > 0), True)
                - 1
            )
            return struct(
                first_hour.alias("hour"),
                lit(0).alias("pv"),
                lit(delta).alias("first_views"),
            )

        visitors = drop_nulls(batch, "user_id").groupBy("day", "user_id")
        visitors = visitors.agg(
            F.max("by_hour").alias("now"), _count_views_by_hour().alias("added")
        )
        prior_counts = zip_with("now", "added", lambda total, added: total - added)
        uv_deltas = visitors.select(
            "day",
            inline(
                array(
                    build_first_view_delta(col("now"), 1),
                    build_first_view_delta(prior_counts, -1),
                )
            ),
        )
        pv_deltas = drop_nulls(batch, "hour").select(
            "day", "hour", lit(1).alias("pv"), lit(0).alias("first_views")
        )
        window_end = timestamp_seconds(col("day") * DAY + (col("hour") + 1) * HOUR)
        deltas = (
            uv_deltas.filter(col("hour") >= 0)
            .unionByName(pv_deltas)
            .withColumn("window_end", window_end)
        )
        partitions = self.hours.merge(
            self.cached(sum_by_window(deltas)), batch_id, sum_by_window
        )

        cumulative_window = Window.partitionBy("event_day").orderBy("window_end")
        totals = (
            self.hours.read(partitions)
            .withColumn("event_day", utc_day(window_last_second()))
            .withColumns(
                {
                    "pv_so_far": F.sum("pv").over(cumulative_window),
                    "uv_so_far": F.sum("first_views").over(cumulative_window),
                }
            )
        )
        self.totals.replace(totals, batch_id, partitions)
        self.print(self.totals.read(partitions).orderBy("window_end"), "so far")

    def result(self) -> DataFrame:
        return self.totals.read()


def _count_views_by_hour() -> Column:
    return array(*[count_if(col("hour") == hour) for hour in range(24)])


def running_daily_visitors_stream(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the behaviour archive through `RunningDailyVisitors` and return the running totals."""
    return RunningDailyVisitors.for_backlog(spark, **parameters).run_stored(data_dir)


@dataclass(kw_only=True)
class AbandonedCarts(StreamJob):
    """Maintain `carts`, the add-to-cart events with no purchase for the same user and item within `patience` seconds.

    A purchase removes its matching carts from the table, however late it arrives. Use `overdue` for alerting
    while the stream is running; at the end of the input, pending carts also count as abandoned.
    """

    patience: int = HOUR

    inputs = ("behavior_log",)

    def open_tables(self) -> None:
        event_schema = "seq bigint, user_id bigint, item_id bigint, ts timestamp"
        self.clock = EventTimeClock(self)
        self.join = StreamingAsOfJoin(
            self,
            event_schema,
            event_schema,
            ["user_id", "item_id"],
            self.patience,
            forward=True,
        )
        cart_schema = "seq bigint, user_id bigint, item_id bigint, cart_ts timestamp"
        self.carts = self.join.result_table("carts", cart_schema, "cart_ts")

    def prepare(self, events: DataFrame) -> DataFrame:
        return drop_nulls(
            events.filter(has_behavior(CART, BUY)), "user_id", "item_id", "ts"
        ).drop("category_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clock_update = self.clock.advance(batch, batch_id)
        partitions, carts = self.join.add(
            batch.filter(has_behavior(CART)), batch.filter(has_behavior(BUY)), batch_id
        )
        self.carts.replace(
            carts.filter(col("match").isNull()).withColumnRenamed("ts", "cart_ts"),
            batch_id,
            partitions,
        )
        if self.console:
            # Previously pending carts are in the last two partitions written by earlier micro-batches.
            partitions += [
                partition
                for partition in self.carts.partitions()
                if partition not in partitions
            ][-2:]
            already_overdue = self.carts.read(partitions, before=batch_id).filter(
                self._is_overdue(clock_update.before)
            )
            newly_overdue = (
                self.carts.read(partitions)
                .filter(self._is_overdue(clock_update.after))
                .exceptAll(already_overdue)
            )
            self.print(newly_overdue.orderBy("cart_ts"), "abandoned")

    def overdue(self) -> DataFrame:
        """Return the carts that have timed out as of the current event time."""
        return self.carts.read().filter(self._is_overdue(self.clock.reading()))

    def result(self) -> DataFrame:
        return self.carts.read()

    def _is_overdue(self, event_time: Column) -> Column:
        return add_seconds("cart_ts", self.patience) < event_time


def abandoned_carts_stream(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the behaviour archive through `AbandonedCarts` and return the carts with no matching purchase."""
    return AbandonedCarts.for_backlog(spark, **parameters).run_stored(data_dir)
