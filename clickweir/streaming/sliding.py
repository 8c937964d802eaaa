"""Sliding-window aggregations that stay exact with arbitrarily late events.

Spark's built-in sliding aggregation would keep one state row per key and window (720 for a single event at the
default sizes) and could not rank them until a watermark had finalized the window. Here the state is
a log of the compact spans from `operators.windows`, partitioned by period. Each micro-batch appends its spans and
recomputes the results that they can affect.

A result table holds the current results of every window, including open ones. A window *closes* in the micro-batch
that advances the event-time clock past its end, at which point it is also emitted once.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    unix_micros,
    when,
)

from clickweir.functions.time import (
    MICROS_PER_SECOND,
    window_last_second,
    period_index,
    add_seconds,
)
from clickweir.operators.ranking import LeaderboardFormat, leaderboards, top_n
from clickweir.operators.windows import (
    SlidingWindows,
    add_up,
    spans_to_runs,
    split_spans,
    event_spans,
    explode_windows,
    prefilter_top_n,
    top_n_from_runs,
)
from clickweir.sources.sinks import print_lines
from clickweir.sources.tables import column_names
from clickweir.streaming.clock import EventTimeClock, ClockSnapshot, is_recent
from clickweir.streaming.job import StreamJob
from clickweir.streaming.tables import VersionedTable


@dataclass(frozen=True)
class BatchExtent:
    """A micro-batch's maximum event time, and the periods its spans are stored in (`filed`) and overlap (`reached`)."""

    newest_micros: int | None
    filed: set[int]
    reached: set[int]


@dataclass(frozen=True)
class RestatedSpans:
    """The `periods` whose windows a micro-batch changed, and the spans needed to recompute them.

    If `is_partial` is set, `spans` covers only the batch's keys and the window blocks affected for each key.
    Otherwise it holds every span in those periods.
    """

    periods: list[int]
    spans: DataFrame
    is_partial: bool


class SpanStore:
    """State store for a job's spans, keyed by the columns in the schema `keys` and partitioned by event period.

    A period is the job's `partition_seconds` rounded up to a multiple of the window size, so a span extends
    no further than the next period.
    """

    def __init__(
        self,
        job: StreamJob,
        windows: SlidingWindows,
        keys: str,
        count_schema: str = "cnt bigint",
        scope: str = "",
    ):
        self._job = job
        self.windows = windows
        self.keys = column_names(keys)
        self.period = math.ceil(job.partition_seconds / windows.size) * windows.size
        self._length = self.period // windows.slide
        self._spans = job.log_table(
            f"{scope}state/spans",
            f"{keys}, first bigint, last bigint, {count_schema}",
            self._period_of(col("last") - (windows.overlap - 1)),
            order=self.keys,
            combine=partial(add_up, keys=self.keys),
        )

    def result_table(self, name: str, schema: str) -> VersionedTable:
        """Create a job table partitioned by window period. `schema` must include `window_end`."""
        return self._job.versioned_table(
            name, schema, period_index(window_last_second(), self.period)
        )

    def extent_of(
        self, events: DataFrame, counted: Column | bool = True
    ) -> BatchExtent:
        """Compute a micro-batch's extent in one scan. Events not `counted` only affect the maximum event time."""
        first_period, last_period = (
            when(lit(counted), self._period_of(bound)) for bound in self._ends()
        )
        ranges_df = events.groupBy(
            first_period.alias("own"), last_period.alias("last")
        ).agg(F.max(unix_micros("ts")).alias("newest"))
        ranges = ranges_df.filter(col("newest").isNotNull()).collect()
        start_periods = {row.own for row in ranges} - {None}
        end_periods = {row.last for row in ranges} - {None}
        return BatchExtent(
            max((row.newest for row in ranges), default=None),
            start_periods,
            start_periods | end_periods,
        )

    def add(
        self,
        spans: DataFrame,
        events: DataFrame,
        extent: BatchExtent,
        batch_id: int,
        changes_only: bool = False,
    ) -> RestatedSpans:
        """Append the `spans` of a micro-batch of `events` and return the periods and spans to recompute.

        With `changes_only`, which requires a single non-null key column, the result may be partial.
        """
        self._spans.append(add_up(spans, self.keys), batch_id, extent.filed)

        periods = sorted(extent.reached)
        source_periods = {*periods, *(period - 1 for period in periods)}
        if changes_only and self._spans.folders(source_periods, before=batch_id):
            affected_blocks = events.select(
                *self.keys,
                explode(array(*map(self.block_of, self._ends()))).alias("_block"),
            )
            split_df = split_spans(
                self._spans.lookup(events.select(*self.keys), source_periods),
                self.windows.overlap,
            )
            block_spans = split_df.withColumn("_block", self.block_of(col("first")))
            changed_spans = block_spans.join(
                affected_blocks.distinct(), affected_blocks.columns, "left_semi"
            ).drop("_block")
            return RestatedSpans(periods, changed_spans, is_partial=True)
        split_df = split_spans(self._spans.read(source_periods), self._length)
        return RestatedSpans(
            periods,
            split_df.filter(self._period_of(col("first")).isin(periods)),
            is_partial=False,
        )

    def runs(self, restated: RestatedSpans) -> DataFrame:
        """Convert the restated spans to runs. No run crosses a block boundary."""
        return spans_to_runs(restated.spans, self.keys, self.windows)

    def ranking(
        self, runs: DataFrame, top: int, previous_rankings: DataFrame | None
    ) -> DataFrame:
        """Return each window's `top` keys from `runs`, merged with `previous_rankings` if the runs are partial.

        Counts only increase, so a key that is absent from a micro-batch cannot have entered a ranking.
        """
        (key,) = self.keys
        candidates = top_n_from_runs(runs, key, self.windows, top)
        if previous_rankings is None:
            return candidates
        grouped = (
            candidates.unionByName(previous_rankings)
            .repartition("window_end")
            .groupBy("window_end", key)
        )
        return top_n(
            grouped.agg(F.max("cnt").alias("cnt")),
            ["window_end"],
            [desc("cnt"), key],
            top,
        )

    def block_of(self, window_index: Column) -> Column:
        """Return a window's block index. Windows are recomputed in blocks of `overlap`, the windows per event."""
        return floor(window_index / self.windows.overlap)

    def _ends(self) -> tuple[Column, Column]:
        return self.windows.first("ts"), self.windows.last("ts")

    def _period_of(self, window_index: Column) -> Column:
        return floor(window_index / self._length)


@dataclass(frozen=True)
class WindowUpdate:
    """The `periods` that a micro-batch recomputed, the rows of the windows that it `closed`, and its `events`.

    With a grace period, `events` has a `newest_ts` column and excludes events that are too late for any window.
    """

    periods: list[int]
    closed: DataFrame
    events: DataFrame


class SlidingResult(ABC):
    """Maintains a `table` of per-window results. A job with several gives each its own table name prefix, `scope`.

    With `grace`, a window closes once an event that many seconds past its end has arrived, and is final from then on.
    Without it, a window closes at its end, and late events still update it in the table.
    """

    _changes_only: ClassVar[bool] = False

    def __init__(
        self,
        job: StreamJob,
        windows: SlidingWindows,
        keys: str,
        name: str,
        schema: str,
        grace: int | None,
        scope: str,
    ) -> None:
        self._job = job
        self._grace = grace
        self._clock = EventTimeClock(job, scope)
        self._store = SpanStore(job, windows, keys, scope=scope)
        self.table = self._store.result_table(scope + name, schema)

    def add(
        self, events: DataFrame, batch_id: int, counted: Column | bool = True
    ) -> WindowUpdate:
        """Process a micro-batch. Events that are not `counted` only advance the event-time clock."""
        store, counted = self._store, lit(counted)
        if self._grace is not None:
            events = events.filter(
                is_recent(
                    "ts",
                    self._clock.reading(batch_id),
                    store.windows.size + self._grace,
                )
            )
        extent = store.extent_of(events, counted)
        snapshot = self._clock.advance_to(extent.newest_micros, batch_id)
        stamped_df = events if self._grace is None else snapshot.stamped(events)
        spans = event_spans(
            stamped_df.filter(counted), store.keys, store.windows, self._grace
        )
        restated = store.add(
            spans, events.filter(counted), extent, batch_id, self._changes_only
        )
        self.table.replace(
            self._results(restated, batch_id), batch_id, restated.periods
        )
        return WindowUpdate(
            restated.periods, self._closed_by(snapshot, restated.periods), stamped_df
        )

    def closers(self, update: WindowUpdate) -> DataFrame:
        """Return `(window_end, closed_seq)` for the event that closed each window in `update`. Requires `grace`."""
        windows = self._store.windows
        first = windows.first_open("newest_ts", self._grace)
        # Windows after the last one that contains the previous maximum event time are empty.
        last = least(
            windows.first_open("ts", self._grace) - 1, windows.last("newest_ts")
        )
        closed_ranges = update.events.select(
            col("seq").alias("closed_seq"), first.alias("first"), last.alias("last")
        )
        return explode_windows(
            closed_ranges.filter(col("first") <= col("last")), windows
        )

    @abstractmethod
    def _results(self, restated: RestatedSpans, batch_id: int) -> DataFrame:
        """Compute all result rows for the restated periods."""

    def _closed_by(
        self, snapshot: ClockSnapshot, restated_periods: list[int]
    ) -> DataFrame:
        grace = self._grace or 0
        period = self._store.period
        periods = set(restated_periods)
        if snapshot.micros_before is not None:
            prev_max_ts = snapshot.micros_before // MICROS_PER_SECOND
            periods.update(
                range(
                    (prev_max_ts - grace) // period,
                    (prev_max_ts + self._store.windows.size) // period + 1,
                )
            )
        is_newly_closed = is_recent("window_end", snapshot.before, grace) & ~is_recent(
            "window_end", snapshot.after, grace
        )
        return self.table.read(periods).filter(is_newly_closed)


class SlidingCounts(SlidingResult):
    """Maintains the `counts` table, with one row per window and value of `keys`. Intended for low-cardinality keys."""

    def __init__(
        self,
        job: StreamJob,
        windows: SlidingWindows,
        keys: str,
        grace: int | None = None,
        scope: str = "",
        with_start: bool = False,
    ) -> None:
        schema = (
            "window_start timestamp, " * with_start
            + f"window_end timestamp, {keys}, cnt bigint"
        )
        super().__init__(job, windows, keys, "counts", schema, grace, scope)

    def _results(self, restated: RestatedSpans, batch_id: int) -> DataFrame:
        windows = self._store.windows
        counts = explode_windows(self._store.runs(restated), windows)
        return counts.withColumn(
            "window_start", add_seconds("window_end", -windows.size)
        )


class SlidingRanking(SlidingResult):
    """Maintains the `rankings` table of the `top` values of `key` per window, recounting only each batch's keys."""

    _changes_only = True

    def __init__(
        self,
        job: StreamJob,
        windows: SlidingWindows,
        key: str,
        top: int,
        grace: int | None = None,
        scope: str = "",
    ) -> None:
        schema = f"window_end timestamp, rank int, {key}, cnt bigint"
        super().__init__(job, windows, key, "rankings", schema, grace, scope)
        self._top = top

    def _results(self, restated: RestatedSpans, batch_id: int) -> DataFrame:
        (key,), windows = self._store.keys, self._store.windows
        runs = spans_to_runs(
            prefilter_top_n(restated.spans, key, windows, self._top), [key], windows
        )
        previous_rankings = (
            self.table.read(restated.periods, before=batch_id)
            if restated.is_partial
            else None
        )
        return self._store.ranking(runs, self._top, previous_rankings)


class RankingOutputs:
    """Secondary outputs of a ranking job: rendered text in `leaderboards`, and each closed window once in `closed`."""

    def __init__(
        self,
        job: StreamJob,
        rankings: VersionedTable,
        key: str,
        style: LeaderboardFormat,
    ) -> None:
        self._job = job
        self._rankings = rankings
        self._render = partial(leaderboards, key=key, style=style)
        leaderboard_schema = "window_end timestamp, board string"
        self.leaderboards = job.versioned_table(
            "leaderboards", leaderboard_schema, rankings.partition
        )
        self.closed = job.append_table("closed", rankings.schema)

    def write(self, update: WindowUpdate, batch_id: int) -> None:
        """Write both outputs and, if the job's `console` is enabled, print each closed window's leaderboard."""
        self._job.meanwhile(self.closed.append, update.closed, batch_id)
        self.leaderboards.replace(
            self._render(self._rankings.read(update.periods)), batch_id, update.periods
        )
        if self._job.console:
            print_lines(
                self._render(update.closed).orderBy("window_end").select("board")
            )
