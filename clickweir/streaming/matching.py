"""Stateful event matching across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from clickweir.functions.time import period_index, add_seconds
from clickweir.operators.ordered import as_of_join
from clickweir.operators.ranking import top_n
from clickweir.operators.sequences import BY_ARRIVAL, BY_EVENT_TIME, match_sequence
from clickweir.streaming.clock import EventTimeClock, ClockSnapshot, is_recent
from clickweir.streaming.job import StreamJob
from clickweir.streaming.tables import VersionedTable


class ArrivalStreakMatcher:
    """Finds `length` consecutive events, in arrival order, that satisfy `condition` in under `within` seconds.

    The state holds each key's partial match, which has at most `length - 1` events and is empty for most keys.
    It is prepended to the next micro-batch so that the batch operator finds matches that cross batch boundaries.
    """

    def __init__(
        self, job: StreamJob, key: str, condition: Column, length: int, within: int
    ) -> None:
        self._job = job
        self._key = key
        self._condition = condition
        self._length = length
        self._within = within
        schema = f"{key} bigint, seq bigint, ts timestamp, meets boolean"
        self._tails = job.keyed_table("state/streaks", schema, [key])

    def add(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Update the state and return the matches that end in `events`, in the format of `match_sequence`."""
        new_df = events.select(
            self._key, "seq", "ts", coalesce(self._condition, lit(False)).alias("meets")
        )
        state_df = self._job.cached(
            self._tails.lookup(new_df.select(self._key), before=batch_id)
        )
        combined_df = state_df.unionByName(new_df)

        latest_df = top_n(combined_df, [self._key], [desc("seq")], self._length - 1)
        in_streak = F.min("meets").over(Window.partitionBy(self._key).orderBy("rank"))
        partial_matches = latest_df.withColumn("unbroken", in_streak).filter("unbroken")
        self._job.meanwhile(self._tails.upsert, partial_matches, batch_id, state_df)
        return match_sequence(
            combined_df,
            [self._key],
            BY_ARRIVAL,
            [col("meets")] * self._length,
            self._within,
        )


class ReorderBuffer:
    """Reorders events by event time, dropping those that are `disorder` or more seconds late.

    The state holds the last few seconds of events as `(seq, key, ts, meets)`.
    """

    def __init__(
        self, job: StreamJob, key: str, condition: Column, disorder: int
    ) -> None:
        self._job = job
        self._key = key
        self._condition = condition
        self._disorder = disorder
        self._clock = EventTimeClock(job)
        self.recent = job.versioned_table(
            "state/recent", f"seq bigint, {key} bigint, ts timestamp, meets boolean"
        )

    def admit(
        self, events: DataFrame, batch_id: int
    ) -> tuple[ClockSnapshot, DataFrame]:
        """Advance the clock and return its snapshot, along with the union of buffered and new on-time events."""
        snapshot = self._clock.advance(events, batch_id)
        stamped_df = snapshot.stamped(
            events.select("seq", self._key, "ts", self._condition.alias("meets"))
        )
        on_time_df = stamped_df.filter(self.is_open("ts", col("newest_ts"))).drop(
            "newest_ts"
        )
        return snapshot, self._job.cached(
            on_time_df.unionByName(self.recent.read(before=batch_id))
        )

    def streaks(
        self, events: DataFrame, batch_id: int, length: int, within: int
    ) -> DataFrame:
        """Find `length` consecutive events, by event time, that satisfy the condition in under `within` seconds.

        Every micro-batch re-emits a match until one marks it `settled`, meaning that no late event can interrupt it.
        """
        snapshot, buffer_df = self.admit(events, batch_id)
        self._job.meanwhile(
            self.recent.replace,
            buffer_df.filter(self.is_open(add_seconds("ts", within), snapshot.after)),
            batch_id,
        )
        matches = match_sequence(
            buffer_df, [self._key], BY_EVENT_TIME, [col("meets")] * length, within
        )
        return matches.filter(self.is_open("ts", snapshot.before)).withColumn(
            "settled", ~self.is_open("ts", snapshot.after)
        )

    def is_open(self, ts: Column | str, max_event_time: Column) -> Column:
        """Check whether an event at `ts` is within the allowed lateness of `max_event_time`."""
        return is_recent(ts, max_event_time, self._disorder)


class StreamingAsOfJoin:
    """Applies `operators.ordered.as_of_join` to two streams, either of which may be arbitrarily late.

    Both sides are kept in state, partitioned by period. A period is at least `within` seconds long, so an event's
    match is in the same or an adjacent period, and a micro-batch recomputes only the periods that it can affect.
    """

    def __init__(
        self,
        job: StreamJob,
        event_schema: str,
        candidate_schema: str,
        keys: Sequence[str],
        within: int,
        forward: bool = False,
    ) -> None:
        self._job = job
        self._keys = keys
        self._within = within
        self._forward = forward
        self._period = max(within, job.partition_seconds)
        self._events = job.log_table(
            "state/events", event_schema, period_index("ts", self._period)
        )
        self._candidates = job.log_table(
            "state/candidates", candidate_schema, period_index("ts", self._period)
        )

    def result_table(
        self, name: str, schema: str, event_time_col: str
    ) -> VersionedTable:
        """Create a job table partitioned on `event_time_col`, using the same periods as the state."""
        return self._job.versioned_table(
            name, schema, period_index(event_time_col, self._period)
        )

    def add(
        self, events: DataFrame, candidates: DataFrame, batch_id: int
    ) -> tuple[list[int], DataFrame]:
        """Process a micro-batch and return the affected periods and all their events, each with its `match`.

        Both inputs are scanned twice.
        """
        event_periods = self._events.partitions_of(events)
        candidate_periods = self._candidates.partitions_of(candidates)
        self._events.append(events, batch_id, event_periods)
        self._candidates.append(candidates, batch_id, candidate_periods)

        offset = 1 if self._forward else -1
        affected = {
            *event_periods,
            *candidate_periods,
            *(period - offset for period in candidate_periods),
        }
        nearby_candidates = self._candidates.read(
            affected | {period + offset for period in affected}
        )
        return sorted(affected), as_of_join(
            self._events.read(affected),
            nearby_candidates,
            self._keys,
            self._within,
            self._forward,
        )
