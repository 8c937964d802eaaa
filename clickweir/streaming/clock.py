"""A row-level event-time clock for streams.

Spark's watermark advances only between micro-batches, so which rows are late depends on batch boundaries.
This clock is the maximum event time over all preceding rows by `seq`, which is independent of batching.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, timestamp_micros, unix_micros

from clickweir.functions.time import add_seconds
from clickweir.operators.lateness import with_max_prior_event_time
from clickweir.streaming.job import StreamJob


def is_recent(ts: Column | str, max_event_time: Column, seconds: int) -> Column:
    """Return whether `ts` is less than `seconds` behind `max_event_time`. True if `max_event_time` is null."""
    return max_event_time.isNull() | (max_event_time < add_seconds(ts, seconds))


@dataclass(frozen=True)
class ClockSnapshot:
    """The maximum event time before and after a micro-batch, in epoch microseconds; None until the first event."""

    micros_before: int | None
    micros_after: int | None

    @property
    def before(self) -> Column:
        return _micros_to_timestamp(self.micros_before)

    @property
    def after(self) -> Column:
        return _micros_to_timestamp(self.micros_after)

    def stamped(self, events: DataFrame) -> DataFrame:
        """Add `newest_ts`, the maximum event time seen before each event, including in earlier micro-batches."""
        return with_max_prior_event_time(events).withColumn(
            "newest_ts", greatest("newest_ts", self.before)
        )


class EventTimeClock:
    """Tracks the maximum event time a job has seen. Jobs with multiple streams use one `scope` per stream."""

    def __init__(self, job: StreamJob, scope: str = "") -> None:
        self._micros = job.batch_value(f"{scope}state/clock")

    def reading(self, before: int | None = None) -> Column:
        """Return the maximum event time so far, or prior to batch `before`, as a literal; null if there is none."""
        return _micros_to_timestamp(self._micros.read(before))

    def advance(self, events: DataFrame, batch_id: int) -> ClockSnapshot:
        """Advance the clock using a micro-batch's maximum event time."""
        (max_micros,) = events.select(unix_micros(F.max("ts"))).first()
        return self.advance_to(max_micros, batch_id)

    def advance_to(self, max_micros: int | None, batch_id: int) -> ClockSnapshot:
        """Like `advance`, but with a precomputed maximum event time."""
        before = self._micros.read(before=batch_id)
        after = max(
            (micros for micros in (before, max_micros) if micros is not None),
            default=None,
        )
        self._micros.write(after, batch_id)
        return ClockSnapshot(before, after)


def _micros_to_timestamp(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("bigint"))
