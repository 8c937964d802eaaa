"""The high watermark used to measure lateness: the maximum event time seen before each event arrived.

This is a running maximum over the whole log, but it does not require a global sort. The maximum can only change
at the first occurrence of a timestamp, so it changes at most once per distinct timestamp, regardless of event
volume. Each maximum is valid for an interval of `seq`, and events are range-joined to those intervals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
)

from clickweir.operators.ordered import with_running_aggregate
from clickweir.session import is_large, materialize, can_broadcast

# The range join uses equal-width bins of `seq`, and each event is compared with every interval in its bin.
TYPICAL_INTERVALS_PER_BIN = 4
MAX_INTERVALS_PER_BIN = 256


def with_max_prior_event_time(events: DataFrame) -> DataFrame:
    """Add `newest_ts`: the maximum `ts` among the events with a lower `seq`, or null if there is none.

    The input is scanned several times. Falls back to sorting it in slices only if it is small, has too many
    distinct timestamps to broadcast, or has a `seq` so skewed that one bin would hold too many intervals.
    """
    joined = _join_max_time_intervals(events) if is_large(events) else None
    if joined is not None:
        return joined
    return with_running_aggregate(
        events, [], ["seq"], "newest_ts", F.max, col("ts"), include_current=False
    )


def _join_max_time_intervals(events: DataFrame) -> DataFrame | None:
    spark = events.sparkSession
    num_timestamps, min_seq, max_seq = events.select(
        approx_count_distinct("ts"), F.min("seq"), F.max("seq")
    ).first()
    if not num_timestamps or not can_broadcast(spark, num_timestamps):
        return None

    def to_bin(seq_col: str) -> Column:
        return floor(
            col(seq_col)
            / ((max_seq - min_seq + 1) / num_timestamps * TYPICAL_INTERVALS_PER_BIN)
        )

    bins = explode(sequence(to_bin("_since"), to_bin("_until")))
    intervals = materialize(
        _build_max_time_intervals(events, max_seq).withColumn("_bin", bins), "reigns"
    )
    num_rows, max_bin_size = (
        intervals.groupBy("_bin").count().select(F.sum("count"), F.max("count")).first()
    )
    if num_rows and (
        not can_broadcast(spark, num_rows) or max_bin_size > MAX_INTERVALS_PER_BIN
    ):
        return None

    in_range = (
        (to_bin("seq") == col("_bin"))
        & (col("seq") > col("_since"))
        & (col("seq") <= col("_until"))
    )
    return events.join(broadcast(intervals), in_range, "left").select(
        *events.columns, "newest_ts"
    )


def _build_max_time_intervals(events: DataFrame, max_seq: int) -> DataFrame:
    """Return the interval of each running maximum, from its first `seq` to the first `seq` of any later timestamp."""
    first_seen = materialize(
        events.groupBy(col("ts").alias("newest_ts")).agg(F.min("seq").alias("_since")),
        "times",
    )
    intervals = with_running_aggregate(
        first_seen,
        [],
        ["newest_ts"],
        "_until",
        F.min,
        col("_since"),
        include_current=False,
        reverse=True,
    )
    return intervals.withColumn("_until", coalesce("_until", lit(max_seq))).filter(
        col("_since") < col("_until")
    )
