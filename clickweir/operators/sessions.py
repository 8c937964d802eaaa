"""Sessionization: grouping each key's events into sessions by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clickweir.functions.time import period_index, add_seconds


def session_block(gap: int) -> Column:
    """Bucket event time into blocks of `gap` seconds. A key's events in one block always share a session."""
    return period_index("ts", gap).alias("block")


def aggregate_partial_sessions(
    events: DataFrame, keys: Sequence[str], gap: int, *aggregations: Column
) -> DataFrame:
    """Aggregate events to one row per key and block, with its `start`, `end` and `aggregations`.

    This leaves at most one row per key every `gap` seconds, so even a very hot key is cheap to sort afterwards.
    """
    bounds = F.min("ts").alias("start"), F.max("ts").alias("end")
    return events.groupBy(*keys, session_block(gap)).agg(*bounds, *aggregations)


def with_session_start(
    partial_sessions: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Add `session_start`, shared by a key's partial sessions that are at most `gap` seconds apart.

    Rows need a `start` and an `end`. They may overlap, so full sessions can be merged with late-arriving data.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        col("start") <= add_seconds(max_previous_end, gap), None
    ).otherwise(col("start"))
    marked_df = partial_sessions.withColumn("session_start", new_session_start)
    return marked_df.withColumn("session_start", F.max("session_start").over(window))
