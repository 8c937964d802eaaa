"""Pattern matching over each key's event sequence. Events need a `ts` and a unique `seq`."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    floor,
    min_by,
    row_number,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampType

from clickweir.functions.time import MICROS_PER_SECOND, add_seconds
from clickweir.operators.ordered import with_lag_rows, with_running_aggregate
from clickweir.session import is_large, materialize

BY_ARRIVAL = ("seq",)
BY_EVENT_TIME = ("ts", "seq")

# Length of a time block, in periods. Each (key, block) pair is processed by a single task.
BLOCK_PERIODS = 256


def match_sequence(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[Column],
    within_seconds: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Find consecutive events that match `steps`, with the last less than `within_seconds` after the first.

    Returns the last event of each match with `matched`: an array of the `seq`, `ts` and `keep` columns of
    all its events, first to last. Matches may overlap. The time difference is signed, so in arrival order
    a last event that is older than the first always qualifies.
    """
    if len(steps) < 2:
        raise ValueError("a sequence needs at least two steps")
    event_cols = ["seq", "ts", *keep]
    flags = {f"_meets_{i}": step for i, step in enumerate(steps)}
    depth = len(steps) - 1
    lagged_df = with_lag_rows(
        events.withColumns(flags), keys, order_by, [*event_cols, *flags], depth
    )

    event_structs = [
        *[col(f"previous_{offset}") for offset in range(depth, 0, -1)],
        struct(*event_cols, *flags),
    ]
    is_match = col("ts") < add_seconds(event_structs[0]["ts"], within_seconds)
    for event, flag in zip(event_structs, flags):
        is_match &= event[flag]
    matched_events = array(*[event.dropFields(*flags) for event in event_structs])
    return lagged_df.filter(is_match).select(
        *events.columns, matched_events.alias("matched")
    )


def find_consecutive_runs(
    events: DataFrame, keys: Sequence[str], condition: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the events that match `condition`, each with `ended_by`: the key's next non-matching event.

    `ended_by` is a struct of `ts`, `seq` and `keep`. It identifies the run, and is null for a key's last
    run if that run is still open. Events are processed in event-time order.
    """
    terminator = when(condition, None).otherwise(struct("ts", "seq", *keep))
    return with_running_aggregate(
        events, keys, BY_EVENT_TIME, "ended_by", F.min, terminator, reverse=True
    ).filter(condition)


def detect_bursts(
    events: DataFrame,
    keys: Sequence[str],
    condition: Column,
    duration: int,
    min_events: int,
) -> DataFrame:
    """Group events that match `condition` into bursts that last `duration` seconds from their first event.

    A non-matching event during a burst cancels it. Returns `keys`, `first_seq`, `first_ts`, `last_ts` and `size`
    for bursts that have at least `min_events` events and were not cancelled.
    """
    run_keys = [*keys, "ended_seq", "ended_ts"]
    counts_df = (
        find_consecutive_runs(events, keys, condition)
        .groupBy(
            *keys,
            col("ended_by.seq").alias("ended_seq"),
            col("ended_by.ts").alias("ended_ts"),
            "ts",
        )
        .agg(count("*").alias("size"), F.min("seq").alias("seq"))
    )
    bursts_df = (
        with_period_start(counts_df, run_keys, duration * MICROS_PER_SECOND + 1)
        .groupBy(*run_keys, col("opened_ts").alias("first_ts"))
        .agg(
            min_by("seq", "ts").alias("first_seq"),
            F.max("ts").alias("last_ts"),
            F.sum("size").alias("size"),
        )
    )
    is_cancelled = col("ended_ts").isNotNull() & (
        col("ended_ts") <= add_seconds("first_ts", duration)
    )
    valid_df = bursts_df.filter(~is_cancelled & (col("size") >= min_events))
    return valid_df.select(*keys, "first_seq", "first_ts", "last_ts", "size")


def with_period_start(
    df: DataFrame, keys: Sequence[str], length_micros: int
) -> DataFrame:
    """Assign each key's rows to fixed-length periods starting at the first uncovered `ts`, added as `opened_ts`.

    Reduce the input to one row per key and `ts` first. Each period start depends on the previous one, which no
    window function can express, and a continuously active key has no gap to split on. Large input is therefore split
    into time blocks, and each block computes its last period start for each of its few possible first period starts.
    Chaining only those candidates per key determines which period is still open at the start of each block.
    """
    if not is_large(df):
        return _assign_periods(df, keys, length_micros)
    block_index = floor(unix_micros("ts") / (BLOCK_PERIODS * length_micros))
    block_keys = [*keys, "_block"]
    blocks_df = materialize(df, "instants").withColumn("_block", block_index)
    chained_df = _assign_periods(
        _candidate_period_starts(blocks_df, block_keys, length_micros),
        keys,
        length_micros,
        opening="last_opened_ts",
    )
    carryover_df = (
        chained_df.select(*keys, col("opened_ts").alias("ts"))
        .distinct()
        .withColumn("_block", block_index + 1)
    )
    periods_df = _assign_periods(
        blocks_df.unionByName(carryover_df, allowMissingColumns=True),
        block_keys,
        length_micros,
    )
    return periods_df.filter(col("_block") == block_index).drop("_block")


def _assign_periods(
    df: DataFrame, group_cols: Sequence[str], length_micros: int, opening: str = "ts"
) -> DataFrame:
    """Add `opened_ts`. A row outside every period of its group starts a new one at its `opening` column value.

    Sorted rows are processed with NumPy, one Arrow batch at a time. Each row points to the row that would start
    the next period, and pointer doubling finds all period starts in a logarithmic number of steps.
    """
    find_next_start = _make_period_start_finder(length_micros)

    def process_batches(batches):
        carryover_start = 0
        for batch in batches:
            # Prepend the period left open by the previous batch.
            group_ids = np.append(0, np.cumsum(batch["_is_first"]))
            micros = np.append(np.iinfo(np.int64).min, batch["ts"].cast(pa.int64()))
            starts = np.append(carryover_start, batch[opening].cast(pa.int64()))
            next_idx = np.append(
                find_next_start(group_ids, micros, starts), len(micros)
            )
            start_idx = np.array([0])
            while start_idx[-1] < len(micros):
                start_idx = np.append(start_idx, next_idx[start_idx])
                next_idx = next_idx[next_idx]
            period_starts = starts[
                start_idx[
                    np.searchsorted(start_idx, np.arange(len(micros)), "right") - 1
                ]
            ]
            carryover_start = period_starts[-1]
            yield batch.append_column(
                "opened_ts", pa.array(period_starts[1:], batch["ts"].type)
            )

    is_first = row_number().over(Window.partitionBy(*group_cols).orderBy("ts")) == 1
    sorted_df = df.withColumn("_is_first", is_first).sortWithinPartitions(
        *group_cols, "ts"
    )
    schema = StructType([*sorted_df.schema, StructField("opened_ts", TimestampType())])
    return sorted_df.mapInArrow(process_batches, schema).drop("_is_first")


def _candidate_period_starts(
    df: DataFrame, block_keys: Sequence[str], length_micros: int
) -> DataFrame:
    """Return each possible start `ts` of a block's first period, with the block's resulting `last_opened_ts`.

    The candidates are bounded: a carried-over period ends before one starting at the block's first `ts` would.
    """
    find_next_start = _make_period_start_finder(length_micros)

    @arrow_udf("array<struct<first long, last long>>")
    def find_candidates(timestamps: pa.Array) -> pa.Array:
        micros = timestamps.flatten().to_numpy()
        group_ids = timestamps.value_parent_indices().to_numpy()
        row_idx = np.arange(len(micros))
        offsets = np.searchsorted(group_ids, np.arange(len(timestamps) + 1))
        next_idx = find_next_start(group_ids, micros, micros)
        last_idx = np.where(next_idx < offsets[group_ids + 1], next_idx, row_idx)
        while ((jump_idx := last_idx[last_idx]) != last_idx).any():
            last_idx = jump_idx
        first_idx = np.flatnonzero(row_idx <= next_idx[offsets[group_ids]])
        candidates = pa.StructArray.from_arrays(
            [micros[first_idx], micros[last_idx[first_idx]]], ["first", "last"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(first_idx, offsets).astype(np.int32), candidates
        )

    timestamps_df = df.groupBy(*block_keys).agg(
        sort_array(collect_set(unix_micros("ts"))).alias("_times")
    )
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again in a filter before the explode.
    candidates_df = timestamps_df.withColumn(
        "_ways", find_candidates.asNondeterministic()("_times")
    ).withColumn("_way", explode("_ways"))
    first_start = timestamp_micros("_way.first")
    last_start = timestamp_micros("_way.last")
    return candidates_df.select(
        *block_keys, first_start.alias("ts"), last_start.alias("last_opened_ts")
    )


def _make_period_start_finder(
    length_micros: int,
) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Build the search function as a closure, so it is pickled by value and workers do not need this package."""

    def find_next_start(
        group_ids: np.ndarray, micros: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first row after each period in `starts`. Rows must be sorted by group and time."""
        unique_micros = np.unique(micros)
        group_offsets = group_ids.astype(np.int64) * (len(unique_micros) + 1)
        ts_ranks = np.searchsorted(unique_micros, micros)
        end_ranks = np.searchsorted(unique_micros, starts + length_micros)
        return np.searchsorted(group_offsets + ts_ranks, group_offsets + end_ranks)

    return find_next_start
