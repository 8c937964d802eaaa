"""Sliding windows whose cost does not depend on how much they overlap.

A one-hour window that slides every five seconds puts each event in 720 windows, and `F.window` duplicates
the row for each one. This module indexes the windows instead and uses three representations:

* a *span* `(keys, first, last, cnt)` contributes `cnt` events to windows `first` through `last`;
* a *run* has the same schema, but a key's runs do not overlap, so `cnt` is its total count in those windows;
* only the final result is exploded to one row per window.

Spans are aggregated before their first shuffle, which leaves at most one row per key and slide,
even for hot keys. All later steps are partitioned by key and time block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log2,
    map_from_entries,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
)

from clickweir.functions.time import period_index
from clickweir.operators.ranking import top_n
from clickweir.operators.stacking import union_by_name
from clickweir.session import is_large, materialize, get_parallelism

# Windows per block. Unbounded runs are first computed per (key, block) pair, each within a single task.
BLOCK_WINDOWS = 1 << 14

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open windows of `size` seconds that end at every multiple of `slide` epoch seconds."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if self.slide <= 0 or self.size <= 0 or self.size % self.slide:
            raise ValueError(
                f"the slide ({self.slide}) must be positive and divide the size ({self.size})"
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size // self.slide

    def first(self, ts: Column | str) -> Column:
        """Return the index of the first window that contains `ts`."""
        return period_index(ts, self.slide)

    def last(self, ts: Column | str) -> Column:
        """Return the index of the last window that contains `ts`."""
        return self.first(ts) + (self.overlap - 1)

    def end(self, index: Column) -> Column:
        """Return the exclusive end timestamp of the window at `index`."""
        return timestamp_seconds((index + 1) * self.slide)

    def first_open(self, max_event_ts: Column | str, grace_seconds: int) -> Column:
        """Return the index of the first window ending after the watermark `max_event_ts - grace_seconds` (null if null)."""
        return floor((unix_seconds(max_event_ts) - grace_seconds) / self.slide)


def event_spans(
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    grace_seconds: int | None = None,
) -> DataFrame:
    """Build spans that count each event in the windows that contain its `ts`.

    With `grace_seconds`, events need a `newest_ts` and are excluded from windows that ended at least that long before it.
    """
    first_window = windows.first("ts")
    if grace_seconds is not None:
        first_window = greatest(
            first_window, windows.first_open("newest_ts", grace_seconds)
        )
    spans = events.select(
        *keys,
        first_window.alias("first"),
        windows.last("ts").alias("last"),
        lit(1).alias("cnt"),
    )
    return spans if grace_seconds is None else spans.filter(col("first") <= col("last"))


def distinct_spans(
    events: DataFrame, keys: Sequence[str], distinct_col: str, windows: SlidingWindows
) -> DataFrame:
    """Build spans that count each value of `distinct_col` once in every window where it has an event.

    Within a block of `overlap` windows, a value's events from the previous block cover a prefix and those
    from the current block cover a suffix. One minimum and one maximum per value and block describe both.
    """
    block_size = windows.overlap
    block_index = floor(windows.first("ts") / block_size)
    null_index = lit(None).cast("bigint")
    block_bounds = array(
        struct(
            block_index.alias("block"),
            windows.first("ts").alias("since"),
            null_index.alias("until"),
        ),
        struct(
            (block_index + 1).alias("block"),
            null_index.alias("since"),
            windows.last("ts").alias("until"),
        ),
    )
    bounds_df = (
        events.select(*keys, distinct_col, inline(block_bounds))
        .groupBy(*keys, distinct_col, "block")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    block_start = col("block") * block_size
    suffix_start = when(col("since").isNotNull(), greatest("since", col("until") + 1))
    block_spans = array(
        _span(block_start, col("until")),
        _span(suffix_start, block_start + (block_size - 1)),
    )
    return bounds_df.select(*keys, inline(block_spans), lit(1).alias("cnt")).filter(
        col("first") <= col("last")
    )


def add_up(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate spans with the same key and window range. All other columns are summed as counts."""
    count_cols = _count_columns(spans, keys)
    return spans.groupBy(*keys, "first", "last").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def combine_spans(keys: Sequence[str], **spans: DataFrame) -> DataFrame:
    """Union several span DataFrames, with one count column named after each keyword argument."""
    dfs = [
        df.select(*keys, "first", "last", col("cnt").alias(name))
        for name, df in spans.items()
    ]
    return union_by_name(dfs).fillna(0, list(spans))


def split_spans(spans: DataFrame, block_size: int) -> DataFrame:
    """Split spans at block boundaries, which fall on multiples of `block_size` windows."""
    block_start = col("_block") * block_size
    block_indices = sequence(
        _block_index("first", block_size), _block_index("last", block_size)
    )
    return (
        spans.withColumn("_block", explode(block_indices))
        .withColumns(
            {
                "first": greatest("first", block_start),
                "last": least("last", block_start + (block_size - 1)),
            }
        )
        .drop("_block")
    )


def spans_to_runs(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Convert spans aggregated by `add_up` into runs.

    Runs are split every `overlap` windows, so adjacent runs may have equal counts.
    """
    count_cols = _count_columns(spans, keys)
    block_keys = [*keys, "_block"]
    split_df = split_spans(spans, windows.overlap).withColumn(
        "_block", _block_index("first", windows.overlap)
    )
    # An explicit partition count stops AQE from coalescing small partitions that are about to be exploded.
    partitioned_df = split_df.repartition(
        get_parallelism(spans.sparkSession), *block_keys
    )
    return _accumulate_deltas(
        _spans_to_deltas(partitioned_df, block_keys, count_cols), block_keys, count_cols
    ).drop("_block")


def spans_to_maximal_runs(
    spans: DataFrame, keys: Sequence[str], block_size: int = BLOCK_WINDOWS
) -> DataFrame:
    """Convert spans into runs that end only where the key's count changes."""
    block_keys = [*keys, "_block"]
    split_df = split_spans(spans, block_size).withColumn(
        "_block", _block_index("first", block_size)
    )
    deltas_df = (
        _spans_to_deltas(split_df, block_keys, ["cnt"])
        .groupBy(*block_keys, "at")
        .agg(F.sum("cnt").alias("cnt"))
    )
    runs = _accumulate_deltas(
        deltas_df.filter(col("cnt") != 0), block_keys, ["cnt"]
    ).drop("_block")
    return _merge_runs_across_blocks(runs, [*keys, "cnt"], block_size, {})


def find_window_streaks(
    df: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    block_size: int = BLOCK_WINDOWS,
    **aggregations: Aggregate,
) -> DataFrame:
    """Return `(keys, first, last)` for each streak of consecutive windows in which a key appears in `df`.

    `df` must have one row per key and `window_end`. `aggregations` maps extra columns to `F.min`, `F.max` or `F.sum`.
    """
    window_index = windows.first("window_end") - 1
    indexed_df = df.select(
        *keys, window_index.alias("first"), window_index.alias("last"), *aggregations
    )
    runs = _merge_adjacent_runs(
        indexed_df.withColumn("_block", _block_index("first", block_size)),
        [*keys, "_block"],
        aggregations,
    )
    return _merge_runs_across_blocks(
        runs.drop("_block"), keys, block_size, aggregations
    )


def explode_windows(runs: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode runs to one row per window, identified by `window_end`."""
    other_cols = [name for name in runs.columns if name not in ("first", "last")]
    exploded_df = runs.select(
        explode(sequence("first", "last")).alias("_number"), *other_cols
    )
    return exploded_df.select(
        windows.end(col("_number")).alias("window_end"), *other_cols
    )


def sliding_counts(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Return one row per window and key with a positive count."""
    return explode_windows(spans_to_runs(add_up(spans, keys), keys, windows), windows)


def sliding_top_n(
    spans: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Return the `n` non-null keys with the highest `cnt` in each window, breaking ties by lowest key."""
    candidate_spans = add_up(prefilter_top_n(spans, key, windows, n), [key])
    return top_n_from_runs(
        spans_to_runs(candidate_spans, [key], windows), key, windows, n
    )


def top_n_from_runs(
    runs: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Compute `sliding_top_n` from counts that are already runs.

    The runs are split into aligned power-of-two cells and ranked once per cell. That leaves only a few
    candidates per window to explode, even if all keys have similar counts and none could be pruned.
    """
    order_by = [desc("cnt"), key]
    candidates_df = top_n(
        _split_into_aligned_cells(runs), ["first", "last"], order_by, n
    ).drop("rank")
    return top_n(
        explode_windows(candidates_df, windows), ["window_end"], order_by, n
    ).select("window_end", "rank", key, "cnt")


def prefilter_top_n(
    spans: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Prune the long tail of large input before any sort, preserving the top `n`. Pruning costs an extra read."""
    return prune_spans(spans, key, windows, n) if is_large(spans) else spans


def prune_spans(
    spans: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Drop a key's spans from blocks in which it provably cannot reach the top `n`.

    Blocks are half an overlap long. Spans that cover a whole block count in all its windows, so the
    `n`-th highest key total over those spans is the block's threshold. Each span is bucketed by the first
    block that starts inside or after it, and extends no further than the two adjacent blocks. A key can
    therefore meet a block's threshold only if one of three buckets holds at least a third of it.
    """
    block_size = (windows.overlap + 1) // 2
    bucket = ceil(col("first") / block_size)
    covering_count = when(
        col("last") >= (bucket + 1) * block_size - 1, col("cnt")
    ).otherwise(0)
    bucket_counts_df = (
        spans.filter(bucket.isNotNull())
        .groupBy(key, bucket.alias("_block"))
        .agg(
            F.sum(covering_count).alias("covering"),
            F.sum(col("cnt") - covering_count).alias("partial"),
        )
    )
    nearby_block = explode(
        array(*[col("_block") + offset for offset in (-1, 0, 1)])
    ).alias("_block")

    # Both uses of `bucket_counts_df` read the same rows and columns, so Spark computes it once.
    thresholds_df = (
        top_n(bucket_counts_df, ["_block"], [desc("covering"), "partial"], n)
        .filter(col("rank") == n)
        .select(struct("_block", "covering").alias("bar"), nearby_block)
        .groupBy("_block")
        .agg(map_from_entries(collect_list("bar")).alias("nearby_bars"))
    )
    threshold = coalesce(try_element_at("nearby_bars", "_block"), lit(0))
    candidates_df = (
        bucket_counts_df.join(thresholds_df, "_block", "left")
        .select(
            key,
            (col("covering") + col("partial")).alias("filed"),
            "nearby_bars",
            nearby_block,
        )
        .filter(col("filed") * 3 >= threshold)
        .select(key, "_block")
    )
    # Materializing gives the candidates a known size, so Spark can broadcast them if small and avoid shuffling the spans.
    split_df = split_spans(spans, block_size).withColumn(
        "_block", _block_index("first", block_size)
    )
    return split_df.join(
        materialize(candidates_df, "contenders"), [key, "_block"], "left_semi"
    ).drop("_block")


def _block_index(index_col: str, block_size: int) -> Column:
    return floor(col(index_col) / block_size)


def _span(first: Column, last: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"))


def _count_columns(spans: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in spans.columns if name not in {*keys, "first", "last"}]


def _spans_to_deltas(
    spans: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    increment = struct(col("first").alias("at"), *count_cols)
    decrement = struct(
        (col("last") + 1).alias("at"),
        *[(-col(name)).alias(name) for name in count_cols],
    )
    return spans.select(*group_cols, inline(array(increment, decrement)))


def _accumulate_deltas(
    deltas_df: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*group_cols).orderBy("at")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    runs = deltas_df.select(
        *group_cols,
        col("at").alias("first"),
        (lead("at").over(ordered_window) - 1).alias("last"),
        *[F.sum(name).over(running_window).alias(name) for name in count_cols],
    )
    return runs.filter(
        (col("first") <= col("last")) & (greatest(lit(0), *count_cols) > 0)
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], aggregations: dict[str, Aggregate]
) -> DataFrame:
    """Merge a key's adjacent runs (gaps and islands), grouping by the number of missing windows before each run."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    island_id = col("last") - F.sum(col("last") - col("first") + 1).over(running_window)
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {"first": F.min, "last": F.max, **aggregations}.items()
    ]
    return (
        runs.withColumn("_missing", island_id)
        .groupBy(*keys, "_missing")
        .agg(*agg_exprs)
        .drop("_missing")
    )


def _merge_runs_across_blocks(
    runs: DataFrame,
    keys: Sequence[str],
    block_size: int,
    aggregations: dict[str, Aggregate],
) -> DataFrame:
    """Merge runs split at block boundaries. Only boundary runs are shuffled, at most two per key and block."""
    at_boundary = (col("first") % block_size == 0) | (
        (col("last") + 1) % block_size == 0
    )
    return runs.filter(~at_boundary).unionByName(
        _merge_adjacent_runs(runs.filter(at_boundary), keys, aggregations)
    )


def _split_into_aligned_cells(runs: DataFrame) -> DataFrame:
    """Split each run into the fewest dyadic intervals: cells of power-of-two length, aligned to that length.

    Among the cells of a given length that fit in a run, only the outermost two can lack the sibling needed
    to merge into a longer cell.
    """
    levels = sequence(lit(0), ceil(log2(col("last") - col("first") + 1)).cast("int"))
    cell_size = call_function("shiftleft", lit(1).cast("bigint"), col("_level"))
    low = ceil(col("first") / cell_size)
    high = floor((col("last") + 1) / cell_size)
    is_left = col("_left")
    cell_index = when(is_left, low).otherwise(high - 1)
    return (
        runs.withColumn("_level", explode(levels))
        .withColumn("_left", explode(lit([True, False])))
        .filter((low < high) & (when(is_left, low).otherwise(high) % 2 != 0))
        .withColumns(
            {"first": cell_index * cell_size, "last": (cell_index + 1) * cell_size - 1}
        )
        .drop("_level", "_left")
    )
