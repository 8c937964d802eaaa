"""Skew-resistant window functions over the full history of each key.

Regular keys use a plain window. A hot key is split into slices (see `skew`). The state each slice needs
from preceding slices is reduced to a few carryover rows, which are sorted ahead of the slice's own rows
and dropped afterwards. The bulk of the data is shuffled once either way.

These operators eagerly run actions on their input, so pass a DataFrame that is cheap to recompute:
a scan, a cached batch or a materialized table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from clickweir.functions.time import add_seconds
from clickweir.operators.skew import SLICE, Slicing

_IS_CARRYOVER = "_borrowed"
_VALUE = "_value"


def with_lag_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Add `previous_1` to `previous_<depth>`: structs of `columns` from the key's preceding rows.

    `order_by` must be unique within a key. A struct is null where the key has no such row.
    """

    def add_lag_columns(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return input_df.withColumns(
            {
                f"previous_{offset}": lag(struct(*columns), offset).over(window)
                for offset in range(1, depth + 1)
            }
        )

    slicing = Slicing.of(df, keys, order_by)
    if slicing is None:
        return add_lag_columns(df, keys)

    desc_window = Window.partitionBy(*keys, SLICE).orderBy(*map(desc, order_by))
    tail_df = (
        slicing.hot(df)
        .withColumn(_VALUE, row_number().over(desc_window))
        .filter(col(_VALUE) <= depth)
    )
    # Carry each tail row forward up to the slice in which `depth` later rows have superseded it.
    key_window = Window.partitionBy(*keys)
    last_slice = coalesce(
        lead(SLICE, depth).over(key_window.orderBy(*order_by)),
        F.max(SLICE).over(key_window),
    )
    carryover_df = (
        tail_df.withColumn(_VALUE, last_slice)
        .filter(col(_VALUE) > col(SLICE))
        .withColumn(SLICE, explode(sequence(col(SLICE) + 1, col(_VALUE))))
        .drop(_VALUE)
    )
    return _drop_carryover_rows(
        add_lag_columns(
            _with_carryover_rows(slicing.all(df), carryover_df), [*keys, SLICE]
        )
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    include_current: bool = True,
    reverse: bool = False,
) -> DataFrame:
    """Add `output_col`: the running `agg_func` (`F.sum`, `F.min` or `F.max`) of `value` for each key.

    With `reverse`, rows are processed in descending order. `keys` may be empty for a global running aggregate.
    """
    direction = desc if reverse else asc

    def build_running_agg(
        partition_cols: Sequence[str], sort_cols: Sequence[Column], inclusive: bool
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )
        return agg_func(_VALUE).over(window)

    sort_order = [direction(column) for column in order_by]
    slicing = Slicing.of(df, keys, order_by)
    values_df = df.withColumn(_VALUE, value)
    if slicing is None:
        return values_df.withColumn(
            output_col, build_running_agg(keys, sort_order, include_current)
        ).drop(_VALUE)

    slice_totals_df = (
        slicing.hot(values_df).groupBy(*keys, SLICE).agg(agg_func(_VALUE).alias(_VALUE))
    )
    carryover_df = slice_totals_df.withColumn(
        _VALUE, build_running_agg(keys, [direction(SLICE)], inclusive=False)
    )
    running_agg = build_running_agg(
        [*keys, SLICE], [desc(_IS_CARRYOVER), *sort_order], include_current
    )
    return _drop_carryover_rows(
        _with_carryover_rows(slicing.all(values_df), carryover_df).withColumn(
            output_col, running_agg
        )
    ).drop(_VALUE)


def as_of_join(
    events: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    forward: bool = False,
) -> DataFrame:
    """As-of join: add `match`, the key's latest candidate at or up to `tolerance` seconds before each event.

    With `forward`, match the earliest candidate at or up to `tolerance` seconds after the event. Both sides
    need `ts` and `seq`, the tiebreaker. `match` is a struct of the candidate's non-key columns, or null if
    none matches. The sides are unioned and sorted, which avoids generating event-candidate pairs.
    """
    payload = struct(
        "ts",
        "seq",
        *[name for name in candidates.columns if name not in {*keys, "ts", "seq"}],
    )
    event_side = 0 if forward else 1
    right_df = candidates.select(
        *keys, "ts", "seq", lit(1 - event_side).alias("_side"), payload.alias("_offer")
    )
    union_df = events.withColumn("_side", lit(event_side)).unionByName(
        right_df, allowMissingColumns=True
    )
    agg_func = F.min if forward else F.max
    matched_df = with_running_aggregate(
        union_df,
        keys,
        ["ts", "_side", "seq"],
        "match",
        agg_func,
        col("_offer"),
        reverse=forward,
    )
    within_tolerance = col("match.ts").between(
        add_seconds("ts", -tolerance), add_seconds("ts", tolerance)
    )
    match = when(within_tolerance, col("match")).alias("match")
    return matched_df.filter(col("_side") == event_side).select(*events.columns, match)


def _with_carryover_rows(sliced_df: DataFrame, carryover_df: DataFrame) -> DataFrame:
    flagged_df = sliced_df.withColumn(_IS_CARRYOVER, lit(False))
    return flagged_df.unionByName(
        carryover_df.withColumn(_IS_CARRYOVER, lit(True)), allowMissingColumns=True
    )


def _drop_carryover_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col(_IS_CARRYOVER)).drop(_IS_CARRYOVER, SLICE)
