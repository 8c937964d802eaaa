"""Data skew mitigation: distributing hot keys across multiple tasks.

`Slicing` and `Salting` detect hot keys from a small random sample. The sample only affects *partitioning*:
results are the same regardless of which hot keys and split points it selects.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from clickweir.session import get_parallelism, choose_num_partitions, get_int_setting

MIN_SLICE_ROWS_SETTING = "spark.clickweir.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 2_000
# Slices are hash-partitioned, so many are needed to balance the load across even a few tasks.
MIN_SLICES = 128
SLICES_PER_TASK = 2
SAMPLES_PER_SLICE = 32

SLICE = "_slice"
_SALT = "_salt"
_POSITION = "_position"

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return struct(
        _key_hash(keys).alias("key"),
        *[col(name).alias(f"by{i}") for i, name in enumerate(order_by)],
    )


def _sample_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> list[Row]:
    """Sample evenly spaced split points for each key that has more rows than fit in one slice.

    The sizes of the sample and the returned list scale with cluster parallelism, not with data volume.
    """
    spark = df.sparkSession
    min_slice_rows = get_int_setting(
        spark, MIN_SLICE_ROWS_SETTING, DEFAULT_MIN_SLICE_ROWS
    )
    row_count = df.count()
    if row_count <= min_slice_rows:
        return []
    slice_rows = max(
        min_slice_rows,
        row_count // max(MIN_SLICES, SLICES_PER_TASK * get_parallelism(spark)),
    )
    step = min(SAMPLES_PER_SLICE, slice_rows)
    sample_df = df.select(_position(keys, order_by).alias("at")).sample(
        step / slice_rows, seed=0
    )
    row_number = F.row_number().over(Window.partitionBy("at.key").orderBy("at"))
    split_points_df = sample_df.withColumn("place", row_number).filter(
        col("place") % step == 0
    )
    return split_points_df.select(
        "at.key", to_json("at", _MICROSECOND_TIMESTAMP_OPTIONS).alias("json")
    ).collect()


@dataclass(frozen=True)
class Slicing:
    """Range-partitions the rows of each hot key into ordered slices."""

    is_hot: Column
    position: Column
    cuts: Column
    cut_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Slicing | None":
        """Build the slicing for `df`, or return None if no key is hot."""
        split_points = _sample_split_points(df, keys, order_by)
        if not split_points:
            return None
        position = _position(keys, order_by)
        position_type = df.select(position).schema[0].dataType.simpleString()
        points_json = "[" + ",".join(point.json for point in split_points) + "]"
        sorted_points = sort_array(
            from_json(
                lit(points_json),
                f"array<{position_type}>",
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
        )
        is_hot = _key_hash(keys).isin({point.key for point in split_points})
        return cls(
            is_hot, position.cast(position_type), sorted_points, len(split_points)
        )

    def all(self, df: DataFrame) -> DataFrame:
        """Add `SLICE`, an index that increases with the sort order within a hot key and is null for other keys."""
        # Binary search over the split points. One projection per step keeps it within whole-stage codegen.
        sliced_df = df.withColumns(
            {_POSITION: self.position, SLICE: when(self.is_hot, 0)}
        )
        for bit in reversed(range(self.cut_count.bit_length())):
            stride = 1 << bit
            in_upper_half = get(self.cuts, col(SLICE) + (stride - 1)) <= col(_POSITION)
            sliced_df = sliced_df.withColumn(
                SLICE, col(SLICE) + when(in_upper_half, stride).otherwise(0)
            )
        return sliced_df.drop(_POSITION)

    def hot(self, df: DataFrame) -> DataFrame:
        """Return only the rows of hot keys, with their `SLICE`."""
        return self.all(df.filter(self.is_hot))


@dataclass(frozen=True)
class Salting:
    """Salted many-to-one joins on `keys` that distribute the large side's hot keys across multiple tasks."""

    keys: tuple[str, ...]
    hot: frozenset[int]
    salts: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Build the salting for joins whose large side is `df` or a subset of it."""
        splits_per_key = Counter(point.key for point in _sample_split_points(df, keys))
        return cls(
            tuple(keys),
            frozenset(splits_per_key),
            max(splits_per_key.values(), default=0) + 1,
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row's key has too many rows for a single task."""
        return _key_hash(self.keys).isin(set(self.hot))

    def join(
        self, large_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `large_df` to `lookup_df`, which has at most one row per key. `how` is inner or left.

        The salt is a hash of the row's content, so task retries send each row to the same partition.
        """
        return self._joined(self._spread(large_df), lookup_df, how)

    @contextmanager
    def repeated_joins(
        self, large_df: DataFrame
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that performs an inner `join` with `large_df` without reshuffling it.

        `large_df` is salted, partitioned and sorted once, then cached. It should be materialized, so Spark can recompute
        partitions after an executor loss. Materialize the results before the `with` block exits. The lookup side is
        co-partitioned for a shuffle hash join, so no join sorts it or sends either side through the driver.
        """
        spark = large_df.sparkSession
        join_keys = self._join_keys()
        num_partitions = max(
            choose_num_partitions(spark, large_df.count()),
            spark.sparkContext.defaultParallelism,
        )
        cached_df = (
            self._spread(large_df)
            .repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )

        def join(lookup_df: DataFrame) -> DataFrame:
            # Unsalted, `lookup_df` may already be partitioned by the keys, and Spark would reshuffle `large_df` to match.
            right_df = (
                lookup_df
                if self.hot
                else lookup_df.repartition(num_partitions, *join_keys)
            )
            return self._joined(cached_df, right_df.hint("shuffle_hash"), "inner")

        try:
            yield join
        finally:
            cached_df.unpersist()

    def _join_keys(self) -> list[str]:
        return [*self.keys, _SALT] if self.hot else list(self.keys)

    def _salts_of_key(self) -> Column:
        return when(self.is_hot, self.salts).otherwise(1)

    def _spread(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_SALT, pmod(F.hash(*df.columns), self._salts_of_key()))
            if self.hot
            else df
        )

    def _joined(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str
    ) -> DataFrame:
        if not self.hot:
            return salted_df.join(lookup_df, self._join_keys(), how)
        replicated_df = lookup_df.withColumn(
            _SALT, explode(sequence(lit(0), self._salts_of_key() - 1))
        )
        return salted_df.join(replicated_df, self._join_keys(), how).drop(_SALT)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    **values: Column | str,
) -> DataFrame:
    """Add a column for each entry in `values`, holding its `agg_func` (`F.sum`, `F.min` or `F.max`) per non-null key.

    A window would put a hot key in one task. So would a join with the grouped rows, because adaptive query
    execution cannot split a join that reads directly from an aggregation. Instead, rows are salted by a
    hash of their content, and only the per-salt subtotals are combined for each key.
    """
    salted_df = df.withColumn(
        _SALT, pmod(xxhash64(*df.columns), lit(get_parallelism(df.sparkSession)))
    )
    subtotals_df = salted_df.groupBy(*keys, _SALT).agg(
        *[agg_func(value).alias(name) for name, value in values.items()]
    )
    totals_df = subtotals_df.withColumns(
        {name: agg_func(name).over(Window.partitionBy(*keys)) for name in values}
    )
    return salted_df.join(totals_df, [*keys, _SALT]).select(*df.columns, *values)
