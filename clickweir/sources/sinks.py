"""Idempotent sinks: a rerun overwrites only its own previous output."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit, timestamp_seconds

from clickweir.functions.time import DAY, window_last_second, utc_day
from clickweir.session import new_shared_path, materialize
from clickweir.sources.files import FileSystem

PREVIEW_ROWS = 20

_EPOCH = date(1970, 1, 1)


def replace_partitions(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    regroup: bool = True,
    order: Sequence[str] = (),
) -> None:
    """Overwrite only the table partitions present in `rows`, sorting each file by `order`.

    `regroup` rebalances the data so a small partition gets one file while a large one still spans many tasks.
    Disable it to skip the shuffle when each task already covers few partitions, as with a log in arrival order.
    """
    output_df = rows.hint("rebalance", *partition_by) if regroup else rows
    _build_dynamic_overwrite_writer(
        output_df.sortWithinPartitions(*partition_by, *order) if order else output_df,
        *partition_by,
    ).parquet(path)


def overwrite_owned_partitions(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    owned: Iterable[str],
    regroup: bool = True,
) -> None:
    """Run `replace_partitions`, then truncate partitions that match a glob in `owned` but received no rows."""
    fs = FileSystem(rows.sparkSession, path)
    partition_dirs = [
        directory for pattern in owned for directory in fs.matching(f"{path}/{pattern}")
    ]
    files_by_dir = {
        directory: fs.matching(f"{directory}/*") for directory in partition_dirs
    }
    replace_partitions(rows, path, *partition_by, regroup=regroup)
    for directory, previous_files in files_by_dir.items():
        if previous_files == fs.matching(f"{directory}/*"):
            rows.drop(*partition_by).limit(0).write.mode("overwrite").parquet(directory)


def format_partition_dir(spark: SparkSession, column: str, value: str) -> str:
    """Return a partition's directory name, using Spark's escaping rules."""
    catalog = spark._jvm.org.apache.spark.sql.catalyst.catalog
    return catalog.ExternalCatalogUtils.getPartitionPathString(column, value)


@dataclass(frozen=True)
class Days:
    """An inclusive range of UTC dates from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def parse(cls, text: str) -> "Days":
        """Parse a single date (`2024-03-01`) or a range (`2024-03-01..2024-03-07`)."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        )

    def seconds(self, lookback_seconds: int = 0) -> tuple[int, int]:
        """Return the range as `[start, end)` in epoch seconds, with the start moved back by `lookback_seconds`."""
        return (self.first - _EPOCH).days * DAY - lookback_seconds, (
            (self.last - _EPOCH).days + 1
        ) * DAY

    def hold(self, ts: Column, lookback_seconds: int = 0) -> Column:
        """Return whether `ts` is in this range or the `lookback_seconds` before it. Supports predicate pushdown."""
        start, end = (
            timestamp_seconds(lit(second)) for second in self.seconds(lookback_seconds)
        )
        return (ts >= start) & (ts < end)


def filter_by_days(
    events: DataFrame, days: Days | None, lookback_seconds: int = 0
) -> DataFrame:
    """Filter events to `days` and the preceding `lookback_seconds`. Return all events if `days` is None.

    If the input is partitioned by `event_day`, the other days' partitions are pruned.
    """
    if not days:
        return events
    if "event_day" in events.columns:
        events = events.filter(
            col("event_day").between(
                days.first + timedelta(days=-lookback_seconds // DAY), days.last
            )
        )
    return events.filter(days.hold(col("ts"), lookback_seconds))


def overwrite_day_partitions(
    rows: DataFrame, output: str, days: Days | None, regroup: bool = True
) -> None:
    """Overwrite the `event_day` partitions present in `rows` and truncate the remaining ones in `days`."""
    overwrite_owned_partitions(
        rows,
        output,
        "event_day",
        owned=[f"event_day={day}" for day in days or ()],
        regroup=regroup,
    )


def write_by_day(
    rows: DataFrame,
    output: str | None,
    ts: Column,
    days: Days | None = None,
    regroup: bool = True,
) -> DataFrame:
    """Write `rows` to a table partitioned by the UTC day of `ts`, and return the table's rows for `days`.

    Without `days`, only partitions that receive rows are overwritten. With `days`, exactly that range is
    overwritten: rows outside it are dropped, and partitions that no longer have rows are truncated. `output`
    defaults to a new path in the shared directory.
    """
    spark = rows.sparkSession
    output = output or new_shared_path(spark, "table")
    in_range = days.hold(ts) if days else lit(True)
    with_day = rows.filter(in_range).withColumn("event_day", utc_day(ts))
    overwrite_day_partitions(with_day, output, days, regroup)
    table = spark.read.schema(with_day.schema).parquet(output)
    return (
        table.filter(col("event_day").between(days.first, days.last)) if days else table
    ).select(*rows.columns)


def write_text_by_day(
    rows: DataFrame, path: str, text_col: str, ts: Column, order: str
) -> None:
    """Write `text_col` as UTF-8 lines, partitioned by the UTC day of `ts`.

    Reading a day's files in name order yields lines sorted by `order`. A rerun overwrites the days it has rows for.
    """
    with_day = rows.withColumn("event_day", utc_day(ts))
    sorted_df = with_day.repartitionByRange("event_day", order).sortWithinPartitions(
        "event_day", order
    )
    replace_text(sorted_df.select(text_col, "event_day"), path, "event_day")


def replace_text(rows: DataFrame, path: str, partition_by: str) -> None:
    """Write the single non-partition column as UTF-8 lines, overwriting the partitions present in `rows`."""
    _build_dynamic_overwrite_writer(rows, partition_by).text(path)


def write_leaderboards(leaderboards: DataFrame, output: str | None) -> DataFrame:
    """Write `(window_end, board)` rows as time-ordered text, by default to the shared directory, and return them."""
    materialized = materialize(leaderboards, "boards")
    write_text_by_day(
        materialized,
        output or new_shared_path(leaderboards.sparkSession, "text"),
        "board",
        window_last_second(),
        "window_end",
    )
    return materialized


def preview(rows: DataFrame, label: str) -> None:
    """Print the first rows as a labeled table, with a notice if more rows exist."""
    rows.select(lit(label).alias("output"), "*").show(PREVIEW_ROWS, truncate=False)


def print_rows(rows: DataFrame, label: str) -> None:
    """Print one line per row, formatted as `label> name=value ...`."""
    fields = [
        format_string(f"{name}=%s", col(name).cast("string")) for name in rows.columns
    ]
    print_lines(rows.select(concat_ws(" ", lit(f"{label}>"), *fields)))


def print_lines(lines: DataFrame) -> None:
    """Print each value of a single-column DataFrame in order, fetching one partition at a time."""
    for (line,) in lines.toLocalIterator():
        print(line)


def _build_dynamic_overwrite_writer(
    rows: DataFrame, *partition_by: str
) -> DataFrameWriter:
    return (
        rows.write.partitionBy(*partition_by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
