"""Stream stored tables in place in ascending `seq` ranges, resuming at the exact position as the tables grow.

Rows above the `seq` high-water mark are split into ranges, and each range is written to a small manifest before it is
processed. Manifests are immutable, so a restarted job sees the same micro-batches even if its settings have changed.
Spark streams and checkpoints the manifests; each one is joined to its range of the stored table.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from time import sleep
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, percentile_approx, when

from clickweir.session import get_batch_bytes
from clickweir.sources.files import FileSystem
from clickweir.sources.tables import SCHEMAS, column_names, stream_files

_MIN_SEQ = -(1 << 63)


class OutOfOrderError(ValueError):
    """Raised when an order-dependent job receives rows at or below a `seq` it has already processed."""


class SeqRange(NamedTuple):
    """The `seq` range (`after`, `last`]. `rows` is an upper bound on the table's row count through `last`."""

    after: int = _MIN_SEQ
    last: int = _MIN_SEQ
    rows: int = 0


class Backlog:
    """An incremental reader for the tables in `paths`, keyed by name. Range manifests are stored in `folder`."""

    def __init__(self, spark: SparkSession, paths: dict[str, str], folder: str) -> None:
        self._spark = spark
        self._paths = paths
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._recorded = len(self._files.matching(f"{folder}/*.json"))
        latest = (
            json.loads(self._files.read_text(self._record))["ranges"]
            if self._recorded
            else {}
        )
        self._ranges = {table: SeqRange(*latest.get(table, ())) for table in paths}

    def increments(
        self, at_least: int = 1, max_files: int | None = None, every: int | None = None
    ) -> Iterator[list[DataFrame]]:
        """Yield one stream per table for each successive range. Process each increment before requesting the next.

        The last range recorded by a previous run is replayed first, in case that run did not finish it. New ranges
        cover about `get_batch_bytes` bytes or `max_files` files' worth of rows. If `every` is set, poll the tables
        indefinitely at that interval in seconds.
        """
        snapshots = self._look()
        if self._recorded:
            yield self._streams(snapshots)
        while True:
            num_required = max(
                snapshot.increments_needed(max_files) for snapshot in snapshots.values()
            )
            count = num_required and max(num_required, at_least)
            for upper_bounds in zip(
                *[snapshot.cuts(count) for snapshot in snapshots.values()]
            ):
                for (name, snapshot), last in zip(snapshots.items(), upper_bounds):
                    self._ranges[name] = SeqRange(
                        self._ranges[name].last, last, snapshot.total
                    )
                self._recorded += 1
                self._files.create_text(
                    self._record,
                    json.dumps({"increment": self._recorded, "ranges": self._ranges}),
                )
                yield self._streams(snapshots)
            if every is None:
                return
            sleep(every)
            snapshots = self._look()

    @property
    def _record(self) -> str:
        return f"{self._folder}/{self._recorded}.json"

    def _look(self) -> dict[str, "_Snapshot"]:
        return {
            name: _Snapshot.of(self._spark, name, path, self._ranges[name])
            for name, path in self._paths.items()
        }

    def _streams(self, tables: dict[str, "_Snapshot"]) -> list[DataFrame]:
        streams = []
        for name, snapshot in tables.items():
            after, last, _ = self._ranges[name]
            manifest_df = stream_files(
                self._spark, self._record, "json", "increment bigint"
            )
            df = snapshot.between(after, last).withColumn(
                "increment", when(col("seq") <= last, self._recorded)
            )
            streams.append(
                df.join(broadcast(manifest_df), "increment").select(
                    *column_names(SCHEMAS[name])
                )
            )
        return streams


@dataclass(frozen=True)
class _Snapshot:
    """A point-in-time view of a table, with its `total` row count and statistics for files that may still be read."""

    rows: DataFrame
    total: int
    files: list[Row]
    taken: int

    @classmethod
    def of(
        cls, spark: SparkSession, name: str, path: str, latest: SeqRange
    ) -> "_Snapshot":
        """Snapshot a table, reading only the footers of files before the `latest` range and only `seq` from the rest."""
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
        recent_df = df.filter(col("seq") > latest.after).select(
            "seq", "_metadata.file_path", "_metadata.file_size"
        )
        file_stats_df = recent_df.groupBy("file_path", "file_size").agg(
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
            F.count("*").alias("rows"),
            count_if(col("seq") > latest.last).alias("new_rows"),
        )
        file_stats = file_stats_df.collect()
        new_rows = sum(file.new_rows for file in file_stats)
        total_rows = df.count() if latest.rows else new_rows
        if total_rows - new_rows > latest.rows:
            raise OutOfOrderError(
                f"{path} has gained rows at or below seq {latest.last}, which had been applied"
            )
        return cls(df, total_rows, file_stats, latest.last)

    def increments_needed(self, max_files: int | None) -> int:
        new_bytes = sum(
            file.file_size * file.new_rows / file.rows for file in self.files
        )
        new_files = sum(file.new_rows > 0 for file in self.files)
        return math.ceil(
            new_files / max_files
            if max_files
            else new_bytes / get_batch_bytes(self.rows.sparkSession)
        )

    def cuts(self, count: int) -> list[int]:
        """Return the inclusive upper `seq` bounds that split the new rows into `count` roughly equal ranges."""
        max_seq = max([self.taken, *(file.last for file in self.files)])
        if count <= 1 or max_seq == self.taken:
            return [max_seq] * count
        quantiles = [i / count for i in range(1, count)]
        (split_points,) = (
            self.between(self.taken, max_seq)
            .select(percentile_approx("seq", quantiles))
            .first()
        )
        return [
            *(min(max(point, self.taken), max_seq) for point in split_points),
            max_seq,
        ]

    def between(self, after: int, last: int) -> DataFrame:
        """Return rows with `seq` in (`after`, `last`], scanning only the files that overlap the range."""
        paths = [
            file.file_path
            for file in self.files
            if file.last > after and file.first <= last
        ]
        return self.rows.filter(
            col("_metadata.file_path").isin(paths) & col("seq").between(after + 1, last)
        )
