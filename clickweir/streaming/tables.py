"""Parquet tables with exactly-once micro-batch writes.

All table types store their files under `part=<partition>/batch=<micro-batch>`. A micro-batch writes only under
its own batch ID and reads state only from lower IDs. When Spark retries a batch after a failure, it
therefore sees the same state and overwrites any output of the failed attempt.

A batch lists and reads only the partitions that it affects, so old periods cost nothing until a late
event needs them. To adopt a table format that supports `MERGE`, replace this module.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, when

from clickweir.sources.files import FileSystem
from clickweir.sources.sinks import replace_partitions
from clickweir.sources.tables import column_names, create_empty_df

# Up to this many partitions, writing one file per task and partition is cheaper than a shuffle.
SMALL_PARTITION_COUNT = 12
# Up to this many keys are pushed down to the Parquet reader, which skips pages that cannot contain them.
FEW_KEYS = 200
# When a log has this many segments at one level, the next micro-batch compacts them into its own segment.
FOLDERS_PER_LEVEL = 12


class BatchTable:
    """Base table. `partition` maps a row to an integer, such as an hour or day; the default is a single partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = column_names(schema)
        self.partition = lit(0) if partition is None else partition
        self._files = FileSystem(spark, path)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of `df` in ascending order."""
        return sorted(
            row.part
            for row in df.select(self.partition.alias("part")).distinct().collect()
        )

    def partitions(self) -> list[int]:
        """List the partitions that have been written."""
        return sorted(
            int(path.rpartition("=")[2])
            for path in self._files.matching(f"{self.path}/part=*")
        )

    def superseded(self) -> list[str]:
        """List the obsolete directories that are no longer read."""
        return []

    def _names(self, partitions: Collection[int] | None) -> dict[int, list[str]]:
        """Map each partition to the `batch=` values of its directories."""
        if partitions is not None and not partitions:
            return {}
        names_by_part = defaultdict(list)
        part_glob = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        for path in self._files.matching(f"{self.path}/part={part_glob}/batch=*"):
            part, name = (
                component.partition("=")[2] for component in path.split("/")[-2:]
            )
            names_by_part[int(part)].append(name)
        return names_by_part

    def _folder(self, part: int, batch: object) -> str:
        return f"{self.path}/part={part}/batch={batch}"

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        batch: int | Column,
        partitions: Collection[int],
        order: Sequence[str] = (),
    ) -> None:
        output_df = (
            df.select(*self.columns)
            .withColumn("part", self.partition)
            .withColumn("batch", lit(batch))
        )
        replace_partitions(
            output_df,
            self.path,
            "part",
            "batch",
            regroup=len(partitions) > SMALL_PARTITION_COUNT,
            order=order,
        )


class AppendTable(BatchTable):
    """Append-only results that no micro-batch reads back. Any Parquet reader can read the directory."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's rows."""
        self._write(df, batch_id, [0])

    def read(self) -> DataFrame:
        """Read all rows. Spark lists the directories itself, in parallel if there are many."""
        return self._load([self.path] if self._files.exists(self.path) else []).select(
            *self.columns
        )


class VersionedTable(BatchTable):
    """A copy-on-write table: each batch writes a complete new version of every partition it changes.

    The previous version is retained for batch retries and active readers. Older versions are deleted
    if this run wrote them. `merge` and `upsert` scan their input twice, so cache it if it is expensive to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition)
        self._written: set[tuple[int, int]] = set()

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read `partitions` as of the start of batch `before`. Defaults to the latest version of all partitions."""
        batches = self._batches(partitions, before)
        return self._load([self._folder(part, batches[part][-1]) for part in batches])

    def replace(
        self, df: DataFrame, batch_id: int, partitions: Collection[int] = (0,)
    ) -> None:
        """Overwrite `partitions` with `df`. Every row must belong to one of those partitions."""
        if not partitions:
            return
        self._write(df, batch_id, partitions)
        versions = self._batches(partitions, batch_id + 1)
        for part in partitions:
            batches = versions.get(part, [])
            if batch_id not in batches:
                self._files.make_folder(self._folder(part, batch_id))
            self._written.add((part, batch_id))
            for superseded in [batch for batch in batches if batch < batch_id][:-1]:
                if (part, superseded) in self._written:
                    self._written.remove((part, superseded))
                    self._files.remove(self._folder(part, superseded))

    def superseded(self) -> list[str]:
        """List the directories of obsolete versions: all but the latest two of each partition."""
        versions = self._batches(None, None)
        return [
            self._folder(part, batch)
            for part in sorted(versions)
            for batch in versions[part][:-2]
        ]

    def merge(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> list[int]:
        """Merge `df` with the existing rows of its partitions using `combine`, and return those partitions."""
        new_df = df.select(*self.columns)
        partitions = self.partitions_of(new_df)
        self.replace(
            combine(new_df.unionByName(self.read(partitions, before=batch_id))),
            batch_id,
            partitions,
        )
        return partitions

    def upsert(self, df: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """Insert the rows of `df`, replacing existing rows that match on non-null `keys`."""
        new_df = df.select(*self.columns)
        partitions = self.partitions_of(new_df)
        unchanged_df = self.read(partitions, before=batch_id).join(
            new_df, list(keys), "left_anti"
        )
        self.replace(new_df.unionByName(unchanged_df), batch_id, partitions)

    def _batches(
        self, partitions: Collection[int] | None, before: int | None
    ) -> dict[int, list[int]]:
        """Map each partition to its batch IDs in ascending order."""
        batch_ids = {
            part: sorted(map(int, names))
            for part, names in self._names(partitions).items()
        }
        visible_ids = {
            part: [n for n in batch_ids[part] if before is None or n < before]
            for part in batch_ids
        }
        return {part: batches for part, batches in visible_ids.items() if batches}


class _LogSegment(NamedTuple):
    """The range of micro-batches in one log directory. Each level compacts several segments of the level below."""

    last: int
    first: int
    level: int

    def __str__(self) -> str:
        return "_".join(map(str, self))


class LogTable(BatchTable):
    """An append-only log whose segment count grows logarithmically with the number of batches.

    A micro-batch periodically compacts the latest segments into its own, optionally aggregating rows with `combine`.
    The replaced segments are deleted if this run wrote them. Files are sorted by `order`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        order: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        super().__init__(spark, path, schema, partition)
        self._order = order
        self._combine = combine
        self._written: set[str] = set()

    def append(
        self, df: DataFrame, batch_id: int, partitions: Collection[int] = (0,)
    ) -> None:
        """Append a micro-batch's rows, all of which must belong to `partitions`."""
        if not partitions:
            return
        for path in self._written.intersection(
            self._folded(partitions, before=batch_id)
        ):
            self._files.remove(path)
            self._written.remove(path)

        new_segment = _LogSegment(batch_id, batch_id, 0)
        targets = dict.fromkeys(partitions, new_segment)
        batch_col = lit(str(new_segment))
        compaction_paths = []
        older_segments = []
        for part, live in self._live(partitions, before=batch_id).items():
            while [segment.level for segment in live[-FOLDERS_PER_LEVEL:]] == [
                targets[part].level
            ] * FOLDERS_PER_LEVEL:
                live, to_compact = live[:-FOLDERS_PER_LEVEL], live[-FOLDERS_PER_LEVEL:]
                compaction_paths += [
                    self._folder(part, segment) for segment in to_compact
                ]
                targets[part] = _LogSegment(
                    batch_id, to_compact[0].first, to_compact[0].level + 1
                )
                batch_col = when(col("part") == part, str(targets[part])).otherwise(
                    batch_col
                )
            older_segments += live

        if compaction_paths:
            df = self._fold(
                df.select(*self.columns).unionByName(self._load(compaction_paths)),
                is_oldest=not older_segments,
            )
        self._write(df, batch_col, partitions, self._order)
        for part, target in targets.items():
            self._written.add(self._folder(part, target))
            if target.level:
                self._files.make_folder(self._folder(part, target))

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read `partitions` as of the start of batch `before`. Defaults to the current rows of all partitions."""
        paths = self.folders(partitions, before)
        return self._content(self._load(paths), len(paths))

    def lookup(
        self,
        keys: DataFrame,
        partitions: Collection[int] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Return the rows of `read` that match a non-null value in the single-column DataFrame `keys`."""
        paths, (key,) = self.folders(partitions, before), keys.columns
        key_values = (
            [value for (value,) in keys.distinct().take(FEW_KEYS + 1)] if paths else []
        )
        stored_df = self._load(paths)
        matched_df = (
            stored_df.filter(col(key).isin(key_values))
            if len(key_values) <= FEW_KEYS
            else stored_df.join(keys, key, "left_semi")
        )
        return self._content(matched_df.select(*self.columns), len(paths))

    def folders(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> list[str]:
        """List the segment directories that `read` scans."""
        live = self._live(partitions, before)
        return [self._folder(part, segment) for part in live for segment in live[part]]

    def superseded(self) -> list[str]:
        """List the directories replaced by compaction, except by the latest micro-batch, which may still be retried."""
        return self._folded(
            None,
            before=max(
                (live[-1].last for live in self._live(None, None).values()), default=0
            ),
        )

    def _fold(self, df: DataFrame, is_oldest: bool) -> DataFrame:
        return self._combine(df)

    def _content(self, df: DataFrame, num_segments: int) -> DataFrame:
        return df

    def _stretches(
        self, partitions: Collection[int] | None, before: int | None
    ) -> dict[int, list[_LogSegment]]:
        segments_by_part = {}
        for part, names in self._names(partitions).items():
            segments = sorted(_LogSegment(*map(int, name.split("_"))) for name in names)
            segments_by_part[part] = [
                segment
                for segment in segments
                if before is None or segment.last < before
            ]
        return segments_by_part

    def _live(
        self, partitions: Collection[int] | None, before: int | None
    ) -> dict[int, list[_LogSegment]]:
        return {
            part: _get_live_segments(segments)
            for part, segments in self._stretches(partitions, before).items()
        }

    def _folded(self, partitions: Collection[int] | None, before: int) -> list[str]:
        return [
            self._folder(part, segment)
            for part, segments in self._stretches(partitions, before).items()
            for segment in sorted(
                set(segments).difference(_get_live_segments(segments))
            )
        ]


def _get_live_segments(segments: list[_LogSegment]) -> list[_LogSegment]:
    """Return the segments that have not been compacted into a later one. The input must be in ascending order."""
    live = []
    for segment in segments:
        live = [*(earlier for earlier in live if earlier.last < segment.first), segment]
    return live


class KeyedTable(LogTable):
    """A merge-on-read table that is upserted by `keys`. A micro-batch writes only the keys that it changes.

    A key's rows come from the latest batch that wrote it. Deletes are stored as tombstones that mask older rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, _batch bigint, _deleted boolean", order=keys
        )
        self._keys = keys
        self._visible = column_names(schema)

    def upsert(
        self, df: DataFrame, batch_id: int, instead_of: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in `df`, and delete the existing rows for the keys in `instead_of`."""
        changes = df.select(*self._visible, lit(False).alias("_deleted"))
        if instead_of is not None:
            tombstones = instead_of.select(*self._keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(
            changes.withColumn("_batch", lit(batch_id).cast("bigint")), batch_id
        )

    def _fold(self, df: DataFrame, is_oldest: bool) -> DataFrame:
        """Keep each key's latest rows. Drop tombstones from the oldest segment, where they have nothing to mask."""
        return (
            self._newest(df).filter(~col("_deleted")) if is_oldest else self._newest(df)
        )

    def _content(self, df: DataFrame, num_segments: int) -> DataFrame:
        return (
            (self._newest(df) if num_segments > 1 else df)
            .filter(~col("_deleted"))
            .select(*self._visible)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc("_batch"))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")


class BatchValue:
    """A small JSON value that each micro-batch can set, with the same versioning and retention as `VersionedTable`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._files = FileSystem(spark, path)
        self._written: set[str] = set()

    def read(self, before: int | None = None) -> Any:
        """Return the value as of the start of batch `before` (the latest by default), or None if it was never set."""
        visible_ids = [
            batch for batch in self._batches() if before is None or batch < before
        ]
        return (
            json.loads(self._files.read_text(self._file(visible_ids[-1])))
            if visible_ids
            else None
        )

    def write(self, value: Any, batch_id: int) -> None:
        """Set the value. A retried micro-batch computes the same value, so an existing file is left unchanged."""
        if not self._files.exists(self._file(batch_id)):
            self._files.create_text(self._file(batch_id), json.dumps(value))
            self._written.add(self._file(batch_id))
        for path in self._written.intersection(self.superseded()):
            self._files.remove(path)
            self._written.remove(path)

    def superseded(self) -> list[str]:
        return [self._file(batch) for batch in self._batches()[:-2]]

    def _batches(self) -> list[int]:
        paths = self._files.matching(self._file("*"))
        return sorted(
            int(path.rpartition("/")[2].removesuffix(".json")) for path in paths
        )

    def _file(self, batch: int | str) -> str:
        return f"{self._path}/{batch}.json"
