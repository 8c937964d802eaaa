"""An event store partitioned by UTC day that supports compaction concurrently with appends.

Files are stored under `event_day=<day>/load=<name>`; events with a null timestamp go to the default partition.
Compaction stages a new load that readers ignore until its rows are verified and a small commit record swaps it in for
the source loads. An interruption therefore leaves the store consistent, and concurrently appended loads are unaffected.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from clickweir.functions.time import utc_day
from clickweir.session import overridden, choose_num_partitions
from clickweir.sources.files import FileSystem
from clickweir.sources.sinks import replace_partitions
from clickweir.sources.sorting import repartition_and_sort_by_file
from clickweir.sources.tables import column_names, create_empty_df

TARGET_FILE_BYTES = 256 << 20

# Spark's partition name for null values.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPACTED_PREFIX = "compacted-"

# Without concurrent writers, Spark sorts each task's rows by output partition, even if they all share one.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class CompactionError(RuntimeError):
    """Raised when a compaction is aborted. The store's contents are unchanged."""


class EventStore:
    """An event store at `path` with the given `schema`, which must include `seq` and `ts`.

    Superseded loads are deleted only if this instance wrote them. `superseded` lists the rest; until they are deleted,
    use `read` rather than reading the directory directly.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._files = FileSystem(spark, path)
        self._written: set[str] = set()

    def append(self, events: DataFrame, load_id: int) -> None:
        """Append `events` as load `load_id`. Idempotent, even after a compaction."""
        df = events.withColumn("event_day", utc_day("ts"))
        num_tasks = choose_num_partitions(self._spark, events.count())
        self._write(
            (
                df.repartitionByRange(num_tasks, "event_day", "seq")
                if num_tasks > 1
                else df
            ),
            str(load_id),
            ["seq"],
        )

    def read(self) -> DataFrame:
        """Return all events, including the `event_day` partition column."""
        return self._load(self._live(self._records()))

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES
    ) -> dict[date | None, tuple[int, int]]:
        """Compact days that have too many files for their size. Return each day's file count before and after."""
        commits = self._records()
        active_loads = self._live(commits)
        sizes = {
            day: self._file_sizes(day, loads) for day, loads in active_loads.items()
        }
        target_files = {
            day: max(1, math.ceil(sum(sizes[day]) / target_bytes))
            for day in active_loads
        }
        to_compact = {
            day: loads
            for day, loads in active_loads.items()
            if len(sizes[day]) > target_files[day]
        }
        new_load = _COMPACTED_PREFIX + uuid.uuid4().hex
        if to_compact:
            source_df = self._load(to_compact)
            repartitioned_df = _one_task_per_file(
                source_df, {day: target_files[day] for day in to_compact}
            )
            with overridden(self._spark, _CONCURRENT_WRITER_SETTINGS):
                self._write(repartitioned_df, new_load)
            if self._checksums(source_df) != self._checksums(
                self._load({day: [new_load] for day in to_compact})
            ):
                raise CompactionError(
                    f"{new_load} does not hold the same rows as the loads that it read"
                )
            self._commit(len(commits), new_load, to_compact)
        new_sizes = {day: self._file_sizes(day, [new_load]) for day in to_compact}
        return {
            _parse_partition_date(day): (
                len(sizes[day]),
                len(new_sizes.get(day, sizes[day])),
            )
            for day in active_loads
        }

    def superseded(self) -> list[str]:
        """Return the remaining directories of superseded loads, which are safe to delete."""
        superseded_loads = _get_superseded_loads(self._records())
        return [
            self._folder(*load) for load in self._present() if load in superseded_loads
        ]

    def _commit(
        self, version: int, new_load: str, replaced_loads: dict[str, list[str]]
    ) -> None:
        """Commit a compaction. Commits are versioned, so only one of two compactions from the same state succeeds."""
        commit_path = f"{self._path}/_compactions/{version}.json"
        if self._files.exists(commit_path):
            raise CompactionError("another compaction finished first")
        self._files.create_text(
            commit_path, json.dumps({"load": new_load, "replaces": replaced_loads})
        )
        for day, loads in replaced_loads.items():
            for load in self._written.intersection(loads):
                self._files.remove(self._folder(day, load))

    def _write(self, events: DataFrame, load: str, order: Sequence[str] = ()) -> None:
        output_df = events.select(
            *column_names(self._schema), "event_day", lit(load).alias("load")
        )
        replace_partitions(
            output_df, self._path, "event_day", "load", regroup=False, order=order
        )
        self._written.add(load)

    def _records(self) -> list[dict]:
        paths = self._files.matching(f"{self._path}/_compactions/*.json")
        return [json.loads(self._files.read_text(path)) for path in paths]

    def _present(self) -> list[tuple[str, str]]:
        load_dirs = self._files.matching(self._folder("*", "*"))
        return [
            tuple(segment.partition("=")[2] for segment in load_dir.split("/")[-2:])
            for load_dir in load_dirs
        ]

    def _live(self, commits: list[dict]) -> dict[str, list[str]]:
        """Return the active loads by day, excluding superseded loads and uncommitted compactions."""
        committed = {commit["load"] for commit in commits}
        superseded = _get_superseded_loads(commits)
        active_loads = defaultdict(list)
        for day, load in self._present():
            if (day, load) not in superseded and (
                load in committed or not load.startswith(_COMPACTED_PREFIX)
            ):
                active_loads[day].append(load)
        return active_loads

    def _load(self, loads: dict[str, list[str]]) -> DataFrame:
        schema = f"{self._schema}, event_day date"
        if not loads:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(f"{schema}, load string").option(
            "basePath", self._path
        )
        return reader.parquet(
            *[self._folder(day, load) for day in loads for load in loads[day]]
        ).drop("load")

    def _checksums(self, events: DataFrame) -> set[tuple]:
        """Compute an order-independent checksum per day from the row count and the sum of row hashes."""
        columns = column_names(self._schema)
        row_hash = xxhash64(*columns, *map(isnull, columns))
        # Sums of the signed 32-bit halves fit in 64 bits, which is much faster than summing decimals.
        hash_sums = [
            F.sum(shiftright(bits, 32)) for bits in (row_hash, shiftleft(row_hash, 32))
        ]
        return set(
            map(
                tuple,
                events.groupBy("event_day").agg(F.count("*"), *hash_sums).collect(),
            )
        )

    def _file_sizes(self, day: str, loads: list[str]) -> list[int]:
        return [
            size
            for load in loads
            for size in self._files.sizes(f"{self._folder(day, load)}/*.parquet")
        ]

    def _folder(self, day: str, load: str) -> str:
        return f"{self._path}/event_day={day}/load={load}"


def _get_superseded_loads(commits: list[dict]) -> set[tuple[str, str]]:
    return {
        (day, load)
        for commit in commits
        for day, loads in commit["replaces"].items()
        for load in loads
    }


def _one_task_per_file(events: DataFrame, num_files: dict[str, int]) -> DataFrame:
    """Distribute each day's events evenly over `num_files[day]` dedicated partitions, each sorted by `seq`."""
    task_ranges = {
        day: (end - count, count)
        for (day, count), end in zip(num_files.items(), accumulate(num_files.values()))
    }
    day = coalesce(col("event_day").cast("string"), lit(_NULL_DAY_PARTITION))
    task_range = from_json(lit(json.dumps(task_ranges)), "map<string, array<int>>")[day]
    return repartition_and_sort_by_file(
        events,
        sum(num_files.values()),
        task_range[0] + pmod(F.hash("seq"), task_range[1]),
        "seq",
    )


def _parse_partition_date(day: str) -> date | None:
    return None if day == _NULL_DAY_PARTITION else date.fromisoformat(day)
