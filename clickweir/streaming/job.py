"""Base classes for streaming jobs with one query, one checkpoint, and tables written per micro-batch."""

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, fields
from typing import ClassVar, Self

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from clickweir.functions.time import DAY, HOUR
from clickweir.operators.stacking import union_by_name
from clickweir.session import new_shared_path, overridden, short_lived_tables
from clickweir.sources.feeds import (
    REJECTED_SCHEMA,
    Feed,
    raise_if_rejected,
    get_rejected_rows,
)
from clickweir.sources.files import FileSystem
from clickweir.sources.lines import assign_line_seq
from clickweir.sources.sinks import print_rows
from clickweir.sources.tables import SCHEMAS, stream_parquet, get_table_path
from clickweir.streaming.backlog import Backlog, OutOfOrderError
from clickweir.streaming.tables import (
    AppendTable,
    BatchTable,
    BatchValue,
    KeyedTable,
    LogTable,
    VersionedTable,
)

log = logging.getLogger(__name__)

# Column that identifies each row's source in a micro-batch with multiple inputs.
INPUT = "input"

NO_BATCH_ID = -1

# Spark disables adaptive execution for stateful queries, including the batch work inside them, so re-enable it.
# Data cached for a single micro-batch is not read often enough to justify compression.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_PARAMETER_FILE = "job.json"
_UNPINNED_FIELDS = {"spark", "output", "console", "strict"}


@dataclass(kw_only=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `output`.

    Restarting with the same `output` resumes from the checkpoint. The fields are the job's parameters,
    and those that affect its tables cannot change between runs. `console` also prints each micro-batch's
    output. Time-partitioned tables use partitions of `partition_seconds`: shorter partitions reduce
    recomputation per micro-batch but produce more files for a long backlog.
    """

    spark: SparkSession
    output: str
    console: bool = False
    partition_seconds: int = HOUR

    # Names of the tables whose schemas the input streams match, in the order passed to `start`.
    inputs: ClassVar[tuple[str, ...]]
    # Whether results depend on arrival order, which requires micro-batches in ascending `seq` ranges.
    follows_arrival: ClassVar[bool] = False

    def __post_init__(self) -> None:
        self.tables: dict[str, BatchTable] = {}
        self.values: dict[str, BatchValue] = {}
        self._applied = self.batch_value("state/applied")
        self._cleanup = ExitStack()
        self._failure: Exception | None = None
        self.open_tables()

    @property
    def checkpoint(self) -> str:
        return f"{self.output}/checkpoint"

    @abstractmethod
    def open_tables(self) -> None:
        """Register the tables that the job writes."""

    def seed(self) -> None:
        """Seed the tables using batch ID `NO_BATCH_ID`. Called again only if the previous attempt did not finish."""

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. Its aggregations emit their updated rows to `process`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent for a given `batch_id`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main result for all input processed so far."""

    def start(self, *streams: DataFrame, every: int | None = None) -> StreamingQuery:
        """Start the query with a trigger interval of `every` seconds, or with `availableNow` if it is None."""
        self._failure = None
        self._set_up()
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": f"{every} seconds"}
        )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def wait(self, query: StreamingQuery) -> None:
        """Block until the query terminates. If `process` failed, raise its error instead of Spark's wrapper."""
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if self._failure is None:
                raise
            raise self._failure from None

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.wait(self.start(*streams))
        return self.result()

    def run_stored(self, data_dir: str, increments: int = 1) -> DataFrame:
        """Call `run_tables` on the input tables in `data_dir`."""
        return self.run_tables(
            [get_table_path(data_dir, table) for table in self.inputs], increments
        )

    def run_tables(
        self,
        paths: Sequence[str],
        increments: int = 1,
        max_files: int | None = None,
        every: int | None = None,
    ) -> DataFrame:
        """Process new rows in the Parquet tables at `paths`, and keep polling if `every` is set.

        File order does not imply `seq` order, so order-dependent jobs read their tables as `Backlog` ranges, using at
        least `increments` ranges regardless of table size. Other jobs stream the tables file by file.
        """
        if self.follows_arrival:
            self._set_up()
            backlog = Backlog(
                self.spark, dict(zip(self.inputs, paths)), f"{self.output}/increments"
            )
            for streams in backlog.increments(increments, max_files, every):
                self.wait(self.start(*streams))
        else:
            streams = [
                stream_parquet(self.spark, path, SCHEMAS[t], max_files)
                for t, path in zip(self.inputs, paths)
            ]
            self.wait(self.start(*streams, every=every))
        return self.result()

    def superseded(self) -> list[str]:
        """Return the paths under `output` left by previous runs that are no longer read."""
        return [
            path
            for store in (*self.tables.values(), *self.values.values())
            for path in store.superseded()
        ]

    @classmethod
    def create(
        cls, spark: SparkSession, output: str | None = None, **parameters
    ) -> Self:
        """Create a job with the given parameters. `output` defaults to a new path in the shared directory."""
        return cls(
            spark=spark,
            output=output or new_shared_path(spark, cls.__name__),
            **parameters,
        )

    @classmethod
    def for_backlog(cls, spark: SparkSession, **parameters) -> Self:
        """Create a job for large batches of stored input, defaulting to daily partitions to reduce the file count."""
        return cls.create(spark, **{"partition_seconds": DAY, **parameters})

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Register an append-only table."""
        self.tables[name] = AppendTable(self.spark, f"{self.output}/{name}", schema)
        return self.tables[name]

    def versioned_table(
        self, name: str, schema: str, partition: Column | None = None
    ) -> VersionedTable:
        """Register a table whose rows are updated by later micro-batches."""
        self.tables[name] = VersionedTable(
            self.spark, f"{self.output}/{name}", schema, partition
        )
        return self.tables[name]

    def log_table(
        self, name: str, schema: str, partition: Column | None = None, **options
    ) -> LogTable:
        """Register an append-only table that later micro-batches read back."""
        self.tables[name] = LogTable(
            self.spark, f"{self.output}/{name}", schema, partition, **options
        )
        return self.tables[name]

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Register a table in which each micro-batch upserts a small fraction of the keys."""
        self.tables[name] = KeyedTable(
            self.spark, f"{self.output}/{name}", schema, keys
        )
        return self.tables[name]

    def batch_value(self, name: str) -> BatchValue:
        """Register a small state value in `values`."""
        self.values[name] = BatchValue(self.spark, f"{self.output}/{name}")
        return self.values[name]

    def mixed(self, *streams: DataFrame) -> DataFrame:
        """Union one stream per entry in `inputs`, tagging each row with its source in the `INPUT` column."""
        return union_by_name(
            stream.withColumn(INPUT, lit(table))
            for table, stream in zip(self.inputs, streams)
        )

    def unmixed(self, batch: DataFrame) -> list[DataFrame]:
        """Split a micro-batch of a `mixed` stream into one DataFrame per entry in `inputs`."""
        return [batch.filter(col(INPUT) == table).drop(INPUT) for table in self.inputs]

    def cached(self, df: DataFrame, eager: bool = False) -> DataFrame:
        """Cache `df` until the end of the micro-batch. If `eager` is set, materialize it immediately."""
        self._cleanup.callback(df.persist().unpersist)
        if eager:
            df.count()
        return df

    def meanwhile(self, write_fn: Callable, *args) -> Future:
        """Run a write concurrently with the rest of the micro-batch, which must not read its output.

        The micro-batch waits for the write to finish and fails if the write fails.
        """
        executor = self._cleanup.enter_context(ThreadPoolExecutor(1))
        future = executor.submit(inheritable_thread_target(self.spark)(write_fn), *args)
        self._cleanup.callback(future.result)
        return future

    def print(self, df: DataFrame, label: str) -> None:
        """Print all rows of `df` under `label` if `console` is enabled."""
        if self.console:
            print_rows(df, label)

    def _set_up(self) -> None:
        self._pin_parameters()
        fs = FileSystem(self.spark, self.output)
        marker = f"{self.output}/seeded"
        if not fs.exists(marker):
            self.seed()
            fs.make_folder(marker)

    def _pin_parameters(self) -> None:
        """Persist the job's class name and parameters on the first run, and raise if a later run does not match."""
        field_names = [
            field.name for field in fields(self) if field.name not in _UNPINNED_FIELDS
        ]
        parameters = {"job": type(self).__name__} | {
            name: getattr(self, name) for name in field_names
        }
        fs = FileSystem(self.spark, self.output)
        path = f"{self.output}/{_PARAMETER_FILE}"
        if not fs.exists(path):
            fs.create_text(path, json.dumps(parameters))
        elif (
            saved_parameters := read_pinned_parameters(self.spark, self.output)
        ) != parameters:
            raise ValueError(
                f"{self.output} belongs to {saved_parameters}; use a new output for {parameters}"
            )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        start = time.monotonic()
        try:
            with overridden(
                batch.sparkSession, _BATCH_SETTINGS
            ), short_lived_tables(), self._cleanup:
                # Counting evaluates every partition once, which also commits the aggregation state.
                row_count = self._count_in_order(self.cached(batch), batch_id)
                if row_count:
                    self._apply(batch, batch_id)
        except Exception as error:
            self._failure = error
            raise
        log.info(
            "%s applied batch %d: %d rows, %.1f s",
            self.output,
            batch_id,
            row_count,
            time.monotonic() - start,
        )

    def _count_in_order(self, batch: DataFrame, batch_id: int) -> int:
        """Count a micro-batch's rows. If arrival order matters, raise unless its `seq` ranges follow earlier ones."""
        if not self.follows_arrival or "seq" not in batch.columns:
            return batch.count()
        seqs = (
            [when(col(INPUT) == table, col("seq")) for table in self.inputs]
            if self.inputs[1:]
            else ["seq"]
        )
        row_count, *seq_ranges = batch.select(
            count("*"), *[struct(F.min(seq), F.max(seq)) for seq in seqs]
        ).first()
        last_applied = self._applied.read(before=batch_id) or {}
        for table, (min_seq, max_seq) in zip(self.inputs, seq_ranges):
            if min_seq is not None:
                if min_seq <= last_applied.get(table, min_seq - 1):
                    raise OutOfOrderError(
                        f"{table}: seq {min_seq} came after seq {last_applied[table]} had been applied"
                    )
                last_applied[table] = max_seq
        self._applied.write(last_applied, batch_id)
        return row_count


@dataclass(kw_only=True)
class FeedJob(StreamJob):
    """A job that parses raw lines. `running_totals` and `process` receive only valid, typed records.

    Invalid lines go to the `quarantine` table with their `seq` and a rejection reason. With `strict`, the first
    invalid line fails the job instead, before any output from its micro-batch is written.
    """

    strict: bool = False

    feed: ClassVar[Feed]

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        if "feed" in vars(cls):
            cls.inputs = (cls.feed.name,)

    def __post_init__(self) -> None:
        super().__post_init__()
        self.quarantine = self.append_table("quarantine", REJECTED_SCHEMA)

    def running_totals(self, events: DataFrame) -> DataFrame | None:
        """Return an optional streaming aggregation of `events`. `process` receives its updated rows with the events."""
        return None

    def prepare(self, lines: DataFrame) -> DataFrame:
        parsed_df = self.feed.parse(lines).withColumn(
            "line", when(col("reason").isNotNull(), col("line"))
        )
        totals = self.running_totals(parsed_df.filter(col("reason").isNull()))
        return (
            parsed_df
            if totals is None
            else parsed_df.unionByName(totals, allowMissingColumns=True)
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.follows_arrival and "arrival" in batch.columns:
            batch = self.cached(_assign_batch_seq(batch, batch_id), eager=True)
        if self.strict:
            self._set_aside(batch, batch_id)
        else:
            self.meanwhile(self._set_aside, batch, batch_id)
        self.process(
            batch.filter(col("reason").isNull()).drop("line", "reason"), batch_id
        )

    def _set_aside(self, batch: DataFrame, batch_id: int) -> None:
        # When arrival order does not matter, `seq` is assigned only to identify rejected lines.
        if "arrival" in batch.columns:
            if batch.filter(col("reason").isNotNull()).isEmpty():
                return
            batch = _assign_batch_seq(batch, batch_id)
        if self.strict:
            raise_if_rejected(get_rejected_rows(batch), self.feed)
        else:
            self.quarantine.append(get_rejected_rows(batch), batch_id)


def _assign_batch_seq(batch: DataFrame, batch_id: int) -> DataFrame:
    """Assign `seq` to a micro-batch's lines in `arrival` order. Running total rows have neither value."""
    lines = batch.filter(col("arrival").isNotNull())
    totals = batch.filter(col("arrival").isNull())
    return assign_line_seq(lines, batch_id).unionByName(
        totals.drop("arrival"), allowMissingColumns=True
    )


def read_pinned_parameters(spark: SparkSession, output: str) -> dict:
    """Read the parameters saved for the job in `output`, including its class name under the `job` key."""
    return json.loads(
        FileSystem(spark, output).read_text(f"{output}/{_PARAMETER_FILE}")
    )


def with_optional_watermark(events: DataFrame, lateness: int | None) -> DataFrame:
    """Add a watermark so Spark evicts state and drops events for periods that ended over `lateness` seconds ago.

    If `lateness` is None, all late events count and state is retained. Use `find_late_events` to get dropped events.
    """
    return (
        events
        if lateness is None
        else events.withWatermark("ts", f"{lateness} seconds")
    )


def find_late_events(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the micro-batch `events` that the watermark excluded from `totals`, whose `ts` is the period start.

    The watermark evicts whole periods, oldest first, so late events are those before the earliest period in `totals`.
    """
    min_period_start = totals.agg(F.min("ts")).scalar()
    return events.filter(coalesce(col("ts") < min_period_start, lit(True)))
