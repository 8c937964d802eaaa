"""Spark session configuration and the shared directory for intermediate data."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickweir.sources.files import FileSystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Below this input size, a full sort is faster than the extra pass needed to avoid it.
LARGE_INPUT_BYTES_SETTING = "spark.clickweir.largeInputBytes"
DEFAULT_LARGE_INPUT_BYTES = 4 << 20

# Maximum number of narrow rows (a few numeric columns each) that an operator will broadcast.
BROADCAST_ROWS_SETTING = "spark.clickweir.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Target number of narrow rows per sort or aggregation task, for operators that set their own partition count.
TASK_ROWS_SETTING = "spark.clickweir.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Target input size of a streaming micro-batch. Each batch is cached while it is processed.
BATCH_BYTES_SETTING = "spark.clickweir.batchBytes"
DEFAULT_BATCH_BYTES = 256 << 30

# Performance tuning for long-running jobs. These settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def build_session(
    name: str = "clickweir", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_int_setting(spark: SparkSession, name: str, default: int) -> int:
    """Return a session setting as an integer."""
    return int(spark.conf.get(name, str(default)))


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override built-in Spark settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def choose_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for `row_count` narrow rows: 1 if they fit in one task, else at least one per core."""
    min_partitions = math.ceil(
        row_count / get_int_setting(spark, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS)
    )
    return (
        max(min_partitions, spark.sparkContext.defaultParallelism)
        if min_partitions > 1
        else 1
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_large(rows: DataFrame) -> bool:
    """Return whether `rows` is large enough to justify an extra pass that avoids a full sort."""
    threshold = get_int_setting(
        rows.sparkSession, LARGE_INPUT_BYTES_SETTING, DEFAULT_LARGE_INPUT_BYTES
    )
    return estimate_size_bytes(rows) > threshold


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a table of `row_count` narrow rows is small enough to broadcast."""
    return row_count <= get_int_setting(
        spark, BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS
    )


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the target input size of a micro-batch, in bytes."""
    return get_int_setting(spark, BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`.

    It is required except in local mode, which falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickweir-"))
    return spark.sparkContext.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a `new_shared_path` for intermediate data, registered for cleanup if inside `short_lived_tables`."""
    path = new_shared_path(spark, label)
    if stack := _cleanup_stack.get():
        stack.callback(FileSystem(spark, path).remove, path)
    return path


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write `rows` to the shared directory and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike `checkpoint()`, it also resets
    the size estimate to the actual size, which iterative plans need to keep choosing good join strategies.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the scratch directories created in the `with` block. Consume its DataFrames before then."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
