"""Helpers for running vectorized functions on Arrow batches of text inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from clickweir.session import new_shared_path
from clickweir.sources.files import FileSystem

# Intermediate arrays are about ten times the size of the text, so tasks process their rows in slices of this size.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's functions in its Python workers.

    Unless already configured, the Arrow batch size is set to roughly one slice. With Spark's default, each task
    holds several copies of a 64 MiB batch, outside the JVM heap that executor memory is sized for.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 9 // 10)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_path = Path(__file__).parents[1]
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if package_path.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_path.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_path.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{new_shared_path(spark, package_path.name)}.zip"
        FileSystem(spark, zip_path).create_bytes(zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


def apply_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    data_type: str,
) -> Column:
    """Apply `func` as an Arrow UDF to size-limited slices of `values`, a non-null string or binary column."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    prepare_workers(spark)
    # Mark the UDF nondeterministic so the optimizer does not repeat it in every expression that uses its result.
    return arrow_udf(map_slices, data_type).asNondeterministic()(values)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of `values` of at most `SLICE_BYTES`. An oversized value gets its own slice."""
    _, offsets = buffers(values)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1,
        )
        yield values[start:end]
        _release_memory()
        start = end


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks, and both pools would retain their peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and its zero-based offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from `data` and `offsets` without copying the data. This is the inverse of `buffers`."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def concat_by_offsets(
    parts: pa.Array, group_offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the `parts` between each pair of adjacent `group_offsets` into one binary value."""
    data, byte_offsets = buffers(parts)
    return from_buffers(data, byte_offsets[group_offsets])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero and including the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
