"""Read lines from text files and assign sequence numbers in arrival order.

Order-sensitive jobs rely on a `seq` column, which line tables already have. Text files and topics only
provide each line's source position, as an `arrival` struct that `assign_line_seq` converts to a `seq`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from clickweir.operators.ordered import with_running_aggregate
from clickweir.session import materialize
from clickweir.sources.tables import stream_files

# Only a line feed terminates a line; carriage returns are kept as data.
_LINE_SEPARATOR = "\n"

# Each micro-batch or load gets its own block of sequence numbers, which keeps `seq` unique.
LINES_PER_BLOCK = 10**11


def read_text(spark: SparkSession, path: str, block: int = 0) -> DataFrame:
    """Read a text file or directory as `(seq, line)`, numbering lines within `block` in file name order."""
    lines = _with_arrival_order(
        spark.read.text(path, lineSep=_LINE_SEPARATOR), "file_path"
    )
    return assign_line_seq(lines, block, settle=materialize)


def stream_text(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream a text file or a growing directory as `(arrival, line)`.

    Files are ordered by modification time, matching how Spark assigns them to micro-batches, and then by name.
    """
    text_df = stream_files(
        spark, path, "text", "value string", max_files, lineSep=_LINE_SEPARATOR
    )
    return _with_arrival_order(text_df, "file_modification_time", "file_path")


def assign_line_seq(
    lines: DataFrame,
    block: int = 0,
    settle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replace `arrival` with a contiguous `seq` from the start of `block`. The first block starts at 1.

    Rows from the same input split (same `arrival`) must still be adjacent and in read order. Only per-split row
    counts are sorted, not the lines. Pass `settle` to materialize those counts when `lines` is not cached.
    """
    if "offset" in lines.schema["arrival"].dataType.names:
        return _assign_record_seq(lines, block)
    with_row_id = lines.withColumn("_place", monotonically_increasing_id())
    splits = with_row_id.groupBy("arrival").agg(
        F.min("_place").alias("_first"), count("*").alias("_size")
    )
    running_totals = with_running_aggregate(
        settle(splits) if settle else splits,
        [],
        ["arrival"],
        "_through",
        F.sum,
        col("_size"),
    )
    first_seq = col("_through") - col("_size") + (block * LINES_PER_BLOCK + 1)
    seq_offsets = running_totals.select(
        col("arrival").alias("_split"), (first_seq - col("_first")).alias("_shift")
    )
    joined = with_row_id.join(
        settle(seq_offsets) if settle else seq_offsets, col("arrival") == col("_split")
    )
    return joined.select(
        (col("_place") + col("_shift")).alias("seq"), *lines.drop("arrival").columns
    )


def _assign_record_seq(records: DataFrame, block: int) -> DataFrame:
    """Assign `seq` in offset order within each topic partition, interleaving partitions by running max timestamp."""
    with_position = records.withColumns(
        {f"_{name}": col("arrival")[name] for name in ("partition", "offset")}
    )
    with_max_ts = with_running_aggregate(
        with_position,
        ["_partition"],
        ["_offset"],
        "_newest",
        F.max,
        col("arrival.timestamp"),
    )
    with_seq = with_running_aggregate(
        with_max_ts,
        [],
        ["_newest", "_partition", "_offset"],
        "seq",
        F.sum,
        lit(1).cast("bigint"),
    )
    return with_seq.select(
        (col("seq") + block * LINES_PER_BLOCK).alias("seq"),
        *records.drop("arrival").columns,
    )


def _with_arrival_order(text_df: DataFrame, *metadata_fields: str) -> DataFrame:
    arrival = struct(
        *[f"_metadata.{name}" for name in (*metadata_fields, "file_block_start")]
    )
    return text_df.select(arrival.alias("arrival"), col("value").alias("line"))
