"""Input table schemas and readers. Each table is a file or directory named `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.session import get_batch_bytes
from clickweir.sources.files import FileSystem
from clickweir.sources.sinks import Days, filter_by_days

LINES_SCHEMA = "seq bigint, line string"

# `seq` is the arrival sequence number: non-null and unique.
SCHEMAS = {
    "behavior_lines": LINES_SCHEMA,
    "access_lines": LINES_SCHEMA,
    "ad_click_lines": LINES_SCHEMA,
    "login_lines": LINES_SCHEMA,
    "behavior_log": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp",
    "access_log": "seq bigint, ip string, user_id string, ts timestamp, method string, url string",
    "ad_click_log": "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp",
    "login_log": "seq bigint, user_id bigint, ip string, event_type string, ts timestamp",
    "marketing_events": "user_id string, behavior string, channel string, ts_ms bigint",
    "ad_user_reviews": "user_id bigint, is_fraud boolean, held_out boolean",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    days: Days | None = None,
    lookback: int = 0,
) -> DataFrame:
    """Read a table from `data_dir`, optionally filtering an archive to `days`. Partition columns are dropped."""
    df = spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    return filter_by_days(df, days, lookback).select(*column_names(SCHEMAS[name]))


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of `schema` from a Parquet file or directory."""
    return spark.read.schema(schema).parquet(path).select(*column_names(schema))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the columns of `schema` from a Parquet file or a growing directory."""
    return stream_files(spark, path, "parquet", schema, max_files).select(
        *column_names(schema)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    max_files: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a file or directory, oldest file first, limiting micro-batches by `max_files` or `get_batch_bytes`."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": get_batch_bytes(spark)}
    )
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**rate_limit, **options)
    )
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.load(path)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema such as `a int, b string`."""
    return [column.split()[0] for column in schema.split(",") if column.strip()]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
