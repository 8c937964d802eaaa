"""Validation of raw feed lines and ingestion into typed tables."""

import hashlib
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from clickweir.functions.time import utc_day
from clickweir.operators.stacking import union_by_name
from clickweir.session import new_shared_path
from clickweir.sources.feeds import (
    ACCESS_FEED,
    AD_CLICK_FEED,
    BEHAVIOR_FEED,
    FEEDS,
    LOGIN_FEED,
    REJECTED_SCHEMA,
    Feed,
    raise_if_rejected,
)
from clickweir.sources.files import FileSystem
from clickweir.sources.lines import read_text
from clickweir.sources.sinks import format_partition_dir, overwrite_owned_partitions
from clickweir.sources.tables import read_parquet, read_table, get_table_path


def get_load_name(source_path: str) -> str:
    """Return a deterministic `load` partition value for a source path."""
    return "src-" + hashlib.sha256(source_path.rstrip("/").encode()).hexdigest()[:16]


def ingest(
    lines: DataFrame, feed: Feed, output: str, load_name: str, strict: bool = False
) -> DataFrame:
    """Load `(seq, line)` rows into the `output` data directory and return the typed table.

    Valid lines go to the feed's archive table, partitioned by UTC day, and malformed lines to `quarantine`. Both are
    also partitioned by `load`: a rerun overwrites all rows of its load, even on days it no longer has rows for,
    and preserves other loads for the same day.
    With `strict`, a malformed line fails the run before anything is written.
    """
    spark = lines.sparkSession
    if strict:
        raise_if_rejected(feed.rejected(lines), feed)
    _set_aside([(lines.limit(0) if strict else lines, feed, load_name)], output)
    events = feed.events(lines).withColumns(
        {"event_day": utc_day("ts"), "load": lit(load_name)}
    )
    owned_partitions = [f"event_day=*/{format_partition_dir(spark, 'load', load_name)}"]
    overwrite_owned_partitions(
        events,
        get_table_path(output, feed.archive),
        "event_day",
        "load",
        owned=owned_partitions,
        regroup=False,
    )
    return read_table(spark, output, feed.archive)


def ingest_text(
    spark: SparkSession,
    path: str,
    feed: Feed,
    output: str,
    load_name: str,
    strict: bool = False,
) -> DataFrame:
    """Ingest a text file or directory. Its lines are sequenced after earlier loads, and a rerun preserves that order.

    Start a feed's new loads one at a time, oldest first.
    """
    fs = FileSystem(spark, output)
    registry_dir = f"{output}/loads/{feed.name}"
    entry_path = f"{registry_dir}/{quote(load_name, safe='')}.txt"
    if not fs.exists(entry_path):
        fs.create_text(entry_path, str(len(fs.matching(f"{registry_dir}/*.txt"))))
    return ingest(
        read_text(spark, path, block=int(fs.read_text(entry_path))),
        feed,
        output,
        load_name,
        strict,
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined by loads into `output`."""
    return read_parquet(
        spark, f"{output}/quarantine", f"feed string, {REJECTED_SCHEMA}"
    )


def ingest_behavior(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the stored behaviour lines into a typed table, quarantining malformed lines."""
    return _ingest_stored(spark, data_dir, BEHAVIOR_FEED, output, strict)


def ingest_access_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Load the stored web server lines, logged in time zone `zone`, into a typed table, quarantining malformed lines."""
    return _ingest_stored(
        spark, data_dir, replace(ACCESS_FEED, zone=zone), output, strict
    )


def ingest_ad_clicks(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the stored ad click lines into a typed table, quarantining malformed lines."""
    return _ingest_stored(spark, data_dir, AD_CLICK_FEED, output, strict)


def ingest_logins(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the stored login lines into a typed table, preserving `seq` and quarantining malformed lines."""
    return _ingest_stored(spark, data_dir, LOGIN_FEED, output, strict)


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all feeds' malformed lines, with their rejection reasons, to one quarantine table partitioned by feed."""
    output = output or new_shared_path(spark, "ingest")
    loads = [
        (
            read_table(spark, data_dir, name),
            feed,
            get_load_name(get_table_path(data_dir, name)),
        )
        for name, feed in FEEDS.items()
    ]
    _set_aside(loads, output)
    return read_quarantine(spark, output)


def validate(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return a one-row validation summary of `(seq, line)` rows.

    Counts total, malformed and duplicate valid lines, and reports the `seq` at which a strict run would fail.
    """
    distinct_lines = lines.groupBy("line").agg(
        count("*").alias("copies"), F.min("seq").alias("seq")
    )
    is_malformed = col("reason").isNotNull()

    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    return feed.parse(distinct_lines).select(
        lit(feed.name).alias("feed"),
        sum_or_zero("copies").alias("total_lines"),
        sum_or_zero(when(is_malformed, col("copies"))).alias("bad_lines"),
        F.min(when(is_malformed, col("seq"))).alias("first_bad_seq"),
        sum_or_zero(when(~is_malformed, col("copies") - 1)).alias("repeated_lines"),
    )


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `validate` on every stored feed ahead of a strict run, returning one row per feed."""
    return union_by_name(
        validate(read_table(spark, data_dir, name), feed)
        for name, feed in FEEDS.items()
    )


def _ingest_stored(
    spark: SparkSession, data_dir: str, feed: Feed, output: str | None, strict: bool
) -> DataFrame:
    lines = read_table(spark, data_dir, feed.name)
    load_name = get_load_name(get_table_path(data_dir, feed.name))
    return ingest(
        lines, feed, output or new_shared_path(spark, "ingest"), load_name, strict
    )


def _set_aside(loads: list[tuple[DataFrame, Feed, str]], output: str) -> None:
    """Overwrite the quarantine partition of each `(lines, feed, load_name)` with its malformed lines."""
    rejected = union_by_name(
        feed.rejected(lines).withColumns(
            {"feed": lit(feed.name), "load": lit(load_name)}
        )
        for lines, feed, load_name in loads
    )
    owned_partitions = [
        f"feed={feed.name}/{format_partition_dir(rejected.sparkSession, 'load', load_name)}"
        for _, feed, load_name in loads
    ]
    overwrite_owned_partitions(
        rejected, f"{output}/quarantine", "feed", "load", owned=owned_partitions
    )
