"""Streaming appends and small-file compaction for the behaviour event store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickweir.sources.store import TARGET_FILE_BYTES, EventStore
from clickweir.sources.tables import SCHEMAS
from clickweir.streaming.job import StreamJob


def open_behavior_store(spark: SparkSession, path: str) -> EventStore:
    """Open the behaviour event store at `path`."""
    return EventStore(spark, path.rstrip("/"), SCHEMAS["behavior_log"])


@dataclass(kw_only=True)
class BehaviorStore(StreamJob):
    """Append every behaviour event, unchanged, to a `store` partitioned by the UTC day of its event time.

    Each micro-batch writes small files. The `compact` command merges them and can run while the job is active.
    """

    inputs = ("behavior_log",)
    follows_arrival = True

    def open_tables(self) -> None:
        self.store = open_behavior_store(self.spark, f"{self.output}/store")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.append(batch, batch_id)

    def superseded(self) -> list[str]:
        return super().superseded() + self.store.superseded()

    def result(self) -> DataFrame:
        return self.store.read()


def event_store_compaction_job(
    spark: SparkSession,
    data_dir: str,
    increments: int = 3,
    target_bytes: int = TARGET_FILE_BYTES,
    **parameters,
) -> DataFrame:
    """Append the behaviour archive to a `BehaviorStore` in `increments`, compact it, and return daily statistics."""
    job = BehaviorStore.for_backlog(spark, **parameters)
    job.run_stored(data_dir, increments)
    file_count_rows = [
        (day, *file_counts)
        for day, file_counts in job.store.compact(target_bytes).items()
    ]
    file_counts = spark.createDataFrame(
        file_count_rows, "day date, files_before bigint, files_after bigint"
    )
    agg_exprs = (
        count("*").alias("events"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    daily_stats = job.result().groupBy("event_day").agg(*agg_exprs)
    return daily_stats.join(file_counts, col("event_day").eqNullSafe(col("day"))).drop(
        "day"
    )
