"""Jobs that move behaviour events between archives, topics and text files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat_ws, lit, unix_seconds

from clickweir.functions.time import is_valid_epoch_seconds, period_index
from clickweir.operators.skew import Salting
from clickweir.plans.events import drop_nulls
from clickweir.session import new_shared_path, choose_num_partitions
from clickweir.sources.files import FileSystem
from clickweir.sources.lines import assign_line_seq
from clickweir.sources.sinks import write_by_day, write_text_by_day
from clickweir.sources.tables import LINES_SCHEMA, SCHEMAS, read_table
from clickweir.sources.topics import FolderTopic, Topic, open_topic
from clickweir.streaming.job import StreamJob

EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def behavior_topic_publish(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Publish every stored behaviour line, unchanged, and return the topic's messages as `value`.

    `topic` is a Kafka address or a directory, and defaults to a new directory.
    """
    destination = open_topic(topic or new_shared_path(spark, "topic"))
    destination.publish(read_table(spark, data_dir, "behavior_lines"))
    return destination.read(spark).select(col("line").alias("value"))


@dataclass(kw_only=True)
class TopicTail(StreamJob):
    """Consume a topic from its latest offset and append new messages as text to `messages`.

    That table has the raw feed schema, so any job or load can use it as input.
    """

    inputs = ("behavior_lines",)

    def open_tables(self) -> None:
        self.messages = self.append_table("messages", LINES_SCHEMA)

    def attach(self, topic: Topic, max_files: int | None = None) -> DataFrame:
        """Return the job's input stream. The first call sets the starting offset; later calls resume from it."""
        fs = FileSystem(self.spark, self.output)
        marker_path = f"{self.output}/attached"
        if not fs.exists(marker_path):
            # Kafka streams start at the latest offset by default. For a directory, checkpoint the backlog to skip it.
            if isinstance(topic, FolderTopic):
                noop_writer = topic.stream(self.spark).writeStream.foreachBatch(
                    lambda batch, batch_id: None
                )
                noop_writer.option("checkpointLocation", self.checkpoint).trigger(
                    availableNow=True
                ).start().awaitTermination()
            fs.make_folder(marker_path)
        return topic.stream(self.spark, max_files)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.messages.append(assign_line_seq(batch, batch_id), batch_id)
        self.print(batch.select("line"), "message")

    def result(self) -> DataFrame:
        return self.messages.read()


def behavior_archive_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serialize archived behaviour events back into feed lines, so that the streaming jobs can replay history.

    Lines are written to `lines/` in arrival order, partitioned by UTC day. Rows that would not
    round-trip (a null, an out-of-range timestamp, a delimiter inside `behavior`) go to `unwritable/`.
    """
    output = output or new_shared_path(spark, "replay")
    events = read_table(spark, data_dir, "behavior_log")
    is_serializable = is_valid_epoch_seconds(unix_seconds("ts")) & ~col(
        "behavior"
    ).rlike(r"[,\r\n]")
    for column in EVENT_COLUMNS:
        is_serializable &= col(column).isNotNull()

    line = concat_ws(
        ",", "user_id", "item_id", "category_id", "behavior", unix_seconds("ts")
    )
    lines = events.filter(is_serializable).select("seq", line.alias("line"), "ts")
    write_text_by_day(lines, f"{output}/lines", "line", col("ts"), order="seq")
    write_by_day(events.filter(~is_serializable), f"{output}/unwritable", col("ts"))
    return lines.drop("ts")


@dataclass(kw_only=True)
class BehaviorDedup(StreamJob):
    """Deduplicate redelivered behaviour events, appending the first occurrence of each to `events`.

    Duplicates share an event time, so a micro-batch is compared only with the stored time partitions that it
    overlaps. This detects duplicates however late they arrive, with no state that needs to expire.
    """

    inputs = ("behavior_log",)
    follows_arrival = True

    def open_tables(self) -> None:
        self.events = self.log_table(
            "events",
            SCHEMAS["behavior_log"],
            period_index("ts", self.partition_seconds),
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return drop_nulls(events, "ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self.events.partitions_of(batch)
        existing_events = self.events.read(partitions, before=batch_id).withColumn(
            "is_new", lit(False)
        )
        combined_events = batch.withColumn("is_new", lit(True)).unionByName(
            existing_events
        )
        deduplicated = _deduplicate_events(_partition_by_time_range(combined_events))
        self.events.append(deduplicated.filter("is_new"), batch_id, partitions)
        self.print(
            deduplicated.filter("is_new").select(*self.events.columns).orderBy("seq"),
            "event",
        )

    def result(self) -> DataFrame:
        return self.events.read()


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*EVENT_COLUMNS).agg(
        F.min("seq").alias("seq"), bool_and("is_new").alias("is_new")
    )


def _partition_by_time_range(events: DataFrame) -> DataFrame:
    """Range-partition by event time so that each task aggregates and writes a bounded number of events.

    Nearly all events are distinct, so map-side aggregation would hold a whole input split in memory
    without shrinking the shuffle. Only hot keys, with enough duplicates to skew a task, are deduplicated first.
    """
    num_partitions = choose_num_partitions(events.sparkSession, events.count())
    if num_partitions == 1:
        return events
    is_hot = Salting.of(events, EVENT_COLUMNS).is_hot
    pre_aggregated = events.filter(~is_hot).unionByName(
        _deduplicate_events(events.filter(is_hot))
    )
    return pre_aggregated.repartitionByRange(
        num_partitions, "ts", *[name for name in EVENT_COLUMNS if name != "ts"]
    )


def behavior_dedup_stream(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Stream the behaviour archive through `BehaviorDedup` and return the deduplicated events."""
    return BehaviorDedup.for_backlog(spark, **parameters).run_stored(data_dir)
