"""Message topics backed by Kafka, or by a Parquet directory when no broker is available.

Both store keyless UTF-8 messages and expose them as a `line` column, with an `arrival` struct for ordering
(see `lines.assign_line_seq`). Kafka requires Spark's `spark-sql-kafka-0-10` package on the classpath.
"""

from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, struct

from clickweir.session import get_batch_bytes
from clickweir.sources.files import FileSystem
from clickweir.sources.tables import stream_files

KAFKA_SCHEME = "kafka://"

# The Kafka source limits micro-batches by message count, not by bytes.
TYPICAL_MESSAGE_BYTES = 128

_MESSAGES_SCHEMA = "value binary, timestamp timestamp"


def to_messages(lines: DataFrame) -> DataFrame:
    """Cast each line to a binary message value, skipping null lines."""
    return lines.filter(col("line").isNotNull()).select(
        col("line").cast("binary").alias("value")
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic on `brokers`, with additional `options` for Spark's Kafka connector.

    A new stream starts at the latest offset unless `startingOffsets` is set; a restart resumes from its checkpoint.
    """

    brokers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, lines: DataFrame) -> None:
        to_messages(lines).write.format("kafka").options(
            **self.connector_options(topic=self.name)
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.decode(
            spark.read.format("kafka")
            .options(**self.connector_options(subscribe=self.name))
            .load()
        )

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        if max_files:
            raise ValueError(
                "a Kafka topic has no files; limit its micro-batches with ?maxOffsetsPerTrigger="
            )
        max_offsets = str(max(1, get_batch_bytes(spark) // TYPICAL_MESSAGE_BYTES))
        options = self.connector_options(
            subscribe=self.name,
            startingOffsets="latest",
            maxOffsetsPerTrigger=max_offsets,
        )
        return self.decode(spark.readStream.format("kafka").options(**options).load())

    def connector_options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}

    @staticmethod
    def decode(records: DataFrame) -> DataFrame:
        """Decode records. Offsets order each partition; timestamps may be out of order and only interleave partitions."""
        arrival = struct("partition", "offset", "timestamp")
        return records.select(
            arrival.alias("arrival"), col("value").cast("string").alias("line")
        )


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic. Uses Parquet to preserve newlines within messages.

    Messages are ordered by publish time, then by row order within each publish.
    """

    path: str

    def publish(self, lines: DataFrame) -> None:
        to_messages(lines).withColumn("timestamp", current_timestamp()).write.mode(
            "append"
        ).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.decode(spark.read.schema(_MESSAGES_SCHEMA).parquet(self.path))

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        FileSystem(spark, self.path).make_folder(self.path)
        return self.decode(
            stream_files(spark, self.path, "parquet", _MESSAGES_SCHEMA, max_files)
        )

    @staticmethod
    def decode(records: DataFrame) -> DataFrame:
        arrival = struct(
            "timestamp", "_metadata.file_path", "_metadata.file_block_start"
        )
        return records.select(
            arrival.alias("arrival"), col("value").cast("string").alias("line")
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return the topic for `kafka://host:port[,host:port]/name[?option=value&...]` or a directory path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    parts = urlsplit(address)
    name = parts.path.strip("/")
    if not parts.netloc or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/name, got {address}")
    return KafkaTopic(parts.netloc, name, dict(parse_qsl(parts.query)))
