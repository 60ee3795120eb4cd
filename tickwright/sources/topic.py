"""Keyed message topics, backed by Kafka or by a file-based substitute.

Both accept (`msg_key`, `msg_value`) rows and return rows with the `schemas.TICK_MESSAGES` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.sources.files import Folder
from tickwright.sources.inputs import create_empty_df
from tickwright.sources.scratch import write_parquet

KAFKA_SCHEME = "kafka://"
# `monotonically_increasing_id` stores the row number within each partition in its lower 33 bits.
_OFFSETS_PER_PUBLISH = 2**33


class FolderTopic:
    """A topic stored as Parquet files under one path. Each publish adds a numbered subfolder with higher offsets."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages, treating each Spark partition as a topic partition."""
        existing_folders = self.folder.names("publish-*")
        publish_number = (
            int(existing_folders[-1].removeprefix("publish-")) + 1
            if existing_folders
            else 0
        )
        offset = (
            F.monotonically_increasing_id() % _OFFSETS_PER_PUBLISH
            + publish_number * _OFFSETS_PER_PUBLISH
        )
        records = messages.select(
            F.spark_partition_id().cast("bigint").alias("msg_partition"),
            offset.alias("msg_offset"),
            F.current_timestamp().alias("appended_at"),
            "msg_key",
            "msg_value",
        )
        write_parquet(records, f"{self.folder.path}/publish-{publish_number:09d}")

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        if not self.folder.exists(""):
            return create_empty_df(self.spark, schemas.TICK_MESSAGES)
        return self.spark.read.schema(schemas.TICK_MESSAGES).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest message or a checkpoint, with at most `batch_limit` files per micro-batch."""
        limit_options = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
        reader = self.spark.readStream.schema(schemas.TICK_MESSAGES).options(
            **limit_options
        )
        return reader.parquet(self.folder.make(""), recursiveFileLookup=True)


class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark = spark
        self.write_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "topic": name,
        }
        self.read_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": name,
            "startingOffsets": "earliest",
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish messages to Kafka, partitioned by key."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.write_options).save()

    def read(self) -> DataFrame:
        """Read all messages retained by the broker."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offset or a checkpoint, with at most `batch_limit` messages per micro-batch."""
        limit_options = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.read_options, **limit_options)
            .load()
        )


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a Kafka topic for `kafka://host:port/name`; treat any other address as the path of a folder topic."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address)
    bootstrap_servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not bootstrap_servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {address}")
    return KafkaTopic(spark, bootstrap_servers, name)
