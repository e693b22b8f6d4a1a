"""Message topics backed by Kafka, or by a folder when no broker is available.

Both accept binary ``key, value`` rows and return records with ``RECORD_SCHEMA``, uniquely
identified by partition and offset.
"""

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.sinks.files import row_in_task, write_if_absent
from clicktide.sources.tables import stream_parquet
from clicktide.storage import SharedPath

RECORD_SCHEMA = "partition_id long, msg_offset long, append_ts timestamp, msg_key string, msg_value string"

StartingOffsets = Literal["latest", "earliest"]


class Topic(Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Append binary ``key, value`` rows to the topic."""

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def subscribe(
        self, job_folder: str, starting_offsets: StartingOffsets = "latest"
    ) -> DataFrame:
        """Read the topic as a stream for the job whose target folder is ``job_folder``.

        ``starting_offsets`` only applies if the job has no saved offsets.
        """


def to_keyless_messages(lines: DataFrame, column: str = "value") -> DataFrame:
    """Convert each line to a UTF-8 message with a null key."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(column).cast("binary").alias("value"),
    )


def decode_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source schema to ``RECORD_SCHEMA``."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("append_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str

    def publish(self, messages: DataFrame) -> None:
        self._connected(messages.write).option("topic", self.name).save()

    def read(self) -> DataFrame:
        return decode_kafka_records(
            self._connected(self.spark.read).option("subscribe", self.name).load()
        )

    def subscribe(
        self, job_folder: str, starting_offsets: StartingOffsets = "latest"
    ) -> DataFrame:
        reader = self._connected(self.spark.readStream)
        return decode_kafka_records(
            reader.options(subscribe=self.name, startingOffsets=starting_offsets).load()
        )

    def _connected(self, builder):
        return builder.format("kafka").option("kafka.bootstrap.servers", self.servers)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files in a folder. Supports one producer at a time."""

    spark: SparkSession
    folder: str
    batch_bytes: int | None = None

    def publish(self, messages: DataFrame) -> None:
        last_offset = self.read().agg(F.max("msg_offset")).first()[0]
        base_offset = 0 if last_offset is None else last_offset + 1
        kafka_df = messages.select(
            "key",
            "value",
            F.spark_partition_id().alias("partition"),
            (row_in_task() + base_offset).alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )
        decode_kafka_records(kafka_df).write.parquet(self.folder, mode="append")

    def read(self) -> DataFrame:
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self._existing_folder())

    def subscribe(
        self, job_folder: str, starting_offsets: StartingOffsets = "latest"
    ) -> DataFrame:
        if starting_offsets not in ("latest", "earliest"):
            raise ValueError(f"unknown starting position: {starting_offsets}")
        folder = self._existing_folder()
        records = stream_parquet(self.spark, folder, RECORD_SCHEMA, self.batch_bytes)
        start_marker = SharedPath(self.spark, f"{job_folder}/_start.json")
        if not start_marker.exists():
            start_marker.write_json(starting_offsets)
        if start_marker.read_json() == "earliest":
            return records
        max_offsets = (
            self.read()
            .groupBy("partition_id")
            .agg(F.max("msg_offset").alias("_skipped"))
        )
        return (
            records.join(
                write_if_absent(max_offsets, f"{job_folder}/_start_offsets"),
                "partition_id",
                "left",
            )
            .filter(
                F.col("_skipped").isNull() | (F.col("msg_offset") > F.col("_skipped"))
            )
            .select(*records.columns)
        )

    def _existing_folder(self) -> str:
        folder = SharedPath(self.spark, self.folder)
        if not folder.exists():
            folder.make_folder()
        return folder.path


def open_topic(spark: SparkSession, uri: str, batch_bytes: int | None = None) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://<servers>/<name>``, or a ``FolderTopic`` otherwise."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri, batch_bytes)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(spark, servers, name)
