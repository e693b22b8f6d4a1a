"""Readers for archived feeds, each stored as a Parquet table at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clicktide.storage import SharedPath

_TIMESTAMP_COLUMNS = "ts timestamp, arrival_ts timestamp"

SCHEMAS = {
    "behavior_lines": "line_id long, line string",
    "behavior_topic": "partition_id long, msg_offset long, append_ts timestamp, msg_value string",
    "conversations": "conv_id long, turn long, role string, text string",
    "documents": "doc_id long, text string",
    "keyed_lines": "line_id long, feed string, line string, arrival_ts timestamp",
    "keyed_values": f"value_id long, item_key string, amount int, {_TIMESTAMP_COLUMNS}",
    "login_attempts": f"attempt_id long, username string, outcome string, {_TIMESTAMP_COLUMNS}",
    "order_events": f"event_id long, order_id string, kind string, {_TIMESTAMP_COLUMNS}",
    "page_visits": f"visit_id long, username string, url string, {_TIMESTAMP_COLUMNS}",
    "provider_receipts": f"receipt_id long, order_id string, {_TIMESTAMP_COLUMNS}",
    "sensor_readings": (
        "reading_id long, sensor_id string, temperature double, arrival_ts timestamp"
    ),
    "url_controls": "control_id long, url string, ts timestamp",
    "visit_changes": "message_id long, payload string, arrival_ts timestamp",
    "visit_csv_lines": "file_name string, line string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a stream without copying its files."""
    return stream_parquet(spark, f"{folder}/{name}.parquet", SCHEMAS[name], batch_bytes)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream an existing Parquet folder or file."""
    location = SharedPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(path)
    # The streaming file source rejects a single file's path, but accepts a glob that matches it.
    parent, _, name = location.path.rpartition("/")
    return (
        file_reader(spark, batch_bytes).schema(schema).parquet(f"{parent}/{{{name}}}")
    )


def file_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader, optionally limited to about ``batch_bytes`` per micro-batch.

    Without a limit, each micro-batch reads all new files. Otherwise the oldest files are read first
    and the rest are deferred to later batches. Files are never split across batches.
    """
    reader = spark.readStream
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )
