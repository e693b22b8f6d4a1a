"""Restartable streaming jobs and their basic sinks.

Each job owns one ``target`` directory, which also holds its checkpoint. Output and progress cannot
be separated by accident, and starting a job on the same target always resumes it.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clicktide.functions.times import interval_text
from clicktide.operators.aggregates import latest_per_key
from clicktide.session import temporary_settings
from clicktide.sinks.batches import BatchFolder
from clicktide.storage import SharedPath, scratch_scope

# Applied unless the session overrides them: keep state on disk, and merge session windows before
# the shuffle so that a hot key's task receives sessions instead of individual rows.
DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Each row passed to keyed logic holds a whole batch, so a row limit does not bound memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}
# On local disk, Spark's default checkpoint file manager spawns several processes per rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. ``read()`` returns the output committed to files so far."""

    spark: SparkSession
    writer: DataStreamWriter
    target: str
    read: Callable[..., DataFrame] | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    table: str | None = None

    def with_settings(self, settings: Mapping[str, str]) -> "StreamJob":
        """Return a copy of the job with extra session settings that apply only to its query."""
        return replace(self, settings={**self.settings, **settings})

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, or if None, process available data and stop."""
        if every is None:
            writer = self.writer.trigger(availableNow=True)
        else:
            writer = self.writer.trigger(processingTime=interval_text(every))
        on_local_disk = SharedPath(self.spark, self.target).path.startswith("file:")
        defaults = DEFAULT_SETTINGS | (LOCAL_DISK_SETTINGS if on_local_disk else {})
        writer = writer.option("checkpointLocation", f"{self.target}/_checkpoint")
        with temporary_settings(self.spark, self.settings, defaults):
            return writer.toTable(self.table) if self.table else writer.start()


def run_available_now(*jobs: StreamJob) -> int:
    """Run jobs concurrently on all available data, then stop them.

    Returns the number of late rows dropped by Spark's built-in stateful operators.
    """
    queries = []
    try:
        for job in jobs:
            queries.append(job.start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return sum(
        _count_dropped_rows(progress)
        for query in queries
        for progress in query.recentProgress
    )


def run_continuously(
    jobs: Sequence[StreamJob], every: timedelta, on_dropped: Callable[[int], None]
) -> None:
    """Run jobs concurrently until one ends, calling ``on_dropped`` when a batch drops late rows."""
    queries, last_reported = [], {}
    try:
        for job in jobs:
            queries.append(job.start(every))
        while not any(query.awaitTermination(1) for query in queries):
            for progress in chain.from_iterable(
                query.recentProgress for query in queries
            ):
                if _count_dropped_rows(
                    progress
                ) and progress.batchId > last_reported.get(progress.runId, -1):
                    last_reported[progress.runId] = progress.batchId
                    on_dropped(_count_dropped_rows(progress))
    finally:
        for query in queries:
            query.stop()


def _count_dropped_rows(progress: StreamingQueryProgress) -> int:
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


def get_current_batch_metadata(target: SharedPath) -> tuple[int, int, int]:
    """Return a job's current micro-batch ID, previous watermark and current watermark.

    Spark does not pass watermarks to ``foreachBatch``, but logs them in epoch milliseconds before
    a batch starts. A batch that is replayed after a crash therefore reads the same values.
    """
    offset_log = target / "_checkpoint/offsets"

    def read_watermark(batch_id: int) -> int:
        _version, metadata, *_offsets = (
            (offset_log / str(batch_id)).read_bytes().splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]

    current_id = max(int(name) for name in offset_log.names() if name.isdigit())
    return (
        current_id,
        read_watermark(current_id - 1) if current_id else 0,
        read_watermark(current_id),
    )


def drain(batch_df: DataFrame) -> None:
    """Write an unneeded replayed batch to the no-op sink so its stateful operators can commit."""
    batch_df.write.format("noop").mode("append").save()


def append_to_files(
    stream: DataFrame, target: str, file_format: str = "parquet"
) -> StreamJob:
    """Append a stream's rows to files exactly once, using Spark's file sink and its commit log."""
    spark = stream.sparkSession
    writer = stream.writeStream.format(file_format).option("path", target)
    return StreamJob(
        spark,
        writer,
        target,
        lambda: spark.read.load(target, file_format, stream.schema),
    )


def append_to_table(stream: DataFrame, table: str, target: str) -> StreamJob:
    """Append a stream's rows to a catalog table exactly once."""
    spark = stream.sparkSession

    def read() -> DataFrame:
        spark.catalog.refreshTable(table)
        return spark.table(table)

    return StreamJob(spark, stream.writeStream, target, read, table=table)


def commit_batches(
    stream: DataFrame,
    target: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    *,
    file_format: str = "parquet",
    before_commit: Callable[[str], None] | None = None,
) -> StreamJob:
    """Transform each micro-batch and commit the result to a ``BatchFolder`` exactly once.

    ``transform`` may use any batch operator, including those unsupported on streams, like ranking.
    """
    output = BatchFolder(stream.sparkSession, target, file_format)

    def commit(batch_df: DataFrame, batch_id: int) -> None:
        if output.has(batch_id):
            return drain(batch_df)
        with scratch_scope():
            output.commit(transform(batch_df), batch_id, before_commit)

    writer = stream.writeStream.foreachBatch(commit)
    return StreamJob(stream.sparkSession, writer, target, output.read)


def emit_updates(
    aggregated_df: DataFrame, keys: Sequence[str], target: str
) -> StreamJob:
    """Commit the rows updated in each micro-batch. ``read()`` returns the latest row per key."""
    job = commit_batches(aggregated_df, target)
    reader = partial(read_latest, BatchFolder(job.spark, target), keys)
    return replace(job, writer=job.writer.outputMode("update"), read=reader)


def read_latest(updates: BatchFolder, keys: Sequence[str]) -> DataFrame:
    """Return each key's row from the most recent batch that contains it."""
    return latest_per_key(updates.read(with_batch=True), keys, ["batch"]).drop("batch")
