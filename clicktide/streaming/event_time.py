"""Event-time handling for streams: watermark delay and end-of-input signaling."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import interval_text, to_micros, add_duration
from clicktide.storage import SharedPath

# Epoch microseconds, over 140,000 years in the future.
MAX_EVENT_TIME = 2**62

# Event-time column shifted forward so that every calendar date falls after the epoch.
SHIFTED_TIME_COLUMN = "clock"
EVENT_TIME_OFFSET = timedelta(days=1_000_000)


def aligned_epoch_offset(step: timedelta) -> timedelta:
    """Return a multiple of ``step`` that shifts any calendar date past the epoch.

    Spark's watermark starts at the epoch and drops rows at or before it, such as those from a
    device with a reset clock. Operators add this offset to event time and subtract it from results.
    """
    return step * -(-EVENT_TIME_OFFSET // step)


def shifted_time_sql(ts: str) -> str:
    """Return SQL that adds ``EVENT_TIME_OFFSET`` to ``ts``, for use in a ``WATERMARK`` clause."""
    return f"timestamp_micros(unix_micros({ts}) + {to_micros(EVENT_TIME_OFFSET)})"


def unshifted_time_sql(shifted_ts: str) -> str:
    """Return SQL that converts a shifted timestamp, such as a window bound, back to event time."""
    return (
        f"timestamp_micros(unix_micros({shifted_ts}) - {to_micros(EVENT_TIME_OFFSET)})"
    )


@dataclass(frozen=True)
class EventTime:
    """Watermark configuration that allows rows to lag the latest event time by ``delay``.

    A stream is unbounded, so its final windows and timers stay pending. A job configured with an
    ``end_signal`` directory finalizes them all after ``end_input`` is called.
    """

    delay: timedelta
    end_signal: str | None = None

    def with_end_marker(self, stream: DataFrame, ts: str) -> DataFrame:
        """At end of input, add a row with ``ts`` at ``MAX_EVENT_TIME`` and other columns null."""
        if self.end_signal is None:
            return stream
        spark = stream.sparkSession
        SharedPath(spark, self.end_signal).make_folder()
        marker = F.timestamp_micros(F.lit(MAX_EVENT_TIME)).alias(ts)
        marker_stream = spark.readStream.text(self.end_signal).select(marker)
        return stream.unionByName(marker_stream, allowMissingColumns=True)

    def watermarked(self, stream: DataFrame, ts: str) -> DataFrame:
        """Set a watermark on ``ts``, filtering out null timestamps and the end marker."""
        # A nondeterministic predicate blocks pushdown of later filters that could drop the marker.
        is_data_row = (F.unix_micros(ts) < MAX_EVENT_TIME) | (
            F.spark_partition_id() < 0
        )
        return (
            self.with_end_marker(stream.filter(F.col(ts).isNotNull()), ts)
            .withWatermark(ts, interval_text(self.delay))
            .filter(is_data_row)
        )

    def with_clock(self, stream: DataFrame, ts: str) -> DataFrame:
        """Add a watermarked ``SHIFTED_TIME_COLUMN`` for steps that divide a day, keeping ``ts``."""
        return self.watermarked(
            stream.withColumn(SHIFTED_TIME_COLUMN, add_duration(ts, EVENT_TIME_OFFSET)),
            SHIFTED_TIME_COLUMN,
        )

    def end_input(self, spark: SparkSession) -> None:
        """Signal end of input. Call this only while the job is stopped or has caught up."""
        if self.end_signal is None:
            raise ValueError("this stream has no end signal")
        signal_path = SharedPath(spark, self.end_signal) / "end"
        if not signal_path.exists():
            signal_path.write_json("end of input")
