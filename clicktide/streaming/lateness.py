"""Late data handling for streams, using the per-row watermark from ``operators.lateness``.

The high-water mark is saved with every micro-batch, so a replayed batch is routed the same way and
lateness does not depend on batch boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import add_duration
from clicktide.operators.closing_sessions import sessionize_with_watermark
from clicktide.operators.lateness import (
    DROPPED,
    LatenessPolicy,
    corrected_counts,
    on_time_counts,
    union_with_watermark,
    watermark,
    count_window_timeliness,
    with_high_water_mark,
)
from clicktide.operators.routing import SplitResult, split_rows
from clicktide.operators.windows import WINDOW_BOUNDS, Windows
from clicktide.storage import materialize
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.outputs import LATE, QUARANTINE
from clicktide.streaming.steps import MicroBatchContext, process_micro_batches


@dataclass(frozen=True)
class OrderedFeed:
    """A stream whose micro-batches are ordered by its ``arrival`` columns.

    ``parse`` splits a batch into typed rows with an event time ``ts`` and rows to quarantine.
    """

    stream: DataFrame
    arrival: Sequence[str]
    parse: Callable[[DataFrame], SplitResult]


@dataclass(frozen=True)
class _HighWaterMark:
    before: Column
    after: Column


def route_late_rows(feed: OrderedFeed, time: EventTime, target: str) -> StreamJob:
    """Emit rows with the ``watermark`` at their arrival; strictly older rows go to ``LATE``."""

    def process_batch(
        rows: DataFrame, batch: MicroBatchContext, _: _HighWaterMark
    ) -> None:
        watermarked = rows.withColumn("watermark", watermark(time.delay)).drop(
            "high_water"
        )
        late, on_time = split_rows(watermarked, F.col("ts") < F.col("watermark"))
        batch.emit(on_time)
        batch.emit(late, LATE)

    return _process_with_high_water_mark(feed, time, process_batch, target)


def union_with_watermark_live(
    streams: Mapping[str, DataFrame],
    arrival: Sequence[str],
    parse: Callable[[DataFrame], SplitResult],
    delay: timedelta,
    target: str,
) -> StreamJob:
    """Run ``union_with_watermark`` on named streams, emitting rows without waiting for idle feeds.

    Each feed's high-water mark is carried over as one row with a null arrival, so it sorts first.
    """

    def process_batch(raw: DataFrame, batch: MicroBatchContext) -> None:
        events, malformed = parse(raw)
        batch.emit(malformed, QUARANTINE)
        rows = materialize(batch.with_carried("high_waters", events))
        feeds = {name: rows.filter(F.col("feed") == name) for name in streams}
        batch.emit(
            union_with_watermark(feeds, arrival, delay).filter(F.isnotnull(arrival[0]))
        )
        batch.carry("high_waters", rows.groupBy("feed").agg(F.max("ts").alias("ts")))

    tagged = (
        stream.withColumn("feed", F.lit(name)) for name, stream in streams.items()
    )
    return process_micro_batches(
        reduce(DataFrame.unionByName, tagged), process_batch, target
    )


def count_windows_with_lateness(
    feed: OrderedFeed,
    keys: Sequence[str],
    windows: Windows,
    grace: timedelta,
    time: EventTime,
    target: str,
) -> StreamJob:
    """Emit ``keys, window_start, window_end, cnt, kind`` as each tumbling window closes.

    During the following ``grace`` period, each late row emits a corrected count. After that, the
    window's state is evicted and further rows go to the ``LATE`` output.
    """
    policy = LatenessPolicy(windows, time.delay, grace)
    end = F.col("window_end")

    def process_batch(
        rows: DataFrame, batch: MicroBatchContext, high_water_mark: _HighWaterMark
    ) -> None:
        dropped, accepted = split_rows(rows, policy.timeliness() == DROPPED)
        batch.emit(dropped.drop("high_water"), LATE)
        batch_counts = count_window_timeliness(accepted, keys, policy).withColumn(
            "emitted", F.lit(0).cast("long")
        )
        counts = materialize(
            batch.with_carried("tallies", batch_counts)
            .groupBy(*keys, *WINDOW_BOUNDS)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("on_time", "late_updates", "emitted")
                )
            )
        )
        is_newly_closed = policy.is_closed(
            end, high_water_mark.after
        ) & ~policy.is_closed(end, high_water_mark.before)
        corrections = corrected_counts(counts, keys, F.col("emitted"))
        batch.emit(
            on_time_counts(counts.filter(is_newly_closed), keys).unionByName(
                corrections
            )
        )
        unexpired = counts.filter(~policy.is_sealed(end, high_water_mark.after))
        batch.carry("tallies", unexpired.withColumn("emitted", F.col("late_updates")))

    return _process_with_high_water_mark(feed, time, process_batch, target)


def closing_sessions_live(
    feed: OrderedFeed, keys: Sequence[str], gap: timedelta, time: EventTime, target: str
) -> StreamJob:
    """Run ``sessionize_with_watermark`` on a stream, emitting each session once as it closes."""

    def process_batch(
        rows: DataFrame, batch: MicroBatchContext, high_water_mark: _HighWaterMark
    ) -> None:
        closes_at = add_duration("session_end", time.delay)
        if (open_sessions := batch.carried("sessions")) is not None:
            open_sessions = open_sessions.filter(closes_at > high_water_mark.before)
        sessions = sessionize_with_watermark(
            rows, keys, feed.arrival, gap, time.delay, "ts", open_sessions
        )
        batch.emit(
            batch.carry("sessions", sessions).filter(closes_at <= high_water_mark.after)
        )

    return _process_with_high_water_mark(feed, time, process_batch, target)


def _process_with_high_water_mark(
    feed: OrderedFeed,
    time: EventTime,
    handler: Callable[[DataFrame, MicroBatchContext, _HighWaterMark], None],
    target: str,
) -> StreamJob:
    """Parse each batch and call ``handler`` with its rows and the cross-batch high-water mark."""

    def to_timestamp(micros: int | None) -> Column:
        return F.timestamp_micros(F.lit(micros).cast("long"))

    def process_batch(raw: DataFrame, batch: MicroBatchContext) -> None:
        events, malformed = feed.parse(raw.filter(F.col("_end").isNull()).drop("_end"))
        batch.emit(malformed, QUARANTINE)
        before = to_timestamp(batch.notes.get("high_water"))
        annotated = with_high_water_mark(events, feed.arrival)
        rows = materialize(
            annotated.withColumn("high_water", F.greatest("high_water", before))
        )
        timestamps = rows.select("ts").union(raw.select("_end"))
        after_micros = timestamps.agg(
            F.unix_micros(F.greatest(F.max("ts"), before))
        ).first()[0]
        batch.notes["high_water"] = after_micros
        handler(rows, batch, _HighWaterMark(before, to_timestamp(after_micros)))

    stream = feed.stream.withColumn("_end", to_timestamp(None))
    return process_micro_batches(
        time.with_end_marker(stream, "_end"), process_batch, target
    )
