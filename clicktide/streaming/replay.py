"""Replay archived feeds through streaming jobs, for backfills and to reproduce live results."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate
from time import sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from clicktide.functions.times import MICROSECOND, SECOND
from clicktide.session import task_count
from clicktide.sinks.files import write_lines
from clicktide.sources.tables import file_reader
from clicktide.storage import SharedPath, scratch_folder
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob, run_available_now

UNBOUNDED_WATERMARK_DELAY = timedelta(days=10_000 * 366)


class LateRowsError(RuntimeError):
    """The watermark dropped late rows during a replay, so its result is incomplete."""


def restore_text_files(lines: DataFrame, column: str) -> str:
    """Write archived text back to files, unchanged, and return their folder."""
    folder = scratch_folder(lines.sparkSession, "text")
    write_lines(lines.select(column).dropna(), folder, "append")
    return folder


def bounded_event_time(spark: SparkSession, delay: timedelta) -> EventTime:
    """Return an ``EventTime`` for a bounded input whose end is signalled by ``run_to_end``."""
    return EventTime(delay, scratch_folder(spark, "end"))


def run_to_end(*jobs: StreamJob, time: EventTime | None = None) -> None:
    """Run jobs on all available data. With ``time``, signal end of input to flush open state."""
    if time is not None:
        time.end_input(jobs[0].spark)
    if dropped := run_dropping_late_rows(*jobs):
        raise LateRowsError(f"{dropped} rows were dropped as late")


def run_dropping_late_rows(*jobs: StreamJob) -> int:
    """Run jobs on all available data and return the number of rows dropped as late."""
    return run_available_now(*map(_with_partition_settings, jobs))


def run_until_drained(job: StreamJob, trigger_interval: timedelta = SECOND) -> None:
    """Run a processing-time job until its input is consumed and its state is empty."""
    metrics_settings = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    query = _with_partition_settings(job.with_settings(metrics_settings)).start(
        trigger_interval
    )
    try:
        while not query.awaitTermination(1):
            progress = query.lastProgress
            if progress and not any(
                state.numRowsTotal for state in progress.stateOperators
            ):
                return
    finally:
        query.stop()


def _with_partition_settings(job: StreamJob) -> StreamJob:
    defaults = {"spark.sql.shuffle.partitions": str(task_count(job.spark))}
    return replace(job, settings={**defaults, **job.settings})


def run_replay(
    build_job: Callable[..., StreamJob],
    *feeds: DataFrame,
    arrival: str = "arrival_ts",
    target: str | None = None,
) -> StreamJob:
    """Replay ``feeds`` through the job from ``build_job(*streams, target)`` and return that job.

    If ``target`` belongs to an earlier replay, the job resumes with the feeds as additional input.
    """
    target = target or scratch_folder(feeds[0].sparkSession, "job")
    replay = Replay(*feeds, arrival=arrival, folder=f"{target}/_delivered")
    job = build_job(*map(replay.stream, feeds), target)
    replay.run(job)
    return job


def run_event_time_replay(
    build_job: Callable[..., StreamJob],
    *feeds: DataFrame,
    delay: timedelta | None = None,
) -> StreamJob:
    """Like ``run_replay`` for ``build_job(*streams, time, target)``, but signals end of input.

    If ``delay`` is omitted, it is inferred from how far out of order the feeds' ``ts`` values are.
    """
    spark = feeds[0].sparkSession
    replay = Replay(*feeds)
    time = (
        replay.event_time(*feeds) if delay is None else bounded_event_time(spark, delay)
    )
    job = build_job(*map(replay.stream, feeds), time, scratch_folder(spark, "job"))
    replay.run(job, time=time)
    return job


def run_wall_clock_replay(
    build_job: Callable[..., StreamJob], feed: DataFrame, silence: timedelta
) -> StreamJob:
    """Like ``run_replay`` for a processing-time job; sleeps for ``silence`` after each delivery."""
    replay = Replay(feed)
    job = build_job(replay.stream(feed), scratch_folder(feed.sparkSession, "job"))
    replay.run(job, silence=silence)
    return job


def run_backfill(build_job: Callable[..., StreamJob], *streams: DataFrame) -> StreamJob:
    """Run ``build_job(*streams, time, target)`` to completion on tables streamed in place.

    No data is copied. Storage order is unrelated to event time, so the watermark delay is unbounded.
    """
    spark = streams[0].sparkSession
    time = bounded_event_time(spark, UNBOUNDED_WATERMARK_DELAY)
    job = build_job(*streams, time, scratch_folder(spark, "job"))
    run_to_end(job, time=time)
    return job


class Replay:
    """Delivers archived feeds to streaming jobs in arrival order, one chunk at a time.

    Each delivery is one micro-batch. The jobs stop after it and resume from their checkpoints.
    Feeds are split into ``deliveries`` evenly sized chunks or, if ``pick_ups`` is given, into one
    chunk for the rows arriving before each of those cutoff times and one for the remainder.
    """

    def __init__(
        self,
        *feeds: DataFrame,
        arrival: str = "arrival_ts",
        deliveries: int = 2,
        pick_ups: Sequence[datetime] = (),
        folder: str | None = None,
    ):
        self._spark = feeds[0].sparkSession
        self._folder = folder or scratch_folder(self._spark, "deliveries")
        self._arrival = F.col(arrival)
        self._cuts = [F.lit(cutoff - MICROSECOND) for cutoff in pick_ups]
        self._cuts = self._cuts or _compute_delivery_boundaries(
            feeds, arrival, deliveries
        )
        self._feeds: list[tuple[DataFrame, Callable[[DataFrame], None]]] = []

    def stream(self, feed: DataFrame, batch_bytes: int | None = None) -> DataFrame:
        """Register ``feed`` for replay and return the stream that reads it.

        ``batch_bytes`` splits a delivery into several micro-batches, in no particular order.
        """
        reader = file_reader(self._spark, batch_bytes).schema(feed.schema)
        return reader.parquet(self.parquet_folder(feed))

    def parquet_folder(self, feed: DataFrame) -> str:
        """Register ``feed`` for replay as Parquet files and return their folder."""
        folder = self._next_inbox()
        self._feeds.append((feed, lambda chunk: chunk.write.parquet(folder, "append")))
        return folder

    def text_folder(self, feed: DataFrame, column: str) -> str:
        """Register the lines in ``column`` for replay as text files and return their folder."""
        folder = self._next_inbox()
        self._feeds.append(
            (feed, lambda chunk: write_lines(chunk.select(column), folder, "append"))
        )
        return folder

    def event_time(self, *events: DataFrame, ts: str = "ts") -> EventTime:
        """Return an ``EventTime`` whose watermark delay is just long enough to avoid late rows."""
        delivery = F.coalesce(
            *(F.when(condition, i) for i, condition in enumerate(self._deliveries()))
        )
        columns = (delivery.alias("delivery"), F.unix_micros(ts).alias("at"))
        timestamps = reduce(DataFrame.union, (rows.select(*columns) for rows in events))
        ranges = sorted(
            timestamps.dropna()
            .groupBy("delivery")
            .agg(F.min("at"), F.max("at"))
            .collect()
        )
        high_water_marks = accumulate((max_ts for _, _, max_ts in ranges), max)
        lags = [
            max_seen - min_ts
            for max_seen, (_, min_ts, _) in zip(high_water_marks, ranges[1:])
        ]
        return bounded_event_time(self._spark, max([0, *lags]) * MICROSECOND + SECOND)

    def run(
        self,
        *jobs: StreamJob,
        time: EventTime | None = None,
        silence: timedelta | None = None,
    ) -> None:
        """Run the jobs after each delivery, signalling end of input on ``time`` with the last.

        If ``silence`` is set, sleep that long after each run, then rerun with no new input.
        """
        for delivery_number in self.rounds():
            run_to_end(*jobs, time=time if delivery_number > len(self._cuts) else None)
            if silence:
                sleep(silence.total_seconds())
                run_to_end(*jobs)

    def rounds(self) -> Iterator[int]:
        """Write one delivery at a time and yield its 1-based number."""
        for delivery_number, condition in enumerate(self._deliveries(), start=1):
            for feed, write in self._feeds:
                write(feed.filter(condition))
            yield delivery_number

    def _next_inbox(self) -> str:
        folder = SharedPath(self._spark, f"{self._folder}/feed-{len(self._feeds)}")
        folder.make_folder()
        return folder.path

    def _deliveries(self) -> list[Column]:
        """Return each delivery's arrival filter as a range predicate, to allow data skipping."""
        lower_bounds = [F.lit(True), *(self._arrival > cutoff for cutoff in self._cuts)]
        upper_bounds = [
            self._arrival.isNull() | (self._arrival <= cutoff) for cutoff in self._cuts
        ]
        return [
            lower & upper
            for lower, upper in zip(lower_bounds, [*upper_bounds, F.lit(True)])
        ]


def _compute_delivery_boundaries(
    feeds: Sequence[DataFrame], arrival: str, deliveries: int
) -> list[Column]:
    """Return the inclusive upper bound on ``arrival`` for each delivery except the last."""
    is_timestamp = isinstance(feeds[0].schema[arrival].dataType, TimestampType)
    numeric_arrival = (
        F.unix_micros(arrival) if is_timestamp else F.col(arrival)
    ).alias("at")
    arrivals = reduce(DataFrame.union, (feed.select(numeric_arrival) for feed in feeds))
    fractions = [i / deliveries for i in range(1, deliveries + 1)]
    quantiles = arrivals.agg(F.percentile_approx("at", fractions, 100)).first()[0] or []
    return [
        F.timestamp_micros(F.lit(q)) if is_timestamp else F.lit(q)
        for q in quantiles[:-1]
    ]
