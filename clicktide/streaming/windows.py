"""Streaming window and session aggregations, each emitted once when the watermark closes it.

These use Spark's built-in aggregations, which partially aggregate hot keys before the shuffle. Late
rows for closed windows are dropped, which ``run_available_now`` and ``run_continuously`` report.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import (
    MICROSECOND,
    MILLISECOND,
    ZERO_DURATION,
    interval_text,
    to_micros,
    add_duration,
)
from clicktide.operators.aggregates import count_by
from clicktide.operators.ranking import top_n, top_n_per_window
from clicktide.operators.windows import WINDOW_BOUNDS, Windows, validate_tick_interval
from clicktide.storage import SharedPath
from clicktide.streaming.event_time import EventTime, aligned_epoch_offset
from clicktide.streaming.group_state import KeyedValueState, MemberContext
from clicktide.streaming.in_order import process_groups_in_order
from clicktide.streaming.jobs import StreamJob, get_current_batch_metadata
from clicktide.streaming.keyed import EVENT_TIME, Results, RowLogic, Timed
from clicktide.streaming.outputs import commit_main
from clicktide.streaming.steps import RetainedRows


def with_shifted_watermark(
    stream: DataFrame, ts: str, time: EventTime, epoch_offset: timedelta
) -> DataFrame:
    """Shift ``ts`` forward by ``epoch_offset`` and define the watermark on it."""
    return time.watermarked(stream.withColumn(ts, add_duration(ts, epoch_offset)), ts)


def unshifted_window_bounds(
    window: str, epoch_offset: timedelta, names: Sequence[str] = WINDOW_BOUNDS
) -> list[Column]:
    """Return a window struct's start and end as columns, shifted back by ``epoch_offset``."""
    bounds = (
        add_duration(F.col(window)[field], -epoch_offset) for field in ("start", "end")
    )
    return [bound.alias(name) for bound, name in zip(bounds, names)]


def closed_window_counts(
    stream: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    time: EventTime,
    ts: str = "ts",
    identity: Sequence[str] = (),
) -> DataFrame:
    """Count rows per key and window: ``keys, window_start, window_end, cnt``.

    Rows are deduplicated on the ``identity`` columns, if given, and counted per pane. Only closed
    panes are added to sliding windows, so a row is counted in all of its windows or in none.
    """
    epoch_offset = aligned_epoch_offset(windows.slide)
    df = with_shifted_watermark(
        stream.select(*keys, *identity, ts), ts, time, epoch_offset
    )
    df = df.select(*keys, *identity, windows.panes.grouping(ts))
    if identity:
        # Unlike dropDuplicates on a stream, an aggregation deduplicates before the shuffle.
        df = count_by(df, df.columns)
    counts = count_by(df, [*keys, "window"])
    if windows.overlap:
        panes = counts.withColumnRenamed("window", "pane")
        counts = panes.groupBy(*keys, windows.grouping("pane")).agg(
            F.sum("cnt").alias("cnt")
        )
    return counts.select(*keys, *unshifted_window_bounds("window", epoch_offset), "cnt")


def closed_window_distinct(
    stream: DataFrame, value_col: str, windows: Windows, time: EventTime, ts: str = "ts"
) -> DataFrame:
    """Count each window's distinct non-null values exactly: ``window_start, window_end, cnt``.

    State is keyed by window and value, so a large window is distributed across all tasks.
    """
    epoch_offset = aligned_epoch_offset(windows.slide)
    df = with_shifted_watermark(
        stream.select(value_col, ts).dropna(), ts, time, epoch_offset
    )
    distinct_df = count_by(df, [windows.grouping(ts), value_col])
    return count_by(distinct_df, ["window"]).select(
        *unshifted_window_bounds("window", epoch_offset), "cnt"
    )


def closed_window_rows(
    stream: DataFrame, windows: Windows, time: EventTime, ts: str = "ts"
) -> DataFrame:
    """Buffer each tumbling window's rows and emit them in the micro-batch that closes it.

    Buffered rows are keyed by a content hash to avoid skew from large windows or hot keys.
    """
    df = stream.select(ts, F.struct("*").alias("_row"))
    watermarked_df = with_shifted_watermark(
        df, ts, time, aligned_epoch_offset(windows.slide)
    )
    grouped = watermarked_df.groupBy(windows.grouping(ts), F.xxhash64("_row"))
    return grouped.agg(F.collect_list("_row").alias("_rows")).select(F.inline("_rows"))


def rank_closed_windows(
    counts: DataFrame,
    item_col: str,
    n: int,
    target: str,
    windows: Windows | None = None,
) -> StreamJob:
    """Commit the ``top_n`` of ``closed_window_counts``, which emits a window in a single batch.

    If ``windows`` is given, ``counts`` must be computed over ``windows.panes``. This is far cheaper
    for sliding windows: a closed pane is stored once until its last window closes, not per window.
    """
    if windows is None or not windows.overlap:
        return commit_main(
            counts, target, lambda batch_df: top_n(batch_df, WINDOW_BOUNDS, item_col, n)
        )
    root = SharedPath(counts.sparkSession, target)
    retained_panes = RetainedRows(root)
    epoch_offset = aligned_epoch_offset(windows.panes.slide)

    def get_first_open_start(watermark_ms: int) -> Column:
        watermark_ts = add_duration(
            F.timestamp_millis(F.lit(watermark_ms)), -epoch_offset
        )
        return F.unix_micros(windows.earliest_start(watermark_ts))

    def rank_batch(batch_df: DataFrame) -> DataFrame:
        batch_id, prev_watermark, watermark = get_current_batch_metadata(root)
        prev_open_start = get_first_open_start(prev_watermark)
        open_start = get_first_open_start(watermark)
        first_start = F.unix_micros(windows.earliest_start("window_start"))
        stop = F.unix_micros(windows.latest_start("window_start")) + to_micros(
            windows.slide
        )
        panes = retained_panes.add(
            batch_df.select(item_col, "window_start", "cnt"),
            batch_id,
            stop > prev_open_start,
        )
        # Clamp each pane's window range so that only windows closed by this batch are ranked.
        closing_ranges = panes.select(
            item_col,
            F.greatest(first_start, prev_open_start).alias("first_start"),
            F.least(stop, open_start).alias("stop"),
            "cnt",
        ).filter(F.col("first_start") < F.col("stop"))
        return top_n_per_window(closing_ranges, item_col, windows, n)

    return commit_main(counts, target, rank_batch)


def early_counts_live(
    stream: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    tick: timedelta,
    time: EventTime,
    ts: str = "ts",
) -> DataFrame:
    """Compute ``early_firing_counts`` on a stream, firing each tick when the watermark passes it.

    Rows are counted per tick. An open window's state holds its next tick and running count. Ticks
    with the same count are emitted as ranges, which are exploded only after the last shuffle.
    """
    validate_tick_interval(size, tick)
    epoch_offset = aligned_epoch_offset(tick)
    last_tick = size // tick

    def process_panes(
        panes: Iterator[tuple], context: MemberContext
    ) -> Iterator[tuple]:
        start, pending_tick, count = context.state.so_far.get((None, None, 0))
        for *_, start, offset, pane_count in panes:
            first_counted_tick = -(-offset // to_micros(tick))
            pending_tick = pending_tick or offset // to_micros(tick) + 1
            if pending_tick < first_counted_tick:
                yield pending_tick, first_counted_tick - 1, count
                pending_tick = first_counted_tick
            count += pane_count
        yield from fire_due_ticks(start, pending_tick, count, context)

    def fire_due_ticks(
        start: datetime, pending_tick: int, count: int, context: MemberContext
    ) -> Results:
        last_due_tick = min((context.now - start - MICROSECOND) // tick, last_tick)
        next_tick = max(pending_tick, last_due_tick + 1)
        context.state.so_far.set(
            (start, next_tick, count) if next_tick <= last_tick else None
        )
        if next_tick <= last_tick:
            context.set_timer(start + next_tick * tick + MICROSECOND)
        return (
            [(pending_tick, last_due_tick, count)]
            if pending_tick <= last_due_tick
            else []
        )

    def on_timer(_: datetime, context: MemberContext) -> Results:
        window_state = context.state.so_far.get()
        return window_state and fire_due_ticks(*window_state, context)

    offset = F.pmod(F.unix_micros(ts) - to_micros(epoch_offset), F.lit(to_micros(size)))
    panes = (
        with_shifted_watermark(stream.select(*keys, ts), ts, time, epoch_offset)
        .withColumn(
            "window_start",
            Windows.tumbling(size).latest_start(add_duration(ts, -epoch_offset)),
        )
        .groupBy(
            *keys, "window_start", Windows.tumbling(tick, MICROSECOND).grouping(ts)
        )
        .agg(F.min(offset).alias("_offset"), F.count("*").alias("cnt"))
        .drop("window")
    )
    logic = RowLogic(
        process_panes,
        "_from long, _to long, cnt long",
        on_timer,
        {"so_far": KeyedValueState},
    )
    closed_panes = Timed(panes, EVENT_TIME, epoch_offset)
    tick_ranges = process_groups_in_order(
        closed_panes, [*keys, "window_start"], ["_offset"], logic
    )
    tick_ts = F.timestamp_micros(
        F.unix_micros("window_start") + F.col("_tick") * to_micros(tick)
    )
    is_final = F.col("_tick") == last_tick
    return tick_ranges.withColumn(
        "_tick", F.explode(F.sequence("_from", "_to"))
    ).select(
        *keys,
        "window_start",
        add_duration("window_start", size).alias("window_end"),
        F.when(is_final, add_duration(tick_ts, -MILLISECOND))
        .otherwise(tick_ts)
        .alias("fired_at"),
        "cnt",
        is_final.alias("is_final"),
    )


def closed_sessions(
    stream: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    time: EventTime,
    ts: str = "ts",
) -> DataFrame:
    """Sessionize rows per key: ``keys, session_start, session_end, cnt``."""
    # A row exactly at a session's end still belongs to it, so the watermark must be past that end.
    epoch_offset = aligned_epoch_offset(gap) + MICROSECOND
    df = with_shifted_watermark(stream.select(*keys, ts), ts, time, epoch_offset)
    counts = count_by(df, [*keys, F.session_window(ts, interval_text(gap))])
    bounds = unshifted_window_bounds(
        "session_window", epoch_offset, ("session_start", "session_end")
    )
    return counts.select(*keys, *bounds, "cnt")


def wall_clock_counts(
    stream: DataFrame, keys: Sequence[str], windows: Windows
) -> DataFrame:
    """Count rows per key and processing-time window, using the micro-batch start time.

    Write it with ``emit_updates``, since an idle stream would never close its last window.
    """
    timestamped_df = stream.select(*keys, F.current_timestamp().alias("seen_at"))
    df = timestamped_df.withWatermark("seen_at", interval_text(windows.size))
    counts = count_by(df, [*keys, windows.grouping("seen_at")])
    return counts.select(
        *keys, *unshifted_window_bounds("window", ZERO_DURATION), "cnt"
    )
