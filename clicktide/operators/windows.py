"""Counts over tumbling and sliding event-time windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import (
    MICROSECOND,
    MILLISECOND,
    ZERO_DURATION,
    ceil_time,
    floor_time,
    interval_text,
    to_micros,
    add_duration,
)
from clicktide.operators.aggregates import count_by
from clicktide.operators.routing import filter_not_null

WINDOW_BOUNDS = ("window_start", "window_end")


@dataclass(frozen=True)
class Windows:
    """Half-open windows of ``size`` that start every ``slide``, from the epoch plus ``offset``."""

    size: timedelta
    slide: timedelta
    offset: timedelta = ZERO_DURATION

    def __post_init__(self):
        if not ZERO_DURATION <= self.offset < self.slide <= self.size:
            raise ValueError("windows need 0 <= offset < slide <= size")

    @classmethod
    def tumbling(cls, size: timedelta, offset: timedelta = ZERO_DURATION) -> "Windows":
        return cls(size, size, offset)

    @property
    def overlap(self) -> bool:
        return self.slide < self.size

    @property
    def panes(self) -> "Windows":
        """The largest tumbling windows that evenly divide each of these windows."""
        pane_size = gcd(to_micros(self.size), to_micros(self.slide)) * MICROSECOND
        return Windows.tumbling(pane_size, self.offset % pane_size)

    def grouping(self, ts: Column | str) -> Column:
        """Return the Spark ``window`` struct that streaming aggregations must group by."""
        return F.window(ts, *map(interval_text, (self.size, self.slide, self.offset)))

    def latest_start(self, ts: Column | str) -> Column:
        """Return the start of the last window containing ``ts``."""
        return floor_time(ts, self.slide, self.offset)

    def earliest_start(self, ts: Column | str) -> Column:
        """Return the start of the first window containing ``ts``."""
        return self.latest_start(add_duration(ts, self.slide - self.size))

    def bounds(self, ts: Column | str) -> dict[str, Column]:
        """Return ``window_start`` and ``window_end`` of the tumbling window containing ``ts``."""
        if self.overlap:
            raise ValueError("a row lies in several sliding windows")
        start = self.latest_start(ts)
        return {"window_start": start, "window_end": add_duration(start, self.size)}


def window_counts(
    df: DataFrame, keys: Sequence[str], windows: Windows, ts_col: str = "ts"
) -> DataFrame:
    """Count rows per key and window, returning ``keys, window_start, window_end, cnt``.

    Empty windows are omitted, and rows with a null timestamp are dropped.
    """
    if windows.overlap:
        return explode_windows(
            merge_panes_into_runs(pane_counts(df, keys, windows, ts_col), keys), windows
        )
    return count_by(
        filter_not_null(df, ts_col).withColumns(windows.bounds(ts_col)),
        [*keys, *WINDOW_BOUNDS],
    )


def pane_counts(
    df: DataFrame, keys: Sequence[str], windows: Windows, ts_col: str = "ts"
) -> DataFrame:
    """Count rows per key and pane, a time interval whose rows all belong to the same windows.

    Those windows start in the range ``[first_start, stop)``, in epoch microseconds. This
    pre-aggregation reduces even a hot key to one or two rows per slide.
    """
    first_start = F.unix_micros(windows.earliest_start(ts_col)).alias("first_start")
    stop = (
        F.unix_micros(windows.latest_start(ts_col)) + to_micros(windows.slide)
    ).alias("stop")
    return count_by(filter_not_null(df, ts_col), [*keys, first_start, stop])


def merge_panes_into_runs(panes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping panes into runs of windows with the same count, preserving the columns.

    Each pane adds its count at its first window and subtracts it after its last. A running sum of
    these deltas per key avoids replicating each pane into all of its windows.
    """
    count_deltas = F.stack(F.lit(2), "first_start", "cnt", "stop", -F.col("cnt"))
    window_spec = Window.partitionBy(*keys).orderBy("first_start")
    return (
        panes_df.select(*keys, count_deltas.alias("first_start", "_change"))
        .select(
            *keys,
            "first_start",
            F.lead("first_start").over(window_spec).alias("stop"),
            F.sum("_change")
            .over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
            .alias("cnt"),
        )
        .filter((F.col("cnt") > 0) & (F.col("stop") > F.col("first_start")))
    )


def explode_windows(runs_df: DataFrame, windows: Windows) -> DataFrame:
    """Explode runs from ``merge_panes_into_runs`` into ``keys, window_start, window_end, cnt``."""
    slide_micros = to_micros(windows.slide)
    keys = runs_df.drop("first_start", "stop", "cnt").columns
    starts = F.explode(
        F.sequence("first_start", F.col("stop") - slide_micros, F.lit(slide_micros))
    )
    start = F.timestamp_micros("_start")
    return runs_df.withColumn("_start", starts).select(
        *keys,
        start.alias("window_start"),
        add_duration(start, windows.size).alias("window_end"),
        "cnt",
    )


def validate_tick_interval(window_size: timedelta, tick: timedelta) -> None:
    if window_size % tick or tick <= MILLISECOND:
        raise ValueError("a tick must exceed a millisecond and divide the window size")


def tick_counts(
    df: DataFrame,
    keys: Sequence[str],
    window_size: timedelta,
    tick: timedelta,
    ts_col: str = "ts",
) -> DataFrame:
    """Return the earliest timestamp and row count per key, window and tick as ``keys, ts, cnt``."""
    return (
        filter_not_null(df, ts_col)
        .groupBy(*keys, floor_time(ts_col, window_size), ceil_time(ts_col, tick))
        .agg(F.min(ts_col).alias("ts"), F.count("*").alias("cnt"))
        .select(*keys, "ts", "cnt")
    )


def early_firing_counts(
    counts_df: DataFrame, keys: Sequence[str], window_size: timedelta, tick: timedelta
) -> DataFrame:
    """Emit each tumbling window's running count at every tick after its first row.

    ``counts_df`` is the output of ``tick_counts``. Ticks fire even when there are no new rows. A
    final firing, flagged ``is_final``, has the full count and is timestamped one millisecond before
    the window ends.
    """
    validate_tick_interval(window_size, tick)
    tick_micros = to_micros(tick)
    ticks_df = counts_df.withColumns(
        {
            **Windows.tumbling(window_size).bounds("ts"),
            "_tick": F.unix_micros(ceil_time("ts", tick)),
        }
    )
    window_spec = Window.partitionBy(*keys, "window_start").orderBy("ts")
    running_frame = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    end_micros = F.unix_micros("window_end")
    first_tick = (
        F.unix_micros(floor_time(F.min("ts").over(running_frame), tick)) + tick_micros
    )
    runs_df = ticks_df.select(
        *keys,
        *WINDOW_BOUNDS,
        F.greatest("_tick", first_tick).alias("_from"),
        F.coalesce(F.lead("_tick").over(window_spec) - tick_micros, end_micros).alias(
            "_to"
        ),
        F.sum("cnt").over(running_frame).alias("cnt"),
    ).filter(F.col("_from") <= F.col("_to"))
    is_final = F.col("_tick") == end_micros
    fired_at = F.when(is_final, end_micros - to_micros(MILLISECOND)).otherwise(
        F.col("_tick")
    )
    return runs_df.withColumn(
        "_tick", F.explode(F.sequence("_from", "_to", F.lit(tick_micros)))
    ).select(
        *keys,
        *WINDOW_BOUNDS,
        F.timestamp_micros(fired_at).alias("fired_at"),
        "cnt",
        is_final.alias("is_final"),
    )
