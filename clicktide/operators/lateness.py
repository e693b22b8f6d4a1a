"""Per-row watermarks and late data handling.

Spark advances its watermark once per micro-batch and silently drops late rows. Here each row is
compared with its ``high_water`` mark, the maximum event time that arrived before it. Lateness is
therefore independent of batch boundaries, and late rows can be retained.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import MILLISECOND, ZERO_DURATION, add_duration
from clicktide.operators.ordered import OrderedRows, highest
from clicktide.operators.ranges import explode_range
from clicktide.operators.windows import WINDOW_BOUNDS, Windows

ON_TIME = "on_time"
LATE_UPDATE = "late_update"
DROPPED = "dropped"


def with_high_water_mark(
    df: DataFrame, arrival_cols: Sequence[str], ts: str = "ts"
) -> DataFrame:
    """Add ``high_water``, the maximum event time of earlier arrivals (null for the first row)."""
    ordered = OrderedRows.of(df, [], arrival_cols)
    return ordered.with_running(inclusive=False, high_water=highest(F.col(ts))).rows


def watermark(delay: timedelta, high_water: Column | str = "high_water") -> Column:
    """Return the latest event time considered complete, allowing ``delay`` for out-of-order rows."""
    return add_duration(high_water, -delay - MILLISECOND)


def union_with_watermark(
    feeds: Mapping[str, DataFrame],
    arrival_cols: Sequence[str],
    delay: timedelta = ZERO_DURATION,
    ts: str = "ts",
) -> DataFrame:
    """Union named feeds, adding ``feed`` and the ``watermark`` at each row's arrival.

    The slowest feed sets the watermark, which is null until every feed has delivered a row.
    """
    tagged_dfs = (df.withColumn("feed", F.lit(name)) for name, df in feeds.items())
    union_df = reduce(DataFrame.unionByName, tagged_dfs)
    high_water_marks = {
        f"_mark{i}": highest(F.when(F.col("feed") == name, F.col(ts)))
        for i, name in enumerate(feeds)
    }
    all_started = reduce(
        and_, (F.col(col_name).isNotNull() for col_name in high_water_marks)
    )
    min_high_water = F.when(all_started, F.array_min(F.array(*high_water_marks)))
    high_water_df = (
        OrderedRows.of(union_df, [], arrival_cols)
        .with_running(inclusive=False, **high_water_marks)
        .rows
    )
    return high_water_df.select(
        *union_df.columns, watermark(delay, min_high_water).alias("watermark")
    )


@dataclass(frozen=True)
class LatenessPolicy:
    """Tumbling windows that close ``delay`` after their end, with ``grace`` of allowed lateness."""

    windows: Windows
    delay: timedelta
    grace: timedelta = ZERO_DURATION

    def is_closed(self, window_end: Column, high_water: Column) -> Column:
        """Return whether the window's on-time count has been emitted."""
        return (high_water >= add_duration(window_end, self.delay)).eqNullSafe(True)

    def is_sealed(self, window_end: Column, high_water: Column) -> Column:
        """Return whether the window has stopped accepting late updates."""
        return self.is_closed(add_duration(window_end, self.grace), high_water)

    def timeliness(self, ts: str = "ts") -> Column:
        """Classify rows as ``ON_TIME``, ``LATE_UPDATE`` or ``DROPPED``. Requires ``high_water``."""
        window_end = self.windows.bounds(ts)["window_end"]
        high_water = F.col("high_water")
        return (
            F.when(self.is_sealed(window_end, high_water), DROPPED)
            .when(self.is_closed(window_end, high_water), LATE_UPDATE)
            .otherwise(ON_TIME)
        )


def count_by_timeliness(
    df: DataFrame, group_cols: Sequence[str], timeliness: Column
) -> DataFrame:
    """Return the ``on_time``, ``late_updates`` and ``dropped`` row counts for each group."""
    return df.groupBy(*group_cols).agg(
        F.count_if(timeliness == ON_TIME).alias("on_time"),
        F.count_if(timeliness == LATE_UPDATE).alias("late_updates"),
        F.count_if(timeliness == DROPPED).alias("dropped"),
    )


def count_window_timeliness(
    df: DataFrame, keys: Sequence[str], policy: LatenessPolicy, ts: str = "ts"
) -> DataFrame:
    """Apply ``count_by_timeliness`` per key and window. Requires a ``high_water`` column."""
    windowed_df = df.withColumns(policy.windows.bounds(ts))
    return count_by_timeliness(
        windowed_df, [*keys, *WINDOW_BOUNDS], policy.timeliness(ts)
    )


def on_time_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count emitted at window close for each window with on-time rows."""
    return counts_df.filter(F.col("on_time") > 0).select(
        *keys,
        *WINDOW_BOUNDS,
        F.col("on_time").alias("cnt"),
        F.lit(ON_TIME).alias("kind"),
    )


def corrected_counts(
    counts_df: DataFrame, keys: Sequence[str], already_emitted: Column | int = 0
) -> DataFrame:
    """Return a corrected count per late update, skipping each window's first ``already_emitted``."""
    corrections_df = explode_range(
        counts_df,
        first=F.col("on_time") + already_emitted + 1,
        last=F.col("on_time") + F.col("late_updates"),
        name="cnt",
    )
    return corrections_df.select(
        *keys, *WINDOW_BOUNDS, "cnt", F.lit(LATE_UPDATE).alias("kind")
    )
