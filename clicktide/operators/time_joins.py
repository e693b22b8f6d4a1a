"""Temporal joins on a key and a time condition.

Time is always part of the partitioning, so a hot key is distributed across its full history and
rows far apart in time are never compared. Apart from the join keys, the two inputs must have
different column names.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import (
    HOUR,
    MICROSECOND,
    ZERO_DURATION,
    to_micros,
    micros_between,
    add_duration,
    time_bucket,
)
from clicktide.operators.aggregates import count_by
from clicktide.operators.ordered import OrderedRows, highest, lowest
from clicktide.operators.routing import filter_not_null
from clicktide.operators.windows import WINDOW_BOUNDS, Windows

# Wider buckets replicate fewer rows into a second bucket, but compare more non-matching rows.
RANGES_PER_BUCKET = 4


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of offsets, ``lower`` to ``upper``, from a row's timestamp."""

    lower: timedelta
    upper: timedelta

    def __post_init__(self):
        if self.lower > self.upper:
            raise ValueError("a time range cannot end before it starts")

    def reversed(self) -> "TimeRange":
        """Return the equivalent range with the join sides swapped."""
        return TimeRange(-self.upper, -self.lower)

    def holds(self, base_ts: Column, other_ts: Column) -> Column:
        """Check that ``other_ts`` is in range, in the form streaming joins need to evict state."""
        return (other_ts >= _add_duration(base_ts, self.lower)) & (
            other_ts <= _add_duration(base_ts, self.upper)
        )

    def own_cell(self, base_ts: Column | str) -> Column:
        return time_bucket(
            base_ts, (self.upper - self.lower + MICROSECOND) * RANGES_PER_BUCKET
        )

    def cells_served(self, other_ts: Column | str) -> Column:
        """Return the one or two time buckets whose rows can have ``other_ts`` in range."""
        return F.sequence(
            *(
                self.own_cell(add_duration(other_ts, -offset))
                for offset in (self.upper, self.lower)
            )
        )


def _add_duration(ts: Column, duration: timedelta) -> Column:
    # Spark adds whole days as calendar days in the session time zone, so use sub-day steps.
    step = HOUR * (23 if duration > ZERO_DURATION else -23)
    num_steps, remainder = divmod(duration, step)
    return sum([F.lit(step)] * num_steps, ts + F.lit(remainder))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    time_range: TimeRange,
    how: str = "inner",
) -> DataFrame:
    """Join each left row to the right rows with the same key that fall within ``time_range``.

    ``how`` is ``inner``, ``left`` or ``full``. Also supports watermarked streams.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"unknown kind of interval join: {how}")
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        *(F.col(key) == F.col(right_key) for key, right_key in key_aliases.items()),
        F.col("_cell") == F.col("_served"),
        time_range.holds(F.col(left_ts), F.col(right_ts)),
    ]
    left_bucket = time_range.own_cell(left_ts)
    right_target_buckets = time_range.cells_served(right_ts)
    aliased_right = right.withColumnsRenamed(key_aliases)
    if how != "full":
        aliased_right = aliased_right.withColumn(
            "_served", F.explode(right_target_buckets)
        )
        joined = left.withColumn("_cell", left_bucket).join(
            aliased_right, conditions, how
        )
        return joined.drop("_cell", "_served", *key_aliases.values())

    # Replicate both sides to every bucket they can match, so a row's own bucket has all its matches.
    # Keep an unmatched row only in its own bucket, and a matched pair only in the left row's bucket.
    right_bucket = time_range.own_cell(right_ts)
    left_target_buckets = time_range.reversed().cells_served(left_ts)
    is_own_bucket = F.coalesce(
        F.col("_cell") == left_bucket, F.col("_served") == right_bucket, F.lit(True)
    )
    aliased_right = aliased_right.withColumn(
        "_served",
        F.explode_outer(_append_if_absent(right_bucket, right_target_buckets)),
    )
    # A streaming full outer join would otherwise match null keys.
    conditions += [F.isnotnull(key) for key in keys]
    return (
        left.withColumn(
            "_cell",
            F.explode_outer(_append_if_absent(left_bucket, left_target_buckets)),
        )
        .join(aliased_right, conditions, how)
        .filter(is_own_bucket)
        .withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in key_aliases.items()}
        )
        .drop("_cell", "_served", *key_aliases.values())
    )


def _append_if_absent(bucket: Column, buckets: Column) -> Column:
    return F.array_union(buckets, F.array(bucket))


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    windows: Windows,
) -> DataFrame:
    """Join rows with the same key in the same tumbling window, adding the window's bounds."""
    return left.withColumns(windows.bounds(left_ts)).join(
        right.withColumns(windows.bounds(right_ts)), [*keys, *WINDOW_BOUNDS]
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_order: Sequence[str],
    *,
    forward: bool = False,
) -> DataFrame:
    """Left-join each row to the latest right row with the same key at or before its timestamp.

    With ``forward``, match the earliest row at or after that timestamp. Unmatched rows get nulls.
    ``right_order`` must start with the right side's timestamp column. Both sides are unioned into
    one ordered sequence, so no candidate pairs are generated.
    """
    right_cols = [
        *right_order,
        *(c for c in right.columns if c not in (*keys, *right_order)),
    ]
    # On timestamp ties, right rows must be scanned first, regardless of the scan direction.
    tagged_right = filter_not_null(right, *keys, right_order[0]).select(
        *keys,
        F.col(right_order[0]).alias("_at"),
        F.lit(int(forward)).alias("_turn"),
        F.xxhash64(*right_order).alias("_draw"),
        F.struct(*right_cols).alias("_offer"),
    )
    tagged_left = left.withColumns(
        {
            "_at": F.col(left_ts),
            "_turn": F.lit(int(not forward)),
            "_draw": F.xxhash64(*left.columns),
        }
    )
    combined = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    nearest = (lowest if forward else highest)(F.col("_offer"))
    ordered = OrderedRows.of(
        combined, keys, ["_at", "_turn", "_draw"], descending=forward
    )
    match = F.when(F.col("_at").isNotNull(), F.col("_nearest"))
    return (
        ordered.with_running(_nearest=nearest)
        .rows.filter(F.col("_offer").isNull())
        .select(*left.columns, *(match[name].alias(name) for name in right_cols))
    )


def count_in_range(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    time_range: TimeRange,
    ts: str = "ts",
) -> DataFrame:
    """Add to each probe the ``cnt`` and ``distinct_values`` of its key's events in ``time_range``.

    Both inputs have the timestamp column ``ts``, and ``probes`` is read several times. Joining a
    hot key's probes to its events would be quadratic, so this uses a sweep line instead: each event
    increments the counts when it enters the range and decrements them when it leaves. Probes then
    look up a running sum over the distinct timestamps in their time bucket.
    """
    bucket_keys = [*keys, "_cell"]
    bucketed_probes = probes.select(
        *keys, time_range.own_cell(ts).alias("_cell"), F.col(ts).alias("_at")
    )
    bucketed_events = events.select(
        *keys, value_col, ts, F.explode(time_range.cells_served(ts)).alias("_cell")
    )
    candidate_events = bucketed_events.join(
        bucketed_probes.select(bucket_keys).distinct(), bucket_keys, "left_semi"
    )

    def flag_gap(earlier_ts: Column | str, later_ts: Column | str) -> Column:
        ranges_overlap = micros_between(earlier_ts, later_ts) <= to_micros(
            time_range.upper - time_range.lower
        )
        return (F.col(value_col).isNotNull() & ~ranges_overlap.eqNullSafe(True)).cast(
            "long"
        )

    value_window = Window.partitionBy(*bucket_keys, value_col).orderBy(ts)
    event_counts = count_by(
        candidate_events, [*bucket_keys, value_col, ts]
    ).withColumns(
        {
            "_appears": flag_gap(F.lag(ts).over(value_window), ts),
            "_vanishes": flag_gap(ts, F.lead(ts).over(value_window)),
        }
    )
    entry_delta = (add_duration(ts, -time_range.upper), F.col("cnt"), F.col("_appears"))
    exit_delta = (
        add_duration(ts, MICROSECOND - time_range.lower),
        -F.col("cnt"),
        -F.col("_vanishes"),
    )
    deltas = event_counts.select(
        *bucket_keys,
        F.stack(F.lit(2), *entry_delta, *exit_delta).alias(
            "_at", "cnt", "distinct_values"
        ),
    )
    count_cols = ("cnt", "distinct_values")
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    probe_counts = (
        deltas.unionByName(
            bucketed_probes.withColumn("_asked", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*bucket_keys, "_at")
        .agg(
            F.max("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .withColumns({name: F.sum(name).over(running_window) for name in count_cols})
        .filter("_asked")
        .select(*keys, F.col("_at").alias(ts), *count_cols)
    )
    joined = probes.join(probe_counts, [*keys, ts], "left").fillna(0, list(count_cols))
    return joined.select(*probes.columns, *count_cols)
