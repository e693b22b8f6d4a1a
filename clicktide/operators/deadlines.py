"""Per-key timers: a row starts its key's timer unless one is already running.

Whether a row starts a timer depends on all earlier deadlines for its key, so it cannot be expressed
with a window frame. If a key is too large for one task, it is split into the widest time blocks
that fit the row limit. A block depends on earlier blocks only through its incoming deadline, which
allows a three-pass algorithm:

1. For each row that could start a block's first timer, compute the block's resulting exit deadline.
2. Recursively solve the smaller problem formed by those candidate rows and their exit deadlines.
3. Assign deadlines to each block's rows, starting from its now-known incoming deadline.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import to_micros
from clicktide.storage import materialize

ROWS_PER_BLOCK = 1_000_000

# Minimum block width, as a multiple of the period or of the previous recursion level's width.
_MIN_WIDENING = 4
_MAX_WIDTH = 2**60
_IDLE = -(2**63)

Batches = Iterator[pa.RecordBatch]


def with_deadlines(
    df: DataFrame,
    keys: Sequence[str],
    period: timedelta,
    ts: str = "ts",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the ``deadline`` of the timer that each row starts, or of the one already running.

    A timer runs for ``period``, and its deadline is inclusive. A task holds about
    ``rows_per_block`` rows at a time, or four periods of a key's rows if that is larger. Deduplicate
    the input by key and timestamp first to bound this. The input is read more than once.
    """
    ts_micros = F.unix_micros(ts)
    period_micros = to_micros(period)
    timers_df = df.withColumns({"_at": ts_micros, "_until": ts_micros + period_micros})
    resolved_df = _resolve_deadlines(
        timers_df, keys, period_micros, _MIN_WIDENING * period_micros, rows_per_block
    )
    return resolved_df.select(
        *df.columns, F.timestamp_micros("_until").alias("deadline")
    )


def _resolve_deadlines(
    df: DataFrame, keys: Sequence[str], period: int, min_width: int, rows_per_block: int
) -> DataFrame:
    """Replace each row's candidate deadline in ``_until`` with the one active after that row."""
    if (width := _choose_block_width(df, keys, min_width, rows_per_block)) is None:
        return _scan(df.withColumn("_running", F.lit(_IDLE)), keys, _assign_deadlines)
    block_keys = [*keys, "_block"]
    blocks_df = df.withColumn("_block", _floor_to_multiple("_at", F.lit(width)))
    exit_deadlines_df = _scan(
        blocks_df.select(*block_keys, "_at", "_until"),
        block_keys,
        partial(_compute_exit_deadlines, period, width),
    )
    next_min_width = _MIN_WIDENING * width
    incoming_deadlines_df = (
        _resolve_deadlines(
            materialize(exit_deadlines_df.drop("_block")),
            keys,
            period,
            next_min_width,
            rows_per_block,
        )
        .groupBy(
            *keys, (_floor_to_multiple("_at", F.lit(width)) + width).alias("_block")
        )
        .agg(F.max("_until").alias("_running"))
        .select(F.struct(*block_keys).alias("_receiver"), "_running")
    )
    joined_df = blocks_df.join(
        incoming_deadlines_df, F.struct(*block_keys) == F.col("_receiver"), "left"
    ).drop("_receiver")
    incoming_deadline = F.coalesce("_running", F.lit(_IDLE))
    return _scan(
        joined_df.withColumn("_running", incoming_deadline),
        block_keys,
        _assign_deadlines,
    ).drop("_block")


def _choose_block_width(
    df: DataFrame, keys: Sequence[str], min_width: int, rows_per_block: int
) -> int | None:
    """Return the largest block width that fits ``rows_per_block``, or None if no key is split."""
    is_oversized = F.col("count") > rows_per_block
    is_splittable = (F.max("_at") - F.min("_at") >= min(min_width, _MAX_WIDTH)).alias(
        "_can_be_cut"
    )
    key_stats_df = df.groupBy(*keys).agg(F.count("*").alias("count"), is_splittable)
    if (
        min_width > _MAX_WIDTH
        or key_stats_df.filter(is_oversized & F.col("_can_be_cut")).isEmpty()
    ):
        return None
    widths = [
        min_width << shift for shift in range((_MAX_WIDTH // min_width).bit_length())
    ]
    min_oversized_width = (
        df.groupBy(*keys, _floor_to_multiple("_at", F.lit(min_width)).alias("_at"))
        .count()
        .withColumn("_width", F.explode(F.array(*map(F.lit, widths))))
        .groupBy(*keys, "_width", _floor_to_multiple("_at", F.col("_width")))
        .agg(F.sum("count").alias("count"))
        .agg(F.min(F.when(is_oversized, F.col("_width"))))
        .first()[0]
    )
    return (
        widths[-1]
        if min_oversized_width is None
        else max(min_width, min_oversized_width // 2)
    )


def _floor_to_multiple(col_name: str, width: Column) -> Column:
    return F.col(col_name) - F.pmod(col_name, width)


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> DataFrame:
    """Apply ``transform`` to complete, time-ordered groups, with ``_first`` marking each start."""
    window = Window.partitionBy(*group_cols).orderBy("_at")
    flagged_df = df.withColumn("_first", F.row_number().over(window) == 1)
    return (
        flagged_df.sortWithinPartitions(*group_cols, "_at")
        .mapInArrow(
            lambda batches: map(transform, _align_batches_to_groups(batches)),
            flagged_df.schema,
        )
        .drop("_first")
    )


def _assign_deadlines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Assign each row its active deadline, using pointer jumping to find the timer starts."""
    is_first, incoming_deadlines, deadlines = (
        np.asarray(batch[name]) for name in ("_first", "_running", "_until")
    )
    num_rows = len(batch)
    starts_timer = np.zeros(num_rows + 1, bool)
    starts_timer[_find_first_after_deadline(batch, incoming_deadlines)[is_first]] = True
    jump_idx = np.append(_find_first_after_deadline(batch, deadlines), num_rows)
    while (reached_idx := jump_idx[starts_timer]).min() < num_rows:
        starts_timer[reached_idx] = True
        jump_idx = jump_idx[jump_idx]
    starts_timer = starts_timer[:-1]
    source_idx = np.maximum.accumulate(np.arange(num_rows) * (starts_timer | is_first))
    return _replace_deadlines(
        batch, np.where(starts_timer, deadlines, incoming_deadlines)[source_idx]
    )


def _compute_exit_deadlines(
    period: int, width: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the rows that could start a block's first timer, each with its exit deadline.

    Blocks with no deadline extending into the next block are dropped.
    """
    col_names = ("_first", "_at", "_until", "_block")
    is_first, timestamps, deadlines, block_starts = (
        np.asarray(batch[name]) for name in col_names
    )
    successor_idx = _find_first_after_deadline(batch, deadlines)
    last_idx = np.where(
        successor_idx < len(batch), successor_idx, np.arange(len(batch))
    )
    while not np.array_equal(jump_idx := last_idx[last_idx], last_idx):
        last_idx = jump_idx
    block_ids = np.cumsum(is_first)
    is_candidate = is_first | (np.roll(timestamps, 1) < block_starts + period)
    crosses_boundary = np.isin(block_ids, block_ids[deadlines >= block_starts + width])
    return _replace_deadlines(batch, deadlines[last_idx]).filter(
        is_candidate & crosses_boundary
    )


def _find_first_after_deadline(
    batch: pa.RecordBatch, deadlines: np.ndarray
) -> np.ndarray:
    """Return the index of the group's first row after each deadline, or the row count if none."""
    timestamps = np.asarray(batch["_at"])
    group_ids = np.cumsum(np.asarray(batch["_first"]))
    # Offset timestamp ranks by group so that a single binary search call covers all groups.
    sorted_timestamps = np.sort(timestamps)
    group_offsets = group_ids * (len(timestamps) + 1)
    search_keys = group_offsets + sorted_timestamps.searchsorted(timestamps, "right")
    match_idx = search_keys.searchsorted(
        group_offsets + sorted_timestamps.searchsorted(deadlines, "right"), "right"
    )
    return np.where(
        np.append(group_ids, 0)[match_idx] == group_ids, match_idx, len(timestamps)
    )


def _replace_deadlines(batch: pa.RecordBatch, deadlines: np.ndarray) -> pa.RecordBatch:
    field_idx = batch.schema.get_field_index("_until")
    return batch.set_column(
        field_idx, batch.schema.field(field_idx), pa.array(deadlines)
    )


def _align_batches_to_groups(batches: Batches) -> Batches:
    """Rebatch rows so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(batch["_first"].to_numpy(zero_copy_only=False))
        if len(group_starts) and (pending or group_starts[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, group_starts[-1])])
            pending = [batch.slice(group_starts[-1])]
        else:
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
