"""Sessionization of out-of-order events. A session is final once the watermark passes its end.

The row-by-row rule is that a row's span merges with the open sessions it overlaps or adjoins, and
is dropped if the result has already expired. Two observations allow a set-based equivalent.

A row is *late* if its own span has expired on arrival. It can join an open session but cannot move
that session's end, so on-time rows alone determine which sessions exist. Trimming the expired part
of each on-time span reduces the merge condition to a plain interval overlap.

A late row is matched to the session that is open at its watermark cutoff, and is accepted if it
starts inside that session. Only rows that start earlier depend on arrival order, because each
accepted row extends the session backwards, so only those are processed sequentially.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import MICROSECOND, add_duration
from clicktide.operators.ordered import OrderedRows, highest
from clicktide.storage import materialize

SPAN_COLUMNS = ("session_start", "session_end", "cnt")

_LOOK_AHEAD = 1024


def sessionize_with_watermark(
    rows: DataFrame,
    keys: Sequence[str],
    arrival_order: Sequence[str],
    gap: timedelta,
    delay: timedelta,
    ts: str = "ts",
    open_sessions: DataFrame | None = None,
) -> DataFrame:
    """Sessionize rows with a ``high_water`` column into ``keys, session_start, session_end, cnt``.

    Sessions that end at or before the watermark (``high_water`` minus ``delay``) are closed, so
    sessions for the same key may overlap. Pass ``open_sessions`` to resume from the sessions left
    open by a previous run.

    ``rows`` is read twice. Rows with the same key and timestamp are pre-aggregated, and the
    remaining rows of a hot key are split into slices.
    """
    spans = rows.select(
        F.struct(*keys).alias("_key"),
        F.col(ts).alias("session_start"),
        add_duration(ts, gap).alias("session_end"),
        F.lit(1).cast("long").alias("cnt"),
        F.struct(*arrival_order).alias("_arrival"),
        add_duration("high_water", MICROSECOND - delay).alias("_open_from"),
    )
    if open_sessions is not None:
        open_spans = open_sessions.select(F.struct(*keys).alias("_key"), *SPAN_COLUMNS)
        spans = spans.unionByName(open_spans, allowMissingColumns=True)
    is_late = (F.col("session_end") < F.col("_open_from")).eqNullSafe(True)
    late_spans = spans.filter(is_late)

    assignments = _assign_sessions(spans.filter(~is_late), late_spans)
    members = assignments.filter(F.col("cnt").isNotNull())
    cutoff_sessions = assignments.filter(
        F.col("cnt").isNull() & F.col("_start").isNotNull()
    ).select("_key", "_open_from", "_session", "_start")
    matched_late = late_spans.join(cutoff_sessions, ["_key", "_open_from"])
    starts_inside = F.col("session_start") >= F.col("_start")
    leading_members = members.filter(
        F.col("session_start") <= add_duration("_start", gap)
    )
    extending_spans = _find_extending_spans(
        matched_late.filter(~starts_inside), leading_members
    )

    columns = ["_key", "_session", *SPAN_COLUMNS]
    return (
        members.select(columns)
        .union(matched_late.filter(starts_inside).select(columns))
        .union(extending_spans.select(columns))
        .groupBy("_key", "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("cnt").alias("cnt"),
        )
        .select("_key.*", *SPAN_COLUMNS)
    )


def _assign_sessions(on_time_spans: DataFrame, late_spans: DataFrame) -> DataFrame:
    """Assign session ids to on-time spans and find the open session at each late span's cutoff.

    Cutoffs are rows with a null ``cnt``. ``_start`` is the session start based on the on-time spans
    up to that row. A span that opens only after a cutoff starts after every late row with that
    cutoff.
    """
    members = on_time_spans.groupBy("_key", "session_start", "session_end").agg(
        F.sum("cnt").alias("cnt"),
        F.when(F.count("_arrival") == F.count("*"), F.min("_arrival")).alias(
            "_arrival"
        ),
        F.min(F.greatest("session_start", "_open_from")).alias("_open_from"),
    )
    cutoffs = late_spans.select(
        "_key", "_open_from", F.lit(1).alias("_is_cutoff")
    ).distinct()
    timeline = materialize(members.unionByName(cutoffs, allowMissingColumns=True))
    order = ["_open_from", "_is_cutoff", "session_start", "session_end"]
    max_end = highest(F.coalesce("session_end", "_open_from"))
    is_new_session = F.isnull("_reached") | (F.col("_open_from") > F.col("_reached"))
    # The maximum of this struct selects the latest session, then its earliest start.
    rank_key = F.struct(
        "_session", (-F.unix_micros("session_start")).alias("lead"), "session_start"
    )
    return materialize(
        OrderedRows.of(timeline, ["_key"], order)
        .with_running(inclusive=False, _reached=max_end)
        .with_running(_session=highest(F.when(is_new_session, F.col("_open_from"))))
        .with_running(_start=highest(rank_key))
        .rows.withColumn("_start", F.col("_start.session_start"))
        .drop("_reached", "_is_cutoff")
    )


def _find_extending_spans(late_spans: DataFrame, members: DataFrame) -> DataFrame:
    """Return the late spans that end at or after their session's start as of their arrival."""
    columns = ["_key", "_session", *SPAN_COLUMNS]
    spans = late_spans.select(*columns, "_arrival", F.lit(True).alias("_stale")).union(
        members.select(*columns, "_arrival", F.lit(False))
    )
    by_session = Window.partitionBy("_key", "_session")
    return (
        spans.withColumn("_contested", F.bool_or("_stale").over(by_session))
        .filter("_contested")
        .withColumn("_first", F.row_number().over(by_session.orderBy("_arrival")) == 1)
        .sortWithinPartitions("_key", "_session", "_arrival")
        .drop("_arrival")
        .mapInArrow(
            partial(_filter_extending_batches, columns), spans.select(columns).schema
        )
    )


def _filter_extending_batches(
    columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the late spans that end at or after the running session start.

    Comparisons are vectorized; only rows that move the start earlier need their own iteration.
    """
    unset_start = np.iinfo(np.int64).max
    session_start = unset_start
    for batch in batches:
        is_first, is_late = (np.asarray(batch[name]) for name in ("_first", "_stale"))
        start, end = (
            batch[name].cast(pa.int64()).to_numpy() for name in SPAN_COLUMNS[:2]
        )
        keep_mask, offset = np.zeros(len(batch), bool), 0
        for stop in [*np.flatnonzero(is_first), len(batch)]:
            while offset < stop:
                chunk = slice(offset, min(stop, offset + _LOOK_AHEAD))
                overlaps = end[chunk] >= session_start
                extends_start = (overlaps | ~is_late[chunk]) & (
                    start[chunk] < session_start
                )
                keep_mask[chunk] = overlaps & is_late[chunk]
                if extends_start.any():
                    offset += extends_start.argmax() + 1
                    session_start = start[offset - 1]
                else:
                    offset = chunk.stop
            if stop < len(batch):
                session_start = unset_start
        yield batch.select(columns).filter(keep_mask)
