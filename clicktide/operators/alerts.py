"""Alerts on sustained increases in a value."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import add_duration
from clicktide.operators.deadlines import with_deadlines
from clicktide.operators.ordered import OrderedRows, lowest
from clicktide.storage import materialize


def detect_rise_alerts(
    readings: DataFrame,
    keys: Sequence[str],
    hold_duration: timedelta,
    *,
    value: str,
    ts: str,
    row_id: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Alert when a key's value rises and then does not fall for ``hold_duration``.

    A strict rise starts a timer unless one is already running, and a strict fall at or before the
    deadline cancels it. Readings with equal ``ts`` are ordered by the tiebreaker columns ``ties``,
    then by ``row_id``. Returns ``keys, alert_ts`` plus the ``ties`` and ``row_id`` of the rise.
    """
    # In descending time order, a running minimum finds the next fall after each reading.
    descending = OrderedRows.of(readings, keys, [ts, *ties, row_id], descending=True)
    falls = F.when(F.col(value) < F.col("_before"), F.struct(ts, *ties, row_id))
    compared = descending.with_neighbours(F.col(value), _before=1).with_running(
        _fall=lowest(falls)
    )
    is_rise = F.col(value) > F.col("_before")

    # A fall resets the timer, so rises with the same next fall form an independent group.
    fall_cols = {f"_fall_{name}": F.col("_fall")[name] for name in (ts, *ties, row_id)}
    group_keys = [*keys, *fall_cols]
    first_rise_per_ts = (
        compared.rows.filter(is_rise)
        .withColumns(fall_cols)
        .groupBy(*group_keys, ts)
        .agg(F.min(F.struct(*ties, row_id)).alias("_rise"))
    )
    starts_timer = F.col("deadline") == add_duration(ts, hold_duration)
    is_sustained = F.isnull(f"_fall_{ts}") | (F.col(f"_fall_{ts}") > F.col("deadline"))
    return (
        with_deadlines(materialize(first_rise_per_ts), group_keys, hold_duration, ts)
        .filter(starts_timer & is_sustained)
        .select(*keys, F.col("deadline").alias("alert_ts"), "_rise.*")
    )
