"""Timer-driven alerts, reports and sessions, in event time or processing time.

Reports and sessions use a map-side combine by key and timestamp, so in processing time a hot key is
reduced to one row per Arrow batch. Alerts depend on every reading. In event time, readings are
sharded using ``lanes``; in processing time, all readings for a key go through a single task.

In processing time, rows get a ``seen_at`` ingestion timestamp, results get an ``emitted_at``
wall-clock timestamp, and timers fire even when no input arrives.
"""

from collections.abc import Sequence
from datetime import timedelta
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.operators.statistics import (
    SUMMARY_COLUMNS,
    SUMMARY_FUNCTIONS,
    merged_summary,
)
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.in_order import Step, TimedRule, process_in_time
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.keyed import (
    Timed,
    combine_map_side,
    get_or_init_group_count,
    with_event_time,
    with_processing_time,
    with_heartbeat_pacing,
)
from clicktide.streaming.lanes import Forgetting, process_in_lanes
from clicktide.streaming.outputs import (
    MAIN,
    commit_results_and_late_rows,
    commit_outputs,
    select_results,
)

SEEN_AT_COLUMN = "seen_at"
INTAKE = "intake"


def rise_alerts_live(
    readings: DataFrame,
    keys: Sequence[str],
    hold_duration: timedelta,
    time: EventTime,
    target: str,
    *,
    value: str,
    ts: str,
    row_id: str,
    slice_duration: timedelta | None = None,
) -> StreamJob:
    """Run ``detect_rise_alerts`` on a stream. Readings behind the watermark go to ``LATE``."""

    def reset_on_decrease(previous: tuple, reading: tuple) -> tuple | None:
        has_decreased = (
            None not in (previous[0], reading[0]) and reading[0] < previous[0]
        )
        return None if has_decreased else reading

    stream = with_event_time(readings.select(value, ts, row_id, *keys), ts, time)
    order = [ts, row_id]
    rule = _build_rise_alert_rule(stream.rows, hold_duration, value, order)
    reset_policy = Forgetting((None,), reset_on_decrease)
    alerts = process_in_lanes(
        stream, keys, order, rule, reset_policy, target, slice_duration
    )
    return commit_results_and_late_rows(alerts, target)


def rise_alerts_on_wall_clock(
    readings: DataFrame,
    keys: Sequence[str],
    hold_duration: timedelta,
    target: str,
    *,
    value: str,
    arrival: Sequence[str],
) -> StreamJob:
    """Run ``detect_rise_alerts`` in processing time, recording ingestion times in ``INTAKE``."""

    def route_outputs(batch_df: DataFrame) -> dict[str, DataFrame]:
        ingested_df = batch_df.filter(F.isnotnull(INTAKE)).select(f"{INTAKE}.*")
        return {INTAKE: ingested_df, MAIN: select_results(batch_df.drop(INTAKE))}

    stream = with_processing_time(
        readings.select(*keys, value, *arrival), SEEN_AT_COLUMN
    )
    order = [SEEN_AT_COLUMN, *arrival]
    projected = stream.transform(DataFrame.select, value, *order, *keys)
    rule = _build_rise_alert_rule(stream.rows, hold_duration, value, order)
    num_groups = get_or_init_group_count(readings.sparkSession, target)
    alerts = _add_result_timestamp(
        process_in_time(projected, keys, order, rule, groups=num_groups)
    )
    intake_df = stream.rows.select(F.struct("*").alias(INTAKE))
    combined_df = alerts.unionByName(intake_df, allowMissingColumns=True)
    return with_heartbeat_pacing(commit_outputs(combined_df, target, route_outputs))


def throttled_summaries_live(
    summaries: DataFrame,
    keys: Sequence[str],
    period: timedelta,
    time: EventTime,
    target: str,
    ts: str = "ts",
) -> StreamJob:
    """Run ``throttled_summaries`` on a stream. Rows behind the watermark go to ``LATE``."""
    stream = with_event_time(summaries.select(*keys, ts, *SUMMARY_COLUMNS), ts, time)
    return commit_results_and_late_rows(
        _build_throttled_reports(stream, keys, period, ts), target
    )


def throttled_summaries_on_wall_clock(
    summaries: DataFrame, keys: Sequence[str], period: timedelta, target: str
) -> StreamJob:
    """Run ``throttled_summaries`` in processing time."""
    stream = with_processing_time(
        summaries.select(*keys, *SUMMARY_COLUMNS), SEEN_AT_COLUMN
    )
    reports = _add_result_timestamp(
        _build_throttled_reports(stream, keys, period, SEEN_AT_COLUMN)
    )
    return with_heartbeat_pacing(commit_results_and_late_rows(reports, target))


def sessions_on_wall_clock(
    df: DataFrame,
    keys: Sequence[str],
    arrival: Sequence[str],
    gap: timedelta,
    target: str,
) -> StreamJob:
    """Run ``sessions`` in processing time, with the ``first`` and ``last`` row's ``arrival``."""
    num_cols = len(arrival)

    def extend_session(session: tuple | None, row: tuple) -> Step:
        first = row[-2 * num_cols : -num_cols]
        last = row[-num_cols:]
        start, _, count, first, prev_last = session or (
            row.seen_at,
            None,
            0,
            first,
            last,
        )
        return (
            start,
            row.seen_at + gap,
            count + row.cnt,
            first,
            max(prev_last, last),
        ), []

    boundary_specs = {
        f"{agg}_{name}": (name, agg) for agg in ("first", "last") for name in arrival
    }
    boundary_cols = (
        F.col(name).alias(alias) for alias, (name, _) in boundary_specs.items()
    )
    aggregations = {"cnt": "sum"} | {
        alias: agg for alias, (_, agg) in boundary_specs.items()
    }
    stream = with_processing_time(
        df.select(*keys, F.lit(1).cast("long").alias("cnt"), *boundary_cols),
        SEEN_AT_COLUMN,
    )
    partials = combine_map_side(
        stream, [*keys, SEEN_AT_COLUMN], aggregations, list(boundary_specs)[:num_cols]
    )

    arrival_schema = df.select(*arrival).schema
    base_schema = StructType.fromDDL(
        "session_start timestamp, session_end timestamp, cnt long"
    )
    session_schema = base_schema.add("first", arrival_schema).add(
        "last", arrival_schema
    )
    rule = TimedRule(
        session_schema,
        session_schema,
        extend_session,
        itemgetter(1),
        lambda session: (None, [session]),
    )
    sessions = _add_result_timestamp(
        process_in_time(
            partials, keys, [SEEN_AT_COLUMN, *list(boundary_specs)[:num_cols]], rule
        )
    )
    return with_heartbeat_pacing(commit_results_and_late_rows(sessions, target))


def _add_result_timestamp(df: DataFrame) -> DataFrame:
    timestamped_result = F.col("result").withField("emitted_at", F.current_timestamp())
    return df.withColumn("result", timestamped_result)


def _build_rise_alert_rule(
    readings: DataFrame, hold_duration: timedelta, value: str, order: Sequence[str]
) -> TimedRule:
    """Build the rise alert rule, whose state is the last value and any pending alert.

    Input rows must start with the ``value`` column, followed by the ``order`` columns.
    """

    def process_reading(state: tuple | None, reading: tuple) -> Step:
        current, ts, *id_values = reading[: 1 + len(order)]
        previous, pending = state or (current, None)
        if current is not None and previous is not None and current != previous:
            pending = (
                (pending or (ts + hold_duration, *id_values))
                if current > previous
                else None
            )
        return (current, pending), []

    def emit_alert(state: tuple) -> Step:
        last_value, pending = state
        return (last_value, None), [pending]

    alert_schema = readings.select(F.col(order[0]).alias("alert_ts"), *order[1:]).schema
    state_schema = StructType([readings.schema[value]]).add("pending", alert_schema)
    return TimedRule(
        state_schema,
        alert_schema,
        process_reading,
        lambda state: state[1] and state[1][0],
        emit_alert,
    )


def _build_throttled_reports(
    summaries: Timed, keys: Sequence[str], period: timedelta, ts: str
) -> DataFrame:
    """Build throttled reports. Per-key state is the next due time, if any, and a running summary."""

    def update_report(report: tuple | None, row: tuple) -> Step:
        timestamp, *summary = row[len(keys) :]
        if report is None:
            return (timestamp + period, *summary), []
        return (
            report[0] or timestamp + period,
            *merged_summary(report[1:], summary),
        ), []

    def emit_report(report: tuple) -> Step:
        return (None, *report[1:]), [report]

    report_schema = summaries.rows.select(
        F.col(ts).alias("fired_at"), *SUMMARY_COLUMNS
    ).schema
    partials = combine_map_side(summaries, [*keys, ts], SUMMARY_FUNCTIONS)
    rule = TimedRule(
        report_schema, report_schema, update_report, itemgetter(0), emit_report
    )
    return process_in_time(partials, keys, [ts], rule)
