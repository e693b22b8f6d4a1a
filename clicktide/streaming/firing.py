"""Windowed aggregations that emit partial results on user-defined triggers."""

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clicktide.functions.times import MICROSECOND, MILLISECOND
from clicktide.operators.custom import Aggregate
from clicktide.operators.windows import WINDOW_BOUNDS, Windows
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.in_order import Step, TimedRule, process_in_time
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.keyed import with_event_time
from clicktide.streaming.outputs import commit_results_and_late_rows


@dataclass
class TriggerContext:
    """One key's window as passed to a trigger, which may modify its ``state`` and timers."""

    start: datetime
    end: datetime
    state: Any = None
    timers: set[datetime] = field(default_factory=set)

    def set_timer(self, timestamp: datetime) -> None:
        """Schedule ``on_timer`` after rows at or before ``timestamp``, if the window is open."""
        if timestamp < self.end:
            self.timers.add(timestamp)

    def cancel_timer(self, timestamp: datetime) -> None:
        self.timers.discard(timestamp)


@dataclass(frozen=True)
class WindowTrigger:
    """Callbacks that return a reason to emit the window's current result, or None to continue.

    ``on_row`` is called after a row is added to the aggregate. ``state`` is the SQL type of
    the window's ``state``, which is initially None.
    """

    on_row: Callable[[tuple, TriggerContext], str | None]
    on_timer: Callable[[datetime, TriggerContext], str | None] = (
        lambda timestamp, window: "timer"
    )
    on_close: Callable[[TriggerContext], str | None] = lambda window: "close"
    state: str = "long"


def trigger_windows_live(
    stream: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    order: Sequence[str],
    aggregate: Aggregate,
    trigger: WindowTrigger,
    time: EventTime,
    target: str,
) -> StreamJob:
    """Emit the keys, window bounds, ``reason``, ``fired_at`` and ``aggregate`` for each firing.

    Windows tumble on ``order[0]``. The trigger receives rows and timers in that order as the
    watermark passes them. The closing firing is timestamped one millisecond before the window end
    and is the only one that clears the window's state. State is partitioned by key and window, so
    a hot key is distributed across its windows. Rows behind the watermark go to the ``LATE`` output.
    """
    ts_index = stream.columns.index(order[0])

    def build_output(
        reason: str | None, fired_at: datetime, accumulator: Any
    ) -> list[tuple]:
        return (
            []
            if reason is None
            else [(reason, fired_at, *aggregate.finish(accumulator))]
        )

    def process_row(state: tuple | None, row: tuple) -> Step:
        window, acc = state or (
            TriggerContext(row.window_start, row.window_end),
            aggregate.create(),
        )
        acc = aggregate.add(acc, row)
        return (window, acc), build_output(
            trigger.on_row(row, window), row[ts_index], acc
        )

    def get_next_timer(state: tuple) -> datetime:
        window, _ = state
        return min(window.timers, default=window.end - MICROSECOND)

    def process_timer(state: tuple) -> Step:
        window, acc = state
        if not window.timers:
            return None, build_output(
                trigger.on_close(window), window.end - MILLISECOND, acc
            )
        window.cancel_timer(fired_at := min(window.timers))
        return state, build_output(trigger.on_timer(fired_at, window), fired_at, acc)

    def serialize(state: tuple) -> tuple:
        window, acc = state
        return (
            window.start,
            window.end,
            sorted(window.timers),
            pickle.dumps(acc),
            window.state,
        )

    def deserialize(stored: tuple) -> tuple:
        start, end, timers, pickled_acc, trigger_state = stored
        return TriggerContext(start, end, trigger_state, set(timers)), pickle.loads(
            pickled_acc
        )

    state_schema = StructType.fromDDL(
        "window_start timestamp, window_end timestamp, timers array<timestamp>, accumulator binary"
    ).add("state", StructType.fromDDL(trigger.state))
    output_schema = f"reason string, fired_at timestamp, {aggregate.schema}"
    rule = TimedRule(
        state_schema,
        output_schema,
        process_row,
        get_next_timer,
        process_timer,
        serialize,
        deserialize,
    )
    timed_stream = with_event_time(
        stream.withColumns(windows.bounds(order[0])), order[0], time
    )
    return commit_results_and_late_rows(
        process_in_time(timed_stream, [*keys, *WINDOW_BOUNDS], order, rule), target
    )
