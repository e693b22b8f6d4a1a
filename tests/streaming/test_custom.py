"""Test streaming and batch parity for user-defined logic, restarting after every micro-batch."""

from collections import Counter

import pytest

from clicktide.functions.times import SECOND
from clicktide.operators.custom import Aggregate, SharedStateRules, run_with_state
from clicktide.operators.windows import Windows
from clicktide.streaming import custom
from clicktide.streaming.outputs import LATE
from clicktide.streaming.replay import bounded_event_time
from tests import models
from tests.support import assert_rows, create_dataframe, read_state_store

SCHEMA = "key string, id long, ts timestamp, value int"
TUMBLING_WINDOWS = Windows.tumbling(30 * SECOND)
EVENTS = models.simulate_arrival_order(
    models.random_events(31, 900, [1, 2, 3], span=100_000), 8000
)
COUNT_AGGREGATE = Aggregate(
    int, lambda acc, _: acc + 1, int.__add__, lambda acc: (acc,), "cnt long"
)


@pytest.mark.parametrize("sees_rows", [False, True])
def test_each_window_is_emitted_once_when_it_closes(spark, inbox, target, sees_rows):
    source = inbox(SCHEMA)
    event_time = bounded_event_time(spark, 8 * SECOND)

    def count_rows(key, bounds, rows):
        sort_keys = [(row.ts, row.id) for row in rows]
        assert (
            sort_keys == sorted(sort_keys)
            and bounds[0] <= sort_keys[0][0] <= sort_keys[-1][0] < bounds[1]
        )
        yield (len(sort_keys),)

    if sees_rows:
        job = custom.process_windows_live(
            source.stream,
            ["key"],
            TUMBLING_WINDOWS,
            ["ts", "id"],
            count_rows,
            "cnt long",
            event_time,
            target,
        )
    else:
        job = custom.aggregate_windows_live(
            source.stream,
            ["key"],
            TUMBLING_WINDOWS,
            COUNT_AGGREGATE,
            event_time,
            target,
        )
    expected = list(models.window_counts(EVENTS, 30_000, 30_000))
    source.feed_in_parts(job, EVENTS[:600], 2)
    watermark = max(ts for _, _, ts, _ in EVENTS[:600]) - 8000
    assert_rows(job.read(), [row for row in expected if row[2] <= watermark])
    open_windows = [
        w
        for w in models.window_counts(EVENTS[:600], 30_000, 30_000)
        if w[2] > watermark
    ]
    assert sees_rows or read_state_store(job, "accumulator").count() == len(
        open_windows
    )
    source.feed(job, EVENTS[600:], end=event_time)
    assert_rows(job.read(), expected)


def test_late_rows_for_closed_window_are_aggregated_separately(spark, inbox, target):
    source = inbox(SCHEMA)
    event_time = bounded_event_time(spark, SECOND)
    job = custom.aggregate_windows_live(
        source.stream, ["key"], TUMBLING_WINDOWS, COUNT_AGGREGATE, event_time, target
    )
    source.feed(job, [("a", 1, 0, 1), ("a", 2, 31_000, 1)])
    source.feed(
        job, [("a", 3, 29_999, 1), ("a", 4, 5, 1), ("a", 5, 30_000, 1)], end=event_time
    )
    assert_rows(job.read(), [("a", 0, 30_000, 1), ("a", 30_000, 60_000, 2)])
    assert_rows(job.read(LATE), [("a", 0, 30_000, 2)])


def test_reduce_by_key_emits_only_updated_keys(spark, inbox, target):
    source = inbox("n long, key string")
    job = custom.reduce_by_key_live(
        source.stream, ["key"], lambda a, b: (a[0] * b[0],), target
    )
    source.feed(job, [(2, "a"), (3, "a"), (5, None), (7, "idle")])
    source.feed(job, [(11, None)])
    assert_rows(spark.read.parquet(f"{target}/main/batch=1"), [(None, 55)])
    assert_rows(job.read(), [("a", 6), (None, 55), ("idle", 7)])


@pytest.mark.parametrize("mergeable", [False, True])
def test_left_and_right_handlers_share_keyed_state(spark, inbox, target, mergeable):
    def increment_count(row, state):
        state["held"] = state.get("held", 0) + 1
        return []

    def emit_count(row, state):
        yield row.n, state.get("held", 0)

    merge = (lambda a, b: dict(Counter(a) + Counter(b))) if mergeable else None
    rules = SharedStateRules(
        increment_count, emit_count, "n long, held long", "held long", merge
    )
    left = inbox("key string, n long")
    right = inbox("key string, n long")
    job = custom.process_two_inputs_live(
        left.stream, right.stream, ["key"], ["n"], rules, target
    )
    input_rows = [(key, n, value == 1) for n, (key, _, _, value) in enumerate(EVENTS)]
    left_counts, expected = Counter(), []
    for key, n, is_left in input_rows:
        left_counts[key] += is_left
        expected += [] if is_left else [(key, n, left_counts[key])]
    for batch in (input_rows[:400], input_rows[400:]):
        left.deliver([row[:2] for row in batch if row[2]])
        right.feed(job, [row[:2] for row in batch if not row[2]])
    assert_rows(job.read(), expected)
    input_df = create_dataframe(
        spark, "key string, n long, is_left boolean", input_rows
    )
    assert_rows(run_with_state(input_df, ["key"], ["n"], rules), expected)
