import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clicktide.functions.times import ZERO_DURATION, SECOND
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import append_to_files
from clicktide.streaming.keyed import (
    KeyedLogic,
    for_each_row,
    with_event_time,
    compute_key_updates,
    process_keyed,
)
from clicktide.streaming.outputs import MAIN, commit_outputs
from clicktide.streaming.replay import bounded_event_time
from clicktide.streaming.state import (
    MapStateDescriptor,
    ListStateDescriptor,
    StoredMap,
    ValueStateDescriptor,
)
from tests.support import assert_rows, read_state_store


def _build_timer_logic(delay):
    schedule_timer = for_each_row(
        lambda row, context: context.set_timer(row.ts + delay)
    )
    return KeyedLogic(
        schedule_timer, "fired_at timestamp", lambda timer_ts, _: [(timer_ts,)]
    )


def test_timers_are_deduplicated_and_fire_on_event_time(spark, inbox, target):
    source = inbox("key string, ts timestamp")
    event_time = bounded_event_time(spark, 2 * SECOND)
    events_df = with_event_time(source.stream, "ts", event_time)
    logic = _build_timer_logic(10 * SECOND)
    job = append_to_files(
        process_keyed(events_df, ["key"], logic, F.unix_seconds("ts")), target
    )
    source.feed(job, [("a", 1000), ("a", 1000), (None, -50_000)])
    source.feed(job, [("a", 1000), ("b", 12_999)])
    assert_rows(job.read(), [(None, -40_000)])
    source.feed(job, [("b", 13_000)])
    assert_rows(job.read(), [(None, -40_000), ("a", 11_000)])
    source.feed(job, [("c", 9_999_999_999_000)], end=event_time)
    assert_rows(
        job.read().filter("key > 'a'"),
        [("b", 22_999), ("b", 23_000), ("c", 10**13 + 9000)],
    )


def test_state_survives_restarts_and_timers_can_be_cancelled(spark, inbox, target):
    def buffer_and_reset_timer(row, context):
        if timer_ts := context.state.due.get():
            context.cancel_timer(timer_ts)
        context.state.ids.append(row.id)
        context.state.due.set(row.ts + 5 * SECOND)
        context.set_timer(context.state.due.get())

    def flush_buffer(timer_ts, context):
        yield from ((row_id, timer_ts) for row_id in context.state.ids)
        context.state.ids.replace()
        context.state.due.set(None)

    source = inbox("key string, id long, ts timestamp")
    event_time = bounded_event_time(spark, ZERO_DURATION)
    state = {
        "due": ValueStateDescriptor("timestamp"),
        "ids": ListStateDescriptor("long"),
    }
    logic = KeyedLogic(
        for_each_row(buffer_and_reset_timer),
        "id long, quiet_at timestamp",
        flush_buffer,
        state,
    )
    timed_out_df = process_keyed(
        with_event_time(source.stream, "ts", event_time), ["key"], logic
    )
    job = append_to_files(timed_out_df.drop("key"), target)
    source.feed(job, [("a", 2**63 - 1, 1000), ("b", None, 1000)])
    source.feed(job, [("a", 2, 3000)])
    source.feed(job, [("c", 3, 20_000)])
    source.feed(job, [("a", 4, 21_000)], end=event_time)
    assert_rows(
        job.read(),
        [(2**63 - 1, 8000), (2, 8000), (None, 6000), (3, 25_000), (4, 26_000)],
    )
    assert (
        read_state_store(job, "ids").isEmpty()
        and read_state_store(job, "due").isEmpty()
    )


def test_timers_fire_for_far_future_and_late_rows(inbox, target):
    source = inbox("key string, ts timestamp")
    far_future_ts = 9_500_000_000_000
    events_df = with_event_time(source.stream, "ts", EventTime(ZERO_DURATION))
    job = append_to_files(
        process_keyed(events_df, ["key"], _build_timer_logic(SECOND)), target
    )
    source.feed(job, [("far", far_future_ts), ("further", far_future_ts + 10**11)])
    assert_rows(job.read(), [("far", far_future_ts + 1000)])
    source.feed(job, [("late", 0)])
    assert_rows(job.read(), [("far", far_future_ts + 1000), ("late", 1000)])


def test_keyed_logic_receives_full_batches_and_registers_each_timer_once(inbox, target):
    def collect_batch_stats(batches, context):
        handle = context._processor.handle
        registered_timers = []
        batch_sizes = []
        handle.registerTimer = registered_timers.append
        for batch in batches:
            batch_sizes.append(batch.num_rows)
            for ts in batch["ts"].to_numpy().tolist():
                context.set_timer(ts)
        context.save()
        yield context.key == (7,), max(batch_sizes), len(registered_timers)

    source = inbox("key long, ts timestamp")
    events_df = with_event_time(source.stream, "ts", EventTime(ZERO_DURATION))
    logic = KeyedLogic(
        collect_batch_stats, "knows_key boolean, largest long, requests long"
    )
    job = append_to_files(process_keyed(events_df, ["key"], logic), target)
    source.feed(job, [(7, n % 3) for n in range(5000)])
    assert_rows(job.read(), [(7, True, 5000, 3)])


def test_map_state_update_reads_and_writes_only_changed_entry(inbox, target):
    def count_item(row, context):
        item_counts = context.state.seen
        item_counts[row.item] = item_counts.get(row.item, 0) + 1
        return (
            [(row.item, item_counts[row.item], len(item_counts._known))]
            if item_counts[row.item] > 1
            else None
        )

    source = inbox("item string")
    state = {"seen": MapStateDescriptor("string", "long", max_remembered=100)}
    logic = KeyedLogic(
        for_each_row(count_item), "item string, cnt long, fetched long", state=state
    )
    job = append_to_files(process_keyed(source.stream, [], logic), target)
    source.feed(job, [(None,), *zip(map(str, range(3000)))])
    source.feed(job, [(None,)])
    assert_rows(job.read(), [(None, 2, 1)])
    assert read_state_store(job, "seen").count() == 3001
    assert (
        read_state_store(job, "seen", readChangeFeed=True, changeStartBatchId=1).count()
        == 1
    )


class _InMemoryMapState(dict):
    getValue, updateValue = dict.get, dict.__setitem__

    def removeKey(self, key):
        self.pop(key, None)

    def exists(self):
        return len(self) > 0


@pytest.mark.parametrize("max_remembered", [1, 3, 100])
def test_stored_map_matches_dict_regardless_of_cache_size(max_remembered):
    rng = random.Random(1)
    stored_map = StoredMap(_InMemoryMapState(), max_remembered)
    expected = {}
    for step in range(2000):
        key = rng.randrange(8)
        assert stored_map.get(key) == expected.get(key)
        if rng.random() < 0.4:
            assert stored_map.pop(key, None) == expected.pop(key, None)
        else:
            stored_map[key] = expected[key] = step
        if step % 50 == 0:
            assert dict(stored_map) == expected and bool(stored_map) == bool(expected)
    stored_map.clear()
    assert not stored_map and len(stored_map) == 0


def test_state_store_round_trips_edge_case_keys_and_values(inbox, target):
    source = inbox("key long, day timestamp, n long, ts timestamp")
    dst_gap_ts = 1_710_037_800_000
    nested_df = source.stream.selectExpr(
        "key", "day", "array(struct(n, ts)) AS history"
    )
    updates_df = compute_key_updates(
        nested_df, ["key", "day"], lambda old, new: ([*old[0], *new[0]],)
    )
    job = append_to_files(updates_df.filter("before IS NOT NULL"), target)
    first_batch = [
        (2**63 - 1, 9_999_999_999_000, 2**63 - 1, dst_gap_ts),
        (None, None, None, None),
    ]
    second_batch = [
        (2**63 - 1, 9_999_999_999_000, None, -4 * 10**12),
        (None, None, 1, 10**13),
    ]
    source.feed_in_parts(job, first_batch + second_batch, 2)
    assert_rows(
        job.read().select("key", "day", F.inline("after.history")),
        first_batch + second_batch,
    )


def test_keyed_logic_writes_exactly_once_after_crash_between_outputs(inbox, target):
    def build_sum_job(assertion_sql):
        def route_outputs(batch_df):
            totals_df = batch_df.select("after.n")
            return {
                MAIN: totals_df,
                "copy": totals_df.filter(F.assert_true(F.expr(assertion_sql)).isNull()),
            }

        updates_df = compute_key_updates(source.stream, [], lambda a, b: (a[0] + b[0],))
        return commit_outputs(updates_df, target, route_outputs)

    source = inbox("n long")
    source.feed(build_sum_job("true"), [(1,)])
    with pytest.raises(StreamingQueryException):
        source.feed(build_sum_job("n < 0"), [(10,)])
    source.feed(job := build_sum_job("true"), [(100,)])
    assert_rows(job.read().union(job.read("copy")), [(1,), (11,), (111,)] * 2)
