from time import sleep

import pytest

from clicktide.functions.times import ZERO_DURATION, SECOND
from clicktide.operators.aggregates import count_by, word_counts
from clicktide.operators.windows import Windows
from clicktide.streaming.jobs import append_to_files, run_available_now, emit_updates
from clicktide.streaming.replay import LateRowsError, bounded_event_time
from clicktide.streaming.windows import (
    closed_sessions,
    closed_window_counts,
    closed_window_distinct,
    rank_closed_windows,
    wall_clock_counts,
)
from tests import models
from tests.support import (
    assert_rows,
    delete_last_checkpoint_commit,
    running,
    read_state_store,
)

SCHEMA = "key string, id long, ts timestamp, value string"
TUMBLING_WINDOWS = Windows.tumbling(5 * SECOND)
EVENTS = models.simulate_arrival_order(
    models.random_events(21, 400, list("abcdef"), span=200_000), 20_000
)


def test_window_emits_deduplicated_counts_once_on_close(spark, inbox, target):
    source = inbox(SCHEMA)
    event_time = bounded_event_time(spark, 3 * SECOND)
    counts = closed_window_counts(
        source.stream, ["key"], TUMBLING_WINDOWS, event_time, identity=["id"]
    )
    job = append_to_files(counts, target)
    source.feed(job, [("a", 1, 1000, None), ("a", 2, 7000, None)])
    assert_rows(job.read(), [])
    source.feed(job, [("a", 1, 1000, None), ("a", 3, 4500, None), ("b", 4, 8000, None)])
    assert_rows(job.read(), [("a", 0, 5000, 2)])
    source.feed(job, [], end=event_time)
    assert_rows(
        job.read(), [("a", 0, 5000, 2), ("a", 5000, 10_000, 1), ("b", 5000, 10_000, 1)]
    )


def test_replay_raises_on_late_rows(spark, inbox, target):
    source = inbox("ts timestamp")
    event_time = bounded_event_time(spark, ZERO_DURATION)
    job = append_to_files(
        closed_window_counts(source.stream, [], TUMBLING_WINDOWS, event_time), target
    )
    source.feed(job, [(60_000,)])
    with pytest.raises(LateRowsError):
        source.feed(job, [(1000,)])


def test_distinct_values_count_once_across_batches(spark, inbox, target):
    source = inbox(SCHEMA)
    event_time = bounded_event_time(spark, 20 * SECOND)
    job = append_to_files(
        closed_window_distinct(source.stream, "value", TUMBLING_WINDOWS, event_time),
        target,
    )
    source.feed_in_parts(job, EVENTS, 3, end=event_time)
    distinct_events = {
        (None, None, ts - ts % 5000, value) for _, _, ts, value in EVENTS
    }
    assert_rows(
        job.read(),
        [row[1:] for row in models.window_counts(distinct_events, 5000, 5000)],
    )


def test_sessions_merge_across_batches(spark, inbox, target):
    source = inbox(SCHEMA)
    event_time = bounded_event_time(spark, 20 * SECOND)
    job = append_to_files(
        closed_sessions(source.stream, ["key"], 5 * SECOND, event_time), target
    )
    source.feed_in_parts(job, EVENTS, 3, end=event_time)
    assert_rows(job.read(), models.sessions(EVENTS, 5000))


@pytest.mark.parametrize("seconds", [60, 12])
def test_streaming_rankings_match_batch_reference(spark, inbox, target, seconds):
    source = inbox(SCHEMA)
    event_time = bounded_event_time(spark, 20 * SECOND)
    windows = Windows(seconds * SECOND, 5 * SECOND, offset=SECOND)
    counts = closed_window_counts(source.stream, ["value"], windows, event_time)
    job = rank_closed_windows(counts, "value", 3, target)
    counts = models.window_counts(
        [(e[3], *e[1:]) for e in EVENTS], seconds * 1000, 5000, 1000
    )
    expected = models.top_n(counts, 3)

    source.feed_in_parts(job, EVENTS[:250], 2)
    watermark = max(ts for _, _, ts, _ in EVENTS[:250]) - 20_000
    assert_rows(job.read(), [row for row in expected if row[1] <= watermark])
    source.feed(job, EVENTS[250:], end=event_time)
    assert_rows(job.read(), expected)


def test_only_changed_counts_are_emitted(spark, inbox, target):
    messages = inbox("text string")
    job = emit_updates(word_counts(messages.stream, "text"), ["word"], target)
    messages.feed(job, [("hello world",)])
    messages.feed(job, [("hello",), (None,)])
    assert_rows(spark.read.parquet(f"{target}/batch=1"), [("hello", 2)])
    assert_rows(job.read(), [("hello", 2), ("world", 1)])


def test_running_job_processes_new_files(inbox, target):
    source = inbox("key string")
    job = emit_updates(count_by(source.stream, ["key"]), ["key"], target)
    with running(job) as query:
        for _ in range(2):
            source.deliver([("a",)])
            query.processAllAvailable()
    assert_rows(job.read(), [("a", 2)])


@pytest.mark.parametrize("updating", [True, False])
def test_stateful_job_recovers_from_crash_before_checkpoint_commit(
    spark, inbox, target, updating
):
    source = inbox("key string, ts timestamp")
    event_time = bounded_event_time(spark, ZERO_DURATION)
    if updating:
        job = emit_updates(count_by(source.stream, ["key"]), ["key"], target)
    else:
        counts = closed_window_counts(
            source.stream, ["key"], TUMBLING_WINDOWS, event_time
        )
        job = rank_closed_windows(counts, "key", 1, target)
    source.feed(job, [("a", 1000)])
    delete_last_checkpoint_commit(target)
    source.feed(job, [("a", 2000)], end=event_time)
    assert_rows(job.read().select("key", "cnt"), [("a", 2)])


def test_late_row_is_counted_until_one_of_its_windows_closes(spark, inbox, target):
    source = inbox("ts timestamp")
    event_time = bounded_event_time(spark, ZERO_DURATION)
    windows = Windows(10 * SECOND, 5 * SECOND, offset=SECOND)
    job = append_to_files(
        closed_window_counts(source.stream, [], windows, event_time), target
    )
    source.feed(job, [(10_999,)])
    for batch in ([(6000,), (5999,), (11_000,)], [(10_999,)]):
        source.deliver(batch)
        assert run_available_now(job) == 1
    source.feed(job, [], end=event_time)
    assert_rows(job.read(), [(1000, 11_000, 2), (6000, 16_000, 3), (11_000, 21_000, 1)])


def test_distinct_counts_report_late_rows_for_closed_windows(spark, inbox, target):
    source = inbox("value string, ts timestamp")
    event_time = bounded_event_time(spark, ZERO_DURATION)
    job = append_to_files(
        closed_window_distinct(source.stream, "value", TUMBLING_WINDOWS, event_time),
        target,
    )
    source.feed(job, [("a", -1), ("a", 5000), ("a", 9000), (None, 9000), ("z", None)])
    assert_rows(job.read(), [(-5000, 0, 1)])
    delete_last_checkpoint_commit(target)
    with pytest.raises(LateRowsError, match="^1 rows"):
        source.feed(job, [("a", 6000), ("", 5000), ("c", 4999)], end=event_time)
    assert_rows(job.read(), [(-5000, 0, 1), (5000, 10_000, 2)])


def test_session_end_is_inclusive_and_hot_key_uses_one_state_row(spark, inbox, target):
    source = inbox("key string, ts timestamp")
    event_time = bounded_event_time(spark, 10 * SECOND)
    job = append_to_files(
        closed_sessions(source.stream, ["key"], 5 * SECOND, event_time), target
    )
    source.feed(job, [("hot", ts) for ts in range(1001)])
    assert read_state_store(job).count() == 1
    source.feed(job, [("other", 16_000)])
    source.feed(job, [("hot", 6000)])
    assert_rows(job.read(), [])
    source.feed(job, [("other", 21_001)])
    assert_rows(job.read(), [("hot", 0, 11_000, 1002)])


def test_ranking_state_stores_one_count_per_item_and_pane(spark, inbox, target):
    source = inbox("item long, ts timestamp")
    event_time = bounded_event_time(spark, 100 * SECOND)
    counts = closed_window_counts(
        source.stream, ["item"], Windows(2 * SECOND, SECOND), event_time
    )
    job = rank_closed_windows(counts, "item", 1, target)
    source.feed(job, [(n % 50, n // 5) for n in range(10_000)])
    assert (
        read_state_store(job, operatorId=1).count() == 100
        and read_state_store(job, operatorId=0).isEmpty()
    )
    source.feed(job, [(7, 0), (7, 1)], end=event_time)
    assert_rows(job.read().select("item", "cnt"), [(7, 102), (7, 202), (0, 100)])


def test_wall_clock_windows_use_processing_time(inbox, target):
    source = inbox("key string")
    windows = Windows.tumbling(SECOND / 2)
    job = emit_updates(
        wall_clock_counts(source.stream, ["key"], windows), ["window_start"], target
    )
    with running(job) as query:
        for _ in range(4):
            source.deliver([("a",)])
            query.processAllAvailable()
            sleep(0.5)
    assert_rows(job.read().select("cnt"), [(1,)] * 4)
