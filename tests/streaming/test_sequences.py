"""Test jobs on out-of-order input split into several batches, restarting after each batch."""

import pytest

from clicktide.functions.times import SECOND
from clicktide.operators.statistics import SUMMARY_COLUMNS, as_summaries
from clicktide.streaming import deadlines
from clicktide.streaming.outputs import commit_main
from clicktide.streaming.replay import bounded_event_time
from clicktide.streaming.running import count_changelog_live, running_summaries_live
from clicktide.streaming.windows import early_counts_live
from tests import models
from tests.support import (
    assert_rows,
    writing_at_most,
)

KIND_EVENT_SCHEMA = "key string, id long, ts timestamp, kind string"
VALUES = "key string, id long, ts timestamp, value int"
ORDER = ["ts", "id"]


@pytest.fixture
def time(spark):
    return bounded_event_time(spark, 8 * SECOND)


def _generate_events(seed, values, span_ms):
    return models.simulate_arrival_order(
        models.random_events(seed, 700, values, span_ms, step=250), 8000
    )


def _read_match_outcomes(job, *output):
    return job.read(*output).select("s0.id", "outcome", "steps_matched", "decided_at")


def test_rise_alerts(inbox, time, target):
    source = inbox(VALUES)
    events = _generate_events(25, [1, 2, 2, 2, 3], 40_000)
    job = deadlines.rise_alerts_live(
        source.stream,
        ["key"],
        3 * SECOND,
        time,
        target,
        value="value",
        ts="ts",
        row_id="id",
    )
    source.feed_in_parts(job, events, 4, end=time)
    assert_rows(job.read(), models.rise_alerts(events, 3000))


def test_throttled_summaries(inbox, time, target):
    source = inbox(VALUES)
    events = _generate_events(26, [-4, 9], 100_000)
    summaries_df = as_summaries(source.stream, "value")
    job = deadlines.throttled_summaries_live(
        summaries_df, ["key"], 5 * SECOND, time, target
    )
    source.feed_in_parts(job, events, 3, end=time)
    assert_rows(job.read(), models.throttled_summaries(events, 5000))


def test_early_firing_counts_are_emitted_before_window_closes(inbox, time, target):
    source = inbox(VALUES)
    events = _generate_events(27, [0], 100_000)
    expected = list(models.early_counts(events, 60_000, 1000))
    job = commit_main(
        early_counts_live(source.stream, ["key"], 60 * SECOND, SECOND, time), target
    )
    source.feed_in_parts(job, events[:450], 2)
    watermark = max(ts for _, _, ts, _ in events[:450]) - 8000
    assert_rows(job.read(), [row for row in expected if row[3] < watermark])
    source.feed(job, events[450:], end=time)
    assert_rows(job.read(), expected)


def test_running_summaries(inbox, target):
    source = inbox(VALUES)
    events = sorted(
        _generate_events(28, [-4, 2**31 - 1], 9000),
        key=lambda event: (event[2], event[1]),
    )
    job = running_summaries_live(
        as_summaries(source.stream, "value"), ["key"], ORDER, target
    )
    source.feed_in_parts(job, events, 3)
    assert_rows(
        job.read().select("id", *SUMMARY_COLUMNS), models.running_summaries(events)
    )


def test_count_is_retained_when_key_is_absent_from_batch(inbox, target):
    source = inbox("n long, key string")
    job = count_changelog_live(source.stream, ["key"], ["n"], target)
    source.feed_in_parts(job, list(enumerate(["Mary", "Bob", "Mary"])), 3)
    assert_rows(
        job.read().select("n", "op", "cnt"),
        [(0, "+I", 1), (1, "+I", 1), (2, "-U", 1), (2, "+U", 2)],
    )


@pytest.mark.parametrize("with_timers", [False, True])
def test_idle_keys_are_not_rewritten(inbox, time, target, with_timers):
    source = inbox(VALUES)
    summaries_df = as_summaries(source.stream, "value")
    if with_timers:
        job = deadlines.throttled_summaries_live(
            summaries_df, ["key"], SECOND, time, target
        )
    else:
        job = running_summaries_live(summaries_df, ["key"], ORDER, target)
    source.feed(job, [*((str(n), n, 0, 1) for n in range(3000)), (None, -1, 20_000, 1)])
    with writing_at_most(4, target):
        source.feed(job, [("7", -2, 21_000, 10), (None, -3, 21_000, 20)], end=time)
    assert_rows(
        job.read().filter("cnt = 2").select("key", "total"), [("7", 11), (None, 21)]
    )
