import pytest
from pyspark.sql import functions as F

from clicktide.functions.times import MILLISECOND, ZERO_DURATION, SECOND
from clicktide.operators.routing import split_rows
from clicktide.operators.windows import Windows
from clicktide.streaming.lateness import (
    OrderedFeed,
    closing_sessions_live,
    count_windows_with_lateness,
    route_late_rows,
)
from clicktide.streaming.outputs import LATE, QUARANTINE
from clicktide.streaming.replay import bounded_event_time
from tests import models
from tests.support import assert_rows

FEED = models.make_out_of_order_feed(6, 900)
MAX_EVENT_TIME_AT_600 = max(ts for _, _, ts in FEED[:600])


@pytest.fixture
def rows(inbox):
    return inbox("key string, number long, ts timestamp")


@pytest.fixture
def feed(rows):
    return OrderedFeed(
        rows.stream, ["number"], lambda raw_df: split_rows(raw_df, F.isnotnull("ts"))
    )


def test_late_row_routing_tracks_watermark_across_batches(spark, rows, feed, target):
    job = route_late_rows(feed, bounded_event_time(spark, ZERO_DURATION), target)
    rows.feed(job, [("a", 1, 1000), ("b", 2, 2000), ("broken", 3, None)])
    rows.feed(job, [])
    rows.feed(job, [("c", 4, 1500), ("d", 5, 1999)])
    assert_rows(
        job.read().select("key", "watermark"), [("a", None), ("b", 999), ("d", 1999)]
    )
    assert_rows(job.read(LATE).select("key", "watermark"), [("c", 1999)])
    assert_rows(job.read(QUARANTINE), [("broken", 3, None)])


@pytest.mark.parametrize("grace", [0, 20_000])
def test_window_counts_update_within_allowed_lateness(spark, rows, feed, target, grace):
    event_time = bounded_event_time(spark, 5 * SECOND)
    windows = Windows.tumbling(5 * SECOND)
    job = count_windows_with_lateness(
        feed, ["key"], windows, grace * MILLISECOND, event_time, target
    )
    rows.feed_in_parts(job, FEED[:600], 2)
    expected_partial, _ = models.window_emissions(FEED[:600], 5000, 5000, grace)
    assert_rows(
        job.read(),
        [row for row in expected_partial if row[2] + 5000 <= MAX_EVENT_TIME_AT_600],
    )

    rows.feed(job, FEED[600:], end=event_time)
    expected_emitted, expected_dropped = models.window_emissions(
        FEED, 5000, 5000, grace
    )
    assert_rows(job.read(), expected_emitted)
    assert_rows(job.read(LATE).select("number"), expected_dropped)


def test_sessions_close_as_watermark_advances(spark, rows, feed, target):
    event_time = bounded_event_time(spark, 5 * SECOND)
    expected = models.closing_sessions(FEED, 5000, 5000)
    job = closing_sessions_live(feed, ["key"], 5 * SECOND, event_time, target)
    rows.feed_in_parts(job, FEED[:600], 3)
    assert_rows(
        job.read(), [row for row in expected if row[2] + 5000 <= MAX_EVENT_TIME_AT_600]
    )
    rows.feed(job, FEED[600:], end=event_time)
    assert_rows(job.read(), expected)
