import pytest
from pyspark.sql import functions as F

from clicktide.functions.times import MILLISECOND, ZERO_DURATION, SECOND
from clicktide.operators.closing_sessions import sessionize_with_watermark
from clicktide.operators.ordered import lowest
from clicktide.operators.sessions import sessions
from tests import models
from tests.support import assert_rows, create_dataframe, use_small_arrow_batches

SCHEMA = "key string, id long, ts timestamp, value string"
HIGH_WATER_SCHEMA = "key string, number long, ts timestamp, high_water timestamp"


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        ([1000, 4000, 10_000, 7000], [(1000, 15_000, 4)]),
        ([1000, 6000], [(1000, 11_000, 2)]),
        ([1000, 6001, None], [(1000, 6000, 1), (6001, 11_001, 1)]),
        ([], []),
    ],
)
def test_session_boundaries(spark, times, expected):
    assert_rows(
        sessions(create_dataframe(spark, "ts timestamp", zip(times)), [], 5 * SECOND),
        expected,
    )


def test_sessions_per_key(spark):
    events = models.random_events(6, 600, [None], span=300_000)
    result = sessions(create_dataframe(spark, SCHEMA, events), ["key"], 5 * SECOND)
    assert_rows(result, models.sessions(events, 5000))


@pytest.mark.parametrize("count", [1500, 30_000])
def test_unkeyed_sessions_merge_across_partitions(spark, count):
    events = [
        ("all", *e[1:])
        for e in models.random_events(7, count, [None], span=6000, step=1)
    ]
    result = sessions(create_dataframe(spark, SCHEMA, events), [], 3 * MILLISECOND)
    assert_rows(result, [session[1:] for session in models.sessions(events, 3)])


def test_sessions_accept_additional_aggregates(spark):
    df = create_dataframe(
        spark, SCHEMA, [("a", 2, 0, "x"), ("a", 1, 0, None), ("a", 3, 5000, "y")]
    )
    result = sessions(
        df, ["key"], 5 * SECOND, first=lowest(F.struct("ts", "id", "value"))
    )
    assert_rows(result.select("cnt", "first.id", "first.value"), [(3, 1, None)])


def _run_closing_sessions(spark, feed, delay):
    df = create_dataframe(spark, HIGH_WATER_SCHEMA, models.with_high_water(feed))
    return sessionize_with_watermark(df, ["key"], ["number"], 5 * SECOND, delay)


def test_closed_session_is_not_reopened(spark):
    feed = [
        ("a", 0, 1000),
        ("a", 1, 4000),
        ("a", 2, 10_000),
        ("b", 3, 20_000),
        ("a", 4, 7000),
    ]
    assert_rows(
        _run_closing_sessions(spark, feed, ZERO_DURATION),
        [("a", 1000, 9000, 2), ("a", 10_000, 15_000, 1), ("b", 20_000, 25_000, 1)],
    )


def test_late_rows_extend_open_session_only_if_within_gap_on_arrival(spark):
    times = [100_000, 85_000, 95_000, 90_000, 85_000, 70_000]
    feed = [("a", arrival_number, ts) for arrival_number, ts in enumerate(times)]
    assert_rows(
        _run_closing_sessions(spark, feed, ZERO_DURATION), [("a", 85_000, 105_000, 4)]
    )


@pytest.mark.parametrize(
    ("seed", "delay", "step"), [(1, 5000, 1000), (2, 0, 1000), (3, 2000, 250)]
)
def test_sessionize_with_watermark(spark, seed, delay, step):
    feed = models.make_out_of_order_feed(seed, 4000, step)
    with use_small_arrow_batches(spark):
        result = _run_closing_sessions(spark, feed, delay * MILLISECOND)
        assert_rows(result, models.closing_sessions(feed, 5000, delay))
