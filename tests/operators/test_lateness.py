import pytest

from clicktide.functions.times import MILLISECOND, SECOND
from clicktide.operators.lateness import (
    DROPPED,
    LatenessPolicy,
    corrected_counts,
    on_time_counts,
    union_with_watermark,
    count_window_timeliness,
    with_high_water_mark,
)
from clicktide.operators.windows import Windows
from tests import models
from tests.support import assert_rows, create_dataframe

SCHEMA = "key string, number long, ts timestamp"


def _emissions(spark, feed, delay, grace):
    policy = LatenessPolicy(
        Windows.tumbling(5 * SECOND), delay * MILLISECOND, grace * MILLISECOND
    )
    df = with_high_water_mark(create_dataframe(spark, SCHEMA, feed), ["number"])
    timeliness_counts = count_window_timeliness(df, ["key"], policy)
    emitted = on_time_counts(timeliness_counts, ["key"]).union(
        corrected_counts(timeliness_counts, ["key"])
    )
    return emitted, df.filter(policy.timeliness() == DROPPED).select("number")


def test_high_water_mark_excludes_current_row(spark):
    feed = models.make_out_of_order_feed(4, 2000)
    result = with_high_water_mark(
        create_dataframe(spark, SCHEMA, feed[::-1]), ["number"]
    )
    assert_rows(result, models.with_high_water(feed))


def test_window_accepts_late_updates_only_during_grace_period(spark):
    times = [1000, 10_000, 2000, 15_000, 16_000, 3000]
    emitted, dropped = _emissions(
        spark, [("a", *row) for row in enumerate(times)], 5000, 5000
    )
    first_window = emitted.filter("unix_seconds(window_start) = 0").select(
        "cnt", "kind"
    )
    assert_rows(first_window, [(1, "on_time"), (2, "late_update")])
    assert_rows(dropped, [(5,)])


@pytest.mark.parametrize(("delay", "grace"), [(5000, 5000), (0, 0)])
def test_window_emissions(spark, delay, grace):
    feed = models.make_out_of_order_feed(5, 2000)
    expected_outputs = models.window_emissions(feed, 5000, delay, grace)
    for actual, expected in zip(
        _emissions(spark, feed, delay, grace), expected_outputs
    ):
        assert_rows(actual, expected)


def test_union_uses_minimum_watermark_across_feeds(spark):
    schema = "number long, ts timestamp"
    feeds = {
        "fast": create_dataframe(
            spark, schema, [(1, 5000), (2, 9000), (4, 12_000), (6, 13_000)]
        ),
        "slow": create_dataframe(spark, schema, [(3, 1000), (5, 20_000)]),
    }
    merged = union_with_watermark(feeds, ["number"]).select("number", "watermark")
    assert_rows(
        merged, [(1, None), (2, None), (3, None), (4, 999), (5, 999), (6, 11_999)]
    )
