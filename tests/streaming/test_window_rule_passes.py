"""Test that a pre-aggregating window rule avoids unnecessary passes over its input. Data is synthetic."""

import pytest
from pyspark.sql import functions as F

from clicktide.functions.times import ZERO_DURATION
from clicktide.operators.custom import process_windows
from clicktide.plans.custom_rules import URL_TRAIL, url_trails_live
from clicktide.sources.tables import SCHEMAS
from clicktide.streaming.replay import bounded_event_time
from tests.support import assert_rows, create_dataframe, get_physical_plan

VISIT_SCHEMA = "visit_id long, username string, url string, ts timestamp"
UNIQUE_KEY_VISITS = [(n, f"u{n}", "/", 0) for n in range(200)]
UNIQUE_KEY_SUMMARIES = [(f"u{n}", 0, 5000, 1, "/", "/", 0) for n in range(200)]
HOT_KEY_VISITS = [(n, "hot", f"/{n // 10}", n) for n in range(1000)]
HOT_KEY_SUMMARY = ("hot", 0, 5000, 1000, "/0", "/99", 99)


@pytest.mark.parametrize("crowded", [False, True])
def test_only_skewed_window_requires_second_shuffle(spark, crowded):
    trails_df = process_windows(
        create_dataframe(
            spark, VISIT_SCHEMA, UNIQUE_KEY_VISITS + HOT_KEY_VISITS * crowded
        ),
        **URL_TRAIL,
    )
    plan = get_physical_plan(trails_df)
    assert plan.count("MapInArrow") == plan.count("Exchange") == 1 + crowded
    assert_rows(trails_df, UNIQUE_KEY_SUMMARIES + [HOT_KEY_SUMMARY] * crowded)


def test_skips_sampling_when_row_count_is_zero(spark):
    unreadable_df = create_dataframe(spark, VISIT_SCHEMA, UNIQUE_KEY_VISITS).filter(
        F.raise_error("read").isNull()
    )
    process_windows(unreadable_df, count=0, **URL_TRAIL)


@pytest.mark.parametrize("crowded", [False, True])
def test_counts_closed_window_rows_on_write_without_extra_scan(
    spark, inbox, target, monkeypatch, crowded
):
    source = inbox(SCHEMAS["page_visits"])
    event_time = bounded_event_time(spark, ZERO_DURATION)
    edge_case_visits = [(1, "", None, -1)] * 2 + [
        (2, "", "", -1),
        (3, None, "/", 0),
        (4, "x", "", None),
    ]
    rows = [
        (*row, 0)
        for row in UNIQUE_KEY_VISITS + edge_case_visits + HOT_KEY_VISITS * crowded
    ]
    monkeypatch.setattr(
        type(source.stream), "count", lambda _: pytest.fail("counted in a scan")
    )
    source.feed(
        job := url_trails_live(source.stream, event_time, target), rows, end=event_time
    )
    edge_case_summary = ("", -5000, 0, 3, None, "", 1)
    assert_rows(
        job.read(),
        [*UNIQUE_KEY_SUMMARIES, edge_case_summary] + [HOT_KEY_SUMMARY] * crowded,
    )
