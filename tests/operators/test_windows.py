import pytest
from pyspark.sql import functions as F

from clicktide.functions.times import HOUR, MILLISECOND, MINUTE, SECOND
from clicktide.operators.ranking import (
    format_ranking_reports,
    running_top_n,
    top_n,
    top_n_per_window,
)
from clicktide.operators.windows import (
    Windows,
    early_firing_counts,
    pane_counts,
    tick_counts,
    window_counts,
)
from tests import models
from tests.support import assert_rows, create_dataframe

SCHEMA = "key string, id long, ts timestamp, value string"


@pytest.mark.parametrize(
    "shape", [(5000, 5000, 0), (6000, 6000, 500), (12_000, 1000, 0), (7000, 3000, 1000)]
)
def test_window_counts(spark, shape):
    events = models.random_events(2, 400, [None], span=60_000)
    df = create_dataframe(spark, SCHEMA, [*events, ("undated", 0, None, None)])
    windows = Windows(*(millis * MILLISECOND for millis in shape))
    assert_rows(
        window_counts(df, ["key"], windows), models.window_counts(events, *shape)
    )


def test_offset_shifts_hourly_window_boundaries(spark):
    df = create_dataframe(spark, "ts timestamp", [(3_600_000,), (3_900_000,)])
    counts = window_counts(df, [], Windows.tumbling(HOUR, offset=5 * MINUTE))
    assert_rows(counts, [(300_000, 3_900_000, 1), (3_900_000, 7_500_000, 1)])


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError):
        Windows(MINUTE, slide=HOUR)


@pytest.mark.parametrize("shape", [(12_000, 1000), (7000, 3000), (5000, 5000)])
def test_top_n_per_window(spark, shape):
    products = [str(i) for i in range(40)] + ["7"] * 10
    events = [
        (e[3], *e[1:]) for e in models.random_events(3, 900, products, span=60_000)
    ]
    windows = Windows(*(millis * MILLISECOND for millis in shape))
    panes = pane_counts(create_dataframe(spark, SCHEMA, events), ["key"], windows)
    expected = models.top_n(models.window_counts(events, *shape), 3)
    assert_rows(top_n_per_window(panes, "key", windows, 3), expected)


def test_top_n_breaks_ties_by_item_and_reports_skip_incomplete_rankings(spark):
    rows = [(1, "9", 1), (1, "10", 1), (1, "z", 2), (2, "a", 5)]
    ranked = top_n(
        create_dataframe(spark, "board int, item string, cnt long", rows),
        ["board"],
        "item",
        2,
    )
    assert_rows(ranked, [(1, 1, "z", 2), (1, 2, "10", 1), (2, 1, "a", 5)])
    separator = "=" * 26
    reports = format_ranking_reports(ranked, ["board"], F.lit("top"), F.col("item"), 2)
    assert_rows(reports, [(1, f"top\n{separator}\nz\n10\n{separator}\n")])


@pytest.mark.parametrize(("count", "places"), [(12, 3), (700, 3), (700, 1)])
def test_running_top_n(spark, count, places):
    events = models.random_events(4, count, [1, 1, 2, 3, 50, 2**40], span=1000)
    counts = [(key, str(event_id), value) for key, event_id, _, value in events]
    expected = []
    for group_key in {key for key, _, _ in counts}:
        items = sorted((item, value) for key, item, value in counts if key == group_key)
        for step in range(places, len(items) + 1):
            top_items = sorted(items[:step], key=lambda entry: -entry[1])[:places]
            expected.append(
                (
                    group_key,
                    step,
                    items[step - 1][0],
                    *(x for e in top_items for x in e),
                )
            )
    rankings = running_top_n(
        create_dataframe(spark, "board string, item string, cnt long", counts),
        ["board"],
        "item",
        places,
    )
    leader_cols = (
        F.col("leaders")[i][field] for i in range(places) for field in ("item", "cnt")
    )
    assert_rows(rankings.select("board", "step", "item", *leader_cols), expected)


def test_early_firing_continues_without_new_rows(spark):
    df = create_dataframe(spark, "ts timestamp", [(1234,), (3500,)])
    reports = early_firing_counts(
        tick_counts(df, [], 5 * SECOND, SECOND), [], 5 * SECOND, SECOND
    )
    assert_rows(
        reports.select("fired_at", "cnt", "is_final"),
        [(2000, 1, False), (3000, 1, False), (4000, 2, False), (4999, 2, True)],
    )


def test_early_firing_counts(spark):
    events = models.random_events(5, 300, [None], span=40_000, step=250)
    counts = tick_counts(
        create_dataframe(spark, SCHEMA, events), ["key"], 6 * SECOND, SECOND
    )
    reports = early_firing_counts(counts, ["key"], 6 * SECOND, SECOND)
    assert_rows(reports, models.early_counts(events, 6000, 1000))
