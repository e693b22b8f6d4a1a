"""Test streaming sliding-window rankings computed from pane counts. Data is synthetic."""

from pathlib import Path

import pytest

from clicktide.functions.times import ZERO_DURATION, SECOND
from clicktide.operators.windows import Windows
from clicktide.plans.leaderboards import rank_arriving_files
from clicktide.streaming.jobs import run_available_now
from clicktide.streaming.replay import bounded_event_time, run_to_end
from clicktide.streaming.windows import closed_window_counts, rank_closed_windows
from tests import models
from tests.support import (
    assert_rows,
    delete_last_checkpoint_commit,
    count_rows_per_file,
    collect_tuples,
)

EVENTS = models.simulate_arrival_order(
    models.random_events(21, 400, list("abcdef"), span=200_000), 20_000
)
SLIDING_WINDOWS = Windows(10 * SECOND, 5 * SECOND)


def ranking(stream_df, item_col, windows, time, target):
    pane_counts_df = closed_window_counts(stream_df, [item_col], windows.panes, time)
    return rank_closed_windows(pane_counts_df, item_col, 3, target, windows)


def test_page_view_is_stored_once_and_evicted_after_last_window_closes(
    spark, tmp_path, target
):
    log_dir = tmp_path / "logs"
    event_time = bounded_event_time(spark, ZERO_DURATION)
    log_dir.mkdir()
    lines = [
        *(f"u,p{n},c,pv,0" for n in range(50)),
        "u,p7,c,pv,1",
        "u,,c,pv,300",
        "u,p1,c,pv,",
        "",
    ]
    (log_dir / "0.log").write_text("\n".join(lines) + "\n")
    job, _ = rank_arriving_files(spark, str(log_dir), event_time, target)
    run_to_end(job)
    assert_rows(
        job.read()["rn", "product_id", "cnt"],
        [(1, "p7", 2), (2, "p0", 1), (3, "p1", 1)],
    )
    state_metadata_df = spark.read.load(f"{job.target}/_checkpoint", "state-metadata")
    assert (
        state_metadata_df.count() == 1
        and sum(count_rows_per_file(f"{job.target}/_tables").values()) == 50
    )

    (log_dir / "1.log").write_text("u,p1,c,pv,9000\n")
    run_to_end(job)
    assert job.read().count() == 12 * 3 + 1
    (log_dir / "2.log").write_text("u,p1,c,pv,9001\n")
    run_to_end(job)
    assert not any(count_rows_per_file(f"{job.target}/_tables").values())


@pytest.mark.parametrize("seconds", [60, 12])
def test_windows_are_ranked_as_they_close_across_restarts(
    spark, inbox, target, seconds
):
    source = inbox("key string, id long, ts timestamp, value string")
    event_time = bounded_event_time(spark, 20 * SECOND)
    windows = Windows(seconds * SECOND, 5 * SECOND, SECOND)
    counts = models.window_counts(
        [(event[3], *event[1:]) for event in EVENTS], seconds * 1000, 5000, 1000
    )
    expected = models.top_n(counts, 3)

    source.feed(
        job := ranking(source.stream, "value", windows, event_time, target),
        EVENTS[:250],
    )
    watermark = max(ts for _, _, ts, _ in EVENTS[:250]) - 20_000
    assert_rows(job.read(), [row for row in expected if row[1] <= watermark])
    source.feed(
        job := ranking(source.stream, "value", windows, event_time, target),
        EVENTS[250:],
        end=event_time,
    )
    assert_rows(job.read(), expected)


def test_pane_and_window_rankings_match_for_null_duplicate_pre_epoch_and_late_rows(
    spark, inbox, tmp_path
):
    source = inbox("item string, ts timestamp")
    event_time = bounded_event_time(spark, ZERO_DURATION)
    pane_job = ranking(
        source.stream, "item", SLIDING_WINDOWS, event_time, str(tmp_path / "panes")
    )
    counts_df = closed_window_counts(
        source.stream, ["item"], SLIDING_WINDOWS, event_time
    )
    window_job = rank_closed_windows(counts_df, "item", 3, str(tmp_path / "whole"))
    initial_rows = [
        (None, -1),
        (None, -1),
        ("", 0),
        ("a", 0),
        ("a", 0),
        ("b", None),
        ("b", 5000),
    ]
    for batch, late_count in (
        ([], 0),
        (initial_rows, 0),
        ([("a", 4999), ("c", 5000), ("c", 60_000)], 1),
    ):
        source.deliver(batch)
        assert (
            run_available_now(pane_job) == run_available_now(window_job) == late_count
        )
        assert pane_job.read().dtypes == window_job.read().dtypes
        assert_rows(pane_job.read(), collect_tuples(window_job.read()))
    assert pane_job.read().count() == 1 + 3 + 3 + 2


@pytest.mark.parametrize("published", [True, False])
def test_counts_exactly_once_when_job_crashes_after_storing_panes(
    spark, inbox, target, published
):
    source = inbox("item string, ts timestamp")
    event_time = bounded_event_time(spark, ZERO_DURATION)
    source.feed(
        ranking(source.stream, "item", SLIDING_WINDOWS, event_time, target),
        [("a", 0), ("a", 5000)],
    )
    delete_last_checkpoint_commit(target)
    if not published:
        Path(target, "main/_commits/batch=1").unlink()
    job = ranking(source.stream, "item", SLIDING_WINDOWS, event_time, target)
    source.feed(job, [("a", 6000)], end=event_time)
    expected = [(-5000, 1), (0, 3), (5000, 2)]
    assert_rows(job.read().select("window_start", "cnt"), expected)
