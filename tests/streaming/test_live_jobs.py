"""Test behavior of the built-in streaming jobs between batches that final output cannot show."""

from pathlib import Path
from time import monotonic, sleep

import pytest

from clicktide.functions.times import ZERO_DURATION, SECOND
from clicktide.plans import feeds, ingest, leaderboards, sensors, sql_views
from clicktide.sources.tables import SCHEMAS
from clicktide.sources.topics import FolderTopic
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.intake import EXCLUDED
from clicktide.streaming.jobs import append_to_files, run_continuously
from clicktide.streaming.outputs import QUARANTINE
from clicktide.streaming.replay import bounded_event_time, run_to_end
from clicktide.streaming.windows import closed_sessions
from tests.support import (
    assert_rows,
    delete_last_checkpoint_commit,
    running,
    read_state_store,
    count_rows_per_file,
    collect_tuples,
)


def test_topic_ranking_recovers_from_crash_and_quarantines_record_once(
    spark, inbox, target
):
    source = inbox(SCHEMAS["behavior_topic"])
    event_time = bounded_event_time(spark, ZERO_DURATION)
    topic = FolderTopic(spark, str(source.folder))
    job = leaderboards.topic_hot_products_live(topic, event_time, target, "earliest")
    first_batch = [(0, 0, 0, "u,a,c,pv,400"), (0, 1, 0, "no log line")]
    source.feed(job, first_batch)
    delete_last_checkpoint_commit(target)
    source.feed(job, [*first_batch, (0, 2, 0, "u,a,c,pv,400")], end=event_time)
    assert_rows(job.read(), [(300_000, 3_900_000, 1, "a", 2)])
    assert job.read(QUARANTINE).count() == 1


def test_arrival_view_and_query_preserve_timestamps(spark, inbox, tmp_path, target):
    source = inbox(SCHEMAS["page_visits"])
    event_time = bounded_event_time(spark, ZERO_DURATION)
    counts_job = sql_views.arrival_counts_live(source.stream, event_time, target)
    view_job = append_to_files(
        spark.sql("SELECT arrival_ts FROM arriving_visits"), f"{tmp_path}/view"
    )
    source.deliver(
        [(1, "ann", "/", None, -6000), (2, "ann", "/", None, 1_709_000_000_000)]
    )
    run_to_end(counts_job, view_job, time=event_time)
    assert_rows(view_job.read(), [(-6000,), (1_709_000_000_000,)])
    assert_rows(
        counts_job.read().select("window_end"), [(-5000,), (1_709_000_005_000,)]
    )


def test_streaming_sql_ranking_emits_windows_as_they_close(inbox, target):
    source = inbox(SCHEMAS["behavior_lines"])
    job = sql_views.hot_keys_live(source.stream, EventTime(5 * SECOND), target)
    source.feed(job, [(1, "u,a,c,pv,10"), (2, "u,b,c,pv,299")])
    source.feed(job, [(3, "u,b,c,pv,298"), (4, "u,z,c,pv,305")])
    expected_ranking = [
        ("product", 1, "b", 2),
        ("product", 2, "a", 1),
        ("category", 1, "c", 3),
    ]
    assert_rows(job.read(), [(300_000, *entry) for entry in expected_ranking])


def test_idle_source_does_not_block_merged_output(inbox, target):
    east = inbox(SCHEMAS["keyed_lines"])
    west = inbox(SCHEMAS["keyed_lines"])
    job = feeds.merge_feeds(east.stream, west.stream, target)
    west.feed(job, [(1, "west", "a 3", 1)])
    east.feed(job, [(2, "east", "a 50", 2), (3, "east", "a 60", 3)])
    assert_rows(
        job.read().select("line_id", "watermark"), [(1, None), (2, None), (3, 2999)]
    )


def test_future_dated_event_does_not_advance_watermark(inbox, target):
    source = inbox(SCHEMAS["page_visits"])
    job = ingest.visit_intake_live(source.stream, target, EventTime(5 * SECOND))
    source.feed(
        job, [(1, "ann", None, 10_000, 10_000), (2, "bob", "/", 999_000, 10_000)]
    )
    source.feed(job, [(3, None, "/", 11_000, 11_000)])
    later_visits = [
        (4, "ann", None, 10_000),
        (5, "cy", "/", 4999),
        (6, "cy", "/", 4998),
    ]
    source.feed(job, [(*visit, 12_000) for visit in later_visits])
    assert_rows(job.read().select("visit_id"), [(1,), (5,)])
    expected_exclusions = [
        (2, "clock_ahead"),
        (3, "rejected"),
        (4, "resent"),
        (6, "late"),
    ]
    assert_rows(job.read(EXCLUDED).select("visit_id", "status"), expected_exclusions)


def test_running_job_emits_alert_while_source_is_idle(inbox, target):
    source = inbox(SCHEMAS["sensor_readings"])
    source.deliver([(2, "a", 1.0, 0), (1, "a", 2.0, 1)])
    job = sensors.wall_clock_alerts_live(source.stream, target)
    deadline = monotonic() + 120

    def has_alerted():
        committed_dirs = (
            f"{target}/main/{marker.name}"
            for marker in Path(target).glob("main/_commits/batch=*")
        )
        return any(
            sum(count_rows_per_file(batch_dir).values()) for batch_dir in committed_dirs
        )

    with running(job) as query:
        while query.isActive and monotonic() < deadline and not has_alerted():
            sleep(0.2)
    ((reading_id, alert_ts, emitted_at),) = collect_tuples(
        job.read()["reading_id", "alert_ts", "emitted_at"]
    )
    assert reading_id == 1 and alert_ts <= emitted_at


def test_idle_heartbeat_writes_nothing_and_keeps_session_open(inbox, target):
    source = inbox(SCHEMAS["keyed_lines"])
    job = feeds.wall_clock_sessions_live(source.stream, target, gap=3600 * SECOND)
    source.feed(job, [(1, "east", "", 0)])
    row_counts_before = count_rows_per_file(target)
    run_to_end(job)
    assert count_rows_per_file(target) == row_counts_before
    source.feed(job, [(2, "west", "", 1)])
    open_sessions_df = read_state_store(job, "rule").select("value.value.*")
    assert_rows(
        open_sessions_df.select("first.line_id", "last.line_id", "cnt"), [(1, 2, 2)]
    )
    assert_rows(job.read(), [])


def test_running_job_reports_dropped_late_rows(inbox, target):
    def raise_on_dropped_rows(dropped_count):
        raise InterruptedError(dropped_count)

    source = inbox(SCHEMAS["page_visits"])
    sessions_df = closed_sessions(
        source.stream, ["username"], 5 * SECOND, EventTime(ZERO_DURATION)
    )
    job = append_to_files(sessions_df, target)
    source.feed(job, [(1, "ann", "/", 60_000, 0)])
    source.deliver([(2, "bob", "/", 1000, 0)])
    with pytest.raises(InterruptedError, match="1"):
        run_continuously([job], SECOND, raise_on_dropped_rows)
