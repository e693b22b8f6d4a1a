import pytest

from clicktide.functions.times import ZERO_DURATION, SECOND
from clicktide.operators.history_joins import find_hot_keys
from clicktide.operators.windows import Windows
from clicktide.streaming.jobs import append_to_files
from clicktide.streaming.joins import (
    filter_by_live_control,
    join_unbounded,
    join_in_range,
    join_in_windows,
)
from clicktide.streaming.replay import bounded_event_time
from tests.operators.test_joins import (
    LEFT_SCHEMA,
    LEFT_ROWS,
    RANGE,
    RIGHT_SCHEMA,
    RIGHT_ROWS,
    ids,
    in_one_window,
    in_range,
    nested_loop_join,
)
from tests.support import assert_rows, create_dataframe, running, read_state_store


@pytest.fixture
def sides(inbox):
    return inbox(LEFT_SCHEMA), inbox(RIGHT_SCHEMA)


def _split_into_batches():
    for is_first_batch in (True, False):
        yield (
            [r for r in rows if (r[2] < 2500) == is_first_batch]
            for rows in (LEFT_ROWS, RIGHT_ROWS)
        )


def _feed_batches(sides, job, time):
    for (left_rows, right_rows), end in zip(_split_into_batches(), (None, time)):
        sides[0].deliver(left_rows)
        sides[1].feed(job, right_rows, end)


def test_unbounded_join_keeps_initial_hot_keys_across_restart(spark, sides, target):
    left, right = sides
    history_dfs = create_dataframe(spark, LEFT_SCHEMA, LEFT_ROWS), create_dataframe(
        spark, RIGHT_SCHEMA, RIGHT_ROWS
    )
    hot_keys = find_hot_keys(*history_dfs, ["key"])
    for (left_rows, right_rows), configured_hot_keys in zip(
        _split_into_batches(), (hot_keys, hot_keys.limit(0))
    ):
        job = join_unbounded(
            left.stream, right.stream, ["key"], configured_hot_keys, target
        )
        left.deliver(left_rows)
        right.feed(job, right_rows)
    assert_rows(
        ids(job.read()), nested_loop_join(LEFT_ROWS, RIGHT_ROWS, lambda *_: True)
    )


def test_new_hot_key_is_salted_on_restart(spark, sides, target):
    left, right = sides
    empty_hot_keys = find_hot_keys(
        create_dataframe(spark, LEFT_SCHEMA, []),
        create_dataframe(spark, RIGHT_SCHEMA, []),
        ["key"],
    )
    left_rows = [
        (key, n, n) for n, key in enumerate(["a", "b", "c", *["hot"] * 57, *["a"] * 90])
    ]
    right_rows = [(key, n, n) for n, key in enumerate(["hot", "a", "b"] * 3)]
    for batch_index in range(3):
        job = join_unbounded(left.stream, right.stream, ["key"], empty_hot_keys, target)
        left.deliver(left_rows[50 * batch_index : 50 * batch_index + 50])
        right.feed(job, right_rows[3 * batch_index : 3 * batch_index + 3])
    assert_rows(
        ids(job.read()), nested_loop_join(left_rows, right_rows, lambda *_: True)
    )
    left_state_df = read_state_store(job, joinSide="left").select("value.*")
    assert left_state_df.filter("key = 'a'").select("_salt").distinct().count() > 4


def test_window_join(spark, sides, target):
    event_time = bounded_event_time(spark, ZERO_DURATION)
    windows = Windows.tumbling(5 * SECOND)
    streams = (side.stream for side in sides)
    joined_df = join_in_windows(
        *streams, ["key"], "left_ts", "right_ts", windows, event_time
    )
    job = append_to_files(joined_df, target)
    _feed_batches(sides, job, event_time)
    assert_rows(ids(job.read()), nested_loop_join(LEFT_ROWS, RIGHT_ROWS, in_one_window))


def _build_outer_join_job(sides, time, target):
    streams = (side.stream for side in sides)
    joined_df = join_in_range(
        *streams, ["key"], "left_ts", "right_ts", RANGE, time, "full"
    )
    return append_to_files(joined_df, target)


def test_outer_interval_join(spark, sides, target):
    event_time = bounded_event_time(spark, ZERO_DURATION)
    job = _build_outer_join_job(sides, event_time, target)
    _feed_batches(sides, job, event_time)
    assert_rows(
        ids(job.read()), nested_loop_join(LEFT_ROWS, RIGHT_ROWS, in_range, "full")
    )


def test_unmatched_rows_are_emitted_only_after_both_watermarks_advance(
    spark, sides, target
):
    left, right = sides
    job = _build_outer_join_job(sides, bounded_event_time(spark, ZERO_DURATION), target)
    left.deliver([("a", 1, 10_000), ("b", 2, 90_000)])
    right.deliver([("c", 3, 12_000)])
    with running(job) as query:
        query.processAllAvailable()
        assert_rows(job.read(), [])
        right.deliver([("d", 4, 90_000)])
        query.processAllAvailable()
        assert len(query.lastProgress.stateOperators) == 1
    assert_rows(
        job.read(), [("a", 1, 10_000, None, None), ("c", None, None, 3, 12_000)]
    )


def test_new_control_messages_apply_without_restart(spark, inbox, target):
    clicks = inbox("url string, ts timestamp")
    controls = inbox("control_id long, url string, ts timestamp")
    job = filter_by_live_control(
        clicks.stream,
        lambda: spark.read.parquet(str(controls.folder)),
        "url",
        "control_id",
        target,
    )
    with running(job) as query:
        for control_id, url in enumerate("xy"):
            controls.deliver([(control_id, url, 1000 * control_id)])
            clicks.deliver([("x", 1000 * control_id), ("y", 1000 * control_id)])
            query.processAllAvailable()
    assert_rows(job.read(), [("x", 0, 0), ("y", 1000, 1)])
