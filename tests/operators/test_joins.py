from datetime import timedelta

import pytest

from clicktide.functions.times import SECOND
from clicktide.operators.control import filter_by_control
from clicktide.operators.history_joins import (
    find_hot_keys,
    full_history_join,
    history_join,
)
from clicktide.operators.time_joins import (
    TimeRange,
    asof_join,
    count_in_range,
    interval_join,
    window_join,
)
from clicktide.operators.windows import Windows
from tests import models
from tests.support import (
    assert_rows,
    create_dataframe,
    get_physical_plan,
    collect_tuples,
)

LEFT_SCHEMA = "key string, left_id long, left_ts timestamp"
RIGHT_SCHEMA = "key string, right_id long, right_ts timestamp"
RANGE = TimeRange(-1 * SECOND, 5 * SECOND)

LEFT_ROWS = [event[:3] for event in models.random_events(16, 300, [0], span=200_000)]
RIGHT_ROWS = [event[:3] for event in models.random_events(17, 200, [0], span=200_000)]


def nested_loop_join(left_rows, right_rows, condition, how="inner"):
    """Return the expected ``(key, left id, right id)`` rows using a nested loop join."""
    pairs = [
        (key, left_id, right_id)
        for key, left_id, left_ts in left_rows
        for right_key, right_id, right_ts in right_rows
        if key is not None and key == right_key and condition(left_ts, right_ts)
    ]
    matched_left_ids = {pair[1] for pair in pairs}
    matched_right_ids = {pair[2] for pair in pairs}
    if how != "inner":
        pairs += [
            (key, i, None) for key, i, _ in left_rows if i not in matched_left_ids
        ]
    if how == "full":
        pairs += [
            (key, None, i) for key, i, _ in right_rows if i not in matched_right_ids
        ]
    return pairs


def in_range(left_ts, right_ts):
    return -1000 <= right_ts - left_ts <= 5000


def in_one_window(left_ts, right_ts):
    return left_ts // 5000 == right_ts // 5000


def ids(result):
    return result.select("key", "left_id", "right_id")


@pytest.fixture
def sides(spark):
    return create_dataframe(spark, LEFT_SCHEMA, LEFT_ROWS), create_dataframe(
        spark, RIGHT_SCHEMA, RIGHT_ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_interval_join(sides, how):
    result = interval_join(*sides, ["key"], "left_ts", "right_ts", RANGE, how)
    assert_rows(ids(result), nested_loop_join(LEFT_ROWS, RIGHT_ROWS, in_range, how))


def test_multi_day_interval_join_is_unaffected_by_dst(spark):
    before_dst_ms = 1_709_985_600_000
    two_days_ms = 2 * 86_400_000
    left = create_dataframe(spark, LEFT_SCHEMA, [("k", 1, before_dst_ms)])
    right = create_dataframe(
        spark, RIGHT_SCHEMA, [("k", i, before_dst_ms + two_days_ms + i) for i in (0, 1)]
    )
    time_range = TimeRange(timedelta(0), timedelta(days=2))
    result = interval_join(left, right, ["key"], "left_ts", "right_ts", time_range)
    assert_rows(ids(result), [("k", 1, 0)])


def test_window_join(sides):
    result = window_join(
        *sides, ["key"], "left_ts", "right_ts", Windows.tumbling(5 * SECOND)
    )
    assert_rows(ids(result), nested_loop_join(LEFT_ROWS, RIGHT_ROWS, in_one_window))


def test_history_join_distributes_hot_key_pairs(sides):
    hot_keys = find_hot_keys(*sides, ["key"])
    assert [row.key for row in hot_keys.filter("ways > 8").collect()] == ["hot"]
    result = history_join(*sides, ["key"], hot_keys)
    assert_rows(ids(result), nested_loop_join(LEFT_ROWS, RIGHT_ROWS, lambda *_: True))


def test_full_history_join_handles_skewed_unmatched_and_null_keys(spark):
    row_counts = {
        "both": (9, 9),
        "left": (60, 1),
        "right": (2, 50),
        "lone": (80, 0),
        None: (70, 70),
    }
    row_counts |= {"pair": (1, 1), "only left": (1, 0), "only right": (0, 1)}
    left_rows, right_rows = (
        [
            (key, 100 * n + i, None)
            for n, key in enumerate(row_counts)
            for i in range(row_counts[key][side])
        ]
        for side in (0, 1)
    )
    left = create_dataframe(spark, LEFT_SCHEMA, left_rows)
    right = create_dataframe(spark, RIGHT_SCHEMA, right_rows)
    result = full_history_join(left, right, ["key"])
    assert_rows(
        ids(result), nested_loop_join(left_rows, right_rows, lambda *_: True, "full")
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, forward):
    left_rows = [*LEFT_ROWS, ("hot", 999, None)]
    expected = []
    for key, left_id, ts in left_rows:
        candidates = [
            (right_ts, right_id)
            for right_key, right_id, right_ts in RIGHT_ROWS
            if None not in (key, ts)
            and right_key == key
            and (right_ts >= ts if forward else right_ts <= ts)
        ]
        expected.append(
            (key, left_id, (min if forward else max)(candidates, default=(0, None))[1])
        )
    left = create_dataframe(spark, LEFT_SCHEMA, left_rows)
    right = create_dataframe(spark, RIGHT_SCHEMA, RIGHT_ROWS)
    result = asof_join(
        left, right, ["key"], "left_ts", ["right_ts", "right_id"], forward=forward
    )
    assert_rows(ids(result), expected)


def test_count_in_range(spark):
    events = models.random_events(18, 3000, ["a", "b", "c", "", None], span=200_000)
    expected = []
    for key, probe_id, ts in LEFT_ROWS:
        urls_in_range = [
            e[3]
            for e in events
            if key is not None and e[0] == key and in_range(ts, e[2])
        ]
        expected.append(
            (key, probe_id, ts, len(urls_in_range), len(set(urls_in_range) - {None}))
        )
    probes = create_dataframe(
        spark, "key string, probe_id long, ts timestamp", LEFT_ROWS
    )
    visits = create_dataframe(
        spark, "key string, id long, ts timestamp, url string", events
    )
    assert_rows(count_in_range(probes, visits, ["key"], "url", RANGE), expected)


@pytest.mark.parametrize("limit", [100, 2])
def test_control_filter_with_and_without_broadcast(spark, limit):
    messages = [
        (1, "x", 2000),
        (3, "y", 5000),
        (2, "x", 5000),
        (4, None, 8000),
        (5, "", 9000),
    ]
    clicks = [
        ("x", 1000),
        ("x", 2000),
        ("y", 4000),
        ("x", 5000),
        ("y", 5000),
        ("y", 8000),
    ]
    clicks += [(None, 8500), ("", 9500), ("", 9500), ("", None)]
    filtered = filter_by_control(
        create_dataframe(spark, "url string, ts timestamp", clicks),
        create_dataframe(spark, "control_id long, url string, ts timestamp", messages),
        "url",
        "control_id",
        max_broadcast_messages=limit,
    )
    assert sorted(collect_tuples(filtered)) == [
        ("", 9500, 5),
        ("", 9500, 5),
        ("x", 2000, 1),
        ("y", 5000, 3),
    ]
    assert ("_until" in get_physical_plan(filtered)) == (limit == 100)
