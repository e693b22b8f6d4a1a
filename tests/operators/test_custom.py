from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from clicktide.functions.times import SECOND
from clicktide.operators import custom
from clicktide.operators.windows import Windows
from tests import models
from tests.support import (
    assert_rows,
    create_dataframe,
    use_small_arrow_batches,
    collect_tuples,
)

SCHEMA = "key string, id long, ts timestamp, value int"
WINDOWS = Windows.tumbling(5 * SECOND)


def test_column_rule_accepts_multiple_columns(spark):
    df = create_dataframe(spark, "a long, b long", [(1, 2), (3, 4)])
    product = custom.apply_column_rule(lambda a, b: a * b, "long", "a", "b")
    assert_rows(df.select(product), [(2,), (12,)])


def test_python_round_trip_preserves_values(spark):
    schema = "big long, text string, ts timestamp, flag boolean, real double"
    rows = [
        (2**63 - 1, "é", 9_999_999_999_000, True, 0.1),
        (None,) * 5,
        (-1, "", -5, False, -0.0),
    ]
    assert_rows(
        custom.flat_map_rows(
            create_dataframe(spark, schema, rows), lambda r: [r, r], schema
        ),
        rows * 2,
    )


def _make_lifecycle_runner(spark, marker_dir: Path, process):
    def setup(task_id):
        (marker_dir / f"setup-{task_id}").touch(exist_ok=False)
        return task_id

    def teardown(task_id):
        (marker_dir / f"teardown-{task_id}").touch(exist_ok=False)

    return lambda tasks: custom.map_with_lifecycle(
        spark.range(0, 60, numPartitions=tasks), setup, process, teardown, "task int"
    )


def test_setup_and_teardown_run_once_per_task(spark, tmp_path):
    with use_small_arrow_batches(spark):
        mapped = _make_lifecycle_runner(
            spark, tmp_path, lambda task_id, row: (task_id,)
        )(tasks=2)
        assert_rows(mapped, [(0,), (1,)] * 30)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "setup-0",
        "setup-1",
        "teardown-0",
        "teardown-1",
    ]


@pytest.mark.parametrize(
    "process", [lambda task_id, row: (1 // 0,), lambda task_id, row: ("no int",)]
)
def test_teardown_runs_after_failure(spark, tmp_path, process):
    with pytest.raises(PythonException):
        _make_lifecycle_runner(spark, tmp_path, process)(tasks=1).collect()
    assert (tmp_path / "teardown-0").exists()


def test_aggregates_merge_across_tasks_and_flushes(spark, monkeypatch):
    monkeypatch.setattr(custom, "MAX_OPEN_ACCUMULATORS", 5)
    events = models.random_events(19, 500, [1], span=20_000)
    count_aggregate = custom.Aggregate(
        int,
        lambda acc, row: acc + row.value,
        lambda a, b: a + b,
        lambda acc: (acc,),
        "cnt long",
    )
    df = create_dataframe(spark, SCHEMA, events).repartition(4)
    counts = custom.aggregate_windows(df, ["key"], WINDOWS, count_aggregate)
    assert_rows(counts, models.window_counts(events, 5000, 5000))


def test_window_rule_receives_key_bounds_and_ordered_rows(spark):
    def describe_window(key, bounds, rows):
        yield (f"{key} {bounds[0]} {bounds[1].second} {[row.id for row in rows]}",)

    df = create_dataframe(
        spark, SCHEMA, [("a", i, 4000 - 100 * i, 0) for i in range(20)]
    )
    with use_small_arrow_batches(spark):
        result = custom.process_windows(
            df, ["key"], WINDOWS, ["ts"], describe_window, "text string"
        )
        expected_text = f"('a',) {datetime(1970, 1, 1)} 5 {list(range(19, -1, -1))}"
        assert_rows(result, [("a", 0, 5000, expected_text)])


def test_large_window_is_preaggregated_in_ordered_slices(spark):
    def collect_ids(rows):
        return [row.id for row in rows]

    def check_partials(key, bounds, partials):
        partials = list(partials)
        yield len(partials) > 8, sum(partials, []) == list(range(500))

    df = create_dataframe(spark, SCHEMA, [("a", i, 0, 0) for i in reversed(range(500))])
    output_schema = "split boolean, in_order boolean"
    result = custom.process_windows(
        df, ["key"], WINDOWS, ["ts", "id"], check_partials, output_schema, collect_ids
    )
    assert_rows(result, [("a", 0, 5000, True, True)])


@pytest.mark.parametrize("in_parts", [False, True])
def test_two_input_rule_runs_once_per_key_in_either_input(spark, in_parts):
    events = models.random_events(20, 400, [0, 1], span=20_000) + [("lone", 999, 0, 1)]
    left, right = (
        create_dataframe(spark, SCHEMA, [e for e in events if e[3] == side])
        for side in (0, 1)
    )

    def encode_sides(rows):
        return "".join("L" if row.is_left else "R" for row in rows)

    def process_key(key, items):
        yield ("".join(items) if in_parts else encode_sides(items),)

    result = custom.process_two_inputs(
        left,
        right,
        ["key"],
        ["ts", "id"],
        process_key,
        "sides string",
        encode_sides if in_parts else None,
    )
    expected = {
        k: "".join("LR"[r[2]] for r in rows)
        for k, rows in models.group_by_key(events).items()
    }
    assert sorted(collect_tuples(result), key=str) == sorted(expected.items(), key=str)
