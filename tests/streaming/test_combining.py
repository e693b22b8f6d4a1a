"""Test that map-side combining and packing share one Python worker per task. Data is synthetic."""

import pytest

from clicktide.functions.times import SECOND
from clicktide.operators.statistics import as_summaries
from clicktide.streaming import deadlines, keyed
from clicktide.streaming.jobs import append_to_files
from clicktide.streaming.ranks import running_ranks_live
from clicktide.streaming.running import running_summaries_live
from tests.support import assert_rows, read_state_store, use_small_arrow_batches

VALUES = "key string, n long, value int"
ROWS = [("a", 0, 2), (None, 1, 5), ("a", 2, -9)]


@pytest.fixture
def python_steps_before_state(capsys):
    """Return a function that runs a job and counts MapInArrow nodes before its stateful operator.

    Each of these nodes occupies a Python worker while the source is read.
    """

    def count_python_steps(job) -> int:
        query = job.start()
        query.awaitTermination()
        query.explain()
        return (
            capsys.readouterr()
            .out.partition("TransformWithStateIn")[2]
            .count("MapInArrow")
        )

    return count_python_steps


def test_running_summaries_use_one_map_side_python_step(
    inbox, target, python_steps_before_state
):
    source = inbox(VALUES)
    source.deliver(ROWS)
    job = running_summaries_live(
        as_summaries(source.stream, "value"), ["key"], ["n"], target
    )
    assert python_steps_before_state(job) == 1
    assert_rows(
        job.read().select("n", "min_amount", "total"),
        [(0, 2, 2), (1, 5, 5), (2, -9, -7)],
    )


def test_running_ranks_use_one_map_side_python_step(
    inbox, target, python_steps_before_state
):
    source = inbox(VALUES)
    source.deliver(ROWS)
    job = running_ranks_live(source.stream, ["key"], ["n"], "value", target)
    assert python_steps_before_state(job) == 1
    assert_rows(job.read().select("n", "rank_desc"), [(0, 1), (1, 1), (2, 2)])


def test_wall_clock_summaries_use_one_map_side_python_step(
    inbox, target, python_steps_before_state
):
    source = inbox(VALUES)
    source.deliver(ROWS)
    summaries = as_summaries(source.stream, "value")
    job = deadlines.throttled_summaries_on_wall_clock(
        summaries, [], 10 * SECOND, target
    )
    assert python_steps_before_state(job) == 1
    state_df = read_state_store(job, "rule").select("value.value.*").drop("fired_at")
    assert_rows(state_df, [(-9, 5, -2, 3)])


def test_wall_clock_sessions_use_one_map_side_python_step(
    inbox, target, python_steps_before_state
):
    source = inbox(VALUES)
    source.deliver(ROWS[::-1])
    job = deadlines.sessions_on_wall_clock(source.stream, [], ["n"], 5 * SECOND, target)
    assert python_steps_before_state(job) == 1
    state_df = read_state_store(job, "rule").select("value.value.*")
    assert_rows(state_df.select("cnt", "first.n", "last.n"), [(3, 0, 2)])


def test_map_side_combine_reduces_hot_key_to_one_row_per_arrow_batch(
    spark, inbox, target
):
    source = inbox(VALUES)
    input_df = source.stream.selectExpr("key", "n", "1 AS parts")
    combined_df = keyed.combine_map_side(
        input_df, ["key"], {"n": "sum", "parts": "max"}
    )
    updates_df = keyed.compute_key_updates(
        combined_df, ["key"], lambda a, b: (a[0] + b[0], a[1] + b[1])
    )
    job = append_to_files(updates_df, target)
    with use_small_arrow_batches(spark):
        source.feed(job, [*(("hot", n, 0) for n in range(20)), (None, 2**63 - 1, 0)])
    assert_rows(
        job.read().select("key", "after.*"), [("hot", 190, 3), (None, 2**63 - 1, 1)]
    )
