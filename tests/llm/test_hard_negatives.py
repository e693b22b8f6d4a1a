import random
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktide.llm import hard_negatives, strassen
from clicktide.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm import models
from tests.llm.support import with_conflicting_columns, disable_broadcast_joins
from tests.support import assert_rows, create_dataframe

SIDES = st.integers(0, 11)


def run_mining(spark, rows, config=MiningConfig(), anchor_interval=10):
    df = create_dataframe(
        spark, "vec_id long, topic string, embedding array<double>", rows
    ).repartition(3)
    is_anchor = F.col("vec_id") % anchor_interval == 0
    return mine_hard_negatives(
        with_conflicting_columns(df), is_anchor, config, label="topic"
    )


@settings(database=None, deadline=None, max_examples=40)
@given(SIDES, SIDES, SIDES, st.sampled_from([5, 2**62]))
def test_strassen_matches_numpy_for_any_shape_even_on_overflow(
    rows, inner, columns, limit
):
    rng = np.random.default_rng(1)
    left, right = (
        rng.integers(-limit, limit, size) for size in ((rows, inner), (inner, columns))
    )
    assert np.array_equal(strassen.multiply(left, right, smallest_side=1), left @ right)


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    calls, multiply = [], strassen.multiply
    monkeypatch.setattr(
        strassen, "multiply", lambda *args: calls.append(1) or multiply(*args)
    )
    multiply(np.ones((128, 64), np.int64), np.ones((64, 2048), np.int64))
    assert len(calls) == 7 + 7 * 7


@pytest.mark.parametrize("block_rows, tile_rows", [(25, 4), (4096, 128)])
def test_triplets_match_brute_force_with_tied_scores(
    spark, monkeypatch, block_rows, tile_rows
):
    monkeypatch.setattr(hard_negatives, "_TILE_ANCHORS", tile_rows)
    monkeypatch.setattr(hard_negatives, "_TILE_CANDIDATES", 3 * tile_rows)
    rng = random.Random(3)
    hot_vector, *others = (
        [rng.uniform(-0.2, 0.4) for _ in range(37)] for _ in range(400)
    )
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-400, 400), 598)]
    rows = [
        (i, rng.choice("aaaabcd"), rng.choice([hot_vector, *rng.sample(others, 2)]))
        for i in ids
    ]
    expected = models.hard_negatives(rows, every=10)
    assert len(expected) > 2000
    with disable_broadcast_joins(spark):
        assert_rows(
            run_mining(spark, rows, MiningConfig(block_rows=block_rows)), expected
        )


def test_score_bounds_are_inclusive_and_quantization_rounds_down(spark):
    scores = {1: 100, 2: 91, 3: 90.9, 4: 30, 5: 29.9, 6: -0.1}
    rows = [
        (0, "a", [1.0]),
        *((i, "a" if i == 1 else "b", [x]) for i, x in scores.items()),
    ]
    expected = [(0, 1, 1, 3, 100, 90, 1), (0, 1, 2, 4, 100, 30, 1)]
    assert_rows(run_mining(spark, rows, MiningConfig(scale=1)), expected)


def test_handles_edge_case_rows(spark):
    invalid = [(None, "b", [0.5]), (10, None, [0.5]), (20, "b", None)]
    invalid += [(30, "b", [0.5, x]) for x in (None, nan, inf)]
    valid = [(0, "a", [1.0, 1.0])] * 2 + [
        (1, "a", [1.0]),
        (2, "a", []),
        (3, "a", [-1.0]),
    ]
    valid += [(4, "b", [0.5, 0.0, 9.0])] * 2 + [
        (5, "b", [0.0, 0.0]),
        (40, "alone", [0.25, 0.25]),
    ]
    expected = models.hard_negatives(valid, every=10)
    assert len(expected) == 8
    assert_rows(run_mining(spark, invalid + valid), expected)
    assert run_mining(spark, []).isEmpty()


def test_raises_when_scores_may_overflow_int64(spark):
    with pytest.raises(Exception, match="may not fit in 64 bits"):
        run_mining(spark, [(0, "a", [1e30]), (1, "a", [1.0])]).count()
