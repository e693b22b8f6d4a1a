import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.operators.running_ranks import sum_preceding_weights, running_ranks
from tests import models
from tests.support import assert_rows, create_dataframe, use_small_arrow_batches


def edge_case_values(bits: int) -> list:
    """Return values covering nulls, ties, radix digit boundaries and the integer type's limits."""
    rng, limit = random.Random(bits), 2 ** (bits - 1)
    random_values = [rng.randrange(-limit, limit) for _ in range(20)]
    return [
        None,
        *[*range(-3, 4)] * 3,
        255,
        256,
        65_535,
        65_536,
        -limit,
        limit - 1,
        *random_values,
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(-9, 9), st.integers(1, 5)), min_size=1
    )
)
def test_sum_preceding_weights(rows):
    rows.sort(key=lambda row: row[0])
    expected = [
        [
            sum(w for g, v, w in rows[:n] if g == group and compare(v, value))
            for compare in comparisons
        ]
        for n, (group, value, _) in enumerate(rows)
        for comparisons in [(int.__lt__, int.__gt__, int.__eq__)]
    ]
    assert sum_preceding_weights(*np.array(rows).T).T.tolist() == expected


@pytest.mark.parametrize("keys, kind, bits", [(["key"], "int", 32), ([], "long", 64)])
def test_running_ranks_use_full_key_history_across_slices(spark, keys, kind, bits):
    events = models.random_events(41, 1500, edge_case_values(bits), span=50_000)
    events = events if keys else [(None, *event[1:]) for event in events]
    df = create_dataframe(
        spark, f"key string, id long, ts timestamp, value {kind}", events
    )
    with use_small_arrow_batches(spark):
        ranked = running_ranks(df, keys, ["ts", "id"], "value")
        assert_rows(
            ranked["id", "rank_desc", "rank_asc", "cnt"], models.running_ranks(events)
        )
