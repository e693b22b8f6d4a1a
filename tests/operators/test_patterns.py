import pytest

from clicktide.functions.times import SECOND
from clicktide.operators.reconciliation import LEFT, RIGHT, reconcile
from clicktide.operators.state_machine import StateMachine, run_state_machine
from clicktide.plans.logins import LOGIN_MACHINE
from tests import models
from tests.support import assert_rows, create_dataframe, use_small_arrow_batches

SCHEMA = "key string, id long, ts timestamp, kind string"
ORDER = ["ts", "id"]

# State depends on the full history, so a wrong initial state in any slice affects all later output.
EVERY_THIRD_FAILURE = StateMachine(
    "zero",
    {
        ("zero", "fail"): ("one", None),
        ("one", "fail"): ("two", None),
        ("two", "fail"): ("zero", "third"),
        **{(state, "success"): (state, state) for state in ("zero", "one", "two")},
    },
)


@pytest.mark.parametrize(
    ("machine", "kinds", "count"),
    [
        (LOGIN_MACHINE, ["fail", "fail", "fail", "success", "FAIL", None], 1500),
        (EVERY_THIRD_FAILURE, ["fail", "success"], 1500),
        (EVERY_THIRD_FAILURE, ["fail", "success"], 20),
        (EVERY_THIRD_FAILURE, ["fail"], 0),
    ],
)
def test_state_machine(spark, machine, kinds, count):
    events = models.random_events(10, count, kinds, span=30_000)
    with use_small_arrow_batches(spark):
        outputs = run_state_machine(
            create_dataframe(spark, SCHEMA, events), ["key"], ORDER, "kind", machine
        )
        emitted = outputs.select("id", "output").dropna()
        assert_rows(emitted, models.state_machine_outputs(events, machine))


def _run_reconcile(spark, events):
    entries = create_dataframe(
        spark, "key string, id long, ts timestamp, side int", events
    )
    return reconcile(entries, ["key"], 5 * SECOND).select(
        "key", "left.id", "right.id", "status"
    )


def test_pending_entry_is_superseded_by_next_entry_from_same_side(spark):
    events = [
        ("k", i, 1000 * i, side) for i, side in enumerate([LEFT, LEFT, RIGHT, RIGHT], 1)
    ]
    assert_rows(
        _run_reconcile(spark, events),
        [
            ("k", 1, None, "superseded"),
            ("k", 2, 3, "matched"),
            ("k", None, 4, "right_only"),
        ],
    )


def test_reconcile(spark):
    events = models.random_events(11, 2000, [LEFT, RIGHT], span=1_000_000, step=2500)
    assert_rows(_run_reconcile(spark, events), models.reconciled(events, 5000))


def test_reconcile_pairs_alternating_entries_across_slices(spark):
    events = [("k", i, 1000 * i - 9000, (i + 1) % 2) for i in range(1001)]
    assert_rows(_run_reconcile(spark, events), models.reconciled(events, 5000))
