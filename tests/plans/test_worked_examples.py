"""Check built-in jobs against hand-computed results on small synthetic datasets."""

from functools import partial

import pytest

from clicktide.plans import (
    amounts,
    csv_exports,
    ingest,
    logins,
    orders,
    payments,
    visits,
)
from tests.support import assert_rows, write_archive


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **table_rows: job(spark, write_archive(tmp_path, **table_rows))


def _feed(*rows):
    """Add a sequential ID and an arrival time equal to each row's event time (its last field)."""
    return [(row_id, *row, row[-1]) for row_id, row in enumerate(rows, start=1)]


def test_four_login_failures_trigger_two_alerts(run):
    failures = (("tom", "fail", ts) for ts in (1000, 2000, 4000, 5000))
    attempts = _feed(*failures, ("jo", "success", 3))
    matches = run(logins.login_fails_adjacent, login_attempts=attempts)
    assert_rows(matches.select("first_ts", "third_ts"), [(1000, 4000), (2000, 5000)])
    statuses = run(logins.login_state_machine, login_attempts=attempts)
    assert_rows(
        statuses.select("ts", "status"),
        [(4000, "alert"), (5000, "alert"), (3, "success")],
    )


@pytest.mark.parametrize(
    ("job", "differing"),
    [
        (orders.order_pay_pattern, [("at the limit", "timeout", 6000)]),
        (
            orders.order_timeouts,
            [("at the limit", "paid", 6000), ("modified", "paid", 3000)],
        ),
    ],
)
def test_order_jobs_differ_on_deadline_payments_and_modified_orders(
    run, job, differing
):
    events_by_order = {
        "prompt": [("create", 1000), ("pay", 3000)],
        "paid first": [("pay", 2000), ("create", 4000)],
        "at the limit": [("create", 1000), ("pay", 6000)],
        "modified": [("create", 1000), ("modify", 2000), ("pay", 3000)],
    }
    events = _feed(
        *(
            (order_id, *event)
            for order_id, history in events_by_order.items()
            for event in history
        )
    )
    assert_rows(
        run(job, order_events=events).select("order_id", "status", "decided_at"),
        [("prompt", "paid", 3000), ("paid first", "timeout", 9000), *differing],
    )


def test_late_receipt_leaves_both_sides_unmatched(run):
    result_df = run(
        payments.payment_reconciliation,
        order_events=_feed(("a", "pay", 1000), ("b", "pay", 4000)),
        provider_receipts=_feed(("a", 4000), ("c", 7000), ("b", 30_000)),
    )
    assert_rows(
        result_df.select("order_id", "status"),
        [
            ("a", "matched"),
            ("b", "left_only"),
            ("b", "right_only"),
            ("c", "right_only"),
        ],
    )


def test_receipt_interval_bounds_are_inclusive(run):
    table_rows = {
        "order_events": _feed(("a", "create", 9000), ("a", "pay", 10_000)),
        "provider_receipts": _feed(*(("a", ts) for ts in (8999, 9000, 15_000, 15_001))),
    }
    assert_rows(
        run(payments.payment_interval_join, **table_rows).select("receipt_id"),
        [(2,), (3,)],
    )
    assert_rows(
        run(orders.order_settlement_status, **table_rows), [(1, "a", "settled", 2, 2)]
    )


def test_running_sum_by_remainder(run):
    values = _feed(*((None, n, n) for n in range(1, 9)))
    totals = run(amounts.running_sum_by_remainder, keyed_values=values).select(
        "amount", "total"
    )
    assert_rows(totals, enumerate([1, 2, 3, 5, 7, 9, 12, 15], start=1))


def test_fanout_by_username_initial(run):
    rows = _feed(
        *((name, "/", 0) for name in ("Tom", "Jerry", "Rose", "tim", "", None))
    )
    copies = run(visits.username_fanout, page_visits=rows).select("username", "copy_no")
    assert_rows(copies, [("Tom", 1), ("Jerry", 1), ("Jerry", 2)])


def test_csv_lines_without_user_form_null_group_with_zero_count(run):
    lines = ["Mary,/a", "Bob,/b", '"Mary",/c,not a time', ",/d", "Liz"]
    counts = run(
        csv_exports.csv_user_counts, visit_csv_lines=[("a.csv", line) for line in lines]
    )
    assert_rows(counts, [("Mary", 2), ("Bob", 1), (None, 0)])


def test_second_archive_upserts_into_same_target(run, target):
    upsert = partial(ingest.last_url_upsert, target=target)
    run(upsert, page_visits=_feed(("ann", "/new", 5000), ("bob", "/old", 1000)))
    result_df = run(
        upsert, page_visits=_feed(("ann", "/old", 2000), ("bob", "/new", 3000))
    )
    assert_rows(result_df.select("username", "url"), [("ann", "/new"), ("bob", "/new")])
