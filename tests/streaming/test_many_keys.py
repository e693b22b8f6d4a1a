"""Test that jobs access state per key group, regardless of key cardinality. Data is synthetic."""

from clicktide.functions.times import ZERO_DURATION
from clicktide.operators.statistics import as_summaries
from clicktide.plans import custom_rules, feeds, logins, sql_views, visits
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.keyed import KEY_GROUPS
from clicktide.streaming.running import count_changelog_live, running_summaries_live
from tests import models
from tests.support import assert_rows, read_state_store

KEYS = [str(n) for n in range(300)]
ZERO_DELAY_EVENT_TIME = EventTime(ZERO_DURATION)


def test_early_firing_counts_store_no_state_per_firing(inbox, target):
    source = inbox("username string, id long, ts timestamp, value int")
    events = [*((key, int(key), 20 * int(key), 0) for key in KEYS), ("0", -1, 9000, 0)]
    source.feed(
        job := visits.early_visit_counts_live(
            source.stream, ZERO_DELAY_EVENT_TIME, target
        ),
        events,
    )
    expected = models.early_counts(events, 60_000, 1000)
    assert_rows(job.read(), [row for row in expected if row[3] < 9000])
    assert 0 < read_state_store(job, "so_far").count() <= KEY_GROUPS


def test_repeat_visit_updates_one_page_of_large_map_state(inbox, target):
    source = inbox("visit_id long, username string, url string, arrival_ts timestamp")
    job = custom_rules.repeat_visits_live(source.stream, target)
    source.feed(job, [(n, "hot", f"/{n}", n) for n in range(3000)])
    source.feed(job, [(3000, "hot", "/7", 3000)])
    assert_rows(job.read().filter("url_cnt > 1"), [("hot", 3000, "/7", 2, 3000)])
    assert 3 < read_state_store(job, "seen").count() < 40
    assert (
        read_state_store(job, "seen", readChangeFeed=True, changeStartBatchId=1).count()
        == 1
    )


def test_triggered_windows_store_state_per_key_group(inbox, target):
    source = inbox(
        "visit_id long, username string, url string, ts timestamp, arrival_ts timestamp"
    )
    job = custom_rules.visit_reports_live(source.stream, ZERO_DELAY_EVENT_TIME, target)
    source.feed(
        job,
        [*((int(key), key, "/", 500, 0) for key in KEYS), (-1, "last", "/", 9000, 0)],
    )
    assert_rows(job.read(), [(key, 0, 60_000, "timer", 1000, 1) for key in KEYS])
    assert 0 < read_state_store(job, "rule").count() <= KEY_GROUPS


def test_payment_receipt_matching_stores_state_per_key_group(inbox, target):
    payments = inbox(
        "event_id long, order_id string, kind string, arrival_ts timestamp"
    )
    receipts = inbox("receipt_id long, order_id string, arrival_ts timestamp")
    job = custom_rules.payment_partners_live(payments.stream, receipts.stream, target)
    payments.deliver([(int(key), key, "pay", 0) for key in KEYS])
    receipts.feed(job, [(1, "7", 1)])
    assert_rows(job.read().filter("partners > 0"), [("7", "receipt", 1, 1, 7)])
    assert 0 < read_state_store(job, "shared").count() <= KEY_GROUPS


def test_login_alerts_store_state_per_key_group(inbox, target):
    source = inbox("attempt_id long, username string, outcome string, ts timestamp")
    failures = [*((int(key), key, "fail", 0) for key in KEYS), (400, "7", "fail", 6000)]
    job = logins.login_alerts_live(source.stream, ZERO_DELAY_EVENT_TIME, target)
    source.feed(
        job, [*failures, (401, "7", "fail", 12_000), (402, "last", "fail", 20_000)]
    )
    assert_rows(job.read().select("username"), [("7",)])
    assert 0 < read_state_store(job, "rule").count() <= KEY_GROUPS


def test_follow_ups_register_one_spark_timer_per_key_group(inbox, target):
    source = inbox("line_id long, feed string, line string, arrival_ts timestamp")
    job = feeds.follow_ups_live(source.stream, ZERO_DELAY_EVENT_TIME, target)
    source.feed(
        job,
        [*((int(key), "a", f"{key} 100", 0) for key in KEYS), (-1, "a", "early 1", 0)],
    )
    assert_rows(job.read(), [("early", 10_999)])
    assert 0 < read_state_store(job, readRegisteredTimers=True).count() <= KEY_GROUPS


def test_open_window_aggregates_register_one_spark_timer_per_key_group(inbox, target):
    source = inbox("sensor_id string, temperature double, arrival_ts timestamp")
    job = custom_rules.temperature_spreads_live(
        source.stream, ZERO_DELAY_EVENT_TIME, target
    )
    source.feed(
        job, [("7", 1.0, 0), ("7", 3.5, 1), *((key, 1.0, 6000) for key in KEYS)]
    )
    assert_rows(job.read(), [("7", 0, 5000, 2.5, 2)])
    assert 0 < read_state_store(job, readRegisteredTimers=True).count() <= KEY_GROUPS


def test_counts_share_state_pages_and_update_each_key_once_across_tasks(inbox, target):
    source = inbox("n long, key string")
    job = count_changelog_live(source.stream, ["key"], ["n"], target)
    source.deliver(list(enumerate(KEYS)))
    source.feed(job, list(enumerate(KEYS, len(KEYS))))
    expected_changes = [
        (key, *change) for key in KEYS for change in [("+I", 1), ("-U", 1), ("+U", 2)]
    ]
    assert_rows(job.read().select("key", "op", "cnt"), expected_changes)
    assert 0 < read_state_store(job, "value").count() <= KEY_GROUPS


def test_running_summaries_store_state_per_key_group(inbox, target):
    source = inbox("key string, n long, value int")
    job = running_summaries_live(
        as_summaries(source.stream, "value"), ["key"], ["n"], target
    )
    source.feed(job, [*((key, int(key), 2) for key in KEYS), ("7", 400, -9)])
    assert_rows(
        job.read().filter("cnt > 1").select("key", "total", "avg_amount"),
        [("7", -7, -3)],
    )
    assert 0 < read_state_store(job, "value").count() <= KEY_GROUPS


def test_streaming_ranking_stores_no_state_per_key_and_window(inbox, target):
    source = inbox("line_id long, line string")
    products = [*range(2000), 7, 7, 30]
    lines = [
        *(f"user,{product},shoes,pv,0" for product in products),
        "user,1,shoes,pv,301",
    ]
    source.feed(
        job := sql_views.hot_keys_live(source.stream, ZERO_DELAY_EVENT_TIME, target),
        list(enumerate(lines)),
    )
    top_products_df = (
        job.read().filter("key_kind = 'product'").select("rn", "key_id", "cnt")
    )
    assert_rows(top_products_df, [(1, "7", 3), (2, "30", 2), (3, "0", 1)])
    assert sum(read_state_store(job, operatorId=n).count() for n in range(4)) < 2 * len(
        products
    )
