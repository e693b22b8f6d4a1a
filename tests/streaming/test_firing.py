from clicktide.functions.times import MINUTE, ZERO_DURATION, SECOND
from clicktide.operators.custom import Aggregate
from clicktide.operators.windows import Windows
from clicktide.streaming.firing import WindowTrigger, trigger_windows_live
from clicktide.streaming.outputs import LATE
from clicktide.streaming.replay import bounded_event_time
from tests import models
from tests.support import assert_rows, read_state_store

SCHEMA = "key string, id long, ts timestamp, value int"
SUM_AGGREGATE = Aggregate(
    int, lambda acc, row: acc + row.value, int.__add__, lambda acc: (acc,), "total long"
)


def _build_triggered_window_job(source, trigger, time, target):
    windows = Windows.tumbling(MINUTE)
    return trigger_windows_live(
        source.stream,
        ["key"],
        windows,
        ["ts", "id"],
        SUM_AGGREGATE,
        trigger,
        time,
        target,
    )


def test_periodic_trigger_fires_every_second_until_window_closes(spark, inbox, target):
    def on_row(row, window):
        if not window.state:
            window.state = True
            window.set_timer(row.ts.replace(microsecond=0) + SECOND)

    def on_timer(fired_at, window):
        window.set_timer(fired_at + SECOND)
        return "tick"

    source = inbox(SCHEMA)
    event_time = bounded_event_time(spark, 8 * SECOND)
    events = models.simulate_arrival_order(
        models.random_events(27, 500, [1], 100_000, step=250), 8000
    )
    expected = list(models.early_counts(events, 60_000, 1000))
    job = _build_triggered_window_job(
        source, WindowTrigger(on_row, on_timer, state="boolean"), event_time, target
    )

    def read_firings():
        return job.read().selectExpr("* EXCEPT (reason)", "reason = 'close'")

    source.feed_in_parts(job, events[:300], 2)
    watermark = max(ts for _, _, ts, _ in events[:300]) - 8000
    assert_rows(read_firings(), [row for row in expected if row[3] < watermark])
    source.feed(job, events[300:], end=event_time)
    assert_rows(read_firings(), expected)
    assert (
        read_state_store(job, "rule").isEmpty()
        and read_state_store(job, readRegisteredTimers=True).isEmpty()
    )


def test_trigger_can_fire_on_rows_reschedule_timer_and_skip_final_firing(
    spark, inbox, target
):
    def on_row(row, window):
        if window.state:
            window.cancel_timer(window.state[0])
        window.state = row.ts + 2 * SECOND, row.id
        window.set_timer(window.state[0])
        return "large" if row.value > 99 else None

    trigger = WindowTrigger(
        on_row,
        on_timer=lambda _, window: f"quiet after {window.state[1]}",
        on_close=lambda _: None,
        state="due timestamp, last_id long",
    )
    source = inbox(SCHEMA)
    event_time = bounded_event_time(spark, ZERO_DURATION)
    job = _build_triggered_window_job(source, trigger, event_time, target)
    source.feed(job, [("a", 2, 3000, 100), ("a", 1, 1000, 1), ("b", 3, 4000, 5)])
    source.feed(
        job, [("a", 4, 5000, 2), ("a", 5, 3999, 9), ("a", 6, 58_000, 4)], end=event_time
    )
    expected = [("a", "large", 3000, 101), ("a", "quiet after 4", 7000, 103)]
    expected.append(("b", "quiet after 3", 6000, 5))
    assert_rows(job.read().drop("window_start", "window_end"), expected)
    assert_rows(job.read(LATE).select("id"), [(5,)])
