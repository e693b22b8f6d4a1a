"""Test processing-time rise alerts across many sensors. Data is synthetic."""

from math import nan
from time import sleep

from clicktide.plans.sensors import HOLD_DURATION, wall_clock_alerts_live
from clicktide.sources.tables import SCHEMAS
from clicktide.streaming import keyed
from clicktide.streaming.deadlines import INTAKE
from clicktide.streaming.replay import run_to_end
from tests.support import (
    assert_rows,
    assert_multisets_equal,
    read_state_store,
    collect_tuples,
)


def test_sensors_share_state_and_timers_but_alert_independently(inbox, target):
    source = inbox(SCHEMAS["sensor_readings"])
    sensor_ids = ["", *map(str, range(299))]
    # Readings from even-indexed sensors rise and stay high; the others rise and then drop.
    valid_readings = [
        (3 * n + step, sensor_id, temperature, step)
        for n, sensor_id in enumerate(sensor_ids)
        for step, temperature in enumerate((1.0, 2.0, 2.0 - n % 2))
    ]
    valid_readings += [(1000, "resent", -999.0, 0), *[(1001, "resent", 0.0, 1)] * 2]
    invalid_readings = [
        (2000, None, 1.0, 0),
        (2001, None, 2.0, 1),
        (2002, "", None, 3),
        (2003, "", nan, 4),
    ]
    source.feed(
        job := wall_clock_alerts_live(source.stream, target),
        (valid_readings + invalid_readings)[::-1],
    )
    assert 0 < read_state_store(job, "rule").count() <= keyed.KEY_GROUPS
    assert (
        0 < read_state_store(job, readRegisteredTimers=True).count() <= keyed.KEY_GROUPS
    )

    sleep(HOLD_DURATION.total_seconds())
    later_readings = [(3000, "0", 1.5, 5), (3001, "1", 0.0, 5)]
    source.feed(job := wall_clock_alerts_live(source.stream, target), later_readings)
    sleep(HOLD_DURATION.total_seconds())
    run_to_end(job)

    assert_rows(
        job.read(INTAKE)["reading_id", "sensor_id"],
        [row[:2] for row in valid_readings + later_readings],
    )
    seen_at_by_id = dict(collect_tuples(job.read(INTAKE)["reading_id", "seen_at"]))
    rises = [(sensor_ids[n], 3 * n + 1) for n in range(0, 300, 2)] + [
        ("resent", 1001),
        ("0", 3000),
    ]
    alerts = collect_tuples(
        job.read()["sensor_id", "reading_id", "alert_ts", "emitted_at"]
    )
    assert_multisets_equal(
        [row[:3] for row in alerts],
        [(*rise, seen_at_by_id[rise[1]] + 1000) for rise in rises],
    )
    assert all(alert_ts <= emitted_at for *_, alert_ts, emitted_at in alerts)


def test_key_group_count_is_fixed_by_initial_task_count(spark, target, monkeypatch):
    monkeypatch.setattr(keyed, "task_count", lambda _: 1000)
    assert keyed.get_or_init_group_count(spark, target) == 1000 * keyed.GROUPS_PER_TASK
    monkeypatch.setattr(keyed, "task_count", lambda _: 2)
    assert keyed.get_or_init_group_count(spark, target) == 1000 * keyed.GROUPS_PER_TASK
    assert keyed.get_or_init_group_count(spark, f"{target}-2") == keyed.KEY_GROUPS
