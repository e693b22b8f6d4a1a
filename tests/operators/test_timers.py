import random

import pytest
from pyspark.sql import functions as F

from clicktide.functions.times import MILLISECOND, SECOND
from clicktide.operators.alerts import detect_rise_alerts
from clicktide.operators.deadlines import with_deadlines
from clicktide.operators.statistics import as_summaries, throttled_summaries
from clicktide.session import temporary_settings
from tests import models
from tests.support import (
    assert_rows,
    assert_multisets_equal,
    create_dataframe,
    use_small_arrow_batches,
    collect_tuples,
)

SCHEMA = "key string, id long, ts timestamp, value int"


@pytest.mark.parametrize(
    ("count", "block"), [(3000, 1), (3000, 100), (200, 12), (0, 256)]
)
def test_deadlines_propagate_across_blocks(spark, count, block):
    events = models.random_events(12, count, [0], span=60_000, step=100)
    timestamps_df = (
        create_dataframe(spark, SCHEMA, events).select("key", "ts").distinct()
    )
    with use_small_arrow_batches(spark):
        deadlines_df = with_deadlines(
            timestamps_df, ["key"], SECOND, rows_per_block=block
        )
        assert_rows(deadlines_df, set(models.deadlines(events, 1000)))


def test_denser_key_is_distributed_across_more_partitions(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    partition_counts = []
    for num_rows in (3000, 40_000):
        times = random.Random(num_rows).sample(range(1_000_000), num_rows)
        timestamps_df = create_dataframe(spark, "at long", zip(times)).select(
            F.timestamp_micros("at").alias("ts")
        )
        with temporary_settings(spark, settings):
            deadlines_df = with_deadlines(
                timestamps_df, [], MILLISECOND, rows_per_block=2000
            )
            result = collect_tuples(
                deadlines_df.select(
                    *map(F.unix_micros, deadlines_df.columns), F.spark_partition_id()
                )
            )
        expected = models.deadlines([("", ts, ts, 0) for ts in times], 1000)
        assert_multisets_equal(
            [row[:2] for row in result], [row[1:] for row in expected]
        )
        partition_counts.append(len({row[2] for row in result}))
    assert 1 < partition_counts[0] <= partition_counts[1] / 4


def test_no_deadline_is_set_during_inactivity(spark):
    df = create_dataframe(
        spark,
        "ts timestamp, value int",
        [(0, 4), (3000, 6), (25_000, 2), (26_000, None)],
    )
    reports = throttled_summaries(as_summaries(df, "value"), [], 10 * SECOND)
    assert_rows(reports, [(10_000, 4, 6, 10, 2), (35_000, 2, 6, 12, 3)])


def test_throttled_summaries(spark):
    events = models.random_events(13, 2500, [-5, 1, 2**31 - 1], span=400_000, step=250)
    summaries = as_summaries(create_dataframe(spark, SCHEMA, events), "value")
    reports = throttled_summaries(summaries, ["key"], SECOND)
    assert_rows(reports, models.throttled_summaries(events, 1000))


def _build_rise_alerts(spark, events):
    readings = create_dataframe(spark, SCHEMA, events)
    return detect_rise_alerts(
        readings, ["key"], SECOND, value="value", ts="ts", row_id="id"
    )


def test_decrease_at_or_before_deadline_cancels_alert(spark):
    rising_readings = [(0, 0, 1), (1, 300, 2), (2, 600, 2), (3, 900, 3)]
    suffixes = {
        "silent": [],
        "at deadline": [(4, 1300, 0)],
        "after deadline": [(4, 1301, 0)],
    }
    events = [
        (key, *reading)
        for key, suffix in suffixes.items()
        for reading in rising_readings + suffix
    ]
    assert_rows(
        _build_rise_alerts(spark, events),
        [("silent", 1300, 1), ("after deadline", 1300, 1)],
    )


def test_detect_rise_alerts(spark):
    events = models.random_events(14, 3000, [1, 2, 2, 3], span=300_000, step=250)
    events += [("climber", 10_000 + i, 350 * i, i // 2) for i in range(2000)]
    assert_rows(_build_rise_alerts(spark, events), models.rise_alerts(events, 1000))
