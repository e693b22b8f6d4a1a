import pytest
from pyspark.sql import functions as F

from clicktide.operators.ordered import SLICE, OrderedRows, highest, lowest, total
from clicktide.session import temporary_settings
from tests import models
from tests.support import assert_rows, create_dataframe, get_physical_plan

SCHEMA = "key string, id long, ts timestamp, value int"


@pytest.mark.parametrize("count", [0, 1, 9, 3000])
def test_lag_and_lead_cross_slice_boundaries(spark, count):
    events = models.random_events(count, count, [0], span=20_000)
    ordered = OrderedRows.of(
        create_dataframe(spark, SCHEMA, events), ["key"], ["ts", "id"], reach=3
    )
    expected = []
    for rows in models.group_by_key(events).values():
        ids = [None] * 3 + [event_id for _, event_id, _ in rows] + [None] * 2
        expected += zip(ids[3:-2], ids, ids[5:])
    result = ordered.with_neighbours(F.col("id"), back=-3, ahead=2).rows
    assert_rows(result.select("id", "back", "ahead"), expected)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(("inclusive", "descending"), [(True, False), (False, True)])
def test_running_aggregates_cross_slice_boundaries(spark, keys, inclusive, descending):
    events = models.random_events(1, 900, [None, -7, 3, 2**31 - 1], span=20_000)
    expected = []
    for rows in models.group_by_key(
        events if keys else [(0, *e[1:]) for e in events]
    ).values():
        rows = rows[::-1] if descending else rows
        for position, (_, event_id, _) in enumerate(rows):
            values = [
                value
                for _, _, value in rows[: position + inclusive]
                if value is not None
            ]
            aggregates = (
                (sum(values), min(values), max(values))
                if values
                else (None, None, None)
            )
            expected.append((event_id, *aggregates))
    value = F.col("value")
    df = create_dataframe(spark, SCHEMA, events)
    ordered = OrderedRows.of(df, keys, ["ts", "id"], descending=descending)
    running = ordered.with_running(
        inclusive=inclusive, added=total(value), low=lowest(value), high=highest(value)
    )
    assert_rows(running.rows.select("id", "added", "low", "high"), expected)


@pytest.mark.parametrize(
    "order",
    [
        "id / 7",
        "cast(id / 1000 AS decimal(9, 3))",
        "date_from_unix_date(int(id))",
        "timestampadd(MICROSECOND, id, timestamp_ntz '2024-03-10 02:30:00')",
        "struct(timestamp_micros(id))",
    ],
)
def test_slice_boundaries_are_exact_for_other_sort_key_types(spark, order):
    df = spark.range(2000).withColumn("place", F.expr(order))
    result = (
        OrderedRows.of(df, [], ["place"])
        .with_neighbours(F.col("id"), back=-1, ahead=1)
        .rows
    )
    assert result.filter("back = id - 1 AND ahead = id + 1").count() == 1998


def test_hot_key_is_sliced_despite_tied_timestamps(spark):
    df = spark.range(90_000).withColumns(
        {"key": F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")), "ts": F.lit(0)}
    )
    slice_counts = (
        OrderedRows.of(df, ["key"], ["ts", "id"]).sliced.groupBy("key", SLICE).count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 90_000 / 8


def test_plan_without_hot_keys_has_one_shuffle_and_no_join(spark):
    df = spark.range(50_000).withColumn("key", F.col("id") % 5000)
    ordered = OrderedRows.of(df, ["key"], ["id"]).with_neighbours(
        F.col("id"), previous=-1
    )
    plan = get_physical_plan(ordered.with_running(added=total(F.col("previous"))).rows)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_thousands_of_slices_produce_small_plan_and_correct_result(spark, monkeypatch):
    monkeypatch.setattr("clicktide.operators.ordered.ROWS_WORTH_A_SLICE", 1)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        ordered = OrderedRows.of(spark.range(100_000), [], ["id"])
    running = ordered.with_running(added=total(F.col("id"))).rows
    assert ordered.sliced.select(SLICE).distinct().count() > 3000
    assert len(get_physical_plan(running)) < 1_000_000
    assert running.filter("added <> id * (id + 1) div 2").isEmpty()


def test_rejects_offset_exceeding_reach(spark):
    with pytest.raises(ValueError, match="reach"):
        OrderedRows.of(spark.range(5), [], ["id"]).with_neighbours(F.col("id"), far=-2)
