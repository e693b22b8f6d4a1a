import random

import pytest
from pyspark.sql import functions as F

from clicktide.operators.aggregates import (
    count_by,
    build_histogram_maps,
    latest_per_key,
    word_counts,
)
from clicktide.operators.changelog import count_changelog
from clicktide.operators.ranges import explode_range, sorted_positions
from clicktide.operators.routing import replicate_rows, repartition_by_rule, split_rows
from clicktide.operators.sketches import (
    distinct_sketches,
    heavy_hitters,
    approx_quantiles,
)
from clicktide.operators.statistics import (
    SUMMARY_COLUMNS,
    as_summaries,
    running_summaries,
    with_average,
)
from tests import models
from tests.support import assert_rows, create_dataframe, collect_tuples


def test_word_counts_splits_only_on_spaces_and_newlines(spark):
    texts = create_dataframe(
        spark, "text string", [("a  b\r\nA\ta\rb\n",), (None,), ("",), ("a\u00a0b a",)]
    )
    assert_rows(
        word_counts(texts, "text"), [("a", 2), ("b", 2), ("A\ta", 1), ("a\u00a0b", 1)]
    )


@pytest.mark.parametrize("parts", [1, 4])
def test_histogram_maps_contain_each_entry_once(spark, parts):
    df = create_dataframe(
        spark, "user string, url string", [("ann", f"/{i % 30}") for i in range(90)]
    )
    maps = build_histogram_maps(
        count_by(df, ["user", "url"]), ["user"], "url", parts
    ).collect()
    assert len(maps) == parts
    entries = sorted(entry for row in maps for entry in row.histogram.items())
    assert entries == sorted((f"/{i}", 3) for i in range(30))


def test_latest_per_key_keeps_latest_row_with_null_values(spark):
    visits = [(1, "a", "x"), (2, "a", None), (1, None, "y")]
    df = create_dataframe(spark, "n int, key string, url string", visits)
    assert_rows(latest_per_key(df, ["key"], ["n"]), [(2, "a", None), (1, None, "y")])


def test_averages_truncate_toward_zero_and_sums_avoid_int_overflow(spark):
    df = create_dataframe(
        spark, "n int, amount int", enumerate([-8, 1, None, 2**31 - 1, 2**31 - 1])
    )
    running = with_average(running_summaries(as_summaries(df, "amount"), [], ["n"]))
    assert_rows(
        running.filter("n IN (1, 4)").select(*SUMMARY_COLUMNS, "avg_amount"),
        [(-8, 1, -7, 2, -3), (-8, 2**31 - 1, 2**32 - 9, 4, (2**32 - 9) // 4)],
    )


def test_count_changelog_emits_retraction_before_update(spark):
    changes = count_changelog(create_dataframe(spark, "cnt long", [(1,), (2,)]))
    assert_rows(changes.select("op", "cnt"), [("+I", 1), ("-U", 1), ("+U", 2)])


def test_split_rows_rejects_rows_when_condition_is_null(spark):
    accepted, rejected = split_rows(
        create_dataframe(spark, "n int", [(1,), (2,), (None,)]), F.col("n") > 1
    )
    assert_rows(accepted, [(2,)])
    assert_rows(rejected, [(1,), (None,)])


def test_replicate_rows_drops_keeps_or_duplicates_by_count(spark):
    df = create_dataframe(spark, "n int", [(None,), (-1,), (0,), (1,), (2,)])
    assert_rows(replicate_rows(df, F.col("n")), [(1, 1), (2, 1), (2, 2)])


def test_repartition_by_rule_assigns_rows_to_target_partitions(spark):
    repartitioned = repartition_by_rule(spark.range(-2, 6), F.col("id"), 3)
    ids_by_partition = [
        sorted(row.id for row in partition)
        for partition in repartitioned.rdd.glom().collect()
    ]
    assert ids_by_partition == [[0, 3], [-2, 1, 4], [-1, 2, 5]]


def test_explode_range_distributes_long_range_across_partitions(spark):
    df = create_dataframe(spark, "low long, high long", [(3, 500), (7, 7), (5, 4)])
    numbers = explode_range(df, F.col("low"), F.col("high"), "n", page_size=10)
    assert_rows(numbers.select("n"), zip([7, *range(3, 501)]))
    assert numbers.select(F.spark_partition_id()).distinct().count() > 4


def test_sorted_positions(spark):
    events = models.random_events(
        15, 800, [*range(-40, 40), *[5] * 60, None], span=1000
    )
    expected = []
    for key, rows in models.group_by_key(events).items():
        values = sorted(value for _, _, value in rows if value is not None)
        expected += [
            (key, n, *pair) for n, pair in enumerate(zip(values[::-1], values), start=1)
        ]
    rows = create_dataframe(
        spark, "key string, id long, ts timestamp, value int", events
    )
    assert_rows(sorted_positions(rows, ["key"], "value", page_size=16), expected)


def test_distinct_sketch_counts_empty_strings_but_not_nulls(spark):
    df = create_dataframe(spark, "user string", [("",), ("",), (None,), ("a",)])
    sketches = distinct_sketches(df, [], "user", 0.01)
    assert_rows(sketches.select("cnt", F.hll_sketch_estimate("sketch")), [(3, 2)])


@pytest.mark.parametrize("tolerance", [0.01, 0.03])
def test_distinct_sketch_is_within_tolerance_on_large_groups(spark, tolerance):
    df = (
        spark.range(3_000_000)
        .select(F.col("id") % 6, F.col("id").cast("string"))
        .toDF("g", "u")
    )
    sketches = distinct_sketches(df, ["g"], "u", tolerance)
    estimates = sketches.select(F.hll_sketch_estimate("sketch"))
    assert all(
        abs(estimate - 500_000) <= 500_000 * tolerance
        for (estimate,) in collect_tuples(estimates)
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 300, "")
        .when(bucket < 310, "just heavy")
        .when(bucket < 318, "too light")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(1_000_000).select(
        value.alias("a"), F.lit(None).cast("string").alias("b")
    )
    result = dict(
        collect_tuples(heavy_hitters(df, ["a", "b"], 0.01, 0.0005).drop("key_kind"))
    )
    assert result == pytest.approx({"": 300_000, "just heavy": 10_000}, abs=500)


def test_approx_quantiles_are_within_rank_error(spark):
    values = random.Random(0).sample(range(200_000), 200_000)
    df = create_dataframe(
        spark, "g int, value long", [(1, v) for v in values] + [(2, None)]
    ).repartition(8)
    result = collect_tuples(
        approx_quantiles(df, ["g"], "value", [50, 99], rank_error=0.0002)
    )
    assert [row[:3] for row in result] == [(1, 50, 200_000), (1, 99, 200_000)]
    assert all(
        abs(value - 2000 * percentile) <= 200 for _, percentile, _, value in result
    )
