import pytest
from pyspark.sql import functions as F

from clicktide.operators.membership import (
    BloomShape,
    build_bloom_filters,
    merge_bloom_filters,
    with_seen_before,
    deduplicate_filter_bits,
)
from clicktide.plans.visitors import compact_visitors, split_visitors
from tests.support import assert_rows, create_dataframe, collect_tuples

HOUR_MS = 3_600_000


@pytest.mark.parametrize("rate", [0.1, 0.01, 0.001])
def test_filter_at_capacity_meets_false_positive_rate_without_false_negatives(
    spark, rate
):
    shape = BloomShape.for_capacity(50_000, rate)
    users = spark.range(450_000).selectExpr("id", "concat('user ', id) AS user")
    seen_users = users.filter("id < 50000").withColumn("period", F.col("id") % 3)
    filters = build_bloom_filters(seen_users, ["period"], "user", shape)
    result = with_seen_before(
        users.withColumn("period", F.lit(3)), filters, "period", "user", shape
    )
    positive_rates = result.groupBy(F.expr("id < 50000")).agg(
        F.avg(F.col("seen_before").cast("int"))
    )
    assert dict(collect_tuples(positive_rates)) == {
        True: 1.0,
        False: pytest.approx(rate, rel=0.2),
    }
    assert (
        filters.count() <= 3 * shape.blocks
        and shape.blocks * shape.words * 64 < 50_000 * 17
    )


def test_seen_before_uses_only_earlier_periods_and_filters_merge(spark):
    shape = BloomShape.for_capacity(1000)
    visits = [
        (1, "a"),
        (1, ""),
        (1, None),
        (2, "b"),
        (3, "a"),
        (3, ""),
        (3, "c"),
        (3, None),
    ]
    df = create_dataframe(spark, "period int, user string", visits)
    filters = build_bloom_filters(df, ["period"], "user", shape)
    result = with_seen_before(df, filters, "period", "user", shape)
    assert_rows(result, [(*visit, visit in [(3, "a"), (3, "")]) for visit in visits])
    global_filter = collect_tuples(build_bloom_filters(df, [], "user", shape))
    assert_rows(merge_bloom_filters(filters.union(filters), [], shape), global_filter)


def test_split_visitors_classifies_later_batch_using_only_stored_filters(spark, target):
    def run_split(views):
        df = create_dataframe(spark, "user_id string, ts timestamp", views)
        return split_visitors(df, target, expected_users=1000).drop("window_end")

    assert_rows(
        run_split([("ann", 0), ("ann", 1), ("bob", HOUR_MS)]),
        [(0, 1, 1, 0), (HOUR_MS, 1, 1, 0)],
    )
    for _ in range(2):
        later_views = [
            ("ann", 5 * HOUR_MS),
            ("bob", 5 * HOUR_MS),
            ("cy", 5 * HOUR_MS),
            ("cy", 6 * HOUR_MS),
        ]
        assert_rows(
            run_split(later_views), [(5 * HOUR_MS, 3, 1, 2), (6 * HOUR_MS, 1, 0, 1)]
        )
    assert "user_id" not in spark.read.parquet(target).columns


def test_deduplicating_bits_preserves_membership_of_over_capacity_filter(spark):
    shape = BloomShape.for_capacity(100)
    visits = spark.range(20_000).selectExpr(
        "id % 50 AS period", "pmod(hash(id), 400) AS user"
    )
    stored, backfilled = (
        build_bloom_filters(visits.filter(predicate), ["period"], "user", shape)
        for predicate in ("period % 10 > 0", "period % 10 = 0")
    )
    compacted = deduplicate_filter_bits(stored.union(stored), "period", shape)
    probes = spark.range(51 * 600).selectExpr(
        "id % 51 AS period", "int(id div 51) AS user"
    )

    def check_membership(filters):
        return with_seen_before(
            probes, filters.unionByName(backfilled), "period", "user", shape
        )

    assert_rows(check_membership(compacted), collect_tuples(check_membership(stored)))
    assert compacted.count() < stored.count() / 4


def test_compacted_store_preserves_visitor_history(spark, target):
    def run_split(views, store_path):
        df = create_dataframe(spark, "user_id string, ts timestamp", views)
        return split_visitors(df, store_path, expected_users=1000).drop("window_end")

    run_split(
        [(user, hour * HOUR_MS) for user in ("ann", "bob") for hour in range(1, 30)],
        target,
    )
    compact_visitors(spark, target, compacted_path := f"{target}-2")
    assert spark.read.parquet(compacted_path).count() <= 2
    result = run_split(
        [("ann", 0), ("bob", 40 * HOUR_MS), ("cy", 40 * HOUR_MS)], compacted_path
    )
    assert_rows(result, [(0, 1, 1, 0), (40 * HOUR_MS, 2, 1, 1)])

    spark.read.parquet(target).write.parquet(incomplete_path := f"{target}-3")
    with pytest.raises(FileExistsError):
        run_split([("ann", 0)], incomplete_path)
