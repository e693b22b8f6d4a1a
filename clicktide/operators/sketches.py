"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.routing import filter_not_null

# The tolerance covers this many standard errors, so about one group in a million exceeds it.
STANDARD_ERRORS = 4.9
MERGE_TASKS = 256


def _aggregate_sketches(
    df: DataFrame, group_cols: Sequence[str], build_agg: Column, merge_agg: Column
) -> DataFrame:
    """Return ``group_cols, cnt, sketch``.

    Merges in two stages so that no task reads a sketch from every input partition.
    """
    return (
        df.withColumn("_merger", F.spark_partition_id() % MERGE_TASKS)
        .groupBy(*group_cols, "_merger")
        .agg(F.count("*").alias("cnt"), build_agg.alias("sketch"))
        .groupBy(*group_cols)
        .agg(F.sum("cnt").alias("cnt"), merge_agg.alias("sketch"))
    )


def distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tolerance: float
) -> DataFrame:
    """Return each group's non-null ``cnt`` and a HyperLogLog ``sketch`` of its distinct values.

    Use ``hll_sketch_estimate`` to get a distinct count within the relative ``tolerance``, and
    ``hll_union_agg`` to merge sketches.
    """
    lg_config_k = math.ceil(2 * math.log2(1.04 * STANDARD_ERRORS / tolerance))
    if not 4 <= lg_config_k <= 21:
        raise ValueError(f"no sketch size gives a tolerance of {tolerance}")
    # Hash first because the sketch ignores empty strings.
    build_agg = F.hll_sketch_agg(F.xxhash64(value_col), lg_config_k)
    return _aggregate_sketches(
        filter_not_null(df, value_col), group_cols, build_agg, F.hll_union_agg("sketch")
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find the values that account for at least ``share`` of a string column's non-null values.

    Returns ``key_kind`` (the column name), ``key_value`` and ``est_cnt``. Estimates are off by at
    most ``error`` times the column's count. Every value that reaches ``share`` is returned, and
    none with a frequency below ``share - 2 * error``.
    """
    if not 0 < 2 * error < share:
        raise ValueError("the error must be positive and below half the share")
    max_items_tracked = math.ceil(4 / error)
    k = math.ceil(1 / (share - 2 * error))
    unpivoted = df.select(*columns).unpivot([], list(columns), "key_kind", "key_value")
    sketches = _aggregate_sketches(
        filter_not_null(unpivoted, "key_value"),
        ["key_kind"],
        F.expr(f"approx_top_k_accumulate(key_value, {max_items_tracked})"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias(
        "key_value", "est_cnt"
    )
    return (
        sketches.select("key_kind", "cnt", top_k)
        .filter(F.col("est_cnt") >= F.col("cnt") * (share - error))
        .drop("cnt")
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles of an integer column using a KLL sketch.

    Returns ``group_cols, pct, cnt, value_col``. Every estimate is a value from the input, and its
    rank is off by at most ``rank_error * cnt``.
    """
    # The standard error of a rank is about 1.2 divided by the sketch's size parameter.
    sketch_size = math.ceil(1.2 * STANDARD_ERRORS / rank_error)
    sketches = _aggregate_sketches(
        filter_not_null(df, value_col),
        group_cols,
        F.kll_sketch_agg_bigint(value_col, sketch_size),
        F.kll_merge_agg_bigint("sketch", sketch_size),
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", ranks)
    estimates = F.arrays_zip(F.lit(list(percentiles)), quantiles)
    return sketches.select(
        *group_cols, "cnt", F.inline(estimates).alias("pct", value_col)
    ).select(*group_cols, "pct", "cnt", value_col)
