"""Equi-joins over the full history of two feeds, with no time bound.

Adaptive query execution does not split skewed keys in full outer or streaming joins, and does not
detect keys with small inputs but a large join output. These joins salt such keys explicitly.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.routing import filter_not_null
from clicktide.session import shuffle_partitions
from clicktide.storage import materialize

# At most this many keys can each exceed 1/MAX_HOT_KEYS of the load, which bounds the broadcast.
MAX_HOT_KEYS = 16_384
SHARES_PER_PARTITION = 4


def find_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Detect skewed join keys from input and output row counts, and plan how to salt them.

    Returns ``keys, ways, split_left, paired``. A key's larger side is distributed across ``ways``
    salts and the other side is replicated to all of them. ``paired`` means both sides have rows.
    """
    num_splits = min(
        SHARES_PER_PARTITION * shuffle_partitions(left.sparkSession), MAX_HOT_KEYS
    )
    tagged_keys_df = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    left_count = F.count_if("_left").cast("double")
    right_count = F.count_if(~F.col("_left")).cast("double")
    key_stats_df = (
        filter_not_null(tagged_keys_df, *keys)
        .groupBy(*keys)
        .agg(left_count.alias("_lefts"), right_count.alias("_rights"))
        .withColumn("_work", F.expr("_lefts + _rights + _lefts * _rights"))
    )
    target_load = key_stats_df.agg(F.sum("_work") / num_splits).scalar()
    salt_plan_df = key_stats_df.select(
        *keys,
        F.least(F.ceil(F.col("_work") / target_load), F.greatest("_lefts", "_rights"))
        .cast("int")
        .alias("ways"),
        (F.col("_lefts") >= F.col("_rights")).alias("split_left"),
        (F.least("_lefts", "_rights") > 0).alias("paired"),
    )
    return materialize(salt_plan_df.filter(F.col("ways") > 1))


def history_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Inner join on ``keys``, salting the hot keys from ``find_hot_keys``. Supports streaming."""
    salted_dfs = (
        with_salts(left, keys, hot_keys_df, True),
        with_salts(right, keys, hot_keys_df, False),
    )
    return join_salted(*salted_dfs, keys)


def with_salts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, is_left: bool
) -> DataFrame:
    """Salt one side of a ``history_join``. Each row gets one ``_salt`` or is replicated to all."""
    if hot_keys_df.count() > MAX_HOT_KEYS:
        raise ValueError(f"at most {MAX_HOT_KEYS} hot keys can be broadcast")
    return _apply_salting(df, keys, hot_keys_df, is_left).drop("_paired")


def join_salted(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right, [*keys, "_salt"]).drop("_salt")


def full_history_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys`` with salting. Unmatched rows appear once, padded with nulls."""
    hot_keys_df = find_hot_keys(left, right, keys)
    salted_left_df = _apply_salting(
        left, keys, hot_keys_df, is_left=True
    ).withColumnRenamed("_paired", "_l")
    salted_right_df = _apply_salting(
        right, keys, hot_keys_df, is_left=False
    ).withColumnRenamed("_paired", "_r")
    # A replica may get a salt unused by the other side. Drop it, as it matches under another salt.
    is_matched = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    return (
        salted_left_df.join(salted_right_df, [*keys, "_salt"], "full")
        .filter(is_matched | ~F.coalesce("_l", "_r"))
        .drop("_salt", "_l", "_r")
    )


def _apply_salting(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, is_left: bool
) -> DataFrame:
    salt_plan_df = hot_keys_df.select(
        *keys, F.struct("ways", "split_left", "paired").alias("_hot")
    )
    num_salts = F.coalesce("_hot.ways", F.lit(1))
    row_hash = F.hash(*df.columns)
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    salts = (
        F.when(has_null_key, F.array(row_hash))
        .when(F.col("_hot.split_left") == is_left, F.array(F.pmod(row_hash, num_salts)))
        .otherwise(F.sequence(F.lit(0), num_salts - 1))
    )
    return df.join(F.broadcast(salt_plan_df), list(keys), "left").select(
        *df.columns,
        F.col("_hot.paired").eqNullSafe(True).alias("_paired"),
        F.explode(salts).alias("_salt"),
    )
