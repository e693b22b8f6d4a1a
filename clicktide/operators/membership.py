"""Blocked Bloom filters stored as DataFrames, for compact, mergeable membership tests.

A filter is split into blocks of a few 64-bit words, and a value sets one bit in each word of one
block (Putze et al., 2007). Each block is a row, so building, merging and probing a filter of any
size are ordinary shuffles by block. Nothing is collected or broadcast.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.routing import filter_not_null

_WORD_BITS = 64
# A block with this many values is saturated (all bits set).
_FULL_BLOCK = 1000


@dataclass(frozen=True)
class BloomShape:
    """Filter size: up to ``blocks`` rows of ``words`` words. Only equal shapes are compatible."""

    blocks: int
    words: int

    @classmethod
    def for_capacity(
        cls, num_values: int, false_positive_rate: float = 0.01
    ) -> "BloomShape":
        """Return the smallest shape that holds ``num_values`` within ``false_positive_rate``."""
        if not 0 < false_positive_rate <= 0.5:
            raise ValueError(
                "the rate of false positives must be above 0 and at most a half"
            )
        num_words = math.ceil(-math.log2(false_positive_rate))

        def meets_target_rate(num_blocks: int) -> bool:
            return (
                cls(num_blocks, num_words).false_positives(num_values)
                <= false_positive_rate
            )

        return cls(
            1 + bisect_left(range(1, 2**62), True, key=meets_target_rate), num_words
        )

    def false_positives(self, num_values: int) -> float:
        """Estimate the false positive rate, assuming Poisson-distributed block loads."""
        mean_load = max(num_values, 1) / self.blocks
        if mean_load > _FULL_BLOCK / 2:
            return 1.0
        return sum(
            math.exp(load * math.log(mean_load) - mean_load - math.lgamma(load + 1))
            * (1 - (1 - 1 / _WORD_BITS) ** load) ** self.words
            for load in range(_FULL_BLOCK)
        )

    @property
    def columns(self) -> list[str]:
        return [f"word_{i}" for i in range(self.words)]


def build_bloom_filters(
    df: DataFrame, group_cols: Sequence[str], value_col: str, shape: BloomShape
) -> DataFrame:
    """Build a filter of each group's non-null values, with group, ``block`` and word columns."""
    return merge_bloom_filters(
        _with_bloom_bits(filter_not_null(df, value_col), value_col, shape),
        group_cols,
        shape,
    )


def merge_bloom_filters(
    filters_df: DataFrame, group_cols: Sequence[str], shape: BloomShape
) -> DataFrame:
    """Merge filters into one per group, e.g. hourly into daily. Duplicates have no effect."""
    merged_words = (F.bit_or(name).alias(name) for name in shape.columns)
    return filters_df.groupBy(*group_cols, "block").agg(*merged_words)


def deduplicate_filter_bits(
    filters_df: DataFrame, period: str, shape: BloomShape
) -> DataFrame:
    """Keep each bit only in its earliest period, without changing ``with_seen_before`` results.

    A repeated value sets no new bits, so at most one row per distinct value remains, regardless of
    the number of periods. Filters for any period, including earlier ones, can still be added.
    """
    preceding_window = (
        Window.partitionBy("block")
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_bits = {
        name: F.coalesce(F.bit_or(name).over(preceding_window), F.lit(0))
        for name in shape.columns
    }
    new_bits = {
        name: F.col(name).bitwiseAND(F.bitwise_not(bits))
        for name, bits in seen_bits.items()
    }
    has_bits = reduce(or_, (F.col(name) != 0 for name in shape.columns))
    return (
        merge_bloom_filters(filters_df, [period], shape)
        .withColumns(new_bits)
        .filter(has_bits)
    )


def with_seen_before(
    df: DataFrame, filters_df: DataFrame, period: str, value_col: str, shape: BloomShape
) -> DataFrame:
    """Add ``seen_before``, which is true if the filters of earlier periods contain the row's value.

    There are no false negatives. Rows are shuffled by their value's block, so deduplicate the input
    by value and period first.
    """
    probes_df = _with_bloom_bits(df, value_col, shape).withColumn(
        "_is_probe", F.lit(True)
    )
    # Sort each period's filter after its probes to exclude it from their running bitwise OR.
    block_window = Window.partitionBy("block").orderBy(
        period, F.desc_nulls_last("_is_probe")
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    seen_bits = (
        F.bit_or(F.when(F.isnull("_is_probe"), F.col(name))).over(running_window)
        for name in shape.columns
    )
    bit_checks = (
        bits.bitwiseAND(F.col(name)) != 0
        for bits, name in zip(seen_bits, shape.columns)
    )
    return (
        probes_df.unionByName(filters_df.select(period, "block", *shape.columns), True)
        .withColumn(
            "seen_before",
            reduce(and_, bit_checks, F.isnotnull(value_col)).eqNullSafe(True),
        )
        .filter("_is_probe")
        .select(*df.columns, "seen_before")
    )


def _with_bloom_bits(df: DataFrame, value_col: str, shape: BloomShape) -> DataFrame:
    bit_masks = {
        name: F.expr(f"shiftleft(1L, int(xxhash64(_hash, {i}) & {_WORD_BITS - 1}))")
        for i, name in enumerate(shape.columns)
    }
    block_id = F.pmod("_hash", F.lit(shape.blocks))
    hashed_df = df.withColumn("_hash", F.xxhash64(value_col))
    return hashed_df.withColumns({"block": block_id, **bit_masks}).drop("_hash")
