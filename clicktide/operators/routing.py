"""Row-level routing: split, replicate and repartition rows. All operators support streaming."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SplitResult(NamedTuple):
    """Rows that passed and failed a condition. Every input row is in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def split_rows(df: DataFrame, condition: Column) -> SplitResult:
    """Split rows by ``condition``. Rows where it evaluates to null are rejected."""
    return SplitResult(df.filter(condition), df.filter(~condition.eqNullSafe(True)))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, preventing Spark from inlining it into every filter that uses it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbered from 1 in ``copy_no``; null or 0 drops it."""
    return df.filter(num_copies > 0).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), num_copies))
    )


def repartition_by_rule(
    df: DataFrame, partition_expr: Column, partitions: int
) -> DataFrame:
    """Assign each row to partition ID ``partition_expr`` modulo ``partitions``.

    Partition skew depends entirely on the expression.
    """
    return df.repartitionById(
        partitions, F.pmod(partition_expr, F.lit(partitions)).cast("int")
    )
