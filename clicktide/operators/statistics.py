"""Summary statistics (min, max, sum, count, integer average): overall, running or timer-based.

The operators work on summaries, which are rows with the ``SUMMARY_COLUMNS``. A single amount can
also be expressed as a summary, so one input can mix raw rows with aggregates from earlier batches.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.deadlines import with_deadlines
from clicktide.operators.ordered import Fold, OrderedRows, highest, lowest, total
from clicktide.storage import materialize

SUMMARY_COLUMNS = ("min_amount", "max_amount", "total", "cnt")
SUMMARY_FUNCTIONS = dict(zip(SUMMARY_COLUMNS, ("min", "max", "sum", "sum")))


def summary_folds() -> dict[str, Fold]:
    return {
        name: fold(F.col(name))
        for name, fold in zip(SUMMARY_COLUMNS, (lowest, highest, total, total))
    }


def merged_summary(a: Sequence[int], b: Sequence[int]) -> tuple[int, ...]:
    """Merge two summaries, each given as values in ``SUMMARY_COLUMNS`` order."""
    return min(a[0], b[0]), max(a[1], b[1]), a[2] + b[2], a[3] + b[3]


def as_summaries(df: DataFrame, amount_col: str) -> DataFrame:
    """Replace an integer column with a single-value summary, dropping rows where it is null."""
    amount = F.col(amount_col)
    summary = (amount, amount, amount.cast("long"), F.lit(1).cast("long"))
    return (
        df.filter(amount.isNotNull())
        .withColumns(dict(zip(SUMMARY_COLUMNS, summary)))
        .drop(amount_col)
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one summary per key. Supports streaming input."""
    agg_exprs = (
        fold.aggregate(fold.value).alias(name) for name, fold in summary_folds().items()
    )
    return summaries.groupBy(*keys).agg(*agg_exprs)


def with_average(summaries: DataFrame) -> DataFrame:
    """Add ``avg_amount``, truncated toward zero."""
    return summaries.withColumn("avg_amount", F.expr("total div cnt"))


def running_summaries(
    summaries: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Replace each row's summary with its key's cumulative summary up to and including that row."""
    return OrderedRows.of(summaries, keys, order).with_running(**summary_folds()).rows


def throttled_summaries(
    summaries: DataFrame, keys: Sequence[str], period: timedelta, ts: str = "ts"
) -> DataFrame:
    """Emit a key's cumulative summary one ``period`` after its first unreported row.

    Returns ``keys, fired_at`` and the summary columns. Inactive keys emit nothing.
    """
    per_timestamp = merge_summaries(
        summaries.filter(F.col(ts).isNotNull()), [*keys, ts]
    )
    scheduled = with_deadlines(materialize(per_timestamp), keys, period, ts)
    per_deadline = merge_summaries(
        scheduled.withColumnRenamed("deadline", "fired_at"), [*keys, "fired_at"]
    )
    return running_summaries(materialize(per_deadline), keys, ["fired_at"])
