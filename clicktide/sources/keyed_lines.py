"""Parser for ``key seconds`` lines: a key, one space and the event time in epoch seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.text import parse_epoch_seconds
from clicktide.operators.routing import SplitResult, split_rows, with_computed_once


def parse_keyed_lines(lines: DataFrame, column: str = "line") -> SplitResult:
    """Replace ``column`` with the parsed ``item_key`` and ``ts``; reject malformed rows unchanged.

    The key may be empty, and extra fields are ignored. Supports streaming DataFrames.
    """
    df = with_computed_once(lines, "_fields", F.split(column, " ", 3))
    df = with_computed_once(df, "ts", parse_epoch_seconds(F.get("_fields", 1)))
    accepted, rejected = split_rows(df, F.col("ts").isNotNull())
    key = F.get("_fields", 0).alias("item_key")
    other_cols = lines.drop(column).columns
    return SplitResult(
        accepted.select(*other_cols, key, "ts"), rejected.select(*lines.columns)
    )
