"""Parser for behavior logs: unquoted lines of ``user,product,category,type,epoch seconds``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.text import parse_epoch_seconds
from clicktide.operators.routing import SplitResult, split_rows, with_computed_once
from clicktide.sinks.files import write_lines

TEXT_FIELDS = ("user_id", "product_id", "category_id", "behavior_type")
PAGE_VIEW = "pv"


def parse_behavior(lines: DataFrame, column: str = "value") -> SplitResult:
    """Replace ``column`` with its parsed text fields and ``ts``; reject malformed rows unchanged.

    A line is valid if its fifth field is one to ten digits. Whitespace is not trimmed, and extra
    fields are ignored. Supports streaming DataFrames.
    """
    num_fields = len(TEXT_FIELDS)
    df = with_computed_once(lines, "_fields", F.split(column, ",", num_fields + 2))
    df = with_computed_once(df, "ts", parse_epoch_seconds(F.get("_fields", num_fields)))
    accepted, rejected = split_rows(df, F.col("ts").isNotNull())
    fields = (F.get("_fields", i).alias(name) for i, name in enumerate(TEXT_FIELDS))
    other_cols = lines.drop(column).columns
    return SplitResult(
        accepted.select(*other_cols, *fields, "ts"), rejected.select(*lines.columns)
    )


def load_behavior_log(
    spark: SparkSession, folder: str, quarantine_path: str
) -> DataFrame:
    """Parse the log files in ``folder``, writing malformed lines to ``quarantine_path``."""
    events_df, malformed_df = parse_behavior(spark.read.text(folder))
    write_lines(malformed_df, quarantine_path)
    return events_df


def page_views(events_df: DataFrame) -> DataFrame:
    return events_df.filter(F.col("behavior_type") == PAGE_VIEW)
