"""Parser for headerless visit CSV exports: ``username,url,time``, or the legacy ``username,url``.

Spark's CSV reader tolerates stray and unclosed quotes, so malformed lines can parse as plausible
rows. Lines are therefore read as text and validated against the strict grammar below.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.calendar import parse_local_timestamp
from clicktide.operators.routing import SplitResult, split_rows, with_computed_once
from clicktide.sinks.catalog import register_table

FIELDS = ("username", "url", "local_time")

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})?\z"


def parse_visit_csv(lines: DataFrame, column: str = "line") -> SplitResult:
    """Add the ``FIELDS`` columns and ``visit_time`` to well-formed lines, and reject the rest.

    ``visit_time`` is null if the time is not a valid timestamp. Empty fields become null, and
    whitespace is not trimmed. Supports streaming DataFrames.
    """
    # A line cannot contain a newline, so it is a safe delimiter for the captured fields.
    fields = F.split(F.regexp_replace(column, _LINE_PATTERN, "$1\n$2\n$3"), "\n")
    accepted, rejected = split_rows(
        with_computed_once(lines, "_fields", fields), F.size("_fields") == len(FIELDS)
    )
    df = accepted.select(
        *lines.columns,
        *(_unquote(F.get("_fields", i)).alias(n) for i, n in enumerate(FIELDS)),
    )
    visits_df = with_computed_once(
        df, "visit_time", parse_local_timestamp(F.col("local_time"))
    )
    return SplitResult(visits_df, rejected.select(*lines.columns))


def _unquote(field: Column) -> Column:
    inner = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def register_visit_csv(
    spark: SparkSession, name: str, folder: str, *, streaming: bool = False
) -> SplitResult:
    """Register ``folder`` as the raw table ``<name>_lines`` and the parsed temp view ``name``."""
    table = register_table(spark, f"{name}_lines", "line string", folder, "text")
    parsed = parse_visit_csv(
        (spark.readStream if streaming else spark.read).table(table)
    )
    parsed.accepted.createOrReplaceTempView(name)
    return parsed
