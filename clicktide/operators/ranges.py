"""Expand counts into rows, distributing large expansions across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.aggregates import count_by
from clicktide.operators.ordered import OrderedRows, total
from clicktide.session import task_count
from clicktide.storage import materialize

PAGE_SIZE = 16_384


def _split_into_pages(
    df: DataFrame, first: Column, last: Column, page_size: int
) -> DataFrame:
    """Split each row's non-negative range at page boundaries, adding ``_page, _first, _last``."""
    page_ids = F.sequence(
        *(F.call_function("div", bound, F.lit(page_size)) for bound in (first, last))
    )
    page_start = F.col("_page") * page_size
    return (
        df.filter(first <= last)
        .withColumn("_page", F.explode(page_ids))
        .withColumns(
            {
                "_first": F.greatest(first, page_start),
                "_last": F.least(last, page_start + (page_size - 1)),
            }
        )
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, name: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, added as column ``name``."""
    pages = _split_into_pages(df, first, last, page_size)
    repartitioned = pages.repartition(task_count(df.sparkSession), *df.columns, "_page")
    return repartitioned.select(
        *df.columns, F.explode(F.sequence("_first", "_last")).alias(name)
    )


def sorted_positions(
    df: DataFrame, keys: Sequence[str], value_col: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each key's values in both sort orders: ``keys, position, descending, ascending``.

    Only distinct values are sorted. Each maps to a range of positions, and the ranges are expanded
    page by page, so no single task has to hold or sort a key's full history.
    """
    value_counts = materialize(
        count_by(df.filter(F.col(value_col).isNotNull()), [*keys, value_col])
    )
    cumulative_counts = (
        OrderedRows.of(value_counts, keys, [value_col])
        .with_running(_end=total(F.col("cnt")))
        .rows
    )
    key_counts = value_counts.groupBy(F.struct(*keys).alias("_key")).agg(
        F.sum("cnt").alias("_length")
    )
    asc_start = F.col("_end") - F.col("cnt") + 1
    desc_start = F.col("_length") - F.col("_end") + 1
    position_ranges = cumulative_counts.join(
        key_counts, F.struct(*keys) == F.col("_key")
    ).select(
        *keys,
        value_col,
        "cnt",
        F.stack(F.lit(2), F.lit(True), asc_start, F.lit(False), desc_start).alias(
            "_up", "_start"
        ),
    )
    segments = _split_into_pages(
        position_ranges, F.col("_start"), F.col("_start") + F.col("cnt") - 1, page_size
    )

    def collect_page_values(direction_filter: Column) -> Column:
        segment = F.struct(
            "_first", (F.col("_last") - F.col("_first") + 1).alias("n"), value_col
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.when(direction_filter, segment))
        )
        return F.flatten(
            F.transform(
                sorted_segments,
                lambda s: F.array_repeat(s[value_col], s["n"].cast("int")),
            )
        )

    pages = (
        segments.repartition(task_count(df.sparkSession), *keys, "_page")
        .groupBy(*keys, "_page")
        .agg(
            F.sequence(F.min("_first"), F.max("_last")).alias("position"),
            collect_page_values(~F.col("_up")).alias("descending"),
            collect_page_values(F.col("_up")).alias("ascending"),
        )
    )
    return pages.select(
        *keys, F.inline(F.arrays_zip("position", "descending", "ascending"))
    )
