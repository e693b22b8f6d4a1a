"""Aggregations over the full history of each key.

All use partial aggregation before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.text import split_on_spaces


def count_by(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the row count per key as ``cnt``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("cnt"))


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """Count the words in a text column without normalizing them. Returns ``word, cnt``."""
    words = texts.select(F.explode(split_on_spaces(F.col(column))).alias("word"))
    return count_by(words.filter(F.col("word") != ""), ["word"])


def build_histogram_maps(
    counts: DataFrame, keys: Sequence[str], item: str, parts: int = 1
) -> DataFrame:
    """Collect each key's counts into item-to-count maps. Returns ``keys, part, histogram``.

    Each map must fit in memory. If a key can have too many distinct items, increase ``parts`` to
    hash-partition its items into up to that many disjoint maps.
    """
    part = F.pmod(F.xxhash64(item), F.lit(parts)).cast("int").alias("part")
    entries = F.sort_array(F.collect_list(F.struct(item, "cnt")))
    return (
        counts.filter(F.col(item).isNotNull())
        .groupBy(*keys, part)
        .agg(F.map_from_entries(entries).alias("histogram"))
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    # With no keys this is a global aggregation, which returns a null row for empty input.
    latest_rows = rows.groupBy(*keys).agg(latest).filter(F.isnotnull("_latest"))
    return latest_rows.select(*keys, "_latest.*").select(*rows.columns)


def combine_batch(
    functions: Mapping[str, str], order: Sequence[str], batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Aggregate an Arrow batch, grouping by every column not in ``functions``.

    ``functions`` maps each column to ``min``, ``max``, ``sum``, ``first`` or ``last``. ``order``
    defines the sort order for ``first`` and ``last``.
    """
    table = pa.table(batch)
    if order:
        table = table.sort_by(
            [(name, "ascending") for name in order], null_placement="at_start"
        )
    keys = [name for name in batch.column_names if name not in functions]
    aggregations = [
        (
            name,
            func,
            pc.ScalarAggregateOptions(skip_nulls=func not in ("first", "last")),
        )
        for name, func in functions.items()
    ]
    aggregated = table.group_by(keys, use_threads=False).aggregate(aggregations)
    columns = (
        aggregated.rename_columns([*keys, *functions])
        .select(batch.column_names)
        .columns
    )
    return pa.record_batch(
        [column.combine_chunks() for column in columns], schema=batch.schema
    )
