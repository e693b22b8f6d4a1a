"""Running rank of each row's integer value among the preceding rows of its key.

Rows are first ranked within their slice of the key. Prior slices are reduced to a histogram and
counted digit by digit, since two values are ordered by the first digit at which they differ. Each
count therefore involves only one radix tree node and its few children, and no task has to process
all rows or all values of a key.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.aggregates import count_by
from clicktide.operators.ordered import SLICE, OrderedRows
from clicktide.operators.routing import filter_not_null

COUNT_COLUMNS = ("smaller", "greater", "equal")

_DIGIT_BITS = 8
_VALUE_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def running_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``rank_desc`` and ``rank_asc`` among the ``cnt`` rows of its key so far.

    A rank is 1 plus the number of strictly greater (or smaller) values. Rows with a null value are
    dropped. ``history`` holds the ``COUNT_COLUMNS`` per key and value for rows that precede ``df``.
    """
    ordered = OrderedRows.of(filter_not_null(df, value_col), keys, order)
    sliced = ordered.sliced.withColumn("_key", composite_key(keys))
    histogram_keys = ["_key", SLICE, value_col]
    ranked = _with_preceding_counts(
        sliced.withColumn("cnt", F.lit(1)), ["_key", SLICE], order, value_col
    )
    counts = {name: F.col(name) for name in COUNT_COLUMNS}
    prior_count_dfs = []
    if ordered.is_split:
        split_key_rows = sliced.filter(ordered.continues | ordered.resumes)
        prior_count_dfs.append(
            _count_in_prior_slices(count_by(split_key_rows, histogram_keys), value_col)
        )
    if history is not None:
        history_counts = history.select(
            composite_key(keys).alias("_key"), value_col, *COUNT_COLUMNS
        )
        prior_count_dfs.append(
            sliced.select(histogram_keys)
            .distinct()
            .join(history_counts, ["_key", value_col])
        )
    if prior_count_dfs:
        totals = F.struct(*(F.sum(name).alias(name) for name in COUNT_COLUMNS)).alias(
            "_before"
        )
        prior_totals = (
            reduce(DataFrame.unionByName, prior_count_dfs)
            .groupBy(histogram_keys)
            .agg(totals)
        )
        ranked = ranked.join(prior_totals, histogram_keys, "left")
        counts = {
            name: F.col(name) + F.coalesce(f"_before.{name}", F.lit(0))
            for name in COUNT_COLUMNS
        }
    return ranked.select(
        *df.columns,
        (counts["greater"] + 1).alias("rank_desc"),
        (counts["smaller"] + 1).alias("rank_asc"),
        (sum(counts.values()) + 1).alias("cnt"),
    )


def composite_key(keys: Sequence[str]) -> Column:
    """Combine zero or more key columns into a single null-safe join key."""
    return F.struct(*keys, F.lit(0).alias("_none"))


def explode_radix_nodes(df: DataFrame, value_col: str, digit_bits: int) -> DataFrame:
    """Repeat each row for every ``level`` of a radix tree, with its ``node`` and ``parent``."""
    num_levels = -(
        -_VALUE_BITS[df.schema[value_col].dataType.simpleString()] // digit_bits
    )
    level = F.explode(F.lit(list(range(num_levels))))
    node = F.call_function(
        "shiftright", F.col(value_col).cast("long"), F.col("level") * digit_bits
    )
    parent = F.when(F.col("level") < num_levels - 1, F.shiftright(node, digit_bits))
    return df.withColumn("level", level).withColumns({"node": node, "parent": parent})


def sum_node_counts(
    nodes: DataFrame,
    sibling_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Sum sibling counts over each value's ``explode_radix_nodes`` rows into ``COUNT_COLUMNS``."""
    return (
        nodes.join(sibling_counts, [*group_cols, "level", "node"])
        .withColumn("equal", F.when(F.col("level") == 0, F.col("equal")))
        .groupBy(*group_cols, value_col)
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )


def sum_preceding_weights(
    group_ids: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of each element's smaller, greater and equal predecessors in its group.

    ``group_ids`` must be sorted ascending. Elements are stably partitioned by one bit of their rank
    at a time, as in a wavelet matrix. Elements in the same run share all higher bits, so the next
    bit determines their order.
    """
    ranks = np.unique(values, return_inverse=True)[1]
    num_bits = int(ranks.max()).bit_length()
    codes = group_ids << num_bits | ranks
    order = np.arange(len(values))
    smaller, greater, equal = counts = np.zeros(
        (len(COUNT_COLUMNS), len(values)), np.int64
    )

    def sum_preceding_in_run(run_ids: np.ndarray, weight: np.ndarray) -> np.ndarray:
        prefix_sum = weight.cumsum() - weight
        return prefix_sum - np.maximum.accumulate(
            np.where(np.diff(run_ids, prepend=-1), prefix_sum, 0)
        )

    for bit in reversed(range(num_bits)):
        code, weight = codes[order] >> bit, weights[order]
        is_bit_set = code & 1 == 1
        smaller[order] += is_bit_set * sum_preceding_in_run(
            code >> 1, weight * ~is_bit_set
        )
        greater[order] += ~is_bit_set * sum_preceding_in_run(
            code >> 1, weight * is_bit_set
        )
        order = np.concatenate([order[~is_bit_set], order[is_bit_set]])
    equal[order] = sum_preceding_in_run(codes[order], weights[order])
    return counts


def _count_in_prior_slices(histogram: DataFrame, value_col: str) -> DataFrame:
    nodes = explode_radix_nodes(histogram, value_col, _DIGIT_BITS)
    parent_keys = ["_key", "level", "parent"]
    node_counts = nodes.groupBy(*parent_keys, SLICE, "node").agg(
        F.sum("cnt").alias("cnt")
    )
    # Only smaller siblings precede a node in its own slice. Subtract them to count prior slices only.
    same_slice_count = F.sum("cnt").over(
        Window.partitionBy(*parent_keys, SLICE).orderBy("node")
    ) - F.col("cnt")
    by_parent = node_counts.repartition(*parent_keys).withColumn(
        "_own", same_slice_count
    )
    sibling_counts = _with_preceding_counts(
        by_parent, parent_keys, [SLICE, "node"], "node"
    )
    sibling_counts = sibling_counts.withColumn(
        "smaller", F.col("smaller") - F.col("_own")
    )
    return sum_node_counts(nodes, sibling_counts, ["_key", SLICE], value_col)


def _with_preceding_counts(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` per group, weighting rows by ``cnt``. Each group must fit in memory."""

    def append_counts(group_batches: Sequence[pa.RecordBatch]) -> list[pa.RecordBatch]:
        if not len(table := pa.Table.from_batches(group_batches)):
            return []
        is_group_start, values, weights = (
            table[name].to_numpy() for name in ("_first", value_col, "cnt")
        )
        for name, counts in zip(
            COUNT_COLUMNS,
            sum_preceding_weights(is_group_start.cumsum(), values, weights),
        ):
            table = table.append_column(name, pa.array(counts))
        return table.to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            if len(group_starts := np.flatnonzero(batch["_first"])):
                yield from append_counts([*buffer, batch[: group_starts[-1]]])
                buffer, batch = [], batch[group_starts[-1] :]
            buffer.append(batch)
        yield from append_counts(buffer) if buffer else ()

    is_first = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)) == 1
    flagged = df.withColumn("_first", is_first).sortWithinPartitions(
        *group_cols, *order
    )
    schema = flagged.withColumns(
        dict.fromkeys(COUNT_COLUMNS, F.lit(0).cast("long"))
    ).schema
    return flagged.mapInArrow(process_partition, schema)
