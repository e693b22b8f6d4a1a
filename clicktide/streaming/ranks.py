"""Streaming rank of each incoming integer within its key's sorted history.

The history is a radix tree in Spark's state store. Each node keeps its children and their counts as
sorted runs in list state: a micro-batch appends one run, and runs are periodically compacted. A node
has at most 65,536 children, so even one key's history is spread over tasks and never read in full.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.routing import filter_not_null
from clicktide.operators.running_ranks import (
    COUNT_COLUMNS,
    composite_key,
    running_ranks,
    sum_node_counts,
    explode_radix_nodes,
)
from clicktide.storage import materialize
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.keyed import (
    Batches,
    KeyContext,
    KeyedLogic,
    combine_map_side,
    process_keyed,
)
from clicktide.streaming.outputs import commit_main
from clicktide.streaming.state import ListStateDescriptor

MAX_RUNS = 4

_DIGIT_BITS = 16

# Distinct nodes in ascending order, and the number of values under each.
Run = tuple[Sequence[int], Sequence[int]]


def running_ranks_live(
    stream: DataFrame,
    keys: Sequence[str],
    arrival: Sequence[str],
    value: str,
    target: str,
) -> StreamJob:
    """Run ``running_ranks`` on a stream whose micro-batches are ordered by ``arrival``.

    Only a batch's distinct values are looked up in state. The batch operator ranks its rows.
    """
    rows = filter_not_null(stream, value)

    def rank_batch(batch: DataFrame) -> DataFrame:
        materialized = materialize(batch)
        node_counts = materialized.filter(F.isnull("_row")).select(
            composite_key(keys).alias("_key"), "level", "node", *COUNT_COLUMNS
        )
        leaf_value = F.col("node").cast(rows.schema[value].dataType).alias(value)
        paths = explode_radix_nodes(
            node_counts.filter("level = 0").select("_key", leaf_value),
            value,
            _DIGIT_BITS,
        )
        history = sum_node_counts(paths, node_counts, ["_key"], value).select(
            "_key.*", "*"
        )
        new_rows = materialized.filter(F.isnotnull("_row")).select("_row.*")
        return running_ranks(new_rows, keys, arrival, value, history)

    unit_counts = rows.select(*keys, value, F.lit(1).cast("long").alias("cnt"))
    exploded = explode_radix_nodes(unit_counts, value, _DIGIT_BITS)
    nodes = combine_map_side(
        exploded, [*keys, "level", "parent", "node"], {"cnt": "sum"}
    )
    logic = KeyedLogic(
        _lookup_and_update_counts,
        "level int, node long, smaller long, greater long, equal long",
        state={"runs": ListStateDescriptor("nodes array<long>, counts array<long>")},
    )
    node_counts = process_keyed(
        nodes, keys, logic, split_by=F.struct("level", "parent")
    )
    combined = node_counts.unionByName(
        rows.select(F.struct("*").alias("_row")), allowMissingColumns=True
    )
    return commit_main(combined, target, rank_batch)


def _lookup_and_update_counts(batches: Batches, context: KeyContext) -> Iterator[tuple]:
    """Update a node's state and return each incoming child's prior smaller/greater/equal counts."""
    new_run: Run = (np.empty(0, np.int64),) * 2
    for batch in batches:
        level = batch["level"][0].as_py()
        new_run = _merged(new_run, (batch["node"].to_numpy(), batch["cnt"].to_numpy()))
    runs, counts = list(context.state.runs), np.zeros(
        (len(COUNT_COLUMNS), len(new_run[0])), np.int64
    )
    for nodes, node_counts in runs:
        prefix_sums = np.cumsum([0, *node_counts])
        low, high = (
            prefix_sums[np.searchsorted(nodes, new_run[0], side)]
            for side in ("left", "right")
        )
        counts += low, prefix_sums[-1] - high, high - low
    if len(runs) < MAX_RUNS:
        context.state.runs.append(_as_lists(new_run))
    else:
        context.state.runs.replace([_as_lists(reduce(_merged, runs, new_run))])
    return ((level, *row) for row in zip(new_run[0].tolist(), *counts.tolist()))


def _merged(one: Run, other: Run) -> Run:
    nodes, indices = np.unique(np.append(one[0], other[0]), return_inverse=True)
    counts = np.zeros(len(nodes), np.int64)
    np.add.at(counts, indices, np.append(one[1], other[1]))
    return nodes, counts


def _as_lists(run: Run) -> Run:
    return run[0].tolist(), run[1].tolist()
