"""Per-row running aggregates for streams whose micro-batches are in arrival order.

Only pre-aggregated rows reach Spark's state store, which returns the previous aggregate for each
key in the batch. The input rows bypass the state store, and the batch operator, which splits hot
keys, continues from those previous aggregates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.changelog import count_changelog
from clicktide.operators.ordered import OrderedRows, highest, lowest, total
from clicktide.operators.statistics import (
    SUMMARY_FUNCTIONS,
    merged_summary,
    with_average,
)
from clicktide.storage import materialize
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.keyed import combine_map_side, compute_key_updates
from clicktide.streaming.outputs import commit_main

_AGGREGATORS = {"min": lowest, "max": highest, "sum": total}


def running_summaries_live(
    summaries: DataFrame, keys: Sequence[str], arrival: Sequence[str], target: str
) -> StreamJob:
    """Emit each row with its key's running summary and average."""
    return _running(
        summaries,
        keys,
        arrival,
        SUMMARY_FUNCTIONS,
        merged_summary,
        with_average,
        target,
    )


def count_changelog_live(
    rows: DataFrame, keys: Sequence[str], arrival: Sequence[str], target: str
) -> StreamJob:
    """Emit changelog records for each row's update to its key's count."""
    unit_counts = rows.withColumn("cnt", F.lit(1).cast("long"))
    return _running(
        unit_counts,
        keys,
        arrival,
        {"cnt": "sum"},
        lambda a, b: (a[0] + b[0],),
        count_changelog,
        target,
    )


def _running(
    stream: DataFrame,
    keys: Sequence[str],
    arrival: Sequence[str],
    aggregations: Mapping[str, str],
    merge: Callable[[tuple, tuple], tuple],
    finalize: Callable[[DataFrame], DataFrame],
    target: str,
) -> StreamJob:
    """Emit running aggregates, seeded per key by a prior-totals row whose null arrival sorts first."""
    aggregators = {
        name: _AGGREGATORS[function](F.col(name))
        for name, function in aggregations.items()
    }

    def aggregate_batch(rows: DataFrame) -> DataFrame:
        running = (
            OrderedRows.of(materialize(rows), keys, arrival)
            .with_running(**aggregators)
            .rows
        )
        return finalize(running.filter("_new").drop("_new"))

    updates = compute_key_updates(
        combine_map_side(stream, keys, aggregations), keys, merge
    )
    prior_totals = updates.filter(F.isnotnull("before")).select(*keys, "before.*")
    combined = stream.withColumn("_new", F.lit(True)).unionByName(
        prior_totals, allowMissingColumns=True
    )
    return commit_main(combined, target, aggregate_batch)
