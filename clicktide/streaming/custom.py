"""Streaming versions of ``operators.custom``: user-defined Python logic per window or key."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.operators.custom import (
    Aggregate,
    PreAggregator,
    SharedStateRules,
    WindowRule,
    accumulate_windows,
    union_inputs,
    process_windows,
    reduce_within_partitions,
)
from clicktide.operators.windows import WINDOW_BOUNDS, Windows
from clicktide.sinks.batches import BatchFolder
from clicktide.storage import materialize
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.group_state import (
    KeyedBytesState,
    KeyedValueState,
    MemberContext,
)
from clicktide.streaming.in_order import process_groups_in_order
from clicktide.streaming.jobs import StreamJob, read_latest
from clicktide.streaming.keyed import (
    MEMBER,
    RowLogic,
    with_event_time,
    compute_key_updates,
)
from clicktide.streaming.outputs import (
    MAIN,
    commit_results_and_late_rows,
    commit_main,
    result_or_late_schema,
)
from clicktide.streaming.windows import closed_window_rows


def aggregate_windows_live(
    rows: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    aggregate: Aggregate,
    time: EventTime,
    target: str,
    ts: str = "ts",
) -> StreamJob:
    """Run ``aggregate_windows`` on a stream, storing one accumulator per open window, not its rows.

    Rows that arrive after their window closes are aggregated separately into the ``LATE`` output.
    """

    def merge_partials(
        partials: Iterator[tuple], context: MemberContext
    ) -> Iterator[tuple]:
        accumulators = (pickle.loads(row.accumulator) for row in partials)
        *_, window_end = key = context.key
        if window_end <= context.now:
            yield None, (*key, *aggregate.finish(reduce(aggregate.merge, accumulators)))
            return
        if (serialized := context.state.accumulator.get()) is None:
            context.set_timer(window_end)
        acc = next(accumulators) if serialized is None else pickle.loads(serialized)
        context.state.accumulator.set(
            pickle.dumps(reduce(aggregate.merge, accumulators, acc))
        )

    def close_window(_: datetime, context: MemberContext) -> Iterator[tuple]:
        yield aggregate.finish(pickle.loads(context.state.accumulator.get())), None
        context.state.accumulator.set(None)

    stream = with_event_time(rows, ts, time)
    partials = stream.transform(accumulate_windows, keys, windows, aggregate, ts)
    result_schema = StructType.fromDDL(aggregate.schema)
    late_schema = StructType(
        [*partials.rows.drop("accumulator").schema, *result_schema]
    )
    logic = RowLogic(
        merge_partials,
        result_or_late_schema(result_schema, late_schema),
        close_window,
        {"accumulator": KeyedBytesState},
    )
    return commit_results_and_late_rows(
        process_groups_in_order(partials, [*keys, *WINDOW_BOUNDS], [], logic), target
    )


def process_windows_live(
    rows: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    order: Sequence[str],
    rule: WindowRule,
    schema: str,
    time: EventTime,
    target: str,
    condense: PreAggregator | None = None,
) -> StreamJob:
    """Run ``process_windows`` on a stream, applying ``rule`` to a window's rows when it closes."""

    def process_batch(batch_df: DataFrame) -> DataFrame:
        observation = Observation()
        materialized_df = materialize(
            batch_df.observe(observation, F.count("*").alias("rows"))
        )
        count = observation.get["rows"]
        return process_windows(
            materialized_df, keys, windows, order, rule, schema, condense, count
        )

    return commit_main(
        closed_window_rows(rows, windows, time, order[0]), target, process_batch
    )


def reduce_by_key_live(
    rows: DataFrame,
    keys: Sequence[str],
    rule: Callable[[tuple, tuple], tuple],
    target: str,
) -> StreamJob:
    """Run ``reduce_by_key`` on a stream. Batches emit updates; reads return the latest per key."""
    updates = compute_key_updates(
        reduce_within_partitions(rows, keys, rule), keys, rule
    )
    job = commit_main(
        updates, target, lambda batch_df: batch_df.select(*keys, "after.*")
    )
    return replace(
        job, read=partial(read_latest, BatchFolder(job.spark, f"{target}/{MAIN}"), keys)
    )


def process_two_inputs_live(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    arrival_order: Sequence[str],
    rules: SharedStateRules,
    target: str,
) -> StreamJob:
    """Apply ``rules`` to each row of two streams, whose batches must be in arrival order.

    All rows for a key go through a single task. Use ``run_with_state`` to parallelize the backfill
    of a hot key.
    """
    state_fields = StructType.fromDDL(rules.state).names

    def apply_rules(rows: Iterator[tuple], context: MemberContext) -> Iterator[tuple]:
        state_items = zip(state_fields, context.state.shared.get(()))
        state = {name: value for name, value in state_items if value is not None}
        for row in rows:
            yield from rules.apply(row, state)
        if undeclared := state.keys() - state_fields:
            raise KeyError(f"the rules' state does not declare {sorted(undeclared)}")
        context.state.shared.set(tuple(map(state.get, state_fields)) if state else None)

    logic = RowLogic(apply_rules, rules.schema, state={"shared": KeyedValueState})
    results = process_groups_in_order(
        union_inputs(left, right), keys, arrival_order, logic
    )
    return commit_main(results, target)
