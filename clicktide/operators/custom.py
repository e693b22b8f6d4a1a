"""Apply user-defined Python functions to rows, partitions, windows and keys.

Data is transferred to Python in Arrow batches. Group functions receive their rows as a sorted
iterator of named tuples, so a group need not fit in memory. Timestamps in both input rows and
returned tuples are naive datetimes in UTC.

A ``rule`` that processes a whole group runs in a single task. If a group can be too large for that,
also pass ``condense``, which pre-aggregates a slice of consecutive rows into a small, plain,
picklable value. The slices of a large group are then pre-aggregated in parallel, and ``rule``
receives the partial results, in order, instead of the rows.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.functions.arrow_rows import iter_named_rows, to_record_batches
from clicktide.operators.ordered import SLICE, OrderedRows
from clicktide.operators.routing import filter_not_null
from clicktide.operators.windows import WINDOW_BOUNDS, Windows
from clicktide.session import task_count

MAX_OPEN_ACCUMULATORS = 100_000

GroupRule = Callable[[tuple, Iterator[Any]], Iterable[tuple]]
WindowRule = Callable[[tuple, tuple, Iterator[Any]], Iterable[tuple]]
PreAggregator = Callable[[Iterator[tuple]], Any]
PartitionTransform = Callable[[Iterator[tuple]], Iterable[tuple]]


def apply_column_rule(
    rule: Callable[..., pd.Series], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``rule`` as a pandas UDF that receives one Series per column."""
    return F.pandas_udf(rule, result_type)(*columns)


def flat_map_rows(
    rows: DataFrame, rule: Callable[[tuple], Iterable[tuple]], schema: str | StructType
) -> DataFrame:
    """Map each row to the zero or more tuples that ``rule`` returns for it."""
    return _map_partitions(
        rows, lambda partition: chain.from_iterable(map(rule, partition)), schema
    )


def map_with_lifecycle(
    rows: DataFrame,
    setup: Callable[[int], Any],
    process: Callable[[Any, tuple], tuple],
    teardown: Callable[[Any], None],
    schema: str | StructType,
) -> DataFrame:
    """Map rows using a resource opened once per partition, such as a connection.

    ``setup`` takes the partition ID and returns the resource. ``process`` takes the resource and a
    row. ``teardown`` is called with the resource when the task ends, even if it fails.
    """

    def process_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        resource = setup(TaskContext.get().partitionId())
        try:
            for row in partition:
                yield process(resource, row)
        finally:
            teardown(resource)

    return _map_partitions(rows, process_partition, schema)


@dataclass(frozen=True)
class Aggregate:
    """A user-defined aggregate function. Accumulators must be plain picklable values.

    ``merge`` enables partial aggregation before the shuffle, so no task has to process all rows
    of a hot key. ``finish`` returns a tuple matching ``schema``.
    """

    create: Callable[[], Any]
    add: Callable[[Any, tuple], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    schema: str


def aggregate_windows(
    rows: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    aggregate: Aggregate,
    ts: str = "ts",
) -> DataFrame:
    """Aggregate per key and tumbling window, returning keys, window bounds and result columns."""
    return finalize_windows(
        accumulate_windows(rows, keys, windows, aggregate, ts), keys, aggregate
    )


def accumulate_windows(
    rows: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    aggregate: Aggregate,
    ts: str = "ts",
) -> DataFrame:
    """Build a pickled ``accumulator`` per key and window in each partition, without a shuffle."""
    groups = [*keys, *WINDOW_BOUNDS]
    windowed_df = _move_group_columns_first(
        filter_not_null(rows, ts).withColumns(windows.bounds(ts)), groups
    )

    def create_accumulator(row: tuple) -> Any:
        return aggregate.add(aggregate.create(), row)

    def accumulate_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, acc in _fold_partition(
            partition, len(groups), create_accumulator, aggregate.add
        ):
            yield *group_key, pickle.dumps(acc)

    return _map_partitions(
        windowed_df,
        accumulate_partition,
        _build_output_schema(windowed_df, groups, "accumulator binary"),
    )


def finalize_windows(
    accumulators_df: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Merge the output of ``accumulate_windows`` into a final result per key and window."""

    def merge_and_finalize(_: tuple, partials: Iterator[tuple]) -> Iterator[tuple]:
        accumulators = (pickle.loads(row.accumulator) for row in partials)
        yield aggregate.finish(reduce(aggregate.merge, accumulators))

    return _map_groups(
        accumulators_df,
        [*keys, *WINDOW_BOUNDS],
        [],
        merge_and_finalize,
        aggregate.schema,
    )


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], rule: Callable[[tuple, tuple], tuple]
) -> DataFrame:
    """Reduce each key's values (tuples of the non-key columns) using ``rule``.

    ``rule`` must be associative and commutative because it also runs as a map-side combiner.
    """

    def merge_partials(_: tuple, partials: Iterator[tuple]) -> Iterator[tuple]:
        yield reduce(rule, (row[len(keys) :] for row in partials))

    value_schema = rows.drop(*keys).schema.toDDL()
    return _map_groups(
        reduce_within_partitions(rows, keys, rule),
        keys,
        [],
        merge_partials,
        value_schema,
    )


def reduce_within_partitions(
    rows: DataFrame, keys: Sequence[str], rule: Callable[[tuple, tuple], tuple]
) -> DataFrame:
    """Run the map-side combine of ``reduce_by_key``. Needs no shuffle, so it supports streaming."""
    reordered_df = _move_group_columns_first(rows, keys)
    width = len(keys)

    def combine_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        get_value = itemgetter(slice(width, None))
        partials = _fold_partition(
            partition, width, get_value, lambda acc, row: rule(acc, get_value(row))
        )
        return ((*key, *value) for key, value in partials)

    return _map_partitions(reordered_df, combine_partition, reordered_df.schema)


def process_windows(
    rows: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    order: Sequence[str],
    rule: WindowRule,
    schema: str,
    condense: PreAggregator | None = None,
    count: int | None = None,
) -> DataFrame:
    """Call ``rule(key, (start, end), rows)`` for each key and tumbling window over ``order[0]``.

    Returns the keys, window bounds and ``schema`` columns for each tuple that ``rule`` emits.
    When using ``condense``, passing the row ``count`` saves a scan of the input.
    """
    ts = order[0]
    windowed_df = filter_not_null(rows, ts).withColumns(windows.bounds(ts))
    return _map_groups(
        windowed_df,
        [*keys, *WINDOW_BOUNDS],
        order,
        lambda group_key, group_rows: rule(group_key[:-2], group_key[-2:], group_rows),
        schema,
        condense,
        count,
    )


def process_two_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: GroupRule,
    schema: str,
    condense: PreAggregator | None = None,
) -> DataFrame:
    """Call ``rule(key, rows)`` once for every key in either input.

    Rows from both inputs are sorted together by ``order`` and tagged with ``is_left``. Columns
    missing from one input are null in its rows. Returns the keys and the ``schema`` columns.
    """
    return _map_groups(union_inputs(left, right), keys, order, rule, schema, condense)


def union_inputs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two inputs by name, tagging each row with ``is_left``. Supports streaming."""
    return left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False)), allowMissingColumns=True
    )


@dataclass(frozen=True)
class SharedStateRules:
    """Handlers for two inputs. Each receives a row and its key's state, an initially empty dict.

    A handler may update the fields declared in ``state`` and emits zero or more tuples matching
    ``schema``. ``merge`` allows a hot key to be processed in parallel in batch mode: it combines
    the independently computed states of two consecutive slices into the state after both.
    """

    on_left: Callable[[tuple, dict], Iterable[tuple]]
    on_right: Callable[[tuple, dict], Iterable[tuple]]
    schema: str
    state: str
    merge: Callable[[dict, dict], dict] | None = None

    def apply(self, row: tuple, state: dict) -> Iterable[tuple]:
        return self.on_left(row, state) if row.is_left else self.on_right(row, state)


def run_with_state(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], rules: SharedStateRules
) -> DataFrame:
    """Apply ``rules`` in order to ``union_inputs`` rows, returning the keys and result columns."""
    result_cols = StructType.fromDDL(rules.schema).names
    null_result = (None,) * len(result_cols)
    rows = rows.withColumn("_state", F.lit(None).cast("binary"))

    def apply_rules(_: tuple, slice_rows: Iterator[tuple]) -> Iterator[tuple]:
        state: dict = {}
        for row in slice_rows:
            if row[-1] is None:
                yield from ((*result, None) for result in rules.apply(row, state))
            else:
                state = pickle.loads(row[-1])
        yield *null_result, pickle.dumps(state)

    def process_slices(sliced_df: DataFrame) -> DataFrame:
        schema = f"{rules.schema}, _state binary"
        return _map_sorted_groups(sliced_df, [*keys, SLICE], order, apply_rules, schema)

    def propagate_state(_: tuple, slice_states: Iterator[tuple]) -> Iterator[tuple]:
        state: dict = {}
        for *_, slice_id, pickled_state in slice_states:
            state = rules.merge(state, pickle.loads(pickled_state))
            yield slice_id + 1, pickle.dumps(state)

    sliced_df = rows.withColumn(SLICE, F.lit(0))
    if rules.merge and (ordered := OrderedRows.of(rows, keys, order)).is_split:
        first_pass_df = process_slices(ordered.sliced.where(ordered.continues))
        partial_states_df = first_pass_df.where(F.isnotnull("_state")).drop(
            *result_cols
        )
        initial_states_df = _map_sorted_groups(
            partial_states_df,
            keys,
            [SLICE],
            propagate_state,
            f"{SLICE} int, _state binary",
        )
        # Initial state rows have null order columns, so they sort first within their slice.
        sliced_df = ordered.sliced.unionByName(
            initial_states_df, allowMissingColumns=True
        )
    return (
        process_slices(sliced_df).where(F.isnull("_state")).select(*keys, *result_cols)
    )


def _fold_partition(
    rows: Iterator[tuple],
    width: int,
    create_accumulator: Callable[[tuple], Any],
    add: Callable,
) -> Iterator[tuple[tuple, Any]]:
    """Aggregate by the first ``width`` columns. To bound memory, a group may be flushed in parts."""
    accumulators: dict[tuple, Any] = {}
    for row in rows:
        group_key = row[:width]
        accumulators[group_key] = (
            add(accumulators[group_key], row)
            if group_key in accumulators
            else create_accumulator(row)
        )
        if len(accumulators) == MAX_OPEN_ACCUMULATORS:
            yield from accumulators.items()
            accumulators.clear()
    yield from accumulators.items()


def _map_groups(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    rule: GroupRule,
    schema: str,
    condense: PreAggregator | None = None,
    count: int | None = None,
) -> DataFrame:
    if condense is None:
        return _map_sorted_groups(rows, groups, order, rule, schema)
    ordered = OrderedRows.of(rows, groups, order, count=count)
    if not ordered.is_split:
        # Every group fits in one slice, so the same task can pre-aggregate it and apply the rule.
        return _map_sorted_groups(
            ordered.sliced,
            [*groups, SLICE],
            order,
            lambda slice_key, slice_rows: rule(
                slice_key[:-1], iter([condense(slice_rows)])
            ),
            schema,
        ).drop(SLICE)
    partials_df = _map_sorted_groups(
        ordered.sliced,
        [*groups, SLICE],
        order,
        lambda _, slice_rows: [(pickle.dumps(condense(slice_rows)),)],
        "condensed binary",
    )
    return _map_sorted_groups(
        partials_df,
        groups,
        [SLICE],
        lambda group_key, partials: rule(
            group_key, (pickle.loads(row[-1]) for row in partials)
        ),
        schema,
    )


def _map_sorted_groups(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    rule: GroupRule,
    schema: str,
) -> DataFrame:
    """Stream sorted groups through ``rule``, which is far cheaper than a DataFrame per group."""
    get_group_key = itemgetter(slice(len(groups)))

    def process_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, group_rows in groupby(partition, get_group_key):
            for result in rule(group_key, group_rows):
                yield (*group_key, *result)

    sorted_df = (
        _move_group_columns_first(rows, groups)
        .repartition(task_count(rows.sparkSession), *groups)
        .sortWithinPartitions(*groups, *order)
    )
    return _map_partitions(
        sorted_df, process_partition, _build_output_schema(rows, groups, schema)
    )


def _move_group_columns_first(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    return rows.select(*groups, *(name for name in rows.columns if name not in groups))


def _build_output_schema(
    rows: DataFrame, groups: Sequence[str], schema: str
) -> StructType:
    return StructType(
        [*(rows.schema[name] for name in groups), *StructType.fromDDL(schema)]
    )


def _map_partitions(
    rows: DataFrame, transform: PartitionTransform, schema: str | StructType
) -> DataFrame:
    """Call ``transform`` once per partition. It receives named tuples and returns tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(transform(iter_named_rows(batches)))
        try:
            yield from to_record_batches(results, arrow_schema)
        finally:
            if hasattr(results, "close"):
                results.close()

    return rows.mapInArrow(process_partition, schema)
