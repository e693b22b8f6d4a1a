"""Keyed stream processing in Python, using the state and timers of ``transformWithStateInPandas``.

Spark iterates over the processor's input row by row, and the pandas conversion rounds large
integers and cannot represent extreme dates. Each key's input and output rows are therefore
serialized as Arrow batches. Callbacks see naive UTC datetimes, regardless of the session time zone.

Spark adds milliseconds of overhead per key and timer. ``process_key_groups`` amortizes that cost
over a group of keys, so prefer it for high-cardinality keys.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import StructType

from clicktide.functions.arrow_rows import (
    ROWS_PER_BATCH,
    iter_named_rows,
    python_values,
    to_record_batches,
)
from clicktide.functions.times import MICROSECOND, MILLISECOND, ZERO_DURATION
from clicktide.operators.aggregates import combine_batch
from clicktide.session import task_count
from clicktide.storage import SharedPath
from clicktide.streaming.event_time import (
    SHIFTED_TIME_COLUMN,
    EVENT_TIME_OFFSET,
    EventTime,
)
from clicktide.streaming.group_state import (
    KeyedValueState,
    MemberContext,
    StateKind,
    TimerQueue,
)
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.key_coding import KeyCodec
from clicktide.streaming.sorting import Batches, BatchSorter
from clicktide.streaming.state import (
    MAX_PENDING_WRITES,
    MapStateDescriptor,
    ListStateDescriptor,
    ValueStateDescriptor,
)

EVENT_TIME = "EventTime"
WALL_CLOCK = "ProcessingTime"
NO_CLOCK = "None"

KEY_GROUPS = 128
# Key groups are hash-partitioned, so each task needs several to balance the load.
GROUPS_PER_TASK = 8
# Columns added to the rows of a key group: the encoded key and that key's state slot.
MEMBER, SLOT = "_member", "_slot"
# Bytes a task buffers before serializing rows by key, to amortize the per-batch header.
PACK_BYTES = 8 << 20

_EPOCH = datetime(1970, 1, 1)
_PACKED_SCHEMA = "key string, rows binary"

Results = Iterable[tuple] | None
Combiner = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class Timed:
    """A stream and the time mode of its timers; see ``with_event_time``, ``with_processing_time``.

    The optional ``combiner`` pre-aggregates rows before keyed processing; see ``combine_map_side``.
    """

    rows: DataFrame
    mode: str = NO_CLOCK
    lead: timedelta = ZERO_DURATION
    combiner: Combiner | None = None

    @classmethod
    def of(cls, stream: "DataFrame | Timed") -> "Timed":
        return stream if isinstance(stream, cls) else cls(stream)

    def transform(self, func: Callable[..., DataFrame], *args) -> "Timed":
        """Apply a transformation, such as a pre-aggregation, while keeping the time mode."""
        return replace(self, rows=func(self.rows, *args))


def with_event_time(
    stream: DataFrame, ts: str, time: EventTime, feed_filters: Sequence[Column] = ()
) -> Timed:
    """Drive timers by Spark's watermark on ``ts``. Drops null timestamps but keeps late rows.

    If the stream merges several feeds, identified by ``feed_filters``, the slowest sets the
    watermark. After a restart, the watermark only advances once every feed has delivered a row.
    """
    feeds = [stream.where(condition) for condition in feed_filters] or [stream]
    # With the watermark column dropped, Spark still advances timers but does not drop late rows.
    watermarked = (
        time.with_clock(feed, ts).drop(SHIFTED_TIME_COLUMN) for feed in feeds
    )
    return Timed(reduce(DataFrame.union, watermarked), EVENT_TIME, EVENT_TIME_OFFSET)


def with_processing_time(stream: DataFrame, ts: str) -> Timed:
    """Drive timers by processing time, and set ``ts`` to the micro-batch timestamp.

    A restarted query runs no batch until a source has new data, so a heartbeat source provides
    some on every trigger. Pass the job through ``with_heartbeat_pacing``.
    """
    reader = stream.sparkSession.readStream
    heartbeats = reader.load(format="rate-micro-batch", rowsPerBatch=1, numPartitions=1)
    combined = stream.unionByName(
        heartbeats.where("value < 0").select(), allowMissingColumns=True
    )
    return Timed(combined.withColumn(ts, F.current_timestamp()), WALL_CLOCK)


def with_heartbeat_pacing(job: StreamJob) -> StreamJob:
    """Disable no-data micro-batches so that a processing-time job can stop once caught up."""
    return job.with_settings(
        {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    )


def combine_map_side(
    stream: DataFrame | Timed,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
    order: Sequence[str] = (),
) -> Timed:
    """Pre-aggregate each Arrow batch to one row per key: the keys and the aggregated columns.

    Unlike a streaming aggregation, this needs neither a shuffle nor state. It runs in the
    serialization step, because a separate step would need another Python worker per task.
    See ``combine_batch`` for the meaning of ``aggregations`` and ``order``.
    """
    projected = Timed.of(stream).transform(DataFrame.select, *keys, *aggregations)
    return replace(projected, combiner=partial(combine_batch, aggregations, order))


class KeyContext:
    """Context for the current key: its named ``state``, its timers and the current time ``now``."""

    def __init__(self, processor: "_Processor", encoded_key: str, now: datetime):
        self.state, self.now = processor.state, now
        self._processor = processor
        self._encoded_key = encoded_key
        self._timers: dict[int, bool] = {}

    @property
    def key(self) -> tuple:
        return self._processor.coding.values(self._encoded_key)

    def set_timer(self, expiry: datetime) -> None:
        """Schedule an ``on_timer`` call at ``expiry``, rounded up to a millisecond.

        Timers with the same key and time are deduplicated.
        """
        self._change_timer(expiry, True)

    def cancel_timer(self, expiry: datetime) -> None:
        self._change_timer(expiry, False)

    def save(self) -> None:
        handle = self._processor.handle
        for millis, is_set in self._timers.items():
            (handle.registerTimer if is_set else handle.deleteTimer)(millis)
        self._timers.clear()
        for state in vars(self.state).values():
            state.save()

    def _change_timer(self, expiry: datetime, is_set: bool) -> None:
        self._timers[-((_EPOCH - expiry - self._processor.lead) // MILLISECOND)] = (
            is_set
        )
        if len(self._timers) == MAX_PENDING_WRITES:
            self.save()


@dataclass(frozen=True)
class KeyedLogic:
    """Per-key callbacks: ``on_batches`` receives new Arrow batches, ``on_timer`` an expiry time.

    Both may emit tuples matching ``schema`` and use the ``state`` declared here. Within a
    micro-batch, rows are processed first, in no particular order, then timers fire in time order.
    """

    on_batches: Callable[[Batches, KeyContext], Results]
    schema: str | StructType
    on_timer: Callable[[datetime, KeyContext], Results] | None = None
    state: Mapping[
        str, ValueStateDescriptor | ListStateDescriptor | MapStateDescriptor
    ] = field(default_factory=dict)


@dataclass(frozen=True)
class RowLogic:
    """Per-key callbacks: ``on_rows`` receives rows as named tuples, ``on_timer`` an expiry time.

    Both may emit tuples matching ``schema`` and use the ``state`` declared here. Within a
    micro-batch, a key's rows may span several consecutive calls and precede its timers, which fire
    in time order. Timers cannot be cancelled; check the state in ``on_timer`` instead.
    """

    on_rows: Callable[[Iterator[tuple], MemberContext], Results]
    schema: str | StructType
    on_timer: Callable[[datetime, MemberContext], Results] | None = None
    state: Mapping[str, StateKind] = field(default_factory=dict)


def for_each_row(
    rule: Callable[[tuple, KeyContext], Results],
) -> Callable[[Batches, KeyContext], Results]:
    """Return an ``on_batches`` callback that calls ``rule`` with each row as a named tuple."""

    def on_batches(batches: Batches, context: KeyContext) -> Iterator[tuple]:
        for row in iter_named_rows(batches):
            yield from rule(row, context) or ()

    return on_batches


def process_keyed(
    stream: DataFrame | Timed,
    keys: Sequence[str],
    logic: KeyedLogic,
    split_by: Column | None = None,
) -> DataFrame:
    """Run ``logic`` per key and return the key and result columns. Timers need a ``Timed`` stream.

    A micro-batch only reads state for the keys it contains, and streams each key's rows through
    one task. ``split_by`` sub-partitions a hot key: each distinct value gets separate state and
    timers, so choose an expression whose values can be processed independently.
    """
    timed = Timed.of(stream)
    rows = timed.rows
    result_schema = (
        StructType.fromDDL(logic.schema)
        if isinstance(logic.schema, str)
        else logic.schema
    )
    codec = KeyCodec(rows, keys)
    input_schema, output_schema = (
        to_arrow_schema(schema.toNullable()) for schema in (rows.schema, result_schema)
    )
    processor = _Processor(
        logic, codec, input_schema, output_schema, timed.mode, timed.lead
    )
    unpacked_schema = StructType([*result_schema.toNullable()]).add("_key", "string")
    return (
        rows.withColumn("_key", codec.encoded(split_by))
        .mapInArrow(partial(_pack, timed.combiner), _PACKED_SCHEMA)
        .groupBy("key")
        .transformWithStateInPandas(processor, _PACKED_SCHEMA, "Append", timed.mode)
        .mapInArrow(partial(_unpack, output_schema), unpacked_schema)
        .transform(codec.decoded, "_key")
    )


def process_key_groups(
    stream: DataFrame | Timed,
    keys: Sequence[str],
    logic: RowLogic,
    split_by: Column | None = None,
    arrange: Callable[[DataFrame, KeyedLogic], KeyedLogic] = lambda rows, logic: logic,
    ordered_by: str | None = None,
    groups: int = KEY_GROUPS,
) -> DataFrame:
    """Run ``process_keyed`` on high-cardinality keys by hashing them into ``groups`` key groups.

    The group count limits parallelism and must not change when a job is resumed.
    ``arrange`` may wrap the group-level logic to sort or buffer its rows. If it delivers them
    ``ordered_by`` a time column, timers also fire between rows as that time advances, so that
    state for finished keys does not accumulate during a long micro-batch.
    """
    timed = Timed.of(stream)
    codec = KeyCodec(timed.rows, keys)

    def fire_timers(
        timers: TimerQueue, context: MemberContext, now: datetime
    ) -> Iterator[tuple]:
        for expiry, member in timers.take(now):
            context.member, context.now = member, now
            for result in logic.on_timer(expiry, context) or ():
                yield member, *result

    def process_rows(
        batches: Iterable[pa.RecordBatch], context: MemberContext
    ) -> Iterator[tuple]:
        # The sort is stable, so row order is preserved within each key.
        sorted_batches = (batch.sort_by(SLOT) for batch in batches)
        for member, rows in groupby(iter_group_rows(sorted_batches), itemgetter(0)):
            context.member = member
            for result in logic.on_rows(map(itemgetter(1), rows), context) or ():
                yield member, *result

    def process_group(
        batches: Iterable[pa.RecordBatch], group_context: KeyContext
    ) -> Iterator[tuple]:
        timers = logic.on_timer and TimerQueue(group_context.state.member_timers)
        context = MemberContext(
            codec, logic.state, vars(group_context.state), timers, group_context.now
        )
        if timers and ordered_by:
            for batch in filter(len, batches):
                yield from process_rows([batch], context)
                yield from fire_timers(
                    timers, context, *python_values(batch[ordered_by][-1:])
                )
        else:
            yield from process_rows(batches, context)
        if timers:
            yield from fire_timers(timers, context, group_context.now)
            if next_expiry := timers.save():
                group_context.set_timer(next_expiry)
        for state in vars(context.state).values():
            state.save()

    result_schema = (
        StructType.fromDDL(logic.schema)
        if isinstance(logic.schema, str)
        else logic.schema
    )
    schema = StructType([*StructType().add(MEMBER, "string"), *result_schema])
    descriptors = {name: kind.stored_as() for name, kind in logic.state.items()}
    descriptors |= {"member_timers": TimerQueue.stored_as()} if logic.on_timer else {}
    group_logic = KeyedLogic(
        process_group,
        schema,
        lambda _, context: process_group([], context),
        descriptors,
    )
    keyed_rows = timed.rows.withColumn(MEMBER, codec.encoded(split_by))
    keyed_rows = keyed_rows.withColumn(SLOT, F.crc32(MEMBER))
    group_id = F.pmod(F.xxhash64(MEMBER), F.lit(groups))
    results = process_keyed(
        replace(timed, rows=keyed_rows), [], arrange(keyed_rows, group_logic), group_id
    )
    return codec.decoded(results, MEMBER)


def get_or_init_group_count(spark: SparkSession, target: str) -> int:
    """Return the key group count, sized by task count once and saved as state depends on it."""
    count_file = SharedPath(spark, f"{target}/_groups.json")
    if not count_file.exists():
        count_file.write_json(max(KEY_GROUPS, GROUPS_PER_TASK * task_count(spark)))
    return count_file.read_json()


def iter_group_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, tuple]]:
    """Yield an ``(encoded_key, row)`` pair for each row of a key group."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            chunk = batch[start : start + ROWS_PER_BATCH]
            rows = iter_named_rows([chunk.drop_columns([MEMBER, SLOT])])
            yield from zip(python_values(chunk[MEMBER]), rows)


def on_sorted_rows(
    sorting: BatchSorter, rows: DataFrame, logic: KeyedLogic
) -> KeyedLogic:
    """Wrap ``logic`` so that it receives each micro-batch's ``rows`` in sorted order."""

    def on_batches(batches: Batches, context: KeyContext) -> Results:
        runs = sorting.runs(batches)
        if len(first_runs := list(islice(runs, 2))) < 2:
            return logic.on_batches(iter(first_runs), context)
        for run in chain(first_runs, runs):
            sorting.store(run, context.state.unsorted_rows)
        first_runs.clear()
        return logic.on_batches(sorting.take(context.state.unsorted_rows), context)

    state = {**logic.state, "unsorted_rows": sorting.pages(rows)}
    return replace(logic, on_batches=on_batches, state=state)


def compute_key_updates(
    stream: DataFrame | Timed,
    keys: Sequence[str],
    combine: Callable[[tuple, tuple], tuple],
) -> DataFrame:
    """Maintain one value per key by reducing tuples of the non-key columns with ``combine``.

    Each micro-batch emits its ``keys`` with the ``before`` (initially null) and ``after`` values.
    Combine map-side first, so that a hot key arrives as one row per task.
    """
    timed = Timed.of(stream)
    value_schema = timed.rows.drop(*keys).schema

    def update(rows: Iterator[tuple], context: MemberContext) -> Iterator[tuple]:
        before = after = context.state.value.get()
        for *_, value in rows:
            after = value if after is None else combine(after, value)
        context.state.value.set(after)
        yield before, after

    schema = StructType().add("before", value_schema).add("after", value_schema)
    rows = timed.rows.select(*keys, F.struct(*value_schema.names).alias("_value"))
    combiner = timed.combiner and partial(_combine_values, timed.combiner)
    logic = RowLogic(update, schema, state={"value": KeyedValueState})
    sort_by_key = partial(on_sorted_rows, BatchSorter([SLOT, MEMBER]))
    nested = replace(timed, rows=rows, combiner=combiner)
    return process_key_groups(nested, keys, logic, arrange=sort_by_key)


@dataclass
class _Processor(StatefulProcessor):
    """Adapter from ``KeyedLogic`` to Spark, which calls these methods with keyword arguments."""

    logic: KeyedLogic
    coding: KeyCodec
    given: pa.Schema
    emitted: pa.Schema
    mode: str
    lead: timedelta

    def init(self, handle: StatefulProcessorHandle) -> None:
        states = {
            name: descriptor.open(handle, name)
            for name, descriptor in self.logic.state.items()
        }
        self.handle, self.state = handle, SimpleNamespace(**states)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        payloads = (payload for pdf in rows for payload in pdf.to_numpy()[:, -1])
        batches = (
            pa.ipc.read_record_batch(payload, self.given) for payload in payloads
        )
        return self._call(self.logic.on_batches, batches, key, timerValues)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        expiry = self._time(expiredTimerInfo.getExpiryTimeInMs())
        return self._call(self.logic.on_timer, expiry, key, timerValues)

    def _call(
        self,
        rule: Callable,
        argument: Batches | datetime,
        key: tuple,
        timer_values: TimerValues,
    ) -> Iterator[pd.DataFrame]:
        if self.mode == EVENT_TIME:
            now_ms = timer_values.getCurrentWatermarkInMs()
        else:
            now_ms = timer_values.getCurrentProcessingTimeInMs()
        context = KeyContext(self, key[0], self._time(now_ms))
        for batch in to_record_batches(rule(argument, context) or (), self.emitted):
            yield pd.DataFrame(
                np.array([[key[0], batch.serialize().to_pybytes()]], object)
            )
        context.save()

    def _time(self, millis: int) -> datetime:
        since_epoch = millis * MILLISECOND - self.lead
        return _EPOCH + min(
            max(since_epoch, datetime.min - _EPOCH), datetime.max - _EPOCH
        )


def _combine_values(combiner: Combiner, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Flatten the ``_value`` struct, apply ``combiner`` and rebuild the struct."""
    keys = batch.drop_columns("_value")
    fields = batch["_value"].type.names
    columns = [*keys.columns, *batch["_value"].flatten()]
    combined = combiner(pa.record_batch(columns, [*keys.column_names, *fields]))
    values = combined.select(fields).to_struct_array()
    return combined.append_column("_value", values).select(batch.column_names)


def _coalesce_batches(batches: Batches) -> Batches:
    buffer, size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (size := size + batch.nbytes) >= PACK_BYTES:
            coalesced = pa.concat_batches(buffer)
            buffer = []
            size = 0
            yield coalesced
    if buffer:
        yield pa.concat_batches(buffer)


def _pack(combiner: Combiner | None, batches: Batches) -> Batches:
    """Convert each coalesced batch to one row per key, holding that key's serialized rows."""
    if combiner:
        batches = map(combiner, filter(len, batches))
    for batch in _coalesce_batches(batches):
        keys = batch["_key"].dictionary_encode()
        key_indices = keys.indices.to_numpy()
        sorted_rows = batch.drop_columns("_key").take(
            key_indices.argsort(kind="stable")
        )
        bounds = pairwise([0, *np.bincount(key_indices).cumsum().tolist()])
        payloads = [
            sorted_rows[start:end].serialize().to_pybytes() for start, end in bounds
        ]
        yield pa.record_batch({"key": keys.dictionary, "rows": payloads})


def _unpack(schema: pa.Schema, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        key_batches = [
            pa.ipc.read_record_batch(payload.as_buffer(), schema)
            for payload in batch["rows"]
        ]
        key_indices = np.repeat(
            np.arange(len(key_batches)), list(map(len, key_batches))
        )
        yield pa.concat_batches(key_batches).append_column(
            "_key", batch["key"].take(key_indices)
        )
