"""Typed keyed state backed by Spark's state store.

``ValueStateDescriptor``, ``ListStateDescriptor`` and ``MapStateDescriptor`` declare state using SQL
types, such as ``long`` or ``id long, ts timestamp``. Keyed logic then uses it like a variable, a
list or a dict. Every state store request is a round trip to the JVM, so reads are cached and writes
are buffered, then flushed once the key has been processed.

Structs are written as tuples and read as rows. Timestamps are naive datetimes in UTC. A value that
is mutated in place must be set again for the change to persist.
"""

from collections.abc import Iterable, Iterator, MutableMapping
from typing import Any

from pyspark.sql.streaming import StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ListState, MapState, ValueState
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MAX_PENDING_WRITES = 10_000


class StoredValue:
    """Cached value state. Setting it to None removes it from the state store."""

    def __init__(self, state: ValueState):
        self._state = state
        self._value = None
        self._is_known = False
        self._is_changed = False

    def get(self, default: Any = None) -> Any:
        if not self._is_known:
            (self._value,), self._is_known = self._state.get() or (None,), True
        return default if self._value is None else self._value

    def set(self, value: Any) -> None:
        is_noop = self._is_known and self._value is None and value is None
        self._is_changed |= not is_noop
        self._value, self._is_known = value, True

    def save(self) -> None:
        if self._is_changed and self._value is None:
            self._state.clear()
        elif self._is_changed:
            self._state.update(_as_row(self._value))
        self._is_known = self._is_changed = False


class StoredList:
    """List state that appends without reading existing items and is iterated lazily."""

    def __init__(self, state: ListState):
        self._state, self._unsent = state, []

    def append(self, item: Any) -> None:
        self._unsent.append(_as_row(item))
        if len(self._unsent) == MAX_PENDING_WRITES:
            self.save()

    def replace(self, items: Iterable = ()) -> None:
        """Replace the list's contents with ``items``, or clear it if none are given."""
        self._unsent = list(map(_as_row, items))
        self._state.clear()

    def __iter__(self) -> Iterator:
        self.save()
        return (item for (item,) in self._state.get())

    def save(self) -> None:
        if self._unsent:
            self._state.appendList(self._unsent)
            self._unsent = []


class StoredMap(MutableMapping):
    """Map state whose entries are read and written individually. None marks an absent entry."""

    def __init__(self, state: MapState, max_remembered: int):
        self._state = state
        self._max_remembered = max_remembered
        self._known: dict = {}
        self._changed: set = set()

    def __getitem__(self, key: Any) -> Any:
        if key not in self._known:
            self._make_room()
            (self._known[key],) = self._state.getValue(_as_row(key)) or (None,)
        if self._known[key] is None:
            raise KeyError(key)
        return self._known[key]

    def __setitem__(self, key: Any, value: Any) -> None:
        if key not in self._known:
            self._make_room()
        self._known[key] = value
        self._changed.add(key)

    def __delitem__(self, key: Any) -> None:
        self[key] = None

    def __iter__(self) -> Iterator:
        self.save()
        return (key for (key,) in self._state.keys())

    def __len__(self) -> int:
        """Count entries by scanning all keys. If needed often, track the size in value state."""
        return sum(1 for _ in self)

    def __bool__(self) -> bool:
        self.save()
        return self._state.exists()

    def clear(self) -> None:
        self._known, self._changed = {}, set()
        self._state.clear()

    def save(self) -> None:
        for key in self._changed:
            if self._known[key] is None:
                self._state.removeKey(_as_row(key))
            else:
                self._state.updateValue(_as_row(key), _as_row(self._known[key]))
        self._known, self._changed = {}, set()

    def _make_room(self) -> None:
        if len(self._known) >= self._max_remembered:
            self.save()


class ValueStateDescriptor:
    """Declares a ``StoredValue``."""

    def __init__(self, kind: str | DataType):
        self._schema = _single_column_schema("value", kind)

    def open(self, handle: StatefulProcessorHandle, name: str) -> StoredValue:
        return StoredValue(handle.getValueState(name, self._schema))


class ListStateDescriptor:
    """Declares a ``StoredList``."""

    def __init__(self, kind: str | DataType):
        self._schema = _single_column_schema("item", kind)

    def open(self, handle: StatefulProcessorHandle, name: str) -> StoredList:
        return StoredList(handle.getListState(name, self._schema))


class MapStateDescriptor:
    """Declares a ``StoredMap`` that caches at most ``max_remembered`` entries per task."""

    def __init__(
        self,
        key: str | DataType,
        value: str | DataType,
        max_remembered: int = MAX_PENDING_WRITES,
    ):
        self._schemas = _single_column_schema("key", key), _single_column_schema(
            "value", value
        )
        self._max_remembered = max_remembered

    def open(self, handle: StatefulProcessorHandle, name: str) -> StoredMap:
        return StoredMap(handle.getMapState(name, *self._schemas), self._max_remembered)


def _single_column_schema(name: str, kind: str | DataType) -> StructType:
    kind = DataType.fromDDL(kind) if isinstance(kind, str) else kind
    return StructType([StructField(name, _to_ntz_type(kind))])


def _to_ntz_type(kind: DataType) -> DataType:
    """Replace timestamp types with NTZ so Spark does not apply the system time zone to them."""
    match kind:
        case TimestampType():
            return TimestampNTZType()
        case ArrayType():
            return ArrayType(_to_ntz_type(kind.elementType))
        case StructType():
            return StructType(
                [StructField(f.name, _to_ntz_type(f.dataType)) for f in kind]
            )
    return kind


def _as_row(value: Any) -> tuple:
    return (_to_plain_value(value),)


def _to_plain_value(value: Any) -> Any:
    """Convert rows and named tuples, which Spark's state client cannot copy, to plain tuples."""
    if isinstance(value, tuple):
        return tuple(map(_to_plain_value, value))
    return list(map(_to_plain_value, value)) if isinstance(value, list) else value
