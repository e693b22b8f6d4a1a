"""State and timers for keys that are grouped to batch access to Spark's state store.

Each state store request is a JVM round trip, which costs far more than processing a key with few
rows. Keys in a group therefore share bounded-size pages in the group's map state.
``KeyedValueState``, ``KeyedListState`` and ``KeyedMapState`` declare this state and scope access
to the current key.

Values are pickled, and None means absent. A value that is mutated in place must be set again.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, MutableMapping
from datetime import datetime
from heapq import heappop, heappush
from itertools import batched
from types import SimpleNamespace
from typing import Any
from uuid import uuid4
from zlib import crc32

from pyspark import cloudpickle

from clicktide.streaming.key_coding import KeyCodec
from clicktide.streaming.state import MapStateDescriptor, StoredMap

PAGE_ENTRIES = 1_000
PAGE_BYTES = 128 << 10
MAX_CACHED_BYTES = 64 << 20
TIMERS_PER_PAGE = 5_000
MAX_UNSENT_TIMERS = 100_000

# A page number is a prefix of its entries' hash slots: one bit, plus two more for each split.
_SLOT_BITS, _ITEM_BITS, _SPLIT_BITS = 60, 28, 2
_SHIFTS = range(_SLOT_BITS, -1, -_SPLIT_BITS)
_SPLIT = "split"


class PagedStore:
    """Values indexed by key and item. Pages load on demand and only dirty ones are written back."""

    def __init__(self, stored: StoredMap, max_cached_entries: int):
        self._stored = stored
        self._max_held = max_cached_entries
        self._held: dict[int, dict | str] = {}
        self._changed: set[int] = set()
        self._entries = self._bytes = 0

    def get(self, member: str, item: Any = None) -> Any:
        return self._page_of(_slot(member, item))[1].get((member, item))

    def set(self, member: str, item: Any, value: Any) -> None:
        number, page = self._page_of(_slot(member, item))
        if value is not None:
            self._entries += (member, item) not in page
            page[member, item] = value
            self._changed.add(number)
        elif page.pop((member, item), None) is not None:
            self._entries -= 1
            self._changed.add(number)

    def items_of(self, member: str) -> Iterator:
        self.save()
        slot = _slot(member, None)
        stack = [(1, _SLOT_BITS)]
        while stack:
            number, shift = stack.pop()
            page, shift = self._read(number), shift - _SPLIT_BITS
            if page != _SPLIT:
                yield from (item for owner, item in page if owner == member)
            elif shift >= _ITEM_BITS:
                stack.append((slot >> shift, shift))
            else:
                stack += (
                    (number << _SPLIT_BITS | n, shift) for n in range(1 << _SPLIT_BITS)
                )

    def save(self) -> None:
        for number in self._changed:
            self._write(number, self._held[number])
        self._held, self._changed, self._entries, self._bytes = {}, set(), 0, 0

    def _page_of(self, slot: int) -> tuple[int, dict]:
        if self._entries > self._max_held or self._bytes > MAX_CACHED_BYTES:
            self.save()
        for shift in _SHIFTS:
            if (page := self._held.get(number := slot >> shift)) is None:
                page = self._held[number] = self._read(number)
                self._entries += 0 if page == _SPLIT else len(page)
            if type(page) is dict:
                break
        return number, page

    def _read(self, number: int) -> dict | str:
        payload = self._stored.get(number, b"")
        self._bytes += len(payload)
        return pickle.loads(payload) if payload else {}

    def _write(self, number: int, page: dict) -> None:
        shift = _SLOT_BITS + 1 - number.bit_length() - _SPLIT_BITS
        can_split = shift >= 0 and len(page) > 1
        if len(page) <= PAGE_ENTRIES or not can_split:
            payload = cloudpickle.dumps(page) if page else None
            if not can_split or len(payload) <= PAGE_BYTES:
                self._stored[number] = payload
                return
        child_pages = defaultdict(dict)
        for entry, value in page.items():
            child_pages[_slot(*entry) >> shift][entry] = value
        self._stored[number] = pickle.dumps(_SPLIT)
        for child in child_pages.items():
            self._write(*child)


class _PagedState:
    max_held = 100_000

    def __init__(self, stored: StoredMap, context: "MemberContext"):
        self._pages = PagedStore(stored, self.max_held)
        self._context = context

    @staticmethod
    def stored_as() -> MapStateDescriptor:
        return MapStateDescriptor("long", "binary", max_remembered=1)

    def save(self) -> None:
        self._pages.save()


class KeyedValueState(_PagedState):
    """One value per key. Setting it to None removes it."""

    def get(self, default: Any = None) -> Any:
        value = self._pages.get(self._context.member)
        return default if value is None else value

    def set(self, value: Any) -> None:
        self._pages.set(self._context.member, None, value)


class KeyedListState(_PagedState):
    """A list per key. Appending does not load the whole list, and iteration is lazy."""

    def append(self, item: Any) -> None:
        length = len(self)
        self._pages.set(self._context.member, length, (item,))
        self._pages.set(self._context.member, None, length + 1)

    def replace(self, items: Iterable = ()) -> None:
        """Replace the list's contents with ``items``, or clear it if none are given."""
        items = list(items)
        for index in range(len(self)):
            self._pages.set(self._context.member, index, None)
        self._pages.set(self._context.member, None, None)
        for item in items:
            self.append(item)

    def __iter__(self) -> Iterator:
        return (
            self._pages.get(self._context.member, index)[0]
            for index in range(len(self))
        )

    def __len__(self) -> int:
        return self._pages.get(self._context.member) or 0


class KeyedMapState(_PagedState, MutableMapping):
    """A map per key. Map keys must share one type: string, number, time or a tuple of these."""

    max_held = 1_000_000

    def get(self, item: Any, default: Any = None) -> Any:
        value = self._pages.get(self._context.member, item)
        return default if value is None else value

    def __getitem__(self, item: Any) -> Any:
        if (value := self.get(item)) is None:
            raise KeyError(item)
        return value

    def __setitem__(self, item: Any, value: Any) -> None:
        self._pages.set(self._context.member, item, value)

    def __delitem__(self, item: Any) -> None:
        self[item] = None

    def __iter__(self) -> Iterator:
        return self._pages.items_of(self._context.member)

    def __len__(self) -> int:
        """Count entries with a full scan. If needed often, track this in a ``KeyedValueState``."""
        return sum(1 for _ in self)

    def clear(self) -> None:
        for item in self:
            del self[item]


class KeyedBytesState:
    """Bytes stored in a separate entry per key, for values that may be too large to share a page."""

    def __init__(self, stored: StoredMap, context: "MemberContext"):
        self._stored, self._context = stored, context

    @staticmethod
    def stored_as() -> MapStateDescriptor:
        return MapStateDescriptor("string", "binary", max_remembered=1)

    def get(self, default: bytes | None = None) -> bytes | None:
        return self._stored.get(self._context.member, default)

    def set(self, value: bytes | None) -> None:
        self._stored[self._context.member] = value

    def save(self) -> None:
        self._stored.save()


class TimerQueue:
    """A priority queue of (timestamp, key) timers, stored in sorted pages loaded only when due."""

    def __init__(self, stored: StoredMap):
        self._stored = stored
        self._pages = sorted(map(tuple, iter(stored)))
        self._held: list[tuple[datetime, str]] = []
        self._unsent = 0

    @staticmethod
    def stored_as() -> MapStateDescriptor:
        return MapStateDescriptor(
            "at timestamp, page string", "binary", max_remembered=1
        )

    def add(self, timestamp: datetime, member: str) -> None:
        heappush(self._held, (timestamp, member))
        self._unsent += 1
        if self._unsent >= MAX_UNSENT_TIMERS:
            self.save()

    def take(self, now: datetime) -> Iterator[tuple[datetime, str]]:
        """Pop the timers due by ``now`` in order, including any added during iteration."""
        heap, pages = self._held, self._pages
        while True:
            while pages and pages[0][0] <= (min(heap[0][0], now) if heap else now):
                for timer in pickle.loads(self._stored.pop(heappop(pages))):
                    heappush(heap, timer)
            if not heap or heap[0][0] > now:
                return
            timer = heappop(heap)
            while heap and heap[0] == timer:
                heappop(heap)
            yield timer

    def save(self) -> datetime | None:
        """Flush buffered timers to the state store and return the earliest due time, if any."""
        for timers in batched(sorted(set(self._held)), TIMERS_PER_PAGE):
            heappush(self._pages, page_key := (timers[0][0], uuid4().hex))
            self._stored[page_key] = pickle.dumps(timers)
        self._held.clear()
        self._unsent = 0
        return self._pages[0][0] if self._pages else None


StateKind = type[KeyedValueState | KeyedListState | KeyedMapState | KeyedBytesState]


class MemberContext:
    """Context for the current key: its named ``state``, its timers and the current time ``now``."""

    def __init__(
        self,
        codec: KeyCodec,
        state_kinds: Mapping[str, StateKind],
        stored: Mapping[str, StoredMap],
        timers: TimerQueue | None,
        now: datetime,
    ):
        states = {name: kind(stored[name], self) for name, kind in state_kinds.items()}
        self.state = SimpleNamespace(**states)
        self.now = now
        self.member = ""
        self._coding, self._timers = codec, timers

    @property
    def key(self) -> tuple:
        return self._coding.values(self.member)

    def set_timer(self, timestamp: datetime) -> None:
        """Schedule ``on_timer`` for ``timestamp``. Timers are deduplicated by key and timestamp."""
        if self._timers is None:
            raise ValueError("timers need logic with an on_timer")
        self._timers.add(timestamp, self.member)


def _slot(member: str, item: Any) -> int:
    """Return a hash that is stable across processes and colocates the entries of a key."""
    slot = 1 << _SLOT_BITS | crc32(member.encode()) << _ITEM_BITS
    return (
        slot
        if item is None
        else slot | crc32(_serialize_key(item).encode()) >> 32 - _ITEM_BITS
    )


def _serialize_key(item: Any) -> str:
    return (
        ",".join(map(_serialize_key, item)) if isinstance(item, tuple) else ascii(item)
    )
