"""Test work and memory bounds for paged state, timers and sorted runs on synthetic data."""

import random
import tracemalloc
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest

from clicktide.functions.arrow_rows import iter_named_rows
from clicktide.functions.times import SECOND
from clicktide.streaming import group_state
from clicktide.streaming.group_state import KeyedListState, KeyedMapState, TimerQueue
from clicktide.streaming.jobs import append_to_files
from clicktide.streaming.sorting import BatchSorter
from clicktide.streaming.state import StoredMap
from tests.streaming.test_keyed import _InMemoryMapState
from tests.support import collect_tuples

EPOCH = datetime(1970, 1, 1)


def _stored():
    return StoredMap(_InMemoryMapState(), 1)


@pytest.mark.parametrize("max_held", [5, 1000])
def test_map_state_with_shared_pages_behaves_like_dict(monkeypatch, max_held):
    monkeypatch.setattr(group_state, "PAGE_ENTRIES", 4)
    monkeypatch.setattr(KeyedMapState, "max_held", max_held)
    rng, context = random.Random(3), SimpleNamespace()
    map_state = KeyedMapState(_stored(), context)
    expected_by_key = {key: {} for key in "abcde"}
    for step in range(3000):
        context.member, map_key = rng.choice("aaaabcde"), rng.choice([None, *range(40)])
        expected = expected_by_key[context.member]
        if rng.random() < 0.3:
            assert map_state.pop(map_key, None) == expected.pop(map_key, None)
        else:
            map_state[map_key] = expected[map_key] = step
        if step % 50 == 0:
            assert dict(map_state) == expected
    map_state.clear()
    assert not map_state


def test_list_state_is_isolated_per_key():
    context = SimpleNamespace()
    list_state = KeyedListState(_stored(), context)
    for context.member, item in [("a", 1), ("b", 2), ("a", None)]:
        list_state.append(item)
        list_state.save()
    assert list(list_state) == [1, None]
    list_state.replace([3])
    assert list(list_state) == [3]
    context.member = "b"
    assert list(list_state) == [2]


def test_timers_fire_once_and_in_order_across_pages(monkeypatch):
    monkeypatch.setattr(group_state, "TIMERS_PER_PAGE", 3)
    monkeypatch.setattr(group_state, "MAX_UNSENT_TIMERS", 20)
    rng, store = random.Random(4), _stored()
    scheduled = [
        (EPOCH + rng.randrange(50) * SECOND, rng.choice("abcde")) for _ in range(510)
    ]
    timers = TimerQueue(store)
    now = EPOCH + 20 * SECOND
    for timer in scheduled:
        timers.add(*timer)
    assert list(timers.take(now)) == sorted(
        {timer for timer in scheduled if timer[0] <= now}
    )
    assert timers.save() == now + SECOND
    pending = sorted({timer for timer in scheduled if timer[0] > now})
    assert list(TimerQueue(store).take(datetime.max)) == pending and not store


def test_large_arrow_batch_is_converted_to_python_in_chunks():
    batch = pa.record_batch({"n": range(500_000)})
    next(iter_named_rows([batch[:1]]))
    tracemalloc.start()
    try:
        assert sum(row.n for row in iter_named_rows([batch])) == sum(range(500_000))
        assert tracemalloc.get_traced_memory()[1] < 4 << 20
    finally:
        tracemalloc.stop()


def test_arrow_batches_of_wide_rows_are_bounded_in_bytes(inbox, target):
    def count_rows(batches):
        return (pa.record_batch({"cnt": [len(batch)]}) for batch in batches)

    source = inbox("content binary")
    job = append_to_files(source.stream.mapInArrow(count_rows, "cnt long"), target)
    source.feed(job, [(bytes(1 << 20),)] * 20)
    batch_sizes = [size for (size,) in collect_tuples(job.read())]
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 5


def test_sorted_runs_of_wide_rows_are_bounded_in_bytes():
    batches = (
        pa.record_batch({"n": [-n], "content": [bytes(1 << 20)]}) for n in range(60)
    )
    runs = [run["n"].to_pylist() for run in BatchSorter(["n"]).runs(batches)]
    assert sum(map(len, runs)) == 60
    assert all(len(run) <= 16 and run == sorted(run) for run in runs)


def test_merging_many_runs_has_bounded_sort_overhead(monkeypatch):
    sorter = BatchSorter(["n"], page_rows=10)
    pages = _stored()
    merge_input_sizes = []
    for start in range(40):
        sorter.store(pa.record_batch({"n": range(start, 8000, 40)}), pages)
    original_merge = sorter._merged

    def merge_spy(batches):
        merge_input_sizes.extend(map(len, batches))
        return original_merge(batches)

    monkeypatch.setattr(sorter, "_merged", merge_spy)
    assert [row.n for row in iter_named_rows(sorter.take(pages))] == list(range(8000))
    assert sum(merge_input_sizes) < 3 * 8000
