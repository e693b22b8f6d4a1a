"""External merge sort of a key's rows in bounded memory, spilling sorted pages to map state."""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clicktide.functions.arrow_rows import python_values
from clicktide.streaming.state import MapStateDescriptor, StoredMap

RUN_ROWS = 200_000
RUN_BYTES = 16 << 20
PAGE_ROWS = 5_000

Batches = Iterator[pa.RecordBatch]


class BatchSorter:
    """Sort Arrow batches by ``order``, nulls first. A position is a sort key or a prefix of one."""

    def __init__(
        self, order: Sequence[str], run_rows: int = RUN_ROWS, page_rows: int = PAGE_ROWS
    ):
        self._order = list(order)
        self._run_rows = run_rows
        self._page_rows = page_rows

    def pages(self, df: DataFrame) -> MapStateDescriptor:
        key_schema = StructType([df.schema[name] for name in self._order]).add(
            "page", "string"
        )
        return MapStateDescriptor(key_schema, "binary", max_remembered=1)

    def runs(self, batches: Batches) -> Batches:
        """Yield the input rows as sorted runs of bounded size."""
        for first_batch in batches:
            buffer = [first_batch]
            num_rows = len(first_batch)
            num_bytes = first_batch.nbytes
            while num_rows < self._run_rows and num_bytes < RUN_BYTES:
                if (batch := next(batches, None)) is None:
                    break
                buffer.append(batch)
                num_rows = num_rows + len(batch)
                num_bytes = num_bytes + batch.nbytes
            run, buffer = self._merged(buffer), []
            yield run

    def split(
        self, run: pa.RecordBatch, position: tuple
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Split a sorted run into the rows before ``position`` and the remaining rows."""
        index = bisect_left(
            range(len(run)),
            _nulls_first_key(position),
            key=lambda i: _nulls_first_key(self._at(run, i)),
        )
        return run[:index], run[index:]

    def store(self, run: pa.RecordBatch, pages: StoredMap) -> tuple:
        """Spill a sorted run to ``pages`` and return the position of its first row."""
        for start in reversed(range(0, len(run), self._page_rows)):
            position = self._at(run, start)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, run.schema) as writer:
                writer.write_batch(run[start : start + self._page_rows])
            pages[*position, uuid4().hex] = sink.getvalue().to_pybytes()
        return position

    def take(
        self,
        pages: StoredMap,
        before: tuple | None = None,
        on_next: Callable[[tuple], None] | None = None,
    ) -> Batches:
        """Pop sorted rows ``before`` a position; pass the next remaining position to ``on_next``."""
        buffer: list[pa.RecordBatch] = []
        for page_key in sorted(iter(pages), key=_nulls_first_key):
            if before and _nulls_first_key(page_key) >= _nulls_first_key(before):
                on_next(page_key)
                break
            # Leftover rows are re-sorted, so let the buffer double first, however many runs overlap.
            if buffer and sum(map(len, buffer)) >= 2 * len(buffer[0]):
                ready, *buffer = self.split(self._merged(buffer), page_key[:-1])
                yield ready
            buffer.append(pa.ipc.open_stream(pages.pop(page_key)).read_next_batch())
        if buffer and before:
            ready, remaining = self.split(self._merged(buffer), before)
            yield ready
            if len(remaining):
                on_next(self.store(remaining, pages))
        elif buffer:
            yield self._merged(buffer)

    def _merged(self, batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(batches) if len(batches) > 1 else batches[0]
        sort_keys = [(name, "ascending") for name in self._order]
        return (
            batch.sort_by(sort_keys, null_placement="at_start")
            if len(batch) > 1
            else batch
        )

    def _at(self, run: pa.RecordBatch, index: int) -> tuple:
        return tuple(
            python_values(run[name][index : index + 1])[0] for name in self._order
        )


def _nulls_first_key(position: tuple) -> list[tuple]:
    return [(value is not None, value) for value in position]
