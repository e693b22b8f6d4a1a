"""Conversion between Arrow batches and named tuples. Timestamps are naive datetimes in UTC."""

from collections import namedtuple
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, islice

import pyarrow as pa

ROWS_PER_BATCH = 10_000

_row_types: dict[tuple[str, ...], type] = {}


def iter_named_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over the rows of ``batches`` as named tuples. Structs also become named tuples.

    Python objects use far more memory than Arrow arrays, so large batches are converted in chunks.
    """
    chunks = (
        batch[start : start + ROWS_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
    )
    return chain.from_iterable(
        _rows(chunk.schema.names, chunk.columns) for chunk in chunks
    )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples matching ``schema`` to record batches of at most ``ROWS_PER_BATCH`` rows."""
    for chunk in batched(rows, ROWS_PER_BATCH):
        columns = zip(zip(*chunk, strict=True), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(column, dtype) for column, dtype in columns], schema=schema
        )


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path where it is lossless."""
    if column.null_count == len(column):
        return [None] * len(column)
    dtype = column.type
    if (
        pa.types.is_string(dtype)
        or pa.types.is_timestamp(dtype)
        or pa.types.is_binary(dtype)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_struct(dtype):
        return _restore_nulls(column, _rows(dtype.names, column.flatten()))
    if pa.types.is_list(dtype):
        items = iter(python_values(column.flatten()))
        lengths = column.value_lengths().to_pylist()
        return _restore_nulls(
            column, (list(islice(items, length or 0)) for length in lengths)
        )
    is_number = (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_boolean(dtype)
    )
    if is_number and not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _rows(names: Sequence[str], columns: Sequence[pa.Array]) -> Iterator[tuple]:
    if (names := tuple(names)) not in _row_types:
        _row_types[names] = namedtuple("Row", names, rename=True)
    return map(_row_types[names]._make, zip(*map(python_values, columns)))


def _restore_nulls(column: pa.Array, values: Iterable) -> list:
    if not column.null_count:
        return list(values)
    return [
        value if valid else None
        for value, valid in zip(values, column.is_valid().to_pylist())
    ]
