"""Bit-packed storage of token ids, using the minimum bit width for the vocabulary.

A file consists of a sequence of blocks, a block offset table and a trailer. A block holds whole
documents: one ``_DOCUMENT`` entry each, followed by their token ids, packed least significant bit
first. Integers are little-endian. The folder's manifest lists the files in order.
"""

import json
import zlib
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import task_files
from clicktide.llm.texts import (
    byte_slices,
    lengths_to_offsets,
    release_memory,
    sanitize_text,
)
from clicktide.llm.tokenizing import Encoder, TokenizerFile
from clicktide.storage import SharedPath

BLOCK_TEXT_BYTES = 1 << 20
FILE_BYTES = 1 << 30

_MAGIC = b"TOKPACK1"
_TRAILER = np.dtype([("blocks", "<u4"), ("bits", "u1"), ("magic", "S8")])
_DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])
_BLOCK = np.dtype(
    [("offset", "<i8"), ("documents", "<u4"), ("tokens", "<i8"), ("crc32", "<u4")]
)
# A group of this many ids is byte-aligned at any bit width.
_IDS_PER_GROUP = 8

Block = tuple[np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    eos_id: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_text_bytes: int = BLOCK_TEXT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each text, append ``eos_id``, and write to a new ``folder`` in document id order.

    A null or empty text produces only the EOS token, and a long text gets its own block. Duplicate
    rows are preserved. Rows with equal ids are ordered by a hash of the text, and null ids sort
    last. An empty input produces a folder with no tokens.
    """
    target = task_files.require_empty_folder(docs.sparkSession, folder)
    path = target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        release_memory()
        encoder = tokenizer.encoder()
        bits = max(encoder.vocabulary_size - 1, eos_id, 1).bit_length()
        blocks = _encode_blocks(
            chain([first_batch], batches), encoder, eos_id, block_text_bytes
        )
        for file_index, first_block in zip(count(), blocks):
            with task_files.new_file(path, file_index, ".tokens") as (name, stream):
                num_tokens = _write_file(
                    stream, chain([first_block], blocks), bits, file_bytes
                )
            yield pa.record_batch({"file": [name], "tokens": [num_tokens]})
        del encoder
        release_memory()

    df = docs.select(
        F.col(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    # Identical rows can be written in any order, so split skewed keys by source partition id.
    tiebreakers = {"fingerprint": F.xxhash64("text"), "origin": F.spark_partition_id()}
    sort_keys = (F.asc_nulls_last("id"), *tiebreakers)
    partitioned_df = df.withColumns(tiebreakers).repartitionByRange(*sort_keys)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).drop(*tiebreakers)
    task_files.write_manifest(
        target, sorted_df.mapInArrow(write_partition, "file string, tokens long")
    )


def read_tokens(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is an array, or a buffer of
    little-endian uint32 values if ``as_bytes`` is set. A corrupt block fails the read.
    """
    source = SharedPath(spark, folder)
    manifest = (source / task_files.MANIFEST).read_json()
    starts = lengths_to_offsets([entry["tokens"] for entry in manifest])[:-1]
    paths = pa.array(
        [f"{source.path}/{entry['file']}" for entry in manifest], pa.string()
    )
    files = spark.createDataFrame(pa.table({"file": paths, "start": starts}))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with task_files.open_file(entry["file"]) as stream:
                for documents, ids in PackedFile(stream).blocks():
                    yield _document_rows(documents, ids, start, as_bytes)
                    start += len(ids)
        release_memory()

    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
    return task_files.repartition_by_file(files).mapInArrow(read_partition, schema)


class TokenStream:
    """Random access to a folder's token ids for training data loaders. Needs no Spark session."""

    def __init__(self, folder: str):
        with task_files.open_file(f"{folder}/{task_files.MANIFEST}") as stream:
            manifest = json.loads(stream.read())
        self._paths = [f"{folder}/{entry['file']}" for entry in manifest]
        self._starts = lengths_to_offsets([entry["tokens"] for entry in manifest])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, truncated at the end of the stream."""
        chunks = [np.empty(0, np.uint32)]
        for file_index, local_start, local_stop in _overlapping_ranges(
            self._starts, start, stop
        ):
            with task_files.open_file(self._paths[file_index]) as stream:
                chunks.extend(PackedFile(stream).read(local_start, local_stop))
        return np.concatenate(chunks)


class PackedFile:
    """Reader for a single open file of bit-packed token ids."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        trailer_offset = stream.size() - _TRAILER.itemsize
        if trailer_offset < 0 or not (
            trailer := stream.read_at(_TRAILER.itemsize, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a complete file of packed tokens")
        num_blocks, self.bits, _ = np.frombuffer(trailer, _TRAILER).item()
        table_size = num_blocks * _BLOCK.itemsize
        self._table = np.frombuffer(
            stream.read_at(table_size, trailer_offset - table_size), _BLOCK
        )

    def blocks(self) -> Iterator[Block]:
        """Yield each block's document entries and token ids after verifying its checksum."""
        for offset, num_docs, num_tokens, checksum in self._table.tolist():
            header_size = num_docs * _DOCUMENT.itemsize
            content = self._stream.read_at(
                header_size + _packed_size(num_tokens, self.bits), offset
            )
            if zlib.crc32(content) != checksum:
                raise ValueError(
                    f"the block of packed tokens at byte {offset} is damaged"
                )
            ids = unpack(memoryview(content)[header_size:], self.bits)[:num_tokens]
            yield np.frombuffer(content, _DOCUMENT, num_docs), ids

    def read(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """Yield the ids in ``[start, stop)``, one array per block, reading only required bytes."""
        for block_index, local_start, local_stop in _overlapping_ranges(
            lengths_to_offsets(self._table["tokens"]), start, stop
        ):
            offset, num_docs, _, _ = self._table[block_index].tolist()
            aligned_start = local_start - local_start % _IDS_PER_GROUP
            read_offset = (
                offset
                + num_docs * _DOCUMENT.itemsize
                + _packed_size(aligned_start, self.bits)
            )
            content = self._stream.read_at(
                _packed_size(local_stop - aligned_start, self.bits), read_offset
            )
            yield unpack(content, self.bits)[
                local_start - aligned_start : local_stop - aligned_start
            ]


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into ``bits`` bits, zero-padding the last group of eight."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((len(groups), bits), np.uint8)
    for slot, (byte_indices, shift) in enumerate(_bit_positions(bits)):
        shifted = groups[:, slot].astype(np.uint64) << shift
        for i, byte_index in enumerate(byte_indices):
            packed[:, byte_index] |= (shifted >> 8 * i).astype(np.uint8)
    return packed.tobytes()


def unpack(content: bytes | memoryview, bits: int) -> np.ndarray:
    """Decode the output of ``pack``, including the zero padding in the last group."""
    packed = np.frombuffer(content, np.uint8).reshape(-1, bits)
    groups = np.empty((len(packed), _IDS_PER_GROUP), np.uint32)
    for slot, (byte_indices, shift) in enumerate(_bit_positions(bits)):
        parts = (
            packed[:, byte_index].astype(np.uint64) << 8 * i
            for i, byte_index in enumerate(byte_indices)
        )
        groups[:, slot] = (sum(parts) >> shift) & ((1 << bits) - 1)
    return groups.reshape(-1)


def _bit_positions(bits: int) -> Iterator[tuple[range, int]]:
    """Yield the byte range of each id in a group and its bit offset within the first byte."""
    for first_bit in range(0, _IDS_PER_GROUP * bits, bits):
        yield range(first_bit // 8, -(-(first_bit + bits) // 8)), first_bit % 8


def _packed_size(num_tokens: int, bits: int) -> int:
    return -(-num_tokens // _IDS_PER_GROUP) * bits


def _overlapping_ranges(
    offsets: np.ndarray, start: int, stop: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the index and local range of each ``offsets`` segment overlapping ``[start, stop)``."""
    if start < 0:
        raise IndexError("positions start at 0")
    for index in range(int(offsets.searchsorted(start, "right")) - 1, len(offsets) - 1):
        low, high = offsets[index : index + 2].tolist()
        if max(start, low) >= stop:
            return
        yield index, max(start, low) - low, min(stop, high) - low


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, text_bytes: int
) -> Iterator[Block]:
    for batch in batches:
        for row_slice in byte_slices(batch["text"], text_bytes):
            ids, lengths = encoder.ids(batch["text"][row_slice])
            documents = np.empty(len(lengths), _DOCUMENT)
            documents["id"] = batch["id"][row_slice].fill_null(0).to_numpy()
            documents["has_id"] = (
                batch["id"][row_slice].is_valid().to_numpy(zero_copy_only=False)
            )
            documents["tokens"] = lengths + 1
            yield documents, np.insert(ids, np.cumsum(lengths), eos_id)


def _write_file(
    stream: pa.NativeFile, blocks: Iterator[Block], bits: int, file_bytes: int
) -> int:
    """Write blocks until the file reaches ``file_bytes``, and return its token count."""
    entries = []
    for documents, ids in blocks:
        content = documents.tobytes() + pack(ids, bits)
        entries.append((stream.tell(), len(documents), len(ids), zlib.crc32(content)))
        stream.write(content)
        if stream.tell() >= file_bytes:
            break
    table = np.array(entries, _BLOCK)
    stream.write(
        table.tobytes() + np.array((len(table), bits, _MAGIC), _TRAILER).tobytes()
    )
    return int(table["tokens"].sum())


def _document_rows(
    documents: np.ndarray, ids: np.ndarray, start: int, as_bytes: bool
) -> pa.RecordBatch:
    token_offsets = lengths_to_offsets(documents["tokens"])
    if as_bytes:
        byte_offsets = pa.array(4 * token_offsets, pa.int32()).buffers()[1]
        buffers = [None, byte_offsets, pa.py_buffer(ids.astype("<u4", copy=False))]
        values = pa.Array.from_buffers(pa.binary(), len(documents), buffers)
    else:
        values = pa.ListArray.from_arrays(token_offsets, pa.array(ids, pa.int32()))
    columns = {
        "doc_id": pa.array(documents["id"].copy(), mask=~documents["has_id"]),
        "start": start + token_offsets[:-1],
        "n_tokens": np.diff(token_offsets),
        "ids": values,
    }
    return pa.record_batch(columns)
