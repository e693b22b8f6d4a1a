"""Process a task's texts as byte and word arrays, in batches of bounded size."""

import ctypes
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BATCH_BYTES = 1 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ASCII_SPACE = re.compile(rb"[\t-\r ]")

TextFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    The JVM and the Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS, since Spark reuses Python workers across tasks."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def byte_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split an array into slices of at most ``max_bytes``. An oversized text gets its own slice."""
    # A fixed per-row overhead also bounds the number of empty texts in a slice.
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 64)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_long_text(texts: pa.Array, overlap_bytes: int = 0) -> Iterator[pa.Array]:
    """Split a ``byte_slices`` batch at whitespace if it is one long text, else yield it unchanged."""
    if not is_single_long_text(texts):
        yield texts
        return
    content = memoryview(texts[0].as_buffer())
    start = 0
    while boundary := _ASCII_SPACE.search(content, start + BATCH_BYTES + overlap_bytes):
        yield pa.array([content[start : boundary.start()].tobytes()], pa.string())
        start = _ASCII_SPACE.search(content, boundary.start() - overlap_bytes).start()
    yield pa.array([content[start:].tobytes()], pa.string())


def is_single_long_text(texts: pa.Array) -> bool:
    return len(texts) == 1 and texts[0].as_buffer().size > BATCH_BYTES


def map_texts(
    text: Column | str,
    func_factory: Callable[[], TextFunction],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Build a function once per task with ``func_factory`` and apply it to size-bounded batches."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for batch_slice in byte_slices(texts, max_bytes):
                yield func(texts[batch_slice])
        del func
        release_memory()

    return F.arrow_udf(map_batches, return_type)(sanitize_text(text))


def map_texts_with(
    text: Column | str, arg_col: Column, func: Callable, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each row's text and ``arg_col`` value, in size-bounded batches."""

    def map_rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, args in batches:
            for batch_slice in byte_slices(texts):
                results = map(
                    func, texts[batch_slice].to_pylist(), args[batch_slice].to_pylist()
                )
                yield pa.array(list(results), return_type)

    return F.arrow_udf(map_rows, from_arrow_type(return_type))(
        sanitize_text(text), arg_col
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given the run lengths."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def fold_case(words: pa.Array) -> pa.Array:
    """Apply NFKC normalization and convert to lowercase."""
    return pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))


@dataclass(frozen=True)
class Utf8:
    """A batch of texts stored as a contiguous UTF-8 buffer and boundary offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Utf8":
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def white_space(self) -> np.ndarray:
        """Return a mask of the bytes that belong to whitespace characters."""
        data = self.data
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        multibyte_spaces = [char.encode() for char in WHITE_SPACE if not char.isascii()]
        lead_offsets = np.flatnonzero(data >= 0xC0)
        lead_offsets = lead_offsets[
            np.isin(data[lead_offsets], [seq[0] for seq in multibyte_spaces])
        ]
        for seq in multibyte_spaces:
            match_offsets = lead_offsets
            for position, byte in enumerate(seq):
                match_offsets = match_offsets[data[match_offsets + position] == byte]
            is_space[match_offsets[:, None] + np.arange(len(seq))] = True
        return is_space

    def pieces(self, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split the buffer at ``starts`` and dictionary-encode the segments as (values, indices)."""
        offsets = pa.py_buffer(np.append(starts, len(self.data)))
        segments = pa.LargeStringArray.from_buffers(
            len(starts), offsets, pa.py_buffer(self.data)
        )
        encoded = segments.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded, whitespace-delimited words in a batch of texts.

    Word ``i`` is ``spellings[spelling[i]]`` and covers the bytes from ``starts[i]`` to ``ends[i]``.
    Text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    source: Utf8
    spellings: pa.Array
    spelling: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        source = Utf8.of(texts)
        is_word_byte = ~source.white_space()
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[source.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        untrimmed, spelling_idx = source.pieces(starts)
        spellings = pc.utf8_rtrim(untrimmed, characters=WHITE_SPACE)
        return cls(
            source,
            spellings,
            spelling_idx,
            starts,
            ends,
            starts.searchsorted(source.bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word after case and Unicode normalization."""
        folded = (
            fold_case(self.spellings)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, folded), np.uint64, len(folded)
        )
        return hashes[self.spelling]
