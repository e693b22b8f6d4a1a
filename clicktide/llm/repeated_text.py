"""Deduplicate lines, paragraphs and passages across a corpus.

The unit of deduplication is a line or a paragraph. Units are normalised, hashed and grouped by
digest across the whole corpus, and only the first occurrence is kept.

A passage pasted into the middle of a line changes that line's hash, so word n-grams can be units
too. Their start positions are selected by winnowing (Schleimer et al., 2003), depend only on nearby
words, and are the same in every copy of a sufficiently long passage. Matched spans are then
extended word by word to the exact passage boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.lookups import (
    look_up,
    bloom_prefilter,
    materialize_for_shuffle,
    unused_column_name,
)
from clicktide.llm.passage_edges import extend_span, with_context_words
from clicktide.llm.texts import (
    Words,
    split_long_text,
    map_texts,
    map_texts_with,
    splitmix64_mix,
)
from clicktide.operators.routing import split_rows
from clicktide.operators.sessions import connected_span_id
from clicktide.storage import materialize

_WORDS_AT_ONCE = 1 << 18
_LINE_BREAKS = {"line": 1, "paragraph": 2}
_UNITS_TYPE = "array<struct<high: long, low: long, start: int, end: int, words: int>>"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "kept_in": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class UnitConfig:
    """Deduplication unit settings. Matching ignores case, Unicode form and whitespace between words.

    ``kind`` is "line" or "paragraph". If ``passage_words`` is set, every duplicate passage of that
    many words is removed at any position, for as far as it matches its first occurrence. Adjacent
    duplicate units merge into one span. All spans are removed by default; raise ``min_words`` to
    keep shorter ones.
    """

    kind: str = "line"
    passage_words: int | None = None
    min_words: int = 1

    def __post_init__(self):
        if self.kind not in _LINE_BREAKS:
            raise ValueError(f"a unit is one of {', '.join(_LINE_BREAKS)}")
        if self.passage_words is not None and self.passage_words < 4:
            raise ValueError("a passage has at least four words")

    @property
    def run_words(self) -> int | None:
        """The length of the hashed n-grams. Every passage contains at least one."""
        return self.passage_words and self.passage_words // 2 + 1


def remove_repeated_text(
    docs: DataFrame,
    config: UnitConfig = UnitConfig(),
    *,
    rank_by: Sequence[Column | str] = (),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate occurrences from ``text`` and list their spans in a new ``removed`` column.

    Occurrences are ordered by ``rank_by``, id, text hash and position, with nulls last. Each span
    has a ``start`` and an exclusive ``end`` in code points of the original text, and ``kept_in``,
    the id of the document that retains its first unit. Null, empty and blank texts are unchanged.
    Duplicate rows count as one document and get the same result, unaffected by unrelated
    documents. Very long texts are hashed in chunks, retaining 20 bytes per word. The output has
    one row per input row, so empty input yields empty output.
    """
    rank_cols = [
        F.col(column) if isinstance(column, str) else column for column in rank_by
    ]
    sort_keys = [
        key
        for column in [*rank_cols, F.col(doc_id)]
        for key in (column.isNull(), column)
    ]
    doc_key = F.struct(
        *(key.alias(f"rank_{index}") for index, key in enumerate(sort_keys[:-1])),
        F.col(doc_id).cast("long").alias("id"),
        F.xxhash64(text).alias("fingerprint"),
    )
    hashed_units = map_texts(
        text, lambda: lambda texts: _hash_units(texts, config), _UNITS_TYPE
    )
    hashed_docs = materialize(
        docs.select(doc_key.alias("document"), hashed_units.alias("units"))
    )
    occurrences = hashed_docs.select("document", F.inline("units"))
    merged_spans = _merge_overlapping_units(
        _find_duplicate_occurrences(occurrences), config
    )
    span_fields = ["start", "end", F.col("head.document.id").alias("kept_in")]
    if config.passage_words:
        core_spans, other_spans = split_rows(
            materialize(merged_spans), F.col("is_core")
        )
        texts = docs.select(doc_key, F.col(text)).toDF("document", "text")
        spans_with_context = with_context_words(
            core_spans, texts, config.passage_words - config.run_words
        )
        merged_spans = spans_with_context.unionByName(
            other_spans, allowMissingColumns=True
        )
        span_fields += ["is_start", "beside"]
    doc_spans = merged_spans.groupBy("document").agg(
        F.collect_list(F.struct(*span_fields)).alias("spans")
    )

    joined, match_col = look_up(docs, doc_spans, may_broadcast=False, document=doc_key)
    has_spans = F.col(match_col).isNotNull()
    result_col = unused_column_name(joined, "cut")
    remove_spans = partial(_cut, min_words=config.min_words)
    sorted_spans = F.sort_array(F.col(match_col)["spans"])
    result = map_texts_with(
        F.when(has_spans, F.col(text)), sorted_spans, remove_spans, _RESULT_TYPE
    )
    output_cols = {
        text: F.when(has_spans, F.col(result_col)["text"]).otherwise(F.col(text)),
        "removed": F.col(result_col)["removed"],
    }
    return (
        joined.withColumn(result_col, result)
        .withColumns(output_cols)
        .drop(match_col, result_col)
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Collect each document's duplicate ``units``, with the ``first`` occurrence of each."""
    # Most units are unique, and half of the digest is enough to filter those out.
    repeated_hashes = materialize(
        occurrences.groupBy("high").count().filter("count > 1").select("high")
    )
    candidates = bloom_prefilter(occurrences, repeated_hashes, "high")
    position = F.struct("document", "start", "end")
    is_repeated = (F.count("*") > 1).alias("recurs")
    first_occurrences = candidates.groupBy("high", "low").agg(
        F.min(position).alias("first"), is_repeated
    )
    return (
        candidates.join(
            materialize_for_shuffle(first_occurrences.filter("recurs").drop("recurs")),
            ["high", "low"],
        )
        .filter(position > F.col("first"))
        .groupBy("document")
        .agg(F.collect_set(F.struct("start", "end", "words", "first")).alias("units"))
    )


def _merge_overlapping_units(duplicates: DataFrame, config: UnitConfig) -> DataFrame:
    """Merge overlapping units into spans. Units of at least ``run_words`` words form passage cores.

    ``head`` and ``tail`` are the retained occurrences of a span's first and last unit. Documents
    with too few duplicate words for any removal are filtered out.
    """
    total_words = F.aggregate(
        "units.words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    is_core = (
        F.col("words") >= config.run_words if config.passage_words else F.lit(False)
    )
    start, end = F.col("start"), F.col("end")
    return (
        duplicates.filter(
            total_words >= min(config.min_words, config.run_words or config.min_words)
        )
        .select("document", F.inline("units"))
        .withColumn("is_core", is_core)
        .withColumn("number", connected_span_id(["document", "is_core"], start, end))
        .groupBy("document", "is_core", "number")
        .agg(
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            F.min_by("first", F.struct(start, end)).alias("head"),
            F.max_by("first", F.struct(end, start)).alias("tail"),
        )
    )


class _HashedWords(NamedTuple):
    """Per-word hashes, code point offsets and line numbers, plus each text's first word index."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_HashedWords":
        chunks, char_offset, line_offset = [], 0, 0
        for words in map(Words.of, split_long_text(texts)):
            data = words.source.data
            continuations = np.flatnonzero(data & 0xC0 == 0x80)
            newlines = np.flatnonzero(data == ord("\n"))
            byte_offsets = (words.source.bounds[:-1], words.starts, words.ends)
            text_starts, starts, ends = (
                offsets - continuations.searchsorted(offsets)
                for offsets in byte_offsets
            )
            shift = char_offset - np.repeat(text_starts, words.counts)
            positions = (
                starts + shift,
                ends + shift,
                line_offset + newlines.searchsorted(words.starts),
            )
            chunks.append(
                (words.hashes(), *(position.astype(np.int32) for position in positions))
            )
            char_offset = char_offset + len(data) - len(continuations)
            line_offset = line_offset + len(newlines)
        hashes, *positions = map(np.concatenate, zip(*chunks))
        return cls(hashes, *positions, np.append(words.bounds[:-1], len(hashes)))


def _hash_units(texts: pa.Array, config: UnitConfig) -> pa.Array:
    """Return each text's units: both halves of a 128-bit digest, code point offsets and word count."""
    words = _HashedWords.of(texts)
    starts, ends = _split_at_line_breaks(words, _LINE_BREAKS[config.kind])
    if config.passage_words:
        anchors = _select_anchors(words, config)
        starts = np.append(starts, anchors)
        ends = np.append(ends, anchors + config.run_words)
    order = starts.argsort(kind="stable")
    starts, ends = starts[order], ends[order]
    view = memoryview(words.hashes)
    digests = bytearray()
    for start, end in zip(starts.tolist(), ends.tolist()):
        digests += xxhash.xxh3_128_digest(view[start:end])
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    fields = {
        "high": high,
        "low": low,
        "start": words.starts[starts],
        "end": words.ends[ends - 1],
    }
    batch = pa.record_batch(fields | {"words": (ends - starts).astype(np.int32)})
    return pa.ListArray.from_arrays(
        starts.searchsorted(words.bounds), batch.to_struct_array()
    )


def _split_at_line_breaks(
    words: _HashedWords, min_line_breaks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word index ranges, split at text boundaries and at ``min_line_breaks`` or more newlines."""
    is_boundary = np.zeros(len(words.lines) + 1, bool)
    is_boundary[1:-1] = np.diff(words.lines) >= min_line_breaks
    is_boundary[words.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:]


def _select_anchors(words: _HashedWords, config: UnitConfig) -> np.ndarray:
    """Select n-gram start positions. Chunks overlap so every passage fits entirely within one."""
    anchors = [np.empty(0, np.int64)]
    window_size = config.passage_words - config.run_words + 1
    for chunk_start in range(0, len(words.hashes), _WORDS_AT_ONCE):
        hashes = words.hashes[
            chunk_start : chunk_start + _WORDS_AT_ONCE + config.passage_words
        ]
        bounds = (words.bounds - chunk_start).clip(0, len(hashes))
        anchors.append(
            chunk_start + _winnow(hashes, bounds, config.run_words, window_size)
        )
    return np.unique(np.concatenate(anchors))


def _winnow(
    hashes: np.ndarray, bounds: np.ndarray, length: int, window_size: int
) -> np.ndarray:
    """Return the starts of the ``length``-word n-grams with the minimum key in each sliding window."""
    keys = (
        splitmix64_mix(
            hashes
            + splitmix64_mix(np.roll(hashes, -1) + splitmix64_mix(np.roll(hashes, -2)))
        )
        | 1
    )
    in_bounds = np.arange(len(hashes)) + length <= np.repeat(
        bounds[1:], np.diff(bounds)
    )
    # A window that crosses a text boundary contains a zero key, so it selects nothing.
    window_minima = _sliding_extreme(
        np.minimum, np.pad(keys * in_bounds, window_size - 1), window_size
    )
    return np.flatnonzero(
        keys == _sliding_extreme(np.maximum, window_minima, window_size)
    )


def _sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    width = 1
    while step := min(width, window_size - width):
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def _cut(text: str, spans: list[dict] | None, min_words: int) -> dict:
    for span in spans or []:
        if span.get("beside"):
            extend_span(text, span)
    merged_spans: list[dict] = []
    for span in sorted(spans or [], key=itemgetter("start")):
        if merged_spans and not text[merged_spans[-1]["end"] : span["start"]].strip():
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
        else:
            merged_spans.append(span)
    removed_spans = [
        candidate
        for candidate in merged_spans
        if not _is_below_min_words(text, candidate, min_words)
    ]
    segments, cursor = [], 0
    for span in removed_spans:
        _extend_over_separator(text, span)
        segments.append(text[cursor : span["start"]])
        cursor = span["end"]
    return {"text": "".join(segments) + text[cursor:], "removed": removed_spans}


def _is_below_min_words(text: str, span: dict, min_words: int) -> bool:
    return len(text[span["start"] : span["end"]].split(maxsplit=min_words)) < min_words


def _extend_over_separator(text: str, span: dict) -> None:
    """Extend the span over whitespace on one side, keeping the separator with more line breaks."""
    left, right = span["start"], span["end"]
    while left and text[left - 1].isspace():
        left -= 1
    while right < len(text) and text[right].isspace():
        right += 1
    has_more_newlines_after = text.count("\n", span["end"], right) > text.count(
        "\n", left, span["start"]
    )
    if left and (right == len(text) or has_more_newlines_after):
        span["start"] = left
    else:
        span["end"] = right
