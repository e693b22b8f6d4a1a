"""Find the exact word boundaries of duplicate passages.

Hashed word sequences cover only the core of a passage. The context words around that core are
fetched once from the retained occurrence, regardless of the number of duplicates. Each duplicate
span is then extended for as long as its words match that context.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.lookups import look_up, materialize_for_shuffle
from clicktide.llm.texts import map_texts_with

_NEXT_WORD = regex.compile(r"\P{White_Space}+")
_PREVIOUS_WORD = regex.compile(_NEXT_WORD.pattern, regex.REVERSE)
_EDGES = pa.list_(
    pa.struct(
        {"position": pa.int32(), "is_start": pa.bool_(), "beside": pa.list_(pa.int64())}
    )
)


def with_context_words(
    core_spans: DataFrame, texts: DataFrame, max_words: int
) -> DataFrame:
    """Return one row per core span boundary, with ``is_start`` and its context word hashes.

    ``beside`` holds up to ``max_words`` hashes. A span's ``head`` and ``tail`` give the
    ``document``, ``start`` and ``end`` of the retained occurrences of its first and last units.
    ``texts`` maps each ``document`` to its ``text``.
    """
    stack_expr = (
        "stack(2, head.document, head.start, true, tail.document, tail.`end`, false)"
    )
    boundaries = core_spans.selectExpr(
        "*", f"{stack_expr} AS (kept, position, is_start)"
    )
    boundaries_by_doc = boundaries.groupBy("kept").agg(
        F.collect_set(F.struct("position", "is_start")).alias("at")
    )

    def add_context(text: str, doc_boundaries: list[dict]) -> list[dict]:
        for boundary in doc_boundaries:
            boundary["beside"] = list(
                map(_hash, islice(_iter_context_words(text, **boundary), max_words))
            )
        return doc_boundaries

    joined, match_col = look_up(
        texts, boundaries_by_doc, may_broadcast=False, kept=F.col("document")
    )
    context_col = map_texts_with(
        "text", F.col(match_col)["at"], add_context, _EDGES
    ).alias("answers")
    join_keys = ["kept", "position", "is_start"]
    context_df = (
        joined.filter(F.isnotnull(match_col))
        .select(F.col("document").alias("kept"), context_col)
        .select("kept", F.inline("answers"))
        .distinct()
    )
    return boundaries.join(materialize_for_shuffle(context_df), join_keys).drop(
        "kept", "position"
    )


def extend_span(text: str, span: dict) -> None:
    """Extend one span boundary in place while words match the retained occurrence's context."""
    boundary = "start" if span["is_start"] else "end"
    for word, expected_hash in zip(
        _iter_context_words(text, span[boundary], span["is_start"]), span["beside"]
    ):
        if _hash(word) != expected_hash:
            return
        span[boundary] = word.start() if span["is_start"] else word.end()


def _iter_context_words(
    text: str, position: int, is_start: bool
) -> Iterator[regex.Match]:
    """Iterate over the words before a start boundary or after an end boundary, nearest first."""
    if is_start:
        return _PREVIOUS_WORD.finditer(text, 0, position)
    return _NEXT_WORD.finditer(text, position)


def _hash(word: regex.Match) -> int:
    normalized = unicodedata.normalize("NFKC", word[0]).lower()
    return int.from_bytes(xxhash.xxh3_64_digest(normalized.encode()), signed=True)
