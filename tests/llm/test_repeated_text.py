import random

import pyarrow as pa
from pyspark.sql import functions as F

from clicktide.llm import repeated_text, texts
from clicktide.llm.repeated_text import UnitConfig, remove_repeated_text
from tests.llm import models
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    disable_broadcast_joins,
)
from tests.support import assert_rows, assert_multisets_equal


def remove_spans(text, spans):
    return "".join(
        c for i, c in enumerate(text) if not any(s.start <= i < s.end for s in spans)
    )


def test_keeps_first_occurrence_of_each_line_and_reports_original_offsets(spark):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "😀 é",
        *(random_text(rng, rng.randint(1, 6)) for _ in range(150)),
    ]
    transforms = (
        str,
        str.upper,
        lambda line: f"  {line}\r",
        lambda line: line.replace(" ", "\t "),
    )

    def make_text():
        return "\n".join(
            rng.choice(transforms)(rng.choice(lines)) for _ in range(rng.randint(0, 8))
        )

    originals = {doc_id: make_text() for doc_id in range(80)}
    with disable_broadcast_joins(spark):
        actual = remove_repeated_text(documents(spark, originals.items())).collect()
    remaining_lines = {
        row.doc_id: list(filter(None, map(str.split, row.text.split("\n"))))
        for row in actual
    }
    assert remaining_lines == models.deduplicate_lines(list(originals.items()))
    for row in actual:
        assert row.text == remove_spans(originals[row.doc_id], row.removed)
        assert all(span.kept_in <= row.doc_id for span in row.removed)
    assert_conflicting_columns_preserved(actual)


def test_keeps_duplicate_paragraph_in_highest_ranked_document(spark):
    docs = documents(spark, [(1, "a b\nc\n\nc\n\nown"), (2, "first\n \nA b c\n\nlast")])
    actual = remove_repeated_text(
        docs, UnitConfig("paragraph"), rank_by=[-F.col("doc_id")]
    ).collect()
    assert_multisets_equal(
        [(row.doc_id, row.text, *map(tuple, row.removed)) for row in actual],
        [(1, "c\n\nown", (0, 7, 2)), (2, "first\n \nA b c\n\nlast")],
    )


def test_fully_removes_inline_duplicate_passages_and_keeps_short_repeats(spark):
    rng = random.Random(2)
    passages = [
        f"{random_text(rng, 20)}{rng.choice(' \n')}{random_text(rng, 30)}"
        for _ in range(100)
    ]

    def wrap_passage(passage):
        marker = rng.random()
        return f"Home page\n{random_text(rng, rng.randint(1, 40))} {marker} {passage} {marker} {random_text(rng, 5)}"

    originals = dict(
        enumerate(
            map(wrap_passage, [*passages, *passages, *[random_text(rng, 24)] * 20])
        )
    )
    originals[100] = f"{random_text(rng, 100_000)} {originals[100]}"
    config = UnitConfig(passage_words=50, min_words=25)
    actual = remove_repeated_text(documents(spark, originals.items()), config).collect()
    assert len(actual) == len(originals)
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        if 100 <= row.doc_id < 200:
            (span,) = row.removed
            removed = originals[row.doc_id][span.start : span.end].strip()
            assert span.kept_in == row.doc_id - 100
            assert removed == passages[span.kept_in]
        else:
            assert row.text == originals[row.doc_id] and not row.removed


def test_extends_passage_matches_to_text_boundaries_and_within_same_document(spark):
    passage, other = (
        " ".join(f"{prefix}{n}" for n in range(60)) for prefix in ("é😀", "w")
    )
    rows = [
        *[(1, f"{passage} one")] * 2,
        (2, f"two {passage.upper().replace(' ', '\u2003 ')}"),
        (None, f"{passage} three"),
        (4, f"a {other} b {other} c"),
    ]
    actual = remove_repeated_text(
        documents(spark, rows), UnitConfig(passage_words=50, min_words=60)
    )
    expected = [*rows[:2], (2, "two"), (None, "three"), (4, f"a {other} b c")]
    assert_rows(actual.select("doc_id", "text"), expected)


def test_chunking_preserves_unit_hashes(monkeypatch):
    rng = random.Random(3)
    config = UnitConfig("paragraph", passage_words=50)
    text = "".join(
        random_text(rng, rng.randint(1, 90)) + rng.choice(["\n", "\n \n"])
        for _ in range(40)
    )
    expected = repeated_text._hash_units(pa.array([text]), config)
    monkeypatch.setattr(texts, "BATCH_BYTES", 30)
    monkeypatch.setattr(repeated_text, "_WORDS_AT_ONCE", 64)
    assert repeated_text._hash_units(pa.array([text]), config) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, "a\nb\na"),
        (4, "a\nb\na"),
        (None, "b\nc"),
    ]
    assert_rows(
        remove_repeated_text(documents(spark, rows)).select("doc_id", "text"),
        [(1, None), (2, ""), (3, " \n "), (4, "a\nb"), (4, "a\nb"), (None, "c")],
    )
    assert (
        remove_repeated_text(documents(spark, []), UnitConfig(passage_words=50)).count()
        == 0
    )


def test_keeps_shared_line_once_when_different_texts_have_same_id(spark):
    docs = documents(spark, [(1, "x\ncommon"), (1, "y\ncommon"), (2, None)])
    actual = remove_repeated_text(docs, UnitConfig(passage_words=50))
    assert actual.filter(F.col("text").contains("common")).count() == 1
