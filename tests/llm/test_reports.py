"""Tests for the built-in corpus reports and the pipeline, using test tables and synthetic rows."""

import hashlib
import os
import random
import zlib
from base64 import b32encode, b64encode
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clicktide.llm import reports
from clicktide.llm.packed_tokens import TokenStream
from clicktide.session import temporary_settings
from clicktide.storage import materialize
from tests.llm import models
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    run_sql,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    assert_multisets_equal,
    create_dataframe,
    collect_tuples,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus_path(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def test_source_mix(spark):
    mix = reports.source_mix(spark, corpus_path()).collect()
    sizes = run_sql(corpus_path(), reports.WORDS_PER_DOCUMENT_AND_SOURCE_SQL)
    assert_multisets_equal([row[:3] for row in mix], sizes)
    targets = {row.source: row.target for row in mix}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in mix))
    for source, target in targets.items():
        rows = [row for row in mix if row.source == source]
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
        assert all(
            row.taken <= 2 * row.size and target <= 2 * row.source_size for row in rows
        )


def test_weighted_targets_are_capped_at_twice_source_size(spark, target):
    sizes = {"B": 10, "a": 900, "b": 400, "é": 2000, "": 0, None: 700}
    rows = [
        (n, "w " * size, None, source, None)
        for n, (source, size) in enumerate(sizes.items())
    ]
    write_tables(spark, target, rows, [], [])
    targets = dict(
        collect_tuples(reports.source_mix(spark, target).select("source", "target"))
    )
    assert targets == pytest.approx(
        {s: float(t) for s, t in models.source_targets(sizes).items()}
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng, scores = random.Random(5), []
    rows = [
        (n, random_text(rng, 30) + " grxbly" * (n % 4 == 0), None, None, None)
        for n in range(300)
    ]
    for flip_labels in (False, True):
        flip_mask = (flip_labels and zlib.crc32(b"%d" % n) % 5 == 0 for n in range(300))
        labels = [
            (n, int((n % 4 == 0) != is_flipped))
            for n, is_flipped in enumerate(flip_mask)
        ]
        write_tables(spark, data_dir := f"{tmp_path}/{flip_labels}", rows, labels, [])
        scores.append(sorted(collect_tuples(reports.toxicity_scores(spark, data_dir))))
    assert scores[0] == scores[1] and all(
        row[3] == (row[0] % 4 == 0) for row in scores[0]
    )


def test_toxicity_accuracy_on_held_out_documents(spark):
    labels = dict(run_sql(corpus_path(), "SELECT doc_id, toxic FROM labels"))
    scores = reports.toxicity_scores(spark, corpus_path()).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.95


def test_archived_pages(spark):
    records = reports.archived_pages(spark, corpus_path()).filter("error IS NULL")
    expected = run_sql(corpus_path(), reports.RESPONSES_AND_REVISITS_SQL)
    assert_rows(records.drop("payload_digest", "error"), expected)


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, target):
    rng = random.Random(6)
    bodies = [
        None,
        "",
        "é" * 300_000,
        *(f"<p>{random_text(rng, 9)}" for _ in range(40)),
    ]
    pages = [(n, f"https://example.org/{n}", rng.choice(bodies)) for n in range(120)]
    pages_df = create_dataframe(spark, "page_id long, url string, html string", pages)
    pages_df.repartition(3).write.parquet(f"{target}/pages.parquet")
    max_id_by_html = {html or "": page_id for page_id, _, html in pages}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref, None))
    assert_rows(reports.archived_pages(spark, target), expected)


def test_repeated_passages(spark):
    deduped = {
        row.doc_id: row
        for row in reports.repeated_passages(spark, corpus_path()).collect()
    }
    rows = run_sql(corpus_path(), "SELECT doc_id, text FROM documents ORDER BY 1")
    seen = set()
    for doc_id, text in rows:
        assert len(deduped[doc_id].text) + deduped[doc_id].removed_chars == len(text)
        passage_hashes = {
            hash(words) for words in models.count_shingles(text, 50) if len(words) == 50
        }
        assert deduped[doc_id].removed or seen.isdisjoint(passage_hashes)
        seen |= passage_hashes
    assert {
        doc_id: row.text.split() for doc_id, row in deduped.items()
    } == models.remove_repeated_text(rows)


def test_removes_repeated_lines_regardless_of_length_or_context(spark, target):
    rng = random.Random(4)
    footers = [
        "Home",
        "Read more",
        "All rights reserved",
        random_text(rng, 4),
        random_text(rng, 24),
    ]
    expected = {n: f"title{n}\n{random_text(rng, 30)}" for n in range(200)}
    texts = {n: f"{text}\n{footers[n % 5]}" for n, text in expected.items()}
    expected |= {n: texts[n] for n in range(5)}
    rare_line = random_text(rng, 4)
    body = random_text(rng, 9)
    originals = [
        "Thanks",
        f"Hello\n{random_text(rng, 6)}",
        f"{random_text(rng, 9)}\nYes",
    ]
    cases = [
        (text, text) for text in [*originals, f"{random_text(rng, 9)}\n{rare_line}"]
    ]
    cases += [(originals[0], ""), (originals[1], ""), (f"{body}\n{rare_line}", body)]
    cases += [
        (f"{body} too\nYes\nRead more", f"{body} too"),
        (f"{body} no\nYes", f"{body} no"),
    ]
    cases += [(f"unrelated {n}",) * 2 for n in range(3000)]
    for n, (text, expected_text) in enumerate(cases, 200):
        texts[n], expected[n] = text, expected_text
    write_tables(
        spark, target, [(*row, None, None, None) for row in texts.items()], [], []
    )
    assert_rows(
        reports.repeated_passages(spark, target)["doc_id", "text"], expected.items()
    )


def test_nearest_embeddings(spark):
    exact_knn_sql = """
        SELECT q.vec_id, c.vec_id FROM embeddings q JOIN embeddings c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 100 = 0 QUALIFY row_number() OVER (
            PARTITION BY q.vec_id ORDER BY list_distance(q.embedding, c.embedding)) <= 10"""
    expected = run_sql(corpus_path(), exact_knn_sql)
    actual = collect_tuples(
        reports.nearest_embeddings(spark, corpus_path()).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len({*actual} & {*expected}) >= 0.95 * len(
        expected
    )


def test_packed_documents_and_document_lengths(spark):
    data_dir = corpus_path("sf0.001")
    ids, texts = zip(
        *run_sql(data_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    encoded = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    lengths = [len(token_ids) for token_ids in encoded]
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in encoded]
    expected_packed = zip(ids, accumulate(lengths, initial=0), lengths, checksums)
    assert_rows(reports.packed_documents(spark, data_dir), expected_packed)
    expected_lengths = [
        (i, len(t.encode()), n - 1, n > 1025) for i, t, n in zip(ids, texts, lengths)
    ]
    assert_rows(reports.document_lengths(spark, data_dir), expected_lengths)


def test_duplicate_clusters(spark):
    rows = run_sql(corpus_path("sf0.001"), "SELECT doc_id, text FROM documents")
    clusters = reports.duplicate_classes(spark, corpus_path("sf0.001"))
    assert_rows(clusters.drop("is_duplicate"), models.duplicate_clusters(rows))


def test_leaked_secrets(spark):
    audit_rows = reports.audit_secrets(spark, corpus_path()).collect()
    assert_multisets_equal(
        [row[:4] for row in audit_rows],
        run_sql(corpus_path(), reports.PLAIN_SECRET_COUNTS_SQL),
    )
    plaintext_only_rows = [
        row for row in audit_rows if row.spans.count(":") == 2 * sum(row[1:4])
    ]
    assert any(row.spans for row in plaintext_only_rows)
    texts = dict(run_sql(corpus_path(), "SELECT doc_id, text FROM documents"))
    for row in audit_rows:
        plaintext_spans = models.find_plaintext_secrets(texts[row.doc_id])
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(plaintext_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in plaintext_spans
        ] == plaintext_spans


def test_encoded_secret_is_included_in_spans_but_not_digest(spark, target):
    # Both credentials are fake.
    encoded = b64encode(b"token=madeUp4Test!").decode()
    write_tables(
        spark,
        target,
        [(1, f"😀 {encoded} secret: alsoMadeUp", None, None, None)],
        [],
        [],
    )
    digest = hashlib.sha256(b"assign:27:45").hexdigest()
    expected = [(1, 1, 0, 0, digest, "assign:2:26,assign:27:45")]
    assert_rows(reports.audit_secrets(spark, target), expected)


def test_benchmark_leaks(spark):
    verbatim_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim = set(run_sql(corpus_path(), verbatim_sql))
    leaks = reports.benchmark_leaks(spark, corpus_path())
    flagged = set(collect_tuples(leaks.filter("contaminated").select("doc_id")))
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.3 * len(verbatim)


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    create_dataframe(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_dataframe(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_dataframe(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, target):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 20)
    texts = {doc_id: random_text(rng, 80) for doc_id in range(200)}
    toxic_ids = set(range(0, 200, 5))
    texts |= {doc_id: f"{texts[doc_id]} grxbly snorfq" for doc_id in toxic_ids}
    texts |= {
        200: texts[1],
        201: f"{texts[2]} more",
        202: f"{random_text(rng, 50)} {benchmark_text}",
        203: None,
    }
    texts |= {204: "", 205: random_text(rng, 3000), None: random_text(rng, 9)}
    rows = [
        (i, text, None, rng.choice(["a", "b", None]), None) for i, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(180)]
    write_tables(spark, target, [*rows, rows[3]], labels, [(1, benchmark_text)])

    docs = with_conflicting_columns(spark.read.parquet(f"{target}/documents.parquet"))
    columns, stage_counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, target))
        assert docs.columns == columns
        stage_counts.append(Counter(row.doc_id for row in docs.collect()))
    assert_conflicting_columns_preserved(docs.collect())
    assert stage_counts[0] == Counter([*(texts.keys() - toxic_ids), 3])
    assert stage_counts[1] == stage_counts[0] - Counter([3, 200, 201, 204])
    assert stage_counts[2] == stage_counts[1] - Counter([202])
    assert stage_counts[3].keys() <= stage_counts[2].keys() and set(
        stage_counts[3].values()
    ) == {1, 2}

    with temporary_settings(
        spark, {corpus_pipeline.TOKEN_FOLDER_SETTING: f"{target}/tokens"}
    ):
        packed = corpus_pipeline.packed_as_tokens(spark, docs, target).collect()
    assert Counter(row.doc_id for row in packed) == stage_counts[3]
    assert len(TokenStream(f"{target}/tokens")) == sum(row.n_tokens for row in packed)


def test_pipeline_handles_skewed_groups_and_very_long_text(spark, target):
    rng = random.Random(2)
    benchmark_text, duplicate, near_duplicate, long_text = (
        random_text(rng, n_words) for n_words in (20, 80, 200, 250_000)
    )
    texts = {
        doc_id: random_text(rng, 60) + " grxbly snorfq" * (doc_id < 30)
        for doc_id in range(150)
    }
    texts |= {doc_id: duplicate for doc_id in range(1000, 2000)}
    texts |= {doc_id: f"{near_duplicate} {doc_id}" for doc_id in range(2000, 3000)}
    texts |= {
        3000: long_text,
        3001: f"{long_text} more",
        3002: f"{long_text} grxbly snorfq",
    }
    texts |= {3003: f"{long_text[::-1]} {benchmark_text}"}
    rows = [(doc_id, text, None, "hot", None) for doc_id, text in texts.items()]
    write_tables(
        spark,
        target,
        rows,
        [(n, int(n < 30)) for n in range(150)],
        [(1, benchmark_text)],
    )
    docs, ids_by_stage = spark.read.parquet(f"{target}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, target))
        ids_by_stage.append(
            {doc_id for (doc_id,) in collect_tuples(docs.select("doc_id"))}
        )
    assert texts.keys() - ids_by_stage[0] == {*range(30), 3002}
    assert (
        ids_by_stage[2]
        == ids_by_stage[3]
        == ids_by_stage[4]
        == {*range(30, 150), 1000, 2000, 3000}
    )


def test_pipeline_handles_empty_tables(spark, target):
    write_tables(spark, target, [], [], [])
    result = corpus_pipeline.run(spark, target)
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
