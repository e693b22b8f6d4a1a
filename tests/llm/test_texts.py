import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktide.llm import lookups
from clicktide.llm.lookups import (
    BROADCAST_SETTING,
    look_up,
    broadcast_if_small,
    bloom_prefilter,
    text_digest,
)
from clicktide.llm.texts import WHITE_SPACE, Words, byte_slices
from clicktide.session import temporary_settings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    disable_broadcast_joins,
)
from tests.support import assert_multisets_equal, get_physical_plan


@settings(database=None, deadline=None)
@given(st.lists(st.text(WHITE_SPACE + "aZ.à€‐、😀\x00", max_size=20), max_size=6))
def test_splits_words_on_whitespace(texts):
    words = Words.of(pa.array(["left out", *texts])[1:])
    expected = [regex.findall(r"\P{White_Space}+", text) for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    all_words = [word for text_words in expected for word in text_words]
    assert words.spellings.take(words.spelling).to_pylist() == all_words
    span_texts = (
        words.source.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    )
    assert list(span_texts) == all_words


def test_batches_respect_byte_limit_and_isolate_oversized_text():
    texts = pa.array(["x" * 400, "y" * 400, "z" * 5000, "", "", "w" * 400])
    assert list(byte_slices(texts, 1000)) == [slice(0, 2), slice(2, 3), slice(3, 6)]


def test_broadcasts_only_when_measured_size_is_below_threshold(spark):
    # These few rows compress well, so only their uncompressed width shows that the table is large.
    wide_df = spark.range(10).withColumn(
        "wide", F.array_repeat(F.repeat(F.lit("x"), 100), 100)
    )
    for threshold, expected_join in (
        (10**6, "BroadcastHashJoin"),
        (10**5, "SortMergeJoin"),
    ):
        conf = {
            BROADCAST_SETTING: str(threshold),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with temporary_settings(spark, conf):
            assert expected_join in get_physical_plan(
                spark.range(100).join(broadcast_if_small(wide_df), "id")
            )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = with_conflicting_columns(spark.range(100_000).toDF("n"))
    filtered = bloom_prefilter(df, spark.range(0, 100_000, 50).toDF("n"), "xxhash64(n)")
    assert filtered.columns == df.columns
    assert filtered.filter("n % 50 = 0").count() == 2000 and filtered.count() < 2020


@pytest.mark.parametrize("filter_keys, is_sifted", [(1000, True), (1, False)])
def test_large_table_lookup_with_and_without_bloom_filter(
    spark, monkeypatch, filter_keys, is_sifted
):
    monkeypatch.setattr(lookups, "MAX_FILTER_KEYS", filter_keys)
    rows = [*((n, f"text {n % 40}") for n in range(200)), (None, None), (None, None)]
    docs = documents(spark, rows)
    lookup_df = docs.filter("doc_id < 5").select(
        text_digest("text").alias("digest"), "doc_id"
    )
    with disable_broadcast_joins(spark):
        joined, match_col = look_up(docs, lookup_df, digest=text_digest("text"))
        assert ("Union" in get_physical_plan(joined)) == is_sifted
        result = joined.collect()
    assert joined.columns == [*docs.columns, match_col]
    expected = [(n, n % 40 if text and n % 40 < 5 else None) for n, text in rows]
    assert_multisets_equal(
        [(row.doc_id, row[match_col] and row[match_col].doc_id) for row in result],
        expected,
    )
    assert_conflicting_columns_preserved(result)


def test_bloom_filter_matches_join_key_of_narrower_type(spark):
    with disable_broadcast_joins(spark):
        df = spark.range(10).select(F.col("id").cast("int").alias("n"))
        joined, match_col = look_up(df, spark.range(4), id=F.col("n"))
        assert joined.filter(F.isnotnull(match_col)).count() == 4
