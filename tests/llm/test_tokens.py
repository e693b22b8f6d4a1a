import json
import mmap
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktide.llm import tokenizing
from clicktide.llm.packed_tokens import (
    TokenStream,
    pack,
    read_tokens,
    unpack,
    write_tokens,
)
from clicktide.llm.texts import WHITE_SPACE, release_memory
from clicktide.llm.token_counts import count_tokens
from clicktide.llm.tokenizing import TokenizerFile, WordEncoder
from clicktide.session import temporary_settings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    tokenizer_path,
)
from tests.support import assert_multisets_equal, get_physical_plan, collect_tuples

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *WHITE_SPACE,
    *"aZé1.,'!\x1c\u180e\ufeff漢😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = [None, "", " ", "\n\n", "one.  Two,three's \n<|endoftext|>four"]
EDGE_CASE_TEXTS += ["漢字" * 9000, "😀\x00"]


def make_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_level(spark):
    return TokenizerFile.read(spark, BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def encoders(byte_level):
    return byte_level.encoder(), make_reference_encoder(BYTE_LEVEL_TOKENIZER)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_word_encoder_matches_reference_encoder(encoders, texts):
    word_encoder, reference_encode = encoders
    assert isinstance(word_encoder, WordEncoder)
    ids, lengths = word_encoder.ids(pa.array(texts, pa.string()))
    assert ids.tolist() == [token for text in texts for token in reference_encode(text)]
    assert lengths.tolist() == [len(reference_encode(text)) for text in texts]


def test_word_encoder_matches_reference_for_characters_before_whitespace(
    encoders, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 0)
    word_encoder, reference_encode = encoders
    text = "".join(f"a {chr(code_point)}\n\n b" for code_point in range(0x3100))
    assert word_encoder.ids(pa.array([text]))[0].tolist() == reference_encode(text)


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_full_text_encoding(spark, name):
    rng = random.Random(1)
    long_text = "".join(
        random_text(rng, 9) + rng.choice([" ", ".  ", "\n"]) for _ in range(1500)
    )
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), (None, "twice"), (None, "twice")]
    docs = documents(spark, rows).withColumn("n_tokens", F.lit("replaced"))
    token_counts = count_tokens(
        docs, TokenizerFile.read(spark, name), batch_bytes=500
    ).collect()
    reference_encode = make_reference_encoder(name)
    expected = [(doc_id, len(reference_encode(text or ""))) for doc_id, text in rows]
    assert_multisets_equal(
        [(row.doc_id, row.n_tokens) for row in token_counts], expected
    )
    assert_conflicting_columns_preserved(token_counts)


def test_count_tokens_avoids_shuffle_and_handles_invalid_utf8_and_empty_input(
    spark, byte_level
):
    # Inject 0xff, a byte that never appears in valid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff")).cast("string").alias("text")
    )
    token_counts = count_tokens(invalid_df, byte_level).select("n_tokens")
    assert "Exchange" not in get_physical_plan(token_counts)
    assert collect_tuples(token_counts) == [
        (len(make_reference_encoder(BYTE_LEVEL_TOKENIZER)("a\ufffd")),)
    ]
    assert count_tokens(documents(spark, []), byte_level).count() == 0


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_least_significant_bit_first(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1
    ).astype("u4")
    packed = pack(ids, bits)
    assert len(packed) == 3 * bits
    assert int.from_bytes(packed, "little") == sum(
        int(x) << i * bits for i, x in enumerate(ids)
    )
    assert unpack(packed, bits)[: len(ids)].tolist() == ids.tolist()


def test_pack_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8], "u4"), 3)


@pytest.mark.parametrize(
    "name, bits", [(BYTE_LEVEL_TOKENIZER, 16), ("piece_bpe_32k.model", 15)]
)
def test_token_files_contain_all_documents_in_id_order(spark, target, name, bits):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, 300)) for _ in range(150)),
        random_text(rng, 9000),
    ]
    rows = [*enumerate(texts, -3), (500, "twice"), (500, "twice"), (None, "no id")]
    docs = documents(spark, rng.sample(rows, len(rows)))
    tokenizer = TokenizerFile.read(spark, name)
    write_tokens(docs, target, tokenizer, 2, block_text_bytes=4000, file_bytes=30_000)

    reference_encode = make_reference_encoder(name)
    encoded = [[*reference_encode(text or ""), 2] for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]
    assert collect_tuples(read_tokens(spark, target).orderBy("start")) == expected

    all_tokens = [token for ids in encoded for token in ids]
    stream = TokenStream(target)
    files = list(Path(target).glob("*.tokens"))
    assert len(files) > 3 and len(stream) == len(all_tokens)
    assert (
        bits
        < 8 * sum(file.stat().st_size for file in files) / len(all_tokens)
        < bits + 0.5
    )
    for start in [
        0,
        len(all_tokens) - 3,
        len(all_tokens),
        *rng.sample(range(len(all_tokens)), 30),
    ]:
        stop = start + rng.choice([0, 1, 13, 40_000])
        assert stream.read(start, stop).tolist() == all_tokens[start:stop]


def test_reads_only_files_in_manifest_and_detects_corruption(spark, target, byte_level):
    write_tokens(documents(spark, [(1, "some words")]), target, byte_level, 2)
    (entry,) = json.loads(Path(target, "_manifest.json").read_text())
    token_file = Path(target, entry["file"])
    Path(target, "part-000000-0000-lost.tokens").write_bytes(token_file.read_bytes())
    assert read_tokens(spark, target).count() == 1
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), target, byte_level, 2)
    # Simulate corruption by overwriting the first byte.
    token_file.write_bytes(b"\xff" + token_file.read_bytes()[1:])
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, target).collect()


def test_empty_corpus_produces_empty_stream(spark, target, byte_level):
    write_tokens(documents(spark, []), target, byte_level, 2)
    assert read_tokens(spark, target).count() == len(TokenStream(target)) == 0


def test_skewed_duplicate_rows_are_distributed_across_files(spark, target, byte_level):
    docs = spark.range(4000, numPartitions=4).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(docs, target, byte_level, 2)
    ids = [*make_reference_encoder(BYTE_LEVEL_TOKENIZER)("the same"), 2]
    manifest = json.loads(Path(target, "_manifest.json").read_text())
    assert [entry["tokens"] for entry in manifest] == [1000 * len(ids)] * 4
    assert TokenStream(target).read(0, 10**6).tolist() == ids * 4000


@pytest.mark.skipif(
    not Path("/proc/self/statm").exists(), reason="needs Linux's memory figures"
)
def test_worker_does_not_leak_memory_across_tasks(spark):
    tokenizer = TokenizerFile.read(spark, BYTE_LEVEL_TOKENIZER)
    rss_bytes = []
    texts = pa.array([" ".join(map(str, range(15_000)))])
    for _ in range(9):
        tokenizer.encoder().lengths(texts)
        release_memory()
        rss_bytes.append(
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        )
    assert rss_bytes[-1] - rss_bytes[1] < 10 << 20
