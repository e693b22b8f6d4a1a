import random
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import bag_minhash, near_duplicates, texts
from clicktide.llm.bag_minhash import Bags, pairwise_weighted_jaccard
from clicktide.llm.components import connected_components
from clicktide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from clicktide.session import temporary_settings
from tests.llm import models
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    random_text,
    disable_broadcast_joins,
)
from tests.support import assert_rows, assert_multisets_equal, create_dataframe

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n"),
    (903, "Two words"),
    (904, "two WORDS"),
    (905, "repeated row"),
    (905, "repeated row"),
    (905, "same id, other text"),
    (None, "repeated row"),
    (None, "no id"),
    (None, "no id"),
    (906, "la " * 100),
    (907, "la " * 90),
    (908, "la " * 20),
]


def replace_random_words(rng, words, count):
    positions = rng.sample(range(len(words)), count)
    return [
        random_text(rng, 1) if i in positions else word for i, word in enumerate(words)
    ]


def make_corpus(rng):
    """Generate successively edited copies so many pairs are borderline and clusters form chains."""
    corpus = []
    for size in (1, 1, 2, 3, 5, 20, 90):
        variants = [random_words(rng, 120)]
        while len(variants) < size:
            variants.append(
                replace_random_words(rng, rng.choice(variants), rng.randint(0, 4))
            )
        corpus += map(" ".join, variants)
    rng.shuffle(corpus)
    return [*enumerate(corpus), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "left, right",
    [
        ("a " * 3, "a " * 5),
        ("a " * 700 + "b " * 9, "a " * 1000 + "c " * 300),
        ("a b c d e f g h", "a a b b c c d i"),
        ("a b", "c d"),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    bags = Bags.of_shingles(pa.array([left, right]), 1)
    exact = models.weighted_jaccard(
        models.count_shingles(left, 1), models.count_shingles(right, 1)
    )
    assert pairwise_weighted_jaccard(bags.units(), np.diff(bags.bounds))[1, 0] == exact
    assert np.equal(*bags.signatures(20_000)).mean() == pytest.approx(exact, abs=0.012)


def test_signatures_are_independent_of_batching():
    batch = [text or "" for _, text in make_corpus(random.Random(1))[-20:]]
    batched = Bags.of_shingles(pa.array(batch), 5).signatures(64)
    unbatched = [
        Bags.of_shingles(pa.array([text]), 5).signatures(64)[0] for text in batch
    ]
    assert np.array_equal(batched, unbatched)


@pytest.mark.parametrize(
    "text", [random_text(random.Random(1), 300) + " la" * 99, "é" * 90 + " a  b"]
)
def test_chunking_preserves_bag_and_signature(monkeypatch, text):
    def compute_sketch():
        bags = Bags.of_shingles(pa.array([text]), 5)
        return bags.units().tolist(), bags.signatures(64).tolist()

    expected = compute_sketch()
    monkeypatch.setattr(texts, "BATCH_BYTES", 20)
    monkeypatch.setattr(bag_minhash, "_ELEMENTS_AT_ONCE", 16)
    assert compute_sketch() == expected


def test_sketches_each_text_once_per_task():
    sketch = partial(near_duplicates._sketch_new_texts, SimilarityConfig(), set())
    assert sketch(pa.array(["a", "", "a"])).is_valid().to_pylist() == [
        True,
        True,
        False,
    ]
    assert sketch(pa.array(["", "a"])).null_count == 2


def test_connected_components_handles_long_chains_and_high_degree_node(spark):
    rng = random.Random(2)
    groups = [list(range(60)), rng.sample(range(100, 200), 60)]
    edges = [edge for group in groups for edge in pairwise(group)] + [(5, 5), (7, 6)]
    edges += [(999, leaf) for leaf in range(300, 400)]
    groups.append([999, *range(300, 400)])
    rng.shuffle(edges)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ):
        roots = connected_components(
            create_dataframe(spark, "a long, b long", edges), links_per_task=30
        )
    assert_rows(
        roots, [(n, min(group)) for group in groups for n in group if n != min(group)]
    )


def test_clusters_match_brute_force_when_buckets_are_split_into_blocks(spark):
    rows = make_corpus(random.Random(3))
    with disable_broadcast_joins(spark):
        actual = near_duplicate_classes(
            documents(spark, rows), SimilarityConfig(block_texts=3)
        ).collect()
    expected = models.duplicate_clusters(rows)
    assert_multisets_equal(
        [(row.doc_id, row.class_id, row.class_size) for row in actual], expected
    )
    assert_conflicting_columns_preserved(actual)


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(4)
    long_doc = random_words(rng, 100_000)
    rows = make_corpus(rng)
    clusters = {(min_id, size) for _, min_id, size in models.duplicate_clusters(rows)}
    rows += [
        (1000, " ".join(long_doc)),
        (1001, " ".join(replace_random_words(rng, long_doc, 500))),
    ]
    docs = documents(spark, [*rows, (1002, " ".join(long_doc[:50_000]))])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id"),
        [*((min_id,) for min_id, _ in clusters), (1000,), (1002,)],
    )


def test_pages_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    row_counts = []
    build_tiles = near_duplicates._tiles_of_strays
    monkeypatch.setattr(
        near_duplicates,
        "_tiles_of_strays",
        lambda oversized, config: row_counts.append(oversized.count())
        or build_tiles(oversized, config),
    )
    rng = random.Random(5)
    template = random_text(rng, 80)
    docs = documents(
        spark, [(page, f"{template} {random_text(rng, 20)}") for page in range(200)]
    )
    assert drop_near_duplicates(docs, SimilarityConfig(block_texts=10)).count() == 200
    assert row_counts == [0]


def test_splitting_oversized_buckets_reduces_comparisons_without_losing_matches(
    spark, monkeypatch
):
    row_counts = []
    split = near_duplicates._in_families
    config = SimilarityConfig(block_texts=4)

    def split_and_count(oversized, *args):
        subgroups = split(oversized, *args)
        for nodes in (oversized, subgroups):
            row_counts.append(near_duplicates._tiles_of_strays(nodes, config).count())
        return subgroups

    monkeypatch.setattr(near_duplicates, "_in_families", split_and_count)
    rng = random.Random(6)
    template = random_text(rng, 150)
    originals = [random_words(rng, 60) for _ in range(50)]
    variants = (
        " ".join(replace_random_words(rng, words, 3))
        for words in originals
        for _ in range(6)
    )
    rows = [
        (doc_id, f"{template} {variant}") for doc_id, variant in enumerate(variants)
    ]
    clusters = near_duplicate_classes(documents(spark, rows), config)
    assert_rows(
        clusters["doc_id", "class_id", "class_size"], models.duplicate_clusters(rows)
    )
    before_split, after_split = row_counts
    assert after_split < before_split / 4


def test_empty_corpus_has_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
