"""Tests for toxicity classification. All insults are synthetic test data and target no one."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from clicktide.llm import toxicity
from clicktide.llm.toxic_features import WINDOW_WORDS, Featurizer, Lexicon
from clicktide.llm.toxicity import ToxicityModel, TrainingConfig, train_toxicity
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_dataframe, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
SYNTHETIC_TOXIC_WORDS = ("grxbly", "snorfq", "blurgh", "qwazzo")
FAST_TRAINING_CONFIG = TrainingConfig(trees=5)


def features(text, lexicon=Lexicon()):
    """Return a dict of feature values for each sliding window of the text."""
    _, columns = Featurizer(lexicon).by_name(pa.array([text]))
    return [dict(zip(columns, values)) for values in zip(*columns.values())]


def example(rng, is_toxic):
    words = random_words(rng, rng.randint(20, 120))
    words += rng.choices([*SYNTHETIC_TOXIC_WORDS, "idiot"], k=3 * is_toxic)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(rng.random() < 0.2)) for doc_id in range(600)]
    rows = [(doc_id, example(rng, is_toxic)) for doc_id, is_toxic in labels]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (700, None), (701, "")])
    edge_case_labels = [labels[0], (None, 1), (700, 0), (701, None), (999, 1)]
    return train_toxicity(
        docs,
        with_conflicting_columns(
            create_dataframe(spark, LABELS_SCHEMA, labels + edge_case_labels)
        ),
        FAST_TRAINING_CONFIG,
    )


def test_features_detect_obfuscation_and_second_person_targeting():
    (window,), single_hit_density = features("YOU are an 1d!0t!!!"), 1 / WINDOW_WORDS
    assert (
        window["listed_density"]
        == window["disguised_hit_density"]
        == single_hit_density
    )
    assert (
        window["hits_near_second_person"] == 1
        and window["shouted_density"] == single_hit_density
    )
    assert window["exclamation_rate"] == 4 / 16 and window["capital_rate"] == 3 / 16
    assert features("you a b c d e f idiot")[0]["hits_near_second_person"] == 0
    assert not any(features("")[0].values())


@pytest.mark.parametrize("length", [1, 400, 401, 1234])
def test_sliding_windows_cover_text_with_expected_features(length):
    weights = {"grxbly": 0.9, "snorfq": 0.4}
    rng = random.Random(length)
    words = rng.choices(["idiot", "you", *weights, "ka"], [1, 9, 2, 2, 200], k=length)
    windows = features(" ".join(words), Lexicon(list(weights), list(weights.values())))
    starts = range(0, max(1, length - 200), 200)
    for start, window in zip(starts, windows, strict=True):
        window_words = words[start : start + 400]
        hit_positions = [
            pos
            for pos, word in enumerate(window_words, start)
            if word in ("idiot", "grxbly")
        ]
        second_person_hits = sum(
            "you" in words[max(0, pos - 5) : pos + 6] for pos in hit_positions
        )
        assert window["hits_near_second_person"] == second_person_hits
        assert window["listed_density"] == window_words.count("idiot") / 400
        assert (
            window["word_density_0.3"]
            == sum(word in weights for word in window_words) / 400
        )
        assert window["word_density_0.85"] == window_words.count("grxbly") / 400
        assert window["strongest_word"] == max(
            weights.get(word, 0) for word in window_words
        )
        variety = sum(weights.get(word, 0) ** 4 for word in set(window_words))
        assert window["word_variety"] == pytest.approx(variety)


def test_features_do_not_leak_across_texts_in_batch():
    texts = ["you", "", "idiot idiot", "moron", "you"]
    lexicon = Lexicon(["idiot", "moron*"], [0.9, 0.7])
    _, batch_features = Featurizer(lexicon).by_name(pa.array(texts))
    assert list(zip(*batch_features.values())) == [
        (*features(t, lexicon)[0].values(),) for t in texts
    ]


def test_exported_trees_match_spark_probabilities(spark, monkeypatch):
    fitted, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: fitted.append(original_fit(*args)) or fitted[0],
    )
    points = np.random.default_rng(1).random((200, len(features("")[0]))) / 1000
    rows = [(int(point[0] + point[1] > 0.001), point.tolist()) for point in points]
    trees = toxicity._fit_trees(
        create_dataframe(spark, "label int, features array<double>", rows),
        FAST_TRAINING_CONFIG,
    )
    expected = [
        fitted[0].predictProbability(Vectors.dense(point))[1] for point in points[:40]
    ]
    assert trees.probabilities(dict(enumerate(points[:40].T))) == pytest.approx(
        expected
    )


def test_detects_toxic_passage_anywhere_in_long_text(spark, model):
    rng = random.Random(4)
    padding = [(rng.randrange(8000), rng.randrange(500)) for _ in range(40)] + [
        (200_000, 9)
    ]
    texts = (
        f"{random_text(rng, n_before)} {example(rng, True)} {random_text(rng, n_after)}"
        for n_before, n_after in padding
    )
    false_negatives = collect_tuples(
        model.drop_toxic(documents(spark, enumerate(texts))).select("doc_id")
    )
    assert len(false_negatives) <= 2 and (40,) not in false_negatives


def test_classifies_unseen_texts_with_learned_lexicon(spark, model):
    assert set(SYNTHETIC_TOXIC_WORDS) <= set(model.lexicon.terms)
    rng = random.Random(2)
    docs = documents(spark, [(i % 2, example(rng, i % 2)) for i in range(300)])
    scored = model.score(docs).collect()
    assert sum(row.doc_id == (row.score >= 0.5) for row in scored) >= 294
    assert sum((row.doc_id - row.score) ** 2 for row in scored) / len(scored) < 0.02
    assert_conflicting_columns_preserved(scored)


def test_scores_edge_cases_and_keeps_non_toxic_rows(spark, model):
    rng = random.Random(3)
    long_text = random_text(rng, 100_000)
    toxic_text = " ".join(rng.choices(SYNTHETIC_TOXIC_WORDS, k=5000))
    rows = [(1, None), (2, ""), (None, "ka lo"), (None, "ka lo"), (3, long_text)]
    docs = documents(spark, [*rows, (4, f"{long_text} {toxic_text}")])
    non_toxic_docs = model.drop_toxic(docs)
    assert non_toxic_docs.columns == docs.columns
    assert_rows(non_toxic_docs.select("doc_id", "text"), rows)
    assert model.score(documents(spark, [])).count() == 0


def test_save_and_load_preserves_scores(spark, model, target):
    model.save(spark, target)
    docs = documents(spark, [(1, "snorfq grxbly ka"), (2, "ka lo")])
    reloaded_scores = ToxicityModel.load(spark, target).score(docs)
    assert_rows(
        reloaded_scores["doc_id", "score"],
        collect_tuples(model.score(docs)["doc_id", "score"]),
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "one class"]
)
def test_training_without_toxic_labels_yields_low_scores(spark, labels):
    docs = documents(spark, [(1, "ka lo"), (2, "mi tu"), (3, None)])
    model = train_toxicity(
        docs, create_dataframe(spark, LABELS_SCHEMA, labels), FAST_TRAINING_CONFIG
    )
    assert all(0 <= row.score < 0.1 for row in model.score(docs).collect())
