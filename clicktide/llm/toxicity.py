"""Toxicity scoring with gradient-boosted trees, calibrated by isotonic regression.

Each text is split into overlapping windows, and its score is the maximum window score. Training
uses the window with the strongest lexicon evidence from each labelled text.

Labelled texts are assigned to folds by content hash. Each fold is featurized with an out-of-fold
lexicon, so the features reflect how a lexicon performs on unseen texts. The last fold is held out
from tree training and used for calibration.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.lookups import unused_column_name
from clicktide.llm.texts import TextFunction, byte_slices, map_texts, sanitize_text
from clicktide.llm.toxic_features import (
    ABUSIVE_WORDS,
    STRENGTH_TIERS,
    WINDOW_WORDS,
    Featurizer,
    Lexicon,
    document_terms,
)
from clicktide.storage import SharedPath, materialize, scratch_scope

FOLDS = 5

# Z-score of the confidence bound used to decide whether a term indicates toxicity.
_Z_SCORE = 1.96
# Weight of the raw probability in the final score, to break ties within a calibration step.
_UNCALIBRATED_WEIGHT = 0.01
# Matches a split or a leaf in Spark's tree debug string, which lists nodes in preorder.
_TREE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_rows`` caps the labelled sample and ``max_terms`` the lexicon."""

    max_rows: int = 50_000
    max_terms: int = 20_000
    trees: int = 20
    depth: int = 3
    step_size: float = 0.2
    abusive_words: Sequence[str] = ABUSIVE_WORDS
    seed: int = 0


@dataclass(frozen=True)
class TreeEnsemble:
    """Serializable trees. Each node is a leaf value or ``[feature, threshold, left, right]``."""

    roots: Sequence
    weights: Sequence[float]

    def probabilities(self, features: dict[str, np.ndarray]) -> np.ndarray:
        columns = list(features.values())

        def predict(node: float | Sequence) -> float | np.ndarray:
            if isinstance(node, float):
                return node
            feature, threshold, left, right = node
            return np.where(
                columns[feature] <= threshold, predict(left), predict(right)
            )

        votes = (
            weight * predict(root) for root, weight in zip(self.roots, self.weights)
        )
        return (1 + np.tanh(sum(votes, np.zeros(len(columns[0]))))) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier.

    ``calibration`` holds the knots of a monotonic piecewise linear function as two sequences: raw
    probabilities and calibrated probabilities.
    """

    lexicon: Lexicon
    abusive_words: Sequence[str]
    trees: TreeEnsemble
    calibration: Sequence[Sequence[float]] = ((0, 1), (0, 1))

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add ``output``, the probability that any part of the text is toxic, without a shuffle.

        The score depends only on the text, and null is treated as empty. Very long texts are
        processed in overlapping chunks. Returns one row per input row, including duplicates, so
        empty input produces empty output.
        """
        return docs.withColumn(output, map_texts(text, self._scorer, "double"))

    def _scorer(self) -> TextFunction:
        featurizer = Featurizer(self.lexicon, self.abusive_words)

        def score_texts(texts: pa.Array) -> pa.Array:
            raw, _ = featurizer.worst_windows(texts, self.trees.probabilities)
            calibrated = np.interp(raw, *self.calibration)
            return pa.array(
                (1 - _UNCALIBRATED_WEIGHT) * calibrated + _UNCALIBRATED_WEIGHT * raw
            )

        return score_texts

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        score_col = unused_column_name(docs, "score")
        return (
            self.score(docs, text, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        SharedPath(spark, f"{folder}/model.json").write_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        state = SharedPath(spark, f"{folder}/model.json").read_json()
        lexicon = Lexicon(**state["lexicon"])
        trees = TreeEnsemble(**state["trees"])
        return cls(lexicon, state["abusive_words"], trees, state["calibration"])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a seeded sample of the labelled documents. Any nonzero label means toxic.

    Null ids and labels are ignored. An id with multiple labels is toxic if any label is, and an id
    with multiple texts uses the lexicographically smallest. If there are no labels, or no toxic
    labels, every text scores near 0.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    sample = (
        labels.select(
            F.col(doc_id).alias("id"), (F.col(label).cast("int") != 0).alias("is_toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.bool_or("is_toxic").cast("int").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64(F.lit(config.seed), "id"), "id")
        .limit(config.max_rows)
    )
    with scratch_scope():
        examples = materialize(
            texts.join(F.broadcast(sample), "id")
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
        )
        *fold_lexicons, lexicon = _learn_lexicons(examples, config.max_terms)
        featurizers = [
            Featurizer(lex, config.abusive_words) for lex in fold_lexicons[:-1]
        ]
        trees = _fit_trees(materialize(_featurize(examples, featurizers)), config)
        uncalibrated = ToxicityModel(fold_lexicons[-1], config.abusive_words, trees)
        calibration = _calibrate(
            uncalibrated.score(examples.filter(F.col("fold") == FOLDS - 1))
        )
    return ToxicityModel(lexicon, config.abusive_words, trees, calibration)


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds."""
    totals = np.zeros((FOLDS, 2))
    for fold, label, row_count in examples.groupBy("fold", "label").count().collect():
        totals[fold, label] = row_count

    def out_of_fold_strength(fold: int) -> Column:
        num_clean, num_toxic = totals[np.arange(FOLDS) != fold].sum(axis=0)
        base_rate = (num_toxic + 1) / (num_clean + num_toxic + 2)
        doc_count = F.when(F.col("fold") != fold, F.col("texts"))
        toxic_rate = _wilson_lower_bound(
            F.sum(doc_count * F.col("label")), F.sum(doc_count)
        )
        return F.coalesce((toxic_rate - base_rate) / (1 - base_rate), F.lit(0.0))

    max_strength = F.array_max("strengths")
    top_terms = (
        examples.mapInArrow(
            _count_terms, "term string, fold long, label long, texts long"
        )
        .groupBy("term")
        .agg(F.array(*map(out_of_fold_strength, range(FOLDS + 1))).alias("strengths"))
        .filter(max_strength >= STRENGTH_TIERS[0])
        .orderBy(max_strength.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return [
        Lexicon(
            *zip(
                *(
                    (term, strengths[fold])
                    for term, strengths in top_terms
                    if strengths[fold] >= STRENGTH_TIERS[0]
                )
            )
        )
        for fold in range(FOLDS + 1)
    ]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which downweights rare terms."""
    z_squared = _Z_SCORE**2
    margin = _Z_SCORE * F.sqrt(
        successes * (trials - successes) / trials + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in byte_slices(batch["text"]):
            terms, doc_index, term = document_terms(batch["text"][chunk])
            fold, label = (
                batch[name][chunk].to_numpy()[doc_index] for name in ("fold", "label")
            )
            keys, counts = np.unique(
                (term * FOLDS + fold) * 2 + label, return_counts=True
            )
            term, fold, label = np.unravel_index(keys, (max(1, len(terms)), FOLDS, 2))
            term = terms.take(term).cast(pa.string())
            yield pa.record_batch(
                {"term": term, "fold": fold, "label": label, "texts": counts}
            )


def _evidence_score(features: dict[str, np.ndarray]) -> np.ndarray:
    listed_count = features["listed_density"] * WINDOW_WORDS
    return listed_count + features["word_variety"] + features["stem_variety"]


def _featurize(examples: DataFrame, featurizers: Sequence[Featurizer]) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, featurizer in enumerate(featurizers):
                fold_rows = batch.filter(batch["fold"].to_numpy() == fold)
                for chunk in byte_slices(fold_rows["text"]):
                    _, vectors = featurizer.worst_windows(
                        fold_rows["text"][chunk], _evidence_score
                    )
                    features = pa.array(list(vectors), pa.list_(pa.float64()))
                    yield fold_rows[chunk].drop_columns("text").append_column(
                        "features", features
                    )

    return examples.mapInArrow(
        featurize, "id long, label int, fold long, features array<double>"
    )


def _fit_trees(featurized: DataFrame, config: TrainingConfig) -> TreeEnsemble:
    # Always add the empty text as a non-toxic example so that the training set is never empty.
    empty_features = F.lit(
        Featurizer(Lexicon())
        .worst_windows(pa.array([""]), _evidence_score)[1][0]
        .tolist()
    )
    empty_example = featurized.sparkSession.range(1).select(F.lit(0), empty_features)
    # Use one partition, since boosting makes many short passes over only a few megabytes.
    # Sorting makes training deterministic.
    train_df = featurized.select("label", "features").union(empty_example).coalesce(1)
    train_df = train_df.sortWithinPartitions("features", "label")
    classifier = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.step_size,
        maxBins=128,
        seed=config.seed,
    )
    model = classifier.fit(train_df.withColumn("features", array_to_vector("features")))
    tree_lines = (iter(_TREE_LINE.findall(tree.toDebugString)) for tree in model.trees)
    return TreeEnsemble(list(map(_parse_tree, tree_lines)), model.treeWeights)


def _parse_tree(lines: Iterator[tuple[str, str, str]]) -> float | list:
    feature, threshold, value = next(lines)
    return (
        float(value)
        if value
        else [int(feature), float(threshold), _parse_tree(lines), _parse_tree(lines)]
    )


def _calibrate(scored: DataFrame) -> list[list[float]]:
    # A low-weight identity prior keeps scores near the raw probabilities where data is sparse.
    prior = scored.sparkSession.range(11).selectExpr("id / 10", "id / 10", "0.1D")
    observed = materialize(
        scored.selectExpr("score", "double(label) AS label", "1D AS weight")
    )
    regression = IsotonicRegression(featuresCol="score", weightCol="weight")
    model = regression.fit(observed.union(prior).coalesce(1))
    return [model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()]
