"""Exact hard negative mining on quantised embeddings, for contrastive training.

Anchor blocks are cross-joined with candidate blocks and processed one pair at a time. Each task
multiplies them in integer tiles using Strassen's algorithm and keeps one top-k heap per query. The
global top-k is a subset of the per-task top-k results, so heaps are merged with the same ordering.
The first pass finds positives within each label. Their scores define the score ranges in which the
second pass searches for negatives.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.lookups import broadcast_if_small
from clicktide.llm.strassen import multiply
from clicktide.llm.texts import lengths_to_offsets, run_positions
from clicktide.storage import materialize

_TILE_ANCHORS, _TILE_CANDIDATES = 128, 2048
_INT64_MIN = np.iinfo(np.int64).min
_HEAP_SCHEMA = "heap long, scores array<long>, ids array<long>"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. ``x`` is quantised to ``floor(scale * x)``; scores are integer dot products.

    Each anchor gets up to ``positives`` other rows with the same label. Each positive gets up to
    ``negatives`` rows with other labels that score from ``low_percent`` to ``high_percent`` of its
    score. The upper bound excludes likely false negatives: rows so similar that they are probably
    mislabelled. ``block_rows`` limits the size of a task.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    block_rows: int = 4096

    def __post_init__(self):
        if min(self.positives, self.negatives, self.block_rows) < 1:
            raise ValueError("positives, negatives and block_rows must be at least 1")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the window must lie within 0 to 100 percent")


class TopKHeaps:
    """Min-heaps that each keep the top ``capacity`` entries by score. Ties go to the smaller id."""

    def __init__(self, count: int, capacity: int):
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(count)]
        self._capacity = capacity
        self._floors = np.full(count, _INT64_MIN)

    def merge(
        self, first: int, scores: np.ndarray, mask: np.ndarray, ids: np.ndarray
    ) -> None:
        """Push row ``i``'s scores to heap ``first + i`` where ``mask`` is set. ``ids`` must ascend."""
        capacity = self._capacity
        mask = mask & (scores >= self._floors[first : first + len(scores), None])
        if len(overflow_rows := np.flatnonzero(mask.sum(axis=1) > capacity)):
            masked_scores = np.where(
                mask[overflow_rows], scores[overflow_rows], _INT64_MIN
            )
            kth_score = np.partition(masked_scores, -capacity)[:, -capacity, None]
            tied = mask[overflow_rows] & (masked_scores == kth_score)
            mask[overflow_rows] = (masked_scores > kth_score) | (
                tied & (tied.cumsum(axis=1) <= capacity)
            )
        rows, columns = mask.nonzero()
        entries = zip(scores[rows, columns].tolist(), (~ids[columns]).tolist())
        for heap_idx, entry in zip((first + rows).tolist(), entries):
            if len(heap := self._heaps[heap_idx]) < capacity:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == capacity:
                self._floors[heap_idx] = heap[0][0]

    def table(self, heap_ids: pa.Array) -> pa.Table:
        """Return an Arrow table with one row per heap, keyed by ``heap_ids``."""
        offsets = pa.array(lengths_to_offsets(list(map(len, self._heaps))), pa.int32())
        scores, ids = (
            np.array([e for heap in self._heaps for e in heap], np.int64)
            .reshape(-1, 2)
            .T
        )
        scores, ids = (
            pa.ListArray.from_arrays(offsets, values) for values in (scores, ~ids)
        )
        return pa.table({"heap": heap_ids, "scores": scores, "ids": ids})


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return one row per triplet: its ids, the negative's ``rank``, both scores, ``positive_rank``.

    Ranks are by descending score, and ties go to the smaller id. Rows with the anchor's id are
    excluded from its positives. A positive with no negatives in its score range, for example
    because its score is below zero, produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are ignored. Shorter
    vectors are zero-padded, so an empty vector scores 0. Neither anchors nor candidates are
    deduplicated. Empty input gives empty output. The job fails if scores could overflow 64 bits,
    since the result would not be exact.
    """
    projected = vectors.select(
        F.col(vec_id).cast("long"), F.col(label), F.col(vector), is_anchor
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    non_null = projected.toDF("id", "label", "vector", "is_anchor").dropna(
        subset=["id", "label"]
    )
    candidates = non_null.filter(is_finite).drop("is_anchor")
    anchors = _with_row_id(
        non_null.filter(is_finite & F.col("is_anchor")).drop("is_anchor"), "anchor"
    )

    heaps = _search_blocks(anchors, candidates, ["label"], _find_positives, mining)
    top_k = _merged(heaps, mining.positives).toDF(
        "anchor", "positive_rank", "positive_id", "score"
    )
    positives = _with_row_id(top_k, "pair")
    positive_scores = positives.groupBy("anchor").agg(
        F.collect_list(F.struct("pair", "score")).alias("of")
    )
    anchors_with_positives = anchors.join(positive_scores, "anchor")
    heaps = _search_blocks(
        anchors_with_positives, candidates, [], _find_negatives, mining
    )
    return (
        _merged(heaps, mining.negatives)
        .toDF("pair", "rank", "negative_id", "negative_score")
        .join(positives.withColumnRenamed("score", "positive_score"), "pair")
        .join(anchors.selectExpr("anchor", "id AS anchor_id"), "anchor")
        .select(
            *("anchor_id", "positive_id", "rank", "negative_id"),
            *("positive_score", "negative_score", "positive_rank"),
        )
    )


def _with_row_id(rows: DataFrame, name: str) -> DataFrame:
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


def _search_blocks(
    anchors: DataFrame,
    candidates: DataFrame,
    group: list[str],
    search_fn: Callable,
    mining: MiningConfig,
) -> DataFrame:
    """Apply ``search_fn`` to every (anchor block, candidate block) pair within each group."""
    sides = {"parties": anchors, "shards": candidates}
    num_blocks = F.ceil(F.count("*") / mining.block_rows)
    counts = {
        name: df.groupBy(group).agg(num_blocks.alias(name))
        for name, df in sides.items()
    }
    if group:
        block_counts = broadcast_if_small(
            counts["parties"].join(counts["shards"], group)
        )
        sides = {name: df.join(block_counts, group) for name, df in sides.items()}
    else:
        block_counts = {
            name: F.lit(max(1, n.first()[0])).cast("long") for name, n in counts.items()
        }
        sides = {name: df.withColumns(block_counts) for name, df in sides.items()}

    def partition_and_replicate(side: str, other_side: str, id_col: str):
        block_id = F.pmod(F.xxhash64(id_col), F.col(side))
        other_block_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(other_side) - 1)
        )
        replicated = (
            sides[side]
            .withColumn(side, block_id)
            .withColumn(other_side, other_block_ids)
        )
        return replicated.groupBy(*group, "parties", "shards")

    block_pairs = partition_and_replicate("parties", "shards", "anchor").cogroup(
        partition_and_replicate("shards", "parties", "id")
    )
    return block_pairs.applyInArrow(
        lambda left, right: search_fn(left, right, mining), _HEAP_SCHEMA
    )


def _merged(heaps: DataFrame, capacity: int) -> DataFrame:
    """Merge heaps by key into ``heap, rank, id, score``. Spark applies the limit per task first."""
    rank = F.row_number().over(
        Window.partitionBy("heap").orderBy(F.desc("score"), "id")
    )
    entries = heaps.select(
        "heap", F.inline(F.arrays_zip("scores", "ids")).alias("score", "id")
    )
    return entries.select("heap", rank.alias("rank"), "id", "score").filter(
        f"rank <= {capacity}"
    )


def _find_positives(
    anchors: pa.Table, candidates: pa.Table, mining: MiningConfig
) -> pa.Table:
    heaps = TopKHeaps(len(anchors), mining.positives)
    anchor_ids = anchors["id"].to_numpy()
    for rows, scores, same_label, ids in _score_tiles(
        anchors, candidates, mining.scale
    ):
        heaps.merge(
            rows.start, scores, same_label & (anchor_ids[rows, None] != ids), ids
        )
    return heaps.table(anchors["anchor"])


def _find_negatives(
    anchors: pa.Table, candidates: pa.Table, mining: MiningConfig
) -> pa.Table:
    positives = anchors["of"].combine_chunks()
    anchor_idx = positives.value_parent_indices().to_numpy()
    pair_ids, positive_scores = positives.flatten().flatten()
    positive_scores = positive_scores.to_numpy().astype(object)[:, None]
    low = (-(-positive_scores * mining.low_percent // 100)).astype(np.int64)
    high = (positive_scores * mining.high_percent // 100).astype(np.int64)
    heaps = TopKHeaps(len(pair_ids), mining.negatives)
    for rows, scores, same_label, ids in _score_tiles(
        anchors, candidates, mining.scale
    ):
        pair_slice = slice(*anchor_idx.searchsorted([rows.start, rows.stop]))
        scores, same_label = (
            tile[anchor_idx[pair_slice] - rows.start] for tile in (scores, same_label)
        )
        in_range = (low[pair_slice] <= scores) & (scores <= high[pair_slice])
        heaps.merge(pair_slice.start, scores, in_range & ~same_label, ids)
    return heaps.table(pair_ids)


def _score_tiles(
    anchors: pa.Table, candidates: pa.Table, scale: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the anchor row slice, scores, same-label mask and candidate ids for each tile."""
    if not (len(anchors) and len(candidates)):
        return
    candidates, num_anchors = candidates.sort_by("id"), len(anchors)
    labels, vectors = (
        pa.concat_arrays(
            [*anchors[name].chunks, *candidates[name].cast(anchors[name].type).chunks]
        )
        for name in ("label", "vector")
    )
    anchor_labels, candidate_labels = np.split(
        labels.dictionary_encode().indices.to_numpy(), [num_anchors]
    )
    anchor_matrix, candidate_matrix = _quantise(vectors, num_anchors, scale)
    ids = candidates["id"].to_numpy()
    for rows in _slices(num_anchors, _TILE_ANCHORS):
        for columns in _slices(len(ids), _TILE_CANDIDATES):
            scores = multiply(anchor_matrix[rows], candidate_matrix[columns].T)
            yield rows, scores, anchor_labels[rows, None] == candidate_labels[
                columns
            ], ids[columns]


def _quantise(vectors: pa.Array, count: int, scale: int) -> list[np.ndarray]:
    """Quantise into two integer matrices of equal width: the first ``count`` vectors and the rest."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[run_positions(lengths)] = np.floor(
        vectors.flatten().to_numpy().astype(float) * scale
    )
    sides = np.split(matrix, [count])
    if (
        not np.prod([np.linalg.norm(side, axis=1).max(initial=1) for side in sides])
        < 0.99 * 2**63
    ):
        raise OverflowError(
            "these vectors' scores may not fit in 64 bits; choose a smaller scale"
        )
    return [side.astype(np.int64) for side in sides]


def _slices(length: int, step: int) -> list[slice]:
    return [slice(start, start + step) for start in range(0, length, step)]
