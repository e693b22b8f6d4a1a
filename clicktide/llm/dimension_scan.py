"""Task-local nearest neighbour search using adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the first ``d`` of ``D`` dimensions account for about ``d / D`` of any
squared distance. Distances are therefore accumulated one dimension block at a time, and a candidate
is pruned as soon as its partial sum rejects the hypothesis that it is within the query's radius.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_QUERIES, _CANDIDATES, _PAIRS = 128, 1024, 8192
# Above this fraction of active pairs, a dense matrix multiply is faster than gathering the pairs.
_DENSE_FRACTION = 0.05
# Rotated vectors are single precision; this fraction of their squared norms covers rounding error.
_ROUNDING_TOLERANCE = 4e-6


@dataclass(frozen=True)
class Vectors:
    """Ids, original vectors, and the rotated vectors as one matrix per block of dimensions."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: Sequence[np.ndarray]

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        blocks = [block[rows].astype(np.float64) for block in self.blocks]
        return Vectors(self.ids[rows], self.originals[rows].astype(np.float64), blocks)


@dataclass(frozen=True)
class Effort:
    """Scan metrics: dimension counts summed over query-candidate pairs.

    ``offered`` is what a full scan would read, and ``needed`` is what the pruning tests required.
    ``read`` can exceed ``needed`` because pruned pairs share matrix products with active pairs.
    """

    offered: int = 0
    needed: int = 0
    read: int = 0

    def __add__(self, other: "Effort") -> "Effort":
        return Effort(
            self.offered + other.offered,
            self.needed + other.needed,
            self.read + other.read,
        )


MetricsCallback = Callable[[Effort], None]


def find_nearest(
    queries: Vectors,
    radii: np.ndarray,
    candidates: Vectors,
    k: int,
    confidence: float,
    on_metrics: MetricsCallback | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest neighbours within its radius.

    Returns query ids, candidate ids and exact distances. Self-matches are excluded and ties go to
    the smaller id. The probability of pruning a true neighbour decays exponentially with the square
    of ``confidence``, and is zero when ``confidence`` is infinite.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for offset in range(0, len(queries), _QUERIES):
        query_batch = queries[offset : offset + _QUERIES]
        batch_radii = radii[offset : offset + _QUERIES].copy()
        query_idx, neighbour_ids, distances = results[0]
        for start in range(0, len(candidates), _CANDIDATES):
            candidate_batch = candidates[start : start + _CANDIDATES]
            rows, columns, metrics = _prune_candidates(
                query_batch, batch_radii, candidate_batch, k, confidence
            )
            if on_metrics:
                on_metrics(metrics)
            query_idx, neighbour_ids = np.append(query_idx, rows), np.append(
                neighbour_ids, candidate_batch.ids[columns]
            )
            distances = np.append(
                distances, _exact_distances(query_batch, rows, candidate_batch, columns)
            )
            order = np.lexsort((neighbour_ids, distances, query_idx))
            rank = np.arange(len(order)) - query_idx[order].searchsorted(
                query_idx[order]
            )
            kth = order[rank == k - 1]
            batch_radii[query_idx[kth]] = np.minimum(
                batch_radii[query_idx[kth]], distances[kth]
            )
            query_idx, neighbour_ids, distances = (
                x[order[rank < k]] for x in (query_idx, neighbour_ids, distances)
            )
        results.append((query_batch.ids[query_idx], neighbour_ids, distances))
    return tuple(map(np.concatenate, zip(*results)))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _prune_candidates(
    queries: Vectors, radii: np.ndarray, candidates: Vectors, k: int, confidence: float
) -> tuple[np.ndarray, np.ndarray, Effort]:
    """Return the pairs that pass every block's test and may be in the top ``k``, plus metrics."""
    squared_norms = sum(
        (block**2).sum(axis=1, keepdims=True) for block in queries.blocks
    )

    def add_tolerance(threshold: np.ndarray) -> np.ndarray:
        return threshold + _ROUNDING_TOLERANCE * (squared_norms + threshold)

    total_dims = queries.originals.shape[1]
    dims_scanned = 0
    is_active = queries.ids[:, None] != candidates.ids
    partial_sums = np.zeros(is_active.shape)
    dims_needed = 0
    dims_read = 0
    for query_block, candidate_block in zip(queries.blocks, candidates.blocks):
        rows = np.flatnonzero(is_active.any(axis=1))
        num_pairs = int(np.count_nonzero(is_active))
        if num_pairs > _DENSE_FRACTION * len(rows) * len(candidate_block):
            # Skipping queries with no candidates left only pays off once they are half the batch.
            active_rows = rows if 2 * len(rows) <= len(query_block) else slice(None)
            block_sums = squared_distances(query_block[active_rows], candidate_block)
            partial_sums[active_rows] += block_sums
            dims_read += block_sums.size * query_block.shape[1]
        else:
            rows, columns = is_active.nonzero()
            partial_sums[rows, columns] += (
                (query_block[rows] - candidate_block[columns]) ** 2
            ).sum(axis=1)
            dims_read += num_pairs * query_block.shape[1]
        dims_needed += num_pairs * query_block.shape[1]
        dims_scanned += query_block.shape[1]
        max_fraction = min(
            1, dims_scanned / total_dims * (1 + confidence / np.sqrt(dims_scanned)) ** 2
        )
        is_active &= partial_sums <= add_tolerance(max_fraction * radii[:, None] ** 2)
    if len(candidates) > k:
        kth = np.partition(np.where(is_active, partial_sums, np.inf), k - 1)[
            :, k - 1 : k
        ]
        is_active &= partial_sums <= add_tolerance(kth)
    return *is_active.nonzero(), Effort(
        is_active.size * total_dims, dims_needed, dims_read
    )


def _exact_distances(
    queries: Vectors, rows: np.ndarray, candidates: Vectors, columns: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS):
        batch = slice(start, start + _PAIRS)
        differences = (
            queries.originals[rows[batch]] - candidates.originals[columns[batch]]
        )
        distances[batch] = np.sqrt((differences**2).sum(axis=1))
    return distances
