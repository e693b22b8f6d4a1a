"""BagMinHash (Ertl, 2018): signatures that estimate the similarity of bags (multisets).

Each unit of an element's weight generates a Poisson process, seeded only by the element, and each
point is assigned to a random signature slot. A slot keeps its earliest point. Two bags match in a
slot if both contain that point, with probability equal to their weighted Jaccard similarity.

Weight units are not simulated individually. They are the leaves of a binary tree whose subtrees
cover the weights (0, 1], (1, 2], (2, 4], (4, 8] and so on. Each subtree runs one merged process,
and random bits assign each point to a leaf, so the cost is logarithmic in the weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from clicktide.llm.texts import (
    Words,
    split_long_text,
    is_single_long_text,
    lengths_to_offsets,
    run_positions,
    splitmix64_mix,
)

# 64-bit golden ratio constant: an odd increment that distributes consecutive integers evenly.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
# A point is encoded as its arrival time's float bits (order-preserving), with a label in the
# low bits.
_LABEL_MASK = np.uint64((1 << 24) - 1)
_INFINITY_BITS = np.float64(np.inf).view(np.uint64)
_MAX_MATRIX_CELLS = 1 << 22
_ELEMENTS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Bags:
    """Sorted bags in one flat array: bag ``i`` is ``elements[bounds[i] : bounds[i + 1]]``."""

    elements: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, length: int) -> "Bags":
        """Build a bag of hashed ``length``-word shingles per text. Shorter texts yield one each."""
        if is_single_long_text(texts):
            return cls._of_pieces(split_long_text(texts), length)
        words = Words.of(texts)
        text_idx, _ = run_positions(words.counts)
        padded = np.zeros(len(text_idx) + length * (len(texts) + 1), np.uint64)
        padded[np.arange(len(text_idx)) + length * text_idx] = words.hashes()
        shingle_hashes = _rolling_hashes(padded, length)
        sizes = np.maximum(words.counts - length + 1, 1)
        text_idx, position = run_positions(sizes)
        bags = cls(
            shingle_hashes[words.bounds[text_idx] + length * text_idx + position],
            lengths_to_offsets(sizes),
        )
        for start, end in pairwise(bags.bounds.tolist()):
            bags.elements[start:end].sort()
        return bags

    @classmethod
    def _of_pieces(cls, chunks: Iterator[pa.Array], length: int) -> "Bags":
        shingle_chunks = []
        carryover = np.empty(0, np.uint64)
        for chunk in chunks:
            hashes = np.append(carryover, Words.of(chunk).hashes())
            shingle_chunks.append(_rolling_hashes(hashes, length))
            carryover = hashes[len(shingle_chunks[-1]) :]
        if not len(elements := np.concatenate(shingle_chunks)):
            elements = _rolling_hashes(
                np.pad(carryover, (0, length - len(carryover))), length
            )
        elements.sort()
        return cls(elements, np.array([0, len(elements)]))

    def units(self) -> np.ndarray:
        """Hash each element with its occurrence index, reducing bag overlap to set intersection."""
        occurrences = (
            (chunk, run_positions(chunk._weights()[1])[1]) for chunk in self._parts()
        )
        return np.concatenate(
            [
                chunk.elements + splitmix64_mix(n.view(np.uint64))
                for chunk, n in occurrences
            ]
        )

    def signatures(self, parts: int) -> np.ndarray:
        """Compute the signature matrix, with one row of ``parts`` labels per bag."""
        return (
            np.minimum.reduce(
                [chunk._earliest_points(parts) for chunk in self._parts()]
            )
            & _LABEL_MASK
        )

    def _parts(self) -> list["Bags"]:
        """Chunk a single large bag, keeping equal elements together. Multiple bags stay unsplit."""
        if len(self.bounds) != 2:
            return [self]
        split_offsets = self.elements.searchsorted(self.elements[::_ELEMENTS_AT_ONCE])
        chunks = filter(len, np.split(self.elements, split_offsets))
        return [Bags(chunk, np.array([0, len(chunk)])) for chunk in chunks]

    def _earliest_points(self, parts: int) -> np.ndarray:
        bag_idx, seed, rate, residual_weight = self._processes()
        min_points = np.full((len(self.bounds) - 1, parts), _INFINITY_BITS)
        last_time, num_drawn = np.zeros(len(bag_idx)), 0
        while len(bag_idx):
            # Small bags need many points per process, so sample in batches of increasing size.
            batch_size = max(1, num_drawn // 2)
            random_bits = splitmix64_mix(
                seed
                + _SPLITMIX_INCREMENT
                * np.arange(num_drawn, num_drawn + batch_size, dtype="u8")[:, None]
            )
            times = (
                -np.log(((random_bits >> 11).view(np.int64) + 0.5) * 2.0**-53) / rate
            )
            times[0] += last_time
            times = times.cumsum(axis=0) if batch_size > 1 else times
            point_hash = splitmix64_mix(random_bits)
            slot = (((point_hash >> 32) * np.uint64(parts)) >> 32).view(np.int64)
            points = (times.view(np.uint64) & ~_LABEL_MASK) | (
                random_bits & _LABEL_MASK
            )
            points[(point_hash.view(np.int64) & (rate - 1)) >= residual_weight] = (
                _INFINITY_BITS
            )
            np.minimum.at(
                min_points.reshape(-1), (bag_idx * parts + slot).ravel(), points.ravel()
            )
            num_drawn += batch_size
            # Stop a process once its time exceeds the latest point in its bag's signature.
            max_point = min_points.max(axis=1)[bag_idx]
            active = np.flatnonzero(
                (times[-1].view(np.uint64) & ~_LABEL_MASK) <= max_point
            )
            bag_idx, seed, rate, residual_weight, last_time = (
                x[active] for x in (bag_idx, seed, rate, residual_weight, times[-1])
            )
        return min_points

    def _weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index and the count of each distinct element in each bag."""
        is_first = np.ones(len(self.elements) + 1, bool)
        is_first[1:-1] = self.elements[1:] != self.elements[:-1]
        is_first[self.bounds] = True
        run_starts = np.flatnonzero(is_first)
        return run_starts[:-1], np.diff(run_starts)

    def _processes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, seed, rate and residual weight of each subtree a weight overlaps.

        The rate is the subtree's number of units; the residual is the weight above its lower bound.
        """
        run_starts, weights = self._weights()
        element_idx, level = run_positions(np.frexp(weights - 1)[1] + 1)
        lower_bound = (1 << level) >> 1
        bag_idx = run_positions(np.diff(self.bounds))[0][run_starts[element_idx]]
        seed = splitmix64_mix(
            self.elements[run_starts[element_idx]]
            ^ splitmix64_mix(level.astype(np.uint64))
        )
        return (
            bag_idx,
            seed,
            np.maximum(lower_bound, 1),
            weights[element_idx] - lower_bound,
        )


def _rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling hash over each window of ``length`` consecutive hashes."""
    rolling = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for position in range(length):
        rolling = (
            rolling * _SPLITMIX_INCREMENT + hashes[position : position + len(rolling)]
        )
    return rolling


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each to a 64-bit key."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * _SPLITMIX_INCREMENT
    for labels in signatures.reshape(
        -1, num_bands, signatures.shape[1] // num_bands
    ).transpose(2, 0, 1):
        keys = splitmix64_mix(keys ^ labels)
    return keys.view(np.int64)


def pairwise_weighted_jaccard(units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity between each pair of bags of ``units``.

    The result is a strictly lower triangular matrix.
    """
    order = units.argsort()
    units = units[order]
    bag_idx = run_positions(sizes)[0][order]
    is_first = np.append(True, units[1:] != units[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    bag_idx = bag_idx[is_shared]
    col_idx = is_first[is_shared].cumsum() - 1
    intersection = np.zeros((len(sizes), len(sizes)))
    num_cols = col_idx.max(initial=-1) + 1
    chunk_width = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, num_cols, chunk_width):
        chunk = slice(*col_idx.searchsorted([start, start + chunk_width]))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, num_cols - start)), np.float32
        )
        incidence[bag_idx[chunk], col_idx[chunk] - start] = 1
        intersection += incidence @ incidence.T
    return np.tril(intersection / (sizes[:, None] + sizes - intersection), -1)
