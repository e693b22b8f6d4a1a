from dataclasses import replace
from math import inf, nan

import numpy as np
import pytest

from clicktide.llm import dimension_scan
from clicktide.llm.dimension_scan import Effort, Vectors, find_nearest
from clicktide.llm.neighbours import (
    NEAR_LISTS,
    LISTS_PER_SHARD,
    Layout,
    VectorIndex,
    search_metrics_accumulator,
    nearest_neighbours,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, create_dataframe, collect_tuples


def table(spark, rows):
    return with_conflicting_columns(
        create_dataframe(
            spark, "vec_id long, embedding array<float>", rows
        ).repartition(3)
    )


def make_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(1)
    centroids = 2 * rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    return (centroids + rng.normal(size=(count, dimensions))).astype(np.float32)


def brute_force_knn(points, queries, k):
    neighbours = []
    for query in queries:
        distances = np.sqrt(
            ((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1)
        )
        ranked = [
            vec_id
            for vec_id in distances.argsort(kind="stable").tolist()
            if vec_id != query
        ]
        neighbours += [
            (query, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(ranked[:k], 1)
        ]
    return neighbours


@pytest.fixture(scope="module")
def indexed(spark):
    points = make_clustered_vectors(1500, 40)
    points[::3] = points[0]
    vectors = table(spark, enumerate(points.tolist()))
    index = VectorIndex.build(vectors, Layout(sample_rows=500, tile_rows=20))
    return (
        index,
        vectors.filter("vec_id % 20 = 0"),
        brute_force_knn(points, range(0, 1500, 20), 10),
    )


def test_exhaustive_search_is_exact_with_skewed_lists(indexed):
    index, queries, expected = indexed
    assert index.list_sizes.sum() == 1500 and index.list_sizes.max() >= 500
    assert_rows(
        index.search(queries, 10, len(index.list_sizes), confidence=inf), expected
    )


def test_tuned_probe_count_reaches_recall_with_fraction_of_lists(indexed):
    index, queries, expected = indexed
    probes = index.probes_for_recall(queries, 10, 0.97, check_queries=40)
    assert probes < len(index.list_sizes) / 2
    actual = {
        (row[0], *row[2:]) for row in collect_tuples(index.search(queries, 10, probes))
    }
    assert len(actual) == len(expected)
    assert len(actual & {(row[0], *row[2:]) for row in expected}) >= 0.93 * len(
        expected
    )


def test_query_scans_exactly_its_probed_lists_in_each_shard(indexed):
    index, queries, _ = indexed
    ids, vectors, list_ids = map(
        np.array, zip(*collect_tuples(index.rows.select("id", "vector", "list")))
    )
    probes = NEAR_LISTS + 3
    assert len(index.list_sizes) > 2 * LISTS_PER_SHARD
    probed = index.geometry.to_centroids(vectors).argsort(kind="stable")[:, :probes]
    expected = [
        (query, candidate)
        for query, lists in zip(ids.tolist(), probed)
        if query % 20 == 0
        for candidate in ids[np.isin(list_ids, lists) & (ids != query)].tolist()
    ]
    # Inflate the list sizes so the search does not probe extra lists to reach k candidates.
    inflated_index = replace(
        index, list_sizes=np.full_like(index.list_sizes, 2000), tile_rows=50_000
    )
    assert_rows(
        inflated_index.search(queries, 1500, probes).select("query_id", "id"), expected
    )


def test_prunes_distant_candidates_after_first_block(monkeypatch):
    calls = []
    squared_distances = dimension_scan.squared_distances
    monkeypatch.setattr(
        dimension_scan,
        "squared_distances",
        lambda *args: calls.append(1) or squared_distances(*args),
    )
    points = np.random.default_rng(2).normal(size=(500, 128))
    points[1] = points[0] + 0.5
    vectors = Vectors(np.arange(500), points, np.split(points, 4, axis=1))
    assert find_nearest(vectors[:1], np.array([6.0]), vectors, 3, 2.1)[1].tolist() == [
        1
    ]
    assert len(calls) == 1


def test_query_stops_scanning_pruned_list_while_other_queries_continue():
    points = np.random.default_rng(3).normal(size=(52, 64))
    metrics = []
    points[1] += 50
    vectors = Vectors(np.arange(52), points, np.split(points, 4, axis=1))
    find_nearest(
        vectors[:2], np.array([30.0, 30.0]), vectors[2:], 3, 2.1, metrics.append
    )
    assert metrics == [
        Effort(offered=2 * 50 * 64, needed=50 * (64 + 16), read=50 * (64 + 16))
    ]


def test_accumulator_sums_dimension_counts_across_tasks(spark, indexed):
    (index, queries, _), metrics = indexed, search_metrics_accumulator(spark)
    collect_tuples(index.search(queries, 10, len(index.list_sizes), meter=metrics))
    assert metrics.value.offered == 75 * 1500 * 40
    assert (
        75 * 1499 * 16
        < metrics.value.needed
        <= metrics.value.read
        < 0.7 * metrics.value.offered
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    valid = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [4.0, 0.0]),
        (3, [5.0, 0.0]),
    ]
    vectors = table(spark, [*enumerate(invalid, 10), (None, [1.0, 1.0]), *valid])
    actual = VectorIndex.build(vectors).search(
        vectors.filter("vec_id NOT IN (2, 3)"), 10, probes=1
    )
    assert_rows(actual, [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 3, 4.0)])


def test_mixed_dimensions_are_searched_separately_but_rejected_by_single_index(spark):
    rows_2d = [(1, [1.0, 0.0]), (2, [1.0, 3.0]), (3, [9.0, 0.0])]
    vectors = table(spark, [*rows_2d, (4, [1.0, 2.0, 3.0]), (5, [1.0, 2.0, 5.0])])
    actual = nearest_neighbours(
        vectors, vectors.filter("vec_id IN (1, 4)"), 1, recall=1.0
    )
    assert_rows(actual, [(1, 1, 2, 3.0), (4, 1, 5, 2.0)])
    with pytest.raises(ValueError, match="lengths 2 and 3"):
        VectorIndex.build(vectors)
    with pytest.raises(Exception, match="length differs"):
        VectorIndex.build(table(spark, rows_2d)).search(vectors, 1, probes=1)


@pytest.mark.parametrize("rows", [[], [(0, [3e38, -3e38])]], ids=["empty", "single"])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    vectors = table(spark, rows)
    assert nearest_neighbours(vectors, vectors, 10, 0.9).count() == 0
