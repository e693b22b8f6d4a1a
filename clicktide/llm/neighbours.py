"""Approximate Euclidean nearest neighbours using an inverted file (IVF) index of rotated vectors.

Each vector is stored in the inverted list of its nearest centroid, with one column per block of
rotated dimensions. A query first scans its nearest few lists to establish a search radius, then
scans the remaining probed lists, where ``dimension_scan`` prunes most candidates early.

Short lists let a query read fewer vectors for the same recall. Lists are grouped into shards (the
``shelf`` column), and a query is shuffled once per shard with a bitmask of the lists it probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, inf, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.accumulators import Accumulator, AddingAccumulatorParam
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.dimension_scan import (
    Effort,
    MetricsCallback,
    Vectors,
    find_nearest,
    squared_distances,
)
from clicktide.llm.texts import lengths_to_offsets
from clicktide.storage import materialize

CONFIDENCE = 2.1
RECALL_CHECK_QUERIES = 256
NEAR_LISTS = 8
LISTS_PER_SHARD = 16

_RESULT_SCHEMA = "query_id long, id long, distance double"
_KMEANS_ITERATIONS = 10
_LISTS_PER_ROOT, _SAMPLES_PER_LIST = 4, 8
_ASSIGN_BATCH_ROWS = 2048


@dataclass(frozen=True)
class Layout:
    """Index settings. Centroids are fitted on at most ``sample_rows`` vectors, but all are indexed.

    ``lists`` defaults to the square root of the vector count, or up to four times that as long as
    the sample has eight vectors per list. A task holds about ``tile_rows`` vectors from one shard
    and as many queries, so a hot list is spread over many tasks.
    """

    sample_rows: int = 20_000
    lists: int | None = None
    block_dimensions: int = 16
    tile_rows: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class _CoarseQuantiser:
    """The rotation and centroids, which are shipped to every task."""

    centre: np.ndarray
    rotation: np.ndarray
    centroids: np.ndarray
    block_dimensions: int

    @property
    def block_names(self) -> list[str]:
        return [
            f"block_{offset}"
            for offset in range(0, len(self.centre), self.block_dimensions)
        ]

    def rotate(self, raw_vectors: np.ndarray) -> np.ndarray:
        float32_max = np.finfo(np.float32).max
        rotated = (
            raw_vectors.clip(-float32_max, float32_max) - self.centre
        ) @ self.rotation
        return rotated.clip(-float32_max, float32_max)

    def blocks(self, raw_vectors: np.ndarray) -> list[np.ndarray]:
        split_points = range(
            self.block_dimensions, len(self.centre), self.block_dimensions
        )
        return np.split(
            self.rotate(raw_vectors).astype(np.float32), split_points, axis=1
        )

    def to_centroids(self, raw_vectors: np.ndarray) -> np.ndarray:
        return squared_distances(self.rotate(raw_vectors), self.centroids)

    def vectors(self, table: pa.Table) -> Vectors:
        """Build ``Vectors``, reusing the blocks of indexed rows and computing those of queries."""
        raw_vectors = _to_matrix(table["vector"].combine_chunks())
        if self.block_names[0] in table.column_names:
            blocks = [
                _to_matrix(table[name].combine_chunks()) for name in self.block_names
            ]
        else:
            blocks = self.blocks(raw_vectors)
        return Vectors(table["id"].to_numpy(), raw_vectors, blocks)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of equal-length vectors. A dimension mismatch raises an error.

    See ``nearest_neighbours`` for how invalid and duplicate rows are handled.
    """

    rows: DataFrame
    geometry: _CoarseQuantiser
    list_sizes: np.ndarray
    tile_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        layout: Layout = Layout(),
        *,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> "VectorIndex":
        valid_df = _usable(vectors, vec_id, vector)
        dim = F.size("vector")
        min_dim, max_dim, num_rows = valid_df.agg(
            F.min(dim), F.max(dim), F.count("*")
        ).first()
        if min_dim != max_dim:
            raise ValueError(
                f"one index cannot hold vectors of lengths {min_dim} and {max_dim}"
            )
        shuffled = valid_df.orderBy(F.xxhash64(F.lit(layout.seed), "id", "vector"))
        sample = shuffled.limit(layout.sample_rows).toArrow()["vector"].combine_chunks()
        target_lists = min(
            _LISTS_PER_ROOT * isqrt(num_rows), len(sample) // _SAMPLES_PER_LIST
        )
        points = _to_matrix(sample) if num_rows else np.zeros((1, 1))
        quantiser = _fit_quantiser(points, max(isqrt(num_rows), target_lists), layout)

        def assign_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for raw_vectors in _iter_matrices(batches):
                list_ids = quantiser.to_centroids(raw_vectors).argmin(axis=1)
                columns = [
                    list_ids,
                    *map(_to_list_array, quantiser.blocks(raw_vectors)),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["list", *quantiser.block_names]
                )

        schema = ", ".join(
            ["list long", *(f"{name} array<float>" for name in quantiser.block_names)]
        )
        assigned = valid_df.distinct().withColumn(
            "place", F.arrow_udf(assign_lists, schema)("vector")
        )
        indexed = materialize(assigned.select("id", "vector", "place.*"))
        list_sizes = _count_rows_by(indexed, "list", len(quantiser.centroids))
        return cls(indexed, quantiser, list_sizes, layout.tile_rows)

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        *,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        confidence: float = CONFIDENCE,
        meter: Accumulator | None = None,
    ) -> DataFrame:
        """Return approximate neighbours per ``query_id``: ``rank``, ``id`` and exact ``distance``.

        A query scans its ``probes`` nearest lists, or more if they hold too few vectors for ``k``
        results. Its own id is excluded, and ties are broken by the smaller id. Pass a ``meter``
        from ``search_metrics_accumulator`` to count the dimensions scanned.
        """
        probe_masks = self._nearest_lists(probes, k + 1)
        query_df = materialize(
            self._queries(queries, vec_id, vector).withColumn("lists", probe_masks)
        )

        def scan_lists(df: DataFrame, masks_col: str, radius: Column) -> DataFrame:
            shard_masks = F.posexplode(masks_col).alias("shelf", "probed")
            shard_queries = df.select(
                "id", "vector", radius.alias("radius"), shard_masks
            )
            return self._scan(
                shard_queries.filter("probed != 0"), k, confidence, meter and meter.add
            )

        near_results = materialize(scan_lists(query_df, "lists.near", F.lit(inf)))
        radii = near_results.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "distance AS radius"
        )
        far_results = scan_lists(
            query_df.join(radii, "id", "left"),
            "lists.far",
            F.coalesce("radius", F.lit(inf)),
        )
        return _top_k(near_results.union(far_results), k)

    def probes_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        *,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        check_queries: int = RECALL_CHECK_QUERIES,
    ) -> int:
        """Return the minimum number of probes needed to reach the target ``recall`` at ``k``.

        Ground truth comes from a brute-force index scan for at most ``check_queries`` queries.
        """
        quantiser = self.geometry
        shuffled = self._queries(queries, vec_id, vector).orderBy(
            F.xxhash64("id", "vector")
        )
        sample = shuffled.limit(check_queries).toArrow().sort_by("id")
        if not len(sample):
            return 1
        query_vectors = quantiser.vectors(sample)

        def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            radii = np.full(len(query_vectors), inf)
            for batch in batches:
                candidates = quantiser.vectors(pa.table(batch))
                results = _to_result_table(
                    find_nearest(query_vectors, radii, candidates, k, inf)
                )
                list_ids = batch["list"].take(
                    pc.index_in(results["id"].combine_chunks(), batch["id"])
                )
                yield from results.append_column("list", list_ids).to_batches()

        exact_results = self.rows.mapInArrow(scan_all, f"{_RESULT_SCHEMA}, list long")
        ground_truth = _top_k(exact_results, k, "list").toArrow()
        if not len(ground_truth):
            return 1
        list_ranks = (
            quantiser.to_centroids(query_vectors.originals)
            .argsort(kind="stable")
            .argsort()
        )
        query_indices = query_vectors.ids.searchsorted(
            ground_truth["query_id"].to_numpy()
        )
        required_probes = (
            np.sort(list_ranks[query_indices, ground_truth["list"].to_numpy()]) + 1
        )
        return int(required_probes[max(0, ceil(recall * len(required_probes)) - 1)])

    def _queries(self, queries: DataFrame, vec_id: str, vector: str) -> DataFrame:
        valid_df = _usable(queries, vec_id, vector)
        if not self.list_sizes.any():
            return valid_df.limit(0)
        checked_vector = F.when(
            F.size("vector") == len(self.geometry.centre), F.col("vector")
        )
        dimension_error = F.raise_error(
            "a query's length differs from that of the index"
        )
        return valid_df.withColumn(
            "vector", checked_vector.otherwise(dimension_error)
        ).distinct()

    def _nearest_lists(self, probes: int, min_rows: int) -> Column:
        """Build per-shard bitmasks of a query's ``near`` (scanned first) and ``far`` lists."""
        quantiser = self.geometry
        list_sizes = self.list_sizes

        def select_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ranks = np.arange(len(list_sizes))
            for raw_vectors in _iter_matrices(batches):
                order = quantiser.to_centroids(raw_vectors).argsort(kind="stable")
                rows_before = list_sizes[order].cumsum(axis=1) - list_sizes[order]
                is_near = (ranks < min(probes, NEAR_LISTS)) | (rows_before < min_rows)
                masks = [
                    _shard_masks(order, selected)
                    for selected in (is_near, (ranks < probes) & ~is_near)
                ]
                yield pa.StructArray.from_arrays(masks, ["near", "far"])

        return F.arrow_udf(select_lists, "near array<long>, far array<long>")("vector")

    def _scan(
        self,
        shard_queries: DataFrame,
        k: int,
        confidence: float,
        on_metrics: MetricsCallback | None,
    ) -> DataFrame:
        """Scan the probed lists of each shard and return the top ``k`` results per query.

        To handle skew, a shard's vectors are salted by the ``shards`` column and its queries by
        ``parties``. Each side is replicated across the other's salt values.
        """
        quantiser = self.geometry
        shard_sizes = np.add.reduceat(
            self.list_sizes, range(0, len(self.list_sizes), LISTS_PER_SHARD)
        )
        salt_counts = {
            "shelf": np.arange(len(shard_sizes), dtype=np.int32),
            "shards": -(-shard_sizes // self.tile_rows),
            "parties": -(
                -_count_rows_by(shard_queries, "shelf", len(shard_sizes))
                // self.tile_rows
            ),
        }
        tiles = self.rows.sparkSession.createDataFrame(pa.table(salt_counts))
        tiles = F.broadcast(tiles.filter("shards > 0 AND parties > 0"))

        def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str):
            salt = F.pmod(F.xxhash64("id", "vector"), F.col(salt_col))
            replica_id = F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(replicate_col) - 1)
            )
            tiled = (
                df.join(tiles, "shelf")
                .withColumn(salt_col, salt)
                .withColumn(replicate_col, replica_id)
            )
            return tiled.groupBy("shelf", "shards", "parties")

        def scan_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            if not (len(query_table) and len(candidate_table)):
                return _to_result_table(([], [], []))
            queries = quantiser.vectors(query_table)
            candidates = quantiser.vectors(candidate_table)
            probe_masks = query_table["probed"].to_numpy()
            radii = query_table["radius"].to_numpy()
            list_bits = 1 << candidate_table["list"].to_numpy() % LISTS_PER_SHARD
            results = []
            for bit in np.unique(list_bits):
                is_probing = probe_masks & bit != 0
                list_vectors = candidates[list_bits == bit]
                query_args = queries[is_probing], radii[is_probing]
                results.append(
                    find_nearest(*query_args, list_vectors, k, confidence, on_metrics)
                )
            return _to_result_table(tuple(map(np.concatenate, zip(*results))))

        sharded_index = self.rows.withColumn(
            "shelf", F.expr(f"int(list div {LISTS_PER_SHARD})")
        )
        query_groups = group_by_tile(shard_queries, "parties", "shards")
        index_groups = group_by_tile(sharded_index, "shards", "parties")
        return _top_k(
            query_groups.cogroup(index_groups).applyInArrow(scan_tile, _RESULT_SCHEMA),
            k,
        )


def search_metrics_accumulator(spark: SparkSession) -> Accumulator:
    """Create an accumulator of search ``Effort`` metrics. Recomputed work is counted again."""
    return spark.sparkContext.accumulator(Effort(), AddingAccumulatorParam(Effort()))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    layout: Layout = Layout(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    meter: Accumulator | None = None,
) -> DataFrame:
    """Index ``vectors`` and ``search`` them, tuning the probe count to the target ``recall``.

    Vectors of different lengths are not comparable, so each length is indexed and searched
    separately. Queries and candidates are ignored if their id is null, or their vector is null, is
    all zeros, or contains a null or non-finite value. Duplicate rows count once. Different vectors
    with the same id are separate candidates, but share one ranking as queries. An empty input
    returns no rows.
    """
    column_kwargs = {"vec_id": vec_id, "vector": vector}

    def index_and_search(dim: int) -> DataFrame:
        candidate_df, query_df = (
            df.filter(F.size(vector) == dim) for df in (vectors, queries)
        )
        index = VectorIndex.build(candidate_df, layout, **column_kwargs)
        probes = index.probes_for_recall(query_df, k, recall, **column_kwargs)
        return index.search(query_df, k, probes, meter=meter, **column_kwargs)

    dims = (
        _usable(queries, **column_kwargs)
        .agg(F.collect_set(F.size("vector")))
        .first()[0]
    )
    first, *rest = map(index_and_search, dims or [0])
    return _top_k(reduce(DataFrame.union, rest, first), k) if rest else first


def _usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    is_finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < inf, F.lit(False)))
    renamed = vectors.select(F.col(vec_id).cast("long"), F.col(vector)).toDF(
        "id", "vector"
    )
    return renamed.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _fit_quantiser(
    sample: np.ndarray, default_lists: int, layout: Layout
) -> _CoarseQuantiser:
    """Generate a random rotation and run k-means (Lloyd's algorithm) on a pre-shuffled sample."""
    float32_max = np.finfo(np.float32).max
    dimensions = sample.shape[1]
    sample = sample.astype(np.float64).clip(-float32_max, float32_max)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(layout.seed).normal(size=(dimensions,) * 2)
    )
    centre = np.median(sample, axis=0)
    points = (sample - centre) @ rotation
    centroids = np.unique(points[: max(1, layout.lists or default_lists)], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        chunks = np.split(
            points, range(_ASSIGN_BATCH_ROWS, len(points), _ASSIGN_BATCH_ROWS)
        )
        labels = np.concatenate(
            [squared_distances(x, centroids).argmin(axis=1) for x in chunks]
        )
        order = labels.argsort(kind="stable")
        _, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids = np.add.reduceat(points[order], starts) / sizes[:, None]
    return _CoarseQuantiser(centre, rotation, centroids, layout.block_dimensions)


def _count_rows_by(df: DataFrame, column: str, num_keys: int) -> np.ndarray:
    counts = np.zeros(num_keys, np.int64)
    for key, count in df.groupBy(column).count().collect():
        counts[key] = count
    return counts


def _shard_masks(order: np.ndarray, selected: np.ndarray) -> pa.Array:
    """Build one bitmask per query and shard. ``selected`` flags positions in the list ``order``."""
    is_probed = np.zeros(
        (len(order), -(-order.shape[1] // LISTS_PER_SHARD) * LISTS_PER_SHARD), bool
    )
    np.put_along_axis(is_probed, order, selected, axis=1)
    return _to_list_array(
        is_probed.reshape(len(order), -1, LISTS_PER_SHARD)
        @ (1 << np.arange(LISTS_PER_SHARD))
    )


def _top_k(results: DataFrame, k: int, *extra_cols: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    ranked = results.select(
        "query_id", rank.alias("rank"), "id", "distance", *extra_cols
    )
    return ranked.filter(F.col("rank") <= k)


def _to_result_table(columns: tuple) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.float64()}
    )
    return pa.table(list(columns), schema=schema)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _iter_matrices(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _ASSIGN_BATCH_ROWS):
            yield _to_matrix(batch[start : start + _ASSIGN_BATCH_ROWS])


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
