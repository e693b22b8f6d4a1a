"""Distributed connected components for graphs that are too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.lookups import broadcast_if_small
from clicktide.storage import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, the smallest node ID. Roots have no row.

    ``edges_df`` has two columns of node IDs. Each iteration contracts edges locally within each
    partition, then applies the large-star and small-star steps of Kiveris et al. (2014), so even
    long chains converge in few iterations. Every iteration is materialized to shared storage.
    """
    edges_df = materialize(edges_df.toDF("node", "root"))
    while True:
        num_partitions = edges_df.count() // links_per_task + 1
        edges_df = materialize(
            _contract_edges(edges_df.coalesce(num_partitions), links_per_task)
        )
        if _are_disjoint_stars(edges_df):
            return edges_df
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's root, given zero-based node IDs and an in-memory edge list."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def to_star_edges(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Convert edges, given as indices into the sorted ``nodes``, to node-to-root edges."""
    roots = nodes[find_roots(len(nodes), left, right)]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _contract_edges(edges_df: DataFrame, max_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < max_edges
                and (next_batch := next(batches, None)) is not None
            ):
                buffer.append(next_batch)
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]
            )
            nodes, indices = np.unique(endpoints, return_inverse=True)
            yield from to_star_edges(nodes, *indices.reshape(2, -1)).to_batches()

    return edges_df.mapInArrow(contract_partition, EDGE_SCHEMA)


def _are_disjoint_stars(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    flagged_df = endpoints_df.groupBy("node").agg(
        (F.bool_or("has_root") & (F.count("*") > 1)).alias("again")
    )
    return flagged_df.filter("again").count() == 0


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return broadcast_if_small(
        edges_df.groupBy(F.col("node").alias(join_key)).agg(
            F.min("root").alias("lowest")
        )
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    joined_df = edges_df.join(_min_neighbours(edges_df, "root"), "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = edges_df.join(_min_neighbours(edges_df, "node"), "node")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
