"""Near-duplicate document clustering by the weighted Jaccard similarity of word shingles.

1. Exact duplicates collapse into one node, whose BagMinHash signature is split into LSH bands.
2. Each LSH bucket is merged into the neighbourhood of its most central node, the pivot.
3. Neighbourhoods are split into bounded blocks that each include the pivot. A task computes exact
   similarities within a block and emits one edge per node rather than all matching pairs.
4. If a multi-block neighbourhood still has several clusters, its outliers (nodes outside the
   largest cluster) are also compared with every other block, so no edge is lost. Nodes that
   provably cannot match are pruned, and large outlier sets are first split into groups by an exact
   prefix filter.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.bag_minhash import Bags, band_keys, pairwise_weighted_jaccard
from clicktide.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from clicktide.llm.lookups import (
    look_up,
    broadcast_if_small,
    bloom_prefilter,
    text_digest,
)
from clicktide.llm.texts import TextFunction, map_texts
from clicktide.storage import materialize

_SKETCH_BYTES = 256 << 10
_MAX_SEEN_TEXTS = 1 << 17
# Up to this many outlier blocks, exhaustive comparison is cheaper than prefix filtering.
_FEW_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts match if the similarity of their shingle multisets reaches ``threshold``, and matches are
    clustered transitively. Words are split on whitespace and normalized for case and Unicode form.
    With the default banding, the false negative rate is 1 in 17,000 at similarity 0.8 and 1 in 3.7
    million at 0.85. The block sizes only limit per-task memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    block_texts: int = 512
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``class_id``, the smallest id in a row's cluster, and ``class_size``, its row count.

    A text with too few words is a single shingle, so null, empty and blank texts form one cluster.
    Clustering depends only on the text: duplicate rows share a cluster, rows with equal ids need
    not, and a cluster whose ids are all null has a null ``class_id``. Very long texts are shingled
    and sketched in chunks, retaining 8 bytes per word. The output has one row per input row, so an
    empty input returns no rows.
    """
    duplicates = _find_duplicate_texts(docs, similarity, doc_id, text)
    joined, match_col = look_up(docs, duplicates, digest=text_digest(text))
    class_columns = {
        "class_id": F.coalesce(F.col(match_col)["class_id"], F.col(doc_id)),
        "class_size": F.coalesce(F.col(match_col)["class_size"], F.lit(1)),
    }
    return joined.withColumns(class_columns).drop(match_col)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_classes`` cluster, keeping the smallest id."""
    duplicates = _find_duplicate_texts(docs, similarity, doc_id, text)
    joined, match_col = look_up(docs, duplicates, digest=text_digest(text))
    match = F.col(match_col)
    is_canonical = match["is_kept_text"] & F.col(doc_id).eqNullSafe(match["class_id"])
    id_counts = docs.select(F.col(doc_id).alias("id")).groupBy("id").count()
    # Only rows with duplicate ids can tie, so skip the second pass if all ids are unique.
    if id_counts.filter("count > 1").isEmpty():
        return joined.filter(match.isNull() | is_canonical).drop(match_col)
    canonical_rows = joined.filter(is_canonical).dropDuplicates([match_col])
    return joined.filter(match.isNull()).union(canonical_rows).drop(match_col)


def _find_duplicate_texts(
    docs: DataFrame, rule: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return the cluster assignment of each distinct text whose cluster has more than one row."""
    texts = docs.select(F.col(doc_id), F.col(text), text_digest(text)).toDF(
        "id", "text", "digest"
    )
    nodes = materialize(_nodes(texts, rule))
    members = materialize(_build_neighbourhoods(nodes, rule))
    bags = materialize(_build_bags(texts, nodes, members, rule))

    roots = connected_components(
        _find_similarity_edges(_assign_pivot_tiles(members), bags, rule)
    )
    unresolved = materialize(_unresolved_neighbourhoods(members, roots))
    if not unresolved.isEmpty():
        prefix_groups = _in_families(
            _prune_unlinkable_nodes(unresolved, bags, rule), bags, rule
        )
        tiles = _tiles_of_strays(prefix_groups, rule)
        roots = connected_components(
            roots.union(_find_similarity_edges(tiles, bags, rule))
        )

    labelled = _with_roots(nodes.drop("bands"), roots)
    clusters = labelled.groupBy("root").agg(
        F.min(F.struct(F.isnull("id"), "id", "digest")).alias("kept"),
        F.sum("rows").alias("class_size"),
    )
    clusters = clusters.filter("class_size > 1").selectExpr(
        "root", "class_size", "kept.id AS class_id", "kept.digest AS kept"
    )
    return labelled.join(broadcast_if_small(clusters), "root").selectExpr(
        "digest", "class_id", "class_size", "digest = kept AS is_kept_text"
    )


def _nodes(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build one numbered ``node`` per distinct text, with its smallest id, weight and band keys."""

    def make_sketcher() -> TextFunction:
        return partial(_sketch_new_texts, rule, set())

    sketches = map_texts(
        "text", make_sketcher, "weight long, bands array<long>", _SKETCH_BYTES
    )
    first_sketch = F.first("sketch", ignorenulls=True).alias("sketch")
    return (
        texts.withColumn("sketch", sketches)
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.count("*").alias("rows"), first_sketch)
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "id",
            "rows",
            "sketch.*",
        )
    )


def _sketch_new_texts(
    rule: SimilarityConfig, seen: set[bytes], batch: pa.Array
) -> pa.Array:
    """Sketch new texts. Those already ``seen`` by this task are only hashed and return null."""
    if len(seen) > _MAX_SEEN_TEXTS:
        seen.clear()
    is_new = np.zeros(len(batch), bool)
    for i, text in enumerate(batch):
        is_new[i] = (digest := xxhash.xxh3_128_digest(text.as_buffer())) not in seen
        seen.add(digest)
    bags = Bags.of_shingles(batch.filter(is_new), rule.shingle_words)
    keys = band_keys(bags.signatures(rule.bands * rule.rows_per_band), rule.bands)
    bands = pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * rule.bands, keys.ravel()
    )
    sketches = pa.StructArray.from_arrays(
        [np.diff(bags.bounds), bands], ["weight", "bands"]
    )
    return sketches.take(pa.array(is_new.cumsum() - 1, mask=~is_new))


def _build_neighbourhoods(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Pair each ``pivot`` with every ``node`` in its LSH buckets, including itself.

    ``blocks`` is the neighbourhood's block count. A bucket's pivot is the node with the largest
    total bucket size. Among edited copies of a document, that is the one closest to the original,
    so most copies match it in the first pass.
    """
    node_bands = nodes.select("node", "weight", F.explode("bands").alias("band"))
    buckets = broadcast_if_small(node_bands.groupBy("band").count().filter("count > 1"))
    collisions = materialize(
        bloom_prefilter(node_bands, buckets, "band").join(buckets, "band")
    )
    pivots = (
        collisions.withColumn(
            "company", F.sum("count").over(Window.partitionBy("node"))
        )
        .groupBy("band")
        .agg(F.max_by("node", F.struct("company", "node")).alias("pivot"))
    )
    members = materialize(
        collisions.join(broadcast_if_small(pivots), "band")
        .drop("band", "count")
        .distinct()
    )
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum(_block_fraction(rule))).alias("blocks")
    )
    return members.join(
        broadcast_if_small(block_counts.filter("blocks > 1")), "pivot", "left"
    ).fillna({"blocks": 1})


def _block_fraction(rule: SimilarityConfig) -> Column:
    fraction = F.greatest(
        F.col("weight") / rule.block_shingles, F.lit(1 / rule.block_texts)
    )
    return F.least(fraction, F.lit(1.0))


def _build_bags(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Compute the shingle ``units`` of every node that belongs to a neighbourhood."""

    def compute_units(batch: pa.Array) -> pa.Array:
        bags = Bags.of_shingles(batch, rule.shingle_words)
        return pa.ListArray.from_arrays(bags.bounds, bags.units().view(np.int64))

    candidates = members.select("node").distinct()
    candidate_digests = broadcast_if_small(
        nodes.select("node", "digest").join(candidates, "node")
    )
    return (
        bloom_prefilter(texts, candidate_digests, "xxhash64(digest)")
        .join(candidate_digests, "digest")
        .groupBy("node")
        .agg(F.first("text").alias("text"))
        .select(
            "node",
            map_texts("text", lambda: compute_units, "array<long>").alias("units"),
        )
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    tiles_expr = "if(node = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    return members.selectExpr("pivot", "node", f"explode({tiles_expr}) AS tile")


def _find_similarity_edges(
    tiles: DataFrame, bags: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Verify each tile in one task and link each node to the smallest node in its component."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        units = tile["units"].combine_chunks()
        similarities = pairwise_weighted_jaccard(
            units.flatten().to_numpy(), units.value_lengths().to_numpy()
        )
        return to_star_edges(
            tile["node"].to_numpy(), *np.nonzero(similarities >= rule.threshold)
        )

    return (
        bags.join(broadcast_if_small(tiles), "node")
        .groupBy("pivot", "tile")
        .applyInArrow(verify_tile, EDGE_SCHEMA)
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _unresolved_neighbourhoods(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Find neighbourhoods with multiple blocks and clusters, flagging outliers as ``is_stray``."""
    multi_block = _with_roots(members.filter("blocks > 1").drop("blocks"), roots)
    cluster_stats = (
        multi_block.groupBy("pivot", "root")
        .agg(F.count("*").alias("nodes"), F.min("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max_by("root", F.struct("nodes", "root")).alias("largest"),
            F.min("weight").alias("lightest"),
            F.count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    is_outlier = F.col("root") != F.col("largest")
    return multi_block.join(broadcast_if_small(cluster_stats), "pivot").withColumn(
        "is_stray", is_outlier
    )


def _prune_unlinkable_nodes(
    crowded: DataFrame, bags: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Drop nodes that share too few units with all other clusters combined to reach the threshold.

    This removes pages that land in the same bucket because of boilerplate but have unique content.
    """
    units = bags.join(
        broadcast_if_small(crowded.select("node", "root").distinct()), "node"
    ).select("node", "root", F.explode("units").alias("unit"))
    unit_flags = units.groupBy("unit").agg(
        (F.min("root") < F.max("root")).alias("is_shared")
    )
    shared_counts = (
        units.join(broadcast_if_small(unit_flags.filter("is_shared")), "unit")
        .groupBy("node")
        .count()
    )
    min_other_weight = F.greatest("lightest", "count")
    max_similarity = F.col("count") / (
        F.col("weight") + min_other_weight - F.col("count")
    )
    return materialize(
        crowded.join(shared_counts, "node").filter(max_similarity >= rule.threshold)
    )


def _in_families(
    crowded: DataFrame, bags: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Split neighbourhoods with many outliers into groups that cannot match each other.

    Uses prefix filtering: with units sorted by ascending frequency, two matching bags must share a
    unit in their prefixes (Chaudhuri et al., 2006). Each group (``family``) is a connected
    component of nodes that share prefix units.
    """
    outlier_blocks = (
        crowded.filter("is_stray")
        .groupBy("pivot")
        .agg(F.sum(_block_fraction(rule)).alias("n"))
    )
    if outlier_blocks.filter(F.col("n") > _FEW_BLOCKS).isEmpty():
        return crowded
    nodes = broadcast_if_small(crowded.select("node", "weight").distinct())
    units = bags.join(nodes, "node").select(
        "node", "weight", F.explode("units").alias("unit")
    )
    unit_rank = F.row_number().over(Window.partitionBy("node").orderBy("count", "unit"))
    in_prefix = (
        F.col("place")
        <= F.col("weight") - F.floor(F.col("weight") * rule.threshold) + 1
    )
    prefixes = materialize(
        units.join(
            broadcast_if_small(units.groupBy("unit").count().filter("count > 1")),
            "unit",
            "left",
        )
        .withColumn("place", unit_rank)
        .filter(in_prefix & F.isnotnull("count"))
        .select("node", "unit")
    )
    min_nodes = broadcast_if_small(
        prefixes.groupBy("unit").agg(F.min("node").alias("first"))
    )
    prefix_groups = connected_components(
        prefixes.join(min_nodes, "unit").drop("unit").distinct()
    )
    labelled = crowded.join(prefix_groups.toDF("node", "family"), "node", "left")
    return labelled.withColumn(
        "pivot", F.xxhash64("pivot", F.coalesce("family", "node"))
    )


def _tiles_of_strays(crowded: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build tiles that pair each outlier block with itself and with every other block.

    Blocks of the largest cluster are numbered first and are not paired with each other.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, _block_fraction(rule)).otherwise(0)))

    is_outlier = F.col("is_stray")
    block_counts = crowded.groupBy("pivot").agg(
        count_blocks(~is_outlier).alias("settled"),
        count_blocks(is_outlier).alias("strays"),
    )
    block_expr = "if(is_stray, settled + pmod(xxhash64(node), strays), pmod(xxhash64(node), settled))"
    other_blocks_expr = "sequence(if(is_stray, 0, settled), settled + strays - 1)"
    tile_expr = "greatest(block, other) * (settled + strays) + least(block, other)"
    return (
        crowded.join(broadcast_if_small(block_counts.filter("strays > 0")), "pivot")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({other_blocks_expr}) AS other"
        )
        .selectExpr("pivot", "node", f"{tile_expr} AS tile")
    )
