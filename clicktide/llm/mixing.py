"""Sample sources to target sizes, where a document may belong to several sources.

Each document gets a seeded random sort key, ``draw``. Documents with the same membership pattern
are ordered by draw and repeated for each epoch, and sources are assigned consecutive ranges of that
sequence. Only computing the range cutoffs requires a shuffle; the documents are never shuffled.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clicktide.llm.lookups import look_up, unused_column_name
from clicktide.llm.quotas import Pattern, Source, route_quotas
from clicktide.storage import materialize

MAX_PATTERNS = 200_000

_DRAW_BITS = 62
_CUTOFF_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "number": pa.int64(),
        "source": pa.string(),
        "epoch": pa.int64(),
        "rest": pa.int64(),
        "width": pa.int64(),
    }
)


@dataclass(frozen=True)
class Inventory:
    """A corpus and its total size per membership pattern, reusable for sampling multiple mixes.

    Null is a valid source name. A null size counts as 0, and documents with null or empty
    memberships are never sampled. Rows with the same ``identity`` and memberships are sampled
    together. Only a text's size is used, not its content. An empty table has no sources and
    produces empty mixes.
    """

    docs: DataFrame
    pattern: Column
    draw: Column
    draws: DataFrame
    totals: Mapping[Pattern, Row]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        memberships: Column,
        size: Column,
        identity: Sequence[Column | str] = ("doc_id",),
        seed: int = 0,
        max_patterns: int = MAX_PATTERNS,
    ) -> "Inventory":
        """Build an inventory of ``docs``. ``memberships`` is an array of source names.

        Raises ``ValueError`` if there are more than ``max_patterns`` distinct membership patterns.
        """
        source_names = F.coalesce(memberships.cast("array<string>"), F.array())
        pattern = F.to_json(F.array_sort(F.array_distinct(source_names)))
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 64 - _DRAW_BITS)
        size = F.greatest(size.cast("long"), F.lit(0))
        draws = materialize(
            docs.select(pattern, draw, size).toDF("pattern", "draw", "size")
        )
        stats = draws.groupBy("pattern").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        totals = stats.limit(max_patterns + 1).collect()
        if len(totals) > max_patterns:
            raise ValueError(
                f"the corpus has more than {max_patterns} membership patterns"
            )
        by_pattern = {
            tuple(json.loads(total.pattern)): total for total in sorted(totals)
        }
        return cls(docs, pattern, draw, draws, by_pattern)

    def source_sizes(self) -> dict[Source, int]:
        """Return the total document size per source, in code point order with null last."""
        sizes: Counter[Source] = Counter()
        for pattern, total in self.totals.items():
            sizes.update(dict.fromkeys(pattern, total.size))
        return dict(
            sorted(sizes.items(), key=lambda entry: (entry[0] is None, entry[0] or ""))
        )

    def select(
        self,
        targets: Mapping[Source, float],
        max_epochs: int,
        output_col: str = "taken_for",
    ) -> DataFrame:
        """Add ``output_col``, an array of the source assigned to each sampled copy of a document.

        Each document has at most ``max_epochs`` copies, and each copy counts towards one source.
        If there is not enough data to meet all targets, the total shortfall is minimised.
        Documents are never split, so each cutoff is off by at most half the boundary document.
        """
        sizes = {pattern: total.size for pattern, total in self.totals.items()}
        quotas = {source: round(target) for source, target in targets.items()}
        cutoffs = self._cuts_as_draws(route_quotas(sizes, quotas, max_epochs))
        joined, match_col = look_up(self.docs, cutoffs, pattern=self.pattern)
        draw_col = unused_column_name(joined, "draw")

        def find_next_cutoff(epoch: Column) -> Column:
            def is_upper_bound(cutoff: Column) -> Column:
                within_epoch = (cutoff["epoch"] == epoch) & (
                    cutoff["last_draw"] >= F.col(draw_col)
                )
                return (cutoff["epoch"] > epoch) | within_epoch

            return F.get(F.filter(F.col(match_col)["cuts"], is_upper_bound), 0)

        copies = F.array_compact(
            F.array(*(find_next_cutoff(F.lit(e)) for e in range(max_epochs)))
        )
        assigned = joined.withColumn(draw_col, self.draw).withColumn(
            output_col, copies["source"]
        )
        return assigned.drop(match_col, draw_col)

    def mix(self, targets: Mapping[Source, float], max_epochs: int) -> DataFrame:
        """Return one row per document copy sampled by ``select``, leaving the schema unchanged."""
        copies_col = unused_column_name(self.docs, "copies")
        selected = self.select(targets, max_epochs, copies_col)
        return selected.withColumn(copies_col, F.explode(copies_col)).drop(copies_col)

    def _cuts_as_draws(
        self, allocations: Mapping[Pattern, Mapping[Source, int]]
    ) -> DataFrame:
        """Compute the cutoff (epoch and last draw) of each source's range, per pattern.

        Sizes are first aggregated into buckets by draw, and only buckets containing a cutoff are
        sorted. A pattern with n rows has about sqrt(n) buckets of sqrt(n) rows, so a task handles
        only about sqrt(n) rows even for the most skewed pattern.
        """
        records = []
        for pattern, amounts in allocations.items():
            total = self.totals[pattern]
            bucket_width = (1 << _DRAW_BITS) // isqrt(total.rows) + 1
            for index, (source, end) in enumerate(
                zip(amounts, accumulate(amounts.values()))
            ):
                values = (
                    total.pattern,
                    index,
                    source,
                    *divmod(end, total.size),
                    bucket_width,
                )
                records.append(dict(zip(_CUTOFF_SCHEMA.names, values)))
        cutoffs = self.docs.sparkSession.createDataFrame(
            pa.Table.from_pylist(records, _CUTOFF_SCHEMA)
        )

        def sum_preceding_sizes(order_col: str, *partition_cols: str) -> Column:
            return F.sum("size").over(
                Window.partitionBy(*partition_cols).orderBy(order_col)
            ) - F.col("size")

        bucket_widths = cutoffs.filter("number = 0").select("pattern", "width")
        bucketed = self.draws.join(F.broadcast(bucket_widths), "pattern").selectExpr(
            "pattern", "draw", "size", "draw div width AS cell"
        )
        cutoff_buckets = (
            bucketed.groupBy("pattern", "cell")
            .agg(F.sum("size").alias("size"))
            .withColumn("before", sum_preceding_sizes("cell", "pattern"))
            .join(F.broadcast(cutoffs), "pattern")
            .filter("before <= rest AND rest < before + size")
            .selectExpr(
                "pattern",
                "cell",
                "struct(number, source, epoch) AS cut",
                "rest - before AS wanted",
                "if(rest = 0, 0, cell * width) - 1 AS before_cell",
            )
        )
        is_before_cutoff = sum_preceding_sizes("draw", "pattern", "cut") + F.col(
            "size"
        ) / 2 < F.col("wanted")
        return (
            bucketed.join(F.broadcast(cutoff_buckets), ["pattern", "cell"])
            .groupBy("pattern", "cut", "wanted", "before_cell", "draw")
            .agg(F.sum("size").alias("size"))
            .withColumn(
                "draw",
                F.when(is_before_cutoff, F.col("draw")).otherwise(F.col("before_cell")),
            )
            .groupBy("pattern", "cut")
            .agg(F.max("draw").alias("last_draw"))
            .groupBy("pattern")
            .agg(
                F.sort_array(F.collect_list(F.struct("cut.*", "last_draw"))).alias(
                    "cuts"
                )
            )
        )
