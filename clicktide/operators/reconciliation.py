"""One-to-one reconciliation of two feeds. Unlike a join, it uses every row exactly once."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import to_micros, micros_between
from clicktide.operators.ordered import OrderedRows, highest

LEFT, RIGHT = 0, 1


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two feeds of ``keys, id, ts``, tagging each row with its source in ``side``."""
    return left.withColumn("side", F.lit(LEFT)).unionByName(
        right.withColumn("side", F.lit(RIGHT))
    )


def reconcile(
    entries: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Match the entries from ``union_sides``, returning ``keys, left, right, status``.

    Entries are processed in time order, left side first on ties. Each unpaired entry is compared
    with its key's next entry within ``tolerance``. The status is ``matched`` if that entry is from
    the other side, ``superseded`` if it is from the same side, and ``left_only`` or ``right_only``
    if there is none. ``left`` and ``right`` are structs of ``id, ts, side``, or null if absent.
    """
    side = F.col("side")
    entry = F.struct("id", "ts", "side")
    next_entry = F.col("_next")
    ordered = OrderedRows.of(entries, keys, ["ts", "side", "id"])
    previous_in_tolerance = micros_between("_previous.ts", "ts") <= to_micros(tolerance)
    next_in_tolerance = micros_between("ts", "_next.ts") <= to_micros(tolerance)

    # Consecutive entries that alternate sides within tolerance form a chain, paired 1-2, 3-4, etc.
    # Every pair therefore starts on the side of the chain's head, encoded in the lowest bit.
    continues_chain = (
        previous_in_tolerance & (F.col("_previous.side") != side)
    ).eqNullSafe(True)
    chain_head = highest(F.when(~continues_chain, F.unix_micros("ts") * 2 + side))
    chained = ordered.with_neighbours(entry, _previous=-1, _next=1).with_running(
        _head=chain_head
    )
    pair_starts = chained.rows.filter(F.pmod("_head", F.lit(2)) == side)

    is_matched = next_in_tolerance & (next_entry["side"] != side)
    status = (
        F.when(is_matched, "matched")
        .when(next_in_tolerance, "superseded")
        .when(side == LEFT, "left_only")
        .otherwise("right_only")
    )

    def get_entry(target_side: int) -> Column:
        return F.when(side == target_side, entry).when(is_matched, next_entry)

    return pair_starts.select(
        *keys,
        get_entry(LEFT).alias("left"),
        get_entry(RIGHT).alias("right"),
        status.alias("status")
    )
