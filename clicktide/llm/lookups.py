"""Helpers for joining narrow result tables back to wide document tables."""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clicktide.operators.routing import SplitResult
from clicktide.storage import materialize

BROADCAST_SETTING = "spark.clicktide.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 48 << 20
# A Bloom filter has at most 2**FILTER_SLOT_BITS rows of 64 bits each.
FILTER_SLOT_BITS = 20
# Above this many keys, the Bloom filter's false positive rate exceeds 40 percent.
MAX_FILTER_KEYS = 32 << FILTER_SLOT_BITS

_SLOT_BYTES, _HEADER_BYTES = 8, 24


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended until it collides with no column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def text_digest(text: Column | str) -> Column:
    """Return the 16-byte MD5 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if its measured size is within the limit.

    Larger tables are shuffled. A materialized table is a plain scan, so Spark can split the join's
    skewed partitions.
    """
    stored = materialize(table)
    return F.broadcast(stored) if _is_broadcastable(stored) else stored


def materialize_for_shuffle(table: DataFrame) -> DataFrame:
    """Materialize a table that scales with the corpus, hinting a sort-merge join over a broadcast."""
    return materialize(table).hint("merge")


def look_up(
    rows: DataFrame, table: DataFrame, *, may_broadcast: bool = True, **keys: Column
) -> tuple[DataFrame, str]:
    """Left join ``rows`` to ``table``. ``keys`` maps columns of ``table`` to join key expressions.

    Returns the joined DataFrame and the name of the added struct column, which holds the matching
    row of ``table`` or null.

    A small table may be broadcast. Otherwise ``rows`` is scanned twice, and only rows that pass a
    Bloom filter of the table are shuffled. With too many keys for a filter, all rows are shuffled.
    """
    match_col = unused_column_name(rows, "found")
    stored = materialize(table)
    key_cols = {name: unused_column_name(rows, f"key_{name}") for name in keys}
    # Joining on a column, not on an expression, keeps the key's inputs out of the shuffle.
    keyed = rows.withColumns(
        {
            key_cols[name]: key.cast(stored.schema[name].dataType)
            for name, key in keys.items()
        }
    )
    join_condition = reduce(
        and_, (F.col(key_cols[name]) == F.col(match_col)[name] for name in keys)
    )
    lookup = stored.select(F.struct("*").alias(match_col))
    if may_broadcast and _is_broadcastable(stored):
        joined = keyed.join(F.broadcast(lookup), join_condition, "left")
    elif stored.count() > MAX_FILTER_KEYS:
        joined = keyed.join(lookup, join_condition, "left")
    else:
        lookup_keys = stored.select(*keys).toDF(*key_cols.values())
        candidates, rejected = _split_by_filter(
            keyed, lookup_keys, f"xxhash64({', '.join(lookup_keys.columns)})"
        )
        unmatched = rejected.withColumn(match_col, F.lit(None).cast(stored.schema))
        joined = candidates.join(lookup.hint("merge"), join_condition, "left").union(
            unmatched
        )
    return joined.drop(*key_cols.values()), match_col


def bloom_prefilter(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows that pass a Bloom filter built from ``lookup_keys``.

    ``key`` is a SQL expression for a 64-bit hash, evaluated on both DataFrames. The filter has a
    fixed maximum size and removes most non-matching rows before the downstream join.
    """
    return _split_by_filter(rows, lookup_keys, key).accepted


def _split_by_filter(rows: DataFrame, lookup_keys: DataFrame, key: str) -> SplitResult:
    slot_col = unused_column_name(rows, "slot")
    bits_col = unused_column_name(rows, "known")
    key_slot = F.expr(f"shiftrightunsigned({key}, {64 - FILTER_SLOT_BITS})")
    key_bits = F.expr(
        f"shiftleft(1L, int({key} & 63)) | shiftleft(1L, int(({key} >> 6) & 63))"
    )
    bloom = lookup_keys.groupBy(key_slot.alias(slot_col)).agg(
        F.bit_or(key_bits).alias(bits_col)
    )
    probed = rows.join(F.broadcast(bloom), key_slot == F.col(slot_col), "left")
    might_contain = F.col(bits_col).bitwiseAND(key_bits) == key_bits
    conditions = (might_contain, F.isnull(bits_col) | ~might_contain)
    return SplitResult(
        *(probed.filter(condition).drop(slot_col, bits_col) for condition in conditions)
    )


def _is_broadcastable(stored: DataFrame) -> bool:
    max_bytes = int(
        stored.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    return (
        stored.agg(F.sum(_bytes(F.struct("*"), stored.schema))).first()[0] or 0
    ) <= max_bytes


def _bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StructType():
            payload_bytes = reduce(
                add, (_bytes(value[field.name], field.dataType) for field in kind)
            )
        case ArrayType(elementType=element_type):
            zero = F.lit(0).cast("long")
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _bytes(x, element_type)
            )
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case _:
            return F.lit(_SLOT_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + _HEADER_BYTES
