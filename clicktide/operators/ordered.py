"""Skew-resistant window operations over ordered rows.

A window partitioned by key sends all of a key's rows to one task, and an unpartitioned window sends
every row to one task. ``OrderedRows`` instead range-partitions rows into slices by key and sort
order. Boundaries fall only within hot keys, in proportion to each key's share of the rows. Window
functions run per key and slice, and two methods handle the slice boundaries:

* ``with_neighbours`` replicates the few rows near each boundary into the adjacent slice;
* ``with_running`` gives each slice a one-row aggregate of the key's earlier slices.

Boundaries come from a sample and affect only partitioning, never results. They are literals in the
query plan, so a retried task assigns every row to the same slice.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, TimestampType

from clicktide.operators.routing import with_computed_once
from clicktide.session import shuffle_partitions

SLICE = "_slice"

# Slices are hash-partitioned, so each partition needs several to balance the load.
SLICES_PER_PARTITION = 16
ROWS_WORTH_A_SLICE = 10_000
MIN_SLICES = 32
# These three limits bound all data collected or broadcast here, regardless of input size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 20
MAX_KEY_BYTES = 63

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Fold:
    """An aggregate whose partial results can be merged across slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    return Fold(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def lowest(value: Column) -> Fold:
    return Fold(value, F.min, F.least)


def highest(value: Column) -> Fold:
    return Fold(value, F.max, F.greatest)


@dataclass(frozen=True)
class _Cuts:
    """Sampled row positions as JSON in ascending order, and the indexes of the slice boundaries.

    Every sample is an actual row, and each boundary has ``stride`` samples of its key on each side.
    """

    sample: Sequence[str]
    indexes: Sequence[int]
    stride: int
    position_type: StructType

    @classmethod
    def choose(
        cls,
        positions_df: DataFrame,
        key_fields: Sequence[str],
        reach: int,
        count: int | None,
    ) -> "_Cuts":
        count = positions_df.count() if count is None else count
        if not count:
            return cls([], [], reach, positions_df.schema)
        target_slices = SLICES_PER_PARTITION * shuffle_partitions(
            positions_df.sparkSession
        )
        num_slices = max(
            min(target_slices, count // ROWS_WORTH_A_SLICE, MAX_SLICES), MIN_SLICES
        )
        fraction = min(num_slices * SAMPLES_PER_SLICE / count, 1.0)
        sorted_positions = F.sort_array(F.collect_set(F.struct("*")))
        positions_json = F.transform(
            sorted_positions,
            lambda position: F.to_json(position, _LOSSLESS_JSON_OPTIONS),
        )
        sample = (
            positions_df.sample(fraction=fraction, seed=0)
            .agg(positions_json)
            .first()[0]
        )

        stride = max(-(-len(sample) // num_slices), reach)
        indexes, start = [], 0
        for _, key_samples in groupby(
            map(json.loads, sample), lambda p: [p.get(k) for k in key_fields]
        ):
            end = start + len(list(key_samples))
            indexes += range(start + stride, end - stride + 1, stride)
            start = end
        return cls(sample, indexes, stride, positions_df.schema)

    def _lookup(self, indexes: Sequence[int], element_idx: Column) -> Column:
        json_array = f"[{','.join(self.sample[i] for i in indexes)}]"
        return F.get(
            F.from_json(
                F.lit(json_array), ArrayType(self.position_type), _LOSSLESS_JSON_OPTIONS
            ),
            element_idx,
        )

    def after(self, slice_id: Column, offset: int = 0) -> Column:
        """Return the sample at ``offset`` from a slice's upper boundary (null for the last slice)."""
        return self._lookup([i + offset for i in self.indexes], slice_id)

    def assign(self, df: DataFrame, position: Column) -> DataFrame:
        """Assign each row a slice ID by binary search, one bit per projection."""
        slice_id = F.col(SLICE)
        search_df = df.withColumns({"_position": position, SLICE: F.lit(0)})
        for bit in reversed(range(len(self.indexes).bit_length())):
            pivot = self._lookup(self.indexes[2**bit - 1 :: 2 ** (bit + 1)], slice_id)
            bit_value = F.when(F.col("_position") >= pivot, 1).otherwise(0)
            search_df = search_df.withColumn(SLICE, slice_id * 2 + bit_value)
        sliced_df = (
            with_computed_once(search_df, SLICE, slice_id)
            if self.indexes
            else search_df
        )
        return sliced_df.drop("_position")


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key and range-partitioned into slices. Construct with ``of``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    _key_fields: dict[str, Column]
    _position: Column
    _cuts: _Cuts

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        descending: bool = False,
        reach: int = 1,
        count: int | None = None,
    ) -> "OrderedRows":
        """Sample ``df`` and split it into slices.

        ``keys`` may be empty, and ``order`` should be unique within each key. ``descending``
        requires integer or timestamp order columns. ``reach`` is the largest offset that will be
        passed to ``with_neighbours``. The input is read more than once, so it must be deterministic
        and should be materialized if it is expensive to compute. Passing the row ``count``, if
        known, saves one scan.
        """

        def to_comparable(name: str) -> Column:
            is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
            return F.unix_micros(name) if is_timestamp else F.col(name)

        def to_sort_key(name: str) -> Column:
            return (
                F.bitwise_not(to_comparable(name))
                if descending
                else to_comparable(name)
            )

        def shorten_key(name: str) -> Column:
            """Hash long string keys. Digests are longer than unhashed keys, so never equal one."""
            if not isinstance(df.schema[name].dataType, StringType):
                return to_comparable(name)
            is_long = F.octet_length(name) > MAX_KEY_BYTES
            return F.when(is_long, F.sha2(name, 256)).otherwise(F.col(name))

        key_fields = {f"k{i}": shorten_key(name) for i, name in enumerate(keys)}
        order_fields = {f"o{i}": to_sort_key(name) for i, name in enumerate(order)}
        fields = [
            value.alias(name) for name, value in (key_fields | order_fields).items()
        ]
        boundaries = _Cuts.choose(
            df.select(*fields), list(key_fields), max(reach, 1), count
        )
        position = F.struct(*fields)
        sort_order = list(map(F.desc_nulls_first if descending else F.asc, order))
        return cls(
            boundaries.assign(df, position),
            keys,
            sort_order,
            key_fields,
            position,
            boundaries,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the slice ID."""
        return self.sliced.drop(SLICE)

    @property
    def is_split(self) -> bool:
        """Whether any key is split across multiple slices."""
        return bool(self._cuts.indexes)

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec, partitioned by key and slice."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    @property
    def continues(self) -> Column:
        """True for rows whose key continues in the next slice."""
        return self._has_key_of(self._cuts.after(F.col(SLICE)))

    @property
    def resumes(self) -> Column:
        """True for rows whose key began in an earlier slice."""
        return self._has_key_of(self._cuts.after(F.col(SLICE) - 1))

    def _has_key_of(self, boundary: Column) -> Column:
        key_matches = (
            value.eqNullSafe(boundary[name]) for name, value in self._key_fields.items()
        )
        return reduce(and_, key_matches, boundary.isNotNull())

    def with_neighbours(self, value: Column, **offsets: int) -> "OrderedRows":
        """Add a per-key lag or lead of ``value`` for each named offset: -1 is previous, 1 is next."""
        max_lag = max(-min(offsets.values()), 0)
        max_lead = max(max(offsets.values()), 0)
        if max(max_lag, max_lead) > self._cuts.stride:
            raise ValueError(
                "an offset exceeds the reach that these rows were sliced for"
            )
        slice_id, window = F.col(SLICE), self.window
        neighbours = {
            name: F.lead("_value", offset).over(window)
            for name, offset in offsets.items()
        }
        df = self.sliced.withColumn("_value", value)
        if not self.is_split:
            return replace(self, sliced=df.withColumns(neighbours).drop("_value"))
        target_slice_ids = [slice_id]
        if max_lag:
            target_slice_ids.append(
                F.when(
                    self._position >= self._cuts.after(slice_id, -max_lag), slice_id + 1
                )
            )
        if max_lead:
            target_slice_ids.append(
                F.when(
                    self._position <= self._cuts.after(slice_id - 1, max_lead - 1),
                    slice_id - 1,
                )
            )
        replicas = F.posexplode(F.array(*target_slice_ids)).alias("_lent", SLICE)
        sliced_df = (
            df.select(*self.rows.columns, "_value", replicas)
            .filter(slice_id.isNotNull())
            .withColumns(neighbours)
            .filter(F.col("_lent") == 0)
            .drop("_value", "_lent")
        )
        return replace(self, sliced=sliced_df)

    def with_running(self, *, inclusive: bool = True, **folds: Fold) -> "OrderedRows":
        """Add running aggregates per key, including the current row only if ``inclusive``."""
        frame = self.window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        partial_df = self.sliced.withColumns(
            {
                name: fold.aggregate(fold.value).over(frame)
                for name, fold in folds.items()
            }
        )
        if not self.is_split:
            return replace(self, sliced=partial_df)
        prefix_aggs = F.col("_earlier")
        # One row per boundary, so fewer than MAX_SLICES rows are broadcast.
        sliced_df = (
            partial_df.join(F.broadcast(self._handed_on(folds)), SLICE, "left")
            .withColumn("_earlier", F.when(self.resumes, prefix_aggs))
            .withColumns(
                {
                    name: fold.merge(prefix_aggs[name], F.col(name))
                    for name, fold in folds.items()
                }
            )
            .select(*partial_df.columns)
        )
        return replace(self, sliced=sliced_df)

    def _handed_on(self, folds: dict[str, Fold]) -> DataFrame:
        """For each slice that continues a key, aggregate that key's earlier slices."""
        slice_aggs_df = (
            self.sliced.filter(self.continues)
            .groupBy(SLICE)
            .agg(
                *(
                    fold.aggregate(fold.value).alias(name)
                    for name, fold in folds.items()
                )
            )
        )
        boundary = self._cuts.after(F.col(SLICE))
        key_cols = (boundary[name] for name in self._key_fields)
        running_window = Window.partitionBy(boundary.isNotNull(), *key_cols).orderBy(
            SLICE
        )
        prefix_aggs = (
            fold.aggregate(F.col(name)).over(running_window).alias(name)
            for name, fold in folds.items()
        )
        next_slice_id = F.col(SLICE) + 1
        return slice_aggs_df.select(
            next_slice_id.alias(SLICE), F.struct(*prefix_aggs).alias("_earlier")
        )
