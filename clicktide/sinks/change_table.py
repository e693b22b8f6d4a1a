"""A table with one row per key, stored as a Parquet changelog partitioned by batch."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.aggregates import latest_per_key
from clicktide.sinks.batches import BatchFolder


class ChangeTable:
    """A merge-on-read table: batches append their changes, and reads merge them with ``combine``.

    ``combine`` must reduce each key to at most one row, regardless of how batches are grouped.
    Storage is append-only and supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.changes = BatchFolder(spark, folder)
        self.combine = combine

    @classmethod
    def of_latest(
        cls, spark: SparkSession, folder: str, keys: Sequence[str], order: Sequence[str]
    ) -> "ChangeTable":
        """Create a table of the latest row per key by ``order``. Duplicate rows have no effect."""
        return cls(spark, folder, partial(latest_per_key, keys=keys, order=order))

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch's changes. Retrying a committed batch is a no-op."""
        self.changes.commit(self.combine(changes_df), batch_id)

    def read(self) -> DataFrame:
        return self.combine(self.changes.read())

    def compact(self, folder: str) -> "ChangeTable":
        """Write the current snapshot to a new table in ``folder``, under the latest batch ID.

        Stop the stream before compacting, then restart it with the new table. The caller is
        responsible for deleting the old table.
        """
        compacted = ChangeTable(self.changes.spark, folder, self.combine)
        if compacted.changes.batches():
            raise FileExistsError(f"{folder} already holds a table")
        compacted.append(self.changes.read(), self.changes.batches()[-1])
        return compacted
