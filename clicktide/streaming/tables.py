"""Incrementally maintain tables from streams. Each batch writes only the rows that it changes.

Each job appends to a ``ChangeTable`` in ``folder``, by default ``<target>/table``. To resume from
a compacted table, start the job on the same target with that table's folder.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.aggregates import latest_per_key
from clicktide.operators.changelog import CHANGE_ORDER, to_row_versions
from clicktide.operators.ordered import OrderedRows
from clicktide.operators.routing import SplitResult
from clicktide.sinks.batches import BatchFolder
from clicktide.sinks.change_table import ChangeTable
from clicktide.sinks.database import DatabaseTable
from clicktide.sources.change_feed import decode_changes
from clicktide.storage import materialize, scratch_scope
from clicktide.streaming.jobs import StreamJob, drain
from clicktide.streaming.keyed import combine_map_side, compute_key_updates
from clicktide.streaming.outputs import QUARANTINE


@dataclass(frozen=True, kw_only=True)
class TableJob(StreamJob):
    """A streaming job and the table it maintains."""

    stored: ChangeTable


def upsert_latest(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    target: str,
    folder: str | None = None,
) -> TableJob:
    """Upsert the latest row per key, as determined by ``order``."""
    spark = stream.sparkSession
    table = ChangeTable.of_latest(spark, folder or f"{target}/table", keys, order)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.changes.has(batch_id):
            drain(batch_df)
        else:
            table.append(batch_df, batch_id)

    return TableJob(
        spark,
        stream.writeStream.foreachBatch(write_batch),
        target,
        table.read,
        stored=table,
    )


def upsert_latest_to_database(
    stream: DataFrame, table: DatabaseTable, order: Sequence[str], target: str
) -> StreamJob:
    """Upsert each key's latest row by ``order`` to a database. ``target`` holds only checkpoints."""
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, order)
    )
    return StreamJob(stream.sparkSession, writer, target)


def mirror_table(
    messages: DataFrame, fields: str, target: str, folder: str | None = None
) -> TableJob:
    """Replicate a table from its CDC messages. ``fields`` defines its columns other than ``id``.

    Invalid messages go to ``<target>/quarantine``. Changes are ordered by log position, so arrival
    order and replays do not affect the result. The stored table keeps a tombstone per deleted row.
    """
    folder = folder or f"{target}/table"
    mirror = ChangeTable.of_latest(
        messages.sparkSession, folder, ["row_id"], CHANGE_ORDER
    )

    def read() -> DataFrame:
        return mirror.read().filter("live").drop("live", "message_id")

    return _maintain_table(
        messages,
        lambda batch_df, _: _decode_row_versions(batch_df, fields),
        mirror,
        read,
        target,
    )


def count_mirrored_rows(
    messages: DataFrame,
    fields: str,
    keys: Sequence[str],
    target: str,
    folder: str | None = None,
) -> TableJob:
    """Maintain a CDC source table's live row count per key. Keys without rows are removed.

    The state store tracks each row's current grouping key, so a batch appends its count deltas
    without reading any table.
    """

    def sum_deltas(changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*keys)
            .agg(F.sum("cnt").alias("cnt"))
            .filter(F.col("cnt") != 0)
        )

    def compute_deltas(batch_df: DataFrame, _: int) -> SplitResult:
        materialized_df = materialize(batch_df)
        deltas = materialized_df.selectExpr(
            "stack(2, after, 1, before, -1) AS (version, cnt)"
        )
        changes = deltas.filter("version.live").select("version.*", "cnt")
        return SplitResult(
            changes, materialized_df.filter(F.isnotnull("invalid")).select("invalid.*")
        )

    changes, invalid_df = decode_changes(messages, fields)
    aggregations = dict.fromkeys([*CHANGE_ORDER, "live", *keys], "last")
    versions = combine_map_side(
        to_row_versions(changes), ["row_id"], aggregations, CHANGE_ORDER
    )
    updates = compute_key_updates(
        versions, ["row_id"], lambda a, b: b if b[:2] > a[:2] else a
    )
    quarantine_df = invalid_df.select(F.struct("*").alias("invalid"))
    combined_df = updates.unionByName(quarantine_df, allowMissingColumns=True)
    counts = ChangeTable(messages.sparkSession, folder or f"{target}/table", sum_deltas)
    return _maintain_table(combined_df, compute_deltas, counts, counts.read, target)


def maintain_version_history(
    messages: DataFrame, fields: str, target: str, folder: str | None = None
) -> TableJob:
    """Maintain SCD Type 2 history from CDC, with versions valid from ``from_pos`` until ``to_pos``.

    The current version has a null ``to_pos``. An out-of-order change is inserted between its
    adjacent versions, so arrival order and replays do not affect the result. As in any merge, each
    batch is joined to the stored table to find those versions.
    """
    spark = messages.sparkSession
    version_key = ["row_id", "from_pos"]
    history = ChangeTable.of_latest(
        spark, folder or f"{target}/table", version_key, ["written_in"]
    )

    def merge_versions(batch_df: DataFrame, batch_id: int) -> SplitResult:
        versions, invalid_df = _decode_row_versions(batch_df, fields)
        df = versions.withColumnRenamed("log_pos", "from_pos").withColumns(
            {
                "to_pos": F.lit(None).cast("long"),
                "written_in": F.lit(batch_id).cast("long"),
            }
        )
        if batch_id:
            min_positions = df.groupBy("row_id").agg(
                F.min("from_pos").alias("_earliest")
            )
            existing_df = history.combine(
                history.changes.read().join(min_positions, "row_id")
            )
            affected_df = existing_df.filter(
                "to_pos IS NULL OR to_pos > _earliest"
            ).drop("_earliest")
            df = df.unionByName(affected_df)
        deduplicated_df = materialize(
            latest_per_key(df, version_key, ["message_id", "written_in"])
        )
        ordered = OrderedRows.of(deduplicated_df, ["row_id"], ["from_pos"])
        changed_df = ordered.with_neighbours(F.col("from_pos"), _next=1).rows.filter(
            (F.col("written_in") == batch_id)
            | ~F.col("to_pos").eqNullSafe(F.col("_next"))
        )
        updates = {"to_pos": F.col("_next"), "written_in": F.lit(batch_id).cast("long")}
        return SplitResult(changed_df.withColumns(updates).drop("_next"), invalid_df)

    def read() -> DataFrame:
        df = history.read().filter("live").drop("live", "message_id", "written_in")
        return df.select(
            *version_key, "to_pos", *df.drop(*version_key, "to_pos").columns
        )

    return _maintain_table(messages, merge_versions, history, read, target)


def as_of(history: DataFrame, position: int) -> DataFrame:
    """Return the snapshot of a ``maintain_version_history`` table just after a log position."""
    still_valid = F.col("to_pos").isNull() | (F.col("to_pos") > position)
    return history.filter((F.col("from_pos") <= position) & still_valid).drop("to_pos")


def _decode_row_versions(messages: DataFrame, fields: str) -> SplitResult:
    changes, invalid_df = decode_changes(messages, fields, materialized=True)
    return SplitResult(to_row_versions(changes), invalid_df)


def _maintain_table(
    stream: DataFrame,
    compute_changes: Callable[[DataFrame, int], SplitResult],
    table: ChangeTable,
    read: Callable[[], DataFrame],
    target: str,
) -> TableJob:
    """Append each batch's changes to ``table``, and quarantine its invalid messages."""
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            changes, invalid_df = compute_changes(batch_df, batch_id)
            BatchFolder(spark, f"{target}/{QUARANTINE}").commit(invalid_df, batch_id)
            table.append(changes, batch_id)

    return TableJob(
        spark, stream.writeStream.foreachBatch(write_batch), target, read, stored=table
    )
