"""Encode updating results as changelogs of inserts, retractions, updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.aggregates import latest_per_key

INSERT = "+I"
RETRACT = "-U"
UPDATE = "+U"
DELETE = "-D"

# Sort order of the CDC events for a row: log position, then message id.
CHANGE_ORDER = ("log_pos", "message_id")


def count_changelog(running_counts: DataFrame) -> DataFrame:
    """Convert rows with a running ``cnt`` to a changelog, with the change type in ``op``.

    A count of 1 emits an insert. Each later count retracts the previous count and emits an update.
    """
    ops = F.when(F.col("cnt") == 1, F.array(F.lit(INSERT))).otherwise(
        F.lit([RETRACT, UPDATE])
    )
    changes = running_counts.withColumn("op", F.explode(ops))
    return changes.withColumn(
        "cnt", F.col("cnt") - (F.col("op") == RETRACT).cast("long")
    )


def derive_changes(updates: DataFrame) -> DataFrame:
    """Convert keyed ``before`` and ``after`` structs to changelog rows of ``op``, keys and values.

    A null struct means the row does not exist. Structs that are null-safe equal emit no change.
    """
    before, after = F.col("before"), F.col("after")
    old_op = F.when(after.isNull(), DELETE).otherwise(RETRACT)
    new_op = F.when(before.isNull(), INSERT).otherwise(UPDATE)
    keys = updates.drop("before", "after").columns
    return (
        updates.filter(~before.eqNullSafe(after))
        .select(
            *keys,
            F.stack(F.lit(2), old_op, before, new_op, after).alias("op", "_image"),
        )
        .filter(F.isnotnull("_image"))
        .select("op", *keys, "_image.*")
    )


def to_changelog(changes: DataFrame) -> DataFrame:
    """Deduplicate a decoded CDC feed and convert it to ``row_id, log_pos, change_kind, image``."""
    deduplicated = latest_per_key(changes, ["row_id", "log_pos"], ["message_id"])
    change_kinds = (
        F.when(F.col("op") == "u", F.lit([RETRACT, UPDATE]))
        .when(F.col("op") == "d", F.lit([DELETE]))
        .otherwise(F.lit([INSERT]))
    )
    uses_before_image = F.col("change_kind").isin(RETRACT, DELETE)
    image = F.when(uses_before_image, F.col("before")).otherwise(F.col("after"))
    return deduplicated.withColumn("change_kind", F.explode(change_kinds)).select(
        "row_id", "log_pos", "change_kind", image.alias("image")
    )


def to_row_versions(changes: DataFrame) -> DataFrame:
    """Return the row version produced by each change.

    A delete produces a tombstone with ``live`` set to false. Retaining tombstones prevents an
    older, late-arriving change from restoring a deleted row.
    """
    fields = [name for name in changes.schema["after"].dataType.names if name != "id"]
    return changes.select(
        "row_id",
        *(F.col("after")[name].alias(name) for name in fields),
        *CHANGE_ORDER,
        (F.col("op") != "d").alias("live"),
    )
