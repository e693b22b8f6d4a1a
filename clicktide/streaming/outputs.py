"""Streaming jobs with named outputs, each written to a subfolder of the job's target."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.sinks.batches import BatchFolder
from clicktide.storage import materialize, scratch_scope
from clicktide.streaming.jobs import StreamJob, append_to_files, commit_batches

MAIN = "main"
LATE = "late"
QUARANTINE = "quarantine"
TIMEOUTS = "timeouts"

Route = Callable[[DataFrame], Mapping[str, DataFrame]]


def all_to_main(rows: DataFrame) -> dict[str, DataFrame]:
    return {MAIN: rows}


def commit_main(
    stream: DataFrame,
    target: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamJob:
    """Commit each micro-batch to ``MAIN`` exactly once, applying ``transform`` first if given."""
    folder = f"{target}/{MAIN}"
    job = (
        commit_batches(stream, folder, transform)
        if transform
        else append_to_files(stream, folder)
    )
    return replace(job, target=target)


def commit_outputs(stream: DataFrame, target: str, route: Route) -> StreamJob:
    """Commit the outputs of ``route`` for each micro-batch; read one back with ``read(output)``.

    The batch is materialized once in the shared folder. After a crash, only the missing outputs
    are written. Empty outputs are skipped after the first batch.
    """
    spark = stream.sparkSession

    def commit(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            for name, rows in route(materialize(batch)).items():
                if batch_id == 0 or not rows.isEmpty():
                    BatchFolder(spark, f"{target}/{name}").commit(rows, batch_id)

    def read(output: str = MAIN) -> DataFrame:
        return BatchFolder(spark, f"{target}/{output}").read()

    return StreamJob(spark, stream.writeStream.foreachBatch(commit), target, read)


def result_or_late_schema(
    result: str | StructType, late: str | StructType
) -> StructType:
    """Return the schema for keyed logic that emits either a ``result`` or a ``late`` record."""
    result, late = (
        StructType.fromDDL(s) if isinstance(s, str) else s for s in (result, late)
    )
    return StructType().add("result", result).add("late", late)


def select_results(rows: DataFrame) -> DataFrame:
    """Select the keys and flattened non-null results from ``result_or_late_schema`` rows."""
    keys = rows.drop("result", "late").columns
    return rows.filter(F.isnotnull("result")).select(*keys, "result.*")


def commit_results_and_late_rows(
    stream: DataFrame, target: str, route: Route = all_to_main
) -> StreamJob:
    """Commit a ``result_or_late_schema`` stream: results via ``route``, late rows to ``LATE``."""

    def route_batch(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            **route(select_results(batch)),
            LATE: batch.filter(F.isnotnull("late")).select("late.*"),
        }

    return commit_outputs(stream, target, route_batch)
