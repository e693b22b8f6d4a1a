"""Run a batch operator on every micro-batch, persisting small state tables between batches.

This supports jobs that need a per-row watermark, which Spark does not provide. Their state is
small: a high-water mark, or the partial aggregates of open windows. Sliding window rankings retain
the counts of recent panes in the same way.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from clicktide.sinks.batches import BatchFolder
from clicktide.storage import ManagedFolder, SharedPath, scratch_scope
from clicktide.streaming.jobs import StreamJob, drain
from clicktide.streaming.outputs import MAIN

_MANIFEST_FILE = "contents.json"


class MicroBatchContext:
    """Gives a micro-batch access to the job's outputs and the previous batch's state tables.

    ``notes`` is a small JSON-serializable dict that persists across batches.
    """

    def __init__(self, target: SharedPath, number: int):
        self.number, self._target = number, target
        manifest = _manifest_path(target, number - 1).read_json() if number else {}
        self.notes: dict = manifest.get("notes", {})
        self._received: dict[str, dict] = manifest.get("tables", {})
        self._handed_on: dict[str, dict] = {}
        self._made: list[ManagedFolder] = []

    def output(self, name: str) -> BatchFolder:
        return BatchFolder(self._target.spark, (self._target / name).path)

    def emit(self, df: DataFrame, output: str = MAIN) -> None:
        """Commit this batch's rows for one output. Call it at most once per output.

        An output is readable only after its first write, so the first batch should write them all.
        """
        self.output(output).commit(df, self.number)

    def carry(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as a state table for the next batch and return the stored copy."""
        folder = ManagedFolder(self._target / "_tables", name)
        self._made.append(folder)
        df.write.parquet(folder.path, "append")
        self._handed_on[name] = {"folder": folder.name, "schema": df.schema.jsonValue()}
        return self._read(self._handed_on[name])

    def carried(self, name: str) -> DataFrame | None:
        """Return the state table that the previous batch saved as ``name``, if any."""
        return self._read(self._received[name]) if name in self._received else None

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the state table ``name``, filling missing columns with null."""
        state_df = self.carried(name)
        return (
            df
            if state_df is None
            else df.unionByName(state_df, allowMissingColumns=True)
        )

    def commit(self, owned_folders: list[ManagedFolder]) -> None:
        """Publish this batch's state manifest and delete the previous state this process wrote."""
        manifest_folder = ManagedFolder(self._target / "_carried", "staged")
        (manifest_folder / _MANIFEST_FILE).write_json(
            {"tables": self._handed_on, "notes": self.notes}
        )
        manifest_folder.publish_as(_manifest_path(self._target, self.number).parent)
        stale_folders, owned_folders[:] = list(owned_folders), [
            manifest_folder,
            *self._made,
        ]
        for folder in stale_folders:
            folder.remove()

    def _read(self, table_info: dict) -> DataFrame:
        reader = self._target.spark.read.schema(
            StructType.fromJson(table_info["schema"])
        )
        return reader.parquet(f"{self._target.path}/_tables/{table_info['folder']}")


def process_micro_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, MicroBatchContext], None],
    target: str,
) -> StreamJob:
    """Call ``batch_fn`` on every micro-batch; ``read(output)`` returns the emitted rows.

    Outputs are committed before the state tables. After a crash the batch is replayed with the same
    state and input rows, and only the outputs that are still missing are written.
    """
    spark = stream.sparkSession
    root = SharedPath(spark, target)
    owned_folders: list[ManagedFolder] = []

    def process_batch(batch_df: DataFrame, number: int) -> None:
        if _manifest_path(root, number).exists():
            return drain(batch_df)
        context = MicroBatchContext(root, number)
        with scratch_scope():
            batch_fn(batch_df, context)
        context.commit(owned_folders)

    def read(output: str = MAIN) -> DataFrame:
        return BatchFolder(spark, (root / output).path).read()

    return StreamJob(
        spark, stream.writeStream.foreachBatch(process_batch), target, read
    )


class RetainedRows:
    """Retains rows across a job's micro-batches while they satisfy a retention condition."""

    def __init__(self, target: SharedPath):
        self._target = target
        self._own: list[ManagedFolder] = []

    def add(self, df: DataFrame, number: int, retain_condition: Column) -> DataFrame:
        """Add batch ``number`` and return the rows retained so far. Idempotent on replay."""
        if _manifest_path(self._target, number).exists():
            drain(df)
        else:
            context = MicroBatchContext(self._target, number)
            context.carry(
                "recent", context.with_carried("recent", df).filter(retain_condition)
            )
            context.commit(self._own)
        return MicroBatchContext(self._target, number + 1).carried("recent")


def _manifest_path(target: SharedPath, number: int) -> SharedPath:
    return target / f"_carried/batch={number}/{_MANIFEST_FILE}"
