"""Exactly-once file sink for streaming queries."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.storage import ManagedFolder, SharedPath


@dataclass(frozen=True)
class BatchFolder:
    """An append-only sink with one ``batch=<id>`` folder per micro-batch.

    A batch is committed by writing a marker after its data, and ``read`` relies only on these
    markers. Data is first written to a hidden staging folder, so on file systems with atomic rename
    other readers never see a partial batch. A batch replayed after a crash is skipped if it was
    already committed.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def has(self, batch_id: int) -> bool:
        return self._marker(batch_id).exists()

    def batches(self) -> list[int]:
        return sorted(
            SharedPath(self.spark, f"{self.folder}/_commits").numbered("batch")
        )

    def path_of(self, batch_id: int) -> str:
        """Return the path of a committed batch's data folder."""
        name = self._marker(batch_id).read_json()["folder"]
        return SharedPath(self.spark, f"{self.folder}/{name}").path

    def commit(
        self,
        df: DataFrame,
        batch_id: int,
        before_commit: Callable[[str], None] | None = None,
    ) -> None:
        """Write and commit a batch, unless it is already committed.

        ``before_commit`` is called with the staging path and can abort the commit by raising.
        """
        if self.has(batch_id):
            return
        root = SharedPath(self.spark, self.folder)
        staging_folder = ManagedFolder(root, "_staged")
        df.write.save(staging_folder.path, self.file_format, mode="append")
        if before_commit:
            before_commit(staging_folder.path)
        # A failed attempt may have left partial data at the target. If so, keep the staging path.
        if not (target := root / f"batch={batch_id}").exists():
            staging_folder.publish_as(target)
        marker = {"folder": staging_folder.name, "schema": df.schema.jsonValue()}
        self._marker(batch_id).write_json(marker)

    def read(
        self, batch_ids: Iterable[int] | None = None, *, with_batch: bool = False
    ) -> DataFrame:
        """Read all or selected committed batches, optionally including the ``batch`` ID column."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        markers = {
            batch_id: self._marker(batch_id).read_json() for batch_id in selected_ids
        }
        if not markers:
            raise FileNotFoundError(f"nothing has been committed to {self.folder} yet")
        is_text = self.file_format == "text"
        schema = (
            None if is_text else StructType.fromJson(markers[max(markers)]["schema"])
        )

        def load_folders(names: list[str], **options: str) -> DataFrame:
            paths = [f"{self.folder}/{name}" for name in names]
            return self.spark.read.load(paths, self.file_format, schema, **options)

        folders = {batch_id: marker["folder"] for batch_id, marker in markers.items()}
        partition_folders = [
            name for name in folders.values() if name.startswith("batch=")
        ]
        dfs = (
            [load_folders(partition_folders, basePath=self.folder)]
            if partition_folders
            else []
        )
        dfs += (
            load_folders([f"{name}/*"]).withColumn("batch", F.lit(batch_id))
            for batch_id, name in folders.items()
            if not name.startswith("batch=")
        )
        combined_df = reduce(DataFrame.union, dfs)
        return combined_df if with_batch else combined_df.drop("batch")

    def _marker(self, batch_id: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/_commits/batch={batch_id}")
