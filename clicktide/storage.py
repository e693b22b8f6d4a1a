"""Path utilities and scratch tables on the cluster's shared file system.

Scratch data is stored under ``spark.checkpoint.dir``, so it survives executor loss. Data can only
be deleted through ``ManagedFolder``, which always creates a new folder.
"""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clicktide.session import is_local


class SharedPath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path = self._location.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(self.spark, self._location.getParent().toString())

    @property
    def name(self) -> str:
        return self._location.getName()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def numbered(self, label: str) -> list[int]:
        """Return the number parsed from each entry named ``<label>=<number>``."""
        prefix = f"{label}="
        return [
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        ]

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        """Write ``value`` as JSON atomically. An existing file is never overwritten."""
        staging_file = self.parent / f"_staged-{uuid4().hex}"
        stream = self._files.create(staging_file._location, False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        staging_file._rename(self)

    def _rename(self, target: "SharedPath") -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        self.path, self._location = target.path, target._location


class ManagedFolder(SharedPath):
    """A uniquely named folder created by this process, and therefore safe to move or delete."""

    def __init__(self, parent: SharedPath, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid4().hex}")
        self.make_folder()

    def publish_as(self, target: SharedPath) -> None:
        """Rename the folder to its final path. This is not atomic on object stores."""
        self._rename(target)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)


_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktide-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` or the process exits."""
    folder = ManagedFolder(SharedPath(spark, shared_root(spark)), f"clicktide-{label}")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running jobs do not accumulate them."""
    created_folders: list[ManagedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, to avoid recomputing it on reuse."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
