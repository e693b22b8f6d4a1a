"""Read and write binary files directly from tasks on the cluster's shared file system.

Each task attempt writes to a unique file name. A manifest, written last, lists only the files from
successful attempts, so orphaned files from a lost executor are never read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from os.path import abspath
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from clicktide.storage import SharedPath

MANIFEST = "_manifest.json"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = (
        path if urlsplit(path).scheme else f"file:{abspath(path)}"
    ).partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def new_file(
    folder: str, number: int, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create part file ``number`` for this task, deleting it if the ``with`` block raises."""
    name = (
        f"part-{TaskContext.get().partitionId():06d}-{number:04d}-{uuid4().hex}{suffix}"
    )
    fs, fs_path = _resolve_filesystem(f"{folder}/{name}")
    stream = fs.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield name, stream
    except BaseException:
        fs.delete_file(fs_path)
        raise


def require_empty_folder(spark: SparkSession, path: str) -> SharedPath:
    """Create and return the output folder, raising ``FileExistsError`` if it is not empty."""
    folder = SharedPath(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.make_folder()
    return folder


def write_manifest(folder: SharedPath, files_df: DataFrame) -> None:
    """Run the write tasks and record one manifest entry per file, in partition order."""
    (folder / MANIFEST).write_json([entry.asDict() for entry in files_df.collect()])


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Range-partition a file listing by ``file``, targeting one partition per row."""
    return files_df.repartitionByRange(max(1, files_df.count()), "file")
