"""Helpers for creating and reading small test tables. All timestamps are epoch milliseconds."""

import inspect
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clicktide.functions.times import SECOND
from clicktide.session import temporary_settings
from clicktide.sources.tables import SCHEMAS
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.replay import run_to_end


def _create_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = []
    for i, dtype in enumerate(arrow_schema.types):
        input_type = (
            pa.timestamp("ms", dtype.tz) if pa.types.is_timestamp(dtype) else dtype
        )
        columns.append(pa.array([row[i] for row in rows], input_type).cast(dtype))
    return pa.table(columns, schema=arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        _create_arrow_table(schema, list(rows)), StructType.fromDDL(schema)
    )


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    def column_to_list(column: pa.ChunkedArray) -> list:
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        micros = column.cast(pa.int64()).to_pylist()
        return [
            ts if ts is None else ts / 1000 if ts % 1000 else ts // 1000
            for ts in micros
        ]

    return list(zip(*map(column_to_list, table.columns)))


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return _arrow_to_tuples(rows.toArrow())


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    assert_multisets_equal(collect_tuples(actual), expected)


def assert_multisets_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, reporting a sample of any mismatches."""
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"unexpected {extra[:5]}, missing {missing[:5]}"


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's DuckDB reference query, or None if it has no SQL equivalent."""
    constant_name = f"{job.__name__.upper().removesuffix('_SQL')}_SQL"
    return getattr(inspect.getmodule(job), constant_name, None)


def run_duckdb_query(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the archived feeds and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        table = pa.table(connection.sql(sql))
    return table.column_names, _arrow_to_tuples(table)


def write_archive(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write each archived feed to Parquet, using an empty table if no rows are provided."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _create_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def count_rows_per_file(folder: str | Path) -> dict[Path, int]:
    """Return the row count of each Parquet file under a directory."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(folder).rglob("*.parquet")
    }


@contextmanager
def writing_at_most(rows: int, folder: str | Path) -> Iterator[None]:
    existing_files = count_rows_per_file(folder)
    yield
    assert (
        0
        < sum(
            n
            for file, n in count_rows_per_file(folder).items()
            if file not in existing_files
        )
        <= rows
    )


def read_state_store(
    job: StreamJob, state_var_name: str | None = None, **options
) -> DataFrame:
    """Read a job's state store, optionally selecting a single state variable."""
    state_var_options = {"stateVarName": state_var_name} if state_var_name else {}
    return job.spark.read.load(
        f"{job.target}/_checkpoint", "statestore", **state_var_options, **options
    )


def delete_last_checkpoint_commit(target: str) -> None:
    """Simulate a crash between writing a batch to the sink and committing it to the checkpoint."""
    commits_dir = Path(target, "_checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def use_small_arrow_batches(spark: SparkSession):
    """Temporarily reduce the Arrow batch size so that groups span multiple batches."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )


@contextmanager
def running(job: StreamJob) -> Iterator[StreamingQuery]:
    query = job.start(every=SECOND / 10)
    try:
        yield query
    finally:
        query.stop()


class FileStreamInput:
    """A streaming file source whose input directory tests populate one file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        folder.mkdir()
        self.folder, self._schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, rows: Sequence[tuple]) -> None:
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            _create_arrow_table(self._schema, rows), self.folder / f"_{name}"
        )
        (self.folder / f"_{name}").rename(self.folder / name)

    def feed(
        self, job: StreamJob, rows: Sequence[tuple], end: EventTime | None = None
    ) -> None:
        """Write rows and run the job from its checkpoint, signaling end of input if `end` is set."""
        self.deliver(rows)
        run_to_end(job, time=end)

    def feed_in_parts(
        self,
        job: StreamJob,
        rows: Sequence[tuple],
        num_batches: int,
        end: EventTime | None = None,
    ) -> None:
        batch_size = -(-len(rows) // num_batches)
        for start in range(0, len(rows), batch_size):
            self.feed(
                job,
                rows[start : start + batch_size],
                end if start + batch_size >= len(rows) else None,
            )
