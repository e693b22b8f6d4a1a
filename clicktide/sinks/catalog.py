"""Catalog tables for SQL jobs. Tables are external, so dropping one does not delete its files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clicktide.sinks.batches import BatchFolder
from clicktide.storage import SharedPath


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def register_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    folder: str,
    file_format: str = "parquet",
    clauses: str = "",
) -> str:
    """Register an external table at ``folder`` if it does not exist, and return its name."""
    location = SharedPath(spark, folder).path
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING {file_format} {clauses} "
            f"COMMENT {_quote_sql_string(location)} LOCATION {_quote_sql_string(location)}",
            args={"name": name},
        )
    elif spark.catalog.getTable(name).description != location:
        raise ValueError(f"{name} is already declared, and not over {folder}")
    return name


def register_batch_table(name: str, schema: StructType, sink: BatchFolder) -> None:
    """Register a table with one partition per batch committed to ``sink``."""
    schema_ddl = f"{schema.toNullable().toDDL()}, batch long"
    register_table(
        sink.spark, name, schema_ddl, sink.folder, clauses="PARTITIONED BY (batch)"
    )
    if batch_ids := sink.batches():
        add_batch_partitions(name, sink, batch_ids)


def add_batch_partitions(
    name: str, sink: BatchFolder, batch_ids: Sequence[int]
) -> None:
    """Idempotently add committed batches as partitions of a ``register_batch_table`` table."""
    partitions = (
        f"PARTITION (batch = {n}) LOCATION {_quote_sql_string(sink.path_of(n))}"
        for n in batch_ids
    )
    sink.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")


@contextmanager
def passing_prefix(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name prefix, and drop all tables and views with that prefix on exit."""
    prefix = f"passing_{uuid4().hex}"
    try:
        yield prefix
    finally:
        for object_type in ("VIEW", "TABLE"):
            for _, name, _ in spark.sql(
                f"SHOW {object_type}S LIKE '{prefix}*'"
            ).collect():
                spark.sql(f"DROP {object_type} {name}")


def _quote_sql_string(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
