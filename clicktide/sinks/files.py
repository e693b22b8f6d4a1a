"""File sinks for batch jobs. Existing data is never overwritten."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.storage import ManagedFolder, SharedPath

BYTE_ORDER_MARK = "\ufeff"


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_outputs(df: DataFrame, output_name: Column, folder: str) -> DataFrame:
    """Write each row to ``<folder>/output=<name>`` and return a DataFrame that reads all outputs.

    This writes the main output and its side outputs in a single pass.
    """
    return write_table(df.withColumn("output", output_name), folder, ["output"])


def write_lines(lines: DataFrame, folder: str, mode: str = "error") -> None:
    """Write a single string column as text files that round-trip through ``read.text``."""
    text = lines[0]
    # Readers strip a file's leading BOM, so prepend another if the first line starts with one.
    is_first_row = row_in_task() == 0
    bom_prefix = F.when(
        is_first_row & text.startswith(BYTE_ORDER_MARK), F.lit(BYTE_ORDER_MARK)
    )
    writer = lines.select(F.concat_ws("", bom_prefix, text)).write
    writer.mode(mode).option("maxRecordsPerFile", 0).text(folder)


def row_in_task() -> Column:
    """Return the zero-based row index within a partition: the low 33 bits of Spark's row ID."""
    return F.monotonically_increasing_id() % 2**33


def write_if_absent(df: DataFrame, folder: str) -> DataFrame:
    """Read the table in ``folder``, first writing ``df`` there atomically if it does not exist."""
    spark = df.sparkSession
    target = SharedPath(spark, folder)
    if not target.exists():
        staging_folder = ManagedFolder(target.parent, "_staged")
        df.write.parquet(staging_folder.path, mode="append")
        staging_folder.publish_as(target)
    return spark.read.schema(df.schema).parquet(f"{folder}/*.parquet")
