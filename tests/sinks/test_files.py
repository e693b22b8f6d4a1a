from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clicktide.sinks.batches import BatchFolder
from clicktide.sinks.catalog import register_table
from clicktide.sinks.files import write_if_absent, write_outputs, write_table
from tests.support import assert_rows, create_dataframe


def test_partition_values_keep_string_type(spark, target):
    df = create_dataframe(spark, "day string, n int", [("0229", 1), ("0301", 2)])
    assert_rows(write_table(df, target, ["day"]), [("0229", 1), ("0301", 2)])
    assert Path(target, "day=0229").is_dir()


def test_write_table_fails_if_table_exists(spark, target):
    write_table(spark.range(1), target)
    with pytest.raises(AnalysisException):
        write_table(spark.range(2), target)


def test_output_partitions_can_be_read_independently(spark, target):
    write_outputs(
        spark.range(3), F.when(F.col("id") == 1, "side").otherwise("main"), target
    )
    assert_rows(spark.read.parquet(f"{target}/output=side"), [(1,)])
    assert_rows(spark.read.parquet(f"{target}/output=main"), [(0,), (2,)])


def test_write_if_absent_keeps_existing_rows(spark, target):
    write_if_absent(spark.range(1), f"{target}/_pinned")
    assert_rows(write_if_absent(spark.range(5), f"{target}/_pinned"), [(0,)])


def test_register_table_supports_quote_in_location(spark, tmp_path):
    table_name = register_table(
        spark, "quoted_location", "n int", str(tmp_path / "it's")
    )
    spark.sql(f"INSERT INTO {table_name} VALUES (1)")
    assert_rows(spark.read.parquet(str(tmp_path / "it's")), [(1,)])


def test_batch_commits_are_atomic_and_idempotent(spark, target):
    def abort_commit(staging_path):
        assert_rows(spark.read.text(f"{staging_path}/part-*"), [("a",)])
        raise InterruptedError

    sink = BatchFolder(spark, target, "text")
    lines_df = create_dataframe(spark, "line string", [("a",)])
    sink.commit(lines_df, 0)
    with pytest.raises(InterruptedError):
        sink.commit(lines_df, 1, abort_commit)
    assert_rows(spark.read.option("recursiveFileLookup", True).text(target), [("a",)])
    sink.commit(lines_df, 1)
    sink.commit(lines_df, 1)
    assert_rows(sink.read(), [("a",), ("a",)])


def test_partially_committed_batch_is_hidden_and_rewritten_on_retry(spark, target):
    sink = BatchFolder(spark, target)
    sink.commit(spark.range(1), 0)
    # Simulate a crash during a non-atomic (file-by-file) directory rename.
    spark.range(10, 11).write.parquet(f"{target}/batch=1")
    assert_rows(sink.read(), [(0,)])
    sink.commit(spark.range(10, 12), 1)
    assert_rows(sink.read(with_batch=True), [(0, 0), (10, 1), (11, 1)])
