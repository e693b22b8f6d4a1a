import sqlite3
from contextlib import closing
from functools import partial

import pytest
from pyspark.sql import functions as F

from clicktide.sinks.change_table import ChangeTable
from clicktide.sinks.database import DatabaseTable
from clicktide.streaming.tables import upsert_latest_to_database
from tests.support import (
    FileStreamInput,
    assert_rows,
    create_dataframe,
    count_rows_per_file,
    writing_at_most,
)

SCHEMA = "username string, url string, n long"
INITIAL_ROWS = [("ann", "/a", 1), ("ann", "/b", 2), ("", "/c", 3)]
SECOND = [("ann", None, 4), ("bob", "/d", 5)]
LATEST_ROWS = [("", "/c", 3), ("ann", None, 4), ("bob", "/d", 5)]


def _create_latest_urls_table(spark, target):
    return ChangeTable.of_latest(spark, target, ["username"], ["n"])


def test_replaying_older_batch_keeps_latest_rows(spark, target):
    for batch_id, rows in enumerate((INITIAL_ROWS, SECOND, [], INITIAL_ROWS)):
        _create_latest_urls_table(spark, target).append(
            create_dataframe(spark, SCHEMA, rows), batch_id
        )
    assert_rows(_create_latest_urls_table(spark, target).read(), LATEST_ROWS)


def test_upsert_into_large_table_writes_only_changed_rows(spark, target):
    table = _create_latest_urls_table(spark, target)
    table.append(
        create_dataframe(spark, SCHEMA, [(str(i), "/", 0) for i in range(5000)]), 0
    )
    with writing_at_most(30, target):
        table.append(
            create_dataframe(spark, SCHEMA, [(str(i), "/new", 1) for i in range(30)]), 1
        )
    assert_rows(table.read().groupBy("url").count(), [("/", 4970), ("/new", 30)])


def test_compaction_creates_new_table_and_preserves_original(spark, target, tmp_path):
    table = _create_latest_urls_table(spark, target)
    compacted_path = str(tmp_path / "compacted")
    for batch_id, rows in enumerate((SECOND, INITIAL_ROWS, INITIAL_ROWS)):
        table.append(create_dataframe(spark, SCHEMA, rows), batch_id)
    row_counts_before = count_rows_per_file(target)
    assert_rows(table.compact(compacted_path).changes.read([2]), LATEST_ROWS)
    assert count_rows_per_file(target) == row_counts_before
    with pytest.raises(FileExistsError):
        table.compact(compacted_path)


def test_changes_can_empty_table_and_duplicate_batch_is_ignored(spark, target):
    def compute_net_totals(df):
        return df.groupBy("username").agg(F.sum("n").alias("n")).filter("n != 0")

    table = ChangeTable(spark, target, compute_net_totals)
    for batch_id, delta in ((0, 2), (1, -2), (1, -2)):
        table.append(
            create_dataframe(spark, "username string, n long", [(None, delta)]),
            batch_id,
        )
    assert_rows(table.read(), [])


def test_database_upsert_keeps_latest_row_per_key(spark, tmp_path, target):
    connect = partial(sqlite3.connect, str(tmp_path / "visits.sqlite"), timeout=60)
    table = DatabaseTable(
        connect, "last_url", ["username"], "?", connections=2, rows_per_commit=1
    )
    source = FileStreamInput(spark, tmp_path / "inbox", SCHEMA)
    job = upsert_latest_to_database(source.stream, table, ["n"], target)
    with closing(connect()) as connection:
        connection.execute(
            "CREATE TABLE last_url (username TEXT PRIMARY KEY, url TEXT, n INT)"
        )
        for rows in (INITIAL_ROWS, SECOND, INITIAL_ROWS):
            source.feed(job, rows)
        assert (
            connection.execute("SELECT * FROM last_url ORDER BY 1").fetchall()
            == LATEST_ROWS
        )
