from collections import Counter

import pytest

from clicktide.sinks.catalog import register_table, passing_prefix
from clicktide.streaming.replay import run_dropping_late_rows
from clicktide.streaming.sql import (
    insert_final_rows,
    maintain_materialized_view,
    query_views,
)
from tests import models
from tests.support import (
    assert_rows,
    assert_multisets_equal,
    delete_last_checkpoint_commit,
    create_dataframe,
    collect_tuples,
)

SCHEMA = "key string, id long, ts timestamp, value int"
COUNTS_SCHEMA = "key string, window_end timestamp, cnt long"


@pytest.fixture
def name(spark):
    with passing_prefix(spark) as prefix:
        yield prefix


def _build_sql_upsert_job(
    spark, source, statement, key_cols, table_name, target, **options
):
    aggregate_df = query_views(spark, statement, {"feed": source.stream})
    return maintain_materialized_view(
        aggregate_df, key_cols, table_name, target, **options
    )


@pytest.mark.parametrize("seconds", [3, 20])
def test_sql_watermark_clause_controls_when_windows_close(
    spark, inbox, target, name, seconds
):
    source = inbox("key string, ts timestamp")
    delay_ms = seconds * 1000
    statement = f"""
        SELECT key, window.end AS window_end, count(*) AS cnt
        FROM STREAM({name}_feed) WATERMARK ts DELAY OF INTERVAL {seconds} SECONDS
        GROUP BY key, window(ts, '5 seconds')"""

    def run_batch(rows, dropped=0):
        source.deliver(rows)
        register_table(
            spark, f"{name}_feed", "key string, ts timestamp", str(source.folder)
        )
        register_table(spark, name, COUNTS_SCHEMA, target)
        job = insert_final_rows(spark.sql(statement), name, target)
        assert run_dropping_late_rows(job) == dropped
        return job.read()

    assert_rows(run_batch([("a", 61_000), ("b", 64_999 + delay_ms)]), [])
    assert_rows(
        run_batch([("a", 60_000), ("b", 65_000 + delay_ms)]), [("a", 65_000, 2)]
    )
    closed_windows_df = run_batch([("late", 64_000), ("c", 200_000)], dropped=1)
    assert_rows(closed_windows_df.groupBy("key").sum("cnt"), [("a", 2), ("b", 2)])


def test_rejects_schema_mismatch_and_conflicting_table_location(
    spark, inbox, target, name
):
    register_table(spark, name, COUNTS_SCHEMA, target)
    with pytest.raises(ValueError, match="has the columns"):
        insert_final_rows(inbox(SCHEMA).stream, name, target)
    with pytest.raises(ValueError, match="already declared"):
        register_table(spark, name, COUNTS_SCHEMA, f"{target}-other")


def test_changelog_and_table_match_batch_result_after_every_run(
    spark, inbox, target, name
):
    statement = """
        SELECT sum(value) AS total, key, min(value) AS lowest, max(ts) AS newest, id % 2 AS sign,
               avg(CAST(value AS DECIMAL(12, 2))) AS mean, sort_array(collect_set(value)) AS seen
        FROM feed WHERE id % 7 <> 0 GROUP BY key, id % 2"""
    source = inbox(SCHEMA)
    events = models.random_events(3, 240, [None, -4, 2**31 - 1], span=9000)
    for batch_end in (80, 160, 240):
        job = _build_sql_upsert_job(
            spark, source, statement, ["key", "sign"], name, target
        )
        source.feed(job, events[batch_end - 80 : batch_end])
        expected_df = query_views(
            spark,
            statement,
            {"feed": create_dataframe(spark, SCHEMA, events[:batch_end])},
        )
        expected = list(map(repr, collect_tuples(expected_df)))
        net_row_counts = Counter()
        for op, *values, _ in collect_tuples(job.read()):
            net_row_counts[repr(tuple(values))] += 1 if op[0] == "+" else -1
        assert net_row_counts == Counter(expected)
        assert_multisets_equal(map(repr, collect_tuples(spark.table(name))), expected)
        delete_last_checkpoint_commit(target)
        # Simulate a restart: an in-memory catalog loses the table definition.
        spark.sql(f"DROP TABLE {name}_changes")


def test_skips_unchanged_rows_and_deletes_rows_that_fail_having_filter(
    spark, inbox, target, name
):
    source = inbox("key string, value int")
    statement = "SELECT key, sum(value) AS total FROM feed GROUP BY key"
    job = _build_sql_upsert_job(
        spark, source, statement, ["key"], name, target, having="nvl(total, 0) < 10"
    )
    source.feed(job, [("same", 1), ("leaves", 1), ("enters", 10), (None, None)])
    source.feed(job, [("same", 0), ("leaves", 9), ("enters", -1), (None, None)])
    source.feed(job, [(None, 2)])
    expected_changes = [
        ("+I", "same", 1, 0),
        ("+I", "leaves", 1, 0),
        ("+I", None, None, 0),
    ]
    expected_changes += [("-D", "leaves", 1, 1), ("+I", "enters", 9, 1)]
    assert_rows(
        job.read(), [*expected_changes, ("-U", None, None, 2), ("+U", None, 2, 2)]
    )
    assert_rows(spark.table(name), [("same", 1), ("enters", 9), (None, 2)])


def test_global_aggregate_requires_no_key(spark, inbox, target, name):
    source = inbox("value int")
    job = _build_sql_upsert_job(
        spark, source, "SELECT count(*) AS cnt FROM feed", [], name, target
    )
    source.feed_in_parts(job, [(1,), (2,)], 2)
    assert_rows(job.read(), [("+I", 1, 0), ("-U", 1, 1), ("+U", 2, 1)])
    assert_rows(spark.table(name), [(2,)])


@pytest.mark.parametrize("grouping", ["key HAVING count(*) < 3", "key, value"])
def test_rejects_query_that_could_leave_stale_rows(
    spark, inbox, target, name, grouping
):
    statement = f"SELECT key, count(*) AS cnt FROM feed GROUP BY {grouping}"
    with pytest.raises(ValueError):
        _build_sql_upsert_job(spark, inbox(SCHEMA), statement, ["key"], name, target)


KEYED_WINDOW_SQL = """SELECT key AS owner, upper(key) AS loud, w.start AS since, w.end AS until, n * 2 AS twice
           FROM (SELECT key, window(ts, '5 seconds') AS w, count(*) AS n FROM feed GROUP BY 1, 2)"""


@pytest.mark.parametrize(
    "key", [["owner", "twice"], ["owner", "loud"], ["since", "until"]]
)
def test_rejects_upsert_key_that_does_not_uniquely_identify_groups(
    spark, inbox, target, name, key
):
    with pytest.raises(ValueError, match="the key must"):
        _build_sql_upsert_job(spark, inbox(SCHEMA), KEYED_WINDOW_SQL, key, name, target)


def test_upsert_key_can_include_both_window_bounds(spark, inbox, target, name):
    source = inbox(SCHEMA)
    job = _build_sql_upsert_job(
        spark, source, KEYED_WINDOW_SQL, ["owner", "since", "until"], name, target
    )
    source.feed_in_parts(
        job, [("a", 1, 1000, 0), ("a", 2, 6000, 0), ("a", 3, 2000, 0)], 2
    )
    assert_rows(
        spark.table(name), [("a", "A", 0, 5000, 4), ("a", "A", 5000, 10_000, 2)]
    )
