"""Jobs that register CSV exports of visits as tables and populate result tables with SQL."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.calendar import to_instant, parse_local_timestamp
from clicktide.functions.times import SECOND
from clicktide.operators.routing import split_rows
from clicktide.plans.inputs import LOCAL_ZONE
from clicktide.sinks.catalog import register_table, passing_prefix
from clicktide.sinks.files import write_lines
from clicktide.sources.tables import read_table
from clicktide.sources.visit_csv import register_visit_csv, parse_visit_csv
from clicktide.storage import scratch_folder
from clicktide.streaming.event_time import EventTime, unshifted_time_sql
from clicktide.streaming.jobs import StreamJob, append_to_files, append_to_table
from clicktide.streaming.replay import (
    bounded_event_time,
    restore_text_files,
    run_to_end,
)

CSV_WATERMARK_DELAY = 3 * SECOND

INSERT_USER_COUNTS_STATEMENT = """
    INSERT INTO IDENTIFIER(:result)
    SELECT username, count(username) FROM IDENTIFIER(:visits) GROUP BY username"""

# The view's ``clock`` treats the files' local timestamps as UTC, so the window end is computed as
# an offset from the epoch.
CSV_WINDOW_COUNTS_STATEMENT = f"""
    SELECT username,
           TIMESTAMP_NTZ '1970-01-01 00:00:00'
               + unix_micros({unshifted_time_sql("window.end")}) * INTERVAL 1 MICROSECOND AS end_time,
           count(username) AS cnt
    FROM IDENTIFIER(:visits)
    GROUP BY username, window(clock, '5 seconds')"""


def count_csv_users(
    spark: SparkSession, table_name: str, input_dir: str, target: str
) -> str:
    """Insert per-user visit counts from the CSV exports into a new table and return its name."""
    write_lines(
        register_visit_csv(spark, table_name, input_dir).rejected,
        f"{target}/quarantine",
    )
    result_table = register_table(
        spark, f"{table_name}_counts", "username string, cnt long", f"{target}/counts"
    )
    spark.sql(
        INSERT_USER_COUNTS_STATEMENT,
        args={"visits": table_name, "result": result_table},
    )
    return result_table


def count_csv_windows(
    spark: SparkSession, table_name: str, input_dir: str, time: EventTime, target: str
) -> tuple[StreamJob, StreamJob]:
    """Build two streaming jobs on CSV exports: one counts visits, one quarantines invalid lines.

    Counts per user and five-second window, in the files' local time, are appended to
    ``<table_name>_counts``.
    """
    visits_df, malformed_df = register_visit_csv(
        spark, table_name, input_dir, streaming=True
    )
    valid_df, null_time_df = split_rows(visits_df, F.col("visit_time").isNotNull())
    events_df = valid_df.withColumn("_instant", to_instant(F.col("visit_time"), "UTC"))
    time.with_clock(events_df, "_instant").drop("_instant").createOrReplaceTempView(
        f"{table_name}_timed"
    )

    counts_df = spark.sql(
        CSV_WINDOW_COUNTS_STATEMENT, args={"visits": f"{table_name}_timed"}
    )
    schema = "username string, end_time timestamp_ntz, cnt long"
    result_table = register_table(
        spark, f"{table_name}_counts", schema, f"{target}/counts"
    )
    return (
        append_to_table(counts_df, result_table, f"{target}/counts"),
        append_to_files(
            malformed_df.union(null_time_df.select("line")),
            f"{target}/quarantine",
            "text",
        ),
    )


@contextmanager
def _restored_exports(spark: SparkSession, tables: str) -> Iterator[tuple[str, str]]:
    """Yield a unique table name and the directory of restored exports.

    Catalog entries registered under that name are dropped on exit.
    """
    with passing_prefix(spark) as table_name:
        yield table_name, restore_text_files(
            read_table(spark, tables, "visit_csv_lines"), "line"
        )


_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""
_CSV_LINE_PATTERN = (
    f"^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?$"
)
_VALID_TIME_PATTERN = r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
CSV_VISITS_SQL = f"""(
    SELECT f[1] AS username, f[2] AS url, f[3] AS local_time
    FROM (SELECT [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
                  FOR x IN [regexp_extract(line, '{_CSV_LINE_PATTERN}', 1),
                            regexp_extract(line, '{_CSV_LINE_PATTERN}', 2),
                            regexp_extract(line, '{_CSV_LINE_PATTERN}', 3)]] AS f
          FROM visit_csv_lines WHERE regexp_matches(line, '{_CSV_LINE_PATTERN}')))"""


def csv_user_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count visits per user in the CSV exports, using a SQL insert between registered tables.

    Malformed lines are quarantined, and the time field is ignored. Because ``count(username)``
    skips nulls, lines without a username produce a single row with a count of 0.
    """
    with _restored_exports(spark, tables) as (table_name, input_dir):
        return spark.table(
            count_csv_users(spark, table_name, input_dir, scratch_folder(spark, "csv"))
        )


CSV_USER_COUNTS_SQL = (
    f"SELECT username, count(username) AS cnt FROM {CSV_VISITS_SQL} GROUP BY ALL"
)


def csv_user_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream visit counts per user and five-second window from a CSV table into a result table.

    ``end_time`` stays in the exports' local time. The watermark allows data in later files to be
    three seconds late. Malformed lines and lines without a valid timestamp are quarantined.
    """
    with _restored_exports(spark, tables) as (table_name, input_dir):
        time = bounded_event_time(spark, CSV_WATERMARK_DELAY)
        jobs = count_csv_windows(
            spark, table_name, input_dir, time, scratch_folder(spark, "csv")
        )
        run_to_end(*jobs, time=time)
        return spark.table(f"{table_name}_counts")


CSV_USER_WINDOW_COUNTS_SQL = rf"""
    SELECT username, time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS end_time,
           count(username) AS cnt
    FROM (SELECT username, try_cast(local_time AS TIMESTAMP) AS ts FROM {CSV_VISITS_SQL}
          WHERE regexp_full_match(local_time, '\d{{4}}-\d\d-\d\d{_VALID_TIME_PATTERN}'))
    WHERE ts IS NOT NULL GROUP BY ALL"""


def local_time_to_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the CSV exports' local timestamps to epoch milliseconds, or null if unparseable.

    This makes the exports comparable with the other feeds. Date-only values are treated as local
    midnight. Parsing is strict, so padded or differently formatted values become null.
    """
    visits_df = parse_visit_csv(read_table(spark, tables, "visit_csv_lines")).accepted
    visit_ts = to_instant(
        parse_local_timestamp(F.col("local_time"), allow_date=True), LOCAL_ZONE
    )
    return visits_df.select(
        "username", "url", "local_time", F.unix_millis(visit_ts).alias("epoch_ms")
    )


LOCAL_TIME_TO_EPOCH_SQL = rf"""
    SELECT username, url, local_time,
           CASE WHEN regexp_full_match(local_time, '\d{{4}}-\d\d-\d\d({_VALID_TIME_PATTERN})?')
                THEN epoch_ms(try_cast(local_time AS TIMESTAMP) - INTERVAL 8 HOUR) END AS epoch_ms
    FROM {CSV_VISITS_SQL}"""
