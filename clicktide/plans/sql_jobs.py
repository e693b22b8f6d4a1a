"""SQL-defined jobs: streaming result tables and queries that call Python UDTFs and UDAFs."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.sql_functions import (
    register_aggregate,
    register_table_functions,
)
from clicktide.plans.inputs import FIVE_SECOND_BOUNDS_SQL, VISITS_SQL, in_utc_sql
from clicktide.sinks.catalog import register_table, passing_prefix
from clicktide.sources.tables import SCHEMAS, read_table
from clicktide.storage import scratch_folder
from clicktide.streaming.event_time import shifted_time_sql, unshifted_time_sql
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.replay import Replay, run_dropping_late_rows
from clicktide.streaming.sql import (
    insert_final_rows,
    maintain_materialized_view,
    query_views,
)

# Input is ingested in daily batches at these cutoffs, plus a final batch for the remaining rows.
BATCH_CUTOFFS = (
    datetime(2024, 2, 28, 13, tzinfo=UTC),
    datetime(2024, 2, 29, 13, tzinfo=UTC),
)

_BATCH_NUMBER_SQL = " + ".join(
    ["1", *(f"(arrival_ts >= '{at:%F %T}')::INT" for at in BATCH_CUTOFFS)]
)

WINDOW_COUNT_COLUMNS = "username string, window_start timestamp, window_end timestamp, cnt long, round_no int"

# Filter out future-dated visits before they can advance the watermark.
WINDOW_COUNTS_STATEMENT = f"""
    SELECT username, {unshifted_time_sql("window.start")} AS window_start,
           {unshifted_time_sql("window.end")} AS window_end, count(username) AS cnt,
           :round_no AS round_no
    FROM (SELECT * FROM STREAM(IDENTIFIER(:visits)) WHERE ts <= arrival_ts + INTERVAL 5 SECONDS)
         WATERMARK {shifted_time_sql("ts")} AS clock DELAY OF INTERVAL 3 SECONDS
    GROUP BY username, window(clock, '5 seconds')"""

KEY_TOTALS_STATEMENT = """
    SELECT item_key, sum(amount) AS total, min(amount) AS min_amount, max(amount) AS max_amount
    FROM live_values GROUP BY item_key"""

PATH_DRILLDOWN_STATEMENT = """
    SELECT path_prefix, depth, count(*) AS visits, count(DISTINCT username) AS users
    FROM page_visits, LATERAL path_prefixes_outer(url)
    GROUP BY path_prefix, depth"""

# Count with a window function over the grouping keys so the count and median share one shuffle.
SENSOR_MEDIANS_STATEMENT = """
    WITH windowed AS (
        SELECT sensor_id, temperature, window(arrival_ts, '5 seconds') AS span
        FROM sensor_readings WHERE sensor_id IS NOT NULL AND abs(temperature) < double('inf')),
    counted AS (SELECT *, count(*) OVER (PARTITION BY sensor_id, span) AS cnt FROM windowed)
    SELECT sensor_id, span.start AS window_start, span.end AS window_end,
           middle_value(temperature) AS median_temperature, cnt
    FROM counted GROUP BY sensor_id, span, cnt"""


def sql_watermark_windows_stream(
    spark: SparkSession, tables: str, statement: str = WINDOW_COUNTS_STATEMENT
) -> DataFrame:
    """Count visits per user and five-second window, with event time and watermark defined in SQL.

    The job runs once per ingested batch, reading one catalog table and writing to another.
    ``round_no`` identifies the run that closed a window. Open windows carry over to the next run
    without emitting rows, and visits that arrive after their window has closed are dropped.
    """
    visits = read_table(spark, tables, "page_visits")
    target = scratch_folder(spark, "counts")
    replay = Replay(visits, pick_ups=BATCH_CUTOFFS)
    with passing_prefix(spark) as prefix:
        source_table = f"{prefix}_visits"
        result_table = f"{prefix}_counts"
        register_table(
            spark, source_table, SCHEMAS["page_visits"], replay.parquet_folder(visits)
        )
        register_table(spark, result_table, WINDOW_COUNT_COLUMNS, target)
        for round_no in replay.rounds():
            counts = spark.sql(
                statement, args={"visits": source_table, "round_no": round_no}
            )
            job = insert_final_rows(counts, result_table, target)
            run_dropping_late_rows(job)
        return job.read()


SQL_WATERMARK_WINDOWS_STREAM_SQL = f"""
    WITH kept AS (
        SELECT username, ts, {FIVE_SECOND_BOUNDS_SQL}, {_BATCH_NUMBER_SQL} AS came_in
        FROM {VISITS_SQL} WHERE ts <= arrival_ts + INTERVAL 5 SECOND),
    rounds AS (
        SELECT came_in AS round_no, max(ts) - INTERVAL 3 SECOND AS watermark FROM kept GROUP BY ALL)
    SELECT username, window_start, window_end, count(username) AS cnt, round_no
    FROM (SELECT *, (SELECT min(round_no) FROM rounds WHERE watermark >= window_end) AS round_no
          FROM kept)
    WHERE came_in <= round_no GROUP BY ALL"""


def maintain_key_totals_table(
    keyed_values: DataFrame,
    target: str,
    statement: str = KEY_TOTALS_STATEMENT,
    key_columns: Sequence[str] = ("item_key",),
    view_name: str = "key_totals",
) -> StreamJob:
    """Maintain an aggregate over ``live_values`` as a materialized view and emit its changelog."""
    totals = query_views(
        keyed_values.sparkSession, statement, {"live_values": keyed_values}
    )
    return maintain_materialized_view(totals, key_columns, view_name, target)


def sql_aggregate_changelog(
    spark: SparkSession,
    tables: str,
    statement: str = KEY_TOTALS_STATEMENT,
    key_columns: Sequence[str] = ("item_key",),
) -> DataFrame:
    """Return a SQL aggregate's per-batch changelog of inserts, retractions and updates.

    Consumers stay in sync by applying the rows in ``round_no`` order. Unchanged keys emit no rows.
    The default statement computes the total, minimum and maximum amount per key.
    """
    values = read_table(spark, tables, "keyed_values")
    target = scratch_folder(spark, "job")
    replay = Replay(values, pick_ups=BATCH_CUTOFFS)
    with passing_prefix(spark) as name:
        job = maintain_key_totals_table(
            replay.stream(values), target, statement, key_columns, name
        )
        replay.run(job)
    return job.read().selectExpr("int(batch) + 1 AS round_no", "* EXCEPT (batch)")


SQL_AGGREGATE_CHANGELOG_SQL = f"""
    WITH results AS (
        SELECT item_key, round_no,
               {{'total': (sum(sum(amount)) OVER w)::BIGINT, 'min_amount': min(min(amount)) OVER w,
                 'max_amount': max(max(amount)) OVER w}} AS after
        FROM (SELECT *, {_BATCH_NUMBER_SQL} AS round_no FROM {in_utc_sql("keyed_values", "arrival_ts")})
        GROUP BY item_key, round_no WINDOW w AS (PARTITION BY item_key ORDER BY round_no)),
    changed AS (
        SELECT *, lag(after) OVER (PARTITION BY item_key ORDER BY round_no) AS before
        FROM results QUALIFY before IS DISTINCT FROM after)
    SELECT round_no, if(before IS NULL, '+I', '+U') AS op, item_key, unnest(after) FROM changed
    UNION ALL SELECT round_no, '-U', item_key, unnest(before) FROM changed WHERE before NOT NULL"""


def path_prefixes(url: str | None) -> Iterator[tuple[str, int]]:
    """Return each prefix of a URL path with its depth, ignoring empty segments."""
    segments = filter(None, (url or "").partition("?")[0].split("/"))
    return zip(accumulate(f"/{segment}" for segment in segments), count(1))


def path_drilldown_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Count visits and distinct users per URL path prefix, using a Python UDTF called from SQL.

    Exposes the ``page_visits`` view and the ``path_prefixes`` function to SQL. Visits without a
    path are grouped under a null prefix, so the top level accounts for all traffic.
    """
    register_table_functions(
        spark, "path_prefixes", path_prefixes, "path_prefix string, depth int"
    )
    visits = read_table(spark, tables, "page_visits")
    return query_views(spark, PATH_DRILLDOWN_STATEMENT, {"page_visits": visits})


PATH_DRILLDOWN_SQL = """
    SELECT if(depth IS NULL, NULL, '/' || array_to_string(pieces[:depth], '/')) AS path_prefix,
           depth::INT AS depth, count(*) AS visits, count(DISTINCT username) AS users
    FROM (SELECT *, unnest(if(len(pieces) > 0, range(1, len(pieces) + 1), [NULL])) AS depth
          FROM (SELECT username,
                       [p FOR p IN string_split(split_part(url, '?', 1), '/') IF p <> ''] AS pieces
                FROM page_visits))
    GROUP BY ALL"""


def middle_value(values: pa.Array) -> float:
    """Return the median, averaging the two middle values when the count is even."""
    return float(np.median(values))


def sensor_medians_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the median temperature per sensor and five-second window with a Python UDAF.

    The median is robust to outliers such as error codes, but needs all of a window's readings in
    memory. Exposes the ``sensor_readings`` view and the ``middle_value`` function to SQL.
    """
    register_aggregate(spark, "middle_value", middle_value, "double")
    readings = read_table(spark, tables, "sensor_readings")
    return query_views(spark, SENSOR_MEDIANS_STATEMENT, {"sensor_readings": readings})


SENSOR_MEDIANS_SQL = f"""
    SELECT sensor_id, window_start, window_end,
           (sorted[(cnt + 1) // 2] + sorted[cnt // 2 + 1]) / 2 AS median_temperature, cnt
    FROM (SELECT sensor_id, {FIVE_SECOND_BOUNDS_SQL}, count(*) AS cnt,
                 list(temperature ORDER BY temperature) AS sorted
          FROM (SELECT *, arrival_ts AS ts FROM {in_utc_sql("sensor_readings", "arrival_ts")})
          WHERE sensor_id IS NOT NULL AND isfinite(temperature) GROUP BY ALL)"""
