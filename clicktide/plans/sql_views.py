"""Jobs that register named views and query them with Spark SQL.

Streaming views keep their original timestamps and add a shifted ``clock`` column for windowing, so
no date is too early for Spark's watermark. The statements shift window bounds back in their output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import SECOND
from clicktide.operators.changelog import INSERT
from clicktide.operators.routing import filter_not_null
from clicktide.plans.inputs import (
    FIVE_SECOND_BOUNDS_SQL,
    SLIDING_VIEWS_SQL,
    VISITS_SQL,
    read_archived_actions,
)
from clicktide.sources.behavior_log import page_views, parse_behavior
from clicktide.sources.tables import read_table, stream_table
from clicktide.storage import scratch_folder
from clicktide.streaming.event_time import EventTime, unshifted_time_sql
from clicktide.streaming.jobs import StreamJob, append_to_files
from clicktide.streaming.replay import Replay, run_backfill, run_to_end
from clicktide.streaming.sql import query_views

HOT_KEYS_STATEMENT = """
    WITH panes AS (
        SELECT window.end AS pane_end, key_kind, key_id, count(*) AS cnt
        FROM page_views
        LATERAL VIEW stack(2, 'product', product_id, 'category', category_id) AS key_kind, key_id
        GROUP BY window(ts, '5 minutes'), key_kind, key_id),
    -- A pane counts for an hour. Between two changes, a key's count holds over a run of windows.
    runs AS (
        SELECT key_kind, key_id, sum(change) OVER in_time AS cnt,
               first_end, lead(first_end) OVER in_time - INTERVAL 5 MINUTES AS last_end
        FROM panes
        LATERAL VIEW stack(2, pane_end, cnt, pane_end + INTERVAL 1 HOUR, -cnt) AS first_end, change
        WINDOW in_time AS (PARTITION BY key_kind, key_id ORDER BY first_end)),
    -- Of the keys that share a run, only the best three can place in any of its windows.
    contenders AS (
        SELECT *, row_number() OVER (PARTITION BY first_end, last_end, key_kind
                                     ORDER BY cnt DESC, key_id) AS place
        FROM runs WHERE cnt > 0 AND first_end <= last_end),
    ranked AS (
        SELECT window_end, key_kind, key_id, cnt,
               row_number() OVER (PARTITION BY window_end, key_kind ORDER BY cnt DESC, key_id) AS rn
        FROM contenders
        LATERAL VIEW explode(sequence(first_end, last_end, INTERVAL 5 MINUTES)) AS window_end
        WHERE place <= 3)
    SELECT window_end, key_kind, CAST(rn AS BIGINT) AS rn, key_id, cnt FROM ranked WHERE rn <= 3"""

# Pre-aggregate into five-minute panes to avoid expanding every page view into twelve windows.
USER_VIEWS_STATEMENT = """
    SELECT user_id, window.start AS window_start, window.end AS window_end, sum(cnt) AS cnt
    FROM (SELECT user_id, window.start AS pane, count(*) AS cnt
          FROM page_views GROUP BY user_id, window(ts, '5 minutes'))
    GROUP BY user_id, window(pane, '1 hour', '5 minutes')"""

_START = unshifted_time_sql("window.start")
_END = unshifted_time_sql("window.end")

LIVE_HOT_KEYS_STATEMENT = f"""
    WITH panes AS (
        SELECT window AS pane, key_kind, key_id, count(*) AS cnt
        FROM live_page_views
        LATERAL VIEW stack(2, 'product', product_id, 'category', category_id) AS key_kind, key_id
        GROUP BY window(clock, '5 minutes'), key_kind, key_id),
    -- Streams have no row_number. Keys are ranked in heats first, which keeps every list short, and
    -- they enter their twelve windows a heat at a time, so no state is kept per key and window.
    bundles AS (
        SELECT pane, key_kind, pmod(hash(key_id), 256) AS heat,
               collect_list(struct(key_id, cnt)) AS entries
        FROM panes GROUP BY pane, key_kind, heat),
    hours AS (
        SELECT window, key_kind, sort_array(flatten(collect_list(entries))) AS entries
        FROM bundles GROUP BY window(pane, '1 hour', '5 minutes'), key_kind, heat),
    -- A key's entries, one for each of its panes, lie between two successive cuts.
    spans AS (
        SELECT *, filter(sequence(0, size(entries)), i -> i IN (0, size(entries))
                         OR NOT get(entries, i - 1).key_id <=> get(entries, i).key_id) AS cuts
        FROM hours),
    heats AS (
        SELECT window, key_kind,
               slice(sort_array(transform(sequence(1, size(cuts) - 1), n -> struct(
                   aggregate(sequence(cuts[n - 1], cuts[n] - 1), 0L,
                             (score, i) -> score - entries[i].cnt) AS score,
                   entries[cuts[n - 1]].key_id AS key_id))), 1, 3) AS best
        FROM spans),
    finals AS (
        SELECT window, key_kind, slice(sort_array(flatten(collect_list(best))), 1, 3) AS best
        FROM heats GROUP BY window, key_kind)
    SELECT {_END} AS window_end, key_kind, place + 1L AS rn, entry.key_id, -entry.score AS cnt
    FROM finals LATERAL VIEW posexplode(best) AS place, entry"""

LIVE_USER_VIEWS_STATEMENT = f"""
    SELECT user_id, {_START} AS window_start, {_END} AS window_end, sum(cnt) AS cnt
    FROM (SELECT user_id, window AS pane, count(*) AS cnt
          FROM live_page_views GROUP BY user_id, window(clock, '5 minutes'))
    GROUP BY user_id, window(pane, '1 hour', '5 minutes')"""

ARRIVAL_COUNTS_STATEMENT = f"""
    SELECT username, {_START} AS window_start, {_END} AS window_end, count(*) AS cnt
    FROM arriving_visits
    GROUP BY username, window(clock, '5 seconds')"""


def register_page_views(actions: DataFrame) -> None:
    """Register page view events as the ``page_views`` temp view, with event time ``ts``."""
    page_views(actions).createOrReplaceTempView("page_views")


def hot_keys_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three products and categories by page views per one-hour hopping window.

    Exposes the ``page_views`` view; adapt ``HOT_KEYS_STATEMENT`` for custom queries. ``key_kind``
    distinguishes the two rankings.
    """
    register_page_views(read_archived_actions(spark, tables))
    return spark.sql(HOT_KEYS_STATEMENT)


HOT_KEYS_SQL = f"""
    SELECT window_end, key_kind,
           row_number() OVER (PARTITION BY window_end, key_kind
                              ORDER BY count(*) DESC, key_id) AS rn,
           key_id, count(*) AS cnt
    FROM (SELECT window_end, unnest(['product', 'category']) AS key_kind,
                 unnest([product_id, category_id]) AS key_id
          FROM {SLIDING_VIEWS_SQL})
    GROUP BY window_end, key_kind, key_id QUALIFY rn <= 3"""


def user_views_hopping_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Count page views per user and one-hour hopping window, with window bounds as columns.

    High counts help identify crawlers. Exposes the ``page_views`` view; adapt
    ``USER_VIEWS_STATEMENT`` for custom queries.
    """
    register_page_views(read_archived_actions(spark, tables))
    return spark.sql(USER_VIEWS_STATEMENT)


USER_VIEWS_HOPPING_SQL = f"""
    SELECT user_id, window_start, window_end, count(*) AS cnt
    FROM {SLIDING_VIEWS_SQL} GROUP BY ALL"""


def query_live_page_views(
    behavior_lines: DataFrame, statement: str, time: EventTime, target: str
) -> StreamJob:
    """Expose streaming page views as ``live_page_views`` and append the query results to files."""
    views = time.with_clock(
        page_views(parse_behavior(behavior_lines, "line").accepted), "ts"
    )
    result = query_views(views.sparkSession, statement, {"live_page_views": views})
    return append_to_files(result, target)


def _run_on_replayed_log(
    build_job: Callable, spark: SparkSession, tables: str
) -> DataFrame:
    lines = read_table(spark, tables, "behavior_lines")
    replay = Replay(lines, arrival="line_id")
    event_time = replay.event_time(read_archived_actions(spark, tables))
    job = build_job(replay.stream(lines), event_time, scratch_folder(spark, "job"))
    replay.run(job, time=event_time)
    return job.read()


def hot_keys_live(behavior_lines: DataFrame, time: EventTime, target: str) -> StreamJob:
    """Emit the top three products and categories as each hopping window closes, using SQL."""
    return query_live_page_views(behavior_lines, LIVE_HOT_KEYS_STATEMENT, time, target)


def hot_keys_sql_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the top three products and categories per one-hour hopping window with streaming SQL.

    Exposes the ``live_page_views`` view; adapt ``LIVE_HOT_KEYS_STATEMENT`` for custom queries. Each
    ranking is emitted exactly once when its window closes, even across restarts.
    """
    return _run_on_replayed_log(hot_keys_live, spark, tables)


HOT_KEYS_SQL_STREAM_SQL = HOT_KEYS_SQL


def user_views_live(
    behavior_lines: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit page view counts per user as each one-hour hopping window closes, using SQL."""
    return query_live_page_views(
        behavior_lines, LIVE_USER_VIEWS_STATEMENT, time, target
    )


def user_views_hopping_sql_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Count page views per user and one-hour hopping window with streaming SQL.

    Exposes the ``live_page_views`` view; adapt ``LIVE_USER_VIEWS_STATEMENT`` for custom queries.
    Each window is emitted exactly once when it closes, even across restarts.
    """
    return _run_on_replayed_log(user_views_live, spark, tables)


USER_VIEWS_HOPPING_SQL_STREAM_SQL = USER_VIEWS_HOPPING_SQL


def register_visit_stream(visits: DataFrame, view_name: str, time: EventTime) -> None:
    """Register timestamped visits as a temp view with ``event_time`` and ``processing_time``."""
    renamed = visits.select(
        "visit_id", "username", "url", F.col("ts").alias("event_time")
    )
    time.watermarked(renamed, "event_time").select(
        "visit_id",
        F.lit(INSERT).alias("op"),
        "username",
        "url",
        "event_time",
        F.current_timestamp().alias("processing_time"),
    ).createOrReplaceTempView(view_name)


def visit_stream_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return all rows of the streaming SQL view over the clickstream.

    The view is append-only, so ``op`` is always an insert. ``processing_time`` is when the job
    processed the row. Visits without an event time are excluded.
    """
    visits = stream_table(spark, tables, "page_visits")
    register_visit_stream(visits, "live_visits", EventTime(delay=5 * SECOND))
    job = append_to_files(
        spark.sql("SELECT * FROM live_visits"), scratch_folder(spark, "view")
    )
    run_to_end(job)
    return job.read()


def arrival_counts_live(
    page_visits: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Expose visits as ``arriving_visits`` and count them per user and five-second window."""
    visits = time.with_clock(filter_not_null(page_visits, "username"), "arrival_ts")
    views = {"arriving_visits": visits}
    counts = query_views(visits.sparkSession, ARRIVAL_COUNTS_STATEMENT, views)
    return append_to_files(counts, target)


def user_arrival_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count visits per user and five-second window of recorded arrival time.

    Results are reproducible on replay and independent of client clocks, so visits without an event
    time are counted too. Exposes the ``arriving_visits`` view to SQL.
    """
    return run_backfill(
        arrival_counts_live, stream_table(spark, tables, "page_visits")
    ).read()


USER_ARRIVAL_WINDOW_COUNTS_SQL = f"""
    SELECT username, {FIVE_SECOND_BOUNDS_SQL}, count(*) AS cnt
    FROM (SELECT username, arrival_ts AS ts FROM {VISITS_SQL} WHERE username IS NOT NULL)
    GROUP BY ALL"""
