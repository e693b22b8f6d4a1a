"""Clickstream filtering, aggregation and sessionization."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import MINUTE, SECOND
from clicktide.operators.aggregates import count_by, build_histogram_maps
from clicktide.operators.control import filter_by_control
from clicktide.operators.ordered import lowest
from clicktide.operators.routing import replicate_rows, filter_not_null
from clicktide.operators.sessions import sessions
from clicktide.plans.inputs import (
    FIVE_SECOND_BOUNDS_SQL,
    FIVE_SECOND_WINDOWS,
    VISITS_SQL,
    in_utc_sql,
)
from clicktide.session import task_count
from clicktide.sources.tables import read_table, stream_table
from clicktide.storage import scratch_folder
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob, emit_updates
from clicktide.streaming.joins import filter_by_live_control
from clicktide.streaming.outputs import commit_main
from clicktide.streaming.replay import Replay, run_backfill, run_replay, run_to_end
from clicktide.streaming.windows import (
    closed_sessions,
    closed_window_counts,
    early_counts_live,
    wall_clock_counts,
)

WATCHED_USER = "Jorvex_kiosk"
SESSION_GAP = 5 * SECOND
# Small enough for a task to process in well under five seconds.
WALL_CLOCK_BYTES_PER_TASK = 8 << 20

USER_VISITS_SQL = (
    f"(SELECT * FROM {VISITS_SQL} WHERE username IS NOT NULL AND ts IS NOT NULL)"
)

SESSION_VISITS_SQL = f"""(
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY ts, visit_id) AS session
    FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY username ORDER BY ts, visit_id)
                         + INTERVAL 5 SECOND AS opens
          FROM {USER_VISITS_SQL}))"""


def _filter_known_users(visits: DataFrame) -> DataFrame:
    return filter_not_null(visits, "username")


def select_user_visits(
    spark: SparkSession, tables: str, username: str = WATCHED_USER
) -> DataFrame:
    """Return one user's visits, defaulting to the shop's kiosk user.

    The username must match exactly. Both the filter and the projection are pushed down to the scan.
    """
    visits = read_table(spark, tables, "page_visits")
    return visits.filter(F.col("username") == username).select("visit_id", "url", "ts")


SELECT_USER_VISITS_SQL = f"""
    SELECT visit_id, url, ts FROM {VISITS_SQL} WHERE username = '{WATCHED_USER}'"""


def username_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Emit visits once for usernames starting with T and twice for J, dropping all others.

    Demonstrates filtering and replicating rows without leaving the JVM. Matching is case-sensitive.
    """
    username = F.col("username")
    num_copies = F.when(username.startswith("T"), 1).when(username.startswith("J"), 2)
    visits = read_table(spark, tables, "page_visits")
    return replicate_rows(visits, num_copies).select("visit_id", "copy_no", "username")


USERNAME_FANOUT_SQL = """
    SELECT visit_id, 1 AS copy_no, username FROM page_visits WHERE regexp_matches(username, '^[TJ]')
    UNION ALL SELECT visit_id, 2, username FROM page_visits WHERE starts_with(username, 'J')"""


def _url_counts(visits: DataFrame) -> DataFrame:
    return count_by(filter_not_null(visits, "username", "url"), ["username", "url"])


def _format_histogram(counts: DataFrame, max_maps: int | None) -> DataFrame:
    return (
        build_histogram_maps(counts, ["username"], "url", max_maps).drop("part")
        if max_maps
        else counts
    )


def user_url_histogram(
    spark: SparkSession, tables: str, max_maps: int | None = None
) -> DataFrame:
    """Count visits per user and URL over the full history to profile user interests.

    By default, returns one row per user and URL, which scales to any number of URLs per user. If
    ``max_maps`` is set, each user's counts are collected into at most that many maps.
    """
    return _format_histogram(
        _url_counts(read_table(spark, tables, "page_visits")), max_maps
    )


USER_URL_HISTOGRAM_SQL = """
    SELECT username, url, count(*) AS cnt FROM page_visits
    WHERE username IS NOT NULL AND url IS NOT NULL GROUP BY ALL"""


def url_histograms_live(page_visits: DataFrame, target: str) -> StreamJob:
    """Emit a user's visit count for a URL whenever it changes."""
    return emit_updates(_url_counts(page_visits), ["username", "url"], target)


def user_url_histogram_stream(
    spark: SparkSession, tables: str, max_maps: int | None = None
) -> DataFrame:
    """Maintain running visit counts per user and URL, preserving state across restarts.

    Each micro-batch emits only the counts that changed, and the latest counts are returned. Pass
    ``max_maps=1`` to get one map per user.
    """
    visits = read_table(spark, tables, "page_visits").select(
        "username", "url", "arrival_ts"
    )
    return _format_histogram(run_replay(url_histograms_live, visits).read(), max_maps)


USER_URL_HISTOGRAM_STREAM_SQL = USER_URL_HISTOGRAM_SQL


def controlled_visit_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return visits whose URL matches the latest control message as of their event time.

    Lets operators monitor one page at a time. A message applies from its timestamp (inclusive)
    until the next message. No visits match before the first message or while the URL is null.
    """
    visits = read_table(spark, tables, "page_visits").drop("arrival_ts")
    return filter_by_control(
        visits, read_table(spark, tables, "url_controls"), "url", "control_id"
    )


CONTROLLED_VISIT_FILTER_SQL = f"""
    SELECT visit_id, username, v.url, v.ts, control_id
    FROM {VISITS_SQL} v
    ASOF JOIN (SELECT * FROM {in_utc_sql("url_controls", "ts")}
               QUALIFY control_id = max(control_id) OVER (PARTITION BY ts)) c ON v.ts >= c.ts
    WHERE v.url = c.url"""


def filter_watched_visits_live(
    page_visits: DataFrame, target: str, tables: str
) -> StreamJob:
    """Emit visits whose URL matches the active control message."""
    load_controls = partial(
        read_table, page_visits.sparkSession, tables, "url_controls"
    )
    visits = page_visits.drop("arrival_ts")
    return filter_by_live_control(visits, load_controls, "url", "control_id", target)


def controlled_visit_filter_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the visit stream to the URL that the operator is monitoring.

    Control messages are reloaded for every micro-batch, so operators can switch pages while the
    job runs.
    """
    visits = stream_table(spark, tables, "page_visits")
    job = filter_watched_visits_live(visits, scratch_folder(spark, "job"), tables)
    run_to_end(job)
    return job.read()


CONTROLLED_VISIT_FILTER_STREAM_SQL = CONTROLLED_VISIT_FILTER_SQL


def user_window_counts_live(
    page_visits: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit visit counts per user as each five-second window closes."""
    counts = closed_window_counts(
        _filter_known_users(page_visits), ["username"], FIVE_SECOND_WINDOWS, time
    )
    return commit_main(counts, target)


def user_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count visits per user and five-second event-time window, emitting each window as it closes.

    The counts feed rate limiting. Visits without a username or an event time are excluded.
    """
    return run_backfill(
        user_window_counts_live, stream_table(spark, tables, "page_visits")
    ).read()


USER_WINDOW_COUNTS_SQL = f"""
    SELECT username, {FIVE_SECOND_BOUNDS_SQL}, count(*) AS cnt
    FROM {USER_VISITS_SQL} GROUP BY ALL"""


def wall_clock_counts_live(page_visits: DataFrame, target: str) -> StreamJob:
    """Emit updated visit counts per user for the current five-second processing-time window."""
    counts = wall_clock_counts(
        _filter_known_users(page_visits), ["username"], FIVE_SECOND_WINDOWS
    )
    return emit_updates(counts, ["username", "window_start"], target)


def wall_clock_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count visits per user and five-second processing-time window.

    Intended for sources without a usable event time. Each visit gets its micro-batch's timestamp,
    and batches are kept small so that windows track wall-clock time. Windows vary between runs,
    but per-user totals are deterministic.
    """
    visits = read_table(spark, tables, "page_visits").select("username", "arrival_ts")
    replay = Replay(visits)
    stream = replay.stream(visits, WALL_CLOCK_BYTES_PER_TASK * task_count(spark))
    job = wall_clock_counts_live(stream, scratch_folder(spark, "job"))
    replay.run(job)
    return job.read()


def early_visit_counts_live(
    page_visits: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit partial one-minute visit counts per user as the watermark passes each second."""
    visits = _filter_known_users(page_visits)
    return commit_main(
        early_counts_live(visits, ["username"], MINUTE, SECOND, time), target
    )


def early_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count visits per user and one-minute window, firing every second and at window close.

    Early firing reveals a burst within a second instead of a minute. Firings start after the user's
    first visit in the window and continue even if no more visits arrive.
    """
    return run_backfill(
        early_visit_counts_live, stream_table(spark, tables, "page_visits")
    ).read()


EARLY_WINDOW_COUNTS_SQL = f"""
    SELECT username, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           CASE WHEN second = 60 THEN tick - INTERVAL 1 MILLISECOND ELSE tick END AS fired_at,
           len([t FOR t IN times IF t <= tick]) AS cnt, second = 60 AS is_final
    FROM (SELECT *, window_start + to_seconds(second) AS tick
          FROM (SELECT *, unnest(range(1, 61)) AS second
                FROM (SELECT username, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
                             list(ts) AS times
                      FROM {USER_VISITS_SQL} GROUP BY ALL)))
    WHERE tick > list_min(times)"""


def user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each user's visits with a five-second inactivity gap.

    A session ends five seconds after its last visit and has no maximum duration. Sessions depend
    only on event time, so a late visit can merge two sessions.
    """
    visits = _filter_known_users(read_table(spark, tables, "page_visits"))
    return sessions(visits, ["username"], SESSION_GAP)


USER_SESSIONS_SQL = f"""
    SELECT username, min(ts) AS session_start, max(ts) + INTERVAL 5 SECOND AS session_end,
           count(*) AS cnt
    FROM {SESSION_VISITS_SQL} GROUP BY username, session"""


def user_sessions_live(
    page_visits: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit each user's sessions as they close."""
    sessions_df = closed_sessions(
        _filter_known_users(page_visits), ["username"], SESSION_GAP, time
    )
    return commit_main(sessions_df, target)


def user_sessions_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize the visit stream per user with a five-second inactivity gap.

    An out-of-order visit merges any open sessions that it bridges. Each session is emitted once,
    when it is final.
    """
    return run_backfill(
        user_sessions_live, stream_table(spark, tables, "page_visits")
    ).read()


USER_SESSIONS_STREAM_SQL = USER_SESSIONS_SQL


def landing_page_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Count sessions, bounces, visits and distinct users per landing page.

    Shows which landing pages retain visitors. Sessions are defined as in ``user_sessions``; those
    with a null landing URL form one group.
    """
    visits = _filter_known_users(read_table(spark, tables, "page_visits"))
    first_visit = lowest(F.struct("ts", "visit_id", "url"))
    return (
        sessions(visits, ["username"], SESSION_GAP, landing=first_visit)
        .groupBy(F.col("landing.url").alias("landing_url"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("cnt") == 1).alias("single_visit_sessions"),
            F.sum("cnt").alias("visits"),
            F.count_distinct("username").alias("users"),
        )
    )


LANDING_PAGE_SESSIONS_SQL = f"""
    SELECT landing_url, count(*) AS sessions, count(*) FILTER (cnt = 1) AS single_visit_sessions,
           sum(cnt)::BIGINT AS visits, count(DISTINCT username) AS users
    FROM (SELECT username, first(url ORDER BY ts, visit_id) AS landing_url, count(*) AS cnt
          FROM {SESSION_VISITS_SQL} GROUP BY username, session)
    GROUP BY landing_url"""
