"""Shared settings and typed inputs for jobs, with their DuckDB SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.times import HOUR, MINUTE, SECOND
from clicktide.operators.windows import Windows
from clicktide.sources.behavior_log import load_behavior_log, parse_behavior
from clicktide.sources.tables import read_table
from clicktide.storage import scratch_folder
from clicktide.streaming.replay import restore_text_files

# Time zone used for the shop's calendar and CSV exports.
LOCAL_ZONE = "+08:00"

FIVE_SECOND_WINDOWS = Windows.tumbling(5 * SECOND)
HOURLY_WINDOWS = Windows.tumbling(HOUR)
OFFSET_HOUR_WINDOWS = Windows.tumbling(HOUR, offset=5 * MINUTE)
SLIDING_HOUR_WINDOWS = Windows(HOUR, slide=5 * MINUTE)


def read_archived_actions(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the archived behaviour log and return valid, typed records with their ``line_id``."""
    return parse_behavior(read_table(spark, tables, "behavior_lines"), "line").accepted


def restore_log_files(spark: SparkSession, tables: str) -> str:
    """Restore the archived behaviour log to text files and return their directory."""
    return restore_text_files(read_table(spark, tables, "behavior_lines"), "line")


def load_logged_actions(spark: SparkSession, tables: str) -> DataFrame:
    """Load the behaviour log from its text files, quarantining malformed lines."""
    quarantine_path = f"{scratch_folder(spark, 'log')}/quarantine"
    return load_behavior_log(spark, restore_log_files(spark, tables), quarantine_path)


def in_utc_sql(table: str, *timestamp_cols: str) -> str:
    """Build a subquery converting timestamps to naive UTC, regardless of DuckDB's time zone."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def _actions_sql(source: str, line_col: str) -> str:
    return f"""(
    SELECT * EXCLUDE (f), f[1] AS user_id, f[2] AS product_id, f[3] AS category_id,
           f[4] AS behavior_type, make_timestamp(f[5]::BIGINT * 1000000) AS ts
    FROM (SELECT *, string_split({line_col}, ',') AS f FROM {source})
    WHERE regexp_full_match(f[5], '[0-9]{{1,10}}'))"""


VISITS_SQL = in_utc_sql("page_visits", "ts", "arrival_ts")
ACTIONS_SQL = _actions_sql("behavior_lines", "line")
TOPIC_ACTIONS_SQL = _actions_sql("(SELECT DISTINCT * FROM behavior_topic)", "msg_value")
VIEWS_SQL = f"(SELECT * FROM {ACTIONS_SQL} WHERE behavior_type = 'pv')"
TOPIC_VIEWS_SQL = f"(SELECT * FROM {TOPIC_ACTIONS_SQL} WHERE behavior_type = 'pv')"

SLIDING_VIEWS_SQL = f"""(
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(5 * back) AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end
    FROM (SELECT *, unnest(range(12)) AS back FROM {VIEWS_SQL}))"""

FIVE_SECOND_BOUNDS_SQL = """time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
    time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end"""

OFFSET_HOUR_BOUNDS_SQL = """time_bucket(INTERVAL 1 HOUR, ts, INTERVAL 5 MINUTE) AS window_start,
    time_bucket(INTERVAL 1 HOUR, ts, INTERVAL 5 MINUTE) + INTERVAL 1 HOUR AS window_end"""
