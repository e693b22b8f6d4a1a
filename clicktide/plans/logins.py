"""Batch and streaming jobs that detect brute-force attacks in login events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import SECOND
from clicktide.operators.patterns import Pattern, match_pattern
from clicktide.operators.routing import filter_not_null
from clicktide.operators.state_machine import StateMachine, run_state_machine
from clicktide.operators.time_joins import TimeRange, count_in_range
from clicktide.plans.inputs import VISITS_SQL, in_utc_sql
from clicktide.sources.tables import read_table
from clicktide.storage import materialize
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.replay import run_event_time_replay
from clicktide.streaming.sequences import match_pattern_live, run_state_machine_live

USER_KEYS = ("username",)
ORDER = ("ts", "attempt_id")
PATTERN_STEPS = ("first", "second", "third")
ALERT_TIME_RANGE = TimeRange(-1 * SECOND, 5 * SECOND)

# The state is the number of consecutive failures, capped at two.
LOGIN_MACHINE = StateMachine(
    start=0,
    transitions={
        (0, "fail"): (1, None),
        (1, "fail"): (2, None),
        (2, "fail"): (2, "alert"),
        (0, "success"): (0, "success"),
        (1, "success"): (0, "success"),
        (2, "success"): (0, "success"),
    },
)

ATTEMPTS_SQL = f"""(
    SELECT * FROM {in_utc_sql("login_attempts", "ts")}
    WHERE username IS NOT NULL AND ts IS NOT NULL)"""


def _three_failures_sql(attempts_sql: str) -> str:
    return f"""
    SELECT username, lag(attempt_id, 2) OVER w AS first_id, lag(attempt_id) OVER w AS second_id,
           attempt_id AS third_id, lag(ts, 2) OVER w AS first_ts, lag(ts) OVER w AS second_ts,
           ts AS third_ts
    FROM {attempts_sql} WINDOW w AS (PARTITION BY username ORDER BY ts, attempt_id)
    QUALIFY lag(outcome, 2) OVER w = 'fail' AND lag(outcome) OVER w = 'fail' AND outcome = 'fail'"""


def _select_valid_attempts(login_attempts: DataFrame) -> DataFrame:
    return filter_not_null(login_attempts, "username", "ts").select(
        "attempt_id", "username", "outcome", "ts"
    )


def _three_failures_pattern(skip_others: bool = False) -> Pattern:
    return Pattern(
        [(step, F.col("outcome") == "fail") for step in PATTERN_STEPS], skip_others
    )


def _flatten_matches(matches: DataFrame) -> DataFrame:
    return matches.select(
        "username",
        *(F.col(step)["attempt_id"].alias(f"{step}_id") for step in PATTERN_STEPS),
        *(F.col(step)["ts"].alias(f"{step}_ts") for step in PATTERN_STEPS),
    )


def _to_statuses(outputs: DataFrame) -> DataFrame:
    status = F.col("output").alias("status")
    return filter_not_null(outputs, "output").select(
        "attempt_id", "username", "ts", status
    )


def login_fails_adjacent(spark: SparkSession, tables: str) -> DataFrame:
    """Find every sequence of three consecutive failed logins by the same user.

    This pattern indicates password guessing. Any other outcome, including null, breaks the
    sequence. Matches overlap, so four failures produce two matches. There is no time limit.
    """
    attempts = _select_valid_attempts(read_table(spark, tables, "login_attempts"))
    return _flatten_matches(
        match_pattern(attempts, USER_KEYS, ORDER, _three_failures_pattern())
    )


LOGIN_FAILS_ADJACENT_SQL = _three_failures_sql(ATTEMPTS_SQL)


def login_fails_with_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find every sequence of three successive failed logins per user, ignoring other outcomes.

    This detects password guessing interleaved with legitimate logins. Matches can overlap.
    """
    attempts = _select_valid_attempts(read_table(spark, tables, "login_attempts"))
    return _flatten_matches(
        match_pattern(
            attempts, USER_KEYS, ORDER, _three_failures_pattern(skip_others=True)
        )
    )


LOGIN_FAILS_WITH_GAPS_SQL = _three_failures_sql(
    f"(SELECT * FROM {ATTEMPTS_SQL} WHERE outcome = 'fail')"
)


def login_alerts_live(
    login_attempts: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit an alert for three consecutive failed logins once the watermark passes the third."""
    attempts = _select_valid_attempts(login_attempts)
    return match_pattern_live(
        attempts, USER_KEYS, ORDER, _three_failures_pattern(), time, target
    )


def login_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay login attempts with a restart and return alerts for three consecutive failures.

    Attempts are buffered until the watermark passes them, so an out-of-order attempt can still
    complete or break a sequence. The results match ``login_fails_adjacent``.
    """
    attempts = read_table(spark, tables, "login_attempts")
    return _flatten_matches(run_event_time_replay(login_alerts_live, attempts).read())


LOGIN_ALERTS_STREAM_SQL = LOGIN_FAILS_ADJACENT_SQL


def login_state_machine(
    spark: SparkSession, tables: str, machine: StateMachine = LOGIN_MACHINE
) -> DataFrame:
    """Return successful logins and an alert for each consecutive failure from the third onwards.

    The rule is defined by a transition table, so a security team can change it by passing another
    ``machine``. An outcome with no matching transition resets the user's state.
    """
    attempts = _select_valid_attempts(read_table(spark, tables, "login_attempts"))
    return _to_statuses(
        run_state_machine(attempts, USER_KEYS, ORDER, "outcome", machine)
    )


LOGIN_STATE_MACHINE_SQL = f"""
    SELECT attempt_id, username, ts, 'success' AS status FROM {ATTEMPTS_SQL}
    WHERE outcome = 'success'
    UNION ALL SELECT third_id, username, third_ts, 'alert' FROM ({LOGIN_FAILS_ADJACENT_SQL})"""


def login_states_live(
    login_attempts: DataFrame,
    time: EventTime,
    target: str,
    machine: StateMachine = LOGIN_MACHINE,
) -> StreamJob:
    """Emit the login attempts whose state transitions produce an output."""
    attempts = _select_valid_attempts(login_attempts)
    return run_state_machine_live(
        attempts, USER_KEYS, ORDER, "outcome", machine, time, target
    )


def login_state_machine_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay login attempts through the state machine, preserving user state across a restart.

    Attempts are processed in event-time order, so the results match ``login_state_machine``.
    """
    attempts = read_table(spark, tables, "login_attempts")
    return _to_statuses(run_event_time_replay(login_states_live, attempts).read())


LOGIN_STATE_MACHINE_STREAM_SQL = LOGIN_STATE_MACHINE_SQL


def login_alert_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Count the account's visits and distinct URLs from 1 s before to 5 s after each alert.

    This tells an investigator whether the attacked account was active at the time. Alerts without
    visits are kept, with counts of 0.
    """
    alerts = login_fails_adjacent(spark, tables).select(
        F.col("third_id").alias("attempt_id"), "username", F.col("third_ts").alias("ts")
    )
    visits = read_table(spark, tables, "page_visits")
    visit_counts = count_in_range(
        materialize(alerts), visits, USER_KEYS, "url", ALERT_TIME_RANGE
    )
    return visit_counts.withColumnsRenamed({"cnt": "visits", "distinct_values": "urls"})


LOGIN_ALERT_VISITS_SQL = f"""
    SELECT third_id AS attempt_id, a.username, third_ts AS ts, count(visit_id) AS visits,
           count(DISTINCT url) AS urls
    FROM ({LOGIN_FAILS_ADJACENT_SQL}) a
    LEFT JOIN {VISITS_SQL} v ON v.username = a.username
        AND v.ts BETWEEN third_ts - INTERVAL 1 SECOND AND third_ts + INTERVAL 5 SECOND
    GROUP BY third_id, a.username, third_ts"""
