"""Moving raw feeds into stored tables, files and topics, with nothing lost or doubled."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.calendar import calendar_columns
from clicktide.functions.text import is_digits
from clicktide.functions.times import SECOND
from clicktide.operators.routing import filter_not_null, split_rows
from clicktide.plans.inputs import (
    ACTIONS_SQL,
    LOCAL_ZONE,
    TOPIC_ACTIONS_SQL,
    VISITS_SQL,
    restore_log_files,
)
from clicktide.sinks.files import write_table
from clicktide.sources.behavior_log import (
    TEXT_FIELDS,
    load_behavior_log,
    parse_behavior,
)
from clicktide.sources.tables import read_table, stream_table
from clicktide.sources.topics import (
    FolderTopic,
    StartingOffsets,
    Topic,
    to_keyless_messages,
)
from clicktide.storage import scratch_folder
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.intake import EXCLUDED, Screening, validate_rows
from clicktide.streaming.jobs import StreamJob, append_to_files, commit_batches
from clicktide.streaming.records import ingest_records
from clicktide.streaming.replay import Replay, run_replay, run_to_end
from clicktide.streaming.tables import upsert_latest

VISIT_WATERMARK_DELAY = 5 * SECOND
VISIT_MAX_CLOCK_SKEW = 5 * SECOND


def _union_with_status(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    return accepted.select(F.lit("accepted").alias("status"), "*").unionByName(
        rejected.withColumn("status", F.lit("rejected")), allowMissingColumns=True
    )


def behavior_log_ingest(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """The behaviour log files as a typed table, together with the lines that were set aside.

    Later jobs can then skip parsing. Every line comes back once: ``accepted`` with its fields, or
    ``rejected`` with the ``raw_line``.
    """
    target = target or scratch_folder(spark, "behavior")
    actions = load_behavior_log(
        spark, restore_log_files(spark, tables), f"{target}/quarantine"
    )
    return _union_with_status(
        write_table(actions, f"{target}/actions"),
        spark.read.text(f"{target}/quarantine").withColumnRenamed("value", "raw_line"),
    )


BEHAVIOR_LOG_INGEST_SQL = f"""
    SELECT CASE WHEN ts IS NULL THEN 'rejected' ELSE 'accepted' END AS status,
           user_id, product_id, category_id, behavior_type, ts,
           CASE WHEN ts IS NULL THEN raw.line END AS raw_line
    FROM behavior_lines raw LEFT JOIN {ACTIONS_SQL} USING (line_id)"""


def quarantine_non_numeric(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Log lines written to two outputs, by whether their user id is all digits.

    This guards systems that need numeric ids. Signs, spaces and non-ASCII digits fail; both outputs
    keep the raw line.
    """
    target = target or scratch_folder(spark, "user-ids")
    lines = read_table(spark, tables, "behavior_lines")
    accepted, rejected = split_rows(
        lines.withColumn("user_field", F.substring_index("line", ",", 1)),
        is_digits(F.col("user_field")),
    )
    return _union_with_status(
        write_table(accepted, f"{target}/accepted"),
        write_table(rejected, f"{target}/rejected"),
    ).select("line_id", "user_field", "status")


QUARANTINE_NON_NUMERIC_SQL = """
    SELECT line_id, split_part(line, ',', 1) AS user_field,
           CASE WHEN regexp_full_match(user_field, '[0-9]+') THEN 'accepted' ELSE 'rejected' END
               AS status
    FROM behavior_lines"""


def publish_behavior_log(
    spark: SparkSession, tables: str, topic: Topic | None = None
) -> DataFrame:
    """Every line of the behaviour log as a keyless message on a topic, by default a folder.

    This backfills the topic's consumers. Lines are sent unparsed, broken ones too, and returned as
    the topic holds them.
    """
    topic = topic or FolderTopic(spark, scratch_folder(spark, "topic"))
    topic.publish(
        to_keyless_messages(spark.read.text(restore_log_files(spark, tables)))
    )
    size = F.octet_length("msg_value").cast("long")
    return topic.read().select("msg_key", "msg_value", size.alias("value_bytes"))


PUBLISH_BEHAVIOR_LOG_SQL = """
    SELECT NULL::VARCHAR AS msg_key, line AS msg_value, strlen(line) AS value_bytes
    FROM behavior_lines"""


def topic_ingest_live(
    topic: Topic, target: str, start: StartingOffsets = "latest"
) -> StreamJob:
    """Append each behaviour record of a topic once to a typed table."""
    records = topic.subscribe(target, start)
    return ingest_records(
        records, lambda rows: parse_behavior(rows, "msg_value"), target
    )


def topic_ingest(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """The topic's valid records from the earliest offsets on, each once despite a restart.

    The table outlasts the topic's retention. Equal lines at different offsets are different
    records; malformed ones are quarantined.
    """
    records = read_table(spark, tables, "behavior_topic")
    replay = Replay(records, arrival="append_ts")
    topic = FolderTopic(spark, replay.parquet_folder(records))
    job = topic_ingest_live(
        topic, target or scratch_folder(spark, "records"), "earliest"
    )
    replay.run(job)
    return job.read().select("partition_id", "msg_offset", *TEXT_FIELDS, "ts")


TOPIC_INGEST_SQL = f"""
    SELECT partition_id, msg_offset, user_id, product_id, category_id, behavior_type, ts
    FROM {TOPIC_ACTIONS_SQL}"""


def visit_ingest_live(page_visits: DataFrame, target: str) -> StreamJob:
    """Append arriving visits to a table, each once."""
    return append_to_files(page_visits, target)


def resumable_visit_ingest(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Delivered click files appended to a table by a job that stops after every delivery.

    Saved progress lets it run on a schedule instead of all day. A last start finds nothing new and
    adds nothing.
    """
    job = run_replay(
        visit_ingest_live, read_table(spark, tables, "page_visits"), target=target
    )
    run_to_end(job)
    return job.read()


RESUMABLE_VISIT_INGEST_SQL = f"SELECT * FROM {VISITS_SQL}"


def visit_intake_live(
    page_visits: DataFrame,
    target: str,
    time: EventTime,
    lead: timedelta = VISIT_MAX_CLOCK_SKEW,
) -> StreamJob:
    """Append trustworthy visits to a table, and set all others aside with the reason."""
    screening = Screening(["username"], ["username", "url"], time.delay, lead)
    return validate_rows(page_visits, ["arrival_ts", "visit_id"], screening, target)


def visit_intake_stream(
    spark: SparkSession,
    tables: str,
    delay: timedelta = VISIT_WATERMARK_DELAY,
    lead: timedelta = VISIT_MAX_CLOCK_SKEW,
) -> DataFrame:
    """Every live visit as accepted, or set aside as rejected, clock_ahead, late or resent.

    Only accepted visits move the watermark, so a device whose clock runs hours ahead cannot make
    everyone else late. Other live jobs are best fed from the accepted visits.
    """
    build = partial(visit_intake_live, time=EventTime(delay), lead=lead)
    job = run_replay(build, read_table(spark, tables, "page_visits"))
    return job.read().unionByName(job.read(EXCLUDED)).drop("arrival_ts")


VISIT_INTAKE_STREAM_SQL = f"""
    SELECT visit_id, username, url, ts, watermark,
           CASE WHEN unusable IS NOT NULL THEN unusable WHEN ts < watermark THEN 'late'
                WHEN row_number() OVER (PARTITION BY unusable, username, url, ts
                                        ORDER BY arrival_ts, visit_id) > 1 THEN 'resent'
                ELSE 'accepted' END AS status
    FROM (SELECT *, max(ts) FILTER (unusable IS NULL) OVER earlier - INTERVAL 5001 MILLISECOND
                    AS watermark
          FROM (SELECT *, CASE WHEN username IS NULL OR ts IS NULL THEN 'rejected'
                               WHEN ts > arrival_ts + INTERVAL 5 SECOND THEN 'clock_ahead'
                          END AS unusable
                FROM {VISITS_SQL})
          WINDOW earlier AS (ORDER BY arrival_ts, visit_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def visits_by_calendar_day(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Visits with local calendar labels, partitioned by day; undated ones are set aside.

    Reports on one day then read one folder. The labels do not depend on the session's time zone.
    """
    target = target or scratch_folder(spark, "calendar")
    dated, undated = split_rows(
        read_table(spark, tables, "page_visits"), F.col("ts").isNotNull()
    )
    write_table(undated, f"{target}/rejected")
    labelled = dated.drop("arrival_ts").withColumns(calendar_columns("ts", LOCAL_ZONE))
    return write_table(labelled, f"{target}/visits", ["partition_label"])


VISITS_BY_CALENDAR_DAY_SQL = f"""
    SELECT visit_id, username, url, ts, strftime(clock, '%Y-%m-%d') AS day_label,
           strftime(clock, '%Y-%m-%d %H') AS hour_label,
           strftime(clock, '%Y-%m-%d %H:%M:%S') AS second_label,
           strftime(clock, '%Y%m%d') AS partition_label
    FROM (SELECT *, ts + INTERVAL 8 HOUR AS clock FROM {VISITS_SQL} WHERE ts IS NOT NULL)"""


def last_urls_live(
    page_visits: DataFrame, target: str, table: str | None = None
) -> StreamJob:
    """Keep each user's last visited URL in a stored table."""
    arrival = ["arrival_ts", "visit_id"]
    visits = filter_not_null(page_visits, "username").select(
        "username", "url", *arrival
    )
    return upsert_latest(visits, ["username"], arrival, target, table)


def last_url_upsert(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """A table of each user's last visited URL, kept current from the click stream.

    The visit that arrived last wins, whatever its sender's clock says and even without a URL.
    Applying a batch again changes nothing.
    """
    visits = read_table(spark, tables, "page_visits").drop("ts")
    return run_replay(last_urls_live, visits, target=target).read()


LAST_URL_UPSERT_SQL = f"""
    SELECT username, url, arrival_ts, visit_id FROM {VISITS_SQL} WHERE username IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY arrival_ts DESC, visit_id DESC) = 1"""


class StoppedBeforeCommit(Exception):
    """Stops a job on purpose between writing a batch and committing it."""


def number_files_live(
    keyed_values: DataFrame,
    target: str,
    before_commit: Callable[[str], None] | None = None,
) -> StreamJob:
    """Write ``value_id,amount`` lines to text files that appear only when they are committed."""
    amount = F.coalesce(F.col("amount").cast("string"), F.lit(""))
    lines = keyed_values.select(F.concat_ws(",", "value_id", amount))
    return commit_batches(
        lines, target, file_format="text", before_commit=before_commit
    )


def exactly_once_text_files(spark: SparkSession, tables: str) -> DataFrame:
    """A stream of numbers in text files, each once although the first attempt is never committed.

    This is a recovery drill: the job is stopped at its most delicate moment and started again.
    """

    def stop(staged_folder: str) -> None:
        raise StoppedBeforeCommit(staged_folder)

    values = stream_table(spark, tables, "keyed_values")
    target = scratch_folder(spark, "job")
    try:
        run_to_end(number_files_live(values, target, before_commit=stop))
    except StreamingQueryException as error:
        if StoppedBeforeCommit.__name__ not in str(error):
            raise
    job = number_files_live(values, target)
    run_to_end(job)
    return job.read().select(
        F.substring_index("value", ",", 1).cast("long").alias("value_id"),
        F.substring_index("value", ",", -1).try_cast("int").alias("amount"),
    )


EXACTLY_ONCE_TEXT_FILES_SQL = "SELECT value_id, amount FROM keyed_values"
