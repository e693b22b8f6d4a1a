"""Change data capture (CDC) jobs for a database table of saved visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.changelog import to_changelog
from clicktide.sinks.files import write_table
from clicktide.sources.change_feed import decode_changes
from clicktide.sources.tables import read_table
from clicktide.storage import scratch_folder
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.replay import run_replay
from clicktide.streaming.tables import (
    count_mirrored_rows,
    maintain_version_history,
    mirror_table,
)

# Schema of the source table, excluding its primary key.
VISIT_FIELDS = "username string, url string"


def _json_integer_sql(json_path: str) -> str:
    return f"""CASE WHEN json_type(doc, {json_path}) IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract_string(doc, {json_path}) AS BIGINT) END"""


def change_feed_decode(
    spark: SparkSession, tables: str, quarantine: str | None = None
) -> DataFrame:
    """Decode valid CDC messages into typed rows and quarantine invalid ones with their payload.

    Redelivered messages are not deduplicated, so the feed can be audited as it was sent.
    """
    messages_df = read_table(spark, tables, "visit_changes")
    changes_df, invalid_df = decode_changes(
        messages_df, VISIT_FIELDS, materialized=True
    )
    write_table(
        invalid_df, quarantine or f"{scratch_folder(spark, 'changes')}/quarantine"
    )
    image_cols = (
        F.col(image)[field].alias(f"{image}_{field}")
        for image in ("before", "after")
        for field in ("username", "url")
    )
    return changes_df.select(
        "message_id", "op", "log_pos", "row_id", *image_cols, "changed_at"
    )


CHANGE_FEED_DECODE_SQL = f"""
    SELECT * FROM (
        SELECT message_id, doc ->> '$.op' AS op,
               {_json_integer_sql("'$.source.pos'")} AS log_pos,
               {_json_integer_sql("if(op = 'd', '$.before.id', '$.after.id')")} AS row_id,
               doc ->> '$.before.username' AS before_username, doc ->> '$.before.url' AS before_url,
               doc ->> '$.after.username' AS after_username, doc ->> '$.after.url' AS after_url,
               try(epoch_ms({_json_integer_sql("'$.ts_ms'")})) AS changed_at
        FROM (SELECT message_id, CASE WHEN json_valid(payload) THEN payload END AS doc
              FROM visit_changes))
    WHERE op IN ('r', 'c', 'u', 'd') AND log_pos IS NOT NULL AND row_id IS NOT NULL"""


def change_feed_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the change feed into a changelog of inserts, retractions, updates and deletes.

    Each update retracts the old values before emitting the new ones, as incremental consumers
    require. Redelivered changes are deduplicated.
    """
    changes_df = decode_changes(
        read_table(spark, tables, "visit_changes"), VISIT_FIELDS
    ).accepted
    return to_changelog(changes_df).select(
        "row_id", "log_pos", "change_kind", "image.username", "image.url"
    )


CHANGE_FEED_CHANGELOG_SQL = f"""
    SELECT row_id, log_pos, change_kind,
           if(change_kind[1] = '-', before_username, after_username) AS username,
           if(change_kind[1] = '-', before_url, after_url) AS url
    FROM (SELECT *, unnest(CASE op WHEN 'u' THEN ['-U', '+U'] WHEN 'd' THEN ['-D'] ELSE ['+I'] END)
                    AS change_kind
          FROM (SELECT * FROM ({CHANGE_FEED_DECODE_SQL})
                QUALIFY message_id = max(message_id) OVER (PARTITION BY row_id, log_pos)))"""


def saved_visits_live(
    visit_changes: DataFrame, target: str, table: str | None = None
) -> StreamJob:
    """Maintain a replica of the source table."""
    return mirror_table(visit_changes, VISIT_FIELDS, target, table)


def change_feed_current_table(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Replay the change feed into a replica that is updated per batch and survives a restart.

    Analysts can query the replica instead of the source database. The change with the highest log
    position determines each row, so missing, duplicate and out-of-order changes are tolerated.
    """
    messages_df = read_table(spark, tables, "visit_changes")
    return run_replay(saved_visits_live, messages_df, target=target).read()


CHANGE_FEED_CURRENT_TABLE_SQL = f"""
    SELECT row_id, after_username AS username, after_url AS url, log_pos
    FROM ({CHANGE_FEED_DECODE_SQL})
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY log_pos DESC, message_id DESC) = 1
        AND op <> 'd'"""


def saved_visit_counts_live(
    visit_changes: DataFrame, target: str, table: str | None = None
) -> StreamJob:
    """Maintain per-user row counts for the source table."""
    return count_mirrored_rows(visit_changes, VISIT_FIELDS, ["username"], target, table)


def change_feed_user_counts(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Materialize the current row count per user, applying retractions on updates and deletes.

    A user is removed when their last row is deleted or reassigned to another user. Rows with a null
    username are counted as one group.
    """
    messages_df = read_table(spark, tables, "visit_changes")
    return run_replay(saved_visit_counts_live, messages_df, target=target).read()


CHANGE_FEED_USER_COUNTS_SQL = f"""
    SELECT username, count(*) AS cnt FROM ({CHANGE_FEED_CURRENT_TABLE_SQL}) GROUP BY username"""


def saved_visit_history_live(
    visit_changes: DataFrame, target: str, table: str | None = None
) -> StreamJob:
    """Maintain every version of each source row, with the log position range it is valid for."""
    return maintain_version_history(visit_changes, VISIT_FIELDS, target, table)


def change_feed_history(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history, each version valid from its log position until the next change.

    ``streaming.tables.as_of`` reconstructs the table at any position, for audits and point-in-time
    joins. A late-arriving change corrects the adjacent stored versions.
    """
    messages_df = read_table(spark, tables, "visit_changes")
    return run_replay(saved_visit_history_live, messages_df, target=target).read()


CHANGE_FEED_HISTORY_SQL = f"""
    SELECT row_id, log_pos AS from_pos,
           lead(log_pos) OVER (PARTITION BY row_id ORDER BY log_pos) AS to_pos,
           after_username AS username, after_url AS url
    FROM (SELECT * FROM ({CHANGE_FEED_DECODE_SQL})
          QUALIFY message_id = max(message_id) OVER (PARTITION BY row_id, log_pos))
    QUALIFY op <> 'd'"""
