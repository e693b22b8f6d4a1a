"""Batch and streaming word counts."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.aggregates import word_counts
from clicktide.sources.tables import read_table
from clicktide.streaming.jobs import StreamJob, emit_updates
from clicktide.streaming.replay import run_replay, restore_text_files


def _word_counts_sql(table: str) -> str:
    return rf"""
    SELECT word, count(*) AS cnt
    FROM (SELECT unnest(string_split_regex(text, '[ \r\n]')) AS word FROM {table})
    WHERE word <> '' GROUP BY word"""


def count_words_in_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count word occurrences in the text files in ``input_dir``."""
    return word_counts(spark.read.text(input_dir), "value")


def word_count_files(spark: SparkSession, tables: str) -> DataFrame:
    """Count word occurrences in the documents, read line by line as text files.

    Text is tokenized on spaces and line breaks, preserving case and punctuation.
    """
    documents = read_table(spark, tables, "documents")
    return count_words_in_files(spark, restore_text_files(documents, "text"))


WORD_COUNT_FILES_SQL = _word_counts_sql("documents")


def word_counts_live(conversations: DataFrame, target: str) -> StreamJob:
    """Emit the updated count for every word in each micro-batch of messages."""
    return emit_updates(word_counts(conversations, "text"), ["word"], target)


def word_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running word counts over the message stream, emitting them as they change.

    Uses the same tokenization as ``word_count_files``. Returns the latest count for each word.
    """
    messages = read_table(spark, tables, "conversations")
    return run_replay(word_counts_live, messages, arrival="conv_id").read()


WORD_COUNT_STREAM_SQL = _word_counts_sql("conversations")
