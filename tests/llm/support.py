"""Helpers for generating text and small corpora. All text in these tests is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.lookups import BROADCAST_SETTING
from clicktide.session import temporary_settings
from tests.support import create_dataframe

SYLLABLES = ("ka", "lo", "mi", "tu", "ren", "sa", "vé", "dor", "ül", "pe", "zi", "nao")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id digest found found_ node root pivot words seed position draw pattern size copies cut raw "
    "vector calibrated features label fold document units spans original payload a.b slot known "
    "prediction probability count key_digest key_document key_pattern origin fingerprint recurs"
).split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def disable_broadcast_joins(spark: SparkSession):
    """Temporarily disable broadcasting so size-aware joins run as they would on large data."""
    settings = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    return temporary_settings(spark, settings)


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def run_sql(tables: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels", "benchmark", "embeddings"):
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
