"""Upserts into a relational database, which Spark's JDBC writer does not support."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, Row

from clicktide.operators.aggregates import latest_per_key


@dataclass(frozen=True)
class DatabaseTable:
    """An existing table with primary key ``keys``, accessed through any DB-API driver.

    ``connect`` opens a connection and is called once per task; ``placeholder`` is the driver's
    parameter marker. Table and column names are interpolated into the SQL without escaping.
    """

    connect: Callable[[], Any]
    name: str
    keys: Sequence[str]
    placeholder: str = "%s"
    connections: int = 8
    rows_per_commit: int = 1_000

    def upsert(self, df: DataFrame, order: Sequence[str]) -> None:
        """Upsert the latest row per key by ``order``, whose columns must be stored and non-null.

        The input is deduplicated by key first. An existing row is only updated by a newer one, so
        task retries and batch replays are idempotent.
        """
        statements = self._statements(df.columns, order)

        def write_partition(rows: Iterator[Row]) -> None:
            with closing(self.connect()) as connection:
                for chunk in batched(rows, self.rows_per_commit):
                    with closing(connection.cursor()) as cursor:
                        for statement, columns in statements:
                            cursor.executemany(
                                statement, [[r[c] for c in columns] for r in chunk]
                            )
                    connection.commit()

        latest_df = latest_per_key(df, self.keys, order)
        latest_df.repartition(self.connections, *self.keys).foreachPartition(
            write_partition
        )

    def _statements(
        self, columns: Sequence[str], order: Sequence[str]
    ) -> list[tuple[str, list[str]]]:
        """Build portable UPDATE and INSERT statements, each paired with the columns to bind."""
        value_columns = [name for name in columns if name not in self.keys]

        def format_placeholders(names: Sequence[str]) -> str:
            return ", ".join(self.placeholder for _ in names)

        def format_equalities(names: Sequence[str], separator: str) -> str:
            return separator.join(f"{name} = {self.placeholder}" for name in names)

        key_predicate = format_equalities(self.keys, " AND ")
        update = (
            f"UPDATE {self.name} SET {format_equalities(value_columns, ', ')} "
            f"WHERE {key_predicate} AND ({', '.join(order)}) < ({format_placeholders(order)})"
        )
        insert = (
            f"INSERT INTO {self.name} ({', '.join(columns)}) "
            f"SELECT {format_placeholders(columns)} FROM (SELECT 1) AS one "
            f"WHERE NOT EXISTS (SELECT 1 FROM {self.name} WHERE {key_predicate})"
        )
        return [
            (update, [*value_columns, *self.keys, *order]),
            (insert, [*columns, *self.keys]),
        ]
