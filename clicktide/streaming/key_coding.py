"""Serialize arbitrary key columns to a single string that round-trips through Python unchanged."""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from clicktide.functions.times import MICROSECOND

_EPOCH = datetime(1970, 1, 1)


class KeyCodec:
    """JSON codec for the ``keys`` columns of ``rows``, with timestamps as epoch microseconds."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._is_time = {
            key: isinstance(rows.schema[key].dataType, TimestampType) for key in keys
        }
        self._schema: StructType = rows.select(*self._fields()).schema

    def encoded(self, split_by: Column | None) -> Column:
        """Encode a row's key as a JSON string, including ``split_by`` as an extra key field."""
        split = (F.lit(0) if split_by is None else split_by).alias("_split")
        return F.to_json(F.struct(*self._fields(), split), {"ignoreNullFields": "true"})

    def decoded(self, rows: DataFrame, json_col: str) -> DataFrame:
        """Return the key columns decoded from ``json_col``, followed by all other columns."""
        if not self._is_time:
            return rows.drop(json_col)
        keys = (
            (
                F.timestamp_micros(F.col(json_col)[name])
                if is_timestamp
                else F.col(json_col)[name]
            ).alias(name)
            for name, is_timestamp in self._is_time.items()
        )
        parsed_df = rows.withColumn(json_col, F.from_json(json_col, self._schema))
        return parsed_df.select(*keys, *rows.drop(json_col).columns)

    def values(self, encoded_key: str) -> tuple:
        fields = json.loads(encoded_key)
        return tuple(
            (
                _EPOCH + fields[name] * MICROSECOND
                if is_timestamp and name in fields
                else fields.get(name)
            )
            for name, is_timestamp in self._is_time.items()
        )

    def _fields(self) -> list[Column]:
        return [
            F.unix_micros(name).alias(name) if is_timestamp else F.col(name)
            for name, is_timestamp in self._is_time.items()
        ]
