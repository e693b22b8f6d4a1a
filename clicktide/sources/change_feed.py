"""Decoder for change data capture (CDC) feeds: JSON messages with before and after row images."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.routing import SplitResult, split_rows, with_computed_once
from clicktide.storage import materialize

# Snapshot read, insert, update and delete.
OPERATIONS = ("r", "c", "u", "d")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def decode_changes(
    messages: DataFrame,
    row_schema: str,
    column: str = "payload",
    *,
    materialized: bool = False,
) -> SplitResult:
    """Replace each payload with ``op, log_pos, row_id, before, after, changed_at``.

    ``row_schema`` is the DDL for the source table's columns, excluding its integer primary key
    ``id``. A valid message is a single complete JSON object with a known operation, an integer log
    position and an integer key. Other messages are rejected with their raw payload.

    Supports streaming DataFrames. For batch input, set ``materialized`` to parse only once for both
    the accepted and rejected outputs.
    """
    row_type = f"struct<id long, {row_schema}>"
    schema = f"before {row_type}, after {row_type}, source struct<pos long>, op string, ts_ms long"
    message = F.col("_message")
    op = message["op"]
    log_pos = message["source"]["pos"]
    ts_ms = message["ts_ms"]
    key = F.when(op == "d", message["before"]["id"]).otherwise(message["after"]["id"])
    is_valid = op.isin(*OPERATIONS) & log_pos.isNotNull() & key.isNotNull()
    decoded_columns = {
        "op": op,
        "log_pos": log_pos,
        "row_id": key,
        "before": message["before"],
        "after": message["after"],
        "changed_at": F.timestamp_millis(
            F.when(ts_ms.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), ts_ms)
        ),
        column: F.when(is_valid, None).otherwise(F.col(column)),
        "_valid": is_valid,
    }
    parsed_df = with_computed_once(
        messages, "_message", _parse_strict_json_object(column, schema)
    )
    changes_df = parsed_df.withColumns(decoded_columns).drop("_message")
    accepted, rejected = split_rows(
        materialize(changes_df) if materialized else changes_df, F.col("_valid")
    )
    return SplitResult(
        accepted.drop(column, "_valid"), rejected.select(*messages.columns)
    )


def _parse_strict_json_object(column: str, schema: str) -> Column:
    """Parse a JSON object, returning null if it is truncated or has trailing content.

    Spark stops parsing after the first value, so the payload is wrapped in an array with a sentinel
    that only parses as the second element if there is no trailing content. The sentinel is the
    payload's own hash, so the payload cannot spoof it.
    """
    digest = F.sha2(column, 256)
    wrapped = F.concat(F.lit("["), column, F.lit(',{"_seal":"'), digest, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{schema}, _seal string>>", _STRICT_JSON
    )

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)["_seal"] == digest), F.get(items, 0)
        )

    return F.transform(F.array(parsed), unwrap_if_valid)[0]
