"""Filter a feed using operator-issued control messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.routing import filter_not_null
from clicktide.operators.time_joins import asof_join

MAX_BROADCAST_MESSAGES = 5_000
MAX_BROADCAST_BYTES = 16 * 2**20


def filter_by_control(
    rows: DataFrame,
    controls: DataFrame,
    column: str,
    control_id: str,
    ts: str = "ts",
    max_broadcast_messages: int = MAX_BROADCAST_MESSAGES,
) -> DataFrame:
    """Keep the rows whose ``column`` matches the control message active at their timestamp.

    Both inputs must have ``column`` and ``ts``. The active message is the latest one at or before
    the row, ordered by ``ts`` and ``control_id``. Its id is added to the output.

    The join strategy depends on the size of ``controls``, which is computed first. A small table is
    broadcast to avoid shuffling ``rows``; a large one uses an as-of join.
    """
    messages = filter_not_null(controls, ts).select(
        F.col(ts).alias("_from"), control_id, F.col(column).alias("_wanted")
    )
    message_count, total_bytes = messages.agg(
        F.count("*"), F.sum(F.octet_length(F.col("_wanted").cast("string")))
    ).first()
    is_match = F.col(column) == F.col("_wanted")
    if (
        message_count <= max_broadcast_messages
        and (total_bytes or 0) <= MAX_BROADCAST_BYTES
    ):
        end_ts = F.lead("_from").over(Window.orderBy("_from", control_id))
        is_active = (F.col(ts) >= F.col("_from")) & ~(
            F.col(ts) >= F.col("_until")
        ).eqNullSafe(True)
        joined = rows.join(
            F.broadcast(messages.withColumn("_until", end_ts)), is_match & is_active
        )
    else:
        candidates = filter_not_null(rows, column, ts)
        joined = asof_join(candidates, messages, [], ts, ["_from", control_id]).filter(
            is_match
        )
    return joined.select(*rows.columns, control_id)
