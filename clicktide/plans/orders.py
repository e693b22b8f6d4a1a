"""Batch and streaming jobs that track orders from creation through payment and settlement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import SECOND, add_duration
from clicktide.operators.patterns import (
    COMPLETED,
    EXPIRED,
    INTERRUPTED,
    FollowUp,
    await_follow_ups,
)
from clicktide.operators.routing import filter_not_null, split_rows
from clicktide.operators.time_joins import asof_join
from clicktide.plans.inputs import in_utc_sql
from clicktide.plans.payments import (
    IN_RECEIPT_RANGE_SQL,
    ORDER_KEYS,
    RECEIPT_RANGE,
    RECEIPTS_SQL,
    select_receipts,
)
from clicktide.sinks.files import write_outputs
from clicktide.sources.tables import read_table
from clicktide.storage import materialize, scratch_folder
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.outputs import MAIN, TIMEOUTS
from clicktide.streaming.replay import run_event_time_replay
from clicktide.streaming.sequences import await_follow_ups_live

ORDER = ("ts", "event_id")
PAYMENT_TIMEOUT = 5 * SECOND


def _follow_ups_sql(kind_filter: str, deadline_operator: str) -> str:
    return f"""
    SELECT event_id AS create_id, order_id, ts AS create_ts,
           CASE WHEN NOT in_time THEN 'timeout' WHEN next.kind = 'pay' THEN 'paid'
                ELSE 'superseded' END AS status,
           CASE WHEN status = 'paid' THEN next.id END AS pay_id,
           CASE WHEN in_time THEN next.ts ELSE ts + INTERVAL 5 SECOND END AS decided_at
    FROM (SELECT *, (next.ts {deadline_operator} ts + INTERVAL 5 SECOND) IS TRUE AS in_time
          FROM (SELECT *, lead({{'id': event_id, 'kind': kind, 'ts': ts}})
                          OVER (PARTITION BY order_id ORDER BY ts, event_id) AS next
                FROM {in_utc_sql("order_events", "ts")}
                WHERE order_id IS NOT NULL AND ts IS NOT NULL AND {kind_filter}))
    WHERE kind = 'create'"""


def _select_valid_events(order_events: DataFrame) -> DataFrame:
    return filter_not_null(order_events, "order_id", "ts").select(
        "event_id", "order_id", "kind", "ts"
    )


def _select_create_and_pay_events(order_events: DataFrame) -> DataFrame:
    return _select_valid_events(order_events).filter(
        F.col("kind").isin("create", "pay")
    )


def _payment_follow_up(inclusive: bool) -> FollowUp:
    return FollowUp(
        F.col("kind") == "create", F.col("kind") == "pay", PAYMENT_TIMEOUT, inclusive
    )


def _to_statuses(outcomes: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    status = F.when(outcome == COMPLETED, "paid").when(outcome == EXPIRED, "timeout")
    return outcomes.select(
        F.col("event_id").alias("create_id"),
        "order_id",
        F.col("ts").alias("create_ts"),
        status.otherwise("superseded").alias("status"),
        F.when(outcome == COMPLETED, F.col("follower.event_id")).alias("pay_id"),
        "decided_at",
    )


def _write_and_read_outputs(statuses: DataFrame, target: str | None) -> DataFrame:
    """Write timeouts to a side output and the rest to the main output, and read both back."""
    target = target or f"{scratch_folder(statuses.sparkSession, 'orders')}/statuses"
    output = F.when(F.col("status") == "timeout", TIMEOUTS).otherwise(MAIN)
    return write_outputs(statuses, output, target).drop("output")


def payment_statuses(order_events: DataFrame) -> DataFrame:
    """Mark each create event ``paid``, ``superseded`` or ``timeout``, ignoring unrelated events."""
    rule = _payment_follow_up(inclusive=True)
    return _to_statuses(
        await_follow_ups(
            _select_create_and_pay_events(order_events), ORDER_KEYS, ORDER, rule
        )
    )


def payment_statuses_live(
    order_events: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit paid and superseded orders to the main output, and timeouts to a side output."""

    def route_batch(outcomes: DataFrame) -> dict[str, DataFrame]:
        timeouts, paid_or_superseded = split_rows(
            _to_statuses(outcomes), F.col("status") == "timeout"
        )
        return {MAIN: paid_or_superseded, TIMEOUTS: timeouts}

    events = _select_create_and_pay_events(order_events)
    rule = _payment_follow_up(inclusive=True)
    return await_follow_ups_live(
        events, ORDER_KEYS, ORDER, rule, time, target, route_batch
    )


def order_pay_pattern(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Return create events directly followed by a payment in under five seconds, plus timeouts.

    This measures uninterrupted checkouts: a create event whose next event is a non-payment before
    the deadline is excluded. Timeouts go to a side output.
    """
    events = _select_valid_events(read_table(spark, tables, "order_events"))
    outcomes = await_follow_ups(
        events, ORDER_KEYS, ORDER, _payment_follow_up(inclusive=False)
    )
    return _write_and_read_outputs(
        _to_statuses(outcomes.filter(F.col("outcome") != INTERRUPTED)), target
    )


ORDER_PAY_PATTERN_SQL = f"""
    SELECT * FROM ({_follow_ups_sql("true", "<")}) WHERE status <> 'superseded'"""


def order_timeouts(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Classify each created order as paid within five seconds, superseded or timed out.

    Timeouts go to a side output so that their stock can be released. Only create and pay events
    are considered, and the payment deadline is inclusive.
    """
    return _write_and_read_outputs(
        payment_statuses(read_table(spark, tables, "order_events")), target
    )


ORDER_TIMEOUTS_SQL = _follow_ups_sql("kind IN ('create', 'pay')", "<=")


def order_timeouts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay order events with a restart and classify orders as paid, superseded or timed out.

    A timeout fires when the watermark passes the deadline, even if the order has no further events.
    """
    job = run_event_time_replay(
        payment_statuses_live, read_table(spark, tables, "order_events")
    )
    return job.read().unionByName(job.read(TIMEOUTS))


ORDER_TIMEOUTS_STREAM_SQL = ORDER_TIMEOUTS_SQL


def settlement_statuses(
    order_events: DataFrame, provider_receipts: DataFrame
) -> DataFrame:
    """Return payment statuses, marking paid orders ``settled`` by a receipt or ``unconfirmed``."""
    statuses = materialize(payment_statuses(order_events))
    paid, unpaid = split_rows(statuses, F.col("status") == "paid")
    with_receipt = asof_join(
        paid.withColumn("earliest", add_duration("decided_at", RECEIPT_RANGE.lower)),
        select_receipts(provider_receipts),
        ORDER_KEYS,
        "earliest",
        ["receipt_ts", "receipt_id"],
        forward=True,
    )
    is_confirmed = F.col("receipt_ts") <= add_duration(
        "decided_at", RECEIPT_RANGE.upper
    )
    paid_statuses = with_receipt.withColumns(
        {
            "status": F.when(is_confirmed, "settled").otherwise("unconfirmed"),
            "receipt_id": F.when(is_confirmed, F.col("receipt_id")),
        }
    )
    return paid_statuses.unionByName(unpaid, allowMissingColumns=True).select(
        "create_id", "order_id", "status", "pay_id", "receipt_id"
    )


def order_settlement_status(spark: SparkSession, tables: str) -> DataFrame:
    """Return each created order's settlement status from its payment and provider receipts.

    Finance follows up on ``unconfirmed`` orders: paid on time, but with no receipt from one second
    before to five seconds after the payment. The earliest receipt in that range settles the order.
    """
    return settlement_statuses(
        read_table(spark, tables, "order_events"),
        read_table(spark, tables, "provider_receipts"),
    )


ORDER_SETTLEMENT_STATUS_SQL = f"""
    SELECT create_id, o.order_id,
           CASE WHEN o.status <> 'paid' THEN o.status WHEN receipt_id IS NULL THEN 'unconfirmed'
                ELSE 'settled' END AS status,
           pay_id, receipt_id
    FROM (SELECT *, CASE WHEN status = 'paid' THEN decided_at END AS pay_ts
          FROM ({ORDER_TIMEOUTS_SQL})) o
    LEFT JOIN {RECEIPTS_SQL} r ON r.order_id = o.order_id AND {IN_RECEIPT_RANGE_SQL}
    QUALIFY row_number() OVER (PARTITION BY create_id ORDER BY receipt_ts, receipt_id) = 1"""
