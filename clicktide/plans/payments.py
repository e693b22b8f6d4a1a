"""Batch and streaming jobs that join and reconcile shop payments with provider receipts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import SECOND
from clicktide.operators.history_joins import find_hot_keys, full_history_join
from clicktide.operators.reconciliation import union_sides, reconcile
from clicktide.operators.routing import filter_not_null
from clicktide.operators.time_joins import TimeRange, interval_join
from clicktide.plans.inputs import FIVE_SECOND_WINDOWS, in_utc_sql
from clicktide.sources.tables import read_table, stream_table
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob, append_to_files
from clicktide.streaming.joins import join_unbounded, join_in_range, join_in_windows
from clicktide.streaming.replay import run_backfill, run_replay, run_event_time_replay
from clicktide.streaming.sequences import reconcile_live

ORDER_KEYS = ("order_id",)
RECEIPT_RANGE = TimeRange(-1 * SECOND, 5 * SECOND)
RECONCILIATION_TOLERANCE = 5 * SECOND

PAYMENTS_SQL = f"""(
    SELECT order_id, event_id AS pay_id, ts AS pay_ts
    FROM {in_utc_sql("order_events", "ts")} WHERE kind = 'pay')"""
RECEIPTS_SQL = f"""(
    SELECT order_id, receipt_id, ts AS receipt_ts FROM {in_utc_sql("provider_receipts", "ts")})"""
IN_RECEIPT_RANGE_SQL = """
    receipt_ts BETWEEN pay_ts - INTERVAL 1 SECOND AND pay_ts + INTERVAL 5 SECOND"""


def select_payments(order_events: DataFrame) -> DataFrame:
    """Select the shop's payment events as ``order_id, pay_id, pay_ts``."""
    return order_events.filter(F.col("kind") == "pay").select(
        "order_id", F.col("event_id").alias("pay_id"), F.col("ts").alias("pay_ts")
    )


def select_receipts(provider_receipts: DataFrame) -> DataFrame:
    """Select the provider's receipts as ``order_id, receipt_id, receipt_ts``."""
    return provider_receipts.select(
        "order_id", "receipt_id", F.col("ts").alias("receipt_ts")
    )


def select_valid_payments_and_receipts(
    order_events: DataFrame, provider_receipts: DataFrame
) -> list[DataFrame]:
    """Return the payments and receipts with non-null IDs and timestamps."""
    inputs = (select_payments(order_events), select_receipts(provider_receipts))
    return [filter_not_null(df, *df.columns) for df in inputs]


def payment_feeds(
    spark: SparkSession, tables: str, reader: Callable[..., DataFrame] = read_table
) -> list[DataFrame]:
    """Read order events and provider receipts using ``read_table`` or ``stream_table``."""
    return [
        reader(spark, tables, name) for name in ("order_events", "provider_receipts")
    ]


def _entries(order_events: DataFrame, provider_receipts: DataFrame) -> DataFrame:
    inputs = select_valid_payments_and_receipts(order_events, provider_receipts)
    return union_sides(*(df.toDF("order_id", "id", "ts") for df in inputs))


def _flatten_pairs(reconciled: DataFrame) -> DataFrame:
    columns = (
        F.col(side)[field].alias(f"{prefix}_{field}")
        for side, prefix in (("left", "pay"), ("right", "receipt"))
        for field in ("id", "ts")
    )
    return reconciled.select("order_id", *columns, "status")


def payment_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Match payments to receipts one-to-one within five seconds, keeping all unmatched rows.

    Each receipt matches at most one payment, and either may come first. Every row with an order ID
    and a timestamp appears exactly once.
    """
    entries = _entries(*payment_feeds(spark, tables))
    return _flatten_pairs(reconcile(entries, ORDER_KEYS, RECONCILIATION_TOLERANCE))


PAYMENT_RECONCILIATION_SQL = f"""
    WITH RECURSIVE entries AS MATERIALIZED (
        SELECT *, row_number() OVER w AS n, lead(id) OVER w AS next_id, lead(ts) OVER w AS next_ts,
               (lead(ts) OVER w <= ts + INTERVAL 5 SECOND) IS TRUE AS near,
               near AND lead(is_pay) OVER w <> is_pay AS matched
        FROM (SELECT order_id, pay_id AS id, pay_ts AS ts, true AS is_pay FROM {PAYMENTS_SQL}
              UNION ALL SELECT *, false FROM {RECEIPTS_SQL})
        WHERE order_id IS NOT NULL AND ts IS NOT NULL
        WINDOW w AS (PARTITION BY order_id ORDER BY ts, is_pay DESC, id)),
    looking AS (
        SELECT * FROM entries WHERE n = 1
        UNION ALL
        SELECT e.* FROM looking l
        JOIN entries e ON e.order_id = l.order_id AND e.n = l.n + 1 + l.matched::INT)
    SELECT order_id,
           CASE WHEN is_pay THEN id WHEN matched THEN next_id END AS pay_id,
           CASE WHEN is_pay THEN ts WHEN matched THEN next_ts END AS pay_ts,
           CASE WHEN NOT is_pay THEN id WHEN matched THEN next_id END AS receipt_id,
           CASE WHEN NOT is_pay THEN ts WHEN matched THEN next_ts END AS receipt_ts,
           CASE WHEN matched THEN 'matched' WHEN near THEN 'superseded'
                WHEN is_pay THEN 'left_only' ELSE 'right_only' END AS status
    FROM looking"""


def payment_reconciliation_live(
    order_events: DataFrame, provider_receipts: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit one-to-one payment and receipt matches, and unmatched rows as they time out."""
    entries = _entries(order_events, provider_receipts)
    return reconcile_live(entries, ORDER_KEYS, RECONCILIATION_TOLERANCE, time, target)


def payment_reconciliation_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay payments and receipts with a restart and match them one-to-one.

    An unmatched row is emitted after its five-second timeout, even if the order has no further
    events. The results match ``payment_reconciliation``.
    """
    job = run_event_time_replay(
        payment_reconciliation_live, *payment_feeds(spark, tables)
    )
    return _flatten_pairs(job.read())


PAYMENT_RECONCILIATION_STREAM_SQL = PAYMENT_RECONCILIATION_SQL


def payment_history_live(
    order_events: DataFrame, provider_receipts: DataFrame, target: str, tables: str
) -> StreamJob:
    """Join the payment and receipt streams on order ID, salting hot keys found in the archive."""
    archived_orders, archived_receipts = payment_feeds(
        order_events.sparkSession, tables
    )
    hot_keys = find_hot_keys(
        select_payments(archived_orders), select_receipts(archived_receipts), ORDER_KEYS
    )
    payments = select_payments(order_events)
    receipts = select_receipts(provider_receipts)
    return join_unbounded(payments, receipts, ORDER_KEYS, hot_keys, target)


def payment_history_join(spark: SparkSession, tables: str) -> DataFrame:
    """Replay payments and receipts through an unbounded stream-stream join on order ID.

    A receipt can arrive arbitrarily late, so state for both streams is retained indefinitely. Each
    pair is emitted once, when its second row arrives.
    """
    build_job = partial(payment_history_live, tables=tables)
    return run_replay(build_job, *payment_feeds(spark, tables)).read()


PAYMENT_HISTORY_JOIN_SQL = (
    f"SELECT * FROM {PAYMENTS_SQL} JOIN {RECEIPTS_SQL} USING (order_id)"
)


def payment_full_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return the full outer join of payments and receipts on order ID.

    This is intended for auditing. There is no time constraint, and rows with a null order ID are
    always unmatched.
    """
    orders, receipts = payment_feeds(spark, tables)
    return full_history_join(
        select_payments(orders), select_receipts(receipts), ORDER_KEYS
    )


PAYMENT_FULL_JOIN_SQL = (
    f"SELECT * FROM {PAYMENTS_SQL} FULL JOIN {RECEIPTS_SQL} USING (order_id)"
)


def payment_interval_join(spark: SparkSession, tables: str) -> DataFrame:
    """Join each payment to its order's receipts from one second before to five seconds after it.

    The range allows for provider clock skew and normal processing latency. Both bounds are
    inclusive, and a row can have multiple matches.
    """
    payments, receipts = select_valid_payments_and_receipts(
        *payment_feeds(spark, tables)
    )
    return interval_join(
        payments, receipts, ORDER_KEYS, "pay_ts", "receipt_ts", RECEIPT_RANGE
    )


PAYMENT_INTERVAL_JOIN_SQL = f"{PAYMENT_HISTORY_JOIN_SQL} WHERE {IN_RECEIPT_RANGE_SQL}"


def payment_ranges_live(
    order_events: DataFrame, provider_receipts: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit payments joined to receipts in their time range, plus unmatched rows from both sides."""
    inputs = select_valid_payments_and_receipts(order_events, provider_receipts)
    joined = join_in_range(
        *inputs, ORDER_KEYS, "pay_ts", "receipt_ts", RECEIPT_RANGE, time, "full"
    )
    return append_to_files(joined, target)


def payment_outer_interval_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run a streaming full outer interval join of payments and receipts.

    The range is the same as in ``payment_interval_join``. An unmatched row is emitted once both
    streams have advanced past its range, so it can be investigated immediately.
    """
    return run_backfill(
        payment_ranges_live, *payment_feeds(spark, tables, stream_table)
    ).read()


PAYMENT_OUTER_INTERVAL_STREAM_SQL = f"""
    SELECT coalesce(p.order_id, r.order_id) AS order_id, pay_id, pay_ts, receipt_id, receipt_ts
    FROM {PAYMENTS_SQL} p
    FULL JOIN {RECEIPTS_SQL} r ON p.order_id = r.order_id AND {IN_RECEIPT_RANGE_SQL}
    WHERE coalesce(p.order_id, r.order_id) IS NOT NULL
        AND coalesce(pay_ts, receipt_ts) IS NOT NULL"""


def payment_windows_live(
    order_events: DataFrame, provider_receipts: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit payments joined to receipts in the same five-second tumbling window."""
    inputs = select_valid_payments_and_receipts(order_events, provider_receipts)
    joined = join_in_windows(
        *inputs, ORDER_KEYS, "pay_ts", "receipt_ts", FIVE_SECOND_WINDOWS, time
    )
    return append_to_files(joined, target)


def payment_window_join(spark: SparkSession, tables: str) -> DataFrame:
    """Run a streaming join of payments and receipts on order ID and five-second tumbling window.

    This is the cheapest streaming join because a window's state is evicted when it closes. The
    trade-off is that nearby events on opposite sides of a window boundary do not match.
    """
    return run_backfill(
        payment_windows_live, *payment_feeds(spark, tables, stream_table)
    ).read()


PAYMENT_WINDOW_JOIN_SQL = f"""
    SELECT *, time_bucket(INTERVAL 5 SECOND, pay_ts) AS window_start,
           window_start + INTERVAL 5 SECOND AS window_end
    FROM ({PAYMENT_HISTORY_JOIN_SQL})
    WHERE window_start = time_bucket(INTERVAL 5 SECOND, receipt_ts)"""
