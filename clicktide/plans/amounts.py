"""Totals and running statistics on a skewed feed of integer amounts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import SECOND
from clicktide.operators.ordered import OrderedRows, total
from clicktide.operators.ranges import sorted_positions
from clicktide.operators.routing import filter_not_null, repartition_by_rule
from clicktide.operators.statistics import (
    SUMMARY_COLUMNS,
    as_summaries,
    merge_summaries,
    running_summaries,
    throttled_summaries,
    with_average,
)
from clicktide.plans.inputs import in_utc_sql
from clicktide.sources.tables import read_table, stream_table
from clicktide.streaming.deadlines import (
    throttled_summaries_live,
    throttled_summaries_on_wall_clock,
)
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob, emit_updates
from clicktide.streaming.ranks import running_ranks_live
from clicktide.streaming.replay import run_backfill, run_replay, run_wall_clock_replay
from clicktide.streaming.running import running_summaries_live

ARRIVAL_ORDER = ("arrival_ts", "value_id")
FEED_REPORT_PERIOD = 10 * SECOND
KEY_REPORT_PERIOD = 5 * SECOND

AMOUNTS_SQL = f"""(
    SELECT *, (amount % 2 + 2) % 2 AS parity, (amount % 3 + 3) % 3 AS remainder
    FROM {in_utc_sql("keyed_values", "ts", "arrival_ts")} WHERE amount IS NOT NULL)"""

RUNNING_SUMMARY_SQL = """min(amount) OVER w AS min_amount, max(amount) OVER w AS max_amount,
    (sum(amount) OVER w)::BIGINT AS total, count(*) OVER w AS cnt, total // cnt AS avg_amount"""


def _throttled_sql(key_expr: str, ts_col: str, period_seconds: int) -> str:
    return f"""
    WITH RECURSIVE instants AS MATERIALIZED (
        SELECT DISTINCT {key_expr} AS k, {ts_col} AS t, t + INTERVAL {period_seconds} SECOND AS deadline,
               {RUNNING_SUMMARY_SQL}
        FROM {AMOUNTS_SQL} WHERE {key_expr} IS NOT NULL AND {ts_col} IS NOT NULL
        WINDOW w AS (PARTITION BY {key_expr} ORDER BY {ts_col})),
    successors AS MATERIALIZED (
        SELECT a.k, a.deadline AS fired_at, b.deadline
        FROM instants a ASOF JOIN instants b ON a.k = b.k AND a.deadline < b.t),
    fired AS (
        SELECT k, min(deadline) AS fired_at FROM instants GROUP BY k
        UNION ALL SELECT k, deadline FROM fired JOIN successors USING (k, fired_at))
    SELECT f.k, fired_at, min_amount, max_amount, total, cnt, avg_amount
    FROM fired f ASOF JOIN instants i ON f.k = i.k AND fired_at >= t"""


def _with_remainder(df: DataFrame, output_col: str, divisor: int) -> DataFrame:
    return filter_not_null(df, "amount").withColumn(
        output_col, F.pmod("amount", F.lit(divisor))
    )


def running_sum_by_remainder(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the running sum of amounts, partitioned by amount modulo three.

    The key is derived, and each of its three values covers a third of the feed. Rows are summed in
    arrival order.
    """
    amounts_df = _with_remainder(
        read_table(spark, tables, "keyed_values"), "remainder", 3
    )
    ordered_rows = OrderedRows.of(amounts_df, ["remainder"], ARRIVAL_ORDER)
    running_totals = ordered_rows.with_running(total=total(F.col("amount")))
    return running_totals.rows.select("value_id", "remainder", "amount", "total")


RUNNING_SUM_BY_REMAINDER_SQL = f"""
    SELECT value_id, remainder, amount,
           (sum(amount) OVER (PARTITION BY remainder ORDER BY arrival_ts, value_id))::BIGINT
               AS total
    FROM {AMOUNTS_SQL}"""


def running_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the global running minimum, maximum, sum, count and average at each row.

    Rows are aggregated in arrival order. Sums are 64-bit integers, and the average is truncated
    toward zero.
    """
    summaries_df = as_summaries(read_table(spark, tables, "keyed_values"), "amount")
    return with_average(
        running_summaries(summaries_df, [], ARRIVAL_ORDER).select(
            "value_id", *SUMMARY_COLUMNS
        )
    )


RUNNING_STATS_SQL = f"""
    SELECT value_id, {RUNNING_SUMMARY_SQL} FROM {AMOUNTS_SQL}
    WINDOW w AS (ORDER BY arrival_ts, value_id)"""


def running_key_stats_live(keyed_values: DataFrame, target: str) -> StreamJob:
    """Emit each amount's ID with the running statistics for its key."""
    summaries_df = as_summaries(filter_not_null(keyed_values, "item_key"), "amount")
    return running_summaries_live(summaries_df, ["item_key"], ARRIVAL_ORDER, target)


def running_key_stats_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the feed to compute the running minimum, maximum, sum, count and average per key.

    The job emits one result per input row, not per micro-batch, and its state survives a restart.
    """
    job = run_replay(
        running_key_stats_live, read_table(spark, tables, "keyed_values").drop("ts")
    )
    return job.read().select("value_id", "item_key", *SUMMARY_COLUMNS, "avg_amount")


RUNNING_KEY_STATS_STREAM_SQL = f"""
    SELECT value_id, item_key, {RUNNING_SUMMARY_SQL} FROM {AMOUNTS_SQL} WHERE item_key IS NOT NULL
    WINDOW w AS (PARTITION BY item_key ORDER BY arrival_ts, value_id)"""


def throttled_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Report global statistics ten seconds after the first unreported row.

    Throttling avoids sending consumers one report per row. The delay is measured in arrival time,
    and each report is cumulative from the start of the feed.
    """
    summaries_df = as_summaries(read_table(spark, tables, "keyed_values"), "amount")
    return with_average(
        throttled_summaries(summaries_df, [], FEED_REPORT_PERIOD, "arrival_ts")
    )


THROTTLED_STATS_SQL = (
    f"""SELECT * EXCLUDE (k) FROM ({_throttled_sql("'all'", "arrival_ts", 10)})"""
)


def wall_clock_stats_live(
    keyed_values: DataFrame, target: str, period: timedelta = FEED_REPORT_PERIOD
) -> StreamJob:
    """Emit global statistics at most once per ``period`` of wall-clock time."""
    summaries_df = as_summaries(keyed_values, "amount")
    return throttled_summaries_on_wall_clock(summaries_df, [], period, target)


def wall_clock_stats_reports(
    spark: SparkSession, tables: str, period: timedelta = FEED_REPORT_PERIOD
) -> DataFrame:
    """Report cumulative global statistics one wall-clock ``period`` after the first unreported row.

    ``due_at`` is the scheduled report time, and the report fires even if the feed is idle. The
    replay waits in real time after each input batch.
    """
    build_job = partial(wall_clock_stats_live, period=period)
    job = run_wall_clock_replay(
        build_job, read_table(spark, tables, "keyed_values"), period
    )
    reports_df = job.read().selectExpr(
        "fired_at AS due_at", "emitted_at AS fired_at", *SUMMARY_COLUMNS
    )
    return with_average(reports_df)


def throttled_key_totals_live(
    keyed_values: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit each active key's totals at most once every five seconds of event time."""
    summaries_df = as_summaries(filter_not_null(keyed_values, "item_key"), "amount")
    return throttled_summaries_live(
        summaries_df, ["item_key"], KEY_REPORT_PERIOD, time, target
    )


def throttled_key_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Stream each key's total five seconds of event time after its first unreported row.

    Active keys report at most every five seconds, and idle keys emit nothing. The last report for
    a key contains its final total.
    """
    job = run_backfill(
        throttled_key_totals_live, stream_table(spark, tables, "keyed_values")
    )
    return job.read().select("item_key", "fired_at", "total")


THROTTLED_KEY_TOTALS_SQL = f"""
    SELECT k AS item_key, fired_at, total FROM ({_throttled_sql("item_key", "ts", 5)})"""


def skewed_key_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the sum and count of amounts per key on a feed skewed by one hot key.

    Map-side partial aggregation already acts as a per-task salt at no extra cost, so a salt column
    would only add a second shuffle.
    """
    amounts_df = filter_not_null(read_table(spark, tables, "keyed_values"), "item_key")
    totals_df = merge_summaries(as_summaries(amounts_df, "amount"), ["item_key"])
    return totals_df.select("item_key", "total", "cnt")


SKEWED_KEY_TOTALS_SQL = f"""
    SELECT item_key, sum(amount)::BIGINT AS total, count(*) AS cnt FROM {AMOUNTS_SQL}
    WHERE item_key IS NOT NULL GROUP BY item_key"""


def even_odd_totals_live(keyed_values: DataFrame, target: str) -> StreamJob:
    """Emit the totals for even and odd amounts whenever they change."""
    summaries_df = as_summaries(_with_remainder(keyed_values, "parity", 2), "amount")
    return emit_updates(merge_summaries(summaries_df, ["parity"]), ["parity"], target)


def even_odd_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the feed to compute the sum, minimum, maximum and count of amounts per parity.

    Each micro-batch commits updates for the affected parities, and the latest values are returned.
    Negative odd amounts also have parity 1.
    """
    feed_df = read_table(spark, tables, "keyed_values").select("amount", "arrival_ts")
    totals_df = run_replay(even_odd_totals_live, feed_df).read()
    return totals_df.select("parity", "total", "min_amount", "max_amount", "cnt")


EVEN_ODD_TOTALS_SQL = f"""
    SELECT parity, sum(amount)::BIGINT AS total, min(amount) AS min_amount,
           max(amount) AS max_amount, count(*) AS cnt
    FROM {AMOUNTS_SQL} GROUP BY parity"""


def sorted_value_history(spark: SparkSession, tables: str) -> DataFrame:
    """Sort all amounts per parity in ascending and descending order, with one row per position.

    Any order statistic, such as the median or the tenth largest value, can be looked up by
    position. Duplicate amounts each get their own position.
    """
    amounts_df = _with_remainder(read_table(spark, tables, "keyed_values"), "parity", 2)
    return sorted_positions(amounts_df, ["parity"], "amount").withColumnsRenamed(
        {"descending": "amount_desc", "ascending": "amount_asc"}
    )


SORTED_VALUE_HISTORY_SQL = f"""
    SELECT parity, unnest(range(1, len(amounts) + 1)) AS position,
           unnest(list_reverse(amounts)) AS amount_desc, unnest(amounts) AS amount_asc
    FROM (SELECT parity, list(amount ORDER BY amount) AS amounts FROM {AMOUNTS_SQL} GROUP BY ALL)"""


def value_ranks_live(keyed_values: DataFrame, target: str) -> StreamJob:
    """Emit each amount with its ranks among the amounts of the same parity seen so far."""
    amounts_df = _with_remainder(
        keyed_values.select(*ARRIVAL_ORDER, "amount"), "parity", 2
    )
    return running_ranks_live(amounts_df, ["parity"], ARRIVAL_ORDER, "amount", target)


def running_value_ranks_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the feed to rank each amount among the amounts of the same parity seen so far.

    Only one row is emitted per input row, but a consumer can maintain the full sorted history by
    inserting each amount at its rank. Ties share a rank, and the state survives a restart.
    """
    feed_df = read_table(spark, tables, "keyed_values").select(*ARRIVAL_ORDER, "amount")
    ranked_df = run_replay(value_ranks_live, feed_df).read()
    return ranked_df.select(
        "value_id", "parity", "amount", "rank_desc", "rank_asc", "cnt"
    )


# Two amounts are ordered by the most significant bit in which they differ.
RUNNING_VALUE_RANKS_STREAM_SQL = f"""
    SELECT value_id, parity, amount, 1 + sum(ones * (1 - own))::BIGINT AS rank_desc,
           1 + sum((seen - ones) * own)::BIGINT AS rank_asc, max(seen) AS cnt
    FROM (SELECT *, prefix & 1 AS own, sum(prefix & 1) OVER w AS ones, count(*) OVER w AS seen
          FROM (SELECT *, (amount::BIGINT + 2147483648) >> place AS prefix
                FROM (SELECT *, unnest(range(32)) AS place FROM {AMOUNTS_SQL}))
          WINDOW w AS (PARTITION BY parity, place, prefix >> 1 ORDER BY arrival_ts, value_id))
    GROUP BY ALL"""


def partition_by_remainder(spark: SparkSession, tables: str) -> DataFrame:
    """Repartition rows by amount modulo three and add each row's actual partition index.

    This supports consumers that expect a fixed partition for each class of row. The remainder is
    never negative.
    """
    amounts_df = filter_not_null(read_table(spark, tables, "keyed_values"), "amount")
    partitioned_df = repartition_by_rule(
        amounts_df.select("value_id", "amount"), F.col("amount"), partitions=3
    )
    return partitioned_df.withColumn("partition_index", F.spark_partition_id())


PARTITION_BY_REMAINDER_SQL = f"""
    SELECT value_id, amount, remainder AS partition_index FROM {AMOUNTS_SQL}"""
