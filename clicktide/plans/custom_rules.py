"""Jobs with custom Python logic, one for each user-defined function extension point."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce
from math import inf
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import MICROSECOND, MINUTE, ZERO_DURATION, SECOND
from clicktide.operators.custom import (
    Aggregate,
    SharedStateRules,
    aggregate_windows,
    apply_column_rule,
    flat_map_rows,
    map_with_lifecycle,
    process_two_inputs,
    process_windows,
)
from clicktide.operators.routing import filter_not_null
from clicktide.operators.windows import Windows
from clicktide.plans.inputs import (
    FIVE_SECOND_BOUNDS_SQL,
    FIVE_SECOND_WINDOWS,
    in_utc_sql,
)
from clicktide.plans.payments import (
    ORDER_KEYS,
    PAYMENTS_SQL,
    RECEIPTS_SQL,
    payment_feeds,
    select_valid_payments_and_receipts,
)
from clicktide.plans.visits import USER_VISITS_SQL
from clicktide.sources.tables import read_table
from clicktide.streaming.custom import (
    aggregate_windows_live,
    process_two_inputs_live,
    process_windows_live,
    reduce_by_key_live,
)
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.firing import (
    WindowTrigger,
    TriggerContext,
    trigger_windows_live,
)
from clicktide.streaming.group_state import (
    KeyedMapState,
    KeyedValueState,
    MemberContext,
)
from clicktide.streaming.in_order import process_groups_in_order
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.keyed import RowLogic
from clicktide.streaming.outputs import commit_main
from clicktide.streaming.replay import run_replay, run_event_time_replay


def custom_row_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the path and site section of each visit to a local URL.

    Demonstrates a filter, a map and a key selector written as pandas functions. The path is the URL
    without its query string, and the section is the first path segment.
    """

    def is_local(urls: pd.Series) -> pd.Series:
        return urls.str.startswith("/", na=False)

    def extract_path(urls: pd.Series) -> pd.Series:
        return urls.map(lambda url: url.partition("?")[0], na_action="ignore")

    def extract_section(paths: pd.Series) -> pd.Series:
        return paths.map(lambda path: path[1:].partition("/")[0], na_action="ignore")

    return (
        read_table(spark, tables, "page_visits")
        .where(apply_column_rule(is_local, "boolean", "url"))
        .select(
            "visit_id", apply_column_rule(extract_path, "string", "url").alias("path")
        )
        .withColumn("section", apply_column_rule(extract_section, "string", "path"))
    )


CUSTOM_ROW_RULES_SQL = """
    SELECT visit_id, split_part(url, '?', 1) AS path, split_part(path, '/', 2) AS section
    FROM page_visits WHERE starts_with(url, '/')"""


def custom_row_expansion(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each visited URL into one row per query parameter.

    Demonstrates a flat map. Parameters are numbered from 1 and are not URL-decoded. A parameter
    without ``=`` has a null value.
    """

    def parse_query_params(visit: tuple) -> Iterator[tuple]:
        query = visit.url.partition("?")[2]
        for position, param in enumerate(filter(None, query.split("&")), start=1):
            name, separator, value = param.partition("=")
            yield visit.visit_id, position, name, value if separator else None

    visits = read_table(spark, tables, "page_visits").where(F.col("url").contains("?"))
    schema = "visit_id long, param_no int, param_name string, param_value string"
    return flat_map_rows(visits.select("visit_id", "url"), parse_query_params, schema)


CUSTOM_ROW_EXPANSION_SQL = """
    SELECT visit_id, param_no::INT AS param_no, split_part(piece, '=', 1) AS param_name,
           CASE WHEN contains(piece, '=') THEN piece[instr(piece, '=') + 1:] END AS param_value
    FROM (SELECT visit_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS param_no
          FROM (SELECT visit_id,
                       [p FOR p IN string_split(url[instr(url, '?') + 1:], '&') IF p <> '']
                           AS pieces
                FROM page_visits WHERE contains(url, '?')))"""


@dataclass
class _TaskResource:
    """Stub for a per-task resource, such as a connection, that cannot be used once closed."""

    task_index: int
    rows: int = 0
    is_open: bool = True

    def stamp(self, row: tuple) -> tuple:
        if not self.is_open:
            raise RuntimeError("the task's resource is already closed")
        self.rows += 1
        return *row, self.task_index, self.rows

    def close(self) -> None:
        self.is_open = False


def custom_task_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    """Tag each amount with its task index and row number using a per-task resource.

    Demonstrates the lifecycle hooks for opening and closing a connection. Spark determines which
    task processes each row.
    """
    amounts = read_table(spark, tables, "keyed_values").select("value_id", "amount")
    schema = "value_id long, amount int, task_index int, row_in_task long"
    return map_with_lifecycle(
        amounts, _TaskResource, _TaskResource.stamp, _TaskResource.close, schema
    )


def _merge_min_max_sum(a: tuple, b: tuple) -> tuple:
    """Merge two (min, max, sum) accumulators."""
    return min(a[0], b[0]), max(a[1], b[1]), a[2] + b[2]


SPREAD_AGGREGATE = Aggregate(
    create=lambda: (inf, -inf, 0),
    add=lambda acc, row: _merge_min_max_sum(acc, (row.temperature, row.temperature, 1)),
    merge=_merge_min_max_sum,
    finish=lambda acc: (acc[1] - acc[0], acc[2]),
    schema="spread double, cnt long",
)


def _filter_finite_readings(readings: DataFrame) -> DataFrame:
    return (
        filter_not_null(readings, "sensor_id")
        .where(F.abs("temperature") < inf)
        .drop("reading_id")
    )


def custom_window_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the temperature spread per sensor and five-second window with a mergeable aggregate.

    The spread is the maximum reading minus the minimum, which helps detect a flapping sensor.
    Non-finite readings are excluded.
    """
    readings = _filter_finite_readings(read_table(spark, tables, "sensor_readings"))
    return aggregate_windows(
        readings, ["sensor_id"], FIVE_SECOND_WINDOWS, SPREAD_AGGREGATE, "arrival_ts"
    )


CUSTOM_WINDOW_AGGREGATE_SQL = f"""
    SELECT sensor_id, {FIVE_SECOND_BOUNDS_SQL}, max(temperature) - min(temperature) AS spread,
           count(*) AS cnt
    FROM (SELECT *, arrival_ts AS ts FROM {in_utc_sql("sensor_readings", "arrival_ts")})
    WHERE sensor_id IS NOT NULL AND isfinite(temperature) GROUP BY ALL"""


def temperature_spreads_live(
    sensor_readings: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit the temperature spread per sensor as each five-second window closes."""
    return aggregate_windows_live(
        _filter_finite_readings(sensor_readings),
        ["sensor_id"],
        FIVE_SECOND_WINDOWS,
        SPREAD_AGGREGATE,
        time,
        target,
        "arrival_ts",
    )


def custom_window_aggregate_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the temperature spread per sensor and five-second window across a restart.

    Uses the same aggregate as ``custom_window_aggregate``. Each open window stores only its
    accumulator in state and is emitted once, when it closes.
    """
    readings = read_table(spark, tables, "sensor_readings")
    return run_event_time_replay(
        temperature_spreads_live, readings, delay=ZERO_DURATION
    ).read()


CUSTOM_WINDOW_AGGREGATE_STREAM_SQL = CUSTOM_WINDOW_AGGREGATE_SQL


def _merge_url_trails(earlier: tuple, later: tuple) -> tuple:
    (earlier_count, first_url, prev_url, earlier_changes), (
        later_count,
        next_url,
        last_url,
        later_changes,
    ) = (earlier, later)
    return (
        earlier_count + later_count,
        first_url,
        last_url,
        earlier_changes + (prev_url != next_url) + later_changes,
    )


# Summarizes a user's URL transitions. Pre-aggregating consecutive visits mitigates window skew.
URL_TRAIL = {
    "keys": ["username"],
    "windows": FIVE_SECOND_WINDOWS,
    "order": ["ts", "visit_id"],
    "condense": lambda visits: reduce(
        _merge_url_trails, ((1, v.url, v.url, 0) for v in visits)
    ),
    "rule": lambda key, bounds, partials: [reduce(_merge_url_trails, partials)],
    "schema": "cnt long, first_url string, last_url string, url_changes long",
}


def _user_visits(visits: DataFrame) -> DataFrame:
    return filter_not_null(visits, "username").drop("arrival_ts")


def custom_window_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Return the visit count, first and last URL and URL changes per user and five-second window.

    Demonstrates a window function that requires ordered rows. A null URL is a distinct value.
    """
    return process_windows(
        _user_visits(read_table(spark, tables, "page_visits")), **URL_TRAIL
    )


CUSTOM_WINDOW_RULE_SQL = f"""
    SELECT username, window_start, window_end, len(urls) AS cnt, urls[1] AS first_url,
           urls[-1] AS last_url,
           len([i FOR i IN range(1, len(urls)) IF urls[i] IS DISTINCT FROM urls[i + 1]])
               AS url_changes
    FROM (SELECT username, {FIVE_SECOND_BOUNDS_SQL}, list(url ORDER BY ts, visit_id) AS urls
          FROM {USER_VISITS_SQL} GROUP BY ALL)"""


def url_trails_live(page_visits: DataFrame, time: EventTime, target: str) -> StreamJob:
    """Emit a summary of URL transitions per user as each five-second window closes."""
    return process_windows_live(
        _user_visits(page_visits), time=time, target=target, **URL_TRAIL
    )


def custom_window_rule_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream a summary of URL transitions per user and five-second window across a restart.

    Uses the same window function as ``custom_window_rule``. It runs once when each window closes,
    over the visits from all micro-batches.
    """
    return run_event_time_replay(
        url_trails_live, read_table(spark, tables, "page_visits")
    ).read()


CUSTOM_WINDOW_RULE_STREAM_SQL = CUSTOM_WINDOW_RULE_SQL


def key_extremes_live(keyed_values: DataFrame, target: str) -> StreamJob:
    """Emit a key's running minimum, maximum and total amount whenever it receives new rows."""
    values = filter_not_null(keyed_values, "item_key", "amount").selectExpr(
        "item_key",
        "amount AS min_amount",
        "amount AS max_amount",
        "bigint(amount) AS total",
    )
    return reduce_by_key_live(values, ["item_key"], _merge_min_max_sum, target)


def custom_keyed_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the running minimum, maximum and total amount per key.

    Demonstrates a reduce function. It also runs as a map-side combine, so a hot key shuffles only
    one value per task.
    """
    return run_replay(
        key_extremes_live, read_table(spark, tables, "keyed_values")
    ).read()


CUSTOM_KEYED_REDUCE_SQL = """
    SELECT item_key, min(amount) AS min_amount, max(amount) AS max_amount,
           sum(amount)::BIGINT AS total
    FROM keyed_values WHERE item_key IS NOT NULL AND amount IS NOT NULL GROUP BY item_key"""


class _Stretch(NamedTuple):
    """Partial aggregate over consecutive rows of an order.

    ``first`` and ``last`` are the (timestamp, is_payment) pairs of the boundary rows.
    """

    payments: int
    receipts: int
    closest: timedelta
    first: tuple
    last: tuple

    @classmethod
    def of(cls, row: tuple) -> "_Stretch":
        boundary = (row.ts, row.is_left)
        return cls(
            int(row.is_left), int(not row.is_left), timedelta.max, boundary, boundary
        )

    def followed_by(self, later: "_Stretch") -> "_Stretch":
        # The closest payment and receipt are always adjacent in timestamp order.
        boundary_gap = (
            later.first[0] - self.last[0]
            if later.first[1] != self.last[1]
            else timedelta.max
        )
        return _Stretch(
            self.payments + later.payments,
            self.receipts + later.receipts,
            min(self.closest, boundary_gap, later.closest),
            self.first,
            later.last,
        )


def custom_two_input_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Count payments and receipts per order and find the minimum payment-to-receipt time gap.

    Demonstrates a cogroup of two feeds. Orders present in only one feed are included with a null
    gap.
    """

    def pre_aggregate(rows: Iterator[tuple]) -> tuple:
        return tuple(reduce(_Stretch.followed_by, map(_Stretch.of, rows)))

    def merge_partials(key: tuple, partials: Iterator[tuple]) -> Iterator[tuple]:
        summary = reduce(_Stretch.followed_by, map(_Stretch._make, partials))
        has_both = summary.payments and summary.receipts
        yield summary.payments, summary.receipts, (
            summary.closest // MICROSECOND if has_both else None
        )

    payments, receipts = (
        side.toDF("order_id", "id", "ts")
        for side in select_valid_payments_and_receipts(*payment_feeds(spark, tables))
    )
    schema = "payments long, receipts long, closest_gap_us long"
    return process_two_inputs(
        payments,
        receipts,
        ORDER_KEYS,
        ["ts", "id"],
        merge_partials,
        schema,
        pre_aggregate,
    )


CUSTOM_TWO_INPUT_RULE_SQL = f"""
    SELECT order_id, count(DISTINCT pay_id) AS payments, count(DISTINCT receipt_id) AS receipts,
           min(abs(epoch_us(pay_ts) - epoch_us(receipt_ts))) AS closest_gap_us
    FROM (SELECT * FROM {PAYMENTS_SQL} WHERE pay_ts IS NOT NULL)
    FULL JOIN (SELECT * FROM {RECEIPTS_SQL} WHERE receipt_ts IS NOT NULL) USING (order_id)
    WHERE order_id IS NOT NULL GROUP BY order_id"""


def payment_partners_live(
    order_events: DataFrame, provider_receipts: DataFrame, target: str
) -> StreamJob:
    """Emit each payment and receipt with the other feed's row count and last ID for its order."""

    def process_row(
        side: str, other_side: str, row: tuple, state: dict
    ) -> Iterator[tuple]:
        state[side] = state.get(side, (0,))[0] + 1, row.row_id
        yield side, row.row_id, *state.get(other_side, (0, None))

    def merge_states(earlier: dict, later: dict) -> dict:
        updates = {
            side: (earlier.get(side, (0,))[0] + n, last_id)
            for side, (n, last_id) in later.items()
        }
        return earlier | updates

    rules = SharedStateRules(
        on_left=partial(process_row, "payment", "receipt"),
        on_right=partial(process_row, "receipt", "payment"),
        schema="side string, row_id long, partners long, last_partner_id long",
        state="payment struct<cnt long, last_id long>, receipt struct<cnt long, last_id long>",
        merge=merge_states,
    )
    feeds = {
        "event_id": order_events.where("kind = 'pay'"),
        "receipt_id": provider_receipts,
    }
    sides = (
        filter_not_null(feed, "order_id").selectExpr(
            "order_id", "arrival_ts", f"{feed_index} AS feed", f"{id_col} AS row_id"
        )
        for feed_index, (id_col, feed) in enumerate(feeds.items())
    )
    arrival_order = ["arrival_ts", "feed", "row_id"]
    return process_two_inputs_live(*sides, ORDER_KEYS, arrival_order, rules, target)


def custom_two_input_rule_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Annotate each arriving payment and receipt with the count and last ID of its prior matches.

    Demonstrates one handler per input stream, with shared state. A payment with zero ``partners``
    has no matching receipt yet.
    """
    job = run_replay(payment_partners_live, *payment_feeds(spark, tables))
    return job.read().select(
        "side", "row_id", "order_id", "partners", "last_partner_id"
    )


CUSTOM_TWO_INPUT_RULE_STREAM_SQL = """
    SELECT side, coalesce(pay_id, receipt_id) AS row_id, order_id,
           if(side = 'payment', count(receipt_id) OVER w, count(pay_id) OVER w) AS partners,
           if(side = 'payment', last_value(receipt_id IGNORE NULLS) OVER w,
              last_value(pay_id IGNORE NULLS) OVER w) AS last_partner_id
    FROM (SELECT order_id, arrival_ts, 'payment' AS side, event_id AS pay_id, NULL AS receipt_id
          FROM order_events WHERE kind = 'pay'
          UNION ALL SELECT order_id, arrival_ts, 'receipt', NULL, receipt_id FROM provider_receipts)
    WHERE order_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY arrival_ts, side, pay_id, receipt_id)"""


def repeat_visits_live(page_visits: DataFrame, target: str) -> StreamJob:
    """Emit each visit with the user's running visit count for that URL and distinct URL count."""

    def count_visits(
        visits: Iterator[tuple], context: MemberContext
    ) -> Iterator[tuple]:
        counts_by_url = context.state.seen
        distinct_count = context.state.urls.get(0)
        for visit in visits:
            counts_by_url[visit.url] = visit_count = counts_by_url.get(visit.url, 0) + 1
            distinct_count += visit_count == 1
            yield visit.visit_id, visit.url, visit_count, distinct_count
        context.state.urls.set(distinct_count)

    schema = "visit_id long, url string, url_cnt long, urls long"
    logic = RowLogic(
        count_visits, schema, state={"seen": KeyedMapState, "urls": KeyedValueState}
    )
    visits = filter_not_null(page_visits, "username", "url").drop("ts")
    visit_counts = process_groups_in_order(
        visits, ["username"], ["arrival_ts", "visit_id"], logic
    )
    return commit_main(visit_counts, target)


def custom_keyed_state_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Track each user's first and repeat visits to a URL in arrival order, across a restart.

    Demonstrates row processing with keyed state. Each user has a map from URL to count, and a visit
    reads and updates a single entry regardless of the map's size. State has no TTL.
    """
    job = run_replay(
        repeat_visits_live, read_table(spark, tables, "page_visits").drop("ts")
    )
    return job.read().select("visit_id", "username", "url", "url_cnt", "urls")


CUSTOM_KEYED_STATE_STREAM_SQL = """
    SELECT visit_id, username, url, url_cnt,
           count(*) FILTER (url_cnt = 1)
               OVER (PARTITION BY username ORDER BY arrival_ts, visit_id) AS urls
    FROM (SELECT *, row_number() OVER (PARTITION BY username, url
                                       ORDER BY arrival_ts, visit_id) AS url_cnt
          FROM page_visits WHERE username IS NOT NULL AND url IS NOT NULL)"""


def visit_reports_live(
    page_visits: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit running visit counts per user and one-minute window.

    A window fires shortly after its first visit, on every tenth visit and when it closes.
    """

    def on_visit(visit: tuple, context: TriggerContext) -> str | None:
        if context.state is None:
            context.set_timer(visit.ts.replace(microsecond=0) + SECOND)
        context.state = (context.state or 0) + 1
        return "row" if context.state % 10 == 0 else None

    count_agg = Aggregate(
        int, lambda n, _: n + 1, int.__add__, lambda n: (n,), "cnt long"
    )
    visits = _user_visits(page_visits).drop("url")
    windows = Windows.tumbling(MINUTE)
    return trigger_windows_live(
        visits,
        ["username"],
        windows,
        ["ts", "visit_id"],
        count_agg,
        WindowTrigger(on_visit),
        time,
        target,
    )


def custom_window_firing_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the running visit count per user and one-minute window at each trigger firing.

    Demonstrates a custom window trigger that is independent of the aggregate. The ``reason`` is
    ``timer`` at the first whole second after the first visit, ``row`` on every tenth visit, and
    ``close`` when the window closes.
    """
    visits = read_table(spark, tables, "page_visits").drop("url")
    return run_event_time_replay(visit_reports_live, visits).read()


CUSTOM_WINDOW_FIRING_STREAM_SQL = f"""
    SELECT username, window_start, window_end, unnest(firings, recursive := true)
    FROM (SELECT *, [{{'reason': 'row', 'fired_at': times[n], 'cnt': n}}
                     FOR n IN range(10, len(times) + 1, 10)]
                 || [{{'reason': 'close', 'fired_at': window_end - INTERVAL 1 MILLISECOND,
                      'cnt': len(times)}},
                     {{'reason': 'timer', 'fired_at': tick,
                      'cnt': len([t FOR t IN times IF t <= tick])}}][:1 + (tick < window_end)::INT]
                    AS firings
          FROM (SELECT username, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
                       window_start + INTERVAL 1 MINUTE AS window_end,
                       time_bucket(INTERVAL 1 SECOND, min(ts)) + INTERVAL 1 SECOND AS tick,
                       list(ts ORDER BY ts) AS times
                FROM {USER_VISITS_SQL} GROUP BY username, window_start))"""
