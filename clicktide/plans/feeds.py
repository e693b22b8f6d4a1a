"""Watermarks, late data and timers on two out-of-order feeds of ``key seconds`` lines."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.arrow_rows import iter_named_rows
from clicktide.functions.times import (
    MILLISECOND,
    MINUTE,
    ZERO_DURATION,
    SECOND,
    time_bucket,
)
from clicktide.operators.lateness import (
    LatenessPolicy,
    count_by_timeliness,
    union_with_watermark,
    watermark,
    with_high_water_mark,
)
from clicktide.operators.sessions import sessions
from clicktide.operators.windows import WINDOW_BOUNDS, window_counts
from clicktide.plans.inputs import (
    FIVE_SECOND_BOUNDS_SQL,
    FIVE_SECOND_WINDOWS,
    in_utc_sql,
)
from clicktide.sinks.files import write_table
from clicktide.sources.keyed_lines import parse_keyed_lines
from clicktide.sources.tables import read_table, stream_table
from clicktide.storage import materialize, scratch_folder
from clicktide.streaming.deadlines import sessions_on_wall_clock
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.group_state import MemberContext
from clicktide.streaming.jobs import StreamJob, append_to_files
from clicktide.streaming.keyed import (
    Batches,
    KeyContext,
    KeyedLogic,
    RowLogic,
    with_event_time,
    with_processing_time,
    with_heartbeat_pacing,
    process_key_groups,
    process_keyed,
)
from clicktide.streaming.lateness import (
    OrderedFeed,
    closing_sessions_live,
    count_windows_with_lateness,
    route_late_rows,
    union_with_watermark_live,
)
from clicktide.streaming.outputs import LATE
from clicktide.streaming.replay import (
    run_backfill,
    run_replay,
    run_event_time_replay,
    run_wall_clock_replay,
    run_until_drained,
)
from clicktide.streaming.state import ListStateDescriptor

ARRIVAL_ORDER = ("arrival_ts", "line_id")
FEEDS = ("east", "west")
WATERMARK_DELAY = 5 * SECOND
GRACE_PERIOD = 5 * SECOND
SESSION_GAP = 5 * SECOND
CANDIDATE_DELAY_SECONDS = (0, 3, 5)
FOLLOW_UP_DELAY = 9_999 * MILLISECOND
WALL_CLOCK_DELAYS = (10 * SECOND, 20 * SECOND)
LINES_PER_TIMER = 4096

KEYED_EVENTS_SQL = f"""(
    SELECT *, {FIVE_SECOND_BOUNDS_SQL}, max(ts) OVER earlier AS high_water,
           max(ts) FILTER (feed = 'east') OVER earlier AS east_high_water,
           max(ts) FILTER (feed = 'west') OVER earlier AS west_high_water
    FROM (SELECT *, f[1] AS item_key, make_timestamp(f[2]::BIGINT * 1000000) AS ts
          FROM (SELECT *, string_split(line, ' ') AS f FROM keyed_lines)
          WHERE regexp_full_match(f[2], '[0-9]{{1,10}}'))
    WINDOW earlier AS (ORDER BY arrival_ts, line_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def _in_arrival_order(keyed_lines: DataFrame) -> OrderedFeed:
    return OrderedFeed(keyed_lines, ARRIVAL_ORDER, parse_keyed_lines)


def watermark_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Return the watermark in effect when each line arrived, using a five-second delay.

    Useful for diagnosing why a line was late. Only preceding lines advance the watermark, so it is
    null for the first line.
    """
    events, malformed = parse_keyed_lines(read_table(spark, tables, "keyed_lines"))
    write_table(malformed, f"{scratch_folder(spark, 'feeds')}/quarantine")
    return with_high_water_mark(materialize(events), ARRIVAL_ORDER).select(
        "line_id", "item_key", "ts", watermark(WATERMARK_DELAY).alias("watermark")
    )


WATERMARK_PROGRESS_SQL = f"""
    SELECT line_id, item_key, ts, high_water - INTERVAL 5001 MILLISECOND AS watermark
    FROM {KEYED_EVENTS_SQL}"""


def union_feeds_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """Union both feeds and annotate each line with the minimum of their watermarks.

    Shows how one stalled feed holds back event time for both. No lines are dropped.
    """
    events = materialize(
        parse_keyed_lines(read_table(spark, tables, "keyed_lines")).accepted
    )
    feeds = {name: events.filter(F.col("feed") == name) for name in FEEDS}
    return union_with_watermark(feeds, ARRIVAL_ORDER).select(
        "line_id", "feed", "item_key", "ts", "watermark"
    )


UNION_FEEDS_WATERMARK_SQL = f"""
    SELECT line_id, feed, item_key, ts,
           CASE WHEN east_high_water <= west_high_water THEN east_high_water
                WHEN east_high_water > west_high_water THEN west_high_water
           END - INTERVAL 1 MILLISECOND AS watermark
    FROM {KEYED_EVENTS_SQL} WHERE feed IN ('east', 'west')"""


def merge_feeds(east: DataFrame, west: DataFrame, target: str) -> StreamJob:
    """Union two streams, emitting each line on arrival with the minimum of their watermarks."""
    streams = dict(zip(FEEDS, (east, west)))
    return union_with_watermark_live(
        streams, ARRIVAL_ORDER, parse_keyed_lines, ZERO_DURATION, target
    )


def merged_feeds_live(keyed_lines: DataFrame, target: str) -> StreamJob:
    """Emit the lines of both feeds with the minimum of their watermarks."""
    return merge_feeds(
        *(keyed_lines.filter(F.col("feed") == name) for name in FEEDS), target
    )


def union_feeds_watermark_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Union both feeds from separate streaming sources, using the minimum of their watermarks.

    Lines are emitted on arrival even while the other feed is idle. Each feed's progress is
    preserved across restarts.
    """
    lines = read_table(spark, tables, "keyed_lines")
    job = run_replay(
        merge_feeds, *(lines.filter(F.col("feed") == name) for name in FEEDS)
    )
    return job.read().select("line_id", "feed", "item_key", "ts", "watermark")


UNION_FEEDS_WATERMARK_STREAM_SQL = UNION_FEEDS_WATERMARK_SQL


def lateness_by_tolerance(spark: SparkSession, tables: str) -> DataFrame:
    """Count on-time lines, late updates and dropped lines per feed and candidate watermark delay.

    Use this to compare delays of 0, 3 and 5 seconds before changing a streaming job. Assumes
    five-second windows with a five-second grace period.
    """
    events = materialize(
        parse_keyed_lines(read_table(spark, tables, "keyed_lines")).accepted
    )
    timeliness_structs = (
        F.struct(
            F.lit(seconds).alias("delay_s"),
            LatenessPolicy(FIVE_SECOND_WINDOWS, seconds * SECOND, GRACE_PERIOD)
            .timeliness()
            .alias("timeliness"),
        )
        for seconds in CANDIDATE_DELAY_SECONDS
    )
    classified = with_high_water_mark(events, ARRIVAL_ORDER).select(
        "feed", F.inline(F.array(*timeliness_structs))
    )
    return count_by_timeliness(classified, ["delay_s", "feed"], F.col("timeliness"))


LATENESS_BY_TOLERANCE_SQL = f"""
    SELECT delay_s, feed, count(*) FILTER (overdue IS NULL OR overdue < 0) AS on_time,
           count(*) FILTER (overdue >= 0 AND overdue < 5) AS late_updates,
           count(*) FILTER (overdue >= 5) AS dropped
    FROM (SELECT *, epoch(high_water) - epoch(window_end) - delay_s AS overdue
          FROM (SELECT *, unnest([0, 3, 5]) AS delay_s FROM {KEYED_EVENTS_SQL}))
    GROUP BY ALL"""


def late_row_routing_live(
    keyed_lines: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Route each line to the main, late or quarantine output."""
    return route_late_rows(_in_arrival_order(keyed_lines), time, target)


def late_row_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Route lines older than the watermark to a side output and the rest to the main output.

    The watermark delay is zero, so consumers of the main output can rely on non-decreasing event
    time. Returns the union of both outputs, distinguished by ``status``.
    """
    lines = read_table(spark, tables, "keyed_lines")
    job = run_event_time_replay(late_row_routing_live, lines, delay=ZERO_DURATION)
    on_time = job.read().withColumn("status", F.lit("on_time"))
    late = job.read(LATE).withColumn("status", F.lit("late"))
    return on_time.unionByName(late).select(
        "line_id", "item_key", "ts", "watermark", "status"
    )


LATE_ROW_ROUTING_SQL = f"""
    SELECT line_id, item_key, ts, high_water - INTERVAL 1 MILLISECOND AS watermark,
           CASE WHEN ts < watermark THEN 'late' ELSE 'on_time' END AS status
    FROM {KEYED_EVENTS_SQL}"""


def line_counts_live(
    keyed_lines: DataFrame,
    time: EventTime,
    target: str,
    grace: timedelta = GRACE_PERIOD,
) -> StreamJob:
    """Count lines per key and five-second window.

    Late lines update the count during the grace period and go to a side output after it.
    """
    feed = _in_arrival_order(keyed_lines)
    return count_windows_with_lateness(
        feed, ["item_key"], FIVE_SECOND_WINDOWS, grace, time, target
    )


def window_counts_divert_late(spark: SparkSession, tables: str) -> DataFrame:
    """Count on-time and late lines per key and five-second window.

    A window closes five seconds after its end and is emitted once. Lines that arrive after that go
    to a side output and are counted in ``late_cnt`` instead of ``cnt``.
    """
    lines = read_table(spark, tables, "keyed_lines")
    job = run_event_time_replay(
        partial(line_counts_live, grace=ZERO_DURATION), lines, delay=WATERMARK_DELAY
    )
    late_counts = window_counts(job.read(LATE), ["item_key"], FIVE_SECOND_WINDOWS)
    return (
        job.read()
        .unionByName(
            late_counts.withColumnRenamed("cnt", "late_cnt"), allowMissingColumns=True
        )
        .fillna(0, ["cnt", "late_cnt"])
        .groupBy("item_key", *WINDOW_BOUNDS)
        .agg(F.sum("cnt").alias("cnt"), F.sum("late_cnt").alias("late_cnt"))
    )


WINDOW_COUNTS_DIVERT_LATE_SQL = f"""
    SELECT item_key, window_start, window_end, count(*) FILTER (late IS NOT TRUE) AS cnt,
           count(*) FILTER (late) AS late_cnt
    FROM (SELECT *, window_end <= high_water - INTERVAL 5 SECOND AS late FROM {KEYED_EVENTS_SQL})
    GROUP BY ALL"""


def allowed_lateness_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Return window counts, plus an update for each late line within the five-second grace period.

    This lets a dashboard show an early count and correct it later. A window's count is first
    emitted five seconds after its end. Each line that arrives less than five seconds after that
    increments the count, and later lines go to a side output.
    """
    lines = read_table(spark, tables, "keyed_lines")
    return run_event_time_replay(line_counts_live, lines, delay=WATERMARK_DELAY).read()


ALLOWED_LATENESS_UPDATES_SQL = f"""
    WITH kept AS (
        SELECT *, (high_water >= window_end + INTERVAL 5 SECOND) IS TRUE AS corrects
        FROM {KEYED_EVENTS_SQL} WHERE (high_water >= window_end + INTERVAL 10 SECOND) IS NOT TRUE)
    SELECT item_key, window_start, window_end, count(*) AS cnt, 'on_time' AS kind
    FROM kept WHERE NOT corrects GROUP BY item_key, window_start, window_end
    UNION ALL
    SELECT item_key, window_start, window_end,
           row_number() OVER (PARTITION BY item_key, window_start ORDER BY arrival_ts, line_id),
           'late_update'
    FROM kept QUALIFY corrects"""


def line_sessions_live(
    keyed_lines: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Sessionize lines by key and emit each session once the watermark finalizes it."""
    feed = _in_arrival_order(keyed_lines)
    return closing_sessions_live(feed, ["item_key"], SESSION_GAP, time, target)


def sessions_dropping_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize the out-of-order stream, merging open sessions but never reopening closed ones.

    Emitted sessions are final. The trade-off is that lines too late to join an open session are
    dropped, and sessions for the same key may overlap.
    """
    lines = read_table(spark, tables, "keyed_lines")
    return run_event_time_replay(
        line_sessions_live, lines, delay=WATERMARK_DELAY
    ).read()


def arrival_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize the combined feeds by arrival time, splitting on gaps longer than five seconds.

    Gaps between sessions show when both feeds stalled. Malformed rows are included, since only the
    arrival time matters.
    """
    return sessions(
        read_table(spark, tables, "keyed_lines"), [], SESSION_GAP, ts="arrival_ts"
    )


ARRIVAL_SESSIONS_SQL = f"""
    SELECT min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 5 SECOND AS session_end,
           count(*) AS cnt
    FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY arrival_ts) AS session
          FROM (SELECT *, arrival_ts > lag(arrival_ts) OVER (ORDER BY arrival_ts)
                                       + INTERVAL 5 SECOND AS opens
                FROM {in_utc_sql("keyed_lines", "arrival_ts")}))
    GROUP BY session"""


def wall_clock_sessions_live(
    keyed_lines: DataFrame, target: str, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Emit each session once the input has been idle for ``gap`` in processing time."""
    return sessions_on_wall_clock(keyed_lines, [], ARRIVAL_ORDER, gap, target)


def wall_clock_sessions(
    spark: SparkSession, tables: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the feeds' processing-time sessions with their first and last line IDs.

    A session is emitted after ``gap`` of inactivity (five seconds by default), so this can alert on
    stalled feeds. The job waits in real time after each input batch.
    """
    build_job = partial(wall_clock_sessions_live, gap=gap)
    job = run_wall_clock_replay(
        build_job, read_table(spark, tables, "keyed_lines"), gap
    )
    line_id_cols = (
        F.col(boundary)["line_id"].alias(f"{boundary}_line_id")
        for boundary in ("first", "last")
    )
    fired_at = F.col("emitted_at").alias("fired_at")
    return job.read().select(
        *line_id_cols, "session_start", "session_end", "cnt", fired_at
    )


def follow_ups_live(keyed_lines: DataFrame, time: EventTime, target: str) -> StreamJob:
    """Emit a follow-up about ten seconds after each line, in event time."""

    def register_timers(lines: Iterator[tuple], context: MemberContext) -> None:
        for ts in {line.ts for line in lines}:
            context.set_timer(ts + FOLLOW_UP_DELAY)

    logic = RowLogic(
        register_timers, "fired_at timestamp", on_timer=lambda due_at, _: [(due_at,)]
    )
    events = parse_keyed_lines(keyed_lines).accepted.select("item_key", "ts")
    # Only lines with the same timestamp share a timer, so a hot key can be partitioned by time.
    minute_bucket = time_bucket("ts", MINUTE)
    follow_ups = process_key_groups(
        with_event_time(events, "ts", time), ["item_key"], logic, minute_bucket
    )
    return append_to_files(follow_ups, target)


def follow_up_timers(spark: SparkSession, tables: str) -> DataFrame:
    """Fire a follow-up for each line's key once event time has advanced by about ten seconds.

    Demonstrates keyed event-time timers. Lines with the same key and second share one timer, which
    fires even if the key receives no further input.
    """
    return run_backfill(
        follow_ups_live, stream_table(spark, tables, "keyed_lines")
    ).read()


FOLLOW_UP_TIMERS_SQL = f"""
    SELECT DISTINCT item_key, ts + INTERVAL 9999 MILLISECOND AS fired_at FROM {KEYED_EVENTS_SQL}"""


def wall_clock_follow_ups_live(
    keyed_lines: DataFrame, target: str, delays: Sequence[timedelta] = WALL_CLOCK_DELAYS
) -> StreamJob:
    """Emit a follow-up for every line after each processing-time delay."""

    def register_timers(batches: Batches, context: KeyContext) -> None:
        context.state.lines.append(
            [(line.line_id, line.line) for line in iter_named_rows(batches)]
        )
        for delay in delays:
            context.set_timer(context.now + delay)

    def on_timer(due_at: datetime, context: KeyContext) -> Iterator[tuple]:
        delay = due_at - context.key[0]
        now = datetime.now(UTC).replace(tzinfo=None)
        for lines in context.state.lines:
            yield from ((*line, delay // SECOND, due_at, now) for line in lines)
        if delay == max(delays):
            context.state.lines.replace()

    schema = (
        "line_id long, line string, delay_s int, due_at timestamp, fired_at timestamp"
    )
    state = {"lines": ListStateDescriptor("array<struct<line_id long, line string>>")}
    # Lines with the same processing time share timers. Bucket by ID to cap the lines per timer.
    line_bucket = F.expr(f"line_id div {LINES_PER_TIMER}")
    timestamped = with_processing_time(keyed_lines.select("line_id", "line"), "seen_at")
    follow_ups = process_keyed(
        timestamped,
        ["seen_at"],
        KeyedLogic(register_timers, schema, on_timer, state),
        line_bucket,
    )
    output = follow_ups.select(
        "line_id", "line", "delay_s", "seen_at", "due_at", "fired_at"
    )
    return with_heartbeat_pacing(append_to_files(output, target))


def wall_clock_follow_ups(
    spark: SparkSession, tables: str, delays: Sequence[timedelta] = WALL_CLOCK_DELAYS
) -> DataFrame:
    """Return each line's processing-time follow-ups with their scheduled and actual firing times.

    Use this for reminders that must fire even when the feed is idle. Delays default to 10 and 20
    seconds. The job waits in real time, so its runtime exceeds the longest delay.
    """
    lines = stream_table(spark, tables, "keyed_lines")
    job = wall_clock_follow_ups_live(lines, scratch_folder(spark, "job"), delays)
    run_until_drained(job)
    return job.read()
