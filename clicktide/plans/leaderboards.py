"""Batch and streaming jobs that rank the most viewed products per time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.calendar import second_label
from clicktide.operators.ranking import (
    format_ranking_reports,
    running_top_n,
    top_n,
    top_n_per_window,
)
from clicktide.operators.routing import split_rows
from clicktide.operators.windows import (
    WINDOW_BOUNDS,
    Windows,
    pane_counts,
    window_counts,
)
from clicktide.plans.inputs import (
    OFFSET_HOUR_WINDOWS,
    OFFSET_HOUR_BOUNDS_SQL,
    SLIDING_HOUR_WINDOWS,
    SLIDING_VIEWS_SQL,
    TOPIC_VIEWS_SQL,
    read_archived_actions,
    restore_log_files,
)
from clicktide.sources.behavior_log import load_behavior_log, page_views, parse_behavior
from clicktide.sources.tables import file_reader, read_table
from clicktide.sources.topics import FolderTopic, StartingOffsets, Topic
from clicktide.storage import materialize, scratch_folder
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob, append_to_files
from clicktide.streaming.outputs import MAIN, QUARANTINE, commit_outputs
from clicktide.streaming.replay import Replay
from clicktide.streaming.windows import closed_window_counts, rank_closed_windows

TOP_N = 3


def _top_three_sql(views_sql: str, group_cols: str, item_col: str) -> str:
    return f"""
    SELECT {group_cols},
           row_number() OVER (PARTITION BY {group_cols} ORDER BY count(*) DESC, {item_col}) AS rn,
           {item_col}, count(*) AS cnt
    FROM {views_sql} GROUP BY {group_cols}, {item_col} QUALIFY rn <= 3"""


def rank_log_files(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    windows: Windows = SLIDING_HOUR_WINDOWS,
    n: int = TOP_N,
) -> DataFrame:
    """Return the ``n`` most viewed products per window from a directory of behaviour logs."""
    views = page_views(load_behavior_log(spark, input_path, quarantine_path))
    panes = pane_counts(views, ["product_id"], windows)
    return top_n_per_window(panes, "product_id", windows, n)


def rank_arriving_files(
    spark: SparkSession,
    input_path: str,
    time: EventTime,
    target: str,
    windows: Windows = SLIDING_HOUR_WINDOWS,
    n: int = TOP_N,
    batch_bytes: int | None = None,
) -> tuple[StreamJob, StreamJob]:
    """Build two log streaming jobs: one ranks closed windows, one quarantines malformed lines."""
    actions, malformed = parse_behavior(
        file_reader(spark, batch_bytes).text(input_path)
    )
    panes = closed_window_counts(
        page_views(actions), ["product_id"], windows.panes, time
    )
    return (
        rank_closed_windows(panes, "product_id", n, f"{target}/ranking", windows),
        append_to_files(malformed, f"{target}/quarantine", "text"),
    )


def topic_hot_products_live(
    topic: Topic,
    time: EventTime,
    target: str,
    starting_offsets: StartingOffsets = "latest",
    windows: Windows = OFFSET_HOUR_WINDOWS,
    n: int = TOP_N,
) -> StreamJob:
    """Deduplicate a topic, rank products as each window closes and quarantine malformed records."""

    def route_batch(batch: DataFrame) -> dict[str, DataFrame]:
        closed_counts, rejected = split_rows(batch, F.isnull("record"))
        ranking = top_n(closed_counts, WINDOW_BOUNDS, "product_id", n)
        return {MAIN: ranking, QUARANTINE: rejected.select("record.*")}

    dedup_keys = ["partition_id", "msg_offset"]
    actions, malformed = parse_behavior(
        topic.subscribe(target, starting_offsets), "msg_value"
    )
    views = page_views(actions)
    counts = closed_window_counts(
        views, ["product_id"], windows, time, identity=dedup_keys
    )
    quarantined = malformed.dropDuplicates(dedup_keys).select(
        F.struct("*").alias("record")
    )
    return commit_outputs(
        counts.unionByName(quarantined, allowMissingColumns=True), target, route_batch
    )


def hot_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three most viewed products per one-hour window, sliding every five minutes.

    This feeds the shop's "trending now" list. Ties are broken by product ID in lexicographic order.
    Windows with fewer than three products are included, and malformed lines are quarantined.
    """
    quarantine_path = f"{scratch_folder(spark, 'hot-products')}/quarantine"
    return rank_log_files(spark, restore_log_files(spark, tables), quarantine_path)


HOT_PRODUCTS_SQL = _top_three_sql(
    SLIDING_VIEWS_SQL, "window_start, window_end", "product_id"
)


def hot_products_report(spark: SparkSession, tables: str) -> DataFrame:
    """Format a text report for each one-hour sliding window with at least three viewed products.

    Each report is suitable for console or email output and shows the window end in UTC, followed
    by the top three products between two separator lines.
    """
    heading = F.concat(F.lit("window end "), second_label("window_end", "UTC"))
    entry = F.format_string("%s product: %s, views: %s", "rn", "product_id", "cnt")
    return format_ranking_reports(
        hot_products(spark, tables), ["window_end"], heading, entry, TOP_N
    )


HOT_PRODUCTS_REPORT_SQL = f"""
    SELECT window_end, concat_ws(chr(10),
        'window end ' || strftime(window_end, '%Y-%m-%d %H:%M:%S'),
        repeat('=', 26),
        string_agg(rn || ' product: ' || product_id || ', views: ' || cnt, chr(10) ORDER BY rn),
        repeat('=', 26), '') AS report
    FROM ({HOT_PRODUCTS_SQL}) GROUP BY window_end HAVING count(*) = 3"""


def hot_products_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Return the running top three per one-hour sliding window after each product's count.

    This lets a dashboard show partial results while a window is being aggregated. Counts are
    processed in product ID order. Output starts at the third, and the last row is the final ranking.
    """
    views = page_views(read_archived_actions(spark, tables))
    counts = window_counts(views, ["product_id"], SLIDING_HOUR_WINDOWS)
    rankings = running_top_n(
        materialize(counts.drop("window_start")), ["window_end"], "product_id", TOP_N
    )
    rank_cols = {}
    for i, ordinal in enumerate(("first", "second", "third")):
        rank_cols[f"{ordinal}_product"] = F.col("leaders")[i]["item"]
        rank_cols[f"{ordinal}_cnt"] = F.col("leaders")[i]["cnt"]
    return rankings.withColumns(rank_cols).drop("leaders")


HOT_PRODUCTS_INCREMENTAL_SQL = f"""
    SELECT window_end, step, product_id,
           best[1].item AS first_product, -best[1].score AS first_cnt,
           best[2].item AS second_product, -best[2].score AS second_cnt,
           best[3].item AS third_product, -best[3].score AS third_cnt
    FROM (SELECT window_end, product_id, row_number() OVER so_far AS step,
                 min({{'score': -count(*), 'item': product_id}}, 3) OVER so_far AS best
          FROM {SLIDING_VIEWS_SQL} GROUP BY window_end, product_id
          WINDOW so_far AS (PARTITION BY window_end ORDER BY product_id))
    WHERE step >= 3"""


def hot_products_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three most viewed products per category and one-hour sliding window.

    This feeds the category pages. Each view is attributed to the category in its log record, so a
    product can rank in multiple categories.
    """
    views = page_views(read_archived_actions(spark, tables))
    counts = window_counts(views, ["category_id", "product_id"], SLIDING_HOUR_WINDOWS)
    return top_n(counts, [*WINDOW_BOUNDS, "category_id"], "product_id", TOP_N)


HOT_PRODUCTS_PER_CATEGORY_SQL = _top_three_sql(
    SLIDING_VIEWS_SQL, "window_start, window_end, category_id", "product_id"
)


def hot_products_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay log files with a restart and return the top three per one-hour sliding window.

    Each window's ranking is committed once, when the watermark passes the window end. The results
    match ``hot_products``.
    """
    lines = read_table(spark, tables, "behavior_lines")
    replay = Replay(lines, arrival="line_id")
    input_path = replay.text_folder(lines, "line")
    time = replay.event_time(read_archived_actions(spark, tables))
    ranking_job, quarantine_job = rank_arriving_files(
        spark, input_path, time, scratch_folder(spark, "ranking")
    )
    replay.run(ranking_job, quarantine_job, time=time)
    return ranking_job.read()


HOT_PRODUCTS_STREAM_SQL = HOT_PRODUCTS_SQL


def topic_hot_products(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the topic with a restart and return the top three products per hourly window.

    Windows start at five minutes past the hour and are committed once, when they close. Redelivered
    records are deduplicated, and malformed records are quarantined.
    """
    records = read_table(spark, tables, "behavior_topic")
    replay = Replay(records, arrival="append_ts")
    time = replay.event_time(parse_behavior(records, "msg_value").accepted)
    topic = FolderTopic(spark, replay.parquet_folder(records))
    ranking_job = topic_hot_products_live(
        topic, time, scratch_folder(spark, "ranking"), "earliest"
    )
    replay.run(ranking_job, time=time)
    return ranking_job.read()


TOPIC_HOT_PRODUCTS_SQL = _top_three_sql(
    f"(SELECT product_id, {OFFSET_HOUR_BOUNDS_SQL} FROM {TOPIC_VIEWS_SQL})",
    "window_start, window_end",
    "product_id",
)
