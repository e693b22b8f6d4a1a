"""Unique visitor counts and approximate statistics for sizing and tuning other jobs."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.calendar import hour_label
from clicktide.functions.times import HOUR, floor_time, micros_between
from clicktide.operators.membership import (
    BloomShape,
    build_bloom_filters,
    with_seen_before,
    deduplicate_filter_bits,
)
from clicktide.operators.routing import filter_not_null
from clicktide.operators.sketches import (
    distinct_sketches,
    heavy_hitters,
    approx_quantiles,
)
from clicktide.operators.windows import WINDOW_BOUNDS
from clicktide.plans.inputs import (
    LOCAL_ZONE,
    TOPIC_VIEWS_SQL,
    HOURLY_WINDOWS,
    read_archived_actions,
    load_logged_actions,
)
from clicktide.sinks.files import write_table
from clicktide.sources.behavior_log import page_views, parse_behavior
from clicktide.sources.tables import read_table, stream_table
from clicktide.storage import SharedPath, materialize, scratch_folder
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.outputs import commit_main
from clicktide.streaming.replay import run_backfill
from clicktide.streaming.windows import closed_window_distinct

# Headroom in case the number of users is underestimated.
USER_CAPACITY_FACTOR = 1.25


def unique_visitors_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct users with a page view per hour, to within 1%.

    A HyperLogLog sketch keeps memory bounded regardless of cardinality. Windows are aligned to UTC
    hours, and the empty user ID counts as one user.
    """
    views = page_views(load_logged_actions(spark, tables)).withColumns(
        HOURLY_WINDOWS.bounds("ts")
    )
    sketches = distinct_sketches(views, WINDOW_BOUNDS, "user_id", tolerance=0.01)
    return sketches.select(
        *WINDOW_BOUNDS, F.hll_sketch_estimate("sketch").alias("visitors")
    )


def hourly_visitor_summaries(
    views: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return ``hour_label``, ``views`` and a ``sketch`` (up to 32 kB) per hour in ``time_zone``."""
    labelled = views.withColumn("hour_label", hour_label("ts", time_zone))
    sketches = distinct_sketches(labelled, ["hour_label"], "user_id", tolerance=0.03)
    return sketches.withColumnRenamed("cnt", "views")


def roll_up_visitors(summaries: DataFrame) -> DataFrame:
    """Roll up hourly summaries into hourly, daily and all-time views and estimated visitors."""
    periods = F.stack(
        F.lit(3),
        *(F.lit("hour"), F.col("hour_label")),
        *(F.lit("day"), F.substring_index("hour_label", " ", 1)),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        summaries.select(periods.alias("grain", "period_label"), "views", "sketch")
        .groupBy("grain", "period_label")
        .agg(
            F.sum("views").alias("views"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
    )


def unique_visitors_rollup_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate hourly, daily and all-time visitors to within 3% from stored hourly sketches.

    Distinct counts are not additive, but sketches can be merged, so coarser grains never rescan
    the log. Periods use the shop's local time zone; ``views`` is exact.
    """
    summaries = hourly_visitor_summaries(
        page_views(read_archived_actions(spark, tables))
    )
    return roll_up_visitors(
        write_table(summaries, f"{scratch_folder(spark, 'visitors')}/hours")
    )


def split_visitors(
    views: DataFrame, store: str, expected_users: int | None = None, fpp: float = 0.01
) -> DataFrame:
    """Append hourly Bloom filters of users to ``store`` and count new and returning visitors.

    Call once per log increment, in order; earlier increments are represented only by their filters.
    The first call fixes the filter size: once ``expected_users`` have been seen, a new user is
    misclassified as returning with false positive probability ``fpp``. ``expected_users`` defaults
    to the estimated number of distinct users in ``views`` plus 25%.
    """
    spark = views.sparkSession
    metadata_path = _layout_metadata_path(views.sparkSession, store)
    hourly = filter_not_null(views, "user_id", "ts").withColumns(
        HOURLY_WINDOWS.bounds("ts")
    )
    visitors = materialize(hourly.select(*WINDOW_BOUNDS, "user_id").distinct())
    if not metadata_path.exists():
        if any(name.endswith(".parquet") for name in SharedPath(spark, store).names()):
            raise FileExistsError(
                f"{store} holds files, but is not a complete store of summaries"
            )
        if expected_users is None:
            estimate = visitors.agg(F.approx_count_distinct("user_id", 0.02)).first()[0]
            expected_users = round(USER_CAPACITY_FACTOR * estimate)
        metadata_path.write_json(asdict(BloomShape.for_capacity(expected_users, fpp)))
    shape = BloomShape(**metadata_path.read_json())
    build_bloom_filters(visitors, ["window_start"], "user_id", shape).write.parquet(
        store, "append"
    )
    flagged = with_seen_before(
        visitors, spark.read.parquet(store), "window_start", "user_id", shape
    )
    return flagged.groupBy(*WINDOW_BOUNDS).agg(
        F.count("*").alias("visitors"),
        F.count_if(~F.col("seen_before")).alias("new_visitors"),
        F.count_if("seen_before").alias("returning_visitors"),
    )


def compact_visitors(spark: SparkSession, store: str, target: str) -> None:
    """Compact a ``split_visitors`` store into ``target`` by deduplicating Bloom filter bits.

    ``split_visitors`` scans the whole store, which grows with each user's active hours. The
    compacted store has at most one row per user and gives the same results. ``target`` must be a
    new directory, and the caller is responsible for deleting the old store.
    """
    shape = BloomShape(**_layout_metadata_path(spark, store).read_json())
    deduplicate_filter_bits(
        spark.read.parquet(store), "window_start", shape
    ).write.parquet(target)
    _layout_metadata_path(spark, target).write_json(asdict(shape))


def _layout_metadata_path(spark: SparkSession, store: str) -> SharedPath:
    return SharedPath(spark, f"{store}/_shape.json")


def new_returning_visitors_approx(
    spark: SparkSession,
    tables: str,
    expected_users: int | None = None,
    fpp: float = 0.01,
) -> DataFrame:
    """Count new and returning visitors per hour using stored Bloom filters of earlier hours.

    ``visitors`` is exact, and returning users are always recognised. At the default false positive
    probability ``fpp``, a filter uses about ten bits per expected user and fewer than 1% of new
    users are misclassified as returning.
    """
    views = page_views(read_archived_actions(spark, tables))
    store = scratch_folder(spark, "visitors")
    return split_visitors(views, store, expected_users, fpp)


def unique_visitors_live(
    behavior_topic: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit the exact distinct visitor count as each hourly window closes."""
    views = page_views(parse_behavior(behavior_topic, "msg_value").accepted)
    hourly_counts = closed_window_distinct(views, "user_id", HOURLY_WINDOWS, time)
    return commit_main(hourly_counts.withColumnRenamed("cnt", "visitors"), target)


def unique_visitors_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct users with a page view per hour, streaming from the topic.

    Use this when exact counts are required. Each window is emitted once when it closes, and its
    state is then evicted.
    """
    return run_backfill(
        unique_visitors_live, stream_table(spark, tables, "behavior_topic")
    ).read()


UNIQUE_VISITORS_STREAM_SQL = f"""
    SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
           time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
           count(DISTINCT user_id) AS visitors
    FROM {TOPIC_VIEWS_SQL} GROUP BY ALL"""


def hot_keys_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find hot keys that could cause data skew: users and URLs with at least 1% of all visits.

    Memory is fixed regardless of key cardinality. Counts are accurate to 0.05% of the column's
    total count, and keys with a share below 0.9% are never reported.
    """
    visits = read_table(spark, tables, "page_visits")
    return heavy_hitters(visits, ["username", "url"], share=0.01, error=0.0005)


def arrival_delay_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate hourly arrival delay percentiles to help choose a watermark delay.

    Returns the 50th, 90th and 99th percentiles of arrival time minus event time, in microseconds,
    per arrival hour. Device clock skew can make a delay negative or years long.
    """
    delays = read_table(spark, tables, "page_visits").select(
        floor_time("arrival_ts", HOUR).alias("hour_start"),
        micros_between("ts", "arrival_ts").alias("delay_us"),
    )
    return approx_quantiles(
        delays, ["hour_start"], "delay_us", [50, 90, 99], rank_error=0.0005
    )
