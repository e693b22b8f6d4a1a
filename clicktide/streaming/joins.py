"""Stream-stream joins backed by Spark's state store, and joins with control messages."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import SECOND, add_duration
from clicktide.operators.aggregates import latest_per_key
from clicktide.operators.control import filter_by_control
from clicktide.operators.history_joins import (
    MAX_HOT_KEYS,
    find_hot_keys,
    join_salted,
    with_salts,
)
from clicktide.operators.time_joins import TimeRange, interval_join
from clicktide.operators.windows import Windows
from clicktide.sinks.files import write_if_absent
from clicktide.storage import ManagedFolder, SharedPath, materialize, scratch_scope
from clicktide.streaming.event_time import EventTime, aligned_epoch_offset
from clicktide.streaming.jobs import StreamJob, append_to_files, commit_batches
from clicktide.streaming.windows import unshifted_window_bounds, with_shifted_watermark

_IS_LEFT = {"left": True, "right": False}


def join_unbounded(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    target: str,
) -> StreamJob:
    """Join on ``keys``, appending each match when its second row arrives. State is never evicted.

    ``hot_keys`` comes from ``find_hot_keys`` on historical data and sets the initial salting.
    Rebuilding the job on the same target scans the state once and salts keys that have since
    become hot. After a rebuild, do not start a job that was built earlier.
    """
    spark = left.sparkSession
    revisions = SharedPath(left.sparkSession, f"{target}/_splits")
    initial_hot_keys = write_if_absent(hot_keys, f"{target}/_hot_keys")

    def load_hot_keys() -> DataFrame:
        if not any(name.startswith("revision") for name in revisions.names()):
            return initial_hot_keys
        revised_hot_keys = spark.read.schema(initial_hot_keys.schema).parquet(
            f"{revisions.path}/revision*/hot"
        )
        return materialize(
            latest_per_key(initial_hot_keys.union(revised_hot_keys), keys, ["ways"])
        )

    if _is_fully_committed(SharedPath(spark, f"{target}/_checkpoint")):
        with scratch_scope():
            _increase_salts(load_hot_keys(), keys, f"{target}/_checkpoint", revisions)
    current_hot_keys = load_hot_keys()
    salted_streams = []
    for (side, is_left), stream in zip(_IS_LEFT.items(), (left, right)):
        salted_df = with_salts(stream, keys, current_hot_keys, is_left)
        # The state schema must be nullable from the start to match replicas read from files.
        has_salt = F.col("_salt") >= 0
        salted_df = salted_df.withColumns(
            {c: F.when(has_salt, F.col(c)) for c in salted_df.columns}
        )
        reader = spark.readStream.schema(salted_df.schema)
        salted_streams.append(
            salted_df.union(reader.parquet(f"{revisions.path}/revision*/{side}"))
        )
    return append_to_files(join_salted(*salted_streams, keys), target)


def _is_fully_committed(checkpoint: SharedPath) -> bool:
    """Return whether the job has run and has no batch to replay. Replays must keep their salts."""
    last_started, last_committed = (
        max(map(int, filter(str.isdigit, (checkpoint / log).names())), default=None)
        for log in ("offsets", "commits")
    )
    return last_committed is not None and last_started == last_committed


def _increase_salts(
    hot_keys: DataFrame, keys: Sequence[str], checkpoint: str, revisions: SharedPath
) -> None:
    """Increase hot keys' salt counts and queue replicas of their state rows for the new salts.

    No row on the split side has a new salt yet, so the replicas produce no duplicate matches.
    """
    prev_salting = F.broadcast(
        hot_keys.select(*keys, F.struct("ways", "split_left").alias("_was"))
    )

    def read_state_rows(side: str, is_left: bool) -> DataFrame:
        state_df = hot_keys.sparkSession.read.load(
            checkpoint, "statestore", joinSide=side
        )
        is_original = (F.col("_salt") == 0) | (F.col("_was.split_left") == is_left)
        values_df = state_df.select("value.*")
        return materialize(
            values_df.join(prev_salting, list(keys), "left")
            .filter(is_original)
            .drop("_was")
        )

    state_by_side = {
        side: read_state_rows(side, is_left) for side, is_left in _IS_LEFT.items()
    }
    revised_hot_keys = materialize(
        find_hot_keys(*state_by_side.values(), keys)
        .join(prev_salting, list(keys), "left")
        .withColumn("split_left", F.coalesce("_was.split_left", "split_left"))
        .withColumn("_was", F.coalesce("_was.ways", F.lit(1)))
        .filter("ways > _was")
        .orderBy(F.desc("ways"))
        .limit(MAX_HOT_KEYS - hot_keys.count())
    )
    if revised_hot_keys.isEmpty():
        return
    staging_dir = ManagedFolder(revisions, "_revision")
    revised_hot_keys.drop("_was").write.parquet(f"{staging_dir.path}/hot")
    for side, is_left in _IS_LEFT.items():
        new_salts = F.expr("sequence(_was, ways - 1) AS _new")
        keys_to_replicate = revised_hot_keys.filter(
            F.col("split_left") != is_left
        ).select(*keys, new_salts)
        replicas_df = state_by_side[side].join(
            F.broadcast(keys_to_replicate), list(keys)
        )
        replicas_df = replicas_df.withColumn("_salt", F.explode("_new")).drop("_new")
        replicas_df.write.parquet(f"{staging_dir.path}/{side}")
    staging_dir.publish_as(revisions / staging_dir.name.removeprefix("_"))


def join_in_range(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    time_range: TimeRange,
    time: EventTime,
    how: str = "inner",
) -> DataFrame:
    """Apply ``interval_join`` to streams, emitting an unmatched row once both pass its time range.

    Spark checkpoints only the global watermark, so after a restart each stream must deliver
    another row before the watermark advances.
    """
    offset = aligned_epoch_offset(SECOND)
    left = with_shifted_watermark(left, left_ts, time, offset)
    right = with_shifted_watermark(right, right_ts, time, offset)
    joined_df = interval_join(left, right, keys, left_ts, right_ts, time_range, how)
    return joined_df.withColumns(
        {ts: add_duration(ts, -offset) for ts in (left_ts, right_ts)}
    )


def join_in_windows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    windows: Windows,
    time: EventTime,
) -> DataFrame:
    """Join streams like ``window_join``, evicting a window's state once both watermarks pass it."""
    offset = aligned_epoch_offset(windows.slide)

    def assign_windows(stream: DataFrame, ts: str) -> DataFrame:
        watermarked_df = with_shifted_watermark(
            stream.withColumn("_clock", stream[ts]), "_clock", time, offset
        )
        return watermarked_df.select(*stream.columns, windows.grouping("_clock"))

    joined_df = assign_windows(left, left_ts).join(
        assign_windows(right, right_ts), [*keys, "window"]
    )
    return joined_df.select(
        *joined_df.drop("window").columns, *unshifted_window_bounds("window", offset)
    )


def filter_by_live_control(
    stream: DataFrame,
    read_controls: Callable[[], DataFrame],
    column: str,
    control_id: str,
    target: str,
) -> StreamJob:
    """Apply ``filter_by_control`` to a stream, reloading the controls for every micro-batch."""
    return commit_batches(
        stream,
        target,
        lambda df: filter_by_control(df, read_controls(), column, control_id),
    )
