"""Sessionization: group each key's rows into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import add_duration, time_bucket
from clicktide.operators.ordered import Fold, highest, lowest, total

GAPS_PER_BUCKET = 720

_SPAN_AGGREGATES = {"session_start": F.min, "session_end": F.max, "cnt": F.sum}


def sessions(
    df: DataFrame, keys: Sequence[str], gap: timedelta, ts: str = "ts", **folds: Fold
) -> DataFrame:
    """Return one row per session: ``keys, session_start, session_end, cnt`` and any ``folds``.

    A session ends one gap after its last row, and rows exactly one gap apart share a session.

    Rows in the same gap-wide time bucket always share a session, so they are pre-aggregated before
    the shuffle. Even a hot key is reduced to one row per bucket.
    """
    folds = {
        "session_start": lowest(F.col(ts)),
        "session_end": highest(add_duration(ts, gap)),
        "cnt": total(F.lit(1)),
        **folds,
    }
    partial_sessions = (
        df.filter(F.col(ts).isNotNull())
        .groupBy(*keys, time_bucket(ts, gap))
        .agg(*(fold.aggregate(fold.value).alias(name) for name, fold in folds.items()))
    )

    def merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return merge_sessions(spans, group_cols, **folds).select(*keys, *folds)

    if keys:
        return merge_spans(partial_sessions, keys)
    # Without keys, partition by coarse time bucket. Only boundary sessions need a global merge.
    bucket_width = gap * GAPS_PER_BUCKET
    bucketed = partial_sessions.withColumn(
        "_stretch", time_bucket("session_start", bucket_width)
    )
    bucket_sessions = merge_spans(bucketed, ["_stretch"])
    is_interior = time_bucket(
        add_duration("session_start", -gap), bucket_width
    ) == time_bucket("session_end", bucket_width)
    return bucket_sessions.filter(is_interior).unionByName(
        merge_spans(bucket_sessions.filter(~is_interior), [])
    )


def merge_sessions(parts: DataFrame, keys: Sequence[str], **folds: Fold) -> DataFrame:
    """Merge each key's overlapping or adjacent partial ``sessions``."""
    aggregates = _SPAN_AGGREGATES | {
        name: fold.aggregate for name, fold in folds.items()
    }
    session_id = connected_span_id(keys, F.col("session_start"), F.col("session_end"))
    return (
        parts.withColumn("_session", session_id)
        .groupBy(*keys, "_session")
        .agg(
            *(
                aggregate(F.col(name)).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
        .drop("_session")
    )


def connected_span_id(group_cols: Sequence[str], start: Column, end: Column) -> Column:
    """Assign a shared ID to overlapping or adjacent spans within a group (gaps and islands)."""
    window = Window.partitionBy(*group_cols).orderBy(start)
    max_prior_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.count(F.when(start > max_prior_end, True)).over(window)
