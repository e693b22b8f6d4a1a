"""Validate and deduplicate a raw stream for downstream jobs, recording why rows are excluded."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import add_duration
from clicktide.operators.lateness import watermark, with_high_water_mark
from clicktide.storage import materialize
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.steps import MicroBatchContext, process_micro_batches

ACCEPTED = "accepted"
EXCLUDED = "set_aside"


@dataclass(frozen=True)
class Screening:
    """Rules that set a row's ``status`` to the first match below, or ``accepted`` if none match.

    * ``rejected``: its ``ts`` or a ``required`` column is null.
    * ``clock_ahead``: its ``ts`` is more than ``lead`` after its arrival time.
    * ``late``: its ``ts`` is before the watermark, which only accepted rows advance.
    * ``resent``: it duplicates the ``ts`` and ``content`` of an accepted row.
    """

    required: Sequence[str]
    content: Sequence[str]
    delay: timedelta
    lead: timedelta


def validate_rows(
    stream: DataFrame, arrival_cols: Sequence[str], policy: Screening, target: str
) -> StreamJob:
    """Emit accepted rows and route the rest to ``EXCLUDED``, each with its ``watermark`` on arrival.

    Batches must be ordered by ``arrival_cols``, the first of which is the arrival time. Only
    accepted rows at or after the watermark are kept in state, since older duplicates are late.
    """
    ts = F.col("ts")
    status = F.col("status")
    dedup_key = F.struct("ts", *policy.content)
    invalid_reason = F.when(
        reduce(or_, map(F.isnull, [ts, *policy.required])), "rejected"
    )
    invalid_reason = invalid_reason.when(
        ts > add_duration(arrival_cols[0], policy.lead), "clock_ahead"
    )

    def validate_batch(batch_df: DataFrame, context: MicroBatchContext) -> None:
        # Late and duplicate rows never raise the high-water mark, so it can be computed first.
        checked_df = batch_df.withColumn("_usable", F.when(invalid_reason.isNull(), ts))
        prev_high_water = F.timestamp_micros(
            F.lit(context.notes.get("high_water")).cast("long")
        )
        flagged_df = materialize(
            with_high_water_mark(checked_df, arrival_cols, "_usable")
            .withColumn(
                "watermark",
                watermark(policy.delay, F.greatest("high_water", prev_high_water)),
            )
            .withColumn("status", invalid_reason.when(ts < F.col("watermark"), "late"))
            .drop("_usable", "high_water")
        )
        on_time_df = flagged_df.filter(status.isNull())
        arrivals_df = on_time_df.select(
            dedup_key.alias("_identity"), F.struct(*arrival_cols).alias("_first")
        )
        first_seen_df = materialize(
            context.with_carried("recent", arrivals_df)
            .groupBy("_identity")
            .agg(F.min("_first").alias("_first"), F.count("*").alias("_copies"))
        )
        is_duplicate = F.struct(*arrival_cols) > F.col("_first")
        classified_df = (
            on_time_df.join(
                first_seen_df.filter("_copies > 1"),
                dedup_key == F.col("_identity"),
                "left",
            )
            .withColumn("status", F.when(is_duplicate, "resent").otherwise(ACCEPTED))
            .select(*flagged_df.columns)
        )
        context.emit(classified_df.filter(status == ACCEPTED))
        context.emit(
            classified_df.union(flagged_df).filter(status != ACCEPTED), EXCLUDED
        )

        high_water = first_seen_df.agg(F.max(F.unix_micros("_identity.ts"))).first()[0]
        context.notes["high_water"] = high_water
        next_watermark = watermark(
            policy.delay, F.timestamp_micros(F.lit(high_water).cast("long"))
        )
        context.carry(
            "recent",
            first_seen_df.filter(F.col("_identity.ts") >= next_watermark).drop(
                "_copies"
            ),
        )

    return process_micro_batches(stream, validate_batch, target)
