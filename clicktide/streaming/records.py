"""Exactly-once ingestion of topic records, deduplicated by partition and offset."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.routing import SplitResult
from clicktide.storage import materialize
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.outputs import QUARANTINE
from clicktide.streaming.steps import MicroBatchContext, process_micro_batches

Parse = Callable[[DataFrame], SplitResult]

# Each batch records its ingested offsets as a range per partition and as a bitmap.
_RANGES, _BITS = "_offset_ranges", "_offset_bits"
_BITMAP_WORD_SQL = "shiftright(msg_offset, 6) AS _word"
_BITMAP_MASK_SQL = "shiftleft(1L, int(msg_offset & 63))"


def ingest_records(records: DataFrame, parse: Parse, target: str) -> StreamJob:
    """Append each record once to a typed table, or to ``QUARANTINE`` if ``parse`` rejects it."""
    return process_micro_batches(
        records,
        lambda rows, batch: batch.emit(deduplicate_and_parse(rows, batch, parse)),
        target,
    )


def deduplicate_and_parse(
    fetched: DataFrame, batch: MicroBatchContext, parse: Parse
) -> DataFrame:
    """Drop duplicate records, parse the rest and quarantine the malformed ones.

    A record past its partition's last offset is new. Others are checked only against batches with
    an overlapping offset range in that partition, so duplicates are caught however late they are.
    """
    records = fetched.distinct()
    last_offsets = batch.carried("ends")
    if last_offsets is not None and (
        batch_ids := _find_overlapping_batches(fetched, last_offsets, batch)
    ):
        seen_bitmaps = _merge_bitmaps(batch.output(_BITS).read(batch_ids))
        records = (
            records.selectExpr("*", _BITMAP_WORD_SQL)
            .join(seen_bitmaps, ["partition_id", "_word"], "left")
            .filter(f"coalesce(_bits, 0) & {_BITMAP_MASK_SQL} = 0")
            .select(*fetched.columns)
        )
    records = materialize(records)
    bitmaps = records.selectExpr(
        "partition_id", _BITMAP_WORD_SQL, f"{_BITMAP_MASK_SQL} AS _bits"
    )
    batch.emit(_merge_bitmaps(bitmaps), _BITS)
    batch.emit(_get_offset_ranges(records), _RANGES)
    last_offsets = batch.with_carried(
        "ends", batch.output(_RANGES).read([batch.number])
    )
    batch.carry(
        "ends", last_offsets.groupBy("partition_id").agg(F.max("last").alias("last"))
    )
    parsed, malformed = parse(records)
    batch.emit(malformed, QUARANTINE)
    return parsed


def _find_overlapping_batches(
    fetched: DataFrame, last_offsets: DataFrame, batch: MicroBatchContext
) -> list[int]:
    possible_duplicates = fetched.join(last_offsets, "partition_id").filter(
        "msg_offset <= last"
    )
    if possible_duplicates.isEmpty():
        return []
    overlapping = (
        batch.output(_RANGES)
        .read(range(batch.number), with_batch=True)
        .join(
            _get_offset_ranges(possible_duplicates).toDF(
                "partition_id", "lowest", "highest"
            ),
            "partition_id",
        )
        .filter("first <= highest AND last >= lowest")
    )
    return overlapping.agg(F.collect_set("batch")).first()[0]


def _get_offset_ranges(records: DataFrame) -> DataFrame:
    offset = F.col("msg_offset")
    first = F.min(offset).alias("first")
    last = F.max(offset).alias("last")
    return records.groupBy("partition_id").agg(first, last)


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("partition_id", "_word").agg(
        F.bit_or("_bits").alias("_bits")
    )
