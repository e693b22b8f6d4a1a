import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clicktide.functions.times import SECOND
from clicktide.sources.tables import stream_parquet
from clicktide.streaming.replay import Replay, run_to_end
from clicktide.streaming.steps import process_micro_batches
from tests.support import assert_rows, delete_last_checkpoint_commit, create_dataframe


def _build_sum_job(stream_df, target, crash=False):
    def process_batch(batch_df, batch):
        total_df = batch.with_carried("total", batch_df).agg(F.sum("n").alias("n"))
        batch.emit(total_df)
        batch.carry("total", total_df)
        if crash:
            raise InterruptedError
        batch.emit(batch_df, "copies")

    return process_micro_batches(stream_df, process_batch, target)


def test_writes_exactly_once_after_crash_between_outputs(inbox, target):
    source = inbox("n long")
    job = _build_sum_job(source.stream, target)
    source.feed(job, [(1,)])
    with pytest.raises(StreamingQueryException):
        source.feed(_build_sum_job(source.stream, target, crash=True), [(10,)])
    source.feed(job, [(100,)])
    assert_rows(job.read(), [(1,), (11,), (111,)])
    assert_rows(job.read("copies"), [(1,), (10,), (100,)])


def test_skips_committed_batch_replayed_by_spark(inbox, target):
    source = inbox("n long")
    job = _build_sum_job(source.stream, target)
    source.feed_in_parts(job, [(1,), (10,)], 2)
    delete_last_checkpoint_commit(target)
    run_to_end(job)
    source.feed(job, [(100,)])
    assert_rows(job.read(), [(1,), (11,), (111,)])
    assert [path.name for path in Path(target, "_carried").iterdir()] == ["batch=2"]


def test_replay_preserves_arrival_order_and_infers_watermark_delay(spark, target):
    events_df = create_dataframe(
        spark, "n long, ts timestamp", [(n, n % 7 * 10_000) for n in range(30)]
    )
    replay = Replay(events_df, arrival="n", deliveries=3)
    event_time = replay.event_time(events_df)
    batches = []
    job = process_micro_batches(
        replay.stream(events_df),
        lambda df, _: batches.append(sorted(df.collect())),
        target,
    )
    replay.run(job)
    assert len(batches) == 3 and [row.n for rows in batches for row in rows] == list(
        range(30)
    )
    assert 60 * SECOND < event_time.delay < 70 * SECOND


def test_batch_size_limit_defers_files_and_preserves_order(spark, inbox, target):
    source, batches = inbox("n long"), []
    for n in range(3):
        source.deliver([(n,)])
        os.utime(source.folder / f"{n}.parquet", (n, n))
    stream_df = stream_parquet(spark, str(source.folder), "n long", batch_bytes=1)
    run_to_end(
        process_micro_batches(
            stream_df, lambda df, _: batches.append(df.collect()), target
        )
    )
    assert batches == [[(0,)], [(1,)], [(2,)]]
