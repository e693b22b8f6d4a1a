from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clicktide.sinks.change_table import ChangeTable
from clicktide.sources.behavior_log import parse_behavior
from clicktide.sources.tables import SCHEMAS
from clicktide.streaming.jobs import append_to_files
from clicktide.streaming.outputs import QUARANTINE
from clicktide.streaming.records import ingest_records
from clicktide.streaming.replay import run_to_end
from clicktide.streaming.tables import (
    as_of,
    count_mirrored_rows,
    maintain_version_history,
    mirror_table,
)
from tests.sources.test_change_feed import ROW_SCHEMA, MESSAGE_SCHEMA, make_change_event
from tests.support import assert_rows

INSERTS = [
    (1, make_change_event("c", 1, 1, after="ann")),
    (2, make_change_event("c", 2, 2, after="bob")),
    (3, "{"),
]
UPDATES_AND_DELETES = [
    (4, make_change_event("u", 3, 1, "ann", None)),
    (5, make_change_event("d", 4, 2, "bob")),
]
REPLAYED_INSERTS = [(6, INSERTS[0][1]), (7, INSERTS[1][1])]


def test_restart_reads_only_new_files(inbox, target):
    source = inbox("n long")
    source.feed_in_parts(append_to_files(source.stream, target), [(1,), (2,)], 2)
    restarted_job = append_to_files(source.stream, target)
    run_to_end(restarted_job)
    assert_rows(restarted_job.read(), [(1,), (2,)])


def test_deduplicates_records_redelivered_after_restart(inbox, target):
    source = inbox(SCHEMAS["behavior_topic"])
    job = ingest_records(
        source.stream, lambda df: parse_behavior(df, "msg_value"), target
    )
    initial_records = [(0, 0, 0, "a,1,1,pv,1"), (0, 1, 9000, None)]
    source.feed(job, initial_records * 2)
    source.feed(job, [*initial_records, (1, 0, 0, "a,1,1,pv,1")])
    assert_rows(job.read().select("partition_id", "msg_offset"), [(0, 0), (1, 0)])
    assert_rows(job.read(QUARANTINE), [(0, 1, 9000, None)])


def test_deduplication_scans_only_batches_from_same_topic_partition(inbox, target):
    source = inbox(SCHEMAS["behavior_topic"])
    job = ingest_records(
        source.stream, lambda df: parse_behavior(df, "msg_value"), target
    )
    batches = [
        [(0, 0), (0, 2), (0, 64)],
        [(1, 1), (1, 500)],
        [(0, 2), (0, 1), (0, 64), (1, 501)],
    ]
    for batch in batches:
        source.feed(
            job, [(*partition_offset, 0, "a,1,1,pv,1") for partition_offset in batch]
        )
        # Deliberately corrupt the other partition's batch so that reading it would fail.
        for file in Path(target).glob("_offset_bits/batch=1/*.parquet"):
            file.write_bytes(b"damaged")
    assert_rows(job.read().select("partition_id", "msg_offset"), set().union(*batches))


def test_merges_out_of_order_change_into_version_history(inbox, target):
    source = inbox(MESSAGE_SCHEMA)
    job = maintain_version_history(source.stream, ROW_SCHEMA, target)
    source.feed(
        job,
        [
            (1, make_change_event("c", 1, 7, after="a")),
            (2, make_change_event("c", 9, 7, after="d")),
        ],
    )
    source.feed(
        job,
        [
            (3, make_change_event("d", 6, 7)),
            (4, make_change_event("u", 3, 7, "a", "b")),
            (0, "{"),
        ],
    )
    source.feed(
        job,
        [
            (5, make_change_event("u", 3, 7, "a", "c")),
            (-1, make_change_event("c", 9, 7, after="lost")),
        ],
    )
    assert_rows(job.read(), [(7, 1, 3, "a"), (7, 3, 6, "c"), (7, 9, None, "d")])
    assert_rows(as_of(job.read(), 3), [(7, 3, "c")])
    assert_rows(as_of(job.read(), 6), [])


def test_replayed_inserts_do_not_undo_updates_or_deletes(spark, inbox, target):
    source = inbox(MESSAGE_SCHEMA)
    for batch in (INSERTS, UPDATES_AND_DELETES, REPLAYED_INSERTS):
        job = mirror_table(source.stream, ROW_SCHEMA, target)
        source.feed(job, batch)
    assert_rows(job.read(), [(1, None, 3)])
    assert_rows(spark.read.parquet(f"{target}/{QUARANTINE}").drop("batch"), [(3, "{")])


def test_retracts_counts_after_crash_between_table_writes(inbox, target, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    source = inbox(MESSAGE_SCHEMA)
    job = count_mirrored_rows(source.stream, ROW_SCHEMA, ["username"], target)
    source.feed(job, INSERTS)
    assert_rows(job.read(), [("ann", 1), ("bob", 1)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangeTable, "append", simulate_crash)
        source.feed(job, UPDATES_AND_DELETES)
    source.feed(job, REPLAYED_INSERTS)
    assert_rows(job.read(), [(None, 1)])


def test_job_resumes_from_compacted_table(inbox, target, tmp_path):
    source = inbox(MESSAGE_SCHEMA)
    compacted_dir = str(tmp_path / "compacted")
    job = mirror_table(source.stream, ROW_SCHEMA, target)
    for batch in (INSERTS, UPDATES_AND_DELETES):
        source.feed(job, batch)
    assert job.stored.compact(compacted_dir).changes.read().count() == 2
    resumed_job = mirror_table(source.stream, ROW_SCHEMA, target, compacted_dir)
    source.feed(
        resumed_job, [*REPLAYED_INSERTS, (8, make_change_event("c", 9, 3, after="cy"))]
    )
    assert_rows(resumed_job.read(), [(1, None, 3), (3, "cy", 9)])
