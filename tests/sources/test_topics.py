from unittest.mock import MagicMock

import pytest

from clicktide.plans.ingest import topic_ingest_live
from clicktide.sources.topics import FolderTopic, to_keyless_messages, open_topic
from clicktide.streaming.jobs import append_to_files
from clicktide.streaming.replay import run_to_end
from tests.support import assert_rows, create_dataframe, write_archive


def _publish(topic, *lines):
    topic.publish(
        to_keyless_messages(create_dataframe(topic.spark, "value string", zip(lines)))
    )


def test_published_lines_round_trip_with_distinct_offsets(spark, target):
    topic = FolderTopic(spark, target)
    lines = ["", " é ", "twice", "twice"]
    _publish(topic, *lines)
    _publish(topic, *lines)
    assert_rows(
        topic.read().select("msg_key", "msg_value"),
        [(None, line) for line in lines] * 2,
    )
    assert topic.read().select("partition_id", "msg_offset").distinct().count() == 8


def test_open_topic_reads_archived_parquet_file(spark, tmp_path):
    archive_dir = write_archive(tmp_path, behavior_topic=[(0, 7, 1000, "line")])
    records = open_topic(spark, f"{archive_dir}/behavior_topic.parquet").subscribe(
        archive_dir, "earliest"
    )
    job = append_to_files(records, f"{archive_dir}/copy")
    run_to_end(job)
    assert_rows(job.read(), [(0, 7, 1000, None, "line")])


@pytest.mark.parametrize(("start", "users"), [("latest", "bc"), ("earliest", "abc")])
def test_starting_offsets_apply_only_without_checkpoint(
    spark, tmp_path, target, start, users
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    _publish(topic, "a,1,1,pv,1")
    job = topic_ingest_live(topic, target, start)
    _publish(topic, "b,1,1,pv,1")
    run_to_end(job)
    _publish(topic, "c,1,1,pv,1")
    run_to_end(topic_ingest_live(topic, target))
    assert_rows(job.read().select("user_id"), zip(users))


def test_kafka_source_subscribes_to_topic_and_decodes_records(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    mock_spark = MagicMock()
    mock_reader = mock_spark.readStream.format.return_value.option.return_value
    mock_reader.options.return_value.load.return_value = create_dataframe(
        spark, kafka_schema, [(None, "é".encode(), "clicks", 2, 40, 1000)]
    )
    records = open_topic(mock_spark, "kafka://broker.example:9092/clicks").subscribe(
        "unused"
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    mock_reader.options.assert_called_once_with(
        subscribe="clicks", startingOffsets="latest"
    )
    assert_rows(records, [(2, 40, 1000, None, "é")])
