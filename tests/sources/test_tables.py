import pytest

from clicktide.sources.tables import SCHEMAS, stream_table
from clicktide.streaming.jobs import append_to_files
from clicktide.streaming.replay import run_to_end
from tests.support import assert_rows, create_dataframe


def test_stream_table_reads_multiple_files(spark, tmp_path, target):
    rows = [(i, "/", 1000 * i) for i in range(9)]
    df = create_dataframe(spark, SCHEMAS["url_controls"], rows).repartition(3)
    df.write.parquet(str(tmp_path / "url_controls.parquet"))
    job = append_to_files(stream_table(spark, str(tmp_path), "url_controls"), target)
    run_to_end(job)
    assert_rows(job.read(), rows)


def test_stream_table_fails_if_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "url_controls")
