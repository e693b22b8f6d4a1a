from types import SimpleNamespace

import pytest

from clicktide.session import temporary_settings
from clicktide.storage import (
    SharedPath,
    materialize,
    scratch_folder,
    scratch_scope,
    shared_root,
)


def _mock_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        shared_root(_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_mock_cluster_session({}))


def test_materialized_dataframe_is_read_from_shared_root(spark):
    df = materialize(spark.range(10))
    assert df.count() == 10
    assert all(
        shared_root(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer = scratch_folder(spark, "outer")
    with scratch_scope():
        inner = scratch_folder(spark, "inner")
    assert SharedPath(spark, outer).exists() and not SharedPath(spark, inner).exists()


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path / "note.json"))
    path.write_json({"é": 1})
    with pytest.raises(FileExistsError):
        path.write_json({})
    assert path.read_json() == {"é": 1}


def test_defaults_do_not_override_session_settings(spark):
    with temporary_settings(
        spark, {}, {"spark.sql.shuffle.partitions": "3", "unset.before": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("unset.before") == "1"


def test_temporary_settings_are_reverted_on_exit(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "unset.before": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("unset.before", None) is None
