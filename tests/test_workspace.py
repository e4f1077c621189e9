"""Tests for the storage location and cleanup of intermediate results."""

from unittest import mock

import pytest

from samefirm.filesystem import exists
from samefirm.workspace import scratch_space, get_shared_dir, materialize


def make_session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared")
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session("yarn", None))


def test_materialize_writes_to_shared_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert get_shared_dir(spark).partition(":")[2] in path


def test_scratch_space_deletes_only_tables_materialized_in_scope(spark):
    def materialize_table():
        return materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()[0]

    existing_path = materialize_table()
    with scratch_space(spark):
        scratch_path = materialize_table()
        assert exists(spark, scratch_path)
    assert [
        exists(spark, path)
        for path in (existing_path, scratch_path, materialize_table())
    ] == [True, False, True]
