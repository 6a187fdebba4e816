from unittest import mock

import pytest

from tapelake.folders import Folder, scratch_folder, stage, staging_scope


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    return session


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    first_path, second_path = (
        scratch_folder(make_cluster_session("hdfs:///shared"), "site").path
        for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/")
    assert first_path != second_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session(None), "site")


def test_user_supplied_folder_cannot_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove()


def test_staging_scope_removes_only_its_own_files(spark):
    unscoped_df = stage(spark.range(3))
    with staging_scope():
        scoped_file = Folder(spark, stage(spark.range(3)).inputFiles()[0])
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
