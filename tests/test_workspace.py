from pathlib import Path
from types import SimpleNamespace

import pytest

from deskpulse.session import default_settings
from deskpulse.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    run_concurrently,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    unscoped_folder = create_scratch_folder(spark)
    scoped_folders = []
    with scratch_scope(spark):
        run_concurrently(
            spark, lambda: scoped_folders.append(create_scratch_folder(spark))
        )
        assert Path(scoped_folders[0]).is_dir()
    assert Path(unscoped_folder).is_dir() and not Path(scoped_folders[0]).exists()


def test_run_concurrently_completes_all_actions_and_propagates_error(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_default_settings_preserve_session_config_and_revert_on_exit(spark):
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.maxRecordsPerFile": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
