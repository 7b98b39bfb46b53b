"""Test that intermediate results are written to the cluster's shared folder."""

from pathlib import Path

import pytest

from shoptally.scratch import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    get_shared_folder,
    stage,
)


def test_checkpoints_and_staged_data_are_written_to_shared_folder(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    assert all(
        file.startswith(shared_folder.as_uri())
        for file in stage(spark.range(3), "numbers").inputFiles()
    )

    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert len(set(shared_folder.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert df.count() == 3


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    for master in ("yarn", "local-cluster[2,1,1024]"):
        monkeypatch.setattr(spark.sparkContext, "master", master)
        with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
            get_shared_folder(spark)
