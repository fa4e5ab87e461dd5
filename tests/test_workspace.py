"""Test the storage location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from feedwright.session import settings
from feedwright.workspace import (
    CHECKPOINT_SETTING,
    shared_folder,
    stage,
    temporary_workspace,
)


def get_input_files(df):
    return [Path(file.removeprefix("file://")) for file in df.inputFiles()]


def test_tables_are_staged_in_configured_checkpoint_dir(spark):
    staged_df = stage(spark.range(5), "numbers")
    assert staged_df.count() == 5
    assert all(
        file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for file in get_input_files(staged_df)
    )


def test_checkpoint_dir_defaults_to_warehouse_subdirectory():
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    assert shared_folder(session) == "hdfs:///warehouse/checkpoints"


def test_temporary_workspace_removes_only_its_own_tables(spark):
    existing_files = get_input_files(stage(spark.range(1), "before"))
    with temporary_workspace(spark):
        temp_files = get_input_files(stage(spark.range(1), "inside"))
        assert temp_files and all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert all(file.exists() for file in existing_files)


def test_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.feedwright.example": "on"}
    with pytest.raises(InterruptedError), settings(spark, overrides):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
