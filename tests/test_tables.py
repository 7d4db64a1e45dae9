"""Tests for exactly-once table loads and shared scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from tagmill.sources.workspace import (
    materialize,
    materialize_and_clean_up,
    shared_folder,
)
from tests.builders import at
from tests.compare import assert_same_rows

SCHEMA = "time timestamp, number int"
FIRST = [(at(1), 1), (at(2), 2)]
SECOND = [(at(2), 3)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_intermediate_results_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    source_df = materialize(spark.range(2))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = materialize_and_clean_up(
        spark, lambda: materialize(materialize(source_df))
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert_same_rows(result_df, source_df)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
