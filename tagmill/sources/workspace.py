"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagmill.sources.files import Location

# Scratch directories created so far in the innermost ``passing_scratch`` block.
_scratch_folders: ContextVar[list[str]] = ContextVar("passing_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagmill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed only once.

    This truncates lineage like a checkpoint. It also gives the planner accurate size statistics,
    so the result is broadcast only when it is small, and enables column pruning downstream.
    """
    spark = rows.sparkSession
    scratch_dir = _new_scratch_folder(spark)
    rows.write.options(**(options or {})).parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_counting(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("matches"))
    )
    return materialized_df, observation.get["matches"]


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data materialized in this block. It must not be read afterwards."""
    scratch_dirs = []
    token = _scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for scratch_dir in scratch_dirs:
            Location(spark, scratch_dir).remove()


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch directories."""
    result_dir = _new_scratch_folder(spark)
    with passing_scratch(spark):
        df = compute()
        df.write.parquet(result_dir)
    return spark.read.schema(df.schema).parquet(result_dir)


def _new_scratch_folder(spark: SparkSession) -> str:
    scratch_dir = new_folder(spark, "scratch")
    _scratch_folders.get([]).append(scratch_dir)
    return scratch_dir
