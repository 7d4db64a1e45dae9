"""Helpers for building small test inputs and reading datasets into plain Python objects."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagmill.sources.datasets import Dataset

SIMULATED_CRASH_MESSAGE = "staged crash between two table writes"


def at(day: int, hours: float = 0, microseconds: int = 0) -> datetime:
    """Return a UTC timestamp offset from the given day in January 2024."""
    return datetime(2024, 1, day, tzinfo=UTC) + timedelta(
        hours=hours, microseconds=microseconds
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def create_text_df(
    spark: SparkSession, column: str, values: Iterable[str | None]
) -> DataFrame:
    """Create a DataFrame with a single string column."""
    return create_df(spark, f"{column} string", [(value,) for value in values])


def write_dataset(data_dir: Path, dataset: Dataset, rows: Iterable[Sequence]) -> None:
    """Append one Parquet file to a dataset to simulate newly arrived data."""
    dataset_dir = data_dir / f"{dataset.name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(dataset_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(dataset.schema, rows),
        dataset_dir / f"part-{part_number}.parquet",
    )


def read_rows(data_dir: str, dataset: Dataset) -> list[dict]:
    """Read all rows of a dataset without using Spark."""
    return pq.read_table(f"{data_dir}/{dataset.name}.parquet").to_pylist()


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    """Group values by key, preserving their order."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
