"""The three warehouse tables populated by ingestion."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tagmill.operators.projection import OUTPUT_COLUMNS, validate_field_count
from tagmill.operators.routing import ERROR_CACHE, FACT_MAIN, INVALID_SCHEMA
from tagmill.sources.schema_documents import load_schema
from tagmill.sources.tables import Table, by_day

TABLE_NAMES = (FACT_MAIN, ERROR_CACHE, INVALID_SCHEMA)


class Warehouse(NamedTuple):
    """The fact, quarantine and dead-letter tables. They need not share a parent directory."""

    fact_main: Table
    error_cache: Table
    invalid_schema: Table

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema_dir: str | None = None
    ) -> "Warehouse":
        """Open or create the tables under ``path``.

        ``schema_dir`` contains one ``<table>.json`` per table and overrides the bundled schemas.
        An invalid schema is rejected before any table is opened or created.
        """
        schemas = {name: output_schema(spark, name, schema_dir) for name in TABLE_NAMES}
        return cls(
            *(
                output_table(spark, path, name, schema)
                for name, schema in schemas.items()
            )
        )

    def read(self) -> DataFrame:
        """Return the union of all three tables, with the table name in ``destination``."""
        return union_with_label(
            {name: table.read() for name, table in self._asdict().items()},
            "destination",
        )


def output_schema(
    spark: SparkSession, name: str, schema_dir: str | None = None
) -> StructType:
    """Load a warehouse table's schema and validate that it has a field for every output column."""
    schema = load_schema(spark, name, schema_dir)
    validate_field_count(schema, OUTPUT_COLUMNS[name])
    return schema


def output_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType
) -> Table:
    """Open or create a warehouse table. The fact table is partitioned by reading day."""
    partitioning = None
    if name == FACT_MAIN:
        timestamp_field = schema[OUTPUT_COLUMNS[FACT_MAIN].index("payload_timestamp")]
        if timestamp_field.dataType == TimestampType():
            partitioning = by_day(timestamp_field.name, "reading_day")
    return Table(spark, f"{base_dir}/{name}", schema, partitioning)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending each one's name as ``label_col``. Missing columns are null."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
