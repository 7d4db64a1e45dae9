"""Project and cast routed rows to the warehouse table schemas."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tagmill.functions.binding import cached_column
from tagmill.functions.calendar import timestamp_literal, format_iso_timestamp
from tagmill.functions.numbers import NUMERIC, double_to_numeric
from tagmill.functions.timestamps import parse_time
from tagmill.operators.routing import ERROR_CACHE, FACT_MAIN, INVALID_SCHEMA, MALFORMED
from tagmill.sources.schema_documents import SchemaError

# Each table's columns, in order. A schema document assigns their names and types by position.
OUTPUT_COLUMNS = {
    FACT_MAIN: (
        "tag_id",
        "asset_id",
        "alarm",
        "tag_name",
        "value",
        "quality",
        "payload_timestamp",
        "created_timestamp",
    ),
    ERROR_CACHE: (
        "tag_name",
        "reason",
        "value",
        "quality",
        "payload_timestamp",
        "created_timestamp",
    ),
    INVALID_SCHEMA: ("payload", "timestamp", "reason"),
}


def stamp_processing_time(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add the processing time as ``created_timestamp``, and as an ISO-8601 string in ``timestamp``.

    If ``clock`` is None, use the current time, evaluated once per query or micro-batch.
    """
    now = F.current_timestamp() if clock is None else timestamp_literal(clock)
    stamped = df.withColumn("created_timestamp", now)
    return stamped.withColumn(
        "timestamp", cached_column(_format_timestamp, "created_timestamp")
    )


def validate_field_count(schema: StructType, columns: Sequence[str]) -> None:
    """Raise ``SchemaError`` unless the schema has exactly one field per column."""
    if len(schema) != len(columns):
        raise SchemaError(
            f"the fields {schema.names} don't pair up with the columns {columns}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position. Failed casts produce null; no rows are dropped.

    A null in a required field fails the job.
    """
    validate_field_count(schema, df.columns)
    positional_df = df.toDF(*(f"_{position}" for position in range(len(schema))))
    return positional_df.select(
        *(
            _cast_to_field(source, target)
            for source, target in zip(positional_df.schema, schema)
        )
    )


def project_facts(stamped: DataFrame, schema: StructType) -> DataFrame:
    """Project timestamped readings that have both ids and a valid event time to ``fact_main``."""
    return conform_to_schema(stamped.select(*OUTPUT_COLUMNS[FACT_MAIN]), schema)


def project_lookup_errors(stamped: DataFrame, schema: StructType) -> DataFrame:
    """Project timestamped readings that have a rejection reason to ``error_cache``."""
    return conform_to_schema(stamped.select(*OUTPUT_COLUMNS[ERROR_CACHE]), schema)


def project_invalid_payloads(stamped: DataFrame, schema: StructType) -> DataFrame:
    """Project timestamped invalid messages to ``invalid_schema``, preserving the raw payload."""
    if "reason" not in stamped.columns:
        stamped = stamped.withColumn("reason", F.lit(MALFORMED))
    return conform_to_schema(stamped.select(*OUTPUT_COLUMNS[INVALID_SCHEMA]), schema)


def _cast_to_field(source: StructField, target: StructField) -> Column:
    converted = _convert(source.name, source.dataType, target.dataType)
    if not target.nullable:
        null_error = F.raise_error(f"the required field {target.name} has no value")
        converted = F.coalesce(converted, null_error)
    return converted.alias(target.name)


def _convert(name: str, source: DataType, target: DataType) -> Column:
    column = F.col(name)
    if source == target:
        return column
    if target == TimestampType():
        return parse_time(column.cast("string"))
    if (source, target) == (TimestampType(), StringType()):
        return format_iso_timestamp(column, 6)
    if (source, target) == (DoubleType(), NUMERIC):
        return cached_column(double_to_numeric, name)
    return column.try_cast(target)


def _format_timestamp(time: Column) -> Column:
    return format_iso_timestamp(time, 3)
