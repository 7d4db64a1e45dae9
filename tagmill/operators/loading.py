"""Write a batch of messages to the warehouse. Shared by streaming jobs and backfills."""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagmill.operators.dimension import TAG_ATTRIBUTES
from tagmill.operators.distribution import cached
from tagmill.operators.projection import (
    project_facts,
    project_invalid_payloads,
    project_lookup_errors,
    stamp_processing_time,
)
from tagmill.operators.routing import ERROR_CACHE, FACT_MAIN, INVALID_SCHEMA
from tagmill.sources.tables import Table, Write, commit
from tagmill.sources.warehouse import Warehouse

_PROJECTIONS = {
    FACT_MAIN: project_facts,
    ERROR_CACHE: project_lookup_errors,
    INVALID_SCHEMA: project_invalid_payloads,
}


def write_facts(stamped: DataFrame, table: Table, load: str | None = None) -> None:
    """Append matched readings, with their processing time, to a fact table."""
    table.append(project_facts(stamped, table.schema), load)


def write_lookup_errors(
    stamped: DataFrame, table: Table, load: str | None = None
) -> None:
    """Append readings, with their processing time and failure reason, to a lookup error table."""
    table.append(project_lookup_errors(stamped, table.schema), load)


def write_invalid_payloads(
    stamped: DataFrame, table: Table, load: str | None = None
) -> None:
    """Append invalid messages, with their processing time, to a dead-letter table."""
    table.append(project_invalid_payloads(stamped, table.schema), load)


def rows_by_table(
    routed: DataFrame,
    schemas: Mapping[str, StructType],
    processing_time: datetime | None = None,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each table name with its rows from ``route_messages``, computing the input only once.

    All rows share the same ``processing_time``, which defaults to the current time.
    """
    processing_time = processing_time or datetime.now(UTC)
    reading_cols = ("tag_name", "value", "quality", "payload_timestamp")
    projected = routed.select(
        "destination", "reason", "payload", *TAG_ATTRIBUTES, *reading_cols
    )
    with cached(projected) as cached_df:
        stamped = stamp_processing_time(cached_df, processing_time)
        for name, schema in schemas.items():
            yield name, _PROJECTIONS[name](
                stamped.filter(F.col("destination") == name), schema
            )


def warehouse_writes(
    routed: DataFrame, warehouse: Warehouse, processing_time: datetime | None = None
) -> Iterator[Write]:
    """Build an append for each of the three tables from the output of ``route_messages``."""
    tables = warehouse._asdict()
    schemas = {name: table.schema for name, table in tables.items()}
    return (
        Write(tables[name], df)
        for name, df in rows_by_table(routed, schemas, processing_time)
    )


def load_warehouse(
    routed: DataFrame,
    warehouse: Warehouse,
    processing_time: datetime | None = None,
    load: str | None = None,
) -> None:
    """Append the output of ``route_messages`` to all three tables as a single load."""
    commit(
        warehouse, load, lambda: warehouse_writes(routed, warehouse, processing_time)
    )
