"""Backfill the warehouse from payload archives and historical exports."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tagmill.operators.dimension import load_tag_dimension
from tagmill.operators.distribution import spread
from tagmill.operators.loading import load_warehouse
from tagmill.operators.payloads import Decoder, decode_payloads
from tagmill.operators.projection import (
    project_facts,
    project_invalid_payloads,
    project_lookup_errors,
)
from tagmill.operators.routing import route_messages
from tagmill.sources.archive import read_archive
from tagmill.sources.arrivals import load_new_files, load_new_rows
from tagmill.sources.datasets import DEAD_LETTERS, ERROR_HISTORY, FACT_HISTORY
from tagmill.sources.tables import Table
from tagmill.sources.warehouse import Warehouse


def ingest_archive(
    archive_dir: str,
    tag_cache: DataFrame,
    warehouse: Warehouse,
    ledger_path: str,
    *,
    clock: datetime | None = None,
    decode: Decoder = decode_payloads,
) -> None:
    """Ingest every line of the text files under a directory, using the streaming job's rules.

    Files are committed in bounded batches and recorded in a ledger, so a rerun after an
    interruption or after new files arrive loads only the unprocessed files.
    """
    spark = tag_cache.sparkSession
    dimension = load_tag_dimension(tag_cache)

    def ingest_files(files: list[str], load_id: str) -> None:
        routed = route_messages(spread(read_archive(spark, files)), dimension, decode)
        load_warehouse(routed, warehouse, clock, load_id)

    load_new_files(spark, archive_dir, ledger_path, ingest_files)


def load_history(data_dir: str, warehouse: Warehouse) -> None:
    """Idempotently append the rows exported by earlier runs, cast to each table's schema."""

    def append_rows(
        project: Callable, table: Table, df: DataFrame, load_id: str
    ) -> None:
        table.append(project(df, table.schema), load_id)

    exports = (FACT_HISTORY, ERROR_HISTORY, DEAD_LETTERS)
    projections = (project_facts, project_lookup_errors, project_invalid_payloads)
    for export, project, table in zip(exports, projections, warehouse):
        load_new_rows(export, data_dir, table, partial(append_rows, project, table))
