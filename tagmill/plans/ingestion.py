"""Jobs that ingest raw messages into the warehouse tables."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagmill.analytics.traffic import warehouse_inventory
from tagmill.maintenance.backfill import ingest_archive, load_history
from tagmill.operators import loading
from tagmill.operators.distribution import spread
from tagmill.operators.payloads import (
    Decoder,
    decode_lenient_payloads,
    decode_payloads,
    split_payloads,
)
from tagmill.operators.projection import stamp_processing_time
from tagmill.operators.routing import (
    ERROR_CACHE,
    FACT_MAIN,
    INVALID_SCHEMA,
    fact_readings,
    parked_readings,
    route_messages,
)
from tagmill.operators.user_transform import transforming_decoder
from tagmill.plans.common import RUN_CLOCK, output_folder, read_dimension
from tagmill.sources.archive import restore_archive
from tagmill.sources.arrivals import load_new_rows
from tagmill.sources.datasets import (
    ARCHIVE_FILES,
    BUS_MESSAGES,
    LEGACY_MESSAGES,
    TAG_CACHE,
)
from tagmill.sources.tables import Table
from tagmill.sources.warehouse import Warehouse, output_schema, output_table
from tagmill.streaming.ingest import ingest, ingest_once_per_message
from tagmill.transforms import framing


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
    schemas: str | None = None,
    decode: Decoder = decode_payloads,
) -> DataFrame:
    """Ingest the available messages as a stream and return the union of the warehouse tables."""
    folder = output_folder(spark, out_dir)
    warehouse = Warehouse.open(spark, folder, schemas)
    source = BUS_MESSAGES.stream(spark, data_dir)
    cache = TAG_CACHE.read(spark, data_dir)
    query = ingest(
        source, cache, warehouse, f"{folder}/progress", clock=clock, decode=decode
    )
    query.awaitTermination()
    return warehouse.read()


def ingest_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Ingest new messages in batch mode and return the union of the warehouse tables."""
    warehouse = Warehouse.open(spark, output_folder(spark, out_dir))
    dimension = read_dimension(spark, data_dir)

    def write_batch(messages: DataFrame, load_id: str) -> None:
        routed = route_messages(spread(messages.select("payload")), dimension)
        loading.load_warehouse(routed, warehouse, clock, load_id)

    load_new_rows(BUS_MESSAGES, data_dir, warehouse.fact_main, write_batch)
    return warehouse.read()


def stream_dedupe_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Ingest the stream, deduplicating by message ID, and return the unioned warehouse tables."""
    folder = output_folder(spark, out_dir)
    warehouse = Warehouse.open(spark, folder)
    source = BUS_MESSAGES.stream(spark, data_dir)
    cache = TAG_CACHE.read(spark, data_dir)
    ingest_once_per_message(
        source, cache, warehouse, f"{folder}/ledger", f"{folder}/progress", clock=clock
    ).awaitTermination()
    return warehouse.read()


def ingest_lenient_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Ingest the stream, also accepting legacy gateways' relaxed syntax and timestamp formats."""
    return ingest_stream(
        spark, data_dir, out_dir, clock, decode=decode_lenient_payloads
    )


def ingest_legacy_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Ingest the stream from legacy-firmware gateways and return the unioned warehouse tables."""
    folder = output_folder(spark, out_dir)
    warehouse = Warehouse.open(spark, folder)
    source = LEGACY_MESSAGES.stream(spark, data_dir)
    cache = TAG_CACHE.read(spark, data_dir)
    checkpoint = f"{folder}/legacy_progress"
    decode = decode_lenient_payloads
    ingest(
        source, cache, warehouse, checkpoint, clock=clock, decode=decode
    ).awaitTermination()
    return warehouse.read()


def ingest_with_user_transform(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
    transform_file: str = f"file:{framing.__file__}",
    transform_function: str = "strip_framing",
) -> DataFrame:
    """Ingest the stream with a user-defined Python transform, quarantining payloads it fails on."""
    decode = transforming_decoder(spark, transform_file, transform_function)
    return ingest_stream(spark, data_dir, out_dir, clock, decode=decode)


def ingest_archive_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Restore and backfill archived text files, then return the union of the warehouse tables."""
    folder = output_folder(spark, out_dir)
    warehouse = Warehouse.open(spark, folder)
    archive_dir = f"{folder}/archive"

    def restore_batch(files: DataFrame, load_id: str) -> None:
        restore_archive(files, archive_dir, load_id)

    load_new_rows(ARCHIVE_FILES, data_dir, warehouse.fact_main, restore_batch)
    cache = TAG_CACHE.read(spark, data_dir)
    ingest_archive(archive_dir, cache, warehouse, f"{folder}/files", clock=clock)
    return warehouse.read()


def ingest_append_existing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Load historical rows, append the stream, and return summary statistics for each table."""
    folder = output_folder(spark, out_dir)
    warehouse = Warehouse.open(spark, folder)
    load_history(data_dir, warehouse)
    ingest_stream(spark, data_dir, folder, clock)
    return warehouse_inventory(warehouse)


def write_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Append readings with a known tag and a strict-format timestamp to ``fact_main``."""
    transform = partial(fact_readings, dimension=read_dimension(spark, data_dir))
    return _append_and_read(
        _open_output_table(spark, out_dir, FACT_MAIN),
        data_dir,
        transform,
        loading.write_facts,
        clock,
    )


def write_lookup_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Append readings with an unknown tag or an invalid timestamp to ``error_cache``."""
    transform = partial(parked_readings, dimension=read_dimension(spark, data_dir))
    table = _open_output_table(spark, out_dir, ERROR_CACHE)
    return _append_and_read(
        table, data_dir, transform, loading.write_lookup_errors, clock
    )


def write_invalid_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Append the raw payload of each malformed message to ``invalid_schema`` for later repair."""

    def select_invalid_payloads(messages: DataFrame) -> DataFrame:
        return split_payloads(messages)[1]

    table = _open_output_table(spark, out_dir, INVALID_SCHEMA)
    return _append_and_read(
        table, data_dir, select_invalid_payloads, loading.write_invalid_payloads, clock
    )


def _open_output_table(spark: SparkSession, out_dir: str | None, name: str) -> Table:
    return output_table(
        spark, output_folder(spark, out_dir), name, output_schema(spark, name)
    )


def _append_and_read(
    table: Table,
    data_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, Table, str], None],
    clock: datetime | None,
) -> DataFrame:
    def write_batch(messages: DataFrame, load_id: str) -> None:
        write(
            stamp_processing_time(transform(spread(messages.select("payload"))), clock),
            table,
            load_id,
        )

    load_new_rows(BUS_MESSAGES, data_dir, table, write_batch)
    return table.read()
