"""Streaming ingestion of payloads into the three warehouse tables."""

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagmill.operators.dimension import ALARM_FIELD, load_tag_dimension
from tagmill.operators.distribution import cached, spread
from tagmill.operators.loading import load_warehouse, rows_by_table, warehouse_writes
from tagmill.operators.payloads import Decoder, decode_payloads
from tagmill.operators.routing import route_messages
from tagmill.sources.files import Location
from tagmill.sources.sinks import open_targets
from tagmill.sources.tables import Write, commit
from tagmill.sources.warehouse import TABLE_NAMES, Warehouse, output_schema
from tagmill.streaming.ledger import MessageLedger
from tagmill.streaming.runner import start_stream


def ingest(
    source: DataFrame,
    cache: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    clock: datetime | None = None,
    interval: str | None = None,
    decode: Decoder = decode_payloads,
    alarm_field: str = ALARM_FIELD,
) -> StreamingQuery:
    """Validate each ``payload`` in a stream, enrich its readings and append them to the warehouse.

    Malformed messages are written intact to ``invalid_schema``. Each reading in a valid message
    becomes a fact or is quarantined in ``error_cache`` with a reason. Nothing is dropped, reordered
    or deduplicated, and every delivery is written exactly once, even across crashes.

    The cache is read once at startup. Rows are timestamped with ``clock`` or the wall-clock time.
    """
    dimension = load_tag_dimension(cache, alarm_field, frozen=True)

    def process_batch(messages: DataFrame, load_id: str) -> None:
        routed = route_messages(spread(messages), dimension, decode)
        load_warehouse(routed, warehouse, clock, load_id)

    return start_stream(source.select("payload"), checkpoint, process_batch, interval)


def ingest_once_per_message(
    source: DataFrame,
    cache: DataFrame,
    warehouse: Warehouse,
    ledger_path: str,
    checkpoint: str,
    *,
    clock: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``ingest``, but deduplicate by ``message_id``, however late a redelivery arrives."""
    dimension = load_tag_dimension(cache, frozen=True)
    ledger = MessageLedger(source.sparkSession, ledger_path)

    def process_batch(deliveries: DataFrame, load_id: str) -> None:
        def generate_writes() -> Iterator[Write]:
            with cached(ledger.unseen(deliveries)) as new_messages:
                yield Write(ledger, new_messages)
                routed = route_messages(new_messages, dimension)
                yield from warehouse_writes(routed, warehouse, clock)

        commit([*warehouse, ledger], load_id, generate_writes)

    deliveries = source.select("message_id", "publish_time", "payload")
    return start_stream(deliveries, checkpoint, process_batch, interval)


def ingest_into(
    source: DataFrame,
    cache: DataFrame,
    targets: Mapping[str, str],
    checkpoint: str,
    *,
    schemas: str | None = None,
    clock: datetime | None = None,
    interval: str | None = None,
    decode: Decoder = decode_payloads,
    alarm_field: str = ALARM_FIELD,
) -> StreamingQuery:
    """Like ``ingest``, but append directly to tables owned and read by external systems.

    ``targets`` maps each of the three tables to a catalog table name or a directory. Missing
    targets are created, and a schema mismatch raises an error before anything is written.

    Each append records a marker under the checkpoint and is skipped if its batch is retried. Plain
    tables can't commit the marker atomically with the data, so a failure between the two writes
    duplicates one append. Delivery is at-least-once: no data is lost.
    """
    spark = source.sparkSession
    table_schemas = {name: output_schema(spark, name, schemas) for name in TABLE_NAMES}
    dimension = load_tag_dimension(cache, alarm_field, frozen=True)
    tables = open_targets(spark, targets, table_schemas)
    markers = Location(spark, f"{checkpoint}/appended")

    def process_batch(messages: DataFrame, load_id: str) -> None:
        pending = {
            name: schema
            for name, schema in table_schemas.items()
            if not markers.exists(f"{load_id}/{name}")
        }
        routed = route_messages(spread(messages), dimension, decode)
        for name, df in rows_by_table(routed, pending, clock):
            tables[name].append(df)
            markers.make_folder(f"{load_id}/{name}")
            tables[name].refresh(spark)

    return start_stream(source.select("payload"), checkpoint, process_batch, interval)
