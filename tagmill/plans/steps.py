"""Individual ingestion steps, for inspecting intermediate results. Nothing is persisted."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagmill.operators import dimension, payloads, projection, routing
from tagmill.operators.dimension import ALARM_FIELD
from tagmill.operators.payloads import READING_COLUMNS
from tagmill.operators.routing import ERROR_CACHE, FACT_MAIN, INVALID_SCHEMA
from tagmill.plans.common import (
    RUN_CLOCK,
    read_dimension,
    read_messages,
    build_error_rows,
    build_fact_rows,
    build_invalid_payload_rows,
)
from tagmill.sources.datasets import BUS_MESSAGES, OUTBOX_READINGS, TAG_CACHE
from tagmill.sources.schema_documents import load_schema
from tagmill.sources.warehouse import output_schema


def verify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each payload is a JSON object mapping unique tags to lists of valid readings."""
    verified = payloads.verify_payloads(read_messages(spark, data_dir, "message_id"))
    return verified.select("message_id", "payload", "is_valid")


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid delivery into one typed, nested row."""
    parsed = payloads.parse_payloads(read_messages(spark, data_dir, "message_id"))
    return parsed.select("message_id", "tag_count", "reading_count", "envelope")


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each tag's readings into rows, keeping the wire-format field names."""
    by_tag = payloads.explode_tags(read_messages(spark, data_dir, "message_id"))
    return payloads.flatten_readings(
        by_tag.select("message_id", "tag_name", "readings")
    )


def explode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid deliveries into one row per reading, before the tag lookup."""
    readings = payloads.explode_readings(read_messages(spark, data_dir, "message_id"))
    return readings.select("message_id", *READING_COLUMNS)


def check_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the format of each reading's timestamp string and parse it where possible."""
    checked = payloads.check_timestamps(explode_readings(spark, data_dir))
    return checked.select(
        "message_id", "tag_name", "position", "ts", "form", "payload_timestamp"
    )


def load_tag_dimension(
    spark: SparkSession, data_dir: str, alarm_field: str = ALARM_FIELD
) -> DataFrame:
    """Load the ids and alarm flag for every tag name in the cache."""
    return dimension.load_tag_dimension(TAG_CACHE.read(spark, data_dir), alarm_field)


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its tag attributes, and an error reason if either id is missing."""
    messages = read_messages(spark, data_dir, "message_id")
    tags = read_dimension(spark, data_dir)
    routed = routing.route_readings(routing.look_up_readings(messages, tags))
    return routed.select(
        "message_id", *READING_COLUMNS, *dimension.TAG_ATTRIBUTES, "reason"
    )


def route_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination table and reason for each reading or invalid delivery (dry run)."""
    messages = read_messages(spark, data_dir, "message_id")
    routed = routing.route_messages(messages, read_dimension(spark, data_dir))
    return routed.select("message_id", "tag_name", "position", "destination", "reason")


def stamp_processing_time(
    spark: SparkSession, data_dir: str, clock: datetime | None = RUN_CLOCK
) -> DataFrame:
    """Add the processing time to each delivery, as both a timestamp and a string."""
    deliveries = BUS_MESSAGES.read(spark, data_dir).select("message_id", "publish_time")
    return projection.stamp_processing_time(deliveries, clock)


def project_facts(
    spark: SparkSession, data_dir: str, clock: datetime | None = RUN_CLOCK
) -> DataFrame:
    """Return the rows that ingestion would append to ``fact_main``."""
    return projection.project_facts(
        build_fact_rows(spark, data_dir, clock), output_schema(spark, FACT_MAIN)
    )


def project_lookup_errors(
    spark: SparkSession, data_dir: str, clock: datetime | None = RUN_CLOCK
) -> DataFrame:
    """Return the rows that ingestion would append to ``error_cache``."""
    return projection.project_lookup_errors(
        build_error_rows(spark, data_dir, clock), output_schema(spark, ERROR_CACHE)
    )


def project_invalid_payloads(
    spark: SparkSession, data_dir: str, clock: datetime | None = RUN_CLOCK
) -> DataFrame:
    """Return the rows that ingestion would append to ``invalid_schema``."""
    return projection.project_invalid_payloads(
        build_invalid_payload_rows(spark, data_dir, clock),
        output_schema(spark, INVALID_SCHEMA),
    )


def conform_to_schema(
    spark: SparkSession, data_dir: str, schemas: str | None = None
) -> DataFrame:
    """Rename and cast the outbox columns by position to match the ``outbox_export`` schema."""
    outbox = OUTBOX_READINGS.read(spark, data_dir).select(
        "reading_id", "tag_name", "v", "q", "ts"
    )
    return projection.conform_to_schema(
        outbox, load_schema(spark, "outbox_export", schemas)
    )
