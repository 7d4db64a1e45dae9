"""Shared job helpers: default dates, the output directory and common inputs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tagmill.operators.dimension import load_tag_dimension
from tagmill.operators.distribution import spread
from tagmill.operators.payloads import split_payloads
from tagmill.operators.projection import stamp_processing_time
from tagmill.operators.routing import fact_readings, parked_readings
from tagmill.sources.datasets import BUS_MESSAGES, TAG_CACHE
from tagmill.sources.workspace import new_folder

# Fixed defaults make jobs reproducible. Pass ``clock=None`` to use the current time instead.
RUN_CLOCK = datetime(2024, 2, 1, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2024, 1, 28, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 1, 29, tzinfo=UTC)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new output directory."""
    return out_dir or new_folder(spark, "output")


def read_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``columns`` and ``payload`` from the bus messages, partitioned for parallel parsing."""
    return spread(BUS_MESSAGES.read(spark, data_dir).select(*columns, "payload"))


def read_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tag dimension and prepare it for lookups."""
    return load_tag_dimension(TAG_CACHE.read(spark, data_dir))


def build_fact_rows(
    spark: SparkSession, data_dir: str, clock: datetime | None
) -> DataFrame:
    """Return the fact readings from the bus messages, with the processing time added."""
    facts = fact_readings(
        read_messages(spark, data_dir), read_dimension(spark, data_dir)
    )
    return stamp_processing_time(facts, clock)


def build_error_rows(
    spark: SparkSession, data_dir: str, clock: datetime | None
) -> DataFrame:
    """Return the rejected readings from the bus messages, with the processing time added."""
    rejected = parked_readings(
        read_messages(spark, data_dir), read_dimension(spark, data_dir)
    )
    return stamp_processing_time(rejected, clock)


def build_invalid_payload_rows(
    spark: SparkSession, data_dir: str, clock: datetime | None
) -> DataFrame:
    """Return the bus messages that have an invalid payload, with the processing time added."""
    _, invalid_messages = split_payloads(read_messages(spark, data_dir))
    return stamp_processing_time(invalid_messages, clock)
