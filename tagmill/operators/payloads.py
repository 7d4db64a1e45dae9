"""Validate, decode and explode message payloads into one row per reading.

These transformations work on both batch and streaming DataFrames, need no shuffle, and pass through
other columns such as a message id. Steps that need an ``envelope`` reuse it if already present.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.functions.binding import cached_column, with_pushdown_barrier
from tagmill.functions.envelope import (
    ENVELOPE_TYPE,
    decode_envelope,
    is_well_formed,
    reading_count,
)
from tagmill.functions.lenient import decode_lenient_envelope
from tagmill.functions.timestamps import parse_time, classify_timestamp_format

READING_COLUMNS = ("tag_name", "position", "quality", "value", "ts")

# Adds an ``envelope`` column (null for invalid messages) and optionally a ``rejection`` reason.
Decoder = Callable[[DataFrame], DataFrame]


def verify_payloads(messages: DataFrame) -> DataFrame:
    """Add a non-null ``is_valid``: whether ``payload`` maps distinct tags to valid readings."""
    return with_pushdown_barrier(
        messages, "is_valid", cached_column(is_well_formed, "payload")
    )


def split_payloads(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into valid and invalid DataFrames. Every row is in exactly one of the two."""
    verified = verify_payloads(messages)
    is_valid = F.col("is_valid")
    return verified.filter(is_valid).drop("is_valid"), verified.filter(~is_valid).drop(
        "is_valid"
    )


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode ``payload`` into an ``envelope`` column, which is null for invalid payloads."""
    return with_pushdown_barrier(
        messages, "envelope", cached_column(decode_envelope, "payload")
    )


def decode_lenient_payloads(messages: DataFrame) -> DataFrame:
    """Like ``decode_payloads``, but accept the wider format of ``tagmill.functions.lenient``."""
    return with_pushdown_barrier(
        messages, "envelope", cached_column(decode_lenient_envelope, "payload")
    )


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Return valid messages with their ``envelope`` sorted by tag, plus tag and reading counts."""
    valid_messages = _ensure_decoded(messages).filter(F.col("envelope").isNotNull())
    return valid_messages.withColumns(
        {
            "tag_count": F.size("envelope"),
            "reading_count": reading_count(F.col("envelope")),
            "envelope": F.sort_array("envelope"),
        }
    )


def flatten_readings(df: DataFrame, column: str = "readings") -> DataFrame:
    """Explode an array of structs into rows with the struct fields and a 0-based ``position``."""
    exploded = df.select("*", F.posexplode(column).alias("position", "_element")).drop(
        column
    )
    return exploded.select("*", "_element.*").drop("_element")


def explode_tags(messages: DataFrame) -> DataFrame:
    """Explode valid messages into one row per tag, with its ``tag_name`` and ``readings`` array."""
    return _ensure_decoded(messages).select("*", F.inline("envelope")).drop("envelope")


def explode_readings(messages: DataFrame) -> DataFrame:
    """Explode valid messages into one row per reading, with the ``READING_COLUMNS``."""
    readings = flatten_readings(explode_tags(messages))
    return readings.withColumnsRenamed({"q": "quality", "v": "value"})


def explode_all_messages(messages: DataFrame) -> DataFrame:
    """Like ``explode_readings``, but as an outer explode, so one pass covers every message.

    A message without readings produces one row with a null ``tag_name``, and ``is_valid``
    distinguishes empty messages from malformed ones.
    """
    envelope = F.col("envelope")
    has_readings = F.size(F.flatten(envelope["readings"])) > 0
    placeholder = F.array(F.struct(F.lit(None), F.array(F.lit(None)))).cast(
        ENVELOPE_TYPE
    )
    # Short-circuit on the first tag, which nearly always has readings, to avoid copying them all.
    first_has_readings = F.size(F.get(envelope, 0)["readings"]) > 0
    padded = _ensure_decoded(messages).withColumns(
        {
            "is_valid": envelope.isNotNull(),
            "envelope": F.when(first_has_readings | has_readings, envelope).otherwise(
                placeholder
            ),
        }
    )
    position = F.when(F.col("tag_name").isNotNull(), F.col("position"))
    return explode_readings(padded).withColumn("position", position)


def check_timestamps(readings: DataFrame) -> DataFrame:
    """Add the format of ``ts`` as ``form``, and ``payload_timestamp`` if it is strict or loose."""
    parsed = with_pushdown_barrier(
        readings, "payload_timestamp", cached_column(parse_time, "ts")
    )
    return parsed.withColumn(
        "form", classify_timestamp_format(F.col("ts"), F.col("payload_timestamp"))
    )


def _ensure_decoded(messages: DataFrame) -> DataFrame:
    return messages if "envelope" in messages.columns else decode_payloads(messages)
