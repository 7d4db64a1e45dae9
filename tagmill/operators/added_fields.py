"""Schema evolution: store fields sent by newer firmware in columns added to the fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType

from tagmill.functions.binding import with_pushdown_barrier
from tagmill.functions.envelope import marked_fields
from tagmill.functions.json_text import marked_type
from tagmill.functions.numbers import NUMERIC, is_finite_text
from tagmill.operators.payloads import decode_payloads
from tagmill.operators.projection import (
    OUTPUT_COLUMNS,
    conform_to_schema,
    stamp_processing_time,
)
from tagmill.operators.routing import FACT_MAIN, fact_readings


def build_extended_facts(
    messages: DataFrame,
    dimension: DataFrame,
    schema: StructType,
    processing_time: datetime | None = None,
) -> DataFrame:
    """Build facts from messages for a schema that may have extra columns after the standard ones.

    Each extra column is read from the reading's field with exactly that name, using the last
    occurrence of a duplicate key. Numbers may be quoted. A missing field or a type mismatch yields
    null and does not reject the reading.
    """
    base_columns = OUTPUT_COLUMNS[FACT_MAIN]
    added = schema.fields[len(base_columns) :]
    decoded = (
        _decode_with_added_fields(messages, [field.name for field in added])
        if added
        else messages
    )
    facts = stamp_processing_time(fact_readings(decoded, dimension), processing_time)
    added_columns = (
        _cast_json_value(F.col("added")[field.name], field.dataType) for field in added
    )
    return conform_to_schema(facts.select(*base_columns, *added_columns), schema)


def _decode_with_added_fields(
    messages: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Decode valid payloads and attach the given fields to each reading as an ``added`` struct."""

    def extend_tag(tag: Column, fields: Column) -> Column:
        def extend_reading(reading: Column, index: Column) -> Column:
            return reading.withField("added", F.get(fields, index))

        return tag.withField("readings", F.transform(tag["readings"], extend_reading))

    # Only reparse payloads that contain one of the field names, or an escape that could encode one.
    payload = F.col("payload")
    needs_reparse = F.array_contains(
        F.array(*map(payload.contains, [*field_names, "\\"])), True
    )
    valid = decode_payloads(messages).filter(F.col("envelope").isNotNull())
    parsed = with_pushdown_barrier(
        valid, "_fields", F.when(needs_reparse, marked_fields(payload, field_names))
    )
    envelope = F.transform(
        "envelope", lambda tag, index: extend_tag(tag, F.get("_fields", index))
    )
    return with_pushdown_barrier(parsed, "envelope", envelope).drop("_fields")


def _cast_json_value(marked_value: Column, data_type: DataType) -> Column:
    json_type = marked_type(marked_value)
    text = F.substr(marked_value, F.lit(2))
    if data_type == BooleanType():
        return F.when(json_type == "boolean", marked_value == "true")
    if data_type == NUMERIC:
        number = F.when(json_type == "string", text).otherwise(marked_value)
        return F.when(is_finite_text(number), number.try_cast("double"))
    return F.when(json_type == "string", text)
