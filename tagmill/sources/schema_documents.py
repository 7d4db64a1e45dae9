"""Table schemas stored as JSON: ``{"fields": [{"name": ..., "type": ..., "mode": ...}]}``."""

import json
from importlib import resources

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tagmill.functions.numbers import NUMERIC
from tagmill.sources.files import Location

_TYPES = {
    "STRING": StringType(),
    "NUMERIC": NUMERIC,
    "BOOL": BooleanType(),
    "TIMESTAMP": TimestampType(),
}
_MODES = ("NULLABLE", "REQUIRED")


class SchemaError(ValueError):
    """Raised when a schema is invalid or doesn't match the data or the target table."""


def parse_schema(document: str) -> StructType:
    """Parse a JSON schema document. Unknown keys are ignored and the mode defaults to nullable."""
    try:
        fields = [
            _parse_field(descriptor) for descriptor in json.loads(document)["fields"]
        ]
    except (json.JSONDecodeError, KeyError, TypeError) as error:
        raise SchemaError(f"not a schema document: {error!r}") from error
    if not fields or len({field.name.lower() for field in fields}) < len(fields):
        raise SchemaError("a schema needs at least one field, and no name twice")
    return StructType(fields)


def load_schema(
    spark: SparkSession, name: str, schema_dir: str | None = None
) -> StructType:
    """Load ``<name>.json`` from ``schema_dir`` if given, otherwise from the bundled schemas."""
    if schema_dir is None:
        resource = resources.files(__package__) / "schemas" / f"{name}.json"
        return parse_schema(resource.read_text(encoding="utf-8"))
    return parse_schema(Location(spark, schema_dir).read_text(f"{name}.json"))


def _parse_field(descriptor: dict) -> StructField:
    name = descriptor["name"]
    dtype = descriptor["type"]
    mode = descriptor.get("mode") or "NULLABLE"
    if not isinstance(name, str) or not name:
        raise SchemaError(f"{name!r} is not a field name")
    if dtype not in _TYPES:
        raise SchemaError(
            f"{name} has the type {dtype!r}; known are {', '.join(_TYPES)}"
        )
    if mode not in _MODES:
        raise SchemaError(
            f"{name} has the mode {mode!r}; known are {', '.join(_MODES)}"
        )
    return StructField(name, _TYPES[dtype], nullable=mode == "NULLABLE")
