"""Encode and decode the wire format: ``{"TAG": [{"q": 192, "v": 3.5, "ts": "..."}, ...], ...}``.

A decoded payload is an *envelope*: an array with one ``tag_name`` and its ``readings`` per key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagmill.functions import compact
from tagmill.functions.binding import let
from tagmill.functions.json_text import (
    HIGH_PRECISION_NUMBER,
    all_differ,
    last_of_each_key,
    mark_strings,
    marked_type,
    object_entries,
    parse_object,
    quote_numbers,
    shallow,
)
from tagmill.functions.numbers import is_finite_text, is_int_text

READINGS_TYPE = "array<struct<q:int,v:double,ts:string>>"
ENVELOPE_TYPE = f"array<struct<tag_name:string,readings:{READINGS_TYPE}>>"

# Parse fields as strings first: typed parsing would silently turn invalid values into nulls.
_TEXT_READINGS_TYPE = "array<struct<q:string,v:string,ts:string>>"
_DOUBLE_ENTRIES_TYPE = (
    "array<struct<key:string,value:array<struct<q:double,v:double,ts:string>>>>"
)

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}

# Without quoting, the parser turns a timestamp 1.50 into 1.5 and may round a quality to an integer.
_NEEDS_NUMBER_QUOTING = (
    rf"""ts["']?\s*+(?:/|:\s*+[-\d/])|\\u007[34]|{HIGH_PRECISION_NUMBER}"""
)


def decode_envelope(payload: Column) -> Column:
    """Decode a payload into an envelope. Return null if it or any of its readings is malformed."""
    fast_path = compact.envelope(payload)
    return F.when(compact.is_compact(payload), fast_path).otherwise(
        parse_envelope(payload)
    )


def is_well_formed(payload: Column) -> Column:
    """Check whether ``decode_envelope`` accepts a payload, without parsing readings if compact."""
    fast_path = compact.has_distinct_tags(payload)
    is_parseable = parse_envelope(payload).isNotNull()
    return F.when(compact.is_compact(payload), fast_path).otherwise(is_parseable)


def parse_envelope(payload: Column) -> Column:
    """Decode like ``decode_envelope`` using only the JSON parser, for likely non-compact input."""

    def cast_if_valid(entries: Column) -> Column:
        is_valid = (
            all_differ(entries["key"])
            & _has_list_shape(entries)
            & _has_valid_fields(entries)
        )
        return F.when(
            is_valid, entries.try_cast(_DOUBLE_ENTRIES_TYPE).try_cast(ENVELOPE_TYPE)
        )

    return let(_text_entries(payload), cast_if_valid)


def payload_rejection_reason(payload: Column) -> Column:
    """Return the first reason ``decode_envelope`` rejects a payload, or null if it is valid."""

    def get_structure_error(entries: Column) -> Column:
        return F.when(entries.isNull(), "bad_syntax").when(
            ~all_differ(entries["key"]), "repeated_tag"
        )

    def get_content_error(entries: Column) -> Column:
        return F.when(entries.isNull() | ~_has_list_shape(entries), "bad_shape").when(
            ~_has_valid_fields(entries), "bad_field"
        )

    return F.coalesce(
        F.when(payload.isNull() | payload.rlike(r"\A[ \t\r\n]*+\z"), "blank"),
        F.when(
            ~payload.rlike(r"\A[ \t\r\n]*+\{") & parse_envelope(payload).isNull(),
            "not_object",
        ),
        let(
            let(shallow(payload), lambda text: object_entries(text, "string")),
            get_structure_error,
        ),
        let(_text_entries(payload), get_content_error),
    )


def field_types(payload: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of each field in a valid payload's readings."""

    def describe_entries(
        entries: Column, resolve_name: Callable[[Column], Column]
    ) -> Column:
        def describe_field(field: Column) -> Column:
            name = resolve_name(field["key"])
            json_type = marked_type(field["value"])
            return F.struct(name.alias("field_name"), json_type.alias("json_type"))

        def describe_reading(reading: Column) -> Column:
            return F.transform(
                let(F.map_entries(reading), last_of_each_key), describe_field
            )

        return F.flatten(F.transform(F.flatten(entries["value"]), describe_reading))

    marked = mark_strings(shallow(payload))
    parsed = let(
        marked,
        lambda text: parse_object(text, "array<map<string,string>>", describe_entries),
    )
    return F.when(compact.is_compact(payload), compact.field_types(payload)).otherwise(
        parsed
    )


def marked_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Extract the named fields per tag and reading of a valid payload, as ``mark_strings`` text."""
    fields_ddl = ",".join(f"`{name.replace('`', '``')}`:string" for name in field_names)
    marked = mark_strings(shallow(payload))
    return let(
        marked, lambda text: object_entries(text, f"array<struct<{fields_ddl}>>")
    )["value"]


def reading_count(envelope: Column) -> Column:
    """Count the readings across all tags in an envelope."""
    return F.aggregate(
        envelope, F.lit(0), lambda total, tag: total + F.size(tag["readings"])
    )


def encode_envelope(envelope: Column) -> Column:
    """Serialize to standard JSON, omitting null fields. ``ts`` may be a string or a timestamp."""
    return F.to_json(F.map_from_entries(envelope), _JSON_WRITE_OPTIONS)


def encode_readings(readings: Column) -> Column:
    """Serialize readings as ``encode_envelope`` does, without the enclosing array brackets."""
    return F.btrim(F.to_json(readings, _JSON_WRITE_OPTIONS), F.lit("[]"))


def _text_entries(payload: Column) -> Column:
    quoted = quote_numbers(payload, _NEEDS_NUMBER_QUOTING)
    return let(quoted, lambda text: object_entries(text, _TEXT_READINGS_TYPE))


def _has_list_shape(entries: Column) -> Column:
    return F.forall(
        entries,
        lambda tag: tag["value"].isNotNull()
        & F.forall(tag["value"], lambda r: r.isNotNull()),
    )


def _has_valid_fields(entries: Column) -> Column:
    def is_valid_reading(reading: Column) -> Column:
        q = reading["q"]
        v = reading["v"]
        ts = reading["ts"]
        return (
            (q.isNull() | is_int_text(q))
            & (v.isNull() | is_finite_text(v))
            & (ts.isNull() | ~(ts.startswith("{") | ts.startswith("[")))
        )

    return F.forall(entries, lambda tag: F.forall(tag["value"], is_valid_reading))
