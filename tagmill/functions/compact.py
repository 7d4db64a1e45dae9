"""Fast-path parser for the payload format that nearly all gateways use.

A payload is *compact* if it is standard single-line JSON with at most one space between readings,
a few valid scalar fields per reading and no brackets inside strings. A single regex validates all
of this, so fields can then be extracted with string functions. The JSON parser is several times
slower, especially when there are many distinct tags.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagmill.functions.binding import let
from tagmill.functions.json_text import all_differ, unquote_json_string

_TAG_SEPARATOR = "],"
_READING_SEPARATOR = "},"

# Java matches a character class faster when it lists individual characters instead of a range.
_CONTROLS = "".join(rf"\x{code:02x}" for code in range(32))
_TEXT = rf'[^"\\\[\]{{}}{_CONTROLS}]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
# The digit limits guarantee that values fit in a 32-bit integer and a double, respectively.
_INT = r"(?:[1-9]\d{0,8}|0)"
_NUMBER = r"-?(?:[1-9]\d{0,99}|0)(?:\.\d+)?(?:[eE][+-]?\d\d?)?"

_FIELD = (
    rf'"(?:q":(?:{_INT}|"{_INT}")|v":(?:{_NUMBER}|"{_NUMBER}")|ts":"{_TEXT}"'
    rf'|(?!q"|v"|ts")\w+":(?:{_NUMBER}|"{_TEXT}"|true|false|null))'
)
_READING = rf"\{{{_FIELD}(?:,{_FIELD}){{0,15}}+\}}"
# Exclude tag names ending in a quoted field name, which would be misparsed as that field.
_NAME = rf'"{_TEXT}(?:{_ESCAPE}{_TEXT})*+"(?<!"q"|"v"|"ts")'
_MEMBER = rf"{_NAME}:\[(?:{_READING}(?:, ?(?=\{{)|(?=\])))++\]"
_PAYLOAD = rf'\A\{{(?:{_MEMBER}(?:,(?=")|(?=\}})))++\}}\z'

# Matches the last occurrence of a field in a reading, through the first character of its value.
_LAST_FIELD_OCCURRENCE = r'[{,]"(\w+)":(?!(?>[^,}]*+,)+"\1":)[^\[]'


def is_compact(payload: Column) -> Column:
    """Check whether a payload is compact. If so, it is well-formed unless it has duplicate tags."""
    return payload.rlike(_PAYLOAD)


def has_distinct_tags(payload: Column) -> Column:
    """Check that a compact payload has no duplicate tags."""
    names = F.transform(_pieces(payload, _TAG_SEPARATOR), _parse_tag_name)
    return ~payload.contains(_TAG_SEPARATOR) | let(names, all_differ)


def envelope(payload: Column) -> Column:
    """Parse a compact payload into (``tag_name``, ``readings``) structs; null on duplicate tags."""

    def build_tag(member: Column, readings: Column) -> Column:
        return F.struct(
            _parse_tag_name(member).alias("tag_name"), readings.alias("readings")
        )

    def parse_tag(member: Column) -> Column:
        return build_tag(
            member, F.transform(_pieces(member, _READING_SEPARATOR), _parse_reading)
        )

    tags = F.transform(_pieces(payload, _TAG_SEPARATOR), parse_tag)
    validated = let(
        tags, lambda entries: F.when(all_differ(entries["tag_name"]), entries)
    )
    # Most payloads have one reading. That case needs no lambda, so Spark can use codegen.
    single_reading = F.array(build_tag(payload, F.array(_parse_reading(payload))))
    has_multiple = payload.contains(_READING_SEPARATOR) | payload.contains(
        _TAG_SEPARATOR
    )
    return F.when(has_multiple, validated).otherwise(single_reading)


def field_types(payload: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of each field in a compact payload's readings."""

    def describe_field(field: Column) -> Column:
        json_type = (
            F.when(field.endswith('"'), "string")
            .when(field.endswith("n"), "null")
            .when(field.endswith("t") | field.endswith("f"), "boolean")
            .otherwise("number")
        )
        name = F.substring_index(F.substring_index(field, '"', 2), '"', -1)
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    return F.transform(
        F.regexp_extract_all(payload, F.lit(_LAST_FIELD_OCCURRENCE), 0), describe_field
    )


def _pieces(text: Column, separator: str) -> Column:
    parts = F.split(text, re.escape(separator))
    return F.when(text.contains(separator), parts).otherwise(F.array(text))


def _parse_tag_name(member: Column) -> Column:
    prefix = F.substring_index(member, '":[', 1)
    raw_name = F.substr(prefix, F.instr(member, '"') + 1)
    unescaped = unquote_json_string(F.concat(F.lit('"'), raw_name, F.lit('"')))
    return F.when(member.contains("\\"), unescaped).otherwise(raw_name)


def _parse_reading(text: Column) -> Column:
    def extract_last_value(marker: str, terminator: str) -> Column:
        suffix = F.substring_index(text, marker, -1)
        return F.when(text.contains(marker), F.substring_index(suffix, terminator, 1))

    q, v = (
        F.btrim(extract_last_value(f'"{name}":', ","), F.lit('"}]')) for name in "qv"
    )
    ts = extract_last_value('"ts":"', '"')
    return F.struct(
        q.cast("int").alias("q"), v.cast("double").alias("v"), ts.alias("ts")
    )
