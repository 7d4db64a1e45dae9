"""Parse relaxed JSON from devices: single quotes, unquoted field names and comments are allowed."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagmill.functions.binding import let

# Possessive quantifiers keep matching linear and avoid stack overflows on long inputs.
QUOTED = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
COMMENT = r"(?:/\*(?:[^*]++|\*(?!/))*+\*/|//[^\r\n]*+)"
GAP = rf"(?:\s|{COMMENT})*+"

_JSON_PARSE_OPTIONS = {
    "allowComments": "true",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# Random, so that a sender cannot inject it into a payload.
_SENTINEL = secrets.token_hex(8)

# The parser's limits on field name length and on the depth of values read as strings are not
# configurable. Input above these thresholds, set well below the limits, is rewritten before parsing.
_LONG_NAME_THRESHOLD = 10_000
_DEEP_NESTING_THRESHOLD = 500

_NAME_PART = r"[\p{javaJavaIdentifierPart}@#*+-]"
_LONG_NAME_TOKEN = (
    rf"""(?<name>"(?:[^"\\]|\\.){{{_LONG_NAME_THRESHOLD},}}+"|'(?:[^'\\]|\\.){{{_LONG_NAME_THRESHOLD},}}+'"""
    rf"|(?<!{_NAME_PART}){_NAME_PART}{{{_LONG_NAME_THRESHOLD},}}+)(?={GAP}:)"
)
_NUMBER_AS_VALUE = (
    rf"(?<colon>:{GAP})(?<number>-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
# Matches any text containing a number that may round to an integer when parsed as a double.
HIGH_PRECISION_NUMBER = r"\d[\d.]{15}|\d[eE]-\d{3}"


def object_entries(text: Column, value_type: str) -> Column:
    """Parse a JSON object into ``key``/``value`` entries, preserving order and duplicate keys.

    Returns null unless the text is exactly one object whose values match ``value_type``.
    """

    def restore_keys(
        entries: Column, resolve_key: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            entries, lambda entry: entry.withField("key", resolve_key(entry["key"]))
        )

    return parse_object(text, value_type, restore_keys)


def parse_object(
    text: Column,
    value_type: str,
    callback: Callable[[Column, Callable[[Column], Column]], Column],
) -> Column:
    """Parse an object with field names of any length and return ``callback(entries, resolve_key)``.

    Long names at any nesting level are replaced with placeholders and parsed as strings instead.
    ``resolve_key`` maps a placeholder to its original name and returns other keys unchanged.
    """
    delimited = replace_tokens(
        text, _LONG_NAME_TOKEN, f"{_SENTINEL}${{name}}{_SENTINEL}"
    )
    is_long = F.octet_length(text) > _LONG_NAME_THRESHOLD

    def parse(pieces: Column) -> Column:
        def substitute_placeholder(piece: Column, index: Column) -> Column:
            placeholder = F.concat(
                F.lit(f'"{_SENTINEL}'), index.cast("string"), F.lit('"')
            )
            return F.when(index % 2 == 0, piece).when(piece.isNotNull(), placeholder)

        def resolve_key(key: Column) -> Column:
            index = F.substr(key, F.lit(len(_SENTINEL) + 1)).try_cast("int")
            return F.when(key.startswith(_SENTINEL), F.get(pieces, index)).otherwise(
                key
            )

        return callback(
            _parse_entries(
                F.array_join(F.transform(pieces, substitute_placeholder), ""),
                value_type,
            ),
            resolve_key,
        )

    pieces = F.transform(F.split(delimited, _SENTINEL), _unquote_if_name)
    return let(F.when(is_long, pieces).otherwise(F.array(text)), parse)


def shallow(text: Column) -> Column:
    """Empty deeply nested arrays and objects in valid JSON so its values can be read as strings."""

    def truncate_nesting(tokens: Column) -> Column:
        def track_depth(state: Column, index: Column) -> Column:
            token = F.get(tokens, index)
            depth = state["depth"]
            edges = state["edges"]
            delta = (
                F.when(token.isin("[", "{"), 1)
                .when(token.isin("]", "}"), -1)
                .otherwise(0)
            )
            crosses_limit = (delta != 0) & (
                F.greatest(depth, depth + delta) == _DEEP_NESTING_THRESHOLD
            )
            edges = F.when(crosses_limit, F.array_append(edges, index)).otherwise(edges)
            return F.struct((depth + delta).alias("depth"), edges.alias("edges"))

        def join_outer_segments(state: Column) -> Column:
            def slice_segment(first: Column, edge_index: Column) -> Column:
                last = F.coalesce(F.get(state["edges"], edge_index + 1), F.size(tokens))
                return F.when(
                    edge_index % 2 == 0, F.slice(tokens, first + 1, last - first + 1)
                )

            return F.array_join(
                F.flatten(F.array_compact(F.transform(state["edges"], slice_segment))),
                "",
            )

        initial_state = F.struct(
            F.lit(0).alias("depth"), F.array(F.lit(0)).alias("edges")
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(tokens) - 1),
            initial_state,
            track_depth,
            join_outer_segments,
        )

    # The parser validates skipped fields without a depth limit.
    wrapped = F.concat(F.lit("{outer:{skipped:"), text, F.lit("\n}}"))
    is_valid = parse_object(
        wrapped, "struct<other:int>", lambda entries, _: entries.isNotNull()
    )
    token_pattern = rf"""(?s){QUOTED}|{COMMENT}|[^"'/\[\]{{}}]++|."""
    truncated = let(
        F.regexp_extract_all(text, F.lit(token_pattern), 0), truncate_nesting
    )
    return F.when(
        (F.octet_length(text) > 2 * _DEEP_NESTING_THRESHOLD) & is_valid, truncated
    ).otherwise(text)


def quote_numbers(text: Column, trigger_pattern: str) -> Column:
    """If the text matches ``trigger_pattern``, quote numeric field values to keep them verbatim."""
    quoted = replace_tokens(text, _NUMBER_AS_VALUE, '${colon}"${number}"')
    return F.when(text.rlike(trigger_pattern), quoted).otherwise(text)


def all_differ(keys: Column) -> Column:
    """Return whether all keys in an array are unique."""
    return (F.size(keys) <= 1) | (F.size(F.array_distinct(keys)) == F.size(keys))


def last_value_of(entries: Column, key: Column | str) -> Column:
    """Return the value of the last entry with the given key, or null if there is none."""
    matching = F.filter(entries, lambda entry: entry["key"] == key)
    return F.try_element_at(matching, F.lit(-1))["value"]


def last_of_each_key(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence."""

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(entries["key"], index + 2, F.size(entries)), entry["key"]
        )

    return F.when(all_differ(entries["key"]), entries).otherwise(
        F.filter(entries, is_last)
    )


def replace_tokens(text: Column, pattern: str, replacement: str) -> Column:
    """Like ``regexp_replace``, but a match never starts inside a string, word or comment.

    Groups in ``pattern`` must be named, and referenced in ``replacement`` as ``${name}``.
    """
    token_pattern = rf"""(?>{QUOTED}|{COMMENT}|\w++|[^"'/])"""
    return F.regexp_replace(
        text, rf"\G(?<skipped>{token_pattern}*?){pattern}", "${skipped}" + replacement
    )


def mark_strings(text: Column) -> Column:
    """Prefix every string value with ``s`` so that ``"7"`` and ``7`` stay distinct once parsed."""
    string_pattern = r"""(?<quote>["'])(?<rest>(?:\\.|(?!\k<quote>)[^\\])*+\k<quote>)"""
    return replace_tokens(text, f"{string_pattern}(?!{GAP}:)", "${quote}s${rest}")


def marked_type(value: Column) -> Column:
    """Return the JSON type of a value that was parsed as a string after ``mark_strings``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_string(text: Column) -> Column:
    """Encode text as a JSON string literal, including the quotes."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def unquote_json_string(literal: Column) -> Column:
    """Decode a JSON string literal, returning null if it is malformed."""
    wrapped = F.concat(F.lit("["), literal, F.lit("]"))
    return F.get(F.from_json(wrapped, "array<string>", _JSON_PARSE_OPTIONS), 0)


def _parse_entries(text: Column, value_type: str) -> Column:
    # ``from_json`` ignores anything after the first value. To detect trailing text, wrap the input
    # in an array ending with a sentinel: trailing text breaks the array or displaces the sentinel.
    wrapped = F.concat(F.lit("["), text, F.lit(f'\n,{{"{_SENTINEL}":null}}]'))

    def extract_entries(objects: Column) -> Column:
        is_single_object = F.map_contains_key(F.get(objects, 1), _SENTINEL)
        return F.when(is_single_object, F.map_entries(F.get(objects, 0)))

    return let(
        F.from_json(wrapped, f"array<map<string,{value_type}>>", _JSON_PARSE_OPTIONS),
        extract_entries,
    )


def _unquote_if_name(piece: Column, index: Column) -> Column:
    is_quoted_name = (index % 2 == 1) & piece.substr(1, 1).isin('"', "'")
    return F.when(is_quoted_name, unquote_json_string(piece)).otherwise(piece)
