"""Parse the lenient wire format used by older gateways.

In addition to the standard syntax, it accepts ``=`` or ``=>`` for a colon, ``;`` for a comma, ``#``
comments, unquoted names and values, line breaks inside strings, and an envelope written as a
list of ``[tag, readings]`` pairs. Timestamps may use week dates, ordinal dates or reduced
precision, and offsets may omit the colon or minutes. Input is normalized to the standard format
and then validated by the standard rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagmill.functions.binding import let
from tagmill.functions.calendar import HOUR, MINUTE, SECOND, format_iso_timestamp
from tagmill.functions.envelope import decode_envelope, parse_envelope
from tagmill.functions.json_text import (
    COMMENT,
    QUOTED,
    json_string,
    mark_strings,
    marked_type,
    object_entries,
    shallow,
)
from tagmill.functions.timestamps import matches_timestamp_format, parse_time

# Comments and a leading byte order mark.
_IGNORED = rf"(?:{COMMENT}|#[^\r\n]*+|\A\uFEFF)"
_BARE_WORD = r"""(?!["'])[^\s{}\[\]:,=;/\\#]++"""
_TOKEN = rf"{QUOTED}|{_IGNORED}|=>|{_BARE_WORD}|\S"

_TIME_PARTS = (
    "year week weekday ordinal month day hour minute second fraction zoneHour zoneMinute"
).split()
_ANY_ISO_TIME = (
    r"\A(?!0000)(?<year>\d{4})"
    r"(?:-W(?<week>\d\d)(?:-(?<weekday>[1-7]))?"
    r"|-(?<ordinal>\d{3})"
    r"|-(?<month>\d\d?)(?:-(?<day>\d\d?))?)?"
    r"(?:T(?:(?<hour>\d\d?)(?::(?<minute>\d\d?)(?::(?<second>\d\d?))?)?(?:[.,](?<fraction>\d++))?)?"
    r"(?:Z|(?<zoneHour>[+-]\d\d)(?::?(?<zoneMinute>\d\d))?)?)?\z"
)


def decode_lenient_envelope(payload: Column) -> Column:
    """Like ``decode_envelope``, for the lenient format. Well-formed payloads are parsed only once."""
    normalized = let(let(_normalize_tokens(payload), shallow), _pairs_as_object)
    envelope = F.coalesce(decode_envelope(payload), let(normalized, parse_envelope))

    def normalize_timestamps(tag: Column) -> Column:
        readings = F.transform(
            tag["readings"],
            lambda r: r.withField("ts", normalize_iso_timestamp(r["ts"])),
        )
        return tag.withField("readings", readings)

    return F.transform(envelope, normalize_timestamps)


def normalize_iso_timestamp(text: Column) -> Column:
    """Convert less common ISO-8601 forms to the strict format, leaving other text unchanged."""
    replacement = "|".join(f"${{{part}}}" for part in _TIME_PARTS)
    parts = F.split(F.regexp_replace(text, _ANY_ISO_TIME, replacement), r"\|")
    normalized = let(
        let(parts, _timestamp_from_parts), lambda ts: format_iso_timestamp(ts, 6)
    )
    return F.coalesce(
        F.when(~matches_timestamp_format(text) & text.rlike(_ANY_ISO_TIME), normalized),
        text,
    )


def _normalize_tokens(payload: Column) -> Column:
    def normalize_token(token: Column) -> Column:
        escaped = token
        for character, escape in (("\n", r"\n"), ("\r", r"\r"), ("\t", r"\t")):
            escaped = F.replace(escaped, F.lit(character), F.lit(escape))
        return (
            F.when(token.isin("=", "=>"), ":")
            .when(token == ";", ",")
            .when(token.rlike(rf"\A{_IGNORED}"), None)
            .when(token.rlike(r"(?i)\Anull\z"), "null")
            .when(token.rlike(rf"\A{_BARE_WORD}"), json_string(token))
            .otherwise(escaped)
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(payload, F.lit(_TOKEN), 0), normalize_token),
        " ",
    )


def _pairs_as_object(text: Column) -> Column:
    def is_pair(marked: Column) -> Column:
        name_type, readings_type = (
            marked_type(F.get(marked, index)) for index in (0, 1)
        )
        return (
            (F.size(marked) == 2) & (name_type == "string") & (readings_type == "array")
        )

    def format_member(pair: Column) -> Column:
        return F.concat(json_string(pair[0]), F.lit(":"), pair[1])

    members = F.array_join(F.transform(_nested_lists(text), format_member), ",")
    are_pairs = F.forall(_nested_lists(mark_strings(text)), is_pair)
    object_text = F.when(are_pairs, F.concat(F.lit("{"), members, F.lit("}")))
    return F.when(text.startswith("["), object_text).otherwise(text)


def _nested_lists(text: Column) -> Column:
    """Parse exactly one JSON array of arrays, with elements as strings; otherwise return null."""
    wrapped = object_entries(
        F.concat(F.lit("{lists:"), text, F.lit("}")), "array<array<string>>"
    )
    return let(
        wrapped,
        lambda entries: F.when(F.size(entries) == 1, F.get(entries, 0)["value"]),
    )


def _timestamp_from_parts(parts: Column) -> Column:
    fields = {
        name: F.nullif(parts[index], F.lit(""))
        for index, name in enumerate(_TIME_PARTS)
    }

    def pad_field(name: str, default: str) -> Column:
        return F.lpad(F.coalesce(fields[name], F.lit(default)), len(default), "0")

    year = fields["year"].cast("int")
    week = fields["week"].cast("int")
    week_one_anchor = F.make_date(year, F.lit(1), F.lit(4))
    day_offset = (
        (week - 1) * 7
        + pad_field("weekday", "1").cast("int")
        - 1
        - F.weekday(week_one_anchor)
    )
    week_date = F.date_add(week_one_anchor, day_offset)
    ordinal_date = F.date_add(
        F.make_date(year, F.lit(1), F.lit(1)), fields["ordinal"].cast("int") - 1
    )
    date = (
        F.when(
            week.isNotNull(),
            F.when(F.weekofyear(week_date) == week, week_date.cast("string")),
        )
        .when(
            fields["ordinal"].isNotNull(),
            F.when(F.year(ordinal_date) == year, ordinal_date.cast("string")),
        )
        .otherwise(
            F.concat_ws(
                "-", fields["year"], pad_field("month", "01"), pad_field("day", "01")
            )
        )
    )
    time = F.concat_ws(
        ":", *(pad_field(name, "00") for name in ("hour", "minute", "second"))
    )
    zone = F.concat_ws(":", pad_field("zoneHour", "+00"), pad_field("zoneMinute", "00"))
    base_ts = parse_time(F.concat(date, F.lit("T"), time, zone))

    unit = (
        F.when(fields["second"].isNotNull(), SECOND)
        .when(fields["minute"].isNotNull(), MINUTE)
        .otherwise(HOUR)
    )
    fraction = F.concat(F.lit("0."), fields["fraction"]).cast("decimal(17,16)")
    return F.timestamp_micros(
        F.unix_micros(base_ts) + F.zeroifnull(fraction * unit).cast("bigint")
    )
