"""Reusable DuckDB SQL fragments for building the jobs' queries.

Relation builders take and return a table name or subquery usable in a ``FROM`` clause. They share
no code with the Spark implementation: payloads are tokenized and normalized to standard JSON in
which string values are prefixed with ``s`` and numbers are encoded as strings prefixed with ``n``.
"""

from string import ascii_lowercase, ascii_uppercase

CLOCK_TEXT = "2024-02-01T00:00:00.000Z"
CLOCK = f"TIMESTAMPTZ '{CLOCK_TEXT}'"
HAS_BOTH_IDS = "(tag_id IS NOT NULL AND asset_id IS NOT NULL)"

_TOKEN_PATTERN = r"""(?s)"(?:[^"\\]|\\.)*"=?|''(?:[^''\\]|\\.)*''=?|/\*.*?\*/|//[^\r\n]*|[\w\pL$.+-]+|."""
_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_NUMBER_TEXT_PATTERN = r"[sn][+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?"
    r"(?:Z| UTC|([+-])(\d\d):([0-5]\d))?)?$"
)


def to_numeric(expr: str) -> str:
    """Return SQL that casts a double to DECIMAL(38, 9) via its shortest decimal representation."""
    return (
        f"CASE WHEN abs({expr}) < 1e-10 THEN 0"
        f" ELSE TRY_CAST({expr}::VARCHAR AS DECIMAL(38, 9)) END"
    )


def floor_timestamp(timestamp: str, minutes: int = 60) -> str:
    """Return SQL that rounds a timestamp down to the start of its UTC interval."""
    micros = f"epoch_us({timestamp})"
    interval_us = minutes * 60_000_000
    return f"make_timestamptz({micros} - ({micros} % {interval_us} + {interval_us}) % {interval_us})"


def utc_date(timestamp: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def normalize_name(name: str) -> str:
    """Return SQL that trims spaces from a name and uppercases its ASCII letters."""
    return f"translate(trim({name}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


def with_json_object(source: str, text_col: str, equals_sign: str = "!") -> str:
    """Add ``doc``: the text as normalized JSON if it is exactly one object, otherwise null."""
    return rf"""(
    WITH cut AS (
        SELECT *, flatten([
            CASE WHEN regexp_matches(t, '^(/[*/]|[ \t\r\n])') THEN []
                 WHEN regexp_matches(t, '["'']=$') THEN [t[:-2], '{equals_sign}']
                 ELSE [t] END
            FOR t IN regexp_extract_all({text_col}, '{_TOKEN_PATTERN}')]) AS tokens
        FROM {source}
    ), respelt AS (
        SELECT * EXCLUDE (tokens), array_to_string([
            CASE WHEN regexp_matches(p[1], '(?s)^["''].') THEN
                     if(p[2] = ':', '"', '"s') || array_to_string([
                         CASE c WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE c END
                         FOR c IN regexp_extract_all(p[1][2:-2], '(?s)\\.|"|[^\\"]+')], '') || '"'
                 WHEN p[2] = ':' AND regexp_full_match(p[1], '[\w\pL$+-]+') THEN '"' || p[1] || '"'
                 WHEN regexp_full_match(p[1], '{_NUMBER_PATTERN}') AND p[2] <> ':' THEN '"n' || p[1] || '"'
                 WHEN p[1] = ',' AND p[2] IN (']', '}}') THEN '!'
                 WHEN p[1] IN ('{{', '}}', '[', ']', ':', ',', 'true', 'false', 'null') THEN p[1]
                 ELSE '!' END
            FOR p IN list_zip(tokens, tokens[2:])], ' ') AS standard
        FROM cut
    )
    SELECT * EXCLUDE (standard),
           CASE WHEN standard[1] = '{{' AND json_valid(standard) THEN standard END::JSON AS doc
    FROM respelt)"""


def with_validation(source: str = "bus_messages") -> str:
    """Add ``doc``, ``tags``, ``lists`` of readings, ``defect`` (first error) and ``is_valid``."""
    q, v, ts = (last_field("r", name) for name in ("q", "v", "ts"))
    return rf"""(
    WITH listed AS (
        SELECT *, json_keys(doc) AS tags, json_extract(doc, '$.*') AS members,
               [json_extract(m, '$[*]') FOR m IN members] AS lists
        FROM {with_json_object(source, "payload")}
    )
    SELECT *, CASE
        WHEN doc IS NULL THEN 'bad_syntax'
        WHEN list_unique(tags) < len(tags) THEN 'repeated_tag'
        WHEN len([m FOR m IN members IF json_type(m) <> 'ARRAY']) > 0
          OR len([r FOR r IN flatten(lists) IF json_type(r) <> 'OBJECT']) > 0 THEN 'bad_shape'
        WHEN len([f FOR f IN [{{'q': {q}, 'v': {v}, 'ts': {ts}}} FOR r IN flatten(lists)]
                  IF (f.q IS NOT NULL AND {_parse_integer("f.q")} IS NULL)
                  OR (f.v IS NOT NULL AND {finite_number("f.v")} IS NULL)
                  OR regexp_matches(f.ts, '^s?[\[{{]')]) > 0 THEN 'bad_field'
        END AS defect, defect IS NULL AS is_valid
    FROM listed)"""


def exploded_readings(source: str = "bus_messages") -> str:
    """Explode valid payloads into one row per ``reading``, with its fields and parsed timestamp."""
    return with_parsed_timestamp(f"""(
    WITH per_tag AS (
        SELECT * EXCLUDE (payload, doc, tags, members, lists),
               unnest(tags) AS tag_name, unnest(lists) AS list
        FROM {with_validation(source)} WHERE is_valid
    ), per_reading AS (
        SELECT * EXCLUDE (list), unnest(list) AS reading,
               (generate_subscripts(list, 1) - 1)::INTEGER AS position
        FROM per_tag
    ), fields AS (
        SELECT *, {last_field("reading", "q")} AS q, {last_field("reading", "v")} AS v,
               {last_field("reading", "ts")} AS t
        FROM per_reading
    )
    SELECT * EXCLUDE (q, v, t), {_parse_integer("q")} AS quality, {finite_number("v")} AS value,
           if(t IN ('true', 'false'), t, t[2:]) AS ts
    FROM fields)""")


def with_parsed_timestamp(source: str) -> str:
    """Parse ``ts``, adding the timestamp as ``instant`` and its format category as ``form``."""
    return f"""(
    WITH cut AS (
        SELECT *, regexp_extract(ts, '{_TIMESTAMP_PATTERN}', ['date', 'time', 'fraction', 'sign', 'h', 'm']) AS p
        FROM {source}
    ), parts AS (
        SELECT * EXCLUDE (p),
               try_strptime(p.date || ' ' || coalesce(nullif(p.time, ''), '00:00:00'),
                            '%Y-%m-%d %H:%M:%S') AS wall,
               rpad(p.fraction, 6, '0')::BIGINT AS micros,
               if(p.sign = '-', -1, 1) * coalesce(TRY_CAST(p.h AS BIGINT) * 60
                                                  + TRY_CAST(p.m AS BIGINT), 0) AS east
        FROM cut
    )
    SELECT * EXCLUDE (wall, micros, east),
           CASE WHEN abs(east) <= 18 * 60 AND ts NOT LIKE '0000%'
                THEN make_timestamptz(epoch_us(wall) + micros - east * 60000000) END AS instant,
           CASE WHEN ts IS NULL THEN 'missing' WHEN instant IS NULL THEN 'invalid'
                WHEN ts[11] = ' ' OR ts LIKE '% UTC' THEN 'loose' ELSE 'strict' END AS form
    FROM parts)"""


def with_tag_attributes(source: str = "tag_cache") -> str:
    """Replace ``record`` with its parsed ``tag_id``, ``asset_id`` and ``alarm`` columns."""
    return f"""(
    WITH fields AS (
        SELECT * EXCLUDE (record, doc), {last_field("doc", "tid")} AS tid,
               {last_field("doc", "aid")} AS aid, {last_field("doc", "is_alarm")} AS flag
        FROM {with_json_object(source, "record", equals_sign=":")}
    )
    SELECT * EXCLUDE (tid, aid, flag), ({_parse_integer("tid")})::BIGINT AS tag_id,
           ({_parse_integer("aid")})::BIGINT AS asset_id,
           coalesce(lower(flag) IN ('true', 'strue'), false) AS alarm
    FROM fields)"""


def routed_readings(source: str = "bus_messages", cache: str = "tag_cache") -> str:
    """Enrich ``exploded_readings`` with IDs, the decimal ``amount`` and a rejection ``reason``."""
    return f"""(
    SELECT r.*, tag_id, asset_id, coalesce(alarm, false) AS alarm, {to_numeric("value")} AS amount,
           CASE WHEN NOT {HAS_BOTH_IDS} THEN 'Not Found in cache'
                WHEN form <> 'strict' THEN 'Invalid timestamp' || coalesce(': ' || ts, '')
                ELSE '' END AS reason
    FROM {exploded_readings(source)} r LEFT JOIN {with_tag_attributes(cache)} USING (tag_name))"""


def last_field(doc: str, key: str) -> str:
    """Return SQL that extracts a JSON field as text, using the last value for duplicate keys."""
    reverse_index = f"list_position(list_reverse(json_keys({doc})), '{key}')"
    return f"json_extract_string({doc}, '$.*')[-{reverse_index}]"


def finite_number(expr: str) -> str:
    """Return SQL that parses a type-prefixed number or string as a finite double, or null."""
    number = f"TRY_CAST({expr}[2:] AS DOUBLE)"
    is_number = f"regexp_full_match({expr}, '{_NUMBER_TEXT_PATTERN}')"
    return f"CASE WHEN {is_number} AND isfinite({number}) THEN {number} END"


def _parse_integer(expr: str) -> str:
    number = finite_number(expr)
    return (
        f"CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS INTEGER) END"
    )


NEW_FACTS = f"(FROM {routed_readings()} WHERE reason = '')"
