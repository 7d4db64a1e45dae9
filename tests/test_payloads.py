"""Tests for validating, decoding and exploding payloads."""

import json
import random

from pyspark.sql import functions as F

from tagmill.functions.compact import is_compact
from tagmill.functions.envelope import (
    decode_envelope,
    field_types,
    is_well_formed,
    parse_envelope,
    payload_rejection_reason,
)
from tagmill.operators.payloads import (
    explode_all_messages,
    explode_readings,
    parse_payloads,
    split_payloads,
)
from tests.builders import create_text_df
from tests.compare import assert_same_rows, rows_of
from tests.payload_cases import INVALID_PAYLOADS, VALID_PAYLOADS

# Maximum field name length, in characters, accepted by Spark's JSON parser.
PARSER_NAME_LIMIT = 50_000


def test_splits_valid_and_invalid_payloads(spark):
    valid_df, invalid_df = split_payloads(
        create_text_df(spark, "payload", [*VALID_PAYLOADS, *INVALID_PAYLOADS])
    )
    assert_same_rows(valid_df, [(payload,) for payload in VALID_PAYLOADS])
    assert_same_rows(invalid_df, [(payload,) for payload in INVALID_PAYLOADS])


def test_envelopes_are_typed_and_ordered_by_code_point(spark):
    parsed_df = parse_payloads(
        create_text_df(spark, "payload", [*VALID_PAYLOADS, *INVALID_PAYLOADS])
    )
    expected = [
        (payload, len(tags), sum(map(len, tags.values())), sorted(tags.items()))
        for payload, tags in VALID_PAYLOADS.items()
    ]
    assert_same_rows(
        parsed_df.select("payload", "tag_count", "reading_count", "envelope"), expected
    )


def test_reports_rejection_reason_for_each_invalid_payload(spark):
    messages_df = create_text_df(spark, "payload", [*VALID_PAYLOADS, *INVALID_PAYLOADS])
    reasons_df = messages_df.withColumn(
        "cause", payload_rejection_reason(F.col("payload"))
    )
    assert dict(rows_of(reasons_df)) == INVALID_PAYLOADS | dict.fromkeys(VALID_PAYLOADS)


def test_explode_all_messages_keeps_messages_without_readings(spark):
    messages_df = create_text_df(
        spark, "payload", ["{}", '{"A":[]}', "{", '{"A":[],"B":[{},{}]}']
    )
    exploded_df = explode_all_messages(messages_df).select(
        "is_valid", "tag_name", "position"
    )
    empty_row = (True, None, None)
    invalid_row = (False, None, None)
    assert_same_rows(
        exploded_df, [empty_row, empty_row, invalid_row, (True, "B", 0), (True, "B", 1)]
    )


def test_field_types_distinguish_numeric_strings_from_numbers(spark):
    payloads = [
        '{"A":[{"q":"7","v":1,"a":2,"a":true,"b":null,"ts":"null"}]}',
        "{A: [{q: '7', v: 1, a: 2, /* again */ a: true, b: null, 'ts': 'null'}]}",
    ]
    fields_df = create_text_df(spark, "payload", payloads).select(
        F.inline(field_types(F.col("payload")))
    )
    expected = {
        "q": "string",
        "v": "number",
        "a": "boolean",
        "b": "null",
        "ts": "string",
    }
    assert_same_rows(fields_df, list(expected.items()) * 2)


def test_large_payloads_are_not_truncated(spark):
    readings = [{"q": i % 200, "v": i / 8, "ts": "t"} for i in range(20_000)]
    many_tags = {f"tag {i}": readings[:1] for i in range(5_000)}
    long_strings = {"é\\" * (PARSER_NAME_LIMIT // 2): [{"ts": "x" * 1_000_000}]}
    payloads = [
        json.dumps(envelope, separators=separators)
        for envelope in ({"A": readings}, many_tags, long_strings)
        for separators in ((",", ":"), (" , ", " : "))
    ]
    readings_df = explode_readings(create_text_df(spark, "payload", payloads))
    max_lengths = (F.max(F.length(name)) for name in ("tag_name", "ts"))
    stats_df = readings_df.agg(F.count("*"), F.max("value"), *max_lengths)
    assert rows_of(stats_df) == [(2 * 25_001, 19_999 / 8, PARSER_NAME_LIMIT, 1_000_000)]


def test_validity_is_independent_of_token_length_and_nesting_depth(spark):
    long_name = "x" * 2 * PARSER_NAME_LIMIT
    nested_json = '[{"a":' * 3000 + "1" + "}]" * 3000
    empty_reading = (None, None, None)
    quality_only = (1, None, None)
    envelopes = {
        f'{{"{long_name}":[{{"q":1}}]}}': {long_name: [quality_only]},
        f"{{{long_name}:[{{}}],'{long_name}\\n':[]}}": {
            long_name: [empty_reading],
            f"{long_name}\n": [],
        },
        f'{{"A":[{{"{long_name}":2,"q":1}}]}}': {"A": [quality_only]},
        f'{{"A":[{{"q":1.{"0" * 1200},"v":0.5{"0" * 1200}}}]}}': {
            "A": [(1, 0.5, None)]
        },
        f'{{"A":[{{"v":0.5{"0" * 1200}}}]}}': {"A": [(None, 0.5, None)]},
        f'{{"A":[{{"deep":{nested_json},"q":1}}]}}': {"A": [quality_only]},
        f'{{"{long_name}x":[],"{long_name}\\u0078":[]}}': None,
        f'{{"A":[{{"{long_name}\\z":1}}]}}': None,
        f'{{"A":[{{"deep":{nested_json.replace("1", "1,")}}}]}}': None,
    }
    cases = [
        (text.replace(":", separator), envelopes[text])
        for text in envelopes
        for separator in (":", ": ")
    ]
    payload = F.col("payload")
    results_df = create_text_df(spark, "payload", dict(cases)).select(
        is_well_formed(payload),
        payload_rejection_reason(payload).isNull(),
        decode_envelope(payload),
    )
    expected = [
        (bool(tags), bool(tags), tags and list(tags.items())) for _, tags in cases
    ]
    assert rows_of(results_df) == rows_of(expected)

    messages_df = create_text_df(
        spark, "payload", [f'{{"A": [{{"{long_name}":2,"deep":{nested_json}}}]}}']
    )
    fields_df = messages_df.select(F.inline(field_types(payload)))
    assert_same_rows(fields_df, [(long_name, "number"), ("deep", "array")])


def test_quality_literal_must_be_an_exact_integer(spark):
    valid_literals = {"7.00000000000000000000": 7, "70e-1": 7, "0.07e2": 7, "0e-400": 0}
    valid_literals["-2147483648"] = -(2**31)
    invalid_literals = [
        "7.0000000000000000001",
        "6.99999999999999999999",
        "1e-400",
        "71e-1",
        "2147483648",
    ]
    qualities = valid_literals | dict.fromkeys(invalid_literals)
    qualities |= {f'"{literal}"': value for literal, value in qualities.items()}
    payloads = {
        f"{{A:[{{q:{literal}}}]}}": value for literal, value in qualities.items()
    }
    quality = decode_envelope(F.col("payload"))[0]["readings"][0]["q"]
    assert (
        dict(
            rows_of(
                create_text_df(spark, "payload", payloads).select("payload", quality)
            )
        )
        == payloads
    )


def test_compact_fast_path_matches_full_parser(spark):
    rng = random.Random(0)
    seed_payloads = [
        '{"A":[{"q":1,"v":2.5,"ts":"t"}]}',
        '{"A":[{"q":"1"}, {"v":"-2e1","q":0}],"B":[{"ts":"t","x":true}]}',
        r'{"\"a":[{"ts":"q","y":"v"}],"B":[{"v":10},{"z":null}]}',
    ]
    fragments = [
        *"{}[]\",:\\ 0-.eqvAB'\n",
        '"q"',
        '"q":',
        '"ts":"',
        "],",
        "},",
        "ts",
        "",
    ]

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text))
            text = (
                text[:start] + rng.choice(fragments) + text[start + rng.randint(0, 2) :]
            )
        return text

    messages_df = create_text_df(
        spark, "payload", {mutate(rng.choice(seed_payloads)) for _ in range(40_000)}
    )
    payload = F.col("payload")
    results_df = messages_df.select(
        payload,
        is_compact(payload),
        is_well_formed(payload),
        decode_envelope(payload),
        parse_envelope(payload),
    )
    fast_path_rows = [row for row in rows_of(results_df) if row[1]]
    assert len(fast_path_rows) > 500
    for text, _, is_valid, decoded, parsed in fast_path_rows:
        assert (is_valid, decoded) == (parsed is not None, parsed), text
