"""Tests for timestamp handling, numeric conversion and schema documents."""

import json
import math
import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tagmill.functions.calendar import (
    HOUR,
    timestamp_literal,
    format_iso_timestamp,
    period_start,
)
from tagmill.functions.numbers import double_to_numeric
from tagmill.operators.payloads import check_timestamps
from tagmill.operators.projection import conform_to_schema
from tagmill.sources.schema_documents import SchemaError, parse_schema
from tests.builders import at, create_df, create_text_df
from tests.compare import assert_same_rows, rows_of

VALID_TIMESTAMPS = {
    "2024-01-30": ("strict", at(30)),
    "2024-01-30T08:00:00": ("strict", at(30, 8)),
    "2024-01-30T08:00:00.123456789Z": ("strict", at(30, 8, 123456)),
    "2024-01-30T08:00:00.5+05:30": ("strict", at(30, 2.5, 500000)),
    "2024-01-30T00:00:00-18:00": ("strict", at(30, 18)),
    "0001-01-01": ("strict", datetime(1, 1, 1, tzinfo=UTC)),
    "1582-10-10": ("strict", datetime(1582, 10, 10, tzinfo=UTC)),
    "2024-01-30 08:00:00": ("loose", at(30, 8)),
    "2024-01-30T08:00:00 UTC": ("loose", at(30, 8)),
    "2024-01-30 08:00:00.25+01:00": ("loose", at(30, 7, 250000)),
    None: ("missing", None),
}
INVALID_TIMESTAMPS = [
    "",
    "now",
    "2024",
    "T10:00:00",
    "2024-01-30Z",
    "2024-01-30 UTC",
    "2024-01-30T08:00",
    "2024-01-30t08:00:00z",
    " 2024-01-30",
    "2024-01-30\n",
    "2023-02-29",
    "0000-01-01",
    "２０２４-01-30",
    "2024-01-30T24:00:00Z",
    "2024-01-30T23:59:60Z",
    "2024-01-30T08:00:00.Z",
    "2024-01-30T08:00:00.1234567890Z",
    "2024-01-30T08:00:00+0530",
    "2024-01-30T08:00:00+05:60",
    "2024-01-30T08:00:00+18:01",
]


def build_schema_json(**field_types: str) -> str:
    return json.dumps(
        {
            "fields": [
                {"name": name, "type": data_type}
                for name, data_type in field_types.items()
            ]
        }
    )


def test_timestamp_strings_are_classified_and_parsed(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS, ("invalid", None))
    checked_df = check_timestamps(create_text_df(spark, "ts", expected))
    assert {
        ts: (ts_format, parsed) for ts, parsed, ts_format in rows_of(checked_df)
    } == expected


def test_pre_epoch_timestamps_round_down(spark):
    timestamp = timestamp_literal(
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    )
    result_df = spark.range(1).select(
        period_start(timestamp, HOUR), format_iso_timestamp(timestamp, 3)
    )
    assert rows_of(result_df) == [
        (datetime(1969, 12, 31, 23, tzinfo=UTC), "1969-12-31T23:59:59.999Z")
    ]


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="time zone"):
        timestamp_literal(datetime(2024, 1, 30))


def test_double_to_numeric_uses_shortest_decimal_representation(spark):
    rng = random.Random(0)
    doubles = [
        0.0,
        5e-10,
        -5e-10,
        4.9e-10,
        1.0000000015,
        2e23,
        2.0**53,
        9.9e28,
        1e29,
        5e-324,
    ]
    doubles += [
        float(f"{rng.uniform(-10, 10):.{rng.randint(0, 17)}f}e{rng.randint(-12, 30)}")
        for _ in range(20_000)
    ]

    def to_expected_decimal(value: float) -> Decimal | None:
        if not abs(value) < 1e29:
            return None
        return Decimal(repr(value)).quantize(
            Decimal("1e-9"), ROUND_HALF_UP, Context(prec=38)
        )

    doubles_df = create_df(
        spark, "v double", [(v,) for v in [*doubles, math.nan, math.inf]]
    )
    converted = rows_of(doubles_df.withColumn("stored", double_to_numeric(F.col("v"))))
    assert [
        (v, actual) for v, actual in converted if actual != to_expected_decimal(v)
    ] == []


def test_columns_map_to_schema_by_position(spark):
    schema = parse_schema(
        build_schema_json(d="STRING", c="NUMERIC", b="BOOL", a="TIMESTAMP")
    )
    rows = [(at(30), "1.5", "true", "2024-01-30 08:00:00"), (None, "x", "maybe", "now")]
    source_df = create_df(spark, "a timestamp, b string, c string, d string", rows)
    conformed_df = conform_to_schema(source_df, schema)
    assert conformed_df.schema.simpleString() == schema.simpleString()
    expected_first_row = (
        "2024-01-30T00:00:00.000000Z",
        Decimal("1.5"),
        True,
        at(30, 8),
    )
    assert_same_rows(conformed_df, [expected_first_row, (None,) * 4])


def test_unknown_descriptor_keys_are_ignored():
    (field,) = parse_schema(
        '{"fields": [{"name": "a", "type": "BOOL", "mdoe": "REQUIRED"}]}'
    )
    assert field.nullable


@pytest.mark.parametrize(
    "text",
    [
        "",
        "[]",
        '{"fields": [1]}',
        build_schema_json(),
        build_schema_json(a="DATE"),
        build_schema_json(a="BOOL", A="BOOL"),
    ],
)
def test_invalid_schema_document_is_rejected(text):
    with pytest.raises(SchemaError):
        parse_schema(text)


def test_column_count_mismatch_is_rejected(spark):
    with pytest.raises(SchemaError):
        conform_to_schema(
            spark.range(1), parse_schema(build_schema_json(a="NUMERIC", b="NUMERIC"))
        )


def test_null_in_required_field_is_rejected(spark):
    schema = parse_schema(
        '{"fields": [{"name": "n", "type": "NUMERIC", "mode": "REQUIRED"}]}'
    )
    with pytest.raises(SparkRuntimeException, match="required field n"):
        conform_to_schema(create_text_df(spark, "text", ["1", "x"]), schema).collect()
