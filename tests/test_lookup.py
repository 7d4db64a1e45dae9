"""Test loading the tag dimension and using it to enrich and route readings."""

import pytest

from tagmill.operators.dimension import DuplicateTagError, load_tag_dimension
from tagmill.operators.routing import (
    NOT_FOUND,
    enrich_readings,
    route_messages,
    route_readings,
    split_readings,
)
from tagmill.sources.datasets import TAG_CACHE
from tests import odd_rows
from tests.builders import at, create_df, create_text_df
from tests.compare import assert_same_rows

EMPTY_RECORD = (None, None, False)
# The malformed records are synthetic.
RECORDS = {
    '{"tid":1,"aid":2,"is_alarm":true}': (1, 2, True),
    '{"tid"=1,\'aid\'=-2,"is_alarm"=true}': (1, -2, True),
    '{tid:"1",aid:2.0,is_alarm:"tRuE"} // checked': (1, 2, True),
    '{"tid":1.5,"aid":2,"is_alarm":1}': (None, 2, False),
    '{"tid":1,"aid":2147483648,"is_alarm":null}': (1, None, False),
    '{"tid":9,"tid":1,"AID":2,"old":{"aid":3}}': (1, None, False),
    r'{"tid":1,"note":"\"aid\"=0 cleared; ","aid":2}': (1, 2, False),
    '{"tid":1.0000000000000000001,"aid":2.00000000000000000000}': (None, 2, False),
    '{"tid":1,"' + "long" * 20_000 + '":0,"aid":2}': (1, 2, False),
    '{"tid":1,"deep":' + "[" * 2000 + "]" * 2000 + ',"aid":2}': (1, 2, False),
    '{"tid":1,"deep":' + "[" * 2000 + "," + "]" * 2000 + ',"aid":2}': EMPTY_RECORD,
    '{tid=1,"aid":2}': EMPTY_RECORD,
    '{"tid":1,"aid":2': EMPTY_RECORD,
    '{"tid":1,"aid":2} x': EMPTY_RECORD,
    "[]": EMPTY_RECORD,
    "": EMPTY_RECORD,
    None: EMPTY_RECORD,
}


@pytest.fixture
def dimension(spark):
    return load_tag_dimension(create_df(spark, TAG_CACHE.schema, odd_rows.TAG_CACHE))


def test_decodes_cache_records(spark):
    cache_df = create_df(
        spark, TAG_CACHE.schema, [(repr(record), record) for record in RECORDS]
    )
    expected = [(repr(record), *decoded) for record, decoded in RECORDS.items()]
    assert_same_rows(load_tag_dimension(cache_df), expected)


def test_alarm_field_is_configurable(spark):
    cache_df = create_df(
        spark, TAG_CACHE.schema, [("A", "{is_alarm:true}"), ("B", "{watched:true}")]
    )
    flags_df = load_tag_dimension(cache_df, alarm_field="watched").select(
        "tag_name", "alarm"
    )
    assert_same_rows(flags_df, [("A", False), ("B", True)])


def test_rejects_duplicate_tag_names(spark):
    with pytest.raises(DuplicateTagError, match="'A'"):
        load_tag_dimension(
            create_df(spark, TAG_CACHE.schema, [("A", "{}"), ("a", "{}"), ("A", "{}")])
        )


def test_lookup_neither_drops_nor_duplicates_readings(spark, dimension):
    readings_df = create_text_df(spark, "tag_name", ["A", "A", "a", "A ", "NO_ASSET"])
    matched_df, unmatched_df = split_readings(
        route_readings(enrich_readings(readings_df, dimension))
    )
    assert_same_rows(matched_df, [("A", 1, 10, True, "")] * 2)
    lookup_misses = [
        ("a", *EMPTY_RECORD),
        ("A ", *EMPTY_RECORD),
        ("NO_ASSET", 5, None, True),
    ]
    assert_same_rows(unmatched_df, [(*row, NOT_FOUND) for row in lookup_misses])


def test_routes_each_reading_in_message_independently(spark, dimension):
    readings = '[{"ts":"2024-01-30"},{"ts":"2024-01-30 08:00:00"},{}]'
    messages_df = create_text_df(
        spark, "payload", [f'{{"A":{readings},"NEW":{readings}}}', "{}", "{"]
    )
    routed_df = route_messages(messages_df, dimension)
    assert_same_rows(
        routed_df.select(
            "destination", "tag_name", "reason", "payload_timestamp", "payload"
        ),
        [
            ("fact_main", "A", "", at(30), None),
            ("error_cache", "A", "Invalid timestamp: 2024-01-30 08:00:00", None, None),
            ("error_cache", "A", "Invalid timestamp", None, None),
            ("error_cache", "NEW", NOT_FOUND, at(30), None),
            ("error_cache", "NEW", NOT_FOUND, at(30, 8), None),
            ("error_cache", "NEW", NOT_FOUND, None, None),
            ("invalid_schema", None, "error", None, "{"),
        ],
    )
