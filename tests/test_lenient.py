"""Test lenient parsing of the wire format used by legacy gateways."""

from collections import Counter

from pyspark.sql import functions as F

from tagmill.functions.lenient import normalize_iso_timestamp
from tagmill.operators.payloads import decode_lenient_payloads
from tagmill.plans import ingestion, ingestion_sql
from tagmill.sources.datasets import LEGACY_MESSAGES
from tests.builders import read_rows, create_text_df
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.payload_cases import INVALID_PAYLOADS, VALID_PAYLOADS

ONE_READING = {"A": [(1, 2.5, "soon")]}
LENIENT_SYNTAX_CASES = {
    '{"A"=[{"q"=1,"v"=>2.5,"ts"="soon"}]}': ONE_READING,
    "{A:[{q:1;v:2.5;ts:soon}]} # sent twice": ONE_READING,
    '[["A",[{"q":1,"v":2.5,"ts":"soon"}]]]': ONE_READING,
    "{SITE.PMP-7=[{q:NULL}];B=[]}": {"SITE.PMP-7": [(None, None, None)], "B": []},
    '{"a=b;c#d"=[{"ts":"two\nlines"}]}': {"a=b;c#d": [(None, None, "two\nlines")]},
    "[]": {},
    "\ufeff{}": {},
}
# Synthetic corrupt payloads.
UNRECOVERABLE_PAYLOADS = [
    "{A=[{v=NaN}]}",
    "{A=[{q=high}]}",
    "{A=[];A=[]}",
    '[["A",[]],["A",[]]]',
    '[["A"]]',
    '[["A","[]"]]',
    "{A=[]} B",
]

UNCOMMON_TIMESTAMPS = {
    "2022-W06-4": "2022-02-10T00:00:00.000000Z",
    "2020-W53-7T10:00Z": "2021-01-03T10:00:00.000000Z",
    "2024-366": "2024-12-31T00:00:00.000000Z",
    "2024": "2024-01-01T00:00:00.000000Z",
    "2024-2-3T4": "2024-02-03T04:00:00.000000Z",
    "2024-01-30T08.5": "2024-01-30T08:30:00.000000Z",
    "2024-01-30T08:00:00,25+0530": "2024-01-30T02:30:00.250000Z",
    "2024-01-30T23:00:00-02": "2024-01-31T01:00:00.000000Z",
}
OTHER_TIMESTAMPS = [
    "2024-01-30T08:00:00Z",
    "2023-366",
    "2022-W53-1",
    "2024-13",
    "now",
    "",
    None,
]


def test_decodes_lenient_and_standard_syntax(spark):
    expected = LENIENT_SYNTAX_CASES | VALID_PAYLOADS
    decoded_df = decode_lenient_payloads(create_text_df(spark, "payload", expected))
    assert_same_rows(
        decoded_df, [(text, list(tags.items())) for text, tags in expected.items()]
    )


def test_lenient_decoding_rejects_invalid_content(spark):
    invalid_content = [
        text
        for text, cause in INVALID_PAYLOADS.items()
        if cause not in ("not_object", "bad_syntax")
    ]
    decoded_df = decode_lenient_payloads(
        create_text_df(spark, "payload", UNRECOVERABLE_PAYLOADS + invalid_content)
    )
    assert rows_of(decoded_df.filter(F.col("envelope").isNotNull())) == []


def test_normalizes_only_valid_timestamps_in_uncommon_formats(spark):
    timestamps_df = create_text_df(
        spark, "ts", [*UNCOMMON_TIMESTAMPS, *OTHER_TIMESTAMPS]
    )
    normalized = dict(
        rows_of(
            timestamps_df.withColumn("strict", normalize_iso_timestamp(F.col("ts")))
        )
    )
    assert normalized == UNCOMMON_TIMESTAMPS | {text: text for text in OTHER_TIMESTAMPS}


def test_lenient_ingestion_adds_facts_without_dropping_any(spark, data_dir):
    standard = Counter(rows_of(run_sql(ingestion_sql.UNIONED_TABLES, data_dir)))
    lenient = Counter(rows_of(ingestion.ingest_lenient_payloads(spark, data_dir)))
    added_to, removed_from = (
        {row[0] for row in rows} for rows in (lenient - standard, standard - lenient)
    )
    assert "fact_main" in added_to - removed_from
    assert "invalid_schema" in removed_from - added_to


def test_accepts_most_legacy_messages(spark, data_dir):
    stored_rows = Counter(rows_of(ingestion.ingest_legacy_messages(spark, data_dir)))
    standard_result = run_sql(
        f"FROM {ingestion_sql.warehouse_rows('legacy_messages')}", data_dir
    )
    assert "fact_main" not in {
        row[0] for row in Counter(rows_of(standard_result)) - stored_rows
    }
    row_counts = Counter(row[0] for row in stored_rows.elements())
    message_count = len(read_rows(data_dir, LEGACY_MESSAGES))
    assert (
        row_counts["invalid_schema"] < 0.15 * message_count
        and row_counts["fact_main"] > 0.6 * message_count
    )
