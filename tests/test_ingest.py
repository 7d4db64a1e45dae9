"""Test ingest job startup, crash recovery, restarts, backfills and customisation."""

import json
import shutil
from datetime import UTC, datetime
from importlib import resources
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from tagmill.operators.user_transform import transforming_decoder
from tagmill.plans import ingestion, ingestion_sql
from tagmill.sources.datasets import ARCHIVE_FILES, BUS_MESSAGES, TAG_CACHE
from tagmill.sources.schema_documents import SchemaError
from tagmill.sources.sinks import ParquetFolder
from tagmill.sources.topics import read_payloads
from tagmill.sources.warehouse import TABLE_NAMES, Warehouse, output_schema
from tagmill.streaming.ingest import ingest, ingest_into
from tests import odd_rows
from tests.builders import SIMULATED_CRASH_MESSAGE, at, read_rows, write_dataset
from tests.compare import assert_matches_sql, assert_same_rows, rows_of

VALID_PAYLOAD = '{"A":[{"q":192,"v":1,"ts":"2024-01-30"}]}'
# Synthetic corrupt files.
EDGE_CASE_FILES = [
    b"",
    b"\xef\xbb\xbf",
    b"\xef\xbb\xbf"
    + VALID_PAYLOAD.encode()
    + b"\r\n\r\n"
    + VALID_PAYLOAD.encode()
    + b"\r \n\xef\xbb\xbf{}\r",
    b'{"caf\xe9":[{}]}\n{"\xed\xa0\x80 \xc0\xaf \xf0\x9f\x98 \xf4\x90\x80\x80":[{}]}\n\0\n\xe2\x82',
    b'{"A":\n[]}',
]


def write_bus_messages(input_dir, payloads) -> None:
    rows = [
        (message_id, at(30), None, payload, None)
        for message_id, payload in enumerate(payloads)
    ]
    write_dataset(input_dir, BUS_MESSAGES, rows)


@pytest.fixture
def cache(spark, odd_dir):
    return TAG_CACHE.read(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def schemas(tmp_path):
    return shutil.copytree(
        resources.files("tagmill.sources") / "schemas", tmp_path / "schemas"
    )


def test_second_stream_appends_to_same_tables(spark, cache, warehouse, tmp_path):
    write_bus_messages(tmp_path, [VALID_PAYLOAD])
    for checkpoint_name in ("first", "second"):
        source_df = BUS_MESSAGES.stream(spark, str(tmp_path))
        ingest(
            source_df, cache, warehouse, f"{tmp_path}/{checkpoint_name}"
        ).awaitTermination()
    assert warehouse.read().count() == 2


def test_restart_reloads_cache_for_new_messages_only(spark, tmp_path):
    for tag in ("B", "A"):
        write_dataset(tmp_path, TAG_CACHE, [(tag, "{tid:1,aid:1}")])
        write_bus_messages(tmp_path, [VALID_PAYLOAD])
        stored_df = ingestion.ingest_stream(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(
        stored_df.select("destination"), [("error_cache",), ("fact_main",)]
    )


def test_appends_to_external_targets_exactly_once(spark, cache, tmp_path, monkeypatch):
    targets = {
        "fact_main": "their_facts",
        "error_cache": f"{tmp_path}/e",
        "invalid_schema": "dead",
    }
    existing_df = (
        spark.range(1)
        .selectExpr("'OLD' tag_name")
        .to(output_schema(spark, "fact_main"))
    )
    existing_df.write.saveAsTable("their_facts")

    def ingest_and_count() -> list[int]:
        source_df = BUS_MESSAGES.stream(spark, str(tmp_path))
        ingest_into(
            source_df, cache, targets, f"{tmp_path}/progress"
        ).awaitTermination()
        errors_df = spark.read.parquet(targets["error_cache"])
        return [
            df.count()
            for df in (spark.table("their_facts"), errors_df, spark.table("dead"))
        ]

    write_bus_messages(tmp_path, [VALID_PAYLOAD])
    assert ingest_and_count() == [2, 0, 0]
    write_bus_messages(tmp_path, [VALID_PAYLOAD, '{"NEW":[{}]}', "{"])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=SIMULATED_CRASH_MESSAGE
    ):
        patch.setattr(
            ParquetFolder,
            "append",
            mock.Mock(side_effect=ConnectionError(SIMULATED_CRASH_MESSAGE)),
        )
        ingest_and_count()
    assert ingest_and_count() == ingest_and_count() == [3, 1, 1]


def test_rejects_schema_mismatch_before_creating_targets(
    spark, cache, odd_dir, tmp_path
):
    targets = {name: f"{tmp_path}/{name}" for name in TABLE_NAMES}
    spark.range(1).write.parquet(targets["invalid_schema"])
    with pytest.raises(SchemaError, match="invalid_schema"):
        ingest_into(
            BUS_MESSAGES.stream(spark, odd_dir), cache, targets, f"{tmp_path}/progress"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["invalid_schema"]


def test_running_stream_ingests_new_files_with_processing_time(
    spark, cache, warehouse, tmp_path
):
    start_time = datetime.now(UTC)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    source_df = read_payloads(spark, str(input_dir), "text")
    query = ingest(
        source_df, cache, warehouse, f"{tmp_path}/progress", interval="100 milliseconds"
    )
    try:
        for name in ("first", "second"):
            (tmp_path / name).write_text(VALID_PAYLOAD)
            (input_dir / name).hardlink_to(tmp_path / name)
            query.processAllAvailable()
    finally:
        query.stop()
    (first_time,), (second_time,) = sorted(
        rows_of(warehouse.read().select("created_timestamp"))
    )
    assert start_time < first_time < second_time < datetime.now(UTC)


def test_schema_documents_define_output_column_names(spark, odd_dir, schemas, tmp_path):
    path = schemas / "fact_main.json"
    path.write_text(path.read_text().replace("payload_timestamp", "measured_at"))
    stored_df = ingestion.ingest_stream(spark, odd_dir, schemas=str(schemas))
    facts_df = stored_df.filter("destination = 'fact_main'")
    assert facts_df.filter("measured_at IS NOT NULL").count() == facts_df.count() > 0


def test_rejects_invalid_schema_before_creating_tables(
    spark, odd_dir, schemas, tmp_path
):
    incomplete_schema = {"fields": [{"name": "payload", "type": "STRING"}]}
    (schemas / "invalid_schema.json").write_text(json.dumps(incomplete_schema))
    with pytest.raises(SchemaError):
        ingestion.ingest_stream(spark, odd_dir, f"{tmp_path}/out", schemas=str(schemas))
    assert not (tmp_path / "out").exists()


def test_archived_lines_are_ingested_like_messages(spark, data_dir, tmp_path):
    contents = [
        row["content"] for row in read_rows(data_dir, ARCHIVE_FILES)
    ] + EDGE_CASE_FILES * 2
    write_dataset(
        tmp_path, ARCHIVE_FILES, [(n, "_same", raw) for n, raw in enumerate(contents)]
    )
    write_dataset(
        tmp_path, TAG_CACHE, [row.values() for row in read_rows(data_dir, TAG_CACHE)]
    )
    lines = (
        line
        for raw in contents
        for line in raw.removeprefix(b"\xef\xbb\xbf").splitlines()
    )
    write_bus_messages(
        tmp_path, [line.decode("utf-8", "replace") for line in lines if line]
    )

    stored_df = ingestion.ingest_archive_files(spark, str(tmp_path))
    assert_matches_sql(stored_df, ingestion_sql.UNIONED_TABLES, str(tmp_path))


def test_transform_repairs_payloads_and_quarantines_failures(spark, tmp_path):
    # Synthetic framed and malformed payloads.
    framed = [
        VALID_PAYLOAD,
        f"{VALID_PAYLOAD} crc=1f",
        f"{VALID_PAYLOAD}\0\0",
        json.dumps(VALID_PAYLOAD),
    ]
    write_bus_messages(tmp_path, [*framed, "PING", "{ crc=1f", None])
    write_dataset(tmp_path, TAG_CACHE, odd_rows.TAG_CACHE)
    stored_df = ingestion.ingest_with_user_transform(spark, str(tmp_path))
    assert_same_rows(
        stored_df.select("destination", "payload", "reason"),
        [
            *[("fact_main", None, None)] * len(framed),
            (
                "invalid_schema",
                "PING",
                "Transform failed: ValueError: no JSON object in the frame",
            ),
            ("invalid_schema", "{ crc=1f", "error"),
            ("invalid_schema", None, "error"),
        ],
    )


def test_transform_must_return_string(spark, tmp_path):
    (tmp_path / "site.py").write_text(
        "def measure(payload):\n    return len(payload)\n"
    )
    write_bus_messages(tmp_path, [VALID_PAYLOAD])
    decode = transforming_decoder(spark, f"{tmp_path}/site.py", "measure")
    decoded_df = decode(BUS_MESSAGES.read(spark, str(tmp_path))).select(
        "envelope", "rejection"
    )
    assert rows_of(decoded_df) == [
        (None, "Transform failed: TypeError: returned int, not text")
    ]


def test_missing_transform_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        transforming_decoder(spark, f"{tmp_path}/site.py", "clean")
    (tmp_path / "site.py").write_text("clean = None\n")
    with pytest.raises(ValueError, match="no function 'clean'"):
        transforming_decoder(spark, f"{tmp_path}/site.py", "clean")
