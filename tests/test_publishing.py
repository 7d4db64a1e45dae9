"""Tests for encoding readings as messages, using Python's JSON parser to verify the payloads."""

import json
import math
from datetime import datetime

from tagmill.operators.payloads import explode_readings, split_payloads
from tagmill.plans import publishing
from tagmill.sources.datasets import (
    BUS_MESSAGES,
    FACT_HISTORY,
    OUTBOX_READINGS,
    TAG_CACHE,
)
from tagmill.sources.topics import MESSAGE_SCHEMA, Topic, read_payloads
from tagmill.streaming import publish
from tests.builders import create_df, group_by_key, read_rows, write_dataset
from tests.compare import rows_of


def read_publishable_batches(data_dir: str) -> dict[int, list[dict]]:
    rows = sorted(
        read_rows(data_dir, OUTBOX_READINGS), key=lambda row: row["reading_id"]
    )
    publishable = (
        row
        for row in rows
        if row["tag_name"] is not None and math.isfinite(row["v"] or 0)
    )
    return group_by_key((row["batch_id"], row) for row in publishable)


def build_envelope(rows: list[dict]) -> dict[str, list[dict]]:
    return group_by_key(
        (
            row["tag_name"],
            {name: row[name] for name in ("q", "v", "ts") if row[name] is not None},
        )
        for row in rows
    )


def test_batches_round_trip_through_encoding(spark, any_dir):
    encoded = rows_of(publishing.encode_payloads(spark, any_dir))
    batches = read_publishable_batches(any_dir)
    assert sorted(row[0] for row in encoded) == sorted(batches)
    for batch_id, tag_count, reading_count, payload in encoded:
        expected = build_envelope(batches[batch_id])
        assert json.loads(payload) == expected
        assert (tag_count, reading_count) == (len(expected), len(batches[batch_id]))


def test_large_batches_are_split_in_queue_order(spark, any_dir):
    encoded = rows_of(publishing.encode_sized_payloads(spark, any_dir, max_readings=7))
    expected = {
        (batch_id, start // 7): build_envelope(rows[start : start + 7])
        for batch_id, rows in read_publishable_batches(any_dir).items()
        for start in range(0, len(rows), 7)
    }
    assert len(encoded) == len(expected)
    assert {row[:2]: json.loads(row[-1]) for row in encoded} == expected


def test_republished_facts_are_complete_and_ordered_by_timestamp(spark, any_dir):
    def nulls_first_key(fact: dict) -> list:
        fields = (fact["payload_timestamp"], fact["value"], fact["quality"])
        return [(field is not None, field) for field in fields]

    def to_reading(fact: dict) -> tuple:
        value = None if fact["value"] is None else float(fact["value"])
        return fact["payload_timestamp"], value, fact["quality"]

    facts = sorted(read_rows(any_dir, FACT_HISTORY), key=nulls_first_key)
    series = group_by_key((fact["tag_name"], to_reading(fact)) for fact in facts)
    messages_df = publishing.republish_facts(spark, any_dir)
    assert split_payloads(messages_df)[1].isEmpty()
    rows = rows_of(messages_df)
    assert sorted(row[:2] for row in rows) == sorted(
        (tag_name, start // 100)
        for tag_name in series
        for start in range(0, len(series[tag_name]), 100)
    )
    for tag_name, chunk_index, count, first_time, last_time, payload in rows:
        expected = series[tag_name][100 * chunk_index : 100 * (chunk_index + 1)]
        ((key, readings),) = json.loads(payload).items()
        actual = [
            (datetime.fromisoformat(r["ts"]), r.get("v"), r.get("q")) for r in readings
        ]
        assert (key, actual) == (tag_name, expected)
        assert (count, first_time, last_time) == (
            len(expected),
            expected[0][0],
            expected[-1][0],
        )


def test_long_tag_name_does_not_drop_readings_from_batch(spark, tmp_path):
    long_name = "x" * 60_000
    outbox = [
        (1, 1, long_name, -1, None, None),
        (2, 1, "A", 1, 0.5, "t"),
        (3, 2, "A", 1, 0.5, "t"),
    ]
    write_dataset(tmp_path, OUTBOX_READINGS, outbox)
    write_dataset(tmp_path, TAG_CACHE, [])
    for job in (publishing.publish_payloads, publishing.publish_then_ingest):
        tag_names = rows_of(job(spark, str(tmp_path)).select("tag_name"))
        assert sorted(tag_names) == [("A",), ("A",), (long_name,)]


def test_consumer_tolerates_invalid_utf8(spark, tmp_path):
    topic = Topic(spark, str(tmp_path))
    # Synthetic corrupt message.
    topic.append(create_df(spark, MESSAGE_SCHEMA, [(None, b"caf\xe9\n!", None)]))
    received_df = read_payloads(spark, topic.path, streaming=False)
    assert rows_of(received_df.select("payload")) == [("caf�\n!",)]


def test_each_route_is_written_to_its_own_partition(spark, odd_dir, tmp_path):
    routes = publish.routes_table(spark, f"{tmp_path}/routes")
    messages_df = BUS_MESSAGES.stream(spark, odd_dir)
    query = publish.route_by_attribute(
        messages_df, "lane", routes, checkpoint=f"{tmp_path}/progress"
    )
    query.awaitTermination()
    partition_dfs = [
        routes.read([partition]).select("route").distinct()
        for partition in routes.partitions()
    ]
    expected = ["../a b/%=°", "007", "East", "east", "unrouted"]
    assert sorted(map(rows_of, partition_dfs)) == [[(route,)] for route in expected]
