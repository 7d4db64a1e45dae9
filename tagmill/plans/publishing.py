"""Jobs that encode table rows and publish them as messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.maintenance import replay
from tagmill.operators import encoding
from tagmill.operators.payloads import decode_payloads, explode_tags, flatten_readings
from tagmill.operators.routing import ERROR_CACHE, FACT_MAIN
from tagmill.plans.common import RUN_CLOCK, output_folder
from tagmill.sources.arrivals import load_new_rows
from tagmill.sources.datasets import (
    BUS_MESSAGES,
    FACT_HISTORY,
    OUTBOX_READINGS,
    TAG_CACHE,
)
from tagmill.sources.files import Location
from tagmill.sources.sinks import Sink
from tagmill.sources.tables import Table
from tagmill.sources.topics import (
    MESSAGE_SCHEMA,
    Topic,
    attribute,
    decode_messages,
    read_payloads,
)
from tagmill.sources.warehouse import Warehouse, union_with_label
from tagmill.streaming import publish
from tagmill.streaming.ingest import ingest

# Message attribute (key, value) pairs for even and odd batch IDs.
_EVEN_ATTRIBUTE = ("key1", "v1")
_ODD_ATTRIBUTE = ("key2", "v2")


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each outbox batch as one JSON payload."""
    return encoding.encode_payloads(OUTBOX_READINGS.read(spark, data_dir))


def encode_sized_payloads(
    spark: SparkSession, data_dir: str, max_readings: int = 100
) -> DataFrame:
    """Encode the outbox as payloads, splitting large batches to fit the message size limit."""
    return encoding.encode_parts(OUTBOX_READINGS.read(spark, data_dir), max_readings)


def publish_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the outbox to a topic and return the readings decoded from that topic."""
    topic = _publish_outbox(spark, data_dir, output_folder(spark, out_dir))
    return _published_readings(
        topic.read(), F.col("key").cast("bigint").alias("batch_id")
    )


def publish_to_sink(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_readings: int = 100,
) -> DataFrame:
    """Publish the outbox to batch JSON and streaming Parquet sinks and return their readings."""
    folder = output_folder(spark, out_dir)
    json_sink = Sink("json", {"path": f"{folder}/json", "compression": "gzip"})
    parquet_sink = Sink("parquet", {"path": f"{folder}/parquet"})
    key = F.concat_ws("/", "batch_id", "part")
    # Encode messages once into a topic that each sink consumes independently.
    topic = _publish_outbox(spark, data_dir, folder, max_readings=max_readings, key=key)
    metadata_cols = F.col("key"), F.map_from_entries("attributes")

    sent_markers = Location(spark, f"{folder}/sent")
    for load_id in sorted(topic.loads() - set(sent_markers.glob("*"))):
        publish.send_payloads(
            decode_messages(topic.read(loads={load_id})), *metadata_cols, json_sink
        )
        sent_markers.make_folder(load_id)
    stream = read_payloads(spark, topic.path)
    publish.send_payloads(
        stream, *metadata_cols, parquet_sink, checkpoint=f"{folder}/progress"
    ).awaitTermination()

    def read_sink(sink: Sink) -> DataFrame:
        messages = (
            spark.read.format(sink.format)
            .schema(MESSAGE_SCHEMA)
            .load(sink.options["path"])
        )
        batch_id, part_no = (F.split("key", "/")[index] for index in (0, 1))
        ids = batch_id.cast("bigint").alias("batch_id"), part_no.cast("int").alias(
            "part_no"
        )
        return _published_readings(messages, *ids)

    return union_with_label(
        {sink.format: read_sink(sink) for sink in (json_sink, parquet_sink)},
        "sink_format",
    )


def publish_then_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Publish the outbox, ingest the topic, and return the union of facts and rejected readings."""
    folder = output_folder(spark, out_dir)
    source = read_payloads(spark, _publish_outbox(spark, data_dir, folder).path)
    warehouse = Warehouse.open(spark, folder)
    cache = TAG_CACHE.read(spark, data_dir)
    ingest(
        source, cache, warehouse, f"{folder}/progress", clock=clock
    ).awaitTermination()
    tables = {
        FACT_MAIN: warehouse.fact_main.read(),
        ERROR_CACHE: warehouse.error_cache.read(),
    }
    return union_with_label(tables, "destination")


def republish_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_readings: int = 100,
) -> DataFrame:
    """Replay each tag's stored facts to a topic in timestamp order and return its messages."""
    topic = Topic(spark, f"{output_folder(spark, out_dir)}/topic")

    def publish_batch(facts: DataFrame, load_id: str) -> None:
        replay.republish_facts(facts, topic, max_readings, load_id)

    load_new_rows(FACT_HISTORY, data_dir, topic, publish_batch, together=True)
    return decode_messages(topic.read()).select(
        F.col("key").alias("tag_name"),
        attribute("sequence_no").cast("bigint").alias("sequence_no"),
        attribute("reading_count").cast("int").alias("reading_count"),
        attribute("first_time").cast("timestamp").alias("first_time"),
        attribute("last_time").cast("timestamp").alias("last_time"),
        "payload",
    )


def route_by_attribute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, name: str = "lane"
) -> DataFrame:
    """Write messages partitioned by an attribute's value and return the stored rows."""
    routes = publish.routes_table(spark, f"{output_folder(spark, out_dir)}/routes")

    def write_batch(messages: DataFrame, load_id: str) -> None:
        publish.route_by_attribute(messages, name, routes, load=load_id)

    load_new_rows(BUS_MESSAGES, data_dir, routes, write_batch)
    return routes.read().select("route", "message_id", "publish_time", "payload")


def _publish_outbox(
    spark: SparkSession, data_dir: str, folder: str, **packing
) -> Topic:
    topic = Topic(spark, f"{folder}/topic")
    rejected_table = Table(spark, f"{folder}/unsendable", OUTBOX_READINGS.schema)
    even_attrs, odd_attrs = (
        F.create_map(*map(F.lit, pair)) for pair in (_EVEN_ATTRIBUTE, _ODD_ATTRIBUTE)
    )
    attributes = F.when(F.col("batch_id") % 2 == 0, even_attrs).otherwise(odd_attrs)

    def publish_batch(outbox: DataFrame, load_id: str) -> None:
        publish.publish_payloads(
            outbox, topic, attributes, rejected_table, load=load_id, **packing
        )

    # An outbox batch can span several files, so load them together to avoid splitting it.
    load_new_rows(OUTBOX_READINGS, data_dir, topic, publish_batch, together=True)
    return topic


def _published_readings(messages: DataFrame, *ids: Column) -> DataFrame:
    decoded = decode_payloads(decode_messages(messages))
    decode_error = F.raise_error(
        F.concat(F.lit("cannot decode the published message "), "key")
    )
    envelopes = decoded.select(
        *ids,
        F.get("attributes", 0)["key"].alias("attribute_key"),
        F.get("attributes", 0)["value"].alias("attribute_value"),
        F.coalesce("envelope", decode_error).alias("envelope"),
    )
    return flatten_readings(explode_tags(envelopes))
