"""Publish readings to a topic and fan out a topic's messages by attribute."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagmill.operators.encoding import encode_parts, encode_payloads, is_sendable
from tagmill.sources.datasets import BUS_MESSAGES
from tagmill.sources.sinks import Sink
from tagmill.sources.tables import Partitioning, Table, Write, commit
from tagmill.sources.topics import Topic, as_messages, attribute
from tagmill.streaming.runner import start_stream

UNROUTED = "unrouted"


def publish_payloads(
    readings: DataFrame,
    topic: Topic,
    attributes: Column,
    unsendable: Table,
    *,
    max_readings: int | None = None,
    key: Column | None = None,
    load: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery | None:
    """Publish batch or streaming outbox readings as one message per ``batch_id``, keyed by that ID.

    ``attributes`` is a map column, which may depend on ``batch_id``. Readings that can't be
    serialized to JSON are written to ``unsendable``. An outbox batch is split into several messages
    if it exceeds ``max_readings`` or spans several micro-batches. When ``max_readings`` is set, a
    custom ``key`` may reference the part number column, ``part``.

    Batch input is published immediately, and the write is idempotent per ``load``. Streaming input
    requires a ``checkpoint``, and its query is returned.
    """

    def publish_batch(df: DataFrame, load: str | None) -> None:
        def generate_writes() -> Iterator[Write]:
            payloads = (
                encode_parts(df, max_readings) if max_readings else encode_payloads(df)
            )
            message_key = F.col("batch_id") if key is None else key
            yield Write(topic, as_messages(payloads, message_key, attributes))
            yield Write(unsendable, df.filter(~is_sendable()))

        commit([topic, unsendable], load, generate_writes)

    return _write_batch_or_stream(readings, publish_batch, load, checkpoint, interval)


def send_payloads(
    payloads: DataFrame,
    key: Column,
    attributes: Column,
    sink: Sink,
    *,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery | None:
    """Write batch or streaming ``payload`` rows to a sink as binary messages with headers."""
    return sink.send(as_messages(payloads, key, attributes), checkpoint, interval)


def routes_table(spark: SparkSession, path: str) -> Table:
    """Open or create a table of bus messages partitioned by ``route``."""

    def build_partition_key() -> Column:
        # Routes are arbitrary strings. The hash suffix prevents directory name collisions.
        sanitized_route = F.left(F.regexp_replace("route", r"[^\w-]", "_"), F.lit(40))
        return F.concat_ws("-", sanitized_route, F.hex(F.xxhash64("route")))

    schema = f"route string, {BUS_MESSAGES.schema}"
    return Table(spark, path, schema, Partitioning("subscription", build_partition_key))


def route_by_attribute(
    messages: DataFrame,
    attribute_name: str,
    routes: Table,
    *,
    load: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> StreamingQuery | None:
    """Append batch or streaming messages to ``routes``, using an attribute's value as the route.

    Messages with a missing or empty value are routed to ``unrouted`` so that none are lost.
    """
    route = F.coalesce(F.nullif(attribute(attribute_name), F.lit("")), F.lit(UNROUTED))
    return _write_batch_or_stream(
        messages.withColumn("route", route), routes.append, load, checkpoint, interval
    )


def _write_batch_or_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str | None], None],
    load: str | None,
    checkpoint: str | None,
    interval: str | None,
) -> StreamingQuery | None:
    if not df.isStreaming:
        return write_batch(df, load)
    if checkpoint is None:
        raise ValueError("a stream needs a checkpoint folder")
    return start_stream(df, checkpoint, write_batch, interval)
