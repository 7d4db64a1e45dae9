"""Binary messages in Kafka's row layout: ``key``, ``value`` and ``headers``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.sources.datasets import ANY_FILE_AGE, BATCH_BYTES
from tagmill.sources.tables import Table

MESSAGE_SCHEMA = (
    "key binary, value binary, headers array<struct<key:string,value:binary>>"
)


class Topic(Table):
    """A directory-backed topic. Publishers append to it, and consumers use ``read_payloads``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MESSAGE_SCHEMA)


def as_messages(payloads: DataFrame, key: Column, attributes: Column) -> DataFrame:
    """Encode rows with a ``payload`` column as UTF-8 messages. ``attributes`` is a map column."""
    headers = F.map_entries(
        attributes.cast("map<string,string>").cast("map<string,binary>")
    )
    return payloads.select(
        key.cast("string").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        headers.alias("headers"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode ``value`` into a ``payload`` string, replacing invalid UTF-8 bytes with U+FFFD.

    If present, ``key`` is also decoded, and ``headers`` is decoded into ``attributes``.
    """
    columns = {"payload": _decode_utf8(F.col("value"))}
    if "key" in messages.columns:
        columns["key"] = _decode_utf8(F.col("key"))
    if "headers" in messages.columns:
        columns["attributes"] = F.transform(
            "headers",
            lambda header: header.withField("value", _decode_utf8(header["value"])),
        )
    return messages.withColumns(columns).drop("value", "headers")


def read_payloads(
    spark: SparkSession,
    path: str | None,
    source_format: str = "topic",
    options: Mapping[str, str] | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Read and decode messages into a streaming or batch DataFrame.

    ``source_format`` is ``topic`` for a topic directory, or the name of any Spark source that has a
    ``value`` column, such as ``text`` or ``kafka``. ``options`` are passed to that source.
    """
    options = dict(options or {})
    if streaming and source_format in ("topic", "text"):
        options = ANY_FILE_AGE | options
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", str(BATCH_BYTES))
    reader = (spark.readStream if streaming else spark.read).options(**options)
    if source_format != "topic":
        return decode_messages(reader.format(source_format).load(path))
    topic = Topic(spark, path)
    if streaming:
        return decode_messages(
            reader.schema(topic.schema).parquet(f"{topic.path}/commit=*")
        )
    return decode_messages(topic.read())


def attribute(name: str) -> Column:
    """Return the value of the first message attribute whose key equals ``name``, or null."""
    return F.get(F.filter("attributes", lambda entry: entry["key"] == name), 0)["value"]


def _decode_utf8(raw: Column) -> Column:
    return F.make_valid_utf8(raw.cast("string"))
