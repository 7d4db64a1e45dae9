"""Encode readings (``tag_name``, ``q``, ``v``, ``ts``) as JSON payloads: the inverse of parsing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmill.functions.binding import let
from tagmill.functions.envelope import encode_envelope, encode_readings
from tagmill.functions.json_text import json_string
from tagmill.functions.numbers import floor_div, is_finite
from tagmill.operators.slicing import SLICE, Slicing, cold_rows, hot_rows
from tagmill.sources.workspace import materialize

# Spark values must be under 2 GiB, and a payload must fit in a row together with its fragments.
MAX_PAYLOAD_BYTES = 2**30


class PayloadTooLargeError(ValueError):
    """A batch exceeds the size limit of a single payload."""


def is_sendable() -> Column:
    """Check that a reading can be encoded as JSON: it has a tag and isn't NaN or infinite."""
    return F.col("tag_name").isNotNull() & (F.col("v").isNull() | is_finite(F.col("v")))


def encode_payloads(
    readings: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES
) -> DataFrame:
    """Encode sendable readings as one ``payload`` per ``batch_id``, with tag and reading counts.

    A hot batch is sorted and encoded in slices, and only the final concatenation runs in a single
    task. If its text exceeds ``max_bytes``, ``PayloadTooLargeError`` is raised; ``encode_parts``
    handles batches of any size.
    """
    with_sort_key = readings.withColumn("place", F.struct("tag_name", "reading_id"))
    slicing = Slicing.measure(with_sort_key, ["batch_id"], "place", where=is_sendable())
    if not slicing.has_hot_groups:
        return _encode_unsliced(readings.filter(is_sendable()), ["batch_id"])

    sliced = slicing.assign(with_sort_key.filter(is_sendable()))
    fragments = materialize(_encode_slices(hot_rows(sliced)))
    sizes = fragments.groupBy("batch_id").agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    if oversized := sizes.filter(F.col("size") > max_bytes).first():
        raise PayloadTooLargeError(
            f"batch {oversized[0]} needs {oversized[1]} bytes; send it in parts"
        )
    payload = F.concat(
        F.lit("{"), _tag_list_prefix(F.col("first_tag")), "text", F.lit("]}")
    )
    hot_batches = _merge_fragments(fragments, ["batch_id"], SLICE)
    hot_batches = hot_batches.select(
        "batch_id", "tag_count", "reading_count", payload.alias("payload")
    )
    return _encode_unsliced(cold_rows(sliced), ["batch_id"]).union(hot_batches)


def encode_parts(readings: DataFrame, max_readings: int) -> DataFrame:
    """Like ``encode_payloads``, with one payload for each ``part`` of ``split_batches``."""
    return _encode_unsliced(split_batches(readings, max_readings), ["batch_id", "part"])


def split_batches(readings: DataFrame, max_readings: int) -> DataFrame:
    """Chunk each batch's sendable readings in ``reading_id`` order, adding a 0-based ``part``."""
    slicing = Slicing.measure(readings, ["batch_id"], "reading_id")
    numbered = slicing.numbered(readings.filter(is_sendable()), "part")
    return numbered.withColumn("part", floor_div(F.col("part"), max_readings))


def encode_facts(facts: DataFrame, max_readings: int = 100) -> DataFrame:
    """Encode each tag's facts in time order as payloads with a 0-based ``sequence_no``."""
    reading = F.struct(
        "payload_timestamp", "value", F.col("quality").cast("int").alias("quality")
    )
    readings = facts.select("tag_name", reading.alias("reading"))
    numbered = Slicing.measure(readings, ["tag_name"], "reading").numbered(
        readings, "place"
    )

    wire_reading = F.struct(
        F.col("reading.quality").alias("q"),
        F.col("reading.value").cast("double").alias("v"),
        F.col("reading.payload_timestamp").alias("ts"),
    )
    sorted_readings = F.sort_array(
        F.collect_list(F.struct("place", wire_reading.alias("wire")))
    )["wire"]
    sequence_no = floor_div(F.col("place"), max_readings).alias("sequence_no")
    messages = numbered.groupBy("tag_name", sequence_no).agg(
        sorted_readings.alias("readings")
    )
    return messages.select(
        "tag_name",
        "sequence_no",
        F.size("readings").alias("reading_count"),
        F.element_at("readings", 1)["ts"].alias("first_time"),
        F.element_at("readings", -1)["ts"].alias("last_time"),
        encode_envelope(F.array(F.struct("tag_name", "readings"))).alias("payload"),
    )


def _group_by_tag(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each tag's sorted ``readings``, pre-partitioned for grouping by ``keys``."""
    sortable_reading = F.struct("reading_id", F.struct("q", "v", "ts").alias("wire"))
    grouped = readings.repartition(*keys).groupBy(*keys, "tag_name")
    return grouped.agg(
        F.sort_array(F.collect_list(sortable_reading))["wire"].alias("readings")
    )


def _encode_unsliced(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    envelope = F.sort_array(F.collect_list(F.struct("tag_name", "readings")))
    messages = _group_by_tag(readings, keys).groupBy(*keys)
    return messages.agg(
        F.count("*").cast("int").alias("tag_count"),
        F.sum(F.size("readings")).cast("int").alias("reading_count"),
        encode_envelope(envelope).alias("payload"),
    )


def _encode_slices(readings: DataFrame) -> DataFrame:
    """Encode each slice as a fragment: the payload ``text`` for a contiguous range of readings."""
    keys = ["batch_id", SLICE]
    tag_fragments = _group_by_tag(readings, keys).select(
        *keys,
        F.col("tag_name").alias("first_tag"),
        F.col("tag_name").alias("last_tag"),
        F.lit(1).alias("tag_count"),
        F.size("readings").alias("reading_count"),
        encode_readings(F.col("readings")).alias("text"),
    )
    return _merge_fragments(tag_fragments, keys, "first_tag")


def _merge_fragments(
    fragments: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Concatenate each group's fragments in order. A tag's readings may span several fragments."""

    def add_separators(parts: Column) -> Column:
        def prepend_separator(part: Column, index: Column) -> Column:
            is_same_tag = F.get(parts, index - 1)["last_tag"].eqNullSafe(
                part["first_tag"]
            )
            tag_separator = F.concat(F.lit("],"), _tag_list_prefix(part["first_tag"]))
            separator = (
                F.when(index == 0, "").when(is_same_tag, ",").otherwise(tag_separator)
            )
            new_tag_count = part["tag_count"] - is_same_tag.cast("int")
            return F.struct(
                F.concat(separator, part["text"]).alias("text"),
                new_tag_count.alias("new_tags"),
            )

        return F.transform(parts, prepend_separator)

    part = F.struct(
        F.col(order_col).alias("order"), "first_tag", "last_tag", "tag_count", "text"
    )
    aggregated = fragments.groupBy(*keys).agg(
        F.min("first_tag").alias("first_tag"),
        F.max("last_tag").alias("last_tag"),
        F.sum("reading_count").cast("int").alias("reading_count"),
        let(F.sort_array(F.collect_list(part)), add_separators).alias("parts"),
    )
    tag_count = F.aggregate("parts.new_tags", F.lit(0), lambda acc, x: acc + x)
    merged = aggregated.withColumns(
        {"tag_count": tag_count, "text": F.array_join("parts.text", "")}
    )
    return merged.drop("parts")


def _tag_list_prefix(tag_name: Column) -> Column:
    return F.concat(json_string(tag_name), F.lit(":["))
