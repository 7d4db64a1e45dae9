"""The tag dimension, which maps ``tag_name`` to ``tag_id``, ``asset_id`` and the ``alarm`` flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tagmill.functions.binding import cached_column, let, with_pushdown_barrier
from tagmill.functions.json_text import (
    HIGH_PRECISION_NUMBER,
    QUOTED,
    last_value_of,
    object_entries,
    quote_numbers,
    replace_tokens,
    shallow,
)
from tagmill.functions.numbers import parse_int
from tagmill.operators.distribution import lookup, can_broadcast, salted_lookup
from tagmill.sources.workspace import materialize

ALARM_FIELD = "is_alarm"
TAG_ATTRIBUTES = ("tag_id", "asset_id", "alarm")

# Size of one entry in a join's hash table, excluding two copies of its tag name.
_ENTRY_BYTES = 112
# Marks the join key of a dimension too large to broadcast. Survives filters and projections.
_SHUFFLE_METADATA = {"lookup": "shuffled"}


class DuplicateTagError(ValueError):
    """The cache has a duplicate tag name, so a join would duplicate that tag's readings."""


def decode_records(df: DataFrame, alarm_field: str = ALARM_FIELD) -> DataFrame:
    """Parse the JSON ``record`` column and replace it with the ``TAG_ATTRIBUTES`` columns.

    Hand-edited records often have ``=`` after a quoted key, which is treated as a colon. An id that
    isn't a 32-bit integer is null, as are both ids of a malformed record. ``alarm`` is false
    unless its field is true.
    """
    decoded = with_pushdown_barrier(
        df, "_attributes", cached_column(_parse_tag_attributes, "record", alarm_field)
    )
    return decoded.select("*", "_attributes.*").drop("_attributes", "record")


def load_tag_dimension(
    cache: DataFrame, alarm_field: str = ALARM_FIELD, frozen: bool = False
) -> DataFrame:
    """Build the dimension from a cache of ``tag_name`` and ``record``; raise on duplicate names.

    The cache grows with the plants, so the duplicate check also estimates its size, and it is
    broadcast only if small enough. ``frozen`` takes a snapshot to isolate a long-running job from
    later cache updates.
    """
    cache = cache.select("tag_name", "record")
    dimension = decode_records(cache, alarm_field)
    if frozen:
        dimension = materialize(dimension)
    name_counts = (dimension if frozen else cache).groupBy("tag_name").count()
    max_count, size_bytes = name_counts.agg(
        F.zeroifnull(F.max("count")),
        F.zeroifnull(F.sum(2 * F.octet_length("tag_name") + _ENTRY_BYTES)),
    ).first()
    if max_count > 1:
        duplicate_name = name_counts.filter(F.col("count") > 1).first()["tag_name"]
        raise DuplicateTagError(
            f"the tag cache holds {duplicate_name!r} more than once"
        )
    if can_broadcast(cache.sparkSession, size_bytes):
        return F.broadcast(dimension)
    return dimension.withMetadata("tag_name", _SHUFFLE_METADATA).hint("merge")


def requires_shuffle(dimension: DataFrame) -> bool:
    """Return whether joining to a dimension from ``load_tag_dimension`` requires a shuffle."""
    return dimension.schema["tag_name"].metadata == _SHUFFLE_METADATA


def look_up_tags(
    df: DataFrame,
    dimension: DataFrame,
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join to the dimension on exact ``tag_name``, salting hot tags in a shuffle join.

    Hot tags are detected in ``sample``, which defaults to a sample of ``df``. Streaming DataFrames
    can't be sampled, so they are not salted.
    """
    if df.isStreaming or not requires_shuffle(dimension):
        return lookup(df, dimension, ["tag_name"], how)
    atomic_cols = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return salted_lookup(df, dimension, "tag_name", F.struct(*atomic_cols), how, sample)


def _parse_tag_attributes(record: Column, alarm_field: str) -> Column:
    def extract_attributes(fields: Column) -> Column:
        is_alarm = last_value_of(fields, alarm_field).rlike(r"(?i)\Atrue\z")
        return F.struct(
            let(last_value_of(fields, "tid"), parse_int).cast("bigint").alias("tag_id"),
            let(last_value_of(fields, "aid"), parse_int)
            .cast("bigint")
            .alias("asset_id"),
            F.coalesce(is_alarm, F.lit(False)).alias("alarm"),
        )

    repaired = replace_tokens(record, f"(?<name>{QUOTED})=", "${name}:")
    text = F.when(record.contains("="), repaired).otherwise(record)
    text = let(
        let(text, shallow),
        lambda json_str: quote_numbers(json_str, HIGH_PRECISION_NUMBER),
    )
    return let(
        let(text, lambda json_str: object_entries(json_str, "string")),
        extract_attributes,
    )
