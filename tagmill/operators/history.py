"""Tag dimension history (SCD Type 2) and point-in-time lookups against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.operators.dimension import TAG_ATTRIBUTES, decode_records
from tagmill.operators.distribution import lookup
from tagmill.operators.runs import find_runs
from tagmill.operators.slicing import SLICE, Slicing

PUT = "put"
DELETE = "delete"

_MIN_TIME = -(2**63)
_MAX_TIME = 2**63 - 1
# Limits join fan-out: a reading is only compared with the periods in one slice of its tag's history.
_PERIODS_PER_SLICE = 64


def snapshot_to_changes(cache: DataFrame) -> DataFrame:
    """Convert a cache snapshot to puts with a null time and id, which sort before real changes."""
    return cache.select(
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(PUT).alias("op"),
        "tag_name",
        "record",
    )


def deciding_changes(changes: DataFrame, *also_by: str) -> DataFrame:
    """Return the latest put or delete per ``tag_name``, by ``changed_at`` and then ``change_id``."""
    fields = [
        name
        for name in ("changed_at", "change_id", "op", "record")
        if name not in also_by
    ]
    return (
        changes.filter(F.col("op").isin(PUT, DELETE))
        .groupBy("tag_name", *also_by)
        .agg(F.max(F.struct(*fields)).alias("last"))
        .select("tag_name", *also_by, "last.*")
    )


def apply_changes(cache: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the cache, tolerating out-of-order and duplicate delivery."""
    latest_changes = deciding_changes(snapshot_to_changes(cache).unionByName(changes))
    return latest_changes.filter(F.col("op") == PUT).select("tag_name", "record")


def tag_dimension_history(cache: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one row per contiguous period in which a tag existed with the same ids and alarm flag.

    ``valid_from`` is inclusive and ``valid_to`` exclusive; null means unbounded.
    ``version`` numbers the periods of each ``tag_name`` from 1.
    """
    start_micros = F.coalesce(F.unix_micros("changed_at"), F.lit(_MIN_TIME)).alias(
        "since"
    )
    slicing = Slicing.measure(
        changes.select("tag_name", start_micros), ["tag_name"], "since"
    )

    decoded = decode_records(
        snapshot_to_changes(cache).unionByName(deciding_changes(changes, "changed_at"))
    )
    entry = F.when(F.col("op") == PUT, F.struct(*TAG_ATTRIBUTES))
    states = decoded.select(
        "tag_name", start_micros, F.struct(entry.alias("entry")).alias("state")
    )
    is_present = F.col("state.entry").isNotNull()
    runs = find_runs(slicing.assign(states), slicing, "state", is_present)
    periods = runs.withColumnRenamed("first", "since")
    return slicing.with_running_sum(
        slicing.assign(periods), "version", F.lit(1)
    ).select(
        "tag_name",
        F.col("version").cast("int"),
        "state.entry.*",
        F.timestamp_micros(F.nullif("since", F.lit(_MIN_TIME))).alias("valid_from"),
        F.timestamp_micros("following").alias("valid_to"),
    )


def enrich_as_of(
    readings: DataFrame, history: DataFrame, timestamp_col: str
) -> DataFrame:
    """Like ``enrich_readings``, but join to a materialized history as of ``timestamp_col``."""
    slicing = Slicing.measure(
        history, ["tag_name"], "valid_from", slice_rows=_PERIODS_PER_SLICE
    )
    start = F.col("valid_from")
    end = F.col("valid_to")
    as_of = F.col(timestamp_col)
    periods = history.select("tag_name", *TAG_ATTRIBUTES, start, end)
    if slicing.has_hot_groups:
        bounded_end = F.coalesce(end, F.timestamp_micros(F.lit(_MAX_TIME)))
        with_slice_range = slicing.assign(
            slicing.assign(periods), bounded_end, "_last_slice"
        )
        slices = F.explode_outer(F.sequence(SLICE, "_last_slice"))
        periods = with_slice_range.withColumn(SLICE, slices).drop("_last_slice")
        readings = slicing.assign(readings, as_of)
    is_in_period = (start.isNull() | (start <= as_of)) & (end.isNull() | (as_of < end))
    enriched = lookup(readings, periods, slicing.piece, condition=is_in_period)
    return enriched.drop(SLICE, "valid_from", "valid_to").fillna({"alarm": False})
