"""Clock skew and ingest lag of reading timestamps, relative to the message bus and warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.functions.calendar import DAY, HOUR, MINUTE, SECOND, elapsed, period_start
from tagmill.functions.numbers import floor_div
from tagmill.operators.distribution import lookup, spread
from tagmill.operators.payloads import (
    READING_COLUMNS,
    check_timestamps,
    explode_readings,
)
from tagmill.operators.percentiles import exact_percentiles
from tagmill.sources.workspace import materialize

_MAX_ZONE_OFFSET = 14 * HOUR


def publisher_clock_offsets(deliveries: DataFrame) -> DataFrame:
    """Compute each publisher's median offset between device time and bus publish time.

    ``shift_minutes`` is the median offset to the nearest quarter hour, which exposes local time
    sent as UTC. ``stray_count`` counts outlier readings more than a day from that median.
    """
    return _clock_offsets(
        _timestamped_readings(deliveries.filter(F.col("publisher").isNotNull()))
    )


def correct_clock_shifts(
    deliveries: DataFrame, min_readings: int = 10, tolerance: int = 2 * MINUTE
) -> DataFrame:
    """Return all timestamped readings with a ``corrected_timestamp`` that fixes time zone errors.

    A publisher is assumed to label local time as UTC if, over at least ``min_readings``, its median
    offset is within ``tolerance`` of a plausible time zone offset. Other timestamps are unchanged.
    """
    shift = F.col("shift_minutes") * MINUTE
    is_timezone_error = (
        (F.col("reading_count") >= min_readings)
        & F.abs(shift).between(1, _MAX_ZONE_OFFSET)
        & (F.abs(F.col("median_offset") * SECOND - shift) <= tolerance)
    )
    timestamped = materialize(_timestamped_readings(deliveries).drop("payload", "form"))
    publisher_shifts = materialize(
        _clock_offsets(timestamped).filter(is_timezone_error)
    )
    readings = lookup(timestamped, publisher_shifts, ["publisher"])
    corrected = F.timestamp_micros(F.unix_micros("payload_timestamp") - shift)
    return readings.fillna({"shift_minutes": 0}).select(
        "message_id",
        "publisher",
        *READING_COLUMNS,
        "shift_minutes",
        corrected.alias("corrected_timestamp"),
    )


def ingest_lag_percentiles(facts: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from device to fact table per write hour, in seconds."""
    lag = F.col("lag")
    lags = facts.select(
        period_start("created_timestamp", HOUR).alias("write_hour"),
        elapsed("payload_timestamp", "created_timestamp").alias("lag"),
    )
    percents = {"lag_p50": 50, "lag_p95": 95, "lag_p99": 99}
    counts = lags.groupBy("write_hour").agg(
        F.count("*").alias("row_count"),
        F.max(lag).alias("lag_max"),
        F.count_if(lag > HOUR).alias("late_count"),
        F.count_if(lag < 0).alias("negative_count"),
    )
    percentiles = exact_percentiles(lags, ["write_hour"], "lag", percents)
    return lookup(counts, percentiles, ["write_hour"]).select(
        "write_hour",
        "row_count",
        *((F.col(name) / SECOND).alias(name) for name in [*percents, "lag_max"]),
        "late_count",
        "negative_count",
    )


def _clock_offsets(readings: DataFrame) -> DataFrame:
    offset, median = F.col("offset"), F.col("median")
    # Deduplicate redeliveries after parsing to avoid shuffling payloads.
    offsets = materialize(
        readings.filter(F.col("publisher").isNotNull())
        .withColumn("offset", elapsed("publish_time", "payload_timestamp"))
        .select("message_id", "tag_name", "position", "publisher", "offset")
        .distinct()
        .select("publisher", "offset")
    )
    medians = materialize(
        exact_percentiles(offsets, ["publisher"], "offset", {"median": 50})
    )
    quarter_hour = 15 * MINUTE
    shift = (
        F.signum(median).cast("bigint")
        * floor_div(F.abs(median) + quarter_hour // 2, quarter_hour)
        * 15
    )
    return (
        lookup(offsets, medians, ["publisher"])
        .groupBy("publisher", "median")
        .agg(
            F.count("*").alias("reading_count"),
            (median / SECOND).alias("median_offset"),
            shift.alias("shift_minutes"),
            F.count_if(F.abs(offset - median) > DAY).alias("stray_count"),
        )
        .drop("median")
    )


def _timestamped_readings(deliveries: DataFrame) -> DataFrame:
    messages = spread(
        deliveries.select("message_id", "publish_time", "publisher", "payload")
    )
    readings = check_timestamps(explode_readings(messages))
    return readings.filter(F.col("payload_timestamp").isNotNull())
