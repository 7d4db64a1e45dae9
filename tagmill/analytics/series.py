"""Per-tag time-series analyses: downsampling, resampling, gaps and episodes.

Order-dependent operations use ``Slicing``, so a hot tag never overloads a single task. They
deduplicate a tag's facts to one *point* per timestamp, keeping the maximum value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmill.functions.calendar import HOUR, MINUTE, SECOND, elapsed, period_start
from tagmill.functions.numbers import floor_div, offset_from
from tagmill.functions.quality import GOOD_QUALITY, is_low_quality
from tagmill.operators.percentiles import with_median
from tagmill.operators.runs import find_runs
from tagmill.operators.slicing import Slicing

TIME = "payload_timestamp"


def sliced_series(facts: DataFrame, column: str) -> tuple[DataFrame, Slicing]:
    """Return the tag, time and non-null values of ``column``, plus the time slices of hot tags."""
    is_not_null = F.col(column).isNotNull()
    slicing = Slicing.measure(facts, ["tag_id"], TIME, where=is_not_null)
    return facts.filter(is_not_null).select("tag_id", TIME, column), slicing


def hourly_tag_rollup(facts: DataFrame, good_quality: int = GOOD_QUALITY) -> DataFrame:
    """Compute statistics per tag and hour over deduplicated readings."""
    value = F.col("value")
    timestamped_value = F.when(value.isNotNull(), F.struct(TIME, value))
    return (
        facts.select("tag_id", TIME, "value", "quality")
        .distinct()
        .groupBy("tag_id", period_start(TIME, HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(~is_low_quality(good_quality)).alias("good_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value.cast("double")).alias("mean_value"),
            F.min(timestamped_value)["value"].alias("first_value"),
            F.max(timestamped_value)["value"].alias("last_value"),
        )
    )


def conflicting_readings(facts: DataFrame) -> DataFrame:
    """Find timestamps where a tag has conflicting values, as when two devices share its name."""
    per_timestamp = facts.groupBy("tag_id", TIME).agg(
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return per_timestamp.filter(F.col("min_value") < F.col("max_value"))


def time_weighted_average(facts: DataFrame, max_hold: int = 3 * HOUR) -> DataFrame:
    """Compute the mean per tag and hour, weighting each value by how long it was held.

    A value is held until the tag's next point, for at most ``max_hold``.
    """
    start = F.unix_micros(TIME)
    end = _hold_end_micros(max_hold)
    hour = F.col("hour")
    hours = F.sequence(floor_div(start, HOUR), floor_div(end - 1, HOUR))
    overlap = F.least(end, (hour + 1) * HOUR) - F.greatest(start, hour * HOUR)
    return (
        _with_next_point(facts)
        .withColumn("level", F.col("value").cast("double"))
        .withColumn("hour", F.explode(hours))
        .groupBy("tag_id", F.timestamp_micros(hour * HOUR).alias("hour_start"))
        .agg(
            (F.sum(overlap) / SECOND).alias("covered_seconds"),
            (F.sum(F.col("level") * overlap) / F.sum(overlap)).alias("weighted_mean"),
        )
    )


def resample_to_grid(
    facts: DataFrame, step: int = 30 * MINUTE, max_hold: int = 3 * HOUR
) -> DataFrame:
    """Resample each tag to a regular time grid by forward fill and by linear interpolation.

    Both are limited to ``max_hold``, so outages stay visible.
    """
    first_tick = floor_div(F.unix_micros(TIME) + step - 1, step)
    last_tick = floor_div(_hold_end_micros(max_hold) - 1, step)
    value = F.col("value").cast("double")
    age = elapsed(TIME, "grid_time")
    interval = _time_to_next_point()
    delta = offset_from(F.col("next.value"), F.col("value"))
    interpolated = F.when(age == 0, value).when(
        interval <= max_hold, value + delta * (age / interval)
    )
    return (
        _with_next_point(facts)
        .filter(first_tick <= last_tick)
        .withColumn("tick", F.explode(F.sequence(first_tick, last_tick)))
        .withColumn("grid_time", F.timestamp_micros(F.col("tick") * step))
        .select(
            "tag_id",
            "grid_time",
            F.col("value").alias("held_value"),
            F.col(TIME).alias("held_since"),
            interpolated.alias("interpolated_value"),
        )
    )


def reporting_gaps(
    facts: DataFrame, factor: int = 3, min_gap: int = 5 * MINUTE
) -> DataFrame:
    """Find gaps longer than both ``min_gap`` and ``factor`` times the tag's median interval."""
    slicing = Slicing.measure(facts, ["tag_id"], TIME)
    intervals = (
        slicing.points_with_next(facts.select("tag_id", TIME))
        .filter(F.col("next").isNotNull())
        .withColumn("gap", _time_to_next_point())
        .drop("next")
    )
    return (
        with_median(intervals, slicing, "gap", "usual")
        .filter(F.col("gap") > F.greatest(factor * F.col("usual"), F.lit(min_gap)))
        .select(
            "tag_id",
            F.col(TIME).alias("gap_start"),
            F.timestamp_micros(F.unix_micros(TIME) + F.col("gap")).alias("gap_end"),
            (F.col("gap") / SECOND).alias("gap_seconds"),
            (F.col("usual") / SECOND).alias("usual_seconds"),
        )
    )


def stuck_value_runs(
    facts: DataFrame, min_points: int = 4, min_duration: int = 2 * HOUR
) -> DataFrame:
    """Find long runs in which a tag repeats exactly the same value, as a stuck sensor does."""
    values, slicing = sliced_series(facts, "value")
    is_long = (F.col("length") >= min_points) & (
        elapsed("first", "last") >= min_duration
    )
    return find_runs(
        slicing.points(values, F.desc("value")), slicing, "value", is_long
    ).select(
        "tag_id",
        F.col("first").alias("started_at"),
        F.col("last").alias("ended_at"),
        "value",
        F.col("length").alias("point_count"),
    )


def low_quality_episodes(
    facts: DataFrame, good_quality: int = GOOD_QUALITY
) -> DataFrame:
    """Find each tag's runs of low-quality points, using the worst quality at each timestamp."""
    qualities, slicing = sliced_series(facts, "quality")
    points = slicing.points(qualities, F.asc("quality"))
    flagged = points.withColumn("is_low", is_low_quality(good_quality))
    return find_runs(
        flagged, slicing, "is_low", F.col("is_low"), least=["quality"]
    ).select(
        "tag_id",
        F.col("first").alias("started_at"),
        F.col("last").alias("last_low_at"),
        F.col("following").alias("recovered_at"),
        F.col("length").alias("point_count"),
        F.col("quality").alias("worst_quality"),
    )


def _with_next_point(facts: DataFrame) -> DataFrame:
    values, slicing = sliced_series(facts, "value")
    return slicing.points_with_next(values, F.desc("value"))


def _time_to_next_point() -> Column:
    return elapsed(TIME, f"next.{TIME}")


def _hold_end_micros(max_hold: int) -> Column:
    return F.unix_micros(TIME) + F.least(_time_to_next_point(), F.lit(max_hold))
