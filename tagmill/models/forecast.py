"""Day-ahead forecasts for each tag, based on its daily seasonality."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmill.analytics.series import TIME
from tagmill.functions.calendar import HOUR, timestamp_literal, period_number
from tagmill.functions.numbers import mean_of

_HOURS_PER_DAY = 24
# Clip training values to this many standard deviations to limit the influence of outliers.
_MAX_Z = 2.5


def forecast_hourly_values(
    facts: DataFrame, cutoff: datetime, min_hours: int = 24, harmonics: int = 3
) -> DataFrame:
    """Return each tag's ``forecast`` and ``actual`` hourly means for the 24 hours from the cutoff.

    The model is the tag's average daily profile before the cutoff, smoothed by keeping its first
    few harmonics. Tags need ``min_hours`` training means that aren't all equal. Facts are
    aggregated to hourly means first, so even a hot tag sends only one row per hour to its task.
    """
    start = period_number(timestamp_literal(cutoff), HOUR)
    hour, mean = F.col("hour"), F.col("mean")
    train_value = F.when(hour < start, mean)
    by_tag = Window.partitionBy("tag_id")
    level = F.avg(train_value).over(by_tag)
    margin = _MAX_Z * F.stddev_pop(train_value).over(by_tag)
    is_eligible = (F.count(train_value).over(by_tag) >= min_hours) & (
        F.min(train_value).over(by_tag) < F.max(train_value).over(by_tag)
    )
    clipped = F.when(
        hour < start, F.greatest(level - margin, F.least(mean, level + margin))
    )
    daily_profiles = (
        facts.filter(F.col("value").isNotNull())
        .groupBy("tag_id", period_number(TIME, HOUR).alias("hour"))
        .agg(mean_of(F.col("value")).alias("mean"))
        .filter(hour < start + _HOURS_PER_DAY)
        .withColumns({"qualifies": is_eligible, "tamed": clipped})
        .filter("qualifies")
        .groupBy(
            "tag_id",
            F.pmod(hour - start, F.lit(_HOURS_PER_DAY)).cast("int").alias("step"),
        )
        .agg(
            F.avg("tamed").alias("usual"),
            F.max(F.when(hour >= start, mean)).alias("actual"),
        )
        .withColumn("swing", F.col("usual") - F.avg("usual").over(by_tag))
    )

    terms = _fourier_terms(F.col("step"), harmonics)
    models = daily_profiles.groupBy("tag_id").agg(
        F.avg("usual").alias("level"),
        F.array(*(2 * F.avg(F.col("swing") * term) for term in terms)).alias("weights"),
        F.map_from_entries(F.collect_list(F.struct("step", "actual"))).alias("actuals"),
    )
    forecast = sum(
        (F.col("weights")[i] * term for i, term in enumerate(terms)), F.col("level")
    )
    steps = F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
    return models.withColumn("step", steps).select(
        "tag_id",
        F.timestamp_micros((start + F.col("step")) * HOUR).alias("hour_start"),
        forecast.alias("forecast"),
        F.try_element_at("actuals", "step").alias("actual"),
    )


def _fourier_terms(step: Column, harmonics: int) -> list[Column]:
    angle = step * (2 * math.pi / _HOURS_PER_DAY)
    return [
        trig_fn(k * angle)
        for k in range(1, harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    ]
