"""Predict the risk that a tag produces low-quality readings in an upcoming hour."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmill.analytics.series import TIME
from tagmill.functions.calendar import HOUR, timestamp_literal, period_start
from tagmill.functions.quality import GOOD_QUALITY, is_low_quality
from tagmill.operators.distribution import lookup
from tagmill.operators.slicing import rows_before
from tagmill.sources.workspace import materialize

# Features, coarsest first. There are at most 4 * _LOW_RATE_BUCKETS combinations of values.
_FEATURES = ("after_low", "still_low", "habit")
_LOW_RATE_BUCKETS = 8
# Smoothing weight: the training hours at which a group's own rate weighs as much as its prior.
_PRIOR_HOURS = 20


def predict_low_quality(
    facts: DataFrame, cutoff: datetime, good_quality: int = GOOD_QUALITY
) -> DataFrame:
    """Return the predicted ``risk`` and actual ``was_low`` for each tag-hour from the cutoff on.

    Features use only the tag's earlier hours: whether the previous one had a low-quality reading,
    whether it ended with one, and the onset rate of low-quality periods so far. The risk is the
    low-quality rate for that feature combination across all tags before the cutoff, smoothed
    towards the rate of the coarser combination when training examples are sparse.
    """
    hourly_features = materialize(_build_hourly_features(facts, good_quality))
    is_training = F.col("hour_start") < timestamp_literal(cutoff)
    label_counts = F.struct(
        F.count_if("was_low").alias("low"), F.count("*").alias("all")
    )
    scored = hourly_features.filter(~is_training)
    # The base prior assumes that low quality is rare but persistent.
    risk = F.when(F.col("after_low"), 0.6).otherwise(0.05)
    for depth in range(1, len(_FEATURES) + 1):
        feature_cols = _FEATURES[:depth]
        stats_col = f"seen_{depth}"
        stats = (
            hourly_features.filter(is_training)
            .groupBy(*feature_cols)
            .agg(label_counts.alias(stats_col))
        )
        scored = lookup(scored, F.broadcast(stats), feature_cols)
        low_count = F.zeroifnull(f"{stats_col}.low")
        total_count = F.zeroifnull(f"{stats_col}.all")
        risk = (low_count + _PRIOR_HOURS * risk) / (total_count + _PRIOR_HOURS)
    return scored.select("tag_id", "hour_start", risk.alias("risk"), "was_low")


def _build_hourly_features(facts: DataFrame, good_quality: int) -> DataFrame:
    last_low_time = F.max(F.when(is_low_quality(good_quality), F.col(TIME)))
    tag_window = Window.partitionBy("tag_id").orderBy("hour_start")
    onsets = F.count_if(F.col("was_low") & ~F.col("after_low")).over(
        rows_before(tag_window)
    )
    hours_at_risk = F.count_if(~F.col("after_low")).over(rows_before(tag_window))
    return (
        facts.filter(F.col("quality").isNotNull())
        .groupBy("tag_id", period_start(TIME, HOUR).alias("hour_start"))
        .agg(
            last_low_time.isNotNull().alias("was_low"),
            last_low_time.eqNullSafe(F.max(TIME)).alias("ends_low"),
        )
        .withColumn("after_low", F.lag("was_low").over(tag_window))
        .withColumn("still_low", F.lag("ends_low").over(tag_window))
        .withColumn(
            "habit",
            F.floor(
                _LOW_RATE_BUCKETS * F.sqrt(onsets / (hours_at_risk + _PRIOR_HOURS))
            ),
        )
        .filter(F.col("after_low").isNotNull())
    )
