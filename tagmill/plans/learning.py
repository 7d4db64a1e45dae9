"""ML jobs on the fact history. Jobs with a ``cutoff`` train before it and score from it onward."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagmill.models import forecast, joint_behaviour, profiles, quality_risk
from tagmill.plans.common import TRAINING_CUTOFF
from tagmill.sources.datasets import FACT_HISTORY


def similar_tag_profiles(
    spark: SparkSession, data_dir: str, peers: int = 5
) -> DataFrame:
    """Find each tag's nearest neighbours by daily profile, across all plants."""
    return profiles.similar_tag_profiles(FACT_HISTORY.read(spark, data_dir), peers)


def cluster_daily_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster tags by the shape of their daily profile."""
    return profiles.cluster_daily_profiles(
        FACT_HISTORY.read(spark, data_dir), clusters, seed
    )


def forecast_hourly_values(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each tag's next 24 hourly means from its daily seasonality."""
    return forecast.forecast_hourly_values(FACT_HISTORY.read(spark, data_dir), cutoff)


def predict_low_quality(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each tag's risk of low-quality readings per upcoming hour from its history."""
    return quality_risk.predict_low_quality(FACT_HISTORY.read(spark, data_dir), cutoff)


def estimate_from_siblings(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate each tag's value from its asset's other tags, as a fallback for a failed sensor."""
    return joint_behaviour.estimate_from_siblings(
        FACT_HISTORY.read(spark, data_dir), cutoff
    )


def asset_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score how far each asset's tags deviate from their historical correlations, per hour."""
    return joint_behaviour.asset_anomaly_scores(
        FACT_HISTORY.read(spark, data_dir), cutoff
    )
