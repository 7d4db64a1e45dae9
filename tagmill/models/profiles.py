"""Daily profiles per tag, normalised to be independent of offset and scale."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmill.analytics.series import TIME
from tagmill.functions.calendar import DAY, period_number
from tagmill.functions.numbers import mean_of
from tagmill.operators.distribution import lookup
from tagmill.operators.neighbours import nearest_neighbours
from tagmill.sources.workspace import materialize, materialize_counting

SLOTS_PER_DAY = 12

_PROFILES_PER_TASK = 50_000


def daily_profiles(facts: DataFrame) -> DataFrame:
    """Compute each tag's ``profile``: its standardised mean value per two-hour slot of the UTC day.

    Tags with an empty slot or a constant profile are excluded.
    """
    slot = F.pmod(
        period_number(TIME, DAY // SLOTS_PER_DAY), F.lit(SLOTS_PER_DAY)
    ).alias("slot")
    profile = F.col("profile")
    return (
        facts.filter(F.col("value").isNotNull())
        .groupBy(F.col("tag_id").cast("bigint").alias("tag_id"), slot)
        .agg(mean_of(F.col("value")).alias("mean"))
        .groupBy("tag_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "mean")))["mean"].alias(
                "profile"
            )
        )
        .filter(
            (F.size(profile) == SLOTS_PER_DAY)
            & (F.array_min(profile) < F.array_max(profile))
        )
        .withColumn("level", _array_sum(profile) / SLOTS_PER_DAY)
        .withColumn("profile", F.transform(profile, lambda x: x - F.col("level")))
        .withColumn(
            "spread",
            F.sqrt(_array_sum(F.transform(profile, lambda x: x * x)) / SLOTS_PER_DAY),
        )
        .select(
            "tag_id",
            F.transform(profile, lambda x: x / F.col("spread")).alias("profile"),
        )
    )


def similar_tag_profiles(facts: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each tag's nearest neighbours across all assets by daily profile correlation.

    The search is approximate, but the ``similarity`` of each returned pair is exact.
    """
    unit_vector = F.transform("profile", lambda x: x / math.sqrt(SLOTS_PER_DAY))
    vectors = daily_profiles(facts).select(
        F.col("tag_id").alias("id"), unit_vector.alias("vector")
    )
    neighbours = nearest_neighbours(materialize(vectors), num_peers)
    return neighbours.toDF("tag_id", "peer_rank", "peer_id", "similarity")


def cluster_daily_profiles(
    facts: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each tag's k-means ``cluster`` and its ``distance`` from the cluster centroid."""
    profiles, profile_count = materialize_counting(daily_profiles(facts), F.lit(True))
    if profile_count == 0:
        return profiles.select(
            "tag_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    profiles = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The seed only makes clustering reproducible if the row order is deterministic.
    num_partitions = math.ceil(profile_count / _PROFILES_PER_TASK)
    sorted_profiles = profiles.repartition(
        num_partitions, "tag_id"
    ).sortWithinPartitions("tag_id")
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(predictionCol="cluster", k=num_clusters, seed=seed, solver="row")
    clustered = kmeans.fit(sorted_profiles).transform(profiles)

    centroid = F.array(
        *(F.avg(F.col("profile")[slot]) for slot in range(SLOTS_PER_DAY))
    ).alias("centre")
    centroids = F.broadcast(clustered.groupBy("cluster").agg(centroid))
    squared_diffs = F.zip_with("profile", "centre", lambda x, c: (x - c) * (x - c))
    return lookup(clustered, centroids, ["cluster"]).select(
        "tag_id", "cluster", F.sqrt(_array_sum(squared_diffs)).alias("distance")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
