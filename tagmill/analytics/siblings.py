"""Analyses across sibling tags, which belong to the same asset."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.analytics.hourly import Columns, HourlySeries, flatten_series
from tagmill.analytics.series import TIME
from tagmill.functions.calendar import HOUR, elapsed, period_number
from tagmill.functions.quality import is_low_quality
from tagmill.operators.distribution import lookup
from tagmill.operators.slicing import Slicing


def alarm_context(facts: DataFrame, lookback: int = 3 * HOUR) -> DataFrame:
    """As-of join each low-quality alarm reading to the latest values of the asset's other tags.

    A range join would compare every trigger with every recent point of the asset. Instead, each
    trigger inserts one probe row into the series of each sibling with a value within ``lookback``,
    and the latest point is forward-filled onto it. Cost grows only with the input and output sizes.
    """
    period = period_number(TIME, lookback)
    lag = F.col("lag")
    sibling_facts = facts.filter(F.col("value").isNotNull()).withColumnRenamed(
        "tag_id", "sibling_id"
    )
    sibling_activity = (
        sibling_facts.withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy("asset_id", "sibling_id", (period + lag).alias("period"))
        .agg(
            F.min(F.when(lag == 0, F.col(TIME))).alias("first_within"),
            F.max(F.when(lag == 1, F.col(TIME))).alias("last_before"),
        )
    )
    triggers = facts.filter(F.col("alarm") & is_low_quality())
    triggers = triggers.select(
        "asset_id", "tag_id", TIME, period.alias("period")
    ).distinct()
    has_recent_value = (F.col("sibling_id") != F.col("tag_id")) & (
        (F.col("first_within") <= F.col(TIME))
        | (elapsed("last_before", TIME) <= lookback)
    )
    probes = lookup(
        triggers, sibling_activity, ["asset_id", "period"], "inner", has_recent_value
    )

    # Points have a null tag id here, so they sort before probes with the same timestamp.
    sort_key = F.struct(TIME, "tag_id").alias("place")
    slicing = Slicing.measure(facts.select("asset_id", sort_key), ["asset_id"], "place")
    slicing = slicing.within("sibling_id")
    points = sibling_facts.select("asset_id", "sibling_id", TIME, "value")
    combined = points.unionByName(probes, allowMissingColumns=True)
    timeline = combined.select("asset_id", "sibling_id", sort_key, "value")
    timeline = slicing.without_floods(timeline, F.desc("value"))
    point = F.when(F.col("value").isNotNull(), F.struct(f"place.{TIME}", "value"))
    forward_filled = slicing.with_running_max(slicing.assign(timeline), "latest", point)
    return forward_filled.filter(F.col("value").isNull()).select(
        "asset_id",
        "place.tag_id",
        F.col(f"place.{TIME}").alias("trigger_time"),
        "sibling_id",
        F.col(f"latest.{TIME}").alias("sibling_time"),
        F.col("latest.value").alias("sibling_value"),
    )


def sibling_tag_correlation(
    facts: DataFrame, min_hours: int = 24, block_size: int = 256
) -> DataFrame:
    """Correlate the hourly means of sibling tag pairs that share at least ``min_hours`` hours.

    Pairs are never shuffled. A *tile* holds the series of two tag blocks and emits the qualifying
    pairs between them, so an asset of any size is distributed over as many tasks as needed. Blocks
    have fewer tags as histories grow, and task memory scales with the number of means it holds.
    """
    series = HourlySeries.of(facts, block_size)
    partner_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = (
        series.rows.filter(F.size("hours") >= min_hours)
        .withColumn("partner", partner_blocks)
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    pairs = series.apply(
        tiles,
        ["asset_id", "low", "high"],
        lambda tile: _compute_tile_correlations(tile, min_hours),
        "asset_id bigint, tag_a bigint, tag_b bigint, shared_hours bigint, correlation double",
    )
    return pairs.withColumn("correlation", F.nanvl("correlation", F.lit(None)))


def _compute_tile_correlations(tile: pa.Table, min_hours: int) -> Iterator[Columns]:
    row_ids, hour_ranks, means = flatten_series(tile)
    assets, tags, block, partner = (
        tile[name].to_numpy() for name in ("asset_id", "tag_id", "block", "partner")
    )
    for a, (start, end) in enumerate(
        pairwise(np.searchsorted(row_ids, np.arange(len(tile) + 1)))
    ):
        means_by_hour = np.full(hour_ranks.max() + 1, np.nan)
        means_by_hour[hour_ranks[start:end]] = means[start:end]
        is_shared = (block[row_ids[end:]] == partner[a]) & ~np.isnan(
            means_by_hour[hour_ranks[end:]]
        )
        shared = end + np.flatnonzero(is_shared)
        b, group_starts, counts = np.unique(
            row_ids[shared], return_index=True, return_counts=True
        )
        x, y = (
            _centre_means(side, group_starts, counts)
            for side in (means_by_hour[hour_ranks[shared]], means[shared])
        )
        xx, yy, xy = (
            np.add.reduceat(product, group_starts) for product in (x * x, y * y, x * y)
        )
        denominator = np.sqrt(xx) * np.sqrt(yy)
        pairs = {
            "asset_id": assets[b],
            "tag_a": np.full(len(b), tags[a]),
            "tag_b": tags[b],
            "shared_hours": counts,
            "correlation": np.clip(
                xy / np.where(denominator > 0, denominator, np.nan), -1, 1
            ),
        }
        yield {name: column[counts >= min_hours] for name, column in pairs.items()}


def _centre_means(
    means: np.ndarray, group_starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Subtract each group's mean from its values. A constant group yields exact zeros."""
    offsets = means - means[group_starts].repeat(counts)
    return offsets - (np.add.reduceat(offsets, group_starts) / counts).repeat(counts)
