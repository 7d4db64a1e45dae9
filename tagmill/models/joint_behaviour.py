"""Factor analysis of each asset's tags, for value estimation and anomaly detection.

The standardised hourly means of an asset's tags are modelled as a few shared latent factors, such
as load and weather, plus per-tag noise. The model gives each tag's expected value conditional on
the other tags in the same hour, even when some of them are missing.

One model is fitted per asset by expectation-maximisation (EM). A tag depends on its siblings only
through hourly sums, so the tags of a large asset are partitioned into blocks whose partial sums are
combined after each iteration. Partitioning distributes the work without changing the result.
"""

from datetime import datetime
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmill.functions.arrow import to_matrix
from tagmill.functions.calendar import HOUR, period_number, to_epoch_micros
from tagmill.functions.numbers import mean_of
from tagmill.operators.distribution import lookup
from tagmill.sources.workspace import materialize, materialize_counting

_ESTIMATES_SCHEMA = "asset_id bigint, tag_id bigint, hour bigint, estimate double, actual double, surprise double"
_BLOCK_KEYS = ["asset_id", "block"]
_NUM_FACTORS = 2
_NUM_ITERATIONS = 12
# Target hourly means per task: for a block of a large asset, and for a bucket of small assets.
_BLOCK_ROWS = 1_000_000
_BUNDLE_ROWS = 20_000
# Clip inputs to this many standard deviations so that an outlier doesn't distort sibling estimates.
_MAX_Z = 3.0
# Lower bound on a tag's noise, as a fraction of its variance.
_MIN_NOISE = 0.1


def estimate_from_siblings(
    facts: DataFrame,
    cutoff: datetime,
    min_hours: int = 24,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Estimate each hourly mean from the cutoff onwards using the asset's other tags.

    ``estimate`` is the value that would be imputed if the sensor had failed. Hours in which no
    other eligible tag of the asset has data are omitted.
    """
    estimates = _compute_estimates(facts, cutoff, min_hours, block_rows)
    return estimates.select("asset_id", "tag_id", "hour_start", "estimate", "actual")


def asset_anomaly_scores(
    facts: DataFrame,
    cutoff: datetime,
    min_hours: int = 24,
    max_residual: float = 5.0,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Score each asset's deviation from its usual joint behaviour, per hour from the cutoff onwards.

    A tag's standardised residual (``surprise``) is its deviation from the sibling-based estimate,
    in predictive standard deviations. ``score`` is the root mean square of the residuals, so it is
    near 1 in normal hours, even when all tags rise together. ``suspect_tag_id`` has the largest
    absolute residual, and the hour is an anomaly when that exceeds ``max_residual``.
    """
    abs_residual = F.abs("surprise")
    return (
        _compute_estimates(facts, cutoff, min_hours, block_rows)
        .groupBy("asset_id", "hour_start")
        .agg(
            F.count("*").alias("tag_count"),
            F.sqrt(F.avg(abs_residual * abs_residual)).alias("score"),
            F.max(F.struct(abs_residual, "tag_id"))["tag_id"].alias("suspect_tag_id"),
            F.max(abs_residual).alias("suspect_surprise"),
            (F.max(abs_residual) > max_residual).alias("is_anomaly"),
        )
    )


def _compute_estimates(
    facts: DataFrame, cutoff: datetime, min_hours: int, block_rows: int
) -> DataFrame:
    """Estimate eligible tags' means from the cutoff onwards, for hours where a sibling has data."""
    means, n_rows = materialize_counting(
        _eligible_hourly_means(facts, cutoff, min_hours), F.lit(True)
    )
    results, small_asset_means = [], means
    if n_rows > block_rows:
        sizes = means.groupBy("asset_id").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
        large_assets, n_large = materialize_counting(
            sizes.filter("blocks > 1"), F.lit(True)
        )
        if n_large:
            small_asset_means = lookup(means, large_assets, ["asset_id"], "left_anti")
            results.append(
                _estimate_in_blocks(lookup(means, large_assets, ["asset_id"], "inner"))
            )
    buckets = small_asset_means.groupBy(
        F.pmod(F.xxhash64("asset_id"), F.lit(n_rows // _BUNDLE_ROWS + 1))
    )
    estimates = reduce(
        DataFrame.union,
        results,
        buckets.applyInArrow(_estimate_in_memory, _ESTIMATES_SCHEMA),
    )
    return estimates.withColumn("hour_start", F.timestamp_micros(F.col("hour") * HOUR))


def _eligible_hourly_means(
    facts: DataFrame, cutoff: datetime, min_hours: int
) -> DataFrame:
    """Return hourly means for tags with at least ``min_hours`` training means, not all equal."""
    id_cols = (
        F.col(name).cast("bigint").alias(name) for name in ("asset_id", "tag_id")
    )
    means = (
        facts.filter(F.col("value").isNotNull())
        .groupBy(*id_cols, period_number("payload_timestamp", HOUR).alias("hour"))
        .agg(mean_of(F.col("value")).alias("actual"))
        .withColumn("is_training", F.col("hour") < to_epoch_micros(cutoff) // HOUR)
    )
    by_tag = Window.partitionBy("asset_id", "tag_id")
    train_value = F.when(F.col("is_training"), F.col("actual"))
    has_variance = F.min(train_value).over(by_tag) < F.max(train_value).over(by_tag)
    with_stats = means.withColumns(
        {
            "qualifies": (F.count(train_value).over(by_tag) >= min_hours)
            & has_variance,
            "level": F.avg(train_value).over(by_tag),
            "spread": F.stddev_pop(train_value).over(by_tag),
        }
    )
    return with_stats.filter("qualifies").drop("qualifies")


def _estimate_in_memory(means: pa.Table) -> pa.Table:
    block, totals = _TagBlock(means), None
    for _ in range(_NUM_ITERATIONS):
        params = block.fit(totals)
        totals = block.hourly_sums(*params)
    return block.expectations(*params, totals)


def _estimate_in_blocks(means: DataFrame) -> DataFrame:
    """Run a distributed ``_estimate_in_memory``, with one pass over the blocks per iteration."""
    block_id = F.pmod(F.xxhash64("tag_id"), F.col("blocks"))
    means = materialize(means.withColumn("block", block_id))
    blocks = means.groupBy(*_BLOCK_KEYS)
    n_stats = _NUM_FACTORS**2 + _NUM_FACTORS + 1

    def get_totals(state: pa.Table, name: str) -> np.ndarray | None:
        return (
            None if state[name].null_count else to_matrix(state.sort_by("hour")[name])
        )

    def run_em_step(block_means: pa.Table, state: pa.Table) -> pa.Table:
        block = _TagBlock(block_means)
        sums = block.hourly_sums(*block.fit(get_totals(state, "totals")))
        return state.sort_by("hour").append_column("sums", pa.array(list(sums)))

    def predict(block_means: pa.Table, state: pa.Table) -> pa.Table:
        block = _TagBlock(block_means)
        return block.expectations(
            *block.fit(get_totals(state, "earlier")), get_totals(state, "totals")
        )

    # The state has one row per block and hour, with the asset's totals from the last two iterations.
    null_totals = dict.fromkeys(
        ("earlier", "totals"), F.lit(None).cast("array<double>")
    )
    state = materialize(
        means.select(*_BLOCK_KEYS, "hour").distinct().withColumns(null_totals)
    )
    sums_schema = state.withColumn("sums", F.col("totals")).schema
    by_asset_hour = Window.partitionBy("asset_id", "hour")
    totals = F.array(
        *(F.sum(F.col("sums")[index]).over(by_asset_hour) for index in range(n_stats))
    )
    for _ in range(_NUM_ITERATIONS):
        sums = blocks.cogroup(state.groupBy(*_BLOCK_KEYS)).applyInArrow(
            run_em_step, sums_schema
        )
        next_state = sums.withColumns({"earlier": F.col("totals"), "totals": totals})
        state = materialize(next_state.drop("sums"))
    return blocks.cogroup(state.groupBy(*_BLOCK_KEYS)).applyInArrow(
        predict, _ESTIMATES_SCHEMA
    )


class _TagBlock:
    """All hourly means for a set of tags from one or more assets. Sums are sorted by asset, hour."""

    def __init__(self, means: pa.Table):
        self.means = means
        asset, tag, hour = (
            means[name].to_numpy() for name in ("asset_id", "tag_id", "hour")
        )
        self.tag = _dense_pair_index(asset, tag)
        self.hour = _dense_pair_index(asset, hour)
        self.level = means["level"].to_numpy()
        self.spread = means["spread"].to_numpy()
        self.z = (means["actual"].to_numpy() - self.level) / self.spread
        self.tamed = np.clip(self.z, -_MAX_Z, _MAX_Z)
        self.is_training = means["is_training"].to_numpy()
        self.tag_ids = np.zeros(self.tag.max() + 1, np.int64)
        self.tag_ids[self.tag] = tag

    def fit(self, totals: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Fit each tag's loadings and noise by regressing on the factors inferred from ``totals``."""
        if totals is None:
            # Initial loadings are arbitrary, but must differ between tags and depend only on ids.
            angles = np.outer(
                self.tag_ids % 2**20 + 1, 1 + np.sqrt(np.arange(2, _NUM_FACTORS + 2))
            )
            return np.sin(angles), np.full(len(angles), _MIN_NOISE)
        precision, information, _ = _unpack_factor_stats(totals)
        covariance = np.linalg.inv(np.eye(_NUM_FACTORS) + precision)
        factors = np.einsum("hij,hj->hi", covariance, information)
        moments = covariance + np.einsum("hi,hj->hij", factors, factors)

        tag, hour, z = (
            column[self.is_training] for column in (self.tag, self.hour, self.tamed)
        )
        products = _sum_by_group(tag, z[:, None] * factors[hour])
        loadings = np.linalg.solve(
            _sum_by_group(tag, moments[hour]), products[..., None]
        )[..., 0]
        squared_error = np.bincount(tag, z * z) - (loadings * products).sum(axis=1)
        return loadings, np.maximum(squared_error / np.bincount(tag), _MIN_NOISE)

    def hourly_sums(self, loadings: np.ndarray, noise: np.ndarray) -> np.ndarray:
        return _sum_by_group(self.hour, self._contributions(loadings, noise))

    def expectations(
        self, loadings: np.ndarray, noise: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        """Return a leave-one-out estimate of each hourly mean after the training period."""
        sibling_totals = totals[self.hour] - self._contributions(loadings, noise)
        indices = np.flatnonzero(
            ~self.is_training & (_unpack_factor_stats(sibling_totals)[2] > 0)
        )
        precision, information, _ = _unpack_factor_stats(sibling_totals[indices])
        tag_loadings = loadings[self.tag[indices]]
        gain = np.linalg.solve(
            np.eye(_NUM_FACTORS) + precision, tag_loadings[..., None]
        )[..., 0]
        expected_z = (gain * information).sum(axis=1)
        variance = noise[self.tag[indices]] + (gain * tag_loadings).sum(axis=1)
        selected = self.means.take(indices)
        return pa.table(
            {
                **{
                    name: selected[name]
                    for name in ("asset_id", "tag_id", "hour", "actual")
                },
                "estimate": self.level[indices] + self.spread[indices] * expected_z,
                "surprise": (self.z[indices] - expected_z) / np.sqrt(variance),
            }
        )

    def _contributions(self, loadings: np.ndarray, noise: np.ndarray) -> np.ndarray:
        weighted = loadings / noise[:, None]
        precision = np.einsum("ti,tj->tij", weighted, loadings).reshape(
            len(loadings), -1
        )
        information = weighted[self.tag] * self.tamed[:, None]
        return np.column_stack(
            [precision[self.tag], information, np.ones(len(information))]
        )


def _unpack_factor_stats(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split summed factor statistics into precision matrices, information vectors and tag counts."""
    precision = sums[:, : _NUM_FACTORS**2].reshape(-1, _NUM_FACTORS, _NUM_FACTORS)
    return precision, sums[:, _NUM_FACTORS**2 : -1], sums[:, -1]


def _dense_pair_index(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each ``(major, minor)`` pair."""
    major_rank, minor_rank = (
        np.unique(column, return_inverse=True)[1] for column in (major, minor)
    )
    return np.unique(major_rank * len(minor) + minor_rank, return_inverse=True)[1]


def _sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    columns = values.reshape(len(values), -1).T
    return np.column_stack([np.bincount(groups, c) for c in columns]).reshape(
        -1, *values.shape[1:]
    )
