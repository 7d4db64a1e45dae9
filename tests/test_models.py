"""Tests that models beat simple baselines on held-out hours and do not leak future data."""

import math
import random
import statistics
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagmill.functions.calendar import timestamp_literal
from tagmill.models.forecast import forecast_hourly_values
from tagmill.models.joint_behaviour import asset_anomaly_scores, estimate_from_siblings
from tagmill.models.profiles import cluster_daily_profiles
from tagmill.models.quality_risk import predict_low_quality
from tagmill.operators.neighbours import nearest_neighbours
from tagmill.plans import learning
from tagmill.plans.common import TRAINING_CUTOFF as CUTOFF
from tagmill.sources.datasets import FACT_HISTORY
from tests.builders import at, create_df, group_by_key, read_rows
from tests.compare import assert_same_rows, rows_of

EDGE_CASE_CUTOFF = at(28)


def hour_of(fact: dict):
    return fact["payload_timestamp"].replace(minute=0, second=0, microsecond=0)


def compute_period_means(data_dir: str, series_fn, period_fn) -> dict[object, dict]:
    """Return the mean value per period for each series."""
    facts = (
        fact for fact in read_rows(data_dir, FACT_HISTORY) if fact["value"] is not None
    )
    groups = group_by_key(
        ((series_fn(fact), period_fn(fact)), fact["value"]) for fact in facts
    )
    means = (
        (key, (period, float(statistics.mean(values))))
        for (key, period), values in groups.items()
    )
    return {key: dict(pairs) for key, pairs in group_by_key(means).items()}


def select_training_means(means: dict) -> dict[object, list[float]]:
    before_cutoff = {
        key: [mean for hour, mean in means[key].items() if hour < CUTOFF]
        for key in means
    }
    return {
        key: values
        for key, values in before_cutoff.items()
        if len(values) >= 24 and len(set(values)) > 1
    }


def compute_error_relative_to_baseline(
    predictions: list[tuple], training: dict
) -> float:
    """Return the scaled error of (series, predicted, actual) rows relative to the mean baseline."""
    model_error = sum(
        abs(predicted - actual) / np.std(training[key])
        for key, predicted, actual in predictions
    )
    baseline_error = sum(
        abs(np.mean(training[k]) - actual) / np.std(training[k])
        for k, _, actual in predictions
    )
    return model_error / baseline_error


def compute_standardized_profiles(data_dir: str) -> dict[int, np.ndarray]:
    slot_means = compute_period_means(
        data_dir, lambda fact: fact["tag_id"], lambda fact: hour_of(fact).hour // 2
    )
    complete_profiles = {
        tag: np.array([s[n] for n in range(12)])
        for tag, s in slot_means.items()
        if len(s) == 12
    }
    return {
        tag: (p - p.mean()) / p.std()
        for tag, p in complete_profiles.items()
        if p.min() < p.max()
    }


def compute_roc_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores, float)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def perturb_facts_from(facts_df, start_time, column: str, condition=None):
    """Overwrite `column` with a constant from `start_time` on, limited by `condition` if given."""
    is_in_range = F.col("payload_timestamp") >= timestamp_literal(start_time)
    should_perturb = is_in_range if condition is None else is_in_range & condition
    return facts_df.withColumn(
        column, F.when(should_perturb, 7).otherwise(F.col(column))
    )


def test_forecasts_beat_mean_baseline(spark, data_dir):
    means = compute_period_means(data_dir, lambda fact: fact["tag_id"], hour_of)
    training = select_training_means(means)
    rows = rows_of(learning.forecast_hourly_values(spark, data_dir))
    hours = [at(29, n) for n in range(24)]
    expected = [(tag, hour, means[tag].get(hour)) for tag in training for hour in hours]
    assert_same_rows([(tag, hour, actual) for tag, hour, _, actual in rows], expected)
    predictions = [
        (tag, forecast, actual)
        for tag, _, forecast, actual in rows
        if actual is not None
    ]
    assert compute_error_relative_to_baseline(predictions, training) <= 0.8


def test_forecasts_ignore_data_after_cutoff(spark, odd_dir):
    facts_df = FACT_HISTORY.read(spark, odd_dir)
    forecasts = rows_of(
        forecast_hourly_values(facts_df, EDGE_CASE_CUTOFF).drop("actual")
    )
    perturbed_df = forecast_hourly_values(
        perturb_facts_from(facts_df, EDGE_CASE_CUTOFF, "value"), EDGE_CASE_CUTOFF
    )
    assert forecasts and all(math.isfinite(row[-1]) for row in forecasts)
    assert_same_rows(perturbed_df.drop("actual"), forecasts)


def test_sibling_estimates_beat_mean_baseline(spark, data_dir):
    means = compute_period_means(
        data_dir, lambda fact: (fact["asset_id"], fact["tag_id"]), hour_of
    )
    training = select_training_means(means)
    holdout = [
        key + entry
        for key in training
        for entry in means[key].items()
        if entry[0] >= CUTOFF
    ]
    tags_by_asset_hour = group_by_key(
        ((asset, hour), tag) for asset, tag, hour, _ in holdout
    )
    estimates_df = learning.estimate_from_siblings(spark, data_dir)
    expected = [row for row in holdout if len(tags_by_asset_hour[row[0], row[2]]) > 1]
    assert_same_rows(estimates_df.drop("estimate"), expected)
    predictions = [(row[:2], *row[3:]) for row in rows_of(estimates_df)]
    assert compute_error_relative_to_baseline(predictions, training) <= 0.85


def test_estimates_ignore_target_tag_values_after_cutoff(spark, odd_dir):
    facts_df = FACT_HISTORY.read(spark, odd_dir)
    is_target = F.col("tag_id") == 1
    original, perturbed = (
        rows_of(
            estimate_from_siblings(df, EDGE_CASE_CUTOFF)
            .filter(is_target)
            .drop("actual")
        )
        for df in (
            facts_df,
            perturb_facts_from(facts_df, EDGE_CASE_CUTOFF, "value", is_target),
        )
    )
    assert original and all(math.isfinite(row[-1]) for row in original)
    assert_same_rows(perturbed, original)


def test_flags_tag_diverging_from_siblings_but_not_correlated_peak(spark):
    rng = random.Random(0)
    peak_hour = 80
    fault_hour = 85
    rows = []
    for hour in range(96):
        load = {peak_hour: 2.5, fault_hour: 1.5}.get(hour, rng.gauss(0, 1))
        for tag, gain in enumerate((1, -20, 300, 4, 5)):
            level = rng.gauss(-load if (hour, tag) == (fault_hour, 3) else load, 0.1)
            rows.append((1, tag, at(26, hour), Decimal(f"{gain * level:.6f}")))
    schema = "asset_id bigint, tag_id bigint, payload_timestamp timestamp, value decimal(38,9)"
    scores_df = asset_anomaly_scores(create_df(spark, schema, rows), CUTOFF)
    assert scores_df.count() == 24
    anomalies_df = scores_df.filter("is_anomaly").select("hour_start", "suspect_tag_id")
    assert rows_of(anomalies_df) == [(at(26, fault_hour), 3)]


def test_estimates_are_unaffected_by_block_size_and_idle_tags(spark):
    rng = random.Random(0)
    active_rows = [
        (1, tag, at(26, hour), Decimal(f"{gain * rng.gauss(load, 0.1):.6f}"))
        for hour, load in enumerate(rng.gauss(0, 1) for _ in range(96))
        for tag, gain in enumerate((1, -1, 1, 1, -1))
        if rng.random() < 0.9
    ]
    idle_rows = [
        (1, tag, at(26, hour), Decimal(1)) for tag in range(10, 610) for hour in (0, 80)
    ]
    schema = "asset_id bigint, tag_id bigint, payload_timestamp timestamp, value decimal(38,9)"
    expected = rows_of(
        estimate_from_siblings(create_df(spark, schema, active_rows), CUTOFF)
    )
    assert (
        statistics.mean(abs(estimate - actual) for *_, estimate, actual in expected)
        < 0.15
    )
    combined_df = create_df(spark, schema, active_rows + idle_rows)
    assert_same_rows(estimate_from_siblings(combined_df, CUTOFF), expected)
    assert_same_rows(
        estimate_from_siblings(combined_df, CUTOFF, block_rows=50), expected, 1e-6
    )


def test_anomalies_are_rare_in_normal_data(spark, data_dir):
    scores_df = learning.asset_anomaly_scores(spark, data_dir)
    median_score, anomaly_rate = scores_df.agg(
        F.median("score"), F.avg(F.col("is_anomaly").cast("int"))
    ).first()
    assert 0.5 < median_score < 1.5
    assert 0 < anomaly_rate < 0.1


def test_risk_auc_is_comparable_to_persistence_baseline(spark, data_dir):
    facts = (
        fact
        for fact in read_rows(data_dir, FACT_HISTORY)
        if fact["quality"] is not None
    )
    low_quality_by_hour = sorted(
        group_by_key(
            ((f["tag_id"], hour_of(f)), f["quality"] < 192) for f in facts
        ).items()
    )
    prev_labels = {
        (*key, any(flags)): any(prev_flags)
        for (prev_key, prev_flags), (key, flags) in zip(
            low_quality_by_hour, low_quality_by_hour[1:]
        )
        if prev_key[0] == key[0] and key[1] >= CUTOFF
    }
    tags, hour_starts, risks, labels = zip(
        *rows_of(learning.predict_low_quality(spark, data_dir))
    )
    keys = list(zip(tags, hour_starts, labels))
    assert sorted(keys) == sorted(prev_labels)
    assert all(0 <= risk <= 1 for risk in risks)
    baseline_auc = compute_roc_auc([prev_labels[key] for key in keys], labels)
    assert compute_roc_auc(risks, labels) >= baseline_auc - 0.03


def test_risk_depends_only_on_earlier_facts(spark, odd_dir):
    facts_df = FACT_HISTORY.read(spark, odd_dir).dropna(subset="quality")
    noon = at(28, 12)
    original, perturbed = (
        rows_of(
            predict_low_quality(df, EDGE_CASE_CUTOFF).filter(
                F.col("hour_start") <= timestamp_literal(noon)
            )
        )
        for df in (facts_df, perturb_facts_from(facts_df, noon, "quality"))
    )
    assert original
    assert_same_rows([row[:3] for row in perturbed], [row[:3] for row in original])


def test_peers_are_the_most_similar_profiles(spark, data_dir):
    profiles = compute_standardized_profiles(data_dir)
    peers_by_tag = group_by_key(
        (r[0], r[1:]) for r in rows_of(learning.similar_tag_profiles(spark, data_dir))
    )
    assert peers_by_tag.keys() == profiles.keys()
    top_k_hits = []
    for tag, rows in peers_by_tag.items():
        exact_scores = {
            peer: profiles[tag] @ profiles[peer] / 12
            for peer in profiles
            if peer != tag
        }
        ranks, peers, similarities = zip(*sorted(rows))
        assert ranks == (1, 2, 3, 4, 5) and len(set(peers)) == 5
        assert similarities == pytest.approx(
            sorted((exact_scores[peer] for peer in peers), reverse=True)
        )
        top_k_hits += [
            score >= sorted(exact_scores.values())[-5] - 0.001 for score in similarities
        ]
    assert np.mean(top_k_hits) >= 0.9


def test_neighbour_recall_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(4_500, 11))
    vectors[3_000:] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = create_df(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    matches = rows_of(nearest_neighbours(vectors_df, 5))
    fifth_best_scores = np.sort(vectors @ vectors.T, axis=1)[:, -6]
    assert len(
        {(query, neighbour) for query, _, neighbour, _ in matches if query != neighbour}
    ) == 5 * len(vectors)
    assert (
        np.mean([row[3] >= fifth_best_scores[row[0]] - 0.001 for row in matches]) >= 0.9
    )


def test_clusters_are_compact_and_deterministic(spark, data_dir):
    profiles = compute_standardized_profiles(data_dir)
    rows = rows_of(learning.cluster_daily_profiles(spark, data_dir))
    profiles_by_cluster = group_by_key(
        (cluster, profiles[tag]) for tag, cluster, _ in rows
    )
    centroids = {
        cluster: np.mean(members, axis=0)
        for cluster, members in profiles_by_cluster.items()
    }
    assert sorted(row[0] for row in rows) == sorted(profiles)
    assert centroids.keys() <= set(range(6))

    is_nearest = []
    for tag, cluster, distance in rows:
        distances = {
            key: np.linalg.norm(profiles[tag] - centroid)
            for key, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-5)
        is_nearest.append(min(distances, key=distances.get) == cluster)
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert statistics.mean(is_nearest) >= 0.95
    assert sum(distance**2 for *_, distance in rows) <= 0.4 * total_sum_of_squares
    repartitioned_df = FACT_HISTORY.read(spark, data_dir).repartition(5)
    assert_same_rows(cluster_daily_profiles(repartitioned_df), rows)


def test_handles_fewer_tags_than_peers_or_clusters(spark, odd_dir):
    tags = compute_standardized_profiles(odd_dir).keys()
    peers_df = learning.similar_tag_profiles(spark, odd_dir).select("tag_id", "peer_id")
    assert_same_rows(
        peers_df, [(tag, peer) for tag in tags for peer in tags if tag != peer]
    )
    clusters_df = learning.cluster_daily_profiles(spark, odd_dir).select(
        "tag_id", "distance"
    )
    assert_same_rows(clusters_df, [(tag, 0.0) for tag in tags])
