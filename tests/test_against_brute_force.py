"""Compare distributed algorithms with brute-force Python or SQL reference implementations."""

import math
import random
import statistics
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest

from tagmill.analytics import deadband, hourly
from tagmill.analytics.baselines import clipped_baselines
from tagmill.analytics.deadband import deadband_compression
from tagmill.analytics.siblings import sibling_tag_correlation
from tagmill.analytics.spikes import rolling_spikes
from tagmill.functions.calendar import HOUR
from tagmill.operators.fuzzy import find_fuzzy_matches
from tagmill.operators.graphs import connected_components
from tagmill.operators.slicing import SLICE_ROWS_SETTING
from tagmill.plans import reports, reports_sql, signals_sql
from tagmill.session import session_settings
from tagmill.sources.datasets import (
    ASSET_REGISTER,
    ERROR_HISTORY,
    FACT_HISTORY,
    TAG_CACHE,
)
from tests.builders import (
    at,
    create_df,
    group_by_key,
    read_rows,
    create_text_df,
    write_dataset,
)
from tests.compare import assert_matches_sql, assert_same_rows

POINTS_SCHEMA = "tag_id bigint, payload_timestamp timestamp, value decimal(38,9)"


def read_non_null_facts(data_dir: str) -> list[tuple]:
    facts = (
        fact for fact in read_rows(data_dir, FACT_HISTORY) if fact["value"] is not None
    )
    return [
        (fact["tag_id"], fact["payload_timestamp"], fact["value"]) for fact in facts
    ]


def build_series_by_tag(facts: list[tuple]) -> dict[int, list[tuple]]:
    max_values = {(tag, time): value for tag, time, value in sorted(facts)}
    return group_by_key(
        (tag, (time, value)) for (tag, time), value in max_values.items()
    )


def brute_force_downsample(facts: list[tuple]) -> list[tuple]:
    retained = []
    for tag, series in build_series_by_tag(facts).items():
        values = [Fraction(value) for _, value in series]
        threshold = (max(values) - min(values)) / 20
        last_index = -1
        for index, value in enumerate(values):
            if (
                index in (0, len(values) - 1)
                or abs(value - values[last_index]) > threshold
            ):
                retained.append((tag, *series[index], index - last_index - 1))
                last_index = index
    return retained


def brute_force_clipped_baselines(facts: list[tuple]) -> list[tuple]:
    baselines = []
    for tag, values in group_by_key((tag, value) for tag, _, value in facts).items():
        retained, iterations = values, 0
        while True:
            mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
            inliers = [
                v
                for v in retained
                if not stddev or round(abs(v - mean) / stddev, 6) <= 3
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        counts = (len(retained), len(values) - len(retained), iterations)
        baselines.append(
            (tag, *counts, float(mean), float(stddev), min(retained), max(retained))
        )
    return baselines


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_within_two_edits(text: str, candidates) -> list[tuple[int, str]]:
    similar_length = (other for other in candidates if abs(len(other) - len(text)) <= 2)
    return [
        (d, other) for other in similar_length if (d := edit_distance(text, other)) <= 2
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_deadband_compression_when_counter_slices_exceed_max_entries(spark):
    counter = [(1, at(26, n), Decimal(n)) for n in range(90)]
    compressed_df = deadband_compression(
        create_df(spark, POINTS_SCHEMA, counter), max_entries=2
    )
    assert_same_rows(compressed_df, brute_force_downsample(counter))


@pytest.mark.usefixtures("as_if_huge")
def test_deadband_compression_converges_quickly_for_smooth_hot_tag(spark, monkeypatch):
    sine_wave = [
        (1, at(26, n / 60), Decimal(f"{math.sin(n / 2000):.9f}")) for n in range(40_000)
    ]
    materialize_spy = mock.Mock(wraps=deadband.materialize_counting)
    monkeypatch.setattr(deadband, "materialize_counting", materialize_spy)
    with session_settings(spark, {SLICE_ROWS_SETTING: "400"}):
        compressed_df = deadband_compression(
            create_df(spark, POINTS_SCHEMA, sine_wave), max_entries=64
        )
    assert_same_rows(compressed_df, brute_force_downsample(sine_wave))
    assert materialize_spy.call_count <= 8


@pytest.mark.usefixtures("as_if_huge")
def test_sigma_clipping_when_both_tails_span_many_slices(spark):
    rng = random.Random(0)
    heavy_tails = [
        (tag, at(1), Decimal(f"{rng.choice([-1, 1]) / rng.random() ** tag:.2f}"))
        for tag in (1, 2)
        for _ in range(300)
    ]
    assert_same_rows(
        clipped_baselines(create_df(spark, POINTS_SCHEMA, heavy_tails)),
        brute_force_clipped_baselines(heavy_tails),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_rolling_spikes_are_numerically_stable_after_level_shift(spark):
    rng = random.Random(0)
    noise = [
        Decimal(rng.randrange(5) + 40 * (n % 37 == 36)) / 10**9 for n in range(300)
    ]
    values = [offset + 10**12 * (n // 100) for n, offset in enumerate(noise)]
    expected = []
    for n, value in list(enumerate(values))[10:]:
        baseline = values[max(n - 12, 0) : n]
        mean = statistics.mean(baseline)
        stddev = statistics.stdev(baseline)
        if abs(z_score := (value - mean) / stddev) > 4:
            stats = map(float, (mean, stddev, z_score))
            expected.append((1, at(1, n), value, len(baseline), *stats))

    points_df = create_df(
        spark, POINTS_SCHEMA, [(1, at(1, n), value) for n, value in enumerate(values)]
    )
    assert len(expected) > 5
    assert_same_rows(
        rolling_spikes(points_df, lookback=12 * HOUR), expected, tolerance=1e-6
    )


def test_correlations_when_assets_span_many_blocks(spark, data_dir):
    correlations_df = sibling_tag_correlation(
        FACT_HISTORY.read(spark, data_dir), block_size=2
    )
    assert_matches_sql(correlations_df, signals_sql.SIBLING_CORRELATIONS, data_dir)


def test_long_histories_reduce_block_size_without_changing_correlations(spark):
    rng = random.Random(0)
    series = [
        {hour: rng.randrange(100) for hour in range(40 * tag, 40 * tag + 110)}
        for tag in range(12)
    ]
    expected = []
    for a, b in combinations(range(len(series)), 2):
        shared_hours = sorted(series[a].keys() & series[b].keys())
        if len(shared_hours) >= 24:
            x, y = ([series[tag][hour] for hour in shared_hours] for tag in (a, b))
            expected.append((1, a, b, len(shared_hours), statistics.correlation(x, y)))

    points = [
        (1, tag, at(1, hour), Decimal(value))
        for tag, values in enumerate(series)
        for hour, value in values.items()
    ]
    facts_df = create_df(spark, f"asset_id bigint, {POINTS_SCHEMA}", points)
    with mock.patch.multiple(hourly, _MEANS_PER_BLOCK=330, _MEANS_PER_CALL=330):
        assert (
            hourly.HourlySeries.of(facts_df, block_size=256).rows.first()["blocks"] == 4
        )
        assert_same_rows(sibling_tag_correlation(facts_df), expected, tolerance=1e-9)


def test_suggested_tag_matches(spark, any_dir):
    def normalize_name(name: str) -> str:
        return name.strip(" ").encode().upper().decode()

    cached_names = {row["tag_name"] for row in read_rows(any_dir, TAG_CACHE)}
    variants = group_by_key((normalize_name(name), name) for name in cached_names)
    expected = []
    for name in {
        row["tag_name"] for row in read_rows(any_dir, ERROR_HISTORY)
    } - cached_names:
        matches = find_within_two_edits(normalize_name(name), variants)
        candidates = [
            (distance, variant)
            for distance, text in matches
            for variant in variants[text]
        ]
        distance, suggestion = min(candidates, default=(None, None))
        expected.append((name, suggestion, distance, len(candidates)))
    assert_same_rows(reports.suggest_tag_matches(spark, any_dir), expected)


def test_fuzzy_matches_across_string_lengths(spark):
    rng = random.Random(0)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 2)):
            start = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:start]
                + rng.choice(["", "a", "😀"])
                + text[start + rng.randint(0, 1) :]
            )
        return text

    originals = [
        "".join(rng.choices("ab😀", k=size)) for size in (0, 2, 9, 31, 32, 33, 64, 100)
    ]
    queries, candidates = (
        {apply_random_edits(text) for text in originals * 12} for _ in range(2)
    )
    expected = [
        (text, match, d)
        for text in queries
        for d, match in find_within_two_edits(text, candidates)
    ]
    matches_df = find_fuzzy_matches(
        create_text_df(spark, "text", queries),
        create_text_df(spark, "text", candidates),
        2,
    )
    assert_same_rows(matches_df, expected)


def test_connected_components_of_random_graph(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    component = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component[a] | component[b]
        component.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in component.items() if node != min(nodes)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_hierarchies_with_random_edges_and_long_cycles(spark, tmp_path):
    rng = random.Random(0)
    parents = {asset: rng.choice([None, *range(85)]) for asset in range(80)}
    for start, size in ((100, 2), (110, 8), (120, 17)):
        cycle = rng.sample(range(start, start + size), size)
        parents |= dict(zip(cycle, cycle[1:] + cycle[:1])) | {
            rng.randrange(80): cycle[0]
        }
    assets = rng.choices(list(parents), k=300)
    write_dataset(
        tmp_path, ASSET_REGISTER, [(*edge, None, None) for edge in parents.items()]
    )
    facts = [
        (n % 150, a, True, "", None, None, at(1), at(1, n))
        for n, a in enumerate(assets)
    ]
    write_dataset(tmp_path, FACT_HISTORY, facts)

    input_dir = str(tmp_path)
    assert_matches_sql(
        reports.resolve_asset_roots(spark, input_dir),
        reports_sql.ASSET_ROOTS,
        input_dir,
    )
    assert_matches_sql(
        reports.asset_tree_rollup(spark, input_dir),
        reports_sql.SUBTREE_TOTALS,
        input_dir,
    )
