"""Test that sketches and samples stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from tagmill.analytics.traffic import sample_messages
from tagmill.plans import monitoring, reports
from tagmill.plans.common_sql import exploded_readings
from tagmill.sources.datasets import BUS_MESSAGES, FACT_HISTORY
from tests.builders import at, group_by_key, read_rows, write_dataset
from tests.compare import assert_same_rows, rows_of, run_sql


def assert_quantiles_are_close(estimates_df, values_by_tag: dict[int, list]) -> None:
    rows = rows_of(estimates_df)
    assert sorted(row[0] for row in rows) == sorted(values_by_tag)
    for tag, count, *quantiles in rows:
        values = sorted(values_by_tag[tag])
        assert count == len(values)
        for probability, quantile in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def assert_heavy_tags_are_close(estimates_df, counts: Counter) -> None:
    total = counts.total()
    rows = rows_of(estimates_df)
    assert {row[0] for row in rows} >= {
        tag for tag in counts if counts[tag] >= 0.002 * total
    }
    for tag, estimate, reported_total in rows:
        assert reported_total == total
        assert abs(estimate - counts[tag]) <= 0.001 * total <= counts[tag]


def test_heavy_tags(spark, any_dir):
    counts = Counter(
        run_sql(f"SELECT tag_name FROM {exploded_readings()}", any_dir)[0].to_pylist()
    )
    assert_heavy_tags_are_close(monitoring.approx_heavy_tags(spark, any_dir), counts)


def test_heavy_tags_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    names = [f"rare {n}" for n in range(90_000)]
    names += [
        f"busy {count}"
        for count in (50, 90, 150, 201, 500, 9_000)
        for _ in range(count)
    ]
    random.Random(0).shuffle(names)
    for batch in (names[:40_000], [], names[40_000:]):
        rows = [(0, at(30), None, f'{{"{name}":[{{"q":1}}]}}', None) for name in batch]
        write_dataset(tmp_path, BUS_MESSAGES, rows)
        estimates_df = monitoring.approx_heavy_tags(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_heavy_tags_are_close(estimates_df, Counter(names))


def test_active_tag_estimates_stay_accurate_after_rerun(spark, any_dir, tmp_path):
    readings = rows_of(
        run_sql(f"SELECT publish_time, tag_name FROM {exploded_readings()}", any_dir)
    )
    hourly_tags = [
        (time.replace(minute=0, second=0, microsecond=0), tag) for time, tag in readings
    ]
    first_day = min(hourly_tags)[0].replace(hour=0)
    tags_by_period = group_by_key(
        (period, tag)
        for hour, tag in hourly_tags
        for period in (
            ("hour", hour),
            ("day", hour.replace(hour=0)),
            ("all", first_day),
        )
    )
    reports.approx_active_tags(spark, any_dir, str(tmp_path))
    rows = rows_of(reports.approx_active_tags(spark, any_dir, str(tmp_path)))
    assert sorted(row[:2] for row in rows) == sorted(tags_by_period)
    for level, start, estimate in rows:
        assert estimate == pytest.approx(
            len(set(tags_by_period[level, start])), rel=0.05, abs=2
        )


def test_samples_are_uniform_and_weighted_per_publisher(spark, any_dir):
    messages = {row["message_id"]: row for row in read_rows(any_dir, BUS_MESSAGES)}
    ids_by_publisher = group_by_key(
        (messages[message_id]["publisher"], message_id)
        for message_id in sorted(messages)
    )
    samples = group_by_key(
        (row[0], row[1:]) for row in rows_of(reports.sample_messages(spark, any_dir))
    )
    assert samples.keys() == ids_by_publisher.keys()

    in_lower_half = []
    for publisher, ids in ids_by_publisher.items():
        sample_size = min(len(ids), 20)
        sampled_ids = sorted({row[1] for row in samples[publisher]} & set(ids))
        expected = [
            (n, i, messages[i]["payload"], len(ids) / sample_size)
            for n, i in enumerate(sampled_ids, 1)
        ]
        assert len(sampled_ids) == sample_size
        assert_same_rows(samples[publisher], expected)
        if len(ids) > sample_size:
            in_lower_half += [
                ids.index(message_id) < len(ids) / 2 for message_id in sampled_ids
            ]
    lower_half_fraction = sum(in_lower_half) / len(in_lower_half)
    assert lower_half_fraction == pytest.approx(
        0.5, abs=0.03 + 2 / math.sqrt(len(in_lower_half))
    )


def test_sample_depends_on_seed_but_not_duplicates_or_partitioning(spark, odd_dir):
    messages_df = BUS_MESSAGES.read(spark, odd_dir)
    sample = rows_of(sample_messages(messages_df, seed=1))
    assert_same_rows(
        sample_messages(messages_df.union(messages_df).repartition(5), seed=1), sample
    )
    assert set(rows_of(sample_messages(messages_df, seed=2))) != set(sample)
