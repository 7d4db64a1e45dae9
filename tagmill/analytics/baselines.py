"""Per-tag baseline mean and standard deviation, computed by iterative sigma clipping.

A cold tag is clipped to convergence in a single task. A hot tag is sliced by value, and its task
gets one summary row per slice. Clipping only trims the ends of the sorted values, so most slices
are kept or removed entirely. Only the slices containing a clipping bound, four at most, are
expanded into individual values (``opened``), and another pass is needed only when a bound moves
into a slice that is still summarized.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.functions.arrow import group_bounds, sorted_by, to_floats, to_units
from tagmill.operators.distribution import lookup
from tagmill.operators.slicing import SLICE, Slicing, hot_rows
from tagmill.sources.workspace import materialize, materialize_counting

_BASELINE_SCHEMA = (
    "tag_id bigint, kept_count bigint, removed_count bigint, rounds int, mean_value double,"
    " stddev_value double, low_value decimal(38,9), high_value decimal(38,9)"
)
_PROGRESS_SCHEMA = f"{_BASELINE_SCHEMA}, opened array<int>, is_final boolean"
_SUMMARY_SCHEMA = (
    f"tag_id bigint, {SLICE} int, low decimal(38,9), high decimal(38,9), size bigint,"
    " excess double, squares double"
)


class _Spans(NamedTuple):
    """Consecutive spans of sorted values, each a single value or a summarized slice."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    # The span's mean minus its minimum, and the sum of squared deviations from that mean.
    excess: np.ndarray
    squares: np.ndarray


class _ClipResult(NamedTuple):
    """Spans ``first`` to ``last`` are retained. The next round would split those in ``cut``."""

    first: int
    last: int
    kept_count: int
    removed_count: int
    rounds: int
    mean: float
    stddev: float
    cut: list[int]


def clipped_baselines(facts: DataFrame, max_z: float = 3.0) -> DataFrame:
    """Return each tag's mean and standard deviation after sigma clipping at ``max_z``."""
    values = facts.select(F.col("tag_id").cast("bigint"), "value")
    slicing = Slicing.measure(values, ["tag_id"], "value")
    sliced = slicing.assign(values.filter(F.col("value").isNotNull()))
    bundles = slicing.cold_bundles(sliced)
    baselines = bundles.applyInArrow(
        lambda bundle: _clip_bundle(bundle, max_z), _BASELINE_SCHEMA
    )
    if not slicing.has_hot_groups:
        return baselines
    return baselines.unionByName(_clip_hot_tags(hot_rows(sliced), max_z))


def _clip_hot_tags(hot_values: DataFrame, max_z: float) -> DataFrame:
    value_counts = materialize(hot_values.groupBy("tag_id", SLICE, "value").count())
    summaries = materialize(
        value_counts.groupBy("tag_id", SLICE).applyInArrow(_summarize, _SUMMARY_SCHEMA)
    )
    value_spans = value_counts.select(
        "tag_id", SLICE, "value", "value", "count", F.lit(0.0), F.lit(0.0)
    )
    spans = summaries.withColumn("is_single", F.lit(False)).union(
        value_spans.select("*", F.lit(True))
    )

    progress = summaries.groupBy("tag_id").agg(
        F.lit(0).alias("removed_count"),
        F.lit(0).alias("rounds"),
        F.min("low").alias("low_value"),
        F.max("high").alias("high_value"),
        F.array(F.min(SLICE), F.max(SLICE)).alias("opened"),
    )
    is_retained = F.col("low").between(F.col("low_value"), F.col("high_value"))
    is_active = is_retained & (
        F.col("is_single") == F.array_contains("opened", F.col(SLICE))
    )
    n_unconverged = None
    while n_unconverged != 0:
        # Safe to broadcast: there is one progress row per hot tag, and slicing bounds their number.
        active_spans = lookup(
            spans, F.broadcast(progress), ["tag_id"], "inner", is_active
        )
        next_progress = active_spans.groupBy("tag_id").applyInArrow(
            lambda group: _advance_clipping(group, max_z), _PROGRESS_SCHEMA
        )
        progress, n_unconverged = materialize_counting(
            next_progress, ~F.col("is_final")
        )
    return progress.drop("opened", "is_final")


def _clip_bundle(bundle: pa.Table, max_z: float) -> pa.Table:
    """Compute the baselines for a bundle of unsliced tags."""
    bundle = sorted_by(bundle, ["tag_id", "value"])
    values = bundle["value"]
    zeros = np.zeros(len(bundle))
    units = to_units(values)
    spans = _Spans(units, units, np.ones(len(bundle), np.int64), zeros, zeros)
    results = [
        _clip_outliers(spans, start, end, max_z)
        for start, end in group_bounds(bundle["tag_id"])
    ]
    return _build_baseline_table(
        bundle.append_column("low", values).append_column("high", values), results
    )


def _summarize(counted: pa.Table) -> pa.Table:
    """Aggregate a slice's value counts into a single span."""
    counted = counted.sort_by("value")
    units = to_units(counted["value"])
    counts = counted["count"].to_numpy()
    offsets = to_floats(units - units[0])
    mean_offset = np.average(offsets, weights=counts)
    return pa.table(
        {
            "tag_id": counted["tag_id"][:1],
            SLICE: counted[SLICE][:1],
            "low": counted["value"][:1],
            "high": counted["value"][-1:],
            "size": [counts.sum()],
            "excess": [mean_offset],
            "squares": [counts @ (offsets - mean_offset) ** 2],
        }
    )


def _advance_clipping(active_spans: pa.Table, max_z: float) -> pa.Table:
    """Clip a hot tag as far as its expanded slices allow, and report which to expand next."""
    active_spans = active_spans.sort_by("low")
    stats = (active_spans[name].to_numpy() for name in ("size", "excess", "squares"))
    spans = _Spans(
        to_units(active_spans["low"]), to_units(active_spans["high"]), *stats
    )
    result = _clip_outliers(spans, 0, len(active_spans), max_z)
    cumulative = result._replace(
        removed_count=result.removed_count + active_spans["removed_count"][0].as_py(),
        rounds=result.rounds + active_spans["rounds"][0].as_py(),
    )
    to_expand = active_spans[SLICE].to_numpy()[[result.first, result.last, *result.cut]]
    progress = _build_baseline_table(active_spans, [cumulative]).append_column(
        "opened", pa.array([to_expand])
    )
    return progress.append_column("is_final", pa.array([not result.cut]))


def _clip_outliers(spans: _Spans, start: int, end: int, max_z: float) -> _ClipResult:
    """Clip the spans in ``[start, end)`` until convergence, or until a bound splits a span."""
    low, high, size, mean_offset, sum_squares = (column[start:end] for column in spans)
    total = size.sum()
    median = low[np.searchsorted(size.cumsum(), total / 2)]
    low, high = to_floats(low - median), to_floats(high - median)
    kept, rounds = slice(0, end - start), 0
    while True:
        count = size[kept].sum()
        span_means = low[kept] + mean_offset[kept]
        mean = size[kept] @ span_means / count
        stddev = np.sqrt(
            (sum_squares[kept].sum() + size[kept] @ (span_means - mean) ** 2) / count
        )
        if low[kept][0] == high[kept][-1]:
            stddev = 0.0
        z_low, z_high = (
            np.round((x[kept] - mean) / (stddev or np.inf), 6) for x in (low, high)
        )
        is_in_bounds = (z_low >= -max_z) & (z_high <= max_z)
        is_split = (z_high >= -max_z) & (z_low <= max_z) & ~is_in_bounds
        if is_in_bounds.all() or is_split.any():
            first = start + kept.start
            last = start + kept.stop - 1
            split_indexes = (first + np.flatnonzero(is_split)).tolist()
            mean_value = to_floats(median) + mean
            return _ClipResult(
                first,
                last,
                count,
                total - count,
                rounds,
                mean_value,
                stddev,
                split_indexes,
            )
        inlier_indexes = kept.start + np.flatnonzero(is_in_bounds)
        kept, rounds = slice(inlier_indexes[0], inlier_indexes[-1] + 1), rounds + 1


def _build_baseline_table(spans: pa.Table, results: list[_ClipResult]) -> pa.Table:
    columns = _ClipResult(*map(list, zip(*results)))
    return pa.table(
        {
            "tag_id": spans["tag_id"].take(columns.first),
            "kept_count": columns.kept_count,
            "removed_count": columns.removed_count,
            "rounds": pa.array(columns.rounds, pa.int32()),
            "mean_value": columns.mean,
            "stddev_value": columns.stddev,
            "low_value": spans["low"].take(columns.first),
            "high_value": spans["high"].take(columns.last),
        }
    )
