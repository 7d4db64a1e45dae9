"""Rolling z-score spike detection per tag.

A sliding window frame re-aggregates the baseline for every row, which is quadratic for a
high-volume tag, and running sums that subtract expired values lose precision after one very large
value. Instead, time is bucketed into *periods* the length of the lookback. A point's baseline is
then a prefix of its own period plus a suffix of the previous one, computed as a forward and a
reverse cumulative sum.

Hot tags are sliced by *phase* (the time offset within the period), so both ends of a baseline fall
in the point's own slice. The other slices are fully covered and are added as a single aggregate.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.analytics.series import TIME
from tagmill.functions.arrow import (
    UNITS,
    max_value_by_key,
    group_bounds,
    sorted_by,
    to_floats,
    to_units,
)
from tagmill.functions.calendar import DAY, period_number
from tagmill.operators.slicing import SLICE, Slicing, hot_rows

_POSITION_KEYS = ["tag_id", "period", "phase"]
_SUMS_SCHEMA = (
    f"tag_id bigint, period bigint, {SLICE} int,"
    " anchor decimal(38,0), n bigint, s1 double, s2 double"
)
_SPIKES_SCHEMA = (
    f"tag_id bigint, {TIME} bigint, value decimal(38,9), baseline_count bigint,"
    " baseline_mean double, baseline_stddev double, z_score double"
)


class _Sums(NamedTuple):
    """Partial aggregates: the count, sum and sum of squares of offsets from an anchor value."""

    anchor: np.ndarray
    n: np.ndarray
    s1: np.ndarray
    s2: np.ndarray

    @classmethod
    def of_values(cls, points: pa.Table) -> "_Sums":
        zeros = np.zeros(len(points))
        return cls(
            to_units(points["value"]), np.ones(len(points), np.int64), zeros, zeros
        )

    @classmethod
    def of_rows(cls, table: pa.Table) -> "_Sums":
        return cls(
            to_units(table["anchor"]),
            *(table[name].to_numpy() for name in cls._fields[1:]),
        )

    def as_rows(self, key_table: pa.Table) -> pa.Table:
        columns = {name: key_table[name] for name in ("tag_id", "period", SLICE)}
        return pa.table(
            {**columns, **self._asdict(), "anchor": pa.array(self.anchor, UNITS)}
        )

    def at(self, indexes: np.ndarray, mask: np.ndarray | bool = True) -> "_Sums":
        """Select the aggregates at ``indexes``, returning empty ones where ``mask`` is false."""
        return _Sums(
            self.anchor[indexes], *(column[indexes] * mask for column in self[1:])
        )

    def about(self, anchor: np.ndarray) -> "_Sums":
        shift = to_floats(self.anchor - anchor)
        s1 = self.s1 + self.n * shift
        return _Sums(anchor, self.n, s1, self.s2 + (self.s1 + s1) * shift)

    def plus(self, other: "_Sums") -> "_Sums":
        other = other.about(np.where(self.n > 0, self.anchor, other.anchor))
        return _Sums(
            other.anchor, self.n + other.n, self.s1 + other.s1, self.s2 + other.s2
        )

    def running(self, group_ids: np.ndarray) -> "_Sums":
        """Compute cumulative aggregates within each group. ``group_ids`` must be non-decreasing."""
        anchor, *terms = self.about(self.anchor[np.searchsorted(group_ids, group_ids)])
        totals = pd.DataFrame(dict(enumerate(terms))).groupby(group_ids).cumsum()
        return _Sums(anchor, *(column.to_numpy() for _, column in totals.items()))


def rolling_spikes(
    facts: DataFrame, lookback: int = DAY, min_points: int = 10, max_z: float = 4.0
) -> DataFrame:
    """Return points more than ``max_z`` standard deviations from their tag's trailing mean."""
    df = facts.select(
        F.col("tag_id").cast("bigint"),
        period_number(TIME, lookback).alias("period"),
        F.pmod(F.unix_micros(TIME), F.lit(lookback)).alias("phase"),
        "value",
    )
    slicing = Slicing.measure(df, ["tag_id"], "phase")
    non_null = df.filter(F.col("value").isNotNull())
    sliced = slicing.assign(
        slicing.within("period").without_floods(non_null, F.desc("value"))
    )

    def find_spikes(piece: pa.Table, other_sums: pa.Table | None) -> pa.Table:
        points = max_value_by_key(piece, _POSITION_KEYS)
        baselines = _compute_baseline_sums(
            points, _Sums.of_values(points), "phase", lookback, "left"
        )
        if other_sums is not None:
            other_sums = other_sums.sort_by("period")
            period_indexes = np.searchsorted(other_sums["period"], points["period"])
            baselines = baselines.plus(_Sums.of_rows(other_sums).at(period_indexes))
        return _detect_spikes(points, baselines, lookback, min_points, max_z)

    spikes = slicing.cold_bundles(sliced).applyInArrow(
        lambda table: find_spikes(table, None), _SPIKES_SCHEMA
    )
    if slicing.has_hot_groups:
        slices = hot_rows(sliced).groupBy(*slicing.piece)
        other_sums = _sum_other_slices(
            slices.applyInArrow(_period_sums, _SUMS_SCHEMA), slicing.most_cuts + 1
        )
        cogrouped = slices.cogroup(other_sums.groupBy(*slicing.piece))
        spikes = spikes.union(cogrouped.applyInArrow(find_spikes, _SPIKES_SCHEMA))
    return spikes.withColumn(TIME, F.timestamp_micros(TIME))


def _compute_baseline_sums(
    table: pa.Table, sums: _Sums, phase_col: str, period_length: int, side: str
) -> _Sums:
    """Sum the sorted rows up to one period before each row; ``left`` includes the lower bound."""
    group_ids = _period_group_ids(table)
    times = table["period"].to_numpy() * period_length + table[phase_col].to_numpy()
    window_starts = np.concatenate(
        [
            start
            + np.searchsorted(times[start:end], times[start:end] - period_length, side)
            for start, end in group_bounds(table["tag_id"])
        ]
    )
    index = np.arange(len(table))
    rev_index = index[::-1]
    prefix = sums.running(group_ids).at(
        index - 1, index > np.searchsorted(group_ids, group_ids)
    )
    suffix = (
        sums.at(rev_index)
        .running(-group_ids[rev_index])
        .at(rev_index[window_starts], group_ids[window_starts] < group_ids)
    )
    return prefix.plus(suffix)


def _period_group_ids(table: pa.Table) -> np.ndarray:
    """Assign a sequential group id to each tag and period in a sorted table."""
    is_boundary = (np.diff(table["tag_id"]) != 0) | (np.diff(table["period"]) != 0)
    return np.concatenate([[0], np.cumsum(is_boundary)])


def _period_sums(piece: pa.Table) -> pa.Table:
    points = max_value_by_key(piece, [*_POSITION_KEYS, SLICE])
    group_ids = _period_group_ids(points)
    ends = np.cumsum(np.bincount(group_ids)) - 1
    return (
        _Sums.of_values(points).running(group_ids).at(ends).as_rows(points.take(ends))
    )


def _sum_other_slices(period_sums: DataFrame, slice_count: int) -> DataFrame:
    """For each slice, sum the earlier slices in its period and the later ones in the previous."""

    def sum_slices(table: pa.Table) -> pa.Table:
        table = sorted_by(table, ["period", SLICE])
        sums = _compute_baseline_sums(
            table, _Sums.of_rows(table), SLICE, slice_count, "right"
        )
        return sums.as_rows(table).filter(np.equal(table["period"], table["serves"]))

    target_period = F.explode(F.array("period", F.col("period") + 1))
    replicated = period_sums.withColumn("serves", target_period)
    return replicated.groupBy("tag_id", "serves").applyInArrow(sum_slices, _SUMS_SCHEMA)


def _detect_spikes(
    points: pa.Table, baselines: _Sums, lookback: int, min_points: int, max_z: float
) -> pa.Table:
    eligible = np.flatnonzero((baselines.n >= min_points) & (baselines.s2 > 0))
    points, (anchor, n, s1, s2) = points.take(eligible), baselines.at(eligible)
    stddev = np.sqrt((s2 - s1 * s1 / n) / (n - 1))
    z_score = (to_floats(to_units(points["value"]) - anchor) - s1 / n) / stddev
    scored = {
        "tag_id": points["tag_id"],
        TIME: points["period"].to_numpy() * lookback + points["phase"].to_numpy(),
        "value": points["value"],
        "baseline_count": n,
        "baseline_mean": to_floats(anchor) + s1 / n,
        "baseline_stddev": stddev,
        "z_score": z_score,
    }
    return pa.table(scored).filter(np.round(np.abs(z_score), 6) > max_z)
