"""Per-tag series of hourly means, for processing all tags of an asset together."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.analytics.series import TIME
from tagmill.functions.arrow import group_bounds, sorted_by
from tagmill.functions.calendar import HOUR, period_number
from tagmill.functions.numbers import fraction_of_mean, mean_of
from tagmill.operators.distribution import lookup
from tagmill.sources.workspace import materialize

Columns = dict[str, np.ndarray]

# Approximate number of hourly means per full block and per Python UDF call.
_MEANS_PER_BLOCK = 2**19
_MEANS_PER_CALL = 2**14


@dataclass(frozen=True)
class HourlySeries:
    """One row per asset and tag, with parallel arrays of hour numbers (``hours``) and ``means``.

    ``fractions`` holds each mean's fractional part at full precision. An asset's tags are hash
    partitioned into ``blocks`` blocks, so that a ``block`` of any asset fits in one task.
    """

    rows: DataFrame

    @classmethod
    def of(cls, facts: DataFrame, block_size: int) -> "HourlySeries":
        """Build the series in blocks of about ``block_size`` tags, or fewer for long series."""
        value = F.col("value")
        ids = (
            F.col(name).cast("bigint").alias(name) for name in ("asset_id", "tag_id")
        )
        point = F.struct("hours", "means", "fractions")
        series = materialize(
            facts.filter(value.isNotNull())
            .groupBy(*ids, period_number(TIME, HOUR).alias("hours"))
            .agg(
                mean_of(value).alias("means"),
                fraction_of_mean(value).alias("fractions"),
            )
            .groupBy("asset_id", "tag_id")
            .agg(F.sort_array(F.collect_list(point)).alias("series"))
            .select(
                "asset_id", "tag_id", "series.hours", "series.means", "series.fractions"
            )
        )
        n_blocks = F.greatest(
            F.count("*") / block_size, F.sum(F.size("hours")) / _MEANS_PER_BLOCK
        )
        block_counts = series.groupBy("asset_id").agg(F.ceil(n_blocks).alias("blocks"))
        large_assets = materialize(block_counts.filter(F.col("blocks") > 1))
        with_block_counts = lookup(series, large_assets, ["asset_id"]).fillna(
            {"blocks": 1}
        )
        return cls(
            with_block_counts.withColumn(
                "block", F.pmod(F.xxhash64("tag_id"), "blocks")
            )
        )

    @staticmethod
    def apply(
        rows: DataFrame,
        keys: Sequence[str],
        function: Callable[[pa.Table], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply a function to each group of series rows, sorted by tag, and combine the results.

        Groups are sent to Python in bundles, since most assets are too small to justify a UDF call.
        """

        def apply_to_bundle(bundle: pa.Table) -> pa.Table:
            bundle = sorted_by(bundle, [*keys, "tag_id"])
            bounds = group_bounds(*(bundle[key] for key in keys))
            parts = [
                part for start, end in bounds for part in function(bundle[start:end])
            ]
            return pa.table(
                {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
            )

        n_means = rows.agg(F.zeroifnull(F.sum(F.size("hours")))).first()[0]
        bundle_id = F.pmod(F.xxhash64(*keys), F.lit(n_means // _MEANS_PER_CALL + 1))
        return rows.groupBy(bundle_id).applyInArrow(apply_to_bundle, schema)


def flatten_series(series: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten series into arrays of each mean's row index, dense hour rank and value.

    Each series is shifted towards zero by an integer, so large means keep fractional precision.
    """
    hours, means, fractions = (
        pc.list_flatten(series[name]).to_numpy()
        for name in ("hours", "means", "fractions")
    )
    lengths = pc.list_value_length(series["hours"]).to_numpy()
    row_ids = np.arange(len(series)).repeat(lengths)
    int_parts = np.rint(means - fractions)
    nearest_zero = np.lexsort((np.abs(int_parts), row_ids))[
        np.cumsum(lengths) - lengths
    ]
    _, hour_ranks = np.unique(hours, return_inverse=True)
    return (
        row_ids,
        hour_ranks,
        (int_parts - int_parts[nearest_zero][row_ids]) + fractions,
    )
