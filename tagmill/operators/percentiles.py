"""Exact percentiles per group, without buffering or sorting a hot group in a single task.

Uses the nearest-rank method: the p-th percentile of n values is the value at 1-based rank
ceil(p * n / 100) in ascending order.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmill.functions.numbers import floor_div
from tagmill.operators.distribution import lookup
from tagmill.operators.slicing import SLICE, Slicing, cold_rows, hot_rows, rows_before
from tagmill.sources.workspace import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with the named percentiles of ``value_col``, which must be non-null.

    Hot groups are sliced by value and counted; only slices containing a target rank are sorted.
    """
    slicing = Slicing.measure(df, keys, value_col)
    sliced = slicing.assign(df.select(*keys, value_col))
    if slicing.has_hot_groups:
        by_group = Window.partitionBy(*keys)
        offset = F.zeroifnull(F.sum("count").over(rows_before(by_group.orderBy(SLICE))))
        slices = hot_rows(sliced).groupBy(*slicing.piece).count()
        slices = slices.withColumns(
            {"_before": offset, "_total": F.sum("count").over(by_group)}
        )
        has_target_rank = reduce(or_, map(_contains_rank, percentiles.values()))
        sliced = lookup(sliced, F.broadcast(slices), slicing.piece)
        sliced = sliced.filter(F.col(SLICE).isNull() | has_target_rank)
    else:
        sliced = sliced.withColumns(
            dict.fromkeys(["_before", "_total"], F.lit(None).cast("long"))
        )

    counts = sliced.groupBy(*slicing.piece, "_before", "_total", value_col).count()
    offset_in_slice = F.sum("count").over(rows_before(slicing.window))
    offset = F.zeroifnull("_before") + F.zeroifnull(offset_in_slice)
    total = F.coalesce(
        "_total", F.sum("count").over(Window.partitionBy(*slicing.piece))
    )
    agg_exprs = (
        F.max(F.when(_contains_rank(percent), F.col(value_col))).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        counts.withColumns({"_before": offset, "_total": total})
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def with_median(
    sliced: DataFrame, slicing: Slicing, value_col: str, output_col: str
) -> DataFrame:
    """Add the 50th percentile of each row's group. Unsliced groups use a window, with no join."""
    window = Window.partitionBy(*slicing.piece)
    is_median = F.row_number().over(window.orderBy(value_col)) == _percentile_rank(
        50, F.count("*").over(window)
    )
    cold_df = cold_rows(sliced).withColumn(
        output_col, F.when(is_median, F.col(value_col))
    )
    cold_df = cold_df.withColumn(output_col, F.max(output_col).over(window))
    if not slicing.has_hot_groups:
        return cold_df
    hot_df = materialize(hot_rows(sliced))
    medians = exact_percentiles(hot_df, slicing.keys, value_col, {output_col: 50})
    return cold_df.unionByName(lookup(hot_df, F.broadcast(medians), slicing.keys))


def _percentile_rank(percent: int, total: Column) -> Column:
    return floor_div(percent * total + 99, 100)


def _contains_rank(percent: int) -> Column:
    return _percentile_rank(percent, F.col("_total")).between(
        F.col("_before") + 1, F.col("_before") + F.col("count")
    )
