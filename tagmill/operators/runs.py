"""Run detection (gaps and islands): maximal sequences of consecutive rows in the same state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmill.operators.slicing import SLICE, Slicing, rows_through


def find_runs(
    points_df: DataFrame,
    slicing: Slicing,
    state_col: str,
    run_filter: Column,
    least: Sequence[str] = (),
) -> DataFrame:
    """Return the runs of equal, non-null ``state_col`` values that match ``run_filter``.

    ``first`` and ``last`` are the order values of a run's endpoints, ``following`` is that of the
    next point, if any, and ``length`` is its point count. Columns in ``least`` are aggregated to
    their minimum. Runs are detected per slice, then merged across slice boundaries per group.
    """
    order_col = F.col(slicing.order)
    point_spans_df = points_df.withColumns(
        {
            "first": order_col,
            "last": order_col,
            "following": F.lit(None),
            "length": F.lit(1),
        }
    )
    runs_df = _join_up(
        point_spans_df, slicing.piece, F.lit(True), state_col, run_filter, least
    )
    if slicing.has_hot_groups:
        is_first_run = F.col("_run") == 1
        is_boundary_run = F.col(SLICE).isNotNull() & (
            is_first_run | F.col("following").isNull()
        )
        # Complete runs keep their slice key, so a skewed group only brings its boundary runs together.
        candidates_df = runs_df.filter(is_boundary_run | run_filter).withColumn(
            SLICE, F.when(~is_boundary_run, F.col(SLICE))
        )
        runs_df = _join_up(
            candidates_df, slicing.piece, is_first_run, state_col, run_filter, least
        )
    return runs_df.filter(run_filter).drop(SLICE, "_run")


def _join_up(
    spans_df: DataFrame,
    partition_cols: Sequence[str],
    can_extend_run: Column,
    state_col: str,
    run_filter: Column,
    least: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("first")
    prev_state = F.lag(state_col).over(window)
    next_state = F.lead(state_col).over(window)
    flagged_df = spans_df.withColumns(
        {
            "_starts": ~(can_extend_run & prev_state.eqNullSafe(F.col(state_col))),
            "_is_alone": (prev_state != F.col(state_col))
            & (next_state != F.col(state_col)),
            "following": F.coalesce("following", F.lead("first").over(window)),
        }
    )
    # Filter early: with frequent state changes, most spans are complete runs that fail the filter.
    is_needed = run_filter | ~F.col("_is_alone").eqNullSafe(True)
    return (
        flagged_df.filter(is_needed)
        .withColumn("_run", F.count_if("_starts").over(rows_through(window)))
        .groupBy(*partition_cols, "_run", state_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("following", "last").alias("following"),
            F.sum("length").alias("length"),
            *(F.min(column).alias(column) for column in least),
        )
    )
