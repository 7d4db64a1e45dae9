"""Window functions over skewed groups that are too large for one task.

One tag may hold a third of all readings, and a window partitioned by tag would sort them in a
single task. ``Slicing`` detects such hot groups from a sample and range-partitions each into slices
of similar size. Windows then run per slice. Context from other slices comes from a one-row overlap
with the adjacent slice, or from one summary row per slice. Sampling only determines the slice
boundaries: results are exact and complete.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tagmill.operators.distribution import lookup

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.tagmill.sliceRows"

_IS_OVERLAP = "_is_borrowed"
_SLICE_ROWS = 100_000
# Slice size grows to stay within this count, which bounds the sample, boundaries and summaries.
_MAX_SLICES = 500_000
_SAMPLES_PER_SLICE = 16
# Inputs that fit in this many slices aren't worth sampling.
_FEW_SLICES = 4
_BUNDLES_PER_SLICE = 8
_COPIES_AT_ONCE = 10_000


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries along an ``order`` column for the hot groups of ``keys``.

    Boundaries are computed once, from a DataFrame that is cheap to scan, and can be reused for any
    DataFrame derived from it that has the same key and order columns.
    """

    keys: tuple[str, ...]
    order: str
    # Number of slices the entire input would fill.
    slices_in_all: int
    cuts: DataFrame | None = None
    most_cuts: int = 0
    # Whether any group has more rows tied on a single order value than fit in one slice.
    has_floods: bool = False
    inner_keys: tuple[str, ...] = ()

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        where: Column | None = None,
        slice_rows: int | None = None,
    ) -> "Slicing":
        """Detect groups with more than about ``slice_rows`` rows and compute their boundaries.

        Every boundary is the order value of a row that satisfies ``where``.
        """
        spark = df.sparkSession
        total_rows = df.count()
        target_rows = slice_rows or int(
            spark.conf.get(SLICE_ROWS_SETTING, str(_SLICE_ROWS))
        )
        slice_rows = max(target_rows, total_rows // _MAX_SLICES)
        unsliced = cls(tuple(keys), order, max(1, math.ceil(total_rows / slice_rows)))
        if unsliced.slices_in_all <= _FEW_SLICES:
            return unsliced

        step = min(_SAMPLES_PER_SLICE, slice_rows)
        eligible = df if where is None else df.filter(where)
        sample = eligible.select(*keys, order).sample(step / slice_rows, seed=0)
        unique_bounds = F.sort_array(F.collect_set("_cut"))
        bounds = (
            sample.withColumn(
                SLICE, F.floor(F.row_number().over(unsliced.window) / step)
            )
            .filter(F.col(SLICE) > 0)
            .groupBy(*keys, SLICE)
            .agg(F.min(order).alias("_cut"))
            .groupBy(*keys)
            .agg(
                unique_bounds.alias("_cuts"),
                (F.count("*") > F.size(unique_bounds)).alias("tied"),
            )
            .toArrow()
        )
        if bounds.num_rows == 0:
            return unsliced
        return replace(
            unsliced,
            cuts=spark.createDataFrame(bounds.drop_columns("tied")),
            most_cuts=pc.max(pc.list_value_length(bounds["_cuts"])).as_py(),
            has_floods=pc.any(bounds["tied"]).as_py(),
        )

    def within(self, *inner_keys: str) -> "Slicing":
        """Reuse the same boundaries for subgroups, such as the tags within each asset."""
        return replace(self, inner_keys=inner_keys)

    @property
    def has_hot_groups(self) -> bool:
        """Whether any group is split into slices."""
        return self.cuts is not None

    @property
    def group(self) -> list[str]:
        """The key columns that identify a whole group."""
        return [*self.keys, *self.inner_keys]

    @property
    def piece(self) -> list[str]:
        """The keys of a bounded-size window partition: a small group, or a slice of a hot one."""
        return [*self.group, SLICE] if self.has_hot_groups else self.group

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by ``piece`` and sorted by ``order``."""
        return Window.partitionBy(*self.piece).orderBy(self.order)

    def assign(
        self, df: DataFrame, value: Column | None = None, output_col: str = SLICE
    ) -> DataFrame:
        """Add the slice index of ``value`` (default: the order column); null in unsliced groups."""
        if not self.has_hot_groups:
            return df.withColumn(output_col, F.lit(None).cast("int"))
        indexed = self._search(df, F.col(self.order) if value is None else value)
        # As in ``with_pushdown_barrier``, the generator stops filters from repeating the search.
        return indexed.select(
            *df.columns, F.explode(F.array("_passed")).alias(output_col)
        )

    def without_floods(self, df: DataFrame, *tie_break: Column) -> DataFrame:
        """Deduplicate by group and order value if ties, which can't be split, overflow a slice."""
        if not self.has_floods:
            return df
        # Spark applies this window group limit both before and after the shuffle.
        window = Window.partitionBy(*self.group, self.order).orderBy(
            *tie_break, self.order
        )
        return (
            df.withColumn("_tie", F.row_number().over(window))
            .filter("_tie = 1")
            .drop("_tie")
        )

    def points(self, df: DataFrame, *tie_break: Column) -> DataFrame:
        """Deduplicate by group and order value, keeping the first row by ``tie_break``.

        Adds the slice index. The output is already partitioned and sorted for ``window``, so using
        it needs no further shuffle.
        """
        return self._first_of_ties(
            self.assign(self.without_floods(df, *tie_break)), tie_break
        )

    def points_with_next(self, df: DataFrame, *tie_break: Column) -> DataFrame:
        """Return ``points`` with each row's successor in its group as a ``next`` struct.

        ``df`` must contain the rows that the boundaries were computed from.
        """
        next_point = F.lead(F.struct(*self._payload(df))).over(self.window)
        paired = self._overlapping_points(df, tie_break).withColumn("next", next_point)
        return paired.filter(~F.col(_IS_OVERLAP)).drop(_IS_OVERLAP)

    def points_with_previous(self, df: DataFrame, *tie_break: Column) -> DataFrame:
        """Return ``points`` with each row's predecessor in its group as a ``previous`` struct.

        ``df`` must contain the rows that the boundaries were computed from.
        """
        prev_point = F.lag(F.struct(*self._payload(df))).over(self.window)
        paired = self._overlapping_points(df, tie_break).withColumn(
            "previous", prev_point
        )
        is_boundary_duplicate = F.col("previous").isNull() & (F.zeroifnull(SLICE) > 0)
        return paired.filter(~is_boundary_duplicate).drop(_IS_OVERLAP)

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 0-based row number per group. Rows tied on ``order`` must be exact duplicates."""
        end, start = F.col("_end"), F.col("_start")
        if not self.has_floods:
            counted = self.with_running_sum(self.assign(df), "_end", F.lit(1))
            return counted.select(*df.columns, (end - 1).alias(output_col))
        # Collapse duplicates for numbering, then repartition them in chunks before expanding again.
        duplicate_counts = self.assign(df.groupBy(*df.columns).count())
        chunk_starts = F.sequence(end - F.col("count"), end - 1, F.lit(_COPIES_AT_ONCE))
        row_numbers = F.sequence(start, F.least(start + _COPIES_AT_ONCE, end) - 1)
        return (
            self.with_running_sum(duplicate_counts, "_end", F.col("count"))
            .withColumn("_start", F.explode(chunk_starts))
            .repartition(
                self.slices_in_all, *self.group, F.floor(start / _COPIES_AT_ONCE)
            )
            .select(*df.columns, F.explode(row_numbers).alias(output_col))
        )

    def cold_bundles(self, sliced: DataFrame) -> GroupedData:
        """Hash whole unsliced groups into shared buckets to amortize Python's per-call overhead."""
        bucket = F.pmod(
            F.xxhash64(*self.group), F.lit(self.slices_in_all * _BUNDLES_PER_SLICE)
        )
        return cold_rows(sliced).drop(SLICE).groupBy(bucket)

    def with_running_sum(
        self, sliced: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of ``value`` over the whole group, including the current row."""
        local = F.sum(value).over(rows_through(self.window))
        with_carry = self._with_earlier_slices(sliced, F.sum, value)
        return with_carry.select(
            *sliced.columns, (local + F.zeroifnull("_carry")).alias(output_col)
        )

    def with_running_max(
        self, sliced: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running maximum of ``value`` over the whole group, including the current row."""
        local = F.max(value).over(rows_through(self.window))
        with_carry = self._with_earlier_slices(sliced, F.max, value)
        return with_carry.select(
            *sliced.columns, F.greatest(local, "_carry").alias(output_col)
        )

    def _search(self, df: DataFrame, value: Column) -> DataFrame:
        """Add the group's boundaries as ``_cuts``, and how many are <= ``value`` as ``_passed``."""
        index = F.col("_passed")
        joined = lookup(df, F.broadcast(self.cuts), self.keys)
        joined = joined.withColumn("_passed", F.when(F.col("_cuts").isNotNull(), 0))
        # Binary search, unrolled so that Spark can generate code for it.
        for bit in reversed(range(self.most_cuts.bit_length())):
            next_index = index + 2**bit
            can_advance = F.get("_cuts", next_index - 1) <= value
            joined = joined.withColumn(
                "_passed", F.when(can_advance, next_index).otherwise(index)
            )
        return joined

    def _overlapping_points(
        self, df: DataFrame, tie_break: Sequence[Column]
    ) -> DataFrame:
        """Return ``points``, with each boundary point also copied into the preceding slice."""
        if not self.has_hot_groups:
            return self.points(df, *tie_break).withColumn(_IS_OVERLAP, F.lit(False))
        index, order = F.col("_passed"), F.col(self.order)
        slices = F.when(F.get("_cuts", index - 1) == order, F.array(index, index - 1))
        sliced = self._search(self.without_floods(df, *tie_break), order).select(
            *df.columns,
            F.posexplode(slices.otherwise(F.array(index))).alias(_IS_OVERLAP, SLICE),
        )
        flagged = sliced.withColumn(_IS_OVERLAP, F.col(_IS_OVERLAP) == 1)
        return self._first_of_ties(flagged, tie_break)

    def _first_of_ties(
        self, sliced: DataFrame, tie_break: Sequence[Column]
    ) -> DataFrame:
        prev_value = F.lag(self.order).over(self.window.orderBy(self.order, *tie_break))
        flagged = sliced.withColumn("_is_tie", prev_value.eqNullSafe(F.col(self.order)))
        return flagged.filter(~F.col("_is_tie")).drop("_is_tie")

    def _payload(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self.group]

    def _with_earlier_slices(
        self, sliced: DataFrame, aggregate: Callable[[Column], Column], value: Column
    ) -> DataFrame:
        """Add ``_carry``: the aggregate of ``value`` over the group's preceding slices."""
        if not self.has_hot_groups:
            return sliced.withColumn("_carry", F.lit(None))
        summaries = (
            hot_rows(sliced).groupBy(*self.piece).agg(aggregate(value).alias("_own"))
        )
        preceding_slices = rows_before(Window.partitionBy(*self.group).orderBy(SLICE))
        carry = aggregate(F.col("_own")).over(preceding_slices)
        carry_df = summaries.select(*self.piece, carry.alias("_carry"))
        # Broadcast only without inner keys: the slice count is bounded, the subgroup count isn't.
        return lookup(
            sliced, carry_df if self.inner_keys else F.broadcast(carry_df), self.piece
        )


def hot_rows(sliced: DataFrame) -> DataFrame:
    """Return the rows of groups that are split into slices."""
    return sliced.filter(F.col(SLICE).isNotNull())


def cold_rows(sliced: DataFrame) -> DataFrame:
    """Return the rows of unsliced groups, each of which fits in a single task."""
    return sliced.filter(F.col(SLICE).isNull())


def rows_before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rows_through(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
