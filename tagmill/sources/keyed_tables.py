"""Merge-on-read tables that a stream can update without a full rewrite on every batch."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from tagmill.sources.tables import Partitioning, Table, Write, commit


class KeyedTable:
    """A table that appends each upsert as a *part* and merges the parts on read.

    ``combine`` reduces any mix of existing and new rows to one row per key. If it is commutative
    and associative, upsert order and batching don't affect the result, so rows may arrive
    arbitrarily late. A partition with more than ``max_parts`` parts is compacted into one part.
    """

    def __init__(
        self,
        table: Table,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ):
        self.table = table
        self.combine = combine
        self.max_parts = max_parts

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Upsert rows into the table, unless ``load_id`` has already been committed."""
        self.table.append(self.combine(df), load_id)
        self.fold()

    def fold(self) -> None:
        """Compact partitions that have more than ``max_parts`` parts."""
        table = self.table
        if pending := self._partitions_with_more_parts_than(self.max_parts):
            commit(
                [table],
                None,
                lambda: [Write(table, self.combine(table.read(pending)), pending)],
            )

    def read(self) -> DataFrame:
        """Return one row per key. Single-part partitions are read without merging."""
        to_merge = self._partitions_with_more_parts_than(1)
        df = self.table.read(self.table.partitions() - to_merge)
        return (
            df.unionByName(self.combine(self.table.read(to_merge))) if to_merge else df
        )

    def _partitions_with_more_parts_than(self, count: int) -> set[str]:
        return {
            value
            for value, parts in self.table.live_folders().items()
            if len(parts) > count
        }


class RetractableTable:
    """A table that supports retracting rows without rewriting existing data.

    Retractions are appended to a second table and subtracted on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: Partitioning
    ):
        self.added = Table(spark, path, schema, partitioning)
        self.withdrawn = Table(spark, f"{path}_withdrawn", schema, partitioning)
        self.tables = [self.added, self.withdrawn]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the non-retracted rows. Partitions without retractions are read directly."""
        selected = self.added.partitions() if partitions is None else set(partitions)
        affected = selected & self.withdrawn.partitions()
        df = self.added.read(selected - affected)
        if not affected:
            return df
        return df.union(
            self.added.read(affected).exceptAll(self.withdrawn.read(affected))
        )
