"""Buffer readings of unknown tags for a registration grace period."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagmill.functions.calendar import HOUR, elapsed
from tagmill.operators.dimension import decode_records, load_tag_dimension
from tagmill.operators.distribution import lookup, spread
from tagmill.operators.history import PUT
from tagmill.operators.payloads import READING_COLUMNS
from tagmill.operators.routing import has_both_ids, look_up_readings
from tagmill.sources.keyed_tables import RetractableTable, KeyedTable
from tagmill.sources.tables import Table, Write, by_period, commit
from tagmill.sources.warehouse import union_with_label
from tagmill.sources.workspace import materialize
from tagmill.streaming.runner import start_stream

_MESSAGE_COLUMNS = ("publish_time", "message_id", "payload")
# Time span of one partition, the unit for storing readings and scanning for pending ones.
_PERIOD = 6 * HOUR
_PENDING_SCHEMA = (
    "publish_time timestamp, message_id bigint, tag_name string, position int, quality int,"
    " value double, ts string"
)


class PendingRegistrationBuffer:
    """Buffer readings that miss the cache; release them if their tag registers within ``grace``.

    A tag's registration is its earliest put with both ids. Until one arrives, its readings stay in
    the ``unresolved`` table. Changes may arrive late, so whenever a tag gets a new or an earlier
    registration, its readings are re-evaluated. Writes are append-only: each batch adds its new
    registrations and readings, plus a retraction and a new row per reading whose outcome changed.
    """

    def __init__(self, spark: SparkSession, base_dir: str, grace: int = 6 * HOUR):
        self.grace = grace
        partitioning = by_period("publish_time", _PERIOD)
        self.unresolved = RetractableTable(
            spark, f"{base_dir}/unresolved", _PENDING_SCHEMA, partitioning
        )
        self.released = RetractableTable(
            spark,
            f"{base_dir}/released",
            f"{_PENDING_SCHEMA}, tag_id bigint, asset_id bigint, released_at timestamp",
            partitioning,
        )
        registrations = Table(
            spark,
            f"{base_dir}/registrations",
            "tag_name string, changed_at timestamp, change_id bigint, tag_id bigint,"
            " asset_id bigint",
        )
        self.registrations = KeyedTable(registrations, _get_earliest_registrations)

    def start(
        self,
        messages: DataFrame,
        changes: DataFrame,
        cache: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over bus messages and cache changes, in any arrival order."""
        known_tags = load_tag_dimension(cache, frozen=True).filter(has_both_ids())
        is_put = F.col("op").eqNullSafe(PUT)

        def write_batch(batch_df: DataFrame, load_id: str) -> None:
            deliveries = spread(batch_df.filter(~is_put).select(*_MESSAGE_COLUMNS))
            cache_misses = look_up_readings(deliveries, known_tags, "left_anti")
            puts = decode_records(batch_df.filter(is_put)).filter(has_both_ids())
            tables = [
                *self.released.tables,
                *self.unresolved.tables,
                self.registrations.table,
            ]
            commit(tables, load_id, lambda: self._writes(cache_misses, puts))
            self.registrations.fold()

        combined_stream = messages.select(*_MESSAGE_COLUMNS).unionByName(
            changes.filter(is_put), allowMissingColumns=True
        )
        return start_stream(combined_stream, checkpoint, write_batch, interval)

    def read(self) -> DataFrame:
        """Return the union of both tables, with the source table's name in ``status``."""
        dfs_by_status = {
            "released": self.released.read(),
            "unresolved": self.unresolved.read(),
        }
        return union_with_label(dfs_by_status, "status").select(
            "message_id",
            *READING_COLUMNS,
            "status",
            "tag_id",
            "asset_id",
            "released_at",
        )

    def _writes(self, cache_misses: DataFrame, puts: DataFrame) -> Iterator[Write]:
        existing = self.registrations.table.read()
        merged = materialize(
            _get_earliest_registrations(
                existing.unionByName(puts.select(*existing.columns))
            )
        )
        new_registrations = merged.join(existing, "change_id", "left_anti")
        evaluated = materialize(self._decided(cache_misses, merged))
        released = evaluated.filter(F.col("released_at").isNotNull())
        for table, periods in self._periods_in_reach(new_registrations):
            affected = materialize(
                lookup(
                    table.read(periods),
                    new_registrations,
                    ["tag_name"],
                    "left_semi",
                    self._is_in_time(),
                )
            )
            released = released.unionByName(self._decided(affected, new_registrations))
            yield Write(table.withdrawn, affected)
        yield Write(self.registrations.table, new_registrations)
        yield Write(
            self.unresolved.added, evaluated.filter(F.col("released_at").isNull())
        )
        yield Write(self.released.added, released)

    def _periods_in_reach(
        self, new_registrations: DataFrame
    ) -> Iterator[tuple[RetractableTable, set[str]]]:
        """Yield each table with its partitions recent enough for a new registration to affect."""
        tables = [
            table
            for table in (self.unresolved, self.released)
            if table.added.partitions()
        ]
        earliest = (
            new_registrations.agg(F.min(F.unix_micros("changed_at"))).first()[0]
            if tables
            else None
        )
        if earliest is None:
            return
        min_period = (earliest - self.grace) // _PERIOD
        for table in tables:
            if periods := {
                period
                for period in table.added.partitions()
                if int(period) >= min_period
            }:
                yield table, periods

    def _is_in_time(self) -> Column:
        return elapsed("publish_time", "changed_at") <= self.grace

    def _decided(self, readings: DataFrame, registrations: DataFrame) -> DataFrame:
        pending = readings.select(*self.unresolved.added.schema.names)
        released_at = F.when(
            self._is_in_time(), F.greatest("publish_time", "changed_at")
        )
        return lookup(pending, registrations, ["tag_name"]).withColumn(
            "released_at", released_at
        )


def _get_earliest_registrations(puts: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("changed_at", "change_id", "tag_id", "asset_id")).alias(
        "first"
    )
    return puts.groupBy("tag_name").agg(earliest).select("tag_name", "first.*")
