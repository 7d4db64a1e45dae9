"""Quality transition events for alarm tags that lose or regain good quality."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagmill.functions.calendar import DAY, period_number
from tagmill.functions.quality import GOOD_QUALITY, is_low_quality
from tagmill.operators.dimension import load_tag_dimension
from tagmill.operators.distribution import lookup, spread
from tagmill.operators.routing import fact_readings
from tagmill.operators.slicing import Slicing
from tagmill.sources.keyed_tables import RetractableTable, KeyedTable
from tagmill.sources.tables import Table, Write, by_period, commit
from tagmill.sources.workspace import materialize
from tagmill.streaming.runner import start_stream

_POINT_SCHEMA = "tag_id bigint, payload_timestamp timestamp, quality int"


def quality_transitions(
    points: DataFrame, good_quality: int = GOOD_QUALITY
) -> DataFrame:
    """Return transitions to low (``raised``) or good (``cleared``) quality. Tags start as good."""
    slicing = Slicing.measure(points, ["tag_id"], "payload_timestamp")
    is_low = is_low_quality(good_quality)
    was_low = F.coalesce(F.col("previous.quality") < good_quality, F.lit(False))
    changed_df = slicing.points_with_previous(points, F.asc("quality")).filter(
        is_low != was_low
    )
    transition = F.when(is_low, "raised").otherwise("cleared").alias("transition")
    return changed_df.select(*points.columns, transition)


class AlarmTransitions:
    """A table of ``quality_transitions`` that applies late readings in event-time order.

    Each micro-batch only appends: its points, each tag's latest point and days with data, and the
    transitions it adds or retracts. In-order points are compared with their tag's latest point.
    Point history is read only for late points, and is limited to that tag's points on the same day
    and on the nearest earlier and later days with data.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, good_quality: int = GOOD_QUALITY
    ):
        self.good_quality = good_quality
        partitioning = by_period("payload_timestamp", DAY)
        self.points = Table(spark, f"{base_dir}/points", _POINT_SCHEMA, partitioning)
        state_table = Table(
            spark, f"{base_dir}/tags", f"{_POINT_SCHEMA}, days array<bigint>"
        )
        self.tags = KeyedTable(state_table, _merge_tag_states)
        self.table = RetractableTable(
            spark,
            f"{base_dir}/transitions",
            "tag_id bigint, payload_timestamp timestamp, transition string, quality int",
            partitioning,
        )

    def start(
        self,
        messages: DataFrame,
        cache: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that updates the transitions from bus messages."""
        alarm_tags = load_tag_dimension(cache, frozen=True).filter("alarm")

        def process_batch(batch: DataFrame, load_id: str) -> None:
            readings = fact_readings(spread(batch), alarm_tags).filter(
                F.col("quality").isNotNull()
            )
            tables = [*self.table.tables, self.points, self.tags.table]
            commit(tables, load_id, lambda: self._writes(readings))
            self.tags.fold()

        return start_stream(
            messages.select("payload"), checkpoint, process_batch, interval
        )

    def read(self) -> DataFrame:
        """Return one row per transition."""
        return self.table.read()

    def _writes(self, readings: DataFrame) -> Iterator[Write]:
        new_points = materialize(readings.select(*self.points.schema.names))
        day = period_number("payload_timestamp", DAY).alias("day")
        tag_days = new_points.groupBy("tag_id", day).agg(
            F.min("payload_timestamp").alias("first_time"), *_latest_point_aggregates()
        )
        yield Write(self.points, new_points)
        yield Write(
            self.tags.table,
            _merge_tag_states(tag_days.withColumn("days", F.array("day"))),
        )
        if not self.points.partitions():
            yield Write(
                self.table.added, quality_transitions(new_points, self.good_quality)
            )
            return
        # Partial history may yield spurious transitions, but only away from the new points, where
        # they are the same before and after and cancel out.
        history = materialize(self._stored_around(tag_days))
        before, after = (
            quality_transitions(points, self.good_quality).withColumn(
                "change", F.lit(sign)
            )
            for points, sign in ((history, -1), (history.union(new_points), 1))
        )
        grouped = before.union(after).groupBy(*self.table.added.schema.names)
        changes = materialize(
            grouped.agg(F.sum("change").alias("change")).filter("change != 0")
        )
        yield Write(self.table.added, changes.filter("change > 0"))
        yield Write(self.table.withdrawn, changes.filter("change < 0"))

    def _stored_around(self, tag_days: DataFrame) -> DataFrame:
        """Return a subset of stored points including each new point's predecessor and successor."""
        day = F.col("day")
        columns = self.points.schema.names
        states = _merge_tag_states(
            lookup(self.tags.table.read(), tag_days, ["tag_id"], "left_semi")
        )
        states = materialize(states)
        late = lookup(
            tag_days.select("tag_id", "day", "first_time"), states, ["tag_id"], "inner"
        )
        late = late.filter(F.col("first_time") <= F.col("payload_timestamp"))
        previous_day = F.array_max(
            F.filter("days", lambda stored_day: stored_day < day)
        )
        next_day = F.array_min(F.filter("days", lambda stored_day: stored_day > day))
        nearby_days = F.array_intersect(F.array(previous_day, day, next_day), "days")
        lookup_keys = late.select("tag_id", F.explode(nearby_days).alias("day"))

        days = [
            str(day_number)
            for (day_number,) in lookup_keys.select("day").distinct().collect()
        ]
        history = self.points.read(days).withColumn(
            "day", period_number("payload_timestamp", DAY)
        )
        nearby_points = lookup(history, lookup_keys, ["tag_id", "day"], "left_semi")
        return states.select(columns).union(nearby_points.select(columns))


def _latest_point_aggregates() -> tuple[Column, Column]:
    sort_key = F.struct("payload_timestamp", -F.col("quality").cast("bigint"))
    latest_timestamp = F.max("payload_timestamp").alias("payload_timestamp")
    return latest_timestamp, F.max_by("quality", sort_key).alias("quality")


def _merge_tag_states(parts: DataFrame) -> DataFrame:
    days = F.array_distinct(F.flatten(F.collect_list("days")))
    return parts.groupBy("tag_id").agg(*_latest_point_aggregates(), days.alias("days"))
