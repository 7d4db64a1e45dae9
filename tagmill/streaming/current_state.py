"""Current-state tables with one row per tag: the tag cache and each tag's latest value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagmill.functions.calendar import DAY, elapsed
from tagmill.functions.numbers import double_to_numeric
from tagmill.operators.dimension import TAG_ATTRIBUTES, load_tag_dimension
from tagmill.operators.distribution import spread
from tagmill.operators.history import PUT, snapshot_to_changes, deciding_changes
from tagmill.operators.routing import fact_readings
from tagmill.sources.datasets import TAG_CACHE_CHANGES
from tagmill.sources.keyed_tables import KeyedTable
from tagmill.sources.tables import Table
from tagmill.streaming.runner import start_stream

_LATEST_SCHEMA = (
    "tag_name string, tag_id bigint, asset_id bigint, alarm boolean, value decimal(38,9),"
    " quality int, payload_timestamp timestamp, message_id bigint, position int"
)


class StoredTagCache:
    """A tag cache updated from a CDC stream of puts and deletes, which may be late or duplicated.

    Deletes are retained as tombstones so that an older put can't restore a deleted tag.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            Table(spark, path, TAG_CACHE_CHANGES.schema), deciding_changes
        )

    def seed(self, snapshot: DataFrame) -> None:
        """Load the initial snapshot that precedes all changes. Subsequent calls are no-ops."""
        self.table.upsert(snapshot_to_changes(snapshot), "seed")

    def start(
        self, changes: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts changes into the cache."""
        return start_stream(changes, checkpoint, self.table.upsert, interval)

    def read(self) -> DataFrame:
        """Return the current entries, each with the ID and time of its latest change, if any."""
        active_entries = self.table.read().filter(F.col("op") == PUT)
        return active_entries.select("tag_name", "record", "change_id", "changed_at")


class LatestValues:
    """The latest fact with a non-null value per tag, ordered by device time and then message ID.

    Readings timestamped more than ``max_ahead`` after their publish time are skipped. Otherwise,
    one skewed device clock could block updates to the tag's row for years.
    """

    def __init__(self, spark: SparkSession, path: str, max_ahead: int = DAY):
        self.max_ahead = max_ahead
        self.table = KeyedTable(
            Table(spark, path, _LATEST_SCHEMA), _get_latest_readings
        )

    def start(
        self,
        messages: DataFrame,
        cache: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that upserts the latest values from bus messages."""
        dimension = load_tag_dimension(cache, frozen=True)

        def process_batch(batch: DataFrame, load_id: str) -> None:
            readings = (
                fact_readings(spread(batch), dimension)
                .filter(elapsed("publish_time", "payload_timestamp") <= self.max_ahead)
                .withColumn("value", double_to_numeric(F.col("value")))
                .filter(F.col("value").isNotNull())
            )
            self.table.upsert(readings, load_id)

        input_df = messages.select("message_id", "publish_time", "payload")
        return start_stream(input_df, checkpoint, process_batch, interval)

    def read(self) -> DataFrame:
        """Return one row per tag name."""
        return self.table.read().drop("position")


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    record = F.struct(
        "payload_timestamp",
        "message_id",
        "position",
        *TAG_ATTRIBUTES,
        "value",
        "quality"
    )
    return (
        readings.groupBy("tag_name")
        .agg(F.max(record).alias("row"))
        .select("tag_name", "row.*")
    )
