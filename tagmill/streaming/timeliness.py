"""Route late and future-dated facts to tables separate from the live table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagmill.functions.calendar import HOUR, MINUTE, SECOND, elapsed
from tagmill.functions.numbers import double_to_numeric
from tagmill.operators.dimension import load_tag_dimension
from tagmill.operators.distribution import cached, spread
from tagmill.operators.routing import fact_readings
from tagmill.sources.tables import Table, Write, commit
from tagmill.sources.warehouse import union_with_label
from tagmill.streaming.runner import start_stream

_SCHEMA = (
    "message_id bigint, tag_id bigint, value decimal(38,9), quality int,"
    " payload_timestamp timestamp, delay_seconds double"
)


class TimelinessRouter:
    """Route facts to the ``on_time``, ``late`` and ``ahead`` tables.

    A reading's event time is compared with its message's publish time rather than a watermark,
    so a backfill classifies it the same way as the live stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        max_delay: int = HOUR,
        max_ahead: int = 5 * MINUTE,
    ):
        self.max_delay = max_delay
        self.max_ahead = max_ahead
        self.tables = {
            name: Table(spark, f"{base_dir}/{name}", _SCHEMA)
            for name in ("on_time", "late", "ahead")
        }

    def start(
        self,
        messages: DataFrame,
        cache: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over bus messages."""
        dimension = load_tag_dimension(cache, frozen=True)

        def write_batch(batch_df: DataFrame, load_id: str) -> None:
            facts = fact_readings(spread(batch_df), dimension)
            commit(list(self.tables.values()), load_id, lambda: self._writes(facts))

        input_stream = messages.select("message_id", "publish_time", "payload")
        return start_stream(input_stream, checkpoint, write_batch, interval)

    def read(self) -> DataFrame:
        """Return the union of all three tables, with the source table's name in ``timeliness``."""
        return union_with_label(
            {name: table.read() for name, table in self.tables.items()}, "timeliness"
        )

    def _writes(self, facts: DataFrame) -> Iterator[Write]:
        delay = elapsed("payload_timestamp", "publish_time")
        timeliness = (
            F.when(delay > self.max_delay, "late")
            .when(delay < -self.max_ahead, "ahead")
            .otherwise("on_time")
        )
        classified_df = facts.select(
            timeliness.alias("timeliness"),
            "message_id",
            "tag_id",
            "value",
            "quality",
            "payload_timestamp",
            (delay / SECOND).alias("delay_seconds"),
        )
        with cached(classified_df):
            output_df = classified_df.withColumn(
                "value", double_to_numeric(F.col("value"))
            )
            for name, table in self.tables.items():
                yield Write(table, output_df.filter(F.col("timeliness") == name))
