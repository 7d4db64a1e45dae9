"""Sessionize messages to track when each publisher was online."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagmill.functions.calendar import DAY, HOUR, elapsed, period_number
from tagmill.operators.distribution import cached
from tagmill.operators.slicing import rows_before, rows_through
from tagmill.sources.tables import Table, Write, by_period, commit
from tagmill.streaming.ledger import MessageLedger
from tagmill.streaming.runner import start_stream


class PublisherSessions:
    """Group each publisher's messages into sessions, split by inactivity longer than ``gap``.

    Sessions are never finalized: a late message can extend a session or merge two.
    """

    def __init__(self, spark: SparkSession, base_dir: str, gap: int = HOUR):
        self.gap = gap
        self.ledger = MessageLedger(spark, f"{base_dir}/ledger")
        self.table = Table(
            spark,
            f"{base_dir}/sessions",
            "publisher string, session_start timestamp, session_end timestamp,"
            " message_count bigint",
            by_period("session_end", DAY),
        )

    def start(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over bus messages, deduplicated by id. Skip null publishers."""

        def write_batch(batch_df: DataFrame, load_id: str) -> None:
            commit([self.table, self.ledger], load_id, lambda: self._writes(batch_df))

        with_publisher = messages.filter(F.col("publisher").isNotNull())
        input_stream = with_publisher.select("message_id", "publish_time", "publisher")
        return start_stream(input_stream, checkpoint, write_batch, interval)

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        return self.table.read()

    def _writes(self, deliveries: DataFrame) -> Iterator[Write]:
        with cached(self.ledger.unseen(deliveries)) as new_messages:
            yield Write(self.ledger, new_messages)
            (earliest,) = new_messages.agg(F.min(F.unix_micros("publish_time"))).first()
            if earliest is None:
                return
            min_day = (earliest - self.gap) // DAY
            affected_days = {
                day for day in self.table.partitions() if int(day) >= min_day
            }
            spans = self.table.read(affected_days).unionByName(
                self._spans(new_messages)
            )
            yield Write(self.table, self._join_up(spans), affected_days)

    def _spans(self, messages: DataFrame) -> DataFrame:
        """Pre-aggregate by ``gap``-sized period to reduce the row count for high-volume publishers.

        A publisher's messages within one such period always belong to the same session.
        """
        period = period_number("publish_time", self.gap).alias("period")
        spans = messages.groupBy("publisher", period).agg(
            F.min("publish_time").alias("session_start"),
            F.max("publish_time").alias("session_end"),
            F.count("*").alias("message_count"),
        )
        return spans.drop("period")

    def _join_up(self, spans: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("publisher").orderBy(
            "session_start", "session_end"
        )
        idle_time = elapsed(
            F.max("session_end").over(rows_before(window_spec)), "session_start"
        )
        sessions = (
            spans.withColumn("opens", idle_time > self.gap)
            .withColumn("session", F.count_if("opens").over(rows_through(window_spec)))
            .groupBy("publisher", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("message_count").alias("message_count"),
            )
        )
        return sessions.drop("session")
