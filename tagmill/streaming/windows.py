"""Windowed aggregations that accept arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagmill.functions.calendar import HOUR, MINUTE, period_start
from tagmill.functions.numbers import double_to_numeric
from tagmill.functions.quality import is_low_quality
from tagmill.operators.dimension import load_tag_dimension
from tagmill.operators.distribution import spread
from tagmill.operators.payloads import verify_payloads
from tagmill.operators.routing import fact_readings
from tagmill.sources.keyed_tables import KeyedTable
from tagmill.sources.tables import Table, by_day
from tagmill.streaming.runner import start_stream

_ROLLUP_SCHEMA = (
    "tag_id bigint, window_start timestamp, reading_count bigint, low_quality_count bigint,"
    " min_value decimal(38,9), max_value decimal(38,9), value_count bigint, value_sum double"
)
_ERROR_RATE_SCHEMA = "window_start timestamp, window_end timestamp, delivery_count bigint, invalid_count bigint"


class WindowRollup:
    """Compute counts, min, max and mean of each tag's facts per tumbling window of device time."""

    def __init__(self, spark: SparkSession, path: str, length: int = 15 * MINUTE):
        self.length = length
        base_table = Table(spark, path, _ROLLUP_SCHEMA, by_day("window_start"))
        self.table = KeyedTable(base_table, self._combine)

    def start(
        self,
        messages: DataFrame,
        cache: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over bus messages. Redeliveries are not deduplicated."""
        dimension = load_tag_dimension(cache, frozen=True)

        def write_batch(batch_df: DataFrame, load_id: str) -> None:
            value = F.col("value")
            facts = fact_readings(spread(batch_df), dimension)
            partial_aggs = facts.withColumn("value", double_to_numeric(value)).select(
                "tag_id",
                period_start("payload_timestamp", self.length).alias("window_start"),
                F.lit(1).alias("reading_count"),
                F.when(is_low_quality(), 1).otherwise(0).alias("low_quality_count"),
                value.alias("min_value"),
                value.alias("max_value"),
                value.isNotNull().cast("int").alias("value_count"),
                value.cast("double").alias("value_sum"),
            )
            self.table.upsert(partial_aggs, load_id)

        return start_stream(
            messages.select("payload"), checkpoint, write_batch, interval
        )

    def read(self) -> DataFrame:
        """Return one row per tag and window, including the latest windows."""
        windows = self.table.read()
        mean = F.try_divide("value_sum", "value_count")
        return windows.withColumn("mean_value", mean).drop("value_count", "value_sum")

    @staticmethod
    def _combine(partial_aggs: DataFrame) -> DataFrame:
        sum_columns = ("reading_count", "low_quality_count", "value_count", "value_sum")
        return partial_aggs.groupBy("tag_id", "window_start").agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )


class ErrorRateMonitor:
    """Track the fraction of malformed deliveries per sliding window of publish time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = HOUR,
        slide: int = 10 * MINUTE,
    ):
        if length % slide:
            raise ValueError("a window must last a whole number of slides")
        self.length, self.slide = length, slide
        base_table = Table(spark, path, _ERROR_RATE_SCHEMA, by_day("window_start"))
        self.table = KeyedTable(base_table, self._combine)

    def start(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over bus messages."""

        def write_batch(batch_df: DataFrame, load_id: str) -> None:
            # Pre-aggregate per slide to avoid copying every message into each overlapping window.
            panes = (
                verify_payloads(spread(batch_df))
                .groupBy(period_start("publish_time", self.slide).alias("pane"))
                .agg(
                    F.count("*").alias("delivery_count"),
                    F.count_if(~F.col("is_valid")).alias("invalid_count"),
                )
            )
            window = F.window(
                "pane", f"{self.length} microseconds", f"{self.slide} microseconds"
            )
            partial_aggs = panes.withColumn("window", window).withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            self.table.upsert(partial_aggs, load_id)

        return start_stream(
            messages.select("publish_time", "payload"),
            checkpoint,
            write_batch,
            interval,
        )

    def read(self, min_deliveries: int = 10, max_error_rate: float = 0.1) -> DataFrame:
        """Return one row per window, with its error rate and an alert flag.

        Alerts require at least ``min_deliveries`` deliveries and a rate above ``max_error_rate``.
        """
        error_rate = F.col("invalid_count") / F.col("delivery_count")
        alert = (F.col("delivery_count") >= min_deliveries) & (
            error_rate > max_error_rate
        )
        return self.table.read().withColumns(
            {"invalid_share": error_rate, "alert": alert}
        )

    @staticmethod
    def _combine(partial_aggs: DataFrame) -> DataFrame:
        counts = (
            F.sum(name).alias(name) for name in ("delivery_count", "invalid_count")
        )
        return partial_aggs.groupBy("window_start", "window_end").agg(*counts)
