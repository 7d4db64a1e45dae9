"""Heavy-hitter detection for tags in a stream, without keeping a counter per tag."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagmill.operators.distribution import spread
from tagmill.operators.payloads import explode_readings
from tagmill.sources.keyed_tables import KeyedTable
from tagmill.sources.tables import Table
from tagmill.streaming.runner import start_stream


class HeavyTags:
    """Tracks tags with at least a given ``share`` of all readings using a frequent-items sketch.

    Each task builds a fixed-size sketch, and these are merged into the stored sketch. The
    estimation error is less than an eighth of ``share``, so every tag at or above the threshold is
    reported, and no tag below half the threshold is.
    """

    def __init__(self, spark: SparkSession, path: str, share: float = 0.002):
        self.share = share
        # A sketch that tracks n items has a maximum error of 2.625 / n of the total count.
        self.tracked = math.ceil(24 / share)
        empty_df = spark.range(0).select(F.lit("").alias("tag_name"))
        sketch_table = Table(spark, path, self._summarize(empty_df).schema)
        self.table = KeyedTable(sketch_table, self._combine, max_parts=1)

    def start(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start counting readings in bus messages, including unknown tags and redeliveries."""

        def process_batch(batch: DataFrame, load_id: str) -> None:
            self.table.upsert(self._summarize(explode_readings(spread(batch))), load_id)

        return start_stream(
            messages.select("payload"), checkpoint, process_batch, interval
        )

    def read(self) -> DataFrame:
        """Return each heavy hitter with its estimated count and the exact total across all tags."""
        k = F.lit(math.ceil(2 / self.share))
        total = F.col("total_readings")
        top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
        counts = self.table.read().select(
            F.inline(top_k).alias("tag_name", "estimated_count"), total
        )
        return counts.filter(F.col("estimated_count") >= 0.75 * self.share * total)

    def _summarize(self, readings: DataFrame) -> DataFrame:
        sketch = F.call_function(
            "approx_top_k_accumulate", F.col("tag_name"), F.lit(self.tracked)
        )
        return readings.agg(
            sketch.alias("sketch"), F.count("*").alias("total_readings")
        )

    def _combine(self, sketches: DataFrame) -> DataFrame:
        sketch = F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(self.tracked)
        )
        return sketches.agg(
            sketch.alias("sketch"), F.sum("total_readings").alias("total_readings")
        )
