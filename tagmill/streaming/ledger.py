"""Deduplication of redelivered messages across micro-batches and restarts."""

from pyspark.sql import DataFrame, SparkSession

from tagmill.functions.calendar import HOUR
from tagmill.sources.tables import Table, by_period


class MessageLedger(Table):
    """A table of processed message IDs, to be committed together with the job's output.

    Streaming state would have to retain every ID indefinitely or miss late redeliveries, so the IDs
    are stored on disk instead. A redelivery has the same ``publish_time`` as the original, so a
    micro-batch reads only the hourly partitions that its messages fall in.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "message_id bigint, publish_time timestamp"
        super().__init__(spark, path, schema, by_period("publish_time", HOUR))

    def unseen(self, deliveries: DataFrame) -> DataFrame:
        """Deduplicate deliveries by ``message_id`` and exclude those already in the ledger."""
        seen_ids = self.read(self.partitions_of(deliveries)).select("message_id")
        return deliveries.dropDuplicates(["message_id"]).join(
            seen_ids, "message_id", "left_anti"
        )
