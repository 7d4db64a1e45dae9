"""Run a batch writer on a stream with ``foreachBatch``, assigning each micro-batch a load id."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagmill.sources.files import Location
from tagmill.sources.workspace import passing_scratch


def start_stream(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch_df, load_id)`` per micro-batch, checkpointing to ``checkpoint``.

    A micro-batch that is replayed after a failure has the same load id, which lets tables skip it
    and keeps writes idempotent. The load id includes the query id stored in the checkpoint, because
    batch ids restart at 0 with a new checkpoint.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without
    one, it processes all available input and terminates.
    """
    checkpoint_location = Location(stream.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint_location.read_text("metadata"))["id"]
        with passing_scratch(batch_df.sparkSession):
            write_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
