"""Join every word in a corpus to a value computed once per distinct word.

A task explodes a *chunk* (a few megabytes of documents) into words and dictionary-encodes them:
each position stores only a *slot*, the word's index in the chunk's vocabulary. Vocabulary entries
are shuffled by word as lookup requests, and the responses are joined back to their chunks. A word
therefore costs at most one record per chunk regardless of frequency, and no vocabulary is broadcast.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tagmill.llm.parcels import PARCEL_SCHEMA, Buckets, pack, unpack
from tagmill.llm.texts import contiguous, hash_strings, rebatch_by_bytes
from tagmill.sources.workspace import materialize

# Estimated size of a key in its bucket, including its location and response.
_KEY_BYTES = 40
_SMALL_SLOTS = 128
# Chunks are large and already compressed, so limit how many Parquet buffers in memory.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(2**23),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def index_words(
    documents: Iterable[Sequence],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode word lists, returning the vocabulary, slot per position and list lengths.

    Frequent words get small slots, which compress well.
    """
    word_arrays = [pa.array(words, pa.binary()) for words in documents]
    counts = pa.RecordBatch.from_struct_array(
        pc.value_counts(pa.chunked_array(word_arrays))
    )
    vocabulary = counts.sort_by([("counts", "descending"), ("values", "ascending")])[
        "values"
    ]
    slots = pc.index_in(pa.chunked_array(word_arrays), vocabulary).to_numpy()
    return vocabulary, slots, np.array([len(words) for words in word_arrays])


def encode_positions(slots: np.ndarray) -> pa.Table:
    """Encode slots as byte streams that compress to near their entropy. Small slots use one byte."""
    is_small = slots < _SMALL_SLOTS
    lead_bytes = np.where(
        is_small, slots, np.minimum(_SMALL_SLOTS + (slots >> 8), 255)
    ).astype(np.uint8)
    high_bytes = (
        (slots[lead_bytes == 255] >> 8).astype("<i4").view(np.uint8).reshape(-1, 4).T
    )
    parts = lead_bytes, slots[~is_small].astype(np.uint8), high_bytes
    return pa.table({"part": [part.tobytes() for part in parts]})


def decode_positions(positions: pa.Table) -> np.ndarray:
    """Decode the output of ``encode_positions`` back into slots."""
    lead_bytes, low_bytes, high_bytes = (
        np.frombuffer(part.as_py(), np.uint8) for part in positions["part"]
    )
    slots = lead_bytes.astype(np.int32)
    is_large = lead_bytes >= _SMALL_SLOTS
    slots[lead_bytes == 255] = _SMALL_SLOTS + high_bytes.reshape(4, -1).T.ravel().view(
        "<i4"
    )
    slots[is_large] = (slots[is_large] - _SMALL_SLOTS) << 8 | low_bytes
    return slots


def hash_keys(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return 64-bit values for bucketing. Binary keys are hashed and numeric keys are used as is."""
    return hash_strings(keys) if pa.types.is_binary(keys.type) else keys.to_numpy()


def pack_responses(
    chunk_buckets: Buckets, requests: pa.Table, responses: pa.Array | np.ndarray
) -> pa.Table:
    """Serialize responses into parcels bucketed by the requesting chunk. Runs inside a task."""
    records = pa.table({"slot": requests["slot"], "answer": responses})
    return pa.table(chunk_buckets.deal(records, requests["chunk"].to_numpy()))


class Chunks:
    """A corpus split into chunks, each a set of named tables produced by ``build_tables``.

    Chunks are materialized to shared storage so that slots remain valid if an executor is lost.
    """

    def __init__(
        self,
        documents: DataFrame,
        build_tables: Callable[[pa.RecordBatch], Mapping[str, pa.Table]],
        tables: Sequence[str],
        chunk_bytes: int,
    ):
        def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index, batch in enumerate(rebatch_by_bytes(batches, chunk_bytes)):
                row = {"task": TaskContext.get().partitionId(), "index": index}
                chunk_tables = build_tables(batch)
                for name in tables:
                    row |= {
                        name: pack(chunk_tables[name], ["key"]),
                        f"n_{name}": len(chunk_tables[name]),
                    }
                yield pa.RecordBatch.from_pylist([row])
                pa.default_memory_pool().release_unused()

        columns = ", ".join(f"{name} binary, n_{name} bigint" for name in tables)
        chunks_df = documents.mapInArrow(
            build_chunks, f"task bigint, index bigint, {columns}"
        )
        chunks_df = materialize(chunks_df, _LARGE_ROW_WRITE_OPTIONS)
        self._sizes = chunks_df.agg(
            *(F.zeroifnull(F.max(name) + 1).alias(name) for name in ("task", "index")),
            *(F.zeroifnull(F.sum(f"n_{name}")).alias(name) for name in tables),
        ).first()
        chunk_id = F.col("index") * self._sizes["task"] + F.col("task")
        self._rows = chunks_df.withColumn("bucket", chunk_id.cast("int"))
        # Each chunk gets its own bucket.
        n_buckets = self._sizes["task"] * self._sizes["index"]
        self.homes = Buckets(documents.sparkSession, n_buckets, rising=["slot"])

    def buckets_for(self, table_name: str) -> Buckets:
        """Return the buckets that ``questions`` shuffles a table's rows into."""
        total_bytes = self._sizes[table_name] * _KEY_BYTES
        return Buckets.holding(
            self._rows.sparkSession, total_bytes, rising=["key", "chunk", "slot"]
        )

    def questions(self, table_name: str) -> GroupedData:
        """Return a table's rows as request parcels with ``chunk`` and ``slot``, bucketed by ``key``."""
        buckets = self.buckets_for(table_name)

        def pack_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_id, packed in zip(batch["bucket"], batch[table_name]):
                    rows = unpack([packed])
                    rows = rows.append_column("chunk", pa.repeat(chunk_id, len(rows)))
                    rows = rows.append_column(
                        "slot", pa.array(np.arange(len(rows), dtype="i4"))
                    )
                    yield buckets.deal(rows, buckets.of(hash_keys(rows["key"])))

        return buckets.gather(
            self._rows.select("bucket", table_name).mapInArrow(
                pack_requests, PARCEL_SCHEMA
            )
        )

    def reassemble(
        self,
        tables: Sequence[str],
        responses: Mapping[str, DataFrame],
        assemble: Callable[..., Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Join responses to their chunks and call ``assemble`` for each chunk.

        The chunk's ``tables`` and each response array, ordered by slot, are passed as keyword
        arguments.
        """
        joined_df = self.homes.partition(self._rows.select("bucket", *tables))
        for name, parcels_df in responses.items():
            grouped_df = self.homes.gather(parcels_df).agg(
                F.collect_list("parcel").alias(name)
            )
            joined_df = joined_df.join(grouped_df.hint("merge"), "bucket", "left")
        response_names = list(responses)

        def assemble_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    chunk_data = {name: unpack([batch[name][row]]) for name in tables}
                    chunk_data |= {
                        name: _unpack_responses(batch[name][row])
                        for name in response_names
                    }
                    yield from assemble(**chunk_data)
                    pa.default_memory_pool().release_unused()

        return joined_df.mapInArrow(assemble_chunks, schema)


def _unpack_responses(parcels: pa.ListScalar) -> pa.Array:
    if not parcels.is_valid:
        return pa.nulls(0)
    return contiguous(unpack(parcels.values).sort_by("slot")["answer"])
