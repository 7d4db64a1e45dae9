"""Byte-level BPE over a corpus, with each distinct word encoded only once.

Texts are exploded into pre-tokens with their positions. Distinct pre-tokens are shuffled to
buckets and BPE-encoded there, then the token ids are joined back and reassembled by position.
Decoding joins the ids to a lookup table of token bytes.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.llm.chunks import (
    Chunks,
    index_words,
    encode_positions,
    pack_responses,
    decode_positions,
)
from tagmill.llm.corpus import text_bytes
from tagmill.llm.parcels import PARCEL_SCHEMA, bucket_bytes, unpack
from tagmill.llm.texts import contiguous, distinct, split_by_weight, counts_to_offsets
from tagmill.operators.distribution import can_broadcast

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"
_IDS_TYPE = pa.list_(pa.int32())
_IDS_PER_BATCH = 2**18
# Estimated hash table overhead per token, excluding the token's own bytes.
_ENTRY_BYTES = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file. Each line has a Base64 token and its rank, which is also its id."""
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def encode(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's ``text``, returning ``doc_id`` and token ``ids`` without special tokens.

    Each match of ``pattern``, which must have no capturing groups, is encoded independently. Null
    or empty text yields no ids. Each input row produces one output row regardless of its id, and
    other columns are ignored.

    With ``round_trip``, returns the output of ``decode`` without needing a second Python worker.
    """
    spark = documents.sparkSession
    _check_vocabulary_size(spark, ranks)
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
    splitter = regex.compile(pattern)

    def pretokenize(batch: pa.RecordBatch) -> dict[str, pa.Table]:
        texts = (text.as_py().decode(errors="replace") for text in batch["text"])
        vocabulary, slots, lengths = index_words(map(splitter.findall, texts))
        return {
            "documents": pa.table({"doc_id": batch["doc_id"], "length": lengths}),
            "positions": encode_positions(slots),
            "words": pa.table({"key": vocabulary}),
        }

    texts_df = documents.select(F.col("doc_id").cast("bigint"), text_bytes())
    chunks = Chunks(
        texts_df, pretokenize, ["documents", "positions", "words"], bucket_bytes(spark)
    )
    chunk_buckets = chunks.homes

    def encode_words(parcels: pa.Table) -> pa.Table:
        requests = unpack(parcels["parcel"])
        words, word_indices = distinct(requests["key"])
        ids = pa.array(
            (merge_pairs(word, broadcast_ranks.value) for word in words.to_pylist()),
            _IDS_TYPE,
        )
        return pack_responses(chunk_buckets, requests, ids.take(word_indices))

    responses = {
        "word_ids": chunks.questions("words").applyInArrow(encode_words, PARCEL_SCHEMA)
    }
    if not round_trip:
        return chunks.reassemble(
            ["documents", "positions"], responses, _ids_by_position, _ENCODED_SCHEMA
        )
    broadcast_tokens = _broadcast_token_table(spark, ranks)

    def assemble_and_decode(**chunk_data) -> Iterator[pa.RecordBatch]:
        return _join_tokens(_ids_by_position(**chunk_data), broadcast_tokens.value)

    return chunks.reassemble(
        ["documents", "positions"], responses, assemble_and_decode, _DECODED_SCHEMA
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    A null array is treated as empty. An array containing a null or unknown id decodes to null.
    Each input row produces one output row regardless of its id, and other columns are ignored.
    """
    spark = encoded_df.sparkSession
    _check_vocabulary_size(spark, ranks)
    broadcast_tokens = _broadcast_token_table(spark, ranks)
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    ids_df = encoded_df.select(F.col("doc_id").cast("bigint"), ids)
    return ids_df.mapInArrow(
        lambda batches: _join_tokens(batches, broadcast_tokens.value), _DECODED_SCHEMA
    )


def merge_pairs(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word as ids in O(n log n), merging adjacent pairs by lowest rank, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments form a doubly linked list: ``ends`` is indexed by start offset, ``starts`` by end.
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    pairs = ((get_rank(word[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, -1, start
        if start and (rank := get_rank(word[starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end > 0]


def _check_vocabulary_size(spark: SparkSession, ranks: Ranks) -> None:
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for each single byte")
    if len(set(ranks.values())) < len(ranks):
        raise ValueError("two tokens share a rank")
    if not can_broadcast(spark, sum(map(len, ranks)) + _ENTRY_BYTES * len(ranks)):
        raise ValueError("the vocabulary is too large to send to every executor")


def _ids_by_position(
    documents: pa.Table, positions: pa.Table, word_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    doc_ids = contiguous(documents["doc_id"])
    lengths = documents["length"].to_numpy()
    slots = decode_positions(positions)
    doc_offsets = counts_to_offsets(lengths)
    word_ids = word_ids.cast(_IDS_TYPE)
    for start, end in split_by_weight(lengths, _IDS_PER_BATCH):
        encoded_words = word_ids.take(slots[doc_offsets[start] : doc_offsets[end]])
        offsets = encoded_words.offsets.take(counts_to_offsets(lengths[start:end]))
        ids = pa.ListArray.from_arrays(offsets, encoded_words.values)
        yield pa.record_batch([doc_ids[start:end], ids], ["doc_id", "ids"])


def _broadcast_token_table(spark: SparkSession, ranks: Ranks) -> Broadcast:
    token_table = pa.table(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )
    return spark.sparkContext.broadcast(token_table)


def _join_tokens(
    batches: Iterator[pa.RecordBatch], token_table: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Decode whole id arrays with a broadcast hash join, avoiding one Spark row per token."""
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).to_numpy()
        for start, end in split_by_weight(lengths, _IDS_PER_BATCH):
            token_indices = pc.index_in(
                batch["ids"][start:end].flatten(), token_table["id"]
            )
            offsets = pa.array(counts_to_offsets(lengths[start:end]), pa.int32())
            token_bytes = pa.ListArray.from_arrays(
                offsets, contiguous(token_table["bytes"].take(token_indices))
            )
            yield batch[start:end].append_column(
                "decoded", pc.binary_join(token_bytes, b"")
            )
