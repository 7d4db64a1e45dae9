"""Score texts with context-tree weighting (CTW) and a word-level unigram model.

Each byte is coded as eight binary decisions. Each decision, given the bits before it, has a tree of
the preceding bytes, whose nodes hold Krichevsky-Trofimov estimates. A node's weighted probability
is the mean of its own estimate and the product of its children's, which mixes all pruned trees at
once. See Willems, Shtarkov and Tjalkens, "The context-tree weighting method" (1995).

The estimates depend only on counts, so training reduces to counting n-grams (a byte plus its
context). Subtrees below the last two context bytes are independent and are weighted in separate
tasks. Only the two fixed-size levels above them are shared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tagmill.llm.chunks import (
    Chunks,
    hash_keys,
    index_words,
    encode_positions,
    pack_responses,
    decode_positions,
)
from tagmill.llm.corpus import text_bytes
from tagmill.llm.parcels import PARCEL_SCHEMA, Buckets, bucket_bytes, unpack
from tagmill.llm.texts import (
    TextBuffer,
    contiguous,
    distinct,
    counts_to_offsets,
    concat_ranges,
)
from tagmill.sources.workspace import materialize_counting

# Terminates every text and pads the context before its start. It cannot occur inside a word.
_END_OF_TEXT = b"\n"
_SHARED_LEVELS = 2
# Estimated memory per n-gram while computing its subtree's weights.
_GRAM_BYTES = 64


def score_documents(
    documents: DataFrame,
    training: Column | None = None,
    depth: int = 4,
    smoothing: float = 0.1,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default) and score every row.

    Each text is normalized to its ASCII-lowercased words, each followed by a space, plus an end
    token. Models are fixed before scoring, and contexts are up to ``depth`` bytes. Output columns:

    - ``doc_id``, and ``is_training``, which is false where ``training`` is null;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (training set size);
    - ``unigram_score``: the text's log10 unigram probability with additive ``smoothing``;
    - ``score``: the text's log10 CTW probability, also expressed as ``bits_per_byte``.

    Null or empty text consists of just the end token. Each input row is counted once and produces
    one output row regardless of its id, and other columns are ignored. With no training rows,
    every byte costs eight bits.
    """
    if not _SHARED_LEVELS <= depth <= 6:
        raise ValueError(f"depth must be from {_SHARED_LEVELS} to 6 bytes")
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), is_training.alias("is_training"), text_bytes()
    )
    chunks = Chunks(
        texts_df,
        partial(_count_chunk, depth=depth),
        ["documents", "positions", "words", "grams"],
        bucket_bytes(documents.sparkSession) // 2,
    )
    chunk_buckets = chunks.homes
    word_requests = chunks.questions("words")
    gram_requests = chunks.questions("grams")

    def lookup_word_counts(parcels: pa.Table) -> pa.Table:
        requests = unpack(parcels["parcel"])
        _, key_indices, totals = _sum_by_key(requests)
        return pack_responses(chunk_buckets, requests, totals[key_indices])

    def lookup_gram_scores(parcels: pa.Table, model: pa.Table) -> pa.Table:
        requests = unpack(parcels["parcel"])
        model = unpack(model["parcel"])
        model_indices = pc.index_in(requests["key"], model["key"])
        return pack_responses(
            chunk_buckets, requests, model["log10"].take(model_indices)
        )

    gram_buckets = chunks.buckets_for("grams")
    model = gram_buckets.gather(
        _predict_grams(
            _training_counts_by_key(gram_requests, "bigint"), depth, gram_buckets
        )
    )
    scored_df = chunks.reassemble(
        ["documents", "positions", "words"],
        {
            "word_counts": word_requests.applyInArrow(
                lookup_word_counts, PARCEL_SCHEMA
            ),
            "gram_scores": gram_requests.cogroup(model).applyInArrow(
                lookup_gram_scores, PARCEL_SCHEMA
            ),
        },
        partial(_score_chunk, depth=depth, smoothing=smoothing),
        "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, n_bytes bigint,"
        " log_counts double, score double",
    )

    counts_df = _training_counts_by_key(word_requests, "binary").filter("count > 0")
    n_tokens, n_distinct = counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    log_total = math.log10(n_tokens + smoothing * (n_distinct + 1))
    return scored_df.select(
        "doc_id",
        "is_training",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("unigram_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


@dataclass(frozen=True)
class _Level:
    """Context tree nodes at one depth. A node's id is its parent's id plus one context byte."""

    ids: np.ndarray
    counts: np.ndarray
    log_estimate: np.ndarray
    log_weighted: np.ndarray

    @classmethod
    def summing(
        cls, ids: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None
    ) -> tuple[Self, np.ndarray]:
        """Sum bit counts and child log weights by node; return the level and each id's node index."""
        ids, node_indices = np.unique(ids, return_inverse=True)
        zeros, ones = (
            np.bincount(node_indices, bit_counts, len(ids)) for bit_counts in counts
        )
        log_estimate = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
        log_estimate -= _log_gamma(zeros + ones + 1) + math.log(math.pi)
        log_child_product = (
            log_estimate
            if log_children is None
            else np.bincount(node_indices, log_children)
        )
        log_weighted = np.logaddexp(log_estimate, log_child_product) - math.log(2)
        return (
            cls(ids, np.stack([zeros, ones]), log_estimate, log_weighted),
            node_indices,
        )

    def parents(self) -> tuple[Self, np.ndarray]:
        return self.summing(self.ids >> 8, self.counts, self.log_weighted)

    def predict(
        self, node_indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | None
    ) -> np.ndarray:
        """Return bit probabilities at the given nodes, mixed with their children's predictions."""
        node_probs = (self.counts[bits, node_indices] + 0.5) / (
            self.counts.sum(axis=0)[node_indices] + 1
        )
        if child_probs is None:
            return node_probs
        posterior = np.minimum(np.exp(self.log_estimate - self.log_weighted) / 2, 1)[
            node_indices
        ]
        return posterior * node_probs + (1 - posterior) * child_probs


def _weigh_subtrees(
    grams: pa.Table, depth: int, bit_index: int
) -> tuple[_Level, np.ndarray, np.ndarray, np.ndarray]:
    """Return the subtree roots and each n-gram's root id, bit and probability at one bit position."""
    keys = grams["key"].to_numpy()
    counts = grams["count"].to_numpy()
    symbols, contexts = np.divmod(keys, 256**depth)
    bits = symbols >> (7 - bit_index) & 1
    leaf_ids = (256 + symbols) >> (8 - bit_index) << (8 * depth) | contexts
    level, node_indices = _Level.summing(
        leaf_ids, np.stack([counts * (1 - bits), counts * bits]), None
    )
    probabilities = level.predict(node_indices, bits, None)
    for _ in range(depth - _SHARED_LEVELS):
        level, parent_indices = level.parents()
        node_indices = parent_indices[node_indices]
        probabilities = level.predict(node_indices, bits, probabilities)
    return level, level.ids[node_indices], bits, probabilities


def _predict_grams(counts_df: DataFrame, depth: int, buckets: Buckets) -> DataFrame:
    """Return parcels of each n-gram's ``key`` and the ``log10`` probability of its last byte."""
    counts_df, n_grams = materialize_counting(counts_df, F.lit(True))
    subtree_buckets = Buckets.holding(counts_df.sparkSession, n_grams * _GRAM_BYTES)
    root = F.shiftright("key", 8 * (depth - _SHARED_LEVELS)) % 256**_SHARED_LEVELS
    bucketed_df = counts_df.withColumn(
        "bucket", F.pmod(F.hash(root), F.lit(subtree_buckets.count))
    )
    subtrees = subtree_buckets.partition(bucketed_df).groupBy("bucket")
    shared_levels = _shared_levels(subtrees, depth)

    def predict(grams: pa.Table) -> pa.Table:
        log10_probs = np.zeros(len(grams))
        for bit_index in range(8):
            _, ids, bits, probabilities = _weigh_subtrees(grams, depth, bit_index)
            for level in shared_levels:
                ids = ids >> 8
                probabilities = level.predict(
                    np.searchsorted(level.ids, ids), bits, probabilities
                )
            log10_probs += np.log10(probabilities)
        records = pa.table({"key": grams["key"], "log10": log10_probs})
        return pa.table(buckets.deal(records, buckets.of(hash_keys(grams["key"]))))

    return subtrees.applyInArrow(predict, PARCEL_SCHEMA)


def _shared_levels(subtrees: GroupedData, depth: int) -> list[_Level]:
    """Build the levels with one byte of context (at most 65,280 nodes) and with no context."""

    def summarize_roots(grams: pa.Table) -> pa.Table:
        roots = [_weigh_subtrees(grams, depth, bit_index)[0] for bit_index in range(8)]
        names = ["id", "zeros", "ones", "log_children"]
        return pa.concat_tables(
            pa.table([level.ids >> 8, *level.counts, level.log_weighted], names)
            for level in roots
        )

    schema = "id bigint, zeros double, ones double, log_children double"
    nodes = subtrees.applyInArrow(summarize_roots, schema).groupBy("id")
    nodes = nodes.sum("zeros", "ones", "log_children").toArrow()
    ids, zeros, ones, log_children = (column.to_numpy() for column in nodes.columns)
    level, _ = _Level.summing(ids, np.stack([zeros, ones]), log_children)
    return [level, level.parents()[0]]


def _count_chunk(batch: pa.RecordBatch, depth: int) -> dict[str, pa.Table]:
    tokens = ([*text.as_py().lower().split(), _END_OF_TEXT] for text in batch["text"])
    vocabulary, slots, n_tokens = index_words(tokens)
    grams, gram_slots, n_bytes = _index_grams(vocabulary, slots, n_tokens, depth)
    is_training = np.asarray(batch["is_training"])

    def count_training_keys(
        keys: pa.Array | np.ndarray, key_slots: np.ndarray, lengths: np.ndarray
    ) -> pa.Table:
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, key_slots[np.repeat(is_training, lengths)], 1)
        return pa.table({"key": keys, "count": counts})

    columns = {
        "doc_id": batch["doc_id"],
        "is_training": is_training,
        "n_tokens": n_tokens,
    }
    return {
        "documents": pa.table(columns),
        "positions": encode_positions(slots),
        "words": count_training_keys(vocabulary, slots, n_tokens),
        "grams": count_training_keys(grams, gram_slots, n_bytes),
    }


def _score_chunk(
    documents: pa.Table,
    positions: pa.Table,
    words: pa.Table,
    word_counts: pa.Array,
    gram_scores: pa.Array,
    depth: int,
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    slots = decode_positions(positions)
    n_tokens = documents["n_tokens"].to_numpy()
    _, gram_slots, n_bytes = _index_grams(
        contiguous(words["key"]), slots, n_tokens, depth
    )
    counts = word_counts.to_numpy()
    doc_offsets = counts_to_offsets(n_tokens)[:-1]
    sums = {
        "n_known": np.add.reduceat((counts > 0)[slots], doc_offsets, dtype=np.int64),
        "n_bytes": n_bytes,
        "log_counts": np.add.reduceat(np.log10(counts + smoothing)[slots], doc_offsets),
        "score": np.add.reduceat(
            gram_scores.to_numpy()[gram_slots], counts_to_offsets(n_bytes)[:-1]
        ),
    }
    passthrough_columns = {
        name: contiguous(documents[name]) for name in documents.column_names
    }
    yield pa.record_batch(passthrough_columns | sums)


def _index_grams(
    vocabulary: pa.Array, slots: np.ndarray, n_tokens: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sorted distinct n-grams, each byte's n-gram slot, and text sizes in bytes."""
    tokens = pa.LargeListArray.from_arrays(
        counts_to_offsets(n_tokens), vocabulary.take(slots)
    )
    texts = TextBuffer(
        pc.binary_join_element_wise(
            _END_OF_TEXT * depth, pc.binary_join(tokens, b" "), b""
        )
    )
    # As a little-endian integer, an n-gram's last byte is most significant, followed by its context.
    unique_grams, gram_indices = distinct(
        pa.array(texts.numbers(8)[:-1] & np.uint64(256 ** (depth + 1) - 1))
    )
    gram_indices = np.delete(
        gram_indices,
        concat_ranges(texts.offsets[1:] - depth, np.full(len(tokens), depth)),
    )
    grams, sorted_slots = np.unique(
        unique_grams.to_numpy().astype(np.int64), return_inverse=True
    )
    return (
        grams,
        sorted_slots.astype(np.int32)[gram_indices],
        np.diff(texts.offsets) - depth,
    )


def _sum_by_key(rows: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    keys, key_indices = distinct(rows["key"])
    return (
        keys,
        key_indices,
        np.bincount(key_indices, rows["count"].to_numpy()).astype(np.int64),
    )


def _training_counts_by_key(requests: GroupedData, key_type: str) -> DataFrame:
    """Return every distinct ``key`` in the corpus with its ``count`` in the training texts."""

    def sum_counts(parcels: pa.Table) -> pa.Table:
        keys, _, totals = _sum_by_key(unpack(parcels["parcel"]))
        return pa.table({"key": keys, "count": totals})

    return requests.applyInArrow(sum_counts, f"key {key_type}, count bigint")


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, indices = distinct(pa.array(values))
    return np.array([math.lgamma(value) for value in unique_values.to_pylist()])[
        indices
    ]
