"""What substring dedup and suffix-array dedup share: finding and cutting repeated windows.

Both cut a document into *stretches*. A stretch is ``count`` consecutive windows of ``doc_id``
from ``start`` on, with the ``text`` that they cover and a ``key`` that depends only on a window's
own content. Equal windows therefore meet in one bucket, where they are compared exactly.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagmill.functions.arrow import sorted_by
from tagmill.functions.binding import unique_column_name
from tagmill.llm.corpus import text_bytes
from tagmill.llm.parcels import PARCEL_SCHEMA, Buckets
from tagmill.llm.texts import (
    distinct,
    split_by_weight,
    hash_strings,
    rebatch_by_bytes,
    concat_ranges,
    run_starts,
)

Span = tuple[int, int]

# A key is hot if its distinct stretches would fill a quarter of a bucket. The sample is sized to
# show this many of them. Keys beyond the bound stay whole, which costs balance but no exactness.
_HOT_KEY_THRESHOLD = 16
_MAX_HOT_KEYS = 10**6
# Hot stretches are split in groups of about this many windows.
_SPLIT_WINDOWS = 2**17


class DedupStrategy(Protocol):
    """A way of cutting texts into stretches, and of comparing their windows."""

    def cut(self, documents: pa.RecordBatch) -> Iterator[pa.Table]:
        """The stretches of some documents, in corpus order."""

    def split(self, stretches: pa.Table) -> pa.Table:
        """One stretch, without a key, for each window."""

    def is_later(self, stretches: pa.Table) -> np.ndarray:
        """For each window of stretches in corpus order, whether an equal one comes before it."""


def find_repeats(
    texts: DataFrame,
    method: DedupStrategy,
    buckets: Buckets,
    n_stretches: float,
    prepare: Callable[[DataFrame], DataFrame] = lambda texts: texts,
) -> DataFrame:
    """The runs (``doc_id``, ``start``, ``count``) of windows that also start earlier.

    ``prepare`` adds to the texts whatever else the method cuts by. No bucket has to hold a passage
    more than once, however often it occurs: equal stretches are settled in each batch before the
    shuffle, and again as they arrive. A key that is hot with *different* stretches is split, and
    each of its windows goes to the bucket of its own hash.
    """
    rate = min(1.0, 4 * _HOT_KEY_THRESHOLD * buckets.count / max(n_stretches, 1))
    # Unlike a random sample, one by the hash of the id is also pushed into what ``prepare`` joins.
    sample = texts.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= rate)
    hot_keys = _find_hot_keys(
        to_sorted_binary_texts(prepare(sample)), method, buckets.size // 4
    )
    hot = texts.sparkSession.sparkContext.broadcast(hot_keys)

    def deal(stretches: pa.Table) -> pa.RecordBatch:
        is_settled = stretches["text"].is_null().to_numpy()
        doc_ids = stretches["doc_id"].to_numpy().view(np.uint64)
        keys = np.where(is_settled, doc_ids, stretches["key"].to_numpy())
        return buckets.deal(stretches.drop("key"), buckets.of(keys))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in rebatch_by_bytes(batches, buckets.size // 4):
            for stretches in map(_deduplicate_segments, method.cut(documents)):
                is_hot = _isin_sorted(stretches["key"].to_numpy(), hot.value)
                is_hot &= stretches["text"].is_valid().to_numpy()
                yield deal(stretches.filter(~is_hot))
                crowded = stretches.filter(is_hot).drop("key")
                for start, end in split_by_weight(
                    crowded["count"].to_numpy(), _SPLIT_WINDOWS
                ):
                    windows = method.split(crowded[start:end])
                    keys = pa.array(hash_strings(windows["text"]))
                    yield deal(
                        _deduplicate_segments(windows.append_column("key", keys))
                    )

    def judge(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for portion in buckets.portions(parcels):
            stretches = sorted_by(
                pa.concat_tables([*held, portion]), ["doc_id", "start"]
            )
            stretches = _deduplicate_segments(stretches)
            settled = stretches.filter(stretches["text"].is_null())
            yield from settled.select(["doc_id", "start", "count"]).to_batches()
            held = [stretches.filter(stretches["text"].is_valid())]
        if len(held[0]):
            yield _build_repeat_runs(held[0], method.is_later(held[0]))

    parcels = to_sorted_binary_texts(prepare(texts)).mapInArrow(send, PARCEL_SCHEMA)
    return buckets.gather(parcels).applyInArrow(
        judge, "doc_id bigint, start int, count int"
    )


def remove_repeated_spans(
    documents: DataFrame,
    repeats: DataFrame,
    width: int,
    cut: Callable[[bytes, list[Span]], tuple],
    fields: str,
) -> DataFrame:
    """Add ``removed_spans``, the maximal ranges that repeated windows cover, and further fields.

    ``cut`` makes the values of these ``fields`` from a text and its spans.
    """
    schema = StructType.fromDDL(
        f"removed_spans array<struct<start:int,end:int>>, {fields}"
    )
    result_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def apply(texts: pa.Array, runs: pa.Array) -> pa.Array:
        spans = (_merge_runs(own.as_py() or (), width) for own in runs)
        results = [(own, *cut(text.as_py(), own)) for text, own in zip(texts, spans)]
        return pa.array(results, result_type)

    name = unique_column_name(documents, "cut")
    runs = F.sort_array(F.collect_list(F.array("start", "count")))
    # The texts travel without the other columns, so that an earlier shuffle of them is reused.
    joined = (
        select_texts_with_id(documents)
        .join(repeats.groupBy("doc_id").agg(runs.alias(name)), "doc_id", "left")
        .join(documents.drop("text"), "doc_id", "left")
        .unionByName(
            documents.filter(F.col("doc_id").isNull()), allowMissingColumns=True
        )
    )
    # Marked so, the function isn't copied into a caller's filters and run twice.
    applied = joined.withColumn(name, apply.asNondeterministic()(text_bytes(), name))
    return applied.withColumns(
        {field: F.col(name)[field] for field in schema.names}
    ).drop(name)


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of the documents that have an id."""
    return documents.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")


def total_bytes(texts: DataFrame) -> int:
    """The size of all texts in UTF-8."""
    return texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]


def to_sorted_binary_texts(texts: DataFrame) -> DataFrame:
    """Texts as bytes and in order, so that a task that runs again makes the same batches."""
    typed = {"doc_id": F.col("doc_id").cast("bigint"), "text": text_bytes()}
    return texts.sortWithinPartitions("doc_id").withColumns(typed)


def build_segment_table(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    texts: pa.Array,
    **more: np.ndarray,
) -> pa.Table:
    """Stretches, with their columns in the types that all tasks agree on."""
    positions = {"start": starts.astype(np.int32), "count": counts.astype(np.int32)}
    return pa.table({"doc_id": doc_ids, **positions, "text": texts, **more})


def window_positions(stretches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The document and the start of each window."""
    counts = stretches["count"].to_numpy()
    doc_ids = np.repeat(stretches["doc_id"].to_numpy(), counts)
    return doc_ids, concat_ranges(stretches["start"].to_numpy(), counts)


def split_around_spans(text: bytes, spans: Sequence[Span]) -> list[bytes]:
    """What lies before, between and after ordered byte ranges."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return [text[start:end] for start, end in zip(edges[::2], edges[1::2])]


def _find_hot_keys(
    sample: DataFrame, method: DedupStrategy, batch_bytes: int
) -> np.ndarray:
    def sightings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in rebatch_by_bytes(batches, batch_bytes):
            for stretches in method.cut(documents):
                columns = stretches["key"].to_numpy(), hash_strings(stretches["text"])
                yield pa.record_batch(
                    [c.view(np.int64) for c in columns], ["key", "text"]
                )

    counts = (
        sample.mapInArrow(sightings, "key long, text long")
        .distinct()
        .groupBy("key")
        .count()
    )
    hot = counts.filter(F.col("count") >= _HOT_KEY_THRESHOLD).orderBy(F.desc("count"))
    return np.sort(hot.limit(_MAX_HOT_KEYS).toArrow()["key"].to_numpy().view(np.uint64))


def _isin_sorted(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return np.searchsorted(ordered, keys, "left") < np.searchsorted(
        ordered, keys, "right"
    )


def _deduplicate_segments(stretches: pa.Table) -> pa.Table:
    """Drop the text of stretches that equal an earlier one: all their windows are repeats."""
    texts = stretches["text"]
    _, numbers = distinct(texts.fill_null(b""))
    is_first = run_starts(np.maximum.accumulate(numbers))
    index = stretches.schema.get_field_index("text")
    return stretches.set_column(index, "text", pc.if_else(is_first, texts, None))


def _build_repeat_runs(stretches: pa.Table, is_later: np.ndarray) -> pa.RecordBatch:
    doc_ids, starts = (column[is_later] for column in window_positions(stretches))
    heads = np.flatnonzero(
        run_starts(doc_ids) | run_starts(starts - np.arange(len(starts)))
    )
    counts = np.diff(heads, append=len(starts))
    columns = [doc_ids[heads], starts[heads].astype(np.int32), counts.astype(np.int32)]
    return pa.record_batch(columns, ["doc_id", "start", "count"])


def _merge_runs(runs: Sequence[Sequence[int]], width: int) -> list[Span]:
    spans = []
    for start, count in runs:
        end = start + count + width - 1
        spans.append(
            (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
        )
    return spans
