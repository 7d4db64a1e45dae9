"""Word-level substring deduplication using super-k-mer partitioning.

The *minimiser* of a window of words is its short n-gram with the smallest hash. Adjacent windows
usually share a minimiser, so they are shuffled to its bucket as a single string, a super-k-mer.
This shuffles about 3x the text size, compared with 20x for one record per window. Sorting a bucket
then makes identical windows adjacent. See Deorowicz et al., "KMC 2" (2015).
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.llm import repeats
from tagmill.llm.corpus import WORD, one_row_per_id
from tagmill.llm.parcels import Buckets
from tagmill.llm.texts import (
    TextBuffer,
    hash_sequences,
    is_duplicated,
    concat_ranges,
    run_starts,
    sliding_min,
)

_WORD = re.compile(WORD.encode())
_TYPICAL_WORD_BYTES = 6


def remove_repeated_words(
    documents: DataFrame, window: int = 20, minimiser: int = 6
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Words are compared exactly,
    whitespace between them is ignored, and all windows are evaluated against the original input.
    The ``minimiser`` length, in words, affects only partitioning.

    Adds or replaces ``removed_spans`` (ranges of word positions), ``n_words``, ``n_removed`` and
    ``kept_text``, which preserves the whitespace of the remaining words. A null text is treated as
    empty. Rows with the same id are deduplicated, keeping one with the greatest text. Rows with a
    null id cannot be ordered, so nothing is removed from them. Empty input gives an empty result.
    """
    if min(window, minimiser) < 1:
        raise ValueError("window and minimiser must be at least one word")
    documents = one_row_per_id(documents)
    texts = repeats.select_texts_with_id(documents)
    n_bytes = repeats.total_bytes(texts)
    strategy = _SuperKmers(window, min(minimiser, window))
    # Expected windows per segment: about half the number of minimiser positions in a window.
    avg_windows = (window - strategy.minimiser) / 2 + 1
    shuffle_bytes = n_bytes * (avg_windows + window - 1) / avg_windows
    buckets = Buckets.holding(documents.sparkSession, shuffle_bytes, rising=["doc_id"])
    repeat_runs = repeats.find_repeats(
        texts, strategy, buckets, n_bytes / _TYPICAL_WORD_BYTES / avg_windows
    )
    fields_ddl = "n_words bigint, n_removed bigint, kept_text binary"
    result = repeats.remove_repeated_spans(
        documents, repeat_runs, window, _remove_word_spans, fields_ddl
    )
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


@dataclass(frozen=True)
class _SuperKmers:
    """Groups consecutive windows that share a minimiser into segments of single-spaced words."""

    window: int
    minimiser: int

    def cut(self, documents: pa.RecordBatch) -> Iterator[pa.Table]:
        normalized = [b" ".join(text.split()) for text in documents["text"].to_pylist()]
        texts = TextBuffer(pa.array(normalized, pa.large_binary()))
        starts, ends, doc_offsets = texts.words()
        ngram_starts = np.arange(len(starts) - self.minimiser + 1)
        hashes = hash_sequences(
            texts.hashes(starts, ends), ngram_starts, ngram_starts + self.minimiser
        )

        n_windows = np.maximum(np.diff(doc_offsets) - self.window + 1, 0)
        windows = concat_ranges(doc_offsets[:-1], n_windows)
        doc_indices = np.repeat(np.arange(len(documents)), n_windows)
        keys = sliding_min(hashes, self.window - self.minimiser + 1)[windows]

        run_offsets = np.flatnonzero(run_starts(keys) | run_starts(doc_indices))
        first_words = windows[run_offsets]
        segment_docs = doc_indices[run_offsets]
        counts = np.diff(run_offsets, append=len(windows))
        yield repeats.build_segment_table(
            documents["doc_id"].to_numpy()[segment_docs],
            first_words - doc_offsets[segment_docs],
            counts,
            texts.slices(
                starts[first_words], ends[first_words + counts + self.window - 2]
            ),
            key=keys[run_offsets],
        )

    def split(self, stretches: pa.Table) -> pa.Table:
        texts = TextBuffer(stretches["text"])
        starts, ends, segment_offsets = texts.words()
        windows = concat_ranges(segment_offsets[:-1], stretches["count"].to_numpy())
        contents = texts.slices(starts[windows], ends[windows + self.window - 1])
        return repeats.build_segment_table(
            *repeats.window_positions(stretches), np.ones_like(windows), contents
        )

    def is_later(self, stretches: pa.Table) -> np.ndarray:
        texts = TextBuffer(stretches["text"])
        starts, ends, segment_offsets = texts.words()
        windows = concat_ranges(segment_offsets[:-1], stretches["count"].to_numpy())
        # Windows with a unique hash cannot be duplicates. Sort the remaining candidates by their
        # bytes; the sort is stable, so the earliest occurrence of each window comes first.
        hashes = hash_sequences(
            texts.hashes(starts, ends), windows, windows + self.window
        )
        candidates = np.flatnonzero(is_duplicated(hashes))
        contents = texts.slices(
            starts[windows[candidates]], ends[windows[candidates] + self.window - 1]
        )
        order = pc.sort_indices(contents).to_numpy()
        contents = contents.take(order)
        is_repeat = np.zeros(len(windows), bool)
        is_repeat[candidates[order[1:]]] = np.asarray(
            pc.equal(contents[1:], contents[:-1])
        )
        return is_repeat


def _remove_word_spans(
    text: bytes, spans: list[repeats.Span]
) -> tuple[int, int, bytes]:
    if not spans:
        return len(text.split()), 0, text
    offsets = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    parts = repeats.split_around_spans(
        text, [(offsets[start], offsets[end]) for start, end in spans]
    )
    return len(offsets) - 1, sum(end - start for start, end in spans), b"".join(parts)
