"""Exact substring deduplication using a suffix array built by prefix-free parsing.

A rolling hash marks some fixed-length strings as *triggers*. A *phrase* runs from the start of one
trigger to the end of the next, the *dictionary* holds the distinct phrases, and the *parse* lists
them in text order. No phrase suffix longer than a trigger is a prefix of another, so corpus
suffixes are ordered by their phrase suffix's rank in the dictionary's suffix array, and then by the
rank of the parse suffix that follows. See Boucher et al., "Prefix-free parsing for building big
BWTs" (2019). Three properties make a distributed implementation practical:

- Suffixes only need to be sorted up to the repeat length. Triggers are closed syncmers
  (Edgar, 2021), which have bounded gaps, so a phrase plus a few more bytes covers that length.
- Equal phrase suffixes end in the same trigger, so the arrays can be bucketed by trigger.
- A phrase whose closing trigger is unique in the corpus cannot start a repeat. A first pass over
  fingerprints filters these out, and suffix arrays are built only for the remaining candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.llm import repeats
from tagmill.llm.corpus import one_row_per_id
from tagmill.llm.parcels import PARCEL_SCHEMA, Buckets
from tagmill.llm.texts import (
    TextBuffer,
    distinct,
    rebatch_by_bytes,
    is_duplicated,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    sliding_min,
)
from tagmill.sources.workspace import materialize_counting

_HASHED_BYTES = 4
# Estimated bytes per phrase for bucket sizing: as a fingerprint, and with its suffix array entries.
_FINGERPRINT_BYTES = 24
_PHRASE_BYTES = 400
# Periodic text has a phrase at nearly every byte, so phrases are extracted in bounded batches.
_PHRASES_PER_BATCH = 2**17


def remove_repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings may overlap, never cross
    document boundaries, and are all matched against the original input.

    Adds or replaces ``removed_spans`` (UTF-8 byte ranges), ``n_bytes``, ``n_removed``,
    ``kept_bytes`` and ``kept_text``, which also drops partially removed characters. Null text is
    treated as empty. Rows are deduplicated by id, keeping one with the greatest text. Rows with a
    null id cannot be ordered, so nothing is removed from them. Empty input returns an empty
    result.
    """
    if length < _HASHED_BYTES + 2:
        raise ValueError(f"length must be at least {_HASHED_BYTES + 2} bytes")
    documents = one_row_per_id(documents)
    texts = repeats.select_texts_with_id(documents)
    parser = _PrefixFreeParsing(length)
    phrases, n_phrases = materialize_counting(
        _repetitive_phrases(texts, parser), F.lit(True)
    )
    parses = phrases.repartition("doc_id").groupBy("doc_id")
    parses = parses.agg(
        F.sort_array(F.collect_list(F.struct("start", "lead"))).alias("phrases")
    )

    buckets = Buckets.holding(
        documents.sparkSession, n_phrases * _PHRASE_BYTES, rising=["doc_id"]
    )
    matches = repeats.find_repeats(
        texts, parser, buckets, n_phrases, prepare=lambda df: df.join(parses, "doc_id")
    )
    fields = "n_bytes bigint, n_removed bigint, kept_bytes binary, kept_text string"
    return repeats.remove_repeated_spans(
        documents, matches, length, _remove_byte_spans, fields
    )


@dataclass(frozen=True)
class _PrefixFreeParsing:
    """Groups suffixes into one segment per phrase ``lead``: the bytes before its closing trigger."""

    length: int

    @property
    def longest_lead(self) -> int:
        """A trigger starts within this many bytes of any position, and ends within ``length``."""
        return (self.length - _HASHED_BYTES) // 2

    @property
    def trigger_bytes(self) -> int:
        return self.longest_lead + _HASHED_BYTES

    def parse(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and lead of each phrase with ``length`` bytes of text left."""
        # A string is a trigger if its minimum rolling hash is in the first or last position.
        hashes = (texts.numbers(_HASHED_BYTES) ^ np.uint32(0x5BD1E995)) * np.uint32(
            0x9E3779B1
        )
        minima = sliding_min(hashes, self.longest_lead + 1)
        is_trigger = (minima == hashes[: len(minima)]) | (
            minima == hashes[self.longest_lead :]
        )
        triggers = np.flatnonzero(is_trigger)
        doc_indices = np.searchsorted(texts.offsets, triggers, "right") - 1
        starts = np.maximum(np.append(0, triggers)[:-1], texts.offsets[doc_indices])
        is_valid = (starts < triggers) & (
            starts + self.length <= texts.offsets[doc_indices + 1]
        )
        return doc_indices[is_valid], starts[is_valid], (triggers - starts)[is_valid]

    def trigger_hashes(
        self, texts: TextBuffer, starts: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        return texts.hashes(starts + leads, starts + leads + self.trigger_bytes)

    def cut(self, documents: pa.RecordBatch) -> Iterator[pa.Table]:
        texts = TextBuffer(documents["text"])
        all_phrases = documents["phrases"].flatten()
        all_doc_indices = pc.list_parent_indices(documents["phrases"]).to_numpy()
        for batch_start in range(0, len(all_phrases), _PHRASES_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _PHRASES_PER_BATCH)
            positions, leads = (
                field.to_numpy() for field in all_phrases[batch_slice].flatten()
            )
            doc_indices = all_doc_indices[batch_slice]
            starts = texts.offsets[doc_indices] + positions
            ends = np.minimum(
                starts + leads + self.length - 1, texts.offsets[doc_indices + 1]
            )
            yield repeats.build_segment_table(
                documents["doc_id"].to_numpy()[doc_indices],
                positions,
                ends - starts - self.length + 1,
                texts.slices(starts, ends),
                lead=leads,
                key=self.trigger_hashes(texts, starts, leads),
            )

    def split(self, segments: pa.Table) -> pa.Table:
        texts = TextBuffer(segments["text"])
        counts = segments["count"].to_numpy()
        starts = concat_ranges(texts.offsets[:-1], counts)
        leads = np.repeat(segments["lead"].to_numpy(), counts) - concat_ranges(
            0, counts
        )
        return repeats.build_segment_table(
            *repeats.window_positions(segments),
            np.ones_like(starts),
            texts.slices(starts, starts + self.length),
            lead=leads.astype(np.int32),
        )

    def is_later(self, segments: pa.Table) -> np.ndarray:
        texts = TextBuffer(segments["text"])
        counts = segments["count"].to_numpy()
        leads = segments["lead"].to_numpy()
        triggers = texts.offsets[:-1] + leads
        phrases = texts.slices(texts.offsets[:-1], triggers + self.trigger_bytes)
        dictionary, parse = distinct(phrases)
        suffix_ranks, suffix_offsets = self._rank_phrase_suffixes(dictionary)
        parse_ranks, prefix_classes = self._rank_parse_suffixes(texts, triggers)

        # Each corpus suffix is a phrase suffix (head) followed by a parse suffix (tail).
        head_ranks = suffix_ranks[concat_ranges(suffix_offsets[parse], counts)]
        tail_ranks = np.repeat(parse_ranks, counts)
        suffix_array = np.argsort(head_ranks * len(segments) + tail_ranks)

        # Adjacent suffixes match if their heads are equal and their tails share the remaining bytes.
        remaining_bytes = concat_ranges(
            self.length - self.trigger_bytes - leads, counts
        )
        is_group_start = run_starts(head_ranks[suffix_array])
        is_group_start |= run_starts(
            prefix_classes[tail_ranks, remaining_bytes][suffix_array]
        )
        is_repeat = np.ones(len(suffix_array), bool)
        is_repeat[np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))] = (
            False
        )
        return is_repeat

    def _rank_phrase_suffixes(
        self, dictionary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks of suffixes longer than a trigger, and each phrase's offset into them."""
        phrases = TextBuffer(dictionary)
        leads = np.diff(phrases.offsets) - self.trigger_bytes
        starts = concat_ranges(phrases.offsets[:-1], leads)
        ends = np.repeat(phrases.offsets[1:], leads)
        ranks = pc.rank(phrases.slices(starts, ends), tiebreaker="dense")
        return ranks.to_numpy().astype(np.int64), counts_to_offsets(leads)

    def _rank_parse_suffixes(
        self, texts: TextBuffer, triggers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of the parse suffix after each phrase, and a common-prefix table.

        Parse suffixes are sorted by their underlying text. Two with the same trigger share the next
        ``n`` bytes if and only if column ``n`` of the table is equal at both ranks.
        """
        order = pc.sort_indices(texts.slices(triggers, texts.offsets[1:])).to_numpy()
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.arange(len(order))

        depths = np.arange(self.trigger_bytes - 1, self.length - 1, dtype=np.int32)
        positions = triggers[order, None].astype(np.int32) + depths
        is_past_end = positions >= texts.offsets[1:][order, None]
        symbols = np.where(
            is_past_end, np.int16(-1), texts.numbers(1).take(positions, mode="clip")
        )
        has_mismatch = np.logical_or.accumulate(
            symbols != np.roll(symbols, 1, axis=0), axis=1
        )
        return ranks, np.cumsum(has_mismatch, axis=0, dtype=np.int32)


def _repetitive_phrases(texts: DataFrame, parser: _PrefixFreeParsing) -> DataFrame:
    """Return all phrases with a repeated closing trigger, plus a few from hash collisions."""
    n_phrases = 2 * repeats.total_bytes(texts) / (parser.longest_lead + 1)
    buckets = Buckets.holding(
        texts.sparkSession, n_phrases * _FINGERPRINT_BYTES, rising=["doc_id"]
    )

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for documents in rebatch_by_bytes(batches, buckets.size // 4):
            buffer = TextBuffer(documents["text"])
            doc_indices, starts, leads = parser.parse(buffer)
            keys = parser.trigger_hashes(buffer, starts, leads)
            doc_ids = documents["doc_id"].to_numpy()[doc_indices]
            _, key_indices = distinct(pa.array(keys))
            phrases = {
                "doc_id": doc_ids,
                "start": (starts - buffer.offsets[doc_indices]).astype(np.int32),
                "lead": leads.astype(np.int32),
                "fingerprint": keys.astype(np.int32),
                "is_repeated": np.bincount(key_indices)[key_indices] > 1,
            }
            # Route only a trigger's first phrase per batch by key; known repeats can go anywhere.
            is_first = run_starts(np.maximum.accumulate(key_indices))
            partition_keys = np.where(is_first, keys, doc_ids.view(np.uint64))
            yield buckets.deal(pa.table(phrases), buckets.of(partition_keys))

    def filter_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unmatched = []
        known_repeats = np.empty(0, np.int32)
        for chunk in buckets.portions(batches):
            phrases = pa.concat_tables([*unmatched, chunk]).combine_chunks()
            fingerprints = phrases["fingerprint"].to_numpy()
            is_repeated = is_duplicated(np.append(fingerprints, known_repeats))[
                : len(phrases)
            ]
            is_repeated |= phrases["is_repeated"].to_numpy()
            yield from phrases.filter(is_repeated).select(
                ["doc_id", "start", "lead"]
            ).to_batches()
            unmatched = [phrases.filter(~is_repeated)]
            known_repeats = np.union1d(known_repeats, fingerprints[is_repeated])

    packed = repeats.to_sorted_binary_texts(texts).mapInArrow(
        emit_fingerprints, PARCEL_SCHEMA
    )
    return buckets.gather(packed).applyInArrow(
        filter_repeated, "doc_id bigint, start int, lead int"
    )


def _remove_byte_spans(
    text: bytes, spans: list[repeats.Span]
) -> tuple[int, int, bytes, str]:
    pieces = repeats.split_around_spans(text, spans)
    kept_bytes = b"".join(pieces)
    kept_text = "".join(piece.decode(errors="ignore") for piece in pieces)
    return len(text), len(text) - len(kept_bytes), kept_bytes, kept_text
