"""Vectorized text operations on a contiguous byte buffer, avoiding per-word Python loops."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead, so that a batch of empty texts is also bounded in size.
_ROW_BYTES = 32
# Spans longer than this are hashed individually; the rest are vectorized, eight bytes at a time.
_LONG_SPAN = 128
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row whose ``text`` brings it to ``size`` bytes."""
    pending, remaining = [], size
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        offsets, start = counts_to_offsets(row_sizes), 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            remaining = remaining - (offsets[stop] - offsets[start])
            start = stop
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], size
    if pending:
        yield pa.concat_batches(pending)
    # Workers are reused across tasks and would otherwise retain unused Arrow pool memory.
    pa.default_memory_pool().release_unused()


class TextBuffer:
    """A contiguous buffer of non-null byte strings. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, strings: pa.Array | pa.ChunkedArray):
        strings = contiguous(strings.cast(pa.large_binary()))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        self.offsets = offsets - offsets[0]
        self.size = int(self.offsets[-1])
        # Pad the buffer so that a multi-byte integer can be read at any position.
        self._data = np.zeros(self.size + 16, np.uint8)
        self._data[: self.size] = np.frombuffer(
            data or b"", np.uint8, self.size, offsets[0]
        )

    def numbers(self, width: int) -> np.ndarray:
        """Return the ``width``-byte little-endian integer at each offset, including the end."""
        return np.ndarray(self.size + 1, f"<u{width}", self._data, strides=1)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start and end, and each text's offset into those arrays."""
        data = self._data[: self.size]
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        is_continuation = np.zeros(self.size + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span."""
        blocks, lengths = self.numbers(8), ends - starts
        hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64)
        pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN))
        offset = 8
        while len(pending):
            remaining = lengths[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] * np.uint64(_HASH_BASE) + block)
            pending = pending[remaining > 8]
            offset = offset + 8
        for index in np.flatnonzero(lengths > _LONG_SPAN):
            digest = hashlib.blake2b(
                self._data[starts[index] : ends[index]], digest_size=8
            )
            hashes[index] = int.from_bytes(digest.digest())
        return hashes

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each span. Spans may overlap."""
        # Arrow views inline up to 12 bytes; longer values store a 4-byte prefix and a buffer offset.
        lengths = ends - starts
        views = np.empty(
            len(starts), [("length", "<u4"), ("head", "<u4"), ("rest", "<u8")]
        )
        views["length"] = lengths
        views["head"] = (
            self.numbers(4)[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 4)]
        )
        views["rest"] = starts << 32
        inlined = np.flatnonzero(lengths <= 12)
        rest = self.numbers(8)[np.minimum(starts[inlined] + 4, self.size)]
        views["rest"][inlined] = (
            rest & _LOW_BYTE_MASKS[np.maximum(lengths[inlined] - 4, 0)]
        )
        buffers = [None, pa.py_buffer(views), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary_view(), len(views), buffers).cast(
            pa.binary()
        )


def contiguous(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the values as a single array, combining chunks if needed."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def distinct(values: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in first-seen order, and each value's dictionary index."""
    encoded = contiguous(values).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_strings(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    texts = TextBuffer(strings)
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each ``hashes[start:end]`` via prefix sums. None may be empty."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mixer for 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive groups, each with a total weight of about ``limit``."""
    starts = np.flatnonzero(run_starts(counts_to_offsets(weights)[:-1] // limit))
    return pairwise([*starts.tolist(), len(weights)])


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask marking all values that occur more than once."""
    order = np.argsort(values)
    equals_previous = ~run_starts(values[order])
    is_repeated = np.empty(len(values), bool)
    is_repeated[order] = equals_previous | np.roll(equals_previous, -1)
    return is_repeated


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
