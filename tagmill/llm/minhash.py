"""MinHash signatures over word shingles, with sequential Bayesian candidate pruning (BayesLSH).

After each batch of hashes, the running match count gives the posterior probability that a pair
meets the similarity threshold. Pairs are pruned once that probability is negligible, so only likely
matches need an exact comparison. See Satuluri and Parthasarathy, "Bayesian locality sensitive
hashing" (2012).
"""

import math
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tagmill.llm.texts import (
    TextBuffer,
    hash_sequences,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)

_BATCH_SIZE = 32
_SHINGLES_PER_BATCH = 1024


class SimilarityConfig:
    """Similarity settings and MinHash LSH operations for near-duplicate detection.

    Banding and pruning are each tuned to a false negative rate of about ``miss_probability`` for
    pairs at the threshold. The rate is much lower for pairs above it.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        hashes: int = 256,
        miss_probability: float = 1e-5,
    ):
        if not (0 < threshold <= 1 and 0 < miss_probability < 1 and shingle_words >= 1):
            raise ValueError(
                "threshold, miss_probability or shingle_words is out of range"
            )
        if hashes < _BATCH_SIZE or hashes % _BATCH_SIZE:
            raise ValueError(f"hashes must be a multiple of {_BATCH_SIZE}")
        self.threshold = Fraction(str(threshold))
        self.shingle_words = shingle_words
        self.hashes = hashes

        def meets_recall_target(band_rows: int) -> bool:
            return (1 - threshold**band_rows) ** (
                hashes // band_rows
            ) <= miss_probability

        if not meets_recall_target(1):
            raise ValueError("this threshold and miss probability need more hashes")
        self.band_rows = max(filter(meets_recall_target, range(1, hashes + 1)))
        min_posterior = miss_probability * _BATCH_SIZE / hashes
        hash_counts = range(_BATCH_SIZE, hashes + 1, _BATCH_SIZE)
        self.least_matches = [
            _min_matches(n, threshold, min_posterior) for n in hash_counts
        ]

    def sign(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle counts and MinHash signatures, one row per text."""
        text_buffer = TextBuffer(pa.array(texts, pa.large_binary()))
        starts, ends, word_offsets = text_buffer.words()
        n_words = np.diff(word_offsets)
        widths = np.minimum(n_words, self.shingle_words)
        counts = np.where(n_words > 0, n_words - widths + 1, 0)
        shingle_starts = concat_ranges(word_offsets[:-1], counts)
        word_hashes = text_buffer.hashes(starts, ends)
        shingles = hash_sequences(
            word_hashes, shingle_starts, shingle_starts + np.repeat(widths, counts)
        )

        multipliers = mix64(np.arange(self.hashes)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        n_shingles = np.zeros(len(texts), np.int64)
        for row, (start, end) in enumerate(
            pairwise(counts_to_offsets(counts).tolist())
        ):
            doc_shingles = np.sort(shingles[start:end])
            doc_shingles = doc_shingles[run_starts(doc_shingles)].astype(np.uint32)
            n_shingles[row] = len(doc_shingles)
            for offset in range(0, len(doc_shingles), _SHINGLES_PER_BATCH):
                permuted = (
                    doc_shingles[offset : offset + _SHINGLES_PER_BATCH, None]
                    * multipliers
                )
                np.minimum(min_hashes[row], permuted.min(axis=0), out=min_hashes[row])
        # Truncating to 16 bits adds a few hash collisions but no false negatives.
        return n_shingles, min_hashes.astype(np.uint16)

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket for each band of each signature."""
        n_bands = self.hashes // self.band_rows
        buckets = np.tile(mix64(np.arange(n_bands)), (len(signatures), 1))
        for row in range(self.band_rows):
            buckets = mix64(
                buckets + signatures[:, row * n_bands : (row + 1) * n_bands]
            )
        return buckets.view(np.int64)

    def survivors(
        self, signatures: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate rows that pass Bayesian pruning, most similar first."""
        matches = np.zeros(len(candidates), np.int64)
        for start, min_matches in zip(
            range(0, self.hashes, _BATCH_SIZE), self.least_matches
        ):
            if not len(candidates):
                break
            batch = slice(start, start + _BATCH_SIZE)
            matches += (signatures[candidates, batch] == signatures[probe, batch]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full shingle set. Expects text with at least one word."""
        words = text.lower().split()
        shifted = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        n_intersection = len(left & right)
        n_union = len(left) + len(right) - n_intersection
        return (
            n_intersection * self.threshold.denominator
            >= n_union * self.threshold.numerator
        )


def _min_matches(n_hashes: int, threshold: float, min_posterior: float) -> int:
    """Return the minimum match count for which P(similarity >= threshold) >= ``min_posterior``.

    With a uniform prior, ``m`` matches in ``n`` hashes give a beta posterior, whose mass above
    ``t`` equals the binomial CDF at ``m`` for ``n + 1`` trials with success probability ``t``.
    """
    rate = Fraction(str(threshold))
    trials = n_hashes + 1
    pmf = (
        math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, cdf in enumerate(accumulate(pmf)) if cdf >= min_posterior), n_hashes
    )
