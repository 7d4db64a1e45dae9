"""Test context tree weighting scores against a reference implementation using exact fractions."""

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from tagmill.llm import queries
from tagmill.llm.context_trees import score_documents
from tagmill.llm.parcels import BUCKET_BYTES_SETTING, FAN_OUT_SETTING
from tagmill.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_corpus_texts,
    encode_utf8,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> list[bytes]:
    return [*encode_utf8(text).lower().split(), b"\n"]


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, preceding bytes reversed, bit) for each bit of a text."""
    padded = b"\n" * depth + b" ".join(tokenize(text))
    for offset in range(depth, len(padded)):
        bits = f"{padded[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], padded[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


def build_reference_scorer(training_texts: list[str | None], depth: int):
    """Build a function that returns the log10 probability of a text.

    A bit's probability is the ratio of the tree's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in training_texts:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            for length in range(depth + 1):
                counts[prefix, context[:length]][bit] += 1
                children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def kt_estimate(zeros: int, ones: int) -> Fraction:
        numerator = math.prod(range(1, 2 * zeros, 2)) * math.prod(range(1, 2 * ones, 2))
        return Fraction(numerator, 2 ** (zeros + ones) * math.factorial(zeros + ones))

    @cache
    def weighted_prob(
        prefix: str, node: bytes, context: bytes | None = None, bit: int = 0
    ) -> Fraction:
        node_counts = list(counts[prefix, node])
        node_counts[bit] += context is not None
        if len(node) == depth:
            return kt_estimate(*node_counts)
        next_node = context and context[: len(node) + 1]
        children_prob = math.prod(
            weighted_prob(prefix, child)
            for child in children[prefix, node] - {next_node}
        )
        children_prob *= (
            weighted_prob(prefix, next_node, context, bit) if next_node else 1
        )
        return (kt_estimate(*node_counts) + children_prob) / 2

    @cache
    def log10_prob(prefix: str, context: bytes, bit: int) -> float:
        return math.log10(
            weighted_prob(prefix, b"", context, bit) / weighted_prob(prefix, b"")
        )

    return lambda text: sum(
        log10_prob(*bit_context) for bit_context in iter_bit_contexts(text, depth)
    )


@pytest.mark.parametrize(("depth", "bucket_bytes"), [(2, 2**24), (4, 3000)])
def test_scores_match_reference_implementation(spark, depth, bucket_bytes):
    texts = [
        *(text and text[:80] for text in EDGE_CASE_TEXTS),
        *(generate_text(i, 12, 9) for i in range(14)),
    ]
    rows = [*enumerate(texts), (1, "an id again"), (1, "an id again"), (None, "no id")]
    scorer = build_reference_scorer(
        [text for doc_id, text in rows if doc_id and doc_id % 3], depth
    )
    with session_settings(
        spark, {BUCKET_BYTES_SETTING: str(bucket_bytes), FAN_OUT_SETTING: "3"}
    ):
        corpus = with_conflicting_columns(create_documents_df(spark, rows))
        result = score_documents(corpus, F.col("doc_id") % 3 != 0, depth)
    assert_same_rows(
        result.select("doc_id", "score"), [(i, scorer(text)) for i, text in rows]
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result = score_documents(
        create_documents_df(spark, {1: None, 2: "some words"}), F.lit(False)
    )
    expected = [(1, 1, 0, 0, 0.0, 8.0), (2, 3, 0, 0, 0.0, 8.0)]
    assert_same_rows(result.drop("is_training", "score"), expected)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(create_documents_df(spark, {})).collect() == []


def test_long_text_is_not_truncated_and_noise_scores_worse(spark):
    texts = {
        1: generate_text(1, 200_000, 50),
        2: generate_text(2, 50, 50),
        3: "zq#k 7vx! pj@f",
    }
    result = collect_by_id(
        score_documents(create_documents_df(spark, texts), F.col("doc_id") == 1)
    )
    assert result[1]["n_tokens"] == result[3]["train_tokens"] == 200_001
    assert result[2]["bits_per_byte"] < 2 and result[3]["bits_per_byte"] > 7


def test_scores_sample_corpus(spark, data_dir):
    tokens = {
        doc_id: tokenize(text) for doc_id, text in read_corpus_texts(data_dir).items()
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens.items():
        probs = (
            (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for token in doc_tokens
        )
        num_in_vocab = sum(token in counts for token in doc_tokens)
        unigram_score = sum(map(math.log10, probs))
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                len(doc_tokens),
                num_in_vocab,
                total,
                unigram_score,
            )
        )
    result = queries.language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(result.drop(["score", "bits_per_byte"]), expected)
    assert result.filter(result["held_out"])["bits_per_byte"].to_numpy().mean() < 2.8
