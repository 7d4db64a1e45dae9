"""Quality signals match a Python reference, and calibrated thresholds bound false rejections."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagmill.llm import queries
from tagmill.llm.corpus import LABELS, WORD
from tagmill.llm.quality_rules import binomial_p_value, filter_by_quality
from tests.builders import create_df, read_rows
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_corpus_texts,
    with_conflicting_columns,
)

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_signals(text: str | None) -> tuple:
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def run_quality_filter(spark, rows, labels):
    docs_df = create_df(spark, "doc_id bigint, text string, lang string", rows)
    labels_df = create_df(spark, "doc_id bigint, quality int", labels)
    return filter_by_quality(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )


def generate_text_with_symbols(seed: int, num_symbols: int) -> str:
    return generate_text(seed, 40) + "#" * num_symbols


def test_handles_edge_case_rows_without_labels(spark):
    passage = generate_text(0, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a <b>\n\n \na <b>\n \na <b>\r\n",
        f"{passage} {generate_text(1, 70)}\t{passage}",
        f"{passage} {generate_text(1, 69)}\t{passage}",
        f"{passage} {generate_text(2, 100_000)} {passage}",
    ]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [
        (None, "x", "en"),
        (3, "one", None),
    ]
    result = run_quality_filter(spark, rows, [(1, None), (None, 1)]).select(
        "doc_id", *BASE_SIGNAL_COLUMNS, "kept", "guarantee"
    )
    signals = [(doc_id, *compute_base_signals(text)) for doc_id, text, _ in rows]
    assert_same_rows(result, [(*row, not row[-1], "none") for row in signals])


def test_handles_empty_input(spark):
    assert run_quality_filter(spark, [], []).collect() == []


def test_calibrates_thresholds_per_stratum(spark, as_if_huge):
    # Good code has as many symbols as bad prose. Good "noise" documents exceed every threshold.
    profiles = [
        (None, 0, 1),
        (None, 16, 0),
        ("code", 16, 1),
        ("code", 36, 0),
        ("noise", 60, 1),
    ]
    cases = [profile for profile in profiles for _ in range(120)] + [("rare", 0, 1)]
    rows = [
        (i, generate_text_with_symbols(i, num_symbols), lang)
        for i, (lang, num_symbols, _) in enumerate(cases)
    ]
    labels = [(i, quality) for i, (_, _, quality) in enumerate(cases)]
    result = run_quality_filter(spark, rows, [*labels, *labels[:5]])
    assert_same_rows(
        result.select(
            "stratum", "n_symbols", "kept", "failed_rule", "guarantee"
        ).distinct(),
        [
            (None, 0, True, None, "stratum"),
            (None, 16, False, "symbols", "stratum"),
            ("code", 16, True, None, "stratum"),
            ("code", 36, False, "symbols", "stratum"),
            ("noise", 60, True, None, "none"),
            ("rare", 0, True, None, "none"),
        ],
    )


def test_false_rejection_limit_takes_priority_over_accuracy(spark):
    good_rows = [(i, generate_text(i, 100) + "#" * (i % 60), "en") for i in range(2400)]
    bad_rows = [
        (i, generate_text(i, 100) + "#" * (30 + i % 40), "en")
        for i in range(2400, 4800)
    ]
    labels = [(i, 1) for i in range(1200)] + [(i, 0) for i in range(2400, 4800)]
    result = collect_by_id(run_quality_filter(spark, good_rows + bad_rows, labels))
    assert 0 < sum(not result[i]["kept"] for i in range(1200, 2400)) <= 0.05 * 1200


def test_binomial_tails_are_exact(spark):
    cases = [(0, 1), (0, 90), (3, 200), (10, 200), (11, 200), (900, 20_000)]

    def binomial_cdf(k: int, n: int) -> float:
        return sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n

    p_value = binomial_p_value(F.col("k"), F.col("n"), 0.05)
    result = create_df(spark, "k bigint, n bigint", cases).withColumn("p", p_value)
    assert_same_rows(
        result, [(k, n, binomial_cdf(k, n) if 20 * k <= n else 1.0) for k, n in cases]
    )


def test_sample_corpus_signals_and_error_rates(spark, data_dir):
    result = collect_by_id(queries.quality_verdicts(spark, data_dir))
    signals = {
        doc_id: tuple(row[name] for name in BASE_SIGNAL_COLUMNS)
        for doc_id, row in result.items()
    }
    assert signals == {
        i: compute_base_signals(text) for i, text in read_corpus_texts(data_dir).items()
    }
    confusion_matrix = Counter(
        (label["quality"], result[label["doc_id"]]["kept"])
        for label in read_rows(data_dir, LABELS)
        if not result[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_rejects_out_of_range_false_rejection_rate(spark):
    docs_df = create_df(spark, "doc_id bigint, text string, lang string", [])
    with pytest.raises(ValueError, match="false_rejection"):
        filter_by_quality(
            docs_df, create_df(spark, LABELS.schema, []), false_rejection=5
        )
