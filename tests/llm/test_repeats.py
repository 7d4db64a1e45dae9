"""Substring and suffix-array deduplication match a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tagmill.llm import queries
from tagmill.llm.parcels import unpack
from tagmill.llm.substring_dedup import remove_repeated_words
from tagmill.llm.suffix_dedup import remove_repeated_bytes
from tagmill.llm.texts import TextBuffer, rebatch_by_bytes, sliding_min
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

OPERATORS = [remove_repeated_words, remove_repeated_bytes]


def brute_force_remove_repeats(
    sequences: dict[int, tuple | bytes], window_size: int
) -> dict[int, tuple[list, list]]:
    """Return the retained items and removed spans for each sequence."""
    seen, results = set(), {}
    for doc_id, items in sorted(sequences.items()):
        removed_mask = [False] * len(items)
        for start in range(len(items) - window_size + 1):
            if (window := items[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        groups = groupby(range(len(items)), removed_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in groups if is_removed]
        retained = [
            item for item, is_removed in zip(items, removed_mask) if not is_removed
        ]
        results[doc_id] = retained, [(run[0], run[-1] + 1) for run in removed_runs]
    return results


def tokenize_texts(texts: dict) -> dict[int, tuple]:
    return {doc_id: tuple(encode_utf8(text).split()) for doc_id, text in texts.items()}


def generate_repetitive_texts() -> dict[int, str | None]:
    """Return duplicated edge-case texts and variable-length passage excerpts with shuffled IDs."""
    rng = random.Random(1)
    passage = generate_text(0, 120).replace("we", "wé")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage + " " + passage,
        passage.replace(" ", "\n\t"),
    ]
    for i in range(40):
        start = rng.randrange(400)
        excerpt = passage[start : start + 80 + 3 * i]
        texts.append(
            f"{generate_text(i + 1, i % 7)} {excerpt} {generate_text(i + 99, i % 5)}"
        )
    texts += [generate_text(seed, 150, vocabulary=2) for seed in range(4)]
    return dict(zip(rng.sample(range(-50, 50), len(texts)), texts)) | {2**62: passage}


@pytest.mark.parametrize("window", [3, 20])
def test_word_dedup_matches_brute_force(spark, any_scale, window):
    texts = generate_repetitive_texts()
    result = collect_by_id(
        remove_repeated_words(create_documents_df(spark, texts), window)
    )
    words = tokenize_texts(texts)
    assert result.keys() == texts.keys()
    for doc_id, (retained, spans) in brute_force_remove_repeats(words, window).items():
        row = result[doc_id]
        assert [tuple(span.values()) for span in row["removed_spans"]] == spans
        assert encode_utf8(row["kept_text"]).split() == retained
        assert row["n_words"] == len(words[doc_id]) == row["n_removed"] + len(retained)


@pytest.mark.parametrize("length", [61, 100])
def test_byte_dedup_matches_brute_force(spark, any_scale, length):
    texts = generate_repetitive_texts()
    result = collect_by_id(
        remove_repeated_bytes(create_documents_df(spark, texts), length)
    )
    encoded_texts = {doc_id: encode_utf8(text) for doc_id, text in texts.items()}
    assert result.keys() == texts.keys()
    for doc_id, (retained, spans) in brute_force_remove_repeats(
        encoded_texts, length
    ).items():
        row = result[doc_id]
        assert [tuple(span.values()) for span in row["removed_spans"]] == spans
        assert row["kept_bytes"] == bytes(retained)
        assert (
            row["n_bytes"]
            == len(encoded_texts[doc_id])
            == row["n_removed"] + len(retained)
        )


def test_word_dedup_on_sample_corpus(spark, data_dir):
    words = tokenize_texts(read_corpus_texts(data_dir))
    expected = [
        (
            i,
            len(words[i]),
            len(words[i]) - len(retained),
            hashlib.sha256(b" ".join(retained)).hexdigest(),
        )
        for i, (retained, _) in brute_force_remove_repeats(words, 20).items()
    ]
    assert_same_rows(queries.repeated_word_runs(spark, data_dir), expected)


def test_byte_dedup_on_sample_corpus(spark, data_dir):
    texts = {
        doc_id: encode_utf8(text)
        for doc_id, text in read_corpus_texts(data_dir).items()
    }
    expected = []
    for doc_id, (retained, spans) in brute_force_remove_repeats(texts, 100).items():
        size = len(texts[doc_id])
        digest = hashlib.sha256(bytes(retained)).hexdigest()
        expected.append((doc_id, size, size - len(retained), len(spans), digest))
    assert_same_rows(queries.repeated_byte_strings(spark, data_dir), expected)


def test_splitting_multibyte_character_yields_valid_text(spark):
    passage = generate_text(5, 30)
    result = collect_by_id(
        remove_repeated_bytes(
            create_documents_df(spark, {1: f"{passage}é", 2: f"<{passage}è>"})
        )
    )
    assert result[2]["kept_bytes"] == b"<\xa8>"
    assert result[2]["kept_text"] == "<>"


@pytest.mark.parametrize("remove", OPERATORS)
def test_deduplicates_long_texts_without_truncation(spark, remove):
    long_text = generate_text(7, 200_000, vocabulary=10**6)
    suffix = generate_text(8, 40)
    texts = {1: f"{long_text}. {suffix}", 2: suffix, 3: "ab " * 200_000}
    result = collect_by_id(remove(create_documents_df(spark, texts)))
    assert [result[i]["kept_text"] for i in (1, 2, 3)] == [texts[1], "", "ab "]


@pytest.mark.parametrize("remove", OPERATORS)
def test_handles_duplicate_and_null_ids_and_conflicting_columns(spark, remove):
    text = generate_text(3, 40)
    rows = [(1, text), (1, text), (2, None), (2, text), (None, text), (None, None)]
    result = remove(with_conflicting_columns(create_documents_df(spark, rows)))
    expected = [(1, text), (2, ""), (None, text), (None, "")]
    actual_df = result.select("doc_id", "kept_text", "_cut")
    assert_same_rows(actual_df, [(*row, "theirs") for row in expected])


@pytest.mark.parametrize("remove", OPERATORS)
@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "", 3: "short"}], ids=["empty", "no_window"]
)
def test_removes_nothing_from_empty_or_short_input(spark, remove, texts):
    result = remove(create_documents_df(spark, texts)).select("doc_id", "n_removed")
    assert_same_rows(result, [(doc_id, 0) for doc_id in texts])


@pytest.mark.parametrize("remove", OPERATORS)
def test_shared_line_does_not_skew_shuffle_partitions(spark, monkeypatch, remove):
    line = generate_text(0, 15)
    texts = {
        i: f"{generate_text(i, 5)} {line} {generate_text(-i - 10**6, 5)}"
        for i in range(1, 6000)
    }
    docs_df = create_documents_df(spark, texts)
    original_repartition = type(docs_df).repartitionById
    shuffle_inputs = []

    def repartition_spy(df, *args):
        shuffle_inputs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(docs_df), "repartitionById", repartition_spy)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        remove(docs_df)
        bucket_sizes = Counter()
        shuffle_table = shuffle_inputs[-1].toArrow()
    for bucket, payload in zip(
        shuffle_table["bucket"].to_pylist(), shuffle_table["parcel"]
    ):
        bucket_sizes[bucket] += unpack([payload]).nbytes
    assert (
        len(bucket_sizes) == 24
        and max(bucket_sizes.values()) < 2 * bucket_sizes.total() / 24
    )


def test_rebatching_preserves_rows_and_order():
    texts = [bytes(size) for size in (0, 500, 3, 0, 90, 90, 90, 7)]
    input_batches = pa.table({"text": texts}).to_batches(max_chunksize=3)
    batches = [
        batch["text"].to_pylist() for batch in rebatch_by_bytes(input_batches, 200)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert [len(batch) for batch in batches] == [2, 4, 2]


def test_text_buffer_words_slices_and_hashes():
    encoded_texts = [encode_utf8(text) for text in EDGE_CASE_TEXTS]
    buffer = TextBuffer(pa.array([b"left out", *encoded_texts])[1:])
    starts, ends, offsets = buffer.words()
    words = buffer.slices(starts, ends).to_pylist()
    assert [words[a:b] for a, b in zip(offsets, offsets[1:])] == [
        text.split() for text in encoded_texts
    ]
    hashes = buffer.hashes(starts, ends).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_sliding_minimum():
    values = np.random.default_rng(0).integers(0, 50, 40)
    for window_size in (1, 2, 7, 40, 41):
        expected = [
            values[start : start + window_size].min()
            for start in range(len(values) - window_size + 1)
        ]
        assert sliding_min(values, window_size).tolist() == expected
