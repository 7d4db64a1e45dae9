"""Test that byte-pair encoding matches tiktoken and that decoding restores the text."""

import hashlib
import random

import pytest
import tiktoken

from tagmill.llm import byte_pairs, queries
from tagmill.llm.parcels import BUCKET_BYTES_SETTING, FAN_OUT_SETTING
from tagmill.session import session_settings
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_corpus_texts,
    encode_utf8,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks() -> byte_pairs.Ranks:
    return queries.load_ranks()


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    pattern = byte_pairs.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("bucket_bytes", [8000, 2**24])
def test_round_trips_edge_case_rows(spark, ranks, library, bucket_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's we'LL <|endoftext|>  a \n\n b  ",
        "\x85\x1c x",
        "٣½Ⅷ é",
    ]
    rows = [*enumerate([*texts, *(generate_text(seed, 400, 60) for seed in range(12))])]
    rows += [(1, "an id again"), (1, "an id again"), (None, "no id")]
    with session_settings(
        spark, {BUCKET_BYTES_SETTING: str(bucket_bytes), FAN_OUT_SETTING: "2"}
    ):
        encoded = byte_pairs.encode(
            with_conflicting_columns(create_documents_df(spark, rows)), ranks
        )
    expected = [
        (i, library.encode_ordinary(text or ""), encode_utf8(text)) for i, text in rows
    ]
    assert_same_rows(byte_pairs.decode(encoded, ranks), expected)


def test_round_trips_very_long_texts_and_words(spark, ranks, library):
    texts = {1: generate_text(1, 60_000), 2: "", 3: "ab" * 30_000, 4: "end"}
    decoded = byte_pairs.decode(
        byte_pairs.encode(create_documents_df(spark, texts), ranks), ranks
    )
    expected = [
        (i, library.encode_ordinary(text), encode_utf8(text))
        for i, text in texts.items()
    ]
    assert_same_rows(decoded, expected)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}], ids=["empty", "no_words"])
def test_round_trips_empty_input(spark, ranks, texts):
    decoded = byte_pairs.decode(
        byte_pairs.encode(create_documents_df(spark, texts), ranks), ranks
    )
    assert_same_rows(decoded, [(doc_id, [], b"") for doc_id in texts])


def test_sample_corpus_matches_tiktoken(spark, data_dir, library):
    expected = []
    for doc_id, text in read_corpus_texts(data_dir).items():
        ids = library.encode_ordinary(text or "")
        contents = (" ".join(map(str, ids)).encode(), encode_utf8(text))
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)


def test_unknown_ids_decode_to_null(spark, ranks):
    valid_id = ranks[b"a"]
    encoded = create_df(
        spark,
        "doc_id long, ids array<int>",
        [(1, None), (2, [valid_id, -5]), (3, [None, valid_id])],
    )
    expected = [(1, [], b""), (2, [valid_id, -5], None), (3, [None, valid_id], None)]
    assert_same_rows(byte_pairs.decode(encoded, ranks), expected)


def test_tied_pairs_merge_left_to_right(ranks, library):
    rng = random.Random(0)
    for alphabet in ("a", "ab", "aeinrst", "=-", "01", "éß東"):
        for length in range(1, 80):
            word = "".join(rng.choices(alphabet, k=length))
            assert byte_pairs.merge_pairs(
                word.encode(), ranks
            ) == library.encode_ordinary(word)


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="each single byte"):
        byte_pairs.encode(create_documents_df(spark, {}), {b"a": 0})
