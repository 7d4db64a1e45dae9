"""Language identification is accurate on held-out documents and handles edge cases."""

import zlib

import numpy as np
import pytest

from tagmill.llm import queries
from tagmill.llm.corpus import DOCUMENTS
from tagmill.llm.language_id import identify_languages, learn_prototypes, encode_text
from tests.builders import create_df, read_rows
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)

ENGLISH = (
    "the weather is fine and the children are playing in the garden with their friends"
)
GERMAN = (
    "das Wetter ist schön und die Kinder spielen mit ihren Freunden im großen Garten"
)
GREEK = "ο καιρός είναι καλός και τα παιδιά παίζουν στον κήπο"


def create_labelled_df(spark, rows):
    return create_df(spark, "lang string, text string", rows)


def test_held_out_accuracy(spark, data_dir):
    result = collect_by_id(queries.predicted_languages(spark, data_dir))
    languages = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, DOCUMENTS)}
    held_out = {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {doc_id for doc_id in languages if result[doc_id]["held_out"]} == held_out
    assert np.mean([result[i]["lang_pred"] == languages[i] for i in held_out]) > 0.98
    assert all(0 <= row["score"] <= 1 for row in result.values())


def test_handles_edge_case_rows(spark):
    training_rows = [("en", ENGLISH), ("de", GERMAN), ("el", GREEK)]
    training_rows += [(None, "xyz"), ("xx", "1 2"), ("yy", None)]
    prototypes = learn_prototypes(
        with_conflicting_columns(create_labelled_df(spark, training_rows))
    )
    assert prototypes.languages == ("de", "el", "en")
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 34 = 46 🙂", "und"),
        (4, "THE CHILDREN", "en"),
        (4, "THE CHILDREN", "en"),
        (None, "τα παιδιά", "el"),
        (5, "1 " * 500_000 + "die schönen Kinder", "de"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    result = identify_languages(docs_df, prototypes).selectExpr(
        "doc_id", "lang_pred", "score > 0", "_language"
    )
    assert_same_rows(
        result, [(i, lang, lang != "und", "theirs") for i, _, lang in cases]
    )


def test_breaks_ties_alphabetically(spark):
    prototypes = learn_prototypes(
        create_labelled_df(spark, [("b", ENGLISH), ("a", ENGLISH)])
    )
    result = identify_languages(create_documents_df(spark, {1: ENGLISH}), prototypes)
    assert_same_rows(result.select("lang_pred", "score"), [("a", 1.0)])


def test_handles_empty_inputs(spark):
    prototypes = learn_prototypes(create_labelled_df(spark, []))
    assert (
        identify_languages(create_documents_df(spark, {}), prototypes).collect() == []
    )
    result = identify_languages(create_documents_df(spark, {1: ENGLISH}), prototypes)
    assert_same_rows(result.select("lang_pred", "score"), [("und", 0.0)])


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_prototypes(
            create_labelled_df(spark, [("en", ENGLISH), ("de", GERMAN)]),
            most_languages=1,
        )


def test_encoding_is_order_sensitive_and_ignores_case_and_punctuation():
    word_vector = encode_text(b"stop", 4096)
    reversed_vector = encode_text(b"pots", 4096)
    assert abs(word_vector @ reversed_vector) < 0.1 * (word_vector @ word_vector)
    assert (encode_text(b" STOP!! ", 4096) == word_vector).all()
