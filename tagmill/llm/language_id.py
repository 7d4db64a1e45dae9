"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of signs. A trigram *binds* the vectors of its letters, each
rotated by its place, by multiplying them. A text *bundles* its trigrams by adding them, and the
prototype of a language bundles its texts. A text's language is the prototype at the greatest
cosine. See Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016).

Signs are kept as bits, 64 to a number, so that binding is an exclusive or.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.functions.binding import unique_column_name
from tagmill.llm.corpus import text_bytes
from tagmill.llm.parcels import bucket_bytes
from tagmill.llm.texts import distinct, rebatch_by_bytes, mix64

UNDETERMINED = "und"

_LETTER_BITS = 21
# So many bits can be added up in one byte.
_BUNDLE_ROWS = 255


@dataclass(frozen=True)
class Prototypes:
    """Languages in alphabetical order, and a vector of length one for each."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def learn_prototypes(
    labelled: DataFrame, dimensions: int = 4096, most_languages: int = 1000
) -> Prototypes:
    """Bundle the ``text`` of all rows by their ``lang``.

    Rows without a language or without a letter teach nothing, and repeated rows count as often as
    they come. The model has a bounded size: more than ``most_languages`` labels are an error.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            seen = defaultdict(list)
            for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
                seen[language].append(_weighted_trigrams(text.as_py()))
            # Bundling is a sum, so each trigram is bound once for all the texts that have it.
            for language, parts in seen.items():
                trigrams, weights = map(np.concatenate, zip(*parts))
                trigrams, numbers = distinct(pa.array(trigrams))
                totals = np.bincount(numbers, weights).astype(np.int64)
                if len(trigrams):
                    vector = _bundle_trigrams(trigrams.to_numpy(), totals, dimensions)
                    yield pa.record_batch({"lang": [language], "vector": [vector]})

    batch_bytes = bucket_bytes(labelled.sparkSession) // 2
    texts = labelled.select(F.col("lang").cast("string"), text_bytes()).dropna()
    partial = texts.mapInArrow(bundle, "lang string, vector array<bigint>")
    cells = partial.select("lang", F.posexplode("vector")).groupBy("lang", "pos")
    cells = (
        cells.agg(F.sum("col").alias("total"))
        .limit(most_languages * dimensions + 1)
        .toArrow()
    )
    if len(cells) > most_languages * dimensions:
        raise ValueError(f"the labels name more than {most_languages} languages")
    cells = cells.sort_by([("lang", "ascending"), ("pos", "ascending")])
    vectors = cells["total"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    languages = tuple(cells["lang"][::dimensions].to_pylist())
    return Prototypes(
        languages, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )


def identify_languages(documents: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score``, the cosine clipped to the range 0 to 1.

    Only ``text`` is read, all of it, and every row is judged by itself. A text that is null or has
    no letter is ``und`` with score 0, and so is every text if no language was learnt. A tie goes
    to the first language in alphabetical order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(prototypes.vectors)
    languages = prototypes.languages

    def nearest(text: bytes) -> tuple[str, float]:
        vector = encode_text(text, shared.value.shape[1]).astype(np.float64)
        if not languages or not vector.any():
            return UNDETERMINED, 0.0
        cosines = shared.value @ vector / np.linalg.norm(vector)
        return languages[cosines.argmax()], min(max(cosines.max(), 0.0), 1.0)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        fields = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array([nearest(text.as_py()) for text in texts], fields)

    # Marked so, the function isn't copied into a caller's filters and run twice.
    name = unique_column_name(documents, "language")
    judged = documents.withColumn(name, identify.asNondeterministic()(text_bytes()))
    return judged.withColumns(
        {key: F.col(name)[key] for key in ("lang_pred", "score")}
    ).drop(name)


def encode_text(text: bytes, dimensions: int) -> np.ndarray:
    """The bundle of a text's letter trigrams, which is all zeros if it has no letter.

    Case is ignored, and whatever lies between letters is one space. A trigram counts once for each
    binary digit of its frequency, so that a repeated word can't drown the rest.
    """
    return _bundle_trigrams(*_weighted_trigrams(text), dimensions)


def _weighted_trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    folded = unicodedata.normalize("NFC", text.decode(errors="replace").lower())
    codes = np.frombuffer(f" {folded} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    is_kept = is_letter | np.append(True, is_letter[:-1])
    letters = np.where(is_letter, codes, ord(" "))[is_kept].astype(np.int64)
    packed = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[
        2:
    ]
    trigrams, counts = np.unique(packed, return_counts=True)
    return trigrams, np.frexp(counts)[1]


def _bundle_trigrams(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    by_place = trigrams >> (_LETTER_BITS * np.arange(3))[:, None] & (
        2**_LETTER_BITS - 1
    )
    alphabet, rows = np.unique(by_place, return_inverse=True)
    signs = mix64(alphabet[:, None] << 32 | np.arange(dimensions // 64))
    bound = signs[rows[0]]
    for place in (1, 2):
        bound ^= np.roll(signs, place, axis=1)[rows[place]]

    negatives = np.zeros(dimensions, np.int64)
    for digit in range(int(weights.max(initial=0)).bit_length()):
        terms = np.flatnonzero(weights >> digit & 1)
        for first in range(0, len(terms), _BUNDLE_ROWS):
            bits = np.unpackbits(
                bound[terms[first : first + _BUNDLE_ROWS]].view(np.uint8), axis=1
            )
            negatives += bits.sum(axis=0, dtype=np.uint8).astype(np.int64) << digit
    return weights.sum() - 2 * negatives
