"""Synthetic documents for the tests."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.llm.corpus import DOCUMENTS
from tests.builders import create_df, read_rows

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 !?",
    "no\xa0break space \x00 nul \x1f unit",
    "Größe ÉCOLE 東京 🙂🙂 İstanbul",
    "same " * 60,
    "x" * 700,
    "é" * 150,
)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    _cut _language _found _found_id _salt bucket count start key hash words lines values template
    width level stratum group node least digest score lang_pred n_words n_removed removed_spans
    kept kept_text contaminated item_id ids host path rule verdict
""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of random words."""
    rng = random.Random(seed)
    return " ".join(number_to_word(rng.randrange(vocabulary)) for _ in range(num_words))


def number_to_word(number: int) -> str:
    """Encode a number as a word of lowercase letters."""
    return "w" + str(number).translate(str.maketrans("0123456789", "aeiounrstl"))


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from an id-to-text mapping or ``(doc_id, text)`` pairs."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMN_NAMES`` not in ``df``."""
    missing_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("theirs")))


def read_corpus_texts(data_dir: str) -> dict[int, str | None]:
    """Read the texts in a corpus directory into a dict keyed by document id."""
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, DOCUMENTS)}


def collect_by_id(result: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by id, asserting that the ids are unique."""
    rows = result.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def encode_utf8(text: str | None) -> bytes:
    """Encode text as UTF-8, returning empty bytes for null."""
    return (text or "").encode()
