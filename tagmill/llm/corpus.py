"""Corpus dataset definitions and shared helpers for text and document ID handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmill.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Dataset("pages", "page_id bigint, url string, html string")
BENCHMARK = Dataset("benchmark", "item_id bigint, text string")
LABELS = Dataset("labels", "doc_id bigint, quality bigint")

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def words_of(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def one_row_per_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping a row whose text sorts last.

    All rows with a null ID are retained. Duplicate IDs are rare, so the ID column is checked first
    and the text is shuffled only if duplicates exist.
    """
    has_id = F.col("doc_id").isNotNull()
    if documents.filter(has_id).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    deduplicated = (
        documents.filter(has_id).groupBy("doc_id").agg(max_text_row).select("row.*")
    )
    return deduplicated.union(documents.filter(~has_id))
