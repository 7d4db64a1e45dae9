"""Predefined jobs that each apply one operator to a full table in a corpus directory.

When an operator returns texts or token ids, its job reports their counts and SHA-256 digests, so
that two runs can be compared without storing another copy of the corpus.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.llm import byte_pairs
from tagmill.llm.context_trees import score_documents
from tagmill.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, words_of
from tagmill.llm.decontamination import flag_contamination
from tagmill.llm.html_extraction import extract_main_text
from tagmill.llm.language_id import identify_languages, learn_prototypes
from tagmill.llm.minhash import SimilarityConfig
from tagmill.llm.near_dedup import find_near_duplicates
from tagmill.llm.quality_rules import filter_by_quality
from tagmill.llm.substring_dedup import remove_repeated_words
from tagmill.llm.suffix_dedup import remove_repeated_bytes
from tagmill.llm.url_filters import ALLOW, BLOCK, classify_urls
from tagmill.operators.distribution import repartition_small_scan

RANK_FILE = "byte_bpe_50k.tiktoken"

# Crawl policy, as (verdict, host, path) rules.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, calibrated per language."""
    results = filter_by_quality(
        _read_documents(spark, data_dir), LABELS.read(spark, data_dir)
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rule", "level", "guarantee"),
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences and return counts and a digest per document."""
    deduped_text = F.array_join(words_of(F.col("kept_text")), " ")
    return remove_repeated_words(_read_documents(spark, data_dir), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(deduped_text, 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = load_ranks(tokenizer_dir)
    return byte_pairs.encode(
        _read_documents(spark, data_dir), ranks, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and return counts and a digest per document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out 10%."""
    return score_documents(
        _read_documents(spark, data_dir), training=_assign_fold(10) != 0
    ).select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "bits_per_byte",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with prototypes trained on the corpus, holding out 25%."""
    is_held_out = _assign_fold(4).eqNullSafe(2)
    documents = _read_documents(spark, data_dir)
    predictions = identify_languages(
        documents, learn_prototypes(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked according to ``URL_RULES``."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["verdict", "host", "path"])
    )
    return classify_urls(PAGES.read(spark, data_dir), rules).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and report the item with the highest coverage."""
    flagged = flag_contamination(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "reparameterised"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_small_scan(PAGES.read(spark, data_dir), "page_id")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def load_ranks(tokenizer_dir: str | None = None) -> byte_pairs.Ranks:
    """Load ``RANK_FILE`` from a local directory, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {RANK_FILE}, or set TOKENIZER_DIR"
        )
    return byte_pairs.read_ranks(os.path.join(directory, RANK_FILE))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(DOCUMENTS.read(spark, data_dir), "doc_id")


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to one of ``n_folds`` folds, based only on its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
