"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
return the columns of ``documents`` and ignore any others. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.llm import byte_pairs
from tagmill.llm.corpus import BENCHMARK, DOCUMENTS
from tagmill.llm.decontamination import flag_contamination
from tagmill.llm.language_id import identify_languages, learn_prototypes
from tagmill.llm.near_dedup import drop_near_duplicates
from tagmill.llm.queries import load_ranks
from tagmill.llm.suffix_dedup import remove_repeated_bytes
from tagmill.operators.distribution import repartition_small_scan
from tagmill.sources.workspace import materialize_and_clean_up

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Similarity to the language prototype grows with the square root of text length, so the threshold
# does too, up to a cap. For alphabetic scripts it is well below prose and above random letters.
SCORE_PER_SQRT_LENGTH = 0.02
SUFFICIENT_SCORE = 0.35


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages or contain no letters."""
    identified = identify_languages(docs, learn_prototypes(docs))
    threshold = F.least(
        SCORE_PER_SQRT_LENGTH * F.sqrt(F.length("text")), F.lit(SUFFICIENT_SCORE)
    )
    return identified.filter(F.col("score") > threshold).select(*COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, and drop documents left blank by the removal."""
    has_removals = F.col("n_removed") > 0
    updates = {
        "text": F.when(has_removals, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(has_removals, F.length("kept_text")).otherwise(
            F.col("n_chars")
        ),
    }
    deduplicated = remove_repeated_bytes(docs.select(*COLUMNS)).withColumns(updates)
    return deduplicated.filter(~has_removals | F.col("text").rlike(r"\S")).select(
        *COLUMNS
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    flagged = flag_contamination(docs.select(*COLUMNS), BENCHMARK.read(spark, sf_dir))
    return flagged.filter(~F.col("contaminated")).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and the SHA-256 of the decoded text."""
    return byte_pairs.encode(docs, load_ranks(), round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the session's shared directory. Intermediate
    outputs are cleaned up, leaving only the final one.
    """

    def run_stages() -> DataFrame:
        docs = repartition_small_scan(DOCUMENTS.read(spark, sf_dir), "doc_id")
        *filter_stages, (_, final_stage) = STAGES
        for _, stage in filter_stages:
            docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages)
