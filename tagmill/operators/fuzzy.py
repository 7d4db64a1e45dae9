"""An exact edit-distance join, implemented as an equi-join on deletion signatures.

If two strings are within distance k, their substrings in any given window of positions become
equal after at most k deletions from each. So only strings that share such a deletion variant need
to be compared. Unlike prefixes or n-grams, these signatures stay selective for names built from
a few common words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.operators.distribution import lookup, spread

# Strings up to this length fit in one window. For longer ones, cost grows linearly with length.
_WINDOW_LENGTH = 32


def find_fuzzy_matches(
    queries: DataFrame, reference: DataFrame, max_distance: int
) -> DataFrame:
    """Pair each query ``text`` with every reference ``match`` within ``max_distance``.

    Both inputs must be materialized and have distinct ``text`` values. The returned ``distance``
    is the Levenshtein distance: insertions, deletions and substitutions of code points.
    """
    # A reference string also needs an empty window where a slightly longer query has an extra one.
    reference_windows = _extract_windows(
        spread(reference.select("text")), overhang=max_distance
    )
    query_windows = _select_best_windows(
        _extract_windows(spread(queries)), reference_windows, max_distance
    )
    probes = _deletion_signatures(query_windows, max_distance).select(
        "signature", "hash"
    )
    index = _deletion_signatures(reference_windows, max_distance).select(
        "signature", F.col("hash").alias("to")
    )
    # The planner greatly underestimates the signature count, so neither side may be broadcast.
    candidates = (
        probes.join(index.hint("merge"), "signature").select("hash", "to").distinct()
    )

    query_texts = queries.select(F.xxhash64("text").alias("hash"), "text")
    reference_texts = reference.select(
        F.xxhash64("text").alias("to"), F.col("text").alias("match")
    )
    pairs = lookup(lookup(candidates, query_texts, ["hash"]), reference_texts, ["to"])
    distance = F.levenshtein("text", "match", max_distance).alias("distance")
    return pairs.select("text", "match", distance).filter(F.col("distance") >= 0)


def _extract_windows(texts: DataFrame, overhang: int = 0) -> DataFrame:
    length = F.length("text")
    starts = F.sequence(
        F.lit(1), F.greatest(length + overhang, F.lit(1)), F.lit(_WINDOW_LENGTH)
    )
    return texts.withColumn("start", F.explode(starts)).select(
        F.xxhash64("text").alias("hash"),
        length.alias("length"),
        "start",
        F.substring("text", F.col("start"), F.lit(_WINDOW_LENGTH)).alias("part"),
    )


def _select_best_windows(
    windows: DataFrame, reference_windows: DataFrame, max_deletions: int
) -> DataFrame:
    """Select each string's window with the fewest candidates. Any window would find all matches."""
    is_long = F.col("length") > _WINDOW_LENGTH
    candidate_windows = reference_windows.filter(
        F.col("length") > _WINDOW_LENGTH - max_deletions
    )
    signature_counts = (
        _deletion_signatures(candidate_windows, max_deletions)
        .groupBy("signature")
        .count()
        .hint("merge")
    )
    best_windows = (
        lookup(
            _deletion_signatures(windows.filter(is_long), max_deletions),
            signature_counts,
            ["signature"],
        )
        .groupBy(*windows.columns)
        .agg(F.zeroifnull(F.sum("count")).alias("candidates"))
        .groupBy("hash", "length")
        .agg(F.min(F.struct("candidates", "start", "part")).alias("best"))
        .select("hash", "length", "best.start", "best.part")
    )
    return windows.filter(~is_long).unionByName(best_windows)


def _deletion_signatures(windows: DataFrame, max_deletions: int) -> DataFrame:
    """Generate a signature for every way to delete up to ``max_deletions`` characters per window."""
    variants = windows.withColumns({"rest": F.col("part"), "at": F.lit(1)})
    text, pos = F.col("rest"), F.col("at")
    for _ in range(max_deletions):
        # Deleting at the position past the end is a no-op.
        variants = variants.withColumn(
            "at", F.explode(F.sequence(pos, F.length(text) + 1))
        )
        shortened = F.concat(
            F.left(text, pos - 1), F.substring(text, pos + 1, F.lit(_WINDOW_LENGTH))
        )
        variants = variants.withColumn("rest", shortened)
    return variants.select(
        *windows.columns, F.xxhash64("start", "rest").alias("signature")
    )
