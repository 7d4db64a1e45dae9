"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a range of cutoffs, from lenient to strict, and a *level* selects one cutoff per
rule. For each stratum and level, an exact binomial test on labelled documents checks whether the
false rejection rate may exceed the limit. Levels are tested in a fixed sequence, with a Bonferroni
correction across strata. The guarantee therefore holds for all certified levels simultaneously,
so any of them may be chosen. See Angelopoulos et al., "Learn then Test" (2021).

This module uses only built-in Spark functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmill.functions.binding import let
from tagmill.llm.corpus import WORD, text_or_empty, words_of
from tagmill.operators.distribution import lookup, can_broadcast, salted_lookup
from tagmill.sources.workspace import materialize

LEVELS = 40

_WINDOW = 8
_MIN_WORDS = 20
_MAX_REPEATED_PERCENT = 30
# Per-stratum overhead in a join's hash table, excluding the stratum name.
_ENTRY_BYTES = 100


@dataclass(frozen=True)
class Rule:
    """Rejects a document if the ratio of two of its signals is above the cutoff."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a level from 0 to ``LEVELS``."""
        return self.lenient - level * ((self.lenient - self.strict) / LEVELS)

    def first_rejecting_level(self) -> Column:
        """Return the lowest level that rejects a document. It may fall outside 0 to ``LEVELS``."""
        ratio = F.zeroifnull(F.try_divide(self.numerator, self.denominator))
        return (
            F.floor((self.lenient - ratio) / ((self.lenient - self.strict) / LEVELS))
            + 1
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 1.0, 0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    Rule("repeated_passages", "n_repeat_words", "n_words", 0.9, 0.15),
    Rule("capitals", "n_capitals", "word_chars", 0.9, 0.1),
    Rule("exclamations", "n_exclamations", "n_words", 1.5, 0.1),
    Rule("digits", "n_digits", "word_chars", 0.9, 0.25),
    Rule("long_words", "word_chars", "n_words", 30.0, 9.0),
)


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Evaluate each document against cutoffs calibrated on ``labels`` (``doc_id``, ``quality``).

    With probability at least ``1 - error_probability``, the rejection rate among good documents
    that pass the base check is at most ``false_rejection`` in every certified stratum. This
    requires labels from a random sample of documents that were not used to design the rules.

    Returns the ``measure_signals`` columns, the applied ``level`` and ``cutoffs``, ``failed_rule``
    and ``kept``. ``guarantee`` is ``stratum`` for a per-stratum level, ``corpus`` if the stratum
    has too few labels to test and falls back to the corpus-wide level, or ``none`` if no level is
    certified and only the base check applies.

    Each input row produces one output row, regardless of its id, and other columns are ignored.
    Null is treated as a separate stratum. Null labels are ignored, and a document with conflicting
    labels counts as good.
    """
    signals = materialize(measure_signals(documents, stratum))
    levels = materialize(
        calibrate(signals, labels, false_rejection, error_probability, rules)
    )
    corpus_level, lookup_bytes = levels.agg(
        F.max(F.when(F.col("is_corpus"), F.col("level"))),
        F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("stratum")) + _ENTRY_BYTES)),
    ).first()
    stratum_levels = levels.filter(~F.col("is_corpus")).select(
        "stratum", F.struct("level").alias("own")
    )
    if can_broadcast(documents.sparkSession, lookup_bytes):
        joined = lookup(signals, F.broadcast(stratum_levels), ["stratum"])
    else:
        joined = salted_lookup(signals, stratum_levels, "stratum", F.col("doc_id"))

    is_tested = F.col("own").isNotNull()
    level = F.when(is_tested, F.col("own.level")).otherwise(F.lit(corpus_level))
    first_rejection = _first_rejecting_rule(rules)
    failed_rule = F.when(first_rejection["level"] <= level, first_rejection["name"])
    cutoffs = F.struct(*(rule.cutoff(level).alias(rule.name) for rule in rules))
    guarantee = (
        F.when(level.isNull(), "none").when(is_tested, "stratum").otherwise("corpus")
    )
    return joined.select(
        *signals.columns,
        level.alias("level"),
        F.when(level.isNotNull(), cutoffs).alias("cutoffs"),
        guarantee.alias("guarantee"),
        failed_rule.alias("failed_rule"),
        (~F.col("base_failed") & failed_rule.isNull()).alias("kept"),
    )


def measure_signals(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute quality signals over each full ``text``, alongside ``doc_id`` and ``stratum``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by 8-grams that occur more than once in the text.
    ``base_failed`` flags texts with fewer than 20 words, or with over 30% of their words in such
    8-grams. All counts are zero for a null text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    texts = documents.select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        text_or_empty().alias("text"),
    )
    texts = texts.withColumns(
        {
            "words": words_of(text),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD[:-1])),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
    }
    signals = texts.select(
        "doc_id",
        "stratum",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > _MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < _MIN_WORDS) | is_repetitive
    )


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    false_rejection: float,
    error_probability: float,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Select a ``level`` per ``stratum`` with enough labels, and one corpus-wide (``is_corpus``).

    The selected level is the mean, rounded down, of the certified levels with the fewest
    misclassified documents, or null if no level is certified.
    """
    if not (0 < false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "false_rejection must lie in (0, 1), and error_probability in (0, 0.5)"
        )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("quality") > 0).alias("is_good"))
        .dropna()
    )
    first_level = F.greatest(
        F.lit(0), F.least(_first_rejecting_rule(rules)["level"], F.lit(LEVELS + 1))
    )
    holdout = signals.filter(~F.col("base_failed")).join(doc_labels, "doc_id")
    histogram = materialize(
        holdout.groupBy("stratum", first_level.alias("first_level"), "is_good").count()
    )
    alpha = error_probability / (histogram.select("stratum").distinct().count() + 1)

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    is_good = F.col("is_good")
    is_rejected = F.col("first_level") <= F.col("level")
    level_stats = (
        histogram.withColumn("is_corpus", F.explode(F.lit([False, True])))
        .withColumn("stratum", F.when(~F.col("is_corpus"), F.col("stratum")))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
        .groupBy("is_corpus", "stratum", "level")
        .agg(
            count_where(is_good).alias("n_good"),
            count_where(is_good & is_rejected).alias("n_lost"),
            count_where(is_good == is_rejected).alias("n_mistakes"),
        )
        # Below this sample size, even a level with no false rejections would fail its test.
        .filter(F.col("n_good") >= math.log(alpha) / math.log1p(-false_rejection))
    )

    by_stratum = Window.partitionBy("is_corpus", "stratum")
    p_value = binomial_p_value(F.col("n_lost"), F.col("n_good"), false_rejection)
    is_certified = F.max(p_value).over(by_stratum.orderBy("level")) <= alpha
    level_stats = level_stats.withColumn(
        "n_mistakes", F.when(is_certified, F.col("n_mistakes"))
    )
    level_stats = level_stats.withColumn(
        "is_best", F.col("n_mistakes") == F.min("n_mistakes").over(by_stratum)
    )
    selected_level = F.floor(F.avg(F.when(F.col("is_best"), F.col("level")))).cast(
        "int"
    )
    return level_stats.groupBy("is_corpus", "stratum", "n_good").agg(
        selected_level.alias("level")
    )


def binomial_p_value(events: Column, trials: Column, rate: float) -> Column:
    """Return the binomial lower tail P(X <= events), or 1 if ``events`` exceeds the mean."""

    def add_term(acc: Column, k: Column) -> Column:
        # Store the tail sum as a multiple of its last term to avoid underflow.
        ratio = (trials - k + 1) / k * (rate / (1 - rate))
        log_term = acc["log_term"] + F.log(ratio)
        multiple = 1 + acc["multiple"] / ratio
        return F.struct(log_term.alias("log_term"), multiple.alias("multiple"))

    log_first_term = (trials * math.log1p(-rate)).alias("log_term")
    tail = F.aggregate(
        F.array_remove(F.sequence(F.lit(0), events), 0),
        F.struct(log_first_term, F.lit(1.0).alias("multiple")),
        add_term,
        lambda acc: F.exp(acc["log_term"]) * acc["multiple"],
    )
    return F.when(events <= trials * rate, tail).otherwise(1.0)


def _first_rejecting_rule(rules: Sequence[Rule]) -> Column:
    """Return the lowest ``level`` that rejects a document and the ``name`` of the failing rule."""
    rejections = (
        F.struct(
            rule.first_rejecting_level().alias("level"), F.lit(rule.name).alias("name")
        )
        for rule in rules
    )
    return F.array_min(F.array(*rejections))


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts. For the rest, n-grams are sorted and compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW)]

    def build_entry(ngram_hash: Column, start: Column) -> Column:
        content = F.concat_ws(" ", *get_ngram(start))
        return F.struct(
            ngram_hash.alias("hash"), content.alias("content"), start.alias("start")
        )

    def find_repeat_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_entries, index + step)["content"] for step in (-1, 1)
            )
            return (entry["content"] == before) | (entry["content"] == after)

        return F.sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda pos, i: F.least(F.get(starts, i + 1) - pos, F.lit(_WINDOW))
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_repeated(hashes: Column) -> Column:
        exact_count = let(
            let(F.sort_array(F.transform(hashes, build_entry)), find_repeat_starts),
            count_covered,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), exact_count
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW)
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return F.when(F.size(words) > _WINDOW, let(hashes, count_repeated)).otherwise(0)
