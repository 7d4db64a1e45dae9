"""Detect benchmark contamination, including items whose numbers, names or units were changed.

Texts are normalized into *templates*: words are lowercased, punctuation is removed, and numbers,
names and units become typed placeholders. Document and benchmark templates are split into sliding
windows and joined on the window hash. Matches at the same offset form an alignment, which is valid
if its substitutions are consistent: each placeholder value in the item maps to one document value.

Uses only built-in Spark functions, with no UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmill.functions.binding import let, unique_column_name
from tagmill.llm.corpus import text_or_empty
from tagmill.operators.distribution import (
    KEY_SAMPLE_FRACTION,
    can_broadcast,
    salted_lookup,
)
from tagmill.sources.workspace import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % percent ° degree degrees
""".split()

# A token is a number, a run of capitalised words, any other word, or a unit symbol.
_CAPITALISED = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_TOKEN = (
    rf"{_CAPITALISED}(?:\s++{_CAPITALISED})*+|[\p{{L}}\p{{M}}]++"
    r"|\p{N}++(?:[.,]\p{N}++)*+|[$€£¥%°]"
)
# Longer capitalised runs are treated as title case, not names. The regex prefilters for them.
_MAX_NAME_WORDS = 4
_TITLE_CASE = rf"\s{_CAPITALISED}(?:\s++{_CAPITALISED}){{{_MAX_NAME_WORDS - 1}}}"
# Per-token overhead of a window in the join hash table, excluding two copies of the token itself.
_TOKEN_BYTES = 48


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Add or replace the ``contaminated`` flag and the benchmark match columns.

    The match columns are ``n_items`` plus the ``item_id``, ``coverage`` and ``reparameterised`` of
    the item with the highest coverage, with ties broken by lowest ID. ``match_options`` are passed
    to ``find_benchmark_matches``.

    The row count is preserved. Null or empty text never matches, and an empty benchmark flags
    nothing. Rows with the same ID, including null, get the same result.
    """
    matches = find_benchmark_matches(documents, benchmark, **match_options)
    fields = F.struct("item_id", "coverage", "reparameterised")
    best_match = F.min_by(fields, F.struct(-F.col("coverage"), "item_id"))
    join_key = unique_column_name(documents, "found_id")
    summary_col = unique_column_name(documents, "found")
    summaries = matches.groupBy(F.col("doc_id").alias(join_key))
    summaries = summaries.agg(
        best_match.withField("n_items", F.count("*")).alias(summary_col)
    )
    # Materialize so Spark knows the size and can broadcast small results instead of shuffling text.
    joined = documents.join(
        materialize(summaries), F.col("doc_id").eqNullSafe(F.col(join_key)), "left"
    )
    summary = F.col(summary_col)
    columns = {
        "contaminated": summary.isNotNull(),
        "n_items": F.zeroifnull(summary["n_items"]),
        "item_id": summary["item_id"],
        "coverage": F.zeroifnull(summary["coverage"]),
        "reparameterised": F.coalesce(summary["reparameterised"], F.lit(False)),
    }
    return joined.withColumns(columns).drop(join_key, summary_col)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 4,
    min_tokens: int = 13,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair where ``text`` contains the benchmark item.

    Windows span ``window`` tokens, or the whole item if it is shorter. A window with fewer than
    ``min_words`` non-placeholder words is too generic, so it matches only at full width and with
    unchanged placeholder values. An item matches if the windows cover at least ``min_tokens``
    tokens or a ``min_coverage`` fraction of it. If an alignment has inconsistent substitutions,
    only its windows with unchanged values count. The result also includes the item's ``coverage``
    and ``reparameterised``, which is true if any placeholder value changed.
    """
    index = materialize(_build_benchmark_index(benchmark, window, min_words))
    entry_bytes = (
        2 * F.octet_length(F.array_join("item_values", "")) + window * _TOKEN_BYTES
    )
    index_bytes, widths = index.agg(
        F.zeroifnull(F.sum(entry_bytes)), F.collect_set(F.size("item_template"))
    ).first()

    def build_doc_windows(df: DataFrame) -> DataFrame:
        templates = with_template(df.select("doc_id", "text"))
        return _build_windows(
            templates, ["doc_id"], F.lit(widths or [window]), window, min_words
        )

    if can_broadcast(documents.sparkSession, index_bytes):
        hits = build_doc_windows(documents).join(F.broadcast(index), "hash")
    else:
        sample = build_doc_windows(documents.sample(KEY_SAMPLE_FRACTION, 0))
        salt_key = F.struct("doc_id", "start")
        hits = salted_lookup(
            build_doc_windows(documents), index, "hash", salt_key, "inner", sample
        )

    group_keys = ["doc_id", "item_id", "spelling", "n_tokens"]
    covered = _covered_positions(hits, group_keys).groupBy(*group_keys)
    covered = covered.agg(
        F.count_distinct("place").alias("covered"),
        F.max("is_changed").alias("reparameterised"),
    )
    coverage = F.col("covered") / F.col("n_tokens")
    matches = covered.filter(
        (F.col("covered") >= min_tokens) | (coverage >= min_coverage)
    )
    is_reparameterised = F.min_by(
        "reparameterised", F.struct(-coverage, "reparameterised")
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.max(coverage).alias("coverage"), is_reparameterised.alias("reparameterised")
    )


def with_template(df: DataFrame) -> DataFrame:
    """Add the raw (``values``) and normalized (``template``) tokens of ``text``."""

    def normalize_token(token: Column) -> Column:
        def classify_word(word: Column) -> Column:
            # Most tokens start with a lowercase ASCII letter and can skip the regex checks.
            return (
                F.when(word.isin(NUMBER_WORDS), NUMBER)
                .when(word.isin(UNITS), UNIT)
                .when(token.between("a", "{"), word)
                .when(token.rlike(r"\A\p{Lu}\p{Ll}"), NAME)
                .when(token.rlike(r"\A\p{N}"), NUMBER)
                .otherwise(word)
            )

        return let(F.lower(token), classify_word)

    tokenized = df.withColumn("values", _tokenize(text_or_empty()))
    return tokenized.withColumn("template", F.transform("values", normalize_token))


def _tokenize(text: Column) -> Column:
    """Tokenize text, splitting title-case runs into lowercase words."""

    def split_title_case(token: Column) -> Column:
        words = F.split(F.lower(token), r"\s+")
        is_title = ~token.between("a", "{") & (F.size(words) > _MAX_NAME_WORDS)
        return F.when(is_title, words).otherwise(F.array(token))

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    split_tokens = F.flatten(F.transform(tokens, split_title_case))
    return F.when(text.rlike(_TITLE_CASE), split_tokens).otherwise(tokens)


def _build_windows(
    templates: DataFrame,
    keys: list[str],
    widths: Column,
    max_width: int,
    min_words: int,
) -> DataFrame:
    """Return ``start``, ``hash``, ``template`` and ``values`` for each window of the given widths.

    Windows with at least ``min_words`` non-placeholder words are flagged ``is_telling`` and hashed
    by template. The rest are hashed by value so that numeric sequences don't skew the join key.
    """
    start = F.col("start")
    width = F.col("width")
    n_tokens = F.size("template")

    def get_tokens(col_name: str) -> list[Column]:
        return [
            F.when(width > pos, F.get(col_name, start + pos))
            for pos in range(max_width)
        ]

    n_words = sum(
        F.when(~_is_placeholder(token), 1).otherwise(0)
        for token in get_tokens("template")
    )
    template_hash = F.xxhash64(*get_tokens("template"))
    values_hash = F.xxhash64(*map(F.lower, get_tokens("values")))
    windows = templates.withColumn("width", F.explode(widths))
    starts = F.when(n_tokens >= width, F.sequence(F.lit(0), n_tokens - width))
    windows = windows.withColumn("start", F.explode(starts))
    return windows.withColumn("is_telling", n_words >= min_words).select(
        *keys,
        "start",
        "is_telling",
        F.when(F.col("is_telling"), template_hash).otherwise(values_hash).alias("hash"),
        *(
            F.slice(name, start + 1, width).alias(name)
            for name in ("template", "values")
        ),
    )


def _build_benchmark_index(
    benchmark: DataFrame, window: int, min_words: int
) -> DataFrame:
    """Index the usable item windows for each case variant, as name detection is case-sensitive."""
    case_variants = F.explode(
        F.array("text", F.lower("text"), F.upper("text"), F.initcap("text"))
    )
    items = with_template(
        benchmark.select("item_id", case_variants.alias("text"))
    ).select(
        "item_id",
        "template",
        F.transform("values", lambda value: F.lower(value)).alias("values"),
        F.size("template").alias("n_tokens"),
    )
    items = items.distinct().withColumn("spelling", F.xxhash64("template", "values"))
    widths = F.array(F.least("n_tokens", F.lit(window)))
    windows = _build_windows(
        items, ["item_id", "spelling", "n_tokens"], widths, window, min_words
    )
    is_usable = F.col("is_telling") | (F.col("n_tokens") >= window)
    renames = {name: f"item_{name}" for name in ("start", "template", "values")}
    return windows.filter(is_usable).drop("is_telling").withColumnsRenamed(renames)


def _covered_positions(hits: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the item positions (``place``) each alignment covers, flagging changed values."""

    def get_substitution(token: Column, pos: Column) -> Column:
        old = F.get("item_values", pos)
        new = F.lower(F.get("values", pos))
        return F.when(
            _is_placeholder(token), F.struct(old.alias("old"), new.alias("new"))
        )

    def has_changes(substitutions: Column) -> Column:
        return F.exists(substitutions, lambda pair: pair["old"] != pair["new"])

    def union_over_matches(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(F.when(is_match, arrays))))

    item_start = F.col("item_start")
    positions = F.sequence(item_start, item_start + F.size("item_template") - 1)
    window_substitutions = F.array_compact(
        F.transform("item_template", get_substitution)
    )
    # Compare the tokens as well to guard against hash collisions.
    is_match = F.col("template") == F.col("item_template")
    is_match &= F.col("is_telling") | ~has_changes(window_substitutions)
    # An alignment has at most one hit per item window.
    alignments = hits.groupBy(
        *group_keys, (F.col("start") - item_start).alias("shift")
    ).agg(
        union_over_matches(window_substitutions).alias("fillings"),
        union_over_matches(positions).alias("places"),
        union_over_matches(F.when(~has_changes(window_substitutions), positions)).alias(
            "verbatim"
        ),
    )
    is_consistent = F.size(F.array_distinct("fillings.old")) == F.size("fillings")
    valid_positions = F.when(is_consistent, F.col("places")).otherwise(
        F.col("verbatim")
    )
    return alignments.select(
        *group_keys,
        (is_consistent & has_changes(F.col("fillings"))).alias("is_changed"),
        F.explode(valid_positions).alias("place"),
    )


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")
