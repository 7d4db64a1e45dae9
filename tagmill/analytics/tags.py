"""Data quality reports for the tag cache: missing entries, invalid entries and inactive tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmill.functions.calendar import HOUR, elapsed
from tagmill.functions.names import normalize_name
from tagmill.operators.dimension import TAG_ATTRIBUTES, decode_records
from tagmill.operators.distribution import lookup
from tagmill.operators.fuzzy import find_fuzzy_matches
from tagmill.operators.graphs import connected_components
from tagmill.operators.history import PUT
from tagmill.operators.routing import NOT_FOUND, has_both_ids
from tagmill.operators.slicing import rows_before
from tagmill.sources.workspace import materialize


def unknown_tag_report(errors: DataFrame, cache: DataFrame) -> DataFrame:
    """Rank tag names by the number of readings quarantined after a cache miss.

    ``cache_state`` indicates the required fix: add an entry (``absent``), add an id
    (``incomplete``), or just replay the readings (``registered``).
    """
    misses = materialize(
        errors.filter(F.col("reason") == NOT_FOUND)
        .groupBy("tag_name")
        .agg(
            F.count("*").alias("miss_count"),
            F.min("created_timestamp").alias("first_seen"),
            F.max("created_timestamp").alias("last_seen"),
        )
    )
    # The single-partition window ranks only distinct counts: fewer than sqrt(2n) for n error rows.
    rank_window = Window.orderBy(F.desc("miss_count"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(F.col("miss_count") * F.col("count")).over(full_window)
    histogram = misses.groupBy("miss_count").count()
    ranks = histogram.select(
        "miss_count",
        (F.zeroifnull(F.sum("count").over(rows_before(rank_window))) + 1).alias(
            "miss_rank"
        ),
        (F.col("miss_count") / total).alias("miss_share"),
    )
    state = (
        F.when(has_both_ids(), "registered")
        .otherwise("incomplete")
        .alias("cache_state")
    )
    states = decode_records(cache).select("tag_name", state)
    classified = misses.join(states, "tag_name", "left").fillna(
        {"cache_state": "absent"}
    )
    return lookup(classified, ranks, ["miss_count"])


def suggest_tag_matches(
    errors: DataFrame, cache: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each quarantined tag name missing from the cache to the closest registered name.

    Names are compared after ``normalize_name``. ``candidate_count`` counts all names within
    ``max_distance``, so a value above one means the suggestion needs manual review.
    """
    normalized = normalize_name("tag_name").alias("text")
    unknown = errors.select("tag_name").distinct().join(cache, "tag_name", "left_anti")
    unknown = materialize(unknown.select("tag_name", normalized))
    known = materialize(
        cache.groupBy(normalized).agg(
            F.min("tag_name").alias("suggestion"), F.count("*").alias("names")
        )
    )
    matches = find_fuzzy_matches(
        materialize(unknown.select("text").distinct()), known, max_distance
    )
    best_matches = (
        lookup(matches, known.withColumnRenamed("text", "match"), ["match"])
        .groupBy("text")
        .agg(
            F.min(F.struct("distance", "suggestion")).alias("best"),
            F.sum("names").alias("names"),
        )
    )
    return lookup(unknown, best_matches, ["text"]).select(
        "tag_name",
        "best.suggestion",
        "best.distance",
        F.zeroifnull("names").alias("candidate_count"),
    )


def audit_tag_cache(cache: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one row per cache entry and ``problem``.

    Checks for missing, duplicate or unknown ids, and for names that collide after normalization.
    """
    entries = materialize(
        decode_records(cache).withColumn("folded", normalize_name("tag_name"))
    )

    def find_duplicates(column: str, flag_col: str) -> DataFrame:
        counts = entries.filter(F.col(column).isNotNull()).groupBy(column).count()
        return counts.filter(F.col("count") > 1).select(
            column, F.lit(True).alias(flag_col)
        )

    flagged = lookup(entries, find_duplicates("tag_id", "shared"), ["tag_id"])
    flagged = lookup(flagged, find_duplicates("folded", "lookalike"), ["folded"])
    flagged = lookup(
        flagged, assets.select("asset_id", F.lit(True).alias("listed")), ["asset_id"]
    )
    checks = {
        "no_tag_id": F.col("tag_id").isNull(),
        "no_asset_id": F.col("asset_id").isNull(),
        "shared_tag_id": F.col("shared"),
        "unknown_asset": F.col("asset_id").isNotNull() & F.col("listed").isNull(),
        "lookalike_name": F.col("lookalike"),
    }
    problems = F.array_compact(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    return flagged.select(
        "tag_name", F.explode(problems).alias("problem"), "tag_id", "asset_id"
    )


def silent_tags(
    cache: DataFrame, facts: DataFrame, max_inactivity: int = 12 * HOUR
) -> DataFrame:
    """Return fully registered tags that ``never`` reported or have ``stopped`` reporting.

    Inactivity is measured relative to the latest fact.
    """
    activity = materialize(
        facts.groupBy("tag_name").agg(
            F.max("created_timestamp").alias("last_seen"),
            F.count("*").alias("row_count"),
        )
    )
    latest_timestamp = activity.agg(F.max("last_seen")).scalar()
    status = F.when(F.col("last_seen").isNull(), "never").when(
        elapsed("last_seen", latest_timestamp) > max_inactivity, "stopped"
    )
    registered = decode_records(cache).filter(has_both_ids())
    return (
        registered.join(activity, "tag_name", "left")
        .select(
            "tag_name",
            *TAG_ATTRIBUTES,
            status.alias("status"),
            "last_seen",
            "row_count"
        )
        .filter(F.col("status").isNotNull())
        .fillna({"row_count": 0})
    )


def tag_lineage(cache: DataFrame, changes: DataFrame) -> DataFrame:
    """Group names that ever shared a tag id, transitively across renames and id changes.

    Each lineage is identified by its lexicographically smallest name.
    """
    puts = changes.filter(F.col("op") == PUT).select("tag_name", "record")
    records = decode_records(cache.unionByName(puts))
    name_id_pairs = materialize(records.select("tag_name", "tag_id").distinct())
    with_id = name_id_pairs.filter(F.col("tag_id").isNotNull())
    # An edge from each name to its id's smallest name yields the same components as all pairs.
    min_names = with_id.groupBy("tag_id").agg(F.min("tag_name").alias("first_name"))
    edges = lookup(with_id, min_names, ["tag_id"]).select("tag_name", "first_name")
    components = connected_components(edges).withColumnRenamed("node", "tag_name")

    members = lookup(name_id_pairs, components, ["tag_name"]).withColumn(
        "lineage_name", F.coalesce("least", "tag_name")
    )
    sizes = members.groupBy("lineage_name").agg(
        F.countDistinct("tag_name").alias("name_count"),
        F.countDistinct("tag_id").alias("id_count"),
    )
    return lookup(
        members.select("tag_name", "lineage_name").distinct(), sizes, ["lineage_name"]
    )
