"""Operational reports on ingestion traffic, the tag cache and assets."""

from pyspark.sql import DataFrame, SparkSession

from tagmill.analytics import assets, clocks, tags, traffic
from tagmill.operators.distribution import spread
from tagmill.plans.common import output_folder, read_dimension
from tagmill.sources.datasets import (
    ASSET_REGISTER,
    BUS_MESSAGES,
    DEAD_LETTERS,
    ERROR_HISTORY,
    FACT_HISTORY,
    TAG_CACHE,
    TAG_CACHE_CHANGES,
)


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly message and reading counts to verify that ingestion loses no data."""
    messages = BUS_MESSAGES.read(spark, data_dir)
    return traffic.reconcile_ingest(messages, read_dimension(spark, data_dir))


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected messages and readings by publisher and firmware version."""
    messages = BUS_MESSAGES.read(spark, data_dir)
    return traffic.publisher_scorecard(messages, read_dimension(spark, data_dir))


def triage_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the root cause of each dead letter so that its publisher can be fixed."""
    return traffic.triage_dead_letters(spread(DEAD_LETTERS.read(spark, data_dir)))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that publishers send to reveal schema drift."""
    return traffic.payload_field_drift(BUS_MESSAGES.read(spark, data_dir))


def publisher_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's clock offset."""
    return clocks.publisher_clock_offsets(BUS_MESSAGES.read(spark, data_dir))


def correct_clock_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with timestamps corrected where a publisher mislabels local time as UTC."""
    return clocks.correct_clock_shifts(BUS_MESSAGES.read(spark, data_dir))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of ingestion latency from the device to the fact table."""
    return clocks.ingest_lag_percentiles(FACT_HISTORY.read(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate messages per publisher, split into bus redeliveries and publisher retries."""
    return traffic.redelivery_report(BUS_MESSAGES.read(spark, data_dir))


def sample_messages(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of each publisher's messages for testing new job versions."""
    return traffic.sample_messages(BUS_MESSAGES.read(spark, data_dir), size, seed)


def approx_active_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active tag counts per hour, per day and overall from stored sketches."""
    sketches = traffic.activity_table(
        spark, f"{output_folder(spark, out_dir)}/tag_activity"
    )
    traffic.record_active_tags(BUS_MESSAGES.read(spark, data_dir), sketches)
    return traffic.active_tags(sketches.read())


def unknown_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tag names that miss the cache by rejected reading count, with the fix each needs."""
    errors = ERROR_HISTORY.read(spark, data_dir)
    cache = TAG_CACHE.read(spark, data_dir)
    return tags.unknown_tag_report(errors, cache)


def suggest_tag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown tag names to registered tags to identify likely misspellings."""
    errors = ERROR_HISTORY.read(spark, data_dir)
    cache = TAG_CACHE.read(spark, data_dir)
    return tags.suggest_tag_matches(errors, cache)


def audit_tag_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the tag cache for missing or duplicate IDs, near-duplicate names and unknown assets."""
    cache = TAG_CACHE.read(spark, data_dir)
    asset_register = ASSET_REGISTER.read(spark, data_dir)
    return tags.audit_tag_cache(cache, asset_register)


def silent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered tags that have never reported or have stopped reporting."""
    return tags.silent_tags(
        TAG_CACHE.read(spark, data_dir), FACT_HISTORY.read(spark, data_dir)
    )


def tag_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tag names that refer to the same sensor so that their histories can be merged."""
    cache = TAG_CACHE.read(spark, data_dir)
    changes = TAG_CACHE_CHANGES.read(spark, data_dir)
    return tags.tag_lineage(cache, changes)


def asset_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, alarm-tag readings and data quality per asset and day, with subtotals."""
    facts = FACT_HISTORY.read(spark, data_dir)
    asset_register = ASSET_REGISTER.read(spark, data_dir)
    return assets.asset_daily_summary(facts, asset_register)


def resolve_asset_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each asset's root site and flag broken or cyclic parent references."""
    return assets.resolve_asset_roots(ASSET_REGISTER.read(spark, data_dir))


def asset_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored facts through the asset hierarchy, aggregating each asset's full subtree."""
    asset_register = ASSET_REGISTER.read(spark, data_dir)
    facts = FACT_HISTORY.read(spark, data_dir)
    return assets.asset_tree_rollup(asset_register, facts)
