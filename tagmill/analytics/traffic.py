"""Monitoring reports for message traffic and warehouse ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagmill.functions.binding import let, with_pushdown_barrier
from tagmill.functions.calendar import (
    DAY,
    HOUR,
    MINUTE,
    elapsed,
    period_number,
    period_start,
    utc_date,
)
from tagmill.functions.envelope import field_types, payload_rejection_reason
from tagmill.operators.distribution import lookup, spread
from tagmill.operators.payloads import (
    check_timestamps,
    explode_all_messages,
    explode_tags,
    split_payloads,
)
from tagmill.operators.routing import enrich_readings, has_both_ids
from tagmill.sources.keyed_tables import KeyedTable
from tagmill.sources.tables import Table
from tagmill.sources.topics import attribute
from tagmill.sources.warehouse import Warehouse, union_with_label
from tagmill.sources.workspace import materialize

# HLL sketches with 2**14 registers count distinct names with a standard error below 1%.
_SKETCH_BITS = 14


def reconcile_ingest(deliveries: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count deliveries and readings by ingest outcome for each publish hour."""
    by_hour = deliveries.withColumn("publish_hour", period_start("publish_time", HOUR))
    return _summarize_outcomes(by_hour, dimension, ["publish_hour"])


def publisher_scorecard(deliveries: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count ingest outcomes per publisher and ``firmware``, which stored rejections omit."""
    by_firmware = deliveries.withColumn("firmware", attribute("firmware"))
    return _summarize_outcomes(by_firmware, dimension, ["publisher", "firmware"])


def warehouse_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct tag count and event time range per table and write date."""
    write_date = utc_date("created_timestamp").cast("string")
    day = F.coalesce(write_date, F.left("timestamp", F.lit(len("yyyy-MM-dd"))))
    return (
        warehouse.read()
        .groupBy("destination", day.alias("write_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("tag_name").alias("tag_count"),
            F.min("payload_timestamp").alias("first_reading"),
            F.max("payload_timestamp").alias("last_reading"),
        )
    )


def triage_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Label each dead letter with its rejection ``cause``, or ``now_valid`` if there is none."""
    cause = F.coalesce(payload_rejection_reason(F.col("payload")), F.lit("now_valid"))
    return dead_letters.select("payload", "timestamp", cause.alias("cause"))


def payload_field_drift(deliveries: DataFrame) -> DataFrame:
    """Profile reading fields and JSON types in valid messages, including fields ingest drops."""

    def count_fields(fields: Column) -> Column:
        # Run-length encode the sorted array: each run of equal fields ends where the next starts.
        def is_run_start(index: Column) -> Column:
            return ~F.get(fields, index).eqNullSafe(F.get(fields, index - 1))

        def encode_runs(starts: Column) -> Column:
            def encode_run(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(starts, run_index + 1), F.size(fields))
                return F.get(fields, start).withField("count", end - start)

            return F.transform(starts, encode_run)

        return let(
            F.filter(F.transform(fields, lambda _, index: index), is_run_start),
            encode_runs,
        )

    meta_cols = ["message_id", "publish_time", "publisher"]
    valid, _ = split_payloads(spread(deliveries.select(*meta_cols, "payload")))
    # Deduplicate redeliveries after reducing each message to counts, to avoid shuffling payloads.
    counts = let(F.sort_array(field_types(F.col("payload"))), count_fields)
    messages = (
        with_pushdown_barrier(valid, "counts", counts)
        .select(*meta_cols, "counts")
        .distinct()
    )
    fields = messages.select("publisher", "publish_time", F.inline("counts"))
    return fields.groupBy("field_name", "json_type").agg(
        F.sum("count").alias("reading_count"),
        F.countDistinct("publisher").alias("publisher_count"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
        F.col("field_name").isin("q", "v", "ts").alias("in_schema"),
    )


def redelivery_report(
    deliveries: DataFrame, retry_window: int = 10 * MINUTE
) -> DataFrame:
    """Count broker redeliveries (same id) and publisher retries (same payload) per publisher.

    Identical payloads in the same ``retry_window`` period count as retries without sorting; only
    the first in each period is compared with the previous period. SHA-256 digests are shuffled
    instead of full payloads.
    """
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    period = period_number("publish_time", retry_window).alias("period")
    period_stats = deliveries.groupBy("publisher", digest, period).agg(
        F.count("*").alias("deliveries"),
        F.countDistinct("message_id").alias("messages"),
        F.min("publish_time").alias("first"),
        F.max("publish_time").alias("last"),
    )
    previous_time = F.lag("last").over(
        Window.partitionBy("publisher", "digest").orderBy("period")
    )
    original_count = F.when(
        elapsed(previous_time, "first") <= retry_window, 0
    ).otherwise(1)
    retries = F.when(
        F.col("digest").isNotNull(), F.col("messages") - original_count
    ).otherwise(0)
    return (
        period_stats.withColumn("retries", retries)
        .groupBy("publisher")
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            F.sum("messages").alias("message_count"),
            (F.sum("deliveries") - F.sum("messages")).alias("redelivered_count"),
            F.sum("retries").alias("retry_count"),
        )
    )


def sample_messages(deliveries: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of messages per publisher, with a sampling ``weight``.

    Selects the messages whose ids have the lowest seeded hash. Ranking shuffles only ids, and each
    task emits at most ``size`` of them per publisher.
    """
    ids = deliveries.select("publisher", "message_id").distinct()
    window = Window.partitionBy("publisher")
    hash_rank = F.row_number().over(
        window.orderBy(F.xxhash64(F.lit(seed), "message_id"))
    )
    sampled = (
        ids.withColumn("lot", hash_rank)
        .filter(F.col("lot") <= size)
        .withColumn("sample_no", F.row_number().over(window.orderBy("message_id")))
    )
    sampled = materialize(
        lookup(sampled, ids.groupBy("publisher").count(), ["publisher"])
    )
    weight = (F.col("count") / F.least("count", F.lit(size))).alias("weight")
    joined = lookup(
        deliveries.select("message_id", "payload"), sampled, ["message_id"], "inner"
    )
    return joined.select(
        "publisher", "sample_no", "message_id", "payload", weight
    ).distinct()


def activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table that stores one mergeable HLL sketch of tag names per hour."""

    def merge_sketches(df: DataFrame) -> DataFrame:
        return df.groupBy("hour").agg(F.hll_union_agg("sketch").alias("sketch"))

    return KeyedTable(
        Table(spark, path, "hour timestamp, sketch binary"), merge_sketches
    )


def record_active_tags(deliveries: DataFrame, sketches: KeyedTable) -> None:
    """Idempotently upsert each hour's active tags into the stored sketches."""
    hour = period_start("publish_time", HOUR).alias("hour")
    # Hash the names first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("tag_name"), _SKETCH_BITS).alias("sketch")
    tags = explode_tags(spread(deliveries.select(hour, "payload")))
    sketches.upsert(tags.filter(F.size("readings") > 0).groupBy("hour").agg(sketch))


def active_tags(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tag counts per hour, per day and overall from hourly sketches."""
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    hourly = sketches.withColumnRenamed("hour", "period_start")
    daily = sketches.groupBy(period_start("hour", DAY).alias("period_start")).agg(
        merged_sketch
    )
    overall = daily.agg(
        F.min("period_start").alias("period_start"), merged_sketch
    ).dropna()
    return union_with_label(
        {"hour": hourly, "day": daily, "all": overall}, "level"
    ).select(
        "level", "period_start", F.hll_sketch_estimate("sketch").alias("active_tags")
    )


def _summarize_outcomes(
    deliveries: DataFrame, dimension: DataFrame, keys: list[str]
) -> DataFrame:
    exploded = explode_all_messages(spread(deliveries.select(*keys, "payload")))
    is_reading = F.col("tag_name").isNotNull()
    is_strict = F.col("form") == "strict"
    outcomes = (
        check_timestamps(enrich_readings(exploded, dimension))
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("is_valid")).alias("invalid_count"),
            F.count_if(F.col("is_valid") & ~is_reading).alias("empty_count"),
            F.count_if(is_reading).alias("reading_count"),
            F.count_if(is_reading & ~has_both_ids()).alias("miss_count"),
            F.count_if(has_both_ids() & ~is_strict).alias("bad_time_count"),
            F.count_if(has_both_ids() & is_strict).alias("fact_count"),
        )
    )
    volumes = deliveries.groupBy(*keys).agg(
        F.count("*").alias("delivery_count"),
        F.countDistinct("message_id").alias("message_count"),
    )
    return lookup(volumes, outcomes, keys)
