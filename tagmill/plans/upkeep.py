"""Maintenance jobs for the tag cache and fact tables. Inputs are copied and never modified."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.functions.calendar import utc_date
from tagmill.maintenance import facts, replay
from tagmill.operators import history
from tagmill.operators.added_fields import build_extended_facts
from tagmill.operators.dimension import TAG_ATTRIBUTES
from tagmill.operators.distribution import spread
from tagmill.operators.payloads import (
    READING_COLUMNS,
    explode_all_messages,
    explode_readings,
)
from tagmill.operators.projection import project_facts
from tagmill.operators.routing import (
    ERROR_CACHE,
    FACT_MAIN,
    INVALID_SCHEMA,
    route_readings,
)
from tagmill.plans.common import (
    RETENTION_CUTOFF,
    RUN_CLOCK,
    output_folder,
    read_dimension,
    read_messages,
    build_fact_rows,
)
from tagmill.sources.arrivals import load_new_rows
from tagmill.sources.datasets import (
    BUS_MESSAGES,
    DEAD_LETTERS,
    ERROR_HISTORY,
    FACT_HISTORY,
    TAG_CACHE,
    TAG_CACHE_CHANGES,
)
from tagmill.sources.schema_documents import load_schema
from tagmill.sources.sinks import publish_view
from tagmill.sources.tables import Table, stored_schema
from tagmill.sources.topics import Topic, attribute, decode_messages, read_payloads
from tagmill.sources.warehouse import (
    Warehouse,
    output_schema,
    output_table,
    union_with_label,
)
from tagmill.sources.workspace import materialize
from tagmill.streaming.current_state import StoredTagCache
from tagmill.streaming.ingest import ingest


def upsert_tag_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the stream of puts and deletes to a stored cache and return its current entries."""
    folder = output_folder(spark, out_dir)
    cache = StoredTagCache(spark, f"{folder}/tag_cache")
    cache.seed(TAG_CACHE.read(spark, data_dir))
    cache.start(
        TAG_CACHE_CHANGES.stream(spark, data_dir), f"{folder}/progress"
    ).awaitTermination()
    return cache.read()


def tag_dimension_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each tag name's ids and alarm flag."""
    cache = TAG_CACHE.read(spark, data_dir)
    changes = TAG_CACHE_CHANGES.read(spark, data_dir)
    versions = history.tag_dimension_history(cache, changes)
    table = Table(
        spark, f"{output_folder(spark, out_dir)}/tag_history", versions.schema
    )
    table.overwrite(versions)
    return table.read()


def enrich_as_of_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each reading with its tag attributes using an as-of join on publish time."""
    readings = explode_readings(
        read_messages(spark, data_dir, "message_id", "publish_time")
    )
    versions = tag_dimension_history(spark, data_dir, out_dir)
    routed = route_readings(history.enrich_as_of(readings, versions, "publish_time"))
    return routed.select("message_id", *READING_COLUMNS, *TAG_ATTRIBUTES, "reason")


def replay_lookup_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Move lookup errors that now resolve to a fact table and return the union of both tables."""
    folder = output_folder(spark, out_dir)
    resolved = facts.fact_table(spark, f"{folder}/{FACT_MAIN}", FACT_HISTORY.schema)
    errors = replay.lookup_error_table(
        spark, f"{folder}/{ERROR_CACHE}", ERROR_HISTORY.schema
    )
    load_new_rows(ERROR_HISTORY, data_dir, errors)
    replay.replay_lookup_errors(
        errors, resolved, read_dimension(spark, data_dir), clock
    )
    return union_with_label(
        {FACT_MAIN: resolved.read(), ERROR_CACHE: errors.read()}, "destination"
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish recoverable dead letters to a topic.

    Return their readings, plus one row for each unrecoverable dead letter.
    """
    topic, invalid_table = _resend_dead_letters(
        spark, data_dir, output_folder(spark, out_dir)
    )
    attrs = ["rejected_at", "outcome"]
    sent = decode_messages(topic.read()).select(
        "payload", *(attribute(a).alias(a) for a in attrs)
    )
    recovered = explode_all_messages(sent).select(*attrs, *READING_COLUMNS)
    unrecoverable = (
        invalid_table.read().select("timestamp", F.lit(replay.LOST)).toDF(*attrs)
    )
    return recovered.unionByName(unrecoverable, allowMissingColumns=True)


def reingest_dead_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Republish and ingest recoverable dead letters, and return the union of the three tables."""
    folder = output_folder(spark, out_dir)
    topic, _ = _resend_dead_letters(spark, data_dir, folder)
    warehouse = Warehouse.open(spark, f"{folder}/warehouse")
    source = read_payloads(spark, topic.path)
    cache = TAG_CACHE.read(spark, data_dir)
    ingest(
        source, cache, warehouse, f"{folder}/progress", clock=clock
    ).awaitTermination()
    return warehouse.read()


def merge_new_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
) -> DataFrame:
    """Insert readings not yet in the fact table and return the table with new rows flagged."""
    table = _load_fact_table(spark, data_dir, output_folder(spark, out_dir))
    facts.merge_new_facts(
        project_facts(build_fact_rows(spark, data_dir, clock), table.schema), table
    )
    history_loads = {
        load_id for load_id in table.loads() if load_id.startswith(FACT_HISTORY.name)
    }
    old = table.read(loads=history_loads)
    new = table.read(loads=table.loads() - history_loads)
    return old.withColumn("inserted", F.lit(False)).union(
        new.withColumn("inserted", F.lit(True))
    )


def restate_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the ids and alarm flags of stored facts from the tag cache and return the table."""
    path = f"{output_folder(spark, out_dir)}/{FACT_MAIN}"
    table = facts.fact_table(spark, path, f"{FACT_HISTORY.schema}, status string")

    def append_with_null_status(df: DataFrame, load_id: str) -> None:
        table.append(df.withColumn("status", F.lit(None).cast("string")), load_id)

    load_new_rows(FACT_HISTORY, data_dir, table, append_with_null_status)
    facts.restate_facts(table, read_dimension(spark, data_dir))
    return table.read()


def compact_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered facts, rewrite them by day and return the compacted table."""
    path = f"{output_folder(spark, out_dir)}/{FACT_MAIN}"
    table = facts.fact_table(spark, path, f"{FACT_HISTORY.schema}, copies bigint")
    fact_history = FACT_HISTORY.read(spark, data_dir)
    facts.compact_facts(fact_history, table)
    day = utc_date("payload_timestamp").alias("reading_day")
    return table.read().select(*fact_history.columns, day, "copies")


def retire_old_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Roll up facts older than the cutoff and return daily per-tag summaries from both tiers."""
    folder = output_folder(spark, out_dir)
    table = _load_fact_table(spark, data_dir, folder)
    summaries = facts.summary_table(spark, f"{folder}/fact_daily")
    facts.retire_old_facts(table, summaries, cutoff)
    tiers = {
        "summary": facts.read_summaries(summaries),
        "full": facts.summarize_days(table.read()),
    }
    keys = ["tag_id", "reading_day"]
    measures = [name for name in summaries.schema.names if name not in keys]
    return union_with_label(tiers, "tier").select(*keys, "tier", *measures)


def vacuum_facts(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = RETENTION_CUTOFF,
    view: str | None = None,
) -> DataFrame:
    """Restate a copy of the facts, apply retention and vacuum its obsolete files.

    Return daily aggregates of the data visible to external readers. The ``published`` stage is read
    through a catalog ``view`` before the vacuum, and ``vacuumed`` from all files remaining after it.
    """
    folder = output_folder(spark, None)
    table = _load_fact_table(spark, data_dir, folder)
    facts.restate_facts(table, read_dimension(spark, data_dir))
    facts.retire_old_facts(
        table, facts.summary_table(spark, f"{folder}/fact_daily"), cutoff
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        day = utc_date("payload_timestamp").alias("reading_day")
        return df.groupBy(*TAG_ATTRIBUTES, day).agg(
            F.count("*").alias("row_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )

    view = view or f"{FACT_MAIN}_{uuid.uuid4().hex}"
    publish_view(table, view)
    published = materialize(aggregate_daily(spark.table(view)))
    table.vacuum()
    files = spark.read.schema(table.schema).parquet(
        table.path, recursiveFileLookup=True
    )
    return union_with_label(
        {"published": published, "vacuumed": aggregate_daily(files)}, "stage"
    )


def evolve_fact_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime | None = RUN_CLOCK,
    schemas: str | None = None,
    document: str = "fact_main_with_origin",
) -> DataFrame:
    """Add a new schema's columns to the fact table, append incoming facts and return the table."""
    folder = output_folder(spark, out_dir)
    target_schema = load_schema(spark, document, schemas)
    declared_schema = output_schema(spark, FACT_MAIN, schemas)
    current_schema = stored_schema(spark, f"{folder}/{FACT_MAIN}") or declared_schema
    table = output_table(spark, folder, FACT_MAIN, current_schema)
    dimension = read_dimension(spark, data_dir)

    def append_history(df: DataFrame, load_id: str) -> None:
        table.append(project_facts(df, declared_schema).to(table.schema), load_id)

    def ingest_messages(messages: DataFrame, load_id: str) -> None:
        deliveries = spread(messages.select("payload"))
        table.append(
            build_extended_facts(deliveries, dimension, table.schema, clock), load_id
        )

    load_new_rows(FACT_HISTORY, data_dir, table, append_history)
    table.add_columns(target_schema)
    load_new_rows(BUS_MESSAGES, data_dir, table, ingest_messages)
    return table.read()


def _resend_dead_letters(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[Topic, Table]:
    topic = Topic(spark, f"{folder}/topic")
    invalid_table = Table(spark, f"{folder}/{INVALID_SCHEMA}", DEAD_LETTERS.schema)

    def replay_batch(dead_letters: DataFrame, load_id: str) -> None:
        replay.replay_dead_letters(spread(dead_letters), topic, invalid_table, load_id)

    load_new_rows(DEAD_LETTERS, data_dir, topic, replay_batch)
    return topic, invalid_table


def _load_fact_table(spark: SparkSession, data_dir: str, folder: str) -> Table:
    table = facts.fact_table(spark, f"{folder}/{FACT_MAIN}", FACT_HISTORY.schema)
    load_new_rows(FACT_HISTORY, data_dir, table)
    return table
