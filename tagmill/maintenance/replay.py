"""Replay lookup errors and dead letters, and republish facts for consumers that missed them."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.functions.binding import with_pushdown_barrier
from tagmill.functions.calendar import format_iso_timestamp
from tagmill.functions.envelope import is_well_formed
from tagmill.operators.distribution import cached, lookup
from tagmill.operators.encoding import encode_facts
from tagmill.operators.projection import project_facts, stamp_processing_time
from tagmill.operators.routing import NOT_FOUND, enrich_readings, has_both_ids
from tagmill.sources.tables import Table, Write, by_hash, commit
from tagmill.sources.topics import Topic, as_messages, attribute, decode_messages
from tagmill.sources.workspace import materialize, passing_scratch

LOST = "lost"


def lookup_error_table(
    spark: SparkSession, path: str, schema: str, n_buckets: int = 16
) -> Table:
    """Return a lookup error table bucketed by tag, so that a new tag affects only one bucket."""
    return Table(spark, path, schema, by_hash("tag_name", n_buckets))


def replay_lookup_errors(
    errors: Table, facts: Table, dimension: DataFrame, clock: datetime | None = None
) -> None:
    """Move readings that failed the tag lookup to the fact table if their tag now resolves.

    Only the affected partitions are rewritten. Both tables are updated in one commit, so a rerun
    never moves a reading twice, even after a crash.
    """
    is_retryable = (
        F.col("reason").eqNullSafe(NOT_FOUND) & F.col("payload_timestamp").isNotNull()
    )
    is_resolved = is_retryable & has_both_ids()

    def generate_writes() -> Iterator[Write]:
        partition = (
            errors.partitioning.value().cast("string")
            if errors.partitioning
            else F.lit("")
        )
        tags = (
            errors.read()
            .filter(is_retryable)
            .select("tag_name", partition.alias("partition"))
        )
        matched = lookup(tags.distinct(), dimension, ["tag_name"]).filter(
            has_both_ids()
        )
        if partitions := {
            value for (value,) in matched.select("partition").distinct().collect()
        }:
            enriched = materialize(enrich_readings(errors.read(partitions), dimension))
            resolved = stamp_processing_time(enriched.filter(is_resolved), clock)
            yield Write(facts, project_facts(resolved, facts.schema))
            yield Write(errors, enriched.filter(~is_resolved), partitions)

    with passing_scratch(errors.spark):
        commit([facts, errors], None, generate_writes)


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Repair payloads where possible and add an ``outcome``: ``valid``, ``repaired`` or ``lost``.

    Only truncated payloads are repaired, by closing the JSON after the last complete reading.
    """
    payload = F.col("payload")
    prefix_length = F.length(payload) - F.length(F.substring_index(payload, "}", -1))
    repaired_payload = F.concat(F.left(payload, prefix_length), F.lit("]}"))
    outcome = (
        F.when(is_well_formed(payload), "valid")
        .when(payload.contains("}") & is_well_formed(repaired_payload), "repaired")
        .otherwise(LOST)
    )
    classified = with_pushdown_barrier(dead_letters, "outcome", outcome)
    output_payload = F.when(F.col("outcome") == "repaired", repaired_payload).otherwise(
        payload
    )
    return classified.withColumn("payload", output_payload)


def replay_dead_letters(
    dead_letters: DataFrame, topic: Topic, lost_table: Table, load_id: str | None = None
) -> None:
    """Publish valid or repairable dead letters, and write the rest to ``lost_table``.

    Messages carry the attributes ``outcome`` and ``rejected_at``, the original rejection time.
    """

    def generate_writes() -> Iterator[Write]:
        attributes = F.create_map(
            F.lit("outcome"), "outcome", F.lit("rejected_at"), "timestamp"
        )
        is_lost = F.col("outcome") == LOST
        with cached(repair_dead_letters(dead_letters)) as classified:
            yield Write(
                topic, as_messages(classified.filter(~is_lost), F.lit(None), attributes)
            )
            yield Write(lost_table, classified.filter(is_lost))

    commit([topic, lost_table], load_id, generate_writes)


def republish_facts(
    facts: DataFrame, topic: Topic, max_readings: int = 100, load_id: str | None = None
) -> None:
    """Publish facts as time-ordered messages keyed by tag.

    The attributes ``sequence_no``, ``reading_count``, ``first_time`` and ``last_time`` let a
    consumer order messages and detect gaps without parsing payloads. Each tag's sequence numbers
    continue from the highest one already in the topic.
    """
    attributes = {
        "sequence_no": F.col("sequence_no").cast("string"),
        "reading_count": F.col("reading_count").cast("string"),
        "first_time": format_iso_timestamp("first_time", 6),
        "last_time": format_iso_timestamp("last_time", 6),
    }
    attribute_map = F.map_from_arrays(
        F.lit(list(attributes)), F.array(*attributes.values())
    )
    messages = encode_facts(facts, max_readings)
    if topic.loads():
        offsets = decode_messages(topic.read()).groupBy(F.col("key").alias("tag_name"))
        offsets = offsets.agg(
            (F.max(attribute("sequence_no").cast("bigint")) + 1).alias("sent")
        )
        sequence_no = F.col("sequence_no") + F.zeroifnull("sent")
        messages = lookup(messages, offsets, ["tag_name"]).withColumn(
            "sequence_no", sequence_no
        )
    topic.append(as_messages(messages, F.col("tag_name"), attribute_map), load_id)
