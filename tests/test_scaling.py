"""Tests for the query plan and partitioning properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.cli import JOBS
from tagmill.operators.dimension import load_tag_dimension
from tagmill.operators.distribution import lookup
from tagmill.operators.encoding import PayloadTooLargeError, encode_payloads
from tagmill.operators.routing import look_up_readings, route_messages
from tagmill.operators.slicing import Slicing
from tagmill.plans import ingestion, publishing, reports, steps
from tagmill.session import session_settings
from tagmill.sources.datasets import ARCHIVE_FILES, FACT_HISTORY, LEGACY_MESSAGES
from tests import odd_rows
from tests.builders import at, create_text_df, write_dataset
from tests.compare import rows_of


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def create_skewed_df(spark, num_rows: int) -> DataFrame:
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )


def test_ingestion_scans_messages_once_without_python_udfs_or_hash_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(steps.route_readings(spark, data_dir))
    assert plan.count("ReadSchema: struct<message_id:bigint,payload:string>") == 1
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
    assert "Python" not in plan


def test_downstream_filters_do_not_repeat_decoding(spark, data_dir, plan_of):
    readings_df = steps.explode_readings(spark, data_dir)
    parsed_df = steps.parse_payloads(spark, data_dir).filter("reading_count > 1")
    assert plan_of(parsed_df).count("from_json") == plan_of(readings_df).count(
        "from_json"
    )


@pytest.mark.usefixtures("as_if_huge")
def test_tag_cache_above_threshold_is_not_broadcast(spark, data_dir, plan_of):
    assert "Broadcast" not in plan_of(steps.route_readings(spark, data_dir))


@pytest.mark.usefixtures("as_if_huge")
def test_shuffle_join_splits_hot_tag_and_skips_invalid_messages(spark, plan_of):
    payload = F.format_string('{"T%d":[{"v":%d}]}', "key", "id")
    messages_df = create_skewed_df(spark, 60_000).select(payload.alias("payload"))
    messages_df = messages_df.union(create_text_df(spark, "payload", ["cut off"] * 9))
    cache_df = spark.range(1000).selectExpr(
        "concat('T', id) tag_name", "'{tid:1,aid:1}' record"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        dimension = load_tag_dimension(cache_df)
        routed_df = route_messages(messages_df, dimension)
        for df, expected_count in (
            (routed_df, 60_009),
            (look_up_readings(messages_df, dimension), 60_000),
        ):
            partition_sizes_df = (
                df.groupBy(F.spark_partition_id()).count().select("count")
            )
            assert (
                sum(size for (size,) in rows_of(partition_sizes_df)) == expected_count
            )
            assert max(rows_of(partition_sizes_df)) < (expected_count / 8,)
        assert "Join" not in plan_of(routed_df.filter("payload IS NOT NULL"))


@pytest.mark.usefixtures("as_if_huge")
def test_hot_batch_is_encoded_in_slices_and_rejected_if_too_large(spark):
    outbox_df = create_skewed_df(spark, 900).selectExpr(
        "id reading_id", "key batch_id", "'A' tag_name", "1 q", "0.5d v", "'t' ts"
    )
    encoded_df = encode_payloads(outbox_df)
    slice_sizes = rows_of(
        spark.read.parquet(*encoded_df.inputFiles()).select("reading_count")
    )
    assert sum(count for (count,) in slice_sizes) == 300 and max(slice_sizes) <= (32,)
    with pytest.raises(PayloadTooLargeError, match="batch 0"):
        encode_payloads(outbox_df, max_bytes=1000)


def test_clock_correction_and_field_drift_do_not_shuffle_payloads(
    spark, data_dir, plan_of
):
    assert "payload:string" not in plan_of(
        reports.correct_clock_shifts(spark, data_dir)
    )
    drift_plan = plan_of(reports.payload_field_drift(spark, data_dir))
    assert not re.search(r"hashpartitioning\(.*payload", drift_plan)


def test_encoding_shuffles_once_without_hot_batches(spark, data_dir, plan_of):
    assert plan_of(publishing.encode_payloads(spark, data_dir)).count("Exchange") == 1


def test_hot_group_slice_sizes_are_bounded(spark):
    skewed_df = create_skewed_df(spark, 300_000)
    slicing = Slicing.measure(skewed_df, ["key"], "id", slice_rows=1_000)
    slice_sizes_df = slicing.assign(skewed_df).groupBy(*slicing.piece).count()
    total_rows, max_slice_size = slice_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 300_000
    assert max_slice_size < 2_500


def test_row_numbering_spreads_duplicate_sort_keys_across_partitions(spark):
    skewed_df = create_skewed_df(spark, 300_000).select(F.lit("A").alias("tag"), "key")
    numbered_df = Slicing.measure(
        skewed_df, ["tag"], "key", slice_rows=10_000
    ).numbered(skewed_df, "place")
    duplicates_df = numbered_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 0"
    )
    row_numbers, partition_ids = zip(*rows_of(duplicates_df.select("place", "task")))
    assert sorted(row_numbers) == list(range(100_000))
    assert len(set(partition_ids)) >= 5


def test_lookup_against_aggregate_uses_skew_join(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        skewed_df = create_skewed_df(spark, 90_000)
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.usefixtures("as_if_huge")
def test_small_batch_writes_few_files_despite_many_shuffle_partitions(spark, data_dir):
    shuffle_conf = {"spark.sql.shuffle.partitions": "500"}
    with session_settings(spark, shuffle_conf):
        assert len(ingestion.stream_dedupe_ingest(spark, data_dir).inputFiles()) < 50


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_datasets(spark, tmp_path, name):
    for dataset in [*odd_rows.DATASETS, ARCHIVE_FILES, LEGACY_MESSAGES]:
        write_dataset(tmp_path, dataset, [])
    assert rows_of(JOBS[name](spark, str(tmp_path))) == []
