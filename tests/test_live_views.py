"""Test that streaming results are independent of batch boundaries, input order and restarts."""

import pyarrow.parquet as pq
import pytest

from tagmill.plans import (
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    upkeep,
    upkeep_sql,
)
from tagmill.sources import datasets
from tagmill.sources.datasets import BUS_MESSAGES, TAG_CACHE, TAG_CACHE_CHANGES
from tests import odd_rows
from tests.builders import at, write_dataset
from tests.compare import assert_matches_sql, assert_same_rows

REFERENCE_SQL = {
    ingestion.ingest_stream: ingestion_sql.UNIONED_TABLES,
    ingestion.stream_dedupe_ingest: ingestion_sql.DEDUPLICATED_UNIONED_TABLES,
    upkeep.upsert_tag_cache: upkeep_sql.CURRENT_CACHE,
    monitoring.stream_latest_values: monitoring_sql.LATEST_VALUES,
    monitoring.stream_window_rollup: monitoring_sql.QUARTER_HOUR_STATISTICS,
    monitoring.stream_error_rate_alerts: monitoring_sql.SLIDING_ERROR_RATES,
    monitoring.stream_publisher_sessions: monitoring_sql.PUBLISHER_SESSIONS,
    monitoring.stream_late_split: monitoring_sql.FACTS_BY_TIMELINESS,
    monitoring.stream_await_registration: monitoring_sql.HELD_READINGS,
    monitoring.stream_alarm_transitions: monitoring_sql.ALARM_TRANSITIONS,
}


@pytest.fixture
def resume(spark, tmp_path):
    """Return a helper that appends messages and changes, then resumes a job from its checkpoint."""
    write_dataset(tmp_path, TAG_CACHE, odd_rows.TAG_CACHE)

    def run_job(job, messages=(), changes=()):
        write_dataset(tmp_path, BUS_MESSAGES, messages)
        write_dataset(tmp_path, TAG_CACHE_CHANGES, changes)
        return job(spark, str(tmp_path), f"{tmp_path}/out")

    return run_job


def make_message(
    message_id: int, timestamp, tag: str = "A", quality: int = 192
) -> tuple:
    payload = f'{{"{tag}":[{{"q":{quality},"ts":"{timestamp.isoformat()}"}}]}}'
    return message_id, timestamp, "gateway", payload, None


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_out_of_order_input_across_restarts(resume, odd_dir, job):
    messages = odd_rows.DATASETS[BUS_MESSAGES]
    changes = odd_rows.DATASETS[TAG_CACHE_CHANGES]
    for batch_slice in (slice(100), slice(100, -3), slice(0), slice(-3, None)):
        result_df = resume(job, messages[batch_slice], changes[batch_slice])
    assert_matches_sql(result_df, REFERENCE_SQL[job], odd_dir)


def test_late_message_merges_sessions_across_midnight(resume):
    job = monitoring.stream_publisher_sessions
    assert (
        resume(job, [make_message(1, at(30, 23)), make_message(2, at(31, 1))]).count()
        == 2
    )
    assert_same_rows(
        resume(job, [make_message(3, at(31))]), [("gateway", at(30, 23), at(31, 1), 3)]
    )


def test_reading_arriving_days_late_retracts_alarm_transition(resume):
    job = monitoring.stream_alarm_transitions
    resume(
        job,
        [
            make_message(1, at(20)),
            make_message(2, at(30), quality=0),
            make_message(3, at(31)),
        ],
    )
    corrected_df = resume(job, [make_message(4, at(25), quality=8)])
    assert_same_rows(
        corrected_df, [(1, at(25), "raised", 8), (1, at(31), "cleared", 192)]
    )


def test_stale_upsert_does_not_restore_deleted_tag(resume):
    resume(upkeep.upsert_tag_cache, changes=[(1, at(31), "delete", "A", None)])
    cache_df = resume(upkeep.upsert_tag_cache, changes=[(2, at(30), "put", "A", "{}")])
    assert cache_df.filter("tag_name = 'A'").isEmpty()


def test_out_of_order_registration_releases_pending_readings(resume):
    job = monitoring.stream_await_registration
    after_deadline = (1, at(31, 6), "put", "NEW", "{tid:8,aid:1}")
    within_deadline = (2, at(31, 5), "put", "NEW", "{tid:9,aid:1}")
    pending_df = resume(job, [make_message(1, at(30, 23), "NEW")], [after_deadline])
    assert_same_rows(pending_df.select("status"), [("unresolved",)])
    released_df = resume(job, changes=[within_deadline]).select(
        "status", "tag_id", "released_at"
    )
    assert_same_rows(released_df, [("released", 9, at(31, 5))])


@pytest.mark.parametrize(
    "job", [monitoring.stream_alarm_transitions, monitoring.stream_await_registration]
)
def test_write_amplification_is_bounded_across_batches(
    spark, tmp_path, monkeypatch, job
):
    write_dataset(tmp_path, TAG_CACHE, odd_rows.TAG_CACHE)
    for batch_id in range(20):
        message_ids = range(10 * batch_id, 10 * batch_id + 10)
        tags = ("A", f"NEW{batch_id}")
        messages = [
            make_message(n, at(30, n / 100), tags[n % 2], 96 * (n % 3))
            for n in message_ids
        ]
        write_dataset(tmp_path, BUS_MESSAGES, messages)
        change = (batch_id, at(30, 3), "put", f"NEW{batch_id - 2}", "{tid:8,aid:1}")
        write_dataset(tmp_path, TAG_CACHE_CHANGES, [change])
    monkeypatch.setattr(datasets, "BATCH_BYTES", 1)

    assert_matches_sql(
        job(spark, str(tmp_path), f"{tmp_path}/out"), REFERENCE_SQL[job], str(tmp_path)
    )
    assert len(list(tmp_path.glob("out/progress/commits/[0-9]*"))) == 20
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("out/**/part-*")
    )
    assert rows_written <= 2 * 200
