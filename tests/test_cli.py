"""End-to-end CLI tests, from publishing the outbox to loading the warehouse."""

import pytest

from tagmill import cli
from tagmill.plans import publishing_sql, reports_sql
from tagmill.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_publish_and_ingest_round_trip(spark, odd_dir, tmp_path):
    cli.main(
        f"publish --outbox {odd_dir}/outbox_readings.parquet --topic {tmp_path}/topic"
        f" --unsendable {tmp_path}/unsendable --attribute lane=east --max-readings 5".split()
    )
    cli.main(
        f"ingest --source {tmp_path}/topic --cache {odd_dir}/tag_cache.parquet"
        f" --warehouse {tmp_path}/warehouse --checkpoint {tmp_path}/progress".split()
    )
    stored_df = Warehouse.open(spark, f"{tmp_path}/warehouse").read()
    expected_sql = (
        f"SELECT * EXCLUDE (created_timestamp) FROM ({publishing_sql.INGESTED_OUTBOX})"
    )
    assert_matches_sql(
        stored_df.drop("created_timestamp", "payload", "timestamp"),
        expected_sql,
        odd_dir,
    )


def test_run_saves_job_result(spark, odd_dir, tmp_path):
    cli.main(["run", "silent_tags", odd_dir, "--save", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), reports_sql.SILENT_TAGS, odd_dir
    )


def test_run_rejects_unsupported_job_option(odd_dir):
    with pytest.raises(SystemExit, match="takes no cutoff"):
        cli.main(["run", "silent_tags", odd_dir, "--cutoff", "2024-01-28T00:00:00Z"])


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.JOBS.keys()
