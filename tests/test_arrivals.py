"""Test that rerunning a batch job processes exactly the new input files."""

import os

import pytest

from tagmill.plans import ingestion, publishing, upkeep
from tagmill.session import session_settings
from tagmill.sources import datasets
from tagmill.sources.arrivals import (
    LOAD_BYTES_SETTING,
    ChangedInputError,
    load_new_files,
)
from tests.builders import SIMULATED_CRASH_MESSAGE, at, write_dataset
from tests.compare import rows_of

# Number of output rows added by each incremental batch.
ROWS_PER_ARRIVAL = {
    ingestion.ingest_batch: 3,
    ingestion.ingest_stream: 3,
    ingestion.ingest_archive_files: 3,
    ingestion.write_facts: 1,
    ingestion.write_lookup_errors: 1,
    ingestion.write_invalid_payloads: 1,
    publishing.publish_payloads: 1,
    publishing.publish_then_ingest: 1,
    publishing.publish_to_sink: 2,
    publishing.republish_facts: 1,
    publishing.route_by_attribute: 2,
    upkeep.replay_dead_letters: 3,
    upkeep.reingest_dead_letters: 2,
}


def write_incremental_batch(input_dir, batch_id: int) -> None:
    """Append a file to each dataset, using `batch_id` to distinguish its rows from other batches."""
    reading = f'[{{"q":{batch_id},"ts":"2024-01-30"}}]'
    # The second payload is intentionally malformed.
    payloads = [f'{{"A":{reading},"NEW":{reading}}}', f"cut off {batch_id}"]
    rows_by_dataset = {
        datasets.BUS_MESSAGES: [
            (batch_id, at(30), None, text, None) for text in payloads
        ],
        datasets.ARCHIVE_FILES: [(batch_id, "dump", "\n".join(payloads).encode())],
        datasets.OUTBOX_READINGS: [
            (batch_id, batch_id, "A", batch_id, None, "2024-01-30")
        ],
        datasets.FACT_HISTORY: [(1, 1, False, "A", None, 192, at(26), at(26))],
        datasets.DEAD_LETTERS: [(text, str(batch_id), "error") for text in payloads],
    }
    for dataset, rows in rows_by_dataset.items():
        write_dataset(input_dir, dataset, rows)


@pytest.mark.parametrize("job", ROWS_PER_ARRIVAL, ids=lambda job: job.__name__)
def test_writes_each_row_exactly_once(spark, tmp_path, job):
    input_dir = tmp_path / "plant data"
    output_dir = f"{tmp_path}/out"
    write_dataset(input_dir, datasets.TAG_CACHE, [("A", "{tid:1,aid:1}")])
    write_incremental_batch(input_dir, 1)
    job(spark, str(input_dir), output_dir)
    write_incremental_batch(input_dir, 2)
    for restored_file in input_dir.glob("*/part-1.parquet"):
        os.utime(restored_file, (0, 0))
    job(spark, str(input_dir), output_dir)
    stored_rows = rows_of(job(spark, f"file:{input_dir}/", output_dir))
    assert len(set(stored_rows)) == len(stored_rows) == 2 * ROWS_PER_ARRIVAL[job]


def test_batches_files_by_size_and_retries_with_same_load_id(spark, tmp_path):
    input_dir, attempts = tmp_path / "inbox", []
    input_dir.mkdir()
    for name in ("a[1]", "b*", "c%20", "d{x}", "e"):
        (input_dir / name).write_text(name[0] * 4)

    def process_batch(files: list[str], load_id: str) -> None:
        lines = sorted(rows_of(spark.read.text(files)))
        attempts.append((load_id, "".join(line[0] for (line,) in lines)))
        if len(attempts) == 2:
            raise ConnectionError(SIMULATED_CRASH_MESSAGE)

    with session_settings(spark, {LOAD_BYTES_SETTING: "8"}), pytest.raises(
        ConnectionError
    ):
        load_new_files(spark, str(input_dir), f"{tmp_path}/ledger", process_batch)
    load_new_files(spark, str(input_dir), f"{tmp_path}/ledger", process_batch)
    assert [files for _, files in attempts] == ["ab", "cd", "cd", "e"]
    assert attempts[1] == attempts[2]

    (input_dir / "e").write_text("grown since")
    with pytest.raises(ChangedInputError):
        load_new_files(spark, str(input_dir), f"{tmp_path}/ledger", process_batch)
