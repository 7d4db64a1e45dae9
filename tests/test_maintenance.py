"""Test that rerunning maintenance jobs, even after a crash, neither loses nor duplicates rows."""

from decimal import Decimal
from pathlib import Path

import pytest

from tagmill.maintenance import replay
from tagmill.plans import upkeep, upkeep_sql
from tagmill.sources.datasets import (
    BUS_MESSAGES,
    ERROR_HISTORY,
    FACT_HISTORY,
    TAG_CACHE,
)
from tests.builders import at, write_dataset
from tests.compare import assert_matches_sql, assert_same_rows

REFERENCE_SQL = {
    upkeep.merge_new_facts: upkeep_sql.MERGED_FACTS,
    upkeep.compact_facts: upkeep_sql.COMPACTED_FACTS,
    upkeep.retire_old_facts: upkeep_sql.TAG_DAYS_BY_TIER,
    upkeep.replay_lookup_errors: upkeep_sql.TABLES_AFTER_REPLAY,
    upkeep.replay_dead_letters: upkeep_sql.RECOVERED_READINGS,
    upkeep.tag_dimension_history: upkeep_sql.TAG_PERIODS,
    upkeep.evolve_fact_schema: upkeep_sql.FACTS_WITH_ORIGIN,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), REFERENCE_SQL[job], odd_dir)


def test_repeated_restatement_updates_no_rows(spark, odd_dir, tmp_path):
    first_df, second_df = (
        upkeep.restate_facts(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert not first_df.filter("status = 'updated'").isEmpty()
    assert_same_rows(second_df, first_df.replace("updated", "unchanged", "status"))


def test_replay_rewrites_only_buckets_with_resolved_errors(spark, tmp_path):
    rows = [
        (f"T{n}", "Not Found in cache", None, None, at(26), at(27)) for n in range(100)
    ]
    write_dataset(tmp_path, ERROR_HISTORY, rows)
    write_dataset(tmp_path, TAG_CACHE, [("T7", "{tid:1,aid:1}")])
    for _ in range(2):
        upkeep.replay_lookup_errors(spark, str(tmp_path), f"{tmp_path}/out")
    error_table = replay.lookup_error_table(
        spark, f"{tmp_path}/out/error_cache", ERROR_HISTORY.schema
    )
    assert (len(error_table.superseded_folders()), error_table.read().count()) == (
        1,
        99,
    )


def test_added_columns_use_only_top_level_reading_fields_of_compatible_type(
    spark, tmp_path
):
    cases = {
        r""" "seq":"2.5","src":"a\"é" """: (Decimal("2.5"), 'a"é'),
        r""" seq:1,"seq":2e0,'src':'' """: (Decimal(2), ""),
        """ "seq":"NaN","src":7 """: (None, None),
        """ "seq":[1],"src":{"src":"x"},"SEQ":1,"inner":{"seq":1} """: (None, None),
        """ "seq":1e40,"src":null """: (None, None),
        """ "q":1 """: (None, None),
    }
    readings = [f'{{"ts":"2024-01-30",{fields}}}' for fields in cases]
    payloads = [
        f'{{"B":[{{"seq":9}}],"A":[{",".join(readings)}]}}',
        f'{{"A":[{readings[-1]}]}}',
    ]
    write_dataset(
        tmp_path, BUS_MESSAGES, [(1, at(30), None, text, None) for text in payloads]
    )
    write_dataset(tmp_path, TAG_CACHE, [("A", "{tid:1,aid:1}")])
    write_dataset(tmp_path, FACT_HISTORY, [])
    stored_df = upkeep.evolve_fact_schema(spark, str(tmp_path))
    assert_same_rows(stored_df.select("seq", "src"), [*cases.values(), (None, None)])
