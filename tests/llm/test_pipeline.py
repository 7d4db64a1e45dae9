"""Each corpus pipeline stage is applied, and clean documents pass through unchanged."""

import hashlib
import random
from pathlib import Path

import corpus_pipeline
from tagmill.llm.corpus import BENCHMARK, DOCUMENTS
from tagmill.llm.queries import load_ranks
from tagmill.sources.workspace import materialize
from tests.builders import create_df, write_dataset
from tests.llm.samples import collect_by_id, generate_text, with_conflicting_columns

PASSAGE = generate_text(1, 60)
ITEM = generate_text(2, 30)
TEXTS = {
    1: generate_text(11, 200),
    2: f"{generate_text(12, 100)}. {PASSAGE}",
    3: None,
    4: "",
    5: "12 34 56",
    6: "ξένη γλώσσα χωρίς ετικέτα",
    7: generate_text(11, 200),
    8: generate_text(11, 195),
    9: f"{PASSAGE}! {generate_text(13, 100)}",
    10: f"{generate_text(14, 50)} {ITEM} {generate_text(15, 50)}",
    11: generate_text(16, 50_000),
    12: "".join(random.Random(0).choices("aeiounrstlbcdfghkmpvwz  ", k=5000)),
}
ROWS = [
    (i, text, None if i in (6, 12) else "xx", None, len(text or ""))
    for i, text in TEXTS.items()
]
DEDUPLICATED_TEXT = f"! {generate_text(13, 100)}"


def write_corpus(corpus_dir: Path, rows) -> str:
    write_dataset(corpus_dir, DOCUMENTS, rows)
    write_dataset(corpus_dir, BENCHMARK, [(1, ITEM)])
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [])
    dropped_ids = {}
    docs_df = create_df(
        spark,
        DOCUMENTS.schema,
        [*ROWS, ROWS[0], (None, generate_text(17, 40), None, None, None)],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), corpus_dir)
        )
        assert output_df.dtypes == docs_df.dtypes
        ids = [set(df.toArrow()["doc_id"].to_pylist()) for df in (docs_df, output_df)]
        dropped_ids[name], docs_df = ids[0] - ids[1], output_df
    assert dropped_ids == {
        "language_id": {3, 4, 5, 6, 12},
        "near_dedup": {7, 8},
        "suffix_dedup": set(),
        "decontamination": {10},
    }
    assert (
        collect_by_id(docs_df)[9]["text"],
        collect_by_id(docs_df)[9]["n_chars"],
    ) == (DEDUPLICATED_TEXT, len(DEDUPLICATED_TEXT))


def test_run_tokenizes_remaining_documents_and_cleans_up_scratch_dirs(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("scratch-*"))
    result = collect_by_id(corpus_pipeline.run(spark, write_corpus(tmp_path, ROWS)))
    assert len(set(checkpoint_dir.glob("scratch-*")) - existing_dirs) == 1

    tokens = {rank: token for token, rank in load_ranks().items()}
    decoded = {
        i: b"".join(tokens[rank] for rank in row["ids"]) for i, row in result.items()
    }
    assert decoded == {9: DEDUPLICATED_TEXT.encode()} | {
        i: TEXTS[i].encode() for i in (1, 2, 11)
    }
    for doc_id, row in result.items():
        assert row["decoded_sha256"] == hashlib.sha256(decoded[doc_id]).hexdigest()


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
