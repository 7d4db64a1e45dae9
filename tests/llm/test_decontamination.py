"""Test detection of copied and reparameterised benchmark items. The questions are synthetic."""

from tagmill.llm import queries
from tagmill.llm.corpus import BENCHMARK
from tagmill.llm.decontamination import flag_contamination, with_template
from tests.builders import create_df, read_rows, create_text_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_corpus_texts,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the lake each morning, and {3} runs {4} {5} further than {6} does. "
    "How many {7} does {8} cover on the way there?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 2, "miles", "Alice", "miles", "Bob"
)
BENCHMARK_STATEMENT = "Die Straße am Fluss ist im Winter oft gesperrt, weil das Wasser dort sehr hoch steht."
SHORT_QUESTION = "which gas makes bread dough rise"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (2, BENCHMARK_STATEMENT),
    (3, SHORT_QUESTION),
    (4, "What is 2 + 2?"),
    (5, None),
    (6, ""),
]
SORT_QUESTION_TEMPLATE = "Sort {}, 41, {}, 12, 96, {}, 55, 23 and {}."


def run_contamination_check(spark, rows, items=BENCHMARK_ITEMS):
    corpus = with_conflicting_columns(create_documents_df(spark, rows))
    return flag_contamination(
        corpus, with_conflicting_columns(create_df(spark, BENCHMARK.schema, items))
    )


def test_template_masks_names_numbers_and_units(spark):
    input_df = create_text_df(
        spark, "text", ["Mary Ann paid $1,250.50 for TWO bags of 3kg, in Köln!"]
    )
    expected = (
        "<name> paid <unit> <number> for <number> bags of <number> <unit> in <name>"
    )
    assert with_template(input_df).first()["template"] == expected.split()


def test_flags_copies_and_variants_but_not_clean_texts(spark, any_scale):
    variant = QUESTION_TEMPLATE.format(
        "Mary Ann", 7.5, "km", "Tom", "four", "km", "Mary Ann", "km", "Tom"
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Eve", 7, "km", "Tom", 4, "hours", "Joe", "grams", "Sue"
    )
    cases = [
        (
            f"{generate_text(1, 30)} {BENCHMARK_QUESTION} {generate_text(2, 30)}",
            1,
            False,
        ),
        (BENCHMARK_QUESTION.replace(" ", "\n ").replace(",", ""), 1, False),
        (BENCHMARK_QUESTION.replace("morning,", "morning as always,"), 1, False),
        (BENCHMARK_QUESTION.lower(), 1, False),
        (BENCHMARK_QUESTION.title(), 1, False),
        (BENCHMARK_STATEMENT.upper(), 2, False),
        (
            f"{generate_text(4, 30)} {BENCHMARK_STATEMENT} {generate_text(5, 30)}".title(),
            2,
            False,
        ),
        (f"So, {SHORT_QUESTION}?", 3, False),
        (f"{generate_text(3, 150_000)} {BENCHMARK_STATEMENT}", 2, False),
        (variant, 1, True),
        (inconsistent_variant, None, False),
        ("Kim walks 9 miles to the lake each spring to count the birds.", None, False),
        ("What is 5 + 7?", None, False),
        ("Name " * 50_000, None, False),
        *((text, None, False) for text in EDGE_CASE_TEXTS),
    ]
    result = run_contamination_check(
        spark, [(i, case[0]) for i, case in enumerate(cases)]
    )
    assert_same_rows(
        result.select("doc_id", "contaminated", "item_id", "reparameterised", "_found"),
        [
            (i, item_id is not None, item_id, is_variant, "theirs")
            for i, (_, item_id, is_variant) in enumerate(cases)
        ],
    )


def test_numeric_item_matches_only_with_identical_numbers(spark):
    item = SORT_QUESTION_TEMPLATE.format(7, 3, 18, 64)
    rows = [
        (1, f"{generate_text(1, 20)} {item}"),
        (2, item.upper()),
        (3, SORT_QUESTION_TEMPLATE.format(8, 5, 19, 60)),
    ]
    result = run_contamination_check(spark, rows, [(1, item)]).select(
        "doc_id", "contaminated", "coverage"
    )
    assert_same_rows(result, [(1, True, 1.0), (2, True, 1.0), (3, False, 0.0)])


def test_handles_ties_duplicate_rows_and_null_ids(spark):
    items = [
        (9, BENCHMARK_QUESTION),
        (8, BENCHMARK_QUESTION),
        (8, BENCHMARK_QUESTION),
        (None, BENCHMARK_STATEMENT),
    ]
    result = run_contamination_check(
        spark,
        [(1, BENCHMARK_QUESTION), (1, BENCHMARK_QUESTION), (None, BENCHMARK_STATEMENT)],
        items,
    )
    expected = [(1, True, 2, 8, 1.0), (1, True, 2, 8, 1.0), (None, True, 1, None, 1.0)]
    columns = ["doc_id", "contaminated", "n_items", "item_id", "coverage"]
    assert_same_rows(result.select(columns), expected)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert run_contamination_check(spark, []).collect() == []
    assert_same_rows(
        run_contamination_check(spark, [(1, BENCHMARK_QUESTION)], []).select(
            "contaminated"
        ),
        [(False,)],
    )


def test_sample_corpus_flags_match_substring_search(spark, data_dir):
    items = [row["text"].upper() for row in read_rows(data_dir, BENCHMARK)]
    uppercase_texts = {
        doc_id: (text or "").upper()
        for doc_id, text in read_corpus_texts(data_dir).items()
    }
    expected = {
        i: any(item in text for item in items) for i, text in uppercase_texts.items()
    }
    result = collect_by_id(queries.benchmark_leaks(spark, data_dir))
    assert any(expected.values())
    assert {doc_id: row["contaminated"] for doc_id, row in result.items()} == expected
