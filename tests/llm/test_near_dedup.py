"""Near-duplicate clusters match a brute-force pairwise Jaccard comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tagmill.llm import queries
from tagmill.llm.minhash import SimilarityConfig
from tagmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_corpus_texts,
    encode_utf8,
    with_conflicting_columns,
)


def brute_force_near_dedup(
    texts: dict[int, str | None], threshold_percent: int
) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = tuple(encode_utf8(text).lower().split())
        shingles[doc_id] = {
            words[start : start + 5]
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    component = {doc_id: doc_id for doc_id in texts}
    for (left_id, right_id), count in overlap_counts.items():
        if 100 * count >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - count
        ):
            min_label, max_label = sorted((component[left_id], component[right_id]))
            component = {
                i: min_label if label == max_label else label
                for i, label in component.items()
            }
    return [(i, len(shingles[i]), component[i], i == component[i]) for i in texts]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_chains_and_borderline_pairs_match_brute_force(spark, any_scale):
    rng = random.Random(0)
    words = generate_text(1, 400).split()
    base = generate_text(2, 120)
    cluster = [apply_random_edits(base, rng.randrange(5), rng) for _ in range(50)]
    # Each outlier matches only its own variant, despite sharing LSH buckets with the whole cluster.
    outliers = [apply_random_edits(base, 4, rng) for _ in range(6)]
    outlier_variants = [apply_random_edits(text, 1, rng) for text in outliers]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    # A Jaccard similarity of 16/20 is exactly at the threshold, and 15/19 is just below it.
    borderline = [
        generate_text(3, 24),
        generate_text(3, 20),
        generate_text(4, 23),
        generate_text(4, 19),
    ]
    short_texts = [
        "a b c",
        "A  b\nC",
        "a b",
        "a b c d e",
        "a a a a a",
        "a a a a a a",
        "É",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *cluster,
        *outliers,
        *outlier_variants,
        *chain,
        *borderline,
        *short_texts,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, texts)),
        brute_force_near_dedup(texts, 80),
    )


def test_handles_large_exact_and_near_duplicate_clusters(spark):
    rng = random.Random(0)
    base = generate_text(-1, 150)
    texts = {
        i: ("the same again", apply_random_edits(base, 1, rng), generate_text(i, 9))[
            i % 3
        ]
        for i in range(4500)
    }
    result = find_near_duplicates(create_documents_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result, [(i, i if i % 3 == 2 else i % 3) for i in texts])


def test_handles_long_texts_duplicate_and_null_ids_and_conflicting_columns(spark):
    prefix = generate_text(1, 50_000, 10**6)
    suffix = generate_text(2, 50_000, 10**6)
    rows = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} new {suffix}"),
        (3, f"{prefix} {generate_text(3, 50_000)}"),
    ]
    rows += [(4, "twice"), (4, "twice"), (5, "twice"), (None, "twice")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(i, "theirs") for i in (1, 3, 4, None)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, {})).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = brute_force_near_dedup(read_corpus_texts(data_dir), 85)
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_sequential_test_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = SimilarityConfig(0.8)
    survivor_counts = Counter()
    for seed in range(300):
        texts = [
            generate_text(seed, count, 10**6).encode() for count in (204, 164, 104)
        ]
        _, signatures = similarity.sign(texts)
        assert (
            similarity.bands(signatures)[0] == similarity.bands(signatures)[1]
        ).any()
        survivor_counts.update(
            similarity.survivors(signatures, 0, np.array([1, 2])).tolist()
        )
    assert survivor_counts == {1: 300}
