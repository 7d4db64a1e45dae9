"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Candidate pairs are never materialized. Exact duplicates are collapsed first. Each LSH bucket is
then assigned to the *group* of its most central document (the pivot), and groups are searched in
two passes:

1. Compare every member with the pivot, which connects most of a near-duplicate cluster.
2. Compare members outside the group's largest component with all others, so no edge is missed.

Groups are partitioned into tiles of bounded size. A tile emits only edges that merge components.
"""

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmill.llm.corpus import one_row_per_id, text_bytes
from tagmill.llm.minhash import SimilarityConfig
from tagmill.llm.parcels import bucket_bytes
from tagmill.llm.texts import rebatch_by_bytes
from tagmill.operators.distribution import salted_lookup
from tagmill.operators.graphs import connected_components
from tagmill.sources.workspace import (
    materialize,
    materialize_and_clean_up,
    materialize_counting,
)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Each document is represented by the distinct word shingles of its ASCII-lowercased ``text``.
    Text shorter than the shingle size forms a single shingle. Documents are connected if their
    exact Jaccard similarity meets the threshold (by default 0.8, on five-word shingles). Each
    component is identified by its minimum ``doc_id``, and that document is kept.

    Text that is null or has no words never matches. Rows are first deduplicated by ID, keeping the
    text that sorts last. Rows with a null ID are kept and have a null component. Other columns are
    ignored, and empty input yields an empty result.
    """
    texts = one_row_per_id(
        documents.select(F.col("doc_id").cast("bigint"), text_bytes())
    )
    return materialize_and_clean_up(
        documents.sparkSession,
        lambda: _assign_components(texts, similarity or SimilarityConfig()),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Drop the duplicates identified by ``find_near_duplicates``, preserving all columns."""
    documents = one_row_per_id(documents)
    duplicates = find_near_duplicates(documents, similarity).filter(~F.col("kept"))
    return documents.join(duplicates.select("doc_id"), "doc_id", "left_anti")


def _assign_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    doc_id = F.col("doc_id")
    signatures = materialize(_compute_signatures(texts, similarity))
    eligible = signatures.filter(doc_id.isNotNull() & (F.col("n_shingles") > 0))
    canonical_ids = eligible.groupBy("digest").agg(
        F.min(doc_id).alias("original"), _count()
    )
    canonical_ids = canonical_ids.filter("count > 1").drop("count")
    exact_dups = salted_lookup(eligible, canonical_ids, "digest", doc_id, "inner")
    exact_dups = materialize(
        exact_dups.filter(doc_id != F.col("original")).select("doc_id", "original")
    )

    components = _find_duplicate_components(
        texts, eligible.join(exact_dups, "doc_id", "left_anti"), similarity
    )
    nodes = signatures.join(exact_dups, "doc_id", "left")
    nodes = nodes.select(
        "doc_id", "n_shingles", F.coalesce("original", doc_id).alias("node")
    )
    component_id = F.coalesce("least", "node")
    return salted_lookup(nodes, components, "node", doc_id).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    batch_bytes = bucket_bytes(texts.sparkSession) // 8

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            normalized = [
                b" ".join(text.lower().split()) for text in batch["text"].to_pylist()
            ]
            n_shingles, signatures = similarity.sign(normalized)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": n_shingles,
                "weight": [len(text) + signatures[0].nbytes for text in normalized],
                "digest": [hashlib.sha256(text).digest() for text in normalized],
                "signature": [row.tobytes() for row in signatures],
                "buckets": list(similarity.bands(signatures)),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, n_shingles bigint, weight bigint, digest binary, signature binary,"
        " buckets array<bigint>"
    )
    return texts.mapInArrow(hash_batches, schema)


def _find_duplicate_components(
    texts: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each connected document (``node``) to the minimum ID in its component (``least``)."""
    doc_id = F.col("doc_id")
    members = materialize(_candidate_groups(signatures))
    contents = signatures.select("doc_id", "signature").join(
        members, "doc_id", "left_semi"
    )
    contents = materialize(contents.join(texts, "doc_id"))

    is_pivot = doc_id == F.col("group")
    first_pass = members.withColumns({"component": doc_id, "is_probe": is_pivot})
    components = connected_components(_search(first_pass, contents, similarity))

    non_pivots = members.filter(~is_pivot).join(
        components, doc_id == F.col("node"), "left"
    )
    component = F.coalesce("least", doc_id).alias("component")
    non_pivots = materialize(non_pivots.select(*members.columns, component))
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    group_stats = (
        non_pivots.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(largest, _count())
    )
    second_pass = salted_lookup(
        non_pivots, group_stats.filter("count > 1"), "group", doc_id, "inner"
    )
    second_pass = second_pass.select(
        *non_pivots.columns, (F.col("component") != F.col("largest")).alias("is_probe")
    )
    edges, n_edges = materialize_counting(
        _search(materialize(second_pass), contents, similarity), F.lit(True)
    )
    return connected_components(components.union(edges)) if n_edges else components


def _candidate_groups(signatures: DataFrame) -> DataFrame:
    """Group documents so that any two in the same LSH bucket share a ``group``."""
    doc_id = F.col("doc_id")
    entries = signatures.select(
        "doc_id", "weight", F.explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    entries = salted_lookup(entries, shared_buckets, "bucket", doc_id, "inner")
    # Each document has at most one entry per band, so the window partitions stay small.
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    entries = materialize(entries.withColumn("centrality", centrality).drop("count"))
    pivot = F.max_by("doc_id", F.struct("centrality", "doc_id"))
    pivots = entries.groupBy("bucket").agg(pivot.alias("group"))
    members = salted_lookup(entries, pivots, "bucket", doc_id, "inner")
    return members.select("group", "doc_id", "weight").distinct()


def _search(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components by comparing each group's probes with all of its members.

    Each group is partitioned into a grid of tiles. Probes are replicated across one row, and every
    member is replicated down one column as a target, so each pair lands in exactly one tile.
    """
    tile_side_bytes = bucket_bytes(members.sparkSession) // 16
    weight = F.col("weight")
    is_probe = F.col("is_probe")

    def count_tiles(weights: Column) -> Column:
        return F.least(F.ceil(F.sum(weights) / tile_side_bytes), F.count(weights))

    grids = members.groupBy("group").agg(
        count_tiles(F.when(is_probe, weight)).alias("rows"),
        count_tiles(weight).alias("columns"),
    )
    probe_row, target_column = (
        F.pmod(F.xxhash64("doc_id"), F.col(n)) for n in ("rows", "columns")
    )

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    def get_indices(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    target_tiles = F.transform(
        get_indices("rows"), lambda row: make_tile(row, target_column)
    )
    probe_tiles = F.transform(
        get_indices("columns"), lambda column: make_tile(probe_row, column)
    )
    tiles = F.when(is_probe, F.array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    members_with_grid = salted_lookup(members, grids, "group", F.col("doc_id"), "inner")
    replicated = (
        members_with_grid.join(contents, "doc_id")
        .select("*", F.inline(tiles))
        .withColumn("is_probe", is_probe & (F.col("row") == probe_row))
        .withColumn("is_target", F.col("column") == target_column)
    )

    def find_edges(tile_docs: pa.Table) -> pa.Table:
        return _search_tile(tile_docs.sort_by("doc_id"), similarity)

    return replicated.groupBy("group", "row", "column").applyInArrow(
        find_edges, "one bigint, other bigint"
    )


def _search_tile(tile_docs: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    signatures = np.frombuffer(b"".join(tile_docs["signature"].to_pylist()), np.uint16)
    signatures = signatures.reshape(len(tile_docs), -1)
    buckets = similarity.bands(signatures)
    is_target = tile_docs["is_target"].to_numpy()
    components = tile_docs["component"].to_numpy().copy()
    edges = []

    @cache
    def get_shingles(row: int) -> set[bytes]:
        return similarity.shingles(tile_docs["text"][row].as_py())

    for probe in np.flatnonzero(tile_docs["is_probe"].to_numpy()):
        unconnected = np.flatnonzero(is_target & (components != components[probe]))
        candidates = unconnected[(buckets[unconnected] == buckets[probe]).any(axis=1)]
        for target in similarity.survivors(signatures, probe, candidates):
            min_id, max_id = sorted((components[probe], components[target]))
            if min_id != max_id and similarity.are_similar(
                get_shingles(probe), get_shingles(target)
            ):
                edges.append((min_id, max_id))
                components[components == max_id] = min_id
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _count() -> Column:
    return F.count("*").alias("count")
