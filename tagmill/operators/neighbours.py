"""Approximate nearest neighbour search over fixed-dimension vectors, using an inverted file (IVF).

Sampled vectors serve as centroids, and each vector is assigned to the cell of its nearest centroid.
Dense regions get more centroids, so cells are of similar size. Each query probes only the cells of
its nearest few centroids.

A cell receives many times more queries than it has indexed vectors, so queries are streamed: a
Python worker holds only the centroids, the indexed vectors of one cell and one batch of rows.
"""

import math
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmill.functions.arrow import group_bounds, to_matrix
from tagmill.operators.distribution import lookup
from tagmill.sources.workspace import materialize_counting

# Caps the number of centroids, the only data broadcast to every task.
_MAX_CELLS = 65_536
# Bounds task memory by limiting the number of scores computed at a time.
_MAX_SCORES_PER_BATCH = 2**17


def nearest_neighbours(vectors: DataFrame, k: int, probes: int = 16) -> DataFrame:
    """Find the top ``k`` neighbours by dot product for each ``id`` with a unit ``vector``.

    Returns ``id``, ``rank``, ``neighbour`` and their exact ``similarity``. At least ``probes``
    cells are searched; the number grows with the cell count to maintain recall.
    """
    # Duplicate vectors would all land in one cell. Index only as many as the results need, and run
    # a single query for each distinct vector.
    keyed = vectors.withColumn(
        "key", F.xxhash64(F.transform("vector", lambda x: F.round(x, 5)))
    )
    duplicate_rank = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    candidates = keyed.withColumn("place", duplicate_rank).filter(
        F.col("place") <= k + 1
    )
    candidates, num_queries = materialize_counting(candidates, F.col("place") == 1)
    num_cells = min(_MAX_CELLS, math.isqrt(4 * num_queries) + k)
    matches = _search(
        candidates, num_cells, max(probes, math.isqrt(num_cells), k + 1), k + 1
    )

    neighbours = candidates.select(
        F.col("id").alias("neighbour"), F.col("vector").alias("other")
    )
    products = F.zip_with("vector", "other", lambda a, b: a * b)
    dot = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    by_similarity = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    return (
        lookup(
            keyed,
            lookup(matches, neighbours, ["neighbour"]).hint("merge"),
            ["key"],
            "inner",
        )
        .filter(F.col("id") != F.col("neighbour"))
        .withColumn("similarity", F.greatest(F.least(dot, F.lit(1.0)), F.lit(-1.0)))
        .select(
            "id",
            F.row_number().over(by_similarity).alias("rank"),
            "neighbour",
            "similarity",
        )
        .filter(F.col("rank") <= k)
    )


def _search(candidates: DataFrame, num_cells: int, probes: int, k: int) -> DataFrame:
    """Return the top ``k`` candidates in the cells nearest to each ``key``, as ``neighbour``."""
    sample = candidates.filter(F.col("place") == 1).orderBy("key").limit(num_cells)
    centroids = candidates.sparkSession.sparkContext.broadcast(
        to_matrix(sample.toArrow()["vector"])
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, _ = _top_scores(
                to_matrix(batch["vector"]), centroids.value, probes
            )
            offsets = np.arange(len(batch) + 1) * nearest.shape[1]
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, nearest.ravel())
            )

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in group_bounds(batch["cell"])
        )
        for _, cell_batches in groupby(chunks, lambda chunk: chunk["cell"][0].as_py()):
            yield from _search_cell(cell_batches, k)

    base_schema = "id bigint, key bigint, place int, vector array<double>"
    by_score = Window.partitionBy("key").orderBy(F.desc("score"), "neighbour")
    return (
        candidates.select("id", "key", "place", "vector")
        .mapInArrow(assign_cells, f"{base_schema}, cells array<bigint>")
        .select("*", F.posexplode("cells").alias("turn", "cell"))
        .select(
            "id",
            "key",
            "place",
            "vector",
            "cell",
            (F.col("turn") == 0).alias("is_home"),
        )
        .repartition("cell")
        .sortWithinPartitions("cell", F.desc("is_home"))
        .mapInArrow(search_cells, "key bigint, neighbour bigint, score double")
        .withColumn("place", F.row_number().over(by_score))
        .filter(F.col("place") <= k)
        .select("key", "neighbour")
    )


def _search_cell(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield a cell's top ``k`` indexed vectors per query. The ``is_home`` rows must come first."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if not batch["is_home"][-1].as_py():
            break
    indexed = pa.concat_batches([batch.filter(batch["is_home"]) for batch in buffered])
    ids = indexed["id"].to_numpy()
    items = to_matrix(indexed["vector"])

    for batch in chain(buffered, batches):
        queries = batch.filter(batch["place"].to_numpy() == 1)
        top_indexes, scores = _top_scores(to_matrix(queries["vector"]), items, k)
        yield pa.record_batch(
            {
                "key": queries["key"].to_numpy().repeat(top_indexes.shape[1]),
                "neighbour": ids[top_indexes.ravel()],
                "score": scores.ravel(),
            }
        )


def _top_scores(
    queries: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and dot products of the top ``k`` items per query, highest first."""
    k = min(k, len(items))
    indexes = np.empty((len(queries), k), np.int64)
    scores = np.empty((len(queries), k))
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(items), 1))
    for start in range(0, len(queries) if k else 0, batch_size):
        products = queries[start : start + batch_size] @ items.T
        top = np.argpartition(-products, k - 1, axis=1)[:, :k]
        top = np.take_along_axis(
            top, np.argsort(-np.take_along_axis(products, top, 1), axis=1), 1
        )
        indexes[start : start + batch_size] = top
        scores[start : start + batch_size] = np.take_along_axis(products, top, 1)
    return indexes, scores
