"""Tests that nearest-neighbour search processes cells in batches without losing results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tagmill.operators import neighbours
from tagmill.session import session_settings
from tests.builders import create_df
from tests.compare import assert_same_rows

VECTORS_SCHEMA = "id bigint, vector array<double>"


def generate_unit_vectors(count: int) -> np.ndarray:
    vectors = np.random.default_rng(0).normal(size=(count, 12))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_python_worker_memory_is_bounded(spark, monkeypatch):
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, enumerate(generate_unit_vectors(10_000).tolist())
    )
    batch_count = spark.sparkContext.accumulator(0)
    over_limit_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(vectors_df).mapInArrow

    def traced_map_in_arrow(self, func, schema):
        def trace_memory(batches):
            initial_arrow_bytes = pa.total_allocated_bytes()
            tracemalloc.start()
            try:
                for batch in func(batches):
                    arrow_bytes = pa.total_allocated_bytes() - initial_arrow_bytes
                    current_bytes, peak_bytes = tracemalloc.get_traced_memory()
                    batch_count.add(1)
                    over_limit_count.add(
                        int(peak_bytes - current_bytes + arrow_bytes > 8 * 2**20)
                    )
                    yield batch
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(self, trace_memory, schema)

    monkeypatch.setattr(type(vectors_df), "mapInArrow", traced_map_in_arrow)
    assert neighbours.nearest_neighbours(vectors_df, 5).count() == 50_000
    assert batch_count.value > 0
    assert over_limit_count.value == 0


def test_hot_cell_queries_are_processed_one_batch_at_a_time():
    def build_batch(is_home: bool) -> pa.RecordBatch:
        ids = list(range(20))
        vectors = generate_unit_vectors(20).tolist()
        cell_columns = {"place": [1] * 20, "is_home": [is_home] * 20}
        return pa.record_batch(
            {"id": ids, "key": ids, "vector": vectors, **cell_columns}
        )

    results = []

    def generate_batches():
        yield build_batch(is_home=True)
        for batches_sent in range(50):
            assert len(results) >= batches_sent
            yield build_batch(is_home=False)

    for result_batch in neighbours._search_cell(generate_batches(), 1):
        results.append(result_batch["neighbour"].to_pylist())
    assert results == [list(range(20))] * 51


@pytest.mark.parametrize("size", [0, 1, 200])
def test_exhaustive_search_is_exact_when_cells_span_batches(spark, size):
    vectors = generate_unit_vectors(size)
    expected = [
        (query, rank, neighbour, float(scores[neighbour]))
        for query, scores in enumerate(vectors @ vectors.T)
        for rank, neighbour in enumerate(np.argsort(-scores)[1:6].tolist(), 1)
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(
            neighbours.nearest_neighbours(vectors_df, 5, probes=size), expected
        )
