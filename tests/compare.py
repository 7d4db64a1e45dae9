"""Helpers for order-insensitive row comparison and for running reference SQL on test datasets."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return rows as tuples, converting nested values to tuples and timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [_normalize_timezone(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert the rows match in any order, counting duplicates. Doubles may differ by tolerance."""
    actual = Counter(rows_of(actual))
    expected = Counter(rows_of(expected))
    extra = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"extra: {extra[:5]}\nmissing: {missing[:5]}"
    mismatches = [pair for pair in zip(extra, missing) if not _close(*pair, tolerance)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (actual, expected): {mismatches[:3]}"


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert the result has the same columns, types and rows as ``sql`` run on ``data_dir``."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected, tolerance)


def _normalize_timezone(value):
    if isinstance(value, dict):
        return _normalize_timezone(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_timezone, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tolerance) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return a == b
