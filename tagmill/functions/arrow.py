"""Arrow columns as the numbers that code inside a task computes with."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUMERIC = pa.decimal128(38, 9)
# NUMERIC values as whole numbers of their last place, in which arithmetic is exact.
UNITS = pa.decimal128(38, 0)
_SCALE_FACTOR = 10**9
_DECIMAL_WORDS = np.dtype([("low", "<u8"), ("high", "<i8")])


def to_units(values: pa.ChunkedArray) -> np.ndarray:
    """Decimals, none of them null, as Python integers that count their last place."""
    array = values.combine_chunks()
    skipped = array.offset * _DECIMAL_WORDS.itemsize
    words = np.frombuffer(
        array.buffers()[1] or b"", _DECIMAL_WORDS, len(array), skipped
    )
    return (words["high"].astype(object) << 64) | words["low"].astype(object)


def to_floats(units: np.ndarray) -> np.ndarray:
    """Numbers of units as the doubles that they stand for."""
    return np.asarray(units, np.float64) / _SCALE_FACTOR


def sorted_by(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Rows in rising order of the keys."""
    return rows.sort_by([(key, "ascending") for key in keys])


def max_value_by_key(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    """The greatest ``value`` for each combination of the keys, in their order."""
    reduced = rows.group_by(keys, use_threads=False).aggregate([("value", "max")])
    return sorted_by(reduced.rename_columns({"value_max": "value"}), keys)


def group_bounds(*keys: pa.ChunkedArray) -> list[tuple[int, int]]:
    """Where each run of rows that agree in all the keys starts and ends."""
    changes = np.any([np.diff(key.to_numpy()) for key in keys], axis=0)
    return list(pairwise([0, *(np.flatnonzero(changes) + 1).tolist(), len(keys[0])]))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
