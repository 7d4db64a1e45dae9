"""Deadband compression: keep a point only if it leaves the band around the last kept value.

Each decision depends on the previous one, which window functions cannot express, so series are
scanned sequentially inside tasks. The slices of a hot tag are scanned in parallel, in three steps:

1. The first point kept in a slice is a new running minimum or maximum of that slice, regardless of
   prior state. For each such candidate *entry*, compute the last point the slice would keep.
2. Propagate state through these summaries per tag to get each slice's initial held value.
3. Scan every slice from that value.

A smooth signal has too many entries to list. Propagation then continues from an estimate, and in
another pass the estimated slices list the entries around their estimated start state.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tagmill.analytics.series import TIME, sliced_series
from tagmill.functions.arrow import (
    NUMERIC,
    UNITS,
    max_value_by_key,
    group_bounds,
    to_units,
)
from tagmill.operators.slicing import SLICE, hot_rows
from tagmill.sources.workspace import materialize, materialize_counting

# Budget for the entries that slices send to the state propagation task.
_ENTRIES_PER_TAG = 5_000_000
_MIN_ENTRIES_PER_SLICE = 1024

_OUTPUT_SCHEMA = (
    f"tag_id bigint, {TIME} bigint, value decimal(38,9), dropped_before bigint"
)
_SLICE_KEYS = ["tag_id", SLICE]
_SLICE_METADATA_FIELDS = [
    ("tag_id", pa.int64()),
    (SLICE, pa.int32()),
    ("tag_low", NUMERIC),
    ("tag_high", NUMERIC),
    ("is_last", pa.bool_()),
]
_ENTRY_TYPE = pa.struct(
    [
        *((name, NUMERIC) for name in ("value", "earlier_low", "earlier_high", "held")),
        ("dropped", pa.int64()),
    ]
)
_SUMMARY_SCHEMA = pa.schema(
    [
        *_SLICE_METADATA_FIELDS,
        *((name, UNITS) for name in ("band", "low", "high")),
        ("size", pa.int64()),
        ("entries", pa.list_(_ENTRY_TYPE)),
    ]
)
_START_STATE_SCHEMA = pa.schema(
    [
        *_SLICE_METADATA_FIELDS,
        ("held", UNITS),
        ("dropped", pa.int64()),
        ("is_guessed", pa.bool_()),
    ]
)


def deadband_compression(
    facts: DataFrame, bands: int = 20, max_entries: int | None = None
) -> DataFrame:
    """Return the kept points, each with the number of points dropped immediately before it.

    A tag's band is its range divided by ``bands``. Its first and last points are always kept.
    ``max_entries`` doesn't change the result: a slice with more entries, such as that of a counter,
    is summarized again with the entries most likely to be needed.
    """
    facts = facts.withColumns(
        {"tag_id": F.col("tag_id").cast("bigint"), TIME: F.unix_micros(TIME)}
    )
    values, slicing = sliced_series(facts, "value")
    bundles = slicing.cold_bundles(slicing.assign(values))
    compressed = bundles.applyInArrow(
        lambda bundle: _compress_bundle(bundle, bands), _OUTPUT_SCHEMA
    )
    if slicing.has_hot_groups:
        hot_points = materialize(hot_rows(slicing.points(values, F.desc("value"))))
        default_max_entries = max(
            _ENTRIES_PER_TAG // slicing.most_cuts, _MIN_ENTRIES_PER_SLICE
        )
        start_states = _compute_slice_start_states(
            hot_points, bands, max_entries or default_max_entries
        )
        slices = hot_points.groupBy(*_SLICE_KEYS).cogroup(
            start_states.groupBy(*_SLICE_KEYS)
        )
        hot_compressed = slices.applyInArrow(
            lambda slice_rows, start: _compress_slice(slice_rows, start, bands),
            _OUTPUT_SCHEMA,
        )
        compressed = compressed.union(hot_compressed)
    return compressed.withColumn(TIME, F.timestamp_micros(TIME))


def _compress_bundle(bundle: pa.Table, bands: int) -> pa.Table:
    """Compress the full series of each tag in a bundle."""
    points, values = _sort_points(bundle)
    kept_indexes = []
    for start, end in group_bounds(points["tag_id"]):
        series = values[start:end]
        kept_indexes += [
            start + index
            for index in _select_kept_indexes(
                series, (max(series) - min(series)) // bands
            )
        ]
    return _build_output_rows(points, kept_indexes)


def _compress_slice(slice_rows: pa.Table, start: pa.Table, bands: int) -> pa.Table:
    """Compress one slice of a hot tag, given its row from ``_compute_slice_start_states``."""
    points, values = _sort_points(slice_rows)
    (state,) = start.to_pylist()
    held = None if state["held"] is None else int(state["held"])
    kept_indexes = _select_kept_indexes(
        values, _band_width(start, bands), held, state["is_last"]
    )
    return _build_output_rows(points, kept_indexes, state["dropped"])


def _select_kept_indexes(
    values: list[int], band: int, held: int | None = None, is_last: bool = True
) -> list[int]:
    """Return the indexes of the values to keep."""
    kept_indexes = []
    for index, value in enumerate(values):
        if held is None or abs(value - held) > band:
            kept_indexes.append(index)
            held = value
    if is_last and kept_indexes[-1:] != [len(values) - 1]:
        kept_indexes.append(len(values) - 1)
    return kept_indexes


def _build_output_rows(
    points: pa.Table, kept_indexes: list[int], dropped_earlier: int = 0
) -> pa.Table:
    indexes = np.array(kept_indexes, np.int64)
    dropped_before = np.diff(indexes, prepend=-1 - dropped_earlier) - 1
    kept_points = points.select(["tag_id", TIME, "value"]).take(indexes)
    return kept_points.append_column("dropped_before", pa.array(dropped_before))


def _compute_slice_start_states(
    hot_points: DataFrame, bands: int, max_entries: int
) -> DataFrame:
    """Compute each slice's initial ``held`` value and the count of points ``dropped`` since it."""

    def summarize(points: DataFrame, slice_metadata: DataFrame) -> DataFrame:
        cogrouped = points.groupBy(*_SLICE_KEYS).cogroup(
            slice_metadata.groupBy(*_SLICE_KEYS)
        )
        return cogrouped.applyInArrow(
            lambda slice_rows, metadata: _summarize_slice(
                slice_rows, metadata, bands, max_entries
            ),
            from_arrow_schema(_SUMMARY_SCHEMA),
        )

    tag_window = Window.partitionBy("tag_id")
    slice_metadata = hot_points.groupBy(*_SLICE_KEYS).agg(
        F.min(F.min("value")).over(tag_window).alias("tag_low"),
        F.max(F.max("value")).over(tag_window).alias("tag_high"),
        (F.max(SLICE).over(tag_window) == F.col(SLICE)).alias("is_last"),
    )
    summaries = materialize(summarize(hot_points, materialize(slice_metadata)))
    while True:
        sorted_summaries = summaries.repartition("tag_id").sortWithinPartitions(
            *_SLICE_KEYS
        )
        start_states, n_estimated = materialize_counting(
            sorted_summaries.mapInArrow(
                _propagate_slice_state, from_arrow_schema(_START_STATE_SCHEMA)
            ),
            F.col("is_guessed"),
        )
        if not n_estimated:
            return start_states
        # A tag's first estimate has an exact start state, so each pass resolves at least that one.
        estimated = start_states.filter("is_guessed")
        refined = summarize(
            hot_points.join(estimated, _SLICE_KEYS, "left_semi"), estimated
        )
        summaries = materialize(
            summaries.join(estimated, _SLICE_KEYS, "left_anti").unionByName(refined)
        )


def _sort_points(points: pa.Table) -> tuple[pa.Table, list[int]]:
    points = max_value_by_key(points, ["tag_id", TIME])
    return points, to_units(points["value"]).tolist()


def _band_width(metadata: pa.Table, bands: int) -> int:
    # Floor division is safe: an integer exceeds a quotient if and only if it exceeds its floor.
    return (
        to_units(metadata["tag_high"])[0] - to_units(metadata["tag_low"])[0]
    ) // bands


def _summarize_slice(
    slice_rows: pa.Table, metadata: pa.Table, bands: int, max_entries: int
) -> pa.Table:
    """Return a slice's value range and candidate entries.

    Above ``max_entries``, keep an evenly spaced sample plus the entries near the held value.
    """
    points, values = _sort_points(slice_rows)
    band = _band_width(metadata, bands)
    (row,) = metadata.to_pylist()
    candidates = np.array(_find_candidate_entries(values, band))
    if len(candidates) > max_entries:
        sampled = [
            np.linspace(
                0, len(candidates) - 1, max(max_entries // 2, 2), dtype=np.int64
            )
        ]
        # Include both extremes so that propagation always finds an entry to continue from.
        sampled.append(np.flatnonzero(np.isin(candidates[:, 0], candidates[-1])))
        if "held" in row:
            likely_index = _find_first_outside_band(
                points["value"].take(candidates[:, 0]), int(row["held"]), band
            )
            neighbours = likely_index + np.arange(
                -(max_entries // 4), max_entries // 4 + 1
            )
            sampled.append(np.clip(neighbours, 0, len(candidates) - 1))
        candidates = candidates[np.unique(np.concatenate(sampled))]
    last_kept = np.array(
        _find_last_kept_indexes(values, band, candidates[:, 0].tolist())
    )
    fields = [
        *map(points["value"].take, (*candidates.T, last_kept)),
        len(values) - 1 - last_kept,
    ]
    entries = (
        pa.table(fields, pa.schema(_ENTRY_TYPE).names)
        .to_struct_array()
        .combine_chunks()
    )

    row.update(band=band, low=min(values), high=max(values), size=len(values))
    summary = pa.Table.from_pylist([row], _SUMMARY_SCHEMA).drop_columns("entries")
    return summary.append_column(
        "entries", pa.ListArray.from_arrays([0, len(entries)], entries)
    )


def _find_candidate_entries(values: list[int], band: int) -> list[tuple[int, int, int]]:
    """Return the index of each new running extreme, with those of the prior minimum and maximum.

    Stop once the range is too wide to fit within the band around any held value.
    """
    entries, min_index, max_index = [(0, 0, 0)], 0, 0
    low = high = values[0]
    for index, value in enumerate(values):
        if not low <= value <= high:
            entries.append((index, min_index, max_index))
            min_index, max_index = (
                (index, max_index) if value < low else (min_index, index)
            )
            low, high = min(low, value), max(high, value)
            if high - low > 2 * band:
                break
    return entries


def _find_last_kept_indexes(
    values: list[int], band: int, start_indexes: list[int]
) -> list[int]:
    """Return the last kept index for each start index, in one pass that merges converging scans."""
    start_set = set(start_indexes)
    successor: dict[int, int] = {}
    min_heap: list[tuple[int, int]] = []
    max_heap: list[tuple[int, int]] = []
    for index, value in enumerate(values):
        is_kept = index in start_set
        for heap, limit in ((min_heap, value - band), (max_heap, -value - band)):
            while heap and heap[0][0] < limit:
                is_kept |= successor.setdefault(heapq.heappop(heap)[1], index) == index
        if is_kept:
            heapq.heappush(min_heap, (value, index))
            heapq.heappush(max_heap, (-value, index))
    last_kept: dict[int, int] = {}
    for index in sorted(successor, reverse=True):
        last_kept[index] = last_kept.get(successor[index], successor[index])
    return [last_kept.get(start, start) for start in start_indexes]


def _propagate_slice_state(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate the held value across each tag's slices, flagging those with no matching entry."""
    current_tag = held = None
    dropped = 0
    for batch in batches:
        start_states = []
        for row, entries in zip(
            batch.drop_columns("entries").to_pylist(), batch["entries"]
        ):
            if row["tag_id"] != current_tag:
                current_tag = row["tag_id"]
                held = None
                dropped = 0
            row.update(held=held, dropped=dropped, is_guessed=False)
            band = int(row["band"])
            if (
                held is not None
                and held - band <= row["low"]
                and row["high"] <= held + band
            ):
                dropped += row["size"]
            else:
                entry_table = pa.Table.from_struct_array(entries.values)
                held, dropped, row["is_guessed"] = _compute_slice_end_state(
                    entry_table, held, band
                )
                held = min(max(held, int(row["low"])), int(row["high"]))
            start_states.append(row)
        yield pa.RecordBatch.from_pylist(start_states, _START_STATE_SCHEMA)


def _compute_slice_end_state(
    entries: pa.Table, held: int | None, band: int
) -> tuple[int, int, bool]:
    """Return the held value and dropped count at a slice's end, and whether they are estimates."""
    index = _find_first_outside_band(entries["value"], held, band)
    entry = entries.slice(index, 1)
    value, low, high, end_held = (to_units(column)[0] for column in entry.columns[:4])
    dropped = entry["dropped"][0].as_py()
    if index == 0 or held - band <= low <= high <= held + band:
        return end_held, dropped, False
    # An unsampled entry left the band first. Shift the end value by this entry's distance from
    # the band edge, allowing half a step for the unsampled entry's overshoot.
    edge, step = (
        (held + band, value - high) if value > held else (held - band, value - low)
    )
    return end_held - (value - edge) + step // 2, dropped, True


def _find_first_outside_band(
    values: pa.ChunkedArray, held: int | None, band: int
) -> int | None:
    """Return the index of the first value that would be kept, or ``None`` if there is none."""
    if held is None:
        return 0
    outside_indexes = np.flatnonzero(np.abs(to_units(values) - held) > band)
    return int(outside_indexes[0]) if len(outside_indexes) else None
