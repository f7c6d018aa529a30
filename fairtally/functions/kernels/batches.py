"""Helpers for regrouping Arrow batches, extracting coordinates and computing distances."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Doubles per block: small enough to fit in the CPU cache, large enough to amortize call overhead.
BLOCK = 1 << 16

_INVALID_POINTS_MESSAGE = "points must have finite coordinates and one common dimension"


def coordinates(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the features as a matrix with one row per dimension."""
    lengths = np.asarray(pc.list_value_length(points["features"]))
    values = np.asarray(pc.list_flatten(points["features"]), dtype=np.float64)
    if not (
        lengths[0] > 0 and (lengths == lengths[0]).all() and np.isfinite(values).all()
    ):
        raise ValueError(_INVALID_POINTS_MESSAGE)
    return np.ascontiguousarray(values.reshape(len(lengths), -1).T)


def distances(left: Iterable[np.ndarray], right: Iterable[np.ndarray]) -> np.ndarray:
    """Return Euclidean distances, summing dimensions in order for deterministic tie-breaking."""
    total = 0.0
    with np.errstate(over="ignore"):
        for left_coords, right_coords in zip(left, right, strict=True):
            diff = left_coords - right_coords
            diff *= diff
            total += diff
    return np.sqrt(total, out=total)


def group_bounds(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    key_changed = np.zeros(max(rows.num_rows - 1, 0), dtype=bool)
    for key in keys:
        codes = (
            rows[key].combine_chunks().dictionary_encode(null_encoding="encode").indices
        )
        key_changed |= np.diff(codes.to_numpy()) != 0
    return np.unique(np.r_[0, np.flatnonzero(key_changed) + 1, rows.num_rows])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that no group spans two tables."""
    buffer: list[pa.RecordBatch] = []
    new_row_count = 0
    for batch in batches:
        buffer.append(batch)
        new_row_count += batch.num_rows
        if new_row_count >= BLOCK:
            table = pa.Table.from_batches(buffer)
            last_group_start = group_bounds(table, keys)[-2]
            buffer = table.slice(last_group_start).to_batches()
            new_row_count = 0
            if last_group_start:
                yield table.slice(0, last_group_start)
    if buffer:
        yield pa.Table.from_batches(buffer)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Coalesce batches into tables of approximately ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split(table: pa.Table, values: pa.ChunkedArray) -> Iterator[tuple[int, pa.Table]]:
    """Yield each distinct value with its rows in input order. Intended for low cardinality."""
    distinct_values = pc.unique(values).to_pylist()
    for value in distinct_values:
        yield value, (
            table.filter(pc.equal(values, value)) if len(distinct_values) > 1 else table
        )


def split_by_dimension(points: pa.Table, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Split points by feature dimension, which must be the same within each group."""
    dimensions = pc.list_value_length(points["features"]).fill_null(0)
    change_offsets = np.flatnonzero(np.diff(dimensions)) + 1
    if (
        change_offsets.size
        and not np.isin(change_offsets, group_bounds(points, keys)).all()
    ):
        raise ValueError(_INVALID_POINTS_MESSAGE)
    return (subset for _, subset in split(points, dimensions))
