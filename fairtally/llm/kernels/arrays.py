"""Conversions between Arrow columns and flat NumPy arrays, plus shared array utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time. Kernels use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 21


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices that fit the budget, excluding each slice's last item."""
    return (
        slice(*ends)
        for ends in pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // budget))
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a non-null string or binary column into slices of about ``SLICE_BYTES``."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def release_unused_memory() -> None:
    """Release memory freed by this worker's earlier tasks that its allocators still retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"]))


def flatten(values: pa.Array, dtype="u1") -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column as a flat numeric array and its row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a flat array and row offsets; the inverse of :func:`flatten`."""
    offset_buffer = pa.array(offsets * content.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(content)]
    )


def python_rows(values: pa.Array) -> list:
    """Convert nested values to lists and dicts column by column; null lists become empty lists.

    Arrow's own conversion creates a scalar per value at every level, which is several times slower.
    """
    if pa.types.is_struct(values.type):
        names = [field.name for field in values.type]
        columns = map(python_rows, values.flatten())
        return [dict(zip(names, row)) for row in zip(*columns, strict=True)]
    if pa.types.is_list(values.type):
        items = python_rows(values.flatten())
        sizes = values.value_lengths().fill_null(0).to_numpy()
        return [
            items[start:end]
            for start, end in pairwise(sizes_to_offsets(sizes).tolist())
        ]
    if values.null_count:
        return values.to_pylist()
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.add.accumulate(offsets, out=offsets)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the number of items."""
    is_boundary = np.zeros(len(keys[0]) + 1, dtype=bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def derive_keys(seed: int, count: int) -> np.ndarray:
    """Derive pseudorandom unsigned 64-bit keys from a seed."""
    base = mix64(np.array([seed % 2**64], dtype=np.uint64))
    return mix64(base + np.arange(1, count + 1, dtype=np.uint64))
