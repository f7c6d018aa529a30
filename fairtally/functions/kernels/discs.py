"""Fixed-radius range sums over weighted 2D points, using few distance computations.

Each tile's points are partitioned into strips by x and sorted by y within each strip. The range of
a strip that lies fully inside the query disc is summed as a difference of two prefix sums. Exact
distances are computed only near the disc boundary, for roughly sqrt(n) points when the disc
contains n.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fairtally.functions.kernels.batches import (
    BLOCK,
    distances,
    group_bounds,
    rebatch_by_group,
)

# Safety margin for search bounds, relative to the radius. Far exceeds their rounding error.
DISTANCE_TOLERANCE = 1e-9


def tile_sums(
    tile: Sequence[str],
    weights: Sequence[str],
    radius: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the weights within ``radius`` of each query point in its tile.

    The ``asks`` column flags query points, and ``counts`` flags points that contribute to the sums.
    Batches must be sorted by the ``tile`` columns.
    """
    for table in rebatch_by_group(batches, tile):
        sizes = np.diff(group_bounds(table, tile))
        x, y, is_query, is_counted = (
            table[name].to_numpy() for name in ("x", "y", "asks", "counts")
        )
        points = np.repeat(np.arange(len(sizes)), sizes), x, y
        weight_matrix = np.column_stack(
            [table[name].to_numpy()[is_counted] for name in weights]
        )
        index = StripIndex(*(values[is_counted] for values in points), weight_matrix)
        # Sort by y for locality: consecutive queries then search the same ranges of the strips.
        y_order = np.lexsort((y, points[0]))
        tile_ids, x, y = (values[y_order[is_query[y_order]]] for values in points)
        yield pa.record_batch(
            [x, y, *index.sums(tile_ids, x, y, radius).T], ["x", "y", *weights]
        )


def _composite_sort_keys(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Encode ``(group, value)`` pairs as complex numbers, which NumPy sorts lexicographically."""
    return np.column_stack([group, value]).view(np.complex128)[:, 0]


def spread(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode each row's ``[start, end)`` range into ``(row, index)`` pairs, yielded in blocks."""
    sizes = np.maximum(ends - starts, 0)
    offsets = np.cumsum(sizes) - sizes
    block_bounds = np.flatnonzero(np.diff(offsets // BLOCK, prepend=-1, append=-1))
    for low, high in pairwise(block_bounds):
        row = np.repeat(np.arange(low, high), sizes[low:high])
        yield row, starts[row] + np.arange(len(row)) + offsets[low] - offsets[row]


def _scatter_add(sums: np.ndarray, sorted_rows: np.ndarray, values: np.ndarray) -> None:
    run_starts = np.flatnonzero(np.diff(sorted_rows, prepend=-1))
    sums[sorted_rows[run_starts]] += np.add.reduceat(values, run_starts)


class StripIndex:
    """Spatial index that splits each tile's n weighted points into strips of about 2 * sqrt(n)."""

    def __init__(
        self, tile: np.ndarray, x: np.ndarray, y: np.ndarray, weights: np.ndarray
    ):
        x_order = np.lexsort((x, tile))
        strip_size = np.ceil(2 * np.sqrt(np.bincount(tile)))[tile]
        is_start = (np.arange(len(tile)) - tile.searchsorted(tile)) % strip_size == 0
        self._left, self._right = (
            _composite_sort_keys(tile, x[x_order])[mask]
            for mask in (is_start, np.roll(is_start, -1))
        )

        strip = np.cumsum(is_start) - 1
        order = x_order[np.lexsort((y[x_order], strip))]
        self._x = x[order]
        self._y = _composite_sort_keys(strip, y[order])
        self._weights = weights[order]
        self._before = np.pad(np.cumsum(self._weights, axis=0), ((1, 0), (0, 0)))

    def sums(
        self, tile: np.ndarray, x: np.ndarray, y: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return the sum of weights within ``radius`` of each query point in its tile."""
        sums = np.zeros((len(x), self._weights.shape[1]), dtype=np.int64)
        outer_radius = radius * (1 + DISTANCE_TOLERANCE)
        inner_radius = radius * (1 - DISTANCE_TOLERANCE)
        first_strip = self._right.searchsorted(
            _composite_sort_keys(tile, x - outer_radius)
        )
        for row, strip in spread(
            first_strip,
            self._left.searchsorted(
                _composite_sort_keys(tile, x + outer_radius), "right"
            ),
        ):
            left_dx = self._left.imag[strip] - x[row]
            right_dx = self._right.imag[strip] - x[row]
            min_dx = np.maximum(left_dx, -right_dx).clip(0, outer_radius)
            max_dx = np.maximum(-left_dx, right_dx)
            outer_dy, inner_dy = np.sqrt(outer_radius**2 - min_dx**2), np.sqrt(
                inner_radius**2 - max_dx.clip(0, inner_radius) ** 2
            )
            low, inner_low, inner_high, high = (
                self._y.searchsorted(_composite_sort_keys(strip, y[row] + dy), side)
                for dy, side in zip(
                    (-outer_dy, -inner_dy, inner_dy, outer_dy), ("left", "right") * 2
                )
            )
            inner_high = np.maximum(inner_low, inner_high)
            _scatter_add(
                sums,
                row,
                self._before.take(inner_high, 0) - self._before.take(inner_low, 0),
            )

            for boundary_range in (low, inner_low), (inner_high, high):
                for pair_idx, point_idx in spread(*boundary_range):
                    query_idx = row[pair_idx]
                    candidate_coords = (self._x[point_idx], self._y.imag[point_idx])
                    in_radius = (
                        distances((x[query_idx], y[query_idx]), candidate_coords)
                        <= radius
                    )
                    _scatter_add(
                        sums,
                        query_idx[in_radius],
                        self._weights.take(point_idx[in_radius], 0),
                    )
        return sums
