"""Connected components of 2D points within each tile, without enumerating all neighbor pairs.

Points are binned into grid cells small enough that all points in a cell are neighbors. Merging two
cells then takes a single neighbor pair, and cells that are already connected can be skipped. A
first pass queries one representative point per cell, which finds most merges in dense regions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa

from fairtally.functions.kernels.batches import group_bounds, rebatch_by_group
from fairtally.functions.kernels.discs import StripIndex, spread
from fairtally.functions.kernels.forests import union_pairs

# Cell side length in radii. The diagonal is under one radius; neighbors are at most two cells away.
SIDE, _REACH = 0.7, 2

# Offsets to neighboring cells, nearest first, keeping only one of each symmetric pair.
_NEIGHBOR_OFFSETS = sorted(
    (
        offset
        for offset in product(range(-_REACH, _REACH + 1), repeat=2)
        if offset > (0, 0)
    ),
    key=lambda offset: np.hypot(*offset),
)


def tile_leaders(
    tile: Sequence[str], radius: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each point with the minimum ``id`` of its connected component within its tile.

    Points within ``radius`` are connected. Batches must be sorted by the ``tile`` columns.
    """
    for table in rebatch_by_group(batches, tile):
        x, y, ids = (table[name].to_numpy() for name in ("x", "y", "id"))
        components = _label_connected_components(
            _group_indices(table, tile), x, y, radius
        )
        min_ids = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, components, ids)
        yield pa.record_batch({"x": x, "y": y, "leader": min_ids[components]})


def tile_borders(
    tile: Sequence[str], radius: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each point with a null ``area_id`` to every area within ``radius`` in its tile.

    Batches must be sorted by the ``tile`` columns and then by area. Each tile has few areas,
    because areas are more than one radius apart.
    """
    for table in rebatch_by_group(batches, tile):
        tile_ids, has_area = (
            _group_indices(table, tile),
            table["area_id"].is_valid().to_numpy(),
        )
        if not has_area.any():
            continue
        x = table["x"].to_numpy()
        y = table["y"].to_numpy()
        members = table.filter(has_area)
        group_ids = _group_indices(members, [*tile, "area_id"])
        index = _build_unit_weight_index(group_ids, x[has_area], y[has_area])
        group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        group_tiles, query_idx = tile_ids[has_area][group_starts], np.flatnonzero(
            ~has_area
        )
        group_ranges = (
            group_tiles.searchsorted(tile_ids[query_idx], side)
            for side in ("left", "right")
        )
        for row, group_idx in spread(*group_ranges):
            point_idx = query_idx[row]
            in_radius = (
                index.sums(group_idx, x[point_idx], y[point_idx], radius)[:, 0] > 0
            )
            area_id = members["area_id"].to_numpy()[group_starts[group_idx[in_radius]]]
            yield pa.record_batch(
                {
                    "x": x[point_idx[in_radius]],
                    "y": y[point_idx[in_radius]],
                    "area_id": area_id,
                }
            )


def _group_indices(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    sizes = np.diff(group_bounds(table, keys))
    return np.repeat(np.arange(len(sizes)), sizes)


def _build_unit_weight_index(
    sorted_group_ids: np.ndarray, x: np.ndarray, y: np.ndarray
) -> StripIndex:
    return StripIndex(sorted_group_ids, x, y, np.ones((len(x), 1), dtype=np.int64))


def _label_connected_components(
    tile: np.ndarray, x: np.ndarray, y: np.ndarray, radius: float
) -> np.ndarray:
    """Return the connected component label of each point, using union-find over grid cells."""
    column = _grid_axis_indices(tile, x, radius)
    row = _grid_axis_indices(tile, y, radius)
    height = row.max() + _REACH + 1
    cell_keys, first_idx, cell_ids = np.unique(
        column * height + row, return_index=True, return_inverse=True
    )
    order = np.argsort(cell_ids, kind="stable")
    index = _build_unit_weight_index(cell_ids[order], x[order], y[order])
    roots = np.arange(len(cell_keys))
    for candidates, (dx, dy) in product((first_idx, order), _NEIGHBOR_OFFSETS):
        neighbor_keys = cell_keys + dx * height + dy
        neighbors = cell_keys.searchsorted(neighbor_keys).clip(max=len(cell_keys) - 1)
        unmerged = (cell_keys[neighbors] == neighbor_keys) & (roots[neighbors] != roots)
        query_idx = candidates[unmerged[cell_ids[candidates]]]
        in_radius = (
            index.sums(
                neighbors[cell_ids[query_idx]], x[query_idx], y[query_idx], radius
            )[:, 0]
            > 0
        )
        union_pairs(
            roots,
            cell_ids[query_idx[in_radius]],
            neighbors[cell_ids[query_idx[in_radius]]],
        )
    return roots[cell_ids]


def _grid_axis_indices(
    tile: np.ndarray, values: np.ndarray, radius: float
) -> np.ndarray:
    """Return cell indices along one axis, spaced so cells of different tiles are never neighbors.

    The origin resets after each wide gap, which keeps indices exact even for large coordinates.
    """
    order = np.lexsort((values, tile))
    sorted_values = values[order]
    with np.errstate(over="ignore"):
        is_run_start = np.r_[
            True, (np.diff(tile[order]) != 0) | (np.diff(sorted_values) > 2 * radius)
        ]
    origins = sorted_values[is_run_start][np.cumsum(is_run_start) - 1]
    local_indices = ((sorted_values - origins) / (SIDE * radius)).astype(np.int64)
    indices = np.empty_like(local_indices)
    indices[order] = np.cumsum(
        np.where(is_run_start, _REACH + 1, np.diff(local_indices, prepend=0))
    )
    return indices
