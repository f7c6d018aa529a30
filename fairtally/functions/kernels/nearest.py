"""Nearest-center search for a batch of points."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairtally.functions.kernels.batches import (
    BLOCK,
    coordinates,
    distances,
    group_bounds,
)

# Below these sizes, brute-force search is cheaper than pruning centers.
_FEW_CENTERS = 512
_FEW_PAIRS = BLOCK


class CenterMatches(NamedTuple):
    """Points with the row index of, and distance to, their matched centers."""

    points: pa.RecordBatch
    center_rows: np.ndarray
    dist: np.ndarray


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest center, taking the first on ties.

    With many centers, the points are recursively bisected into bounding boxes, and each box is
    compared only with the centers that could be nearest to one of its points.
    """
    if centers.shape[1] <= _FEW_CENTERS:
        return _brute_force_nearest(points, centers)
    index = np.empty(points.shape[1], np.int64)
    dist = np.empty(points.shape[1])
    boxes = [(np.arange(points.shape[1]), np.arange(centers.shape[1]))]
    while boxes:
        rows, candidates = boxes.pop()
        box_points = points.take(rows, axis=1)
        low = box_points.min(axis=1, keepdims=True)
        high = box_points.max(axis=1, keepdims=True)
        candidates = candidates[
            _prune_candidate_centers(low, high, centers.take(candidates, axis=1))
        ]
        if len(rows) == 1 or len(rows) * len(candidates) <= _FEW_PAIRS:
            local_index, dist[rows] = _brute_force_nearest(
                box_points, centers.take(candidates, axis=1)
            )
            index[rows] = candidates[local_index]
        else:
            split_axis = (high / 2 - low / 2).argmax()
            mid = len(rows) // 2
            rows = rows[np.argpartition(box_points[split_axis], mid)]
            boxes += [(rows[:mid], candidates), (rows[mid:], candidates)]
    return index, dist


def _prune_candidate_centers(
    low: np.ndarray, high: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return a mask of the centers that could be nearest to a point in the bounding box.

    A center is pruned if its minimum distance to the box exceeds another's maximum distance.
    Floating-point subtraction, squaring and addition preserve order, so no tolerance is needed.
    """
    with np.errstate(over="ignore"):
        far_corner = np.where(centers - low > high - centers, low, high)
    return (
        distances(np.clip(centers, low, high), centers)
        <= distances(far_corner, centers).min()
    )


def _brute_force_nearest(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_points = points.shape[1]
    index = np.empty(num_points, np.int64)
    dist = np.empty(num_points)
    block_size = max(64, BLOCK // centers.shape[1])
    for start in range(0, num_points, block_size):
        block = slice(start, start + block_size)
        dist_matrix = distances(points[:, None, block], centers[:, :, None])
        index[block], dist[block] = dist_matrix.argmin(axis=0), dist_matrix.min(axis=0)
    return index, dist


class CenterSets:
    """Centers grouped into sets by key columns, for matching against batches of points."""

    def __init__(self, centers: pa.Table, keys: Sequence[str], tie_break: str):
        self.keys = list(keys)
        self.table = centers.sort_by(
            [(column, "ascending") for column in (*keys, tie_break)]
        )
        self.bounds = group_bounds(self.table, keys)

    def _nearest_in(
        self, number: int, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start, stop = self.bounds[number : number + 2]
        index, dist = nearest(points, coordinates(self.table[start:stop]))
        return index + start, dist

    def every_set(self, batch: pa.RecordBatch) -> Iterator[CenterMatches]:
        """Match all points against each center set in turn."""
        matrix = coordinates(batch)
        for set_index in range(len(self.bounds) - 1):
            yield CenterMatches(batch, *self._nearest_in(set_index, matrix))

    def worst_served(self, batch: pa.RecordBatch) -> Iterator[CenterMatches]:
        """Like :meth:`every_set`, but keep only each set's farthest point (smallest id on ties)."""
        ids = batch["id"].to_numpy()
        for _, index, dist in self.every_set(batch):
            farthest = np.flatnonzero(dist == dist.max())
            selected = [farthest[ids[farthest].argmin()]]
            yield CenterMatches(batch.take(selected), index[selected], dist[selected])

    def own_set(self, batch: pa.RecordBatch) -> Iterator[CenterMatches]:
        """Match each point against the center set with the same key, dropping unmatched points."""
        (key,) = self.keys
        set_keys = self.table[key].take(self.bounds[:-1]).combine_chunks()
        set_indices = pc.index_in(batch[key], set_keys).fill_null(-1).to_numpy()
        order = np.argsort(set_indices, kind="stable")[
            np.count_nonzero(set_indices < 0) :
        ]
        batch = batch.take(order)
        matched_sets, starts = np.unique(set_indices[order], return_index=True)
        matches = [
            self._nearest_in(set_index, coordinates(batch[start:stop]))
            for set_index, (start, stop) in zip(
                matched_sets, pairwise([*starts, len(order)]), strict=True
            )
        ]
        if matches:
            yield CenterMatches(batch, *map(np.concatenate, zip(*matches, strict=True)))

    def rows(
        self, matches: Iterable[CenterMatches], keep: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of the ``keep`` point columns, the center's metadata and ``dist``."""
        center_columns = [
            name for name in self.table.column_names if name not in (*keep, "features")
        ]
        for points, index, dist in matches:
            columns = {name: points[name] for name in keep}
            columns |= {name: self.table[name].take(index) for name in center_columns}
            yield from pa.table({**columns, "dist": dist}).to_batches()


def prefix_covering_radii(batch: pa.RecordBatch, centers: np.ndarray) -> np.ndarray:
    """Return the batch's covering radius after each center is added in turn."""
    matrix = coordinates(batch)
    dist = np.full(batch.num_rows, np.inf)
    if "head_start" in batch.column_names:
        dist = np.fmin(dist, np.asarray(batch["head_start"]))
    return np.array(
        [np.minimum(dist, distances(matrix, c), out=dist).max() for c in centers.T]
    )
