"""Distances and cluster statistics for a small set of centers serialized with each task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from fairtally.functions.kernels.batches import BLOCK, coordinates, distances


def _iter_distance_blocks(
    centers: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield blocks of points with their coordinates and point-to-center distance matrix."""
    block_size = max(1, BLOCK // len(centers))
    for batch in batches:
        for points in (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        ):
            coords = coordinates(points)
            yield points, coords, distances(coords[:, :, None], centers.T)


def all_distances(
    centers: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each point's features with ``dists``, its distances to the rows of ``centers``."""
    for points, _, dist_matrix in _iter_distance_blocks(centers, batches):
        dists = pa.ListArray.from_arrays(
            np.arange(0, dist_matrix.size + 1, len(centers)), dist_matrix.ravel()
        )
        yield points.drop_columns("features").append_column("dists", dists)


def cluster_moments(
    centers: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial aggregates as ``(place, value)`` entries of a flattened 3D array.

    For each ``side`` (0 or 1) and nearest center, the array holds the point count, the sum of
    squared distances and the sum of offsets from that center. Summing offsets instead of raw
    coordinates preserves precision far from the origin.
    """
    sums = np.zeros((2 * len(centers), 2 + centers.shape[1]))
    with np.errstate(over="ignore", invalid="ignore"):
        for points, coords, dist_matrix in _iter_distance_blocks(centers, batches):
            nearest = dist_matrix.argmin(axis=1)
            group_ids = points["side"].to_numpy() * len(centers) + nearest
            terms = None, dist_matrix.min(axis=1) ** 2, *(coords - centers[nearest].T)
            sums += np.column_stack(
                [np.bincount(group_ids, term, len(sums)) for term in terms]
            )
    yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})
