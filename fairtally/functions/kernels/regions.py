"""A k-d tree for spatial partitioning and finding regions that may contain a nearest neighbour."""

from __future__ import annotations

import numpy as np

from fairtally.functions.kernels.batches import distances


class KdTree:
    """Bisects a sample ``depth`` times along the widest axis; node n has children 2n and 2n + 1."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self._axis = np.zeros(2**depth, np.intp)
        self._cut = np.full(2**depth, np.inf)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if points.size:
                self._axis[node] = np.ptp(points / 2, axis=1).argmax()
                values = np.sort(points[self._axis[node]])
                num_below_max = np.searchsorted(values, values[-1])
                self._cut[node] = values[min(len(values) // 2, num_below_max) - 1]
            is_right = points[self._axis[node]] > self._cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[:, ~is_right],
                points[:, is_right],
            )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf node (region) that contains each point."""
        indices = np.arange(points.shape[1])
        node = np.ones(points.shape[1], np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[self._axis[node], indices] > self._cut[node])
        return node


class BoundingBoxes:
    """The bounding box of one group's points at each node of a k-d tree."""

    def __init__(
        self, depth: int, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ):
        self._depth = depth
        self._low = np.full((len(low), 2 << depth), np.inf)
        self._high = -self._low
        self._low[:, leaves], self._high[:, leaves] = low, high
        for level in reversed(range(depth)):
            nodes = np.arange(1 << level, 2 << level)
            self._low[:, nodes] = np.minimum(
                self._low[:, 2 * nodes], self._low[:, 2 * nodes + 1]
            )
            self._high[:, nodes] = np.maximum(
                self._high[:, 2 * nodes], self._high[:, 2 * nodes + 1]
            )

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, leaf) pairs where the leaf's box is within the point's radius."""
        row = np.arange(points.shape[1])
        node = np.ones(points.shape[1], np.int64)
        for _ in range(self._depth):
            row = np.repeat(row, 2)
            node = (2 * node[:, None] + [0, 1]).ravel()
            coords = points[:, row]
            low = self._low[:, node]
            high = self._high[:, node]
            in_range = (low[0] <= high[0]) & (
                distances(coords, np.clip(coords, low, high)) <= radii[row]
            )
            row, node = row[in_range], node[in_range]
        return row, node
