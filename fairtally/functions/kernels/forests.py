"""Array-based union-find for the edges within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place; ``roots`` maps each index to the minimum of its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def solve_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each endpoint of the ``(node, other)`` edges with its component's smallest node."""
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["other"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
