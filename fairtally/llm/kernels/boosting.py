"""Gradient-boosted trees for the logistic loss, and isotonic calibration of their margins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS, _RIDGE, _LEAF_ROWS = 32, 1.0, 2


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees of equal depth, stored one per row in breadth-first node order."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of features."""
        trees = np.arange(len(self.leaf))
        n_internal = self.feature.shape[1]
        node = np.zeros((len(features), len(trees)), dtype=np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(features, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return self.base + self.leaf[trees, node - n_internal].sum(axis=1)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | float = 1.0,
    trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.25,
) -> TreeEnsemble:
    """Fit a gradient-boosted ensemble, growing each tree level by level from histograms."""
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)]
    )
    base = float(
        np.log(
            (np.sum(weights * labels) + 0.5) / (np.sum(weights * (1 - labels)) + 0.5)
        )
    )
    n_internal = 2**depth - 1
    rows = np.arange(len(labels))
    model = TreeEnsemble(
        base,
        np.zeros((trees, n_internal), np.intp),
        np.zeros((trees, n_internal)),
        np.zeros((trees, n_internal + 1)),
    )
    margin = np.full(len(labels), base)
    for tree in range(trees):
        prob = 1 / (1 + np.exp(-margin))
        neg_grad, hess = weights * (labels - prob), weights * prob * (1 - prob)
        node = np.zeros(len(labels), np.intp)
        for n_nodes in (2**level for level in range(depth)):
            feature, split_bin = _find_best_splits(bins, node, n_nodes, neg_grad, hess)
            model.feature[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.threshold[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (bins[rows, feature[node]] > split_bin[node])
        neg_grad_sum, hess_sum = (
            np.bincount(node, values, n_internal + 1) for values in (neg_grad, hess)
        )
        model.leaf[tree] = learning_rate * neg_grad_sum / (hess_sum + _RIDGE)
        margin += model.leaf[tree, node]
    return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges that lie between observed values; the last is always infinite."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    ]
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    neg_grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin; the final bin means no split."""
    n_features = bins.shape[1]
    flat_bins = (
        (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
    ).ravel()

    def split_sums(values: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        weights = None if values is None else np.repeat(values, n_features)
        histogram = np.bincount(flat_bins, weights, n_nodes * n_features * _BINS)
        left = histogram.reshape(n_nodes, n_features, _BINS).cumsum(axis=2)
        return left, left[..., -1:] - left

    gain = sum(
        g**2 / (h + _RIDGE)
        for g, h in zip(split_sums(neg_grad), split_sums(hess), strict=True)
    )
    gain[..., :-1][np.minimum(*split_sums(None))[..., :-1] < _LEAF_ROWS] = -np.inf
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _BINS)


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return its knots."""
    values, inverse = np.unique(margins, return_inverse=True)
    pools: list[tuple[float, float, float, float]] = []
    weighted_sums = (
        np.bincount(inverse, weights * x) for x in (labels, np.ones(len(labels)))
    )
    for high, positives, total in zip(values, *weighted_sums, strict=True):
        low = high
        while pools and pools[-1][2] * total >= positives * pools[-1][3]:
            low, _, prev_positives, prev_total = pools.pop()
            positives, total = positives + prev_positives, total + prev_total
        pools.append((low, high, positives, total))
    knots = {
        end: positives / total for *ends, positives, total in pools for end in ends
    } or {0.0: 0.0}
    return np.array(list(knots)), np.array(list(knots.values()))
