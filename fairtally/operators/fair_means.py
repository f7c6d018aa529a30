"""Socially fair k-means: Lloyd iterations minimizing the larger group cost (Ghadiri et al., 2021).

A group's cost is the mean squared distance of its points to their centroids. With assignments
fixed, the larger of two costs is minimized when each centroid lies between its cluster's two group
means, at a position determined by a single weight shared by all clusters.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairtally.functions.kernels.centroids import cluster_moments
from fairtally.functions.sql import aggregate, create_parameter_df
from fairtally.operators.assignment import collect_centers_if_small, nearest_center
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import cached, checkpoint, snapshot

# Enough steps to determine the weight to double precision without reaching 0 or 1.
_BISECTION_STEPS = 52


def fit_fair_centroids(
    points: DataFrame,
    centers: DataFrame,
    max_iterations: int,
    groups: tuple[str, str] = ("A", "B"),
) -> DataFrame:
    """Fit centroids from initial ``(center_rank, features)`` centers, with one scan per iteration.

    Only points in the two ``groups`` are used. Each is assigned to its nearest centroid, with ties
    broken by smallest rank. The centroid of a single-group cluster moves to the cluster mean; it
    is left unchanged if the cluster is empty or its sums overflow. The centers must fit within
    the broadcast limit; points are never shuffled.
    """
    initial_centers = collect_centers_if_small(
        centers.select("center_rank", "features")
    )
    if max_iterations < 0 or initial_centers is None:
        raise ValueError(
            "rounds must not be negative, and the centers must fit a broadcast"
        )
    initial_centers = initial_centers.sort_by("center_rank")
    centroids = np.array(initial_centers["features"].to_pylist())
    group_index = (col("grp") == groups[1]).cast("int").alias("side")
    with cached(
        points.filter(col("grp").isin(*groups)).select("features", group_index)
    ) as training:
        for _ in range(max_iterations if len(centroids) else 0):
            previous, centroids = centroids, _update_centroids(
                centroids, _compute_moments(training, centroids)
            )
            if np.array_equal(previous, centroids):
                break
    return create_parameter_df(
        points.sparkSession,
        "center_rank int, features array<double>",
        center_rank=initial_centers["center_rank"].to_pylist(),
        features=centroids.tolist(),
    )


def compute_group_costs(
    points: DataFrame, centroids: DataFrame, groups: tuple[str, str] = ("A", "B")
) -> DataFrame:
    """Return ``(id, grp, center_rank, group_cost)``; the cost is null outside the ``groups``."""
    assigned = checkpoint(nearest_center(points, centroids, ["id", "grp"]))
    group_points = assigned.filter(col("grp").isin(*groups))
    costs = aggregate(group_points, ["grp"], group_cost="avg(dist * dist)")
    return lookup_join(assigned.drop("dist"), snapshot(costs), ["grp"], "left")


def _compute_moments(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    partial_sums = points.mapInArrow(
        partial(cluster_moments, centroids), "place bigint, value double"
    )
    sums = np.zeros((2, len(centroids), 2 + centroids.shape[1]))
    indices, values = (
        aggregate(partial_sums, ["place"], value="sum(value)").toArrow().columns
    )
    sums.put(indices.to_numpy(), values.to_numpy())
    return sums


@np.errstate(all="ignore")
def _update_centroids(centroids: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Return the centroids minimizing the larger cost, by bisection on the first group's weight."""
    normalized = moments / np.maximum(moments[..., :1].sum(axis=1, keepdims=True), 1)
    fractions = normalized[..., :1]
    costs = normalized[..., 1].sum(axis=1)
    offsets = normalized[..., 2:]
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        weight = (low + high) / 2
        group_weights = np.array([weight, 1 - weight])[:, None, None]
        steps = (group_weights * offsets).sum(axis=0) / (group_weights * fractions).sum(
            axis=0
        )
        steps[~np.isfinite(centroids + steps)] = 0
        first_cost, second_cost = costs + (
            steps * (fractions * steps - 2 * offsets)
        ).sum(axis=(1, 2))
        low, high = (weight, high) if first_cost > second_cost else (low, weight)
    return centroids + steps
