"""Fair k-center 3-approximation with a lower bound that certifies the result.

This follows Jones, Nguyen and Nguyen (2020). A traversal that ignores labels selects k + 1 pivots,
where k is the total quota. Pivots more than twice the optimal radius apart lie in different
clusters of the optimal solution, so they can be matched to points within that radius without
exceeding the quotas. Every point is close to a pivot in the longest prefix with such a matching.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from fairtally.functions.kernels.farthest import Quotas, TraversalConfig
from fairtally.functions.sql import aggregate
from fairtally.operators.assignment import nearest_center, assign_nearest_per_set
from fairtally.operators.coverage import with_radius
from fairtally.operators.traversal import filter_eligible, traverse, traverse_runs
from fairtally.plans.staging import checkpoint

# Maps each group label to the ``(dist, id)`` of its nearest point to a given pivot.
CandidatesByGroup = Mapping[str | int, Row]


def select_certified_centers(points: DataFrame, quotas: Quotas) -> DataFrame:
    """Return ``(id, features, grp, radius, lower_bound)``; no fair solution beats ``lower_bound``.

    Each quota is filled as far as its group size allows: slots left after matching go to the
    farthest points. Only a few values per pivot and label are collected to the driver.
    """
    points = points.select("id", "features", "grp")
    config = TraversalConfig(quotas)
    pivots = checkpoint(
        traverse_runs(points, [TraversalConfig({}, others=config.size + 1)])
    )
    pivot_dists = [
        dist for _, dist in sorted(pivots.select("center_rank", "dist").collect())
    ]
    singleton_sets = pivots.selectExpr(
        "center_rank AS pivot", "center_rank", "features"
    )
    distances = assign_nearest_per_set(
        filter_eligible(points, [config]), singleton_sets, ["pivot"], ["id", "grp"]
    )

    candidates: list[dict] = [{} for _ in pivot_dists]
    for pivot, label, nearest in aggregate(
        distances, ["pivot", "grp"], best="min(struct(dist, id))"
    ).collect():
        candidates[pivot - 1][label] = nearest
    lower_bound, matched_ids = _certify_lower_bound(
        [math.inf, *pivot_dists[1:]], candidates, quotas
    )

    matched_centers = checkpoint(
        points.filter(col("id").isin(sorted(matched_ids))).dropDuplicates(["id"])
    )
    matched_counts = dict(matched_centers.groupBy("grp").count().collect())
    remaining_points = nearest_center(
        points.filter(~col("id").isin(sorted(matched_ids))),
        matched_centers.selectExpr("id AS center_rank", "features"),
        points.columns,
    )
    remaining_quotas = {
        label: quota - matched_counts.get(label, 0) for label, quota in quotas.items()
    }
    extra_centers = traverse(
        remaining_points.selectExpr(*points.columns, "dist AS head_start"),
        remaining_quotas,
    )
    centers = matched_centers.unionByName(
        extra_centers.select(points.columns)
    ).selectExpr("*", "id AS center_rank")
    return (
        with_radius(points, centers)
        .drop("center_rank")
        .withColumn("lower_bound", lit(lower_bound))
    )


def _certify_lower_bound(
    pivot_dists: Sequence[float],
    candidates: Sequence[CandidatesByGroup],
    quotas: Quotas,
) -> tuple[float, set[int]]:
    """Return the lower bound and the point ids for the longest pivot prefix matched within it."""
    radii = [
        *sorted(
            {nearest.dist for by_group in candidates for nearest in by_group.values()}
        ),
        math.inf,
    ]
    lower_bound, matched_ids = 0.0, set()
    for prefix_len in range(1, len(candidates) + 1):
        prefix = candidates[:prefix_len]
        index = bisect_left(
            radii, True, key=lambda radius: bool(_match_pivots(prefix, quotas, radius))
        )
        radius = radii[min(index, len(radii) - 1)]
        lower_bound = max(lower_bound, min(pivot_dists[prefix_len - 1] / 2, radius))
        if radius > lower_bound or index == len(radii):
            break
        matched_ids = _match_pivots(prefix, quotas, radius)
    return lower_bound, matched_ids


def _match_pivots(
    candidates: Sequence[CandidatesByGroup], quotas: Quotas, radius: float
) -> set[int]:
    """Match each pivot to a point within ``radius`` by augmenting paths.

    Return the matched point ids, or an empty set if any pivot cannot be matched.
    """
    pivots_by_group: dict[str | int, list[int]] = {label: [] for label in quotas}

    def augment(pivot: int, visited: set) -> bool:
        for label, nearest in sorted(
            candidates[pivot].items(), key=lambda item: item[1]
        ):
            if nearest.dist > radius or label in visited:
                continue
            visited.add(label)
            if len(pivots_by_group[label]) < quotas[label]:
                pivots_by_group[label].append(pivot)
                return True
            for slot, matched_pivot in enumerate(pivots_by_group[label]):
                if augment(matched_pivot, visited):
                    pivots_by_group[label][slot] = pivot
                    return True
        return False

    if not all(augment(pivot, set()) for pivot in range(len(candidates))):
        return set()
    return {
        candidates[pivot][label].id
        for label, pivots in pivots_by_group.items()
        for pivot in pivots
    }
