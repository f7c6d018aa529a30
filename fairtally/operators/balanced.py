"""Assign points to fixed centers so that each cluster reflects the overall group proportions."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, lit, posexplode, when

from fairtally.functions.hashing import DEFAULT_SEED, seeded_hash
from fairtally.functions.kernels.centroids import all_distances
from fairtally.functions.mixing import PointClass, BalanceConstraints, round_assignment
from fairtally.functions.sql import create_parameter_df
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import Snapshot, snapshot
from fairtally.plans.timelines import Timelines

# k centers produce up to k * 2**k point classes, whose sizes are collected to the driver.
MAX_CENTERS = 12

# Number of candidate radii evaluated in each pass over the points.
_RADII_PER_PASS = 16


@dataclass(frozen=True)
class BalanceConstraint:
    """Bound each cluster's share of ``group`` to ``low`` to ``high`` times its overall share.

    The radius may exceed the minimum feasible radius by the relative ``tolerance``.
    """

    group: str = "B"
    low: Fraction = Fraction(4, 5)
    high: Fraction = Fraction(5, 4)
    tolerance: float = 0.01

    def __post_init__(self):
        if not 0 <= self.low <= 1 <= self.high or not self.tolerance >= 1e-9:
            raise ValueError(
                "the bounds must be 0 <= low <= 1 <= high, and tolerance >= 1e-9"
            )


def assign_balanced_clusters(
    points: DataFrame,
    centers: DataFrame,
    balance: BalanceConstraint | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(id, grp, center_point_id, dist, radius)``; without centers the last three are null.

    Every cluster satisfies the bounds to within one point. The radius is within the tolerance of
    the optimal fractional assignment, and the number of points moved from their nearest center is
    approximately minimal for that radius. Within a class, the points to move are selected by a
    seeded hash of ``id``, which must be unique.

    Distances are computed once. A few passes then count the point classes for several radii each.
    The feasible radius and the assignment quotas are derived from those counts alone.
    """
    balance = balance or BalanceConstraint()
    center_rows = (
        centers.orderBy("center_rank").select("id", "features").take(MAX_CENTERS + 1)
    )
    if len(center_rows) > MAX_CENTERS:
        raise ValueError(
            f"clusters can be balanced among {MAX_CENTERS} centers at most"
        )
    if not center_rows:
        null_columns = (f"double(NULL) AS {name}" for name in ("dist", "radius"))
        return points.selectExpr(
            "id", "grp", "bigint(NULL) AS center_point_id", *null_columns
        )

    distances = _compute_center_distances(
        points, np.array([center.features for center in center_rows]), balance.group
    )
    share = Fraction(distances.metrics["n_watched"], max(1, distances.rows))
    bounds = BalanceConstraints(
        len(center_rows), Fraction(balance.low) * share, Fraction(balance.high) * share
    )
    radius, class_sizes = _find_min_feasible_radius(
        distances, bounds, balance.tolerance
    )
    quotas = round_assignment(bounds.divide(class_sizes, fewest_moves=True))

    classified = distances.frame.withColumn(
        "allowed", _reachable_centers_mask(lit(radius), len(center_rows))
    )
    center_ids = array(*(lit(center.id).cast("long") for center in center_rows))
    assigned = _assign_centers_by_quota(classified, quotas, seed).select(
        "id",
        "grp",
        get(center_ids, "center").alias("center_point_id"),
        expr("dists[center] AS dist"),
    )
    assigned = snapshot(assigned, radius="max(dist)")
    return assigned.frame.withColumn(
        "radius", lit(assigned.metrics["radius"]).cast("double")
    )


def _compute_center_distances(
    points: DataFrame, centers: np.ndarray, group: str
) -> Snapshot:
    schema = points.selectExpr(
        "id", "grp", "CAST(NULL AS ARRAY<DOUBLE>) AS dists"
    ).schema
    projected = points.select("id", "grp", "features")
    distances = projected.mapInArrow(partial(all_distances, centers), schema)
    class_columns = {
        "watched": col("grp").eqNullSafe(group),
        "nearest": expr("int(array_position(dists, array_min(dists)) - 1)"),
    }
    return snapshot(
        distances.withColumns(class_columns),
        n_watched="count_if(watched)",
        covering="coalesce(max(array_min(dists)), 0)",
        shortest="min(array_min(array_remove(array_remove(dists, 0D), double('inf'))))",
        longest="max(array_max(array_remove(dists, double('inf'))))",
    )


def _reachable_centers_mask(radius: Column, num_centers: int) -> Column:
    return sum(
        when(col("dists")[i] <= radius, 1 << i).otherwise(0) for i in range(num_centers)
    )


def _find_min_feasible_radius(
    distances: Snapshot, bounds: BalanceConstraints, tolerance: float
) -> tuple[float, dict[PointClass, int]]:
    """Return the minimum feasible radius, within ``tolerance``, and the class sizes for it."""
    covering_radius, min_dist, max_dist = map(
        distances.metrics.get, ("covering", "shortest", "longest")
    )
    has_range = min_dist is not None and covering_radius < math.inf
    candidates = (
        _get_candidate_radii(max(covering_radius, min_dist), max_dist)
        if has_range
        else []
    )
    radii = sorted({covering_radius, *candidates, math.inf})
    while True:
        class_sizes = _count_class_sizes(distances.frame, radii, bounds.centers)
        index = bisect_left(
            class_sizes, True, key=lambda sizes: bounds.divide(sizes) is not None
        )
        # No distance lies between 0 and the next radius, or beyond the last finite radius.
        is_exact = index == 0 or radii[index - 1] == 0 or radii[index] == math.inf
        if is_exact or radii[index] <= (1 + tolerance) * radii[index - 1]:
            return radii[index], class_sizes[index]
        radii = _get_candidate_radii(radii[index - 1], radii[index])


def _get_candidate_radii(low: float, high: float) -> list[float]:
    return np.geomspace(low, high, _RADII_PER_PASS).clip(low, high).tolist()


def _count_class_sizes(
    distances: DataFrame, radii: Sequence[float], num_centers: int
) -> list[dict[PointClass, int]]:
    exploded = distances.select(
        "*", posexplode(lit(list(radii))).alias("place", "radius")
    )
    classified = exploded.withColumn(
        "allowed", _reachable_centers_mask(col("radius"), num_centers)
    )
    class_sizes: list[dict[PointClass, int]] = [{} for _ in radii]
    for radius_index, *class_key, size in (
        classified.groupBy("place", *PointClass._fields).count().collect()
    ):
        class_sizes[radius_index][PointClass(*class_key)] = size
    return class_sizes


def _assign_centers_by_quota(
    classified: DataFrame, quotas: dict[PointClass, list[int]], seed: int
) -> DataFrame:
    """Add each point's ``center``. Only classes split across several centers need ranking."""
    quota_df = create_parameter_df(
        classified.sparkSession,
        "watched boolean, nearest int, allowed int, divided boolean, ends array<bigint>",
        **{
            name: [getattr(point_class, name) for point_class in quotas]
            for name in PointClass._fields
        },
        divided=[max(counts) < sum(counts) for counts in quotas.values()],
        ends=[list(accumulate(counts)) for counts in quotas.values()],
    )
    with_quotas = lookup_join(classified, snapshot(quota_df), PointClass._fields)
    split_points = with_quotas.filter("divided").selectExpr(
        "*", f"{seeded_hash(seed, 'id')} AS draw"
    )
    ranked = (
        Timelines.of(split_points, PointClass._fields, "draw")
        .before(["id"], place=("sum", "1"))
        .rows
    )
    unsplit_points = with_quotas.filter("NOT divided").selectExpr("*", "0L AS place")
    combined = unsplit_points.unionByName(ranked.drop("draw"))
    return combined.selectExpr("*", "size(filter(ends, end -> end <= place)) AS center")
