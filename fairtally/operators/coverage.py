"""Coverage metrics for centers: the k-center radius and related distance statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fairtally.functions.kernels.batches import coordinates
from fairtally.functions.kernels.nearest import prefix_covering_radii
from fairtally.functions.sql import aggregate, double
from fairtally.functions.vectors import group_count_aggregates
from fairtally.operators.assignment import (
    collect_centers_if_small,
    nearest_center,
    assign_nearest_per_set,
    assign_nearest_by_key,
    worst_served,
)
from fairtally.plans.staging import checkpoint

# The rank error of a quantile is at most 1 / _QUANTILE_ACCURACY of the point count.
_QUANTILE_ACCURACY = 10_000


def compute_covering_radius(
    points: DataFrame,
    centers: DataFrame,
    set_keys: Sequence[str] = (),
    tie_break: str = "center_rank",
) -> DataFrame:
    """Return each center set's ``radius`` and ``farthest_id``, breaking ties by smallest id.

    The radius is the largest distance from any point, of any label, to its nearest center.
    """
    farthest = worst_served(
        points, centers.select(*set_keys, tie_break, "features"), set_keys, tie_break
    )
    return aggregate(
        farthest,
        set_keys,
        radius="max(dist)",
        farthest_id="min_by(id, struct(-dist, id))",
    )


def with_radius(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the covering radius of a single center set to each of its rows."""
    centers = checkpoint(centers)
    return centers.withColumn(
        "radius", compute_covering_radius(points, centers).select("radius").scalar()
    )


def with_radius_by_key(points: DataFrame, centers: DataFrame, key: str) -> DataFrame:
    """Add the point count ``n`` and covering ``radius`` for each center's key."""
    centers = checkpoint(centers)
    assigned = assign_nearest_by_key(
        points, centers.select(key, "center_rank", "features"), key, keep=[]
    )
    return centers.join(
        aggregate(assigned, [key], n="count(*)", radius="max(dist)"), key
    )


def compute_radius_curve(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the covering ``radius`` of each prefix of a traversal to the prefix's last center.

    All radii are computed in one scan, unless the centers are too large to broadcast at once. An
    optional ``head_start`` column is treated as each point's distance to an existing center.
    """
    centers = checkpoint(centers)
    local_centers = collect_centers_if_small(centers.select("center_rank", "features"))
    if local_centers is None:
        return _compute_radius_curve_in_halves(points, centers)
    if not local_centers.num_rows:
        return centers.selectExpr("*", "double(NULL) AS radius")
    local_centers = local_centers.sort_by("center_rank")
    ranks = local_centers["center_rank"].to_numpy()
    matrix = coordinates(local_centers)

    def compute_batch_radii(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"center_rank": ranks, "dist": prefix_covering_radii(batch, matrix)}
            )

    projected = points.select(
        *(name for name in points.columns if name in ("features", "head_start"))
    )
    batch_radii = projected.mapInArrow(
        compute_batch_radii, "center_rank int, dist double"
    )
    return centers.join(
        aggregate(batch_radii, ["center_rank"], radius="max(dist)"), "center_rank"
    )


def _compute_radius_curve_in_halves(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Recurse on each half of the centers, passing first-half distances on as ``head_start``."""
    ((min_rank, max_rank),) = centers.selectExpr(
        "min(center_rank)", "max(center_rank)"
    ).collect()
    in_first_half = col("center_rank") <= (min_rank + max_rank) // 2
    first_half = centers.filter(in_first_half)
    if "head_start" not in points.columns:
        points = points.selectExpr("*", "double(NULL) AS head_start")
    assigned = nearest_center(
        points, first_half.select("center_rank", "features"), points.columns
    )
    assigned = assigned.selectExpr(
        "id", "features", "least(head_start, dist) AS head_start"
    )
    if min_rank == max_rank:
        return first_half.withColumn(
            "radius", assigned.selectExpr("max(head_start)").scalar()
        )
    second_half_curve = compute_radius_curve(
        checkpoint(assigned), centers.filter(~in_first_half)
    )
    return compute_radius_curve(points, first_half).unionByName(second_half_curve)


def assign_clusters(
    points: DataFrame, centers: DataFrame, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Return each point's nearest center as ``center_rank``, ``center_point_id`` and ``dist``."""
    renamed_centers = centers.selectExpr(
        "center_rank", "id AS center_point_id", "features"
    )
    return nearest_center(points, renamed_centers, keep)


def summarize_cluster_balance(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the size, group counts, radius and mean distance of each center's cluster."""
    centers = checkpoint(centers)
    count_aggs = group_count_aggregates()
    members = assign_clusters(points, centers, keep=["grp"])
    stats = aggregate(
        members,
        ["center_rank"],
        **count_aggs,
        radius="max(dist)",
        mean_dist="avg(dist)",
    )
    summary = centers.select("center_rank", "id", "grp").join(
        stats, "center_rank", "left"
    )
    return summary.fillna(0, list(count_aggs))


def find_farthest_points(
    points: DataFrame, centers: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` points farthest from their nearest center.

    ``far_rank`` starts at 1, and ties are broken by id.
    """
    members = assign_clusters(points, centers, keep=["id", "grp"])
    farthest = members.orderBy(["dist", "id"], ascending=[False, True]).limit(count)
    sorted_sql = "sort_array(collect_list(struct(-dist AS nearness, id, grp, center_point_id, dist)))"
    return farthest.selectExpr(
        f"posexplode({sorted_sql}) AS (place, point)"
    ).selectExpr(
        "place + 1 AS far_rank",
        "point.id",
        "point.grp",
        "point.center_point_id",
        "point.dist",
    )


def compute_plan_radii(
    points: DataFrame, proposals: DataFrame, is_valid_sql: str
) -> DataFrame:
    """Compute each proposed plan's radius, using only the centers that match ``is_valid_sql``."""
    center_counts = aggregate(
        proposals, ["plan_id"], n_centers=f"count_if({is_valid_sql})"
    )
    radii = compute_covering_radius(
        points, proposals.filter(is_valid_sql), ["plan_id"], "center_id"
    )
    return center_counts.join(radii, "plan_id", "left")


def group_coverage(
    points: DataFrame, centers: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Compute coverage per plan and label, using all centers and using same-label centers only."""

    def compute_label_coverage(label: str) -> DataFrame:
        has_label = col("grp") == label
        center_sets = [
            subset.selectExpr("plan_id", f"{is_own} AS is_own", "center_id", "features")
            for subset, is_own in ((centers, False), (centers.filter(has_label), True))
        ]
        assigned = assign_nearest_per_set(
            points.filter(has_label),
            DataFrame.union(*center_sets),
            ["plan_id", "is_own"],
            [],
            "center_id",
        )
        return aggregate(
            assigned,
            ["plan_id"],
            n_points="count_if(NOT is_own)",
            radius_any="max(dist) FILTER (WHERE NOT is_own)",
            mean_any="avg(dist) FILTER (WHERE NOT is_own)",
            radius_own="max(dist) FILTER (WHERE is_own)",
        ).withColumn("grp", lit(label))

    coverage = reduce(DataFrame.union, map(compute_label_coverage, labels))
    center_counts = aggregate(centers, ["plan_id", "grp"], n_centers="count(*)")
    return coverage.join(center_counts, ["plan_id", "grp"], "left").selectExpr(
        "plan_id",
        "grp",
        "n_points",
        "coalesce(n_centers, 0) AS n_centers",
        "radius_any",
        "mean_any",
        "radius_own",
    )


def coverage_quantiles(
    points: DataFrame, centers: DataFrame, permilles: Sequence[int]
) -> DataFrame:
    """Estimate each plan's nearest-center distance quantiles using mergeable summaries."""
    plans = centers.select("plan_id", "center_id", "features")
    assigned = assign_nearest_per_set(points, plans, ["plan_id"], [], "center_id")
    fractions_sql = ", ".join(double(permille / 1000) for permille in permilles)
    summary = aggregate(
        assigned,
        ["plan_id"],
        n="count(*)",
        dists=f"percentile_approx(dist, array({fractions_sql}), {_QUANTILE_ACCURACY})",
    )
    permilles_sql = (
        f"posexplode(array({', '.join(map(str, permilles))})) AS (place, permille)"
    )
    return summary.selectExpr("*", permilles_sql).selectExpr(
        "plan_id", "permille", "n", "dists[place] AS dist"
    )
