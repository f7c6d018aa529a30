"""Select service sites from pickup locations.

Pickups are points with ``features = [lat, lon]``, treated as planar coordinates, and a ``day``.
Depots have a ``depot_id`` and ``features`` in the same format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fairtally.functions.kernels.farthest import Quotas
from fairtally.functions.sql import aggregate, double
from fairtally.functions.vectors import group_count_aggregates
from fairtally.operators.assignment import nearest_center, assign_nearest_by_key
from fairtally.operators.coverage import compute_radius_curve, with_radius_by_key
from fairtally.operators.frequency import filter_frequent
from fairtally.operators.traversal import traverse
from fairtally.plans.staging import cached, checkpoint


def select_daily_centers(pickups: DataFrame, quotas: Quotas) -> DataFrame:
    """Select centers independently for each day, adding its pickup count ``n`` and ``radius``."""
    return with_radius_by_key(pickups, traverse(pickups, quotas, ["day"]), "day")


def compute_center_drift(pickups: DataFrame, quotas: Quotas) -> DataFrame:
    """Compare how well each day's pickups are covered by that day's and the previous day's centers."""
    with cached(pickups) as pickups:
        centers = checkpoint(select_daily_centers(pickups, quotas))
        previous_centers = centers.selectExpr(
            "day + 1 AS day", "center_rank", "features", "radius"
        )
        drift = aggregate(
            assign_nearest_by_key(pickups, previous_centers, "day", keep=[]),
            ["day"],
            carried_radius="max(dist)",
            n_outside="count_if(dist > radius)",
        )
        daily_stats = centers.filter("center_rank = 1").selectExpr(
            "day", "n", "radius AS own_radius"
        )
        return checkpoint(daily_stats.join(drift, "day"))


def extend_depots(pickups: DataFrame, depots: DataFrame, quotas: Quotas) -> DataFrame:
    """Select new sites by continuing a traversal from the depots, adding the radius after each.

    Existing depots do not count against the quotas.
    """
    assigned = nearest_center(pickups, depots, ["id", "features", "grp"], "depot_id")
    with cached(
        assigned.selectExpr("id", "features", "grp", "dist AS head_start")
    ) as points:
        return checkpoint(compute_radius_curve(points, traverse(points, quotas)))


def find_hotspots(
    pickups: DataFrame, depots: DataFrame, cells_per_degree: int, share: float
) -> DataFrame:
    """Find the grid cells with at least ``share`` of the pickups, and the depot nearest to each."""
    scale = double(cells_per_degree)
    pickup_cells = pickups.filter(
        "abs(features[0]) <= 90 AND abs(features[1]) <= 180"
    ).selectExpr(
        f"floor(features[0] * {scale}) AS cell_lat",
        f"floor(features[1] * {scale}) AS cell_lon",
        "grp",
    )
    hotspots = filter_frequent(
        aggregate(pickup_cells, ["cell_lat", "cell_lon"], **group_count_aggregates()),
        "n",
        share,
    )
    centroids = hotspots.selectExpr(
        "*",
        f"cell_lat * {360 * cells_per_degree + 1} + cell_lon AS id",
        f"array((cell_lat + 0.5D) / {scale}, (cell_lon + 0.5D) / {scale}) AS features",
    )
    return nearest_center(centroids, depots, hotspots.columns, "depot_id")
