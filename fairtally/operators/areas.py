"""Density-based clustering of 2D points with exact DBSCAN (Ester, Kriegel, Sander and Xu, 1996).

Center-based clustering produces round clusters and must assign every outlier. DBSCAN finds dense
areas of any shape, which identifies the districts to serve and the points outside all of them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from fairtally.functions.kernels.areas import SIDE, tile_borders, tile_leaders
from fairtally.functions.sql import aggregate, double
from fairtally.functions.vectors import group_count_aggregates
from fairtally.operators.density import (
    LOCATION_KEY,
    TILE_KEY,
    prepare_planar_points,
    sum_within_radius,
    assign_spatial_tiles,
)
from fairtally.plans.graph import connected_components
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import Snapshot, checkpoint, snapshot


def find_dense_areas(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Cluster points with DBSCAN and return ``(id, grp, x, y, role, area_id)`` for each one.

    A point is ``core`` if at least ``min_points`` points, itself included, lie within ``radius``
    (inclusive). Core points within ``radius`` of each other share an area, identified by its
    smallest core point id. Any other point within ``radius`` of a core point is ``border`` and
    takes the smallest such ``area_id``. The rest are ``noise``, with a null ``area_id``. A point
    without two finite coordinates raises an error.

    Point pairs are never materialized. Points are deduplicated by location and clustered within
    each tile; only local clusters that share a location across tiles enter the graph contraction.
    """
    if min_points < 1:
        raise ValueError(f"min_points must be at least 1, not {min_points}")
    planar_df = prepare_planar_points(points, radius)
    locations = snapshot(aggregate(planar_df, LOCATION_KEY, id="min(id)", n="count(*)"))
    counts_df = checkpoint(_add_neighbour_counts(locations, radius, min_points))

    core_locations = snapshot(
        counts_df.filter(f"around >= {min_points}").select(*LOCATION_KEY, "id")
    )
    border_candidates_df = counts_df.filter(
        f"around < {min_points} AND around > n"
    ).select(*LOCATION_KEY)
    candidates = snapshot(
        _connect_core_points(core_locations, radius).unionByName(
            border_candidates_df, allowMissingColumns=True
        )
    )
    core_df = candidates.frame.filter("area_id IS NOT NULL").selectExpr(
        "*", "'core' AS role"
    )
    members_df = core_df.unionByName(
        _assign_border_points(candidates, radius).selectExpr("*", "'border' AS role")
    )
    return lookup_join(
        planar_df, snapshot(members_df), LOCATION_KEY, "left"
    ).selectExpr(*planar_df.columns, "coalesce(role, 'noise') AS role", "area_id")


def profile_areas(assignments_df: DataFrame) -> DataFrame:
    """Return size, group counts and bounding box per :func:`find_dense_areas` area and for noise."""
    bbox_aggs = {
        f"{agg}_{axis}": f"{agg}({axis})"
        for axis in LOCATION_KEY
        for agg in ("min", "max")
    }
    return aggregate(
        assignments_df,
        ["area_id"],
        **group_count_aggregates(),
        n_core="count_if(role = 'core')",
        **bbox_aggs,
    )


def _add_neighbour_counts(
    locations: Snapshot, radius: float, min_points: int
) -> DataFrame:
    """Add each location's neighbour count as ``around``, guaranteed exact only below ``min_points``.

    All points in a small grid cell are neighbours, so cells with at least ``min_points`` points
    skip the radius search.
    """
    cell_size = double(SIDE * radius)
    cell_key = ["square_x", "square_y"]
    grid_df = locations.frame.selectExpr(
        "*", *(f"floor({axis} / {cell_size}) AS square_{axis}" for axis in LOCATION_KEY)
    )
    # At large coordinates, floating-point rounding can put distant locations in the same cell.
    fits_in_cell = f"greatest(max(x) - min(x), max(y) - min(y)) <= {cell_size}"
    dense_cells_df = aggregate(
        grid_df, cell_key, is_full=f"sum(n) >= {min_points} AND {fits_in_cell}"
    ).filter("is_full")
    flagged = snapshot(
        lookup_join(grid_df, snapshot(dense_cells_df), cell_key, "left").drop(*cell_key)
    )
    counts_df = sum_within_radius(
        flagged, ["n"], radius, "is_full IS NULL"
    ).withColumnRenamed("n", "around")
    exact_df = flagged.frame.filter("is_full IS NULL").join(
        counts_df.hint("merge"), LOCATION_KEY
    )
    capped_df = flagged.frame.filter("is_full").selectExpr(
        "*", f"{min_points}L AS around"
    )
    return exact_df.unionByName(capped_df)


def _connect_core_points(core_locations: Snapshot, radius: float) -> DataFrame:
    """Return each core location's ``area_id`` by merging the local clusters of the few tiles it is in."""
    tiled_df = (
        assign_spatial_tiles(core_locations, radius)
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
    )
    leaders_df = tiled_df.mapInArrow(
        partial(tile_leaders, TILE_KEY, radius), "x double, y double, leader bigint"
    )
    leaders_df = checkpoint(
        aggregate(
            leaders_df, LOCATION_KEY, node="min(leader)", leaders="collect_set(leader)"
        )
    )
    components = snapshot(
        connected_components(leaders_df.selectExpr("node", "explode(leaders) AS other"))
    )
    labelled_df = lookup_join(leaders_df.drop("leaders"), components, ["node"], "left")
    return labelled_df.selectExpr(*LOCATION_KEY, "coalesce(component, node) AS area_id")


def _assign_border_points(locations: Snapshot, radius: float) -> DataFrame:
    tiled_df = assign_spatial_tiles(
        locations, radius, asking="area_id IS NULL", counting="area_id IS NOT NULL"
    )
    tiled_df = tiled_df.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "area_id"
    )
    border_df = tiled_df.mapInArrow(
        partial(tile_borders, TILE_KEY, radius), locations.frame.schema
    )
    return aggregate(border_df, LOCATION_KEY, area_id="min(area_id)")
