"""Tests for dense area detection against a brute-force DBSCAN reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from fairtally.functions.kernels import areas, discs
from fairtally.operators.areas import profile_areas, find_dense_areas
from fairtally.plans.limits import BROADCAST_BYTES, SORT_ROWS, TASK_VALUES
from tests.support import (
    POINTS_SCHEMA,
    assert_rows_equal,
    frame,
    collect_sorted_rows,
    settings,
)

SPLIT_PLAN_CONF = {
    TASK_VALUES.setting: 64 * 100,
    SORT_ROWS.setting: 40,
    BROADCAST_BYTES.setting: 20_000,
}


def brute_force_dbscan(coords, radius, min_points):
    with np.errstate(over="ignore"):
        adjacency = np.sqrt(((coords[:, None] - coords) ** 2).sum(axis=2)) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    area_ids = np.full(len(coords), -1)
    for seed in np.flatnonzero(is_core):
        frontier = [seed] if area_ids[seed] < 0 else []
        while len(frontier):
            reached = adjacency[frontier].any(axis=0) & (area_ids < 0)
            area_ids[reached] = seed
            frontier = np.flatnonzero(reached & is_core)
    return [
        (
            (n, "noise", None)
            if area_id < 0
            else (n, "core" if is_core[n] else "border", area_id)
        )
        for n, area_id in enumerate(area_ids.tolist())
    ]


def make_points_df(spark, coords, labels="A"):
    rows = [(n, list(point), labels[n % len(labels)]) for n, point in enumerate(coords)]
    return frame(spark, rows, POINTS_SCHEMA)


@pytest.mark.parametrize(
    ("min_points", "limits"), [(1, {}), (3, SPLIT_PLAN_CONF), (6, {})]
)
def test_areas_match_brute_force_dbscan_on_edge_case_geometries(
    spark, min_points, limits
):
    rng = np.random.default_rng(1)
    theta = np.sqrt(np.linspace(4, 300, 500))
    spiral = np.column_stack([40 + theta * np.cos(theta), theta * np.sin(theta)])
    boundary_grid = np.mgrid[-60:-40, 0:3].reshape(2, -1).T / 2
    extremes = [[1e308, -1e308]] * 3 + [
        [-1e308, 0],
        [1e17, 0.25],
        [1e17, 0.75],
        [1e17, 1.25],
        [-0.0, 0],
    ]
    dense_blob = rng.normal(2, 0.3, (600, 2))
    duplicates = [[-20, 20]] * 300
    coords = np.vstack(
        [
            spiral,
            boundary_grid,
            extremes,
            dense_blob,
            duplicates,
            rng.uniform(-7, 7, (900, 2)),
        ]
    )
    rng.shuffle(coords)
    with settings(spark, limits):
        areas_df = find_dense_areas(
            make_points_df(spark, coords.tolist()), 0.5, min_points
        )
    assert_rows_equal(
        areas_df.select("id", "role", "area_id"),
        brute_force_dbscan(coords, 0.5, min_points),
    )


def test_border_point_joins_lowest_area_id_without_merging_areas(spark):
    x_coords = [5.0, 5.25, 5.5, 5.75, 4.0, 3.0, 2.75, 2.5, 2.25, 9.0]
    areas_df = find_dense_areas(
        make_points_df(spark, [(x, 0.0) for x in x_coords], "AB"), 1, min_points=4
    )
    assert collect_sorted_rows(
        areas_df.filter("role != 'core'").select("id", "role", "area_id")
    ) == [
        (4, "border", 0),
        (9, "noise", None),
    ]
    assert collect_sorted_rows(profile_areas(areas_df).drop("min_y", "max_y")) == [
        (None, 1, 0, 1, 0, 9.0, 9.0),
        (0, 5, 3, 2, 4, 4.0, 5.75),
        (5, 4, 2, 2, 4, 2.25, 3.0),
    ]


def find_single_tile_leaders(coords, radius):
    x, y = coords.T
    tile = pa.record_batch(
        {"x": x, "y": y, "id": np.arange(len(x)), "tile": np.zeros(len(x))}
    )
    (leaders_batch,) = areas.tile_leaders(["tile"], radius, [tile])
    return leaders_batch["leader"].to_pylist()


@examples(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(st.tuples(*[st.integers(-20, 20)] * 2), min_size=1, max_size=60))
def test_tile_connects_neighbors_in_any_direction(grid_coords):
    coords = np.array(grid_coords) / 10
    assert find_single_tile_leaders(coords, 0.5) == [
        area_id for *_, area_id in brute_force_dbscan(coords, 0.5, 1)
    ]


def test_dense_tile_computes_fewer_distances_than_points(monkeypatch):
    pair_counts = []
    original_distances = discs.distances

    def spy_distances(left, right):
        pair_counts.append(len(left[0]))
        return original_distances(left, right)

    monkeypatch.setattr(discs, "distances", spy_distances)
    coords = np.random.default_rng(2).uniform(0, 4, (100_000, 2))
    assert set(find_single_tile_leaders(coords, 1.0)) == {0}
    assert sum(pair_counts) < len(coords)


def test_handles_empty_input_and_rejects_invalid_min_points(spark):
    assert collect_sorted_rows(find_dense_areas(make_points_df(spark, []), 1, 2)) == []
    with pytest.raises(ValueError, match="min_points"):
        find_dense_areas(make_points_df(spark, []), 1, 0)
