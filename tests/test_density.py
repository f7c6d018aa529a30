import numpy as np
import pyarrow as pa
import pytest

from fairtally.functions.kernels import discs
from fairtally.operators.density import count_neighbours, assign_spatial_tiles
from fairtally.plans.limits import TASK_VALUES
from fairtally.plans.staging import snapshot
from tests.support import POINTS_SCHEMA, assert_rows_equal, frame, settings


def brute_force_neighbor_counts(coords, labels, radius):
    with np.errstate(over="ignore"):
        within_radius = np.sqrt(((coords[:, None] - coords) ** 2).sum(axis=2)) <= radius
    np.fill_diagonal(within_radius, False)
    counts = within_radius @ np.array(
        [[1, label == "A", label == "B"] for label in labels]
    )
    return [
        (i, label, *point_counts)
        for i, (label, point_counts) in enumerate(zip(labels, counts.tolist()))
    ]


@pytest.mark.parametrize("task_values", [64 * 150, 1 << 23])
def test_counts_match_brute_force_for_boundary_dense_and_extreme_points(
    spark, task_values
):
    rng = np.random.default_rng(1)
    boundary_grid = np.mgrid[-15:15, -15:15].reshape(2, -1).T / 10
    extremes = [[1e308, -1e308]] * 2 + [
        [-1e308, 0],
        [1e17, 0.2],
        [1e17, 0.7],
        [-0.0, 0],
        [50, 50],
    ]
    dense_cluster = rng.normal(2, 0.3, (900, 2))
    duplicates = [[2, 2]] * 300
    coords = np.vstack(
        [
            boundary_grid,
            extremes,
            dense_cluster,
            duplicates,
            rng.uniform(-9, 9, (500, 2)),
        ]
    )
    labels = rng.choice(["A", "A", "B", "a", None], len(coords)).tolist()
    points_df = frame(
        spark, zip(range(len(coords)), coords.tolist(), labels), POINTS_SCHEMA
    )
    with settings(spark, {TASK_VALUES.setting: task_values}):
        assert_rows_equal(
            count_neighbours(points_df, 0.5),
            brute_force_neighbor_counts(coords, labels, 0.5),
        )


def test_dense_tile_skips_most_distance_computations(monkeypatch):
    pair_counts = []
    original_distances = discs.distances

    def spy_distances(left, right):
        pair_counts.append(len(left[0]))
        return original_distances(left, right)

    monkeypatch.setattr(discs, "distances", spy_distances)
    x, y = np.random.default_rng(2).uniform(0, 4, (2, 20_000))
    all_true = np.ones(len(x), dtype=bool)
    flag_columns = dict.fromkeys(["tile", "asks", "counts"], all_true)
    tile = pa.record_batch({"x": x, "y": y, "n": all_true * 1, **flag_columns})
    (sums,) = discs.tile_sums(["tile"], ["n"], 1.0, [tile])
    assert sum(pair_counts) < sums["n"].to_numpy().sum() / 10


def test_dense_cluster_with_few_query_points_is_not_replicated(spark):
    points_df = snapshot(
        spark.range(3000).selectExpr("id", "2 + id / 1e5 AS x", "2D AS y")
    )
    with settings(spark, {TASK_VALUES.setting: 64 * 100}):
        tiled_df = assign_spatial_tiles(points_df, 1.0, asking="id < 5")
    assert tiled_df.selectExpr("count_if(counts)", "count_if(asks)").first() == (
        3000,
        5 * 30,
    )


def test_rejects_invalid_points_and_radii(spark):
    points_df = frame(spark, [(1, [1.0, 2.0, 3.0], "A")], POINTS_SCHEMA)
    with pytest.raises(ValueError, match="radius"):
        count_neighbours(points_df, 0)
    with pytest.raises(Exception, match="two finite coordinates"):
        count_neighbours(points_df, 1)
