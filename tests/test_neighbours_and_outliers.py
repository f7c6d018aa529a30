import random

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import arrow_udf

from fairtally.operators import outliers
from fairtally.operators.neighbours import nearest_other_group
from fairtally.operators.outliers import select_robust_centers
from tests.brute_force import Point, nearest
from tests.support import POINTS_SCHEMA, assert_rows_equal, frame, collect_sorted_rows


@pytest.mark.parametrize("labels", ["AAB", "A" * 300 + "B"])
def test_finds_nearest_neighbours_across_many_regions_with_ties(spark, labels):
    rng = random.Random(3)
    vectors = [
        [rng.randrange(12) * rng.choice([1.0, 1.0, -40.0]) for _ in "xyz"]
        for _ in range(900)
    ]
    points = [
        Point(n, vector, labels[n % len(labels)]) for n, vector in enumerate(vectors)
    ]
    points += [Point(900, [1e308] * 3, "A"), Point(901, [-1e308] * 3, "B")]
    expected = []
    for point in points:
        candidates = [other for other in points if other.grp != point.grp]
        dist, index = nearest(point, candidates)
        expected.append((point.id, point.grp, candidates[index].id, dist))
    actual = nearest_other_group(
        frame(spark, points, POINTS_SCHEMA), ("A", "B"), region_places=32
    )
    assert_rows_equal(actual, expected)


def test_outliers_are_not_centers_and_cutoff_ties_break_by_id(spark, either_plan):
    coordinates = [0.0, 10.0, 10.0, 500.0, -10.0, 4.0, *[1.0] * 30]
    points_df = frame(
        spark, [(n, [x], "A") for n, x in enumerate(coordinates)], POINTS_SCHEMA
    )
    result = select_robust_centers(points_df, {"A": 2}, outliers=2)
    assert collect_sorted_rows(result.centers.select("center_rank", "id")) == [
        (1, 0),
        (2, 2),
    ]
    assert (result.radius, result.farthest_id) == (4.0, 5)


def test_selecting_a_center_does_not_recompute_all_distances(spark, monkeypatch):
    distance_count = spark.sparkContext.accumulator(0)
    original_distance_to = outliers.distance_to

    @arrow_udf("double")
    def count_distances(dist: pa.Array) -> pa.Array:
        distance_count.add(len(dist))
        return dist

    spark.udf.register("counted", count_distances)
    monkeypatch.setattr(
        outliers, "distance_to", lambda *args: f"counted({original_distance_to(*args)})"
    )
    points_df = spark.range(2000).selectExpr(
        "id", "array(double(id)) AS features", "'A' AS grp"
    )
    result = select_robust_centers(points_df, {"A": 2}, outliers=20)
    assert collect_sorted_rows(result.centers.select("center_rank", "id")) == [
        (1, 0),
        (2, 1979),
    ]
    # Expect distances from every point to one center, then to two centers, plus a small overhead.
    assert distance_count.value < 3.5 * 2000


def test_finds_distant_candidate_despite_null_labels_and_duplicate_ids(spark):
    unlabelled = [(n, [float(n)], None) for n in range(10, 300)]
    labelled = [
        (0, [0.0], "A"),
        (5, [5.0], "A"),
        (290, [2.0], "A"),
        (400, [400.0], "A"),
    ]
    result = select_robust_centers(
        frame(spark, unlabelled + labelled, POINTS_SCHEMA), {"A": 2}, 1
    )
    assert collect_sorted_rows(result.centers.select("center_rank", "id")) == [
        (1, 0),
        (2, 5),
    ]
    assert (result.radius, result.farthest_id) == (294.0, 299)


@pytest.mark.parametrize("dimension", [3, 40])
def test_running_minimum_distance_is_exact_over_many_centers(spark, dimension):
    rng, quotas = random.Random(6), {"A": 13, "B": 5}
    vectors = [[rng.uniform(-9, 9) for _ in range(dimension)] for _ in range(50)] * 2
    points = [Point(n, vector, rng.choice("AABC")) for n, vector in enumerate(vectors)]
    result = select_robust_centers(
        frame(spark, points, POINTS_SCHEMA), quotas, outliers=7
    )

    centers, inliers = [], points
    while candidates := [p for p in inliers if quotas.get(p.grp) and p not in centers]:
        centers.append(candidates[0])
        quotas[candidates[0].grp] -= 1
        inliers = sorted(points, key=lambda p: (-nearest(p, centers)[0], p.id))[7:]
    expected = [(rank, center.id) for rank, center in enumerate(centers, 1)]
    assert (
        len(expected) == 18
        and collect_sorted_rows(result.centers.select("center_rank", "id")) == expected
    )
    assert (result.radius, result.farthest_id) == (
        nearest(inliers[0], centers)[0],
        inliers[0].id,
    )


@pytest.mark.parametrize("features", [[1.0, 2.0], [float("nan")], None])
def test_rejects_invalid_points(spark, features):
    points_df = frame(spark, [(0, [0.0], "A"), (1, features, "A")], POINTS_SCHEMA)
    with pytest.raises(SparkRuntimeException, match="finite coordinates"):
        select_robust_centers(points_df, {"A": 2}, outliers=0)
