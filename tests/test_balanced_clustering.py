"""Tests for group-balanced clustering and fair k-means, which minimizes the maximum group cost."""

import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from fairtally.functions.mixing import PointClass, BalanceConstraints, round_assignment
from fairtally.jobs import center_models
from fairtally.operators.balanced import BalanceConstraint, assign_balanced_clusters
from fairtally.sources.store import StateStore
from tests.brute_force import distance, group_by, farthest_first_traversal
from tests.support import (
    POINTS_SCHEMA,
    assert_rows_equal,
    frame,
    parametrize_report_cases,
    collect_sorted_rows,
)
from tests.test_clustering_reports import FEW, MANY, labelled

CENTERS_SCHEMA = "center_rank int, id bigint, features array<double>"


def make_mix_bounds(sizes, num_centers):
    share = Fraction(
        sum(size for cls, size in sizes.items() if cls.watched), sum(sizes.values())
    )
    return BalanceConstraints(num_centers, share * 4 / 5, share * 5 / 4)


def is_balanced(bounds, assignment, slack=0):
    protected_counts = np.sum(
        [np.multiply(counts, cls.watched) for cls, counts in assignment.items()], axis=0
    )
    sizes = np.sum(list(assignment.values()), axis=0)
    return all(
        (bounds.low * sizes - slack <= protected_counts)
        & (protected_counts <= bounds.high * sizes + slack)
    )


def count_reassignments(assignment):
    return sum(sum(counts) - counts[cls.nearest] for cls, counts in assignment.items())


def make_random_classes(rng, num_centers, num_classes, max_size):
    nearest_centers = [rng.randrange(num_centers) for _ in range(num_classes)]
    classes = (
        PointClass(rng.random() < 0.4, idx, rng.getrandbits(num_centers) | 1 << idx)
        for idx in nearest_centers
    )
    return {cls: rng.randint(1, max_size) for cls in classes}


def test_fractional_assignment_needs_no_more_moves_than_any_integer_assignment():
    rng, num_solved = random.Random(1), 0
    for _ in range(150):
        sizes = make_random_classes(rng, 3, 5, 2)
        bounds = make_mix_bounds(sizes, 3)
        class_allocations = [
            [
                counts
                for counts in product(
                    *(range(size * (cls.allowed >> idx & 1) + 1) for idx in range(3))
                )
                if sum(counts) == size
            ]
            for cls, size in sizes.items()
        ]
        integer_assignments = (
            dict(zip(sizes, choice)) for choice in product(*class_allocations)
        )
        min_moves = min(
            (
                count_reassignments(a)
                for a in integer_assignments
                if is_balanced(bounds, a)
            ),
            default=None,
        )
        assignment = bounds.divide(sizes, fewest_moves=True)
        assert min_moves is None or count_reassignments(assignment) <= min_moves
        assert assignment is None or is_balanced(bounds, assignment)
        num_solved += assignment is not None
    assert 50 < num_solved < 150


@pytest.mark.parametrize("largest", [3, 10**15])
def test_rounding_preserves_class_sizes_and_stays_within_one_point_of_bounds(largest):
    rng = random.Random(2)
    for _ in range(10):
        sizes = make_random_classes(rng, 7, 40, largest)
        bounds = make_mix_bounds(sizes, 7)
        quotas = round_assignment(bounds.divide(sizes, fewest_moves=True))
        assert {cls: sum(counts) for cls, counts in quotas.items()} == sizes
        nonzero_quotas = [
            (cls, idx, n)
            for cls, counts in quotas.items()
            for idx, n in enumerate(counts)
            if n
        ]
        assert all(n > 0 and cls.allowed >> idx & 1 for cls, idx, n in nonzero_quotas)
        assert is_balanced(
            bounds, {k: list(map(Fraction, counts)) for k, counts in quotas.items()}, 1
        )


def test_reassigns_points_within_smallest_feasible_radius(spark, either_plan):
    point_specs = [
        (0, "A", 20),
        (3, "A", 20),
        (4, "A", 2),
        (6, "B", 2),
        (7, "B", 20),
        (10, "B", 20),
    ]
    rows = [([float(x)], grp) for x, grp, count in point_specs for _ in range(count)]
    points_df = frame(spark, [(n, *row) for n, row in enumerate(rows)], POINTS_SCHEMA)
    centers_df = frame(spark, [(1, 0, [0.0]), (2, 83, [10.0])], CENTERS_SCHEMA)
    actual = collect_sorted_rows(assign_balanced_clusters(points_df, centers_df))
    assert {row[-1] for row in actual} == {7.0}
    for members in group_by(actual, lambda row: row[2]).values():
        protected_count = sum(row[1] == "B" for row in members)
        assert 0.4 * len(members) - 1 <= protected_count <= 0.625 * len(members) + 1
    assert (
        collect_sorted_rows(
            assign_balanced_clusters(points_df.repartition(5), centers_df)
        )
        == actual
    )


@pytest.mark.parametrize(
    ("places", "radius"), [([0.0], 5.0), ([0.0, 5.0], 5.0), ([5.0, 2.5], 2.5)]
)
def test_radius_when_each_group_is_at_a_single_location(spark, places, radius):
    points_df = frame(
        spark, [(n, [5.0 * (n % 2)], "AB"[n % 2]) for n in range(40)], POINTS_SCHEMA
    )
    centers_df = frame(
        spark, [(n + 1, n, [x]) for n, x in enumerate(places)], CENTERS_SCHEMA
    )
    assert (
        collect_sorted_rows(
            assign_balanced_clusters(points_df, centers_df).select("radius")
        )
        == [(radius,)] * 40
    )


def test_rejects_invalid_bounds_and_too_many_centers(spark):
    with pytest.raises(ValueError, match="bounds"):
        BalanceConstraint(low=Fraction(3, 2))
    with pytest.raises(ValueError, match="at most"):
        assign_balanced_clusters(
            frame(spark, [], POINTS_SCHEMA),
            frame(spark, [(1, 1, [0.0])] * 13, CENTERS_SCHEMA),
        )


@parametrize_report_cases(
    ["group_balanced_clustering"], centerless=["group_balanced_clustering"]
)
def test_clusters_are_balanced_with_near_minimal_radius(case, case_dir, outcome):
    points = {point.id: point for point in labelled(case_dir)}
    actual = collect_sorted_rows(outcome)
    centers = farthest_first_traversal(list(points.values()), FEW)
    assert outcome.columns == ["point_id", "grp", "center_point_id", "dist", "radius"]
    assert [row[:2] for row in actual] == sorted((p.id, p.grp) for p in points.values())
    if not centers:
        assert all(row[2:] == (None, None, None) for row in actual)
        return

    radius = max(row[3] for row in actual)
    assert all(
        row[3:] == (distance(points[row[0]], points[row[2]]), radius) for row in actual
    )
    share = Fraction(sum(row[1] == "B" for row in actual), len(actual))
    for center, members in group_by(actual, lambda row: row[2]).items():
        protected_count = sum(row[1] == "B" for row in members)
        target = share * len(members)
        assert (
            points[center] in centers
            and target * 4 / 5 - 1 <= protected_count <= target * 5 / 4 + 1
        )

    def classify_at_smaller_radius(point):
        in_range = [
            idx
            for idx, center in enumerate(centers)
            if 1.01 * distance(point, center) < radius
        ]
        return (
            PointClass(point.grp == "B", in_range[0], sum(1 << idx for idx in in_range))
            if in_range
            else None
        )

    sizes = {
        cls: len(members)
        for cls, members in group_by(
            points.values(), classify_at_smaller_radius
        ).items()
    }
    assert None in sizes or make_mix_bounds(sizes, len(centers)).divide(sizes) is None


def reference_fair_lloyd(points, centroids, num_iterations):
    """Run Fair-Lloyd with a ternary search for the group weight, computing costs from raw points."""
    groups = [np.array([p.features for p in points if p.grp == grp]) for grp in "AB"]

    def assign_clusters(features):
        return ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    def compute_centroids(weight):
        features = np.vstack(groups)
        cluster_ids = np.concatenate(assignments)
        sizes = list(map(len, groups))
        updated = centroids.copy()
        weights = np.repeat(np.divide([weight, 1 - weight], sizes), sizes)
        for idx in set(cluster_ids):
            updated[idx] += np.average(
                features[cluster_ids == idx] - updated[idx],
                0,
                weights[cluster_ids == idx],
            )
        return updated

    def compute_costs(candidates):
        return [
            ((group - candidates[ids]) ** 2).sum(axis=1).mean()
            for group, ids in zip(groups, assignments)
        ]

    for _ in range(num_iterations):
        assignments, low, high = [assign_clusters(group) for group in groups], 0, 1
        for _ in range(70):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            left_is_better = max(compute_costs(compute_centroids(left))) < max(
                compute_costs(compute_centroids(right))
            )
            low, high = (low, right) if left_is_better else (left, high)
        centroids = compute_centroids((low + high) / 2)
    assignments = [assign_clusters(group) for group in groups]
    return assign_clusters(np.array([p.features for p in points])) + 1, dict(
        zip("AB", compute_costs(centroids))
    )


@parametrize_report_cases(["fair_mean_clustering"], centerless=["fair_mean_clustering"])
def test_fair_means_match_reference_implementation(case, case_dir, outcome):
    points = sorted(labelled(case_dir), key=lambda point: point.id)
    assert outcome.columns == ["point_id", "grp", "center_rank", "group_cost"]
    if not (centers := farthest_first_traversal(points, MANY)):
        assert_rows_equal(
            outcome, [(point.id, point.grp, None, None) for point in points]
        )
        return
    ranks, costs = reference_fair_lloyd(
        points, np.array([c.features for c in centers]), 10
    )
    costs = {grp: pytest.approx(cost, rel=1e-5) for grp, cost in costs.items()}
    expected = [(p.id, p.grp, rank, costs.get(p.grp)) for p, rank in zip(points, ranks)]
    assert collect_sorted_rows(outcome) == expected


def test_centroid_weights_small_and_large_groups_equally(spark, tmp_path):
    rows = [*((n, [0.0], "A") for n in range(9)), (9, [4.0], "B"), (10, [90.0], None)]
    result_df = center_models.publish_fair_means(
        frame(spark, rows, POINTS_SCHEMA), tmp_path, {"A": 1}, 3
    )
    assert_rows_equal(result_df, [(n, grp, 1, grp and 4.0) for n, _, grp in rows])
    centroids_df = StateStore(spark, tmp_path).read(center_models.CENTROIDS)
    assert collect_sorted_rows(centroids_df) == [(1, [pytest.approx(2.0)])]
