"""Compare each clustering report with a brute-force reference implementation."""

from collections import Counter
from datetime import timedelta
from math import ceil, inf, sqrt

from fairtally.operators.coresets import shard_points
from fairtally.sources import tables
from tests.brute_force import (
    Point,
    build_coreset,
    distance,
    group_by,
    is_valid_point,
    nearest,
    parse_point,
    radius,
    farthest_first_traversal,
    select_two_stage_centers,
)
from tests.support import assert_rows_equal, parametrize_report_cases, read_table_rows

FEW = {"A": 4, "B": 3}
MANY = {"A": 24, "B": 8}
SITES = {"A": 8, "B": 4}
EXPECTED = {}


def expects(function):
    EXPECTED[function.__name__] = function
    return function


def labelled(data_dir):
    rows = read_table_rows(data_dir, "labelled_points")
    valid_rows = [row for row in rows if is_valid_point(row["features"], 8)]
    return [
        Point(r["point_id"], r["features"], r["grp"], r["batch_id"]) for r in valid_rows
    ]


def read_valid_pickups(data_dir):
    rows = {
        row["pickup_id"]: row for row in read_table_rows(data_dir, "pickups")
    }.values()
    points = [
        Point(r["pickup_id"], [r["lat"], r["lon"]], r["grp"], r["picked_at"])
        for r in rows
    ]
    return [point for point in points if is_valid_point(point.features, 2)]


def read_pickups_by_day(data_dir):
    return group_by(
        [p for p in read_valid_pickups(data_dir) if p.tag], lambda p: p.tag.date()
    )


def read_parsed_points(data_dir, table):
    rows = [(row, parse_point(row["line"])) for row in read_table_rows(data_dir, table)]
    return [
        Point(row["line_id"], *parsed, row["file_name"])
        for row, parsed in rows
        if parsed
    ]


def to_ranked_rows(centers):
    return [(rank, center.id, center.grp) for rank, center in enumerate(centers, 1)]


def count_by_group(points):
    return (
        len(points),
        sum(p.grp == "A" for p in points),
        sum(p.grp == "B" for p in points),
    )


def group_by_nearest_center(points, centers):
    clusters = group_by(points, lambda p: nearest(p, centers)[1])
    return [clusters.get(index, []) for index in range(len(centers))]


def assign_to_centers(points, centers):
    for point in points:
        dist, index = nearest(point, centers)
        yield (
            (point, index + 1, centers[index].id, dist)
            if centers
            else (point, None, None, None)
        )


@expects
def fair_fft(data_dir):
    centers = farthest_first_traversal(labelled(data_dir), FEW)
    return [
        (i + 1, c.id, c.grp, nearest(c, centers[:i])[0]) for i, c in enumerate(centers)
    ]


@expects
def fair_coreset(data_dir):
    shards = group_by(labelled(data_dir), lambda p: p.id % 64)
    return [
        (shard, *row)
        for shard, points in shards.items()
        for row in to_ranked_rows(farthest_first_traversal(points, FEW))
    ]


@expects
def mr_fair_fft(data_dir):
    return [
        (*row, row[1] % 64)
        for row in to_ranked_rows(select_two_stage_centers(labelled(data_dir), FEW, 64))
    ]


@expects
def coreset_tree_centers(data_dir):
    points = centers = labelled(data_dir)
    for num_shards in (4096, 256, 16, 1):
        centers = build_coreset(centers, FEW, num_shards)
    cover_radius = radius(points, centers)
    return [(*row, cover_radius) for row in to_ranked_rows(centers)]


@expects
def fair_cluster_assignment(data_dir):
    points = labelled(data_dir)
    return [
        (point.id, *assignment)
        for point, *assignment in assign_to_centers(
            points, select_two_stage_centers(points, MANY, 64)
        )
    ]


@expects
def farthest_points(data_dir):
    points = labelled(data_dir)
    assignments = assign_to_centers(points, select_two_stage_centers(points, MANY, 64))
    rows = sorted(assignments, key=lambda row: (-(row[3] or 0), row[0].id))
    return [
        (i + 1, p.id, p.grp, center_id, dist)
        for i, (p, _, center_id, dist) in enumerate(rows[:100])
    ]


@expects
def cluster_balance(data_dir):
    points = labelled(data_dir)
    centers = select_two_stage_centers(points, MANY, 64)
    for row, members in zip(
        to_ranked_rows(centers), group_by_nearest_center(points, centers), strict=True
    ):
        dists = [nearest(member, centers)[0] for member in members]
        dist_stats = (max(dists), sum(dists) / len(dists)) if dists else (None, None)
        yield *row, *count_by_group(members), *dist_stats


@expects
def weighted_coreset(data_dir):
    for shard, points in group_by(labelled(data_dir), lambda p: p.id % 64).items():
        centers = farthest_first_traversal(points, MANY)
        for center, members in zip(
            centers, group_by_nearest_center(points, centers), strict=True
        ):
            yield center.id, shard, center.grp, *count_by_group(members), radius(
                members, [center]
            )


@expects
def radius_curve(data_dir):
    points = labelled(data_dir)
    centers = select_two_stage_centers(points, MANY, 64)
    return [
        (*row, radius(points, centers[: row[0]])) for row in to_ranked_rows(centers)
    ]


@expects
def quota_sweep(data_dir):
    points = labelled(data_dir)
    for k_a in (0, 8, 16, 24, 32):
        centers = select_two_stage_centers(points, {"A": k_a, "B": 32 - k_a}, 64)
        yield k_a, 32 - k_a, *count_by_group(centers)[1:], radius(points, centers)


def finished(points, coreset):
    centers = farthest_first_traversal(coreset, FEW)
    return len(coreset), len(centers), radius(points, centers)


@expects
def shard_count_sweep(data_dir):
    points = labelled(data_dir)
    return [
        (n, *finished(points, build_coreset(points, FEW, n)))
        for n in (4, 16, 64, 256, 1024)
    ]


@expects
def coreset_oversampling_sweep(data_dir):
    points = labelled(data_dir)
    for factor in (1, 2, 4, 8):
        yield factor, *finished(
            points, build_coreset(points, {"A": 4 * factor, "B": 3 * factor}, 64)
        )


@expects
def multi_start_fair_fft(data_dir):
    points = labelled(data_dir)
    start_ids = sorted(p.id for p in points if p.grp in FEW)[:8]
    runs = {
        start_id: farthest_first_traversal(points, FEW, start_id)
        for start_id in start_ids
    }
    radii = {start_id: radius(points, centers) for start_id, centers in runs.items()}
    for start_id, centers in runs.items():
        for rank, center_id, _ in to_ranked_rows(centers):
            yield start_id, rank, center_id, radii[start_id], start_id == min(
                start_ids, key=radii.get
            )


@expects
def centers_for_target_radius(data_dir):
    points = labelled(data_dir)
    centers = farthest_first_traversal(points, {"A": 48, "B": 16})
    for row in to_ranked_rows(centers):
        cover_radius = radius(points, centers[: row[0]])
        meets_target = cover_radius <= radius(points, centers[:1]) / 4
        yield *row, cover_radius, meets_target
        if meets_target:
            break


@expects
def proportional_representatives(data_dir):
    rows = read_table_rows(data_dir, "embeddings")
    points = [
        Point(*row.values()) for row in rows if is_valid_point(row["embedding"], 64)
    ]
    sizes = Counter(p.grp for p in points if p.grp is not None)
    quotas = {label: 30 * size // sizes.total() for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(30 * sizes[label] % sizes.total()), label)
    )
    for label in by_remainder[: 30 - sum(quotas.values())]:
        quotas[label] += 1
    centers = select_two_stage_centers(points, quotas, 16)
    cover_radius = radius(points, centers)
    return [(*row, quotas[row[2]], cover_radius) for row in to_ranked_rows(centers)]


@expects
def cluster_group_predictor(data_dir):
    points = labelled(data_dir)
    train_points = [p for p in points if p.id % 5]
    centers = farthest_first_traversal(train_points, MANY)
    group_counts = [
        count_by_group(members)
        for members in group_by_nearest_center(train_points, centers)
    ]
    for point, rank, center_id, _ in assign_to_centers(
        [p for p in points if p.id % 5 == 0], centers
    ):
        if centers:
            _, n_a, n_b = group_counts[rank - 1]
            yield point.id, point.grp, center_id, n_b / (n_a + n_b), (
                "B" if n_b > n_a else "A"
            )


@expects
def center_model_holdout(data_dir):
    batches = sorted(group_by(labelled(data_dir), lambda p: p.tag).items())
    split_index = ceil(2 * len(batches) / 3)
    train_points = [point for _, batch in batches[:split_index] for point in batch]
    centers = farthest_first_traversal(train_points, MANY)
    train_radius = radius(train_points, centers)
    for batch_id, batch in batches[split_index:] if centers else []:
        n_uncovered = sum(nearest(point, centers)[0] > train_radius for point in batch)
        yield batch_id, len(batch), radius(batch, centers), n_uncovered, train_radius


@expects
def stream_fair_centers(data_dir):
    coreset = []
    for batch_id, batch in sorted(
        group_by(labelled(data_dir), lambda p: p.tag).items()
    ):
        coreset += farthest_first_traversal(batch, FEW)
        yield from [
            (batch_id, *row, len(coreset))
            for row in to_ranked_rows(farthest_first_traversal(coreset, FEW))
        ]


@expects
def price_of_fairness(data_dir):
    points = read_valid_pickups(data_dir)
    unlabelled = [p._replace(grp="any", tag=p) for p in points]
    baseline_centers = [
        center.tag for center in farthest_first_traversal(unlabelled, {"any": 16})
    ]
    baseline_radius = radius(points, baseline_centers)
    for method, centers in (
        ("fair", farthest_first_traversal(points, {"A": 8, "B": 8})),
        ("blind", baseline_centers),
    ):
        (n, n_a, n_b), cover_radius = count_by_group(centers), radius(points, centers)
        yield method, n_a, n_b, n - n_a - n_b, cover_radius, (
            cover_radius / baseline_radius if baseline_radius and centers else None
        )


@expects
def pickup_daily_centers(data_dir):
    for day, points in read_pickups_by_day(data_dir).items():
        centers = farthest_first_traversal(points, SITES)
        cover_radius = radius(points, centers)
        yield from [(day, *row, cover_radius) for row in to_ranked_rows(centers)]


@expects
def pickup_center_drift(data_dir):
    points_by_day = read_pickups_by_day(data_dir)
    centers = {
        day: farthest_first_traversal(points, SITES)
        for day, points in points_by_day.items()
    }
    for day, points in points_by_day.items():
        prev_day = day - timedelta(days=1)
        if centers[day] and centers.get(prev_day):
            prev_radius = radius(points_by_day[prev_day], centers[prev_day])
            dists = [nearest(point, centers[prev_day])[0] for point in points]
            n_uncovered = sum(dist > prev_radius for dist in dists)
            yield day, len(points), radius(points, centers[day]), max(
                dists
            ), n_uncovered


@expects
def extend_depots(data_dir):
    depot_coords = [
        [row["lat"], row["lon"]] for row in read_table_rows(data_dir, "depots")
    ]
    depots = [
        Point(0, coords, None) for coords in depot_coords if is_valid_point(coords, 2)
    ]
    points = read_valid_pickups(data_dir)
    sites = farthest_first_traversal(points, SITES, existing=depots)
    for i, site in enumerate(sites):
        prior_centers = depots + sites[:i]
        yield i + 1, site.id, site.grp, nearest(site, prior_centers)[0], radius(
            points, [*prior_centers, site]
        )


@expects
def fair_clustering_report(data_dir):
    points = [
        p for p in read_parsed_points(data_dir, "point_lines") if len(p.features) == 4
    ]
    centers = select_two_stage_centers(points, FEW, 64)
    summary = (*count_by_group(points), radius(points, centers))
    return [(i + 1, c.id, c.features, c.grp, *summary) for i, c in enumerate(centers)]


@expects
def fair_clustering_per_file(data_dir):
    for file_name, file_points in group_by(
        read_parsed_points(data_dir, "upload_lines"), lambda p: p.tag
    ).items():
        points_by_dim = group_by(file_points, lambda p: len(p.features))
        points = points_by_dim[
            max(points_by_dim, key=lambda dim: (len(points_by_dim[dim]), -dim))
        ]
        centers = select_two_stage_centers(points, FEW, 4)
        cover_radius = radius(points, centers)
        yield from [
            (file_name, *row, len(points), cover_radius)
            for row in to_ranked_rows(centers)
        ]


@expects
def fair_clustering_with_outliers(data_dir):
    points = read_valid_pickups(data_dir)
    remaining_quotas = dict(SITES)
    centers = []
    n_outliers, inliers = len(points) // 100, sorted(points)
    while candidates := [
        p for p in inliers if remaining_quotas.get(p.grp) and p not in centers
    ]:
        centers.append(candidates[0])
        remaining_quotas[candidates[0].grp] -= 1
        inliers = sorted(points, key=lambda p: (-nearest(p, centers)[0], p.id))[
            n_outliers:
        ]
    inlier_ids = {p.id for p in inliers}
    cover_radius = radius(inliers, centers)
    return [
        (
            point.id,
            *assignment,
            point.id not in inlier_ids if centers else None,
            cover_radius,
        )
        for point, *assignment in assign_to_centers(points, centers)
    ]


@expects
def nearest_other_group(data_dir):
    groups = group_by(sorted(read_valid_pickups(data_dir)), lambda p: p.grp)
    rows = []
    for label, other_label in ("AB", "BA"):
        matches = assign_to_centers(groups.get(label, []), groups.get(other_label, []))
        rows += [
            (point.id, label, neighbour_id, dist)
            for point, _, neighbour_id, dist in matches
        ]
    return rows


SPLITTABLE_REPORTS = [
    "nearest_other_group",
    "fair_fft",
    "centers_for_target_radius",
    "weighted_coreset",
    "shard_count_sweep",
    "multi_start_fair_fft",
    "price_of_fairness",
    "pickup_center_drift",
    "extend_depots",
    "fair_clustering_per_file",
]


@parametrize_report_cases(EXPECTED, centerless=EXPECTED, split=SPLITTABLE_REPORTS)
def test_report_matches_brute_force(case, case_dir, outcome):
    assert_rows_equal(outcome, EXPECTED[case.report](case_dir))


@parametrize_report_cases(["shard_seed_sweep"])
def test_shard_seed_sweep_matches_brute_force_per_seed(spark, case_dir, outcome):
    points, expected = labelled(case_dir), []
    for seed in (1, 2, 3, 4):
        sharded_df = shard_points(tables.points(spark, case_dir), 64, seed)
        shard_by_id = dict(sharded_df.select("id", "shard").collect())
        shards = group_by(
            [p._replace(tag=shard_by_id[p.id]) for p in points], lambda p: p.tag
        )
        coreset = [
            center
            for shard in shards.values()
            for center in farthest_first_traversal(shard, FEW)
        ]
        expected.append((seed, *finished(points, coreset)))
    assert_rows_equal(outcome, expected)


@parametrize_report_cases(
    ["seeded_fair_fft"], centerless=["seeded_fair_fft"], split=["seeded_fair_fft"]
)
def test_seeded_traversals_match_farthest_first_from_same_start(case_dir, outcome):
    points = labelled(case_dir)
    rows_by_id = {row.point_id: row for row in outcome.collect()}
    assert outcome.count() == len(points) and all(
        rows_by_id[p.id].grp == p.grp for p in points
    )

    def verify_centers(candidates, rank_col):
        centers = sorted(
            (p for p in candidates if rows_by_id[p.id][rank_col]),
            key=lambda p: rows_by_id[p.id][rank_col],
        )
        assert centers == farthest_first_traversal(
            candidates, FEW, centers[0].id if centers else None
        )
        return centers

    shards = group_by(
        [p for p in points if p.grp in FEW], lambda p: rows_by_id[p.id].shard
    ).values()
    coresets = [verify_centers(shard, "shard_rank") for shard in shards]
    verify_centers(
        [center for coreset in coresets for center in coreset], "center_rank"
    )
    assert (
        sum(
            coreset[0] == min(shard)
            for coreset, shard in zip(coresets, shards)
            if len(shard) > 5
        )
        <= 20
    )


@parametrize_report_cases(
    ["certified_fair_centers"], centerless=["certified_fair_centers"]
)
def test_certified_radius_is_within_three_times_lower_bound(case_dir, outcome):
    points = labelled(case_dir)
    rows = sorted(outcome.collect())
    groups = [[p for p in points if p.grp == label] for label in "AB"]
    pivots = farthest_first_traversal(
        [p._replace(grp="any") for p in points], {"any": 25}
    )
    pivot_dists = [
        [min((distance(v, p) for p in group), default=inf) for group in groups]
        for v in pivots
    ]

    def is_feasible(prefix_dists, max_dist):
        coverage_counts = Counter(
            (a <= max_dist, b <= max_dist) for a, b in prefix_dists
        )
        return (
            len(prefix_dists) <= 24
            and not coverage_counts[False, False]
            and max(coverage_counts[True, False], coverage_counts[False, True]) <= 12
        )

    lower_bounds = []
    for count, pivot in enumerate(pivots, 1):
        feasible_radius = min(
            (
                r
                for dists in pivot_dists
                for r in dists
                if is_feasible(pivot_dists[:count], r)
            ),
            default=inf,
        )
        lower_bounds.append(
            min(
                feasible_radius,
                nearest(pivot, pivots[: count - 1])[0] / 2 if count > 1 else inf,
            )
        )
    centers = [p for p in sorted(points) if p.id in {row.point_id for row in rows}]
    assert count_by_group(centers)[1:] == tuple(min(12, len(group)) for group in groups)
    cover_radius = radius(points, centers)
    assert rows == [
        (label, rank, center.id, cover_radius, max(lower_bounds))
        for label in "AB"
        for rank, center in enumerate((c for c in centers if c.grp == label), 1)
    ]
    assert not rows or max(lower_bounds) <= cover_radius <= 3 * max(lower_bounds)


@parametrize_report_cases(["shard_points"])
def test_shards_are_balanced_overall_and_within_groups(case_dir, outcome):
    rows = outcome.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (p.id, p.grp) for p in labelled(case_dir)
    )
    for members in (
        rows,
        *([row for row in rows if row.grp == label] for label in "AB"),
    ):
        sizes, mean = Counter(row.shard for row in members), len(members) / 64
        assert set(sizes) <= set(range(64))
        assert all(
            abs(sizes[shard] - mean) <= 6 * sqrt(mean) + 6 for shard in range(64)
        )


@parametrize_report_cases(["coverage_quantiles"])
def test_coverage_quantiles_are_within_rank_error_bound(case_dir, outcome):
    points = labelled(case_dir)
    proposals = [
        r
        for r in read_table_rows(case_dir, "proposed_centers")
        if is_valid_point(r["features"], 8)
    ]
    centers = [Point(0, row["features"], None, row["plan_id"]) for row in proposals]
    plans = group_by(centers, lambda center: center.tag)
    rows = outcome.collect()
    assert len(rows) == (4 * len(plans) if points else 0)
    for row in rows:
        dists = sorted(nearest(point, plans[row.plan_id])[0] for point in points)
        target_rank = row.n * row.permille / 1000
        rank_errors = [
            abs(rank - target_rank)
            for rank, dist in enumerate(dists, 1)
            if dist == row.dist
        ]
        assert row.n == len(points)
        assert min(rank_errors) <= 0.0005 * row.n + 1
