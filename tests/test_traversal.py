import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from fairtally.functions.kernels import batches
from fairtally.functions.kernels.farthest import (
    TraversalConfig,
    challengers,
    farthest_first,
)
from fairtally.operators import coresets, traversal
from fairtally.operators.center_tuning import select_centers_for_target_radius
from fairtally.operators.coverage import with_radius
from fairtally.plans.limits import BROADCAST_BYTES, TASK_VALUES
from fairtally.sources.frames import to_points
from tests import brute_force, support
from tests.brute_force import Point
from tests.support import POINTS_SCHEMA, make_arrow_table, frame, collect_sorted_rows

COLLINEAR_POINTS = [
    (1, 0, "A"),
    (2, 0, "B"),
    (3, 8, "B"),
    (4, 18, "A"),
    (5, 19.5, "A"),
    (6, 25, "B"),
]


@pytest.fixture
def line(spark):
    raw_df = frame(
        spark, [*COLLINEAR_POINTS, (7, None, "A")], "key int, x double, kind string"
    )
    return to_points(raw_df, "key", ["x"], "kind")


def make_random_points(count, seed=0):
    rng = random.Random(seed)
    return [
        Point(
            i,
            [rng.gauss(rng.choice([0, 50]), 3), rng.gauss(0, 3)],
            rng.choice("AAAABC"),
        )
        for i in rng.sample(range(-10 * count, 10 * count), count)
    ]


def collect_ranked_ids(centers_df):
    return [row.id for row in centers_df.orderBy("center_rank").collect()]


@pytest.mark.parametrize(
    ("quotas", "first_id", "centers", "radius"),
    [
        ({"A": 2, "B": 2}, 1, [1, 6, 3, 4], 1.5),
        ({"A": 2, "B": 2}, 2, [2, 6, 4, 5], 8.0),
        ({"A": 1, "B": 5}, None, [1, 6, 3, 2], 7.0),
        ({"A": 0, "B": 2}, None, [2, 6], 8.0),
        ({"A": 0, "B": 0}, None, [], None),
    ],
)
def test_traversal_matches_known_centers_and_radius(
    line, quotas, first_id, centers, radius
):
    result_df = with_radius(line, traversal.fair_fft(line, quotas, first_id))
    assert collect_sorted_rows(result_df.select("center_rank", "id", "radius")) == [
        (rank, center, radius) for rank, center in enumerate(centers, 1)
    ]


@pytest.mark.parametrize(
    ("quotas", "first_id"),
    [({"A": -1}, None), ({None: 1}, None), ({"A": 1}, 2), ({"A": 1}, 99)],
)
def test_invalid_arguments_are_rejected(line, quotas, first_id):
    with pytest.raises(ValueError):
        traversal.fair_fft(line, quotas, first_id)


@pytest.mark.parametrize("features", [None, [1.0, 2.0], [float("nan")], [None]])
@pytest.mark.parametrize("by", [[], ["grp"]])
def test_invalid_coordinates_raise(spark, features, by):
    points_df = frame(
        spark, [(1, [0.0], "A"), (2, features, "A")], POINTS_SCHEMA
    ).coalesce(1)
    with pytest.raises(
        PythonException, match="finite coordinates and one common dimension"
    ):
        traversal.traverse(points_df, {"A": 2}, by).collect()


def test_seeded_start_and_shards_depend_on_seed_not_partitioning(spark):
    points_df = frame(spark, make_random_points(200), POINTS_SCHEMA)
    for run in (
        lambda df, seed: collect_ranked_ids(
            traversal.fair_fft(df, {"B": 1}, seed=seed)
        ),
        lambda df, seed: collect_sorted_rows(coresets.shard_points(df, 8, seed)),
        lambda df, seed: collect_ranked_ids(
            coresets.select_coreset_centers(df, {"A": 3}, 1, seed)
        ),
    ):
        assert (
            run(points_df, 1) == run(points_df.repartition(7), 1) != run(points_df, 2)
        )


def test_single_shard_matches_unsharded_traversal(spark):
    points_df = frame(spark, make_random_points(300), POINTS_SCHEMA)
    quotas = {"A": 5, "B": 4}
    expected = collect_ranked_ids(traversal.fair_fft(points_df, quotas))
    assert (
        collect_ranked_ids(coresets.build_fair_coreset(points_df, quotas, shards=1))
        == expected
    )
    assert (
        collect_ranked_ids(
            coresets.select_coreset_centers(points_df, quotas, shards=10_000)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("stray", "reached"),
    [
        ([90.0, 0.0], [False, True]),
        ([0.0, 40.0], [False, False, True]),
        ([0.0, -90.0], [False, False, False, False]),
    ],
)
def test_point_without_quota_counts_toward_target_radius(spark, stray, reached):
    coords = [[0.0, 0.0], [100.0, 0.0], [0.0, 20.0], [1.0, 0.0]]
    points_df = frame(
        spark,
        [*((i, xy, "A") for i, xy in enumerate(coords)), (9, stray, "C")],
        POINTS_SCHEMA,
    )
    centers_df = select_centers_for_target_radius(points_df, {"A": 9}, shrink=0.25)
    assert collect_sorted_rows(centers_df.select("id", "reached")) == list(
        enumerate(reached)
    )


def test_points_with_identical_coordinates_are_all_eligible_as_centers(spark):
    points_df = frame(spark, [(i, [1.0], "AB"[i % 2]) for i in range(9)], POINTS_SCHEMA)
    assert collect_ranked_ids(traversal.fair_fft(points_df, {"A": 1, "B": 3})) == [
        0,
        1,
        3,
        5,
    ]


def test_distances_overflow_to_infinity(spark):
    points_df = frame(
        spark, [(1, [-1e308], "A"), (2, [0.0], "A"), (3, [1e308], "A")], POINTS_SCHEMA
    )
    centers_df = traversal.fair_fft(points_df, {"A": 2}).select("id", "dist")
    assert collect_sorted_rows(centers_df) == [(1, None), (2, float("inf"))]


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 20])
def test_traversal_handles_skewed_groups(spark, broadcast_bytes):
    points = [
        p._replace(tag=None if p.id % 3 else p.id % 40) for p in make_random_points(900)
    ]
    quotas = {"A": 4, "B": 3}
    points_df = frame(spark, points, f"{POINTS_SCHEMA}, tag int")
    with support.settings(
        spark, support.LOW_LIMITS_CONF | {BROADCAST_BYTES.setting: broadcast_bytes}
    ):
        centers_df = traversal.traverse(points_df, quotas, ["tag"]).select(
            "tag", "center_rank", "id"
        )
    expected = [
        (tag, rank, center.id)
        for tag, members in brute_force.group_by(points, lambda p: p.tag).items()
        for rank, center in enumerate(
            brute_force.farthest_first_traversal(members, quotas), 1
        )
    ]
    support.assert_rows_equal(centers_df, expected)


def test_distributed_traversal_needs_far_fewer_scans_than_centers(spark, monkeypatch):
    scans = []
    original_challenge = traversal._challenge
    monkeypatch.setattr(
        traversal,
        "_challenge",
        lambda *args: scans.append(1) or original_challenge(*args),
    )
    points = make_random_points(30_000)
    quotas = {"A": 24, "B": 8}
    centers_df = traversal.fair_fft(frame(spark, points, POINTS_SCHEMA), quotas)
    assert collect_ranked_ids(centers_df) == [
        center.id for center in brute_force.farthest_first_traversal(points, quotas)
    ]
    assert 2 <= len(scans) <= 10


def test_converged_shards_are_pruned_from_later_scans(spark, monkeypatch):
    rows_per_scan = []
    original_challenge = traversal._challenge

    def spy_challenge(df, *args):
        rows_per_scan.append(df.count())
        return original_challenge(df, *args)

    monkeypatch.setattr(traversal, "_challenge", spy_challenge)
    points = make_random_points(12_800)
    quotas = {"A": 4, "B": 3}
    with support.settings(spark, {TASK_VALUES.setting: 400}):
        coreset_df = coresets.build_fair_coreset(
            frame(spark, points, POINTS_SCHEMA), quotas, shards=64
        )
    support.assert_rows_equal(
        coreset_df.select("id"),
        [(c.id,) for c in brute_force.build_coreset(points, quotas, 64)],
    )
    assert len(rows_per_scan) <= 7 and sum(rows_per_scan) <= 4 * rows_per_scan[0]
    assert 2 * rows_per_scan[-1] < rows_per_scan[0]


def test_high_dimensional_points_use_in_place_plan_despite_max_group_rows(
    spark, monkeypatch
):
    calls = []
    original_traverse = traversal._traverse_in_place
    monkeypatch.setattr(
        traversal,
        "_traverse_in_place",
        lambda *args: calls.append(1) or original_traverse(*args),
    )
    points_df = frame(
        spark, [(i, [float(i)] * 1000, "A") for i in range(4)], POINTS_SCHEMA
    )
    with support.settings(spark, {TASK_VALUES.setting: 3000}):
        assert collect_ranked_ids(
            traversal.traverse(points_df, {"A": 2}, max_group_rows=4)
        ) == [0, 3]
    assert calls


GRID_STRATEGY = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 3), st.sampled_from(["A", "B", None])),
    min_size=1,
).flatmap(lambda rows: st.tuples(st.just(rows), st.permutations(range(len(rows)))))
QUOTAS_STRATEGY = st.fixed_dictionaries(
    {"A": st.integers(0, 5), "B": st.integers(1, 5)}
)


def make_grid_points(grid, num_groups):
    points = [
        Point(i, [float(x), float(y)], grp, i % num_groups)
        for (x, y, grp), i in zip(*grid)
    ]
    return sorted(points, key=lambda point: point.tag)


@settings(deadline=None, database=None)
@given(GRID_STRATEGY, QUOTAS_STRATEGY, st.integers(1, 4))
def test_vectorized_traversal_matches_per_group_brute_force(grid, quotas, num_groups):
    points = make_grid_points(grid, num_groups)
    table = make_arrow_table(points, f"{POINTS_SCHEMA}, tag int")
    center_batches = farthest_first(table, ["tag"], [TraversalConfig(quotas)])
    centers = [row for batch in center_batches for row in batch.to_pylist()]
    for tag, members in brute_force.group_by(points, lambda p: p.tag).items():
        expected = brute_force.farthest_first_traversal(members, quotas)
        assert [row["id"] for row in centers if row["tag"] == tag] == [
            c.id for c in expected
        ]


@settings(deadline=None, database=None)
@given(GRID_STRATEGY, QUOTAS_STRATEGY, st.integers(1, 6), st.integers(1, 10))
def test_chunk_candidates_include_next_center_after_any_correct_prefix(
    grid, quotas, chunk_rows, prefix_length
):
    points = make_grid_points(grid, 1)
    expected = brute_force.farthest_first_traversal(points, quotas)
    prefix_rows = [
        (*center, rank, 0) for rank, center in enumerate(expected[:prefix_length], 1)
    ]
    prefix_table = make_arrow_table(
        prefix_rows, f"{POINTS_SCHEMA}, _group bigint, center_rank int, run int"
    )
    table = make_arrow_table(points, f"{POINTS_SCHEMA}, _group bigint")
    candidates = {
        (row["center_rank"], row["id"])
        for start in range(0, len(table), chunk_rows)
        for batch in challengers(
            table.slice(start, chunk_rows), [TraversalConfig(quotas)], prefix_table
        )
        for row in batch.to_pylist()
    }
    assert {
        (rank, center.id)
        for rank, center in enumerate(expected[: prefix_length + 1], 1)
    } <= candidates


def test_rebatching_never_splits_a_group(monkeypatch):
    monkeypatch.setattr(batches, "BLOCK", 4)
    keys = [None] * 3 + [1] * 11 + [2, 3, 3, 4] + [5] * 6
    input_batches = pa.table({"key": keys}).to_batches(max_chunksize=3)
    output_batches = [
        table["key"].to_pylist()
        for table in batches.rebatch_by_group(input_batches, ["key"])
    ]
    assert len(output_batches) > 2
    assert [key for batch in output_batches for key in batch] == keys
    assert sum(len(set(batch)) for batch in output_batches) == len(set(keys))
