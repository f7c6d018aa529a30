import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairtally.functions.kernels import nearest
from fairtally.operators.assignment import nearest_center, assign_nearest_by_key
from fairtally.plans.limits import BROADCAST_BYTES, TASK_VALUES
from tests import brute_force, support
from tests.brute_force import Point
from tests.support import POINTS_SCHEMA, assert_rows_equal, frame

CENTERS_SCHEMA = "center_rank int, features array<double>"

COORDINATE_STRATEGY = st.integers(-2, 2).map(float) | st.floats(
    allow_nan=False, allow_infinity=False
)
places = st.lists(
    st.tuples(COORDINATE_STRATEGY, COORDINATE_STRATEGY, COORDINATE_STRATEGY),
    min_size=1,
    max_size=30,
)


@settings(deadline=None, database=None, max_examples=300)
@given(places, places)
def test_pruning_preserves_nearest_center(points, centers):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(nearest, "_FEW_CENTERS", 0)
        patch.setattr(nearest, "_FEW_PAIRS", 4)
        index, dist = nearest.nearest(np.array(points).T, np.array(centers).T)
    candidates = [Point(0, center, None) for center in centers]
    expected = [
        brute_force.nearest(Point(0, point, None), candidates) for point in points
    ]
    assert list(zip(dist, index)) == expected


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES.setting: 9000, TASK_VALUES.setting: 1000}]
)
def test_matches_brute_force_with_many_centers_and_ties(spark, limits):
    rng = random.Random(3)
    grid = [
        Point(i, [rng.randrange(60) / 2, rng.randrange(60) / 2], "A")
        for i in range(2400)
    ]
    points, centers = grid[2000:], grid[:2000]
    expected = [(p.id, *reversed(brute_force.nearest(p, centers))) for p in points]
    with support.settings(spark, limits):
        assigned_df = nearest_center(
            frame(spark, points, POINTS_SCHEMA), frame(spark, centers, CENTERS_SCHEMA)
        )
        assert_rows_equal(assigned_df, expected)


def test_assignment_uses_per_key_centers_and_dimensions(spark, either_plan):
    points = [
        (1, [0.0], "line"),
        (2, [0.0, 0.0], None),
        (3, [9.0], "line"),
        (4, [0.0], "unserved"),
    ]
    centers = [
        (1, [8.0], "line"),
        (2, [1.0], "line"),
        (1, [3.0, 4.0], None),
        (1, [0.0], "unused"),
    ]
    assigned_df = assign_nearest_by_key(
        frame(spark, points, POINTS_SCHEMA).coalesce(1),
        frame(spark, centers, f"{CENTERS_SCHEMA}, grp string"),
        key="grp",
    )
    assert_rows_equal(
        assigned_df, [(1, 2, "line", 1.0), (2, 1, None, 5.0), (3, 1, "line", 1.0)]
    )
