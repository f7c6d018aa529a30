"""Estimates from stored Theta and KLL sketches are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from itertools import combinations_with_replacement, product

import pytest

from fairtally.jobs import sketch_archive
from fairtally.operators.quantiles import (
    estimate_quantiles_between,
    estimate_quantiles_for_all_periods,
)
from fairtally.sources.store import SettingsMismatchError, StateStore
from tests.brute_force import Point, group_by, is_valid_point, nearest
from tests.support import (
    assert_rows_equal,
    frame,
    parametrize_report_cases,
    collect_sorted_rows,
    read_table_rows,
)
from tests.test_clustering_reports import read_pickups_by_day

DEPOTS_SCHEMA = "depot_id bigint, features array<double>"


@parametrize_report_cases(["approx_item_churn"])
def test_churn_is_exact_within_sketch_capacity(case, case_dir, outcome):
    rows = [
        row
        for row in read_table_rows(case_dir, "item_arrivals")
        if None not in row.values()
    ]
    rows_by_minute = group_by(
        rows, lambda row: row["sent_at"].replace(second=0, microsecond=0)
    )
    item_sets = {
        ts: {row["item"] for row in group} for ts, group in rows_by_minute.items()
    }
    expected = []
    for minute, current in item_sets.items():
        previous = item_sets.get(minute - timedelta(minutes=1), set())
        expected.append(
            (
                minute,
                len(current & previous),
                len(current - previous),
                len(previous - current),
            )
        )
    assert outcome.columns == [
        "minute_start",
        "approx_kept",
        "approx_new",
        "approx_lost",
    ]
    assert_rows_equal(outcome, expected)


def test_churn_of_large_sets_saved_incrementally(spark, tmp_path):
    sent_at_expr = "TIMESTAMP_NTZ '2025-01-01 00:00:00' + id DIV 1000000 * INTERVAL '1' MINUTE AS sent_at"
    arrivals_df = spark.range(4_000_000).selectExpr(
        "id - id DIV 1000000 * 700000 AS item", sent_at_expr
    )
    for overlapping_filter in ("item % 3 > 0", "item % 3 < 2"):
        sketch_archive.save_item_sets(arrivals_df.filter(overlapping_filter), tmp_path)
    sketches_df = StateStore(spark, tmp_path).read(sketch_archive.ITEM_SETS)
    assert sketches_df.selectExpr("max(length(items))").first()[0] < 1 << 20

    for minutes, expected in [
        (1, [(0, 1_000_000, 0), *[(700_000, 300_000, 300_000)] * 3]),
        (2, [(0, 1_300_000, 0), (700_000, 600_000, 600_000)]),
    ]:
        churn_df = sketch_archive.estimate_stored_item_churn(spark, tmp_path, minutes)
        actual = [row[1:] for row in collect_sorted_rows(churn_df)]
        assert actual == [pytest.approx(row, abs=0.02 * sum(row)) for row in expected]
        assert actual[0][::2] == (0, 0)


@parametrize_report_cases(
    ["pickup_period_quantiles"], centerless=["pickup_period_quantiles"]
)
def test_quantiles_are_within_rank_error_for_every_period(case, case_dir, outcome):
    depots = [
        Point(0, [row["lat"], row["lon"]], None)
        for row in read_table_rows(case_dir, "depots")
    ]
    depots = [depot for depot in depots if is_valid_point(depot.features, 2)]
    by_day = read_pickups_by_day(case_dir) if depots else {}
    distance_rows = sorted(
        (nearest(p, depots)[0], day, p.grp or "") for day in by_day for p in by_day[day]
    )
    actual = {row[:4]: row[4:] for row in collect_sorted_rows(outcome)}
    assert outcome.columns == [
        "from_day",
        "to_day",
        "scope",
        "permille",
        "n",
        "radius",
        "dist",
    ]
    assert len(actual) == outcome.count()
    for period, scope in product(
        combinations_with_replacement(sorted(by_day), 2), ["all", "A", "B"]
    ):
        period_rows = [row for row in distance_rows if period[0] <= row[1] <= period[1]]
        distances = [dist for dist, _, grp in period_rows if scope in ("all", grp)]
        previous_dist = 0
        for permille in (500, 900, 990) if distances else ():
            n, radius, dist = actual.pop((*period, scope, permille))
            min_rank = bisect_left(distances, dist) + 1
            max_rank = bisect_right(distances, dist)
            assert (
                (n, radius) == (len(distances), distances[-1])
                and min_rank <= max_rank
                and previous_dist <= dist
            )
            assert (
                min_rank - 0.005 * n - 1
                <= n * permille / 1000
                <= max_rank + 0.005 * n + 1
            )
            previous_dist = dist
    assert not actual


def test_quantiles_of_high_volume_days_saved_incrementally(spark, tmp_path):
    day_expr = "DATE '2025-01-01' + int(id DIV 200000 * 400) AS day"
    features_expr = "array(id + 1D, 0D) AS features"
    pickups_df = spark.range(600_000).selectExpr(
        "id", features_expr, "'A' AS grp", day_expr
    )
    depots_df = frame(spark, [(1, [0.0, 0.0])], DEPOTS_SCHEMA)
    for batch_filter in ("id % 10 > 0", "id % 10 = 0"):
        sketch_archive.save_daily_distances(
            pickups_df.filter(batch_filter), depots_df, tmp_path
        )
    with pytest.raises(SettingsMismatchError):
        sketch_archive.save_daily_distances(
            pickups_df, frame(spark, [], DEPOTS_SCHEMA), tmp_path
        )
    sketches_df = sketch_archive.load_daily_distances(spark, tmp_path)
    assert sketches_df.selectExpr("max(length(dists))").first()[0] < 1 << 16

    permilles = range(10, 1000, 10)
    actual = estimate_quantiles_for_all_periods(sketches_df, permilles).collect()
    actual += estimate_quantiles_between(
        sketches_df, date(2025, 1, 2), date(2030, 1, 1), permilles
    ).collect()
    assert len(actual) == (6 + 1) * 2 * len(permilles) and actual[-1].n == 400_000
    for *_, permille, n, radius, dist in actual:
        assert abs(dist - (radius - n) - n * permille / 1000) <= 0.005 * n
