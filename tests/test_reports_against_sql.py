"""Test every report that has a SQL equivalent against DuckDB's result for that query."""

from fairtally.queries import statements
from tests.support import assert_rows_equal, parametrize_report_cases, run_duckdb_query

CENTER_BASED_REPORTS = [
    "nearest_center",
    "kcenter_radius",
    "group_coverage",
    "pickup_hotspots",
    "stream_depot_load",
]
SPLITTABLE_REPORTS = [
    *CENTER_BASED_REPORTS,
    "batch_sizes",
    "stream_prefix",
    "first_n_frequent_items",
    "distinct_growth",
    "frequent_items_per_port",
    "frequent_item_changes",
    "count_min_estimate",
    "count_min_frequent_items",
    "count_min_first_alarm",
    "count_min_range_estimate",
    "load_points",
    "stream_new_items",
    "stream_minute_frequent_items",
    "item_bursts",
    "stream_item_bursts",
    "probe_last_arrival",
    "probe_period_arrivals",
    "pickup_neighbour_counts",
    "pickup_dense_areas",
    "item_joint_bursts",
    "probe_nearest_arrival",
    "watermark_delays",
]


@parametrize_report_cases(
    statements(), centerless=CENTER_BASED_REPORTS, split=SPLITTABLE_REPORTS
)
def test_report_matches_sql(case, case_dir, outcome):
    columns, expected = run_duckdb_query(case_dir, statements()[case.report])
    assert outcome.columns == columns
    assert_rows_equal(outcome, expected)
