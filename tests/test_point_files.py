"""Test loading and publishing points. The malformed lines are synthetic."""

import pytest

from fairtally.functions.parsing import MalformedInputError, parse_point_lines
from fairtally.jobs import center_models, point_files
from fairtally.sources.point_files import read_lines
from fairtally.sources.store import StateStore
from tests.support import POINTS_SCHEMA, frame, collect_sorted_rows, settings


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in" / "more").mkdir(parents=True)
    (tmp_path / "in" / "a+b é.csv").write_text(
        "x,y,label\n1,2,A\n1,2,A\n3,A\n\n4,5, B\r\n"
    )
    (tmp_path / "in" / "more" / "line.csv").write_text("7,B\n1e999,A")
    return str(tmp_path / "in")


def test_reports_error_reason_for_each_malformed_line(spark):
    expected_errors = {
        None: "empty",
        "1;2;A": "no_coordinates",
        "1,2,": "no_label",
        "1,NaN,A": "bad_number",
        "0x1p3,A": "bad_number",
        "1 2,A": "bad_number",
        "-1e999,A": "not_finite",
        " +1. ,-.5E+1,7": None,
        "1.5," * 50_000 + "A": None,
        "1" * 50_000 + "x,A": "bad_number",
    }
    parsed_df = parse_point_lines(frame(spark, zip(expected_errors), "line string"))
    assert dict(parsed_df.select("line", "fault").collect()) == expected_errors


def test_load_is_idempotent_and_stores_or_quarantines_every_line(
    spark, folder, tmp_path
):
    for _ in range(2):
        points_df = point_files.load_points(read_lines(spark, folder), tmp_path / "out")
    basename_expr = "substring_index(file_name, '/', -1)"
    assert collect_sorted_rows(
        points_df.selectExpr("line_id", basename_expr, "features", "grp")
    ) == [
        (1, "a+b é.csv", [1.0, 2.0], "A"),
        (2, "a+b é.csv", [1.0, 2.0], "A"),
        (5, "a+b é.csv", [4.0, 5.0], " B"),
        (6, "line.csv", [7.0], "B"),
    ]
    quarantine_df = StateStore(spark, tmp_path / "out").read(point_files.QUARANTINE)
    assert collect_sorted_rows(quarantine_df.drop("file_name")) == [
        (0, "x,y,label", "bad_number"),
        (3, "3,A", "wrong_dimension"),
        (4, "", "empty"),
        (7, "1e999,A", "not_finite"),
    ]


@pytest.mark.parametrize("split_bytes", [333, 1 << 20])
def test_line_ids_do_not_depend_on_file_splits(
    spark, tmp_path, either_plan, split_bytes
):
    for name, numbers in (("a.csv", range(100)), ("b.csv", range(100, 900))):
        (tmp_path / name).write_text("".join(f"{number},A\n" for number in numbers))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = read_lines(spark, str(tmp_path)).select("line_id", "line")
        assert collect_sorted_rows(lines_df) == [
            (number, f"{number},A") for number in range(900)
        ]


def test_load_overwrites_only_rows_from_its_input_files(spark, tmp_path):
    for name, text in (("a", "1,A\nbad\n"), ("b", "2,B\nworse\n"), ("a", "3,A\n")):
        (tmp_path / name).write_text(text)
        lines_df = read_lines(spark, str(tmp_path / name))
        points_df = point_files.load_points(lines_df, tmp_path / "out")
    assert collect_sorted_rows(points_df.select("features")) == [([2.0],), ([3.0],)]
    quarantine_df = StateStore(spark, tmp_path / "out").read(point_files.QUARANTINE)
    assert collect_sorted_rows(quarantine_df.select("line")) == [("worse",)]
    assert (
        point_files.clustering_report(lines_df, tmp_path / "out", {"A": 1}, 1).first().n
        == 1
    )


def test_strict_load_writes_nothing_on_malformed_input(spark, folder, tmp_path):
    with pytest.raises(MalformedInputError):
        point_files.load_points(
            read_lines(spark, folder), tmp_path / "out", strict=True
        )
    assert StateStore(spark, tmp_path / "out").read(point_files.POINTS).isEmpty()


def test_republishing_overwrites_centers_and_assignments(spark, tmp_path):
    points_df = frame(spark, [(i, [float(i)], "A") for i in range(5)], POINTS_SCHEMA)
    for quota in (3, 1):
        center_models.publish_clusters(points_df, tmp_path, {"A": quota}, shards=2)
    store = StateStore(spark, tmp_path)
    assert collect_sorted_rows(store.read(center_models.CENTERS)) == [
        (1, 0, [0.0], "A")
    ]
    assert collect_sorted_rows(store.read(center_models.ASSIGNMENTS)) == [
        (i, 1, 0, i) for i in range(5)
    ]


def test_saved_model_flags_only_points_strictly_beyond_its_radius(spark, tmp_path):
    scoring_df = frame(
        spark,
        [(3, [4.0], "B", 9), (4, [-4.5], "A", 9)],
        f"{POINTS_SCHEMA}, batch_id bigint",
    )
    with pytest.raises(FileNotFoundError):
        center_models.score_batches(scoring_df, tmp_path)
    training_df = frame(spark, [(1, [0.0], "A"), (2, [4.0], None)], POINTS_SCHEMA)
    center_models.fit_model(training_df, tmp_path, {"A": 2})
    assert StateStore(spark, tmp_path).progress == {
        "quotas": {"A": 2},
        "train_radius": 4.0,
    }
    assert collect_sorted_rows(center_models.score_batches(scoring_df, tmp_path)) == [
        (9, 2, 4.5, 1, 4.0)
    ]
