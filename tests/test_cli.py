from datetime import timedelta

import pytest

from fairtally.cli import main
from fairtally.sources.tables import SCHEMAS
from tests.datasets import START_TIME
from tests.support import frame, collect_sorted_rows

LATER_TIME = START_TIME + timedelta(seconds=2)


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "points.csv").write_text("0,A\n0,B\n8,B\n18,A\n19.5,A\n25,B\n")
    (tmp_path / "items").mkdir()
    (tmp_path / "items" / "0.txt").write_text("4\n4\n4\n-1\n")

    def run_command(command):
        main(
            [
                *command.replace("@", str(tmp_path)).split(),
                "--save",
                f"{tmp_path}/result",
            ]
        )
        return spark.read.parquet(f"{tmp_path}/result")

    return run_command


@pytest.mark.parametrize("flags", ["", "--per-file --strict"])
def test_cluster(run, flags):
    report_df = run(f"cluster @/points.csv 2 2 1 {flags}")
    assert collect_sorted_rows(
        report_df.select("center_rank", "line_id", "n", "radius")
    ) == [(rank, line_id, 6, 1.5) for rank, line_id in enumerate([0, 5, 2, 3], 1)]


def test_frequent_and_distinct_items(run):
    report_df = run("frequent-items 4 0.5 0.1 0.1 3 64 @/items --with-distinct")
    assert [
        [value for value in row if value is not None]
        for row in collect_sorted_rows(report_df)
    ] == [
        ["count_min", 4, 3, 1],
        ["distinct", 4, 2, 4],
        ["exact", 4, 3],
        ["sticky", 4, 3, 2],
    ]


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("load-points @/points.csv @/loaded", 6),
        ("ingest-items @/items --state @/state", 4),
        ("distinct-items @/items 2", 1),
        ("text-reports 4 0.5 0.1 0.1 3 64 @/items", 3),
    ],
)
def test_commands_return_expected_row_counts(run, command, rows):
    assert run(command).count() == rows


def test_report_prints_to_stdout(spark, sample_dir, capsys):
    main(["report", "group_counts", sample_dir])
    assert "|n_a|" in capsys.readouterr().out


@pytest.mark.parametrize(("flags", "rows"), [([], 1500), (["--show", "7"], 7)])
def test_prints_all_rows_unless_limited_by_show(spark, tmp_path, capsys, flags, rows):
    (tmp_path / "points.csv").write_text("1,A\n" * 1500)
    main(["load-points", f"{tmp_path}/points.csv", f"{tmp_path}/loaded", *flags])
    assert capsys.readouterr().out.count("|[1.0]|A|") == rows


@pytest.mark.parametrize(
    "command",
    [
        "cluster @/points.csv -1 2 4",
        "cluster @/points.csv 2 2 0",
        "frequent-items 10 0.1 0.2 0.1 3 64 @/items",
        "distinct-items @/items 0",
        "distinct-items tcp://no-port 5",
    ],
)
def test_invalid_arguments_exit_with_error_message(run, command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("fairtally: ")


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("expiring-distinct @/in 30", [(1, 0, 7, "emitted"), (2, 0, 7, "repeat")]),
        (
            "bursts @/in 1 0",
            [
                (1, 7, START_TIME, START_TIME, 1, False),
                (2, 7, LATER_TIME, LATER_TIME, 1, True),
            ],
        ),
        ("cross-port-matches @/in 2 60", [(2, 7, 2, 1, 1, 1)]),
        ("recent-counts @/in 1 5", [(1, 7, 0, 2), (5, 7, 0, 2)]),
    ],
)
def test_streaming_jobs_on_arrivals(spark, run, tmp_path, command, expected):
    rows = [(1, 0, 1, START_TIME, 7), (2, 0, 2, LATER_TIME, 7)]
    frame(spark, rows, SCHEMAS["item_arrivals"]).write.parquet(f"{tmp_path}/in")
    assert collect_sorted_rows(run(f"{command} --state @/state")) == expected


def test_delays(spark, run, tmp_path):
    rows = [(1, 0, 1, LATER_TIME, 7), (2, 1, 1, START_TIME, 7)]
    frame(spark, rows, SCHEMAS["item_arrivals"]).write.parquet(f"{tmp_path}/in")
    assert collect_sorted_rows(run("delays @/in 1000")) == [
        (port, 1000, 2_000_000, 2, 0) for port in (None, 1)
    ]


def test_dense_areas(spark, run, tmp_path):
    rows = [
        (1, 0.0, 0.0, "A"),
        (2, 0.0, 1.0, "B"),
        (3, 5.0, 5.0, "A"),
        (4, None, 0.0, "A"),
    ]
    shops_df = frame(spark, rows, "shop bigint, lat double, lon double, chain string")
    shops_df.write.parquet(f"{tmp_path}/in")
    profiles_df = run("dense-areas @/in 1 2 --columns shop lat lon chain --profiles")
    assert collect_sorted_rows(profiles_df.select("area_id", "n", "n_b")) == [
        (None, 1, 0),
        (1, 2, 1),
    ]
