import pytest

from fairtally.llm.cli import main
from tests.llm.corpora import make_documents_df
from tests.support import frame, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_df, *flags):
        input_df.write.parquet(f"{tmp_path}/in")
        main([command, f"{tmp_path}/in", f"{tmp_path}/out", *flags])
        return spark.read.parquet(f"{tmp_path}/out")

    return run_command


@pytest.mark.parametrize(
    ("flag", "expected"),
    [
        ("--no-keep-repeats", [(1, "menu\none"), (2, "two")]),
        ("--bitmaps", [(2, [1, 2])]),
    ],
)
def test_line_dedup(spark, run, flag, expected):
    docs = make_documents_df(spark, [(1, "menu\none\nmenu"), (2, "two\nMENU")])
    result_df = run("line-dedup", docs, "--min-chars=4", "--min-docs=2", flag)
    assert [row[:2] for row in collect_sorted_rows(result_df)] == expected


def test_divergence(spark, run):
    docs = make_documents_df(spark, [(1, "x x", "a"), (2, "y y", "b")])
    result_df = run("divergence", docs, "--min-docs=1", "--smoothing=1", "--scale=100")
    assert collect_sorted_rows(
        result_df.filter("source = 'a'").select("part", "item", "value")
    ) == [
        ("pair", "b", 100),
        ("term", "x", 25),
    ]


def test_hard_negatives_outputs_training_examples(spark, run, tmp_path):
    rows = [(0, [1.0], 1, "ask"), (1, [10.0], 1, "right"), (2, [9.0], 2, "wrong")]
    vectors_df = frame(
        spark, rows, "vec_id bigint, embedding array<double>, label int, text string"
    )
    examples_df = run(
        "hard-negatives", vectors_df, "--anchors=vec_id=0", f"--texts={tmp_path}/in"
    )
    assert collect_sorted_rows(examples_df) == [
        (0, "ask", 1, "right", 10 << 16, [(1, 2, 9 << 16, "wrong")])
    ]


def test_invalid_arguments_exit_before_reading_input(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["line-dedup", "missing", "unwritten", "--keep=all"])
    assert "keep must be" in capsys.readouterr().err
