import random
from itertools import accumulate
from types import SimpleNamespace

import pytest

from fairtally.plans import joins, staging
from fairtally.plans.running import find_first_crossing, with_running_totals
from fairtally.plans.staging import cached, snapshot
from fairtally.sources.lines import read_numbered_lines
from tests.brute_force import group_by
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    assert_rows_equal,
    frame,
    collect_sorted_rows,
)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_with_hot_cold_missing_and_null_keys(
    spark, either_plan, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    keys = [1] * 30 + [None] * 20 + [9] * 10 + [2, 3, 3, 8]
    names = {1: "hot", None: "null", 2: "cold", 3: "cold", 4: "unused"}
    df = frame(spark, zip(keys, range(99)), "key int, serial int")
    lookup = snapshot(frame(spark, names.items(), "key int, name string"))
    left_join_rows = [(key, serial, names.get(key)) for serial, key in enumerate(keys)]
    expected = {
        "left": left_join_rows,
        "inner": [row for row in left_join_rows if row[2]],
        "semi": [row[:2] for row in left_join_rows if row[2]],
        "anti": [row[:2] for row in left_join_rows if not row[2]],
    }
    assert_rows_equal(joins.lookup_join(df, lookup, ["key"], how), expected[how])


@pytest.mark.parametrize("listed", [1, 500])
def test_affected_values_are_selected_and_replaced(spark, monkeypatch, listed):
    monkeypatch.setattr(joins, "LISTED_VALUES", listed)
    stored_df = spark.range(4).selectExpr(
        "DATE '2025-01-01' + int(id) AS day", "id AS value"
    )
    updates_df = stored_df.filter("value = 1").selectExpr("day", "10L AS value")
    affected = joins.AffectedValues(stored_df.filter("value IN (1, 3)"), "day")
    assert collect_sorted_rows(affected.select(stored_df).select("value")) == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(
        affected.replace(stored_df, updates_df).select("value")
    ) == [(0,), (2,), (10,)]


def test_running_totals_carry_across_blocks(spark, either_plan):
    rng = random.Random(1)
    rows = [
        (key, rng.randrange(-50, 50))
        for key in sorted(rng.sample(range(-900, 900), 300))
    ]
    keys, values = zip(*rows)
    df = frame(spark, rng.sample(rows, len(rows)), "key bigint, value bigint")
    result = with_running_totals(
        df, "key", total=("sum", "value"), top=("max", "value")
    )
    assert collect_sorted_rows(result) == list(
        zip(keys, values, accumulate(values), accumulate(values, max))
    )


def test_numbers_lines_when_file_count_exceeds_task_sort_limit(
    spark, split_plans, tmp_path
):
    files = {f"{n:02}.txt": [f"{n}:{line}" for line in range(n % 4)] for n in range(40)}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    numbered_df, count = read_numbered_lines(spark, str(tmp_path))
    expected = list(enumerate(line for lines in files.values() for line in lines))
    assert (collect_sorted_rows(numbered_df.drop("file_name")), count) == (
        expected,
        len(expected),
    )


def test_first_crossing_with_skewed_and_extreme_sort_keys(spark, either_plan):
    rng = random.Random(2)
    major_keys = [LONG_MIN, -1, 7, 7, 7, 8, LONG_MAX]
    rows = [
        (
            rng.choice([1, 400, 400, 650, 10**6]),
            rng.choice(major_keys),
            rng.randrange(-99, 99),
            w % 4,
        )
        for w in range(3000)
    ]
    expected = []
    for target, group_rows in group_by(rows, lambda row: row[0]).items():
        positions = sorted(group_by(group_rows, lambda row: row[1:3]).items())
        totals = accumulate(
            sum(row[3] for row in tied_rows) for _, tied_rows in positions
        )
        crossings = [
            (target, *sort_key, n)
            for (sort_key, _), n in zip(positions, totals)
            if n >= target
        ]
        expected += crossings[:1]
    df = frame(spark, rows, "target int, major bigint, minor int, weight int")
    result = find_first_crossing(df, ["target"], ["major", "minor"], "weight", "target")
    assert len(expected) == 3
    assert_rows_equal(result, expected)


def test_first_crossing_when_all_rows_share_one_sort_key(spark, split_plans):
    df = spark.range(100).selectExpr("5 AS position")
    assert collect_sorted_rows(find_first_crossing(df, [], ["position"], "1", 40)) == [
        (5, 100)
    ]
    assert (
        collect_sorted_rows(find_first_crossing(spark.range(100), [], ["id"], "1", 101))
        == []
    )


def test_snapshot_size_accounts_for_large_strings_and_arrays(spark):
    wide_snapshot = snapshot(
        spark.range(10).selectExpr("repeat('x', 1000)", "sequence(1, 500)")
    )
    assert wide_snapshot.rows == 10
    assert wide_snapshot.size_bytes >= 10 * (1000 + 8 * 500)


def test_cached_unpersists_only_dataframes_it_cached(spark):
    uncached_df = spark.range(3)
    precached_df = spark.range(4).cache()
    with cached(uncached_df), cached(precached_df):
        assert uncached_df.storageLevel.useMemory
    assert not uncached_df.storageLevel.useMemory
    assert precached_df.storageLevel.useMemory
    precached_df.unpersist()


@pytest.mark.parametrize(
    ("master", "setting", "expected"),
    [
        ("yarn", "hdfs:///shared", "hdfs:///shared"),
        ("local[2]", None, "own"),
        ("yarn", None, None),
    ],
)
def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode(
    monkeypatch, master, setting, expected
):
    monkeypatch.setattr(staging.tempfile, "mkdtemp", lambda prefix: "own")
    monkeypatch.setattr(
        staging, "atexit", SimpleNamespace(register=lambda *_, **__: None)
    )
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={staging.CHECKPOINT_SETTING: setting}
    )
    if expected:
        assert staging.get_shared_dir(session) == expected
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            staging.get_shared_dir(session)
