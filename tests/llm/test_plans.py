from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from fairtally.llm.plans.ids import add_bloom_filter_flag, deduplicate_by_id
from fairtally.llm.plans.ordering import KeyRanges, add_row_numbers
from fairtally.llm.plans.tiles import TILE_ROWS, assign_tiles
from fairtally.plans.limits import BROADCAST_BYTES, SORT_ROWS
from fairtally.plans.staging import snapshot
from tests.llm.corpora import make_documents_df
from tests.support import LONG_MAX, LONG_MIN, frame, collect_sorted_rows, settings


def test_tiles_generate_each_pair_once_and_skip_probe_only_pairs(spark):
    rows = [(0, node, node >= 30) for node in range(70)] + [
        (1, 70, False),
        (1, 71, True),
    ]
    nodes_df = spark.createDataFrame(rows, "cell bigint, node bigint, guest boolean")
    with settings(spark, {TILE_ROWS.setting: 8}):
        tiled_rows = assign_tiles(nodes_df, guest="guest").collect()
    tiles = defaultdict(lambda: ([], []))
    pair_counts = Counter()
    for row in tiled_rows:
        tiles[row.cell, row.low, row.high][row.second].append(row.node)
    for (_, low, high), (left, right) in tiles.items():
        assert max(len(left), len(right)) <= 16
        pair_counts.update(
            map(
                frozenset,
                combinations(left, 2) if low == high else product(left, right),
            )
        )
    expected_pairs = [
        (a, b) for a, b in combinations(rows, 2) if a[0] == b[0] and not (a[2] and b[2])
    ]
    assert pair_counts == Counter(frozenset((a[1], b[1])) for a, b in expected_pairs)


@pytest.mark.parametrize(("limit", "strangers"), [(1 << 20, 100), (64, 4500)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, strangers):
    df = spark.range(5000)
    with settings(spark, {BROADCAST_BYTES.setting: limit}):
        flagged_df = add_bloom_filter_flag(
            df, snapshot(df.filter("id % 10 = 0")), ["id"], "hit"
        ).filter("hit")
    flagged_ids = {row.id for row in flagged_df.collect()}
    assert (
        flagged_ids >= set(range(0, 5000, 10)) and len(flagged_ids) <= 500 + strangers
    )


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, "c"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
        (3, None),
    ]
    deduplicated_df = deduplicate_by_id(make_documents_df(spark, rows)).drop("source")
    assert collect_sorted_rows(deduplicated_df) == [
        (None, "d"),
        (None, "d"),
        (1, "b"),
        (2, "c"),
        (3, None),
    ]


def test_row_numbers_follow_key_order_beyond_double_precision(spark):
    keys = [None, LONG_MIN, -1, *range(2**62, 2**62 + 40), LONG_MAX - 1, LONG_MAX]
    df = frame(spark, [(key,) for key in reversed(keys)], "key bigint").repartition(3)
    numbered_df, row_count = add_row_numbers(df, ["key"], "number")
    assert (collect_sorted_rows(numbered_df), row_count) == (
        list(zip(keys, range(99))),
        len(keys),
    )


def test_key_range_sizes_stay_near_sort_limit_with_few_shuffle_partitions(spark):
    df = spark.range(100_000).selectExpr("id * id * id AS key")
    with settings(spark, {SORT_ROWS.setting: 2000}):
        range_sizes = dict(
            KeyRanges(df, "key").labelled("part").groupBy("part").count().collect()
        )
    assert sorted(range_sizes) == list(range(50)) and max(range_sizes.values()) < 3000
