"""Test the correctness and scan cost of finding when Count-Min first flags an item as frequent."""

import random
from collections import Counter

from fairtally.functions.hashing import SketchShape
from fairtally.operators.alarms import count_min_first_alarm
from fairtally.operators.frequency import deduplicate_arrivals
from fairtally.plans.limits import SORT_ROWS
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    assert_rows_equal,
    frame,
    collect_sorted_rows,
    settings,
    watched,
)

SHAPE = SketchShape.from_seed(depth=3, width=4)
ITEMS_SCHEMA = "seq bigint, item bigint"


def replay_count_min(rows, threshold):
    """Compute the expected first alarms by updating a Count-Min sketch one row at a time."""
    counters = Counter()
    exact_counts = Counter()
    first_alarm_seq = {}
    first_exact_seq = {}
    for seq, item in sorted(rows):
        cells = [
            (row, (a * item + b) % SHAPE.prime % SHAPE.width)
            for row, a, b in SHAPE.pairs
        ]
        counters.update(cells)
        exact_counts[item] += 1
        if min(counters[cell] for cell in cells) >= threshold:
            first_alarm_seq.setdefault(item, seq)
        if exact_counts[item] >= threshold:
            first_exact_seq.setdefault(item, seq)
    return [
        (item, seq, first_exact_seq.get(item), exact_counts[item])
        for item, seq in first_alarm_seq.items()
    ]


def stream(length):
    """Generate skewed ``(seq, item)`` rows in which about half have the same item."""
    rng = random.Random(5)
    return [(seq, max(0, rng.randint(-30, 30))) for seq in range(length)]


def test_sketch_alarms_and_exact_counts_share_input_scans(spark):
    rows = stream(2000)
    items_df, rows_scanned = watched(frame(spark, rows, ITEMS_SCHEMA))
    with settings(spark, {SORT_ROWS.setting: 600}):
        assert_rows_equal(
            count_min_first_alarm(items_df, SHAPE, 35), replay_count_min(rows, 35)
        )
    assert rows_scanned.value <= 5 * len(rows)


def test_first_alarm_is_exact_with_skewed_seq_distribution(spark):
    rows = [(LONG_MIN, LONG_MAX), *stream(2000), (LONG_MAX, LONG_MIN)]
    with settings(spark, {SORT_ROWS.setting: 600}):
        assert_rows_equal(
            count_min_first_alarm(frame(spark, rows, ITEMS_SCHEMA), SHAPE, 90),
            replay_count_min(rows, 90),
        )


def test_handles_duplicates_nulls_and_tied_seqs(spark):
    arrivals_df = frame(
        spark, [(None, 7), (1, 7), (1, 7), (1, 8), (2, None), (3, 8)], ITEMS_SCHEMA
    )
    items_df = deduplicate_arrivals(arrivals_df, "item")
    single_cell_shape = SketchShape.from_seed(depth=1, width=1)
    assert collect_sorted_rows(
        count_min_first_alarm(items_df, single_cell_shape, 2)
    ) == [(7, 1, 1, 2), (8, 1, 3, 2)]
    assert (
        collect_sorted_rows(count_min_first_alarm(items_df, single_cell_shape, 5)) == []
    )
    assert (
        collect_sorted_rows(
            count_min_first_alarm(items_df.limit(0), single_cell_shape, 1)
        )
        == []
    )
