"""Test reports against hand-computed results covering ties, exact thresholds and window bounds."""

from datetime import datetime, timedelta
from math import hypot, nan

import pytest

from fairtally.queries import reports
from fairtally.sources import tables
from tests import datasets
from tests.support import assert_rows_equal

NOON = datetime(2025, 1, 1, 12)


def at(seconds):
    return None if seconds is None else NOON + timedelta(seconds=seconds)


def make_arrival_rows(*rows):
    """Add ``seq`` to ``(batch_id, port, seconds after noon, item)`` rows and duplicate the first."""
    arrivals = [
        (seq, batch, port, at(time), item)
        for seq, (batch, port, time, item) in enumerate(rows)
    ]
    return [*arrivals, arrivals[0]]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **table_rows):
        return reports()[name](
            spark,
            datasets.write(tmp_path, dict.fromkeys(tables.SCHEMAS, ()) | table_rows),
        )

    return run_report


def test_frequent_items_runs(report):
    # The sketch's only row hashes by item mod 4, so items 1 and 5 collide, as do 2 and 6.
    batches = [1, 1, 2, 5], [1, 2, 3, 6], [1, 1, 4, 4], [9, 9]
    stream = make_arrival_rows(
        *((b, 7, 0, item) for b, batch in enumerate(batches) for item in batch)
    )
    runs = {
        (8, 0.25, 0.125, 0.5, 1, 4, 7): ("ok", 17, 8, 2, 4),
        (9, 0.25, 0.125, 0.5, 1, 4, 7): ("ok", 17, 12, 3, 3),
        (20, 0.25, 0.125, 0.5, 1, 4, 7): ("ok", 17, 14, 1, 2),
        (8, 0.25, 0.125, 0.5, 1, 4, None): ("ok", 17, 0, 0, 0),
        (0, 1.0, 2.0, 2.0, 9, 0, 7): ("bad_phi", None, None, None, None),
        (8, 0.25, 0.25, 0.5, 1, 4, 7): ("bad_epsilon", None, None, None, None),
        (8, 0.25, 0.125, None, 1, 4, 7): ("bad_delta", None, None, None, None),
        (8, 0.25, 0.125, 0.5, 2, 4, 7): ("bad_size", None, None, None, None),
    }
    run_rows = [(run_id, *run) for run_id, run in enumerate(runs)]
    actual = report(
        "frequent_items_runs",
        item_arrivals=stream,
        stream_runs=run_rows,
        hash_pairs=[(0, 1, 0)],
    )
    assert_rows_equal(
        actual, [(run_id, *outcome) for run_id, outcome in enumerate(runs.values())]
    )


def test_frequent_item_changes(report):
    # The threshold is 3 for 200 occurrences and 2 for 199. The fourth minute has no adjacent minute.
    counts_by_time = {
        59.999999: {1: 3, 2: 2, 3: 3, 9: 192},
        60: {1: 1, 2: 2, 4: 2, 9: 194},
        180: {5: 9},
        None: {1: 9},
    }
    rows = [
        (0, 1, time, item)
        for time, counts in counts_by_time.items()
        for item, n in counts.items()
        for _ in range(n)
    ]
    changes = [
        (1, "left", 1, 3),
        (2, "entered", 2, 2),
        (3, "left", 0, 3),
        (4, "entered", 2, 0),
    ]
    actual = report("frequent_item_changes", item_arrivals=make_arrival_rows(*rows))
    assert_rows_equal(actual, [(at(60), *change) for change in changes])


def test_count_min_range_estimate(report):
    # Items 8191 apart collide in every sketch row. Items 2048 apart collide in only four rows.
    hash_pairs = [*((row, 1, row) for row in range(4)), (4, 5, 0)]
    stream = make_arrival_rows(
        *(
            (0, 1, *row)
            for row in [(0, 5), (59.9, 8196), (60, 5), (61, 2053), (None, 5)]
        )
    )
    probes = {
        (5, None, None): 3,
        (5, 0, 60): 2,
        (5, 0.000001, 60.000001): 1,
        (5, 60, 60): 0,
        (5, 120, 0): 0,
        (2053, None, 61): 1,
        (6, None, None): 0,
        (None, None, None): None,
    }
    probe_rows = [
        (probe_id, item, at(start), at(end))
        for probe_id, (item, start, end) in enumerate(probes)
    ]
    actual = report(
        "count_min_range_estimate",
        item_arrivals=stream,
        item_probes=probe_rows,
        hash_pairs=hash_pairs,
    )
    assert_rows_equal(
        actual,
        [(*probe[:2], count) for probe, count in zip(probe_rows, probes.values())],
    )


def test_port_item_overlap(report):
    items_by_port = {3: [1, 2, 2, None], -1: [2, 1, 5], 8: [7], 9: [None]}
    stream = make_arrival_rows(
        *((0, port, 0, item) for port, items in items_by_port.items() for item in items)
    )
    expected = [(-1, 3, 3, 2, 2, 3), (-1, 8, 3, 1, 0, 4), (3, 8, 2, 1, 0, 3)]
    assert_rows_equal(report("port_item_overlap", item_arrivals=stream), expected)


def test_pickup_hotspots(report):
    # A hotspot needs 2 of the 1499 pickups with valid coordinates; with 1500 it would need 3.
    locations = [(0.0, 0.0049, "A")] * 1495 + [(0.0049, 0.0, "a"), (0.005, 0.0, "A")]
    locations += [
        (-0.0001, 0.0, "B"),
        (-0.005, 0.0, "A"),
        (90.0001, 0.0, "A"),
        (nan, 0.0, "A"),
    ]
    rows = [
        (pickup_id, 0, None, *location) for pickup_id, location in enumerate(locations)
    ]
    depots = [(7, 3.0025, 4.0025, "A"), (4, 3.0025, 4.0025, None), (1, None, 0.0, "A")]
    actual = report("pickup_hotspots", pickups=[*rows, rows[1496]], depots=depots)
    assert_rows_equal(
        actual, [(0, 0, 1496, 1495, 0, 4, 5.0), (-1, 0, 2, 1, 1, 4, hypot(3.005, 4))]
    )


def test_stream_sliding_top_items(report):
    late_rows = [(2, 1, 9.999999, 20), (2, 2, 9.999999, 20), (1, 1, None, 30)]
    stream = make_arrival_rows(
        *((0, 1, 10, item) for item in range(10, -1, -1)), *late_rows
    )
    early = [(20, 2)]
    tied = [(item, 1) for item in range(10)]
    windows = {
        -50: early,
        **dict.fromkeys(range(-40, 1, 10), early + tied[:9]),
        10: tied,
    }
    expected = [
        (at(start), rank, *entry)
        for start, top_items in windows.items()
        for rank, entry in enumerate(top_items, 1)
    ]
    assert_rows_equal(
        report("stream_sliding_top_items", item_arrivals=stream), expected
    )


def test_count_min_build_rejects_too_few_hash_pairs(report):
    with pytest.raises(
        ValueError, match="3 hash pairs are needed, but the table has 1"
    ):
        report("count_min_build", hash_pairs=[(0, 1, 0)])
