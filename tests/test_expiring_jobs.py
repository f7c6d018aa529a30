"""Tests for jobs with expiring state: boundary conditions and state size."""

import random
from collections import Counter
from datetime import timedelta
from math import log2

import pytest

from fairtally.plans.limits import SORT_ROWS
from fairtally.sources.deliveries import Delivery
from fairtally.sources.tables import SCHEMAS
from fairtally.streaming.expiring import DEDUP_STATE, ExpiringDistinctJob
from fairtally.streaming.job import LEDGER
from fairtally.streaming.matches import BUFFERED_OCCURRENCES, CrossPortMatchesJob
from fairtally.streaming.recent import WAVES, RecentCountsJob
from tests.datasets import START_TIME
from tests.support import (
    assert_rows_equal,
    frame,
    parametrize_report_cases,
    collect_sorted_rows,
    settings,
    read_table_rows,
)

SECOND = timedelta(seconds=1)


def make_micro_batch(spark, rows):
    """Build a micro-batch from ``(seq, batch_id, port, seconds, item)`` rows."""
    timestamped_rows = [
        (*ids, None if seconds is None else START_TIME + seconds * SECOND, item)
        for *ids, seconds, item in rows
    ]
    return Delivery.of(frame(spark, timestamped_rows, SCHEMAS["item_arrivals"]))


def test_duplicates_refresh_ttl_and_idle_items_expire(spark, tmp_path):
    expected_statuses = {
        (1, 0, 1, 0, 7): "emitted",
        (2, 0, 2, -500, 7): "repeat",
        (3, 0, 1, 0, 8): "emitted",
        (4, 1, 1, 30, None): "invalid",
        (5, 2, 1, 20, 7): "repeat",
        (6, 2, 1, 0, 9): "emitted",
        (7, 2, 1, -0.000001, 6): "late",
        (8, 2, 1, None, 6): "invalid",
        (9, 2, 1, 30.000001, 6): "emitted",
        (10, 3, 1, 25, 8): "emitted",
        (11, 3, 1, 25, 7): "repeat",
        (640, 9000, 1, 900, 5): "emitted",
    }
    rows = list(expected_statuses)
    state_snapshots = []
    for batch_rows in (rows[:4] * 2, rows[4:9], rows[:11], rows[11:], rows):
        job = ExpiringDistinctJob(spark, tmp_path, 30 * SECOND)
        job.absorb(make_micro_batch(spark, batch_rows))
        state_snapshots.append(
            {row.item for row in job.store.read(DEDUP_STATE).collect()}
        )
    assert collect_sorted_rows(job.result()) == [
        (*row[:2], row[4], status) for row, status in expected_statuses.items()
    ]
    reasons_df = job.quarantine().select("seq", "reason")
    assert collect_sorted_rows(reasons_df) == [
        (4, "invalid"),
        (7, "late"),
        (8, "invalid"),
    ]
    assert job.emitted().count() == 6 and job.late_rows().isEmpty()
    assert state_snapshots[2] == {6, 7, 8} and state_snapshots[3] == state_snapshots[
        4
    ] == {5}
    assert collect_sorted_rows(job.store.read(LEDGER)) == [(10, 1, 9000, 9000)]


def test_cross_port_matches_equal_brute_force_with_bounded_state(spark, tmp_path):
    rng, rows, on_time_rows, max_event_time = random.Random(4), [], [], float("-inf")
    for batch_id in range(120):
        for _ in range(15):
            seconds = batch_id - rng.choice([0, 0, 0, rng.randrange(15)])
            port, item = rng.choice([1, 1, 1, 2, 3]), rng.choice([0, rng.randrange(9)])
            rows.append((len(rows), batch_id, port, seconds, item))
        on_time_rows += [row for row in rows[-15:] if row[3] >= max_event_time - 10]
        max_event_time = max(row[3] for row in rows)

    expected = []
    for seq, _, port, event_time, item in on_time_rows:
        candidates = [
            (other_time, other_seq, other_port)
            for other_seq, _, other_port, other_time, other_item in on_time_rows
            if other_item == item
        ]
        matches = [
            row
            for row in candidates
            if row[2] != port and event_time - 3 <= row[0] <= event_time
        ]
        expected += (
            [(seq, item, port, len(matches), *max(matches)[1:])] if matches else []
        )
    job = CrossPortMatchesJob(spark, tmp_path, 3 * SECOND, 10 * SECOND)
    with settings(spark, {SORT_ROWS.setting: 64}):
        for start in range(0, len(rows), 450):
            job.absorb(make_micro_batch(spark, rows[start : start + 450]))
            assert 0 < job.store.read(BUFFERED_OCCURRENCES).count() <= 14 * 15
    assert_rows_equal(job.result(), expected)
    assert 0 < job.quarantine().count() == len(rows) - len(on_time_rows)


def assert_estimates_within_bounds(estimates_df, arrival_counts, end_batch, lookbacks):
    last_batch_by_item = {item: batch_id for batch_id, item in sorted(arrival_counts)}
    exact_counts = Counter()
    for (batch_id, item), count in arrival_counts.items():
        exact_counts.update(
            {
                (lookback, item): count
                for lookback in lookbacks
                if batch_id > end_batch - 10 * lookback
            }
        )
    estimates = collect_sorted_rows(estimates_df)
    assert [row[:3] for row in estimates] == [
        (*key, last_batch_by_item[key[1]]) for key in sorted(exact_counts)
    ]
    prev_estimates = Counter()
    for seconds, item, _, estimate in estimates:
        assert (
            0.95 * exact_counts[seconds, item] < estimate <= exact_counts[seconds, item]
        )
        assert estimate >= prev_estimates[item]
        prev_estimates[item] = estimate


@parametrize_report_cases(["stream_recent_counts"])
def test_recent_counts_report_is_within_error_bounds(case, case_dir, outcome):
    rows = {
        row["seq"]: row for row in read_table_rows(case_dir, "item_arrivals")
    }.values()
    arrival_counts = Counter(
        (row["batch_id"], row["item"]) for row in rows if row["item"] is not None
    )
    assert outcome.columns == ["lookback_seconds", "item", "last_batch", "est_cnt"]
    assert_estimates_within_bounds(
        outcome, arrival_counts, max(row["batch_id"] for row in rows), [10, 60, 300]
    )


def test_estimates_all_lookbacks_after_each_micro_batch_with_bounded_state(
    spark, tmp_path
):
    batch_expr = "bigint(sqrt(id)) * 4"
    item_expr = f"CASE WHEN id % 3 > 0 THEN 0 WHEN {batch_expr} % 100 < 30 THEN 1 ELSE {batch_expr} DIV 50 END"
    arrivals_df = spark.range(90_000).selectExpr(
        "id AS seq", f"{batch_expr} AS batch_id", f"{item_expr} AS item"
    )
    for end_batch in (300, 400, 400, 1196):
        prefix_df = arrivals_df.filter(f"batch_id <= {end_batch}")
        job = RecentCountsJob(spark, tmp_path, horizon=60, epsilon=0.05)
        job.absorb(Delivery.of(prefix_df))
        arrival_counts = {
            row[:2]: row[2]
            for row in prefix_df.groupBy("batch_id", "item").count().collect()
        }
        assert_estimates_within_bounds(
            job.estimates(range(1, 61)), arrival_counts, end_batch, range(1, 61)
        )
    waves = job.store.read(WAVES).collect()
    assert min(mark.batch_id for wave in waves for mark in wave.marks) > 1196 - 600
    assert min(wave.last_batch for wave in waves) > 1196 - 600
    with pytest.raises(ValueError, match="look-backs"):
        job.estimates([61])


def test_state_size_is_logarithmic_for_item_in_every_batch(spark, tmp_path):
    job = RecentCountsJob(spark, tmp_path, horizon=5000, epsilon=0.05)
    arrivals_df = spark.range(50_000).selectExpr(
        "id AS seq", "id AS batch_id", "1L AS item"
    )
    job.absorb(Delivery.of(arrivals_df))
    assert len(job.store.read(WAVES).first().marks) <= 20 * (log2(50_000 / 20) + 2)
    estimates = job.estimates(range(1, 5001, 7)).collect()
    assert all(
        9.5 * seconds < estimate <= 10 * seconds for seconds, *_, estimate in estimates
    )
