import random

import pytest

from fairtally.plans.limits import SORT_ROWS, TASK_VALUES
from fairtally.streaming import matches
from fairtally.streaming.expiring import QUARANTINE
from fairtally.streaming.matches import (
    SLOT_SIZES,
    BUFFERED_OCCURRENCES,
    CrossPortMatchesJob,
)
from tests.support import assert_rows_equal, collect_sorted_rows, settings
from tests.test_expiring_jobs import SECOND, make_micro_batch


def assert_matches_brute_force(spark, state_dir, window):
    """Process a hot item and some rare ones out of order, and compare with a brute-force self-join."""
    rng, expected = random.Random(3), []
    rows = [
        (
            seq,
            seq // 200,
            rng.randrange(3),
            rng.randrange(120) / 2,
            max(0, rng.randint(-20, 9)),
        )
        for seq in range(400)
    ]
    for seq, _, port, event_time, item in rows:
        candidates = [
            (t, s, p)
            for s, _, p, t, other_item in rows
            if other_item == item and p != port
        ]
        if in_window := [
            c for c in candidates if event_time - window <= c[0] <= event_time
        ]:
            expected.append((seq, item, port, len(in_window), *max(in_window)[1:]))
    job = CrossPortMatchesJob(spark, state_dir, window * SECOND, 100 * SECOND)
    job.absorb(make_micro_batch(spark, rows[:200]))
    job.absorb(make_micro_batch(spark, rows[200:]))
    assert_rows_equal(job.result(), expected)


@pytest.mark.parametrize("window", [0, 3])
def test_periods_that_fit_in_one_task_skip_running_totals(
    spark, tmp_path, monkeypatch, window
):
    monkeypatch.delattr(matches, "Timelines")
    assert_matches_brute_force(spark, tmp_path, window)


def test_mix_of_skewed_and_small_periods_preserves_all_matches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(matches, "_BUCKET_ROWS", 10)
    with settings(spark, {TASK_VALUES.setting: 150}):
        assert_matches_brute_force(spark, tmp_path, 3)


@pytest.mark.parametrize("sort_rows", [8, 1000])
def test_micro_batch_scans_buffered_occurrences_once(
    spark, tmp_path, monkeypatch, sort_rows
):
    job = CrossPortMatchesJob(spark, tmp_path, 3 * SECOND, 100 * SECOND)
    job.absorb(make_micro_batch(spark, [(seq, 0, 1, seq, 7) for seq in range(20)]))
    rows_scanned = spark.sparkContext.accumulator(0)
    original_read = job.store.read

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    def spy_read(table):
        return (
            original_read(table).mapInArrow(count_scanned_rows, table.schema)
            if table is BUFFERED_OCCURRENCES
            else original_read(table)
        )

    monkeypatch.setattr(job.store, "read", spy_read)
    with settings(spark, {SORT_ROWS.setting: sort_rows}):
        job.absorb(
            make_micro_batch(
                spark, [(20 + offset, 1, 2, offset, 7) for offset in range(20)]
            )
        )
    assert (rows_scanned.value, job.result().count()) == (20, 40)


def test_quarantine_is_written_only_for_micro_batches_with_late_rows(spark, tmp_path):
    job = CrossPortMatchesJob(spark, tmp_path, 3 * SECOND, 100 * SECOND)
    ignored_rows = [(2, 0, 1, None, 7), (3, 0, 1, 500, None)]
    job.absorb(
        make_micro_batch(
            spark, [(0, 0, 1, 500, 7), (1, 0, 2, 501, 7), *ignored_rows] * 2
        )
    )
    assert job.store.part_count(QUARANTINE) == 0

    job.absorb(make_micro_batch(spark, [(4, 1, None, 400, 7), (5, 1, 2, 0, 7)] * 2))
    assert collect_sorted_rows(job.quarantine().select("seq", "reason")) == [
        (4, "late"),
        (5, "late"),
    ]
    assert collect_sorted_rows(job.result()) == [(1, 7, 2, 1, 0, 1)]


def test_period_that_becomes_skewed_across_micro_batches_is_split(
    spark, tmp_path, monkeypatch
):
    job = CrossPortMatchesJob(spark, tmp_path, 3 * SECOND, 100 * SECOND)
    split_calls = []
    original_partners = matches._partners
    monkeypatch.setattr(
        matches,
        "_partners",
        lambda *args: split_calls.append(1) or original_partners(*args),
    )
    with settings(spark, {TASK_VALUES.setting: 150}):
        for port in (0, 1):
            job.absorb(
                make_micro_batch(
                    spark, [(20 * port + n, port, port, 1, 7) for n in range(20)]
                )
            )
            assert len(split_calls) == port
    expected = [
        (seq, 7, seq // 20, 20, 39 - seq // 20 * 20, 1 - seq // 20) for seq in range(40)
    ]
    assert_rows_equal(job.result(), expected)


@pytest.mark.parametrize("has_sizes", [True, False])
def test_matching_handles_nulls_and_duplicates_in_state_after_restart(
    spark, tmp_path, has_sizes
):
    initial_rows = [
        (0, 0, None, 1, 7),
        (1, 0, 1, 2, 7),
        (2, 0, 1, 2, None),
        (3, 0, 1, None, 7),
    ]
    job = CrossPortMatchesJob(spark, tmp_path, 3 * SECOND, 100 * SECOND)
    job.absorb(make_micro_batch(spark, initial_rows * 2))
    if not has_sizes:
        with job.store.transaction():
            job.store.evict(SLOT_SIZES, 2**63)
    job = CrossPortMatchesJob(spark, tmp_path, 3 * SECOND, 100 * SECOND)
    job.absorb(
        make_micro_batch(spark, [*initial_rows, (4, 1, 2, 3, 7), (4, 1, 2, 3, 7)])
    )
    assert collect_sorted_rows(job.result()) == [
        (1, 7, 1, 1, None, None),
        (4, 7, 2, 2, 1, 1),
    ]

    job.absorb(make_micro_batch(spark, [(5, 2, 1, 1000, 7)]))
    assert (
        job.store.part_count(SLOT_SIZES)
        == job.store.part_count(BUFFERED_OCCURRENCES)
        == 1
    )
