"""Tests for streaming burst detection: watermark-based closing, state size and crash recovery."""

import random
from datetime import timedelta

import pytest

from fairtally.plans.limits import SORT_ROWS
from fairtally.sources.store import SettingsMismatchError
from fairtally.streaming.bursts import PENDING_SPANS, OPEN_BURSTS, BurstsJob
from tests.brute_force import group_by
from tests.datasets import START_TIME
from tests.support import assert_rows_equal, collect_sorted_rows, settings
from tests.test_expiring_jobs import make_micro_batch

SECOND = timedelta(seconds=1)


def compute_expected_bursts(on_time_rows, gap, watermark):
    bursts = []
    for key, key_rows in group_by(on_time_rows, lambda row: (row[2], row[4])).items():
        for index, event_time in enumerate(sorted(row[3] for row in key_rows)):
            if not index or event_time - bursts[-1][2] > gap:
                bursts.append([key, event_time, event_time, 0])
            bursts[-1][2:] = event_time, bursts[-1][3] + 1
    return [
        (
            *key,
            START_TIME + first * SECOND,
            START_TIME + last * SECOND,
            cnt,
            last + gap >= watermark,
        )
        for key, first, last, cnt in bursts
    ]


def test_burst_closes_only_after_watermark_passes_gap(spark, tmp_path):
    def process_batch(*rows):
        job = BurstsJob(spark, tmp_path, 5 * SECOND, 20 * SECOND)
        job.absorb(make_micro_batch(spark, rows))
        bursts = collect_sorted_rows(
            job.result().filter("item = 7").drop("port", "item")
        )
        return [
            ((start - START_TIME) / SECOND, (end - START_TIME) / SECOND, *rest)
            for start, end, *rest in bursts
        ]

    assert process_batch((0, 0, 1, None, 7)) == []
    assert process_batch((1, 1, 1, 0, 7), (2, 1, 1, 10, 7)) == [
        (0, 0, 1, True),
        (10, 10, 1, True),
    ]
    assert process_batch((3, 2, 1, 5, 7), (4, 2, 1, 35, 8)) == [(0, 10, 3, True)]
    at_watermark = (5, 3, 1, 15, 7)
    late = (6, 3, 1, 14.999999, 7)
    assert process_batch(at_watermark, late, (7, 3, 1, 40.000001, None)) == [
        (0, 15, 4, False)
    ]

    quarantine_df = BurstsJob(spark, tmp_path, 5 * SECOND, 20 * SECOND).quarantine()
    assert dict(collect_sorted_rows(quarantine_df["seq", "reason"])) == {
        0: "invalid",
        6: "late",
        7: "invalid",
    }
    with pytest.raises(SettingsMismatchError):
        BurstsJob(spark, tmp_path, 6 * SECOND, 20 * SECOND)


@pytest.mark.parametrize(("gap", "delay", "sort_rows"), [(3, 10, 4), (0, 0, 1 << 18)])
def test_bursts_match_reference_after_each_micro_batch(
    spark, tmp_path, gap, delay, sort_rows
):
    rng, rows, on_time_rows, watermark = random.Random(7), [], [], float("-inf")
    for batch_id in range(150):
        rows.append((len(rows), batch_id, 1, batch_id, -1))
        for _ in range(9):
            seconds = batch_id - rng.choice([0, 0, rng.randrange(15)])
            rows.append(
                (
                    len(rows),
                    batch_id,
                    rng.choice([1, 2, None]),
                    seconds,
                    rng.randrange(9),
                )
            )
        on_time_rows += [row for row in rows[-10:] if row[3] >= watermark]
        watermark = batch_id - delay
        if batch_id in (40, 42, 47, 149):
            job = BurstsJob(spark, tmp_path, gap * SECOND, delay * SECOND)
            with settings(spark, {SORT_ROWS.setting: sort_rows}):
                job.absorb(make_micro_batch(spark, rows + rows[-5:]))
                assert_rows_equal(
                    job.result(), compute_expected_bursts(on_time_rows, gap, watermark)
                )
    assert 0 < job.quarantine().count() == len(rows) - len(on_time_rows)
    assert (
        job.store.read(OPEN_BURSTS)
        .groupBy("port", "item")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert 0 < job.store.read(PENDING_SPANS).count() <= 10 * (delay + 1)


def test_small_micro_batch_writes_few_rows_despite_large_state(spark, tmp_path):
    job = BurstsJob(spark, tmp_path, 2 * SECOND, 500 * SECOND)
    long_burst_rows = [(n, 0, 1, n / 4, -1) for n in range(4000)]
    job.absorb(
        make_micro_batch(
            spark, long_burst_rows + [(4000 + n, 0, 1, n, n) for n in range(1000)]
        )
    )
    existing_files = set(tmp_path.glob("*/*/*.parquet"))
    job.absorb(make_micro_batch(spark, [(5000, 1, 1, 1001, -1)]))
    new_files = [
        str(path) for path in set(tmp_path.glob("*/*/*.parquet")) - existing_files
    ]
    assert spark.read.schema("cnt bigint").parquet(*new_files).count() < 10
    assert job.open_bursts().count() > 500
    assert collect_sorted_rows(job.open_bursts().filter("item = -1").select("cnt")) == [
        (4001,)
    ]


def test_retry_after_crash_before_commit_does_not_duplicate_bursts(spark, tmp_path):
    class FailingBurstsJob(BurstsJob):
        fails = False

        def update(self, batch_df):
            super().update(batch_df)
            if self.fails:
                raise OSError("lost")

    job = FailingBurstsJob(spark, tmp_path, SECOND, SECOND)
    job.absorb(make_micro_batch(spark, [(0, 0, 1, 0, 7)]))
    job.fails, closing_batch = True, make_micro_batch(
        spark, [(1, 1, 1, 1, 7), (2, 1, 1, 9, 7)]
    )
    with pytest.raises(OSError, match="lost"):
        job.absorb(closing_batch)
    job = FailingBurstsJob(spark, tmp_path, SECOND, SECOND)
    assert job.closed_bursts().isEmpty()
    job.absorb(closing_batch)
    assert collect_sorted_rows(job.closed_bursts()) == [
        (1, 7, START_TIME, START_TIME + SECOND, 2)
    ]
