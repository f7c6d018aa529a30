"""Test recommended watermark delays against hand-computed rows and a streaming job that uses them."""

import random
from datetime import timedelta

import pytest

from fairtally.operators.lateness import (
    compute_required_delays,
    compute_port_delays,
    with_lateness,
)
from fairtally.sources.feeds import ReplayFeed
from fairtally.sources.tables import SCHEMAS
from fairtally.streaming.expiring import QUARANTINE
from fairtally.streaming.matches import CrossPortMatchesJob
from tests.datasets import START_TIME
from tests.support import frame, collect_sorted_rows

MICROSECOND = timedelta(microseconds=1)


def test_only_earlier_batches_advance_the_watermark(spark):
    batch_offsets = [(1, 50), (1, 0), (4, 40), (4, 90), (5, 50), (9, 89), (9, 90)]
    rows = [
        (batch, START_TIME + offset * MICROSECOND) for batch, offset in batch_offsets
    ]
    rows += [(2, None), (None, START_TIME + timedelta(days=1))]
    events_df = frame(spark, rows, "upload bigint, at timestamp_ntz")
    lateness_df = with_lateness(events_df, "upload", "at")
    assert [row[2] for row in collect_sorted_rows(lateness_df)] == [
        0,
        0,
        10,
        0,
        40,
        1,
        0,
    ]
    assert collect_sorted_rows(
        compute_required_delays(lateness_df, [], [571, 572, 1000, 1000])
    ) == [
        (571, 0, 7, 3),
        (572, 1, 7, 2),
        (1000, 40, 7, 0),
    ]


def test_recommended_delay_predicts_late_row_count_and_is_minimal(spark, tmp_path):
    rng = random.Random(1)
    times = (
        START_TIME + (1000 * seq - rng.randrange(90_000)) * MICROSECOND
        for seq in range(200)
    )
    rows = [(seq, seq // 10, seq % 3, time, seq % 7) for seq, time in enumerate(times)]
    arrivals_df = frame(spark, rows + rows[:30], SCHEMAS["item_arrivals"])
    recommendation = (
        compute_port_delays(arrivals_df, [900]).filter("port IS NULL").first()
    )

    def count_late_rows(delay):
        job = CrossPortMatchesJob(
            spark, f"{tmp_path}/{delay}", MICROSECOND, delay * MICROSECOND
        )
        ReplayFeed(arrivals_df, deliveries=1).send_to(job)
        return job.store.read(QUARANTINE).count()

    assert recommendation.n == 200
    assert count_late_rows(recommendation.delay_micros) == recommendation.n_late <= 20
    assert count_late_rows(recommendation.delay_micros - 1) > 20


@pytest.mark.parametrize("permilles", [[], [0], [500, 1001]])
def test_rejects_invalid_permilles(spark, permilles):
    with pytest.raises(ValueError, match="permilles"):
        compute_required_delays(frame(spark, [], "delay_micros bigint"), [], permilles)
