"""Test incremental jobs under restarts, crashes and duplicate deliveries. Malformed lines are synthetic."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import pytest

from fairtally.functions.parsing import MalformedInputError
from fairtally.jobs import item_reports
from fairtally.operators.sticky import SamplingParams
from fairtally.sources import feeds, tables
from fairtally.sources.deliveries import Delivery, split_into_loads
from fairtally.sources.feeds import LiveFeed, ReplayFeed
from fairtally.sources.store import SettingsMismatchError
from fairtally.streaming import centers, counters, expiring, matches, recent, windows
from fairtally.streaming.ingest import QUARANTINE, IngestItemsJob
from fairtally.streaming.line_jobs import (
    BATCH_SIZES,
    DistinctItemsJob,
    FrequentItemsJob,
)
from tests.support import make_arrivals_df, frame, collect_sorted_rows
from tests.test_counting import BATCHES, SAMPLING, SHAPE

LINES_SCHEMA = tables.SCHEMAS["item_lines"]
SPARSE_SAMPLING = SamplingParams(2500, 0.05, 0.04, 0.5)
QUOTAS = {"A": 2, "B": 1}
JOBS = [
    (counters.HistogramJob, "item_arrivals", (), None),
    (counters.NewItemsJob, "item_arrivals", (), None),
    (counters.CountMinJob, "item_arrivals", (SHAPE,), (SHAPE.from_seed(1, 4),)),
    (counters.StickySamplingJob, "item_arrivals", (SPARSE_SAMPLING,), (SAMPLING,)),
    (counters.ThresholdAlertsJob, "item_arrivals", (25,), (26,)),
    (windows.MinuteFrequentItemsJob, "item_arrivals", (0.02,), (0.03,)),
    (windows.SlidingTopItemsJob, "item_arrivals", (60, 20, 3), (60, 20, 4)),
    (IngestItemsJob, "item_lines", (), None),
    (DistinctItemsJob, "item_lines", (2500,), (2501,)),
    (
        FrequentItemsJob,
        "item_lines",
        (SPARSE_SAMPLING, SHAPE.from_seed(2, 16)),
        (SPARSE_SAMPLING, SHAPE),
    ),
    (centers.DailyCentersJob, "pickups", (QUOTAS,), ({"A": 3},)),
    (centers.FairCentersJob, "points", (QUOTAS,), ({"A": 3},)),
]
SECOND = timedelta(seconds=1)
ALL_JOBS = [
    *JOBS,
    (expiring.ExpiringDistinctJob, "item_arrivals", (200 * SECOND,), (SECOND,)),
    (
        matches.CrossPortMatchesJob,
        "item_arrivals",
        (SECOND, 300 * SECOND),
        (SECOND, SECOND),
    ),
    (recent.RecentCountsJob, "item_arrivals", (300, 0.05), (300, 0.1)),
]


def write_batches(folder, batches, start=0):
    folder.mkdir(exist_ok=True)
    for batch_id, batch in enumerate(batches, start):
        path = folder / f"{batch_id}.txt"
        path.write_text("".join(f"{line}\n" for line in batch))
        os.utime(path, (1_700_000_000 + batch_id,) * 2)
    return str(folder)


def lose_power(*_):
    raise OSError("power cut")


def read_source_table(spark, data_dir, table):
    if table == "points":
        return tables.points(spark, data_dir, "batch_id")
    return tables.read(spark, data_dir, table)


def run_calm_and_troubled(spark, data_dir, folder, kind, table, arguments):
    """Run a job on a single delivery as a baseline, then with restarts, a crash and duplicate deliveries."""
    source_df = read_source_table(spark, data_dir, table)
    full_load, (first_load, second_load) = Delivery.of(source_df), split_into_loads(
        source_df, 2
    )
    baseline_job = kind(spark, folder / "calm", *arguments)
    baseline_job.absorb(full_load)

    def restart_job():
        return kind(spark, folder / "troubled", *arguments)

    restart_job().absorb(first_load)
    failing_job = restart_job()
    failing_job.store._folder.publish_text = lose_power
    with pytest.raises(OSError, match="power cut"):
        failing_job.absorb(second_load)
    for delivery in (first_load, full_load, second_load):
        restart_job().absorb(delivery)
    return baseline_job, restart_job()


@pytest.fixture(scope="module")
def finished_jobs(spark, awkward_dir, tmp_path_factory):
    run_job = partial(run_calm_and_troubled, spark, awkward_dir)
    with ThreadPoolExecutor(4) as pool:
        return {
            job[0]: pool.submit(run_job, tmp_path_factory.mktemp("job"), *job[:3])
            for job in ALL_JOBS
        }


@pytest.mark.parametrize("kind", [job[0] for job in ALL_JOBS])
def test_job_is_idempotent_under_crash_and_redelivery(finished_jobs, kind):
    baseline_job, recovered_job = finished_jobs[kind].result()
    assert (
        collect_sorted_rows(recovered_job.result())
        == collect_sorted_rows(baseline_job.result())
        != []
    )


@pytest.mark.parametrize(
    ("kind", "others"), [(job[0], job[3]) for job in ALL_JOBS if job[3]]
)
def test_resuming_with_different_arguments_raises(spark, finished_jobs, kind, others):
    baseline_job, _ = finished_jobs[kind].result()
    with pytest.raises(SettingsMismatchError):
        kind(spark, baseline_job.state_dir, *others)


def test_frequent_items_match_known_values_across_restart(spark, tmp_path):
    def run_report():
        feed = feeds.read_text_lines(spark, str(tmp_path / "in"), files_per_batch=1)
        return item_reports.frequent_items(
            spark, feed, tmp_path / "state", SAMPLING, SHAPE
        )

    write_batches(tmp_path / "in", BATCHES[:1])
    assert collect_sorted_rows(run_report()) == [
        ("count_min", 5, 1, 1),
        ("exact", 1, 2, None),
        ("sticky", 1, 2, 3),
    ]
    write_batches(tmp_path / "in", BATCHES[1:], start=1)
    assert collect_sorted_rows(run_report()) == [
        *[("count_min", *entry, 3) for entry in [(1, 5), (5, 1), (6, 1)]],
        *[("exact", *entry, None) for entry in [(1, 5), (2, 2), (4, 2)]],
        *[("sticky", *entry, 6) for entry in [(1, 5), (2, 2), (4, 2)]],
    ]


def test_sizes_and_malformed_lines_are_recorded_for_accepted_batches_only(
    spark, tmp_path
):
    rows = [
        (1, 0, "+7"),
        (1, 0, "+7"),
        (2, 1, "x"),
        (3, 2, "007"),
        (4, 2, "-9"),
        (5, 3, "y"),
    ]
    job = DistinctItemsJob(spark, tmp_path, threshold=2)
    job.absorb(Delivery.of(frame(spark, rows, LINES_SCHEMA)))
    job.absorb(Delivery.of(frame(spark, [(6, 4, "8")], LINES_SCHEMA)))
    assert job.finished
    assert collect_sorted_rows(job.result()) == [(3, 2, 7)]
    assert collect_sorted_rows(job.store.read(BATCH_SIZES)) == [(0, 1), (2, 2)]
    assert collect_sorted_rows(job.store.read(QUARANTINE)) == [(2, 1, "x", "malformed")]


def test_ingest_handles_out_of_order_rows_and_late_duplicates(spark, tmp_path):
    job = IngestItemsJob(spark, tmp_path)
    initial_rows = [(5, 2, "1"), (6, 2, None)]
    for rows in (initial_rows, [(9, 7, "1")], [(1, 0, "3"), *initial_rows]):
        job.absorb(Delivery.of(frame(spark, rows, LINES_SCHEMA)))
    assert collect_sorted_rows(job.result()) == [(1, 0, 3), (5, 2, 1), (9, 7, 1)]
    assert collect_sorted_rows(job.store.read(QUARANTINE)) == [(6, 2, None, "empty")]


@pytest.mark.parametrize(
    ("kind", "arguments"), [(IngestItemsJob, ()), (DistinctItemsJob, (9,))]
)
def test_batch_is_redelivered_after_strict_mode_failure(
    spark, tmp_path, kind, arguments
):
    feed = feeds.read_text_lines(spark, write_batches(tmp_path / "in", [[1, "1.5"]]))
    strict_job = kind(spark, tmp_path / "state", *arguments, strict=True)
    with pytest.raises(MalformedInputError, match="'1.5'"):
        feed.send_to(strict_job)
    assert strict_job.last_batch is None
    lenient_job = kind(spark, tmp_path / "state", *arguments)
    feed.send_to(lenient_job)
    assert (
        lenient_job.result().count() == lenient_job.store.read(QUARANTINE).count() == 1
    )


def test_non_resumable_source_adds_to_stored_state(spark, tmp_path):
    for name, batch in (("first", [1, 2]), ("second", [2, 3, 3])):
        lines_df = spark.readStream.text(write_batches(tmp_path / name, [batch])).toDF(
            "line"
        )
        feed = LiveFeed(lines_df, resumable=False)
        report_df = item_reports.distinct_items(
            spark, feed, tmp_path / "state", threshold=99
        )
    assert collect_sorted_rows(report_df) == [(5, 3, 3)]


def test_raw_lines_continue_batch_ids_after_archive_replay(spark, tmp_path):
    job = DistinctItemsJob(spark, tmp_path / "state", threshold=99)
    ReplayFeed(frame(spark, [(1, 40, "7")], LINES_SCHEMA)).send_to(job)
    for start, batch in enumerate([[7, 8], [9]]):
        folder = write_batches(tmp_path / "in", [batch], start)
        feeds.read_text_lines(spark, folder, files_per_batch=1).send_to(job)
    assert collect_sorted_rows(job.store.read(BATCH_SIZES)) == [
        (40, 1),
        (41, 2),
        (42, 1),
    ]


@pytest.mark.parametrize(("threshold", "timeout"), [(2, None), (99, 4)])
def test_unbounded_feed_stops_at_threshold_or_timeout(
    spark, tmp_path, threshold, timeout
):
    folder = write_batches(tmp_path / "in", [[1, 2, 2]])
    feed = feeds.read_text_lines(
        spark, folder, 1, interval=feeds.SOCKET_INTERVAL, timeout=timeout
    )
    report_df = item_reports.distinct_items(spark, feed, tmp_path / "state", threshold)
    assert collect_sorted_rows(report_df) == [(3, 2, 2)]
    assert not spark.streams.active


def test_socket_feed_is_created_without_connecting(spark):
    feed = feeds.read_socket_lines(spark, "feeds.invalid", 7101)
    assert feed.rows.isStreaming and feed.rows.dtypes == [("line", "string")]
    assert (feed.interval, feed.resumable) == ("100 milliseconds", False)


def test_replay_delivers_whole_batches_in_order(spark):
    class RecordingJob:
        finished, last_batch, seen = False, None, []

        def absorb(self, delivery):
            batch_ids = sorted(row.batch_id for row in delivery.rows.collect())
            assert (
                delivery.first_batch <= batch_ids[0]
                and batch_ids[-1] == delivery.last_batch
            )
            self.seen.append(batch_ids)

    batch_sizes = [3, 1, 30, 2, 2, 9, 1, 4]
    archive_df = make_arrivals_df(
        spark, *([0] * size for size in batch_sizes)
    ).repartition(5)
    ReplayFeed(archive_df, deliveries=12).send_to(RecordingJob())
    assert len(RecordingJob.seen) > 3
    assert sum(RecordingJob.seen, []) == [
        batch_id for batch_id, size in enumerate(batch_sizes) for _ in range(size)
    ]
    assert sum(len(set(batch_ids)) for batch_ids in RecordingJob.seen) == len(
        batch_sizes
    )


def test_late_data_replaces_frequent_item_only_in_affected_minute(spark, tmp_path):
    noon = datetime(2025, 1, 1, 12, 0)
    later = datetime(2025, 1, 1, 12, 5)
    job = windows.MinuteFrequentItemsJob(spark, tmp_path, phi=0.5)
    schema = "seq bigint, batch_id bigint, sent_at timestamp_ntz, item bigint"
    job.absorb(Delivery.of(frame(spark, [(1, 0, noon, 7), (2, 0, later, 9)], schema)))
    assert collect_sorted_rows(job.result()) == [(noon, 7, 1, 1), (later, 9, 1, 1)]
    job.absorb(
        Delivery.of(frame(spark, [(seq, 1, noon, 8) for seq in (3, 4, 5)], schema))
    )
    assert collect_sorted_rows(job.result()) == [(noon, 8, 3, 4), (later, 9, 1, 1)]


def test_depot_load_deduplicates_across_restarts(spark, tmp_path):
    schema = tables.SCHEMAS["pickups"]
    noon = datetime(2025, 1, 1, 12)
    depots_df = frame(
        spark, [(1, [0.0, 0.0])], "depot_id bigint, features array<double>"
    )
    pickup = (1, 5, noon, 3.0, 4.0, "A")
    for rows in ([pickup], [pickup], [pickup, (2, 0, noon, 1.0, 0.0, "B")]):
        frame(spark, rows, schema).write.mode("append").parquet(
            f"{tmp_path}/pickups.parquet"
        )
        job = centers.DepotLoadJob(spark, tmp_path / "state", depots_df)
        LiveFeed(tables.read_stream(spark, str(tmp_path), "pickups")).send_to(job)
    assert collect_sorted_rows(job.result()) == [(1, noon.date(), 2, 1, 1, 5.0)]
    with pytest.raises(SettingsMismatchError):
        centers.DepotLoadJob(spark, tmp_path / "state", depots_df.limit(0))


def test_counter_state_stays_bounded_when_frequent_item_changes(spark, tmp_path):
    schema = "seq bigint, batch_id bigint, port bigint, item bigint"
    results = []
    for batch_id, items in enumerate([[1] * 6 + [2, 2, 3, 4, 5], [9] * 20 + [6, 7, 8]]):
        batch_df = frame(
            spark,
            [(99 * batch_id + i, batch_id, 7, item) for i, item in enumerate(items)],
            schema,
        )
        for _ in range(2):
            job = counters.UnboundedFrequentItemsJob(
                spark, tmp_path, phi=0.5, epsilon=0.25
            )
            job.absorb(Delivery.of(batch_df))
        results.append(collect_sorted_rows(job.result()))
    assert results == [[(7, 1, 5, 11)], [(7, 9, 19, 34)]]
    assert collect_sorted_rows(job.store.read(counters.PORT_COUNTERS)) == [
        (7, 1, 4),
        (7, 9, 19),
    ]


def test_sliding_top_k_supports_more_than_1000_items(spark, tmp_path):
    arrivals_df = spark.range(2000).selectExpr(
        "id AS seq",
        "0L AS batch_id",
        "TIMESTAMP_NTZ '2025-01-01' AS sent_at",
        "-(id % 1500) AS item",
    )
    job = windows.SlidingTopItemsJob(spark, tmp_path, length=10, slide=10, top=1200)
    job.absorb(Delivery.of(arrivals_df))
    ranked = [
        *((item, 2) for item in range(-499, 1)),
        *((item, 1) for item in range(-1499, -799)),
    ]
    expected = [(rank, *entry) for rank, entry in enumerate(ranked, 1)]
    assert collect_sorted_rows(job.result().drop("window_start")) == expected
