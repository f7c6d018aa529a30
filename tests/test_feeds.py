"""Test that feeds do bounded work and lose no rows in any order. Malformed lines are synthetic."""

import json
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from math import floor

import pyarrow.parquet as pq
import pytest

from fairtally.functions.hashing import SketchShape
from fairtally.jobs import item_reports
from fairtally.operators.frequency import build_item_histogram
from fairtally.operators.sticky import SamplingParams
from fairtally.plans.limits import DELIVERY_BYTES, DELIVERY_ROWS
from fairtally.sources import feeds, tables
from fairtally.sources.deliveries import Delivery, split_into_loads
from fairtally.sources.feeds import LiveFeed, ReplayFeed
from fairtally.streaming import counters
from fairtally.streaming.ingest import QUARANTINE, IngestItemsJob
from fairtally.streaming.job import LateInputError, OrderedJob
from fairtally.streaming.line_jobs import (
    COUNT_MIN_ITEMS,
    DistinctItemsJob,
    FrequentItemsJob,
)
from tests import brute_force
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    LOW_LIMITS_CONF,
    assert_rows_equal,
    frame,
    collect_sorted_rows,
    settings,
)
from tests.test_streaming import (
    JOBS,
    LINES_SCHEMA,
    read_source_table,
    lose_power,
    write_batches,
)

SHAPE = SketchShape.from_seed(2, 16)
PORT_ARRIVALS_SCHEMA = "seq bigint, batch_id bigint, port bigint, item bigint"


def stream_in_files(spark, data_dir, folder, kind, table, arguments, order):
    """Stream a table one file per trigger, and run a baseline job on its on-time rows in one batch."""
    source_df = read_source_table(spark, data_dir, table)
    mostly_ordered_expr = f"IF({kind.key} % 50 = 0, 3, batch_id)"
    sort_expr = f"xxhash64({kind.key})" if order == "hashed" else mostly_ordered_expr
    rows = (
        source_df.selectExpr("*", f"{sort_expr} AS place")
        .orderBy("place")
        .drop("place")
        .toArrow()
    )
    (folder / "in").mkdir()
    for i in range(3):
        chunk = rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3]
        pq.write_table(chunk, folder / "in" / f"{i}.parquet")
    reader = spark.readStream.schema(source_df.schema).option("maxFilesPerTrigger", 1)
    streamed_job, baseline_job = (
        kind(spark, folder / name, *arguments) for name in ("streamed", "calm")
    )
    LiveFeed(reader.parquet(f"{folder}/in")).send_to(streamed_job)
    if issubclass(kind, OrderedJob):
        late_keys_df = streamed_job.late_rows().selectExpr(f"key AS {kind.key}")
        source_df = source_df.join(late_keys_df, kind.key, "anti")
    baseline_job.absorb(Delivery.of(source_df))
    return streamed_job, baseline_job


STREAMING_CASES = [(job, "stored") for job in JOBS]
STREAMING_CASES += [
    (job, "hashed") for job in JOBS if not issubclass(job[0], OrderedJob)
]


@pytest.fixture(scope="module")
def streamed_jobs(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(5) as pool:
        return {
            (job[0], order): pool.submit(
                stream_in_files,
                spark,
                awkward_dir,
                tmp_path_factory.mktemp("job"),
                *job[:3],
                order,
            )
            for job, order in STREAMING_CASES
        }


@pytest.mark.parametrize(
    ("kind", "order"), [(job[0], order) for job, order in STREAMING_CASES]
)
def test_late_and_split_batch_rows_are_processed_or_recorded_as_late(
    streamed_jobs, kind, order
):
    streamed_job, baseline_job = streamed_jobs[kind, order].result()
    assert (
        collect_sorted_rows(streamed_job.result())
        == collect_sorted_rows(baseline_job.result())
        != []
    )
    assert not issubclass(kind, OrderedJob) or streamed_job.late_rows().count()


def test_ordered_job_distinguishes_redelivered_rows_from_late_rows(spark, tmp_path):
    initial_rows = [(LONG_MIN, 4, "1"), (63, 5, "2"), (LONG_MAX, 5, "3")]
    redelivery = Delivery.of(
        frame(
            spark,
            [*initial_rows, (62, 5, "9"), (62, 5, "9"), (64, 6, "4")],
            LINES_SCHEMA,
        )
    )
    strict_job = DistinctItemsJob(spark, tmp_path, 99, strict=True)
    for _ in range(2):
        strict_job.absorb(Delivery.of(frame(spark, initial_rows, LINES_SCHEMA)))
    with pytest.raises(LateInputError, match="1 new rows"):
        strict_job.absorb(redelivery)
    lenient_job = DistinctItemsJob(spark, tmp_path, 99)
    for _ in range(2):
        lenient_job.absorb(redelivery)
    ((batch_id, key, row_json),) = lenient_job.late_rows().collect()
    assert (batch_id, key, json.loads(row_json)) == (
        5,
        62,
        {"seq": 62, "batch_id": 5, "line": "9"},
    )
    assert (collect_sorted_rows(lenient_job.result()), lenient_job.highest_key()) == (
        [(4, 4, 4)],
        LONG_MAX,
    )


def test_loads_are_split_by_row_count_with_large_batch_ids(spark):
    archive_df = spark.range(1000).selectExpr(
        "1700000000000000000L + id DIV 2 AS batch_id"
    )
    assert [load.size for load in split_into_loads(archive_df, at_least=50)] == [
        20
    ] * 50
    with settings(spark, {DELIVERY_ROWS.setting: 300}):
        assert [load.rows.count() for load in split_into_loads(archive_df)] == [
            300,
            300,
            300,
            100,
        ]


def test_long_replay_resumes_after_crash_with_bounded_scans(
    spark, tmp_path, monkeypatch
):
    rows = [(seq, seq // 3, seq % 2, seq % 7) for seq in range(30 * 6)]
    rows_scanned = spark.sparkContext.accumulator(0)
    recorded_cuts = []
    original_with_range = feeds.with_range

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    def spy_with_range(pending, key, cuts, name):
        recorded_cuts.append(cuts)
        return original_with_range(pending, key, cuts, name)

    monkeypatch.setattr(feeds, "with_range", spy_with_range)
    replay = ReplayFeed(
        frame(spark, rows[::-1], PORT_ARRIVALS_SCHEMA).mapInArrow(
            count_scanned_rows, PORT_ARRIVALS_SCHEMA
        )
    )
    failing_job = counters.HistogramJob(spark, tmp_path)
    original_update = failing_job.update
    failing_job.update = lambda delivery: (
        original_update(delivery) if delivery.first_batch < 8 else lose_power()
    )
    with settings(spark, {DELIVERY_ROWS.setting: 6}):
        with pytest.raises(OSError, match="power cut"):
            replay.send_to(failing_job)
        assert rows_scanned.value == 2 * len(rows)
        job = counters.HistogramJob(spark, tmp_path)
        replay.send_to(job)

    assert recorded_cuts == [list(range(1, 60, 2)), list(range(9, 60, 2))]
    counts = Counter(row[2:] for row in rows)
    assert_rows_equal(
        job.result().drop("first_batch", "last_batch"),
        [(*key, n) for key, n in counts.items()],
    )
    assert job.store.part_count(counters.PORT_HISTOGRAM) == 3 + 6
    assert len(list(tmp_path.glob("commits/*.json"))) == 4 + 20


def test_finished_job_does_not_scan_archive(spark, tmp_path):
    job = DistinctItemsJob(spark, tmp_path, 1)
    job.absorb(Delivery.of(frame(spark, [(1, 0, "7")], LINES_SCHEMA)))
    ReplayFeed(
        spark.range(1).selectExpr("bigint(raise_error('read')) AS batch_id")
    ).send_to(job)


def test_multi_file_table_is_streamed_in_bounded_batches(spark, tmp_path):
    lines_df = frame(spark, [(seq, 0, "7") for seq in range(30)], LINES_SCHEMA)
    lines_df.repartition(3).write.parquet(f"{tmp_path}/item_lines.parquet")
    job = IngestItemsJob(spark, tmp_path / "state")
    with settings(spark, {DELIVERY_BYTES.setting: 1}):
        LiveFeed(tables.read_stream(spark, str(tmp_path), "item_lines")).send_to(job)
    assert (len(list(tmp_path.glob("state/commits/*.json"))), job.result().count()) == (
        3,
        30,
    )


def test_small_batch_runs_few_spark_jobs_and_writes_no_empty_parts(spark, tmp_path):
    job = FrequentItemsJob(spark, tmp_path, SamplingParams(100, 0.05, 0.04, 0.5), SHAPE)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    for batch_id, lines in enumerate([["1"] * 6, ["1", "2", "bad"], ["2"] * 5]):
        batch_df = frame(
            spark,
            [(9 * batch_id + i, batch_id, line) for i, line in enumerate(lines)],
            LINES_SCHEMA,
        )
        jobs_before = scheduler.numTotalJobs()
        job.absorb(Delivery.of(batch_df))
        assert scheduler.numTotalJobs() - jobs_before <= 11
    assert collect_sorted_rows(job.store.read(COUNT_MIN_ITEMS)) == [(1,), (2,)]
    assert [job.store.part_count(table) for table in (COUNT_MIN_ITEMS, QUARANTINE)] == [
        2,
        1,
    ]


def test_identical_raw_lines_are_all_counted_across_files_and_restarts(spark, tmp_path):
    for start, expected_count in ((0, 5), (2, 10)):
        folder = write_batches(tmp_path / "in", [[7, 7], [7, 8]], start)
        (tmp_path / "in" / f"{start}*[odd] {{name}}.txt").write_text("7\n")
        job = IngestItemsJob(spark, tmp_path / "state")
        feeds.read_text_lines(spark, folder, files_per_batch=2).send_to(job)
        assert collect_sorted_rows(job.result().select("seq")) == [
            (seq,) for seq in range(expected_count)
        ]
    assert collect_sorted_rows(build_item_histogram(job.result())) == [(7, 8), (8, 2)]


def test_interleaved_raw_feeds_assign_unique_seqs(spark, tmp_path):
    job = IngestItemsJob(spark, tmp_path / "state")
    other_stream_df = spark.readStream.text(
        write_batches(tmp_path / "other", [[2, 3]])
    ).toDF("line")
    feeds.read_text_lines(spark, write_batches(tmp_path / "in", [[1]])).send_to(job)
    LiveFeed(other_stream_df, resumable=False).send_to(job)
    feeds.read_text_lines(
        spark, write_batches(tmp_path / "in", [[4]], start=1)
    ).send_to(job)
    assert collect_sorted_rows(job.result().drop("batch_id")) == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]


def test_rows_without_batch_id_are_deduplicated_by_seq(spark, tmp_path):
    folder = write_batches(tmp_path / "in", [["1,7", "2,7"], ["2,7", "3,8"]])
    stream_df = spark.readStream.option("maxFilesPerTrigger", 1).csv(
        folder, "seq bigint, line string"
    )
    report_df = item_reports.distinct_items(
        spark, LiveFeed(stream_df), tmp_path / "state", 99
    )
    assert collect_sorted_rows(report_df) == [(3, 2, 8)]


def test_text_feed_stops_at_exactly_n_items(spark, tmp_path):
    feed = feeds.read_text_lines(
        spark, write_batches(tmp_path / "in", [[1, "x", 2, 3, 4], [5]])
    )
    assert collect_sorted_rows(
        item_reports.distinct_items(spark, feed, tmp_path / "state", 3)
    ) == [(3, 3, 3)]


@pytest.mark.parametrize(
    ("cuts", "options"),
    [
        ([], {}),
        (
            [0, 1, 700],
            {"spark.sql.files.maxPartitionBytes": 999, DELIVERY_BYTES.setting: 100},
        ),
        ([1500], LOW_LIMITS_CONF | {DELIVERY_BYTES.setting: 1}),
    ],
)
def test_text_reports_are_independent_of_file_boundaries(
    spark, tmp_path, monkeypatch, cuts, options
):
    rng = random.Random(5)
    items = [
        rng.choice([5, rng.randrange(9), rng.randrange(-400, 400)]) for _ in range(2000)
    ]
    lines = [*items[:900], "", " 5", *items[900:], "five", ""]
    sampling = SamplingParams(len(items), 0.04, 0.02, 0.5)
    seqs_df = spark.range(len(lines)).selectExpr("id AS seq", "id AS batch_id")
    sampled_seqs = {row.seq for row in seqs_df.filter(sampling.drawn).collect()}

    arrivals = [
        {"seq": n, "batch_id": n, "item": x}
        for n, x in enumerate(lines)
        if isinstance(x, int)
    ]
    counts = Counter(items)
    sample = brute_force.run_sticky_sampling_per_item(arrivals, sampled_seqs)
    _, count_min_items = brute_force.run_count_min(arrivals, SHAPE, 0.04 * 2000)
    results_by_method = {
        "exact": (
            [item for item in counts if counts[item] >= floor(0.04 * 2000)],
            None,
        ),
        "sticky": (
            [item for item in sample if sample[item][1] >= (0.04 - 0.02) * 2000],
            len(sample),
        ),
        "count_min": (count_min_items, len(count_min_items)),
    }
    summary = 2000, len(counts), max(items), 4
    expected = [
        (method, item, counts[item], size, *summary)
        for method, (frequent_items, size) in results_by_method.items()
        for item in frequent_items
    ]

    folder = write_batches(
        tmp_path / "in", [lines[a:b] for a, b in zip([0, *cuts], [*cuts, None])]
    )
    original_commit = feeds._OffsetTracker._commit

    def crash_after_job_commit(tracker, **progress):
        return (
            lose_power()
            if "epoch" in progress
            else original_commit(tracker, **progress)
        )

    with settings(spark, options):
        with monkeypatch.context() as patched, pytest.raises(
            OSError, match="power cut"
        ):
            patched.setattr(feeds._OffsetTracker, "_commit", crash_after_job_commit)
            item_reports.text_reports(
                spark, folder, tmp_path / "state", sampling, SHAPE
            )
        report_df = item_reports.text_reports(
            spark, folder, tmp_path / "state", sampling, SHAPE
        )
    assert_rows_equal(report_df, expected)


@pytest.mark.parametrize("name", ["frequent_items", "both_reports", "text_reports"])
def test_entry_points_reject_zero_item_limit(spark, tmp_path, name):
    with pytest.raises(ValueError, match="at least one item"):
        getattr(item_reports, name)(
            spark, None, tmp_path, SamplingParams(0, 0.5, 0.1, 0.1), SHAPE
        )
