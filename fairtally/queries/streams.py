"""Reports that replay the item archives through the streaming jobs."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.parsing import parse_item_lines
from fairtally.jobs.item_reports import expiring_distinct
from fairtally.operators.frequency import get_stream_length
from fairtally.plans.staging import new_scratch_path
from fairtally.queries.items import EPSILON, PHI, STOP_FRACTION, default_sampling_params
from fairtally.sources import tables
from fairtally.sources.feeds import LiveFeed, ReplayFeed
from fairtally.streaming import counters, windows
from fairtally.streaming.bursts import BurstsJob
from fairtally.streaming.deduplication import DeduplicationJob
from fairtally.streaming.ingest import IngestItemsJob
from fairtally.streaming.job import Job
from fairtally.streaming.line_jobs import DistinctItemsJob, FrequentItemsJob
from fairtally.streaming.matches import CrossPortMatchesJob
from fairtally.streaming.recent import RecentCountsJob


def compute_item_limit(lines: DataFrame) -> int:
    """Return the item count at which the raw-line reports stop: 75% of the stream."""
    return math.floor(STOP_FRACTION * get_stream_length(parse_item_lines(lines)))


def stream_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines and report exact, Sticky Sampling and Count-Min frequent items."""
    lines = tables.read(spark, data_dir, "item_lines")
    sampling_params = default_sampling_params(max(1, compute_item_limit(lines)))
    shape = tables.load_sketch_shape(spark, data_dir, depth=3, width=64)
    job = FrequentItemsJob(
        spark, new_scratch_path(spark, "frequent"), sampling_params, shape
    )
    return _run_replay(lines, job)


def stream_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines and report the total item count, distinct count and maximum item."""
    lines = tables.read(spark, data_dir, "item_lines")
    job = DistinctItemsJob(
        spark, new_scratch_path(spark, "distinct"), compute_item_limit(lines)
    )
    return _run_replay(lines, job)


def ingest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into a table of items, quarantining invalid lines."""
    job = IngestItemsJob(spark, new_scratch_path(spark, "items"))
    LiveFeed(tables.read_stream(spark, data_dir, "item_lines")).send_to(job)
    return job.result()


def stream_histogram_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the exact frequency of each item per port."""
    job = counters.HistogramJob(spark, new_scratch_path(spark, "histogram"))
    return _run_replay(tables.read_arrivals(spark, data_dir).drop("sent_at"), job)


def stream_count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a 5 x 256 Count-Min sketch per port."""
    shape = tables.load_sketch_shape(spark, data_dir, depth=5, width=256)
    job = counters.CountMinJob(spark, new_scratch_path(spark, "sketches"), shape)
    return _run_replay(tables.read_arrivals(spark, data_dir).drop("sent_at"), job)


def stream_sticky_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a Sticky Sampling dictionary that counts each item from when it is first sampled."""
    arrivals = tables.read_arrivals(spark, data_dir).drop("port", "sent_at")
    sampling_params = default_sampling_params(get_stream_length(arrivals))
    job = counters.StickySamplingJob(
        spark, new_scratch_path(spark, "dictionary"), sampling_params
    )
    return _run_replay(arrivals, job)


def stream_open_ended_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each port's frequent items with 200 counters, without knowing the stream length."""
    state_dir = new_scratch_path(spark, "open-ended")
    job = counters.UnboundedFrequentItemsJob(spark, state_dir, PHI, EPSILON)
    return _run_replay(tables.read_arrivals(spark, data_dir).drop("sent_at"), job)


def stream_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the first occurrence of each item."""
    job = counters.NewItemsJob(spark, new_scratch_path(spark, "new-items"))
    ReplayFeed(
        tables.read_arrivals(spark, data_dir).drop("sent_at"), growing=True
    ).send_to(job)
    return job.result()


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an item's count reaches 0.1% of the stream length."""
    arrivals = tables.read_arrivals(spark, data_dir).drop("port", "sent_at")
    threshold = max(1, math.floor(0.001 * get_stream_length(arrivals)))
    job = counters.ThresholdAlertsJob(
        spark, new_scratch_path(spark, "alerts"), threshold
    )
    return _run_replay(arrivals, job)


def stream_minute_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each minute's frequent items, updating them when late data arrives."""
    job = windows.MinuteFrequentItemsJob(spark, new_scratch_path(spark, "minutes"), PHI)
    return _run_replay(tables.read_arrivals(spark, data_dir).drop("port"), job)


def stream_sliding_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten items in one-minute windows that slide every ten seconds."""
    state_dir = new_scratch_path(spark, "top-items")
    job = windows.SlidingTopItemsJob(spark, state_dir, length=60, slide=10, top=10)
    return _run_replay(tables.read_arrivals(spark, data_dir).drop("port"), job)


def stream_expiring_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items with a 30-second TTL and report the outcome of each arrival."""
    feed = ReplayFeed(tables.read_arrivals(spark, data_dir))
    state_dir = new_scratch_path(spark, "expiring")
    return expiring_distinct(spark, feed, state_dir, timedelta(seconds=30))


def stream_deduplicated_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive as stored and deduplicate it with a five-minute watermark."""
    arrivals = tables.read_stream(spark, data_dir, "item_arrivals")
    state_dir = new_scratch_path(spark, "deduplicated")
    job = DeduplicationJob(
        arrivals, state_dir, ["seq"], "sent_at", timedelta(minutes=5)
    )
    job.run()
    return job.result()


def stream_item_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize arrivals into bursts with a five-second gap and a 30-second watermark delay."""
    gap = timedelta(seconds=5)
    delay = timedelta(seconds=30)
    job = BurstsJob(spark, new_scratch_path(spark, "bursts"), gap, delay)
    return _run_replay(tables.read_arrivals(spark, data_dir), job)


def stream_cross_port_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals whose item was also sent on another port up to five seconds earlier."""
    window = timedelta(seconds=5)
    delay = timedelta(minutes=5)
    job = CrossPortMatchesJob(spark, new_scratch_path(spark, "matches"), window, delay)
    return _run_replay(tables.read_arrivals(spark, data_dir), job)


def stream_recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's count over the last 10, 60 and 300 seconds, to within 5%."""
    job = RecentCountsJob(
        spark, new_scratch_path(spark, "recent"), horizon=300, epsilon=0.05
    )
    ReplayFeed(tables.read_arrivals(spark, data_dir).drop("port", "sent_at")).send_to(
        job
    )
    return job.estimates([10, 60, 300])


def _run_replay(archive: DataFrame, job: Job) -> DataFrame:
    ReplayFeed(archive).send_to(job)
    return job.result()
