"""Frequency, distinct-count and sketch reports on the archive of item arrivals."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.hashing import LARGEST_PRIME, SketchShape
from fairtally.jobs import sketch_archive
from fairtally.operators import (
    alarms,
    as_of,
    count_min,
    distinct,
    frequency,
    frequency_tuning,
    lateness,
    overlaps,
    periods,
    sessions,
    sticky,
)
from fairtally.plans.staging import cached, checkpoint, new_scratch_path, snapshot
from fairtally.sources import tables

PHI, EPSILON, DELTA = 0.015, 0.005, 0.1

# Reports that stop after n items set n to this fraction of the stream length.
STOP_FRACTION = 0.75


def default_sampling_params(n: int) -> sticky.SamplingParams:
    """Return the default Sticky Sampling parameters, which sample about 1301 of n occurrences."""
    return sticky.SamplingParams(n, PHI, EPSILON, DELTA)


def batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's size and the cumulative stream length."""
    return frequency.batch_sizes(tables.read_arrivals(spark, data_dir))


def stream_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest prefix of whole batches that covers 75% of the stream."""
    arrivals = tables.read_arrivals(spark, data_dir)
    sizes = snapshot(
        frequency.count_occurrences(arrivals, ["batch_id"], "batch_size"),
        length="coalesce(sum(batch_size), 0)",
    )
    n = math.floor(STOP_FRACTION * sizes.metrics["length"])
    return frequency.stream_prefix(arrivals, n, sizes)


def batch_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each item per batch."""
    return frequency.count_items_per_batch(tables.read_arrivals(spark, data_dir))


def item_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each item over the whole stream."""
    return frequency.build_item_histogram(tables.read_arrivals(spark, data_dir))


def exact_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that account for at least 1.5% of the stream."""
    return frequency.exact_frequent_items(tables.read_arrivals(spark, data_dir), PHI)


def first_n_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent items in exactly the first 75% of the arrivals."""
    with cached(
        frequency.deduplicate_arrivals(tables.read_arrivals(spark, data_dir), "item")
    ) as items:
        n = math.floor(STOP_FRACTION * items.count())
        return checkpoint(frequency.first_n_frequent_items(items, n, PHI))


def frequent_items_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that account for at least 1.5% of their port's stream."""
    return frequency.frequent_items_per_stream(
        tables.read_arrivals(spark, data_dir), "port", PHI
    )


def frequent_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that entered or left the frequent set between consecutive minutes."""
    return frequency.frequent_item_changes(tables.read_arrivals(spark, data_dir), PHI)


def frequent_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent items at six thresholds from 0.01% to 29%."""
    thresholds = [0.0001, 0.001, 0.005, 0.015, 0.05, 0.29]
    return frequency_tuning.threshold_sweep(
        tables.read_arrivals(spark, data_dir), thresholds
    )


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct items in the stream."""
    return distinct.distinct_items(tables.read_arrivals(spark, data_dir))


def distinct_items_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct items in each batch."""
    return distinct.distinct_items(tables.read_arrivals(spark, data_dir), "batch_id")


def distinct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total item count, the distinct count and the maximum item."""
    return distinct.summarize_distinct_items(tables.read_arrivals(spark, data_dir))


def distinct_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the distinct item count grows with each batch."""
    return distinct.distinct_growth(tables.read_arrivals(spark, data_dir))


def port_item_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items shared by each pair of ports."""
    return distinct.compute_port_overlap(tables.read_arrivals(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch per port and minute, then estimate distinct counts at each rollup level."""
    sketch_dir = new_scratch_path(spark, "summaries")
    sketch_archive.save_distinct_summaries(
        tables.read_arrivals(spark, data_dir), sketch_dir
    )
    return sketch_archive.roll_up_distinct(spark, sketch_dir)


def approx_item_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch per minute, then estimate each minute's retained, new and lost item counts."""
    sketch_dir = new_scratch_path(spark, "item-sets")
    sketch_archive.save_item_sets(tables.read_arrivals(spark, data_dir), sketch_dir)
    return sketch_archive.estimate_stored_item_churn(spark, sketch_dir)


def item_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize arrivals into bursts per item and port, splitting on gaps over five seconds."""
    return sessions.item_bursts(
        tables.read_arrivals(spark, data_dir), timedelta(seconds=5)
    )


def item_joint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when an item's bursts overlap on three or more ports, as in a multi-port flood."""
    return overlaps.find_joint_bursts(
        tables.read_arrivals(spark, data_dir), timedelta(seconds=5), ports=3
    )


def watermark_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum watermark delays that admit 90%, 99%, 99.9% and 100% of each port's occurrences."""
    return lateness.compute_port_delays(
        tables.read_arrivals(spark, data_dir), [900, 990, 999, 1000]
    )


def probe_last_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each probe to the time and port of its item's last arrival before the period end."""
    probes = tables.read(spark, data_dir, "item_probes").drop("from_at")
    return as_of.join_last_arrivals(probes, tables.read_arrivals(spark, data_dir)).drop(
        "to_at"
    )


def probe_nearest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each probe to its item's arrival nearest the period start, within one minute."""
    probes = tables.read(spark, data_dir, "item_probes")
    arrivals = tables.read_arrivals(spark, data_dir)
    return as_of.join_nearest_arrivals(probes, arrivals, timedelta(minutes=1)).drop(
        "from_at", "to_at"
    )


def probe_period_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count and the first and last arrival of each probe's item in its period."""
    probes = tables.read(spark, data_dir, "item_probes")
    arrivals = tables.read_arrivals(spark, data_dir)
    return periods.count_arrivals_in_periods(probes, arrivals).drop("from_at", "to_at")


def sticky_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Sticky Sampling dictionary of the whole stream."""
    sample_df = sticky.sticky_sample(
        *_load_occurrences_and_sampling(spark, data_dir), copies=False
    )
    return sample_df.drop("true_freq")


def sticky_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that Sticky Sampling reports as frequent, with their true frequency."""
    return sticky.sticky_frequent_items(
        *_load_occurrences_and_sampling(spark, data_dir), copies=False
    )


def sticky_batch_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how Sticky Sampling undercounts frequent items as the batch size increases."""
    spans = [1, 10, 100, 1000, 10000]
    return sticky.compare_batch_spans(
        *_load_arrivals_and_sampling(spark, data_dir), spans
    )


def sticky_epsilon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Sticky Sampling dictionary size and errors for four values of epsilon."""
    arrivals = tables.read_arrivals(spark, data_dir)
    n = frequency.get_stream_length(arrivals)
    param_grid = [
        sticky.SamplingParams(n, PHI, eps, DELTA)
        for eps in (0.001, 0.0025, 0.005, 0.01)
    ]
    return frequency_tuning.sticky_accuracy_sweep(arrivals, param_grid)


def frequent_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a 3 x 64 Count-Min sketch and Sticky Sampling against the exact frequent items."""
    shape = tables.load_sketch_shape(spark, data_dir, depth=3, width=64)
    return frequency_tuning.compare_methods(
        *_load_arrivals_and_sampling(spark, data_dir), shape
    )


def count_min_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 3 x 64 Count-Min sketch of the stream."""
    shape = tables.load_sketch_shape(spark, data_dir, depth=3, width=64)
    return count_min.build_sketch(tables.read_arrivals(spark, data_dir), shape)


def count_min_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of each probe's item from a 3 x 64 sketch of the whole stream."""
    shape = tables.load_sketch_shape(spark, data_dir, depth=3, width=64)
    sketch = count_min.build_sketch(tables.read_arrivals(spark, data_dir), shape)
    probes = tables.read(spark, data_dir, "item_probes").select("probe_id", "item")
    return count_min.estimate_frequencies(probes, sketch, shape)


def count_min_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that a 3 x 64 sketch flags as frequent as batches arrive."""
    shape = tables.load_sketch_shape(spark, data_dir, depth=3, width=64)
    batch_counts = frequency.count_items_per_batch(
        tables.read_arrivals(spark, data_dir)
    )
    counts = snapshot(batch_counts, n="coalesce(sum(cnt), 0)")
    return alarms.count_min_frequent_items(
        counts.frame, shape, math.ceil(PHI * counts.metrics["n"])
    )


def count_min_first_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when a 5 x 256 sketch first flags each item, and when it actually became frequent."""
    shape = tables.load_sketch_shape(spark, data_dir, depth=5, width=256)
    with cached(
        frequency.deduplicate_arrivals(tables.read_arrivals(spark, data_dir), "item")
    ) as items:
        threshold = math.ceil(PHI * items.count())
        return checkpoint(alarms.count_min_first_alarm(items, shape, threshold))


def count_min_verified_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates at a 0.1% threshold with a 5 x 2048 sketch, then verify with exact counts."""
    shape = tables.load_sketch_shape(spark, data_dir, depth=5, width=2048)
    return count_min.verify_frequent_items(
        tables.read_arrivals(spark, data_dir), shape, phi=0.001
    )


def count_min_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of nine sketch sizes, from 1 x 64 to 5 x 4096."""
    hash_pairs = tables.hash_pairs(spark, data_dir, depth=5)
    shapes = [
        SketchShape(hash_pairs[:d], w) for d in (1, 3, 5) for w in (64, 512, 4096)
    ]
    return frequency_tuning.sketch_size_sweep(
        tables.read_arrivals(spark, data_dir), shapes, PHI
    )


def count_min_large_prime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a wide sketch's probe estimates under the default hash prime and a large one."""
    default_shape = tables.load_sketch_shape(spark, data_dir, depth=3, width=65521)
    large_prime_shape = SketchShape(
        default_shape.pairs, default_shape.width, LARGEST_PRIME
    )
    arrivals = tables.read_arrivals(spark, data_dir)
    probes = tables.read(spark, data_dir, "item_probes")
    return count_min.compare_shapes(
        arrivals, probes, {"est_default": default_shape, "est_large": large_prime_shape}
    )


def count_min_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a 5 x 2048 sketch per port, then merge the saved sketches."""
    shape = tables.load_sketch_shape(spark, data_dir, depth=5, width=2048)
    sketch_dir = new_scratch_path(spark, "port-sketches")
    sketch_archive.save_port_sketches(
        tables.read_arrivals(spark, data_dir), sketch_dir, shape
    )
    return sketch_archive.merge_port_sketches(spark, sketch_dir)


def count_min_range_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a 5 x 2048 sketch per minute, then estimate each probe's item count over its period."""
    shape = tables.load_sketch_shape(spark, data_dir, depth=5, width=2048)
    sketch_dir = new_scratch_path(spark, "minute-sketches")
    sketch_archive.save_minute_sketches(
        tables.read_arrivals(spark, data_dir), sketch_dir, shape
    )
    return sketch_archive.estimate_period_counts(
        tables.read(spark, data_dir, "item_probes"), sketch_dir
    )


def frequent_items_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted run's parameters and evaluate the valid runs on their port."""
    runs = tables.read(spark, data_dir, "stream_runs")
    num_hash_pairs = tables.read(spark, data_dir, "hash_pairs").count()
    (max_depth,) = (
        runs.filter(f"d <= {num_hash_pairs}").selectExpr("greatest(max(d), 1)").first()
    )
    hash_pairs = tables.hash_pairs(spark, data_dir, max_depth)
    return frequency_tuning.evaluate_runs(
        runs, tables.read_arrivals(spark, data_dir), hash_pairs
    )


def _load_arrivals_and_sampling(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, sticky.SamplingParams]:
    arrivals = tables.read_arrivals(spark, data_dir)
    return arrivals, default_sampling_params(frequency.get_stream_length(arrivals))


def _load_occurrences_and_sampling(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, sticky.SamplingParams]:
    """Deduplicate the arrivals once, computing the stream length in the same pass."""
    items = snapshot(
        frequency.deduplicate_arrivals(
            tables.read_arrivals(spark, data_dir), "batch_id", "item"
        )
    )
    return items.frame, default_sampling_params(items.rows)
