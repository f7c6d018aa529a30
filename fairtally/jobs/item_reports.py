"""Frequent-items and distinct-items reports for a stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.hashing import DEFAULT_SEED, SketchShape
from fairtally.operators.sticky import SamplingParams
from fairtally.sources.feeds import Feed, read_socket_lines, read_text_lines
from fairtally.streaming.expiring import ExpiringDistinctJob
from fairtally.streaming.line_jobs import DistinctItemsJob, FrequentItemsJob


def build_search_config(
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    d: int,
    w: int,
    seed: int = DEFAULT_SEED,
) -> tuple[SamplingParams, SketchShape]:
    """Validate the frequent-items arguments and build the sampling parameters and sketch shape."""
    _validate_item_count(n)
    return SamplingParams(n, phi, epsilon, delta, seed), SketchShape.from_seed(
        d, w, seed
    )


def frequent_items(
    spark: SparkSession,
    feed: Feed,
    state_dir: str,
    sampling: SamplingParams,
    shape: SketchShape,
    strict: bool = False,
) -> DataFrame:
    """Consume about n items from the feed; report the exact, sampled and sketch-based results."""
    _validate_item_count(sampling.n)
    job = FrequentItemsJob(spark, state_dir, sampling, shape, strict)
    feed.send_to(job)
    return job.result()


def distinct_items(
    spark: SparkSession,
    feed: Feed,
    state_dir: str,
    threshold: int,
    strict: bool = False,
) -> DataFrame:
    """Consume the feed up to the threshold; report the total count, distinct count and maximum."""
    _validate_item_count(threshold)
    job = DistinctItemsJob(spark, state_dir, threshold, strict)
    feed.send_to(job)
    return job.result()


def expiring_distinct(
    spark: SparkSession, feed: Feed, state_dir: str, delay: timedelta
) -> DataFrame:
    """Deduplicate events with bounded state; report them as emitted, duplicate, late or invalid."""
    job = ExpiringDistinctJob(spark, state_dir, delay)
    feed.send_to(job)
    return job.result()


def both_reports(
    spark: SparkSession,
    feed: Feed,
    state_dir: str,
    sampling: SamplingParams,
    shape: SketchShape,
    strict: bool = False,
) -> DataFrame:
    """Build both reports in one pass. The distinct-items row has ``method = 'distinct'``."""
    _validate_item_count(sampling.n)
    frequent_job = FrequentItemsJob(
        spark, f"{state_dir}/frequent", sampling, shape, strict
    )
    distinct_job = DistinctItemsJob(spark, f"{state_dir}/distinct", sampling.n, strict)
    feed.send_to(frequent_job, distinct_job)
    summary = distinct_job.result().selectExpr("'distinct' AS method", "*")
    return frequent_job.result().unionByName(summary, allowMissingColumns=True)


def text_reports(
    spark: SparkSession,
    folder: str,
    state_dir: str,
    sampling: SamplingParams,
    shape: SketchShape,
    strict: bool = False,
) -> DataFrame:
    """Build both reports from all lines in a directory of text files, processing items in order.

    Here n only sets the thresholds and the sampling rate. Each row of the frequent-items report
    also has ``processed``, ``n_distinct``, ``largest_item`` and ``n_malformed``.
    """
    _validate_item_count(sampling.n)
    job = FrequentItemsJob(spark, state_dir, sampling, shape, strict, stop=False)
    read_text_lines(spark, folder).send_to(job)
    summary = (
        job.summary().selectExpr(f"struct(*, {job.malformed}L AS n_malformed)").scalar()
    )
    report = job.result()
    return report.withColumn("summary", summary).select(*report.columns, "summary.*")


def run_socket_reports(
    spark: SparkSession,
    host: str,
    port: int,
    state_dir: str,
    sampling: SamplingParams,
    shape: SketchShape,
    timeout: float | None = None,
) -> DataFrame:
    """Build both reports from one text socket connection, stopping after n items or the timeout."""
    return both_reports(
        spark, read_socket_lines(spark, host, port, timeout), state_dir, sampling, shape
    )


def _validate_item_count(count: int) -> None:
    if count < 1:
        raise ValueError(f"at least one item must be asked for, not {count}")
