"""Frequent-items and distinct-items jobs that consume about n items from raw text lines."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairtally.functions.hashing import SketchShape
from fairtally.functions.parsing import raise_on_parse_errors
from fairtally.functions.sql import aggregate, create_parameter_df
from fairtally.operators.alarms import find_new_alarms
from fairtally.operators.count_min import merge_sketches, build_sketch_from_counts
from fairtally.operators.frequency import find_cutoff_batch, filter_frequent
from fairtally.operators.sticky import SamplingParams, extend_per_batch
from fairtally.plans.staging import compact, run_concurrently, snapshot
from fairtally.sources.deliveries import Delivery
from fairtally.sources.store import Table
from fairtally.streaming.ingest import QUARANTINE, parse_and_deduplicate
from fairtally.streaming.job import OrderedJob

BATCH_SIZES = Table("batch_sizes", "batch_id bigint, batch_size bigint")
DISTINCT_ITEMS = Table("distinct_items", "item bigint", key=("item",))
HISTOGRAM = Table(
    "histogram", "item bigint, true_freq bigint", ("item",), {"true_freq": "sum"}
)
STICKY_DICTIONARY = Table(
    "dictionary", "item bigint, admit_batch bigint, sticky_count bigint"
)
SKETCH = Table("sketch", "hash_row bigint, bucket int, cnt bigint")
COUNT_MIN_ITEMS = Table("count_min_items", "item bigint")

MergeFn = Callable[[DataFrame, int], object]


class LineJob(OrderedJob):
    """Accepts batches until ``limit`` items are reached, including the last batch in full.

    Malformed lines in accepted batches are quarantined or, if ``strict``, fail the job. Batch sizes
    are recorded unless the source emits one batch per line. With no limit, every batch is accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        limit: int | None,
        strict: bool,
        **settings,
    ):
        if limit is not None and limit < 0:
            raise ValueError(f"the number of items must not be negative, not {limit}")
        super().__init__(spark, state_dir, {"limit": limit, **settings})
        self.limit = math.inf if limit is None else limit
        self.strict = strict

    @property
    def processed(self) -> int:
        """The number of items accepted so far."""
        return self.store.progress.get("processed", 0)

    @property
    def malformed(self) -> int:
        """The number of lines quarantined so far."""
        return self.store.progress.get("malformed", 0)

    @property
    def finished(self) -> bool:
        return self.processed >= self.limit

    def update(self, delivery: Delivery) -> None:
        # Aggregate to one row per (batch, item), which feeds all summaries, and one per bad line.
        parsed = parse_and_deduplicate(delivery.rows).selectExpr(
            "*", "IF(fault IS NULL, NULL, seq) AS bad_seq"
        )
        group_cols = ["batch_id", "item", "bad_seq", "line", "fault"]
        total_exprs = {"items": "coalesce(sum(cnt), 0)", "faults": "count(fault)"}
        grouped = snapshot(
            aggregate(parsed, group_cols, cnt="count(item)", **self.tallies()),
            **total_exprs,
        )

        accepted, totals = grouped.compact(), grouped.metrics
        if (
            self.processed + totals["items"] >= self.limit
            and delivery.first_batch < delivery.last_batch
        ):
            sizes = accepted.selectExpr("batch_id", "cnt AS batch_size")
            cutoff_batch = find_cutoff_batch(
                sizes, self.limit - self.processed, grouped.rows
            )
            accepted = accepted.filter(f"batch_id <= {cutoff_batch}")
            (totals,) = aggregate(accepted, [], **total_exprs).collect()
        if totals["faults"] and self.strict:
            raise_on_parse_errors(accepted)

        counts = accepted.filter("fault IS NULL").select(
            "batch_id", "item", "cnt", *self.tallies()
        )
        writes = [
            partial(merge, counts, grouped.rows)
            for merge in self.merges()
            if totals["items"]
        ]
        if totals["items"] and not delivery.per_row:
            sizes = aggregate(counts, ["batch_id"], batch_size="sum(cnt)")
            writes.append(partial(self.store.add, BATCH_SIZES, sizes))
        if totals["faults"]:
            bad_lines = accepted.filter("fault IS NOT NULL").withColumnRenamed(
                "bad_seq", "seq"
            )
            writes.append(partial(self.store.add, QUARANTINE, bad_lines))
        run_concurrently(self.spark, *writes)
        self.store.progress.update(
            processed=self.processed + totals["items"],
            malformed=self.malformed + totals["faults"],
        )

    def tallies(self) -> dict[str, str]:
        """Return the SQL aggregates, besides ``cnt``, that summaries need per batch and item."""
        return {}

    @abstractmethod
    def merges(self) -> list[MergeFn]:
        """Return independent functions that each merge new counts into one summary.

        Each is called with the counts and an upper bound on their row count.
        """

    def _summary(self, items: DataFrame) -> DataFrame:
        return items.selectExpr(
            f"{self.processed}L AS processed",
            "count(*) AS n_distinct",
            "max(item) AS largest_item",
        )


class DistinctItemsJob(LineJob):
    """Maintains the exact set of distinct items until ``threshold`` items have been processed."""

    def __init__(
        self, spark: SparkSession, state_dir: str, threshold: int, strict: bool = False
    ):
        super().__init__(spark, state_dir, threshold, strict)

    def merges(self) -> list[MergeFn]:
        return [
            lambda counts, _: self.store.add(
                DISTINCT_ITEMS, counts.select("item").distinct()
            )
        ]

    def result(self) -> DataFrame:
        """Return a single row with ``processed``, ``n_distinct`` and ``largest_item``."""
        return self._summary(self.store.read(DISTINCT_ITEMS))


class FrequentItemsJob(LineJob):
    """Finds frequent items in one pass using exact counts, Sticky Sampling and Count-Min.

    All thresholds use the requested ``sampling.n``, regardless of how many items are accepted. The
    job stops at n items if ``stop`` is set, and otherwise consumes all of its input.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        sampling: SamplingParams,
        shape: SketchShape,
        strict: bool = False,
        stop: bool = True,
    ):
        settings = {"sampling": asdict(sampling), "sketch": shape.settings()}
        super().__init__(
            spark, state_dir, sampling.n if stop else None, strict, **settings
        )
        self.sampling, self.shape = sampling, shape

    def tallies(self) -> dict[str, str]:
        return {"hits": f"count_if({self.sampling.drawn})"}

    def merges(self) -> list[MergeFn]:
        prev_sketch = self.store.read(SKETCH)
        sketch_steps = (
            partial(step, prev_sketch)
            for step in (self._raise_alarms, self._merge_sketch)
        )
        return [*sketch_steps, self._merge_dictionary, self._merge_histogram]

    def _merge_histogram(self, counts: DataFrame, _: int) -> None:
        self.store.add(HISTOGRAM, aggregate(counts, ["item"], true_freq="sum(cnt)"))

    def _merge_dictionary(self, counts: DataFrame, max_rows: int) -> None:
        # There is at most one entry per sampled row, so twice the expected sample size is ample.
        max_entries = math.ceil(2 * self.processed * self.sampling.probability)
        extended = extend_per_batch(
            self.store.read(STICKY_DICTIONARY), counts, max_rows + max_entries
        )
        self.store.replace(STICKY_DICTIONARY, extended)

    def _merge_sketch(
        self, prev_sketch: DataFrame, counts: DataFrame, max_rows: int
    ) -> None:
        combined = prev_sketch.unionByName(build_sketch_from_counts(counts, self.shape))
        merged = merge_sketches(compact(combined, max_rows + self.shape.max_counters))
        self.store.replace(SKETCH, merged)

    def _raise_alarms(
        self, prev_sketch: DataFrame, counts: DataFrame, max_rows: int
    ) -> None:
        threshold = self.sampling.frequent_from
        known_items = self.store.read(COUNT_MIN_ITEMS)
        alarms = find_new_alarms(
            counts, max_rows, prev_sketch, self.shape, threshold, known_items
        )
        if alarms.rows:
            self.store.add(COUNT_MIN_ITEMS, alarms.frame)

    def summary(self) -> DataFrame:
        """Return the distinct-items report, computed from the histogram."""
        return self._summary(self.store.read(HISTOGRAM))

    def result(self) -> DataFrame:
        """Return each method's items with their true frequency, and the ``size`` of its summary.

        ``size`` is the row count of the whole Sticky Sampling dictionary or of the Count-Min result
        set. A method that reports no items gets one row with a null item to preserve its size.
        """
        histogram = self.store.read(HISTOGRAM)
        dictionary = self.store.read(STICKY_DICTIONARY)
        count_min = self.store.read(COUNT_MIN_ITEMS)
        sticky = dictionary.filter(f"sticky_count >= {self.sampling.report_from}")
        exact = filter_frequent(
            histogram, "true_freq", self.sampling.phi, self.sampling.n
        )
        reported = (
            sticky.selectExpr("'sticky' AS method", "item")
            .unionByName(count_min.selectExpr("'count_min' AS method", "item"))
            .join(histogram, "item")
            .unionByName(exact.withColumn("method", lit("exact")))
        )
        methods = create_parameter_df(
            self.spark,
            "method string, size bigint",
            method=["exact", "sticky", "count_min"],
            size=[
                None,
                *run_concurrently(self.spark, dictionary.count, count_min.count),
            ],
        )
        report = methods.join(reported, "method", "left")
        return report.select("method", "item", "true_freq", "size")
