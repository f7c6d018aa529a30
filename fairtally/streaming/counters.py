"""Streaming aggregations of arrivals: counts, sketches, samples, first occurrences and alerts."""

from __future__ import annotations

import math
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.hashing import SketchShape
from fairtally.functions.sql import aggregate, double
from fairtally.operators.count_min import CELL_KEY, build_sketch
from fairtally.operators.frequency import count_occurrences, deduplicate_arrivals
from fairtally.operators.sticky import SamplingParams, extend_per_item
from fairtally.plans.joins import AffectedValues, lookup_join, filter_new_rows
from fairtally.plans.ranking import top_n_per_group
from fairtally.plans.running import find_first_crossing
from fairtally.plans.staging import snapshot
from fairtally.sources.deliveries import Delivery
from fairtally.sources.store import Table
from fairtally.streaming.job import Job, OrderedJob

PORT_HISTOGRAM = Table(
    "histogram",
    "port bigint, item bigint, true_freq bigint, first_batch bigint, last_batch bigint",
    key=("port", "item"),
    combine={"true_freq": "sum", "first_batch": "min", "last_batch": "max"},
)
PORT_SKETCHES = Table(
    "sketches",
    "port bigint, hash_row bigint, bucket int, cnt bigint",
    key=("port", *CELL_KEY),
    combine={"cnt": "sum"},
)
STICKY_DICTIONARY = Table(
    "dictionary",
    "item bigint, admit_batch bigint, first_seq bigint, sticky_count bigint",
)
FIRST_SEEN = Table(
    "new_items", "item bigint, batch_id bigint, seq bigint, port bigint", index="item"
)
COUNTS = Table("counts", "item bigint, cnt bigint", ("item",), {"cnt": "sum"})
ALERTS = Table("alerts", "item bigint, batch_id bigint, running_count bigint")
PORT_LENGTHS = Table(
    "lengths", "port bigint, processed bigint", ("port",), {"processed": "sum"}
)
PORT_COUNTERS = Table("counters", "port bigint, item bigint, est_freq bigint")
PORT_FREQUENT = Table(
    "frequent_items", "port bigint, item bigint, est_freq bigint, processed bigint"
)


class HistogramJob(Job):
    """Maintains the exact frequency and the first and last batch per port and item."""

    def update(self, delivery: Delivery) -> None:
        counts = aggregate(
            deduplicate_arrivals(delivery.rows, "port", "item", "batch_id"),
            PORT_HISTOGRAM.key,
            true_freq="count(*)",
            first_batch="min(batch_id)",
            last_batch="max(batch_id)",
        )
        self.store.add(PORT_HISTOGRAM, counts)

    def result(self) -> DataFrame:
        return self.store.read(PORT_HISTOGRAM)


class CountMinJob(Job):
    """Maintains one fixed-size Count-Min sketch per port."""

    def __init__(self, spark: SparkSession, state_dir: str, shape: SketchShape):
        super().__init__(spark, state_dir, {"sketch": shape.settings()})
        self.shape = shape

    def update(self, delivery: Delivery) -> None:
        self.store.add(PORT_SKETCHES, build_sketch(delivery.rows, self.shape, ["port"]))

    def result(self) -> DataFrame:
        return self.store.read(PORT_SKETCHES)


class StickySamplingJob(OrderedJob):
    """Stores only sampled items, counting each from its first sampled occurrence onward."""

    def __init__(self, spark: SparkSession, state_dir: str, sampling: SamplingParams):
        super().__init__(spark, state_dir, {"sampling": asdict(sampling)})
        self.sampling = sampling

    def update(self, delivery: Delivery) -> None:
        stored = self.store.read(STICKY_DICTIONARY)
        self.store.replace(
            STICKY_DICTIONARY, extend_per_item(stored, delivery.rows, self.sampling)
        )

    def result(self) -> DataFrame:
        """Return the sampled items, flagging those that reach the threshold as ``frequent``."""
        frequent_expr = f"sticky_count >= {self.sampling.report_from} AS frequent"
        return self.store.read(STICKY_DICTIONARY).selectExpr(
            "item", "first_seq", "sticky_count", frequent_expr
        )


class NewItemsJob(OrderedJob):
    """Appends each item once, with the batch, ``seq`` and port of its first occurrence.

    A delivery of a few hundred items reads only a few Parquet pages of history per item. Larger
    deliveries scan all stored items, so use ``growing`` loads to replay a long archive.
    """

    def update(self, delivery: Delivery) -> None:
        items = delivery.rows.filter("item IS NOT NULL")
        first_occurrences = aggregate(
            items, ["item"], first="min(struct(batch_id, seq, port))"
        )
        candidates = snapshot(first_occurrences.select("item", "first.*"))
        self.store.add(
            FIRST_SEEN,
            filter_new_rows(candidates, self.store.read(FIRST_SEEN), ["item"]),
        )

    def result(self) -> DataFrame:
        return self.store.read(FIRST_SEEN)


class ThresholdAlertsJob(OrderedJob):
    """Appends one alert per item, for the batch in which its count reaches the threshold.

    An item that reaches the threshold must have a count of at least ``threshold / num_parts`` in
    some part of the counts table. Parquet statistics skip the long tail below that bound, and
    totals are computed only for delivered items that meet it and have no alert yet.
    """

    def __init__(self, spark: SparkSession, state_dir: str, threshold: int):
        if threshold < 1:
            raise ValueError(f"the threshold must be at least 1, not {threshold}")
        super().__init__(spark, state_dir, {"threshold": threshold})
        self.threshold = threshold

    def update(self, delivery: Delivery) -> None:
        prior_counts = self.store.read_parts(COUNTS).selectExpr(
            "item", "cnt", "cnt AS earlier"
        )
        part_threshold = math.ceil(self.threshold / (self.store.part_count(COUNTS) + 1))
        delivery_counts = count_occurrences(delivery.rows, ["item"])
        new_counts = self.store.add(
            COUNTS,
            delivery_counts.sortWithinPartitions(delivery_counts.cnt > 1, "item"),
        )
        counts = prior_counts.unionByName(
            new_counts.selectExpr("item", "cnt", "0L AS earlier")
        )
        candidates = snapshot(
            counts.filter(f"cnt >= {part_threshold}")
            .select("item")
            .subtract(self.result().select("item"))
        )
        if not candidates.rows:
            return
        affected_items = AffectedValues(
            lookup_join(new_counts, candidates, ["item"], "semi"), "item"
        )
        totals = aggregate(
            affected_items.select(counts),
            ["item"],
            earlier="sum(earlier)",
            cnt="sum(cnt)",
        )
        alert_items = snapshot(totals.filter(f"cnt >= {self.threshold}"))
        if alert_items.rows:
            alert_arrivals = lookup_join(delivery.rows, alert_items, ["item"])
            group_cols = ["item", "earlier"]
            batch_counts = snapshot(
                count_occurrences(alert_arrivals, [*group_cols, "batch_id"])
            )
            remaining_expr = f"{self.threshold} - earlier"
            alerts = find_first_crossing(
                batch_counts.frame,
                group_cols,
                ["batch_id"],
                "cnt",
                remaining_expr,
                batch_counts.rows,
            )
            self.store.add(
                ALERTS, alerts.selectExpr("*", "earlier + running AS running_count")
            )

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)


class UnboundedFrequentItemsJob(Job):
    """Tracks frequent items in an unbounded stream with ``ceil(1 / epsilon)`` counters per port.

    The counters form a mergeable Misra-Gries summary (Agarwal et al., 2012). Estimates never
    overcount, and undercount by at most ``epsilon * processed``. Items are reported when their
    estimate is at least ``(phi - epsilon) * processed``, so no item with a relative frequency of
    ``phi`` or more is missed.
    """

    def __init__(self, spark: SparkSession, state_dir: str, phi: float, epsilon: float):
        if not 0 < epsilon < phi < 1:
            raise ValueError("phi and epsilon must satisfy 0 < epsilon < phi < 1")
        super().__init__(spark, state_dir, {"phi": phi, "epsilon": epsilon})
        self.counters = math.ceil(1 / epsilon)
        self.report_share = phi - epsilon

    def update(self, delivery: Delivery) -> None:
        new_counts = snapshot(
            count_occurrences(delivery.rows, ["port", "item"], "est_freq")
        ).compact()
        self.store.add(
            PORT_LENGTHS, aggregate(new_counts, ["port"], processed="sum(est_freq)")
        )

        all_counts = self.store.read(PORT_COUNTERS).unionByName(new_counts)
        merged = aggregate(all_counts, ["port", "item"], cnt="sum(est_freq)")
        top_items = top_n_per_group(
            merged, ["port"], "cnt DESC, item", self.counters + 1, rank="place"
        )
        decrement_expr = (
            f"max(IF(place > {self.counters}, cnt, 0)) OVER (PARTITION BY port)"
        )
        decremented = top_items.selectExpr(
            "port", "item", f"cnt - {decrement_expr} AS est_freq"
        )
        counters = self.store.replace(PORT_COUNTERS, decremented.filter("est_freq > 0"))

        with_totals = counters.join(self.store.read(PORT_LENGTHS), "port")
        frequent = with_totals.filter(
            f"est_freq >= {double(self.report_share)} * processed"
        )
        self.store.replace(PORT_FREQUENT, frequent)

    def result(self) -> DataFrame:
        return self.store.read(PORT_FREQUENT)
