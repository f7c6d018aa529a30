"""Windowed aggregations that remain correct for arbitrarily late data.

A watermark would drop late items, so the counts are stored instead, and each delivery recomputes
the windows that it affects.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fairtally.functions.clock import window_start
from fairtally.functions.sql import aggregate
from fairtally.operators.frequency import (
    with_minute_start,
    count_occurrences,
    frequent_from,
    is_frequent_sql,
    validate_share,
)
from fairtally.plans.joins import AffectedValues, lookup_join
from fairtally.plans.ranking import (
    MAX_PRUNED_RANK,
    find_candidate_keys,
    top_n_per_group,
)
from fairtally.plans.staging import run_concurrently, snapshot
from fairtally.sources.deliveries import Delivery
from fairtally.sources.store import Table
from fairtally.streaming.job import Job

MINUTE_COUNTS = Table(
    "minute_counts",
    "minute_start timestamp_ntz, item bigint, cnt bigint",
    key=("minute_start", "item"),
    combine={"cnt": "sum"},
)
MINUTE_FREQUENT = Table(
    "frequent_items",
    "minute_start timestamp_ntz, item bigint, cnt bigint, total bigint",
)
PANE_COUNTS = Table(
    "pane_counts",
    "pane_start timestamp_ntz, item bigint, cnt bigint",
    key=("pane_start", "item"),
    combine={"cnt": "sum"},
)
TOP_ITEMS = Table(
    "top_items", "window_start timestamp_ntz, item_rank int, item bigint, cnt bigint"
)


class MinuteFrequentItemsJob(Job):
    """Maintains the frequent items in each one-minute tumbling window of ``sent_at``."""

    def __init__(self, spark: SparkSession, state_dir: str, phi: float):
        validate_share(phi)
        super().__init__(spark, state_dir, {"phi": phi})
        self.phi = phi

    def update(self, delivery: Delivery) -> None:
        new_counts = count_occurrences(
            with_minute_start(delivery.rows), MINUTE_COUNTS.key
        )
        minutes = AffectedValues(
            self.store.add(MINUTE_COUNTS, new_counts), "minute_start"
        )
        stored = minutes.select(self.store.read_parts(MINUTE_COUNTS))
        totals = snapshot(aggregate(stored, ["minute_start"], total="sum(cnt)"))
        candidates = find_candidate_keys(
            lookup_join(stored, totals, ["minute_start"]),
            [*MINUTE_COUNTS.key, "total"],
            self.store.part_count(MINUTE_COUNTS),
            frequent_from(self.phi, "total"),
        )
        candidate_rows = lookup_join(stored, candidates, MINUTE_COUNTS.key)
        counts = aggregate(candidate_rows, candidates.frame.columns, cnt="sum(cnt)")
        frequent = counts.filter(is_frequent_sql("cnt", self.phi, "total"))
        self.store.replace(MINUTE_FREQUENT, minutes.replace(self.result(), frequent))

    def result(self) -> DataFrame:
        return self.store.read(MINUTE_FREQUENT)


class SlidingTopItemsJob(Job):
    """Maintains the ``top`` items per window of ``length`` seconds, sliding by ``slide`` seconds.

    Each occurrence is counted in a single pane of ``slide`` seconds, rather than once per window.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, length: int, slide: int, top: int
    ):
        if min(length, slide) < 1 or length % slide:
            raise ValueError(
                "the length must be a multiple of the slide, and both positive"
            )
        if top < 1:
            raise ValueError(f"at least one item per window must be kept, not {top}")
        super().__init__(
            spark, state_dir, {"length": length, "slide": slide, "top": top}
        )
        self.length = length
        self.slide = slide
        self.top = top

    def update(self, delivery: Delivery) -> None:
        with_panes = delivery.rows.withColumn(
            "pane_start", expr(window_start("sent_at", self.slide))
        )
        new_counts = self.store.add(
            PANE_COUNTS, count_occurrences(with_panes, PANE_COUNTS.key)
        )
        changed_windows = self._in_windows(new_counts.select("pane_start").distinct())
        required_panes = changed_windows.selectExpr(
            f"{self._slides('window_start', '+')} AS pane_start"
        )
        windows, panes = run_concurrently(
            self.spark,
            partial(AffectedValues, changed_windows, "window_start"),
            partial(AffectedValues, required_panes, "pane_start"),
        )
        stored = panes.select(self.store.read_parts(PANE_COUNTS))
        num_parts = self.store.part_count(PANE_COUNTS)

        # Ranking only each pane's top items gives a lower bound on a window's N-th highest count.
        # Exact totals are then computed only for the items that could reach that bound.
        pane_top = top_n_per_group(
            stored,
            ["pane_start"],
            "cnt DESC",
            min(self.top * num_parts, MAX_PRUNED_RANK),
        )
        nth_items = self._leaders(pane_top, windows).filter(f"item_rank = {self.top}")
        lower_bounds = snapshot(nth_items.selectExpr("window_start", "cnt AS bar"))
        partial_counts = lookup_join(
            windows.select(self._in_windows(stored)),
            lower_bounds,
            ["window_start"],
            "left",
        )
        candidates = find_candidate_keys(
            partial_counts,
            ["item"],
            num_parts * self.length // self.slide,
            "coalesce(bar, 0)",
        )
        top_items = self._leaders(
            lookup_join(stored, candidates, ["item"], "semi"), windows
        )
        self.store.replace(TOP_ITEMS, windows.replace(self.result(), top_items))

    def result(self) -> DataFrame:
        return self.store.read(TOP_ITEMS)

    def _slides(self, start_col: str, sign: str) -> str:
        offsets = range(0, self.length, self.slide)
        shifted = (
            f"{start_col} {sign} INTERVAL {seconds} SECONDS" for seconds in offsets
        )
        return f"explode(array({', '.join(shifted)}))"

    def _in_windows(self, panes: DataFrame) -> DataFrame:
        return panes.selectExpr(
            "*", f"{self._slides('pane_start', '-')} AS window_start"
        )

    def _leaders(self, pane_counts: DataFrame, windows: AffectedValues) -> DataFrame:
        windowed = windows.select(self._in_windows(pane_counts))
        counts = aggregate(windowed, ["window_start", "item"], cnt="sum(cnt)")
        return top_n_per_group(
            counts, ["window_start"], "cnt DESC, item", self.top, rank="item_rank"
        )
