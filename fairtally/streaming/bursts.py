"""Streaming session windows, each emitted once when it is final."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.clock import duration_to_micros
from fairtally.operators.sessions import SessionSpans
from fairtally.plans.staging import run_concurrently, snapshot
from fairtally.sources.deliveries import Delivery
from fairtally.sources.store import Table
from fairtally.streaming.expiring import (
    QUARANTINE,
    QUARANTINE_REASON_EXPR,
    WatermarkedJob,
)

_SPAN_SCHEMA = "port bigint, item bigint, sent bigint, last_sent bigint, cnt bigint"

PENDING_SPANS = Table("ahead", _SPAN_SCHEMA)
OPEN_BURSTS = Table("under_way", _SPAN_SCHEMA)
BURSTS = Table(
    "bursts",
    "port bigint, item bigint, first_at timestamp_ntz, last_at timestamp_ntz, cnt bigint",
)


class BurstsJob(WatermarkedJob):
    """Sessionizes arrivals per port and item into bursts, split on inactivity longer than ``gap``.

    An arrival is quarantined as ``invalid`` if its item or timestamp is null, and as ``late`` if it
    was sent before its batch's watermark. Any other arrival may extend a burst at either end or
    merge two bursts. A burst closes once the watermark is more than ``gap`` past its end.

    Arrivals are pre-aggregated into spans, at most one per ``gap``-sized time bucket, which stay
    pending until the watermark reaches them. Each delivery merges only the spans that the
    watermark has just passed with the open burst, of which there is at most one per port and item.
    Neither a long ``delay`` nor an unbounded burst therefore increases the sort and write cost.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, gap: timedelta, delay: timedelta
    ):
        self.spans = SessionSpans(["port", "item"], duration_to_micros(gap))
        super().__init__(spark, state_dir, delay, {"gap_micros": self.spans.longest})

    def update(self, delivery: Delivery) -> None:
        stored_spans = self._held()
        arrivals = self._advance(delivery.rows).selectExpr(
            "*", f"{QUARANTINE_REASON_EXPR} AS reason"
        )
        run_concurrently(
            self.spark,
            partial(self._stitch, arrivals.filter("reason IS NULL"), stored_spans),
            partial(self.store.add, QUARANTINE, arrivals.filter("reason IS NOT NULL")),
        )

    def _held(self) -> DataFrame:
        """Return the open bursts and the pending spans that the watermark has not yet passed."""
        is_pending = (
            "false" if self.newest is None else f"sent >= {self.newest - self.delay}L"
        )
        spans = self.store.read(OPEN_BURSTS).union(
            self.store.read(PENDING_SPANS).filter(is_pending)
        )
        return spans.withColumnsRenamed({"sent": "_low", "last_sent": "_high"})

    def _stitch(self, valid_df: DataFrame, stored_spans: DataFrame) -> None:
        if self.newest is None:
            return
        watermark = self.newest - self.delay
        new_spans = snapshot(
            self.spans.counted(self.spans.of(valid_df, "sent"))
        ).compact()
        ready_spans = new_spans.unionByName(stored_spans).filter(f"_low < {watermark}L")
        bursts = snapshot(self.spans.stitched(ready_spans)).compact()
        is_closed = f"_high < {watermark - self.spans.longest}L"
        run_concurrently(
            self.spark,
            partial(
                self.store.add, BURSTS, self.spans.with_times(bursts.filter(is_closed))
            ),
            partial(
                self.store.replace,
                OPEN_BURSTS,
                _to_stored_spans(bursts.filter(f"NOT {is_closed}")),
            ),
            partial(
                self._hold,
                PENDING_SPANS,
                _to_stored_spans(new_spans).sortWithinPartitions("sent"),
            ),
        )

    def closed_bursts(self) -> DataFrame:
        """Return the append-only closed bursts as ``(port, item, first_at, last_at, cnt)``."""
        return self.store.read(BURSTS)

    def open_bursts(self) -> DataFrame:
        """Return the bursts that are still open, which later arrivals may extend or merge."""
        return self.spans.with_times(self.spans.stitched(self._held()))

    def result(self) -> DataFrame:
        """Return all bursts so far, with an ``is_open`` flag."""
        closed = self.closed_bursts().selectExpr("*", "false AS is_open")
        return closed.union(self.open_bursts().selectExpr("*", "true"))


def _to_stored_spans(spans: DataFrame) -> DataFrame:
    return spans.withColumnsRenamed({"_low": "sent", "_high": "last_sent"})
