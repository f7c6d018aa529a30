"""Streaming jobs that can run indefinitely because all of their state expires.

Spark's built-in watermark advances once per micro-batch, so which rows are late depends on how
batches are grouped into micro-batches. The watermark here (the ``cutoff`` column) advances once
per ``batch_id``, so the results depend only on the input data.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.clock import duration_to_micros, to_micros
from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.running import with_exclusive_running_totals
from fairtally.plans.staging import checkpoint, run_concurrently, snapshot
from fairtally.plans.timelines import Timelines
from fairtally.sources.deliveries import Delivery
from fairtally.sources.store import Table
from fairtally.streaming.job import LEDGER, OrderedJob

log = logging.getLogger(__name__)

_ARRIVAL_SCHEMA = (
    "seq bigint, batch_id bigint, port bigint, sent_at timestamp_ntz, item bigint"
)

# The reason an arrival is quarantined, or null if it is valid and on time.
QUARANTINE_REASON_EXPR = (
    "IF(item IS NULL OR sent IS NULL, 'invalid', IF(sent < cutoff, 'late', NULL))"
)

QUARANTINE = Table("quarantine", f"{_ARRIVAL_SCHEMA}, reason string")
EMITTED = Table("emitted", _ARRIVAL_SCHEMA)
DUPLICATES = Table("repeats", "seq bigint, batch_id bigint, item bigint")
DEDUP_STATE = Table(
    "remembered", "item bigint, sent bigint", ("item",), {"sent": "max"}
)


class ExpiringJob(OrderedJob):
    """An ordered job whose ledger retains only the last ``ledger_batches`` batches.

    Rows from older batches cannot be distinguished from duplicates of processed rows, so they are
    treated as redeliveries and dropped with a warning.
    """

    ledger_batches = 3000

    def absorb(self, delivery: Delivery) -> None:
        if self.last_batch is not None:
            oldest_batch = self.last_batch - self.ledger_batches + 1
            if delivery.first_batch < oldest_batch:
                log.warning(
                    "batches before %s are taken to be delivered again", oldest_batch
                )
                if delivery.last_batch < oldest_batch:
                    return
                recent_rows = delivery.rows.filter(f"batch_id >= {oldest_batch}")
                delivery = replace(delivery, rows=recent_rows, first_batch=oldest_batch)
        super().absorb(delivery)

    def _enter(self, ledger_entries: DataFrame, latest_batch: int) -> None:
        self.store.evict(LEDGER, latest_batch)
        recent_entries = ledger_entries.filter(
            f"last_batch > {latest_batch - self.ledger_batches}"
        )
        self.store.add(
            LEDGER, recent_entries, expires=latest_batch + self.ledger_batches
        )


class WatermarkedJob(ExpiringJob):
    """An expiring job on arrivals whose watermark lags ``delay`` behind the latest ``sent_at``."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        delay: timedelta,
        settings: Mapping | None = None,
    ):
        self.delay = duration_to_micros(delay)
        super().__init__(
            spark, state_dir, {"delay_micros": self.delay, **(settings or {})}
        )

    @property
    def newest(self) -> int | None:
        """The maximum event time so far, in microseconds.

        The next batch's watermark is this value minus ``delay``.
        """
        return self.store.progress.get("newest")

    def quarantine(self) -> DataFrame:
        """Return the quarantined arrivals with their ``reason``."""
        return self.store.read(QUARANTINE)

    def _advance(self, arrivals: DataFrame) -> DataFrame:
        """Advance the watermark and return the deduplicated arrivals with ``sent`` and ``cutoff``.

        ``sent`` is the event time and ``cutoff`` is the batch's watermark, both in microseconds.
        ``cutoff`` is null until an earlier batch has had a non-null event time.
        """
        sent_expr = f"{to_micros('sent_at')} AS sent"
        events = arrivals.select(
            "seq", "batch_id", "port", "sent_at", "item"
        ).distinct()
        events = snapshot(events.selectExpr("*", sent_expr), newest="max(sent)")
        batches = aggregate(events.compact(), ["batch_id"], latest="max(sent)")
        batches = with_exclusive_running_totals(
            batches, "batch_id", earlier=("max", "latest")
        )
        stored_max_time = "NULL" if self.newest is None else f"{self.newest}L"
        watermark_expr = (
            f"greatest(earlier, {stored_max_time}) - {self.delay}L AS cutoff"
        )
        watermarks = batches.selectExpr("batch_id", watermark_expr)
        event_times = (
            ts for ts in (self.newest, events.metrics["newest"]) if ts is not None
        )
        self.store.progress["newest"] = max(event_times, default=None)
        return lookup_join(events.compact(), snapshot(watermarks), ["batch_id"])

    def _hold(self, table: Table, rows: DataFrame, retention_micros: int = 0) -> None:
        """Retain rows as state until the watermark is ``retention_micros`` past their ``sent``."""
        if self.newest is not None:
            min_event_time = self.newest - self.delay - retention_micros
            self.store.evict(table, min_event_time)
            self.store.add(
                table, rows.filter(f"sent >= {min_event_time}"), expires=self.newest + 1
            )


class ExpiringDistinctJob(WatermarkedJob):
    """Emits each item on arrival, unless it was already sent within roughly the last ``delay``.

    An arrival is ``invalid`` if its item or timestamp is null, and ``late`` if it was sent before
    its batch's watermark. Any other arrival is a ``repeat`` if an earlier valid, on-time arrival
    (ordered by batch and ``seq``) has the same item and was sent at or after that watermark;
    otherwise it is ``emitted``. Duplicates therefore refresh an item's TTL, while an inactive item
    expires from the state and can be emitted again.
    """

    def update(self, delivery: Delivery) -> None:
        arrivals = self._advance(delivery.rows).selectExpr(
            "*", f"{QUARANTINE_REASON_EXPR} AS reason"
        )
        valid_df = arrivals.filter("reason IS NULL")

        # Only an item's first arrival in a batch can be emitted, so a hot key reduces to one row
        # per batch.
        item_batches = aggregate(
            valid_df, ["item", "batch_id", "cutoff"], seq="min(seq)", sent="max(sent)"
        )
        item_batches = Timelines.of(item_batches, ["item"], "batch_id")
        last_seen = snapshot(aggregate(item_batches.rows, ["item"], sent="max(sent)"))
        prior_state = self.store.read_parts(DEDUP_STATE).join(
            last_seen.join_side(), "item", "semi"
        )
        prior_state = snapshot(aggregate(prior_state, ["item"], stored="max(sent)"))
        with_history = item_batches.before(earlier=("max", "sent")).rows.join(
            prior_state.join_side(), "item", "left"
        )
        to_emit = with_history.filter(
            "NOT coalesce(greatest(earlier, stored) >= cutoff, false)"
        )
        to_emit = snapshot(to_emit.selectExpr("seq", "true AS emitted"))
        flagged = checkpoint(valid_df.join(to_emit.join_side(), "seq", "left"))

        run_concurrently(
            self.spark,
            partial(self.store.add, EMITTED, flagged.filter("emitted")),
            partial(self.store.add, DUPLICATES, flagged.filter("emitted IS NULL")),
            partial(self.store.add, QUARANTINE, arrivals.filter("reason IS NOT NULL")),
            partial(self._hold, DEDUP_STATE, last_seen.frame),
        )

    def emitted(self) -> DataFrame:
        """Return the emitted arrivals."""
        return self.store.read(EMITTED)

    def result(self) -> DataFrame:
        """Return ``(seq, batch_id, item, status)`` for every arrival."""
        tables = (
            (EMITTED, "'emitted'"),
            (DUPLICATES, "'repeat'"),
            (QUARANTINE, "reason"),
        )
        emitted, duplicates, quarantined = (
            self.store.read(table).selectExpr(
                "seq", "batch_id", "item", f"{status_expr} AS status"
            )
            for table, status_expr in tables
        )
        return emitted.union(duplicates).union(quarantined)
