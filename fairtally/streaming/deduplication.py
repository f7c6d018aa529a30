"""Deduplicate an at-least-once stream into an exactly-once table using Spark's state store.

This requires neither batch IDs nor ordering, so it suits sources such as message queues. The
trade-off is that the watermark advances after each micro-batch, so which rows count as late
depends on the micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from fairtally.functions.clock import duration_to_micros, to_micros
from fairtally.plans.staging import run_concurrently, snapshot
from fairtally.sources.feeds import follow
from fairtally.sources.store import StateStore, Table

# Spark's watermark starts at 1970, so shift event times forward by this offset (over 2000 years).
_SHIFT_MICROS = 64 * 10**15


class DeduplicationJob:
    """Deduplicates a stream by ``key``. Rows with the same key must be exact duplicates.

    The watermark lags ``delay`` behind the maximum of ``time``, a ``timestamp_ntz`` column. Spark
    evicts a key once the watermark is a further ``delay`` past its event time, so a row behind the
    watermark may be new or a duplicate of an evicted key. Spark silently drops such rows after a
    grace period of one micro-batch; this job quarantines them as ``late``. Rows with a null event
    time are quarantined as ``invalid``.
    """

    def __init__(
        self,
        stream: DataFrame,
        state_dir: str,
        key: Sequence[str],
        time: str,
        delay: timedelta,
    ):
        self.stream = stream
        self.key = list(key)
        self.time = time
        self.delay_millis = -(-duration_to_micros(delay) // 1000)
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in stream.dtypes)
        settings = {
            "schema": schema,
            "key": key,
            "time": time,
            "delay_millis": self.delay_millis,
        }
        self.store = StateStore(
            stream.sparkSession, state_dir, {"job": type(self).__name__, **settings}
        )
        self._kept = Table("kept", schema)
        self._quarantine = Table("quarantine", f"{schema}, reason string")

    def run(self, interval: str | None = None, timeout: float | None = None) -> None:
        """Process the available data or, with a trigger ``interval``, run until ``timeout``."""
        event_time_expr = (
            f"timestamp_micros({to_micros(self.time)} + {_SHIFT_MICROS}L) AS _instant"
        )
        events = self.stream.selectExpr("*", event_time_expr)
        deduplicated = (
            events.filter("_instant IS NOT NULL")
            .withWatermark("_instant", f"{self.delay_millis} milliseconds")
            .dropDuplicatesWithinWatermark(self.key)
        )
        # Union in the raw rows, which bypass the state store, to detect the rows that Spark drops.
        combined = deduplicated.selectExpr("*", "true AS _passed").union(
            events.selectExpr("*", "false")
        )
        follow(combined, self._commit, f"{self.store.root}/stream", interval, timeout)

    def _commit(self, batch_df: DataFrame, epoch: int) -> None:
        # Materialize the micro-batch even on replay; otherwise the state store does not advance.
        batch = snapshot(batch_df, newest="max(unix_millis(_instant))")
        if epoch <= self.store.progress.get("epoch", -1) or not batch.rows:
            return
        max_event_time = self.store.progress.get("newest")
        deduplicated = batch.compact().filter("_passed")
        watermark = (
            "NULL"
            if max_event_time is None
            else f"{max_event_time - self.delay_millis}L"
        )
        late_expr = f"IF(unix_millis(_instant) <= {watermark}, 'late', NULL)"
        reason_expr = f"IF(_instant IS NULL, 'invalid', {late_expr}) AS reason"
        raw = batch.compact().filter("NOT _passed").selectExpr("*", reason_expr)
        rejected = raw.filter("reason IS NOT NULL").dropDuplicates(self.key)
        with self.store.transaction():
            run_concurrently(
                self.stream.sparkSession,
                partial(self.store.add, self._kept, deduplicated),
                partial(
                    self.store.add,
                    self._quarantine,
                    rejected.join(deduplicated, self.key, "anti"),
                ),
            )
            event_times = (
                ts for ts in (max_event_time, batch.metrics["newest"]) if ts is not None
            )
            self.store.progress.update(
                epoch=epoch, newest=max(event_times, default=None)
            )

    def remembered(self) -> DataFrame:
        """Return the keys currently in Spark's state store."""
        state_df = self.stream.sparkSession.read.load(
            f"{self.store.root}/stream", "statestore"
        )
        return state_df.select("key.*")

    def kept(self) -> DataFrame:
        """Return the deduplicated rows that arrived on time."""
        return self.store.read(self._kept)

    def result(self) -> DataFrame:
        """Return one row per key, with a ``status`` of ``kept``, ``late`` or ``invalid``."""
        quarantined = self.store.read(self._quarantine).dropDuplicates(self.key)
        rejected = quarantined.join(self.kept(), self.key, "anti").withColumnRenamed(
            "reason", "status"
        )
        return self.kept().selectExpr("*", "'kept' AS status").unionByName(rejected)
