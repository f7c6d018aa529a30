"""Sessionization: split each key's events into sessions separated by inactivity gaps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from fairtally.functions.clock import from_micros, duration_to_micros, to_micros
from fairtally.functions.sql import aggregate
from fairtally.operators.frequency import deduplicate_arrivals
from fairtally.plans.limits import SORT_ROWS

_MERGE_AGGREGATES = {"_low": "min(_low)", "_high": "max(_high)", "cnt": "sum(cnt)"}


def sessionize(
    events: DataFrame, by: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return the ``by`` columns, ``first_at``, ``last_at`` and ``cnt`` of every session.

    An event starts a new session if it comes more than ``gap`` after the previous one. Events with
    a null ``time_col`` (a TIMESTAMP_NTZ) are dropped, and null is a valid key.

    No task sorts a key's raw events. Events in the same gap-sized time bucket always share a
    session, so they are pre-aggregated on the map side. The buckets are then merged within larger
    time blocks, and only sessions at a block boundary are merged across blocks.
    """
    spans = SessionSpans(by, duration_to_micros(gap))
    event_spans = spans.of(
        events.filter(f"{time_col} IS NOT NULL"), to_micros(time_col)
    )
    return spans.with_times(spans.stitched(event_spans))


@dataclass(frozen=True)
class SessionSpans:
    """Operations on partial sessions: rows of the ``by`` columns, ``_low``, ``_high`` and ``cnt``.

    Times are in microseconds, and ``longest`` is the maximum gap within a session. Time is divided
    into buckets (ticks) short enough that all events in one share a session. A span must lie within
    one bucket, except that a key's earliest span may start arbitrarily far back.
    """

    by: Sequence[str]
    longest: int

    def of(self, events: DataFrame, micros_sql: str) -> DataFrame:
        """Convert each event to a single-event span."""
        return events.selectExpr(
            *self.by, f"{micros_sql} AS _low", f"{micros_sql} AS _high", "1L AS cnt"
        )

    def counted(self, spans: DataFrame) -> DataFrame:
        """Merge the spans that end in the same time bucket, without sorting."""
        bucketed = spans.selectExpr(
            "*", f"_high - pmod(_high, {self.longest + 1}L) AS _tick"
        )
        return aggregate(bucketed, [*self.by, "_tick"], **_MERGE_AGGREGATES).drop(
            "_tick"
        )

    def stitched(self, spans: DataFrame) -> DataFrame:
        """Merge spans into complete sessions."""
        max_gap = self.longest
        block_size = (max_gap + 1) * min(SORT_ROWS.of(spans), 2**62 // (max_gap + 1))
        blocks = self.counted(spans).selectExpr(
            "*", f"_high - pmod(_high, {block_size}L) AS _block"
        )
        partial_sessions = _merge_spans(blocks, [*self.by, "_block"], max_gap)
        at_boundary_sql = f"_low - _block < {max_gap}L OR _block + {block_size}L - _high <= {max_gap}L"
        # Each interior session gets its own window partition, so the merge leaves it unchanged.
        grouped = partial_sessions.selectExpr(
            "*", f"IF({at_boundary_sql}, NULL, _low) AS _inner"
        )
        return _merge_spans(grouped, [*self.by, "_inner"], max_gap).drop("_inner")

    def with_times(self, spans: DataFrame) -> DataFrame:
        """Return the ``by`` columns, the timestamps ``first_at`` and ``last_at``, and ``cnt``."""
        bound_exprs = (
            f"{from_micros('_low')} AS first_at",
            f"{from_micros('_high')} AS last_at",
        )
        return spans.selectExpr(*self.by, *bound_exprs, "cnt")


def _merge_spans(spans: DataFrame, by: Sequence[str], max_gap: int) -> DataFrame:
    window_sql = f"OVER (PARTITION BY {', '.join(by)} ORDER BY _low)"
    flagged = spans.selectExpr(
        "*", f"_low - lag(_high) {window_sql} > {max_gap}L AS _opens"
    )
    with_session_id = flagged.selectExpr(
        "*", f"count_if(_opens) {window_sql} AS _session"
    )
    return aggregate(with_session_id, [*by, "_session"], **_MERGE_AGGREGATES).drop(
        "_session"
    )


def item_bursts(arrivals: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize arrivals into bursts per port and item, using ``sent_at`` as the event time."""
    deduplicated = deduplicate_arrivals(arrivals, "port", "item", "sent_at")
    return sessionize(deduplicated, ["port", "item"], "sent_at", gap)
