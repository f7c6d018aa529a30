"""Find overlapping intervals per key with a sweep line instead of a self-join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from fairtally.functions.clock import from_micros, to_micros
from fairtally.functions.sql import aggregate
from fairtally.operators.sessions import item_bursts
from fairtally.plans.timelines import Timelines


def find_overlaps(
    intervals: DataFrame,
    by: Sequence[str],
    bound_cols: tuple[str, str],
    min_concurrent: int,
) -> DataFrame:
    """Return the maximal time ranges in which a key has at least ``min_concurrent`` open intervals.

    Each row has the ``by`` columns, ``first_at``, ``last_at``, ``peak`` (the maximum concurrency)
    and ``n_intervals`` (the number of intervals intersecting the range). A threshold of 1 gives
    the union of the intervals.

    ``bound_cols`` names the inclusive start and end, both TIMESTAMP_NTZ. Intervals with a null
    bound or with start after end are dropped. Duplicates all count, and null is a valid key.

    Each interval becomes a +1 and a -1 event on its key's timeline, so the cost is linear
    regardless of how many overlap, and a hot key is processed in slices.
    """
    if min_concurrent < 1 or not by:
        raise ValueError("at_least must be at least 1, and there must be a key")
    # Double the timestamps so that a close event sorts between its last instant and the next one.
    start_sql, end_sql = (f"2 * {to_micros(bound)}" for bound in bound_cols)
    open_event = f"struct({start_sql} AS _at, 1 AS _opened, 1 AS _step)"
    close_event = f"struct({end_sql} + 1 AS _at, 0 AS _opened, -1 AS _step)"
    deltas = intervals.filter(" <= ".join(bound_cols)).selectExpr(
        *by, f"inline(array({open_event}, {close_event}))"
    )
    deltas = aggregate(deltas, [*by, "_at"], _opened="sum(_opened)", _step="sum(_step)")
    open_counts = Timelines.of(deltas, by, "_at").through(_open=("sum", "_step")).rows

    in_overlap = open_counts.filter(
        f"greatest(_open, _open - _step) >= {min_concurrent}"
    )
    overlap_start_sql = f"IF(_open - _step < {min_concurrent}, _at, NULL)"
    with_start = (
        Timelines.of(in_overlap, by, "_at")
        .through(_start=("max", overlap_start_sql))
        .rows
    )
    overlaps = aggregate(
        with_start,
        [*by, "_start"],
        first_at=from_micros("(min(_at) >> 1)"),
        last_at=from_micros("(max(_at) >> 1)"),
        peak="max(_open)",
        n_intervals="sum(IF(_at = _start, _open, _opened))",
    )
    return overlaps.drop("_start")


def find_joint_bursts(arrivals: DataFrame, gap: timedelta, ports: int) -> DataFrame:
    """Return the time ranges in which an item has concurrent bursts on at least ``ports`` ports."""
    overlaps = find_overlaps(
        item_bursts(arrivals, gap), ["item"], ("first_at", "last_at"), ports
    )
    return overlaps.withColumnsRenamed(
        {"peak": "peak_ports", "n_intervals": "n_bursts"}
    )
