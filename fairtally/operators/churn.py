"""Estimate retained, new and lost distinct items with Theta sketches (Dasgupta et al., 2016).

A sketch stores the smallest hashes of a set. Unlike HyperLogLog, it supports intersection and
difference, and it is exact until the set exceeds the sketch's capacity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fairtally.functions.clock import window_start
from fairtally.functions.sql import aggregate
from fairtally.operators.frequency import with_minute_start

# A sketch holds about 2 ** 16 eight-byte hashes, which keeps an estimate's standard error within
# 0.4% of the size of the union of the two sets compared.
SKETCH_BITS = 16


def sketch_items_per_minute(arrivals: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Return ``(minute_start, items)`` with a sketch of the items sent in each clock minute.

    Each task sketches its own rows, so only sketches are shuffled. No deduplication is needed.
    """
    with_minute = with_minute_start(arrivals.filter("item IS NOT NULL"))
    return aggregate(
        with_minute, ["minute_start"], items=f"theta_sketch_agg(item, {int(bits)})"
    )


def estimate_item_churn(
    sketches: DataFrame, minutes: int = 1, bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the retained, new and lost item counts per tumbling window of ``minutes`` minutes.

    Windows are identified by ``minute_start``. Each non-empty window is compared with the one
    immediately before it, which may be empty. The input may have any number of sketches per minute.
    """
    if minutes < 1:
        raise ValueError(f"a period must have at least one minute, not {minutes}")
    start_sql = f"{window_start('minute_start', 60 * minutes)} AS minute_start"
    union_sql = f"theta_union_agg(items, {int(bits)})"
    windows = aggregate(
        sketches.selectExpr(start_sql, "items"), ["minute_start"], items=union_sql
    )
    next_start_sql = f"minute_start + INTERVAL '{int(minutes)}' MINUTE AS minute_start"
    previous_windows = windows.selectExpr(next_start_sql, "items AS earlier").hint(
        "merge"
    )
    return windows.join(previous_windows, "minute_start", "left").selectExpr(
        "minute_start",
        "coalesce(theta_sketch_estimate(theta_intersection(items, earlier)), 0) AS approx_kept",
        "theta_sketch_estimate(coalesce(theta_difference(items, earlier), items)) AS approx_new",
        "coalesce(theta_sketch_estimate(theta_difference(earlier, items)), 0) AS approx_lost",
    )
