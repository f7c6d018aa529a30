"""Count-Min sketches stored as tables with one ``(hash_row, bucket, cnt)`` row per nonzero counter.

An item's estimate is the minimum of its counters and is never below its true frequency.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from fairtally.functions.clock import minutes_started_before
from fairtally.functions.hashing import SketchShape
from fairtally.functions.sql import aggregate
from fairtally.operators.frequency import build_item_histogram, deduplicate_arrivals
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import BROADCAST_BYTES
from fairtally.plans.staging import checkpoint, snapshot

CELL_KEY = ("hash_row", "bucket")
_BYTES_PER_COUNTER = 40


def build_sketch(
    arrivals: DataFrame, shape: SketchShape, by: Sequence[str] = ()
) -> DataFrame:
    """Build one sketch of the deduplicated arrivals for each ``by`` group."""
    return build_sketch_from_counts(
        deduplicate_arrivals(arrivals, *by, "item"), shape, by, "1"
    )


def build_sketch_from_counts(
    counts: DataFrame, shape: SketchShape, by: Sequence[str] = (), weight: str = "cnt"
) -> DataFrame:
    """Build a sketch in which each row adds ``weight`` to its item, using map-side aggregation."""
    cells = counts.selectExpr(*by, shape.cells(), f"{weight} AS weight")
    return aggregate(cells, [*by, *CELL_KEY], cnt="sum(weight)")


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Sum same-shape sketches by cell; ``n_sketches`` counts the sketches where it is nonzero."""
    return aggregate(sketches, CELL_KEY, cnt="sum(cnt)", n_sketches="count(*)")


def estimate_frequencies(
    probes: DataFrame, sketch: DataFrame, shape: SketchShape
) -> DataFrame:
    """Add ``est_freq`` to distinct probe rows. A null item gets a null estimate."""
    cells = _join_counters(
        probes.selectExpr("*", shape.cells()), sketch, shape.max_counters
    )
    estimate_sql = "IF(item IS NULL, NULL, min(coalesce(cnt, 0)))"
    return aggregate(cells, probes.columns, est_freq=estimate_sql)


def estimate_per_shape(
    probes: DataFrame, histogram: DataFrame, shapes: Mapping[str, SketchShape]
) -> DataFrame:
    """Sketch a histogram with each named shape and add the estimates to distinct probe rows.

    Hash rows shared by several shapes are built and probed only once.
    """
    row_widths = {
        b: min(s.width, s.prime) for s in shapes.values() for b in s.buckets()
    }
    row_indices = {bucket: str(index) for index, bucket in enumerate(row_widths)}
    cells_sql = f"posexplode(array({', '.join(row_widths)})) AS (hash_row, bucket)"
    counters = aggregate(
        histogram.selectExpr(cells_sql, "true_freq"), CELL_KEY, cnt="sum(true_freq)"
    )
    estimate_aggs = {}
    for name, shape in shapes.items():
        hash_rows = ", ".join(row_indices[bucket] for bucket in shape.buckets())
        estimate_aggs[name] = (
            f"min(coalesce(cnt, 0)) FILTER (WHERE hash_row IN ({hash_rows}))"
        )
    probe_cells = _join_counters(
        probes.selectExpr("*", cells_sql), counters, sum(row_widths.values())
    )
    return aggregate(probe_cells, probes.columns, **estimate_aggs)


def verify_frequent_items(
    arrivals: DataFrame, shape: SketchShape, phi: float
) -> DataFrame:
    """Return items with an estimated share of at least ``phi``, flagging the true positives."""
    histogram = snapshot(
        build_item_histogram(arrivals), n="coalesce(sum(true_freq), 0)"
    )
    threshold = phi * histogram.metrics["n"]
    estimates = estimate_per_shape(
        histogram.frame, histogram.frame, {"est_freq": shape}
    )
    return estimates.filter(col("est_freq") >= threshold).select(
        "item",
        "est_freq",
        "true_freq",
        (col("true_freq") >= threshold).alias("confirmed"),
    )


def compare_shapes(
    arrivals: DataFrame, probes: DataFrame, shapes: Mapping[str, SketchShape]
) -> DataFrame:
    """Return each probed item's estimate for every named shape, along with its ``true_freq``."""
    histogram = checkpoint(build_item_histogram(arrivals))
    probed_items = probes.filter("item IS NOT NULL").select("item").distinct()
    true_counts = probed_items.join(histogram, "item", "left").fillna(0, ["true_freq"])
    return estimate_per_shape(true_counts, histogram, shapes).select(
        "item", *shapes, "true_freq"
    )


def estimate_periods(
    probes: DataFrame, minute_sketches: DataFrame, shape: SketchShape
) -> DataFrame:
    """Estimate each probe's frequency from the minute sketches that start in ``[from_at, to_at)``.

    A null bound means unbounded. A counter's sum over a period is the difference between its prefix
    sums at the two endpoints, so the cost does not depend on the period's length.
    """
    start = f"coalesce({minutes_started_before('from_at')}, {-(2**62)}L)"
    stop = f"coalesce({minutes_started_before('to_at')}, {2**62}L)"
    endpoints = probes.selectExpr(
        "probe_id",
        "item",
        f"stack(2, -1, {start}, 1, greatest({start}, {stop})) AS (sign, minute)",
    ).selectExpr("*", shape.cells())

    increments = minute_sketches.selectExpr(
        *CELL_KEY,
        f"{minutes_started_before('minute_start')} AS minute",
        "cnt",
        "false AS asked",
    )
    lookups = endpoints.selectExpr(*CELL_KEY, "minute", "0L AS cnt", "true AS asked")
    # Aggregate to one row per counter and minute, even if many probes query the same item.
    timeline = aggregate(
        increments.union(lookups),
        [*CELL_KEY, "minute"],
        cnt="sum(cnt)",
        asked="any(asked)",
    )
    prefix_sum_sql = f"sum(cnt) OVER (PARTITION BY {', '.join(CELL_KEY)} ORDER BY minute) - cnt AS earlier"
    prefix_sums = (
        timeline.selectExpr("*", prefix_sum_sql)
        .filter("asked")
        .select(*CELL_KEY, "minute", "earlier")
    )

    counters_sql = ", ".join(
        f"sum(sign * earlier) FILTER (WHERE hash_row = {pair.hash_row})"
        for pair in shape.pairs
    )
    return aggregate(
        lookup_join(endpoints, snapshot(prefix_sums), [*CELL_KEY, "minute"]),
        ["probe_id", "item"],
        est_freq=f"IF(item IS NULL, NULL, array_min(array({counters_sql})))",
    )


def _join_counters(cells: DataFrame, sketch: DataFrame, max_counters: int) -> DataFrame:
    """Add each cell's ``cnt``. The sketch's size is bounded by its shape, not by the input size."""
    if max_counters * _BYTES_PER_COUNTER <= BROADCAST_BYTES.of(cells):
        return cells.join(broadcast(sketch), list(CELL_KEY), "left")
    return lookup_join(cells, snapshot(sketch), CELL_KEY, "left")
