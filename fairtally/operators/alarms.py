"""Count-Min alarms: detect items whose estimate meets a threshold right after their own update.

Replaying the updates in order cannot be parallelized. However, counters are monotonic, so each
one crosses the threshold at a single stream position. An item raises an alarm at its first
update at or after the crossing positions of all of its counters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fairtally.functions.hashing import SketchShape
from fairtally.functions.sql import aggregate
from fairtally.operators.count_min import CELL_KEY, estimate_frequencies
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import SORT_ROWS
from fairtally.plans.running import find_first_crossing
from fairtally.plans.staging import (
    Snapshot,
    checkpoint,
    compact,
    run_concurrently,
    snapshot,
)

# Counters are pre-aggregated over at most about 2 ** _SLICE_BITS slices of the stream.
_SLICE_BITS = 8


def count_min_frequent_items(
    counts: DataFrame, shape: SketchShape, threshold: int
) -> DataFrame:
    """Return the items that raise an alarm as ``(batch_id, item, cnt)`` rows update the sketch."""
    flagged_df = mark_alarms(counts, shape.cells(), str(max(threshold, 1)))
    return flagged_df.filter("alarmed").select("item", "true_freq")


def find_new_alarms(
    counts: DataFrame,
    max_rows: int,
    earlier: DataFrame,
    shape: SketchShape,
    threshold: int,
    known_alarms: DataFrame,
) -> Snapshot:
    """Return the items not in ``known_alarms`` that raise an alarm as ``counts`` update a sketch.

    ``earlier`` is the sketch of the previous batches, and ``max_rows`` is an upper bound on the
    rows in ``counts``. Small inputs use a running sum. Large inputs skip the ordered search unless
    some item not in ``known_alarms`` has a final estimate at or above the threshold.
    """
    threshold = max(threshold, 1)
    counts = counts.select("batch_id", "item", "cnt")
    updates_df = counts.selectExpr("*", shape.cells()).unionByName(
        earlier, allowMissingColumns=True
    )
    if max_rows <= SORT_ROWS.of(counts):
        running_sum_sql = f"sum(cnt) OVER (PARTITION BY {', '.join(CELL_KEY)} ORDER BY batch_id, item) AS level"
        compacted_df = compact(
            updates_df, max_rows * len(shape.pairs) + shape.max_counters
        )
        crossed_df = compacted_df.selectExpr("*", running_sum_sql).filter(
            f"level >= {threshold} AND item IS NOT NULL"
        )
        alarms_df = (
            crossed_df.groupBy("batch_id", "item")
            .count()
            .filter(f"count = {len(shape.pairs)}")
        )
        return snapshot(
            alarms_df.select("item").distinct().join(known_alarms, "item", "anti")
        )

    unflagged_df = counts.select("item").distinct().join(known_alarms, "item", "anti")
    estimates_df = estimate_frequencies(
        unflagged_df, aggregate(updates_df, CELL_KEY, cnt="sum(cnt)"), shape
    )
    candidates = snapshot(
        estimates_df.filter(f"est_freq >= {threshold}").select("item")
    )
    if not candidates.rows:
        return candidates
    flagged_df = mark_alarms(counts, shape.cells(), str(threshold), earlier=earlier)
    return snapshot(
        lookup_join(
            flagged_df.filter("alarmed").select("item"), candidates, ["item"], "semi"
        )
    )


def mark_alarms(
    counts: DataFrame,
    cells_sql: str,
    threshold_sql: str,
    by: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return each item's ``true_freq`` and ``alarmed`` flag, using one sketch per ``by`` group.

    Within a batch, each item's count is applied as a single update, in ascending item order.
    Later updates from other items never trigger an item's alarm. ``cells_sql`` and
    ``threshold_sql`` may reference extra columns that are constant within a sketch; these are
    kept in the result. ``earlier`` is the sketch of the previous batches.
    """
    counter_key = [*by, *CELL_KEY]
    updates_df = counts.selectExpr("*", cells_sql)
    if earlier is not None:
        sentinel_cols = (f"{-(2**63)}L AS {name}" for name in ("batch_id", "item"))
        updates_df = updates_df.unionByName(earlier.selectExpr("*", *sentinel_cols))
    crossings_df = find_first_crossing(
        updates_df, counter_key, ["batch_id", "item"], "cnt", threshold_sql
    )
    crossings = snapshot(
        crossings_df.selectExpr(
            *counter_key, "batch_id AS gate_batch", "item AS gate_item"
        )
    )

    # An item's estimate is highest at its last update, so only that update needs checking.
    item_key = [
        column for column in counts.columns if column not in ("batch_id", "cnt")
    ]
    items_df = aggregate(counts, item_key, true_freq="sum(cnt)", last="max(batch_id)")
    has_crossed = "last > gate_batch OR (last = gate_batch AND item >= gate_item)"
    joined_df = lookup_join(
        items_df.selectExpr("*", cells_sql), crossings, counter_key, "left"
    )
    return aggregate(
        joined_df, [*item_key, "true_freq"], alarmed=f"every(({has_crossed}) IS TRUE)"
    )


def count_min_first_alarm(
    items: DataFrame, shape: SketchShape, threshold: int
) -> DataFrame:
    """Return the ``seq`` of each item's first alarm and of its exact count reaching the threshold.

    ``items`` has one ``(seq, item)`` row per occurrence and is scanned several times. Each
    occurrence is a separate update to the sketch.
    """
    threshold = max(threshold, 1)
    histogram_df, (min_seq, max_seq) = run_concurrently(
        items.sparkSession,
        lambda: checkpoint(aggregate(items, ["item"], true_freq="count(*)")),
        items.selectExpr("coalesce(min(seq), 0)", "coalesce(max(seq), 0)").first,
    )
    cells_df = histogram_df.selectExpr("*", shape.cells())

    # Treat the exact count as an extra counter so one search finds estimated and exact crossings.
    exact_df = histogram_df.selectExpr(
        "NULL AS hash_row", "item AS bucket", "true_freq AS cnt"
    )
    totals_df = aggregate(cells_df, CELL_KEY, cnt="sum(true_freq)").union(exact_df)
    heavy_cells = snapshot(totals_df.filter(f"cnt >= {threshold}").select(*CELL_KEY))
    updates_df = lookup_join(
        items.selectExpr("seq", _cells_with_exact_counter_sql(shape)),
        heavy_cells,
        CELL_KEY,
        "semi",
    )
    crossings = snapshot(
        _find_threshold_crossings(updates_df, threshold, max_seq - min_seq)
    )

    crossed_cells_df = lookup_join(cells_df, crossings, CELL_KEY)
    item_crossings_df = aggregate(
        crossed_cells_df, histogram_df.columns, gate="max(seq)", reached="count(*)"
    )
    candidates = snapshot(item_crossings_df.filter(f"reached = {len(shape.pairs)}"))
    after_crossing_df = lookup_join(items, candidates, ["item"]).filter("seq >= gate")
    alarms_df = aggregate(after_crossing_df, histogram_df.columns, alarm_seq="min(seq)")
    exact_crossings_df = (
        crossings.join_side()
        .filter("hash_row IS NULL")
        .selectExpr("bucket AS item", "seq")
    )
    return alarms_df.join(exact_crossings_df, "item", "left").selectExpr(
        "item", "alarm_seq", "seq AS true_seq", "true_freq"
    )


def _cells_with_exact_counter_sql(shape: SketchShape) -> str:
    """Return SQL for a row's sketch cells plus an exact per-item counter with null ``hash_row``."""
    hash_rows = zip(shape.pairs, shape.buckets(), strict=True)
    cells_sql = ", ".join(
        f"{pair.hash_row}L, bigint({bucket})" for pair, bucket in hash_rows
    )
    return f"stack({len(shape.pairs) + 1}, {cells_sql}, NULL, bigint(item)) AS (hash_row, bucket)"


def _find_threshold_crossings(
    updates_df: DataFrame, threshold: int, seq_span: int
) -> DataFrame:
    """Find the ``seq`` at which each counter reaches the threshold.

    ``seq_span`` is the stream's maximum ``seq`` minus its minimum. The first pass finds the slice
    containing each crossing, and the second sorts only that slice.
    """
    shift = max(0, seq_span.bit_length() - _SLICE_BITS)
    sliced_df = updates_df.selectExpr("*", f"bigint(seq) >> {shift} AS slice")
    counts_df = aggregate(sliced_df, [*CELL_KEY, "slice"], cnt="count(*)")
    crossing_slices = find_first_crossing(
        counts_df, CELL_KEY, ["slice", "cnt"], "cnt", threshold, 2 << _SLICE_BITS
    )
    crossing_slices = snapshot(crossing_slices, largest="coalesce(max(cnt), 0)")
    slice_updates_df = lookup_join(sliced_df, crossing_slices, [*CELL_KEY, "slice"])
    remaining_sql = f"{threshold} - (running - cnt)"
    crossings_df = find_first_crossing(
        slice_updates_df,
        CELL_KEY,
        ["seq"],
        "1",
        remaining_sql,
        crossing_slices.metrics["largest"],
    )
    return crossings_df.select(*CELL_KEY, "seq")
