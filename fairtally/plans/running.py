"""Running totals over an integer ordering, without sorting all rows of a key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import SORT_ROWS
from fairtally.plans.staging import checkpoint, snapshot

# SQL templates that merge two partial aggregates, either of which may be null.
COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}

# Each narrowing pass splits a key's range into about 2 ** bits slices. Fewer slices improve
# map-side aggregation, while more slices reduce the number of passes on very large inputs.
_FEWEST_BITS, _MOST_BITS = 4, 10

# Checkpoint the remaining rows before another pass once they have shrunk by this factor.
_CHECKPOINT_THRESHOLD = 16


def with_running_totals(
    rows: DataFrame, order_col: str, **totals: tuple[str, str]
) -> DataFrame:
    """Add running aggregates, given as ``name=("sum" or "max", column)``, over a unique ordering."""
    inclusive_totals = {
        name: expr(COMBINE_TEMPLATES[fn].format(f"_before_{name}", column))
        for name, (fn, column) in totals.items()
    }
    preceding_df = _add_preceding_totals(rows, order_col, totals)
    return preceding_df.withColumns(inclusive_totals).drop(
        *(f"_before_{name}" for name in totals)
    )


def with_exclusive_running_totals(
    rows: DataFrame, order_col: str, **totals: tuple[str, str]
) -> DataFrame:
    """Add running aggregates like :func:`with_running_totals`, excluding the current row."""
    preceding_df = _add_preceding_totals(rows, order_col, totals)
    return preceding_df.withColumnsRenamed({f"_before_{name}": name for name in totals})


def _add_preceding_totals(
    rows: DataFrame, order_col: str, totals: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add ``_before_<name>``, the aggregate of all preceding rows.

    A window function runs within each block of adjacent positions. The carry-over from preceding
    blocks is computed recursively, on one aggregated row per block.
    """
    max_rows = SORT_ROWS.of(rows)
    bits = max(2, max_rows.bit_length() - 1)
    staged = snapshot(
        rows,
        low=f"coalesce(min({order_col}), 0)",
        high=f"coalesce(max({order_col}), 0)",
    )
    first_block = staged.metrics["low"] >> bits
    last_block = staged.metrics["high"] >> bits
    # Use a single block for a small input, regardless of its range.
    last_block = first_block if staged.rows <= max_rows else last_block
    block_sql = (
        f"least({order_col} >> {bits}, {last_block}L) - {first_block}L AS _block"
    )
    blocks_df = staged.compact().selectExpr("*", block_sql)
    window = f"PARTITION BY _block ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_exprs = {
        name: f"{fn}({column}) OVER ({window})" for name, (fn, column) in totals.items()
    }

    if last_block > first_block:
        block_totals = aggregate(
            blocks_df,
            ["_block"],
            **{name: f"{fn}({column})" for name, (fn, column) in totals.items()},
        ).withColumnRenamed("_block", "_position")
        carry_df = _add_preceding_totals(
            block_totals,
            "_position",
            {name: (fn, name) for name, (fn, _) in totals.items()},
        ).selectExpr(
            "_position AS _block", *(f"_before_{n} AS _carried_{n}" for n in totals)
        )
        blocks_df = blocks_df.join(carry_df, "_block")
        preceding_exprs = {
            name: COMBINE_TEMPLATES[fn].format(
                f"_carried_{name}", preceding_exprs[name]
            )
            for name, (fn, _) in totals.items()
        }
    return blocks_df.selectExpr(
        *rows.columns, *(f"{sql} AS _before_{n}" for n, sql in preceding_exprs.items())
    )


def find_first_crossing(
    rows: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    weight: str,
    target: str | int,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Find, for each key, the first position at which the cumulative weight reaches a target.

    ``order_cols`` names integer columns. ``weight`` (non-negative) and ``target`` (positive, and
    constant within a key) are SQL expressions. The result has the ``by`` and ``order_cols``
    columns plus ``running``, the total up to and including that position. Keys that never reach
    their target are omitted.

    Large inputs are not sorted. Each pass sums slices of the ordering on the map side and keeps
    only the slice per key in which the target is crossed, until those slices are small. The
    input is scanned once per pass, so cache it if it is expensive to compute. ``max_key_rows`` is
    a known upper bound on the rows per key, which can avoid a pass to count them.
    """
    max_rows = SORT_ROWS.of(rows)
    remaining_df = rows.selectExpr(
        *by,
        *order_cols,
        f"{weight} AS _weight",
        f"{target} AS _target",
        "0L AS _before",
    )
    key_aggs = {"size": "count(*)"}
    key_aggs |= {
        f"span_{c}": f"CAST(max({c}) AS DECIMAL(20)) - min({c})" for c in order_cols
    }
    global_aggs = {name: f"max({name})" for name in key_aggs} | {"total": "sum(size)"}
    stats = {"size": max_key_rows, "total": max_key_rows}
    if max_key_rows is None or max_key_rows > max_rows:
        key_stats_df = aggregate(
            remaining_df, by, **key_aggs, reaches="sum(_weight) >= max(_target)"
        )
        qualifying_keys = snapshot(
            key_stats_df.filter("reaches").drop("reaches"), **global_aggs
        )
        stats = qualifying_keys.metrics
        if not qualifying_keys.rows:
            remaining_df = remaining_df.limit(0)
        elif by and stats["size"] <= max_rows:
            remaining_df = lookup_join(remaining_df, qualifying_keys, by, "semi")
    num_scanned = num_remaining = stats["total"]

    while (stats["size"] or 0) > max_rows:
        split_col = next((c for c in order_cols if stats[f"span_{c}"]), None)
        if split_col is None:
            break
        if num_remaining * _CHECKPOINT_THRESHOLD <= num_scanned:
            remaining_df = checkpoint(remaining_df)
            num_scanned = num_remaining
        bits = min(
            _MOST_BITS, max(_FEWEST_BITS, (2 * stats["size"] // max_rows).bit_length())
        )
        shift = max(0, int(stats[f"span_{split_col}"]).bit_length() - bits)
        sliced_df = remaining_df.selectExpr(
            "*", f"bigint({split_col}) >> {shift} AS _slice"
        )
        crossings = snapshot(
            _filter_crossing_position(sliced_df, by, ["_slice"], **key_aggs).select(
                *by, "_slice", "_before", *key_aggs
            ),
            **global_aggs,
            low="coalesce(min(_slice), 0)",
            high="coalesce(max(_slice), 0)",
        )
        low = crossings.metrics["low"] << shift
        high = ((crossings.metrics["high"] + 1) << shift) - 1
        sliced_df = sliced_df.filter(f"{split_col} BETWEEN {low} AND {high}")
        remaining_df = lookup_join(
            sliced_df.drop("_before"), crossings, [*by, "_slice"]
        ).drop("_slice", *key_aggs)
        stats, num_remaining = crossings.metrics, crossings.metrics["total"]

    if by and (stats["size"] or 0) <= max_rows:
        # Every key is now small, so the aggregation and the window can share one shuffle.
        remaining_df = remaining_df.repartition(*by)
    return _filter_crossing_position(remaining_df, by, order_cols).selectExpr(
        *by, *order_cols, "_before + _weight AS running"
    )


def _filter_crossing_position(
    rows: DataFrame, by: Sequence[str], order_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Sum weights by position and keep, per key, the position where the total reaches the target."""
    position_totals = aggregate(
        rows,
        [*by, *order_cols],
        _weight="sum(_weight)",
        _target="max(_target)",
        _before="max(_before)",
        **extra_aggs,
    )
    # The target is constant within a key, so partitioning by it does not split any key.
    window = (
        f"PARTITION BY {', '.join([*by, '_target'])} ORDER BY {', '.join(order_cols)}"
    )
    preceding_total = expr(
        f"_before + sum(_weight) OVER ({window} ROWS UNBOUNDED PRECEDING) - _weight"
    )
    return position_totals.withColumn("_before", preceding_total).filter(
        "_before < _target AND _target <= _before + _weight"
    )
