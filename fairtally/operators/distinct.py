"""Distinct items: exact sets and counts, and HyperLogLog sketches for high-cardinality data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairtally.functions.sql import aggregate
from fairtally.operators.frequency import (
    with_minute_start,
    count_occurrences,
    build_item_histogram,
)
from fairtally.plans.running import with_running_totals

# 2 ** 14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_items(arrivals: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct non-null items, overall or per value of ``group_cols``."""
    return arrivals.filter("item IS NOT NULL").select(*group_cols, "item").distinct()


def summarize_distinct_items(arrivals: DataFrame) -> DataFrame:
    """Return one row: items ``processed``, the exact ``n_distinct`` and the ``largest_item``."""
    return build_item_histogram(arrivals).selectExpr(
        "coalesce(sum(true_freq), 0) AS processed",
        "count(*) AS n_distinct",
        "max(item) AS largest_item",
    )


def distinct_growth(arrivals: DataFrame) -> DataFrame:
    """Return per-batch distinct and new item counts, and the running distinct count and maximum."""
    batch_items = distinct_items(arrivals, "batch_id").selectExpr(
        "batch_id", "item", "false AS is_new"
    )
    first_seen = aggregate(
        arrivals.filter("item IS NOT NULL"), ["item"], batch_id="min(batch_id)"
    )
    batch_stats = aggregate(
        batch_items.unionByName(first_seen.selectExpr("*", "true AS is_new")),
        ["batch_id"],
        n_distinct="count_if(NOT is_new)",
        n_new="count_if(is_new)",
        top="max(item)",
    )
    return with_running_totals(
        batch_stats,
        "batch_id",
        total_distinct=("sum", "n_new"),
        largest_item=("max", "top"),
    ).drop("top")


def compute_port_overlap(arrivals: DataFrame) -> DataFrame:
    """Return the item set sizes, intersection size and union size for every pair of ports.

    Items are first aggregated to a count per combination of ports, so pairs are generated per
    combination rather than per item. An extra zero-count combination of all ports preserves the
    pairs that have no items in common.
    """
    port_items = distinct_items(arrivals, "port")
    ports_sql = "sort_array(collect_set(port))"
    combinations = aggregate(
        aggregate(port_items, ["item"], ports=ports_sql), ["ports"], n="count(*)"
    )
    port_sizes = aggregate(port_items, ["port"], n="count(*)")
    all_ports = port_sizes.selectExpr(f"{ports_sql} AS ports", "0L AS n")
    port_a_exprs = "*", "posexplode(ports) AS (place, port_a)"
    pairs = (
        combinations.selectExpr(*port_a_exprs)
        .unionByName(all_ports.selectExpr(*port_a_exprs).repartition("port_a"))
        .selectExpr(
            "port_a", "explode(slice(ports, place + 2, size(ports))) AS port_b", "n"
        )
    )
    return (
        aggregate(pairs, ["port_a", "port_b"], n_shared="sum(n)")
        .join(port_sizes.toDF("port_a", "n_a"), "port_a")
        .join(port_sizes.toDF("port_b", "n_b"), "port_b")
        .selectExpr(
            "port_a",
            "port_b",
            "n_a",
            "n_b",
            "n_shared",
            "n_a + n_b - n_shared AS n_union",
        )
    )


def build_distinct_summaries(arrivals: DataFrame) -> DataFrame:
    """Build one mergeable, bounded-size summary row per port and minute.

    Duplicates affect neither a HyperLogLog sketch nor a maximum, so only the count deduplicates.
    """
    keys = ["port", "minute_start"]
    windowed = with_minute_start(arrivals.filter("item IS NOT NULL"))
    sketches = aggregate(
        windowed,
        keys,
        items=f"hll_sketch_agg(item, {_REGISTER_BITS})",
        largest_item="max(item)",
    )
    return count_occurrences(windowed, keys, "processed").join(sketches, keys)


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Merge :func:`build_distinct_summaries` rows by port and minute, port, minute and overall."""
    level_sql = "element_at(array('port_minute', 'port', 'minute', 'all'), int(grouping_id()) + 1)"
    merged = summaries.cube("port", "minute_start").agg(
        expr(f"{level_sql} AS level"),
        expr("sum(processed) AS processed"),
        expr("hll_sketch_estimate(hll_union_agg(items)) AS approx_distinct"),
        expr("max(largest_item) AS largest_item"),
    )
    return merged.select(
        "level", "port", "minute_start", "processed", "approx_distinct", "largest_item"
    )
