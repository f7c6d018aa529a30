"""Exact item counts, and truncation of a stream after a given number of items.

An *occurrence* is an arrival with a non-null item; arrivals with the same ``seq`` are duplicates
and count once. An item is *frequent* among n occurrences if it has at least ``floor(phi * n)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fairtally.functions.clock import window_start
from fairtally.functions.sql import aggregate, double
from fairtally.plans.joins import lookup_join
from fairtally.plans.running import find_first_crossing, with_running_totals
from fairtally.plans.staging import Snapshot, checkpoint, snapshot


def deduplicate_arrivals(arrivals: DataFrame, *columns: str) -> DataFrame:
    """Return ``seq`` and the given columns of each occurrence, with duplicates removed.

    The shuffle key includes ``seq``, so a hot item is spread over all tasks, and partial
    aggregation removes bursts of duplicates before the shuffle.
    """
    return arrivals.filter("item IS NOT NULL").select("seq", *columns).distinct()


def count_occurrences(
    arrivals: DataFrame, group_cols: Sequence[str], count_col: str = "cnt"
) -> DataFrame:
    """Count the occurrences in each group."""
    return aggregate(
        deduplicate_arrivals(arrivals, *group_cols),
        group_cols,
        **{count_col: "count(*)"},
    )


def get_stream_length(arrivals: DataFrame) -> int:
    """Return the number of occurrences."""
    return deduplicate_arrivals(arrivals).count()


def with_minute_start(arrivals: DataFrame) -> DataFrame:
    """Add ``minute_start``, ``sent_at`` truncated to the minute, and drop rows without a time."""
    return arrivals.withColumn("minute_start", expr(window_start("sent_at", 60)))


def build_item_histogram(arrivals: DataFrame) -> DataFrame:
    """Return the ``true_freq`` of every item."""
    return count_occurrences(arrivals, ["item"], "true_freq")


def count_items_per_batch(arrivals: DataFrame) -> DataFrame:
    """Return the ``cnt`` of each item in each batch."""
    return count_occurrences(arrivals, ["batch_id", "item"])


def batch_sizes(arrivals: DataFrame) -> DataFrame:
    """Return each non-empty batch's ``batch_size`` and the running total of items ``processed``."""
    batch_sizes = count_occurrences(arrivals, ["batch_id"], "batch_size")
    return with_running_totals(batch_sizes, "batch_id", processed=("sum", "batch_size"))


def find_cutoff_batch(
    batch_sizes: DataFrame, n: int, max_rows: int | None = None
) -> int | None:
    """Return the first batch at which the running total of ``batch_size`` reaches n, or None."""
    cutoff_rows = find_first_crossing(
        batch_sizes, [], ["batch_id"], "batch_size", n, max_rows
    ).collect()
    return cutoff_rows[0].batch_id if cutoff_rows else None


def stream_prefix(
    arrivals: DataFrame, n: int, batch_sizes: Snapshot | None = None
) -> DataFrame:
    """Return the occurrences of every batch preceded by fewer than n occurrences.

    The batch that crosses n is kept whole. Pass ``batch_sizes`` if they are already computed.
    """
    if n < 1:
        return deduplicate_arrivals(arrivals, "batch_id", "item").limit(0)
    if batch_sizes is None:
        batch_sizes = snapshot(count_occurrences(arrivals, ["batch_id"], "batch_size"))
    last_batch = find_cutoff_batch(batch_sizes.compact(), n, batch_sizes.rows)
    accepted = (
        arrivals if last_batch is None else arrivals.filter(f"batch_id <= {last_batch}")
    )
    return deduplicate_arrivals(accepted, "batch_id", "item")


def validate_share(phi: float) -> None:
    """Raise ``ValueError`` unless the frequency threshold is strictly between 0 and 1."""
    if not 0 < phi < 1:
        raise ValueError(f"phi must lie strictly between 0 and 1, not {phi}")


def frequent_from(phi: float, total: str | int) -> str:
    """Return SQL for the minimum count of a frequent item, multiplying in double precision."""
    validate_share(phi)
    return f"floor({double(phi)} * {total})"


def is_frequent_sql(count_col: str, phi: float, total: str | int) -> str:
    """Return a SQL predicate that checks whether a count meets the frequency threshold."""
    return f"({count_col} >= {frequent_from(phi, total)})"


def with_total(counts: DataFrame, count_col: str) -> DataFrame:
    """Add ``_total``, the sum of ``count_col``. Spark reuses the shuffle that produced the counts."""
    return counts.withColumn("_total", counts.selectExpr(f"sum({count_col})").scalar())


def filter_frequent(
    counts: DataFrame, count_col: str, phi: float, n: int | None = None
) -> DataFrame:
    """Keep the rows whose count is frequent among n, which defaults to the sum of all counts."""
    if n is not None:
        return counts.filter(is_frequent_sql(count_col, phi, n))
    return (
        with_total(counts, count_col)
        .filter(is_frequent_sql(count_col, phi, "_total"))
        .drop("_total")
    )


def exact_frequent_items(
    arrivals: DataFrame, phi: float, n: int | None = None
) -> DataFrame:
    """Return the frequent items with their ``true_freq``; n defaults to the stream's length."""
    return filter_frequent(build_item_histogram(arrivals), "true_freq", phi, n)


def first_n_frequent_items(occurrences: DataFrame, n: int, phi: float) -> DataFrame:
    """Return the frequent items among exactly the first n rows by ``seq``, and their ``last_seq``.

    ``occurrences`` comes from :func:`deduplicate_arrivals` and is scanned several times.
    """
    cutoff_rows = find_first_crossing(occurrences, [], ["seq"], "1", n).collect()
    if not cutoff_rows and n > 0:
        cutoff_rows = occurrences.select("seq").orderBy(desc("seq")).take(1)
    last_seq = f"{cutoff_rows[0].seq}L" if cutoff_rows else "bigint(NULL)"
    counts = aggregate(
        occurrences.filter(f"seq <= {last_seq}"), ["item"], true_freq="count(*)"
    )
    return filter_frequent(counts, "true_freq", phi, n).selectExpr(
        "*", f"{last_seq} AS last_seq"
    )


def frequent_items_per_stream(arrivals: DataFrame, key: str, phi: float) -> DataFrame:
    """Return the frequent items per value of ``key``, treating each as a separate stream."""
    counts = checkpoint(count_occurrences(arrivals, [key, "item"], "true_freq"))
    stream_totals = snapshot(
        aggregate(counts, [key], processed="sum(true_freq)", n_distinct="count(*)")
    )
    return lookup_join(counts, stream_totals, [key]).filter(
        is_frequent_sql("true_freq", phi, "processed")
    )


def frequent_item_changes(arrivals: DataFrame, phi: float) -> DataFrame:
    """Return the items that are frequent in exactly one of two adjacent, non-empty minutes."""
    keys = ["minute_start", "item"]
    counts = checkpoint(count_occurrences(with_minute_start(arrivals), keys))
    totals = snapshot(aggregate(counts, ["minute_start"], total="sum(cnt)"))
    frequent = lookup_join(counts, totals, ["minute_start"]).filter(
        is_frequent_sql("cnt", phi, "total")
    )

    # An item may have entered the frequent set since the previous minute, or leave it in the next.
    adjacent_minutes_sql = """stack(2,
        'entered', minute_start - INTERVAL 1 MINUTE,
        'left', minute_start + INTERVAL 1 MINUTE) AS (change, minute_start)"""
    candidates = frequent.selectExpr(
        "item", "cnt AS frequent_cnt", adjacent_minutes_sql
    )
    candidates = snapshot(lookup_join(candidates, totals, ["minute_start"]))
    zero_counts = candidates.frame.selectExpr("*", "0L AS cnt")
    adjacent_counts = lookup_join(counts, candidates, keys).unionByName(zero_counts)
    compared = aggregate(
        adjacent_counts, candidates.frame.columns, other_cnt="max(cnt)"
    )
    changed = compared.filter(
        f"other_cnt = 0 OR NOT {is_frequent_sql('other_cnt', phi, 'total')}"
    )
    return changed.selectExpr(
        "IF(change = 'left', minute_start, minute_start + INTERVAL 1 MINUTE) AS minute_start",
        "item",
        "change",
        "IF(change = 'left', other_cnt, frequent_cnt) AS cnt",
        "IF(change = 'left', frequent_cnt, other_cnt) AS prev_cnt",
    )
