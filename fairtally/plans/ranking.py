"""Top-N, range bucketing and candidate pruning helpers that avoid shuffling the full input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fairtally.plans.staging import Snapshot, snapshot

# Up to this rank, Spark by default applies the window group limit per task, before the shuffle.
MAX_PRUNED_RANK = 1000

# Above it, rows are first ranked in this many salt buckets, so no task sorts an entire group.
_NUM_SALT_BUCKETS = 256


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order_by: str, n: int, rank: str | None = None
) -> DataFrame:
    """Return each group's top ``n`` rows by a SQL ordering, with an optional 1-based ``rank``."""
    if n > MAX_PRUNED_RANK:
        salted_df = rows.selectExpr(
            "*", f"pmod(xxhash64(*), {_NUM_SALT_BUCKETS}) AS _heat"
        )
        rows = _filter_by_row_number(salted_df, [*by, "_heat"], order_by, n).drop(
            "_heat", "_place"
        )
    top_df = _filter_by_row_number(rows, by, order_by, n)
    return top_df.withColumnRenamed("_place", rank) if rank else top_df.drop("_place")


def _filter_by_row_number(
    rows: DataFrame, by: Sequence[str], order_by: str, n: int
) -> DataFrame:
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order_by}) AS _place"
    return rows.selectExpr("*", rank_sql).filter(f"_place <= {n}")


def with_range(rows: DataFrame, key: str, cuts: Sequence[int], name: str) -> DataFrame:
    """Add the range bucket index of an integer key, found by binary search.

    The index is the number of ascending ``cuts`` below the key. A null key gets 0.
    """
    cuts_sql = f"CAST(array({', '.join(f'{cut}L' for cut in cuts)}) AS ARRAY<BIGINT>)"
    rows = rows.withColumn(name, lit(0))
    for step in (1 << bit for bit in reversed(range(len(cuts).bit_length()))):
        exceeds_cut = f"get({cuts_sql}, {name} + {step - 1}) < `{key}`"
        rows = rows.withColumn(name, expr(f"{name} + IF({exceeds_cut}, {step}, 0)"))
    return rows


def find_candidate_keys(
    partial_counts: DataFrame,
    key: Sequence[str],
    max_partials: int,
    threshold: str | int,
) -> Snapshot:
    """Return the keys whose ``cnt``, split over up to ``max_partials`` rows, could reach a threshold.

    Such a key has at least one partial count of ``threshold / max_partials`` or more, so a filter
    can prune the long tail of rare keys.
    """
    return snapshot(
        partial_counts.filter(f"cnt * {max_partials} >= {threshold}")
        .select(*key)
        .distinct()
    )
