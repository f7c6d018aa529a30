"""Global ordering by an integer key, using range partitions that are stable across task retries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fairtally.llm.plans.ids import unique_column_name
from fairtally.plans.limits import SORT_ROWS
from fairtally.plans.ranking import with_range

# With this many sampled keys per range, range sizes vary by about 10%.
_SAMPLES_PER_RANGE = 100

# Boundaries are inlined in the query plan, so past this limit ranges grow in size, not in number.
_MAX_RANGES = 1 << 16


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class KeyRanges:
    """Ascending key ranges with approximately equal row counts.

    There is one range per shuffle partition, or more if a range would exceed the sort limit.
    Boundaries are computed once from a hash-based sample, so the task that merges the quantiles
    receives only a sample of each range's keys. Null keys fall in the first range.
    """

    def __init__(self, rows: DataFrame, key: str, size: int | None = None):
        """Compute the range boundaries; pass the row count as ``size`` to skip counting."""
        keys = rows.selectExpr(f"bigint(`{key}`) AS key")
        size = keys.count() if size is None else size
        min_ranges = min(math.ceil(size / SORT_ROWS.of(rows)), _MAX_RANGES)
        num_ranges = max(get_shuffle_partitions(rows), min_ranges)
        sample_size = _SAMPLES_PER_RANGE * num_ranges
        sample_df = keys.filter(
            f"pmod(xxhash64(key), {max(1, size // sample_size)}) = 0"
        )
        fractions = ", ".join(f"{(i + 1) / num_ranges!r}D" for i in range(num_ranges))
        quantiles = sample_df.selectExpr(
            f"percentile_approx(key, array({fractions}), {sample_size})"
        )
        self._rows, self._key = rows, key
        self._cuts = sorted(set(quantiles.first()[0] or []))[:-1]

    def labelled(self, range_col: str) -> DataFrame:
        """Return the rows with their range index in ``range_col``."""
        return with_range(self._rows, self._key, self._cuts, range_col)

    def partitioned(self, range_col: str) -> DataFrame:
        """Return the :meth:`labelled` rows, repartitioned to one partition per range."""
        return self.labelled(range_col).repartitionById(
            len(self._cuts) + 1, col(range_col)
        )

    def starts(self, totals_df: DataFrame, range_col: str) -> tuple[Column, int]:
        """Return each range's start offset and the grand total, given ``(range, total)`` rows."""
        totals = dict(totals_df.collect())
        range_ids = range(len(self._cuts) + 1)
        *offsets, total = accumulate((totals.get(i, 0) for i in range_ids), initial=0)
        return (
            expr(f"array({', '.join(f'{start}L' for start in offsets)})[{range_col}]"),
            total,
        )


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the rows, numbered from 0 by an integer key and tie-breakers, and the row count."""
    ranges = KeyRanges(rows, order_by[0])
    range_col = unique_column_name(rows, "_range")
    offset, total = ranges.starts(
        ranges.labelled(range_col).groupBy(range_col).count(), range_col
    )
    row_number = F.row_number().over(Window.partitionBy(range_col).orderBy(*order_by))
    return (
        ranges.partitioned(range_col)
        .withColumn(output_col, offset + row_number - 1)
        .drop(range_col),
        total,
    )
