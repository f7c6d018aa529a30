"""Skew-aware joins that broadcast a table only after measuring its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from fairtally.plans.staging import Snapshot, snapshot

# Any key outside the HOT_KEYS most frequent ones holds less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000

# Maximum number of values to inline in a filter predicate instead of using a join.
LISTED_VALUES = 500


def lookup_join(
    rows: DataFrame,
    table: Snapshot,
    on: Sequence[str],
    how: str = "inner",
    uses: str | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    ``how`` is inner, left, semi or anti. Join keys are null-safe, as in ``groupBy``. A small
    table is broadcast. For a large table, only the entries for hot keys are broadcast, and the
    remaining rows use a shuffle join. Without join keys, the table must have exactly one row,
    whose values are added to every row as literals. For an inner join, ``uses`` can name a table
    column that already holds the row count per key, which avoids recounting.
    """
    if not on:
        (lookup_row,) = table.frame.take(2)
        constants = {
            f.name: lit(lookup_row[f.name]).cast(f.dataType) for f in table.frame.schema
        }
        return rows.withColumns(constants)
    if table.fits_broadcast:
        return _join(rows, table, on, how, broadcast=True)

    key_counts = table.frame if uses else rows.groupBy(*on).count()
    hot_keys = snapshot(
        key_counts.orderBy(desc(uses or "count")).limit(HOT_KEYS).select(*on)
    )
    hot_lookup = snapshot(_join(table.frame, hot_keys, on, "semi", broadcast=True))
    hot_rows = _join(rows, hot_keys, on, "semi", broadcast=True)
    cold_rows = _join(rows, hot_keys, on, "anti", broadcast=True)
    hot_joined = _join(
        hot_rows, hot_lookup, on, how, broadcast=hot_lookup.fits_broadcast
    )
    return hot_joined.unionByName(_join(cold_rows, table, on, how, broadcast=False))


def _join(
    rows: DataFrame, table: Snapshot, on: Sequence[str], how: str, broadcast: bool
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in on}
    # Plain equality hashes faster, and matches null-safe equality if the table has no null keys.
    conditions = (
        f"{k} {'<=>' if k in table.columns_with_nulls else '='} {aliases[k]}"
        for k in on
    )
    right = table.frame.withColumnsRenamed(aliases)
    joined = rows.join(
        F.broadcast(right) if broadcast else right, expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def filter_new_rows(batch: Snapshot, stored: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in ``stored``. Keys must be unique on both sides.

    A small batch is broadcast, so the stored table is not shuffled. A short list of integer keys
    is also pushed down as a filter, which skips most of a table indexed on that key.
    """
    keys = list(on)
    existing_keys = stored.select(*keys)
    if 0 < batch.rows <= LISTED_VALUES and existing_keys.dtypes == [
        (keys[0], "bigint")
    ]:
        literals = [
            f"{value}L" for (value,) in batch.frame.select(*keys).dropna().collect()
        ]
        # Parquet skips pages per equality predicate, but for IN only outside the list's range.
        equality_filter = " OR ".join(
            ["false", *(f"{keys[0]} = {value}" for value in literals)]
        )
        existing_keys = existing_keys.filter(
            f"{keys[0]} IN ({', '.join(['NULL', *literals])}) AND ({equality_filter})"
        )
    if batch.fits_broadcast:
        existing_keys = F.broadcast(
            existing_keys.join(F.broadcast(batch.frame.select(*keys)), keys, "semi")
        )
    return batch.frame.join(existing_keys, keys, "anti")


class AffectedValues:
    """The non-null values of one column, such as days or minutes, that a batch affects.

    A short list is pushed down as a filter, so Parquet can skip the rest of a large table.
    """

    def __init__(self, batch_df: DataFrame, column: str):
        distinct_df = batch_df.select(column).distinct()
        collected = distinct_df.selectExpr(f"string({column})").take(LISTED_VALUES + 1)
        self._column = column
        self._table = None
        self._filter = "false"
        if len(collected) > LISTED_VALUES:
            self._table = snapshot(distinct_df)
        elif collected:
            sql_type = batch_df.schema[column].dataType.simpleString()
            literals = ", ".join(
                f"CAST({value!r} AS {sql_type})" for (value,) in collected
            )
            self._filter = f"{column} IN ({literals})"

    def select(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows that have an affected value."""
        if self._table:
            return lookup_join(stored, self._table, [self._column], "semi")
        return stored.filter(self._filter)

    def replace(self, stored: DataFrame, updated_df: DataFrame) -> DataFrame:
        """Return ``stored`` with the rows for the affected values replaced by ``updated_df``."""
        if self._table:
            return lookup_join(stored, self._table, [self._column], "anti").unionByName(
                updated_df
            )
        return stored.filter(f"NOT {self._filter}").unionByName(updated_df)
