"""Id-based joins and filters for wide rows that avoid shuffling the text wherever possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
    to_json,
)

from fairtally.plans.limits import BROADCAST_BYTES
from fairtally.plans.staging import Snapshot, snapshot

# Four keys per 64-bit word, at four bits per key, give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_BYTES_PER_WORD_ROW = 32


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select a 64-bit ``doc_id``, the full text and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty(), *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_id(
    df: DataFrame, lookup: Snapshot, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join to a lookup table with one row per id, broadcasting it if its measured size allows."""
    right_key = unique_column_name(df, "_other_id")
    right_df = lookup.frame.withColumnRenamed(key, right_key)
    right_df = broadcast(right_df) if lookup.fits_broadcast else right_df
    return df.join(right_df, col(key) == col(right_key), how).drop(right_key)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each id, and all rows with a null id.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    id_counts = df.select(key).dropna().groupBy(key).count()
    duplicate_ids = snapshot(id_counts.filter("count > 1").select(key))
    if not duplicate_ids.rows:
        return df
    sort_key = struct(order_col, to_json(struct("*")))
    duplicates = join_by_id(df, duplicate_ids, "semi", key)
    duplicates = duplicates.select(
        key, struct("*").alias("whole"), sort_key.alias("place")
    )
    deduped = (
        duplicates.groupBy(key)
        .agg(max_by("whole", "place").alias("whole"))
        .select("whole.*")
    )
    return join_by_id(df, duplicate_ids, "anti", key).union(deduped)


def add_bloom_filter_flag(
    df: DataFrame, keys: Snapshot, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag every row whose key is in ``keys``, allowing a few false positives.

    The keys are stored in a blocked Bloom filter capped at the broadcast limit, so ``df`` is not
    shuffled. The false positive rate rises once the keys exceed the filter's capacity.
    """
    num_words = (
        min(keys.rows // _KEYS_PER_WORD, BROADCAST_BYTES.of(df) // _BYTES_PER_WORD_ROW)
        + 1
    )
    hash_sql = f"xxhash64({', '.join(on)})"
    word_index = expr(f"({hash_sql} >>> {6 * _BITS_PER_KEY}) % {num_words}")
    mask_sql = " | ".join(
        f"(1L << int(({hash_sql} >> {6 * i}) & 63))" for i in range(_BITS_PER_KEY)
    )
    bloom_df = keys.frame.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({mask_sql}) AS _bits")
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    might_contain = expr(f"(({mask_sql}) & ~coalesce(_bits, 0L)) = 0")
    return joined_df.withColumn(flag_col, might_contain).drop("_word", "_bits")
