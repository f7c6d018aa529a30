"""Deterministic shuffling into balanced shards via a Feistel permutation of global row numbers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from fairtally.functions.hashing import DEFAULT_SEED
from fairtally.llm.kernels.arrays import mix64, derive_keys
from fairtally.llm.plans.ids import unique_column_name
from fairtally.llm.plans.ordering import add_row_numbers

_FEISTEL_KEYS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded, invertible permutation of ``range(size)`` that is computed on demand.

    A Feistel network permutes a domain rounded up to the next power of four. Cycle walking maps
    out-of-range values back into range, which takes fewer than four iterations on average.
    """

    size: int
    seed: int = DEFAULT_SEED

    def forward(self, row_numbers: Sequence[int]) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, derive_keys(self.seed, _FEISTEL_KEYS))

    def backward(self, positions: Sequence[int]) -> np.ndarray:
        """Return the row number at each shuffled position."""
        return self._walk(positions, derive_keys(self.seed, _FEISTEL_KEYS)[::-1])

    def _walk(self, inputs: Sequence[int], round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(inputs, dtype=np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        half_bits = np.uint64(((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << int(half_bits)) - 1)
        pending = np.arange(len(values))
        while pending.size:
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame,
    shards: int,
    seed: int = DEFAULT_SEED,
    order_by: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``shard`` and zero-based ``slot`` columns, with shard sizes differing by at most one.

    Rows are numbered by ``order_by``, an integer key followed by tie-breakers. Row ``i`` of ``n``
    gets ``slot, shard = divmod(FeistelPermutation(n, seed).forward([i]), shards)``, so the
    result is independent of partitioning, and duplicates or same-source rows are spread out.

    Every row gets its own slot: null keys sort first, and rows that tie on ``order_by``, such as
    duplicates, get consecutive row numbers. Other columns pass through unchanged, but an
    existing ``shard`` or ``slot`` column is overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    position_col = unique_column_name(df, "_place")
    numbered_df, num_rows = add_row_numbers(df, order_by, position_col)
    permutation = FeistelPermutation(num_rows, seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    shard_cols = {
        "shard": expr(f"int({position_col} % {shards})"),
        "slot": expr(f"{position_col} DIV {shards}"),
    }
    return (
        numbered_df.withColumn(position_col, permute(position_col))
        .withColumns(shard_cols)
        .drop(position_col)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows to a new directory, in slot order, as ``shard=S/slot_block=B`` Parquet.

    Each file starts at slot ``B * rows_per_file``, so no task has to write an entire shard.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    partition_cols = ["shard", "slot_block"]
    blocks_df = sharded_df.withColumn("slot_block", expr(f"slot DIV {rows_per_file}"))
    sorted_df = blocks_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_df.write.parquet(path, partitionBy=partition_cols)
