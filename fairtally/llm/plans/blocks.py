"""Helpers for shuffling many small values as one packed row per input slice and block."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from fairtally.llm.kernels.arrays import to_binary_array, flatten, run_bounds
from fairtally.llm.plans.ordering import get_shuffle_partitions
from fairtally.plans.staging import compute_metrics

# Each block holds the values derived from roughly this many bytes of text.
_BLOCK_BYTES = 1 << 22


def count_blocks(texts: DataFrame) -> int:
    """Return the number of blocks to use for the values derived from these texts."""
    total_bytes = compute_metrics(texts, size="sum(octet_length(text))")["size"] or 0
    return max(math.ceil(total_bytes / _BLOCK_BYTES), get_shuffle_partitions(texts))


def group_by_block(df: DataFrame) -> GroupedData:
    """Group rows by ``block``, distributing the blocks evenly across partitions."""
    return df.repartitionById(get_shuffle_partitions(df), df["block"]).groupBy("block")


def pack_blocks(block_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack values into one row per block. The input must be sorted by block id."""
    bounds = run_bounds(block_ids)
    packed = {name: to_binary_array(values, bounds) for name, values in columns.items()}
    return pa.table({"block": block_ids[bounds[:-1]].astype(np.int32), **packed})


def unpack_blocks(packed: pa.Table, **dtypes: str) -> Iterator[np.ndarray]:
    """Unpack the given columns into flat arrays, reversing :func:`pack_blocks`."""
    return (
        flatten(packed[name].combine_chunks(), dtype)[0]
        for name, dtype in dtypes.items()
    )
