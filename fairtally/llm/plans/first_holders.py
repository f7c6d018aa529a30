"""Join many small entries to the first occurrence of their key, using two packed shuffles.

Each chunk of entries is pre-aggregated by key to avoid hot keys, and the partial summaries are
hash-partitioned into blocks. Each block replaces them with the summary across all chunks. The
entries are spread evenly over the blocks in the same shuffle, and are matched to the merged
summaries when their chunk is reassembled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fairtally.functions.kernels.batches import coalesce_batches
from fairtally.llm.kernels.arrays import to_binary_array, flatten, run_bounds, mix64
from fairtally.llm.plans.blocks import unpack_blocks

BatchIterator = Iterator[pa.RecordBatch]

# Bytes of entries that a task aggregates per chunk, and the number of output batches per chunk.
_CHUNK_BYTES, _BATCHES = 24 << 20, 8

_MAX_OCCURRENCES = 127
_SUMMARY_DTYPES = {"source": "i8", "source_place": "i4", "uses": "i1", "shared": "?"}


def with_first_occurrences(
    df: DataFrame,
    entries: Callable[[BatchIterator], BatchIterator],
    carried: dict[str, str],
    blocks: int,
    finalize: Callable[[pa.Table], BatchIterator],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``finalize`` to the entries whose key occurs in more than one document.

    ``entries`` maps input rows to batches of ``key``, ``doc_id``, ``place`` and the passthrough
    columns in ``carried``, a mapping of names to NumPy dtypes. ``finalize`` receives these batches
    unsplit, with the key replaced by its minimum ``(source, source_place)`` and its occurrence
    count ``uses``, capped at 127. A retried task must read its rows in the same order.
    """
    carried = {"doc_id": "i8", "place": "i4", **carried}
    packed_fields = ", ".join(
        f"{name} binary" for name in [*_SUMMARY_DTYPES, *carried, "opens"]
    )
    packed_schema = f"task int, chunk int, block int, {packed_fields}"

    def finalize_chunk(chunk: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            list(finalize(_unpack_shared_entries(carried, chunk))), schema
        )

    partial_summaries = df.mapInArrow(
        partial(_summarize_chunks, entries, carried, blocks),
        f"key binary, {packed_schema}",
    )
    merged_summaries = partial_summaries.groupBy("block").applyInArrow(
        _merge_block_summaries, packed_schema
    )
    return merged_summaries.groupBy("task", "chunk").applyInArrow(
        finalize_chunk, from_arrow_schema(schema)
    )


def _merge_summaries(
    bounds: np.ndarray,
    source: np.ndarray,
    position: np.ndarray,
    counts: np.ndarray,
    shared: np.ndarray,
) -> dict[str, np.ndarray]:
    """Merge the summaries within each run of equal keys."""
    starts = bounds[:-1]
    first_source = np.minimum.reduceat(source, starts)
    is_later = source > np.repeat(first_source, np.diff(bounds))
    counts = np.add.reduceat(counts, starts, dtype=np.int64)
    return {
        "source": first_source,
        "source_place": np.minimum.reduceat(
            np.where(is_later, position.max(initial=0), position), starts
        ),
        "uses": np.minimum(counts, _MAX_OCCURRENCES).astype(np.int8),
        "shared": np.logical_or.reduceat(shared | is_later, starts),
    }


def _summarize_chunks(
    entries: Callable[[BatchIterator], BatchIterator],
    carried: dict[str, str],
    blocks: int,
    batches: BatchIterator,
) -> BatchIterator:
    """Yield one row per chunk and block, with the block's key summaries and a slice of entries."""
    for chunk_id, chunk in enumerate(coalesce_batches(entries(batches), _CHUNK_BYTES)):
        keys = mix64(chunk["key"].to_numpy().view(np.uint64))
        order = np.argsort(keys)
        columns = {
            name: chunk[name].to_numpy().astype(dtype)[order]
            for name, dtype in carried.items()
        }
        bounds = run_bounds(keys[order])
        is_key_start = np.zeros(len(order), dtype=bool)
        summary = _merge_summaries(
            bounds,
            columns["doc_id"],
            columns["place"],
            np.ones_like(is_key_start),
            is_key_start,
        )
        keys, is_key_start[bounds[:-1]] = keys[order[bounds[:-1]]], True

        half_bits = np.uint64(32)
        block_edges = np.arange(blocks + 1)
        key_offsets = (
            ((keys >> half_bits) * np.uint64(blocks) >> half_bits)
            .view(np.int64)
            .searchsorted(block_edges)
        )
        entry_offsets = block_edges * len(order) // blocks
        yield from pa.table(
            {
                "key": to_binary_array(keys, key_offsets),
                "task": np.full(blocks, TaskContext.get().partitionId(), np.int32),
                "chunk": np.full(blocks, chunk_id, np.int32),
                "block": np.arange(blocks, dtype=np.int32),
                **{
                    name: to_binary_array(values, key_offsets)
                    for name, values in summary.items()
                },
                **{
                    name: to_binary_array(values, entry_offsets)
                    for name, values in columns.items()
                },
                "opens": to_binary_array(is_key_start, entry_offsets),
            }
        ).to_batches(blocks // _BATCHES + 1)


def _merge_block_summaries(bundles: pa.Table) -> pa.Table:
    """Replace each partial summary in a block with its key's summary across all chunks."""
    keys, offsets = flatten(bundles["key"].combine_chunks(), "u8")
    order = np.argsort(keys)
    key_idx = np.empty(len(keys), np.int64)
    bounds = run_bounds(keys[order])
    key_idx[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    merged = _merge_summaries(
        bounds, *(values[order] for values in unpack_blocks(bundles, **_SUMMARY_DTYPES))
    )
    columns = {name: bundles[name] for name in bundles.column_names if name != "key"}
    return pa.table(
        columns
        | {
            name: to_binary_array(merged[name][key_idx], offsets)
            for name in _SUMMARY_DTYPES
        }
    )


def _unpack_shared_entries(carried: dict[str, str], bundles: pa.Table) -> pa.Table:
    """Unpack a chunk's entries whose key is shared, attaching the key's merged summary."""
    bundles = bundles.sort_by("block")
    is_key_start, *entry_arrays = unpack_blocks(bundles, opens="?", **carried)
    *summary_arrays, shared = unpack_blocks(bundles, **_SUMMARY_DTYPES)
    key_idx = np.cumsum(is_key_start) - 1
    shared_idx = np.flatnonzero(shared[key_idx])
    columns = [
        *(values[shared_idx] for values in entry_arrays),
        *(values[key_idx[shared_idx]] for values in summary_arrays),
    ]
    return pa.table(dict(zip([*carried, *_SUMMARY_DTYPES], columns)))
