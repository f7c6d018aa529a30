"""Prefilter a corpus to the extents that may contain a repeated passage or its source.

MinHash finds similar passages only probabilistically, whereas this filter has no false negatives.
Most shingles of a repeated passage, and of its source, occur at least twice in the corpus. Half of
all shingles are sampled by hash and counted, and the rest are assumed to repeat. Text is excluded
only where too many shingles are known to be unique, which a hash collision can never cause.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairtally.llm.kernels.arrays import (
    sizes_to_offsets,
    python_rows,
    concat_ranges,
    run_bounds,
    mix64,
    small_batches,
)
from fairtally.llm.kernels.holders import PassageThreshold
from fairtally.llm.kernels.windows import RollingHasher, approx_word_hashes, word_hashes
from fairtally.llm.plans.blocks import (
    pack_blocks,
    group_by_block,
    count_blocks,
    unpack_blocks,
)
from fairtally.llm.plans.ids import add_bloom_filter_flag, join_by_id
from fairtally.llm.plans.storage import stored
from fairtally.plans.staging import Snapshot

# Sentinel position for a shingle repeated within its batch. Lower values mark a document's end.
_REPEATED_MARKER = -1

_POSITIONS_SCHEMA = "block int, doc_id binary, place binary"
_EXTENTS_SCHEMA = "doc_id bigint, extents array<struct<start bigint, size bigint>>"
_SHINGLE_RUNS_SCHEMA = "doc_id bigint, start bigint, shingles array<bigint>"


def find_shared_extents(
    texts: DataFrame, rule: PassageThreshold, blocks: int | None = None
) -> DataFrame:
    """Return each document's ``extents`` that pass the prefilter, measured in shingles."""
    blocks = blocks or count_blocks(texts)
    shingles_df = texts.mapInArrow(
        partial(_partition_shingles, rule, blocks), f"{_POSITIONS_SCHEMA}, key binary"
    )
    unique_df = group_by_block(shingles_df).applyInArrow(
        lambda block: _find_unique_shingles(blocks, block), _POSITIONS_SCHEMA
    )
    return stored(
        group_by_block(unique_df).applyInArrow(
            lambda block: _compute_extents(rule, block), _EXTENTS_SCHEMA
        )
    ).frame


def extract_shared_shingle_runs(
    texts: DataFrame, extents: DataFrame, covered_df: DataFrame, rule: PassageThreshold
) -> DataFrame:
    """Return ``(doc_id, start, shingles)`` for the extents from :func:`find_shared_extents`.

    Extents inside a verbatim copy, according to the ``spans`` in ``covered_df``, are skipped:
    their words are already covered, and the copy's source provides the same matches.
    """
    end_sql = f"own.start + own.size + {rule.width - 1}"
    is_copied = f"one.similarity = 1 AND one.start <= own.start AND {end_sql} <= one.start + one.length"
    uncovered_sql = f"filter(extents, own -> exists(spans, one -> {is_copied}) IS NOT TRUE) AS extents"
    uncovered_df = extents.join(covered_df.hint("merge"), "doc_id", "left").selectExpr(
        "doc_id", uncovered_sql
    )
    joined_df = join_texts(stored(uncovered_df.filter("size(extents) > 0")), texts)
    return stored(
        joined_df.mapInArrow(partial(_extract_shingle_runs, rule), _SHINGLE_RUNS_SCHEMA)
    ).frame


def join_texts(selected_docs: Snapshot, texts: DataFrame) -> DataFrame:
    """Join the selected documents to their texts while shuffling few unmatched texts."""
    if not selected_docs.fits_broadcast:
        texts = (
            add_bloom_filter_flag(texts, selected_docs, ["doc_id"], "likely")
            .filter("likely")
            .drop("likely")
        )
    return join_by_id(texts, selected_docs, "inner")


def _partition_shingles(
    rule: PassageThreshold, blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the sampled shingles and the end-of-document markers into blocks.

    Shingles are deduplicated within each batch to avoid hot keys.
    """
    hasher = RollingHasher(rule.width)
    half_bits = np.uint64(32)
    for batch in small_batches(batches):
        words, offsets = approx_word_hashes(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        sizes = np.diff(offsets) - rule.width + 1
        doc_ids = doc_ids[sizes > 0]
        starts = offsets[:-1][sizes > 0]
        sizes = sizes[sizes > 0]
        hashes = hasher(words)[concat_ranges(starts, sizes)]
        offsets = sizes_to_offsets(sizes)
        sampled = np.flatnonzero(hashes >> half_bits & np.uint64(1) > 0)
        doc_indices = np.repeat(
            np.arange(len(sizes)), np.diff(sampled.searchsorted(offsets))
        )
        positions = np.r_[
            sampled - offsets[doc_indices], _REPEATED_MARKER - sizes
        ].astype(np.int32)
        hashes = np.r_[hashes[sampled], mix64(doc_ids.view(np.uint64))]

        keys = (hashes >> half_bits) * np.uint64(
            blocks
        ) >> half_bits << half_bits | hashes.astype(np.uint32)
        order = np.argsort(keys)
        bounds = run_bounds(keys[order], np.maximum(order, len(sampled) - 1))
        distinct_indices = order[bounds[:-1]]
        yield from pack_blocks(
            keys[distinct_indices] >> half_bits,
            doc_id=np.r_[doc_ids[doc_indices], doc_ids][distinct_indices],
            place=np.where(
                np.diff(bounds) > 1,
                np.int32(_REPEATED_MARKER),
                positions[distinct_indices],
            ),
            key=keys[distinct_indices].astype(np.uint32),
        ).to_batches()


def _find_unique_shingles(blocks: int, packed: pa.Table) -> pa.Table:
    """Repartition a block's unique shingles and end-of-document markers by document id."""
    doc_ids, positions, keys = unpack_blocks(packed, doc_id="i8", place="i4", key="u4")
    sorted_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    bounds = run_bounds(sorted_keys >> 32)
    selected = positions < _REPEATED_MARKER
    selected[sorted_keys[bounds[:-1][np.diff(bounds) == 1]] & 0xFFFFFFFF] = True
    selected = np.flatnonzero(selected & (positions != _REPEATED_MARKER))
    block_ids = mix64(doc_ids[selected].view(np.uint64)) % np.uint64(blocks)
    order = np.argsort(block_ids.astype(np.min_scalar_type(blocks)), kind="stable")
    return pack_blocks(
        block_ids[order],
        doc_id=doc_ids[selected[order]],
        place=positions[selected[order]],
    )


def _compute_extents(rule: PassageThreshold, packed: pa.Table) -> pa.Table:
    doc_ids, positions = unpack_blocks(packed, doc_id="i8", place="i4")
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    doc_indices = encoded_ids.indices.to_numpy().astype(np.int64)
    extent_docs, starts, sizes = rule.between(
        doc_indices, np.where(positions < 0, _REPEATED_MARKER - positions, positions)
    )
    bounds = run_bounds(extent_docs)
    extents = pa.StructArray.from_arrays([starts, sizes], ["start", "size"])
    return pa.table(
        {
            "doc_id": encoded_ids.dictionary.take(extent_docs[bounds[:-1]]),
            "extents": pa.ListArray.from_arrays(bounds, extents),
        }
    )


def _extract_shingle_runs(
    rule: PassageThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = RollingHasher(rule.width)
    for batch in small_batches(batches):
        hashed_docs, runs = word_hashes(batch["text"]), []
        for words, extents in zip(
            hashed_docs, python_rows(batch["extents"]), strict=True
        ):
            for start, size in map(dict.values, extents):
                runs.append(hasher(words[start : start + size + rule.width - 1]))
        extents = batch["extents"].flatten()
        shingles = np.concatenate(runs).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(batch["extents"].value_parent_indices()),
                "start": extents.field("start"),
                "shingles": pa.ListArray.from_arrays(
                    sizes_to_offsets(list(map(len, runs))), shingles
                ),
            }
        )
