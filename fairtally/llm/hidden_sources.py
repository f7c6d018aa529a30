"""Find passage sources missed by matching only the first occurrence of each min-hash or class.

Shared text that those matches leave uncovered is compared with every earlier span that could cover
it, regardless of the number of edits between them. The pairs are never materialised: source spans
are partitioned into blocks of bounded size, and each candidate span is sent to the blocks that
contain one of its anchors, a set of shingles of which any source must contain at least one. Source
spans looked up by the same shingle are co-located, so a candidate is sent to few blocks no matter
how many such spans there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fairtally.functions.kernels.batches import group_bounds, rebatch_by_group
from fairtally.functions.sql import aggregate
from fairtally.llm.kernels.arrays import (
    to_binary_array,
    sizes_to_offsets,
    python_rows,
    concat_ranges,
    run_bounds,
    mix64,
    slice_by_budget,
)
from fairtally.llm.kernels.holders import ShingleIndex, PassageThreshold
from fairtally.llm.plans.blocks import pack_blocks, unpack_blocks
from fairtally.llm.plans.ids import add_bloom_filter_flag
from fairtally.llm.plans.storage import stored
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import compute_metrics

PASSAGE_FIELDS = {
    "doc_id": pa.int64(),
    "start": pa.int64(),
    "length": pa.int64(),
    "source_doc_id": pa.int64(),
    "source_start": pa.int64(),
    "similarity": pa.float64(),
}

# Approximate number of shingles per slice counted by a task, and per block of source spans.
_SLICE_VALUES, _BLOCK_VALUES = 1 << 18, 1 << 21

# Approximate number of (candidate shingle, source span) comparisons per task.
_LANE_CELLS = 1 << 28

# A large group of source spans is split into parts, sized so that this many fill a block.
_SPLITS_PER_BLOCK = 4

# Occurrences in one slice at which a shingle is common, and the frequency it is then assigned.
_COMMON_FROM, _COMMON_USES = 16, 1 << 20

_SPAN_KEY = ["doc_id", "start"]
_PACKED_DTYPES = {
    "key": "i8",
    "doc_id": "i8",
    "start": "i4",
    "place": "i4",
    "common": "?",
}
_PARTITIONED_SCHEMA = ", ".join(
    ["block bigint", *(f"{name} binary" for name in _PACKED_DTYPES)]
)
_RUNS_SCHEMA = "block int, doc_id binary, start binary, size binary, marks binary"
_MARKS_SCHEMA = "doc_id bigint, start bigint, marks array<bigint>"
_CANDIDATES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "standing": pa.list_(pa.bool_()),
        "anchors": pa.list_(pa.int64()),
    }
)
_COVERING_PASSAGES_SCHEMA = pa.schema({**PASSAGE_FIELDS, "words": pa.list_(pa.int64())})


def find_edited_repeats(
    shared_spans_df: DataFrame, covered: DataFrame, rule: PassageThreshold
) -> DataFrame | None:
    """Return the passage from the earliest source that covers each uncovered word, if any.

    ``shared_spans_df`` has the ``start`` and ``shingles`` of non-overlapping spans. A word is
    uncovered if it lies outside the ``spans`` that ``covered`` lists for its document. A result of
    None means that no uncovered word has a source.
    """
    num_shingles = compute_metrics(shared_spans_df, size="sum(size(shingles))")["size"]
    if not num_shingles:
        return None
    overlap_sql = "filter(spans, one -> one.start BETWEEN start - one.length AND start + size) AS spans"
    extents_df = shared_spans_df.selectExpr(
        *_SPAN_KEY, f"size(shingles) + {rule.width} AS size"
    )
    overlaps_df = extents_df.join(covered.hint("merge"), "doc_id").selectExpr(
        *_SPAN_KEY, overlap_sql
    )
    marked_df = shared_spans_df.join(
        _mark_seen_shingles(shared_spans_df, num_shingles, rule).hint("merge"),
        _SPAN_KEY,
    )
    marked_df = marked_df.join(overlaps_df.hint("merge"), _SPAN_KEY, "left")
    candidates = stored(
        marked_df.mapInArrow(
            partial(_build_candidate_spans, rule), from_arrow_schema(_CANDIDATES_SCHEMA)
        )
    )
    if not candidates.rows:
        return None

    passages_df = _find_covering_passages(
        candidates.frame, shared_spans_df, rule
    ).repartition("doc_id")
    sorted_df = passages_df.sortWithinPartitions(
        "doc_id", "source_doc_id", "source_start", "start", "length", "similarity"
    )
    return sorted_df.mapInArrow(
        _keep_earliest_passages, from_arrow_schema(pa.schema(PASSAGE_FIELDS))
    )


def _mark_seen_shingles(
    shared_spans_df: DataFrame, size: int, rule: PassageThreshold
) -> DataFrame:
    """Mark shingles seen in an earlier document, keeping spans with enough marks for a passage.

    A mark packs the shingle's position into the upper 32 bits and its approximate frequency into
    the lower 32 bits.
    """
    num_blocks = math.ceil(size / _SLICE_VALUES)
    min_marks = math.floor(rule.similarity * rule.least)
    partitioned_df = shared_spans_df.mapInArrow(
        partial(_partition_shingles, num_blocks), _PARTITIONED_SCHEMA
    )
    runs_df = partitioned_df.groupBy("block").applyInArrow(
        lambda block: _mark(num_blocks, block), _RUNS_SCHEMA
    )
    marks_df = runs_df.groupBy("block").applyInArrow(
        lambda block: _merge_mark_runs(min_marks, block), _MARKS_SCHEMA
    )
    return stored(marks_df).frame


def _find_covering_passages(
    doubts: DataFrame, shared_spans_df: DataFrame, rule: PassageThreshold
) -> DataFrame:
    """Compare each candidate span in ``doubts`` with earlier spans containing one of its anchors."""
    queries_df = doubts.selectExpr(*_SPAN_KEY, "explode(anchors) AS key")
    anchors = stored(
        aggregate(queries_df, ["key"], last="max(doc_id)", asks="count(*)")
    )
    postings_df = shared_spans_df.selectExpr(
        *_SPAN_KEY, "size(shingles) AS size", "shingles"
    )
    postings_df = postings_df.selectExpr(
        *_SPAN_KEY, "size", "explode(array_distinct(shingles)) AS key"
    )
    if not anchors.fits_broadcast:
        postings_df = add_bloom_filter_flag(
            postings_df, anchors, ["key"], "likely"
        ).where("likely")
    # Plain equi-joins scan their input once, and Spark's skew join handles hot anchor keys.
    postings_df = postings_df.join(anchors.join_side(), "key").where("doc_id < last")
    top_anchor_sql = "max(struct(asks, key)).key"
    postings_df = _in_blocks(
        aggregate(
            postings_df,
            [*_SPAN_KEY, "size"],
            keys="collect_set(key)",
            family=top_anchor_sql,
        )
    )

    block_index = postings_df.selectExpr("doc_id", "block", "explode(keys) AS key")
    block_index = stored(
        aggregate(
            block_index, ["key", "block"], first="min(doc_id)", holders="count(*)"
        )
    )
    probes_df = queries_df.join(block_index.join_side(), "key").where("first < doc_id")
    probes_df = aggregate(
        probes_df, _SPAN_KEY, offers="collect_set(struct(block, holders))"
    )
    probes_df = stored(doubts.join(probes_df.hint("merge"), _SPAN_KEY)).frame
    probes_df = probes_df.selectExpr(
        "*", "explode(array_distinct(offers.block)) AS block"
    )

    # Salt blocks with many probes, replicating them per ``lane``, to bound a task's rows and work.
    source_count_sql = "array_max(filter(offers, one -> one.block = block).holders)"
    load_sql = f"size(shingles) * greatest(1 / {_BLOCK_VALUES}, {source_count_sql} / {_LANE_CELLS})"
    salt_counts = stored(
        aggregate(probes_df, ["block"], lanes=f"least(count(*), ceil(sum({load_sql})))")
    )
    sources_df = shared_spans_df.join(postings_df.drop("keys").hint("merge"), _SPAN_KEY)
    salted_probes_df, salted_sources_df = (
        lookup_join(df, salt_counts, ["block"]).selectExpr(
            *df.columns, f"{salt_sql} AS lane"
        )
        for df, salt_sql in (
            (probes_df.drop("offers"), "pmod(xxhash64(start, doc_id), lanes)"),
            (sources_df, "explode(sequence(0L, lanes - 1))"),
        )
    )
    cogrouped = salted_probes_df.groupBy("block", "lane").cogroup(
        salted_sources_df.groupBy("block", "lane")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _compare(rule, left, right),
        from_arrow_schema(_COVERING_PASSAGES_SCHEMA),
    )


def _in_blocks(held: DataFrame) -> DataFrame:
    """Assign each ``family`` of source spans to one ``block``, or several if its ``size`` is large."""
    sources = stored(held, all="sum(size)")
    num_blocks = math.ceil((sources.metrics["all"] or 1) / _BLOCK_VALUES)
    num_parts_sql = f"ceil({_SPLITS_PER_BLOCK} * sum(size) / {_BLOCK_VALUES})"
    large_groups = stored(
        aggregate(sources.frame, ["family"], parts=num_parts_sql).where("parts > 1")
    )
    part_sql = "pmod(xxhash64(doc_id, start), coalesce(parts, 1))"
    block_sql = f"((xxhash64(family) >>> 2) + {part_sql}) % {num_blocks} AS block"
    return lookup_join(sources.frame, large_groups, ["family"], "left").selectExpr(
        *_SPAN_KEY, "keys", block_sql
    )


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def _sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _rows(lists: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    values = _flatten_to_numpy(lists)
    return (
        values[start:end] for start, end in pairwise(sizes_to_offsets(_sizes(lists)))
    )


def _count_key_occurrences(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return each key's frequency, or 0 for occurrences in the first document that contains it."""
    order = np.argsort(keys)
    frequencies = np.empty(len(keys), np.int64)
    bounds = run_bounds(keys[order])
    doc_ids = doc_ids[order]
    counts = np.diff(bounds)
    first_doc_ids = np.minimum.reduceat(doc_ids, bounds[:-1])
    frequencies[order] = np.repeat(counts, counts) * (
        doc_ids > np.repeat(first_doc_ids, counts)
    )
    return frequencies


def _partition_shingles(
    blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles into blocks, emitting one row of packed arrays per slice and block.

    A common shingle is already known to occur in an earlier document, so it is partitioned by
    document id instead to avoid a hot key.
    """
    for batch in batches:
        for chunk in (
            batch[rows]
            for rows in slice_by_budget(_sizes(batch["shingles"]), _SLICE_VALUES)
        ):
            keys = _flatten_to_numpy(chunk["shingles"])
            sizes = _sizes(chunk["shingles"])
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
            columns = {
                "key": keys,
                "doc_id": doc_ids,
                "start": np.repeat(chunk["start"].to_numpy().astype(np.int32), sizes),
                "place": concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32),
                "common": _count_key_occurrences(keys, doc_ids) >= _COMMON_FROM,
            }
            block_ids = mix64(
                np.where(columns["common"], doc_ids, keys).view(np.uint64)
            )
            block_ids = (block_ids % np.uint64(blocks)).astype(
                np.min_scalar_type(blocks)
            )
            order = np.argsort(block_ids, kind="stable")
            bounds = run_bounds(block_ids[order])
            packed = {
                name: to_binary_array(values[order], bounds)
                for name, values in columns.items()
            }
            yield pa.record_batch(
                {"block": block_ids[order[bounds[:-1]]].astype(np.int64), **packed}
            )


def _mark(blocks: int, bundles: pa.Table) -> pa.Table:
    """Mark a block's previously seen shingles and partition them by document, in per-span runs."""
    keys, doc_ids, starts, positions, is_common = unpack_blocks(
        bundles, **_PACKED_DTYPES
    )
    frequencies = np.where(
        is_common, _COMMON_USES, _count_key_occurrences(keys, doc_ids)
    )
    seen = np.flatnonzero(frequencies)
    block_ids = mix64(doc_ids[seen].view(np.uint64)) % np.uint64(blocks)
    order = np.argsort(block_ids.astype(np.min_scalar_type(blocks)), kind="stable")
    seen, block_ids = seen[order], block_ids[order]
    bounds = run_bounds(doc_ids[seen], starts[seen])
    first_idx = seen[bounds[:-1]]
    marks = positions[seen].astype(np.int64) << 32 | frequencies[seen]
    sizes = np.diff(bounds).astype(np.int32)
    runs = pack_blocks(
        block_ids[bounds[:-1]],
        doc_id=doc_ids[first_idx],
        start=starts[first_idx],
        size=sizes,
    )
    return runs.append_column("marks", to_binary_array(marks, run_bounds(block_ids)))


def _merge_mark_runs(min_marks: int, runs: pa.Table) -> pa.Table:
    """Concatenate each span's runs and keep the spans with at least ``min_marks`` marks."""
    doc_ids, starts, sizes, marks = unpack_blocks(
        runs, doc_id="i8", start="i4", size="i4", marks="i8"
    )
    order = np.lexsort((starts, doc_ids))
    bounds = run_bounds(doc_ids[order], starts[order])
    marks = marks[concat_ranges(sizes_to_offsets(sizes)[order], sizes[order])]
    first_idx = order[bounds[:-1]]
    offsets = sizes_to_offsets(sizes[order])[bounds]
    return pa.table(
        {
            "doc_id": doc_ids[first_idx],
            "start": starts[first_idx].astype(np.int64),
            "marks": pa.ListArray.from_arrays(offsets, marks),
        }
    ).filter(np.diff(offsets) >= min_marks)


def _build_candidate_spans(
    rule: PassageThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Trim spans to the range all earlier documents combined could cover, and select anchors."""
    for batch in batches:
        columns = (python_rows(batch[name]) for name in (*_SPAN_KEY, "spans"))
        rows = []
        records = zip(
            *columns, _rows(batch["shingles"]), _rows(batch["marks"]), strict=True
        )
        for doc_id, start, covered_spans, shingles, marks in records:
            uncovered = np.ones(len(shingles) + rule.width - 1, dtype=bool)
            for span in covered_spans:
                offset = span["start"] - start
                uncovered[max(0, offset) : offset + span["length"]] = False
            frequencies = np.zeros_like(shingles)
            frequencies[marks >> 32] = marks & 0xFFFFFFFF
            anchors, endpoints = rule.anchors(frequencies, uncovered)
            if len(anchors):
                low, high = endpoints[0], endpoints[-1]
                trimmed = shingles[low : high + 1], uncovered[low : high + rule.width]
                rows.append(
                    (doc_id, start + low, *trimmed, np.unique(shingles[anchors]))
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_CANDIDATES_SCHEMA))
        )


def _compare(rule: PassageThreshold, doubts: pa.Table, block: pa.Table) -> pa.Table:
    block = block.sort_by([(name, "ascending") for name in _SPAN_KEY])
    index = ShingleIndex(
        rule,
        _flatten_to_numpy(block["shingles"]),
        sizes_to_offsets(_sizes(block["shingles"])),
    )
    source_doc_ids, source_starts = (block[name].to_numpy() for name in _SPAN_KEY)
    key_columns = (doubts[name].to_pylist() for name in _SPAN_KEY)
    array_columns = (
        _rows(doubts[name]) for name in ("shingles", "standing", "anchors")
    )
    rows = []
    for doc_id, span_start, *candidate in zip(
        *key_columns, *array_columns, strict=True
    ):
        matches = index.passages(
            *candidate, earlier=source_doc_ids.searchsorted(doc_id)
        )
        for words, start, length, source_idx, source_offset, similarity in matches:
            source = (
                source_doc_ids[source_idx],
                source_starts[source_idx] + source_offset,
            )
            rows.append(
                (
                    doc_id,
                    span_start + start,
                    length,
                    *source,
                    similarity,
                    span_start + words,
                )
            )
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(_COVERING_PASSAGES_SCHEMA))
    )


def _keep_earliest_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each passage that is the first, in input order, to cover some word of its document."""
    for passages in rebatch_by_group(batches, ["doc_id"]):
        row_idx = np.repeat(np.arange(len(passages)), _sizes(passages["words"]))
        doc_idx = group_bounds(passages, ["doc_id"]).searchsorted(row_idx, "right")
        _, first_idx = np.unique(
            doc_idx << 32 | _flatten_to_numpy(passages["words"]), return_index=True
        )
        yield from passages.select(list(PASSAGE_FIELDS)).take(
            np.unique(row_idx[first_idx])
        ).to_batches()
