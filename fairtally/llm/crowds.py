"""Find sources for passages whose min-hashes are hot keys, too common to identify a source.

Comparing such a passage with every earlier document that shares its min-hashes would be quadratic
in the number of near-duplicates. Instead, passages are grouped into classes whose members are
similar by construction: either identical, or identical except for one word. The first member of a
class is its representative and a source for all the others. Each passage belongs to a bounded
number of classes, so the work is linear in the text size. Sources at a greater edit distance are
handled by :mod:`fairtally.llm.hidden_sources`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairtally.functions.sql import aggregate
from fairtally.llm.kernels.arrays import (
    to_binary_array,
    flatten,
    sizes_to_offsets,
    run_bounds,
    mix64,
    slice_by_budget,
)
from fairtally.llm.kernels.gaps import (
    GappedPassageShape,
    Gaps,
    prefix_hash_sums,
    hash_gap_contents,
)
from fairtally.llm.plans.first_holders import with_first_occurrences
from fairtally.llm.plans.ids import add_bloom_filter_flag
from fairtally.llm.plans.storage import stored
from fairtally.plans.joins import lookup_join

# The first prefilter samples only shingles whose hash has this many leading zero bits.
_SAMPLING_BITS = 3

# Approximate number of shingles or passages that a task processes at a time.
_SLICE_VALUES = 1 << 18

# Approximate number of class members per block, assuming the maximum number of passages per gap.
_MEMBERS_PER_BLOCK = 1 << 20

# Shingle bit flags. _SHARED: occurs in both an uncovered passage and an earlier document. _ASKS:
# starts an uncovered passage. _ORIGINAL: starts a passage that is not a verbatim copy, and so may
# be a representative.
_SHARED, _ASKS, _ORIGINAL = 1, 2, 4

_SPAN_KEY = ["doc_id", "start"]
_FLAGGED_SCHEMA = "doc_id bigint, start bigint, shingles array<bigint>, flags binary"
_GAP_HASHES_SCHEMA = (
    "doc_id bigint, start bigint, tag bigint, key bigint, content bigint, asks boolean"
)
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "low", "source", "shift"], pa.int64())
)
_HAS_LATER_QUERY = "min(doc_id) < max(IF(asks, doc_id, NULL))"


def find_exact_repeats(unresolved_spans: DataFrame, min_words: int) -> DataFrame:
    """Match each n-gram of ``min_words`` words to its first occurrence and merge adjacent matches.

    Each input span has a ``start``, a hash of each n-gram (``run``), and a hash of the n-grams on
    either side of it (``context``, 0 at the span boundaries). An n-gram with the same context as
    its first occurrence lies inside a longer repeat. The two ends of that repeat, plus one n-gram
    every ``min_words`` words between them, are enough to cover it.
    """
    exploded = unresolved_spans.selectExpr(
        "doc_id", "start", "posexplode(arrays_zip(run, context))"
    )
    ngrams = exploded.selectExpr("doc_id", "start + pos AS start", "col.*")
    first_expr = (
        "min(struct(doc_id AS source_doc_id, start AS source_start, context AS usual))"
    )
    first_occurrences = aggregate(
        ngrams, ["run"], first=first_expr, last="max(doc_id)", uses="count(*)"
    )
    shared_ngrams = stored(
        first_occurrences.filter("first.source_doc_id < last").select(
            "run", "first.*", "uses"
        )
    )
    anchors = lookup_join(ngrams, shared_ngrams, ["run"], uses="uses").filter(
        f"doc_id > source_doc_id AND (context = 0 OR context != usual OR start % {min_words} = 0)"
    )

    # In periodic text every n-gram is an anchor. The first and last of each block cover the rest.
    anchor_expr = "struct(start, source_doc_id, source_start)"
    blocks = anchors.repartition("doc_id").selectExpr(
        "*", f"start DIV {min_words} AS block"
    )
    block_ends = aggregate(
        blocks,
        ["doc_id", "block"],
        ends=f"array(min({anchor_expr}), max({anchor_expr}))",
    )

    diagonal_key = ["doc_id", "source_doc_id", "shift"]
    window = f"OVER (PARTITION BY {', '.join(diagonal_key)} ORDER BY start)"
    repeats = (
        block_ends.selectExpr("doc_id", "inline(array_distinct(ends))")
        .selectExpr("*", "source_start - start AS shift")
        .selectExpr("*", f"start - lag(start) {window} > {min_words} AS apart")
        .selectExpr("*", f"count_if(apart) {window} AS repeat")
    )
    return aggregate(
        repeats,
        [*diagonal_key, "repeat"],
        length=f"max(start) - min(start) + {min_words}",
        source_start="min(source_start)",
        similarity="1D",
        start="min(start)",
    ).drop("shift", "repeat")


def find_single_edit_sources(
    hot_spans: DataFrame, covered: DataFrame, shape: GappedPassageShape
) -> DataFrame | None:
    """Return ``(doc_id, low, source, shift)``, each uncovered passage's earliest representative.

    ``hot_spans`` holds the ``start`` and ``shingles`` of non-overlapping spans. Its ``doubted``
    column marks shingles that may lie in an uncovered passage, meaning one with a word outside the
    ``spans`` that ``covered`` lists for its document. Returns None if no passage has a source.

    Three prefilters prune nearly all text before classes are built, with no false negatives. Each
    keeps what an uncovered passage shares with an earlier document: the first checks a sample of
    the shingles, the second checks all of them, and the third checks the pair around each gap.
    """
    overlap_expr = "filter(spans, one -> one.start BETWEEN start - one.length AND start + size) AS spans"
    extents = hot_spans.selectExpr(
        *_SPAN_KEY, f"size(shingles) + {shape.width} AS size"
    )
    covered_spans = extents.join(covered.hint("merge"), "doc_id").selectExpr(
        *_SPAN_KEY, overlap_expr
    )
    sampled = _explode_shingles(hot_spans).filter(f"key >>> {64 - _SAMPLING_BITS} = 0")
    tagged = _attach_matching_tags(hot_spans, sampled, _HAS_LATER_QUERY, "left").join(
        covered_spans.hint("merge"), _SPAN_KEY, "left"
    )
    candidates = tagged.mapInArrow(
        partial(_trim_spans, shape), f"{_FLAGGED_SCHEMA}, doubted array<boolean>"
    )
    candidates = stored(candidates)
    if not candidates.rows:
        return None

    flagged = _attach_matching_tags(
        candidates.frame.drop("doubted"),
        _explode_shingles(candidates.frame),
        _HAS_LATER_QUERY,
    )
    flagged = flagged.mapInArrow(
        partial(_flag_shared_shingles, shape), f"{_FLAGGED_SCHEMA}, asks boolean"
    )
    flagged = stored(flagged, doubts="count_if(asks)")
    if not flagged.metrics["doubts"]:
        return None

    gap_hashes = flagged.frame.mapInArrow(
        partial(_hash_gaps, shape), _GAP_HASHES_SCHEMA
    )
    gap_tagged = _attach_matching_tags(
        flagged.frame, gap_hashes, f"{_HAS_LATER_QUERY} AND min(content) < max(content)"
    )
    gap_tagged = stored(gap_tagged, gaps="sum(size(tags))")
    num_blocks = (
        gap_tagged.metrics["gaps"] or 0
    ) * shape.matched // _MEMBERS_PER_BLOCK + 1
    emit_members = partial(_emit_class_members, shape)
    matches = with_first_occurrences(
        gap_tagged.frame,
        emit_members,
        {"asks": "?"},
        num_blocks,
        _resolve_representatives,
        _MATCHES_SCHEMA,
    )
    earliest_matches = aggregate(
        matches, ["doc_id", "low"], best="min(struct(source, shift))"
    )
    return earliest_matches.select("doc_id", "low", "best.*")


def _explode_shingles(spans: DataFrame) -> DataFrame:
    exploded = spans.selectExpr(
        *_SPAN_KEY, "doubted", "posexplode(shingles) AS (tag, key)"
    )
    return exploded.selectExpr(*_SPAN_KEY, "tag", "key", "doubted[tag] AS asks")


def _filter_probes_by_key(probes: DataFrame, condition: str) -> DataFrame:
    """Keep the probes whose ``key`` group satisfies the aggregate ``condition``."""
    keys = (
        aggregate(probes, ["key"], met=condition, uses="count(*)")
        .filter("met")
        .drop("met")
    )
    keys = stored(keys)
    if not keys.fits_broadcast:
        probes = (
            add_bloom_filter_flag(probes, keys, ["key"], "likely")
            .filter("likely")
            .drop("likely")
        )
    return lookup_join(probes, keys, ["key"], uses="uses")


def _attach_matching_tags(
    spans: DataFrame, probes: DataFrame, condition: str, how: str = "inner"
) -> DataFrame:
    """Join each span with the ``tags`` of its probes whose key group satisfies ``condition``."""
    tags = aggregate(
        _filter_probes_by_key(probes, condition),
        _SPAN_KEY,
        tags="collect_list(int(tag))",
    )
    return spans.join(tags.hint("merge"), _SPAN_KEY, how)


class _SpanBatch:
    """A batch of spans with their shingles flattened into one array."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.shingles = batch["shingles"].flatten().to_numpy().view(np.uint64)
        self.offsets = sizes_to_offsets(batch["shingles"].value_lengths().to_numpy())
        self.row = np.repeat(np.arange(len(batch)), np.diff(self.offsets))
        self.to_words = batch["start"].to_numpy() - self.offsets[:-1]

    @classmethod
    def slices(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_SpanBatch]:
        for batch in batches:
            for row_slice in slice_by_budget(
                batch["shingles"].value_lengths().to_numpy(), _SLICE_VALUES
            ):
                yield cls(batch[row_slice])

    def listed(self, column: str) -> tuple[pa.Array, np.ndarray]:
        """Flatten a list column and return its elements with the row index of each."""
        sizes = self.batch[column].value_lengths().fill_null(0).to_numpy()
        return self.batch[column].flatten(), np.repeat(np.arange(len(sizes)), sizes)

    def tagged(self, tags_per_shingle: int = 1) -> np.ndarray:
        (tags, row_idx), mask = self.listed("tags"), np.zeros(
            tags_per_shingle * len(self.row), dtype=bool
        )
        mask[tags.to_numpy() + tags_per_shingle * self.offsets[row_idx]] = True
        return mask

    def has(self, flag: int) -> np.ndarray:
        return flatten(self.batch["flags"])[0] & flag > 0

    def doc_ids(self, positions: np.ndarray) -> pa.Array:
        return self.batch["doc_id"].take(self.row[positions])


def _trim_spans(
    shape: GappedPassageShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Trim spans to the original passages that are not ruled out by their sampled shingles."""
    for spans in _SpanBatch.slices(batches):
        is_uncovered, is_original = _candidate_passage_masks(shape, spans)
        is_unsampled = spans.shingles >> np.uint64(64 - _SAMPLING_BITS) > 0
        gaps = shape.gaps(is_unsampled | spans.tagged(), spans.offsets)
        size = len(spans.row) + 1
        gaps = gaps.only(gaps.any_start(is_original))
        deltas = np.bincount(gaps.low, None, size) - np.bincount(
            shape.ends(gaps), None, size
        )
        keep_idx = np.flatnonzero(np.cumsum(deltas))
        bounds = run_bounds(spans.row[keep_idx], keep_idx - np.arange(len(keep_idx)))

        starts = keep_idx[bounds[:-1]]
        uncovered_cumsum = sizes_to_offsets(is_uncovered)
        in_uncovered = uncovered_cumsum[keep_idx + 1] > uncovered_cumsum.take(
            keep_idx + shape.width - shape.words, mode="clip"
        )
        flags = (_ASKS * is_uncovered + _ORIGINAL * is_original).astype(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": spans.doc_ids(starts),
                "start": starts + spans.to_words[spans.row[starts]],
                "shingles": pa.ListArray.from_arrays(
                    bounds, spans.shingles[keep_idx].view(np.int64)
                ),
                "flags": to_binary_array(flags[keep_idx], bounds),
                "doubted": pa.ListArray.from_arrays(bounds, in_uncovered),
            }
        )


def _candidate_passage_masks(
    shape: GappedPassageShape, spans: _SpanBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks for the passage starting at each shingle: uncovered, and not an exact copy."""
    # Put the row index in the high bits of each word position so all rows can be searched at once.
    covered_spans, row_idx = spans.listed("spans")
    starts = (row_idx << 32) + covered_spans.field("start").to_numpy()
    ends = starts + covered_spans.field("length").to_numpy()
    word_pos = (spans.row << 32) + np.arange(len(spans.row)) + spans.to_words[spans.row]
    passage_ends = np.minimum(
        word_pos + shape.words, word_pos[spans.offsets[spans.row + 1] - 1] + shape.width
    )

    is_exact = covered_spans.field("similarity").to_numpy() == 1
    max_ends = np.maximum.accumulate(ends)
    merged_bounds = run_bounds(np.cumsum(starts > np.roll(max_ends, 1)))
    covered_ends = _max_span_ends(
        starts[merged_bounds[:-1]], max_ends[merged_bounds[1:] - 1], word_pos
    )
    return (
        covered_ends < passage_ends,
        _max_span_ends(starts[is_exact], ends[is_exact], word_pos) < passage_ends,
    )


def _max_span_ends(
    starts: np.ndarray, ends: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the maximum end of the sorted spans that start at or before each word position."""
    return np.r_[0, np.maximum.accumulate(ends)][
        starts.searchsorted(positions, "right")
    ]


def _flag_shared_shingles(
    shape: GappedPassageShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag tagged shingles as shared, and keep spans where they form an original gapped passage."""
    for spans in _SpanBatch.slices(batches):
        is_shared = spans.tagged()
        gaps = shape.gaps(is_shared, spans.offsets)
        has_uncovered, has_original = (
            np.isin(
                np.arange(len(spans.batch)),
                spans.row[gaps.fork[gaps.any_start(spans.has(flag))]],
            )
            for flag in (_ASKS, _ORIGINAL)
        )
        flags = flatten(spans.batch["flags"])[0] | np.uint8(_SHARED) * is_shared
        result = spans.batch.select([*_SPAN_KEY, "shingles"])
        result = result.append_column("flags", to_binary_array(flags, spans.offsets))
        yield result.append_column("asks", pa.array(has_uncovered)).filter(has_original)


def _encode_gap_tags(shape: GappedPassageShape, gaps: Gaps) -> np.ndarray:
    """Encode each gap as an integer tag, with two tags per shingle."""
    return gaps.fork + gaps.resume - shape.width


def _hash_gaps(
    shape: GappedPassageShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each gap, yield a hash of its two boundary shingles and a hash of those in between."""
    for spans in _SpanBatch.slices(batches):
        gaps = shape.gaps(spans.has(_SHARED), spans.offsets)
        gaps = gaps.only(gaps.any_start(spans.has(_ORIGINAL)))
        boundary_hashes = mix64(spans.shingles[gaps.fork]) ^ spans.shingles[gaps.resume]
        yield pa.record_batch(
            {
                "doc_id": spans.doc_ids(gaps.fork),
                "start": spans.batch["start"].take(spans.row[gaps.fork]),
                "tag": _encode_gap_tags(shape, gaps)
                - 2 * spans.offsets[spans.row[gaps.fork]],
                "key": boundary_hashes.view(np.int64),
                "content": hash_gap_contents(
                    prefix_hash_sums(spans.shingles), gaps
                ).view(np.int64),
                "asks": gaps.any_start(spans.has(_ASKS)),
            }
        )


def _emit_class_members(
    shape: GappedPassageShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the class key of each passage across a tagged gap, deduplicated for periodic text."""
    for spans in _SpanBatch.slices(batches):
        prefix_sums = prefix_hash_sums(spans.shingles)
        is_uncovered = spans.has(_ASKS)
        is_original = spans.has(_ORIGINAL)
        gaps = shape.gaps(spans.has(_SHARED), spans.offsets)
        gaps = gaps.only(spans.tagged(2)[_encode_gap_tags(shape, gaps)])
        for gap_slice in slice_by_budget(gaps.high - gaps.low + 1, _SLICE_VALUES):
            passages = gaps.only(gap_slice).one_by_one()
            passages = passages.only(is_original[passages.low])
            keys = shape.keys(prefix_sums, passages).view(np.int64)
            _, unique_idx = np.unique(keys + passages.low, return_index=True)
            starts = passages.low[unique_idx]
            yield pa.record_batch(
                {
                    "doc_id": spans.doc_ids(starts),
                    "place": starts + spans.to_words[spans.row[starts]],
                    "key": keys[unique_idx],
                    "asks": is_uncovered[starts],
                }
            )


def _resolve_representatives(members: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the location of each uncovered passage's representative, if in an earlier document."""
    columns = "doc_id", "place", "source", "source_place"
    doc_id, start, source, source_start = (
        members[name].to_numpy().astype(np.int64) for name in columns
    )
    matches = pa.record_batch(
        [doc_id, start, source, source_start - start], schema=_MATCHES_SCHEMA
    )
    yield matches.filter(members["asks"].to_numpy() & (source < doc_id))
