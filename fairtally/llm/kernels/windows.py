"""Compact windows over shingle hashes, their interval join, and candidate span verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fairtally.llm.kernels.arrays import (
    to_binary_array,
    flatten,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    mix64,
    derive_keys,
    text_slices,
)
from fairtally.llm.kernels.xxh3 import xxh3_hashes

_POSITION_MASK = np.uint64(2**32 - 1)

# Slack added to bounds so that rounding error never prunes a span exactly at the threshold.
ROUNDING_TOLERANCE = 1e-5

# Number of candidate spans bounded per block, and number of count buckets for repeated shingles.
_BLOCK_STRETCHES, _TALLIES = 1 << 14, 64

# Maximum number of start positions per block, even when there are few candidate ends.
_STARTS_PER_BLOCK = 128

# Bounds are computed for all pairs of segments only if a text has at most this many segments.
_SMALL_PIECE_COUNT = 128


def _words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased bytes, word starts, word ends and per-text word offsets."""
    content, offsets = flatten(texts)
    in_word = np.r_[
        False, (content != ord(" ")) & (content - np.uint8(ord("\t")) > 4), False
    ]
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] ^ continues_word)
    ends = np.flatnonzero(in_word[:-1] ^ continues_word)
    return content.tobytes().lower(), starts, ends, starts.searchsorted(offsets)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of the ASCII-lowercased words of each text."""
    for rows in text_slices(texts):
        *words, offsets = _words(texts[rows])
        hashes = xxh3_hashes(*words)
        yield from (hashes[start:end] for start, end in pairwise(offsets.tolist()))


def approx_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return approximate hashes of all ASCII-lowercased words, and the per-text word offsets.

    Only a word's length and its first and last eight bytes are hashed, enough for a prefilter.
    """
    content, starts, ends, offsets = _words(texts)
    uint64_view = np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))
    sizes = ends - starts
    long_idx = np.flatnonzero(ends - starts > 8)
    hashes = uint64_view[starts] << (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
    hashes[long_idx] = mix64(hashes[long_idx]) ^ uint64_view[ends[long_idx] - 8]
    return mix64(hashes) + sizes.view(np.uint64), offsets


def split_into_pages(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into pages of ``size`` words, returning each page's row, number and bytes.

    Text is ASCII-lowercased, and the whitespace after each word is collapsed to its first byte.
    """
    content, starts, ends, offsets = _words(texts)
    page_counts = -(-np.diff(offsets) // size)
    starts = np.append(starts, len(content))
    row = np.repeat(np.arange(len(texts)), page_counts)
    page = concat_ranges(np.zeros_like(page_counts), page_counts)
    long_gaps = np.flatnonzero(starts[1:] - ends > 1)
    extra_whitespace = concat_ranges(
        ends[long_gaps] + 1, starts[long_gaps + 1] - ends[long_gaps] - 1
    )
    bounds = np.append(starts[offsets[row] + size * page], len(content))
    normalized = np.delete(np.frombuffer(content, np.uint8), extra_whitespace)
    return (
        row,
        page,
        to_binary_array(normalized, bounds - extra_whitespace.searchsorted(bounds)),
    )


class RollingHasher:
    """Hashes each sliding window of ``size`` hashes as a weighted sum with fixed odd factors."""

    def __init__(self, size: int):
        self._factors = derive_keys(size, size) | np.uint64(1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if len(hashes) < len(self._factors):
            return hashes[:0]
        return np.correlate(hashes, self._factors, "valid")


class CompactWindows(NamedTuple):
    """Cartesian tree nodes, with inclusive positions within the sequence ``row``.

    The value at ``first`` is the minimum from ``left`` to ``right``, and repeats at short intervals
    up to ``last``. It is therefore the minimum of every sufficiently long span within the window
    that overlaps ``first`` to ``last``.
    """

    row: np.ndarray
    left: np.ndarray
    first: np.ndarray
    last: np.ndarray
    right: np.ndarray


def compact_windows(
    values: np.ndarray, offsets: np.ndarray, min_length: int
) -> CompactWindows:
    """Return the nodes spanning at least ``min_length`` values in each sequence's Cartesian tree.

    Values are ordered by their upper 32 bits. The qualifying nodes, about two in
    ``min_length + 1``, are exactly the sliding-window minima for that length, and their ancestors
    also qualify. The top of each tree is built from these alone, skipping the many small subtrees.
    """
    minima = (values & ~_POSITION_MASK) | np.arange(len(values), dtype=np.uint64)
    window_size = 1
    while window_size < min_length:
        step = min(window_size, min_length - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    minima = minima[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - min_length + 1, 0))
    ]
    nodes = (minima[run_bounds(minima)[:-1]] & _POSITION_MASK).astype(np.int64)

    row = np.searchsorted(offsets, nodes, "right") - 1
    tie_bounds = run_bounds(row, values[nodes])
    row, first, last = (
        row[tie_bounds[:-1]],
        nodes[tie_bounds[:-1]],
        nodes[tie_bounds[1:] - 1],
    )
    sort_keys = values[first] & ~_POSITION_MASK
    prev_smaller = _previous_smaller_indices(sort_keys, row)
    next_smaller = _previous_smaller_indices(sort_keys[::-1], row[::-1])[::-1]
    left = np.where(prev_smaller < 0, offsets[row], last[prev_smaller] + 1)
    right = np.where(next_smaller < 0, offsets[row + 1], first[::-1][next_smaller]) - 1
    return CompactWindows(
        row, *(position - offsets[row] for position in (left, first, last, right))
    )


def _previous_smaller_indices(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return the nearest earlier index with a smaller value in the same row, or -1."""
    nearest = np.arange(len(values)) - 1
    nearest[run_bounds(row)[:-1]] = -1
    pending = np.arange(len(values))
    while pending.size:
        pending = pending[
            (nearest[pending] >= 0) & (values[nearest[pending]] >= values[pending])
        ]
        nearest[pending] = nearest[nearest[pending]]
    return nearest


def find_weighted_overlaps(
    group: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    weight: np.ndarray,
    min_weight: int,
    gap: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(group, low, high)`` where a group's overlapping intervals reach ``min_weight``.

    Intervals are inclusive. Results separated by at most ``gap`` positions are merged.
    """
    points = np.concatenate([(group << 32) + low, (group << 32) + high + 1])
    order = np.argsort(points)
    points = points[order]
    total_weight = np.cumsum(np.concatenate([weight, -weight])[order])
    qualifying = np.flatnonzero(
        (total_weight[:-1] >= min_weight) & (points[1:] > points[:-1])
    )
    starts = points[qualifying]
    ends = points[qualifying + 1]
    merged_bounds = run_bounds(np.cumsum(starts - np.roll(ends, 1) > gap))
    starts = starts[merged_bounds[:-1]]
    ends = ends[merged_bounds[1:] - 1]
    return starts >> 32, starts & 0xFFFFFFFF, (ends & 0xFFFFFFFF) - 1


class TextPair:
    """Source and target shingle sequences, dictionary-encoded once for all their comparisons.

    ``ours`` holds the source codes and ``theirs`` the target codes. Codes are assigned in order of
    first occurrence in the target, and all shingles missing from it share the next code. ``at``
    lists the source positions whose shingle occurs in the target, and ``counts`` holds the
    frequency of each code in the target.
    """

    def __init__(self, source: np.ndarray, target: np.ndarray):
        codes = pa.array(np.concatenate([target, source])).dictionary_encode().indices
        codes = codes.to_numpy().astype(np.int64)
        self.theirs = codes[: len(target)]
        self._kinds = int(self.theirs.max(initial=-1)) + 1
        self.ours = np.minimum(codes[len(target) :], self._kinds)
        self.at = np.flatnonzero(self.ours < self._kinds)
        self.counts = self._bag(self.theirs)

    def _bag(self, codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, minlength=self._kinds + 1)

    @cached_property
    def _meetings(self) -> np.ndarray:
        """The number of matching source-target shingle pairs for each code."""
        return self._bag(self.ours) * self.counts

    @cached_property
    def _places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Target positions sorted by code, and the first and last entry for each shingle in ``at``."""
        postings = np.sort(self.theirs << 32 | np.arange(len(self.theirs)))
        ends = self.counts.cumsum()
        codes = self.ours[self.at]
        return postings, (ends - self.counts)[codes], ends[codes] - 1

    def partners(self, shift: int) -> np.ndarray:
        """Return the matching target position nearest to ``at + shift`` for each shingle in ``at``."""
        codes = self.ours[self.at]
        if self._kinds == len(self.theirs):
            return codes
        (postings, low, high), search_keys = self._places, (codes << 32) + np.maximum(
            self.at + shift, 0
        )
        idx = postings.searchsorted(search_keys)
        below = postings[np.maximum(idx - 1, low)]
        above = postings[np.minimum(idx, high)]
        return (
            np.where(search_keys - below < above - search_keys, below, above)
            & 0xFFFFFFFF
        )

    def overlap(self, start: int, end: int, low: int, high: int) -> tuple[int, float]:
        """Return the multiset intersection size and Jaccard similarity of two spans."""
        bags = self._bag(self.ours[start:end]), self._bag(self.theirs[low:high])
        intersection = int(np.minimum(*bags).sum())
        return intersection, intersection / (end - start + high - low - intersection)

    def coverable(self, min_length: int, similarity: float) -> np.ndarray:
        """Return a mask of the source shingles that may be in a similar span under some alignment.

        Target shingles count only in regions where matches are dense enough. The source is split
        into segments of shingles that map to the same target region, and each span's similarity
        is bounded using the segments that contain its endpoints.
        """
        shared_positions = np.flatnonzero(self._meetings[self.theirs])
        rank = np.arange(len(shared_positions))
        max_end = _farthest(rank - similarity * shared_positions, similarity)
        max_end[max_end - rank + 1 + ROUNDING_TOLERANCE < similarity * min_length] = -1
        is_dense = rank <= np.maximum.accumulate(max_end)
        target_codes = self.theirs[shared_positions[is_dense]]
        target_gaps = (shared_positions - rank)[is_dense]
        counts = self._bag(target_codes)
        min_gaps = np.full_like(counts, len(self.theirs))
        max_gaps = np.zeros_like(counts)
        np.minimum.at(min_gaps, target_codes, target_gaps)
        np.maximum.at(max_gaps, target_codes, target_gaps)

        positions = np.flatnonzero(counts[self.ours])
        codes = self.ours[positions]
        source_gaps = positions - np.arange(len(positions))
        bounds = run_bounds(source_gaps, min_gaps[codes], max_gaps[codes])
        starts = bounds[:-1]
        if not 0 < len(starts) <= _SMALL_PIECE_COUNT:
            return np.full(len(self.ours), len(starts) > 0)
        excess = _count_excess_shingles(codes, counts, bounds)
        distance = min_gaps[codes[starts]] - max_gaps[codes[starts], None]
        intersection = bounds[1:] - starts[:, None] - excess
        unmatched = (
            source_gaps[starts]
            - source_gaps[starts, None]
            + np.maximum(np.maximum(distance, distance.T), 0)
        )
        unmatched[:-1, 1:] += excess[1:, :-1]
        feasible = intersection + ROUNDING_TOLERANCE >= similarity * np.maximum(
            intersection + unmatched, min_length
        )
        ends = np.zeros_like(self.ours)
        ends[positions[starts]] = (feasible * (positions[bounds[1:] - 1] + 1)).max(
            axis=1
        )
        return np.arange(len(ends)) < np.maximum.accumulate(ends)

    def balances(self, partner: np.ndarray, similarity: float) -> np.ndarray:
        """Return prefix scores that decrease by at most ``1 - similarity`` over a similar span.

        When shingles repeat, many source shingles can align to one target position. Two extra
        scores then track how many shared shingles the alignment steps over, and how many
        target-only shingles lie between the aligned positions.
        """
        rank = np.arange(len(partner))
        match_score = rank - similarity * self.at
        scores = [match_score, match_score + similarity * (rank - partner)]
        if self._meetings.max() > 1:
            shared_rank = (self._meetings[self.theirs] > 0).cumsum()[partner]
            scores.append(
                sizes_to_offsets(np.abs(shared_rank[1:] - shared_rank[:-1]))
                - similarity * self.at
            )
            scores.append(match_score + similarity * (shared_rank - partner))
        return np.array(scores)

    @cached_property
    def _tallies(self) -> tuple[np.ndarray, np.ndarray]:
        """Source and target prefix counts of the shared shingles, with one column per bucket."""
        pair_counts = self._meetings
        buckets = np.where(
            pair_counts > 1, 2 + (pair_counts > 1).cumsum() % _TALLIES, pair_counts
        )
        used_buckets = 1 + np.bincount(buckets)[1:].nonzero()[0]
        counts = np.zeros(
            (len(self.ours) + len(self.theirs) + 1, len(used_buckets)), np.int32
        )
        counts[1:] = (
            buckets.take(np.concatenate([self.ours, self.theirs]))[:, None]
            == used_buckets
        )
        np.add.accumulate(counts, out=counts)
        return counts, counts[len(self.ours) :]

    def promising(self, candidates: np.ndarray, similarity: float) -> np.ndarray:
        """Filter candidate span pairs to those whose similarity upper bound meets the threshold.

        Each column holds a source start and end followed by a target start and end. The
        intersection is at most the sum of the smaller count in each bucket. Repeated shingles are
        spread over separate buckets, which keeps the bound tight for periodic text.
        """
        source = candidates[1] - candidates[0]
        target = candidates[3] - candidates[2]
        has_similar_length = np.minimum(
            source, target
        ) + ROUNDING_TOLERANCE >= similarity * np.maximum(source, target)
        starts, ends, lows, highs = candidates = candidates.compress(
            has_similar_length, axis=1
        )
        if not candidates.size:
            return candidates
        source_prefix, target_prefix = self._tallies
        source = source_prefix.take(ends, axis=0) - source_prefix.take(starts, axis=0)
        target = target_prefix.take(highs, axis=0) - target_prefix.take(lows, axis=0)
        max_overlap = np.einsum("ij->i", np.minimum(source, target))
        return candidates.compress(
            max_overlap / (ends - starts + highs - lows - max_overlap) >= similarity,
            axis=1,
        )


def _count_excess_shingles(
    kind: np.ndarray, counts: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return, for each range of segments, how many shingles exceed the count for their code."""
    num_segments = len(bounds) - 1
    order = np.argsort(kind, kind="stable")
    kind = kind[order]
    segment = np.repeat(np.arange(num_segments), np.diff(bounds))[order]
    lag_idx = np.arange(len(kind)) - counts[kind]
    is_excess = (lag_idx >= 0) & (kind.take(lag_idx, mode="clip") == kind)
    cells = np.bincount(
        segment[lag_idx[is_excess]] * num_segments + segment[is_excess],
        minlength=num_segments**2,
    )
    return (
        cells.reshape(num_segments, num_segments)[::-1]
        .cumsum(axis=0)[::-1]
        .cumsum(axis=1)
    )


def find_similar_spans(
    source: np.ndarray,
    target: np.ndarray,
    shift: int,
    min_length: int,
    similarity: float,
    required: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield ``(start, end, target_start, score)`` for long source spans similar to a target span.

    Each source shingle is aligned with the equal target shingle nearest to its position plus
    ``shift``. A span starts and ends on aligned shingles. It is compared with the target range
    covering all its aligned positions, falling back to the range between those of its endpoints.
    Every start is tried, and the yielded spans, which may overlap, together cover all spans that
    meet the threshold. If ``required`` lists sorted source positions, coverage is guaranteed only
    for those.
    """
    if shift or not np.array_equal(source, target):
        yield from find_aligned_spans(
            TextPair(source, target), shift, min_length, similarity, required
        )
    elif len(source) >= min_length and (
        required is None or (required < len(source)).any()
    ):
        yield 0, len(source), 0, 1.0


def find_aligned_spans(
    pair: TextPair,
    shift: int,
    min_length: int,
    similarity: float,
    required: np.ndarray | None,
) -> Iterator[tuple[int, int, int, float]]:
    """Run :func:`find_similar_spans` on an encoded pair, which can be reused across shifts."""
    positions, size = pair.at, len(pair.ours)
    if not len(positions):
        return
    to_cover = np.append(
        positions if required is None else required[required < size], size
    )
    min_end = positions.searchsorted(
        np.maximum(
            positions + (min_length - 1), to_cover[to_cover.searchsorted(positions)]
        )
    )
    if min_end[0] == len(positions):
        return
    partner = pair.partners(shift)
    full_span = (
        int(positions[0]),
        int(positions[-1]) + 1,
        int(partner.min()),
        int(partner.max()) + 1,
    )
    intersection, score = pair.overlap(*full_span)
    if score >= similarity:
        yield *full_span[:3], score
        return
    if intersection + ROUNDING_TOLERANCE < similarity * min_length:
        return

    # No span has a larger intersection than the full span, which limits span length in periodic text.
    end_scores = pair.balances(partner, similarity)
    start_scores = end_scores - (1 - similarity + ROUNDING_TOLERANCE)
    max_end = (
        positions.searchsorted(
            positions + int(intersection / similarity - 1 + ROUNDING_TOLERANCE), "right"
        )
        - 1
    )
    for prefix_scores in end_scores:
        np.minimum(max_end, _farthest(prefix_scores, similarity), out=max_end)
    pending = np.arange(len(positions))
    block_size = 1
    spans = []
    while len(pending := pending[min_end[pending] <= max_end[pending]]):
        # A single outlier in the alignment can inflate max_end, so prune the ends in between too.
        first_end = min_end[pending[0]]
        last_end = max_end[pending[:block_size]].max()
        min_scores = start_scores.take(pending[:block_size], axis=1).min(
            axis=1, keepdims=True
        )
        lasts = (
            first_end
            + (end_scores[:, first_end : last_end + 1] >= min_scores)
            .all(axis=0)
            .nonzero()[0]
        )
        block_size = min(block_size, _BLOCK_STRETCHES // max(len(lasts), 1) + 1)
        firsts = pending[:block_size]
        pending = pending[block_size:]
        block_size = min(8 * block_size, _STARTS_PER_BLOCK)
        # Unlike fancy indexing, take() keeps each row contiguous, which is much faster to compare.
        last_scores = end_scores.take(lasts, axis=1)
        first_scores = start_scores.take(firsts, axis=1)
        feasible = (last_scores[:, None] >= first_scores[..., None]).all(axis=0)
        feasible &= (min_end[firsts, None] <= lasts) & (lasts <= max_end[firsts, None])
        if not feasible.any():
            continue
        candidates = pair.promising(
            _stretch_pairs(positions, partner, firsts, lasts, feasible), similarity
        )
        candidates = candidates.take(
            ((candidates[0] << 32) - candidates[1]).argsort(kind="stable"), axis=1
        )
        while candidates.size:
            (start, end, low, high), candidates = (
                candidates[:, 0].tolist(),
                candidates[:, 1:],
            )
            _, score = pair.overlap(start, end, low, high)
            if score >= similarity:
                if len(spans) > 1 and spans[-2][1] >= start:
                    spans.pop()
                spans.append((start, end, low, score))
                next_uncovered = to_cover[to_cover.searchsorted(end)]
                candidates = candidates.compress(candidates[1] > next_uncovered, axis=1)
                min_end = np.maximum(min_end, positions.searchsorted(next_uncovered))
    yield from spans


def _stretch_pairs(
    at: np.ndarray,
    partner: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    possible: np.ndarray,
) -> np.ndarray:
    """Return source and target span bounds for each feasible pair of first and last matches."""
    (row, column), bounds = np.nonzero(possible), np.sort(
        np.concatenate([firsts, lasts + 1])
    )
    first, last, bounds = firsts[row], lasts[column], bounds[run_bounds(bounds)[:-1]]
    segments = np.maximum(
        np.arange(len(bounds) - 1), bounds.searchsorted(firsts)[:, None]
    )
    flat_idx = row * segments.shape[1] + (bounds.searchsorted(lasts + 1) - 1)[column]
    low, high = (
        ufunc.accumulate(
            ufunc.reduceat(partner[: bounds[-1]], bounds[:-1])[segments], axis=1
        ).take(flat_idx)
        for ufunc in (np.minimum, np.maximum)
    )
    outer_spans = np.array([at[first], at[last] + 1, low, high + 1])
    endpoint_distance = partner[last] - partner[first]
    (narrower,) = (
        (endpoint_distance >= 0) & (endpoint_distance < high - low)
    ).nonzero()
    if not len(narrower):
        return outer_spans
    first, last = first[narrower], last[narrower]
    inner_spans = np.array([at[first], at[last] + 1, partner[first], partner[last] + 1])
    return np.concatenate([outer_spans, inner_spans], axis=1)


def _farthest(prefix_scores: np.ndarray, similarity: float) -> np.ndarray:
    """Return, for each start, the last end index that the prefix scores do not rule out."""
    suffix_max = np.maximum.accumulate(prefix_scores[::-1])[::-1]
    return (
        np.searchsorted(
            -suffix_max, 1 - similarity + ROUNDING_TOLERANCE - prefix_scores, "right"
        )
        - 1
    )
