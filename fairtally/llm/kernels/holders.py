"""Exact bounds on passage similarity, used to prune most candidate sources before alignment.

A passage starts and ends with shingles that also occur in its source. It is only relevant if it
contains an ``uncovered`` word, meaning one that no passage found so far covers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fairtally.llm.kernels.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    mix64,
    slice_by_budget,
)
from fairtally.llm.kernels.gaps import prefix_hash_sums
from fairtally.llm.kernels.windows import (
    ROUNDING_TOLERANCE,
    TextPair,
    find_aligned_spans,
    find_weighted_overlaps,
)

# Approximate matrix cells per batch of candidates, and the smaller budget for the first batch.
_CELLS, _FIRST_CELLS = 1 << 16, 1 << 12

# Reading a posting from the index pays off if it can save this many matrix cells.
_CELLS_PER_POSTING = 3

# Frequency cutoffs tried when separating rare shingles from common ones.
_FREQUENCY_BIN_EDGES = np.array([2, 3, 5, 8, 16, 64, 1024])

# Anchor sets up to this size are not worth reducing further.
_SMALL_ANCHOR_COUNT = 32

# Odd multiplier: spreads values across the high bits without introducing collisions.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PassageThreshold:
    """A passage's minimum length (``least`` shingles of ``width`` words) and ``similarity``."""

    width: int
    least: int
    similarity: float

    def wanted(self, uncovered: np.ndarray) -> np.ndarray:
        """Return the positions of the target shingles: those containing an uncovered word."""
        prefix_counts = sizes_to_offsets(uncovered)
        return (prefix_counts[self.width :] > prefix_counts[: -self.width]).nonzero()[0]

    def nearest_ends(self, size: int, targets: np.ndarray) -> np.ndarray:
        """Return the earliest shingle at which a passage from each start can end, or ``size``."""
        pos = np.arange(size)
        next_target = np.append(targets, size)[targets.searchsorted(pos)]
        return np.minimum(np.maximum(pos + self.least - 1, next_target), size)

    def starts(self, matched: np.ndarray, min_ends: np.ndarray) -> np.ndarray:
        """Return whether a passage can start at each shingle, given those ``matched`` in a source."""
        surplus = matched.cumsum(axis=-1) - self.similarity * np.arange(
            matched.shape[-1]
        )
        return _has_qualifying_end(
            matched, surplus - 1 + self.similarity, surplus, min_ends
        )

    def between(
        self, rows: np.ndarray, unique_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(row, start, size)`` for each span that could contain a passage or its source.

        ``unique_pos`` lists the positions of shingles found in no other text, plus the size of
        each row. Rows are numbered from 0. The returned spans are sorted and do not overlap.
        """
        breakpoints = np.sort(
            np.r_[rows << 32 | unique_pos + 1, np.arange(rows.max() + 1) << 32]
        )
        row = breakpoints >> 32
        pos = breakpoints & 0xFFFFFFFF
        bounds = run_bounds(row)
        matches = pos - concat_ranges(np.zeros_like(bounds[1:]), np.diff(bounds))
        # Offset each row's surplus below all of the previous row's, so spans cannot cross rows.
        sizes = pos[bounds[1:] - 1] + 1
        surplus = matches - self.similarity * pos - (2 * sizes.cumsum() - sizes)[row]
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
        required = surplus - self.similarity - ROUNDING_TOLERANCE
        first = np.flatnonzero(suffix_max[1:] >= required[:-1])
        last = np.searchsorted(-suffix_max, -required[first], "right") - 1
        valid = (
            matches[last] - matches[first] + ROUNDING_TOLERANCE
            >= self.similarity * self.least
        )
        first, last = first[valid], last[valid]
        intervals = row[first], pos[first], pos[last] - 2, np.ones_like(first)
        row, low, high = find_weighted_overlaps(*intervals, 1, self.width)
        return row, low, high - low + 1

    def anchors(
        self, freqs: np.ndarray, uncovered: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the anchor shingles and of all possible passage endpoints.

        Every source contains at least one anchor. ``freqs`` gives each shingle's frequency, or 0
        if no earlier document contains it. Each run of uncovered words is anchored by its possible
        starts or ends, whichever are rarer. If the common shingles alone cannot form a passage,
        the rare ones can serve as anchors for all runs instead.
        """
        size, matched = len(freqs), freqs > 0
        anchors, endpoints = np.zeros((2, size), dtype=bool)
        find_starts = self._starts_reaching(matched)
        find_ends = self._starts_reaching(matched[::-1])
        for run_start, run_end in pairwise(run_bounds(uncovered).tolist()):
            low = max(0, run_start - self.width + 1)
            high = min(run_end, size)
            if uncovered[run_start] and len(starts := find_starts(low, high)):
                ends = size - 1 - find_ends(size - high, size - low)
                anchors[
                    starts if freqs[starts].sum() <= freqs[ends].sum() else ends
                ] = True
                endpoints[starts] = endpoints[ends] = True
        anchors = np.flatnonzero(anchors)
        endpoints = np.flatnonzero(endpoints)
        if len(anchors):
            min_ends = self.nearest_ends(size, self.wanted(uncovered))
            needs_rare = ~self.starts(
                freqs > _FREQUENCY_BIN_EDGES[:, None], min_ends
            ).any(axis=1)
            if needs_rare.any():
                span = np.arange(endpoints[0], endpoints[-1] + 1)
                rare = span[
                    matched[span] & (freqs[span] <= _FREQUENCY_BIN_EDGES[needs_rare][0])
                ]
                anchors = (
                    rare
                    if freqs[rare].max(initial=0) < freqs[anchors].max()
                    else anchors
                )
        if len(anchors) > _SMALL_ANCHOR_COUNT:
            reduced = self._spoilers(
                matched, matched & (freqs <= freqs[anchors].max()), min_ends
            )
            if reduced and freqs[reduced].sum() < freqs[anchors].sum():
                anchors = np.array(reduced)
        return anchors, endpoints

    def _starts_reaching(self, matched: np.ndarray) -> Callable[[int, int], np.ndarray]:
        """Return a function that lists the :meth:`starts` of passages overlapping a given range.

        The match surplus is computed once and reused for every range.
        """
        surplus = matched.cumsum() - self.similarity * np.arange(len(matched))
        suffix_max = np.maximum.accumulate(np.where(matched, surplus, -np.inf)[::-1])[
            ::-1
        ]
        n_starts = max(0, len(matched) - self.least + 1)
        required = surplus[:n_starts] - 1 + self.similarity - ROUNDING_TOLERANCE
        (starts,) = (
            matched[:n_starts] & (suffix_max[self.least - 1 :] >= required)
        ).nonzero()
        required = required[starts]
        return lambda low, high: starts[(starts < high) & (required <= suffix_max[low])]

    def _spoilers(
        self, matched: np.ndarray, rare: np.ndarray, min_ends: np.ndarray
    ) -> list[int]:
        """Return a small hitting set of ``rare`` shingles whose removal rules out every passage.

        Greedily removes the most recent rare shingle whenever a passage would be completed.
        Returns an empty list if no such set is found.
        """
        active = matched.tolist()
        min_ends = [*min_ends.tolist(), len(matched)]
        removable = []
        removed = []
        thresholds = []
        surplus = 0.0
        min_threshold = np.inf
        start = 0
        for pos, is_rare in enumerate(rare.tolist()):
            thresholds.append(surplus - ROUNDING_TOLERANCE)
            surplus += active[pos] - self.similarity
            if is_rare:
                removable.append(pos)
            while min_ends[start] <= pos:
                if active[start] and thresholds[start] < min_threshold:
                    min_threshold = thresholds[start]
                start += 1
            while active[pos] and surplus >= min_threshold:
                if not removable or removable[-1] < max(start, pos - self.least):
                    return []
                removed.append(latest := removable.pop())
                active[latest], surplus = False, surplus - 1
                thresholds[latest + 1 :] = [
                    threshold - 1 for threshold in thresholds[latest + 1 :]
                ]
        return removed

    def similar(
        self,
        query: np.ndarray,
        source: np.ndarray,
        targets: np.ndarray,
        remaining: np.ndarray,
    ) -> Iterator[list[tuple[int, int, int, float]]]:
        """Yield a list of similar spans (see :func:`find_similar_spans`) per alignment of the texts.

        More alignments are tried as long as one could cover a ``remaining`` target shingle.
        """
        pair, shifts = TextPair(query, source), [0]
        if (source_counts := pair.counts[pair.ours]).max() > 1:
            remaining = remaining[
                pair.coverable(self.least, self.similarity)[remaining]
            ]
            shifts = (
                self._shifts(query, source, source_counts, targets)
                if len(remaining)
                else []
            )
        for shift in shifts:
            spans = list(
                find_aligned_spans(pair, shift, self.least, self.similarity, targets)
            )
            yield spans
            for start, end, *_ in spans:
                targets, remaining = (
                    pos[(pos < start) | (pos >= end)] for pos in (targets, remaining)
                )
            if not len(remaining):
                return

    def _shifts(
        self,
        query: np.ndarray,
        source: np.ndarray,
        source_counts: np.ndarray,
        targets: np.ndarray,
    ) -> list[int]:
        """Return shifts that align the edges of shared query runs near targets with the source.

        Apart from the most common one, a shift only matters if it selects among the occurrences of
        a shingle repeated in the source. Occurrences with the same context are deduplicated.
        """
        shared_runs = run_bounds(source_counts > 0)
        source_runs = run_bounds(source)
        sums = prefix_hash_sums(source.view(np.uint64))
        shift_counts = Counter([0])
        ambiguous = set()
        for edges, source_edges in (
            (shared_runs[:-1], source_runs[:-1]),
            (shared_runs[1:] - 1, source_runs[1:] - 1),
        ):
            near_target = targets.searchsorted(
                edges - self.least
            ) < targets.searchsorted(edges + self.least)
            left, right = (
                sums.take(source_edges + n * self.least, mode="clip") for n in (-2, 2)
            )
            context_hashes = mix64(sums[source_edges] - left) ^ (
                right - sums[source_edges]
            )
            source_edges = source_edges[np.unique(context_hashes, return_index=True)[1]]
            source_edges = source_edges[source[source_edges].argsort(kind="stable")]
            edges, source_keys = (
                edges[(source_counts[edges] > 0) & near_target],
                source[source_edges],
            )
            low, high = (
                source_keys.searchsorted(query[edges], side)
                for side in ("left", "right")
            )
            for batch in slice_by_budget(counts := high - low, _CELLS):
                query_pos = edges[batch].repeat(counts[batch])
                shifts = (
                    source_edges[concat_ranges(low[batch], counts[batch])] - query_pos
                )
                shift_counts.update(shifts.tolist())
                ambiguous.update(shifts[source_counts[query_pos] > 1].tolist())
        top_shift, *rest = (shift for shift, _ in shift_counts.most_common())
        return [top_shift, *(shift for shift in rest if shift in ambiguous)]


def _has_qualifying_end(
    matched: np.ndarray,
    start_surplus: np.ndarray,
    end_surplus: np.ndarray,
    min_ends: np.ndarray,
) -> np.ndarray:
    """Return whether each matched start has a matched end, from ``min_ends`` on, with enough surplus."""
    suffix_max = np.full((*matched.shape[:-1], matched.shape[-1] + 1), -np.inf)
    suffix_max[..., -2::-1] = np.maximum.accumulate(
        np.where(matched, end_surplus, -np.inf)[..., ::-1], axis=-1
    )
    return matched & (
        suffix_max.take(min_ends, axis=-1) >= start_surplus - ROUNDING_TOLERANCE
    )


class _ShingleEncoder:
    """Dictionary-encodes a block's shingles as IDs from 0. Unknown shingles map to ``count``."""

    def __init__(self, shingles: np.ndarray):
        hashes = shingles.view(np.uint64) * _HASH_MULTIPLIER
        order = hashes.argsort()
        self.numbers = np.empty(len(shingles), np.int32)
        bounds = run_bounds(hashes := hashes[order])
        self.count = len(bounds) - 1
        self.numbers[order] = np.arange(self.count, dtype=np.int32).repeat(
            np.diff(bounds)
        )

        # The high bits give an approximate position, so most lookups avoid a binary search.
        self._sorted = np.append(hashes[bounds[:-1]], ~np.uint64(0))
        bits = len(bounds).bit_length()
        self._shift = np.uint64(64 - bits)
        buckets = (self._sorted >> self._shift).view(np.int64)
        self._near = sizes_to_offsets(np.bincount(buckets)).astype(np.int32)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the ID of each shingle."""
        hashes = shingles.view(np.uint64) * _HASH_MULTIPLIER
        ids = self._near.take((hashes >> self._shift).view(np.int64)).astype(np.int64)
        for _ in range(2):
            ids += self._sorted.take(ids) < hashes
        (unresolved,) = (self._sorted.take(ids) < hashes).nonzero()
        ids[unresolved] = self._sorted.searchsorted(hashes[unresolved])
        ids[self._sorted.take(ids) != hashes] = self.count
        return ids


class _ShinglePositions(NamedTuple):
    """The positions (``places``) of query shingles within a set of concatenated rows.

    For each row and distinct shingle, ``first`` and ``last`` index into ``places``. ``last`` is -1
    if the row does not contain the shingle.
    """

    places: np.ndarray
    first: np.ndarray
    last: np.ndarray


class ShingleIndex:
    """An inverted index over spans of shingles, concatenated in document order."""

    def __init__(
        self, rule: PassageThreshold, shingles: np.ndarray, offsets: np.ndarray
    ):
        self.rule = rule
        self.shingles = shingles
        self.offsets = offsets
        self._sizes = np.diff(offsets)
        self._kinds = _ShingleEncoder(shingles)
        ids, self._rows, self._counts = self._postings()
        # Unknown shingles share one extra ID, which has an empty posting list.
        self._firsts = sizes_to_offsets(
            np.bincount(ids, minlength=self._kinds.count + 1)
        )
        self._slots = np.full(self._kinds.count + 1, -1, np.int32)

    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the postings as ``(shingle_id, row, count)`` arrays, sorted by ID and row."""
        keys = self._kinds.numbers.astype(np.int64) << 32
        keys |= np.arange(len(self._sizes), dtype=np.int32).repeat(self._sizes)
        keys.sort()
        bounds = run_bounds(keys).astype(np.int32)
        keys = keys[bounds[:-1]]
        return (keys >> 32).astype(np.int32), keys.astype(np.int32), np.diff(bounds)

    def _different(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct IDs of the shingles, and each shingle's index into those IDs."""
        ids = self._kinds.of(shingles)
        pos = np.arange(len(shingles), dtype=np.int32)
        self._slots[ids] = pos
        canonical_pos = self._slots.take(ids)
        self._slots[ids] = -1
        return (
            ids[canonical_pos == pos],
            (canonical_pos == pos).cumsum().take(canonical_pos) - 1,
        )

    def passages(
        self,
        query: np.ndarray,
        uncovered: np.ndarray,
        anchors: np.ndarray,
        earlier: int,
    ) -> Iterator[tuple[np.ndarray, int, int, int, int, float]]:
        """Yield ``(words, start, length, row, source_start, score)`` from rows before ``earlier``.

        Rows that contain an anchor are tried in order until no uncovered words remain.
        ``words`` holds the positions of the words that the passage newly covers.
        """
        rule, uncovered, targets = (
            self.rule,
            uncovered.copy(),
            self.rule.wanted(uncovered),
        )
        distinct_ids, codes = self._different(query)
        rows = self._candidates(
            distinct_ids, codes, self._kinds.of(anchors), targets, earlier
        )
        # The first few rows often cover every word, so they get their own smaller batch.
        cells = self._sizes[rows] + len(query)
        cells[:1] += _CELLS - _FIRST_CELLS
        for batch in slice_by_budget(cells, _CELLS):
            positions = self._partners(distinct_ids, rows[batch])
            candidates = self._hopeful(
                positions, np.arange(len(rows[batch])), codes, uncovered
            )
            while len(candidates):
                current = candidates[0]
                row = rows[batch][candidates[0]]
                source = self.shingles[self.offsets[row] : self.offsets[row + 1]]
                for spans in rule.similar(
                    query, source, targets, rule.wanted(uncovered)
                ):
                    prev_uncovered = np.count_nonzero(uncovered)
                    for start, end, source_start, score in spans:
                        length = end - start + rule.width - 1
                        if len(
                            words := start
                            + np.flatnonzero(uncovered[start : start + length])
                        ):
                            uncovered[words] = False
                            yield words, start, length, row, source_start, score
                    if not uncovered.any():
                        return
                    if np.count_nonzero(uncovered) < prev_uncovered:
                        candidates = self._hopeful(
                            positions, candidates, codes, uncovered
                        )
                        if current not in candidates:
                            break
                candidates = candidates[candidates > current]

    def _candidates(
        self,
        distinct_ids: np.ndarray,
        codes: np.ndarray,
        anchors: np.ndarray,
        targets: np.ndarray,
        earlier: int,
    ) -> np.ndarray:
        """Return rows with an anchor, pruning some whose shared shingles cannot form a passage.

        Pruning reads only the index, and rows that share the same query shingles are evaluated
        once. It is skipped when the posting lists are so long that scanning the rows is cheaper.
        """
        low = self._firsts[anchors]
        high = self._firsts[anchors + 1]
        (rows,) = (
            np.bincount(self._rows[concat_ranges(low, high - low)])[:earlier] > 0
        ).nonzero()
        cells = self._sizes[rows].sum() + len(rows) * len(codes)
        if cells <= _FIRST_CELLS:
            return rows
        low = self._firsts[distinct_ids]
        high = self._firsts[distinct_ids + 1]
        if cells <= _CELLS_PER_POSTING * (high - low).sum():
            return rows

        postings = concat_ranges(low, high - low)
        code = np.repeat(np.arange(len(distinct_ids)), high - low)
        rule, row = self.rule, self._rows[postings]
        overlap = np.bincount(
            row, np.minimum(self._counts[postings], np.bincount(codes)[code])
        )
        rows = rows[overlap[rows] + ROUNDING_TOLERANCE >= rule.similarity * rule.least]
        if not len(rows):
            return rows

        signatures = np.zeros(len(overlap), np.uint64)
        np.add.at(signatures, row, mix64((distinct_ids + 1).view(np.uint64))[code])
        _, unique_idx, inverse = np.unique(
            signatures[rows], return_index=True, return_inverse=True
        )
        group = np.full(len(overlap), -1)
        group[rows[unique_idx]] = np.arange(len(unique_idx))
        group = group[row]
        min_ends = rule.nearest_ends(len(codes), targets)
        feasible = []
        batch_size = _CELLS // len(codes) + 1
        for start in range(0, len(unique_idx), batch_size):
            matched = np.zeros(
                (min(batch_size, len(unique_idx) - start), len(distinct_ids)),
                dtype=bool,
            )
            in_batch = (start <= group) & (group < start + batch_size)
            matched[group[in_batch] - start, code[in_batch]] = True
            feasible.append(
                rule.starts(matched.take(codes, axis=1), min_ends).any(axis=1)
            )
        return rows[np.concatenate(feasible)[inverse]]

    def _partners(
        self, distinct_ids: np.ndarray, rows: np.ndarray
    ) -> _ShinglePositions:
        """Locate the query's distinct shingle IDs in the given rows."""
        sizes = self._sizes[rows]
        self._slots[distinct_ids] = np.arange(len(distinct_ids))
        code = self._slots.take(
            self._kinds.numbers.take(concat_ranges(self.offsets[rows], sizes))
        )
        self._slots[distinct_ids] = -1
        (match_pos,) = (code >= 0).nonzero()
        cell = ((len(distinct_ids) * np.arange(len(rows))).repeat(sizes) + code).take(
            match_pos
        )

        def reduce_by_cell(ufunc: np.ufunc, fill_value: int) -> np.ndarray:
            cells = np.full(len(rows) * len(distinct_ids), fill_value)
            ufunc.at(cells, cell, np.arange(len(cell)))
            return cells.reshape(len(rows), -1)

        return _ShinglePositions(
            match_pos,
            reduce_by_cell(np.minimum, len(cell) - 1),
            reduce_by_cell(np.maximum, -1),
        )

    def _hopeful(
        self,
        positions: _ShinglePositions,
        rows: np.ndarray,
        codes: np.ndarray,
        uncovered: np.ndarray,
    ) -> np.ndarray:
        """Return the rows that can still yield a passage, given unmatched shingles on both sides.

        Three bounds are applied in turn. Between the matches of a passage's endpoints, a row is
        penalized for the shingles missing from the query, then for none, then for all in excess of
        the query's matches. Only the first bound is tight when query shingles repeat.
        """
        rule, match_pos = self.rule, positions.places
        min_ends = rule.nearest_ends(len(codes), rule.wanted(uncovered))
        length_penalty = rule.similarity * np.arange(len(codes))
        unmatched_counts = match_pos - np.arange(len(match_pos))
        first = positions.first[rows]
        last = positions.last[rows]
        matched = (last >= 0).take(codes, axis=1)
        match_counts = matched.cumsum(axis=1)
        for penalty, gain in (
            (unmatched_counts, 1),
            (0 * match_pos, 1),
            (match_pos, 1 + rule.similarity),
        ):
            surplus = gain * match_counts - length_penalty
            start_surplus = surplus - (1 + rule.similarity * (penalty - 1))[last].take(
                codes, axis=1
            )
            end_surplus = surplus - (rule.similarity * penalty)[first].take(
                codes, axis=1
            )
            feasible = _has_qualifying_end(
                matched, start_surplus, end_surplus, min_ends
            ).any(axis=1)
            if not feasible.any():
                return rows[:0]
            if not feasible.all():
                rows = rows[feasible]
                first = first[feasible]
                last = last[feasible]
                matched = matched[feasible]
                match_counts = match_counts[feasible]
        return rows
