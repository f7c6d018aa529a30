"""Gapped passages, used to match texts that differ by a single word.

Substituting or inserting a word affects as many shingles as there are words in a shingle, and
deleting a word affects one fewer. With those excluded, both texts have the same shingles and
therefore the same sum of shingle hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fairtally.llm.kernels.arrays import sizes_to_offsets, concat_ranges, mix64


class Gaps(NamedTuple):
    """Gaps between shingles ``fork`` and ``resume``, in passages starting at ``low`` to ``high``.

    All positions index into the concatenated spans.
    """

    fork: np.ndarray
    resume: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, selector: np.ndarray | slice) -> Gaps:
        """Return the gaps selected by a boolean mask, index array or slice."""
        return Gaps(*(values[selector] for values in self))

    def any_start(self, mask: np.ndarray) -> np.ndarray:
        """Return, for each gap, whether any of its passages starts at a shingle set in ``mask``."""
        prefix_counts = sizes_to_offsets(mask)
        return prefix_counts[self.high + 1] > prefix_counts[self.low]

    def one_by_one(self) -> Gaps:
        """Explode each gap into one entry per passage."""
        counts = self.high - self.low + 1
        starts = concat_ranges(self.low, counts)
        return Gaps(
            np.repeat(self.fork, counts), np.repeat(self.resume, counts), starts, starts
        )


@dataclass(frozen=True)
class GappedPassageShape:
    """Passages of ``matched`` shingles of ``width`` words, with at least one on each side of a gap."""

    width: int
    matched: int

    @property
    def words(self) -> int:
        """The maximum passage length in words."""
        return self.matched + 2 * self.width - 1

    def touching(self, word_mask: np.ndarray) -> np.ndarray:
        """Return whether each shingle can share a passage with a word set in ``word_mask``."""
        prefix_counts = sizes_to_offsets(word_mask)
        pos = np.arange(len(word_mask) - self.width + 1)
        bounds = pos + self.width - self.words, pos + self.words
        return np.less(*(prefix_counts.take(bound, mode="clip") for bound in bounds))

    def gaps(self, shared: np.ndarray, offsets: np.ndarray) -> Gaps:
        """Return the gaps of all passages that fit in one span and use only ``shared`` shingles."""
        pos = np.arange(len(shared))
        sizes = np.diff(offsets)
        bounds = np.repeat(offsets[:-1], sizes), np.repeat(offsets[1:], sizes)
        run_start = np.maximum.accumulate(np.where(shared, bounds[0], pos + 1))
        run_end = np.minimum.accumulate(np.where(shared, bounds[1], pos)[::-1])[::-1]

        fork = np.repeat(pos[shared], 2)
        resume = fork + self.width + np.arange(len(fork)) % 2
        in_bounds = resume < bounds[1][fork]
        fork, resume = fork[in_bounds], resume[in_bounds]
        low = np.maximum(run_start[fork], fork + 2 - self.matched)
        high = np.minimum(fork, fork + 1 - self.matched + run_end[resume] - resume)
        return Gaps(fork, resume, low, high).only(low <= high)

    def ends(self, gaps: Gaps) -> np.ndarray:
        """Return the exclusive end position of each gap's last passage."""
        return gaps.high + self.matched + gaps.resume - gaps.fork - 1

    def keys(self, prefix_sums: np.ndarray, gaps: Gaps) -> np.ndarray:
        """Return the hash of each gap's last passage, given the :func:`prefix_hash_sums`."""
        return (
            prefix_sums[self.ends(gaps)]
            - prefix_sums[gaps.high]
            - hash_gap_contents(prefix_sums, gaps)
        )


def prefix_hash_sums(shingles: np.ndarray) -> np.ndarray:
    """Return prefix sums whose differences are order-independent hashes of shingle ranges."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(shingles))])


def hash_gap_contents(prefix_sums: np.ndarray, gaps: Gaps) -> np.ndarray:
    """Return the hash of the shingles within each gap."""
    return prefix_sums[gaps.resume] - prefix_sums[gaps.fork + 1]
