"""Deficit round-robin scheduling (Shreedhar and Varghese, 1996), resumable at any window."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fairtally.llm.kernels.arrays import sizes_to_offsets, concat_ranges


class QueueState(NamedTuple):
    """The token count, weight and initial deficit (in ``[0, 1)``) of each queue."""

    size: np.ndarray
    weight: np.ndarray
    deficit: np.ndarray

    def take(self, rows: np.ndarray) -> QueueState:
        """Return the queues at the given indices."""
        return QueueState(*(values[rows] for values in self))


class DeficitRoundRobin:
    """Schedules the tokens of any number of weighted queues into windows.

    In each window, every non-empty queue is credited a quantum: its weighted share of the window.
    The queues then take turns sending as many whole tokens as their credit covers, and carry the
    remainder forward as their deficit. Credit is a known function of the window number, so a
    partition starts with exactly the deficits left by preceding partitions, without waiting for
    them or reading the other queues. No queue ever falls a whole token behind.

    The schedule only needs totals for each class of queues that are exhausted at the same time.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window_tokens: int
    ):
        sizes = np.array(sizes, dtype=np.int64)
        weights = np.array(weights, dtype=np.float64)
        self.total = int(sizes.sum())
        self.window_tokens = window_tokens
        self.windows = -(-self.total // window_tokens)

        # A phase ends whenever a class is exhausted. A level is the credit per unit of weight.
        drain_order = np.argsort(sizes / weights, kind="stable")
        self._levels = np.r_[0, (sizes / weights)[drain_order]]
        self._spent = sizes_to_offsets(sizes[drain_order])[:-1]
        self._active = np.cumsum(weights[drain_order][::-1])[::-1]
        self._phase_ends = np.maximum.accumulate(
            self._spent + self._levels[1:] * self._active
        )[:-1]

    def sent(self, windows: np.ndarray, queues: QueueState) -> np.ndarray:
        """Return how many tokens each queue has sent after the given number of windows."""
        total_credit = windows * self.window_tokens
        phase = np.searchsorted(self._phase_ends, total_credit)
        level = (total_credit - self._spent[phase]) / self._active[phase]
        credit = (
            level.clip(self._levels[phase], self._levels[phase + 1]) * queues.weight
        )
        sent_tokens = np.minimum(credit + queues.deficit, queues.size).astype(np.int64)
        return np.where(total_credit >= self.total, queues.size, sent_tokens)

    def drift(self, n_queues: int) -> int:
        """Return a bound, in windows, on how far the queues can jointly lead or lag their credit.

        Each queue is off by less than one token. With independent, uniform initial deficits, the
        probability that the sum exceeds ``6 * sqrt(n_queues)`` is below 1e-30 (Hoeffding, 1963).
        """
        return math.ceil(
            (min(n_queues, 6 * math.sqrt(n_queues)) + 1) / self.window_tokens
        )

    def turns(
        self,
        queues: QueueState,
        start: np.ndarray,
        end: np.ndarray,
        stride: int = 1,
        margin: int = 0,
    ) -> tuple[np.ndarray, ...]:
        """Split each queue's token range by when it is sent, returning ``(row, span, start, end)``.

        Span ``s`` covers ``stride`` windows from ``s * stride``, plus ``margin`` on each side.
        """
        low, high = self._spans(queues, start, end - 1, stride, margin)
        # Sparse queues, which send in few of their spans, are processed token by token.
        sparse = end - start <= high - low
        row = np.repeat(np.arange(len(start)), np.where(sparse, end - start, 1))
        low = low[row]
        high = high[row]
        tokens = concat_ranges(start[sparse], (end - start)[sparse])
        per_token = sparse[row]
        spans = self._spans(queues.take(row[per_token]), tokens, tokens, stride, margin)
        low[per_token], high[per_token] = spans
        low[1:] = np.where(
            row[1:] == row[:-1], np.maximum(low[1:], high[:-1] + 1), low[1:]
        )

        row, span = np.repeat(row, high - low + 1), concat_ranges(low, high - low + 1)
        row_queues = queues.take(row)
        start = np.maximum(start[row], self.sent(span * stride - margin, row_queues))
        end = np.minimum(end[row], self.sent((span + 1) * stride + margin, row_queues))
        return tuple(values[start < end] for values in (row, span, start, end))

    def _spans(
        self,
        queues: QueueState,
        first: np.ndarray,
        last: np.ndarray,
        stride: int,
        margin: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        earliest = self._window_of(first, queues)
        latest = earliest if last is first else self._window_of(last, queues)
        bounds = np.maximum(earliest - margin, 0), np.minimum(
            latest + margin, self.windows - 1
        )
        return bounds[0] // stride, bounds[1] // stride

    def _window_of(self, tokens: np.ndarray, queues: QueueState) -> np.ndarray:
        window = np.zeros_like(tokens)
        for bit in reversed(range(self.windows.bit_length())):
            window += (self.sent(window + (1 << bit), queues) <= tokens) * (1 << bit)
        return window
