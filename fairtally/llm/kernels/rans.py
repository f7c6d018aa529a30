"""Static, interleaved range ANS (Duda, 2013; Giesen, 2014) with 64-bit states.

Token ``i`` of a block belongs to lane ``i mod lanes``. All lanes advance in lockstep and share one
stream of 32-bit words, which lets NumPy vectorize coding across a whole row of tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from fairtally.llm.kernels.arrays import sizes_to_offsets

# Frequencies sum to 2 ** SCALE_BITS.
SCALE_BITS = 20

_SCALE = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)
_SLOT_MASK = np.uint64((1 << SCALE_BITS) - 1)
_LOWEST_STATE = np.uint64(1 << 31)


class Checkpoint(NamedTuple):
    """The state needed to start decoding mid-block and to verify the segment that follows."""

    word: int
    states: bytes
    n_tokens: int
    crc32: int


def scale_frequencies(counts: Sequence[int]) -> list[int]:
    """Scale positive counts to frequencies of at least 1 that sum to ``2 ** SCALE_BITS``."""
    free_slots = (1 << SCALE_BITS) - len(counts)
    total = sum(counts)
    if free_slots < 0:
        raise ValueError(f"at most {1 << SCALE_BITS} different ids can be coded")
    edges = [
        int(cumulative) * free_slots // max(total, 1)
        for cumulative in sizes_to_offsets(counts)
    ]
    return (1 + np.diff(edges)).tolist()


class RansCoder:
    """Encodes and decodes blocks of token IDs using a static frequency table sorted by ID."""

    def __init__(self, ids: Sequence[int], frequencies: Sequence[int]):
        self._ids = np.array(ids, dtype="<u4")
        self._frequency = np.zeros(int(self._ids.max(initial=0)) + 1, dtype=np.uint64)
        self._frequency[self._ids] = frequencies
        self._below = sizes_to_offsets(self._frequency)[:-1].astype(np.uint64)

    @cached_property
    def _id_at_slot(self) -> np.ndarray:
        downcast_ids = self._ids.astype(np.min_scalar_type(len(self._frequency)))
        return np.repeat(downcast_ids, self._frequency[self._ids].astype(np.int64))

    def encode(
        self, ids: np.ndarray, lanes: int, segment_rows: int
    ) -> tuple[bytes, list[Checkpoint]]:
        """Return the encoded block and one checkpoint per ``segment_rows`` rows of ``lanes`` IDs."""
        states = np.full(lanes, _LOWEST_STATE)
        emitted, checkpoints, n_words = [], [], 0
        for start in reversed(range(0, len(ids), lanes)):
            row = ids[start : start + lanes].astype(np.intp)
            state = states[: len(row)]
            frequency = self._frequency[row]
            renorm_lanes = np.flatnonzero(
                state >> np.uint64(63 - SCALE_BITS) >= frequency
            )
            emitted.append(state[renorm_lanes])
            state[renorm_lanes] = emitted[-1] >> _WORD
            n_words += len(renorm_lanes)
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << _SCALE) + remainder + self._below[row]
            if start % (lanes * segment_rows) == 0:
                segment = ids[start : start + lanes * segment_rows].astype("<u4")
                state_bytes = states.astype("<u8").tobytes()
                checkpoints.append(
                    (n_words, state_bytes, len(segment), zlib.crc32(segment))
                )
        payload = np.concatenate(emitted[::-1]).astype("<u4").tobytes()
        return payload, [
            Checkpoint(n_words - n_after, *rest)
            for n_after, *rest in reversed(checkpoints)
        ]

    def decode(self, payload: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the IDs from one checkpoint to the next, raising if the checksum does not match."""
        words = np.frombuffer(payload, "<u4")
        offset = checkpoint.word
        states = np.frombuffer(checkpoint.states, "<u8").astype(np.uint64)
        ids = np.empty(checkpoint.n_tokens, dtype="<u4")
        for start in range(0, len(ids), len(states)):
            state = states[: len(ids) - start]
            slot = state & _SLOT_MASK
            row = self._id_at_slot[slot.view(np.int64)].astype(np.intp)
            ids[start : start + len(row)] = row
            state[:] = (
                self._frequency[row] * (state >> _SCALE) + slot - self._below[row]
            )
            renorm_lanes = np.flatnonzero(state < _LOWEST_STATE)
            if offset + len(renorm_lanes) > len(words):
                raise ValueError("a token block is corrupt: its words end too early")
            state[renorm_lanes] = (state[renorm_lanes] << _WORD) | words[
                offset : offset + len(renorm_lanes)
            ]
            offset += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint.crc32:
            raise ValueError("a token block is corrupt: its ids fail their checksum")
        return ids
