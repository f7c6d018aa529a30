"""Bit-sliced Hamming-distance search, comparing 64 fingerprints per machine word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fairtally.llm.kernels.arrays import concat_ranges, slice_by_budget

_ALL_ONES = np.uint64(2**64 - 1)
_LOW_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(65)], dtype=np.uint64)

# (Fingerprint, block) comparisons per vectorized batch, and bit planes between pruning passes.
_COMPARISONS, _PLANES_PER_CULL = 1 << 14, 8


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``i`` of ``[p, b]`` is bit ``p`` of fingerprint ``64 b + i``."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``(i, j)`` within the radius, for ``starts[i] <= j < ends[i]``."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(starts < ends, (ends + 63) // 64 - starts // 64, 0)
    for batch in slice_by_budget(block_counts, _COMPARISONS):
        probe = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        block = concat_ranges(starts[batch] // 64, block_counts[batch])
        low, high = (
            np.clip(bound[probe] - 64 * block, 0, 64) for bound in (starts, ends)
        )
        lanes = _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]
        matched, lanes = _lanes_within_radius(
            planes, fingerprints[probe], block, lanes, radius
        )
        match_idx, lane = np.nonzero(unpack_bits(lanes))
        yield probe[matched][match_idx], 64 * block[matched][match_idx] + lane


def _lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    block: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons with a lane within the probe's radius.

    Each lane counts differing bits in a vertical counter, preset to overflow once the count
    exceeds the radius. A carry-save adder adds two planes at a time. An overflow clears the lane,
    and a block is pruned once all of its lanes are cleared.
    """
    width = max(1, radius.bit_length())
    preset = (1 << width) - 1 - radius
    counter = [
        np.full(len(block), _ALL_ONES * np.uint64(preset >> bit & 1))
        for bit in range(width)
    ]
    indices = np.arange(len(block))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][block] ^ (_ALL_ONES * ((probes >> np.uint64(p)) & np.uint64(1)))
            for p in (plane, plane + 1)
        )
        parity = diff_a ^ diff_b
        counter[0], carry = counter[0] ^ parity, (diff_a & diff_b) | (
            counter[0] & parity
        )
        for bit in range(1, width):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_PER_CULL == 0:
            active = np.flatnonzero(lanes)
            indices, probes, block, lanes = (
                indices[active],
                probes[active],
                block[active],
                lanes[active],
            )
            counter = [digit[active] for digit in counter]
            if not active.size:
                break
    return indices, lanes
