"""Vectorized 64-bit XXH3 hashing of short strings, much faster than one call per string.

The constants and the three code paths (up to 3, 8 and 16 bytes) follow the XXH3 specification.
"""

from __future__ import annotations

import numpy as np
import xxhash

_SECRET = np.frombuffer(
    bytes.fromhex(
        "b8fe6c3923a44bbe 7c01812cf721ad1c ded46de9839097db 7240a4a4b7b3671f"
        "cb79e64eccc0e578 825ad07dccff7221 b8084674f743248e"
    ),
    "<u8",
)
_LOW_32_MASK = np.uint64(2**32 - 1)


def xxh3_hashes(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of ``content``, matching ``xxhash.xxh3_64``. Ranges must be non-empty."""
    sizes = ends - starts
    hashes = np.empty(len(starts), np.uint64)
    for min_len, max_len, hash_fn in (
        (1, 3, _hash_len_1_to_3),
        (4, 8, _hash_len_4_to_8),
        (9, 16, _hash_len_9_to_16),
    ):
        if len(idx := np.flatnonzero((min_len <= sizes) & (sizes <= max_len))):
            hashes[idx] = hash_fn(content, starts.take(idx), sizes.take(idx))
    idx = np.flatnonzero(sizes > 16)
    long_inputs = (
        content[start:end]
        for start, end in zip(starts[idx].tolist(), ends[idx].tolist())
    )
    hashes[idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_inputs), np.uint64, len(idx)
    )
    return hashes


def _read_little_endian(content: bytes, width: int, offsets: np.ndarray) -> np.ndarray:
    """Read a little-endian unsigned integer of ``width`` bytes at each offset."""
    values = np.ndarray(len(content) - width + 1, f"<u{width}", content, strides=(1,))
    return values[offsets].astype(np.uint64, copy=False)


def _hash_len_1_to_3(
    content: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read_little_endian(content, 1, starts + offset)
        for offset in (0, sizes >> 1, sizes - 1)
    )
    hashes = middle << 24 | first << 16 | sizes.view(np.uint64) << 8 | last
    hashes ^= _SECRET[0] & _LOW_32_MASK ^ _SECRET[0] >> np.uint64(32)
    hashes *= 0xC2B2AE3D27D4EB4F
    hashes ^= hashes >> 29
    hashes *= 0x165667B19E3779F9
    return hashes ^ hashes >> 32


def _hash_len_4_to_8(
    content: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    hashes = _read_little_endian(content, 4, starts) << 32 | _read_little_endian(
        content, 4, starts + sizes - 4
    )
    hashes ^= _SECRET[1] ^ _SECRET[2]
    hashes ^= (hashes << 49 | hashes >> 15) ^ (hashes << 24 | hashes >> 40)
    hashes *= 0x9FB21C651E98DF25
    hashes ^= (hashes >> 35) + sizes.view(np.uint64)
    hashes *= 0x9FB21C651E98DF25
    return hashes ^ hashes >> 28


def _hash_len_9_to_16(
    content: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = _read_little_endian(content, 8, starts) ^ (_SECRET[3] ^ _SECRET[4])
    tail = _read_little_endian(content, 8, starts + sizes - 8) ^ (
        _SECRET[5] ^ _SECRET[6]
    )
    hashes = (head * tail ^ _multiply_high(head, tail)) + head.byteswap() + tail
    hashes += sizes.view(np.uint64)
    hashes ^= hashes >> 37
    hashes *= 0x165667919E3779F9
    return hashes ^ hashes >> 32


def _multiply_high(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    (left_high, left_low), (right_high, right_low) = (
        (x >> 32, x & _LOW_32_MASK) for x in (left, right)
    )
    cross = left_high * right_low + (left_low * right_low >> 32)
    return (
        left_high * right_high
        + (cross >> 32)
        + (left_low * right_high + (cross & _LOW_32_MASK) >> 32)
    )
