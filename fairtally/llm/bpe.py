"""Byte-level BPE encoding and decoding, using a hierarchical-bitmap priority queue for merges."""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from tokenizers import Regex
from tokenizers.normalizers import Replace

from fairtally.llm.kernels.arrays import to_binary_array, flatten, text_slices
from fairtally.llm.plans.ids import unique_column_name, text_or_empty
from fairtally.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    MEMO_WORD_BYTES,
    encode_by_word,
    read_vocabulary,
)

# Pre-tokenization regex for the public byte-level rank files, and its character classes.
_PRE_TOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Unicode has no letters, digits or whitespace beyond its first four planes.
_CODE_POINT_RANGES = range(0xD800), range(0xE000, 0x40000)


def encode_texts(
    docs: DataFrame, ranks_file: str, round_trip: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` packed as little-endian unsigned 32-bit integers.

    Each line of ``ranks_file`` holds a base64 token and its rank, which is also its id. There are
    no special tokens. With ``round_trip``, the same task also decodes the ids back to bytes in a
    ``decoded`` column. Rows are encoded independently, without a shuffle and regardless of their
    other columns. Null or empty text produces no ids.
    """
    ranks_broadcast = _broadcast_ranks(docs, ranks_file)
    pattern = pre_token_pattern()
    output_cols = ["ids", "decoded"] if round_trip else ["ids"]

    @arrow_udf(", ".join(f"{name} binary" for name in output_cols))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks, tokens, memo = ranks_broadcast.value
        merger = RankQueueMerger(ranks, memo, pattern)
        for texts in batches:
            for row_slice in text_slices(texts):
                ids = encode_by_word(
                    texts[row_slice], memo, merger.encode, TOKEN_ID_DTYPE
                )
                fields = [
                    to_binary_array(*ids),
                    *([_ids_to_bytes(tokens, *ids)] if round_trip else []),
                ]
                yield pa.StructArray.from_arrays(fields, output_cols)

    struct_col = unique_column_name(docs, "_encoded")
    encoded = docs.withColumn(struct_col, encode(text_or_empty()))
    return encoded.withColumns(
        {name: col(struct_col)[name] for name in output_cols}
    ).drop(struct_col)


def decode_ids(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null is treated as empty; unknown ids raise.

    The result is binary because a token sequence may start or end inside a multi-byte character.
    """
    ranks_broadcast = _broadcast_ranks(df, ranks_file)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, tokens, _ = ranks_broadcast.value
        for ids in batches:
            yield from (
                _ids_to_bytes(tokens, *flatten(ids[row_slice], TOKEN_ID_DTYPE))
                for row_slice in text_slices(ids)
            )

    return df.withColumn("decoded", decode(coalesce("ids", lit(b""))))


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a rank file and validate that it has a token for each of the 256 byte values."""
    lines = (
        line.split()
        for line in read_vocabulary(ranks_file).splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} lacks a token for some byte")
    return ranks


@cache
def pre_token_pattern() -> re.Pattern:
    """Compile the pre-tokenization regex, expanding its character classes into explicit ranges.

    What counts as a letter depends on the Unicode version. The ranges are read from the
    ``tokenizers`` library, which agrees with tiktoken where Python's own tables do not.
    """
    characters = "".join(chr(code) for codes in _CODE_POINT_RANGES for code in codes)

    def expand_class(char_class: str) -> str:
        runs = (
            Replace(Regex(f"[^{char_class}]+"), "-")
            .normalize_str(characters)
            .split("-")
        )
        return "".join(f"{run[0]}-{run[-1]}" for run in runs if run)

    return re.compile(
        _PRE_TOKEN_PATTERN.format(
            **{name: expand_class(regex) for name, regex in _CHAR_CLASSES.items()}
        )
    )


def _broadcast_ranks(df: DataFrame, ranks_file: str) -> Broadcast:
    """Broadcast the ranks, the tokens indexed by id, and an empty cache that each worker fills."""
    ranks = read_ranks(ranks_file)
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
    )
    return df.sparkSession.sparkContext.broadcast((ranks, tokens, {}))


def _ids_to_bytes(tokens: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    if (
        ids.max(initial=0) >= len(tokens)
        or (token_bytes := tokens.take(ids)).null_count
    ):
        raise ValueError("an id is not in the vocabulary")
    content, token_offsets = flatten(token_bytes)
    return to_binary_array(content, token_offsets[offsets])


class RankQueueMerger:
    """Applies BPE merges to pre-tokens, lowest rank first, breaking ties by leftmost position.

    The symbols of a pre-token form a linked list over its byte positions. Each rank has a bucket
    of candidate merge positions. A leaf bitmap marks the non-empty buckets, and a summary bitmap
    has one bit per 256-bit leaf, so two find-first-set operations give the next rank regardless
    of pre-token length. Deletion is lazy: entries invalidated by a neighbouring merge stay in
    their bucket and are skipped when popped.
    """

    def __init__(
        self, ranks: dict[bytes, int], memo: dict[bytes, bytes], pattern: re.Pattern
    ):
        self._ranks = ranks
        self._memo = memo
        self._split = pattern.findall
        self._leaves = [0] * (max(ranks.values()) // 256 + 1)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each text."""
        return [
            b"".join(map(self._packed, self._split(t.decode(errors="replace"))))
            for t in texts
        ]

    def _packed(self, pre_token: str) -> bytes:
        piece = pre_token.encode()
        packed = self._memo.get(piece)
        if packed is None:
            ids = [self._ranks[piece]] if piece in self._ranks else self.merge(piece)
            packed = struct.pack(f"<{len(ids)}I", *ids)
            if len(piece) <= MEMO_WORD_BYTES:
                self._memo[piece] = packed
        return packed

    def merge(self, piece: bytes) -> list[int]:
        """Return the ids of one pre-token. Queue operations are inlined to avoid call overhead."""
        get_rank = self._ranks.get
        leaves = self._leaves
        size = len(piece)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        pair_ranks: list[int | None] = [None] * size
        buckets: dict[int, list[int]] = {}
        summary, dirty_positions = 0, range(size - 1)
        while True:
            for pos in dirty_positions:
                end = next_pos[next_pos[pos]]
                pair_ranks[pos] = rank = (
                    get_rank(piece[pos:end]) if end <= size else None
                )
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], pos)
                else:
                    buckets[rank] = [pos]
                    leaves[rank >> 8] |= 1 << (rank & 255)
                    summary |= 1 << (rank >> 8)

            while summary:
                leaf = (summary & -summary).bit_length() - 1
                bits = leaves[leaf]
                lowest_bit = bits & -bits
                rank = (leaf << 8) + lowest_bit.bit_length() - 1
                bucket = buckets[rank]
                pos = heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    leaves[leaf] = bits ^ lowest_bit
                    if bits == lowest_bit:
                        summary &= summary - 1
                if pair_ranks[pos] == rank:
                    break
            else:
                break

            right_pos = next_pos[pos]
            pair_ranks[right_pos] = None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            dirty_positions = (prev_pos[pos], pos) if pos else (pos,)

        ids, pos = [], 0
        while pos < size:
            ids.append(get_rank(piece[pos : next_pos[pos]]))
            pos = next_pos[pos]
        return ids
