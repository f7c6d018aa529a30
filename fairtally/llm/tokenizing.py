"""Tokenize texts, caching token ids so each distinct word is encoded once per Python worker."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fairtally.llm.kernels.arrays import to_binary_array, flatten

# Operators return token ids as bytes; decode them with ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)``.
TOKEN_ID_DTYPE = "<u4"

# Cap the vocabulary file size because it is broadcast to every executor.
MAX_VOCABULARY_BYTES = 64 << 20

# Per-worker cache limits: number of words and bytes per word. A full dict cache takes 150 MB.
MEMO_WORDS, MEMO_WORD_BYTES = 1_000_000, 40

# Lookup table of UTF-8 lead bytes that never start a whitespace character.
_STARTS_WORD = np.zeros(256, dtype=bool)
_STARTS_WORD[0x21:0x7F] = _STARTS_WORD[0xC3:0xE1] = _STARTS_WORD[0xE4:0xF5] = True

# Lookup table of byte pairs that end with an ASCII or Latin-1 letter.
_ENDS_LETTER = np.zeros((256, 256), dtype=bool)
_ENDS_LETTER[:, :0x80] = [chr(code).isalpha() for code in range(0x80)]
_ENDS_LETTER[0xC3, 0x80:0xC0] = [chr(code).isalpha() for code in range(0xC0, 0x100)]

# The letters of the Latin, Greek and Cyrillic scripts.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

# If per-word and whole-text encoding agree on this text, assume tokens never span word boundaries.
_PROBE_TEXT = (
    "It's one of the  best.\nNew York,\n\n 12 345 \t x\r\n'll é\u0301 ΟΔΟΣ Α\u00a0 (y) - z\n# end, "
    "camelCase example.com café.) Straße слово pneumonoultramicroscopicsilicovolcanoconiosis "
)


def read_vocabulary(name: str) -> bytes:
    """Read a vocabulary file, resolving a bare file name against ``$TOKENIZER_DIR``."""
    path = (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    with open(path, "rb") as file:
        return file.read()


def encode_by_word(
    texts: pa.Array,
    cache: dict[bytes, bytes] | None,
    encode_fn: Callable[[list[bytes]], list[bytes]],
    dtype: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and per-text offsets, passing only uncached words to ``encode_fn``.

    Texts are split at the last space before a visible character; a newline in that position
    becomes a separate word. A period or comma after a letter also starts a word. Byte-level BPE
    split patterns never match across these boundaries, so the ids match whole-text encoding.
    """
    data, offsets = flatten(texts)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[offsets] = True
    space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    space_idx = space_idx[
        _STARTS_WORD[data[space_idx + 1]] & ~is_boundary[space_idx + 1]
    ]
    punct_idx = np.flatnonzero((data[2:] == ord(".")) | (data[2:] == ord(",")))
    punct_idx = punct_idx[_ENDS_LETTER[data[punct_idx], data[punct_idx + 1]]] + 2
    is_boundary[space_idx] = is_boundary[punct_idx] = True
    is_boundary[space_idx[data[space_idx] == ord("\n")] + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).dictionary_encode()

    unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    encoded = (
        encode_fn(unique_words)
        if cache is None
        else _encode_with_cache(unique_words, cache, encode_fn)
    )
    ids, word_offsets = flatten(
        pa.array(encoded, pa.large_binary()).take(words.indices), dtype
    )
    return ids, word_offsets[np.searchsorted(boundaries, offsets)]


def _encode_with_cache(
    words: list[bytes],
    cache: dict[bytes, bytes],
    encode_fn: Callable[[list[bytes]], list[bytes]],
) -> list[bytes]:
    if len(cache) > MEMO_WORDS:
        cache.clear()
    encoded = list(map(cache.get, words))
    misses = [i for i, ids in enumerate(encoded) if ids is None]
    for i, ids in zip(misses, encode_fn([words[i] for i in misses]), strict=True):
        encoded[i] = ids
        if len(words[i]) <= MEMO_WORD_BYTES:
            cache[words[i]] = ids
    return encoded


class WordCache:
    """Cache of token ids by word, backed by flat arrays that use far less memory than a dict."""

    def __init__(self):
        self._clear()

    def _clear(self) -> None:
        self._words = self._ids = pa.array([b""])
        self._hashes, self._rows = np.array([hash(b"")]), np.zeros(1, np.int32)

    def encode(
        self, words: list[bytes], encode_fn: Callable[[bytes], bytes]
    ) -> list[bytes]:
        """Return the token ids of distinct words, calling ``encode_fn`` only on cache misses."""
        if len(self._rows) > MEMO_WORDS:
            self._clear()
        hashes = np.fromiter(map(hash, words), np.int64)
        keys = pa.array(words, pa.binary())
        rows = self._rows[self._hashes[:-1].searchsorted(hashes)]
        encoded = self._ids.take(rows).to_numpy(zero_copy_only=False).tolist()
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), keys))
        for i in misses.tolist():
            encoded[i] = encode_fn(words[i])

        to_cache = misses[pc.binary_length(keys).to_numpy()[misses] <= MEMO_WORD_BYTES]
        to_cache = to_cache[np.argsort(hashes[to_cache])]
        insert_idx = self._hashes.searchsorted(hashes[to_cache])
        ids = [encoded[i] for i in to_cache.tolist()]
        self._hashes = np.insert(self._hashes, insert_idx, hashes[to_cache])
        self._rows = np.insert(
            self._rows, insert_idx, len(self._rows) + np.arange(len(to_cache))
        )
        self._words = pa.concat_arrays([self._words, keys.take(to_cache)])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, pa.binary())])
        return encoded


class DocumentEncoder:
    """Encode documents in Spark tasks with a ``tokenizers`` file, appending ``end_id`` to each.

    No other special tokens are added. Special-token strings in the input are encoded as plain
    text to prevent control token injection. Ids are 16-bit if they all fit, otherwise 32-bit.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        if not 0 <= end_id < 2**31:
            raise ValueError("end_id must be from 0 to 2**31 - 1")
        tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_file))
        self.end_id = end_id
        self.dtype = (
            "<u2"
            if max(end_id, *tokenizer.get_vocab().values()) < 2**16
            else TOKEN_ID_DTYPE
        )
        self._words = _WordEncoder(tokenizer, self.dtype)
        # Each worker unpickles a broadcast once, so all of its tasks share the cache stored here.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and per-text offsets."""
        ids, offsets = self._words.encode(texts, *self._shared.value)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _WordEncoder:
    """Encode word by word if the tokenizer supports it, falling back to whole-text encoding.

    A word of plain letters is a single pre-token, built from a per-character translation table
    that reproduces the tokenizer's normalizer and pre-tokenizer. Passing it directly to the
    tokenizer's model is five times faster.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._dtype = dtype
        self._code = np.dtype(dtype).char

        def pre_tokenize(text: str) -> list[str]:
            normalizer = tokenizer.normalizer
            pre_tokenizer = tokenizer.pre_tokenizer
            text = text if normalizer is None else normalizer.normalize_str(text)
            return (
                [text]
                if pre_tokenizer is None
                else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            )

        char_map = {letter: "".join(pre_tokenize(letter)) for letter in _LETTERS}
        context = [char_map["a"]] * 2
        plain_map = {
            c: mapped
            for c, mapped in char_map.items()
            if pre_tokenize(f"a{c}a") == [mapped.join(context)]
        }
        space_prefix = "".join(pre_tokenize(" a")).removesuffix(char_map["a"])
        self._spelling = str.maketrans({**plain_map, " ": space_prefix})
        self._plain = re.compile(f" ?[a{''.join(plain_map)}]+")

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = all(token.special for token in added_tokens)
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]), tokenizer, {})
        self._by_word &= (
            probe_ids.tolist()
            == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(
        self, texts: pa.Array, tokenizer: Tokenizer, worker_state: dict[str, WordCache]
    ) -> tuple[np.ndarray, np.ndarray]:
        tokenizer.encode_special_tokens = True
        tokenize = tokenizer.model.tokenize
        is_plain = self._plain.fullmatch

        def encode_to_bytes(raw: bytes) -> bytes:
            text = raw.decode(errors="replace")
            if self._by_word and is_plain(text):
                ids = [token.id for token in tokenize(text.translate(self._spelling))]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}{self._code}", *ids)

        if self._by_word:
            # This package's classes cannot be broadcast, so create the cache on the worker.
            cache = worker_state.setdefault("memo", WordCache())
            return encode_by_word(
                texts,
                None,
                lambda words: cache.encode(words, encode_to_bytes),
                self._dtype,
            )
        encoded_texts = map(encode_to_bytes, texts.cast(pa.large_binary()).to_pylist())
        return flatten(pa.array(encoded_texts, pa.large_binary()), self._dtype)
