"""Dense features for abusive language detection, vectorized over a column of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairtally.llm.kernels.arrays import to_binary_array, flatten

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself youre u ur
    tu te toi ton ta tes vous votre vos
    du dich dir dein deine ihr euch euer
    tú ti tus usted ustedes vosotros
""".split()

# Leetspeak characters and the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Lexicon hits are counted above each of these weight thresholds; the first includes all hits.
TIERS = (0.0, 10.0, 20.0)

# A term targets a pronoun if it is within _NEAR words of it. Distances are capped at _FAR.
_NEAR, _FAR = 5, 1000

_SEPARATORS = string.whitespace + ',;:?"()[]{}<>/|'
_TRIM_CHARS = ".!'-*_#~…“”‘’«»¿¡"


def _char_mask(content: bytes, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(content.translate(table), dtype=bool)


class TokenizedTexts:
    """A batch of texts split into words, each normalized to a lowercase, deobfuscated term.

    For each word, ``row`` is the index of its text and ``code`` is its index into ``terms``.
    """

    def __init__(self, texts: pa.Array):
        self._bytes, self._offsets = flatten(texts)
        self._content = self._bytes.tobytes()
        in_word = ~_char_mask(self._content, _SEPARATORS)
        is_word_start = np.append(True, ~in_word)
        is_word_start[self._offsets] = True
        is_word_start = is_word_start[:-1] & in_word
        self.per_text = self._count(is_word_start)
        self.row = np.repeat(np.arange(len(texts)), self.per_text)

        word_offsets = np.flatnonzero(np.append(is_word_start[in_word], True))
        words = (
            to_binary_array(self._bytes[in_word], word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        self.code = words.indices.to_numpy().astype(np.intp)
        vocabulary = words.dictionary
        is_long = pc.binary_length(vocabulary).to_numpy() > 3
        self._shouted = np.asarray(pc.utf8_is_upper(vocabulary)) & is_long
        self.terms, self._disguised = _deobfuscate(
            pc.utf8_trim(pc.utf8_lower(vocabulary), _TRIM_CHARS)
        )

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self._offsets))

    def find(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the words found in ``terms`` and the index of each matched term."""
        term_idx = pc.index_in(self.terms, terms).fill_null(-1).to_numpy()[self.code]
        return np.flatnonzero(term_idx >= 0), term_idx[term_idx >= 0]

    def features(
        self, lexicon: pa.Array, term_weights: np.ndarray, variant: np.ndarray
    ) -> np.ndarray:
        """Return one feature row per text, using the ``term_weights`` row given by its ``variant``."""
        hit_positions, term_idx = self.find(lexicon)
        weight = term_weights[variant[self.row[hit_positions]], term_idx]
        hit_positions, term_idx, weight = (
            hit_positions[weight > 0],
            term_idx[weight > 0],
            weight[weight > 0],
        )
        row = self.row[hit_positions]
        num_texts = len(self.per_text)
        word_counts = np.maximum(self.per_text, 1)
        byte_counts = np.maximum(np.diff(self._offsets), 1)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(row, values, num_texts)

        def min_per_text(values: np.ndarray, default: float) -> np.ndarray:
            minima = np.full(num_texts, float(default))
            np.minimum.at(minima, row, values)
            return minima

        def word_rate(positions: np.ndarray) -> np.ndarray:
            return np.bincount(self.row[positions], minlength=num_texts) / word_counts

        is_first_hit = np.zeros(len(hit_positions), dtype=bool)
        is_first_hit[np.unique(row * len(lexicon) + term_idx, return_index=True)[1]] = (
            True
        )
        pronoun_positions, _ = self.find(pa.array(SECOND_PERSON_PRONOUNS))
        pronoun_distance = self._distance(hit_positions, pronoun_positions)
        hit_counts = [sum_per_text(weight > tier) for tier in TIERS]
        columns = [
            *hit_counts,
            *(count / word_counts for count in hit_counts),
            sum_per_text(is_first_hit),
            sum_per_text(is_first_hit * weight),
            -min_per_text(-weight, 0),
            min_per_text(self._distance(hit_positions, hit_positions), _FAR),
            word_rate(pronoun_positions),
            sum_per_text(pronoun_distance <= _NEAR),
            min_per_text(pronoun_distance, _FAR),
            self._count(_char_mask(self._content, string.ascii_uppercase))
            / byte_counts,
            word_rate(self._shouted[self.code]),
            self._count(_char_mask(self._content, string.punctuation)) / byte_counts,
            self._count(_char_mask(self._content, "!?")) / byte_counts,
            word_rate(self._disguised[self.code]),
            sum_per_text(self._disguised[self.code[hit_positions]]),
            self.per_text,
        ]
        return np.column_stack(columns).astype(np.float64)

    def _distance(
        self, source_positions: np.ndarray, target_positions: np.ndarray
    ) -> np.ndarray:
        """Return the word distance from each source to the nearest other target in the same text."""
        sources, targets = (
            pos + _FAR * self.row[pos] for pos in (source_positions, target_positions)
        )
        targets = np.concatenate(([-np.inf], targets, [np.inf]))
        before = targets[np.searchsorted(targets, sources) - 1]
        after = targets[np.searchsorted(targets, sources, "right")]
        return np.minimum(np.minimum(sources - before, after - sources), _FAR)


def _deobfuscate(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalize words to letters only, and flag those obfuscated with digits or symbols."""
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    non_alpha = words.filter(is_non_alpha)
    is_obfuscated = np.zeros(len(words), dtype=bool)
    is_obfuscated[np.asarray(is_non_alpha)] = pc.match_substring_regex(
        non_alpha, r"\pL[0-9@$!*._]+\pL|^[0-9@$]\pL"
    )
    non_alpha = pc.if_else(pc.match_substring_regex(non_alpha, r"\pL"), non_alpha, "")
    for symbol, letter in LEETSPEAK_MAP.items():
        non_alpha = pc.replace_substring(non_alpha, symbol, letter)
    non_alpha = pc.replace_substring_regex(non_alpha, r"[^\pL\pM]+", "")
    return pc.replace_with_mask(words, is_non_alpha, non_alpha), is_obfuscated
