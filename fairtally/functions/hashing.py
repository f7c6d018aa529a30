"""Seeded hashing for deterministic sampling and the Count-Min hash family."""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from typing import NamedTuple

DEFAULT_SEED = 1234

# Default modulus of the Count-Min hash family, and the largest one whose products fit in 64 bits.
DEFAULT_PRIME = 8191
LARGEST_PRIME = 2147483647

_SAMPLE_HASH_BITS = 53


def seeded_hash(seed: int, *columns: str) -> str:
    """Return SQL for a 64-bit hash that depends only on the seed and the column values."""
    return f"xxhash64({int(seed)}L, {', '.join(columns)})"


def is_sampled(probability: float, seed: int) -> str:
    """Return a SQL predicate for deterministic Bernoulli sampling of occurrences.

    Hashing ``(batch_id, seq)`` gives the same result across duplicates, task retries and restarts.
    A row sampled at one probability is also sampled at every higher probability.
    """
    threshold = math.ceil(min(1.0, probability) * 2**_SAMPLE_HASH_BITS)
    return f"(({seeded_hash(seed, 'batch_id', 'seq')} >>> {64 - _SAMPLE_HASH_BITS}) < {threshold}L)"


class HashCoefficients(NamedTuple):
    """Hash function coefficients for one sketch row."""

    hash_row: int
    a: int
    b: int

    def bucket(self, width: int | str, prime: int = DEFAULT_PRIME) -> str:
        """Return overflow-safe SQL for ``((a * item + b) mod prime) mod width``."""
        linear_expr = f"{self.a % prime}L * pmod(item, {prime}) + {self.b % prime}"
        return f"int(({linear_expr}) % {prime} % {width})"


@dataclass(frozen=True)
class SketchShape:
    """Count-Min sketch parameters that determine which counters an item increments."""

    pairs: tuple[HashCoefficients, ...]
    width: int
    prime: int = DEFAULT_PRIME

    def __post_init__(self):
        if not self.pairs or self.width < 1:
            raise ValueError("a sketch needs a depth d and a width w of at least 1")
        if len({pair.hash_row for pair in self.pairs}) < len(self.pairs):
            raise ValueError("each hash pair needs its own hash_row")
        if not 2 <= self.prime <= LARGEST_PRIME:
            raise ValueError(f"the prime must lie between 2 and {LARGEST_PRIME}")

    @classmethod
    def from_seed(
        cls,
        depth: int,
        width: int,
        seed: int = DEFAULT_SEED,
        prime: int = DEFAULT_PRIME,
    ) -> SketchShape:
        """Create a shape with ``depth`` hash functions generated deterministically from a seed."""
        randrange = random.Random(seed).randrange
        pairs = tuple(
            HashCoefficients(row, randrange(1, prime), randrange(prime))
            for row in range(depth)
        )
        return cls(pairs, width, prime)

    @classmethod
    def from_settings(cls, settings: dict) -> SketchShape:
        """Deserialize a shape from the output of :meth:`settings`."""
        pairs = tuple(HashCoefficients(*pair) for pair in settings["hash_pairs"])
        return cls(pairs, settings["width"], settings["prime"])

    def settings(self) -> dict:
        """Serialize the shape to a plain dict for storage alongside a sketch."""
        pairs = [list(pair) for pair in self.pairs]
        return {"hash_pairs": pairs, "width": self.width, "prime": self.prime}

    @property
    def max_counters(self) -> int:
        """Upper bound on the number of nonzero counters for any stream."""
        return len(self.pairs) * min(self.width, self.prime)

    def buckets(self) -> list[str]:
        """Return SQL for the item's bucket in each sketch row."""
        return [pair.bucket(self.width, self.prime) for pair in self.pairs]

    def cells(self) -> str:
        """Return SQL that explodes an input row into one ``(hash_row, bucket)`` per sketch row."""
        row_buckets = zip(self.pairs, self.buckets(), strict=True)
        cells = ", ".join(
            f"struct({pair.hash_row}L, {bucket})" for pair, bucket in row_buckets
        )
        return f"inline(array({cells})) AS (hash_row, bucket)"
