"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import os
import random
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from tests.support import LONG_MAX, LONG_MIN, frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    _other_id _place _range _cuts _rest _word _bits _encoded _right_doc_id count length prefix
    digest suspect carried whole place fingerprint node cell part queue start ids signature low
    high likely page shape kept keep_id fold draw toxic _flips _lines _kept flips position i term
    grp value rank item anchor_id is_anchor x
""".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgklmnprstaeiouéß", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "It's  they'll 'VE   gone,\n\n\tand 12345 67\r\n more.\nNext line \n",
    "naïve cafe\u0301 ΟΔΟΣ İ ǅ 日本語のテキスト 😀👍🏽 \u00a0 a \u2003b\u3000 \u0085 c \x1c\x1f d \x00 e",
    "before <|endoftext|> after<|startoftext|>",
    "a" * 5000 + " " * 300 + "!?" * 700,
    generate_text(1, 40_000),
]

EDGE_CASE_DOCUMENTS = [
    (doc_id, text, source)
    for doc_id, text, source in zip(
        [3, LONG_MIN, 7, LONG_MAX, -5, 2**53 + 1, 2**53, 0, 11],
        EDGE_CASE_TEXTS,
        ["a", None, "b", "", "a", "a", None, "b", "c"],
        strict=True,
    )
]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return frame(spark, [(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA)


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    loaded = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    loaded.encode_special_tokens = True
    return loaded


def encode_text(name: str, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
