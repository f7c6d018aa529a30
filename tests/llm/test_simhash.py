import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fairtally.llm.kernels.bit_slices import find_hamming_pairs
from fairtally.llm.plans.tiles import TILE_ROWS
from fairtally.llm.simhash import (
    _build_key_masks,
    drop_near_duplicates,
    find_simhash_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    find_connected_components,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows, settings


def reference_fingerprint(text, shingle_size):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_dedup(rows, shingle_size=4, radius=4):
    fingerprints = {
        doc_id: reference_fingerprint(text, shingle_size) for doc_id, text, *_ in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in find_connected_components(fingerprints, edges).items()
    )


def generate_incremental_edits(seed, count):
    tokens = words(seed, 220)
    rng = random.Random(seed)
    for i in range(count):
        tokens[rng.randrange(len(tokens))] = f"edit{i}"
        yield " ".join(tokens)


def collect_unsigned_fingerprints(groups_df):
    return [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in collect_sorted_rows(groups_df)
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 31, 63])
def test_bit_sliced_hamming_search_matches_popcount(radius):
    rng = np.random.default_rng(radius)
    sparse_noise = np.bitwise_and.reduce(
        rng.integers(0, 2**64, (5, 300), dtype=np.uint64)
    )
    fingerprints = sparse_noise ^ rng.choice(
        rng.integers(0, 2**64, 4, dtype=np.uint64), 300
    )
    starts, ends = np.sort(rng.integers(0, 301, (2, 300)), axis=0)
    actual = sorted(
        pair
        for pairs in find_hamming_pairs(fingerprints, starts, ends, radius)
        for pair in zip(*pairs)
    )
    pairs = ((i, j) for i in range(300) for j in range(starts[i], ends[i]))
    assert actual == [
        (i, j)
        for i, j in pairs
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("cells", "masks"), [(1, 5), (10**5, 15), (10**8, 35), (10**15, 70)]
)
def test_at_least_one_key_is_unchanged_by_four_bit_flips(cells, masks):
    key_masks = _build_key_masks(4, cells)
    rng = random.Random(1)
    flips = [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)]
    assert len(key_masks) == masks and all(
        any(not mask & flip for mask in key_masks) for flip in flips
    )


@pytest.mark.parametrize(
    ("tile_rows", "size", "radius"), [(4096, 4, 4), (3, 4, 4), (5, 2, 2)]
)
def test_groups_match_brute_force(spark, tile_rows, size, radius):
    texts = [
        *generate_incremental_edits(1, 70),
        *generate_incremental_edits(2, 30),
        *["Same Text", "same\ttext"] * 9,
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(random.Random(4).sample(texts, len(texts)), 20),
    ]
    expected = brute_force_dedup(rows, size, radius)
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({root for *_, root in expected}) + 20
    )
    with settings(spark, {TILE_ROWS.setting: tile_rows}):
        assert (
            collect_unsigned_fingerprints(
                find_simhash_groups(make_documents_df(spark, rows), size, radius)
            )
            == expected
        )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(8, 3000)
    rows = [
        (5, text + " more"),
        (9, text),
        (5, text + " more"),
        (None, text),
        (2, None),
        (3, ""),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        rows[3],
        rows[4],
        rows[0],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_simhash_groups(make_documents_df(spark, []))) == []
