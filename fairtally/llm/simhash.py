"""Near-duplicate detection with SimHash (Charikar, 2002), using bit-sliced comparisons."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fairtally.functions.kernels.batches import group_bounds, rebatch_by_group
from fairtally.functions.kernels.forests import union_pairs
from fairtally.functions.sql import aggregate
from fairtally.llm.kernels.bit_slices import unpack_bits, find_hamming_pairs
from fairtally.llm.plans.ids import select_id_and_text, join_by_id, deduplicate_by_id
from fairtally.llm.plans.tiles import TILE_KEY, TILE_ROWS, assign_tiles
from fairtally.plans.graph import connected_components
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import checkpoint, snapshot

HASH_SEED = 42

# Hashes are processed in chunks of this size so that the 16-bit counters cannot overflow.
_SHINGLE_CHUNK_SIZE = 1 << 15

# With more blocks per key, replicating each fingerprint would cost more work than it saves.
_MAX_KEY_BLOCKS = 4


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)``, identifying components by their smallest id.

    Fingerprints are signed 64-bit integers, linked if their Hamming distance is at most
    ``max_distance``. Null, empty and blank texts have fingerprint zero and are linked like any
    other. Rows are deduplicated by id, null ids are dropped, and other columns are ignored.

    The search is exact. Linked fingerprints differ in at most ``max_distance`` bit blocks, so
    they share a cell for some combination of blocks (Manku et al., 2007). Identical fingerprints
    are searched once, large cells are tiled, and each task emits a spanning forest instead of
    all matching pairs.
    """
    return _group_by_fingerprint(deduplicate_by_id(docs), shingle_words, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the row with the smallest id in each group and all rows with a null id, unchanged."""
    docs = deduplicate_by_id(docs)
    duplicates = _group_by_fingerprint(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    return join_by_id(docs, snapshot(duplicates.select("doc_id")), "anti")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash: the bitwise majority of the shingles' XXH64 hashes, with ties as 0.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_CHUNK_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_CHUNK_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingles need a word at least, and max_distance must be from 0 to 63"
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            fingerprints = pa.array(
                [compute_fingerprint(t.as_py(), shingle_words) for t in texts],
                pa.int64(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    fingerprints_df = checkpoint(
        texts.mapInArrow(fingerprint_batches, "doc_id bigint, fingerprint bigint")
    )
    nodes = snapshot(
        aggregate(fingerprints_df, ["fingerprint"], node="min(doc_id)", docs="count(*)")
    )

    masks = _build_key_masks(max_distance, nodes.rows / TILE_ROWS.of(docs))
    cells_sql = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    cells_df = nodes.frame.selectExpr(
        "node", "fingerprint", f"explode(array({cells_sql})) AS cell"
    )
    edges = assign_tiles(cells_df).mapInArrow(
        partial(_build_spanning_forest, max_distance), "node bigint, other bigint"
    )

    components = nodes.frame.join(connected_components(edges), "node", "left")
    components = components.filter("docs > 1 OR component != node").select(
        "fingerprint", coalesce("component", "node").alias("component")
    )
    return lookup_join(
        fingerprints_df, snapshot(components), ["fingerprint"], "left"
    ).selectExpr("doc_id", "fingerprint", "coalesce(component, doc_id) AS component_id")


def _build_key_masks(radius: int, target_cells: float) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one.

    Larger corpora get longer keys, and therefore more masks, so the average cell fits in a tile.
    """
    key_blocks = 1
    while (
        key_blocks < _MAX_KEY_BLOCKS
        and 2 ** (64 * key_blocks / (radius + key_blocks)) < target_cells
    ):
        key_blocks += 1
    num_blocks = radius + key_blocks
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, key_blocks)
    ]


def _build_spanning_forest(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest over the matching pairs in each tile.

    Each row is compared with the later rows of a diagonal tile. In other tiles, the first slice
    is compared with the second.
    """
    for tiles in rebatch_by_group(batches, TILE_KEY):
        bounds = group_bounds(tiles, TILE_KEY)
        sizes = np.diff(bounds)
        row_indices = np.arange(tiles.num_rows)
        is_second = tiles["second"].to_numpy()
        ends = np.repeat(bounds[1:], sizes)
        num_candidates = np.where(
            is_second, 0, np.repeat(np.add.reduceat(is_second, bounds[:-1]), sizes)
        )
        is_diagonal = tiles["low"].to_numpy() == tiles["high"].to_numpy()
        starts = np.where(is_diagonal, row_indices + 1, ends - num_candidates)

        roots = row_indices.copy()
        fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
        for pairs in find_hamming_pairs(fingerprints, starts, ends, radius):
            union_pairs(roots, *pairs)
        nodes = tiles["node"].to_numpy()
        has_parent = roots != row_indices
        yield pa.record_batch(
            {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )
