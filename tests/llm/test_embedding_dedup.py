import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fairtally.llm.embedding_dedup import (
    _find_core_clique,
    _join_tile,
    find_cells,
    cluster_embeddings,
    select_pivots,
)
from fairtally.llm.plans.tiles import TILE_ROWS
from tests.llm.corpora import find_connected_components, add_conflicting_columns
from tests.support import frame, collect_sorted_rows, settings

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(rows, min_cosine):
    valid_vectors = [
        (vec_id, np.array(vector) / max(map(abs, vector)), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None and vector and None not in vector
        if any(vector) and all(map(math.isfinite, vector))
    ]
    edges = [
        (a, b)
        for (a, x, key_a), (b, y, key_b) in combinations(valid_vectors, 2)
        if key_a == key_b and x @ y / math.sqrt((x @ x) * (y @ y)) >= min_cosine
    ]
    degree = Counter(node for edge in edges for node in edge)
    roots = find_connected_components([row[0] for row in rows], edges)
    return sorted(
        (node, degree[node], root, node == root) for node, root in roots.items()
    )


def make_random_vectors():
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(size=(240, 3)).tolist(), *[[1.0, 2.0, 3.0]] * 40]
    vectors += (1 + 0.3 * rng.normal(size=(40, 16))).tolist()
    vectors += [None, [], [0.0, -0.0, 0.0], [1.0, None, 3.0], [1.0, math.nan, 3.0]] * 4
    vectors += [
        [-math.inf, 2.0, 3.0],
        [1e300, 2e300, 3e300],
        [1e-300, 2e-300, 3e-300],
    ] * 4
    return [
        (7 * n % 353, vector, [0, 1, 0, 0, None][n % 5 if n % 7 else 0])
        for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    ("min_cosine", "cell_rows", "tile_rows"),
    [(0.93, 1024, 4096), (0.98, 8, 5), (-0.2, 30, 20)],
)
def test_degrees_and_clusters_match_brute_force(
    spark, min_cosine, cell_rows, tile_rows
):
    rows = make_random_vectors()
    with settings(spark, {TILE_ROWS.setting: tile_rows}):
        clusters_df = cluster_embeddings(
            frame(spark, rows, VECTORS_SCHEMA), min_cosine, cell_rows=cell_rows
        )
    assert collect_sorted_rows(clusters_df) == brute_force_dedup(rows, min_cosine)


@pytest.mark.parametrize("diagonal", [True, False])
def test_link_counts_are_exact_for_tile_with_many_near_duplicates(diagonal):
    rng = np.random.default_rng(4)
    vectors = 1 + rng.normal(size=(900, 8)) * rng.choice(
        [0.01, 0.2, 0.4], size=(900, 1)
    )
    copies = rng.integers(1, 5, 900)
    is_second = (np.arange(900) >= 400) & (not diagonal)
    tile = pa.table(
        {
            "node": range(900),
            "vector": list(vectors),
            "copies": copies,
            "second": is_second,
        }
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pair_mask = (
        ~np.eye(900, dtype=bool) if diagonal else is_second[:, None] != is_second
    )
    expected = ((unit_vectors @ unit_vectors.T >= 0.93) & pair_mask) @ copies
    assert _find_core_clique(vectors, 0.93).sum() > 300
    assert (
        _join_tile(tile, diagonal, 0.93)["links"].to_pylist()
        == expected[expected > 0].tolist()
    )


def test_replicates_only_vectors_near_cell_boundaries():
    angles = np.linspace(0, 2 * np.pi, 1000, endpoint=False)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    _, _, is_replica = find_cells(unit_vectors, unit_vectors[::100], reach=0.05)
    assert (~is_replica).sum() == 1000 and 50 < is_replica.sum() < 100


def test_selects_fewer_pivots_only_when_they_do_not_separate_vectors():
    rng = np.random.default_rng(6)
    isotropic = rng.normal(size=(128, 64))
    clustered = rng.normal(size=(40, 64))[np.arange(128) % 40] + isotropic / 20
    for vectors, expected_count in (isotropic, 4), (clustered, 128):
        pivots = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        assert (
            len(select_pivots(pivots, reach=0.375, cells_per_tile=32)) == expected_count
        )


def test_cosine_threshold_is_inclusive_and_duplicate_rows_count_once(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [3.0, 4.0], 2), (3, [3.0, -4.0000001], None)]
    vectors_df = add_conflicting_columns(
        frame(spark, [*rows, rows[0], (None, [1.0, 0.0], 1)], VECTORS_SCHEMA)
    )
    clusters_df = cluster_embeddings(vectors_df, 0.6, within=None)
    assert collect_sorted_rows(clusters_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input(spark):
    assert (
        collect_sorted_rows(cluster_embeddings(frame(spark, [], VECTORS_SCHEMA), 0.9))
        == []
    )
