"""Find near-duplicate embeddings with an exact range join over pivot-based cells."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fairtally.functions.kernels.batches import group_bounds
from fairtally.functions.kernels.forests import union_pairs
from fairtally.functions.sql import aggregate
from fairtally.llm.kernels.arrays import run_bounds
from fairtally.llm.plans.ids import deduplicate_by_id
from fairtally.llm.plans.tiles import TILE_KEY, TILE_ROWS, assign_tiles
from fairtally.plans.graph import connected_components
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import BROADCAST_BYTES, TASK_VALUES
from fairtally.plans.staging import Snapshot, checkpoint, snapshot

# Margin added to distance bounds. It is much larger than their floating-point error.
_DISTANCE_TOLERANCE = 1e-6

# Similarities this close to the threshold are recomputed so that results do not depend on tiling.
_COSINE_TOLERANCE = 1e-12

# Maximum number of similarities or copied coordinates that a task holds in memory at once.
_MAX_MATRIX_VALUES = 1 << 21

# Matrix multiplication is cheap compared with a shuffle, so vector tiles are larger than usual.
_TILE_VECTORS = TILE_ROWS._replace(default=1 << 15)

# Number of pivots used as probes to estimate how well the remaining pivots partition a space.
_NUM_PROBES = 32

_CELL_ASSIGNMENT_SCHEMA = (
    "node bigint, copies bigint, vector array<{}>, space binary, "
    "cells array<struct<pivot bigint, guest boolean>>"
)


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float,
    within: str | None = "label",
    cell_rows: int = 1024,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows and return ``(vec_id, n_links, component_id, kept)``.

    Two vectors are linked if their cosine similarity is at least ``min_cosine`` and they have the
    same dimension and the same value in the ``within`` column, if given. ``component_id`` is the
    smallest id in the connected component, and that row is marked ``kept``. Vectors that are null,
    empty, zero or non-finite, or have a null in ``within``, have no links; identical valid vectors
    are always linked. Rows are deduplicated by id, rows with a null id are dropped, and other
    columns are ignored.

    About one pivot is sampled per ``cell_rows`` vectors. Each vector is assigned to the cell of
    its nearest pivot and replicated to other cells where the triangle inequality cannot rule out
    a neighbour. Each cell is then self-joined in tiles that emit link counts and a spanning
    forest. No link is missed. Pruning depends on the data, so its effect is estimated first:
    unclustered vectors are replicated to about half the cells of their label, so such a label
    gets cells as large as a task can hold. Its cost is still quadratic in its size.
    """
    if not -1 <= min_cosine <= 1 or cell_rows < 1:
        raise ValueError("min_cosine must be from -1 to 1, and cell_rows at least 1")
    element_type = (
        "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    )
    hashed_df = _add_digests(
        deduplicate_by_id(vectors, "vec_id", "embedding"), within, element_type
    )
    distinct_vectors = snapshot(
        aggregate(
            hashed_df.filter("content IS NOT NULL"),
            ["content", "space", "vector"],
            node="min(vec_id)",
            copies="count(*)",
        ),
        widest="coalesce(max(size(vector)), 1)",
    )

    max_task_rows = TASK_VALUES.of(hashed_df) // (
        4 * distinct_vectors.metrics["widest"]
    )
    tile_size = min(_TILE_VECTORS.of(hashed_df), max(max_task_rows, cell_rows))
    reach = math.sqrt(2 - 2 * min_cosine) + _DISTANCE_TOLERANCE
    samples = _sample_pivots(distinct_vectors, cell_rows).items()
    pivots = {
        space: select_pivots(sample, reach, tile_size / cell_rows)
        for space, sample in samples
    }
    assign_cells = partial(
        _assign_cells, vectors.sparkSession.sparkContext.broadcast(pivots), reach
    )
    nodes_df = distinct_vectors.frame.select("node", "copies", "vector", "space")
    assigned_df = checkpoint(
        nodes_df.mapInArrow(assign_cells, _CELL_ASSIGNMENT_SCHEMA.format(element_type))
    )
    assigned_df = assigned_df.selectExpr("*", "inline(cells)").selectExpr(
        "node",
        "copies",
        "vector",
        "guest",
        "concat(space, binary(string(pivot))) AS cell",
    )

    def join_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _join_tile(tile, key[1] == key[2], min_cosine)

    tiles = assign_tiles(assigned_df, "guest", tile_size).groupBy(*TILE_KEY)
    edges_df = checkpoint(
        tiles.applyInArrow(join_tile, "node bigint, other bigint, links bigint")
    )
    components_df = (
        distinct_vectors.frame.select("content", "node", "copies")
        .join(aggregate(edges_df, ["node"], links="sum(links)"), "node", "left")
        .join(connected_components(edges_df), "node", "left")
        .selectExpr(
            "content",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(component, node) AS component",
        )
    )
    linked = snapshot(components_df.filter("links > 0"))
    return lookup_join(
        hashed_df.select("vec_id", "content"), linked, ["content"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def _add_digests(
    vectors: DataFrame, within: str | None, element_type: str
) -> DataFrame:
    """Add a ``space`` hash of dimension and label, and a ``content`` hash for valid vectors."""
    typed_df = vectors.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast(f"array<{element_type}>").alias("vector"),
        (col(within).cast("string") if within else lit("")).alias("label"),
    )
    is_valid = (
        "label IS NOT NULL AND size(array_compact(vector)) = size(vector) "
        "AND greatest(array_max(vector), -array_min(vector)) > 0 "
        "AND greatest(array_max(vector), -array_min(vector)) < double('inf')"
    )
    return typed_df.selectExpr(
        "vec_id",
        "vector",
        "unhex(sha2(concat(size(vector), ' ', label), 256)) AS space",
        f"IF({is_valid}, unhex(sha2(concat(string(vector), label), 256)), NULL) AS content",
    )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    values = np.asarray(pc.list_flatten(rows["vector"]), np.float64).reshape(
        rows.num_rows, -1
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


def _group_by_space(rows: pa.Table) -> Iterator[tuple[bytes, pa.Table]]:
    rows = rows.sort_by("space")
    for start, end in pairwise(group_bounds(rows, ["space"])):
        yield rows["space"][start].as_py(), rows[start:end]


def _sample_pivots(
    distinct_vectors: Snapshot, cell_rows: int
) -> dict[bytes, np.ndarray]:
    """Sample pivots uniformly across all spaces, up to the broadcast size limit."""
    max_pivots = BROADCAST_BYTES.of(distinct_vectors.frame) // (
        8 * distinct_vectors.metrics["widest"] + 32
    )
    num_pivots = max(1, min(math.ceil(distinct_vectors.rows / cell_rows), max_pivots))
    # Downsample first so that each task does not send a full top-N list for the sort and limit.
    stride = max(1, distinct_vectors.rows // (4 * num_pivots))
    downsampled_df = distinct_vectors.frame.filter(
        f"pmod(xxhash64(node), {stride}) = 0"
    )
    sample = (
        downsampled_df.orderBy("content")
        .limit(num_pivots)
        .select("space", "vector")
        .toArrow()
    )
    return {
        space: _l2_normalize(_to_scaled_matrix(rows))
        for space, rows in _group_by_space(sample)
    }


def select_pivots(
    pivots: np.ndarray, reach: float, cells_per_tile: float
) -> np.ndarray:
    """Return all of a space's pivots, or only one per tile if that replicates fewer vectors.

    A subset of the pivots serves as probes to estimate the number of cells per vector. With one
    cell per tile, a vector is in at most about half the cells, regardless of the distribution.
    """
    num_tiles = math.ceil(len(pivots) / cells_per_tile)
    num_probes = min(_NUM_PROBES, len(pivots) // 2)
    if not num_probes:
        return pivots
    cell_counts = [
        len(find_cells(probe[None], pivots[num_probes:], reach)[0])
        for probe in pivots[:num_probes]
    ]
    return pivots if np.mean(cell_counts) <= (num_tiles + 1) / 2 else pivots[:num_tiles]


def _assign_cells(
    pivots: Broadcast, reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each vector's cell assignments. A space without pivots is treated as a single cell."""
    for batch in batches:
        for space, rows in _group_by_space(pa.Table.from_batches([batch])):
            space_pivots = (
                pivots.value[space]
                if space in pivots.value
                else _l2_normalize(_to_scaled_matrix(rows[:1]))
            )
            for chunk in rows.to_batches(
                max(1, _MAX_MATRIX_VALUES // space_pivots.size)
            ):
                row_idx, pivot_idx, is_guest = find_cells(
                    _l2_normalize(_to_scaled_matrix(chunk)), space_pivots, reach
                )
                cells = pa.StructArray.from_arrays(
                    [pivot_idx, is_guest], ["pivot", "guest"]
                )
                yield chunk.append_column(
                    "cells", pa.ListArray.from_arrays(run_bounds(row_idx), cells)
                )


def find_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, reach: float
) -> tuple[np.ndarray, ...]:
    """Return ``(row, cell, is_guest)`` for each unit vector's home cell and its replicas (guests).

    Another cell can contain a neighbour only if its pivot is at most ``2 * reach`` farther away
    than the home pivot and the hyperplane bisecting the two pivots is within ``reach``. Between
    any two cells, vectors are replicated in one direction only, so each pair is compared once.
    """
    distances = _pairwise_distances(unit_vectors, pivots)
    home_cell = distances.argmin(axis=1)[:, None]
    cell_ids = np.arange(len(pivots))
    home_distance = np.take_along_axis(distances, home_cell, axis=1)
    pivot_distances = (
        _pairwise_distances(pivots[home_cell[:, 0]], pivots) + _DISTANCE_TOLERANCE
    )
    in_range = (distances <= home_distance + 2 * reach) & (
        distances**2 - home_distance**2 <= 2 * reach * pivot_distances
    )
    accepts_replica = ((home_cell + cell_ids) % 2 == 0) == (cell_ids < home_cell)
    rows, cells = np.nonzero((cell_ids == home_cell) | (in_range & accepts_replica))
    return rows, cells, cells != home_cell[rows, 0]


def _join_tile(tile: pa.Table, is_diagonal: bool, min_cosine: float) -> pa.Table:
    """Return each linked node with its union-find root and its link count within the tile."""
    matrix = _to_scaled_matrix(tile)
    copies = tile["copies"].to_numpy()
    is_second = tile["second"].to_numpy()
    in_left = ~is_second
    in_right = ~is_second if is_diagonal else is_second
    in_core = _find_core_clique(matrix, min_cosine)
    roots = np.arange(tile.num_rows)
    link_counts = np.zeros(tile.num_rows, dtype=np.int64)

    if (in_core & in_left).any() and (in_core & in_right).any():
        roots[in_core] = in_core.argmax()
        link_counts[in_core & in_left] = copies[in_core & in_right].sum()
        link_counts[in_core & in_right] = (
            copies[in_core & in_left].sum() - is_diagonal * copies[in_core & in_right]
        )

    comparisons = [
        (in_left & ~in_core, in_right & ~in_core, is_diagonal),
        (in_left & ~in_core, in_right & in_core, False),
    ]
    comparisons += (
        [] if is_diagonal else [(in_left & in_core, in_right & ~in_core, False)]
    )
    for comparison in comparisons:
        for left, right in _find_similar_pairs(matrix, *comparison, min_cosine):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_pairs(roots, left, right)

    nodes = tile["node"].to_numpy()
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "other": nodes[roots[is_linked]],
            "links": link_counts[is_linked],
        }
    )


def _find_core_clique(matrix: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return a mask of the vectors within half the threshold angle of the most central vector.

    These are all linked to each other, so a large group of near-duplicates can be counted without
    pairwise comparisons.
    """
    unit_vectors = _l2_normalize(matrix)
    medoid = unit_vectors[(unit_vectors @ unit_vectors.sum(axis=0)).argmax()]
    return (
        unit_vectors @ medoid >= math.sqrt((1 + min_cosine) / 2) + _DISTANCE_TOLERANCE
    )


def _find_similar_pairs(
    matrix: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    is_self_join: bool,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of linked index pairs between two row masks, or within one for a self-join."""
    left_rows = np.flatnonzero(left_rows)
    right_rows = np.flatnonzero(right_rows)
    right_vectors = _l2_normalize(matrix[right_rows])
    batch_size = max(1, _MAX_MATRIX_VALUES // (4 * len(right_rows) + 1))
    for start in range(0, len(left_rows), batch_size):
        batch_rows = left_rows[start : start + batch_size]
        offset = start if is_self_join else 0
        cosines = _l2_normalize(matrix[batch_rows]) @ right_vectors[offset:].T
        is_candidate = cosines >= min_cosine - _COSINE_TOLERANCE
        row, column = np.nonzero(
            np.triu(is_candidate, 1) if is_self_join else is_candidate
        )
        left = batch_rows[row]
        right = right_rows[offset + column]
        is_match = cosines[row, column] >= min_cosine + _COSINE_TOLERANCE
        for pair in np.flatnonzero(~is_match):
            is_match[pair] = (
                _cosine_similarity(matrix[left[pair]], matrix[right[pair]])
                >= min_cosine
            )
        yield left[is_match], right[is_match]


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> float:
    return math.fsum(left * right) / math.sqrt(
        math.fsum(left * left) * math.fsum(right * right)
    )
