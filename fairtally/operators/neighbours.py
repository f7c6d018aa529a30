"""Exact nearest-neighbour search between two groups that are both too large to broadcast.

Identical locations are deduplicated before the search. A k-d tree built on a bounded sample
partitions space into balanced regions. A location's distance to the nearest sampled location of
the other group is an upper bound on its result, so only the regions whose bounding box lies within
that distance are searched, usually one or two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from fairtally.functions.kernels.batches import coordinates, split
from fairtally.functions.kernels.nearest import nearest
from fairtally.functions.kernels.regions import BoundingBoxes, KdTree
from fairtally.functions.sql import aggregate
from fairtally.operators.assignment import assign_nearest_by_key
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import BROADCAST_BYTES
from fairtally.plans.staging import Snapshot, checkpoint, snapshot

_SAMPLES_PER_REGION = 32


def nearest_other_group(
    points: DataFrame, labels: tuple[str, str], region_places: int = 4096
) -> DataFrame:
    """Return ``(id, grp, other_id, dist)`` for every point that has one of the two labels.

    Ties go to the smallest id. If the other group is empty, ``other_id`` and ``dist`` are null.
    """
    labelled = points.filter(col("grp").isin(*labels)).select(
        "id", "features", "grp", (col("grp") == labels[1]).cast("long").alias("side")
    )
    locations = snapshot(
        aggregate(labelled, ["side", "features"], place="min(id)"),
        second="count_if(side = 1)",
        dimension="max(array_size(features))",
    )
    if locations.metrics["second"] in (0, locations.rows):
        return labelled.selectExpr(
            "id", "grp", "bigint(NULL) AS other_id", "double(NULL) AS dist"
        )

    sample = _sample_locations(locations, region_places)
    depth = max(1, sample.num_rows // _SAMPLES_PER_REGION).bit_length() - 1
    tree = KdTree(coordinates(sample), depth)

    @arrow_udf("bigint")
    def find_leaf(features: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(coordinates(pa.table({"features": features}))))

    indexed = checkpoint(
        locations.frame.withColumn("cell", 2 * find_leaf("features") + col("side"))
    )
    queries = _find_cells_to_search(
        indexed, sample, depth, locations.metrics["dimension"]
    )
    targets = indexed.selectExpr("cell", "place AS other_id", "features")
    cell_matches = assign_nearest_by_key(
        queries, targets, "cell", ["id"], "other_id"
    ).withColumnRenamed("id", "place")
    best_matches = aggregate(
        cell_matches, ["place"], best="min(struct(dist, other_id))"
    ).join(indexed, "place")
    neighbours = snapshot(best_matches.select("side", "features", "best.*"))
    return lookup_join(labelled, neighbours, ["side", "features"]).select(
        "id", "grp", "other_id", "dist"
    )


def _sample_locations(locations: Snapshot, region_places: int) -> pa.Table:
    """Sample a few locations per region, capped by the broadcast limit."""
    max_rows = (
        BROADCAST_BYTES.of(locations.frame) * locations.rows // locations.size_bytes
    )
    sample_size = max(
        1, min(max_rows, locations.rows * _SAMPLES_PER_REGION // region_places)
    )
    id_hash = xxhash64("place")
    downsampled = locations.frame.filter(
        pmod(id_hash, lit(max(1, locations.rows // (2 * sample_size + 64)))) == 0
    )
    return (
        downsampled.orderBy(id_hash)
        .limit(sample_size)
        .select("side", "features")
        .toArrow()
    )


def _find_cells_to_search(
    locations: DataFrame, sample: pa.Table, depth: int, dimension: int
) -> DataFrame:
    """Return ``(id, features, cell)`` per location and candidate cell of the other group."""
    bounds_aggs = {
        name: f"array({', '.join(f'{name}(features[{axis}])' for axis in range(dimension))})"
        for name in ("min", "max")
    }
    cells = aggregate(
        locations, ["cell", "side"], **bounds_aggs, features="any_value(features)"
    ).toArrow()
    index_by_side = {}
    for side, side_cells in split(cells, cells["side"]):
        low, high = (
            coordinates(pa.table({"features": side_cells[name]}))
            for name in bounds_aggs
        )
        side_sample = sample.filter(pc.field("side") == side)
        landmarks = np.hstack(
            [coordinates(rows) for rows in (side_cells, side_sample) if rows.num_rows]
        )
        index_by_side[side] = (
            BoundingBoxes(depth, side_cells["cell"].to_numpy() // 2, low, high),
            landmarks,
        )

    def explode_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for side, rows in split(batch, batch["side"]):
                (boxes, landmarks), matrix = index_by_side[1 - side], coordinates(rows)
                row_indices, leaves = boxes.within(
                    matrix, nearest(matrix, landmarks)[1]
                )
                replicated = rows.drop_columns("side").take(row_indices)
                yield replicated.append_column("cell", pa.array(2 * leaves + 1 - side))

    queries = locations.selectExpr("place AS id", "features", "side")
    return queries.mapInArrow(
        explode_candidate_cells, "id bigint, features array<double>, cell bigint"
    )
