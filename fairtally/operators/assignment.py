"""Assign points to their nearest center.

Small center tables are sent to every task to avoid shuffling the points. Larger tables are
processed in task-sized tiles, with the same result. Every assignment function returns the point's
``keep`` columns, the center's columns except ``features``, and ``dist``. Ties in distance go to
the center with the smallest ``tie_break`` value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, when
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fairtally.functions.kernels.nearest import CenterSets, CenterMatches
from fairtally.functions.sql import aggregate
from fairtally.operators.traversal import GROUP_VALUE_COUNT_SQL
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import BROADCAST_BYTES, TASK_VALUES
from fairtally.plans.ranking import top_n_per_group
from fairtally.plans.staging import snapshot

# Collect up to this many low-dimensional centers directly; otherwise check the table size first.
_FEW_CENTERS = 1024

Matcher = Callable[[CenterSets, pa.RecordBatch], Iterator[CenterMatches]]


def nearest_center(
    points: DataFrame,
    centers: DataFrame,
    keep: Sequence[str] = ("id",),
    tie_break: str = "center_rank",
) -> DataFrame:
    """Assign each point to its nearest center. Center columns are null if ``centers`` is empty."""
    local_centers = collect_centers_if_small(centers)
    if local_centers is not None and not local_centers.num_rows:
        null_fields = _match_schema(points, centers, keep).fields[len(keep) :]
        return points.select(
            *keep, *(lit(None).cast(f.dataType).alias(f.name) for f in null_fields)
        )
    return _match(
        points, centers, local_centers, CenterSets.every_set, [], keep, tie_break
    )


def assign_nearest_per_set(
    points: DataFrame,
    centers: DataFrame,
    set_keys: Sequence[str],
    keep: Sequence[str] = ("id",),
    tie_break: str = "center_rank",
) -> DataFrame:
    """Return each point's nearest center in every center set, as identified by ``set_keys``."""
    local_centers = collect_centers_if_small(centers)
    return _match(
        points, centers, local_centers, CenterSets.every_set, set_keys, keep, tie_break
    )


def assign_nearest_by_key(
    points: DataFrame,
    centers: DataFrame,
    key: str,
    keep: Sequence[str] = ("id",),
    tie_break: str = "center_rank",
) -> DataFrame:
    """Assign each point to the nearest center with the same ``key``, dropping unmatched points."""
    local_centers = collect_centers_if_small(centers)
    return _match(
        points, centers, local_centers, CenterSets.own_set, [key], keep, tie_break
    )


def worst_served(
    points: DataFrame,
    centers: DataFrame,
    set_keys: Sequence[str],
    tie_break: str = "center_rank",
) -> DataFrame:
    """Return a subset of :func:`assign_nearest_per_set` that includes each set's farthest point."""
    local_centers = collect_centers_if_small(centers)
    matcher = CenterSets.every_set if local_centers is None else CenterSets.worst_served
    return _match(points, centers, local_centers, matcher, set_keys, ["id"], tie_break)


def collect_centers_if_small(centers: DataFrame) -> pa.Table | None:
    """Collect the centers to the driver, or return None if they are too large to broadcast."""
    max_dim = BROADCAST_BYTES.of(centers) // (8 * _FEW_CENTERS)
    features_or_null = when(array_size("features") <= max_dim, col("features"))
    sample = (
        centers.withColumn("features", features_or_null)
        .limit(_FEW_CENTERS + 1)
        .toArrow()
    )
    if sample.num_rows <= _FEW_CENTERS and not sample["features"].null_count:
        return sample
    centers_snapshot = snapshot(centers)
    return centers_snapshot.frame.toArrow() if centers_snapshot.fits_broadcast else None


def _match_schema(
    points: DataFrame, centers: DataFrame, keep: Sequence[str]
) -> StructType:
    fields = [points.schema[name] for name in keep]
    fields += [
        field for field in centers.schema if field.name not in (*keep, "features")
    ]
    columns = [*((f.name, f.dataType) for f in fields), ("dist", DoubleType())]
    return StructType([StructField(*column) for column in columns])


def _match(
    points: DataFrame,
    centers: DataFrame,
    local_centers: pa.Table | None,
    matcher: Matcher,
    set_keys: Sequence[str],
    keep: Sequence[str],
    tie_break: str,
) -> DataFrame:
    join_keys = list(set_keys) if matcher is CenterSets.own_set else []
    if local_centers is None:
        matches = _match_in_tiles(
            points, centers, matcher, set_keys, join_keys, keep, tie_break
        )
        return matches.select(*_match_schema(points, centers, keep).names)
    center_sets = CenterSets(local_centers, set_keys, tie_break)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from center_sets.rows(matcher(center_sets, batch), keep)

    projected = points.select(*dict.fromkeys([*keep, *join_keys, "features"]))
    return projected.mapInArrow(match_batches, _match_schema(points, centers, keep))


def _match_in_tiles(
    points: DataFrame,
    centers: DataFrame,
    matcher: Matcher,
    set_keys: Sequence[str],
    join_keys: list[str],
    keep: Sequence[str],
    tie_break: str,
) -> DataFrame:
    """Run a block nested-loop join over task-sized partitions and keep each point's best match."""
    num_parts_sql = f"ceil({GROUP_VALUE_COUNT_SQL} / {TASK_VALUES.of(points)})"
    point_parts = snapshot(aggregate(points, join_keys, _point_parts=num_parts_sql))
    center_parts = snapshot(
        aggregate(centers, join_keys, _center_parts=num_parts_sql),
        most="max(_center_parts)",
    )
    tile_keys = [*join_keys, "_point_part", "_center_part"]

    def replicate_to_tiles(
        df: DataFrame, id_col: str, part_col: str, other_part_col: str
    ) -> DataFrame:
        return lookup_join(
            lookup_join(df, point_parts, join_keys), center_parts, join_keys
        ).selectExpr(
            *df.columns,
            f"pmod(xxhash64({id_col}), {part_col}s) AS {part_col}",
            f"explode(sequence(0L, {other_part_col}s - 1)) AS {other_part_col}",
        )

    point_columns = ["_point", *keep]
    points = points.selectExpr(
        "id AS _point", *dict.fromkeys([*keep, *join_keys, "features"])
    )
    schema = _match_schema(points, centers, point_columns)
    arrow_schema = to_arrow_schema(schema)
    center_columns = centers.columns

    def match_tile(tile_points: pa.Table, tile_centers: pa.Table) -> pa.Table:
        if not (tile_points and tile_centers):
            return arrow_schema.empty_table()
        center_sets = CenterSets(
            tile_centers.select(center_columns), set_keys, tie_break
        )
        matches = (
            match
            for batch in tile_points.to_batches()
            for match in matcher(center_sets, batch)
        )
        return pa.Table.from_batches(center_sets.rows(matches, point_columns)).cast(
            arrow_schema
        )

    left = replicate_to_tiles(points, "_point", "_point_part", "_center_part").groupBy(
        *tile_keys
    )
    right = replicate_to_tiles(
        centers, tie_break, "_center_part", "_point_part"
    ).groupBy(*tile_keys)
    matches = left.cogroup(right).applyInArrow(match_tile, schema)
    if center_parts.metrics["most"] == 1:
        return matches
    return top_n_per_group(matches, ["_point", *set_keys], f"dist, {tie_break}", 1)
