"""Fixed-radius neighbour counts for 2D points, without materializing pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from fairtally.functions.kernels.discs import DISTANCE_TOLERANCE, tile_sums
from fairtally.functions.sql import aggregate, double
from fairtally.functions.vectors import group_count_aggregates, is_valid_point
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import TASK_VALUES
from fairtally.plans.staging import Snapshot, checkpoint, snapshot

# At this cell width, a location is replicated to 1.25 neighbouring cells on average.
_CELL_WIDTH_IN_RADII = 4

# Approximate number of values a task holds per location in a bucket, including working copies.
_VALUES_PER_LOCATION = 64

LOCATION_KEY = ["x", "y"]
_CELL_KEY = ["column", "row"]
TILE_KEY = [*_CELL_KEY, "low", "high"]


def count_neighbours(points: DataFrame, radius: float) -> DataFrame:
    """Return ``(id, grp, n, n_a, n_b)``: total, A and B counts of other points within ``radius``.

    The counts are exact, the radius is inclusive, and points at the same location are neighbours.
    A point that does not have two finite coordinates raises an error.

    Identical points are aggregated into one weighted location, so a hotspot takes a single row.
    Each location belongs to one grid cell and is replicated to the cells whose border it is near.
    A cell with more locations than a task can hold is split into tiles.
    """
    planar_points = prepare_planar_points(points, radius)
    locations = snapshot(
        aggregate(planar_points, LOCATION_KEY, **group_count_aggregates())
    )
    neighbour_counts = snapshot(
        sum_within_radius(locations, list(group_count_aggregates()), radius)
    )
    return lookup_join(planar_points, neighbour_counts, LOCATION_KEY).selectExpr(
        "id",
        "grp",
        "n - 1 AS n",
        "n_a - int(grp <=> 'A') AS n_a",
        "n_b - int(grp <=> 'B') AS n_b",
    )


def prepare_planar_points(points: DataFrame, radius: float) -> DataFrame:
    """Validate the points and search radius, and checkpoint the points as ``(id, grp, x, y)``."""
    if not 1e-150 <= radius <= 1e150:
        raise ValueError(f"the radius must be from 1e-150 to 1e150, not {radius}")
    error_sql = "raise_error('points must have two finite coordinates')"
    x_sql = f"IF({is_valid_point('features', 2)}, features[0], {error_sql}) AS x"
    return checkpoint(points.selectExpr("id", "grp", x_sql, "get(features, 1) AS y"))


def sum_within_radius(
    locations: Snapshot, weights: Sequence[str], radius: float, asking: str = "true"
) -> DataFrame:
    """Sum ``weights`` within the radius of each location matching ``asking``, including its own."""
    tiled = (
        assign_spatial_tiles(locations, radius, asking)
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
    )
    schema = locations.frame.select(*LOCATION_KEY, *weights).schema
    partial_sums = tiled.mapInArrow(
        partial(tile_sums, TILE_KEY, weights, radius), schema
    )
    return aggregate(
        partial_sums, LOCATION_KEY, **{name: f"sum({name})" for name in weights}
    )


def assign_spatial_tiles(
    locations: Snapshot, radius: float, asking: str = "true", counting: str = "true"
) -> DataFrame:
    """Assign locations to tiles so that each nearby query-candidate pair shares exactly one tile.

    The SQL predicates ``asking`` and ``counting`` select the query (``asks``) and candidate
    (``counts``) locations. A cell's locations are hash-bucketed separately for each role, so a
    dense set of candidates with few queries is not replicated across tiles. A tile pairs query
    bucket ``low`` with candidate bucket ``high``.
    """
    cell_width = double(_CELL_WIDTH_IN_RADII * radius)
    margin = double(radius * (1 + DISTANCE_TOLERANCE))

    def explode_cells_sql(axis: str) -> str:
        indices = (
            f"floor(({axis} + {offset}) / {cell_width})"
            for offset in ("0", f"-{margin}", margin)
        )
        return f"posexplode(array_distinct(array({', '.join(indices)})))"

    replicated = locations.frame.selectExpr(
        "*", f"{explode_cells_sql('x')} AS (across, column)"
    )
    replicated = replicated.selectExpr("*", f"{explode_cells_sql('y')} AS (down, row)")
    is_own_cell = "across + down = 0"
    replicated = replicated.selectExpr(
        "*", f"{is_own_cell} AND ({asking}) AS asks", f"{counting} AS counts"
    )
    bucket_size = max(1, TASK_VALUES.of(replicated) // _VALUES_PER_LOCATION)
    if locations.rows <= bucket_size:
        bucketed = replicated.selectExpr("*", "1L AS lows", "1L AS highs")
    else:
        lows_sql, highs_sql = (
            f"ceil(count_if({role}) / {bucket_size})" for role in ("asks", "counts")
        )
        skewed_cells = aggregate(
            replicated, _CELL_KEY, lows=lows_sql, highs=highs_sql
        ).filter("lows > 1 OR highs > 1")
        bucketed = lookup_join(
            replicated, snapshot(skewed_cells), _CELL_KEY, "left"
        ).fillna(1, ["lows", "highs"])

    bucket_exprs = (
        f"pmod(xxhash64(x, y), {axis}s) AS own_{axis}" for axis in ("low", "high")
    )
    # Replicate each location across its row of the cell's tile grid, then the rest of its column.
    steps_sql = "explode(sequence(0L, lows + highs - 2)) AS step"
    exploded = bucketed.filter("lows > 0 AND highs > 0").selectExpr(
        "*", *bucket_exprs, steps_sql
    )
    low_sql = "(own_low + greatest(0, step - highs + 1)) % lows AS low"
    tiled = exploded.selectExpr(
        "*", low_sql, "IF(step < highs, step, own_high) AS high"
    )
    role_exprs = (
        "asks AND low = own_low AS asks",
        "counts AND high = own_high AS counts",
    )
    return tiled.selectExpr(*locations.frame.columns, *TILE_KEY, *role_exprs).filter(
        "asks OR counts"
    )
