"""Split the pairwise comparisons within a cell into bounded-size tiles to handle skewed cells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import Limit
from fairtally.plans.staging import snapshot

# Approximate maximum number of rows on each side of a tile.
TILE_ROWS = Limit("spark.fairtally.tileRows", 4096)

TILE_KEY = ("cell", "low", "high")


def assign_tiles(
    df: DataFrame, guest: str | None = None, slice_rows: int | None = None
) -> DataFrame:
    """Assign rows with a ``cell`` and ``node`` id to tiles, sorted by ``TILE_KEY`` and ``second``.

    The rows of a cell are hashed into slices, and each tile pairs the slices ``low`` and
    ``high``. If they are equal, the caller should compare the tile's rows with each other;
    otherwise it should compare the non-``second`` rows with the ``second`` rows. This covers
    every pair in a cell exactly once. Rows matching the SQL predicate ``guest`` are probe-only:
    they are paired with the cell's other rows but not with each other. A slice holds up to about
    ``slice_rows`` rows (default ``TILE_ROWS``). The input is scanned twice.
    """
    max_rows = slice_rows or TILE_ROWS.of(df)
    is_probe = guest or "false"
    slice_counts = aggregate(
        df,
        ["cell"],
        _own=f"greatest(1, ceil(count_if(NOT {is_probe}) / {max_rows}))",
        _visiting=f"ceil(count_if({is_probe}) / {max_rows})",
    )
    split_cells = snapshot(slice_counts.filter("_own + _visiting > 1"))
    joined_df = lookup_join(df, split_cells, ["cell"], "left").fillna(
        {"_own": 1, "_visiting": 0}
    )
    hash_sql = "xxhash64(cell, node)"
    paired_df = joined_df.selectExpr(
        *df.columns,
        f"IF({is_probe}, _own + pmod({hash_sql}, _visiting), pmod({hash_sql}, _own)) AS _slice",
        f"explode(sequence(0L, _own - 1 + IF({is_probe}, 0, _visiting))) AS _partner",
    )
    tiles = paired_df.selectExpr(
        *df.columns,
        "least(_slice, _partner) AS low",
        "greatest(_slice, _partner) AS high",
        "_slice > _partner AS second",
    )
    # A total order ensures that a retried task produces the same spanning forest.
    return tiles.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "second", "node"
    )
