"""Coreset-based clustering: select centers per shard, then traverse the union of those centers.

Shard membership affects the result, so the shard is an explicit column and never depends on how
Spark partitions the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairtally.functions.hashing import seeded_hash
from fairtally.functions.kernels.farthest import Quotas
from fairtally.functions.sql import aggregate
from fairtally.functions.vectors import group_count_aggregates
from fairtally.operators.assignment import assign_nearest_by_key
from fairtally.operators.traversal import traverse, with_start_draws
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import checkpoint, snapshot


def validate_shard_count(shards: int) -> None:
    """Raise ``ValueError`` if the shard count is less than 1."""
    if shards < 1:
        raise ValueError(f"the shard count must be at least 1, not {shards}")


def shard_id_sql(shards: int, seed: int | None = None) -> str:
    """Return SQL for a point's shard: its id, or the id's hash if seeded, modulo ``shards``.

    Use a seed when the ids follow a pattern that would skew the shard sizes.
    """
    validate_shard_count(shards)
    shard_key = "id" if seed is None else seeded_hash(seed, "id")
    return f"int(pmod({shard_key}, {shards}))"


def shard_points(points: DataFrame, shards: int, seed: int | None = None) -> DataFrame:
    """Add a ``shard`` column; see :func:`shard_id_sql`."""
    return points.withColumn("shard", expr(shard_id_sql(shards, seed)))


def build_fair_coreset(
    points: DataFrame,
    quotas: Quotas,
    shards: int,
    seed: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select centers within each shard under the full quotas, separately for each ``by`` group.

    The seed determines the shard assignment and each traversal's start point.
    """
    sharded = with_start_draws(shard_points(points, shards, seed), seed)
    return traverse(sharded, quotas, [*by, "shard"])


def select_coreset_centers(
    points: DataFrame,
    quotas: Quotas,
    shards: int,
    seed: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select centers in two stages: per shard, then over the union of the shards' centers."""
    return _traverse_merged_coreset(
        build_fair_coreset(points, quotas, shards, seed, by), quotas, shards, seed, by
    )


def add_two_stage_ranks(
    points: DataFrame, quotas: Quotas, shards: int, seed: int | None = None
) -> DataFrame:
    """Add ``shard``, ``shard_rank`` and ``center_rank``; ranks are null for unselected points."""
    coreset = checkpoint(build_fair_coreset(points, quotas, shards, seed))
    centers = _traverse_merged_coreset(coreset, quotas, shards, seed).select(
        "id", "center_rank"
    )
    ranks = coreset.selectExpr("id", "center_rank AS shard_rank").join(
        centers, "id", "left"
    )
    return lookup_join(
        shard_points(points, shards, seed), snapshot(ranks), ["id"], "left"
    )


def _traverse_merged_coreset(
    coreset: DataFrame,
    quotas: Quotas,
    shards: int,
    seed: int | None,
    by: Sequence[str] = (),
) -> DataFrame:
    merged = with_start_draws(drop_traversal_columns(coreset), seed, stage=1)
    return traverse(merged, quotas, by, max_group_rows=shards * sum(quotas.values()))


def select_coreset_tree_centers(
    points: DataFrame, quotas: Quotas, levels: Sequence[int]
) -> DataFrame:
    """Merge coresets hierarchically over decreasing shard counts to keep each merge small."""
    centers = build_fair_coreset(points, quotas, levels[0])
    for input_shards, output_shards in pairwise([*levels, 1]):
        fan_in = input_shards // math.gcd(input_shards, output_shards)
        resharded = shard_points(drop_traversal_columns(centers), output_shards)
        centers = traverse(resharded, quotas, ["shard"], fan_in * sum(quotas.values()))
    return centers.drop("shard")


def weighted_coreset(
    points: DataFrame, quotas: Quotas, shards: int, seed: int | None = None
) -> DataFrame:
    """Return the coreset with each center's point count (``weight``) and radius (``reach``).

    Each point is assigned to the nearest center in its own shard.
    """
    coreset = checkpoint(build_fair_coreset(points, quotas, shards, seed).drop("dist"))
    assignments = assign_nearest_by_key(
        shard_points(points, shards, seed),
        coreset.select("shard", "center_rank", "features"),
        "shard",
        keep=["grp"],
    )
    count_aggs = group_count_aggregates("weight")
    weights = aggregate(
        assignments, ["shard", "center_rank"], **count_aggs, reach="max(dist)"
    )
    return coreset.join(weights, ["shard", "center_rank"], "left").fillna(
        0, list(count_aggs)
    )


def drop_traversal_columns(centers: DataFrame) -> DataFrame:
    """Drop the columns added by a traversal so that its centers can be traversed again."""
    return centers.drop("center_rank", "dist")
