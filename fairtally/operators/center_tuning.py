"""Parameter sweeps for tuning quotas, shard counts, start points and the number of centers.

The configurations in a sweep share scans and shuffles instead of running as separate Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from fairtally.functions.kernels.farthest import Quotas, TraversalConfig
from fairtally.functions.sql import aggregate, create_parameter_df
from fairtally.functions.vectors import group_count_aggregates
from fairtally.operators.coresets import (
    drop_traversal_columns,
    shard_id_sql,
    shard_points,
)
from fairtally.operators.coverage import compute_covering_radius, compute_radius_curve
from fairtally.operators.traversal import filter_eligible, traverse_runs
from fairtally.plans.staging import checkpoint, snapshot


def quota_sweep(
    points: DataFrame, splits: Sequence[tuple[int, int]], shards: int
) -> DataFrame:
    """Return the center count per group and the radius for each ``(k_a, k_b)``."""
    configs = [TraversalConfig({"A": k_a, "B": k_b}) for k_a, k_b in splits]
    coresets = traverse_runs(shard_points(points, shards), configs, ["shard"])
    max_coreset_rows = shards * max(config.size for config in configs)
    centers = traverse_runs(
        drop_traversal_columns(coresets), configs, ["run"], max_coreset_rows
    )
    k_a, k_b = zip(*splits, strict=True)
    report = _score_runs(points, centers, "k_a int, k_b int", k_a=k_a, k_b=k_b)
    return report.select("k_a", "k_b", "centers_a", "centers_b", "radius")


def shard_count_sweep(
    points: DataFrame, quotas: Quotas, shard_counts: Sequence[int]
) -> DataFrame:
    """Return the coreset size and final radius for each shard count."""
    shard_exprs = [shard_id_sql(shards) for shards in shard_counts]
    coresets = _build_coreset_per_sharding(points, quotas, shard_exprs)
    max_coreset_rows = max(shard_counts) * sum(quotas.values())
    return _score_coresets(
        points, coresets, quotas, max_coreset_rows, "shards", shard_counts
    )


def shard_seed_sweep(
    points: DataFrame, quotas: Quotas, shards: int, seeds: Sequence[int]
) -> DataFrame:
    """Return the coreset size and final radius for each sharding seed."""
    coresets = _build_coreset_per_sharding(
        points, quotas, [shard_id_sql(shards, seed) for seed in seeds]
    )
    return _score_coresets(
        points, coresets, quotas, shards * sum(quotas.values()), "seed", seeds
    )


def oversampling_sweep(
    points: DataFrame, quotas: Quotas, shards: int, factors: Sequence[int]
) -> DataFrame:
    """Return the coreset size and final radius with per-shard quotas scaled by each factor."""
    configs = [
        TraversalConfig({label: quota * factor for label, quota in quotas.items()})
        for factor in factors
    ]
    coresets = traverse_runs(shard_points(points, shards), configs, ["shard"])
    max_coreset_rows = shards * max(config.size for config in configs)
    return _score_coresets(
        points, coresets, quotas, max_coreset_rows, "factor", factors
    )


def run_multi_start(points: DataFrame, quotas: Quotas, starts: int) -> DataFrame:
    """Traverse from each of the smallest eligible ids and flag the run with the smallest radius."""
    start_points = (
        filter_eligible(points, [TraversalConfig(quotas)])
        .select("id")
        .orderBy("id")
        .limit(starts)
    )
    start_ids = [row.id for row in start_points.collect()]
    centers = checkpoint(
        traverse_runs(points, [TraversalConfig(quotas, first_id=i) for i in start_ids])
    )
    radii = (
        compute_covering_radius(points, centers, ["run"])
        .select("radius", "run")
        .collect()
    )
    run_results = create_parameter_df(
        points.sparkSession,
        "run int, start_id bigint, radius double, is_best boolean",
        run=[row.run for row in radii],
        start_id=[start_ids[row.run] for row in radii],
        radius=[row.radius for row in radii],
        is_best=[row == min(radii) for row in radii],
    )
    return centers.join(broadcast(run_results), "run").drop("run")


def price_of_fairness(points: DataFrame, quotas: Quotas) -> DataFrame:
    """Compare a quota-constrained traversal with a group-blind one that has the same budget."""
    configs = [
        TraversalConfig(quotas),
        TraversalConfig({}, others=sum(quotas.values())),
    ]
    centers = traverse_runs(points, configs)
    report = checkpoint(
        _score_runs(points, centers, "method string", method=["fair", "blind"])
    )
    blind_radius = report.filter("method = 'blind'").select("radius").scalar()
    return report.withColumn("blind_radius", blind_radius).selectExpr(
        "method",
        "centers_a",
        "centers_b",
        "centers - centers_a - centers_b AS centers_other",
        "radius",
        "try_divide(radius, blind_radius) AS ratio",
    )


def select_centers_for_target_radius(
    points: DataFrame, quotas: Quotas, shrink: float
) -> DataFrame:
    """Add centers until the radius is at most ``shrink`` times the single-center radius.

    The traversal stops early once all eligible points are within the target radius. It is rerun
    without early stopping only if a point whose group has no quota is still outside that radius.
    """
    for config in (TraversalConfig(quotas, stop_share=shrink), TraversalConfig(quotas)):
        centers = traverse_runs(points, [config]).drop("run")
        curve = snapshot(
            compute_radius_curve(points, centers),
            first="max(radius)",
            last="min(radius)",
        )
        target_radius = shrink * (curve.metrics["first"] or 0.0)
        if curve.rows in (0, config.size) or curve.metrics["last"] <= target_radius:
            break
    flagged = curve.frame.withColumn("reached", col("radius") <= target_radius)
    max_rank = flagged.selectExpr("count_if(NOT reached) + 1").scalar()
    return flagged.filter(col("center_rank") <= max_rank)


def _build_coreset_per_sharding(
    points: DataFrame, quotas: Quotas, shard_exprs: Sequence[str]
) -> DataFrame:
    sharded = points.selectExpr(
        "*", f"posexplode(array({', '.join(shard_exprs)})) AS (run, shard)"
    )
    return traverse_runs(
        sharded, [TraversalConfig(quotas)] * len(shard_exprs), ["run", "shard"]
    )


def _score_runs(
    points: DataFrame, centers: DataFrame, schema: str, **settings: Sequence
) -> DataFrame:
    """Return one row per run with its settings, center count per group and radius."""
    centers = checkpoint(centers)
    run_ids = range(len(next(iter(settings.values()))))
    report = create_parameter_df(
        points.sparkSession, f"run int, {schema}", run=run_ids, **settings
    )
    count_aggs = group_count_aggregates("centers")
    for run_stats in (
        aggregate(centers, ["run"], **count_aggs),
        compute_covering_radius(points, centers, ["run"]),
    ):
        report = report.join(broadcast(run_stats), "run", "left")
    return report.fillna(0, list(count_aggs))


def _score_coresets(
    points: DataFrame,
    coresets: DataFrame,
    quotas: Quotas,
    max_coreset_rows: int,
    param_name: str,
    param_values: Sequence[int],
) -> DataFrame:
    """Select centers from each run's coreset under the base quotas and report size and radius."""
    coresets = checkpoint(drop_traversal_columns(coresets))
    centers = traverse_runs(
        coresets,
        [TraversalConfig(quotas)] * len(param_values),
        ["run"],
        max_coreset_rows,
    )
    sizes = aggregate(coresets, ["run"], size="count(*)")
    report = _score_runs(
        points, centers, f"{param_name} int", **{param_name: param_values}
    )
    return report.join(broadcast(sizes), "run", "left").selectExpr(
        param_name,
        "coalesce(size, 0) AS coreset_size",
        "centers AS n_centers",
        "radius",
    )
