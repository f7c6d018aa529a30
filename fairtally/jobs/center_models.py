"""Jobs that persist clustering results: assignments, weighted coresets and models for scoring."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fairtally.functions.kernels.farthest import Quotas
from fairtally.functions.sql import aggregate
from fairtally.operators.assignment import nearest_center
from fairtally.operators.coresets import select_coreset_centers, weighted_coreset
from fairtally.operators.coverage import assign_clusters, compute_covering_radius
from fairtally.operators.fair_means import fit_fair_centroids, compute_group_costs
from fairtally.operators.frequency import find_cutoff_batch
from fairtally.operators.outliers import select_robust_centers
from fairtally.operators.traversal import traverse
from fairtally.plans.staging import cached, snapshot
from fairtally.sources.store import StateStore, Table

CENTERS = Table(
    "centers", "center_rank int, id bigint, features array<double>, grp string"
)
ASSIGNMENTS = Table(
    "assignments", "id bigint, center_rank int, center_point_id bigint, dist double"
)
ASSIGNMENTS_WITH_OUTLIERS = Table(
    "assignments", f"{ASSIGNMENTS.schema}, is_outlier boolean, radius double"
)
CENTROIDS = Table("centroids", "center_rank int, features array<double>")
ASSIGNMENTS_WITH_COST = Table(
    "assignments", "id bigint, grp string, center_rank int, group_cost double"
)
CORESET = Table(
    "coreset",
    "id bigint, shard int, features array<double>, grp string, "
    "weight bigint, weight_a bigint, weight_b bigint, reach double",
)


def publish_clusters(
    points: DataFrame, output_dir: str, quotas: Quotas, shards: int
) -> DataFrame:
    """Atomically write two-stage centers and cluster assignments; return the assignments."""
    store = StateStore(points.sparkSession, output_dir)
    with store.transaction():
        centers = store.replace(CENTERS, select_coreset_centers(points, quotas, shards))
        return store.replace(ASSIGNMENTS, assign_clusters(points, centers))


def publish_clusters_with_outliers(
    points: DataFrame, output_dir: str, quotas: Quotas, outlier_fraction: Fraction
) -> DataFrame:
    """Write centers and assignments, leaving up to ``outlier_fraction`` of the points uncovered.

    Returns the assignments, with ``is_outlier`` and the ``radius`` that covers all other points.
    """
    if not 0 <= outlier_fraction < 1:
        raise ValueError(
            f"the share of outliers must be at least 0 and below 1, not {outlier_fraction}"
        )
    store = StateStore(points.sparkSession, output_dir)
    with cached(points) as points, store.transaction():
        solution = select_robust_centers(
            points, quotas, math.floor(outlier_fraction * points.count())
        )
        assignments = assign_clusters(points, store.replace(CENTERS, solution.centers))
        outlier_columns = {
            "is_outlier": solution.is_outlier,
            "radius": lit(solution.radius).cast("double"),
        }
        return store.replace(
            ASSIGNMENTS_WITH_OUTLIERS, assignments.withColumns(outlier_columns)
        )


def publish_fair_means(
    points: DataFrame, output_dir: str, quotas: Quotas, rounds: int
) -> DataFrame:
    """Fit fair centroids from farthest-first centers, and write the centroids and assignments.

    Returns the assignments, with the cost of each point's group.
    """
    store = StateStore(points.sparkSession, output_dir)
    with store.transaction():
        centroids = fit_fair_centroids(points, traverse(points, quotas), rounds)
        assignments = compute_group_costs(points, store.replace(CENTROIDS, centroids))
        return store.replace(ASSIGNMENTS_WITH_COST, assignments)


def export_coreset(
    points: DataFrame, output_dir: str, quotas: Quotas, shards: int
) -> DataFrame:
    """Write and return a weighted coreset, a small representative subset of the points."""
    store = StateStore(points.sparkSession, output_dir)
    with store.transaction():
        return store.replace(CORESET, weighted_coreset(points, quotas, shards))


def split_by_batch(
    points: DataFrame, fraction: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Split points into the earliest ``fraction`` of batches, rounded up, and the remainder."""
    if not 0 < fraction <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {fraction}")
    batches = snapshot(
        points.select("batch_id").distinct().selectExpr("*", "1 AS batch_size")
    )
    cutoff_batch_id = find_cutoff_batch(
        batches.frame, math.ceil(fraction * batches.rows)
    )
    is_early = col("batch_id") <= cutoff_batch_id
    return points.filter(is_early), points.filter(~is_early)


def fit_model(training: DataFrame, model_dir: str, quotas: Quotas) -> None:
    """Fit centers by farthest-first traversal and save them with the quotas and training radius."""
    store = StateStore(training.sparkSession, model_dir)
    with store.transaction():
        centers = store.replace(
            CENTERS, traverse(training.select("id", "features", "grp"), quotas)
        )
        (metrics,) = compute_covering_radius(training, centers).collect()
        store.progress.update(quotas=dict(quotas), train_radius=metrics.radius)


def score_batches(points: DataFrame, model_dir: str) -> DataFrame:
    """Return each batch's radius under a saved model and its count outside the training radius."""
    store = StateStore(points.sparkSession, model_dir)
    if "train_radius" not in store.progress:
        raise FileNotFoundError(f"no model is saved in {model_dir}")
    assignments = nearest_center(
        points, store.read(CENTERS).drop("id", "grp"), keep=["batch_id"]
    )
    train_radius = lit(store.progress["train_radius"]).cast("double")
    return aggregate(
        assignments.filter("dist IS NOT NULL").withColumn("learned", train_radius),
        ["batch_id"],
        n="count(*)",
        radius="max(dist)",
        n_outside="count_if(dist > learned)",
        train_radius="max(learned)",
    )
