"""Fair clustering reports on the labelled points, the proposed centers and the embeddings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.hashing import DEFAULT_SEED
from fairtally.jobs import center_models
from fairtally.operators import (
    assignment,
    center_tuning,
    coresets,
    coverage,
    groups,
    traversal,
)
from fairtally.operators.balanced import assign_balanced_clusters
from fairtally.operators.certified import select_certified_centers
from fairtally.plans.staging import new_scratch_path
from fairtally.sources import tables
from fairtally.sources.feeds import ReplayFeed
from fairtally.streaming.centers import FairCentersJob

NUM_SHARDS = 64
SMALL_QUOTAS = {"A": 4, "B": 3}
LARGE_QUOTAS = {"A": 24, "B": 8}

_CENTER_COLUMNS = ("center_rank", "id AS point_id", "grp")


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in total and in groups A and B."""
    return groups.group_counts(tables.points(spark, data_dir))


def shard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the points evenly into 64 shards by a seeded hash of their id."""
    sharded = coresets.shard_points(
        tables.points(spark, data_dir), NUM_SHARDS, DEFAULT_SEED
    )
    return sharded.selectExpr("id AS point_id", "grp", "shard")


def fair_fft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 4 A and 3 B centers with an exact farthest-first traversal of all points."""
    centers = traversal.fair_fft(tables.points(spark, data_dir), SMALL_QUOTAS)
    return centers.selectExpr(*_CENTER_COLUMNS, "dist")


def fair_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 4 A and 3 B centers in each of 64 shards."""
    coreset = coresets.build_fair_coreset(
        tables.points(spark, data_dir), SMALL_QUOTAS, NUM_SHARDS
    )
    return coreset.selectExpr("shard", *_CENTER_COLUMNS)


def mr_fair_fft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 4 A and 3 B centers from the merged centers of 64 shards."""
    centers = coresets.select_coreset_centers(
        tables.points(spark, data_dir), SMALL_QUOTAS, NUM_SHARDS
    )
    return centers.selectExpr(*_CENTER_COLUMNS, "shard")


def seeded_fair_fft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster in two stages with seeded shards and start points, and return each point's ranks."""
    points = tables.points(spark, data_dir)
    ranked = coresets.add_two_stage_ranks(
        points, SMALL_QUOTAS, NUM_SHARDS, DEFAULT_SEED
    )
    return ranked.selectExpr(
        "id AS point_id", "grp", "shard", "shard_rank", "center_rank"
    )


def certified_fair_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 12 A and 12 B centers whose radius is provably at most three times the optimum."""
    centers = select_certified_centers(
        tables.points(spark, data_dir), {"A": 12, "B": 12}
    )
    row_number_sql = "row_number() OVER (PARTITION BY grp ORDER BY id) AS center_no"
    return centers.selectExpr(
        "grp", row_number_sql, "id AS point_id", "radius", "lower_bound"
    )


def coreset_tree_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select centers by merging 4096 shards into 256, 16 and one, and report their radius."""
    points = tables.points(spark, data_dir)
    centers = coresets.select_coreset_tree_centers(
        points, SMALL_QUOTAS, levels=[4096, 256, 16]
    )
    return coverage.with_radius(points, centers).selectExpr(*_CENTER_COLUMNS, "radius")


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest proposed center across all plans, and the distance to it."""
    centers = tables.proposed_centers(spark, data_dir).select("center_id", "features")
    points = tables.points(spark, data_dir)
    assigned = assignment.nearest_center(points, centers, tie_break="center_id")
    return assigned.withColumnRenamed("id", "point_id")


def kcenter_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each proposed plan by the maximum distance from a point to its nearest center."""
    proposals = tables.read(spark, data_dir, "proposed_centers")
    return coverage.compute_plan_radii(
        tables.points(spark, data_dir), proposals, tables.VALID_POINT_PREDICATE
    )


def group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's distance to any center and to same-group centers, per proposed plan."""
    centers = tables.proposed_centers(spark, data_dir)
    return coverage.group_coverage(
        tables.points(spark, data_dir), centers, labels=["A", "B"]
    )


def coverage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distances within which each plan covers 50%, 90%, 99% and 99.9% of points."""
    points = tables.points(spark, data_dir)
    centers = tables.proposed_centers(spark, data_dir)
    return coverage.coverage_quantiles(points, centers, permilles=[500, 900, 990, 999])


def fair_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 24 A and 8 B centers and each point's cluster assignment."""
    points = tables.points(spark, data_dir)
    output_dir = new_scratch_path(spark, "clusters")
    assigned = center_models.publish_clusters(
        points, output_dir, LARGE_QUOTAS, NUM_SHARDS
    )
    return assigned.withColumnRenamed("id", "point_id")


def weighted_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each shard's centers, weighted by how many of the shard's points they represent."""
    points = tables.points(spark, data_dir)
    output_dir = new_scratch_path(spark, "coreset")
    coreset = center_models.export_coreset(points, output_dir, LARGE_QUOTAS, NUM_SHARDS)
    return coreset.drop("features").withColumnRenamed("id", "point_id")


def cluster_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, group composition and spread of each of 32 fair clusters."""
    balance = coverage.summarize_cluster_balance(
        *_load_points_and_centers(spark, data_dir)
    )
    return balance.withColumnRenamed("id", "point_id")


def radius_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the radius of the first k of 32 fair centers, for every k."""
    curve = coverage.compute_radius_curve(*_load_points_and_centers(spark, data_dir))
    return curve.selectExpr("center_rank AS k", "id AS point_id", "grp", "radius")


def farthest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 points that are farthest from the nearest of 32 fair centers."""
    farthest = coverage.find_farthest_points(
        *_load_points_and_centers(spark, data_dir), count=100
    )
    return farthest.withColumnRenamed("id", "point_id")


def quota_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five ways to split 32 centers between groups A and B."""
    splits = [(k_a, 32 - k_a) for k_a in (0, 8, 16, 24, 32)]
    return center_tuning.quota_sweep(tables.points(spark, data_dir), splits, NUM_SHARDS)


def shard_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coreset size and radius for shard counts from 4 to 1024."""
    points = tables.points(spark, data_dir)
    return center_tuning.shard_count_sweep(points, SMALL_QUOTAS, [4, 16, 64, 256, 1024])


def shard_seed_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the radius varies across four seeds for partitioning the points into 64 shards."""
    points = tables.points(spark, data_dir)
    return center_tuning.shard_seed_sweep(
        points, SMALL_QUOTAS, NUM_SHARDS, seeds=[1, 2, 3, 4]
    )


def coreset_oversampling_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the radius when each shard oversamples centers by a factor of 1, 2, 4 or 8."""
    points = tables.points(spark, data_dir)
    return center_tuning.oversampling_sweep(
        points, SMALL_QUOTAS, NUM_SHARDS, factors=[1, 2, 4, 8]
    )


def multi_start_fair_fft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse all points from eight different initial centers and flag the best run."""
    runs = center_tuning.run_multi_start(
        tables.points(spark, data_dir), SMALL_QUOTAS, starts=8
    )
    return runs.selectExpr(
        "start_id", "center_rank", "id AS point_id", "radius", "is_best"
    )


def centers_for_target_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add up to 48 A and 16 B centers, until the radius falls to a quarter of its initial value."""
    points = tables.points(spark, data_dir)
    centers = center_tuning.select_centers_for_target_radius(
        points, {"A": 48, "B": 16}, shrink=0.25
    )
    return centers.selectExpr(*_CENTER_COLUMNS, "radius", "reached")


def proportional_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 30 representative embeddings, allocated to labels in proportion to their counts."""
    vectors = tables.embeddings(spark, data_dir)
    representatives = groups.select_proportional_representatives(
        vectors, seats=30, shards=16
    )
    return representatives.selectExpr(
        "center_rank", "id AS vec_id", "grp AS label", "quota", "radius"
    )


def cluster_group_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters on 80% of the points and predict the group of the held-out 20%."""
    points = tables.points(spark, data_dir)
    train_df = points.filter("id % 5 != 0")
    holdout_df = points.filter("id % 5 = 0")
    predictions = groups.predict_groups(train_df, holdout_df, LARGE_QUOTAS)
    return predictions.withColumnRenamed("id", "point_id")


def center_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit centers on the first two thirds of the batches and score the remaining batches."""
    points = tables.points(spark, data_dir, "batch_id")
    model_dir = new_scratch_path(spark, "model")
    train_df, holdout_df = center_models.split_by_batch(points, Fraction(2, 3))
    center_models.fit_model(train_df, model_dir, LARGE_QUOTAS)
    return center_models.score_batches(holdout_df, model_dir)


def stream_fair_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the batches as a stream and list the current centers after each batch."""
    job = FairCentersJob(spark, new_scratch_path(spark, "centers"), SMALL_QUOTAS)
    ReplayFeed(tables.points(spark, data_dir, "batch_id")).send_to(job)
    return job.result().withColumnRenamed("id", "point_id")


def _load_points_and_centers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    points = tables.points(spark, data_dir)
    return points, coresets.select_coreset_centers(points, LARGE_QUOTAS, NUM_SHARDS)


def group_balanced_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 4 A and 3 B centers, keeping each cluster at 0.8 to 1.25 times the overall B share."""
    points = tables.points(spark, data_dir)
    assigned = assign_balanced_clusters(
        points, traversal.fair_fft(points, SMALL_QUOTAS)
    )
    return assigned.withColumnRenamed("id", "point_id")


def fair_mean_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine 24 A and 8 B centers for ten iterations to reduce the highest per-group mean cost."""
    points = tables.points(spark, data_dir)
    output_dir = new_scratch_path(spark, "fair-means")
    assigned = center_models.publish_fair_means(
        points, output_dir, LARGE_QUOTAS, rounds=10
    )
    return assigned.withColumnRenamed("id", "point_id")
