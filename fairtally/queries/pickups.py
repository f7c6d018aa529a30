"""Reports on ride pickups and the depots that serve them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from fairtally.jobs import center_models, sketch_archive
from fairtally.operators import (
    areas,
    center_tuning,
    density,
    neighbours,
    quantiles,
    sites,
)
from fairtally.plans.staging import new_scratch_path, snapshot
from fairtally.sources import tables
from fairtally.sources.feeds import LiveFeed, ReplayFeed
from fairtally.streaming.centers import DailyCentersJob, DepotLoadJob

SITE_QUOTAS = {"A": 8, "B": 4}


def price_of_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 8 A and 8 B centers with 16 centers selected without group quotas."""
    pickups = tables.pickups(spark, data_dir, copies=True)
    return center_tuning.price_of_fairness(pickups, {"A": 8, "B": 8})


def fair_clustering_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 8 A and 4 B centers, allowing up to 1% outliers, and assign every pickup."""
    pickups = tables.pickups(spark, data_dir)
    output_dir = new_scratch_path(spark, "clusters")
    assignments = center_models.publish_clusters_with_outliers(
        pickups, output_dir, SITE_QUOTAS, Fraction(1, 100)
    )
    return assignments.withColumnsRenamed(
        {"id": "pickup_id", "center_point_id": "center_pickup_id"}
    )


def nearest_other_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each A pickup with the nearest B pickup, and vice versa."""
    matches = neighbours.nearest_other_group(
        tables.pickups(spark, data_dir), ("A", "B")
    )
    return matches.withColumnsRenamed(
        {"id": "pickup_id", "other_id": "other_pickup_id"}
    )


def pickup_daily_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the pickups in bounded micro-batches and maintain 8 A and 4 B centers per day."""
    job = DailyCentersJob(spark, new_scratch_path(spark, "daily-centers"), SITE_QUOTAS)
    ReplayFeed(tables.read(spark, data_dir, "pickups"), deliveries=3).send_to(job)
    return job.result().selectExpr(
        "day", "center_rank", "id AS pickup_id", "grp", "radius"
    )


def pickup_center_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the previous day's centers cover each day's pickups."""
    return sites.compute_center_drift(
        tables.pickups(spark, data_dir, "day"), SITE_QUOTAS
    )


def stream_depot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign streamed pickups to their nearest depot and return each depot's daily load."""
    job = DepotLoadJob(
        spark, new_scratch_path(spark, "depot-load"), tables.depots(spark, data_dir)
    )
    LiveFeed(tables.read_stream(spark, data_dir, "pickups")).send_to(job)
    return job.result()


def extend_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 8 A and 4 B new sites farthest from the existing depots."""
    pickups = tables.pickups(spark, data_dir, copies=True)
    depots = tables.depots(spark, data_dir)
    new_sites = sites.extend_depots(pickups, depots, SITE_QUOTAS)
    return new_sites.selectExpr(
        "center_rank", "id AS pickup_id", "grp", "dist", "radius"
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 1/200-degree grid cells with at least 0.2% of pickups, and their nearest depot."""
    pickups = tables.pickups(spark, data_dir)
    depots = tables.depots(spark, data_dir)
    return sites.find_hotspots(pickups, depots, cells_per_degree=200, share=0.002)


def pickup_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pickup's neighbours within 0.00205 degrees, in total and per group."""
    neighbour_counts = density.count_neighbours(
        tables.pickups(spark, data_dir), radius=0.00205
    )
    return neighbour_counts.withColumnRenamed("id", "pickup_id")


def pickup_dense_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups by density, requiring 0.05% of them (at least 4) within 0.00205 degrees."""
    pickups = snapshot(tables.pickups(spark, data_dir))
    assignments = areas.find_dense_areas(
        pickups.frame, 0.00205, min_points=max(4, pickups.rows // 2000)
    )
    return assignments.selectExpr("id AS pickup_id", "grp", "role", "area_id")


def pickup_period_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sketches of the nearest-depot distance, then estimate each period's quantiles."""
    pickups = tables.pickups(spark, data_dir, "day")
    sketch_dir = new_scratch_path(spark, "distances")
    sketch_archive.save_daily_distances(
        pickups, tables.depots(spark, data_dir), sketch_dir
    )
    sketches = sketch_archive.load_daily_distances(spark, sketch_dir)
    return quantiles.estimate_quantiles_for_all_periods(sketches, [500, 900, 990])
