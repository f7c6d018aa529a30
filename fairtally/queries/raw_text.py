"""Reports that load, cluster and audit raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairtally.jobs import point_files
from fairtally.operators import audits
from fairtally.plans.staging import new_scratch_path
from fairtally.queries.clustering import SMALL_QUOTAS, NUM_SHARDS
from fairtally.sources import tables


def fair_clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a 4-dimensional point set and report its counts, 4 A and 3 B centers and radius."""
    lines = tables.read(spark, data_dir, "point_lines")
    output_dir = new_scratch_path(spark, "points")
    return point_files.clustering_report(
        lines, output_dir, SMALL_QUOTAS, NUM_SHARDS, dimension=4
    )


def fair_clustering_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 4 A and 3 B centers and the radius for each uploaded file, using four shards."""
    lines = tables.read(spark, data_dir, "upload_lines")
    output_dir = new_scratch_path(spark, "points")
    return point_files.clustering_per_file(lines, output_dir, SMALL_QUOTAS, shards=4)


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files into a typed table of points, quarantining invalid lines."""
    lines = tables.read(spark, data_dir, "upload_lines")
    return point_files.load_points(lines, new_scratch_path(spark, "points"))


def point_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every uploaded file."""
    return audits.audit_point_files(tables.read(spark, data_dir, "upload_lines"))


def item_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replayed and invalid lines in each batch."""
    return audits.audit_item_lines(tables.read(spark, data_dir, "item_lines"))
