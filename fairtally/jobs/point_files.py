"""Jobs that ingest point files and build clustering reports from the raw text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from fairtally.functions.kernels.farthest import Quotas, validate_quotas
from fairtally.functions.parsing import parse_point_lines, raise_on_parse_errors
from fairtally.operators.coresets import select_coreset_centers, validate_shard_count
from fairtally.operators.coverage import with_radius, with_radius_by_key
from fairtally.operators.groups import group_counts
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import cached, run_concurrently, snapshot
from fairtally.sources.point_files import flag_dimension_mismatches
from fairtally.sources.store import StateStore, Table

POINTS = Table(
    "points", "line_id bigint, file_name string, features array<double>, grp string"
)
QUARANTINE = Table(
    "quarantine", "line_id bigint, file_name string, line string, fault string"
)


def load_points(
    lines: DataFrame,
    output_dir: str,
    by: Sequence[str] = ("file_name",),
    dimension: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write valid lines as points, quarantine the rest with a ``fault``, and return all points.

    Reloading a file overwrites its rows and leaves other files unchanged, so rows are keyed by
    ``file_name`` and ``line_id``. Points grouped by ``by`` must share one ``dimension``, which
    defaults to the most common in the group. In ``strict`` mode any invalid line fails the load,
    and nothing is written.
    """
    _load_batch(lines, output_dir, by, dimension, strict)
    return StateStore(lines.sparkSession, output_dir).read(POINTS)


def _load_batch(
    lines: DataFrame,
    output_dir: str,
    by: Sequence[str],
    dimension: int | None,
    strict: bool,
) -> DataFrame:
    """Load lines as described in :func:`load_points`, returning only this batch's points."""
    store = StateStore(lines.sparkSession, output_dir)
    with cached(parse_point_lines(lines)) as parsed, store.transaction():
        validated = flag_dimension_mismatches(parsed, by, dimension)
        if strict:
            raise_on_parse_errors(validated)
        if store.part_count(POINTS):
            files = snapshot(parsed.select("file_name").distinct())
            for table in (POINTS, QUARANTINE):
                if not lookup_join(
                    store.read(table), files, ["file_name"], "semi"
                ).isEmpty():
                    store.replace(
                        table,
                        lookup_join(store.read(table), files, ["file_name"], "anti"),
                    )
        points, _ = run_concurrently(
            lines.sparkSession,
            partial(store.add, POINTS, validated.filter("fault IS NULL")),
            partial(store.add, QUARANTINE, validated.filter("fault IS NOT NULL")),
        )
    return points


def clustering_report(
    lines: DataFrame,
    output_dir: str,
    quotas: Quotas,
    shards: int,
    seed: int | None = None,
    dimension: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the lines as one point set and select its centers in two stages.

    Returns one row per center, including the group counts and the covering radius.
    """
    validate_quotas(quotas)
    validate_shard_count(shards)
    loaded = _load_batch(lines, output_dir, (), dimension, strict)
    points = loaded.selectExpr("line_id AS id", "features", "grp")
    centers = with_radius(points, select_coreset_centers(points, quotas, shards, seed))
    counts = group_counts(points).selectExpr("struct(*)").scalar()
    return centers.withColumn("counts", counts).selectExpr(
        "center_rank", "id AS line_id", "features", "grp", "counts.*", "radius"
    )


def clustering_per_file(
    lines: DataFrame,
    output_dir: str,
    quotas: Quotas,
    shards: int,
    seed: int | None = None,
    dimension: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cluster each file independently in the same Spark jobs, omitting files with no centers."""
    validate_quotas(quotas)
    validate_shard_count(shards)
    loaded = _load_batch(lines, output_dir, ["file_name"], dimension, strict)
    points = loaded.withColumnRenamed("line_id", "id")
    centers = select_coreset_centers(points, quotas, shards, seed, by=["file_name"])
    return with_radius_by_key(points, centers, "file_name").selectExpr(
        "file_name", "center_rank", "id AS line_id", "grp", "n", "radius"
    )
