"""Streaming jobs that incrementally update centers and depot loads as points arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.kernels.farthest import Quotas, validate_quotas
from fairtally.functions.sql import aggregate
from fairtally.functions.vectors import group_count_aggregates
from fairtally.operators.assignment import nearest_center
from fairtally.operators.sites import select_daily_centers
from fairtally.operators.traversal import traverse
from fairtally.plans.joins import AffectedValues, lookup_join
from fairtally.plans.limits import SORT_ROWS
from fairtally.plans.running import with_running_totals
from fairtally.plans.staging import snapshot
from fairtally.sources.deliveries import Delivery
from fairtally.sources.store import Table
from fairtally.sources.tables import to_pickup_points
from fairtally.streaming.job import Job, OrderedJob

CORESET = Table(
    "coreset", "batch_id bigint, id bigint, features array<double>, grp string"
)
CENTER_HISTORY = Table(
    "history",
    "batch_id bigint, center_rank int, id bigint, grp string, coreset_size bigint",
)
PICKUPS = Table("pickups", "day date, id bigint, features array<double>, grp string")
DAILY_CENTERS = Table(
    "daily_centers",
    "day date, center_rank int, id bigint, features array<double>, grp string, radius double",
)
DEPOT_LOAD = Table(
    "depot_load",
    "depot_id bigint, day date, n bigint, n_a bigint, n_b bigint, radius double",
    key=("depot_id", "day"),
    combine={"n": "sum", "n_a": "sum", "n_b": "sum", "radius": "max"},
)


class FairCentersJob(OrderedJob):
    """Builds a coreset from each batch's centers and records its centers after every batch."""

    key = "id"

    def __init__(self, spark: SparkSession, state_dir: str, quotas: Quotas):
        validate_quotas(quotas)
        super().__init__(spark, state_dir, {"quotas": dict(quotas)})
        self.quotas = quotas

    def update(self, delivery: Delivery) -> None:
        points = delivery.rows.select("batch_id", "id", "features", "grp")
        self.store.add(CORESET, traverse(points, self.quotas, ["batch_id"]))

        # Number the new batches as steps 1, 2, ...; all earlier batches are step 0.
        coreset = self.store.read(CORESET)
        batch_rows = coreset.selectExpr("batch_id", "1 AS n", "0 AS is_new").union(
            points.selectExpr("batch_id", "0", "1")
        )
        batch_stats = aggregate(
            batch_rows, ["batch_id"], n="sum(n)", is_new="max(is_new)"
        )
        steps = snapshot(
            with_running_totals(
                batch_stats,
                "batch_id",
                coreset_size=("sum", "n"),
                step=("sum", "is_new"),
            ),
            last="max(step)",
            largest="max(coreset_size)",
        )
        if not steps.metrics["last"]:
            return

        # Treat the cumulative coreset at each step as a group, so one traversal covers all steps.
        step_coresets = _explode_cumulative_steps(
            lookup_join(coreset, steps, ["batch_id"]), steps.metrics["last"]
        )
        centers = traverse(
            step_coresets,
            self.quotas,
            ["step"],
            max_group_rows=steps.metrics["largest"],
        )
        self.store.add(CENTER_HISTORY, lookup_join(centers, steps, ["step"]))

    def result(self) -> DataFrame:
        """Return the centers as of each batch."""
        return self.store.read(CENTER_HISTORY)


def _explode_cumulative_steps(points: DataFrame, last_step: int) -> DataFrame:
    """Replicate each point for every step from its own to ``last_step``, exploding in chunks."""
    point_cols = ("id", "features", "grp")
    chunk_size = SORT_ROWS.of(points)
    chunk_start_expr = (
        f"explode(sequence(greatest(step, 1), {last_step}L, {chunk_size}L)) AS first"
    )
    step_expr = f"explode(sequence(first, least(first + {chunk_size - 1}, {last_step}L))) AS step"
    return points.selectExpr(chunk_start_expr, *point_cols).selectExpr(
        step_expr, *point_cols
    )


class DailyCentersJob(Job):
    """Maintains each day's centers, recomputing only the days affected by a delivery."""

    key = "pickup_id"

    def __init__(self, spark: SparkSession, state_dir: str, quotas: Quotas):
        validate_quotas(quotas)
        super().__init__(spark, state_dir, {"quotas": dict(quotas)})
        self.quotas = quotas

    def update(self, delivery: Delivery) -> None:
        new_pickups = to_pickup_points(delivery.rows, "day").sortWithinPartitions("day")
        affected_days = AffectedValues(self.store.add(PICKUPS, new_pickups), "day")
        centers = select_daily_centers(
            affected_days.select(self.store.read(PICKUPS)), self.quotas
        )
        self.store.replace(
            DAILY_CENTERS,
            affected_days.replace(self.result(), centers.drop("dist", "n")),
        )

    def result(self) -> DataFrame:
        return self.store.read(DAILY_CENTERS)


class DepotLoadJob(Job):
    """Maintains the pickup count, per-group counts and maximum distance per depot and day."""

    key = "pickup_id"

    def __init__(self, spark: SparkSession, state_dir: str, depots: DataFrame):
        (fingerprint,) = depots.selectExpr(
            "bit_xor(xxhash64(depot_id, features))"
        ).first()
        super().__init__(spark, state_dir, {"depots": fingerprint})
        self.depots = depots

    def update(self, delivery: Delivery) -> None:
        pickups = to_pickup_points(delivery.rows, "day")
        assigned = nearest_center(pickups, self.depots, ["day", "grp"], "depot_id")
        loads = aggregate(
            assigned, DEPOT_LOAD.key, **group_count_aggregates(), radius="max(dist)"
        )
        self.store.add(DEPOT_LOAD, loads.filter("depot_id IS NOT NULL"))

    def result(self) -> DataFrame:
        return self.store.read(DEPOT_LOAD)
