"""Group sizes, proportional quotas, and group prediction from cluster membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fairtally.functions.kernels.farthest import Quotas
from fairtally.functions.sql import aggregate, create_parameter_df
from fairtally.functions.vectors import group_count_aggregates
from fairtally.operators.coresets import select_coreset_centers
from fairtally.operators.coverage import assign_clusters, with_radius
from fairtally.operators.traversal import traverse
from fairtally.plans.staging import checkpoint


def group_counts(points: DataFrame) -> DataFrame:
    """Return one row: ``n`` points in total, ``n_a`` labelled exactly A and ``n_b`` exactly B."""
    return aggregate(points, [], **group_count_aggregates())


def compute_proportional_quotas(points: DataFrame, seats: int) -> Quotas:
    """Apportion seats among the non-null labels using the largest remainder method.

    Ties go to the label that sorts first. A group never gets a seat before a larger group, so
    only the ``seats`` largest groups are collected.
    """
    sizes = aggregate(points.filter("grp IS NOT NULL"), ["grp"], size="count(*)")
    sizes = sizes.withColumn("total", sizes.selectExpr("sum(size)").scalar())
    largest_groups = (
        sizes.orderBy(["size", "grp"], ascending=[False, True]).limit(seats).collect()
    )
    shares = {row.grp: divmod(seats * row.size, row.total) for row in largest_groups}
    remaining_seats = seats - sum(base_quota for base_quota, _ in shares.values())
    rounded_up = sorted(shares, key=lambda label: (-shares[label][1], label))[
        :remaining_seats
    ]
    return {
        label: base_quota + (label in rounded_up)
        for label, (base_quota, _) in shares.items()
    }


def select_proportional_representatives(
    points: DataFrame, seats: int, shards: int
) -> DataFrame:
    """Select centers under proportional quotas; add each label's ``quota`` and the ``radius``."""
    quotas = compute_proportional_quotas(points, seats)
    schema = f"grp {points.schema['grp'].dataType.simpleString()}, quota int"
    quotas_df = create_parameter_df(
        points.sparkSession, schema, grp=quotas, quota=quotas.values()
    )
    centers = with_radius(points, select_coreset_centers(points, quotas, shards))
    return centers.join(broadcast(quotas_df), "grp")


def predict_groups(
    training: DataFrame, held_out: DataFrame, quotas: Quotas
) -> DataFrame:
    """Predict B for held-out points whose cluster has more B than A training points, else A."""
    centers = checkpoint(traverse(training, quotas))
    members = assign_clusters(
        training.filter("grp IN ('A', 'B')"), centers, keep=["grp"]
    )
    # One row per center, so the quotas bound the broadcast size.
    cluster_shares = aggregate(
        members, ["center_rank"], share_b="count_if(grp = 'B') / count(*)"
    )
    assigned = assign_clusters(held_out, centers, keep=["id", "grp"]).filter(
        "dist IS NOT NULL"
    )
    return assigned.join(broadcast(cluster_shares), "center_rank", "left").selectExpr(
        "id",
        "grp",
        "center_point_id",
        "share_b",
        "IF(share_b > 0.5, 'B', 'A') AS predicted",
    )
