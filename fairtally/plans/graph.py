"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fairtally.functions.kernels.forests import solve_links
from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import SORT_ROWS
from fairtally.plans.staging import Snapshot, snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``(node, other)`` edges, labelled by smallest reachable node.

    Each step contracts every node into the neighbour with the lowest hash. This removes a
    constant fraction of the nodes regardless of topology, so long chains take no more steps
    than stars. Once the edge count is within the sort limit, the rest is solved in a single task.
    """
    return _contract_graph(_deduplicate_edges(edges), step=0)


def _deduplicate_edges(edges: DataFrame) -> Snapshot:
    endpoint_exprs = "least(node, other) AS node", "greatest(node, other) AS other"
    return snapshot(
        edges.filter("node != other").selectExpr(*endpoint_exprs).distinct()
    )


def _contract_graph(edges: Snapshot, step: int) -> DataFrame:
    if edges.rows <= SORT_ROWS.of(edges.frame):
        return edges.frame.coalesce(1).mapInArrow(
            solve_links, "node bigint, component bigint"
        )

    both_directions_sql = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    priority_template = f"struct(xxhash64({step}, {{0}}) AS draw, {{0}} AS id)"
    priorities_sql = ", ".join(map(priority_template.format, ("node", "other")))
    leaders = snapshot(
        aggregate(
            edges.frame.selectExpr(both_directions_sql),
            ["node"],
            leader=f"min(least({priorities_sql})).id",
        )
    )
    contracted = edges.frame
    for _ in range(2):
        contracted = lookup_join(contracted, leaders, ["node"]).selectExpr(
            "other AS node", "leader AS other"
        )

    leader_labels = snapshot(
        _contract_graph(_deduplicate_edges(contracted), step + 1).toDF(
            "leader", "label"
        )
    )
    labelled = lookup_join(leaders.frame, leader_labels, ["leader"], "left").selectExpr(
        "node", "coalesce(label, leader) AS label"
    )
    component_ids = snapshot(aggregate(labelled, ["label"], component="min(node)"))
    return lookup_join(labelled, component_ids, ["label"]).select("node", "component")
