"""Outlier-robust farthest-first traversal: skip the farthest points when selecting centers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, desc, expr
from pyspark.sql.pandas.types import to_arrow_schema

from fairtally.functions.kernels.farthest import Quotas, TraversalConfig
from fairtally.functions.vectors import distance_to, is_valid_point
from fairtally.operators.traversal import filter_eligible
from fairtally.plans.limits import SORT_ROWS
from fairtally.plans.running import find_first_crossing
from fairtally.plans.staging import cached, checkpoint

# Checkpoint the running minimum at this interval, so distances to earlier centers aren't recomputed.
_CENTERS_PER_CHECKPOINT = 8

# Number of points ranked directly after the outliers that are searched first for the next center.
_SHORTLIST_SIZE = 128


class RobustCenters(NamedTuple):
    """Selected centers, with the distance and id of the farthest point that is not an outlier."""

    centers: DataFrame
    radius: float | None
    farthest_id: int | None

    @property
    def is_outlier(self) -> Column:
        """Predicate on a point's ``dist`` and ``id`` that is true for outliers."""
        return _is_farther_than(self.radius, self.farthest_id)


def select_robust_centers(
    points: DataFrame, quotas: Quotas, outliers: int
) -> RobustCenters:
    """Run farthest-first traversal, skipping the ``outliers`` farthest points at each step.

    Outliers may have any label, and ties are broken by smallest id. Point ids must be unique.
    Each step depends on an exact order statistic from the previous one, so ``points`` is scanned
    twice per center and should be cached. Non-finite coordinates or mismatched dimensions raise
    an error.
    """
    if outliers < 0:
        raise ValueError(f"the number of outliers must not be negative, not {outliers}")
    points = points.select("id", "features", "grp")
    schema = points.selectExpr("*", "0 AS center_rank").schema
    remaining_quotas = dict(quotas)
    centers = []
    distances = None
    farthest_inlier = (None, None)

    next_center = (
        filter_eligible(points, [TraversalConfig(remaining_quotas)])
        .orderBy("id")
        .take(1)
    )
    while next_center:
        center = next_center[0]
        centers.append({**center.asDict(), "center_rank": len(centers) + 1})
        remaining_quotas[center.grp] -= 1
        distances = (
            _init_distances(points, len(center.features))
            if distances is None
            else distances
        )
        min_dist_sql = f"least(dist, {distance_to('features', center.features)})"
        distances = distances.withColumn("dist", expr(min_dist_sql))
        if len(centers) % _CENTERS_PER_CHECKPOINT == 0:
            distances = checkpoint(distances)
        shortlist = _get_farthest_after_offset(distances, outliers)
        farthest_inlier = shortlist[0]
        unselected = distances.where(~col("id").isin([c["id"] for c in centers]))
        next_center = _select_next_center(
            filter_eligible(unselected, [TraversalConfig(remaining_quotas)]), shortlist
        )
    table = pa.Table.from_pylist(centers, to_arrow_schema(schema))
    return RobustCenters(
        points.sparkSession.createDataFrame(table, schema), *farthest_inlier
    )


def _init_distances(points: DataFrame, dimension: int) -> DataFrame:
    error_sql = f"raise_error('points must have {dimension} finite coordinates')"
    initial_dist_sql = (
        f"IF({is_valid_point('features', dimension)}, double('inf'), {error_sql})"
    )
    return points.selectExpr("*", f"{initial_dist_sql} AS dist")


def _is_farther_than(dist: float | None, point_id: int | None) -> Column:
    return (col("dist") > dist) | ((col("dist") == dist) & (col("id") < point_id))


def _select_next_center(
    candidates: DataFrame, shortlist: list[tuple[float, int]]
) -> list[Row]:
    """Return the farthest candidate that is not an outlier, or an empty list if there is none.

    It is usually in the ``shortlist``, which avoids recomputing distances for the other points.
    """

    def find_farthest_inlier(df: DataFrame) -> list[Row]:
        # Use a column: in a filter, Spark would recompute all distances for each comparison.
        flagged = df.withColumn("covered", ~_is_farther_than(*shortlist[0]))
        top_rows = flagged.orderBy(desc("covered"), desc("dist"), "id").take(1)
        return [row for row in top_rows if row.covered]

    if len(shortlist) > 1:
        farthest = find_farthest_inlier(
            candidates.where(col("id").isin([i for _, i in shortlist]))
        )
        if farthest and (farthest[0].dist, farthest[0].id) in shortlist:
            return farthest
    return find_farthest_inlier(candidates)


def _get_farthest_after_offset(
    distances: DataFrame, offset: int
) -> list[tuple[float, int]]:
    """Return ``(dist, id)`` for one or more points ranked directly after the ``offset`` farthest."""
    if offset < SORT_ROWS.of(distances) // 16:
        ranked = distances.selectExpr("-dist AS nearness", "id").orderBy(
            "nearness", "id"
        )
        rows = (
            ranked.offset(offset)
            .limit(_SHORTLIST_SIZE)
            .selectExpr("-nearness", "id")
            .collect()
        )
    else:
        # Non-negative doubles sort like their bit patterns, giving an integer key for range narrowing.
        @arrow_udf("bigint")
        def to_sort_key(dist: pa.Array) -> pa.Array:
            return pa.array(-dist.to_numpy().view(np.int64))

        with cached(
            distances.select(to_sort_key("dist").alias("nearness"), "id")
        ) as sort_keys:
            crossings = find_first_crossing(
                sort_keys, [], ["nearness", "id"], "1", offset + 1
            ).collect()
        rows = [
            Row(np.int64(-row.nearness).view(np.float64).item(), row.id)
            for row in crossings
        ]
    if not rows:
        raise ValueError(f"{offset} outliers would leave no point to cover")
    return [tuple(row) for row in rows]
