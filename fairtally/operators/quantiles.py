"""Approximate distance quantiles over any date range, from daily KLL sketches (Karnin et al., 2016).

An estimate is always one of the input distances. Sketch compaction is nondeterministic, so once
the sketches reach capacity, two runs agree only within the error bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fairtally.functions.sql import aggregate, double
from fairtally.plans.running import with_running_totals
from fairtally.plans.staging import checkpoint

# A sketch retains about three times this many values, with a rank error of at most about 0.1%.
SKETCH_SIZE = 2048

_GROUP_LABELS_SQL = "'A', 'B'"
_PERIOD_COLUMNS = "from_day", "to_day", "scope"
_MERGE_AGGREGATES = {
    "n": "sum(n)",
    "radius": "max(radius)",
    "dists": "kll_merge_agg_double(dists)",
}


def build_daily_summaries(
    distances: DataFrame, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Summarize ``(day, grp, dist)`` rows as ``(day, scope, n, radius, dists)``.

    The scopes are ``all``, ``A`` and ``B``. ``n`` and ``radius`` (the maximum distance) are exact.
    """
    scope_sql = f"explode(IF(grp IN ({_GROUP_LABELS_SQL}), array('all', grp), array('all'))) AS scope"
    return aggregate(
        distances.dropna(subset=["day", "dist"]).selectExpr("day", "dist", scope_sql),
        ["day", "scope"],
        n="count(*)",
        radius="max(dist)",
        dists=f"kll_sketch_agg_double(dist, {int(sketch_size)})",
    )


def estimate_quantiles_between(
    summaries: DataFrame, from_day: date, to_day: date, permilles: Sequence[int]
) -> DataFrame:
    """Return ``(from_day, to_day, scope, permille, n, radius, dist)`` for an inclusive date range."""
    with_period = summaries.withColumns(
        {"from_day": lit(from_day), "to_day": lit(to_day)}
    )
    in_period = with_period.filter("day BETWEEN from_day AND to_day")
    return _extract_quantiles(
        aggregate(in_period, _PERIOD_COLUMNS, **_MERGE_AGGREGATES), permilles
    )


def estimate_quantiles_for_all_periods(
    summaries: DataFrame, permilles: Sequence[int]
) -> DataFrame:
    """Return :func:`estimate_quantiles_between` for every pair of days that have a summary.

    Periods with the same start day share a running merge, so each costs one merge regardless of
    its length.
    """
    days = summaries.selectExpr(
        "day", "bigint(unix_date(day)) AS number", "1 AS one"
    ).distinct()
    days = checkpoint(with_running_totals(days, "number", place=("sum", "one")))
    grid = days.selectExpr(
        "day", "place", f"explode(array('all', {_GROUP_LABELS_SQL})) AS scope"
    )
    dense_summaries = grid.join(summaries, ["day", "scope"], "left")
    period_days = dense_summaries.selectExpr(
        "*", "explode(sequence(1L, place)) AS first"
    )

    window_sql = "OVER (PARTITION BY first, scope ORDER BY day)"
    cumulative = period_days.selectExpr(
        f"min(day) {window_sql} AS from_day",
        "day AS to_day",
        "scope",
        *(
            f"{merge_sql} {window_sql} AS {name}"
            for name, merge_sql in _MERGE_AGGREGATES.items()
        ),
        f"lag(day) {window_sql} <=> day AS repeated",
    )
    return _extract_quantiles(cumulative.filter("n > 0 AND NOT repeated"), permilles)


def _extract_quantiles(merged: DataFrame, permilles: Sequence[int]) -> DataFrame:
    if not permilles or not all(0 <= permille <= 1000 for permille in permilles):
        raise ValueError("permilles must be from 0 to 1000, and at least one")
    ranks_sql = ", ".join(double(permille / 1000) for permille in permilles)
    quantiles_sql = f"posexplode(kll_sketch_get_quantile_double(dists, array({ranks_sql}))) AS (at, dist)"
    permille_sql = f"array({', '.join(str(int(p)) for p in permilles)})[at] AS permille"
    return merged.selectExpr("*", quantiles_sql).selectExpr(
        *_PERIOD_COLUMNS, permille_sql, "n", "radius", "dist"
    )
