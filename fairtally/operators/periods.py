"""Temporal range join: aggregate the events that match each request's join key and period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fairtally.functions.clock import from_micros, to_micros
from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import snapshot
from fairtally.plans.timelines import Timelines

# Sentinel for unbounded periods, in epoch microseconds; beyond any valid timestamp.
_MAX_TIMESTAMP = 2**63 - 1

_PERIOD_COLUMNS = ["_from", "_to"]


def period_join(
    requests: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    period_cols: tuple[str, str],
    time_col: str,
    sums: Mapping[str, str] | None = None,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Add ``cnt``, ``first_at`` and ``last_at`` of the events matching each request's key and period.

    ``period_cols`` names the request's inclusive start and exclusive end. Times are TIMESTAMP_NTZ,
    and a null bound means unbounded. ``sums`` adds totals of integer SQL expressions over the
    events. If ``identity`` columns are given, they are used to deduplicate the events.

    Null keys, events with a null ``time_col``, and empty or inverted periods match nothing, giving
    zero totals and null timestamps. Added columns replace existing columns of the same name.

    Requests are never joined to individual events, however many periods overlap. Instead, both
    bounds of each period look up the running totals and nearest events on their key's timeline.
    """
    sum_exprs = {"cnt": "1", **(sums or {})}
    bound_exprs = (
        f"coalesce({to_micros(bound)} - 1, {sentinel}L) AS {name}"
        for name, bound, sentinel in zip(
            _PERIOD_COLUMNS, period_cols, (-_MAX_TIMESTAMP, _MAX_TIMESTAMP), strict=True
        )
    )
    with_bounds = requests.selectExpr("*", *bound_exprs)
    periods = snapshot(
        with_bounds.select(*on, *_PERIOD_COLUMNS)
        .dropna()
        .filter("_from < _to")
        .distinct()
    )

    matched_events = lookup_join(
        events, snapshot(periods.frame.select(*on).distinct()), on, "semi"
    )
    matched_events = matched_events.dropna(subset=[time_col]).selectExpr(
        *dict.fromkeys([*on, *identity]),
        f"{to_micros(time_col)} AS _at",
        *(f"bigint({sql}) AS _own_{name}" for name, sql in sum_exprs.items()),
    )
    matched_events = matched_events.distinct() if identity else matched_events
    period_totals = _aggregate_periods(
        periods.frame, matched_events, on, list(sum_exprs)
    )
    added_cols = [
        name for name in period_totals.columns if name not in (*on, *_PERIOD_COLUMNS)
    ]
    joined = lookup_join(
        with_bounds.drop(*added_cols),
        snapshot(period_totals),
        [*on, *_PERIOD_COLUMNS],
        "left",
    )
    return joined.drop(*_PERIOD_COLUMNS).fillna(0, list(sum_exprs))


def _aggregate_periods(
    periods: DataFrame, events: DataFrame, on: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    """Aggregate events over each period ``(_from, _to]``, omitting periods with no events."""
    bounds_sql = "inline(array(struct(_from AS _at, -1 AS _sign), struct(_to AS _at, 1 AS _sign)))"
    bounds = periods.selectExpr("*", bounds_sql)
    timeline_keys = [*on, "_at"]
    combined = events.unionByName(
        bounds.select(*timeline_keys, "_sign"), allowMissingColumns=True
    )
    sum_aggregates = {f"_own_{name}": f"sum(_own_{name})" for name in total_cols}
    per_timestamp = aggregate(
        combined, timeline_keys, _asked="count(_sign) > 0", **sum_aggregates
    )

    event_time_sql = "IF(_own_cnt > 0, _at, NULL)"
    running_totals = (
        Timelines.of(per_timestamp, on, "_at")
        .through(
            _last=("max", event_time_sql),
            **{name: ("sum", f"_own_{name}") for name in total_cols},
        )
        .after(_next=("min", event_time_sql))
    )
    bound_totals = snapshot(
        running_totals.rows.filter("_asked").select(
            *timeline_keys, "_last", "_next", *total_cols
        )
    )
    return aggregate(
        lookup_join(bounds, bound_totals, timeline_keys),
        [*on, *_PERIOD_COLUMNS],
        **{name: f"sum(_sign * {name})" for name in total_cols},
        first_at=from_micros("min(_next)"),
        last_at=from_micros("max(_last)"),
    ).filter("cnt > 0")


def count_arrivals_in_periods(probes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add to each probe the exact count of its item's arrivals in ``[from_at, to_at)``."""
    period_cols = "from_at", "to_at"
    return period_join(
        probes, arrivals, ["item"], period_cols, "sent_at", identity=["seq"]
    )
