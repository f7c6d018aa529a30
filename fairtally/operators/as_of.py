"""As-of joins that match each request to the previous, next or nearest event with the same key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from fairtally.functions.clock import duration_to_micros, to_micros
from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import snapshot
from fairtally.plans.timelines import Timelines

_MAX_TIMESTAMP = 2**63 - 1


def as_of_join(
    requests: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    cutoff_col: str,
    order_by: Sequence[str],
    inclusive: bool = False,
    tolerance: timedelta | None = None,
    prefix: str = "last_",
) -> DataFrame:
    """Join each request to the latest event before ``cutoff_col``, prefixing the event columns.

    ``order_by`` lists the event time column followed by tie-breakers; the largest value wins. Times
    are timestamps without a time zone. An event exactly at the cutoff matches if ``inclusive`` is
    set, and events more than ``tolerance`` earlier do not match. A null cutoff is unbounded and
    matches the latest event. Null keys and null event times never match, and unmatched requests
    get null event columns.

    To avoid a range join, events are filtered to the requested keys and unioned with the requests
    into one timeline per key, along which the latest event is forward-filled.
    """
    time_col = order_by[0]
    value_cols = [name for name in events.columns if name not in on]
    event_fields = ", ".join(dict.fromkeys([*order_by, *value_cols]))
    cutoff_sql = f"coalesce({to_micros(cutoff_col)} - {int(not inclusive)}, {_MAX_TIMESTAMP}L) AS _at"
    timed_requests = requests.selectExpr("*", cutoff_sql)
    timeline = _build_timeline(timed_requests, events, on, time_col, event_fields)
    matches = Timelines.of(timeline, on, "_at").through(_last=("max", "_event")).rows
    matches = matches.filter("_asked AND _last IS NOT NULL")
    if tolerance is not None:
        earliest = f"_at - {duration_to_micros(tolerance) - (not inclusive)}L"
        within_tolerance = f"{to_micros(f'_last.{time_col}')} >= {earliest}"
        matches = matches.filter(
            f"IF(_at = {_MAX_TIMESTAMP}L, true, {within_tolerance})"
        )
    matches = matches.selectExpr(
        *on, "_at", *(f"_last.{c} AS {prefix}{c}" for c in value_cols)
    )
    return lookup_join(timed_requests, snapshot(matches), [*on, "_at"], "left").drop(
        "_at"
    )


def nearest_join(
    requests: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    request_time_col: str,
    order_by: Sequence[str],
    lookback: timedelta | None = None,
    lookahead: timedelta | None = None,
    prefix: str = "nearest_",
) -> DataFrame:
    """Join each request to the event nearest to ``request_time_col``, prefixing the event columns.

    An event may be up to ``lookback`` before or ``lookahead`` after the request. Both bounds are
    inclusive and None means unbounded, so a zero ``lookback`` selects the next event. Ties in
    distance go to the earlier event. See :func:`as_of_join` for ``order_by``. Null keys and times
    never match, and unmatched requests get null event columns.

    To avoid a range join, events are forward- and backward-filled along one timeline per key.
    """
    time_col = order_by[0]
    value_cols = [name for name in events.columns if name not in on]
    event_fields = ", ".join(
        [f"{to_micros(time_col)} AS _at", *dict.fromkeys([*order_by, *value_cols])]
    )
    timed_requests = requests.selectExpr("*", f"{to_micros(request_time_col)} AS _at")
    timelines = Timelines.of(
        _build_timeline(timed_requests, events, on, time_col, event_fields), on, "_at"
    )
    neighbors = (
        timelines.through(_last=("max", "_event")).after(_next=("min", "_event")).rows
    )

    def bounded_gap_sql(gap: str, bound: timedelta | None) -> str:
        return (
            gap
            if bound is None
            else f"IF({gap} <= {duration_to_micros(bound)}L, {gap}, NULL)"
        )

    before = bounded_gap_sql("_at - _last._at", lookback)
    after = bounded_gap_sql("_next._at - _at", lookahead)
    nearest_sql = f"CASE least({before}, {after}) WHEN {before} THEN _last WHEN {after} THEN _next END"
    matches = neighbors.filter("_asked").selectExpr(
        *on, "_at", f"{nearest_sql} AS _near"
    )
    columns = (f"_near.{name} AS {prefix}{name}" for name in value_cols)
    matches = matches.filter("_near IS NOT NULL").selectExpr(*on, "_at", *columns)
    return lookup_join(timed_requests, snapshot(matches), [*on, "_at"], "left").drop(
        "_at"
    )


def _build_timeline(
    timed_requests: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    time_col: str,
    event_fields: str,
) -> DataFrame:
    """Return one row per key and time ``_at``, with a request flag ``_asked`` and an ``_event``."""
    request_times = timed_requests.select(*on, "_at").dropna()
    keys = snapshot(request_times.select(*on).distinct())
    candidates = lookup_join(events.dropna(subset=[time_col]), keys, on, "semi")
    candidates = candidates.selectExpr(
        *on, f"{to_micros(time_col)} AS _at", f"struct({event_fields}) AS _event"
    )
    combined = candidates.unionByName(request_times, allowMissingColumns=True)
    return aggregate(
        combined, [*on, "_at"], _asked="bool_or(_event IS NULL)", _event="max(_event)"
    )


def join_last_arrivals(probes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add the ``seq``, port and time of each probed item's last arrival before ``to_at``."""
    events = arrivals.select("item", "seq", "port", "sent_at")
    return as_of_join(probes, events, ["item"], "to_at", ["sent_at", "seq"])


def join_nearest_arrivals(
    probes: DataFrame, arrivals: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add the ``seq``, port and time of each probed item's arrival nearest to ``from_at``."""
    events = arrivals.select("item", "seq", "port", "sent_at")
    return nearest_join(
        probes, events, ["item"], "from_at", ["sent_at", "seq"], tolerance, tolerance
    )
