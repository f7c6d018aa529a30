"""Lateness of archived events, and the watermark delay a streaming job needs to accept them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from fairtally.functions.clock import to_micros
from fairtally.functions.sql import aggregate
from fairtally.operators.frequency import deduplicate_arrivals
from fairtally.plans.joins import lookup_join
from fairtally.plans.running import find_first_crossing, with_exclusive_running_totals
from fairtally.plans.staging import checkpoint, snapshot


def with_lateness(events: DataFrame, batch_col: str, time_col: str) -> DataFrame:
    """Add ``delay_micros``, the minimum watermark delay at which an event is not late.

    This is how far ``time_col``, a timestamp without time zone, lags the maximum event time of all
    earlier batches, or 0 if it does not. Events with a null time or batch are dropped.
    """
    valid_events = events.dropna(subset=[batch_col, time_col])
    batch_max_times = aggregate(
        valid_events, [batch_col], _latest=f"max({to_micros(time_col)})"
    )
    watermarks = with_exclusive_running_totals(
        batch_max_times, batch_col, _earlier=("max", "_latest")
    ).drop("_latest")
    delay = expr(f"greatest(0, _earlier - {to_micros(time_col)})")
    joined = lookup_join(valid_events, snapshot(watermarks), [batch_col])
    return joined.withColumn("delay_micros", delay).drop("_earlier")


def compute_required_delays(
    lateness: DataFrame, group_cols: Sequence[str], permilles: Sequence[int]
) -> DataFrame:
    """Return each group's minimum ``delay_micros`` that accepts a ``permille`` of its events.

    Rows also include the group's event count ``n`` and the ``n_late`` that would still be late.
    The delays are exact: they are found by narrowing ranges with counts, without sorting any group.
    """
    if not permilles or not all(1 <= permille <= 1000 for permille in permilles):
        raise ValueError(
            f"permilles must be some numbers from 1 to 1000, not {permilles}"
        )
    counts = checkpoint(
        aggregate(lateness, [*group_cols, "delay_micros"], _cnt="count(*)")
    )
    candidates = lookup_join(
        counts, snapshot(aggregate(counts, group_cols, n="sum(_cnt)")), group_cols
    )
    candidates = candidates.withColumn("permille", explode(lit(sorted(set(permilles)))))
    target_rank = "(n * permille + 999) DIV 1000"
    quantiles = find_first_crossing(
        candidates,
        [*group_cols, "permille", "n"],
        ["delay_micros"],
        "_cnt",
        target_rank,
    )
    return quantiles.selectExpr(
        *group_cols, "permille", "delay_micros", "n", "n - running AS n_late"
    )


def compute_port_delays(arrivals: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Apply :func:`compute_required_delays` to occurrences per port, and overall as a null port.

    All ports advance one shared watermark, as they do in the streaming jobs.
    """
    occurrences = checkpoint(
        deduplicate_arrivals(arrivals, "batch_id", "port", "sent_at")
    )
    lateness = with_lateness(occurrences, "batch_id", "sent_at")
    per_port_and_overall = lateness.selectExpr(
        "explode(array(port, NULL)) AS port", "delay_micros"
    )
    return compute_required_delays(per_port_and_overall, ["port"], permilles)
