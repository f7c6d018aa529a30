"""Deliveries (the unit of commit for jobs) and helpers to split an archive into them."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fairtally.functions.sql import aggregate
from fairtally.plans.limits import DELIVERY_ROWS, SORT_ROWS
from fairtally.plans.running import with_running_totals
from fairtally.plans.staging import checkpoint, compute_metrics, snapshot


@dataclass(frozen=True)
class Delivery:
    """The rows of one micro-batch or load, with bounds on their batch IDs and row count.

    A small delivery is read by a single task, so ``rows`` must not be a filter over a large
    dataset. If ``per_row`` is set, each row is its own batch.
    """

    rows: DataFrame
    first_batch: int
    last_batch: int
    size: int
    per_row: bool = False

    @classmethod
    def of(cls, df: DataFrame) -> Delivery | None:
        """Build a delivery from a DataFrame with a ``batch_id``, or return None if it is empty."""
        batch_ids = df.select("batch_id")
        metrics = compute_metrics(
            batch_ids, first="min(batch_id)", last="max(batch_id)", size="count(*)"
        )
        if not metrics["size"]:
            return None
        delivery_df = checkpoint(df) if metrics["size"] <= SORT_ROWS.of(df) else df
        return cls(delivery_df, metrics["first"], metrics["last"], metrics["size"])


def split_into_loads(
    archive: DataFrame, at_least: int = 1, growing: bool = False
) -> list[Delivery]:
    """Split an archive into ascending ranges of whole batches with roughly equal row counts.

    Returns ``at_least`` loads if the batches allow it, and more if needed to keep each load,
    excluding its last batch, within the delivery row limit. With ``growing``, loads may exceed
    that limit to remain one eighth of all preceding rows, so a job that scans its history on every
    load does total work linear in the archive size. Each load is a filter over the whole archive;
    use :class:`fairtally.sources.feeds.ReplayFeed` to avoid rescanning it for each load.
    """
    if at_least < 1:
        raise ValueError(f"at least one load is needed, not {at_least}")
    batch_sizes = snapshot(
        aggregate(archive, ["batch_id"], size="count(*)"), total="sum(size)"
    )
    if not batch_sizes.rows:
        return []
    rows_per_load = min(
        DELIVERY_ROWS.of(archive), math.ceil(batch_sizes.metrics["total"] / at_least)
    )
    running_totals = with_running_totals(
        batch_sizes.frame, "batch_id", through=("sum", "size")
    )
    load_expr = f"(through - size) DIV {rows_per_load}"
    if growing:
        load_expr = f"IF({load_expr} < 8, {load_expr}, 8 + floor(log(1.125D, ({load_expr}) / 8)))"
    loads = aggregate(
        running_totals.selectExpr("*", f"{load_expr} AS load"),
        ["load"],
        first="min(batch_id)",
        last="max(batch_id)",
        size="sum(size)",
    )
    return [_build_load(archive, *bounds) for _, *bounds in sorted(loads.collect())]


def _build_load(
    archive: DataFrame, first_batch: int, last_batch: int, num_rows: int
) -> Delivery:
    filtered_df = archive.filter(f"batch_id BETWEEN {first_batch} AND {last_batch}")
    delivery_df = (
        filtered_df.repartition(1) if num_rows <= SORT_ROWS.of(archive) else filtered_df
    )
    return Delivery(delivery_df, first_batch, last_batch, num_rows)
