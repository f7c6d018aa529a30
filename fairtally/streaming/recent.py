"""Approximate sliding-window counts, using state that is logarithmic in each item's count.

Each item has an exponential histogram (Datar et al., 2002), stored as a deterministic wave (Gibbons
and Tirthapura, 2002). Its occurrences are numbered from 1, and a mark for the batch of occurrence i
is retained until K * 2**z more have arrived, where 2**z is the largest power of two that divides i.
Marks thus become sparser with age and never need merging, so they can be maintained in plain SQL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.sql import aggregate
from fairtally.operators.frequency import count_occurrences
from fairtally.sources.deliveries import Delivery
from fairtally.sources.store import Table
from fairtally.streaming.expiring import ExpiringJob

# A mark stores the item's count ``before`` its batch, and expires when the total reaches ``until``.
WAVES = Table(
    "waves",
    "item bigint, total bigint, last_batch bigint, "
    "marks array<struct<batch_id bigint, before bigint, until bigint>>",
)


class RecentCountsJob(ExpiringJob):
    """Estimates each item's count over any lookback window of up to ``horizon`` seconds.

    Windows use arrival time: ``batch_id`` advances by ``batches_per_second`` each second, including
    empty batches. Estimates never overcount, and their relative error is less than ``epsilon``. An
    item has about ``1 / epsilon`` marks for each doubling of its count, and its state is evicted
    once it has been inactive for the whole horizon.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        horizon: int,
        epsilon: float,
        batches_per_second: int = 10,
    ):
        if min(horizon, batches_per_second) < 1 or not 0 < epsilon < 1:
            raise ValueError(
                "horizon and batches_per_second must be positive, and 0 < epsilon < 1"
            )
        settings = {
            "horizon": horizon,
            "epsilon": epsilon,
            "per_second": batches_per_second,
        }
        super().__init__(spark, state_dir, settings)
        self.horizon = horizon
        self.batches_per_second = batches_per_second
        self.lifetime = math.ceil(2 / epsilon)

    def update(self, delivery: Delivery) -> None:
        cutoff = delivery.last_batch - self.horizon * self.batches_per_second
        counts = count_occurrences(
            delivery.rows.filter(f"batch_id > {cutoff}"), ["item", "batch_id"]
        )
        stored = self.store.read(WAVES).filter(f"last_batch > {cutoff}")
        stored = stored.selectExpr(
            "item", "last_batch AS batch_id", "total AS cnt", "marks"
        )

        # Skew is bounded: even a hot item has at most one row per batch in the horizon.
        cumulative = stored.unionByName(counts, allowMissingColumns=True).selectExpr(
            "*",
            "sum(cnt) OVER (PARTITION BY item ORDER BY batch_id) AS through",
            "sum(cnt) OVER (PARTITION BY item) AS total",
        )
        # Within a batch, the occurrence number divisible by the largest power of two expires last.
        exponent = "(length(bin(through ^ (through - cnt))) - 1)"
        until = (
            f"shiftleft(shiftright(through, {exponent}) + {self.lifetime}, {exponent})"
        )
        new_marks = (
            f"array(struct(batch_id, through - cnt AS before, {until} AS until))"
        )
        is_active = f"mark -> mark.batch_id > {cutoff} AND mark.until > total"
        waves = aggregate(
            cumulative.selectExpr(
                "*", f"filter(coalesce(marks, {new_marks}), {is_active}) AS alive"
            ),
            ["item", "total"],
            last_batch="max(batch_id)",
            marks="sort_array(flatten(collect_list(alive)))",
        )
        self.store.replace(WAVES, waves)

    def estimates(self, lookbacks: Sequence[int]) -> DataFrame:
        """Return ``(lookback_seconds, item, last_batch, est_cnt)`` as of the last commit.

        ``lookbacks`` are in seconds. An item has one row per lookback window in which it arrived.
        """
        if not lookbacks or not all(
            1 <= seconds <= self.horizon for seconds in lookbacks
        ):
            raise ValueError(f"look-backs must be from 1 to {self.horizon} seconds")
        lookbacks_sql = ", ".join(str(int(seconds)) for seconds in lookbacks)
        waves = self.store.read(WAVES)
        exploded = waves.selectExpr(
            "*", f"explode(array({lookbacks_sql})) AS lookback_seconds"
        )
        age = f"{self.last_batch or 0}L - mark.batch_id"
        window_marks = f"filter(marks, mark -> {age} < {self.batches_per_second}L * lookback_seconds)"
        estimate = f"total - get({window_marks}, 0).before AS est_cnt"
        return exploded.selectExpr(
            "lookback_seconds", "item", "last_batch", estimate
        ).dropna()

    def result(self) -> DataFrame:
        """Return the :meth:`estimates` over the whole horizon."""
        return self.estimates([self.horizon])
