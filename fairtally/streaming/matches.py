"""A streaming interval self-join that counts matches instead of materializing every pair."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.clock import duration_to_micros
from fairtally.functions.kernels.partners import count_partners
from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import SORT_ROWS, TASK_VALUES
from fairtally.plans.staging import Snapshot, compact, run_concurrently, snapshot
from fairtally.plans.timelines import Timelines
from fairtally.sources.deliveries import Delivery
from fairtally.sources.store import Table
from fairtally.streaming.expiring import QUARANTINE, WatermarkedJob

BUFFERED_OCCURRENCES = Table(
    "waiting", "item bigint, port bigint, sent bigint, seq bigint"
)
SLOT_SIZES = Table(
    "slot_sizes", "slot bigint, n bigint, n_complete bigint, sent bigint"
)
MATCHES = Table(
    "matches",
    "seq bigint, item bigint, port bigint, n_partners bigint, "
    "partner struct<sent bigint, seq bigint, port bigint>",
    key=("seq", "item", "port"),
    combine={"n_partners": "sum", "partner": "max"},
)

_EVENT_KEY = ["item", "port", "sent"]
_PERIOD_EVENT_KEY = ["period", *_EVENT_KEY]

# Period length in windows. Each period also gets a copy of the rows in the preceding window.
_WINDOWS_PER_PERIOD = 4

# Target rows per hash bucket of periods, and the cost of one row against the TASK_VALUES limit.
_BUCKET_ROWS, _ROW_VALUES = 1 << 14, 5

# Number of hash slots. Each bucket belongs to one slot, and slot sizes accumulate over deliveries.
_NUM_SLOTS = 1 << 10


class CrossPortMatchesJob(WatermarkedJob):
    """Reports each occurrence whose item was sent by another port up to ``window`` earlier.

    Both window bounds are inclusive. A matching occurrence (a partner) may arrive before or after
    the occurrence it matches, whose row is then updated. An occurrence sent more than ``delay``
    before one from an earlier batch is late: it is quarantined and excluded from both sides of the
    join. An occurrence is therefore buffered only until the watermark is one window past it. Rows
    with a null item or timestamp are ignored.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, window: timedelta, delay: timedelta
    ):
        self.window = duration_to_micros(window)
        super().__init__(spark, state_dir, delay, {"window_micros": self.window})

    def update(self, delivery: Delivery) -> None:
        buffered = self.store.read(BUFFERED_OCCURRENCES)
        if self.store.part_count(BUFFERED_OCCURRENCES) and not self.store.part_count(
            SLOT_SIZES
        ):
            # One-time backfill for state that was written without slot sizes.
            self._hold(
                SLOT_SIZES, _compute_slot_sizes(buffered, self.window), self.window
            )
        rows = self._advance(delivery.rows.dropna(subset=["item", "sent_at"]))
        rows = rows.selectExpr("*", "(sent < cutoff) IS TRUE AS is_late")
        slot_stats = snapshot(
            _compute_slot_sizes(rows, self.window, "is_late"),
            any_late="any(is_late)",
            low=f"min(IF(is_late, NULL, first_sent)) - {self.window}L",
            high=f"max(IF(is_late, NULL, sent)) + {self.window}L",
        )
        on_time = rows.filter("NOT is_late").select(*_EVENT_KEY, "seq")
        steps = [
            partial(self._match, on_time, slot_stats, buffered, delivery.size),
            partial(
                self._hold,
                BUFFERED_OCCURRENCES,
                on_time.sortWithinPartitions("sent"),
                self.window,
            ),
        ]
        if slot_stats.metrics["any_late"]:
            late = rows.filter("is_late").selectExpr("*", "'late' AS reason")
            steps.append(partial(self.store.add, QUARANTINE, late))
        run_concurrently(self.spark, *steps)

    def _match(
        self, on_time: DataFrame, slot_stats: Snapshot, buffered: DataFrame, size: int
    ) -> None:
        """Record all matches of the new occurrences, and the new matches of the buffered ones.

        Slot sizes are updated as occurrences arrive, so the buffer is scanned only for matching.
        """
        bounds = {
            "low": f"min(sent) - {self.window}L",
            "high": f"max(sent) + {self.window}L",
        }
        new_sizes = (
            slot_stats.compact().filter("NOT is_late").drop("is_late", "first_sent")
        )
        slot_sizes = new_sizes.union(self.store.read(SLOT_SIZES))
        self._hold(SLOT_SIZES, new_sizes, self.window)
        if slot_stats.metrics["low"] is None:
            return
        if size <= SORT_ROWS.of(on_time):
            # For a small delivery, filter the buffer to its items to avoid shuffling the rest.
            item_bounds = snapshot(aggregate(on_time, ["item"], **bounds))
            buffered = lookup_join(buffered, item_bounds, ["item"]).filter(
                "sent BETWEEN low AND high"
            )
        in_range = buffered.filter(
            "sent BETWEEN {low} AND {high}".format(**slot_stats.metrics)
        )
        combined = on_time.selectExpr("*", "true AS is_new")
        combined = combined.union(in_range.selectExpr(*on_time.columns, "false"))
        self.store.add(
            MATCHES,
            _find_new_matches(combined, compact(slot_sizes, _NUM_SLOTS), self.window),
        )

    def result(self) -> DataFrame:
        """Return each matched occurrence with its partner count and most recently sent partner."""
        partner_cols = "partner.seq AS partner_seq", "partner.port AS partner_port"
        return self.store.read(MATCHES).selectExpr(
            *MATCHES.key, "n_partners", *partner_cols
        )


def _assign_periods(occurrences: DataFrame, window: int) -> DataFrame:
    """Assign each occurrence to its own ``period``, and to the next if it can match there."""
    length = max(1, _WINDOWS_PER_PERIOD * window)
    own, later = (
        f"{ts} - pmod({ts}, {length}L)" for ts in ("sent", f"sent + {window}L")
    )
    period_sql = (
        f"explode(IF({own} = {later}, array({own}), array({own}, {later}))) AS period"
    )
    slot_sql = f"pmod(xxhash64(item, period), {_NUM_SLOTS}) AS slot"
    return occurrences.selectExpr("*", period_sql).selectExpr("*", slot_sql)


def _compute_slot_sizes(occurrences: DataFrame, window: int, *by: str) -> DataFrame:
    """Return each slot's row count, count of rows without nulls, and max and min send time."""
    return aggregate(
        _assign_periods(occurrences, window),
        ["slot", *by],
        n="count(*)",
        n_complete="count(port, seq)",
        sent="max(sent)",
        first_sent="min(sent)",
    )


def _find_new_matches(
    occurrences: DataFrame, slot_sizes: DataFrame, window: int
) -> DataFrame:
    """Return the rows that the new occurrences add to :data:`MATCHES`.

    Each (item, period) is matched independently, so one shuffle is enough and a hot item is spread
    across tasks. Only slots that contain nulls, or are too large for one task according to
    ``slot_sizes``, fall back to the more expensive plan based on sliced timelines.
    """
    rows = _assign_periods(occurrences, window)
    is_own_sql = "sent >= period AS is_own"
    max_rows = TASK_VALUES.of(rows) // _ROW_VALUES
    slots = aggregate(slot_sizes, ["slot"], size="sum(n)", n_complete="sum(n_complete)")
    slots = slots.selectExpr(
        "slot", "size", f"size <= least(n_complete, {max_rows}) AS fits"
    )
    slots = snapshot(slots, total="sum(size)", all_fit="every(fits)")
    fallback_slots = None
    if not slots.metrics["all_fit"]:
        fallback_slots = snapshot(slots.frame.filter("NOT fits").select("slot"))

    fast_path_rows = (
        lookup_join(rows, fallback_slots, ["slot"], "anti") if fallback_slots else rows
    )
    num_buckets = _NUM_SLOTS * (
        slots.metrics["total"] // (_NUM_SLOTS * _BUCKET_ROWS) + 1
    )
    bucket_sql = f"pmod(xxhash64(item, period), {num_buckets}) AS bucket"
    partitioned = fast_path_rows.drop("slot").repartition("item", "period")
    bucketed = partitioned.selectExpr("*", is_own_sql, bucket_sql).sortWithinPartitions(
        "bucket"
    )
    matches = bucketed.mapInArrow(partial(count_partners, window), MATCHES.schema)
    if not fallback_slots:
        return matches

    fallback_rows = lookup_join(rows, fallback_slots, ["slot"], "semi").drop("slot")
    fallback_rows = snapshot(fallback_rows.selectExpr("*", is_own_sql)).compact()
    joined = lookup_join(
        fallback_rows.filter("is_own"),
        snapshot(_partners(fallback_rows, window)),
        _PERIOD_EVENT_KEY,
    )
    joined = joined.selectExpr("*", "IF(is_new, partners, new_partners) AS n_partners")
    return matches.union(joined.filter("n_partners > 0").select(matches.columns))


def _partners(occurrences: DataFrame, window: int) -> DataFrame:
    """Return total and new partner counts and the latest partner per matched item, port and time.

    The partner count is the item's running count, excluding the occurrence's own port, differenced
    between the two window bounds. The latest partner is the item's latest occurrence or, if that
    is from the same port, the occurrence just before the item last changed ports.
    """
    agg_exprs = {"n": "count(*)", "new": "count_if(is_new)", "seq": "max(seq)"}
    events = aggregate(occurrences, _PERIOD_EVENT_KEY, **agg_exprs)
    window_bounds = events.selectExpr("*", "explode(array(1, -1)) AS sign").selectExpr(
        *_PERIOD_EVENT_KEY,
        "sign",
        f"IF(sign = 1, sent, sent - {window + 1}L) AS at",
        "IF(sign = 1, n, 0) AS n",
        "IF(sign = 1, new, 0) AS new",
        "IF(sign = 1, struct(sent, seq, port), NULL) AS event",
    )
    cumulative = (
        Timelines.of(window_bounds, ["item", "period"], "at")
        .before(["event"], previous=("max", "event"))
        .through(
            everywhere=("sum", "n"),
            new_everywhere=("sum", "new"),
            latest=("max", "event"),
            before_change=("max", "IF(previous.port != event.port, previous, NULL)"),
        )
        .through(["port"], here=("sum", "n"), new_here=("sum", "new"))
    )
    return aggregate(
        cumulative.rows,
        _PERIOD_EVENT_KEY,
        partners="sum(sign * (everywhere - here))",
        new_partners="sum(sign * (new_everywhere - new_here))",
        partner="max(IF(latest.port != port, latest, before_change))",
    ).filter("partners > 0")
