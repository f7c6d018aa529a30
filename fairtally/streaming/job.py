"""Base classes for incremental jobs, providing a state store and exactly-once processing."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import compact, run_concurrently, snapshot
from fairtally.sources.deliveries import Delivery
from fairtally.sources.store import StateStore, Table

log = logging.getLogger(__name__)

# Bitmap of processed keys: one bit per row, with 64 consecutive keys per word.
LEDGER = Table(
    "ledger", "word bigint, bits bigint, first_batch bigint, last_batch bigint"
)
LATE_ROWS = Table("late_rows", "batch_id bigint, key bigint, row string")


class LateInputError(ValueError):
    """Raised when a job in strict mode receives new rows for a closed batch."""


class Job(ABC):
    """An incremental job backed by a state store. Resuming with different settings fails.

    Rows may arrive out of order, and a batch may span several deliveries. Rows are identified by
    the integer column ``key``, and duplicates share the same batch. The ledger is therefore read
    only when a delivery may overlap earlier batches, and only for that delivery's batch range.
    """

    key = "seq"

    def __init__(
        self, spark: SparkSession, state_dir: str, settings: Mapping | None = None
    ):
        self.spark = spark
        self.store = StateStore(
            spark, state_dir, {"job": type(self).__name__, **(settings or {})}
        )

    @property
    def state_dir(self) -> str:
        return self.store.root

    @property
    def last_batch(self) -> int | None:
        """The highest ``batch_id`` processed so far."""
        return self.store.progress.get("last_batch")

    @property
    def finished(self) -> bool:
        """Whether the job has stopped accepting input."""
        return False

    def highest_key(self) -> int | None:
        """Return the highest key processed so far."""
        if self.last_batch is None:
            return None
        max_key_sql = "max((word << 6) + (length(bin(bits)) - 1))"
        return self.store.read(LEDGER).selectExpr(max_key_sql).first()[0]

    def absorb(self, delivery: Delivery) -> None:
        """Process one delivery idempotently, skipping rows that were already processed."""
        if self.finished:
            return
        keyed = compact(delivery.rows, delivery.size).selectExpr(
            "*", f"{self.key} >> 6 AS word"
        )
        bitmap = aggregate(
            keyed,
            ["word"],
            bits=f"bit_or({self._bit})",
            first_batch="min(batch_id)",
            last_batch="max(batch_id)",
        )
        rows = delivery.rows
        max_batch = delivery.last_batch
        if self.last_batch is not None and delivery.first_batch <= self.last_batch:
            unseen = snapshot(self._unseen(bitmap, delivery), newest="max(last_batch)")
            if not unseen.rows:
                return
            rows = lookup_join(keyed, unseen, ["word"]).filter(
                f"(bits & {self._bit}) != 0"
            )
            bitmap = unseen.frame
            max_batch = max(unseen.metrics["newest"], self.last_batch)
        pending = replace(
            delivery, rows=compact(rows.select(delivery.rows.columns), delivery.size)
        )

        with self.store.transaction():
            steps = partial(self._take, pending), partial(
                self._enter, bitmap, max_batch
            )
            run_concurrently(self.spark, *steps)
            self.store.progress["last_batch"] = max_batch

    @property
    def _bit(self) -> str:
        return f"(1L << int({self.key} & 63))"

    def _unseen(self, bitmap: DataFrame, delivery: Delivery) -> DataFrame:
        seen = self.store.read(LEDGER).filter(
            f"last_batch >= {delivery.first_batch} AND first_batch <= {delivery.last_batch}"
        )
        combined = bitmap.unionByName(
            seen.selectExpr("word", "bits AS had"), allowMissingColumns=True
        )
        return aggregate(
            combined,
            ["word"],
            bits="bit_or(bits) & ~coalesce(bit_or(had), 0)",
            first_batch="min(first_batch)",
            last_batch="max(last_batch)",
        ).filter("bits != 0")

    def _enter(self, bitmap: DataFrame, max_batch: int) -> None:
        self.store.add(LEDGER, bitmap)

    def _take(self, delivery: Delivery) -> None:
        self.update(delivery)

    @abstractmethod
    def update(self, delivery: Delivery) -> None:
        """Apply new rows, which may contain duplicates, to the store. Runs inside a transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last commit."""


class OrderedJob(Job):
    """A job whose result depends on batch order, so each batch is closed once processed.

    A new row for a closed batch is late. It is recorded in :meth:`late_rows` or, if the job is
    ``strict``, fails the delivery.
    """

    strict = False

    def late_rows(self) -> DataFrame:
        """Return the ``batch_id``, ``key`` and JSON text of each late row."""
        return self.store.read(LATE_ROWS)

    def _take(self, delivery: Delivery) -> None:
        last_closed = self.last_batch
        if last_closed is None or delivery.first_batch > last_closed:
            self.update(delivery)
            return
        columns = "batch_id", f"{self.key} AS key", "to_json(struct(*)) AS row"
        late = snapshot(
            delivery.rows.filter(f"batch_id <= {last_closed}")
            .selectExpr(*columns)
            .distinct()
        )
        if late.rows:
            message = f"{late.rows} new rows belong to batches up to {last_closed}, which are closed"
            if self.strict:
                raise LateInputError(message)
            log.warning("%s; they are kept in the table %s", message, LATE_ROWS.name)
            self.store.add(LATE_ROWS, late.frame)
        if delivery.last_batch > last_closed:
            on_time = delivery.rows.filter(f"batch_id > {last_closed}")
            self.update(replace(delivery, rows=on_time, first_batch=last_closed + 1))
