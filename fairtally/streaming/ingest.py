"""Ingest an at-least-once stream of text lines into a deduplicated table of items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.parsing import parse_item_lines, raise_on_parse_errors
from fairtally.plans.staging import cached, run_concurrently
from fairtally.sources.deliveries import Delivery
from fairtally.sources.store import Table
from fairtally.streaming.job import Job

ITEMS = Table("items", "seq bigint, batch_id bigint, item bigint")
QUARANTINE = Table(
    "quarantine", "seq bigint, batch_id bigint, line string, fault string"
)


def parse_and_deduplicate(lines: DataFrame) -> DataFrame:
    """Parse item lines and drop duplicates. The raw text is kept only for malformed lines."""
    columns = (
        "seq",
        "batch_id",
        "item",
        "IF(fault IS NULL, NULL, line) AS line",
        "fault",
    )
    return parse_item_lines(lines).selectExpr(*columns).distinct()


class IngestItemsJob(Job):
    """Writes valid lines to the items table and quarantines the rest, or raises if ``strict``."""

    def __init__(self, spark: SparkSession, state_dir: str, strict: bool = False):
        super().__init__(spark, state_dir)
        self.strict = strict

    def update(self, delivery: Delivery) -> None:
        with cached(parse_and_deduplicate(delivery.rows)) as parsed:
            if self.strict:
                raise_on_parse_errors(parsed)
            run_concurrently(
                self.spark,
                partial(self.store.add, ITEMS, parsed.filter("fault IS NULL")),
                partial(self.store.add, QUARANTINE, parsed.filter("fault IS NOT NULL")),
            )

    def result(self) -> DataFrame:
        """Return ``seq``, ``batch_id`` and ``item`` for every valid line."""
        return self.store.read(ITEMS)
