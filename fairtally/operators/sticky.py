"""Sticky Sampling: sample occurrences at a fixed rate, then count each sampled item exactly.

About ``rate`` occurrences are sampled regardless of stream length. The admitted items therefore
come from a filtered scan, and counting them does not require sorting the stream per item.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fairtally.functions.hashing import DEFAULT_SEED, is_sampled
from fairtally.functions.sql import aggregate
from fairtally.operators.frequency import deduplicate_arrivals
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import SORT_ROWS
from fairtally.plans.staging import Snapshot, snapshot


@dataclass(frozen=True)
class SamplingParams:
    """Stream length n, support threshold phi, error bound epsilon and failure probability delta."""

    n: int
    phi: float
    epsilon: float
    delta: float
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 0 < self.epsilon < self.phi < 1:
            raise ValueError("phi and epsilon must satisfy 0 < epsilon < phi < 1")
        if not 0 < self.delta < 1:
            raise ValueError("delta must satisfy 0 < delta < 1")
        if self.n < 0:
            raise ValueError("n must not be negative")

    @property
    def rate(self) -> int:
        """The expected sample size for n occurrences."""
        return math.ceil(math.log(1 / (self.delta * self.phi)) / self.epsilon)

    @property
    def probability(self) -> float:
        return min(1.0, self.rate / max(self.n, 1))

    @property
    def drawn(self) -> str:
        """SQL predicate that is true for sampled occurrences."""
        return is_sampled(self.probability, self.seed)

    @property
    def report_from(self) -> int:
        """The minimum sticky count for an item to be reported."""
        return math.ceil((self.phi - self.epsilon) * self.n)

    @property
    def frequent_from(self) -> int:
        """The minimum true count of a frequent item: ``phi * n``, rounded up."""
        return math.ceil(self.phi * self.n)


def sticky_sample(
    arrivals: DataFrame, params: SamplingParams, copies: bool = True
) -> DataFrame:
    """Return ``admit_batch``, ``hits``, ``sticky_count`` and ``true_freq`` for each sampled item.

    The admission batch contributes only its sampled occurrences (``hits``), so large batches
    undercount. With one item per batch this is the per-item algorithm. The rate is fixed and
    nothing is evicted. If the arrivals have no duplicates, pass ``copies=False`` to save a shuffle.
    """
    return aggregate(
        _join_admissions(
            arrivals,
            _find_admissions(_sample_occurrences(arrivals, params)),
            params,
            copies=copies,
        ),
        ["item", "admit_batch"],
        hits="count_if(batch_id = admit_batch AND drawn)",
        sticky_count="count_if(batch_id > admit_batch OR drawn)",
        true_freq="count(*)",
    )


def sticky_frequent_items(
    arrivals: DataFrame, params: SamplingParams, copies: bool = True
) -> DataFrame:
    """Return the items whose ``sticky_count`` is at least ``(phi - epsilon) * n``."""
    sample = sticky_sample(arrivals, params, copies)
    reported = sample.filter(f"sticky_count >= {params.report_from}")
    return reported.select("item", "sticky_count", "true_freq")


def extend_per_batch(
    sample: DataFrame, batch_counts: DataFrame, max_rows: int
) -> DataFrame:
    """Merge later ``(batch_id, item, cnt, hits)`` rows into ``(item, admit_batch, sticky_count)``.

    ``max_rows`` is an upper bound on the combined row count. Small inputs are merged in a single
    partition, without a shuffle or a join.
    """
    if max_rows <= SORT_ROWS.of(batch_counts):
        # Treat each existing entry as a single batch in which every occurrence was sampled.
        existing = sample.selectExpr(
            "admit_batch", "item", "sticky_count", "sticky_count"
        )
        admit_batch_sql = (
            "min(IF(hits > 0, batch_id, NULL)) OVER (PARTITION BY item) AS admit_batch"
        )
        combined = (
            batch_counts.select("batch_id", "item", "cnt", "hits")
            .union(existing)
            .coalesce(1)
        )
        return aggregate(
            combined.selectExpr("*", admit_batch_sql).dropna(),
            ["item", "admit_batch"],
            sticky_count="sum(IF(batch_id > admit_batch, cnt, hits))",
        )
    key_cols = ["item", "admit_batch"]
    sampled = sample.select(*key_cols).union(
        batch_counts.filter("hits > 0").select("item", "batch_id")
    )
    admissions = snapshot(aggregate(sampled, ["item"], admit_batch="min(admit_batch)"))
    joined = lookup_join(batch_counts, admissions, ["item"])
    increments = joined.selectExpr(
        *key_cols, "IF(batch_id > admit_batch, cnt, hits) AS sticky_count"
    )
    return aggregate(
        sample.unionByName(increments), key_cols, sticky_count="sum(sticky_count)"
    )


def extend_per_item(
    sample: DataFrame, arrivals: DataFrame, params: SamplingParams
) -> DataFrame:
    """Merge later batches into ``(item, admit_batch, first_seq, sticky_count)`` rows.

    An item is counted from its first sampled occurrence onward, ordered by batch and ``seq``.
    """
    existing = sample.selectExpr("item", "admit_batch AS batch_id", "first_seq AS seq")
    admissions = _find_admissions(
        existing.unionByName(_sample_occurrences(arrivals, params))
    )
    since_admission_sql = (
        "batch_id > admit_batch OR (batch_id = admit_batch AND seq >= first_seq)"
    )
    key_cols = admissions.frame.columns
    counted = _join_admissions(arrivals, admissions, params).filter(since_admission_sql)
    increments = counted.selectExpr(*key_cols, "1L AS sticky_count")
    return aggregate(
        sample.unionByName(increments), key_cols, sticky_count="sum(sticky_count)"
    )


def compare_batch_spans(
    arrivals: DataFrame, params: SamplingParams, spans: Sequence[int]
) -> DataFrame:
    """Return each truly frequent item's sticky count when every ``span`` batches are merged."""
    span_aggregates = {}
    for span in spans:
        block_sql, admit_block_sql = (
            f"{col} DIV {span} - IF({col} % {span} < 0, 1, 0)"
            for col in ("batch_id", "admit_batch")
        )
        span_aggregates[f"span_{span}"] = f"""struct(
            {span} AS span,
            {admit_block_sql} AS admit_block,
            count_if(drawn AND {block_sql} = {admit_block_sql}) AS hits,
            count_if({block_sql} > {admit_block_sql}) AS later)"""
    item_counts = aggregate(
        _join_admissions(
            arrivals,
            _find_admissions(_sample_occurrences(arrivals, params)),
            params,
            "left",
        ),
        ["item", "admit_batch"],
        true_freq="count(*)",
        **span_aggregates,
    )
    frequent = item_counts.filter(f"true_freq >= {params.frequent_from}")
    return frequent.selectExpr(
        "*", f"inline(array({', '.join(span_aggregates)}))"
    ).selectExpr(
        "span",
        "item",
        "true_freq",
        "admit_block",
        "hits",
        "hits + later AS sticky_count",
        f"hits + later >= {params.report_from} AS reported",
    )


def count_from_first_draw(
    arrivals: DataFrame, param_sets: Sequence[SamplingParams]
) -> DataFrame:
    """Run the per-item algorithm in ascending ``seq`` order for several parameter sets at once.

    Returns each item's ``true_freq`` and, for the i-th parameter set, ``counted_i``: its count
    from the first sampled occurrence onward, or 0 if it was never sampled.
    """
    sampled = arrivals.filter(
        f"item IS NOT NULL AND ({' OR '.join(p.drawn for p in param_sets)})"
    )
    first_seq_exprs = {
        f"first_{i}": f"min(seq) FILTER (WHERE {p.drawn})"
        for i, p in enumerate(param_sets)
    }
    admissions = snapshot(aggregate(sampled, ["item"], **first_seq_exprs))
    count_exprs = {
        f"counted_{i}": f"count_if(seq >= {col})"
        for i, col in enumerate(first_seq_exprs)
    }
    joined = lookup_join(
        deduplicate_arrivals(arrivals, "item"), admissions, ["item"], "left"
    )
    return aggregate(joined, ["item"], true_freq="count(*)", **count_exprs)


def _sample_occurrences(arrivals: DataFrame, params: SamplingParams) -> DataFrame:
    sampled = arrivals.filter(f"item IS NOT NULL AND {params.drawn}")
    return sampled.select("item", "batch_id", "seq")


def _find_admissions(sampled: DataFrame) -> Snapshot:
    """Return the ``admit_batch`` and ``first_seq`` of each item's first sampled occurrence."""
    aggregates = {
        "admit_batch": "min(batch_id)",
        "first_seq": "min(struct(batch_id, seq)).seq",
    }
    return snapshot(aggregate(sampled, ["item"], **aggregates))


def _join_admissions(
    arrivals: DataFrame,
    admissions: Snapshot,
    params: SamplingParams,
    how: str = "inner",
    copies: bool = True,
) -> DataFrame:
    """Join occurrences to their item's admission before any shuffle, and add the ``drawn`` flag."""
    joined = lookup_join(arrivals, admissions, ["item"], how)
    deduplicated = (
        deduplicate_arrivals(joined, "batch_id", *admissions.frame.columns)
        if copies
        else joined
    )
    return deduplicated.selectExpr("*", f"{params.drawn} AS drawn")
