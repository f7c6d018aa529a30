"""Exact farthest-first traversal under quotas, for groups of points of any size.

A traversal starts at the smallest eligible id and repeatedly adds the eligible point farthest from
its nearest center of any label, breaking ties by smallest id. A point is eligible if it has not
been selected and its label has quota remaining. Unused quota is not redistributed, and points at
distance 0 can be selected. Rows with the same id are treated as one point.

A group whose measured size fits in one task is traversed there. A larger group, or a whole table,
keeps its partitioning and is solved speculatively. Each chunk replays the current guess at the
centers and emits its own candidates for each step; a traversal over the best candidates produces
the next guess. The candidates include the true next center after any correct prefix, so each pass
finalizes at least one more center, and a fixed point is the exact result. This usually takes three
to eight scans, compared with one scan per center for the naive algorithm. Groups that have
converged are excluded from later passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fairtally.functions.hashing import seeded_hash
from fairtally.functions.kernels.batches import coalesce_batches, rebatch_by_group
from fairtally.functions.kernels.farthest import (
    Quotas,
    TraversalConfig,
    challengers,
    farthest_first,
)
from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import TASK_VALUES
from fairtally.plans.ranking import top_n_per_group
from fairtally.plans.staging import Snapshot, snapshot

# Size of a group as compared with TASK_VALUES: each point's coordinates, id and label.
GROUP_VALUE_COUNT_SQL = "sum(array_size(features) + 2)"

# Hash buckets per step. Keeping one candidate per bucket bounds the input to the next guess.
_NUM_BUCKETS = 512

# A worker needs several times a chunk's size in memory, so partitions are read in small chunks.
_CHUNK_BYTES = 8 << 20

_SPECULATION_METRICS = {
    "checksum": "bit_xor(xxhash64(_group, run, center_rank, id))",
    "several": "min(_group) < max(_group)",
}


def fair_fft(
    points: DataFrame,
    quotas: Quotas,
    first_id: int | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Traverse the whole table and return the selected points with ``center_rank`` and ``dist``.

    The first center is ``first_id`` if given, a reproducible random eligible point if ``seed`` is
    given, or else the smallest eligible id. Labels missing from ``quotas`` get no center.
    """
    run = TraversalConfig(quotas, first_id=first_id)
    if (
        first_id is not None
        and filter_eligible(points, [run]).where(f"id = {int(first_id)}").isEmpty()
    ):
        raise ValueError(f"point {first_id} is missing or its label has no quota")
    return traverse_runs(with_start_draws(points, seed), [run]).drop("run")


def with_start_draws(points: DataFrame, seed: int | None, stage: int = 0) -> DataFrame:
    """If seeded, add ``start_draw`` so that traversals start at a uniformly random eligible point.

    The value depends only on the seed, the stage and the id.
    """
    if seed is None:
        return points
    return points.selectExpr(
        "*", f"double({seeded_hash(seed, str(stage), 'id')} >>> 11) start_draw"
    )


def traverse(
    points: DataFrame,
    quotas: Quotas,
    by: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Traverse each ``by`` group independently, with the full quotas. See :func:`traverse_runs`."""
    return traverse_runs(points, [TraversalConfig(quotas)], by, max_group_rows).drop(
        "run"
    )


def traverse_runs(
    points: DataFrame,
    runs: Sequence[TraversalConfig],
    by: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Traverse each group once per run, sharing all scans and shuffles among the runs.

    Returns the selected rows with ``run`` (its index), ``center_rank`` (1-based) and ``dist`` (to
    the nearest earlier center). If ``by`` includes a ``run`` column, each group is traversed only
    for that run. An optional ``head_start`` column gives each point's distance to existing centers.
    ``max_group_rows`` is a known upper bound on group size, which can avoid computing the sizes.
    """
    candidates = filter_eligible(points, runs)
    fits_in_task = False
    if max_group_rows is not None:
        materialized = snapshot(
            candidates, widest="coalesce(max(array_size(features)), 0) + 2"
        )
        candidates = materialized.frame
        fits_in_task = min(max_group_rows, materialized.rows) * materialized.metrics[
            "widest"
        ] <= TASK_VALUES.of(points)
    if fits_in_task:
        centers = _traverse_small_groups(candidates, runs, by)
    elif by:
        centers = _traverse_by_size(candidates, runs, by)
    else:
        centers = _traverse_in_place(candidates.selectExpr("*", "0L AS _group"), runs)

    first_dist_sql = "head_start" if "head_start" in points.columns else "NULL"
    dist_sql = f"IF(center_rank = 1, {first_dist_sql}, score) AS dist"
    return centers.selectExpr("*", dist_sql).drop("score", "head_start", "start_draw")


def filter_eligible(points: DataFrame, runs: Sequence[TraversalConfig]) -> DataFrame:
    """Keep the points that could become a center in at least one run."""
    if any(run.others for run in runs):
        return points
    labels = {label for run in runs for label, quota in run.quotas.items() if quota}
    return points.where(col("grp").isin(sorted(labels)))


def _traverse_by_size(
    points: DataFrame, runs: Sequence[TraversalConfig], by: Sequence[str]
) -> DataFrame:
    """Repartition and traverse the groups that fit in one task; traverse larger groups in place."""
    max_values = TASK_VALUES.of(points)
    group_sizes = snapshot(
        aggregate(points, by, _size=GROUP_VALUE_COUNT_SQL),
        large=f"count_if(_size > {max_values})",
    )
    if not group_sizes.metrics["large"]:
        return _traverse_small_groups(points, runs, by)
    group_id_sql = "monotonically_increasing_id() AS _group"
    large_groups = snapshot(
        group_sizes.frame.where(f"_size > {max_values}").selectExpr(*by, group_id_sql)
    )
    centers = _traverse_in_place(lookup_join(points, large_groups, by), runs)
    if large_groups.rows == group_sizes.rows:
        return centers
    return centers.unionByName(
        _traverse_small_groups(lookup_join(points, large_groups, by, "anti"), runs, by)
    )


def _selected_centers_schema(points: DataFrame) -> StructType:
    schema = StructType([field for field in points.schema if field.name != "run"])
    return (
        schema.add("center_rank", "integer")
        .add("score", "double")
        .add("run", "integer")
    )


def _traverse_small_groups(
    points: DataFrame, runs: Sequence[TraversalConfig], by: Sequence[str]
) -> DataFrame:
    """Traverse groups that are known to fit in one task, batching many groups per NumPy call."""

    def select_centers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, by):
            yield from farthest_first(table, by, runs)

    partitioned = (
        points.repartition(*by).sortWithinPartitions(*by) if by else points.coalesce(1)
    )
    return partitioned.mapInArrow(select_centers, _selected_centers_schema(points))


def _traverse_in_place(points: DataFrame, runs: Sequence[TraversalConfig]) -> DataFrame:
    """Refine the guessed centers of each ``_group`` until they reach a fixed point."""
    # With no guess yet, each chunk is traversed independently. Repartition to avoid many small files.
    first_pass = snapshot(
        _challenge(points, runs, None).repartition("id"),
        one_chunk="count_if(center_rank = 1) = size(collect_set(run))",
    )
    if first_pass.metrics["one_chunk"]:
        return first_pass.frame.drop("_group")

    candidates = first_pass.frame
    previous_guess = None
    active_points = points
    converged = []
    for _ in range(max(run.size for run in runs) + 2):
        refined = _traverse_small_groups(
            _keep_best_per_bucket(candidates), runs, ["_group", "run"]
        )
        guess = snapshot(refined, **_SPECULATION_METRICS)
        if previous_guess and guess.metrics == previous_guess.metrics:
            return reduce(DataFrame.unionByName, converged, guess.frame).drop("_group")
        if previous_guess and guess.metrics["several"]:
            both_guesses = guess.frame.union(previous_guess.frame).groupBy(
                "_group", "run", "center_rank", "id"
            )
            changed_groups = snapshot(
                both_guesses.count().where("count = 1").select("_group").distinct()
            )
            converged.append(
                lookup_join(guess.frame, changed_groups, ["_group"], "anti")
            )
            guess = snapshot(
                lookup_join(guess.frame, changed_groups, ["_group"], "semi"),
                **_SPECULATION_METRICS,
            )
            active_points = lookup_join(points, changed_groups, ["_group"], "semi")
        candidates = _challenge(active_points, runs, guess)
        previous_guess = guess
    raise RuntimeError(
        "the traversal did not settle, so the points changed between scans"
    )


def _challenge(
    points: DataFrame, runs: Sequence[TraversalConfig], guess: Snapshot | None
) -> DataFrame:
    """Return each chunk's candidate centers for each step of the guess."""
    schema = _selected_centers_schema(points)
    max_values = TASK_VALUES.of(points)
    if guess is None or guess.fits_broadcast:
        guess_table = guess and guess.frame.toArrow()

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk_index, chunk in enumerate(
                coalesce_batches(batches, min(8 * max_values, _CHUNK_BYTES))
            ):
                yield from challengers(chunk, runs, guess_table, chunk_index)

        return points.mapInArrow(find_candidates, schema)

    # There are too many large groups to broadcast their guesses. Instead, shuffle each group into
    # chunks and cogroup every chunk with a replica of its group's guess.
    arrow_schema = to_arrow_schema(schema)

    def find_cogroup_candidates(chunk: pa.Table, group_guess: pa.Table) -> pa.Table:
        if not chunk:
            return arrow_schema.empty_table()
        candidates = challengers(chunk.drop_columns("_chunk"), runs, group_guess)
        return pa.Table.from_batches(candidates).cast(arrow_schema)

    chunk_counts = snapshot(
        aggregate(
            points, ["_group"], _chunks=f"ceil({GROUP_VALUE_COUNT_SQL} / {max_values})"
        )
    )

    def group_by_chunk(df: DataFrame, chunk_sql: str) -> GroupedData:
        chunked = lookup_join(df, chunk_counts, ["_group"]).selectExpr(
            *df.columns, f"{chunk_sql} AS _chunk"
        )
        return chunked.groupBy("_group", "_chunk")

    replicated_guesses = group_by_chunk(
        guess.frame, "explode(sequence(0L, _chunks - 1))"
    )
    cogrouped = group_by_chunk(points, "pmod(xxhash64(id), _chunks)").cogroup(
        replicated_guesses
    )
    return cogrouped.applyInArrow(find_cogroup_candidates, schema)


def _keep_best_per_bucket(candidates: DataFrame) -> DataFrame:
    """Keep the top candidate per step and hash bucket, which retains each step's overall best."""
    bucket_keys = [
        "_group",
        "run",
        "center_rank",
        f"pmod(xxhash64(id), {_NUM_BUCKETS})",
    ]
    return top_n_per_group(candidates, bucket_keys, "score DESC, id", 1).drop(
        "center_rank", "score"
    )
