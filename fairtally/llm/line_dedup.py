"""Sort-based deduplication of boilerplate lines, producing a keep bitmap per document.

Lines are shuffled as 128-bit hashes with their document id and position. They are range-partitioned
by hash and sorted so that the occurrences to keep come first and a single pass resolves the rest.
Each task first runs the same pass on its own lines as a map-side combine. This resolves all but a
few occurrences of a frequent line, which prevents partition skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc,
    coalesce,
    desc,
    expr,
    flatten,
    isnotnull,
    length,
    lit,
    split,
    when,
)

from fairtally.functions.kernels.batches import coalesce_batches
from fairtally.functions.sql import aggregate
from fairtally.llm.kernels.arrays import concat_ranges, run_bounds, small_batches
from fairtally.llm.plans.ids import (
    select_id_and_text,
    join_by_id,
    deduplicate_by_id,
    unique_column_name,
    text_or_empty,
)
from fairtally.llm.plans.ordering import get_shuffle_partitions
from fairtally.plans.staging import snapshot

# Bytes of hashed lines that a task sorts at a time in the map-side combine.
_COMBINE_BYTES = 16 << 20

# ``docs`` is the row's partial document count. A null hash marks the line as dropped.
_LINES_SCHEMA = "high bigint, low bigint, doc_id bigint, position int, docs bigint"
_POSITION_COLUMNS = ["doc_id", "position"]


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for which lines count as boilerplate and which occurrences to keep.

    Texts are split on line feeds. A line's dedup key is the line trimmed of ASCII whitespace and
    ASCII-lowercased. A key of at least ``min_chars`` code points that appears in at least
    ``min_docs`` documents is kept only in the one with the smallest id, or the largest if ``keep``
    is ``last``. That document keeps every occurrence, or only the first if ``keep_repeats`` is false.
    """

    min_chars: int = 40
    min_docs: int = 5
    keep: str = "first"
    keep_repeats: bool = True

    def __post_init__(self):
        if self.min_chars < 0 or self.min_docs < 1:
            raise ValueError("min_chars must be at least 0, and min_docs at least 1")
        if self.keep not in ("first", "last"):
            raise ValueError("keep must be 'first' or 'last'")

    @property
    def order(self) -> list[tuple[str, str]]:
        """The sort order that puts the line to keep first within each hash group."""
        doc_order = "doc_id", "ascending" if self.keep == "first" else "descending"
        return [
            ("high", "ascending"),
            ("low", "ascending"),
            doc_order,
            ("position", "ascending"),
        ]


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupConfig | None = None
) -> DataFrame:
    """Return ``(doc_id, flips)`` for each document with dropped lines, without shuffling text.

    ``flips`` run-length encodes a bitmap with one bit per line, as the ascending 0-based positions
    where the bit changes. The initial state is "keep", so ``[2, 5]`` drops lines 2, 3 and 4.
    Rows are deduplicated by id, rows with a null id are excluded, and other columns are ignored.
    """
    return _compute_bitmaps(deduplicate_by_id(docs), rule or LineDedupConfig())


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from each text, and add ``n_lines`` (original count) and ``n_dropped``.

    A null or empty text counts as one empty line, and nulls are preserved. A document whose lines
    are all dropped is kept with an empty text. ``n_chars``, if present, is updated for changed texts.
    """
    flips_col, lines_col, kept_col = (
        unique_column_name(docs, name) for name in ("_flips", "_lines", "_kept")
    )
    joined_df = join_by_id(
        docs, snapshot(bitmaps.selectExpr("doc_id", f"flips AS {flips_col}")), "left"
    )
    start = f"coalesce(get({flips_col}, i - 1), 0)"
    end = f"coalesce(get({flips_col}, i), size({lines_col}))"
    run_expr = f"slice({lines_col}, {start} + 1, greatest(0, {end} - {start}))"
    kept_runs_expr = (
        f"transform(sequence(0, array_size({flips_col}), 2), i -> {run_expr})"
    )
    split_df = joined_df.withColumn(lines_col, split(text_or_empty(), "\n"))
    split_df = split_df.withColumn(kept_col, flatten(expr(kept_runs_expr)))

    filtered_text = when(isnotnull("text"), array_join(kept_col, "\n"))
    updates = {
        "text": coalesce(filtered_text, "text"),
        "n_lines": array_size(lines_col).cast("long"),
        "n_dropped": coalesce(
            array_size(lines_col) - array_size(kept_col), lit(0)
        ).cast("long"),
    }
    if dtype := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = coalesce(length(filtered_text).cast(dtype), "n_chars")
    return split_df.withColumns(updates).drop(flips_col, lines_col, kept_col)


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupConfig | None = None
) -> DataFrame:
    """Remove the lines flagged by :func:`build_keep_bitmaps`.

    Rows are deduplicated by id. Rows with a null id keep all their lines.
    """
    docs = deduplicate_by_id(docs)
    return apply_bitmaps(docs, _compute_bitmaps(docs, rule or LineDedupConfig()))


def _compute_bitmaps(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    # The map-side combine depends on row order, so sort to keep task retries deterministic.
    texts_df = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .sortWithinPartitions("doc_id")
    )
    lines_df = texts_df.mapInArrow(partial(_combine_locally, rule), _LINES_SCHEMA)

    # Hashes are uniform, so equal-width ranges need no sampling. Dropped rows can go to any partition.
    num_partitions = get_shuffle_partitions(docs)
    partition_expr = f"int(((coalesce(high, xxhash64(doc_id)) >> 33) + {1 << 30}) * {num_partitions} >> 31)"
    sort_cols = [
        asc(name) if direction == "ascending" else desc(name)
        for name, direction in rule.order
    ]
    sorted_df = lines_df.repartitionById(
        num_partitions, expr(partition_expr)
    ).sortWithinPartitions(*sort_cols)
    dropped_df = sorted_df.mapInArrow(
        partial(_stream_dropped_positions, rule), "doc_id bigint, position int"
    )

    boundaries_df = aggregate(
        dropped_df,
        ["doc_id"],
        starts="collect_list(position)",
        ends="collect_list(position + 1)",
    )
    flips_expr = (
        "sort_array(array_except(starts, ends) || array_except(ends, starts)) AS flips"
    )
    return boundaries_df.selectExpr("doc_id", flips_expr)


def _hash_lines(
    rule: LineDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= rule.min_chars)
        keys = keys.take(eligible_idx).cast(pa.large_binary()).to_pylist()
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, keys)), "<i8"
        ).reshape(-1, 2)
        line_counts = lines.value_lengths().to_numpy()
        yield pa.record_batch(
            {
                "high": hashes[:, 0],
                "low": hashes[:, 1],
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), line_counts)[
                    eligible_idx
                ],
                "position": concat_ranges(np.zeros_like(line_counts), line_counts)[
                    eligible_idx
                ].astype(np.int32),
            }
        )


def _combine_locally(
    rule: LineDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Mark lines that are already boilerplate within this task as dropped by nulling their hash."""
    for lines in coalesce_batches(_hash_lines(rule, batches), _COMBINE_BYTES):
        lines = lines.sort_by(rule.order)
        is_first_in_doc = np.zeros(len(lines), dtype=np.int64)
        is_first_in_doc[_hash_group_bounds(lines, "doc_id")[:-1]] = 1
        dropped, remaining = _split_dropped_lines(
            rule, lines.append_column("docs", pa.array(is_first_in_doc))
        )
        yield from pa.concat_tables(
            [remaining, dropped], promote_options="default"
        ).to_batches()


def _stream_dropped_positions(
    rule: LineDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the positions of the dropped lines in a sorted partition.

    The last hash group's remaining lines carry over to the next batch. They come from fewer than
    ``min_docs`` documents, or only from the document that keeps the line.
    """
    carryover = []
    for batch in batches:
        yield batch.filter(batch["high"].is_null()).select(_POSITION_COLUMNS)
        dropped, remaining = _split_dropped_lines(
            rule, pa.Table.from_batches([*carryover, batch.drop_null()])
        )
        yield from dropped.to_batches()
        carryover = (
            remaining.slice(_hash_group_bounds(remaining)[-2]).to_batches()
            if len(remaining)
            else []
        )


def _split_dropped_lines(
    rule: LineDedupConfig, lines: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Split sorted lines into the positions known to be dropped and the remaining lines.

    The document counts of dropped lines are added to the first line of their hash group.
    """
    bounds = _hash_group_bounds(lines)
    group_start = np.repeat(bounds[:-1], np.diff(bounds))
    doc_id = lines["doc_id"].to_numpy()
    doc_counts = lines["docs"].to_numpy().copy()
    is_duplicate = (
        doc_id != doc_id[group_start]
        if rule.keep_repeats
        else np.arange(len(lines)) > group_start
    )
    is_dropped = is_duplicate & np.repeat(
        np.add.reduceat(doc_counts, bounds[:-1]) >= rule.min_docs, np.diff(bounds)
    )
    np.add.at(doc_counts, group_start[is_dropped], doc_counts[is_dropped])
    updated_lines = lines.drop_columns("docs").append_column(
        "docs", pa.array(doc_counts)
    )
    return lines.select(_POSITION_COLUMNS).filter(is_dropped), updated_lines.filter(
        ~is_dropped
    )


def _hash_group_bounds(lines: pa.Table, *extra_keys: str) -> np.ndarray:
    return run_bounds(
        *(lines[name].to_numpy() for name in ("high", "low", *extra_keys))
    )
