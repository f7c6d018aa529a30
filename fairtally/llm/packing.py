"""Pack documents into training sequences that each contain a target mixture of sources."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fairtally.functions.hashing import DEFAULT_SEED, seeded_hash
from fairtally.functions.kernels.batches import group_bounds
from fairtally.functions.sql import aggregate, empty_table, create_parameter_df
from fairtally.llm.kernels.arrays import (
    to_binary_array,
    flatten,
    sizes_to_offsets,
    concat_ranges,
    release_unused_memory,
    small_batches,
    slice_by_budget,
)
from fairtally.llm.kernels.round_robin import DeficitRoundRobin, QueueState
from fairtally.llm.plans.ids import select_id_and_text
from fairtally.llm.plans.ordering import get_shuffle_partitions
from fairtally.llm.plans.storage import short_batches, stage_as_parquet
from fairtally.llm.tokenizing import TOKEN_ID_DTYPE, DocumentEncoder
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import BROADCAST_BYTES, SORT_ROWS
from fairtally.plans.running import with_running_totals
from fairtally.plans.staging import Snapshot, checkpoint, snapshot

# Maximum tokens per queued document chunk, and maximum tokens that a task packs at once.
_CHUNK_TOKENS, _PART_TOKENS = 1 << 15, 1 << 22

# Approximate cap on the pieces per task when it packs many short round-robin turns.
_PIECES_PER_PART = 1 << 19

# Minimum and maximum cells per queue per partition, and the estimated bytes per route. A cell that
# spans two partitions is sent to both, so use as many cells as keep the routes broadcastable.
_FEWEST_CELLS = 2
_MOST_CELLS = 16
_ROUTE_BYTES = 128

_SPAN_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint"
)
_CHUNKS_SCHEMA = f"{_SPAN_SCHEMA}, ids binary"
_ROUTES_SCHEMA = (
    "source string, cell bigint, cell_start bigint, tokens bigint, size bigint, weight double, "
    "part int, first bigint, end bigint, own bigint"
)
_PIECE_SCHEMA = f"{_SPAN_SCHEMA}, offset bigint"
_SEQUENCES_SCHEMA = f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    window: int = 1,
    pad_id: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tokenize documents and pack them into fixed-length sequences.

    Returns ``(sequence_id, n_tokens, ids, pieces)``; only the last sequence is padded. ``ids``
    holds ``length`` little-endian unsigned 32-bit token ids. Each piece maps ``length`` tokens of
    document ``doc_id``, beginning at ``start``, to ``offset`` in the sequence.

    Each ``source`` is a queue of its documents in seeded order. Deficit round-robin fills every
    ``window`` of sequences from the sources in proportion to ``weights``. A source's weight
    defaults to its fraction of all tokens. Every token is packed exactly once, so when a queue is
    exhausted its capacity is redistributed to the others. A window of one mixes sources within each
    sequence; a larger one, such as a training batch, splits documents less often. Each source has
    its own deficit counter, regardless of the number of sources. The counter starts at a seeded
    value so that small sources are not all scheduled at once.

    Every row is packed regardless of its id, and duplicates are not removed. A null or empty text
    produces only the end id. Null is a valid source, and is used for all rows if there is no
    ``source`` column. Other columns are ignored. The result matches a single sequential pass for
    any input partitioning. Tokens are staged in a table that remains under ``spark.checkpoint.dir``
    and shuffled once, or twice if the cell routing table exceeds the broadcast limit.
    """
    weights = dict(weights or {})
    if length < 1 or window < 1:
        raise ValueError("length and window must be at least 1")
    if not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be positive and finite")

    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file, end_id)
    source = col("source") if "source" in map(str.lower, docs.columns) else lit(None)
    texts = select_id_and_text(docs, source.cast("string").alias("source"))
    sort_key_expr = (
        f"{seeded_hash(seed, 'doc_id', 'start', 'doc_tokens', 'ids')} >>> 1 AS draw"
    )
    with short_batches(docs.sparkSession):
        chunks = stage_as_parquet(
            texts.mapInArrow(
                partial(_encode_chunks, encoder), _CHUNKS_SCHEMA
            ).selectExpr("*", sort_key_expr)
        )
    queues, schedule = _plan_queues(chunks, weights, length * window)
    if not schedule.total:
        return empty_table(docs.sparkSession, _SEQUENCES_SCHEMA)

    turns_per_window = min(queues.rows, schedule.window_tokens)
    max_windows = min(
        _PART_TOKENS // schedule.window_tokens, _PIECES_PER_PART // turns_per_window
    )
    stride = max(
        1, min(max_windows, math.ceil(schedule.windows / get_shuffle_partitions(docs)))
    )
    parts = _OutputPartitioner(schedule, stride, schedule.drift(queues.rows))

    def pack_group(partition: pa.Table) -> pa.Table:
        release_unused_memory()
        return _pack_partition(
            *parts.serve(partition, encoder.dtype), length, pad_id, encoder.dtype
        )

    deficit_expr = f"({seeded_hash(seed, 'source')} >>> 40) / {1 << 24} AS deficit"
    routed = _route_chunks(chunks, queues, parts, deficit_expr).repartitionById(
        parts.count, col("part")
    )
    return (
        routed.selectExpr("*", deficit_expr)
        .groupBy("part")
        .applyInArrow(pack_group, _SEQUENCES_SCHEMA)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of the packed sequences, with its token ``ids`` and their CRC-32."""
    piece_ids = expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)").withColumn(
        "ids", piece_ids
    )
    position_cols = "doc_tokens", "sequence_id", "offset"
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        *position_cols,
        "source",
        "ids",
    )


def _encode_chunks(
    encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        release_unused_memory()
        ids, offsets = encoder.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        chunk_counts = -(-doc_tokens // _CHUNK_TOKENS)
        row_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        start = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _CHUNK_TOKENS
        chunk_offsets = np.append(offsets[row_idx] + start, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "source": batch["source"].take(row_idx),
                "start": start,
                "length": np.diff(chunk_offsets),
                "doc_tokens": doc_tokens[row_idx],
                "ids": to_binary_array(ids, chunk_offsets),
            }
        )


def _plan_queues(
    chunks: DataFrame, weights: dict[str | None, float], window_tokens: int
) -> tuple[Snapshot, DeficitRoundRobin]:
    """Return each source's ``size`` and ``weight``, and the round-robin schedule.

    Sources without an explicit weight are exhausted together, so only their total is collected.
    """
    weights_df = create_parameter_df(
        chunks.sparkSession,
        "named string, given double",
        named=weights,
        given=map(float, weights.values()),
    )
    sizes = aggregate(chunks, ["source"], size="sum(length)")
    sizes = checkpoint(sizes.join(weights_df, expr("source <=> named"), "left"))
    groups = sorted(
        aggregate(sizes, ["named", "given"], size="sum(size)").collect(), key=str
    )
    total = sum(group.size for group in groups)
    group_weights = [group.given or group.size / total for group in groups]
    weighted = sizes.selectExpr(
        "source", "size", f"coalesce(given, size / {total or 1}L) AS weight"
    )
    schedule = DeficitRoundRobin(
        [group.size for group in groups], group_weights, window_tokens
    )
    return snapshot(weighted), schedule


def _route_chunks(
    chunks: DataFrame, queues: Snapshot, parts: _OutputPartitioner, deficit_expr: str
) -> DataFrame:
    """Route token ids to each output ``part`` that may need them, with a ``position`` header row.

    Each queue is range-bucketed into cells by its seeded sort key, and the prefix sum runs over
    cell totals only. This gives each cell's offset in its queue, and therefore the range of its ids
    that each partition needs. Chunks are trimmed at both ends to that range; ``skip`` is the number
    of leading ids dropped.
    """
    cell_budget = (
        BROADCAST_BYTES.of(chunks) // (_ROUTE_BYTES * queues.rows * parts.count) - 1
    )
    cells_per_queue = parts.count * (
        cell_budget if _FEWEST_CELLS <= cell_budget < _MOST_CELLS else _MOST_CELLS
    )
    bucketed = chunks.selectExpr(
        "*", f"draw DIV {2**63 // cells_per_queue + 1}L AS cell"
    )
    cells = _add_cell_offsets(
        aggregate(bucketed, ["source", "cell"], tokens="sum(length)")
    )
    cells = lookup_join(cells, queues, ["source"]).selectExpr("*", deficit_expr)
    routes = snapshot(cells.mapInArrow(parts.routes, _ROUTES_SCHEMA))

    part_totals = aggregate(routes.frame, ["part"], own="sum(own)")
    positions = with_running_totals(part_totals, "part", through=("sum", "own"))
    skip_expr = "greatest(0, first - cell_start - (tokens - length))"
    routed = lookup_join(bucketed, routes, ["source", "cell"])
    routed = routed.selectExpr(
        "*", "octet_length(ids) DIV length AS width", f"{skip_expr} AS skip"
    )
    length_expr = "least(length, end - cell_start) - skip"
    trimmed_ids = expr(
        f"substring(ids, int(width * skip + 1), int(width * ({length_expr})))"
    )
    routed = routed.withColumn("ids", trimmed_ids).drop(
        "cell", "tokens", "first", "end", "own", "width"
    )
    headers = positions.selectExpr("part", "through - own AS position")
    return routed.unionByName(headers, allowMissingColumns=True)


def _add_cell_offsets(cells: DataFrame) -> DataFrame:
    """Add ``cell_start`` using a two-level prefix sum, so no task sorts all cells of a source."""
    blocks = checkpoint(
        cells.selectExpr("*", f"cell DIV {SORT_ROWS.of(cells)} AS block")
    )
    block_offsets = aggregate(
        blocks, ["source", "block"], tokens="sum(tokens)"
    ).selectExpr(
        "source AS of_source",
        "block AS of_block",
        "sum(tokens) OVER (PARTITION BY source ORDER BY block) - tokens AS carried",
    )
    local_offset_expr = (
        "sum(tokens) OVER (PARTITION BY source, block ORDER BY cell) - tokens"
    )
    joined = blocks.join(
        block_offsets, expr("source <=> of_source AND block = of_block")
    )
    return joined.selectExpr(
        *cells.columns, f"carried + {local_offset_expr} AS cell_start"
    )


def _to_queue_state(rows: pa.Table | pa.RecordBatch) -> QueueState:
    return QueueState(*(rows[name].to_numpy() for name in QueueState._fields))


@dataclass(frozen=True)
class _OutputPartitioner:
    """Split the output into partitions of ``stride`` windows, each packed by one task.

    Queues emit whole tokens, so their output drifts slightly from their credit. Each partition
    therefore receives the turns of ``margin`` extra windows on each side and trims the excess.
    """

    schedule: DeficitRoundRobin
    stride: int
    margin: int

    @property
    def count(self) -> int:
        return math.ceil(self.schedule.windows / self.stride)

    def routes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the token range that each partition receives from each cell.

        ``own`` counts the tokens in the range that are not also sent to the next partition.
        """
        for batch in batches:
            for rows in slice_by_budget(batch["tokens"].to_numpy(), _PIECES_PER_PART):
                yield self._routes(batch[rows])

    def _routes(self, cells: pa.RecordBatch) -> pa.RecordBatch:
        queues = _to_queue_state(cells)
        start = cells["cell_start"].to_numpy()
        bounds = start, start + cells["tokens"].to_numpy()
        row_idx, part, first, end = self.schedule.turns(
            queues, *bounds, self.stride, self.margin
        )
        next_start = self.schedule.sent(
            (part + 1) * self.stride - self.margin, queues.take(row_idx)
        )
        route_arrays = (
            part.astype(np.int32),
            first,
            end,
            next_start.clip(first, end) - first,
        )
        selected = cells.select(
            ["source", "cell", "cell_start", "tokens", "size", "weight"]
        )
        names = [*selected.column_names, "part", "first", "end", "own"]
        return pa.record_batch([*selected.take(row_idx).columns, *route_arrays], names)

    def serve(
        self, given: pa.Table, dtype: str
    ) -> tuple[pa.Table, np.ndarray, np.ndarray, int]:
        """Schedule the chunks routed to one partition.

        Returns the sorted chunks, the start and size of each turn in their flattened ids, and the
        partition's token offset in the output.
        """
        position = given["position"].drop_null()[0].as_py()
        sort_cols = ("source", "draw", "doc_id", "start")
        chunks = given.filter(given["ids"].is_valid()).sort_by(
            [(name, "ascending") for name in sort_cols]
        )
        chunks = chunks.combine_chunks()
        cell_bounds = group_bounds(chunks, ["source", "cell_start"])
        chunk_offsets = sizes_to_offsets(chunks["length"].to_numpy())
        queue_starts = chunks["cell_start"].to_numpy() + chunks["skip"].to_numpy()
        queue_starts += chunk_offsets[:-1] - np.repeat(
            chunk_offsets[cell_bounds[:-1]], np.diff(cell_bounds)
        )
        _, id_offsets = flatten(chunks["ids"].chunk(0), dtype)

        schedule = self.schedule
        queues = _to_queue_state(chunks)
        window_bounds = self.stride * (given["part"][0].as_py() + np.arange(2))
        low = np.maximum(
            queue_starts, schedule.sent(window_bounds[0] - self.margin, queues)
        )
        high = np.minimum(
            queue_starts + np.diff(id_offsets),
            schedule.sent(window_bounds[1] + self.margin, queues),
        )
        active = np.flatnonzero(low < high)
        row_idx, window, turn_start, turn_end = schedule.turns(
            queues.take(active), low[active], high[active]
        )
        turn_order = np.argsort(window, kind="stable")
        turn_offsets = position + sizes_to_offsets((turn_end - turn_start)[turn_order])

        start, stop = np.minimum(window_bounds * schedule.window_tokens, schedule.total)
        if turn_offsets[0] > start or turn_offsets[-1] < stop:
            raise RuntimeError(
                "the queues drifted further from their credit than is possible"
            )
        clipped = turn_offsets.clip(start, stop)
        id_starts = (turn_start + (id_offsets[:-1] - queue_starts)[active[row_idx]])[
            turn_order
        ] + (clipped - turn_offsets)[:-1]
        sizes = np.diff(clipped)
        return chunks, id_starts[sizes > 0], sizes[sizes > 0], start


def _pack_partition(
    chunks: pa.Table,
    turn_starts: np.ndarray,
    turn_sizes: np.ndarray,
    position: int,
    length: int,
    pad_id: int,
    dtype: str,
) -> pa.Table:
    """Concatenate the tokens of one partition's turns and split them into sequences."""
    chunk_tokens, offsets = flatten(chunks["ids"].chunk(0), dtype)
    token_idx = concat_ranges(turn_starts, turn_sizes)
    ids = np.full(-(-len(token_idx) // length) * length, pad_id, dtype=TOKEN_ID_DTYPE)
    ids[: len(token_idx)] = chunk_tokens[token_idx]

    is_chunk_start = np.zeros(len(chunk_tokens), dtype=bool)
    is_chunk_start[offsets[:-1]] = True
    is_piece_start = is_chunk_start[token_idx]
    turn_bounds = sizes_to_offsets(turn_sizes)[1:-1]
    is_piece_start[turn_bounds] |= (
        token_idx[turn_bounds] != token_idx[turn_bounds - 1] + 1
    )
    is_piece_start[::length] = True
    piece_starts = np.flatnonzero(is_piece_start)
    chunk_idx = np.searchsorted(offsets, token_idx[piece_starts], "right") - 1

    def take_column(name: str) -> pa.Array:
        return chunks[name].chunk(0).take(chunk_idx)

    pieces = {
        "doc_id": take_column("doc_id"),
        "source": take_column("source"),
        "start": np.add(take_column("start"), take_column("skip"))
        + token_idx[piece_starts]
        - offsets[chunk_idx],
        "length": np.diff(piece_starts, append=len(token_idx)),
        "doc_tokens": take_column("doc_tokens"),
        "offset": piece_starts % length,
    }
    sequence_offsets = np.arange(0, len(ids) + 1, length)
    return pa.table(
        {
            "sequence_id": position // length + np.arange(len(sequence_offsets) - 1),
            "n_tokens": np.diff(np.minimum(sequence_offsets, len(token_idx))),
            "ids": to_binary_array(ids, sequence_offsets),
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(piece_starts, sequence_offsets),
                pa.record_batch(pieces).to_struct_array(),
            ),
        }
    )
