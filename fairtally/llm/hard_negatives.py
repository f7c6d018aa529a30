"""Mine hard negatives for contrastive training using top-k selection per score slot.

Each positive of an anchor needs the top-k negatives within a score window, and these windows
overlap. Their upper bounds split the score range into disjoint slots, so a negative is stored in
only one slot no matter how many windows contain it. Each task keeps the top k per slot. A window's
result is then read from its own slot and the lower-scoring ones, which together contain the top k
at or below its upper bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fairtally.functions.kernels.batches import coalesce_batches, split
from fairtally.functions.sql import aggregate
from fairtally.functions.vectors import all_finite
from fairtally.llm.kernels.arrays import run_bounds
from fairtally.llm.plans.ids import join_by_id, deduplicate_by_id
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import TASK_VALUES
from fairtally.plans.ranking import top_n_per_group
from fairtally.plans.staging import Snapshot, checkpoint, compute_metrics, snapshot

# Bytes of vectors that a task reads per chunk, and number of scores it holds per block.
_CHUNK_BYTES, _BLOCK_SCORES = 4 << 20, 1 << 20

_CANDIDATE_COLUMNS = ("anchor_id", "slot", "score", "vec_id")
_VALUE_COUNT_SQL = "coalesce(sum(array_size(embedding) + 1L), 0)"

# Maps (anchor block, scores, anchor labels, row labels) to the candidates' (anchor, row, slot).
CandidateSelector = Callable[
    [pa.Table, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]
]


class _ScanConfig(NamedTuple):
    """Settings for one scan: the selector, the candidates kept per slot and the labels scored."""

    pick: CandidateSelector
    keep: int
    own_label_only: bool


@dataclass(frozen=True)
class NegativeMiningConfig:
    """Number of positives per anchor, number of negatives per positive, and their score range.

    Each component x is quantised to ``floor(scale * x)``, so scores are exact integer dot products.
    A negative scores between ``low_percent`` and ``high_percent`` of its positive, inclusive.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")
        if not 0 <= self.low_percent <= self.high_percent <= 200:
            raise ValueError(
                "low_percent and high_percent must be in order, from 0 to 200"
            )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: NegativeMiningConfig | None = None
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has columns ``(vec_id, embedding, label)``, and every anchor is scored against all
    rows. Its positives are the top-scoring other rows with the same label; negatives have a
    different label. Ranks start at 1 and follow descending score, with ties broken by smaller id.
    Positives with no negative in their window and anchors with no positive produce no output.

    Rows are excluded if their id, label or vector is null, if a component is null or non-finite,
    or if their squared norm after quantisation reaches 2**62. Vectors of different dimensions are
    not compared. Rows are deduplicated by id, and other columns are used only by ``is_anchor``.

    If the anchors fit the broadcast limit, they are broadcast and the rows are scanned twice
    without a shuffle. Otherwise, both sides are partitioned into tiles that fit in a task.
    """
    config = config or NegativeMiningConfig()
    is_finite = f"array_size(embedding) = 0 OR {all_finite('embedding')}"
    valid_df = vectors.dropna(subset=["vec_id", "label"]).filter(is_finite)
    columns = (
        col("vec_id").cast("long"),
        "embedding",
        "label",
        is_anchor.alias("is_anchor"),
    )
    corpus_df = deduplicate_by_id(valid_df.select(*columns), "vec_id", "embedding")
    anchors = corpus_df.filter("is_anchor").selectExpr(
        "vec_id AS anchor_id", "embedding", "label"
    )
    corpus_df = corpus_df.drop("is_anchor")
    anchors = snapshot(anchors, values=_VALUE_COUNT_SQL)

    def score_bound_sql(rounding: str, percent: int) -> str:
        return f"bigint({rounding}(CAST(score AS DECIMAL(19, 0)) * {percent} / 100))"

    # Select one extra candidate, since the anchor itself can be among its label's top matches.
    count = config.positives + 1
    scan = _ScanConfig(partial(_select_positives, count), count, own_label_only=True)
    same_label_df = _search_candidates(anchors, corpus_df, scan, config.scale)
    same_label_df = same_label_df.filter("vec_id != anchor_id").drop("slot")
    positives_df = top_n_per_group(
        same_label_df, ["anchor_id"], "score DESC, vec_id", config.positives, "slot"
    )
    low = score_bound_sql("ceil", config.low_percent)
    high = score_bound_sql("floor", config.high_percent)
    window_sql = f"struct(slot, vec_id, score, {low} AS low, {high} AS high)"
    windows_df = aggregate(
        positives_df, ["anchor_id"], windows=f"sort_array(collect_list({window_sql}))"
    )
    windows_df = checkpoint(windows_df)

    bound_exprs = "windows.high AS highs", "array_min(windows.low) AS low"
    queries = anchors.frame.join(
        windows_df.selectExpr("anchor_id", *bound_exprs), "anchor_id"
    )
    queries = snapshot(queries, values=_VALUE_COUNT_SQL)
    scan = _ScanConfig(_select_negatives, config.negatives, own_label_only=False)
    candidates_df = _search_candidates(queries, corpus_df, scan, config.scale)
    top_negatives_df = top_n_per_group(
        candidates_df, ["anchor_id", "slot"], "score DESC, vec_id", config.negatives
    )
    return _merge_suffixes(windows_df, top_negatives_df, config.negatives)


def build_training_examples(mined: DataFrame, texts: DataFrame) -> DataFrame:
    """Join mined rows with their texts to build one example per anchor-positive pair.

    An example is ``(anchor_id, anchor, positive_id, positive, positive_score, negatives)``, where
    ``negatives`` is a list of ``(rank, id, score, text)`` ordered by rank. ``texts`` has columns
    ``(vec_id, text)``, and any others are ignored. Ids missing from it get a null text, and
    duplicate ids resolve to the text that sorts last.

    Only the texts of mined ids are materialised. A row that is a negative for very many anchors,
    such as a hub in the embedding space, is joined as a hot key.
    """
    mined = checkpoint(mined)
    ids_df = mined.selectExpr(
        "explode(array(anchor_id, positive_id, negative_id)) AS vec_id"
    )
    typed_texts_df = texts.selectExpr(
        "bigint(vec_id) AS vec_id", "string(text) AS text"
    )
    matched_texts_df = checkpoint(
        join_by_id(typed_texts_df, snapshot(ids_df.distinct()), "semi", "vec_id")
    )
    text_lookup = snapshot(deduplicate_by_id(matched_texts_df, "vec_id"))

    example_key = "anchor_id", "positive_id", "positive_score"
    negatives_df = mined.selectExpr(
        *example_key, "rank", "negative_id AS vec_id", "negative_score"
    )
    negative_sql = "struct(rank, vec_id AS id, negative_score AS score, text)"
    negatives_df = lookup_join(negatives_df, text_lookup, ["vec_id"], "left")
    examples_df = aggregate(
        negatives_df, example_key, negatives=f"sort_array(collect_list({negative_sql}))"
    )
    pairs_df = mined.select(*example_key).distinct()
    for role in "anchor", "positive":
        pairs_df = lookup_join(
            pairs_df.selectExpr("*", f"{role}_id AS vec_id"),
            text_lookup,
            ["vec_id"],
            "left",
        )
        pairs_df = pairs_df.drop("vec_id").withColumnRenamed("text", role)
    return pairs_df.join(examples_df.hint("merge"), list(example_key)).select(
        "anchor_id", "anchor", "positive_id", "positive", "positive_score", "negatives"
    )


def _merge_suffixes(
    windows_df: DataFrame, top_negatives_df: DataFrame, count: int
) -> DataFrame:
    """Return each window's top negatives by concatenating its disjoint, descending slots."""
    sorted_sql = (
        "sort_array(collect_list(struct(slot, -score AS order, vec_id, score)))"
    )
    per_anchor_df = aggregate(top_negatives_df, ["anchor_id"], chain=sorted_sql).join(
        windows_df, "anchor_id"
    )
    per_positive_df = per_anchor_df.selectExpr(
        "anchor_id", "chain", "explode(windows) AS positive"
    )
    suffix_sql = (
        "filter(chain, one -> one.slot >= positive.slot AND one.score >= positive.low)"
    )
    top_k_sql = f"posexplode(slice({suffix_sql}, 1, {count})) AS (place, negative)"
    return per_positive_df.selectExpr("anchor_id", "positive", top_k_sql).selectExpr(
        "anchor_id",
        "positive.vec_id AS positive_id",
        "place + 1 AS rank",
        "negative.vec_id AS negative_id",
        "positive.score AS positive_score",
        "negative.score AS negative_score",
    )


def _search_candidates(
    anchors: Snapshot, corpus_df: DataFrame, scan: _ScanConfig, scale: int
) -> DataFrame:
    """Score the anchors against the corpus and return each task's top candidates per slot."""
    schema = ", ".join(f"{name} bigint" for name in _CANDIDATE_COLUMNS)
    accumulate = partial(_accumulate_top_k, scan, scale)
    if anchors.fits_broadcast:
        broadcast_anchors = corpus_df.sparkSession.sparkContext.broadcast(
            anchors.frame.toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from accumulate(broadcast_anchors.value, batches).to_batches()

        return corpus_df.mapInArrow(search_partition, schema)

    sizes = (
        anchors.metrics["values"],
        compute_metrics(corpus_df, values=_VALUE_COUNT_SQL)["values"],
    )
    anchor_buckets, corpus_buckets = (
        max(1, math.ceil(2 * size / TASK_VALUES.of(corpus_df))) for size in sizes
    )
    tiled_anchors_df = anchors.frame.selectExpr(
        "*",
        f"pmod(hash(anchor_id), {anchor_buckets}) AS y",
        f"explode(sequence(0, {corpus_buckets - 1})) AS x",
    )
    tiled_corpus_df = corpus_df.selectExpr(
        "*",
        f"pmod(hash(vec_id), {corpus_buckets}) AS x",
        f"explode(sequence(0, {anchor_buckets - 1})) AS y",
    )

    def search_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
        return accumulate(tile_anchors, tile_rows.to_batches())

    return (
        tiled_anchors_df.groupBy("x", "y")
        .cogroup(tiled_corpus_df.groupBy("x", "y"))
        .applyInArrow(search_tile, schema)
    )


def _accumulate_top_k(
    scan: _ScanConfig, scale: int, anchors: pa.Table, batches: Iterable[pa.RecordBatch]
) -> pa.Table:
    """Score a stream of batches against the anchors, keeping only the top k per anchor and slot."""
    anchors_by_dim = {
        matrix.shape[1]: (group, matrix)
        for group, matrix in _quantise_vectors(anchors, scale)
    }
    top_k = np.empty((len(_CANDIDATE_COLUMNS), 0), dtype=np.int64)
    for chunk in coalesce_batches(batches, _CHUNK_BYTES):
        for rows, matrix in _quantise_vectors(chunk, scale):
            if queries := anchors_by_dim.get(matrix.shape[1]):
                candidates = (
                    _top_k_per_slot(block, scan.keep)
                    for block in _score_blocks(scan, *queries, rows, matrix)
                )
                top_k = _top_k_per_slot(np.hstack([top_k, *candidates]), scan.keep)
    return pa.table(list(top_k), _CANDIDATE_COLUMNS)


def _quantise_vectors(
    vectors: pa.Table, scale: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group rows by dimension and yield each group with its quantised float64 matrix."""
    for dim, group in split(vectors, pc.list_value_length(vectors["embedding"])):
        values = np.asarray(pc.list_flatten(group["embedding"]), dtype=np.float64)
        with np.errstate(over="ignore"):
            matrix = np.floor(scale * values).reshape(len(group), dim)
            in_range = np.square(matrix).sum(axis=1) < 2.0**62
        if in_range.any():
            yield group.filter(in_range), matrix[in_range]


def _score_blocks(
    scan: _ScanConfig,
    anchors: pa.Table,
    anchor_matrix: np.ndarray,
    rows: pa.Table,
    row_matrix: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield candidates per anchor block. Sorting by label keeps same-label rows contiguous."""
    labels = pc.unique(anchors["label"])
    dtype = _choose_exact_dtype(anchor_matrix, row_matrix)
    anchors, anchor_matrix, anchor_labels = _sort_by_label(
        labels, anchors, anchor_matrix.astype(dtype)
    )
    rows, row_matrix, row_labels = _sort_by_label(
        labels, rows, row_matrix.astype(dtype)
    )
    anchor_ids = anchors["anchor_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    block_size = max(1, _BLOCK_SCORES // len(rows))
    for start in range(0, len(anchors), block_size):
        block = slice(start, start + block_size)
        span = slice(0, len(rows))
        if scan.own_label_only:
            span = slice(
                *row_labels.searchsorted(
                    [anchor_labels[start], anchor_labels[block][-1] + 1]
                )
            )
        if span.start == span.stop:
            continue
        scores = anchor_matrix[block] @ row_matrix[span].T
        anchor_idx, row_idx, slot = scan.pick(
            anchors[block], scores, anchor_labels[block], row_labels[span]
        )
        score = scores[anchor_idx, row_idx].astype(np.int64)
        vec_id = vec_ids[span][row_idx]
        selected = _prefilter_top_k(
            anchor_idx * (slot.max(initial=0) + 1) + slot, score, vec_id, scan.keep
        )
        yield np.stack(
            [
                anchor_ids[block][anchor_idx[selected]],
                slot[selected],
                score[selected],
                vec_id[selected],
            ]
        )


def _choose_exact_dtype(*matrices: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum of a score exactly."""
    max_squared_norm = max(np.square(matrix).sum(axis=1).max() for matrix in matrices)
    return (
        np.float32
        if max_squared_norm < 2.0**23
        else np.float64 if max_squared_norm < 2.0**52 else np.int64
    )


def _sort_by_label(
    labels: pa.Array, vectors: pa.Table, matrix: np.ndarray
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    codes = pc.index_in(vectors["label"], labels).fill_null(-1).to_numpy()
    order = np.argsort(codes, kind="stable")
    return vectors.drop_columns("embedding").take(order), matrix[order], codes[order]


def _prefilter_top_k(
    group_id: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of candidates that may be in their group's top ``count``, without sorting.

    Each group is split into ``count`` buckets, and a candidate is dropped if every bucket has a
    better one. Few candidates remain, even when many duplicates tie on score.
    """
    int64_info = np.iinfo(np.int64)
    num_buckets = (group_id.max(initial=0) + 1) * count
    if len(group_id) <= num_buckets:
        return np.arange(len(group_id))
    bucket = group_id * count + np.arange(len(group_id)) % count
    max_scores = np.full(num_buckets, int64_info.min)
    min_ids = np.full(num_buckets, int64_info.max)
    np.maximum.at(max_scores, bucket, score)
    threshold = max_scores.reshape(-1, count).min(axis=1)[group_id]
    eligible = np.flatnonzero(score >= threshold)
    np.minimum.at(min_ids, bucket[eligible], vec_id[eligible])
    max_tie_id = min_ids.reshape(-1, count).max(axis=1)[group_id[eligible]]
    return eligible[
        (score[eligible] > threshold[eligible]) | (vec_id[eligible] <= max_tie_id)
    ]


def _select_positives(
    count: int,
    anchors: pa.Table,
    scores: np.ndarray,
    own: np.ndarray,
    other: np.ndarray,
) -> tuple:
    """Select the top ``count`` rows with each anchor's label, including ties."""
    same_label = own[:, None] == other
    kth = max(0, len(other) - count)
    threshold = np.partition(np.where(same_label, scores, scores.min()), kth, axis=1)[
        :, [kth]
    ]
    anchor_idx, row_idx = np.divmod(
        np.flatnonzero(same_label & (scores >= threshold)), len(other)
    )
    return anchor_idx, row_idx, np.zeros_like(row_idx)


def _select_negatives(
    anchors: pa.Table, scores: np.ndarray, own: np.ndarray, other: np.ndarray
) -> tuple:
    """Select negatives within the windows. The slot is the number of upper bounds >= the score."""
    highs = anchors["highs"].combine_chunks()
    window_counts = highs.value_lengths().to_numpy()
    upper_bounds = np.full(
        (len(window_counts), window_counts.max()), np.iinfo(np.int64).min
    )
    upper_bounds[np.arange(window_counts.max()) < window_counts[:, None]] = (
        highs.flatten().to_numpy()
    )
    # The cast is safe: a bound large enough to be rounded stays outside the range of all scores.
    low, high = (
        bound.astype(scores.dtype)
        for bound in (anchors["low"].to_numpy(), upper_bounds[:, 0])
    )
    in_range = (scores >= low[:, None]) & (scores <= high[:, None])
    anchor_idx, row_idx = np.divmod(np.flatnonzero(in_range), len(other))
    is_negative = own[anchor_idx] != other[row_idx]
    anchor_idx, row_idx = anchor_idx[is_negative], row_idx[is_negative]
    negative_scores = scores[anchor_idx, row_idx].astype(np.int64)
    return (
        anchor_idx,
        row_idx,
        sum(bound[anchor_idx] >= negative_scores for bound in upper_bounds.T),
    )


def _top_k_per_slot(candidates: np.ndarray, count: int) -> np.ndarray:
    anchor_id, slot, score, vec_id = candidates
    candidates = candidates[:, np.lexsort((vec_id, -score, slot, anchor_id))]
    bounds = run_bounds(*candidates[:2])
    return candidates[
        :, np.arange(len(slot)) - np.repeat(bounds[:-1], np.diff(bounds)) < count
    ]
