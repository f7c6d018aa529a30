"""Farthest-first traversal kernels for the point groups within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairtally.functions.kernels.batches import (
    BLOCK,
    coordinates,
    distances,
    group_bounds,
    split,
    split_by_dimension,
)

Quotas = Mapping[str | int, int]

# Sentinel score for a point that cannot become a center; lower than any distance.
_INELIGIBLE_SCORE = -1.0

# Maximum lanes (round-robin splits) per chunk. Fewer are used if too many points would be selected.
_LANES = 64
_POINTS_PER_PICK = 32

# The lane limit halves with each subsequent chunk in a task, down to this minimum.
_LATER_PASS_LANES = 4


def validate_quotas(quotas: Quotas) -> None:
    """Raise ``ValueError`` if a quota is negative or has a null label."""
    if None in quotas or any(quota < 0 for quota in quotas.values()):
        raise ValueError(
            f"quotas need a label and must not be negative: {dict(quotas)}"
        )


@dataclass(frozen=True)
class TraversalConfig:
    """Configuration for one farthest-first traversal.

    ``quotas`` is the maximum number of centers per label, and ``others`` is a shared quota for all
    remaining labels. The traversal starts at ``first_id``, defaulting to the smallest eligible id.
    If ``stop_share`` is set, it stops early once no candidate's distance exceeds that fraction of
    the second center's distance.
    """

    quotas: Quotas
    others: int = 0
    first_id: int | None = None
    stop_share: float | None = None

    def __post_init__(self):
        validate_quotas(self.quotas)
        validate_quotas({"others": self.others})

    @property
    def seats(self) -> list[int]:
        return [*self.quotas.values(), self.others]

    @property
    def size(self) -> int:
        return sum(self.seats)

    def quota_index(self, labels: pa.ChunkedArray) -> np.ndarray:
        """Map each label to the index of its quota in :attr:`seats`."""
        quota_labels = pa.array(list(self.quotas), labels.type)
        return pc.index_in(labels, quota_labels).fill_null(len(quota_labels)).to_numpy()


class _PointArrays(NamedTuple):
    """Parallel arrays indexed by point along the last axis."""

    ids: np.ndarray
    quota_index: np.ndarray
    matrix: np.ndarray

    def at(self, rows: np.ndarray) -> _PointArrays:
        return _PointArrays(*(values[..., rows] for values in self))


class _PointGroups:
    """Points of equal dimension, stored contiguously by group to vectorize steps across groups."""

    def __init__(self, table: pa.Table, keys: Sequence[str]):
        self.table = table
        self.ids = table["id"].to_numpy()
        self.matrix = coordinates(table)
        bounds = group_bounds(table, keys)
        self.starts = bounds[:-1]
        self.sizes = np.diff(bounds)
        self.group_of = self.spread(np.arange(len(self.sizes)))

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's value for every point in the group."""
        return np.repeat(group_values, self.sizes)

    def leaders(self, priority: np.ndarray) -> np.ndarray:
        """Return the highest-priority row in each group, breaking ties by smallest id."""
        tied = np.flatnonzero(
            priority == self.spread(np.maximum.reduceat(priority, self.starts))
        )
        min_ids = np.minimum.reduceat(
            self.ids[tied], np.searchsorted(tied, self.starts)
        )
        tied = tied[self.ids[tied] == min_ids[self.group_of[tied]]]
        return tied[np.searchsorted(tied, self.starts)]

    def approach(self, score: np.ndarray, centers: np.ndarray) -> None:
        """Cap each point's score, in place, at its distance to its group's new center."""
        for start in range(0, len(score), BLOCK):
            block = slice(start, start + BLOCK)
            groups = self.group_of[block]
            groups = groups[:1] if groups[0] == groups[-1] else groups
            dist = distances(
                self.matrix[:, block], (axis.take(groups) for axis in centers)
            )
            np.minimum(score[block], dist, out=score[block])


class _GuessedCenters:
    """The guessed centers for one run, matched to point groups on the ``_group`` column."""

    def __init__(self, guesses: pa.Table, run: TraversalConfig, groups: _PointGroups):
        guesses = guesses.sort_by(
            [("_group", "ascending"), ("center_rank", "ascending")]
        )
        quota_index = run.quota_index(guesses["grp"])
        self._centers = _PointArrays(
            guesses["id"].to_numpy(), quota_index, coordinates(guesses)
        )
        group_keys = groups.table["_group"].to_numpy()[groups.starts]
        self._first = np.searchsorted(guesses["_group"], group_keys, "left")
        self._stop = np.searchsorted(guesses["_group"], group_keys, "right")

    def overrule(self, step: int, candidates: _PointArrays) -> _PointArrays:
        """Replace each group's candidate with its guessed center for this step, if it has one."""
        has_guess = self._first + step < self._stop
        guessed = self._centers.at(np.where(has_guess, self._first + step, 0))
        return _PointArrays(
            *(
                np.where(has_guess, *pair)
                for pair in zip(guessed, candidates, strict=True)
            )
        )


def _traverse_groups(
    groups: _PointGroups, run: TraversalConfig, guesses: _GuessedCenters | None
) -> pa.Table:
    points = _PointArrays(
        groups.ids, run.quota_index(groups.table["grp"]), groups.matrix
    )
    group_indices = np.arange(len(groups.starts))
    remaining_quota = np.tile(run.seats, (len(group_indices), 1))
    score = np.where(
        remaining_quota[0, points.quota_index] > 0, np.inf, _INELIGIBLE_SCORE
    )
    if "head_start" in groups.table.column_names:
        score = np.fmin(score, groups.table["head_start"].to_numpy())

    rows = []
    ranks = []
    scores = []
    stop_threshold = _INELIGIBLE_SCORE
    for step in range(run.size):
        priority = score
        if step == 0 and run.first_id is not None:
            priority = np.where(
                score == _INELIGIBLE_SCORE,
                _INELIGIBLE_SCORE,
                points.ids == run.first_id,
            )
        elif step == 0 and "start_draw" in groups.table.column_names:
            priority = np.where(
                score == _INELIGIBLE_SCORE,
                _INELIGIBLE_SCORE,
                groups.table["start_draw"].to_numpy(),
            )
        candidate_rows = groups.leaders(priority)
        if step == 1 and run.stop_share:
            stop_threshold = run.stop_share * np.abs(priority[candidate_rows])
        selected_rows = candidate_rows[priority[candidate_rows] > stop_threshold]
        rows.append(selected_rows)
        ranks.append(np.full(len(selected_rows), step + 1, np.int32))
        scores.append(priority[selected_rows])
        if not selected_rows.size:
            break

        centers = (
            guesses.overrule(step, points.at(candidate_rows))
            if guesses
            else points.at(candidate_rows)
        )
        groups.approach(score, centers.matrix)
        score[points.ids == groups.spread(centers.ids)] = _INELIGIBLE_SCORE
        remaining_quota[group_indices, centers.quota_index] -= 1
        is_exhausted = remaining_quota[group_indices, centers.quota_index] == 0
        if is_exhausted.any():
            exhausted_index = groups.spread(
                np.where(is_exhausted, centers.quota_index, -1)
            )
            score[points.quota_index == exhausted_index] = _INELIGIBLE_SCORE

    selected = groups.table.take(np.concatenate(rows))
    ranked = selected.append_column("center_rank", [np.concatenate(ranks)])
    return ranked.append_column("score", [np.concatenate(scores)])


def farthest_first(
    points: pa.Table,
    keys: Sequence[str],
    runs: Sequence[TraversalConfig],
    guesses: pa.Table | None = None,
) -> Iterator[pa.RecordBatch]:
    """Traverse each group of a table sorted by ``keys``, once per run.

    Yields the selected points with ``center_rank``, ``score`` (the distance to the nearest earlier
    center) and ``run``. Three input columns are optional: ``run`` restricts a point to that run,
    ``head_start`` is its distance to existing centers, and the point with the highest
    ``start_draw`` is selected first. If ``guesses`` has a center for a step, the group still emits
    its own selection but continues the traversal from the guessed center.
    """
    guesses_by_run = dict(split(guesses, guesses["run"])) if guesses else {}
    for same_dim_points in split_by_dimension(points, keys):
        for run_id, groups in _split_groups_by_run(same_dim_points, keys, len(runs)):
            run = runs[run_id]
            if run.size:
                run_guesses = (
                    _GuessedCenters(guesses_by_run[run_id], run, groups)
                    if run_id in guesses_by_run
                    else None
                )
                selected = _traverse_groups(groups, run, run_guesses)
                run_ids = np.full(len(selected), run_id, np.int32)
                yield from selected.append_column("run", [run_ids]).to_batches()


def _split_groups_by_run(
    points: pa.Table, keys: Sequence[str], run_count: int
) -> Iterator[tuple[int, _PointGroups]]:
    if "run" not in points.column_names:
        return enumerate([_PointGroups(points, keys)] * run_count)
    other_keys = [key for key in keys if key != "run"]
    points_by_run = split(points.drop_columns("run"), points["run"])
    return (
        (run_id, _PointGroups(run_points, other_keys))
        for run_id, run_points in points_by_run
    )


def challengers(
    chunk: pa.Table,
    runs: Sequence[TraversalConfig],
    guesses: pa.Table | None,
    earlier_chunks: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates in a chunk that could outscore the guessed center at each step.

    Each ``_group`` is split round-robin into lanes, and each lane yields its own candidate. These
    extra candidates are likely to be selected once an earlier center has been corrected, which
    reduces the number of passes.
    """
    groups = chunk["_group"].to_numpy()
    candidates_per_lane = len(np.unique(groups)) * max(run.size for run in runs)
    max_lanes = max(_LANES >> earlier_chunks, _LATER_PASS_LANES) if guesses else 1
    num_lanes = np.clip(
        len(chunk) // (candidates_per_lane * _POINTS_PER_PICK), 1, max_lanes
    )
    lane_ids = (np.arange(len(chunk)) % num_lanes).astype(np.uint8)
    sorted_chunk = chunk.append_column("_lane", [lane_ids]).take(
        np.lexsort((lane_ids, groups))
    )
    for candidates in farthest_first(sorted_chunk, ["_group", "_lane"], runs, guesses):
        yield candidates.drop_columns(["_lane"])
