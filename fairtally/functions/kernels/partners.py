"""Windowed counts of cross-port matches (partners) for the occurrences within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from fairtally.functions.kernels.batches import group_bounds, rebatch_by_group

_SORT_COLUMNS = ["item", "period", "sent", "seq", "port"]


def count_partners(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``is_own`` occurrences that have new matches, from batches sorted by ``bucket``.

    Partners are occurrences on other ports, within the window, with the same ``item`` and
    ``period``. An ``is_new`` occurrence counts all of its partners; any other counts only the new
    ones. The ``partner`` column holds the latest partner, whether or not it is new.
    """
    for table in rebatch_by_group(batches, ["bucket"]):
        table = table.combine_chunks().sort_by(
            [(name, "ascending") for name in _SORT_COLUMNS]
        )
        sent, seq, port, is_new, is_own = (
            table[name].to_numpy()
            for name in ("sent", "seq", "port", "is_new", "is_own")
        )
        low, high = _window_bounds(group_bounds(table, _SORT_COLUMNS[:2]), sent, window)
        total_counts = _count_new_matches(is_new, low, high)

        port_order = np.argsort(port, kind="stable")
        offsets = _run_starts(port[port_order]) * len(port)
        port_bounds = (
            (offsets + port_order).searchsorted(offsets + bound[port_order])
            for bound in (low, high)
        )
        same_port_counts = np.empty_like(total_counts)
        same_port_counts[port_order] = _count_new_matches(
            is_new[port_order], *port_bounds
        )

        rows = np.flatnonzero(is_own & (total_counts > same_port_counts))
        last = high[rows] - 1
        last = np.where(port[last] == port[rows], _run_starts(port)[last] - 1, last)
        partner = pa.StructArray.from_arrays(
            [sent[last], seq[last], port[last]], _SORT_COLUMNS[2:]
        )
        matched = table.select(["seq", "item", "port"]).take(rows)
        matched = matched.append_column(
            "n_partners", [(total_counts - same_port_counts)[rows]]
        )
        yield from matched.append_column("partner", partner).to_batches()


def _window_bounds(
    bounds: np.ndarray, sent: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open row range of each row's window, within groups sorted by time."""
    times, rank = np.unique(sent, return_inverse=True)
    offsets = np.repeat(bounds[:-1] * len(times), np.diff(bounds))
    sort_keys = offsets + rank
    start_keys = offsets + times.searchsorted(times - window)[rank]
    return sort_keys.searchsorted(start_keys), sort_keys.searchsorted(
        sort_keys, "right"
    )


def _count_new_matches(
    is_new: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Count the rows in each row's range: all of them for a new row, otherwise only new ones."""
    prefix_sums = np.r_[0, np.cumsum(is_new)]
    return np.where(is_new, high - low, prefix_sums[high] - prefix_sums[low])


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of consecutive equal values."""
    is_run_start = np.r_[True, values[1:] != values[:-1]]
    return np.maximum.accumulate(np.arange(len(values)) * is_run_start)
