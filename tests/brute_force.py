"""Brute-force reference implementations of the algorithms, in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from typing import Any, NamedTuple

_NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


class Point(NamedTuple):
    id: int
    features: list[float]
    grp: Any
    tag: Any = None


def group_by(values, key) -> dict:
    groups = defaultdict(list)
    for value in values:
        groups[key(value)].append(value)
    return dict(groups)


def is_valid_point(features, dimension: int) -> bool:
    finite = [x for x in features or [] if x is not None and math.isfinite(x)]
    return len(finite) == len(features or []) == dimension


def parse_point(line: str | None) -> tuple[list[float], str] | None:
    *numbers, label = (line or "").split(",")
    if (
        numbers
        and label
        and all(
            _NUMBER_PATTERN.fullmatch(x) and math.isfinite(float(x)) for x in numbers
        )
    ):
        return [float(x) for x in numbers], label
    return None


def distance(a: Point, b: Point) -> float:
    total = 0.0
    for x, y in zip(a.features, b.features, strict=True):
        total += (x - y) * (x - y)
    return math.sqrt(total)


def nearest(point: Point, centers) -> tuple[float | None, int | None]:
    """Return the distance to the nearest center and that center's index."""
    return min(
        ((distance(point, c), i) for i, c in enumerate(centers)), default=(None, None)
    )


def radius(points, centers) -> float | None:
    return max(nearest(p, centers)[0] for p in points) if points and centers else None


def farthest_first_traversal(points, quotas, first_id=None, existing=()) -> list[Point]:
    remaining, centers = dict(quotas), []
    min_dists = {
        p.id: nearest(p, existing)[0] if existing else math.inf for p in points
    }
    while candidates := [
        p for p in points if p.id in min_dists and remaining.get(p.grp, 0) > 0
    ]:
        center = max(
            candidates, key=lambda p: (p.id == first_id, min_dists[p.id], -p.id)
        )
        centers.append(center)
        remaining[center.grp] -= 1
        min_dists = {
            p.id: min(min_dists[p.id], distance(p, center))
            for p in candidates
            if p is not center
        }
    return centers


def build_coreset(points, quotas, num_shards: int) -> list[Point]:
    shards = group_by(points, lambda p: p.id % num_shards).values()
    return [
        center for shard in shards for center in farthest_first_traversal(shard, quotas)
    ]


def select_two_stage_centers(points, quotas, num_shards: int) -> list[Point]:
    return farthest_first_traversal(build_coreset(points, quotas, num_shards), quotas)


def get_accepted_batches(occurrences, n: int) -> list[dict]:
    accepted = []
    for _, batch in sorted(group_by(occurrences, lambda o: o["batch_id"]).items()):
        if len(accepted) < n:
            accepted += batch
    return accepted


def get_sketch_cells(item: int, shape) -> list[tuple[int, int]]:
    return [
        (row, (a * item + b) % shape.prime % shape.width) for row, a, b in shape.pairs
    ]


def run_count_min(occurrences, shape, threshold: float) -> tuple[Counter, set[int]]:
    """Return the final sketch and the items whose estimate reached ``threshold`` when updated."""
    sketch, flagged_items = Counter(), set()
    updates = Counter((row["batch_id"], row["item"]) for row in occurrences)
    for (_, item), count in sorted(updates.items()):
        sketch.update(dict.fromkeys(get_sketch_cells(item, shape), count))
        if min(sketch[cell] for cell in get_sketch_cells(item, shape)) >= threshold:
            flagged_items.add(item)
    return sketch, flagged_items


def run_sticky_sampling_per_batch(
    occurrences, sampled_seqs: set[int], span: int = 1
) -> dict[int, tuple]:
    """Return each sampled item's admission block, its hits in that block and its count."""
    dictionary = {}
    for (block, item), rows in sorted(
        group_by(occurrences, lambda o: (o["batch_id"] // span, o["item"])).items()
    ):
        if item in dictionary:
            admit_block, hits, count = dictionary[item]
            dictionary[item] = (admit_block, hits, count + len(rows))
        elif hits := sum(row["seq"] in sampled_seqs for row in rows):
            dictionary[item] = (block, hits, hits)
    return dictionary


def run_sticky_sampling_per_item(
    ordered_occurrences, sampled_seqs: set[int]
) -> dict[int, tuple[int, int]]:
    """Return each sampled item's first sampled ``seq`` and its count from that row onward."""
    first_seqs, counts = {}, Counter()
    for row in ordered_occurrences:
        if row["seq"] in sampled_seqs:
            first_seqs.setdefault(row["item"], row["seq"])
        counts[row["item"]] += row["item"] in first_seqs
    return {item: (seq, counts[item]) for item, seq in first_seqs.items()}
