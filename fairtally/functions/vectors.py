"""SQL expressions for labelled points."""

from __future__ import annotations

from collections.abc import Sequence

from fairtally.functions.sql import double

# Distance expressions are unrolled up to this dimension so that Spark can generate code for them.
_MAX_UNROLLED_DIMENSION = 16


def all_finite(vector: str) -> str:
    """Return SQL that is true only if every element of the array is a finite number.

    Spark orders NaN above infinity, and ``array_contains`` is null for an array holding a null.
    """
    return f"(array_max({vector}) < double('inf') AND NOT array_contains({vector}, double('-inf')))"


def is_valid_point(vector: str, dimension: int) -> str:
    """Return SQL that is true only for an array of exactly ``dimension`` finite numbers."""
    return f"(array_size({vector}) = {dimension} AND {all_finite(vector)})"


def distance_to(vector: str, place: Sequence[float]) -> str:
    """Return SQL for the Euclidean distance to a fixed point, summed in coordinate order."""
    if 0 < len(place) <= _MAX_UNROLLED_DIMENSION:
        diffs = [f"({vector}[{axis}] - {double(x)})" for axis, x in enumerate(place)]
        return f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"
    point_literal = f"CAST(array({', '.join(map(double, place))}) AS ARRAY<DOUBLE>)"
    squared_diffs = f"zip_with({vector}, {point_literal}, (a, b) -> (a - b) * (a - b))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"


def group_count_aggregates(name: str = "n") -> dict[str, str]:
    """Return aggregates that count all rows and those labelled exactly A and exactly B."""
    return {
        name: "count(*)",
        f"{name}_a": "count_if(grp = 'A')",
        f"{name}_b": "count_if(grp = 'B')",
    }
