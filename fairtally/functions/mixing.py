"""Assign point classes to centers so that each cluster approximates the overall group proportions.

Points with the same allowed centers are interchangeable, so the problem size depends on the number
of such classes rather than the number of points (Bercea et al., 2019; Harb and Lam, 2020). The
solver uses rational arithmetic, which stays exact for any point count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple


class PointClass(NamedTuple):
    """An equivalence class of points; ``watched`` marks membership of the protected group.

    ``allowed`` is a bitmask of the centers they may be assigned to. It always includes ``nearest``.
    """

    watched: bool
    nearest: int
    allowed: int


FractionalAssignment = dict[PointClass, list[Fraction]]


@dataclass(frozen=True)
class BalanceConstraints:
    """Bounds ``low`` and ``high`` on the protected fraction of each of ``centers`` clusters."""

    centers: int
    low: Fraction
    high: Fraction

    def divide(
        self, sizes: Mapping[PointClass, int], fewest_moves: bool = False
    ) -> FractionalAssignment | None:
        """Return a fractional assignment of classes to centers, or None if it is infeasible.

        The assignment is a convex combination of plans, each mapping every class to one center. It
        is found by the simplex method with column generation: the dual values of the bounds decide
        which plan to add next. Phase one drives the unassigned fraction to zero. With
        ``fewest_moves``, phase two minimizes the number of points moved from their nearest center.
        """
        classes = sorted(sizes)
        num_rows = 2 * self.centers + 1
        # The last row makes the weights sum to 1, so the basis inverse's last column holds them.
        basis_inverse = [
            [Fraction(row == column) for column in range(num_rows)]
            for row in range(num_rows)
        ]
        plans: list[list[int] | None] = [None] * num_rows
        costs = [0] * (num_rows - 1) + [1]
        for move_cost in (0, 1) if fewest_moves else (0,):
            if move_cost:
                costs = [self._moves(sizes, classes, plan) for plan in plans]
            while entering := self._entering(
                sizes, classes, basis_inverse, costs, move_cost
            ):
                plan, column, cost = entering
                leaving = _pivot(basis_inverse, column)
                plans[leaving], costs[leaving] = plan, cost
            if not move_cost and any(costs):
                return None

        assignment = {
            point_class: [Fraction()] * self.centers for point_class in classes
        }
        for plan, row in zip(plans, basis_inverse, strict=True):
            for point_class, center in zip(classes, plan or []):
                assignment[point_class][center] += row[-1] * sizes[point_class]
        return assignment

    def _entering(
        self,
        sizes: Mapping[PointClass, int],
        classes: list[PointClass],
        basis_inverse: list[list[Fraction]],
        costs: list[int],
        move_cost: int,
    ) -> tuple[list[int] | None, list[Fraction], int] | None:
        """Return the entering (plan, column, cost), or None if optimal. A slack has no plan."""
        duals = [_dot(costs, column) for column in zip(*basis_inverse, strict=True)]
        if max(duals[:-1]) > 0:
            slack_row = duals.index(max(duals[:-1]))
            return None, [Fraction(row == slack_row) for row in range(len(duals))], 0

        coefficients = [
            (self.low - is_protected, is_protected - self.high)
            for is_protected in (0, 1)
        ]
        center_duals = list(zip(duals[:-1:2], duals[1::2], strict=True))
        gains = [
            [_dot(coeffs, pair) for pair in center_duals] for coeffs in coefficients
        ]
        by_gain = [
            sorted(range(self.centers), key=group_gains.__getitem__, reverse=True)
            for group_gains in gains
        ]
        plan = []
        group_counts = [[0, 0] for _ in center_duals]
        for point_class in classes:
            best = next(
                center
                for center in by_gain[point_class.watched]
                if point_class.allowed >> center & 1
            )
            should_move = (
                gains[point_class.watched][best] - move_cost
                > gains[point_class.watched][point_class.nearest]
            )
            plan.append(best if should_move else point_class.nearest)
            group_counts[plan[-1]][point_class.watched] += sizes[point_class]
        column = [
            _dot(counts, coeffs)
            for counts in group_counts
            for coeffs in zip(*coefficients)
        ] + [Fraction(1)]
        cost = move_cost * self._moves(sizes, classes, plan)
        return (plan, column, cost) if cost < _dot(duals, column) else None

    @staticmethod
    def _moves(
        sizes: Mapping[PointClass, int],
        classes: list[PointClass],
        plan: list[int] | None,
    ) -> int:
        return sum(
            sizes[point_class]
            for point_class, center in zip(classes, plan or [])
            if center != point_class.nearest
        )


def _dot(left, right) -> Fraction:
    return sum((x * y for x, y in zip(left, right, strict=True) if x), Fraction())


def _pivot(basis_inverse: list[list[Fraction]], column: list[Fraction]) -> int:
    """Pivot a column into the basis and return its row. The lexicographic rule prevents cycling."""
    direction = [_dot(row, column) for row in basis_inverse]
    eligible_rows = [row for row, coeff in enumerate(direction) if coeff > 0]
    leaving = min(
        eligible_rows,
        key=lambda row: [value / direction[row] for value in basis_inverse[row][::-1]],
    )
    pivot_row = [value / direction[leaving] for value in basis_inverse[leaving]]
    for row, coeff in enumerate(direction):
        basis_inverse[row] = [
            x - coeff * y for x, y in zip(basis_inverse[row], pivot_row, strict=True)
        ]
    basis_inverse[leaving] = pivot_row
    return leaving


def round_assignment(assignment: FractionalAssignment) -> dict[PointClass, list[int]]:
    """Round a fractional assignment to integers using dependent rounding (Gandhi et al., 2006).

    Class sizes are preserved, and each center's count per group changes by less than 1. Fractional
    amounts are the edges of a bipartite graph of classes and centers. Edges along a cycle or
    maximal path are alternately increased and decreased until another one becomes an integer.
    """
    amounts = {
        point_class: list(class_amounts)
        for point_class, class_amounts in assignment.items()
    }
    while path := _find_cycle_or_path(amounts):
        signed_edges = [
            (point_class, center, (-1) ** i)
            for i, (point_class, center) in enumerate(path)
        ]
        step = min(
            -sign * amounts[point_class][center] % 1
            for point_class, center, sign in signed_edges
        )
        for point_class, center, sign in signed_edges:
            amounts[point_class][center] += sign * step
    return {
        point_class: list(map(math.floor, class_amounts))
        for point_class, class_amounts in amounts.items()
    }


def _find_cycle_or_path(amounts: FractionalAssignment) -> list[tuple[PointClass, int]]:
    """Return the edges of a cycle or maximal path in the graph of fractional amounts."""
    adjacency: dict[tuple, list[tuple]] = {}
    for point_class, class_amounts in amounts.items():
        for center in (
            center for center, amount in enumerate(class_amounts) if amount % 1
        ):
            adjacency.setdefault(point_class, []).append(
                ((point_class, center), (point_class.watched, center))
            )
            adjacency.setdefault((point_class.watched, center), []).append(
                ((point_class, center), point_class)
            )
    node = min(adjacency, key=lambda vertex: len(adjacency[vertex]), default=None)
    visited, path = {}, []
    while node not in visited:
        visited[node] = len(path)
        next_edges = [
            edge for edge in adjacency.get(node, []) if [edge[0]] != path[-1:]
        ]
        if not next_edges:
            return path
        path, node = [*path, next_edges[0][0]], next_edges[0][1]
    return path[visited[node] :]
