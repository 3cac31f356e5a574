"""Cutting-stock solver for a histogram of sizes, using column generation (Gilmore and Gomory).

Runtime and memory depend on the capacity and the number of distinct sizes, not on their counts.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops once it is provably within this gap of the optimum. Every iteration leaves a
# feasible solution, so it is also safe to stop at the round limit when convergence is slow.
_OPTIMALITY_GAP = 1e-3
_MAX_PRICING_ROUNDS = 250
_EPSILON = 1e-7


class Pattern(NamedTuple):
    """A cutting pattern: the piece count per size in one bin, and the number of bins using it."""

    pieces: dict[int, int]
    repeats: int


def solve(demand: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that meet ``demand`` exactly while approximately minimizing the bin count."""
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    remaining = np.array([demand[size] for size in sizes.tolist()], np.int64)
    solution = []
    for column, amount in zip(*_solve_lp_relaxation(sizes, remaining, capacity)):
        used = column > 0
        if bin_count := int(
            min(amount + _EPSILON, (remaining[used] // column[used]).min())
        ):
            remaining -= bin_count * column
            solution.append((column, bin_count))
    solution += _first_fit_decreasing(sizes, remaining, capacity)
    return [
        Pattern(
            dict(zip(sizes[column > 0].tolist(), column[column > 0].tolist())),
            bin_count,
        )
        for column, bin_count in solution
    ]


def _solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their fractional bin counts, using the revised simplex method."""
    # Perturb the demand to avoid ties between pivots, which prevents cycling.
    demand = demand + np.random.default_rng(0).uniform(1e-4, 2e-4, len(sizes))
    basis, amounts = _build_initial_basis(sizes, demand, capacity)
    inverse = np.linalg.inv(basis.T)
    lower_bound = demand @ sizes / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = inverse.sum(axis=0)
        columns = _solve_pricing_problem(sizes, dual_prices, capacity)
        column_values = columns @ dual_prices
        lower_bound = max(lower_bound, amounts.sum() / column_values.max())
        if amounts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        while column_values.max() > 1 + _OPTIMALITY_GAP / 2:
            entering = columns[column_values.argmax()]
            used = np.flatnonzero(entering)
            direction = inverse[:, used] @ entering[used]
            candidates = np.flatnonzero(direction > _EPSILON)
            leaving = candidates[(amounts[candidates] / direction[candidates]).argmin()]
            step = amounts[leaving] / direction[leaving]
            row = inverse[leaving] / direction[leaving]
            amounts = np.maximum(amounts - step * direction, 0)
            affected_rows = np.flatnonzero(direction)
            inverse[affected_rows] -= np.outer(direction[affected_rows], row)
            basis[leaving], inverse[leaving], amounts[leaving] = entering, row, step
            column_values -= (column_values.max() - 1) * (columns @ row)
    return basis, amounts


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a greedy basis. Each pattern exhausts one size, which ensures linear independence."""
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    amounts = np.zeros(len(sizes))
    max_counts = capacity // sizes
    for row in range(len(sizes)):
        basis[row] = _fill_bin(sizes, max_counts, capacity)
        used = np.flatnonzero(basis[row])
        bottleneck = used[(demand[used] / basis[row, used]).argmin()]
        amounts[row], max_counts[bottleneck] = (
            demand[bottleneck] / basis[row, bottleneck],
            0,
        )
        demand = np.maximum(demand - amounts[row] * basis[row], 0)
    return basis, amounts


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using one unbounded knapsack table."""
    # Negative capacities index into the -inf padding at the end, so they are never selected.
    value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_item = np.full(capacity + 1, -1)
    for sub_capacity in range(1, capacity + 1):
        candidates = value[sub_capacity - sizes] + dual_prices
        best = candidates.argmax()
        if candidates[best] > 0:
            value[sub_capacity], last_item[sub_capacity] = candidates[best], best
    patterns = np.eye(len(sizes))
    remaining_capacity = capacity - sizes
    while len(active := np.flatnonzero(last_item[remaining_capacity] >= 0)):
        item_indices = last_item[remaining_capacity[active]]
        patterns[active, item_indices] += 1
        remaining_capacity[active] -= sizes[item_indices]
    return patterns


def _first_fit_decreasing(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Pack the residual demand after rounding down, which is less than one bin per pattern."""
    bins = []
    while remaining.any():
        column = _fill_bin(sizes, remaining, capacity)
        remaining = remaining - column
        bins.append((column, 1))
    return bins


def _fill_bin(
    sizes: np.ndarray, max_counts: np.ndarray, remaining_capacity: int
) -> np.ndarray:
    """Fill one bin greedily, largest size first, with at most ``max_counts`` pieces per size."""
    column = np.zeros_like(max_counts)
    for index in np.flatnonzero(max_counts):
        column[index] = min(max_counts[index], remaining_capacity // sizes[index])
        remaining_capacity -= column[index] * sizes[index]
    return column
