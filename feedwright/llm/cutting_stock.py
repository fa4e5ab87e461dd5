"""Column generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

The input is a histogram: ``demand[i]`` is the number of items of size ``i + 1``, and the bin
capacity is ``len(demand)``. A pattern gives the number of items of each size in one bin. Runtime
depends on the number of sizes, not the number of items.
"""

from __future__ import annotations

import numpy as np

PackingPlan = list[tuple[np.ndarray, int]]

# Stop once the solution is proven to be within this relative gap of the LP optimum.
OPTIMALITY_GAP = 2e-4
_MAX_PRICING_ROUNDS = 400
_PIVOTS_PER_PRICING = 40
_EPSILON = 1e-9


def plan_bins(demand: np.ndarray) -> PackingPlan:
    """Return (pattern, bin count) pairs that provide exactly one slot per item.

    The LP solution is rounded down, leaving less than one bin of items per size. The remaining
    items are packed with first-fit decreasing.
    """
    patterns, bin_counts = solve_lp_relaxation(demand)
    plan, remaining = [], demand.copy()
    for pattern, fractional_bins in zip(patterns, bin_counts):
        used = pattern > 0
        n_bins = min(
            int(fractional_bins + _EPSILON),
            int((remaining[used] // pattern[used]).min()),
        )
        if n_bins:
            plan.append((pattern, n_bins))
            remaining -= n_bins * pattern
    return plan + _pack_first_fit(remaining)


def solve_lp_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts that meet the demand with the fewest bins.

    Uses the revised simplex method. A pattern enters the basis when the dual values of its items
    sum to more than one (negative reduced cost). The solution is feasible after every pivot. The
    first-fit patterns are always candidates; without them the duals oscillate and progress stalls.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    nonzero_demand = demand[sizes - 1].astype(float)
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inv @ nonzero_demand
    lower_bound = nonzero_demand @ sizes / capacity
    greedy_patterns = np.array(
        [pattern[sizes - 1] for pattern, _ in _pack_first_fit(demand)]
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        if bin_counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        duals = basis_inv.sum(axis=0)
        candidates = np.concatenate(
            (find_best_patterns(sizes, duals, capacity), greedy_patterns)
        )
        lower_bound = max(
            lower_bound, duals @ nonzero_demand / (candidates @ duals).max()
        )
        for _ in range(_PIVOTS_PER_PRICING):
            pattern_values = candidates @ basis_inv.sum(axis=0)
            if pattern_values.max() <= 1 + _EPSILON:
                break
            _pivot(basis, basis_inv, bin_counts, candidates[pattern_values.argmax()])
    patterns = np.zeros((len(sizes), capacity), np.int64)
    patterns[:, sizes - 1] = basis
    return patterns, bin_counts


def find_best_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value pattern that contains it.

    Solves the pricing subproblem as an unbounded knapsack. ``sizes`` must be sorted ascending.
    """
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for sub_capacity in range(sizes[0], capacity + 1):
        n_feasible = np.searchsorted(sizes, sub_capacity, "right")
        candidate_values = (
            best_values[sub_capacity - sizes[:n_feasible]] + duals[:n_feasible]
        )
        item = candidate_values.argmax()
        if candidate_values[item] > 0:
            best_values[sub_capacity] = candidate_values[item]
            best_patterns[sub_capacity] = best_patterns[sub_capacity - sizes[item]]
            best_patterns[sub_capacity, item] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _pivot(
    basis: np.ndarray,
    basis_inv: np.ndarray,
    bin_counts: np.ndarray,
    entering: np.ndarray,
) -> None:
    """Pivot ``entering`` into the basis in place, choosing the leaving pattern by ratio test."""
    direction = basis_inv @ entering
    eligible = np.flatnonzero(direction > 1e-7)
    leaving = eligible[(bin_counts[eligible] / direction[eligible]).argmin()]
    step = bin_counts[leaving] / direction[leaving]
    row = basis_inv[leaving] / direction[leaving]
    np.maximum(bin_counts - step * direction, 0, out=bin_counts)
    basis_inv -= np.outer(direction, row)
    basis[leaving], basis_inv[leaving], bin_counts[leaving] = entering, row, step


def _pack_first_fit(remaining: np.ndarray) -> PackingPlan:
    plan = []
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_capacity = len(remaining)
        for item in np.flatnonzero(remaining)[::-1].tolist():
            pattern[item] = min(remaining[item], free_capacity // (item + 1))
            free_capacity -= pattern[item] * (item + 1)
        used = pattern > 0
        n_bins = int((remaining[used] // pattern[used]).min())
        plan.append((pattern, n_bins))
        remaining = remaining - n_bins * pattern
    return plan
