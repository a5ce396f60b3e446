"""Bin packing on a histogram of lengths, using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits into one sequence. The LP chooses how often to
use each one, so that every length's demand is covered by the fewest sequences (Gilmore and Gomory,
1961). It is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995) and then rounded.
Runtime depends on the capacity, not on the number of documents.
"""

import math
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Each update covers at most this fraction of a length's demand, or one item if that is larger.
_STEP = 0.005
# A length's price decays by a total factor of exp(-_SHARPNESS) as its demand is covered.
_SHARPNESS = 1.0
# A candidate configuration is used only if its value is at least this fraction of the best value.
_CONVERGENCE_RATIO = 0.995


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to meet the demand exactly.

    ``demand[n]`` is the number of items of length n, for n from 0 (unused) to the capacity. LP
    counts of nearly full configurations are rounded down, and best fit packs the remaining items.
    """
    plan = Counter()
    remaining = demand.astype(np.int64)
    capacity = len(demand) - 1
    fractional = solve_relaxation(demand)
    for lengths in sorted(fractional, key=lambda lengths: (-sum(lengths), lengths)):
        count = min(
            int(fractional[lengths] + 1e-6), _max_configuration_uses(lengths, remaining)
        )
        if count and sum(lengths) >= _CONVERGENCE_RATIO * capacity:
            plan[lengths] = count
            np.subtract.at(remaining, list(lengths), count)
    return add_best_fit(plan, remaining)


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover the demand.

    Each length has a price, initialized to the length itself. A knapsack solver finds the
    highest-value configurations. Each is added in a small step, and the prices of its lengths decay
    with the fraction of their demand just covered, so later iterations favor under-covered lengths.
    """
    prices = np.where(demand > 0, np.arange(len(demand)), 0.0).tolist()
    required = demand.tolist()
    remaining = demand.astype(float).tolist()
    solution = Counter()
    steps = np.maximum(_STEP * demand, 1).tolist()
    while any(prices):
        best_value, candidates = _price_configurations(np.array(prices))
        for lengths in candidates:
            item_prices = [prices[length] for length in lengths]
            if (
                not all(item_prices)
                or sum(item_prices) < _CONVERGENCE_RATIO * best_value
            ):
                continue
            counts = Counter(lengths).items()
            amount = min(
                min(steps[length], remaining[length]) / n for length, n in counts
            )
            solution[lengths] += amount
            for length, n in counts:
                remaining[length] -= n * amount
                is_unmet = remaining[length] > 1e-9 * required[length]
                prices[length] *= is_unmet * math.exp(
                    -_SHARPNESS * n * amount / required[length]
                )
    return dict(solution)


def add_best_fit(
    plan: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Add items to a plan using best-fit decreasing."""
    capacity = len(demand) - 1
    bins_by_space: list[list[tuple[Configuration, int]]] = [[] for _ in demand]
    bins_by_space[capacity].append(((), int(demand.sum())))
    for lengths, count in plan.items():
        bins_by_space[capacity - sum(lengths)].append((lengths, count))

    for length in range(capacity, 0, -1):
        remaining = int(demand[length])
        while remaining:
            space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            lengths, count = bins_by_space[space].pop()
            per_bin = min(space // length, remaining)
            n_bins = min(count, remaining // per_bin)
            bins_by_space[space - per_bin * length].append(
                (lengths + (length,) * per_bin, n_bins)
            )
            if n_bins < count:
                bins_by_space[space].append((lengths, count - n_bins))
            remaining -= per_bin * n_bins

    updated_plan = Counter()
    for groups in bins_by_space[:capacity]:
        for lengths, count in groups:
            updated_plan[tuple(sorted(lengths, reverse=True))] += count
    return updated_plan


def _max_configuration_uses(lengths: Configuration, remaining: np.ndarray) -> int:
    return min(int(remaining[length]) // n for length, n in Counter(lengths).items())


def _price_configurations(prices: np.ndarray) -> tuple[float, list[Configuration]]:
    """Return the unbounded knapsack optimum and the best configuration containing each length."""
    capacity = len(prices) - 1
    value, best_configs = np.zeros(capacity + 1), [()]
    for space in range(1, capacity + 1):
        options = prices[space:0:-1] + value[:space]
        rest = int(options.argmax())
        value[space] = options[rest]
        best_configs.append(
            (space - rest, *best_configs[rest])
            if prices[space - rest]
            else best_configs[rest]
        )

    lengths = np.flatnonzero(prices)[::-1]
    lengths = lengths[
        np.argsort(-prices[lengths] - value[capacity - lengths], kind="stable")
    ]
    candidates = (
        sorted((n, *best_configs[capacity - n]), reverse=True) for n in lengths.tolist()
    )
    return value[capacity], list(dict.fromkeys(map(tuple, candidates)))
