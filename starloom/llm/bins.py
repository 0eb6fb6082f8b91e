"""Bin packing within a partition: a best-fit heuristic and a lower bound on the bin count."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 16


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin that fits. Return zero-based bin ids."""
    bin_ids = np.zeros(len(lengths), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        index = bisect_left(free_capacities, length)
        if index == len(free_capacities):
            bin_id, free_capacity = n_bins, capacity
            n_bins += 1
        else:
            free_capacity = free_capacities[index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[index]
        bin_ids[item] = bin_id
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    A dual feasible function transforms sizes so that any items that fit in a bin still fit, so the
    sum of the transformed sizes also gives a bound. This evaluates the identity and the staircase
    functions of Fekete and Schepers (2001). Each is applied after dropping items below a threshold
    and rounding items up to a full bin if they leave less free capacity than that threshold.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    full_bin_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    size_mappings = [sizes]
    for steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        size_mappings.append(
            np.where(remainder == 0, sizes * steps, quotient * capacity)
        )
    lower_bound = 0
    for mapped_sizes in size_mappings:
        prefix_sums = np.cumsum(counts * mapped_sizes)
        totals = (
            prefix_sums[capacity - thresholds]
            - prefix_sums[thresholds - 1]
            + full_bin_counts * mapped_sizes[capacity]
        )
        lower_bound = max(
            lower_bound, -(-int(totals.max()) // int(mapped_sizes[capacity]))
        )
    return lower_bound
