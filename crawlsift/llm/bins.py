"""Bin packing within a single task: dominance reduction followed by best-fit decreasing.

A feasible set of items dominates another if the other can be partitioned into subsets that each fit in place of one
of its items. If a set containing a given item dominates all other sets containing it, that set is a bin in some optimal
packing (Martello and Toth, 1990). Such bins of up to three items are fixed first, and best fit packs the remainder.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np


def _find_dominant_set(
    sorted_sizes: list[int], remaining_capacity: int
) -> list[int] | None:
    """Return the dominant subset of `sorted_sizes` that fits `remaining_capacity`, or None if none is found."""
    num_candidates = bisect_right(sorted_sizes, remaining_capacity)
    if not num_candidates:
        return []
    largest = sorted_sizes[num_candidates - 1]
    if (
        largest == remaining_capacity
        or num_candidates == 1
        or sorted_sizes[0] + sorted_sizes[1] > remaining_capacity
    ):
        return [largest]
    if num_candidates > 2 and sum(sorted_sizes[:3]) <= remaining_capacity:
        return None

    # At most two more items fit. Pair each size with the largest equal or smaller size that still fits.
    pairs, end = [], num_candidates
    while end > 1:
        first = sorted_sizes[end - 1]
        if second_end := bisect_right(
            sorted_sizes, remaining_capacity - first, 0, end - 1
        ):
            pairs.append((first, sorted_sizes[second_end - 1]))
        end = bisect_left(sorted_sizes, first, 0, end)
    larger_pairs = [pair for pair in pairs if sum(pair) > largest]
    if not larger_pairs:
        return [largest]
    first, second = larger_pairs[0]
    return (
        [first, second]
        if first == largest and all(other <= second for _, other in larger_pairs)
        else None
    )


def reduce_by_dominance(
    sizes: list[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return bins that belong to an optimal packing, and the unpacked sizes. Repeats until a pass fixes no new bin."""
    fixed_bins, remaining_sizes = [], sorted(sizes)
    while True:
        previous_bin_count = len(fixed_bins)
        for size in sorted(set(remaining_sizes), reverse=True):
            while (index := bisect_right(remaining_sizes, size)) and remaining_sizes[
                index - 1
            ] == size:
                del remaining_sizes[index - 1]
                dominant_set = _find_dominant_set(remaining_sizes, capacity - size)
                if dominant_set is None:
                    remaining_sizes.insert(index - 1, size)
                    break
                for selected_size in dominant_set:
                    del remaining_sizes[
                        bisect_right(remaining_sizes, selected_size) - 1
                    ]
                fixed_bins.append([size, *dominant_set])
        if len(fixed_bins) == previous_bin_count:
            return fixed_bins, remaining_sizes


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the bin where it leaves the least remaining capacity."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            remaining_capacity, bin_id = open_bins.pop(index)
        else:
            remaining_capacity, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(size)
        if remaining_capacity > size:
            insort(open_bins, (remaining_capacity - size, bin_id))
    return bins


def pack(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset within that bin. Items of equal size are placed in input order."""
    fixed_bins, remaining_sizes = reduce_by_dominance(sizes, capacity)
    indices_by_size = defaultdict(list)
    for item_index in reversed(range(len(sizes))):
        indices_by_size[sizes[item_index]].append(item_index)
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    for bin_id, item_sizes in enumerate(
        fixed_bins + best_fit_decreasing(remaining_sizes, capacity)
    ):
        offset = 0
        for size in item_sizes:
            item_index = indices_by_size[size].pop()
            bin_ids[item_index], offsets[item_index] = bin_id, offset
            offset += size
    return bin_ids, offsets
