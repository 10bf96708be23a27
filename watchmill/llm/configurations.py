"""Bin packing on a histogram of lengths, using the configuration linear program (Gilmore and Gomory, 1961).

A *configuration* specifies how many items of each length share a bin. The LP minimizes the number of
bins needed to hold all items, allowing fractional counts of each configuration. Time and memory
depend only on the capacity, not on the number of items.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up to at most this many size classes for the LP. Rounding the solution recovers the wasted space.
_NUM_SIZE_CLASSES = 48
# Weights are updated until the demand for every size has been covered this many times.
_COVER_ROUNDS = 40
# Fraction by which a size's price drops each time its demand is covered.
_PRICE_DECAY = 0.15
# Maximum number of items in a configuration that rounding may swap out for a better fit.
_MAX_SLACK = 2


class BinPattern(NamedTuple):
    """A bin layout repeated ``copies`` times, where ``contents`` maps item length to count."""

    contents: dict[int, int]
    copies: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly the items in ``histogram``, which maps length to count."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    unpacked = _UnpackedItems(histogram)
    exact_fit_bins = _take_exact_fit_bins(unpacked, capacity)
    remaining = {length: unpacked.counts[length] for length in unpacked.lengths}
    if not remaining:
        return exact_fit_bins
    sizes, demands = _build_size_classes(remaining)
    lp_solution = solve_configurations(sizes, demands, capacity)
    candidate_plans = []
    # Swapping helps when short items are plentiful and hurts when they are scarce.
    for max_swaps in reversed(range(_MAX_SLACK + 1)):
        candidate_plans.append(
            _round_solution(
                lp_solution,
                sizes.tolist(),
                _UnpackedItems(remaining),
                capacity,
                max_swaps,
            )
        )
        if (_count_bins(candidate_plans[-1]) - 1) * capacity < _total_length(remaining):
            break
    return exact_fit_bins + min(candidate_plans, key=_count_bins)


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> dict[tuple[int, ...], float]:
    """Find fractional bin counts per configuration that cover ``demands``, using multiplicative weights (Young, 2001).

    Each size has a price. Each iteration adds the highest-priced configuration until it covers the demand
    for one of its sizes, then lowers each price according to the fraction of demand covered. Sizes that are
    hard to pack become relatively expensive, so later configurations prioritize them.
    """
    prices = sizes.astype(float)
    coverage = np.zeros(len(sizes))
    lp_solution = defaultdict(float)
    limits = np.minimum(demands, capacity // sizes).tolist()
    while (is_active := coverage < _COVER_ROUNDS).any():
        counts = solve_bounded_knapsack(
            sizes.tolist(), (prices * is_active).tolist(), limits, capacity
        )
        coverage_per_bin = counts / demands
        num_bins = 1 / coverage_per_bin.max()
        lp_solution[tuple(counts.tolist())] += num_bins / _COVER_ROUNDS
        coverage += num_bins * coverage_per_bin
        prices *= (1 - _PRICE_DECAY) ** (num_bins * coverage_per_bin)
    return lp_solution


def solve_bounded_knapsack(
    sizes: list[int], prices: list[float], limits: list[int], capacity: int
) -> np.ndarray:
    """Return the item count for each size, up to its limit, that maximizes the total price of one bin."""
    bundles = [
        (size_index, count)
        for size_index, limit in enumerate(limits)
        if prices[size_index]
        for count in _binary_decomposition(limit)
    ]
    best_values = np.zeros(capacity + 1)
    is_taken = np.zeros((len(bundles), capacity + 1), bool)
    for taken, (size_index, count) in zip(is_taken, bundles):
        bundle_size = sizes[size_index] * count
        values_with_bundle = best_values[:-bundle_size] + prices[size_index] * count
        np.greater(
            values_with_bundle, best_values[bundle_size:], out=taken[bundle_size:]
        )
        np.maximum(
            values_with_bundle, best_values[bundle_size:], out=best_values[bundle_size:]
        )

    counts = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    for taken, (size_index, count) in zip(is_taken[::-1], bundles[::-1]):
        if taken[remaining_capacity]:
            counts[size_index] += count
            remaining_capacity -= sizes[size_index] * count
    return counts


def _binary_decomposition(limit: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, whose subset sums cover every integer up to ``limit``."""
    count = 1
    while limit > 0:
        yield min(count, limit)
        limit, count = limit - count, 2 * count


def _build_size_classes(histogram: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Group lengths into classes of roughly equal volume, and return each class's maximum length and item count."""
    lengths, counts = np.array(list(histogram.items())).T
    if len(lengths) <= _NUM_SIZE_CLASSES:
        return lengths, counts
    cumulative_volume = np.cumsum(lengths * counts)
    end_indices = np.unique(
        np.searchsorted(
            cumulative_volume,
            np.arange(1, _NUM_SIZE_CLASSES + 1)
            * cumulative_volume[-1]
            // _NUM_SIZE_CLASSES,
        )
    )
    return lengths[end_indices], np.diff(np.cumsum(counts)[end_indices], prepend=0)


def _count_bins(patterns: list[BinPattern]) -> int:
    return sum(pattern.copies for pattern in patterns)


def _total_length(contents: Mapping[int, int]) -> int:
    return sum(length * count for length, count in contents.items())


class _UnpackedItems:
    """Tracks the items that have not been assigned to a bin yet."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = dict(histogram)
        self.lengths = sorted(histogram)

    def up_to(self, max_length: int) -> Iterator[int]:
        """Iterate over the available lengths up to ``max_length``, in descending order."""
        return (
            self.lengths[index]
            for index in reversed(range(bisect_right(self.lengths, max_length)))
        )

    def longest_items(
        self, max_items: int, lower_bound: int, max_length: int
    ) -> list[int]:
        """Return up to ``max_items`` of the longest items with ``lower_bound < length <= max_length``."""
        items = []
        for length in self.up_to(max_length):
            if length <= lower_bound or len(items) == max_items:
                break
            items += [length] * min(self.counts[length], max_items - len(items))
        return items

    def topped_up(self, items: list[int], capacity: int) -> Counter:
        """Return ``items`` plus the unpacked items that best fill the bin, using short items only when needed."""
        contents = Counter(items)
        remaining_capacity = capacity - sum(items)
        # Subset-sum bitset: bit n of ``reachable_sums`` is set if some subset of the items seen so far sums to n.
        reachable_sums = 1
        capacity_mask = (2 << remaining_capacity) - 1
        steps = []
        for length in self.up_to(remaining_capacity):
            for count in _binary_decomposition(
                min(
                    self.counts[length] - contents[length], remaining_capacity // length
                )
            ):
                steps.append((reachable_sums, length, count))
                reachable_sums |= (reachable_sums << length * count) & capacity_mask
            if reachable_sums >> remaining_capacity:
                break
        total = reachable_sums.bit_length() - 1
        for previous_sums, length, count in reversed(steps):
            if not previous_sums >> total & 1:
                contents[length] += count
                total -= length * count
        return contents

    def take(self, contents: Counter, max_copies: float) -> BinPattern:
        """Remove the items for as many bins with these contents as possible, up to ``max_copies``."""
        copies = min(
            max_copies,
            *(self.counts[length] // count for length, count in contents.items()),
        )
        for length, count in contents.items():
            self.counts[length] -= copies * count
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]
        return BinPattern(dict(contents), copies)


def _take_exact_fit_bins(unpacked: _UnpackedItems, capacity: int) -> list[BinPattern]:
    """Pack the bins that one or two items fill exactly. Some optimal packing contains them all (Martello and Toth, 1990)."""
    patterns = []
    for length in [
        length for length in unpacked.up_to(capacity) if 2 * length >= capacity
    ]:
        contents = Counter(filter(None, (length, capacity - length)))
        if all(
            unpacked.counts.get(item, 0) >= count for item, count in contents.items()
        ):
            patterns.append(unpacked.take(contents, math.inf))
    return patterns


def _round_solution(
    lp_solution: Mapping[tuple[int, ...], float],
    sizes: list[int],
    unpacked: _UnpackedItems,
    capacity: int,
    max_swaps: int,
) -> list[BinPattern]:
    """Round the fractional LP solution over size classes to whole bins of actual item lengths.

    The longest remaining item opens a bin. Among the configurations whose largest size is that item's class,
    the one with the most pending bins is used. Items can be shorter than their size class, so the free space is
    filled with the best fit, swapping out up to ``max_swaps`` of the shortest items if that fills the bin better.
    """
    pending_by_size_class = defaultdict(dict)
    for counts, num_bins in lp_solution.items():
        pending_by_size_class[np.flatnonzero(counts)[-1]][counts] = num_bins

    patterns, lower_bounds = [], [0, *sizes]
    while unpacked.lengths:
        candidates = pending_by_size_class[bisect_left(sizes, unpacked.lengths[-1])]
        counts = max(candidates, key=candidates.get, default=())
        num_bins = candidates.pop(counts, unpacked.counts[unpacked.lengths[-1]])
        slots = [
            (count, lower_bounds[size_index], sizes[size_index])
            for size_index, count in enumerate(counts)
            if count
        ]
        items = [
            item for slot in reversed(slots) for item in unpacked.longest_items(*slot)
        ] or unpacked.lengths[-1:]
        patterns.append(
            unpacked.take(
                _find_fullest_bin(items, unpacked, capacity, max_swaps),
                math.ceil(num_bins),
            )
        )
        if counts and num_bins > patterns[-1].copies:
            candidates[counts] = num_bins - patterns[-1].copies
    return patterns


def _find_fullest_bin(
    items: list[int], unpacked: _UnpackedItems, capacity: int, max_swaps: int
) -> Counter:
    best = unpacked.topped_up(items, capacity)
    for num_removed in range(1, min(max_swaps + 1, len(items))):
        if _total_length(best) < capacity:
            best = max(
                best,
                unpacked.topped_up(items[:-num_removed], capacity),
                key=_total_length,
            )
    return best
