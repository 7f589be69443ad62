"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

The search fills one bin at a time, always starting with the largest remaining item, and tries only
undominated completions. Best-fit decreasing provides the upper bounds. Using one bin fewer than the
best known packing limits the total wasted space, and branches that exceed that budget are pruned.

Items of equal size are interchangeable, so a bin is represented as a tuple of sizes.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return an optimal packing, or the best one found within ``max_steps`` search steps.

    Sizes must be from 1 to ``capacity``. The result never has more bins than best-fit decreasing.
    """
    return _BranchAndBoundSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, in decreasing size order, into the fullest bin that can hold it."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residuals: list[int] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        residual, items = capacity, []
        if index < len(residuals):
            residual, items = residuals[index], bins_by_residual[residuals[index]].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        items.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(items)
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus unavoidable waste.

    This is the L2 bound of Martello and Toth (1990), expressed as wasted space: the residual
    capacity next to large items that no other item can fill.
    """
    counts = np.bincount(np.fromiter(sizes, np.int64), minlength=capacity + 1)
    small_sizes = np.arange((capacity + 1) // 2)
    min_waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    ).max()
    return int(-(-(counts @ np.arange(capacity + 1) + min_waste) // capacity))


class _BranchAndBoundSearch:
    """Depth-first branch-and-bound search over the items not yet assigned to a bin."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._steps_left = max_steps
        self._counts = Counter(sizes)
        self._sizes = sorted(self._counts)
        self._total = sum(sizes)

    def run(self) -> list[Bin]:
        best = best_fit_decreasing(self._counts.elements(), self._capacity)
        min_bins = lower_bound(self._counts.elements(), self._capacity)
        packed_bins: list[Bin] = []
        branches: list[Iterator[Bin]] = []
        max_depth = 0
        while len(best) > min_bins and self._steps_left > 0:
            waste_budget = (
                len(best) - 1 - len(packed_bins)
            ) * self._capacity - self._total
            if len(branches) == len(packed_bins):
                branches.append(self._completions(waste_budget))
            candidate = next(branches[-1], None)
            if candidate and self._capacity - sum(candidate) <= waste_budget:
                self._take(candidate)
                packed_bins.append(candidate)
                continue
            # At the deepest dead end so far, best-fit on the remaining items may still beat `best`.
            if len(packed_bins) > max_depth or not self._sizes:
                max_depth = max(max_depth, len(packed_bins))
                remaining_bins = best_fit_decreasing(
                    self._counts.elements(), self._capacity
                )
                self._steps_left -= self._counts.total()
                best = min(best, packed_bins + remaining_bins, key=len)
            if not packed_bins:
                break
            branches.pop()
            self._put_back(packed_bins.pop())
        return best

    def _completions(self, waste_budget: int) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, within ``waste_budget``, fullest first."""
        if not self._sizes or waste_budget < 0:
            return
        largest = self._sizes[-1]
        residual = self._capacity - largest
        if self._has_spare_item(residual, residual, (largest,)):
            yield largest, residual
            return
        sizes = self._sizes[: bisect_right(self._sizes, residual)]
        counts = [
            min(self._counts[size] - (size == largest), residual // size)
            for size in sizes
        ]
        reachable = self._subset_sums(sizes, counts, residual)
        for waste in range(min(waste_budget, residual) + 1):
            if reachable[-1] >> (residual - waste) & 1:
                for completion in self._subsets(
                    sizes, counts, reachable, residual - waste
                ):
                    if not self._is_dominated(largest, completion, waste):
                        yield largest, *completion

    def _subset_sums(
        self, sizes: list[int], counts: list[int], max_sum: int
    ) -> list[int]:
        """For each n, return a bitset of subset sums up to ``max_sum`` of the n smallest sizes."""
        self._steps_left -= len(sizes)
        sums, mask = 1, (2 << max_sum) - 1
        reachable = [sums]
        for size, count in zip(sizes, counts):
            for _ in range(count):
                sums |= sums << size & mask
            reachable.append(sums)
        return reachable

    def _subsets(
        self, sizes: list[int], counts: list[int], reachable: list[int], target: int
    ) -> Iterator[Bin]:
        """Yield the subsets summing to a reachable ``target``, those with larger items first."""
        stack = [((), target, len(sizes))]
        while stack and self._steps_left > 0:
            self._steps_left -= 1
            subset, remaining, end = stack.pop()
            if not remaining:
                yield subset
                continue
            index = bisect_right(sizes, remaining, hi=end) - 1
            for copies in range(min(counts[index], remaining // sizes[index]) + 1):
                if (
                    reachable[index]
                    >> (next_remaining := remaining - copies * sizes[index])
                    & 1
                ):
                    stack.append(
                        (subset + (sizes[index],) * copies, next_remaining, index)
                    )

    def _is_dominated(self, largest: int, completion: Bin, waste: int) -> bool:
        """Check whether an unpacked item also fits, or can replace items of no larger total."""
        items, subset_sums, multi_item_sums = (largest, *completion), set(), set()
        for size in completion:
            multi_item_sums.update(total + size for total in subset_sums)
            subset_sums |= multi_item_sums | {size}
        self._steps_left -= len(subset_sums)
        return any(
            self._has_spare_item(size + 1, size + waste, items)
            for size in (0, *completion)
        ) or any(
            self._has_spare_item(total, total + waste, items)
            for total in multi_item_sums
        )

    def _has_spare_item(self, min_size: int, max_size: int, used: Bin) -> bool:
        indices = range(
            bisect_left(self._sizes, min_size), bisect_right(self._sizes, max_size)
        )
        return any(
            self._counts[self._sizes[i]] > used.count(self._sizes[i]) for i in indices
        )

    def _take(self, items: Bin) -> None:
        self._steps_left -= len(items)
        self._total -= sum(items)
        for size in items:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self._sizes[bisect_left(self._sizes, size)]

    def _put_back(self, items: Bin) -> None:
        self._total += sum(items)
        for size in items:
            if not self._counts[size]:
                insort(self._sizes, size)
            self._counts[size] += 1
