"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

The search fills one bin at a time. It takes the largest remaining item and branches over the undominated
completions of its bin, fullest first. Best-fit decreasing provides the initial incumbent. Using one bin fewer than
the incumbent bounds the total wasted capacity, and branches that exceed this bound are pruned. Items of equal size
are interchangeable, so this module works on sizes and their counts.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, count, permutations
from math import isqrt

Bin = Sequence[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin with the smallest residual capacity that fits it."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residuals: list[int] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        if index == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals.pop(index)
            target_bin = bins_by_residual[residual].pop()
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        insort(residuals, residual - size)
    return bins


def bin_count_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return the wasted-space lower bound on the number of bins, equal to Martello and Toth's L2.

    Items larger than half the capacity cannot share a bin. Their residual capacity counts as waste if it would
    stay empty even when all smaller items that fit could be split across bins.
    """
    sorted_sizes = sorted(sizes)
    waste = carry = next_index = 0
    for size in reversed(sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]):
        residual = capacity - size
        while sorted_sizes[next_index] <= residual:
            carry += sorted_sizes[next_index]
            next_index += 1
        waste += max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sorted_sizes) + waste) // capacity)


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack ``sizes`` into bins. Each size must be between 1 and ``capacity``.

    The packing is optimal if the search ends within ``max_steps``, and never worse than best-fit decreasing.
    The budget is a step count rather than a timeout, so the result is deterministic.
    """
    return _BranchAndBoundSearch(sizes, capacity, max_steps).run()


class _BranchAndBoundSearch:
    """Depth-first branch and bound. A suspended generator keeps its items reserved until it resumes."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._items = Counter(sizes)
        self._total = sum(sizes)
        self._capacity = capacity
        self._steps_left = max_steps
        self._stock = Counter(sizes)
        self._sizes = sorted(self._stock)
        self._best = best_fit_decreasing(sizes, capacity)

    def run(self) -> list[Bin]:
        """Search until the incumbent meets the lower bound, no branches remain, or the step budget is exhausted."""
        lower_bound = bin_count_lower_bound(self._items.elements(), self._capacity)
        path: list[Bin] = []
        deepest_path: list[Bin] = []
        stack = [self._next_bins(wasted=0)]
        while stack and len(self._best) > lower_bound and self._steps_left > 0:
            candidate = next(stack[-1], None)
            if candidate is None:
                if len(path) > len(deepest_path):
                    deepest_path = path.copy()
                stack.pop()
                continue
            completed_bin, wasted = candidate
            path[len(stack) - 1 :] = [completed_bin]
            if self._sizes:
                stack.append(self._next_bins(wasted))
            else:
                self._best = path.copy()
        return min(
            self._best,
            self._finished_by_best_fit(max(deepest_path, path, key=len)),
            key=len,
        )

    def _finished_by_best_fit(self, bins: list[Bin]) -> list[Bin]:
        remaining_items = self._items - Counter(chain.from_iterable(bins))
        return bins + best_fit_decreasing(remaining_items.elements(), self._capacity)

    def _hopeless(self, wasted: int) -> bool:
        """Return whether to prune: this much waste cannot beat the incumbent, or the step budget is exhausted."""
        return (
            self._total + wasted > (len(self._best) - 1) * self._capacity
            or self._steps_left <= 0
        )

    def _next_bins(self, wasted: int) -> Iterator[tuple[Bin, int]]:
        """Yield each undominated bin containing the largest remaining item, with the path's cumulative waste."""
        largest = self._sizes[-1]
        residual = self._capacity - largest
        self._take(largest)
        # An item that exactly fills the residual capacity dominates every other completion.
        for slack in range(1 if self._stock[residual] else residual + 1):
            if self._hopeless(wasted + slack):
                break
            for completion in self._fillings(residual - slack):
                if not self._hopeless(wasted + slack) and not self._dominated(
                    completion, slack
                ):
                    yield (largest, *completion), wasted + slack
        self._put_back(largest)

    def _fillings(self, target: int) -> Iterator[Bin]:
        """Yield item subsets that sum to ``target``, those with the fewest distinct sizes first."""
        if target == 0:
            yield ()
        elif self._stock[target]:
            self._take(target)
            yield (target,)
            self._put_back(target)
        else:
            for num_distinct in count(1):
                if (
                    num_distinct > len(self._sizes)
                    or sum(self._sizes[:num_distinct]) > target
                ):
                    return
                if num_distinct == 3 and not self._reachable(target):
                    return
                yield from self._sums(target, num_distinct, target)

    def _sums(self, target: int, num_distinct: int, max_size: int) -> Iterator[Bin]:
        """Yield subsets that sum to ``target`` using exactly ``num_distinct`` sizes, none above ``max_size``."""
        if num_distinct == 1:
            candidates = self._equal_parts(target, max_size)
        else:
            candidates = self._largest_parts(
                target - sum(self._sizes[: num_distinct - 1]), max_size
            )
        for size, copies in candidates:
            self._take(size, copies)
            tails = (
                self._sums(target - size * copies, num_distinct - 1, size - 1)
                if num_distinct > 1
                else [()]
            )
            for tail in tails:
                yield (*[size] * copies, *tail)
            self._put_back(size, copies)

    def _equal_parts(self, target: int, max_size: int) -> list[tuple[int, int]]:
        self._steps_left -= 1
        return [
            (size, copies)
            for size, copies in _factor_pairs(target)
            if size <= max_size and self._stock[size] >= copies
        ]

    def _largest_parts(self, residual: int, max_size: int) -> Iterator[tuple[int, int]]:
        """Yield the ``(size, copies)`` pairs that fit in ``residual``, largest size first."""
        for index in reversed(
            range(1, bisect_right(self._sizes, min(residual, max_size)))
        ):
            size = self._sizes[index]
            for copies in range(min(self._stock[size], residual // size), 0, -1):
                self._steps_left -= 1
                if self._steps_left <= 0:
                    return
                yield size, copies

    def _reachable(self, target: int) -> bool:
        """Return whether any subset sums to ``target``. Bit ``n`` of ``subset_sums`` is set if one sums to ``n``."""
        subset_sums, mask = 1, (2 << target) - 1
        for size in self._sizes[: bisect_right(self._sizes, target)]:
            self._steps_left -= 1
            for _ in range(min(self._stock[size], target // size)):
                subset_sums |= (subset_sums << size) & mask
            if subset_sums >> target:
                return True
        return False

    def _dominated(self, completion: Bin, slack: int) -> bool:
        """Return whether an unpacked item could be added, or replace several or a smaller one, with no extra waste."""
        item_sizes: set[int] = set()
        multi_item_sums: set[int] = set()
        for size in completion:
            multi_item_sums |= {
                subtotal + size for subtotal in item_sizes | multi_item_sums
            }
            item_sizes.add(size)
        self._steps_left -= len(multi_item_sums)
        swap_ranges = chain(
            ((subtotal + 1, subtotal + slack) for subtotal in (0, *item_sizes)),
            ((subtotal, subtotal + slack) for subtotal in multi_item_sums),
        )
        return any(
            bisect_left(self._sizes, low) < bisect_right(self._sizes, high)
            for low, high in swap_ranges
        )

    def _take(self, size: int, copies: int = 1) -> None:
        self._stock[size] -= copies
        if not self._stock[size]:
            del self._sizes[bisect_left(self._sizes, size)]

    def _put_back(self, size: int, copies: int = 1) -> None:
        if not self._stock[size]:
            insort(self._sizes, size)
        self._stock[size] += copies


@cache
def _factor_pairs(number: int) -> list[tuple[int, int]]:
    """Return all factor pairs of ``number``, in descending order of the first factor."""
    small_factors = [
        factor for factor in range(1, isqrt(number) + 1) if number % factor == 0
    ]
    return sorted(
        {
            pair
            for factor in small_factors
            for pair in permutations((factor, number // factor))
        },
        reverse=True,
    )
