"""Bin packing for one batch of items: best-fit decreasing, improved by bin completion (Korf, AAAI 2002)."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

PackedBin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[PackedBin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        if (position := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return list(map(tuple, bins))


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the total size plus unavoidable waste.

    Unavoidable waste is the free space in the bins of large items that the small items can't fill.
    """
    sorted_sizes = sorted(sizes)
    waste = carry = small_index = 0
    for large_size in reversed(sorted_sizes):
        if 2 * large_size <= capacity:
            break
        free_space = capacity - large_size
        while sorted_sizes[small_index] <= free_space:
            carry = carry + sorted_sizes[small_index]
            small_index = small_index + 1
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


def complete_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[PackedBin]:
    """Return the best packing found within ``steps`` branch-and-bound steps; never worse than best-fit decreasing.

    Each branch completes the bin of the largest remaining item. It is pruned as soon as it wastes too much space
    to beat the incumbent. If the search finishes before exhausting its step budget, the result is optimal.
    """
    incumbent, lower_bound, total = (
        best_fit_decreasing(sizes, capacity),
        bin_count_lower_bound(sizes, capacity),
        sum(sizes),
    )
    remaining, bins, waste = _RemainingSizes(sizes, capacity, steps), [], 0

    def get_waste_budget() -> int:
        return (len(incumbent) - 1) * capacity - total - waste

    branches = [remaining.fillings(get_waste_budget())]
    while branches and len(incumbent) > lower_bound and remaining.steps > 0:
        completion = next(branches[-1], None)
        if completion and capacity - sum(completion) <= get_waste_budget():
            remaining.take(completion)
            bins.append(completion)
            waste += capacity - sum(completion)
            if not remaining.total:
                incumbent = list(bins)
            branches.append(remaining.fillings(get_waste_budget()))
        else:
            branches.pop()
            if bins:
                waste -= capacity - sum(bins[-1])
                remaining.put_back(bins.pop())
    return incumbent


class _RemainingSizes:
    """A multiset of unpacked item sizes, with the distinct sizes also kept as a sorted list and a bitset."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int) -> None:
        self._capacity = capacity
        self._counts = Counter()
        self._sizes = []
        self._bits = 0
        self.steps, self.total = steps, 0
        self.put_back(sizes)

    def put_back(self, sizes: Sequence[int]) -> None:
        self.total += sum(sizes)
        for size in sizes:
            if not self._counts[size]:
                insort(self._sizes, size)
                self._bits ^= 1 << size
            self._counts[size] += 1

    def take(self, sizes: Sequence[int]) -> None:
        self.total -= sum(sizes)
        for size in sizes:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self._sizes[bisect_left(self._sizes, size)]
                self._bits ^= 1 << size

    def fillings(self, max_waste: int) -> Iterator[PackedBin]:
        """Yield the undominated completions of the largest item's bin, fullest first.

        The remaining sizes must be the same each time the generator resumes.
        """
        if not self.total:
            return
        largest = self._sizes[-1]
        free_space = self._capacity - largest
        for waste in range(
            max(self._capacity - self.total, 0), min(max_waste, free_space) + 1
        ):
            self.steps -= 1
            for subset in self._adding_up_to(
                free_space - waste, len(self._sizes), largest
            ):
                if not self._is_dominated(largest, subset, waste):
                    yield largest, *subset

    def _adding_up_to(
        self, target: int, end_index: int, reserved: int
    ) -> Iterator[PackedBin]:
        """Yield every subset of items that sums to ``target``.

        Only the first ``end_index`` distinct sizes are used, and one item of size ``reserved`` is excluded.
        """
        if not target:
            yield ()
        for index in reversed(range(bisect_right(self._sizes, target, hi=end_index))):
            size = self._sizes[index]
            for count in range(
                min(self._counts[size] - (size == reserved), target // size), 0, -1
            ):
                self.steps -= 1
                if self.steps <= 0:
                    return
                for smaller_sizes in self._adding_up_to(
                    target - count * size, index, reserved
                ):
                    yield (size,) * count + smaller_sizes

    def _is_dominated(self, largest: int, subset: PackedBin, waste: int) -> bool:
        """Check whether an unused item could be added, or replace items of ``subset`` that total at most its size."""
        unused_bits = self._bits
        for size, count in Counter((largest, *subset)).items():
            unused_bits ^= (count == self._counts[size]) << size
        size_bits = sum_bits = 0
        for size in subset:
            sum_bits |= (sum_bits | size_bits) << size
            size_bits |= 1 << size
        replacement_bits = sum_bits | size_bits << 1 | 1
        total_shift = 0
        while shift := min(total_shift + 1, max(waste - 1, 0) - total_shift):
            replacement_bits = replacement_bits | replacement_bits << shift
            total_shift = total_shift + shift
        return bool(
            unused_bits
            & (replacement_bits | (sum_bits | 1) << waste if waste else sum_bits)
        )
