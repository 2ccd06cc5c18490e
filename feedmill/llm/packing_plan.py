"""Bin packing by large-item matching, planned from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space. The plan therefore
operates on ranges of bins, and its size depends on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Equal-length items, starting at ``first_rank``, assigned to consecutive bins, ``per_bin`` each."""

    length: int
    first_rank: int
    item_count: int
    first_bin: int
    per_bin: int
    first_offset: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``counts[length]`` items of each length to bins numbered from 0.

    A bin holds at most two items longer than a third of the capacity. In descending order of
    length, each large item is paired with the longest remaining one that fits. Smaller items are
    then packed using best-fit decreasing.
    """
    allocator = _BinAllocator(counts, capacity)
    large_lengths = sorted(length for length in counts if 3 * length > capacity)
    for length in reversed(large_lengths):
        for other_length in reversed(
            large_lengths[
                : bisect_left(large_lengths, min(length, capacity - length) + 1)
            ]
        ):
            per_bin = 2 if other_length == length else 1
            allocator.open(
                min(
                    allocator.waiting[length],
                    allocator.waiting[other_length] // per_bin,
                ),
                length,
                other_length,
            )
            if not allocator.waiting[length]:
                break
        allocator.open(allocator.waiting[length], length)
    for length in sorted(counts.keys() - large_lengths, reverse=True):
        while allocator.waiting[length]:
            allocator.fill_tightest(length)
    return allocator.placements


class _BinAllocator:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.waiting = Counter(counts)
        self.placements: list[Placement] = []
        self._counts = counts
        self._capacity = capacity
        self._opened = 0
        self._runs_by_room: dict[int, list[range]] = defaultdict(list)
        self._rooms: list[int] = []

    def open(self, bin_count: int, *lengths: int) -> None:
        """Open ``bin_count`` bins, each holding one item per entry in ``lengths``."""
        bin_range = range(self._opened, self._opened + bin_count)
        free_space = self._capacity
        self._opened += bin_count
        if bin_range:
            for length in lengths:
                free_space = self._place(bin_range, free_space, length, 1)
            self._shelve(bin_range, free_space)

    def fill_tightest(self, length: int) -> None:
        """Pack items of ``length`` into one range of best-fit bins, opening new bins if none fit."""
        pending_count = self.waiting[length]
        best_fit_index = bisect_left(self._rooms, length)
        if best_fit_index == len(self._rooms):
            self.open(-(-pending_count // (self._capacity // length)))
        free_space = self._rooms[best_fit_index]
        bin_range = self._runs_by_room[free_space].pop()
        if not self._runs_by_room[free_space]:
            del self._rooms[best_fit_index]
        # A bin remains the best fit while it has space, so add as many items as it can hold.
        per_bin = min(free_space // length, pending_count)
        used_bins = bin_range[: pending_count // per_bin]
        unused_bins = bin_range[pending_count // per_bin :]
        self._shelve(unused_bins, free_space)
        self._shelve(used_bins, self._place(used_bins, free_space, length, per_bin))

    def _place(
        self, bin_range: range, free_space: int, length: int, per_bin: int
    ) -> int:
        first_rank = self._counts[length] - self.waiting[length]
        item_count = len(bin_range) * per_bin
        offset = self._capacity - free_space
        self.placements.append(
            Placement(length, first_rank, item_count, bin_range.start, per_bin, offset)
        )
        self.waiting[length] -= item_count
        return free_space - per_bin * length

    def _shelve(self, bin_range: range, free_space: int) -> None:
        if bin_range and free_space:
            if not self._runs_by_room[free_space]:
                insort(self._rooms, free_space)
            self._runs_by_room[free_space].append(bin_range)
