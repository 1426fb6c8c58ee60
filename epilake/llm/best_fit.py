"""Best-fit decreasing bin packing, computed from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space. Placing them in
batches gives exactly the same bins as placing them individually, and the number of steps depends
on the bin capacity rather than the number of items.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length items, starting at ``first_rank``, to consecutive bins.

    Each bin from ``first_bin`` onward receives ``per_bin`` items, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Bin ranges indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[range]] = {}

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins.setdefault(free_space, []).append(bins)
            self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Remove and return a bin range with the least free space that still fits ``length``."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return free_space, bins

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack ``histogram[length]`` items of each length into bins numbered from 0."""
    open_bins = OpenBins(capacity)
    num_bins = 0
    placements = []
    for length in sorted(histogram, reverse=True):
        num_placed = 0
        while remaining := histogram[length] - num_placed:
            best_fit = open_bins.take_tightest(length)
            free_space, bins = best_fit or (
                capacity,
                range(num_bins, num_bins + remaining),
            )
            # A bin that just received an item remains the best fit until the next no longer fits.
            per_bin = min(free_space // length, remaining)
            bins_used = min(len(bins), remaining // per_bin)
            placements.append(
                Placement(
                    length,
                    num_placed,
                    bins_used * per_bin,
                    bins[0],
                    per_bin,
                    capacity - free_space,
                )
            )
            num_placed += bins_used * per_bin
            open_bins.add(free_space - per_bin * length, bins[:bins_used])
            if best_fit:
                open_bins.add(free_space, bins[bins_used:])
            else:
                num_bins += bins_used
    return placements
