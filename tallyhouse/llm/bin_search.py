"""Bin packing for a bounded number of items: best-fit decreasing, then local search over the underfull bins.

A swap moves one item, exchanges one for one, or exchanges two for one. It is applied if it increases the sum of squared
bin loads, which shifts load from emptier bins to fuller ones until the former are empty. Items of equal length are
interchangeable, so a bin is just a list of lengths.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations_with_replacement

import numpy as np

# Subsets of one or two items that a bin could swap out, keyed by (item count, total length).
SwapCandidates = dict[tuple[int, int], tuple[int, ...]]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(open_bins, (length, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Apply swaps until none increases the sum of squared loads, then return the non-empty bins."""
    swap_index = _SwapIndex([list(lengths) for lengths in bins], capacity)
    improved = True
    while improved:
        improved = False
        for bin_id in sorted(swap_index.offers, key=lambda i: -swap_index.fills[i]):
            while swap_index.top_up(bin_id):
                improved = True
    return [lengths for lengths in swap_index.bins if lengths]


class _SwapIndex:
    """Index of the swap candidates in underfull bins, used to find a swap partner without scanning the bins.

    A bin's residual is its load excluding the items it swaps out. A swap increases the sum of squared loads if and only
    if the bin with the larger residual receives the larger total length. So for each candidate key, only the bin with
    the smallest residual matters.
    """

    def __init__(self, bins: list[list[int]], capacity: int) -> None:
        self.bins = bins
        self.capacity = capacity
        self.fills = [0] * len(bins)
        self.offers: dict[int, SwapCandidates] = {}
        self._sellers: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        self._rest_at_least = np.full((3, capacity + 1), capacity)
        for bin_id in range(len(bins)):
            self._list(bin_id)

    def top_up(self, target_bin: int) -> bool:
        """Apply the improving swap that adds the most load to `target_bin`, and return whether one was found.

        The bin's own candidates are excluded from the index during the search.
        """
        candidates = self.offers.pop(target_bin, None)
        while candidates and (
            swap := self._best_wish(self.fills[target_bin], candidates)
        ):
            outgoing, incoming_key = swap
            residual, source_bin = self._best_seller(incoming_key)
            if residual < self.fills[target_bin] - sum(outgoing):
                incoming = self.offers[source_bin][incoming_key]
                self._trade(target_bin, outgoing, incoming)
                self._trade(source_bin, incoming, outgoing)
                return True
        self._list(target_bin)
        return False

    def _best_wish(
        self, load: int, candidates: SwapCandidates
    ) -> tuple[tuple[int, ...], tuple[int, int]] | None:
        """Return the best swap as (outgoing items, incoming key), based on lower bounds of the source residuals."""
        best_swap, best_gain = None, 0
        for (count, total), outgoing in [((0, 0), ()), *candidates.items()]:
            for incoming_count in (1, 2) if count == 1 else (1,):
                residuals = self._rest_at_least[
                    incoming_count,
                    total + best_gain + 1 : total + self.capacity - load + 1,
                ]
                (improving_indices,) = (residuals < load - total).nonzero()
                if len(improving_indices):
                    best_gain += int(improving_indices[-1]) + 1
                    best_swap = outgoing, (incoming_count, total + best_gain)
        return best_swap

    def _best_seller(self, key: tuple[int, int]) -> tuple[int, int]:
        """Return the smallest residual for a candidate key and its bin, lazily removing stale heap entries."""
        heap = self._sellers[key]
        while heap:
            residual, source_bin = heap[0]
            if (
                key in self.offers.get(source_bin, ())
                and self.fills[source_bin] - key[1] == residual
            ):
                break
            heappop(heap)
        else:
            residual, source_bin = self.capacity, -1
        self._rest_at_least[key] = residual
        return residual, source_bin

    def _trade(
        self, bin_id: int, outgoing: tuple[int, ...], incoming: tuple[int, ...]
    ) -> None:
        for length in outgoing:
            self.bins[bin_id].remove(length)
        self.bins[bin_id] += incoming
        self._list(bin_id)

    def _list(self, bin_id: int) -> None:
        self.fills[bin_id] = load = sum(self.bins[bin_id])
        self.offers.pop(bin_id, None)
        if 0 < load < self.capacity:
            length_counts = Counter(self.bins[bin_id])
            pairs = [
                (a, b)
                for a, b in combinations_with_replacement(length_counts, 2)
                if a != b or length_counts[a] > 1
            ]
            self.offers[bin_id] = {
                (len(subset), sum(subset)): subset
                for subset in [*zip(length_counts), *pairs]
            }
            for key in self.offers[bin_id]:
                heappush(self._sellers[key], (load - key[1], bin_id))
                self._rest_at_least[key] = self._sellers[key][0][0]
