"""Bin packing for one shard of item lengths: best-fit decreasing, then local search over the underfull bins.

Each exchange moves weight from an emptier bin to a fuller one, increasing the sum of squared loads. This drives
bins towards being either full or empty, and each emptied bin saves one sequence.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << free_space - length
    return bins


def _subsets_by_total(lengths: Bin) -> dict[int, tuple[int, ...]]:
    """Return a bin's one- and two-item subsets keyed by total length, keeping one subset per total."""
    counts = Counter(lengths)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    return {
        sum(items): items
        for items in (*combinations(counts, 2), *equal_pairs, *zip(counts))
    }


class _DonorIndex:
    """Candidate subsets from eligible donor bins, indexed by weight. Entries are invalidated when their bin changes."""

    def __init__(self):
        self._by_weight = defaultdict(list)
        self._weights = 0
        self._version = Counter()

    def withdraw(self, donor: int) -> None:
        self._version[donor] += 1

    def renew(self, donor: int, lengths: Bin) -> None:
        self.withdraw(donor)
        load = sum(lengths)
        for weight, items in _subsets_by_total(lengths).items():
            heapq.heappush(
                self._by_weight[weight], (load, donor, self._version[donor], items)
            )
            self._weights |= 1 << weight

    def heaviest(self, lower: int, upper: int) -> tuple[int, tuple[int, ...]] | None:
        """Return the donor and items of the heaviest subset in ``(lower, upper]``, preferring the emptiest donor."""
        while (weight := (self._weights & (2 << upper) - 1).bit_length() - 1) > lower:
            candidates = self._by_weight[weight]
            while candidates:
                _, donor, version, items = candidates[0]
                if version == self._version[donor]:
                    return donor, items
                heapq.heappop(candidates)
            self._weights ^= 1 << weight
        return None


def _find_best_exchange(
    lengths: Bin, capacity: int, donors: _DonorIndex
) -> tuple[int, tuple[int, ...], tuple[int, ...]] | None:
    """Find the donor, incoming items and outgoing items that maximize a bin's load. Outgoing is empty for a one-way move."""
    free_space = capacity - sum(lengths)
    best_exchange = None
    gain = 0
    for weight, outgoing in ((0, ()), *_subsets_by_total(lengths).items()):
        if gain == free_space:
            break
        if candidate := donors.heaviest(weight + gain, weight + free_space):
            best_exchange = (*candidate, outgoing)
            gain = sum(candidate[1]) - weight
    return best_exchange


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, by exchanging with emptier bins. Return whether any bin changed."""
    donors, changed = _DonorIndex(), False
    heap = sorted(
        (-sum(lengths), bin_index)
        for bin_index, lengths in enumerate(bins)
        if sum(lengths) < capacity
    )
    for _, bin_index in heap:
        donors.renew(bin_index, bins[bin_index])
    while heap:
        neg_load, receiver = heapq.heappop(heap)
        if -neg_load != sum(bins[receiver]):
            continue
        donors.withdraw(receiver)
        while exchange := _find_best_exchange(bins[receiver], capacity, donors):
            donor, incoming, outgoing = exchange
            for items, source, target in (
                (incoming, bins[donor], bins[receiver]),
                (outgoing, bins[receiver], bins[donor]),
            ):
                for length in items:
                    source.remove(length)
                    target.append(length)
            donors.renew(donor, bins[donor])
            if bins[donor]:
                heapq.heappush(heap, (-sum(bins[donor]), donor))
            changed = True
    return changed


def improve_by_local_search(bins: list[Bin], capacity: int) -> list[Bin]:
    """Move and swap items until the sum of squared loads stops increasing or the bin count reaches its lower bound."""
    bins = [list(lengths) for lengths in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_exchange_pass(bins, capacity):
        bins = [lengths for lengths in bins if lengths]
    return bins
