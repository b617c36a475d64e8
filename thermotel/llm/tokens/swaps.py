"""Bin packing within a task: best-fit decreasing, followed by a local search that swaps pieces between underfull bins.

A swap moves one piece, exchanges one for one, or exchanges two for one in either direction. It always adds tokens to
the fuller of its two bins, so it increases the sum of squared bin loads. Free space is thus concentrated in fewer and
fewer bins until they are empty, and the search ends when no improving swap remains.

Pieces of equal length are interchangeable, so a bin is represented as a list of lengths.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]
Pieces = tuple[int, ...]

# (outgoing, incoming) piece counts for the fuller bin. Ties go to the first entry, favouring moving short pieces out.
_SWAP_SIZES = ((2, 1), (1, 1), (0, 1), (1, 2))


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each piece, longest first, to the fullest bin that has room for it."""
    bins: list[Bin] = []
    # Bit n of ``free_space_mask`` is set if some bin has exactly n tokens of free space.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << free_space - length
    return bins


def improve_packing(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Apply swaps until no bin can gain tokens from an emptier one, then return the non-empty bins."""
    bins = [list(bin_) for bin_ in bins]
    while _run_swap_pass(
        sorted(
            (bin_ for bin_ in bins if 0 < sum(bin_) < capacity), key=sum, reverse=True
        ),
        capacity,
    ):
        pass
    return [bin_ for bin_ in bins if bin_]


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by swapping with the remaining bins. Return whether any swap was made."""
    swap_index, changed = _SwapIndex(bins), False
    heap = [(-sum(bin_), bin_id) for bin_id, bin_ in enumerate(bins)]
    while heap:
        neg_load, bin_id = heapq.heappop(heap)
        target = bins[bin_id]
        if -neg_load != sum(target):
            continue
        swap_index.withdraw(bin_id)
        while swap := swap_index.best_for(target, capacity - sum(target)):
            donor_id, outgoing, incoming = swap
            swap_index.withdraw(donor_id)
            _move_pieces(outgoing, target, bins[donor_id])
            _move_pieces(incoming, bins[donor_id], target)
            if bins[donor_id]:
                swap_index.add(donor_id)
                heapq.heappush(heap, (-sum(bins[donor_id]), donor_id))
            changed = True
    return changed


def _move_pieces(pieces: Pieces, source: Bin, target: Bin) -> None:
    for length in pieces:
        source.remove(length)
        target.append(length)


def _combinations_by_total(pieces: Bin, count: int) -> dict[int, Pieces]:
    """Map each possible total length to one combination of ``count`` pieces.

    This is cheap even for a bin with many pieces, because a bin has few distinct lengths.
    """
    lengths = sorted(pieces)
    candidates = [
        length
        for i, length in enumerate(lengths)
        if i < count or length != lengths[i - count]
    ]
    return {
        sum(combination): combination for combination in combinations(candidates, count)
    }


class _SwapIndex:
    """Index of swap candidates by piece count and total length, which avoids comparing all pairs of bins."""

    def __init__(self, bins: list[Bin]):
        self._bins = bins
        self._givers: dict[tuple[int, int], dict[int, Pieces]] = defaultdict(dict)
        self._totals = {1: 0, 2: 0}
        for bin_id in range(len(bins)):
            self.add(bin_id)

    def add(self, bin_id: int) -> None:
        for count in self._totals:
            for total, pieces in _combinations_by_total(
                self._bins[bin_id], count
            ).items():
                self._givers[count, total][bin_id] = pieces
                self._totals[count] |= 1 << total

    def withdraw(self, bin_id: int) -> None:
        for count in self._totals:
            for total in _combinations_by_total(self._bins[bin_id], count):
                donors = self._givers[count, total]
                del donors[bin_id]
                if not donors:
                    self._totals[count] ^= 1 << total

    def best_for(
        self, target: Bin, free_space: int
    ) -> tuple[int, Pieces, Pieces] | None:
        """Return the swap that best fills ``target`` as (donor bin id, outgoing pieces, incoming pieces), or None."""
        best, best_gain = None, 0
        for num_outgoing, num_incoming in _SWAP_SIZES:
            if best_gain == free_space:
                break
            for total, outgoing in _combinations_by_total(target, num_outgoing).items():
                gain = (
                    self._totals[num_incoming] >> total + 1 & (1 << free_space) - 1
                ).bit_length()
                if gain > best_gain:
                    best = (outgoing, self._givers[num_incoming, total + gain])
                    best_gain = gain
        if best is None:
            return None
        # The most recently indexed donor is either the emptiest bin or one that is already being emptied.
        donor_id, incoming = next(reversed(best[1].items()))
        return donor_id, best[0], incoming
