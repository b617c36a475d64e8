"""Builds one shard's suffix array and longest common prefix (LCP) array by induced sorting in external memory.

A suffix is *S-type* (``small``) if it sorts before the next one, and *L-type* (``large``) otherwise. An S-type
suffix that follows an L-type one is a leftmost S-type, or *LMS*, suffix (``valleys``). Once the LMS suffixes are
sorted, an ascending scan of a priority queue induces the order of the L-type suffixes, and a descending scan that
of the S-type ones. The LMS suffixes are sorted by recursing on a text of at most half the length (Nong, Zhang and
Chan 2009; in external memory, Bingmann, Fischer and Osipov 2013). LCP values are propagated through both scans,
and from each recursion level to its parent.

The queues and all other arrays that grow with the shard live in a :class:`Workspace`, so a shard may exceed memory.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from thermotel.llm.dedup.workspace import Workspace

# Texts are padded with this many zeros, so that suffixes can be compared this many symbols at a time.
PADDING = 16

_REPEATS_PER_BATCH = 128


def build_suffix_array(
    padded: np.ndarray, alphabet_size: int, max_lcp: int, space: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the previous one, capped at ``max_lcp``.

    The text must have at least two symbols, all below ``alphabet_size``, and end with a unique 0 sentinel
    followed by the padding.
    """
    level = _Level(padded, alphabet_size, max_lcp, space)
    return level.induce(*level.sorted_valleys())


class _SuffixQueue:
    """A monotone priority queue of (suffix, LCP) tuples, ordered by first symbol and then by insertion order.

    Each symbol's bucket size is known in advance, so tuples are written directly to their final slots: first the
    bucket's induced suffixes, then its seeds. Once the queue is drained, its arrays hold the sorted order.
    """

    def __init__(
        self,
        level: "_Level",
        induced: np.ndarray,
        seeds: np.ndarray,
        descending: bool,
        lcp_dtype,
    ):
        self.level = level
        self.descending = descending
        space = level.space
        self.induced, self.seeds = induced, seeds
        self.induced_heads, self.seed_heads = (
            space.zeros(len(induced), level.position_type) for _ in range(2)
        )
        step, size = -1 if descending else 1, 0
        for block in space.blocks(len(induced)):
            n_induced = induced[::step][block]
            n_seeds = seeds[::step][block]
            ends = size + np.cumsum(n_induced + n_seeds)
            self.induced_heads[::step][block], self.seed_heads[::step][block] = (
                ends - n_seeds - n_induced,
                ends - n_seeds,
            )
            size = int(ends[-1])
        self.positions = space.zeros(size, level.position_type)
        self.filled = space.zeros(size, bool)
        # ``spent`` flags suffixes whose predecessor was pushed early. An LCP above the limit means not yet computed.
        self.spent = space.zeros(size, bool)
        self.common = None if lcp_dtype is None else space.zeros(size, lcp_dtype)

    def push(
        self, positions: np.ndarray, heads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Append suffixes to their buckets. Return their sort order by symbol, and their symbols and slots in that order."""
        symbols = self.level.text[positions]
        indices = np.arange(len(symbols))
        index_bits = len(symbols).bit_length()
        keys = symbols.astype(np.int64) << index_bits | indices
        keys.sort()
        order = keys & (1 << index_bits) - 1
        symbols = keys >> index_bits
        slots = heads[symbols] + (indices - symbols.searchsorted(symbols))
        np.add.at(heads, symbols, heads.dtype.type(1))
        self.positions[slots], self.filled[slots] = positions[order], True
        return order, symbols, slots

    def pops(self) -> Iterator[slice]:
        """Yield runs of slots in order. A run stops before the first unfilled slot, so no tuple is skipped."""
        start = 0
        while start < len(self.filled):
            lookahead = self.filled[start : start + self.level.space.block]
            end = start + (int(lookahead.argmin()) or len(lookahead))
            yield slice(start, end)
            start = end


class _Level:
    """One recursion level: its text, its suffix types and their counts per symbol."""

    def __init__(
        self, padded: np.ndarray, alphabet_size: int, max_lcp: int, space: Workspace
    ):
        self.text = padded[:-PADDING]
        self.windows = sliding_window_view(padded, PADDING)
        self.limit, self.space = max_lcp, space
        self.position_type = np.int32 if len(padded) < 2**31 else np.int64
        self.small = self._small_suffixes()
        self.valleys = space.joined(
            map(self._valleys_among, self._all_positions()), self.position_type
        )
        self.large_counts, self.small_counts, self.valley_counts = (
            space.zeros(alphabet_size, self.position_type) for _ in range(3)
        )
        one = self.position_type(1)
        for symbols, is_s_type in zip(space.parts(self.text), space.parts(self.small)):
            np.add.at(self.large_counts, symbols[~is_s_type], one)
            np.add.at(self.small_counts, symbols[is_s_type], one)
        for lms_positions in space.parts(self.valleys):
            np.add.at(self.valley_counts, self.text[lms_positions], one)

    def sorted_valleys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted LMS suffixes and their LCP values."""
        order, reduced_lcp = self._reduced_order()
        lcp = self.space.zeros(len(order), np.min_scalar_type(self.limit + 1))
        for block in self.space.blocks(len(order) - 1):
            # Adjacent suffixes share ``reduced_lcp`` whole LMS substrings, so only the next one has to be compared.
            prev, curr = order[:-1][block], order[1:][block]
            known = np.minimum(
                self.valleys[prev + reduced_lcp[1:][block]] - self.valleys[prev],
                self.limit,
            )
            extra = self.common_prefixes(
                self.valleys[prev] + known,
                self.valleys[curr] + known,
                self.limit - known,
            )
            lcp[1:][block] = known + extra
        return (
            self.space.joined(
                (self.valleys[part] for part in self.space.parts(order)),
                self.position_type,
            ),
            lcp,
        )

    def _reduced_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Sort the LMS substrings by inducing from the unsorted LMS suffixes, then recurse to break any ties."""
        space, lms_count = self.space, len(self.valleys)
        lms_by_substring = map(
            self._valleys_among, space.parts(self.induce(self.valleys)[0])
        )
        ranks, alphabet_size = self._named(
            space.joined(lms_by_substring, self.position_type)
        )
        if alphabet_size < lms_count:
            return build_suffix_array(
                ranks, alphabet_size, (self.limit + 1) // 2, space
            )
        order = space.zeros(lms_count, self.position_type)
        for block in space.blocks(lms_count):
            order[ranks[block]] = np.arange(block.start, block.stop)
        return order, space.zeros(lms_count, np.uint8)

    def induce(
        self, lms_positions: np.ndarray, lcp: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Induce the order of all suffixes from that of the LMS suffixes, with LCP values if ``lcp`` is given."""
        space = self.space
        lcp_dtype = None if lcp is None else lcp.dtype
        # The 0 sentinel is never induced, so it seeds both scans.
        self.large_counts[0] = 0
        l_queue = _SuffixQueue(
            self, self.large_counts, self.valley_counts, False, lcp_dtype
        )
        for block in space.blocks(len(lms_positions)):
            order, _, slots = l_queue.push(lms_positions[block], l_queue.seed_heads)
            if lcp is not None:
                l_queue.common[slots] = lcp[block][order]
        self._scan(l_queue)

        self.large_counts[0] = 1
        s_queue = _SuffixQueue(
            self, self.small_counts, self.large_counts, True, lcp_dtype
        )
        for block in reversed(space.blocks(len(l_queue.positions))):
            l_slots = (
                block.start
                + np.flatnonzero(~self.small[l_queue.positions[block]])[::-1]
            )
            order, _, slots = s_queue.push(
                l_queue.positions[l_slots], s_queue.seed_heads
            )
            if lcp is not None:
                # In descending order, a suffix follows the one in the next slot, provided that is also L-type.
                next_slots = np.minimum(l_slots + 1, len(l_queue.positions) - 1)
                next_is_l_type = (next_slots > l_slots) & ~self.small[
                    l_queue.positions[next_slots]
                ]
                s_queue.common[slots] = (l_queue.common[next_slots] * next_is_l_type)[
                    order
                ]
        del l_queue
        self._scan(s_queue)
        if lcp is None:
            return s_queue.positions[::-1], None
        return s_queue.positions[::-1], space.joined(
            [[0], *space.parts(s_queue.common[:0:-1])], lcp_dtype
        )

    def common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes by direct comparison, capped at ``limits``."""
        lengths = np.zeros(len(left), np.int64)
        active_pairs, offset = np.arange(len(left)), 0
        while len(active_pairs):
            mismatches = (
                self.windows[left[active_pairs] + offset]
                != self.windows[right[active_pairs] + offset]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[active_pairs] = offset + np.where(
                all_equal, PADDING, first_mismatch
            )
            offset += PADDING
            active_pairs = active_pairs[all_equal & (lengths < limits)[active_pairs]]
        return np.minimum(lengths, limits)

    def _scan(self, queue: _SuffixQueue) -> None:
        """Drain the queue, pushing each suffix's predecessor in the text if it has the type being induced."""
        lcp = queue.common
        last_sources = self.space.zeros(len(queue.induced_heads), np.int64)
        if lcp is not None:
            self._mark_seams(queue)
        for run in queue.pops():
            prev = queue.positions[run] - np.int64(1)
            inducing = (
                (self.small[prev] == queue.descending) & (prev >= 0) & ~queue.spent[run]
            ).nonzero()[0]
            order, symbols, slots = queue.push(prev[inducing], queue.induced_heads)
            if lcp is not None:
                if len(unknown := (lcp[run] > self.limit).nonzero()[0]):
                    unknown += run.start
                    lcp[unknown] = self.common_prefixes(
                        *queue.positions[[unknown - 1, unknown]], self.limit
                    )
                lcp[slots] = self._carried_prefixes(
                    queue, run.start + inducing[order], symbols, last_sources
                )
            if len(slots) and self._in_long_run(queue.positions[run.stop]):
                next_slots = slots[symbols == self.text[queue.positions[run.stop]]]
                if len(next_slots) and next_slots[0] == run.stop:
                    self._push_repeats(queue, next_slots, last_sources)

    def _in_long_run(self, position: int) -> bool:
        return (
            position > 1
            and self.text[position - 2]
            == self.text[position - 1]
            == self.text[position]
        )

    def _push_repeats(
        self, queue: _SuffixQueue, slots: np.ndarray, last_sources: np.ndarray
    ) -> None:
        """Bulk-push the repeats of one symbol that precede the next queued suffixes, which all start with it.

        Otherwise each repeat would wait for its successor to be popped, so a run of length n would take n steps.
        """
        positions = queue.positions[slots]
        symbol = self.text[positions[0]]
        depth = min(self.space.block // len(slots) + 1, _REPEATS_PER_BATCH)
        preceding = positions - np.arange(depth + 1)[:, None]
        in_run = np.logical_and.accumulate(
            (preceding >= 0) & (self.text.take(preceding, mode="clip") == symbol)
        )
        sources = (slots[0] - 1 + in_run.cumsum().reshape(in_run.shape))[:-1][
            in_run[1:]
        ]
        _, _, new_slots = queue.push(preceding[1:][in_run[1:]], queue.induced_heads)
        queue.spent[sources], last_sources[symbol] = True, sources[-1] + 1
        if queue.common is not None:
            queue.common[new_slots] = self.limit + 1

    def _mark_seams(self, queue: _SuffixQueue) -> None:
        """Initialise the LCP at each boundary between a bucket's induced suffixes and seeds, where none is propagated.

        The two suffixes differ in type, so they share only a run of the bucket's symbol. If the seed repeats that
        symbol, the LCP is marked unknown and computed once the neighbouring suffix is known.
        """
        for block in self.space.blocks(len(queue.induced)):
            has_both = (queue.induced[block] > 0) & (queue.seeds[block] > 0)
            boundaries = (queue.induced_heads[block] + queue.induced[block])[has_both]
            seeds = queue.positions[boundaries]
            queue.common[boundaries] = np.where(
                self.text[seeds] == self.text[seeds + 1], self.limit + 1, 1
            )

    def _carried_prefixes(
        self,
        queue: _SuffixQueue,
        sources: np.ndarray,
        symbols: np.ndarray,
        last_sources: np.ndarray,
    ) -> np.ndarray:
        """Compute each induced suffix's LCP with its bucket neighbour: 1 plus the minimum LCP between their sources.

        For each symbol, ``last_sources`` holds the slot after the one that last pushed to its bucket, or 0.
        """
        starts = last_sources[symbols]
        same_bucket = (symbols[1:] == symbols[:-1]).nonzero()[0]
        starts[same_bucket + 1] = sources[same_bucket] + 1
        np.maximum.at(last_sources, symbols, sources + 1)
        lcp = (starts > 0).astype(queue.common.dtype)
        # Sources that start with different symbols have an LCP of 0, however far apart they are.
        matching = (
            self.text[queue.positions[starts - 1]]
            == self.text[queue.positions[sources]]
        )
        if len(matching := (matching & (starts > 0)).nonzero()[0]):
            bounds = np.empty(2 * len(matching), np.int64)
            bounds[::2], bounds[1::2] = starts[matching], sources[matching]
            range_min = np.minimum.reduceat(queue.common[: sources.max() + 1], bounds)[
                ::2
            ]
            lcp[matching] = np.minimum(
                np.minimum(range_min, queue.common[sources[matching]]) + 1, self.limit
            )
        return lcp

    def _named(self, sorted_lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Replace each LMS substring with its dense rank. Return the padded reduced text and its alphabet size."""
        space, last = self.space, len(self.valleys) - 1
        # LMS positions are at least two apart, so position // 2 is a unique key.
        lms_lookup = space.zeros(len(self.text) // 2 + 1, self.position_type)
        for block in space.blocks(last + 1):
            lms_lookup[self.valleys[block] // 2] = np.arange(block.start, block.stop)
        ranks = space.zeros(last + 1 + PADDING, self.position_type)
        max_rank = 0
        for block in space.blocks(last):
            starts = sorted_lms[block.start : block.stop + 1]
            lms_indices = lms_lookup[starts // 2]
            lengths = self.valleys[np.minimum(lms_indices + 1, last)] - starts + 1
            is_equal = lengths[1:] == lengths[:-1]
            ties = np.flatnonzero(is_equal)
            is_equal[ties] = (
                self.common_prefixes(starts[ties], starts[ties + 1], lengths[ties])
                == lengths[ties]
            )
            ranks[lms_indices[1:]] = block_ranks = max_rank + np.cumsum(~is_equal)
            max_rank = int(block_ranks[-1])
        return ranks, max_rank + 1

    def _small_suffixes(self) -> np.ndarray:
        """Return a mask of the S-type suffixes. The 0 sentinel is marked L-type, although it counts as LMS."""
        is_s_type = self.space.zeros(len(self.text), bool)
        for block in reversed(self.space.blocks(len(self.text) - 1)):
            symbols = self.text[block]
            next_symbols = self.text[1:][block]
            is_ascending = np.append(symbols < next_symbols, is_s_type[block.stop])
            next_change = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            is_s_type[block] = is_ascending[
                np.minimum.accumulate(next_change[::-1])[::-1]
            ]
        return is_s_type

    def _all_positions(self) -> Iterator[np.ndarray]:
        return (
            np.arange(block.start, block.stop)
            for block in self.space.blocks(len(self.text))
        )

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        is_lms = self.small[positions] & ~self.small[positions - 1] & (positions > 0)
        return positions[is_lms | (positions == len(self.text) - 1)]
