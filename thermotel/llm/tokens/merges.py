"""Byte-pair merging with a segment tree over the byte positions of each pre-token.

A leaf holds ``rank * size + position`` for the pair that starts at its position, and an inner node holds the minimum
of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three leaves: those of
the pair's left and right tokens, and that of the preceding token. Each update propagates to the root, so
a pre-token of n bytes takes O(n log n) time and, if it is long, about 40 n bytes of memory.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

from thermotel.llm.texts import Texts, lengths_to_offsets, concat_ranges

NO_RANK = 1 << 30

# Below this number of same-size trees, vectorized operations are slower than plain Python.
_MIN_VECTORIZED_SIZE = 16
_LEAVES_PER_BATCH = 1 << 15
_SLOT_BITS = 19


def _hash_to_slot(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)


@dataclass(frozen=True)
class Merges:
    """BPE merge table: sorted ``pair_keys`` of token id pairs, their ``ranks``, and the merged id for each rank.

    ``slots`` is a hash index that avoids a binary search for most keys. It maps a key's hash to its only candidate
    index in ``pair_keys``, or to -1 on a hash collision.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls,
        byte_ids: list[int],
        ranks: dict[tuple[int, int], int],
        merged_ids: list[int],
    ) -> "Merges":
        pairs = sorted(
            (left << 32 | right, rank) for (left, right), rank in ranks.items()
        )
        keys, ordered_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, NO_RANK)], np.int64
        ).T.copy()
        slots = np.zeros(1 << _SLOT_BITS, np.int32)
        slots[_hash_to_slot(keys)] = np.arange(len(keys))
        slots[np.bincount(_hash_to_slot(keys), minlength=len(slots)) > 1] = -1
        return cls(
            np.array(byte_ids, np.int64),
            keys,
            ordered_ranks,
            np.array(merged_ids, np.int64),
            slots,
        )

    def apply(self, pretokens: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all pre-tokens and each pre-token's offset into them."""
        ids = self.byte_ids[pretokens.data]
        lengths = pretokens.lengths
        heights = np.frexp(np.maximum(lengths - 1, 0))[1]
        for height in np.unique(heights[heights > 0]).tolist():
            indices = np.flatnonzero(heights == height)
            size = 1 << height
            batch_size = max(_LEAVES_PER_BATCH // size, _MIN_VECTORIZED_SIZE)
            for batch in np.array_split(indices, -(-len(indices) // batch_size)):
                if len(batch) >= _MIN_VECTORIZED_SIZE and size <= _LEAVES_PER_BATCH:
                    self._merge_in_lockstep(
                        ids, pretokens.offsets[batch], lengths[batch], size
                    )
                else:
                    for start, end in zip(
                        pretokens.offsets[batch], pretokens.offsets[batch + 1]
                    ):
                        self._merge_alone(ids[start:end])
        has_token = ids >= 0
        return (
            ids[has_token].astype(np.int32),
            lengths_to_offsets(has_token)[pretokens.offsets],
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. The sentinel id -1 (no token) gives a negative key and thus ``NO_RANK``."""
        keys = left << 32 | right
        indices = self.slots.take(_hash_to_slot(keys)).astype(np.intp)
        collisions = np.flatnonzero(indices < 0)
        indices.put(collisions, self.pair_keys.searchsorted(keys.take(collisions)))
        return np.where(
            self.pair_keys.take(indices) == keys, self.ranks.take(indices), NO_RANK
        )

    def _trees(self, ids: np.ndarray, size: int) -> np.ndarray:
        """Build one segment tree per row of ``size + 1`` ids. Node 1 is the root, and the leaves start at ``size``."""
        trees = np.empty((len(ids), 2 * size), np.int64)
        trees[:, size:] = self._rank(ids[:, :-1], ids[:, 1:]) * size + np.arange(size)
        while size := size // 2:
            trees[:, size : 2 * size] = np.minimum(
                trees[:, 2 * size : 4 * size : 2], trees[:, 2 * size + 1 : 4 * size : 2]
            )
        return trees

    def _merge_in_lockstep(
        self, all_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
    ) -> None:
        """Merge a batch of pre-tokens in place, one pair per pre-token per step. Removed tokens get the id -1."""
        rows = np.arange(len(starts))
        height = size.bit_length() - 1
        # Each row ends with an empty sentinel cell, which also serves as the left neighbour of the next row.
        source_idx = concat_ranges(starts, lengths)
        padded_idx = concat_ranges(rows * (size + 1), lengths)
        ids = np.full(len(rows) * (size + 1), -1)
        ids[padded_idx] = all_ids[source_idx]
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos = np.arange(-1, len(ids) - 1)
        tree = self._trees(ids.reshape(len(rows), -1), size).ravel()

        while len(rows := rows[tree[rows * 2 * size + 1] < NO_RANK * size]):
            best = tree[rows * 2 * size + 1]
            row_starts = rows * (size + 1)
            left = row_starts + (best & (size - 1))
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            ids[left], ids[right] = self.merged_ids[best >> height], -1
            next_pos[left], prev_pos[after] = after, left

            before = np.where(before < row_starts, right, before)
            ranks = [
                self._rank(ids[before], ids[left]),
                self._rank(ids[left], ids[after]),
                np.full(len(rows), NO_RANK),
            ]
            positions = np.stack([before, left, right]) - row_starts
            tree_starts = rows * 2 * size
            nodes = positions + size
            tree[tree_starts + nodes] = np.stack(ranks) * size + positions
            for _ in range(height):
                nodes >>= 1
                children = tree_starts + 2 * nodes
                tree[tree_starts + nodes] = np.minimum(
                    tree[children], tree[children + 1]
                )
        all_ids[source_idx] = ids[padded_idx]

    def _tight_tree(self, ids: np.ndarray) -> np.ndarray:
        """Build a segment tree with one leaf per id. ``min`` is commutative, so no power-of-two padding is needed."""
        size = end = len(ids)
        tree = np.empty(2 * size, np.int64)
        for start in range(0, size, _LEAVES_PER_BATCH):
            batch_ids = np.append(ids[start : start + _LEAVES_PER_BATCH + 1], -1)[
                : _LEAVES_PER_BATCH + 1
            ]
            positions = np.arange(start, start + len(batch_ids) - 1)
            tree[size + positions] = (
                self._rank(batch_ids[:-1], batch_ids[1:]) * size + positions
            )
        while end > 1:
            start = (end + 1) // 2
            np.minimum(
                tree[2 * start : 2 * end : 2],
                tree[2 * start + 1 : 2 * end : 2],
                out=tree[start:end],
            )
            end = start
        return tree

    def _merge_alone(self, byte_ids: np.ndarray) -> None:
        """Merge one pre-token of any length in place. Memory views yield Python ints without storing them in lists."""
        size = len(byte_ids)
        ids = memoryview(byte_ids)
        tree = memoryview(self._tight_tree(byte_ids))
        next_pos, prev_pos = (
            memoryview(np.arange(start, start + size + 1, dtype=np.int32))
            for start in (1, -1)
        )
        pair_keys, ranks, merged_ids = map(
            memoryview, (self.pair_keys, self.ranks, self.merged_ids)
        )

        def update_leaf(position: int, key: int) -> None:
            index = bisect_left(pair_keys, key)
            node = size + position
            min_value = (
                ranks[index] if pair_keys[index] == key else NO_RANK
            ) * size + position
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        while tree[1] < NO_RANK * size:
            rank, left = divmod(tree[1], size)
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            ids[left], ids[right] = merged_ids[rank], -1
            next_pos[left], prev_pos[after] = after, left
            update_leaf(right, -1)
            update_leaf(left, ids[left] << 32 | ids[after] if after < size else -1)
            if before >= 0:
                update_leaf(before, ids[before] << 32 | ids[left])
