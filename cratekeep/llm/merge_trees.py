"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair that starts at symbol ``i``, and each internal node stores the
minimum of its children. The root therefore identifies the lowest-ranked pair, with ties going to the leftmost
position. A merge updates three leaves, and each update propagates to the root in logarithmic time.
"""

from collections.abc import Sequence

import numpy as np

from cratekeep.llm import batches

# Longer words are too rare within a batch to benefit from vectorization.
_MAX_VECTORIZED_WIDTH = 256
_SYMBOL_BATCH_SIZE = 1 << 17
_TOMBSTONE = -1


class MergeTable:
    """BPE merge rules ``(left id, right id, merged id)``, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._no_merge = len(merges)
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._no_merge)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each word ``symbols[offsets[i]:offsets[i + 1]]``; return the new symbols and offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for width in batches.distinct(widths[widths <= _MAX_VECTORIZED_WIDTH]).tolist():
            same_width_words = np.flatnonzero(widths == width)
            for word_indices in np.array_split(
                same_width_words,
                -(-len(same_width_words) * width // _SYMBOL_BATCH_SIZE),
            ):
                positions = batches.concat_ranges(
                    offsets[word_indices], lengths[word_indices]
                )
                symbol_mask = np.arange(width + 1) < lengths[word_indices, None]
                rows = np.full(symbol_mask.shape, _TOMBSTONE)
                rows[symbol_mask] = symbols[positions]
                self._merge_rows(rows)
                symbols[positions] = rows[symbol_mask]
        long_words = np.flatnonzero(widths > _MAX_VECTORIZED_WIDTH)
        ranks = (
            dict(zip(self._keys.tolist(), self._ranks.tolist()))
            if len(long_words)
            else {}
        )
        for word_idx in long_words:
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            symbols[span] = self._merge_one(
                symbols[span].tolist(), int(widths[word_idx]), ranks
            )
        keep_mask = symbols != _TOMBSTONE
        return (
            symbols[keep_mask].astype(np.int32),
            batches.lengths_to_offsets(keep_mask)[offsets],
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_merge
        )

    def _merge_rows(self, rows: np.ndarray) -> None:
        """Merge a batch of words in place, with one segment tree per row and one merge per tree per iteration.

        The last column is an empty sentinel linked to both ends of the word, which avoids bounds checks.
        """
        n_rows, width = len(rows), rows.shape[1] - 1
        trees = np.empty((n_rows, 2 * width), np.int64)
        trees[:, width:] = self._rank(rows[:, :-1], rows[:, 1:]) * width + np.arange(
            width
        )
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        flat_trees, symbols = trees.ravel(), rows.ravel()
        next_pos, prev_pos = (
            np.tile(np.roll(np.arange(width + 1), shift), n_rows) for shift in (-1, 1)
        )

        active = np.arange(n_rows)
        while len(
            active := active[
                flat_trees[active * 2 * width + 1] < self._no_merge * width
            ]
        ):
            tree_offset = active * 2 * width
            row_offset = active * (width + 1)
            rank, pos = np.divmod(flat_trees[tree_offset + 1], width)
            left = prev_pos[row_offset + pos]
            removed_pos = next_pos[row_offset + pos]
            right = next_pos[row_offset + removed_pos]
            merged = self._merged[rank]
            symbols[row_offset + pos], symbols[row_offset + removed_pos] = (
                merged,
                _TOMBSTONE,
            )
            next_pos[row_offset + pos], prev_pos[row_offset + right] = right, pos
            left_leaf = np.where(left == width, removed_pos, left)
            flat_trees[tree_offset + width + left_leaf] = (
                self._rank(symbols[row_offset + left], merged) * width + left_leaf
            )
            flat_trees[tree_offset + width + pos] = (
                self._rank(merged, symbols[row_offset + right]) * width + pos
            )
            flat_trees[tree_offset + width + removed_pos] = self._no_merge * width
            nodes = width + np.stack([left_leaf, pos, removed_pos])
            for _ in range(width.bit_length() - 1):
                min_value = np.minimum(
                    flat_trees[tree_offset + nodes],
                    flat_trees[tree_offset + (nodes ^ 1)],
                )
                nodes >>= 1
                flat_trees[tree_offset + nodes] = min_value

    def _merge_one(
        self, word: list[int], width: int, ranks: dict[int, int]
    ) -> list[int]:
        """Merge a single long word with the same algorithm in pure Python, avoiding NumPy's per-call overhead."""
        symbols = [*word, _TOMBSTONE]
        no_merge = self._no_merge
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        tree = [no_merge * width] * (2 * width)

        def update_leaf(pos: int) -> None:
            node = width + pos
            min_value = (
                ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]], no_merge) * width
                + pos
            )
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        for pos in range(len(word)):
            update_leaf(pos)
        while tree[1] < no_merge * width:
            rank, pos = divmod(tree[1], width)
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged[rank]), _TOMBSTONE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed_pos in (
                (removed_pos, pos, prev_pos[pos]) if pos else (removed_pos, pos)
            ):
                update_leaf(changed_pos)
        return symbols[:-1]
