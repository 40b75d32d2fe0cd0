"""A compressed integer sequence that supports access, rank and select queries without decompression.

This is the Huffman-shaped wavelet matrix (Claude, Navarro and Ordóñez, 2015). Plane 0 holds the first bit of every
symbol's code. The symbols are then stably partitioned by that bit, zeros first, and plane 1 holds their second bits,
and so on. Codes are assigned so that completed codes always sort last and can be truncated. The planes therefore hold
as many bits in total as a Huffman encoding of the sequence, and a query costs one rank or select per code bit.

Symbols that share a code prefix form a *node*. If a plane has ``m`` nodes, the children of node ``i`` are node ``i``
for bit 0 and node ``m + i`` for bit 1.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property
from typing import Self

import numpy as np

from cratekeep.llm import batches

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_QUERY_BATCH_SIZE = 1 << 16


class BitPlane:
    """A vector of ``size`` bits with rank and select. A cumulative popcount per 512-bit block adds 1/16 overhead."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size
        self._words = np.frombuffer(packed, "<u8")

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        """Pack bits in little-endian order, padded to whole blocks so that the one-past-the-end position is valid."""
        num_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0"),
            len(bits),
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return batches.lengths_to_offsets(
            np.bitwise_count(self._words).reshape(-1, _BLOCK_WORDS).sum(1)
        ).astype(np.uint32)

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def unpacked(self) -> np.ndarray:
        return np.unpackbits(
            self._words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, ends: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in ``ends``."""
        block_idx, word_idx = np.divmod(ends >> 6, _BLOCK_WORDS)
        popcounts = np.bitwise_count(self._words.reshape(-1, _BLOCK_WORDS)[block_idx])
        full_word_ones = popcounts.sum(
            1, np.int64, where=np.arange(_BLOCK_WORDS) < word_idx[:, None]
        )
        last_word_ones = np.bitwise_count(
            self._words[ends >> 6] & (np.uint64(1) << (ends & 63).astype(np.uint64)) - 1
        )
        return full_word_ones + self._ones_before[block_idx] + last_word_ones

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._words.reshape(-1, _BLOCK_WORDS)[block_idx]
        words = words if bit else ~words
        remaining = ranks - block_ranks[block_idx]
        popcounts = np.bitwise_count(words)
        skip_mask = popcounts.cumsum(1, np.int64) <= remaining[:, None]
        remaining = remaining - popcounts.sum(1, np.int64, where=skip_mask)
        word_idx = skip_mask.sum(1)
        word = words[np.arange(len(ranks)), word_idx]
        position = block_idx * _BLOCK_BITS + word_idx * 64
        for width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(word & np.uint64((1 << width) - 1))
            in_upper_half = lower_count <= remaining
            word = np.where(in_upper_half, word >> width, word)
            remaining = remaining - lower_count * in_upper_half
            position = position + width * in_upper_half
        return position

    def down(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next plane, for codes that have the given ``bits`` in this plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of fewer than 2^32 small non-negative integers.

    ``symbols`` is the alphabet in code order, and ``ending[level]`` is the number of codes that end in that plane.
    """

    def __init__(
        self, planes: Sequence[BitPlane], symbols: np.ndarray, ending: np.ndarray
    ):
        self.planes = planes
        self.symbols = symbols
        self.ending = ending
        self._first_ending = batches.lengths_to_offsets(ending)
        self._nodes = [1]
        for num_leaves in ending.tolist():
            self._nodes.append(2 * self._nodes[-1] - num_leaves)

    @classmethod
    def of(cls, sequence: np.ndarray) -> Self:
        counts = np.bincount(sequence, minlength=2)
        # A Huffman code needs at least two symbols, even if only one occurs.
        alphabet = np.argsort(-counts, kind="stable")[
            : max(2, np.count_nonzero(counts))
        ]
        code_lengths = np.sort(_huffman_code_lengths(counts[alphabet]))
        matrix = cls([], alphabet.astype(np.int32), np.bincount(code_lengths)[1:])
        code_table = np.zeros(
            len(counts), np.min_scalar_type((1 << int(code_lengths[-1])) - 1)
        )
        code_table[alphabet] = matrix._codes
        codes, planes = code_table[sequence], []
        for level in range(code_lengths[-1]):
            codes = codes[: counts[alphabet[matrix._first_ending[level] :]].sum()]
            bits = codes & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(planes, matrix.symbols, matrix.ending)

    def __len__(self) -> int:
        return self.planes[0].size

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError("a position lies outside the sequence")
        result = np.empty(len(positions), np.int32)
        for start in range(0, len(positions), _QUERY_BATCH_SIZE):
            pos = positions[start : start + _QUERY_BATCH_SIZE]
            query_idx = start + np.arange(len(pos))
            node = np.zeros(len(pos), np.int64)
            for level, plane in enumerate(self.planes):
                bits = plane.bits_at(pos)
                pos = plane.down(bits, pos)
                node = node + bits * self._nodes[level]
                is_leaf = node >= self._nodes[level + 1]
                result[query_idx[is_leaf]] = self.symbols[
                    self._first_ending[level] + node[is_leaf] - self._nodes[level + 1]
                ]
                query_idx = query_idx[~is_leaf]
                pos = pos[~is_leaf]
                node = node[~is_leaf]
        return result

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbol`` before each position in ``ends``."""
        pos = np.insert(np.clip(ends, 0, len(self)), 0, 0)
        for plane, bit in (path := self._path(symbol)):
            pos = plane.down(bit, pos)
        return pos[1:] - pos[0] if path else np.zeros(len(ends), np.int64)

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return the sorted positions of ``symbol``, descending to its leaf with rank and ascending with select."""
        path = self._path(symbol)
        bounds = np.array([0, len(self)])
        for plane, bit in path:
            bounds = plane.down(bit, bounds)
        positions = np.arange(*bounds) if path else np.empty(0, np.int64)
        for start in range(0, len(positions), _QUERY_BATCH_SIZE):
            pos = positions[start : start + _QUERY_BATCH_SIZE]
            for plane, bit in reversed(path):
                pos[:] = plane.select(bit, pos - bit * plane.zeros)
        return positions

    def counts(self) -> np.ndarray:
        """Return the frequency of each of ``symbols`` by propagating node boundaries through the planes."""
        boundaries, counts = np.array([0, len(self)]), []
        for plane, num_internal in zip(self.planes, self._nodes[1:]):
            boundaries = np.concatenate(
                [plane.down(False, boundaries), plane.down(True, boundaries[1:])]
            )
            counts.append(np.diff(boundaries[num_internal:]))
            boundaries = boundaries[: num_internal + 1]
        return np.concatenate(counts)

    def decode(self) -> np.ndarray:
        """Decode the whole sequence by inverting each plane's permutation. Much faster than accessing each position."""
        counts, decoded = self.counts(), self.symbols[:0]
        for level in reversed(range(len(self.planes))):
            plane = self.planes[level]
            leaves = slice(*self._first_ending[level : level + 2])
            decoded = np.concatenate(
                [decoded, np.repeat(self.symbols[leaves], counts[leaves])]
            )
            bits = plane.unpacked()
            reordered = np.empty_like(decoded)
            reordered[np.flatnonzero(~bits)] = decoded[: plane.zeros]
            reordered[np.flatnonzero(bits)] = decoded[plane.zeros :]
            decoded = reordered
        return decoded

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code of each of ``symbols``, with its first bit in the least significant position."""
        prefixes, codes = np.zeros(1, np.int64), []
        for level, num_internal in enumerate(self._nodes[1:]):
            children = np.concatenate([prefixes, prefixes | 1 << level])
            prefixes = children[:num_internal]
            codes.append(children[num_internal:])
        return np.concatenate(codes)

    def _path(self, symbol: int) -> list[tuple[BitPlane, bool]]:
        """Return the (plane, bit) pairs of a symbol's code, or an empty list if it is not in the alphabet."""
        indices = np.flatnonzero(self.symbols == symbol)
        if not len(indices):
            return []
        length = np.searchsorted(self._first_ending, indices[0], "right")
        return [
            (plane, bool(self._codes[indices[0]] >> level & 1))
            for level, plane in enumerate(self.planes[:length])
        ]


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the Huffman code length of each symbol, given the symbol frequencies."""
    heap = sorted(zip(counts.tolist(), range(len(counts))))
    parents = [0] * (2 * len(counts) - 1)
    for node in range(len(counts), len(parents)):
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = node
        heapq.heappush(heap, (left_weight + right_weight, node))
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.array(depths[: len(counts)])
