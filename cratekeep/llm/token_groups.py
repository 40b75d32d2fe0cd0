"""Small groups of similar token sets, stored as the union of their tokens plus a member-by-token bit matrix."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import compress
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from cratekeep.llm import batches

# Per-group limits on members, total tokens and tokens missing from the first member, so that a group always fits in
# a task. A single set above the limit forms its own group.
MAX_MEMBERS = 256
MAX_TOKENS = 1 << 21
MAX_ADDED_TOKENS = 1 << 15

GROUP_TYPE = "struct<set_ids array<long>, copies array<long>, roots array<long>, tokens array<long>, bits binary>"

# Below this fraction of members close to the core, splitting off outliers would add more candidate pairs than it saves.
_MAJORITY_FRACTION = 2 / 3

# Matrix products over this many columns are exact in float32 and use little memory.
_COLUMN_BATCH_SIZE = 8192


class GroupMember(NamedTuple):
    """A distinct token set, the number of documents that share it, and the ``family`` key it is grouped by."""

    family: int
    set_id: int
    copies: int
    tokens: np.ndarray


@dataclass
class TokenGroup:
    """Token sets where member ``i`` contains ``tokens[j]`` if ``holds[i, j]``. Linked members share the same root."""

    set_ids: np.ndarray
    copies: np.ndarray
    roots: np.ndarray
    tokens: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(cls, members: list[GroupMember]) -> Self:
        union = batches.distinct(np.concatenate([member.tokens for member in members]))
        membership = np.zeros((len(members), len(union)), bool)
        for row, member in zip(membership, members):
            row[np.searchsorted(union, member.tokens)] = True
        set_ids = np.array([member.set_id for member in members])
        return cls(
            set_ids,
            np.array([member.copies for member in members]),
            set_ids,
            union,
            membership,
        )

    @classmethod
    def from_cell(cls, cell: pa.StructScalar) -> Self:
        set_ids, copies, roots, tokens = (
            cell[field].values.to_numpy() for field in range(4)
        )
        bits = np.frombuffer(cell["bits"].as_buffer(), np.uint8).reshape(
            len(set_ids), -1
        )
        return cls(
            set_ids,
            copies,
            roots,
            tokens,
            np.unpackbits(bits, axis=1, count=len(tokens)).view(bool),
        )

    def to_cell(self) -> tuple:
        return (
            self.set_ids,
            self.copies,
            self.roots,
            self.tokens,
            np.packbits(self.holds, axis=1).tobytes(),
        )

    def probes(
        self, frequencies: np.ndarray, threshold: Fraction
    ) -> Iterator[np.ndarray]:
        """Yield each member's prefix-filter probes as columns of (token, frequency, root, size, max partner size).

        Probes are a member's rarest tokens, one more than a linked set could be missing. All groups use the same
        token order, so the first token two linked sets share is a probe of both. Their overlap is limited to the
        tokens from that position on, which bounds the partner's size. Tokens that occur in no other group cannot
        produce candidates and are skipped.
        """
        order = np.argsort(frequencies, kind="stable")
        for row, root in zip(self.holds, self.roots):
            token_idx = order[row[order]]
            size = len(token_idx)
            positions = np.flatnonzero(
                frequencies[token_idx[: size - ceil(threshold * size) + 1]] > 1
            )
            max_sizes = (size - positions) * (
                threshold.numerator + threshold.denominator
            ) // threshold.numerator - size
            if len(probe_idx := token_idx[positions]):
                yield np.stack(
                    np.broadcast_arrays(
                        self.tokens[probe_idx],
                        frequencies[probe_idx],
                        root,
                        size,
                        max_sizes,
                    )
                )

    def core(self) -> np.ndarray:
        """Return the tokens found in a majority of members. For near-duplicates, these are the original's tokens."""
        return self.tokens[2 * self.holds.sum(0) > len(self.holds)]

    def surrounds(self, core: np.ndarray, threshold: Fraction) -> bool:
        """Return whether every member is ``close_to`` the core."""
        return bool(self.close_to(core, threshold).all())

    def close_to(self, core: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return a mask of the members close enough to ``core`` to be linked with any other set passing this check.

        Two sets share at least the core tokens that neither is missing, so they meet the threshold as long as each
        accounts for at most half of the allowed difference.
        """
        core_overlap = self.holds[
            :, np.isin(self.tokens, core, assume_unique=True)
        ].sum(1)
        scaled_min_overlap = (2 * core_overlap - len(core)) * (
            threshold.numerator + threshold.denominator
        )
        return scaled_min_overlap >= 2 * threshold.numerator * self.holds.sum(1)

    def links_to(self, other: Self, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the member pairs of this group and ``other`` that meet the Jaccard threshold.

        A query's overlap with the token union of ``other`` is an upper bound on its overlap with any one member, so
        pairwise overlaps are computed only for the queries whose bound reaches the threshold.
        """
        _, self_idx, other_idx = np.intersect1d(
            self.tokens, other.tokens, assume_unique=True, return_indices=True
        )
        sizes = self.holds.sum(1)
        linked = np.zeros((len(self.holds), len(other.holds)), bool)
        upper_bounds = self.holds[:, self_idx].sum(1)
        queries = np.flatnonzero(
            upper_bounds * threshold.denominator >= sizes * threshold.numerator
        )
        if not len(queries):
            return linked
        overlaps = np.zeros((len(queries), len(other.holds)), np.int64)
        query_rows = self.holds[queries]
        for start in range(0, len(self_idx), _COLUMN_BATCH_SIZE):
            chunk = slice(start, start + _COLUMN_BATCH_SIZE)
            overlaps += np.matmul(
                query_rows[:, self_idx[chunk]],
                other.holds[:, other_idx[chunk]].T,
                dtype=np.float32,
            ).astype(np.int64)
        union_sizes = sizes[queries, None] + other.holds.sum(1) - overlaps
        linked[queries] = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        return linked


def partition(
    members: Iterable[GroupMember], threshold: Fraction
) -> Iterator[TokenGroup]:
    """Partition a stream sorted by family into groups of similar members.

    A single outlier forces its group to be compared with every other group in the family. So when most members of a
    full group are close to its core, the outliers are buffered and grouped with those of subsequent groups.
    """
    outliers = []
    for group_members in _group_similar_members(members):
        group = TokenGroup.of(group_members)
        if len(group_members) == MAX_MEMBERS:
            is_close = group.close_to(group.core(), threshold)
            if _MAJORITY_FRACTION <= is_close.mean() < 1:
                outliers += compress(group_members, ~is_close)
                group = TokenGroup.of(list(compress(group_members, is_close)))
        yield group
        if len(outliers) >= MAX_MEMBERS:
            yield from map(
                TokenGroup.of, _group_similar_members(outliers[:MAX_MEMBERS])
            )
            del outliers[:MAX_MEMBERS]
    yield from map(TokenGroup.of, _group_similar_members(outliers))


def _group_similar_members(
    members: Iterable[GroupMember],
) -> Iterator[list[GroupMember]]:
    """Yield size-limited runs of one family where each member overlaps the first by at least 1/3 of the larger set."""
    group, total_tokens, added_tokens = [], 0, 0
    for member in members:
        size = len(member.tokens)
        overlap = _count_shared_tokens(member, group[0]) if group else size
        total_tokens = total_tokens + size
        added_tokens = added_tokens + size - overlap
        is_full = (
            len(group) == MAX_MEMBERS
            or total_tokens > MAX_TOKENS
            or added_tokens > MAX_ADDED_TOKENS
        )
        if group and (is_full or 3 * overlap < max(size, len(group[0].tokens))):
            yield group
            group, total_tokens, added_tokens = [], size, 0
        group.append(member)
    if group:
        yield group


def propagate_min_labels(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum label in the connected component of each row and column of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        columns = np.minimum(
            columns, np.where(adjacency, rows[:, None], sentinel).min(0)
        )
        updated_rows = np.minimum(rows, np.where(adjacency, columns, sentinel).min(1))
        if (updated_rows == rows).all():
            return rows, columns
        rows = updated_rows


def _count_shared_tokens(member: GroupMember, first_member: GroupMember) -> int:
    if member.family != first_member.family:
        return 0
    return len(np.intersect1d(member.tokens, first_member.tokens, assume_unique=True))
