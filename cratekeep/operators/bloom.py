"""Bloom filter joins that update or select some rows of a large table without shuffling the rest.

A tag row may embed megabytes of image data, and a join shuffles every row once the changes are too large to broadcast.
A Bloom filter of the changed keys takes two bytes per key, about 1% of the size of the changes. It is broadcast
instead, and only the rows that pass it reach the join. The filter has no false negatives and the join eliminates the
few false positives, so results are exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cratekeep.functions.sql import columns
from cratekeep.operators.routing import ROUTING_COLUMNS, FolderRouting
from cratekeep.sources.storage import is_broadcast_by_spark

# At this size cap the filter uses fewer bits per key. It is skipped once its false positive rate would reach a third.
MAX_BYTES_SETTING = "spark.cratekeep.bloom.maxBytes"
DEFAULT_MAX_BYTES = 64 << 20
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 4

_WORD_INDEXES = range(8)
_BLOCK_BITS = 64 * len(_WORD_INDEXES)


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter: a key hashes to one row of ``blocks`` and sets one bit in each of its eight words."""

    key: Sequence[str]
    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame, key_cols: Sequence[str]) -> Self | None:
        """Build a filter on ``key_cols`` of a materialized table, or return None if a plain join would do as well.

        That is the case if Spark would broadcast the table anyway, or if it has too many rows for the size cap.
        """
        if is_broadcast_by_spark(keys_df):
            return None
        num_keys = keys_df.count()
        max_bits = 8 * int(
            keys_df.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))
        )
        if num_keys * MIN_BITS_PER_KEY > max_bits:
            return None
        num_blocks = max(1, min(num_keys * BITS_PER_KEY, max_bits) // _BLOCK_BITS)
        word_exprs = (
            f"bit_or({_bit_expr(key_cols, word_idx)}) AS _word{word_idx}"
            for word_idx in _WORD_INDEXES
        )
        return cls(
            key_cols,
            keys_df.groupBy(
                *columns(f"{_block_index_expr(key_cols, num_blocks)} AS _block")
            ).agg(*columns(*word_exprs)),
            num_blocks,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without shuffling either."""
        bit_checks = (
            f"_word{word_idx} & {_bit_expr(self.key, word_idx)} <> 0"
            for word_idx in _WORD_INDEXES
        )
        might_contain = expr(
            " AND ".join(
                [f"_block = {_block_index_expr(self.key, self.size)}", *bit_checks]
            )
        )
        blocks_df = broadcast(self.blocks)
        return df.join(blocks_df, might_contain, "left_semi"), df.join(
            blocks_df, might_contain, "left_anti"
        )


class Rewrite(NamedTuple):
    """A step that updates or deletes only the rows whose ``path`` is in the materialized table ``changes``.

    ``apply`` receives the rows left-joined with ``changes``, so the added columns are null for unchanged paths.
    """

    changes: DataFrame
    apply: Callable[[DataFrame], DataFrame]


def build_delete_rewrite(deletes_df: DataFrame) -> Rewrite:
    """Build a rewrite that deletes the rows whose ``path`` is in the materialized ``deletes_df``."""
    return Rewrite(
        deletes_df.selectExpr("path", "true AS _gone"),
        lambda df: df.where("_gone IS NULL"),
    )


def apply_rewrites(df: DataFrame, *rewrites: Rewrite) -> DataFrame:
    """Apply the rewrites to ``df`` in order, sharing one Bloom filter. Only the last rewrite may change paths."""

    def join_and_apply(
        target_df: DataFrame,
        join_keys: list[str],
        route: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        result_df = route(target_df)
        for rewrite in rewrites:
            result_df = rewrite.apply(
                result_df.join(route(rewrite.changes), join_keys, "left")
            ).select(result_df.columns)
        return result_df.select(df.columns)

    changes_df = reduce(
        lambda acc, x: acc.unionByName(x, allowMissingColumns=True),
        (rewrite.changes for rewrite in rewrites),
    )
    if (bloom := BloomFilter.of(changes_df, ["path"])) is None:
        return join_and_apply(df, ["path"], lambda x: x)
    candidates_df, unmatched_df = bloom.split(df)
    return join_and_apply(
        candidates_df, [*ROUTING_COLUMNS, "path"], FolderRouting.of(changes_df).deal
    ).unionByName(unmatched_df)


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows with no match in the materialized ``keys_df``, shuffling very few of them."""
    keys_df = keys_df.select(*key_cols)
    if (bloom := BloomFilter.of(keys_df, key_cols)) is None:
        return df.join(keys_df, list(key_cols), "left_anti")
    candidates_df, unmatched_df = bloom.split(df)
    return candidates_df.join(keys_df, list(key_cols), "left_anti").unionByName(
        unmatched_df
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows with a match in the materialized ``keys_df``, shuffling very few non-matching rows."""
    keys_df = keys_df.select(*key_cols)
    return bloom_prefilter(df, keys_df, *key_cols).join(
        keys_df, list(key_cols), "left_semi"
    )


def semi_join_by_folder(files_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Like ``bloom_semi_join`` on ``path``, for selections of whole folders whose files should stay co-located."""
    selected_df = selected_df.select("path")
    if is_broadcast_by_spark(selected_df):
        return bloom_semi_join(files_df, selected_df, "path")
    route = FolderRouting.of(selected_df).deal
    return (
        route(bloom_prefilter(files_df, selected_df, "path"))
        .join(route(selected_df).distinct(), [*ROUTING_COLUMNS, "path"])
        .drop(*ROUTING_COLUMNS)
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Prefilter ``df`` to make a join with the materialized ``keys_df`` cheap.

    Keeps every matching row, and may keep false positives. Returns ``df`` unchanged if a filter would not help.
    """
    bloom = BloomFilter.of(keys_df, key_cols)
    return df if bloom is None else bloom.split(df)[0]


def _block_index_expr(key_cols: Sequence[str], num_blocks: int) -> str:
    return f"pmod(xxhash64({', '.join(key_cols)}), {num_blocks})"


def _bit_expr(key_cols: Sequence[str], word_idx: int) -> str:
    """Return the SQL expression for a key's bit mask in one word. Each word uses its own six bits of a second hash."""
    return f"shiftleft(1L, int(shiftright(xxhash64({', '.join(key_cols)}, 1), {6 * word_idx}) & 63))"
