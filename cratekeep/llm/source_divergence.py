"""Divergence of each source's term distribution from those of other sources and of its language overall.

1. Texts are deduplicated within each language, keeping the number of copies per source.
2. Each distinct text is tokenized once, and its document frequencies and term counts are weighted by those copies.
3. Counts are converted to smoothed relative frequencies (*shares*). All terms absent from a source have the same
   share, its *floor*, so a source is stored sparsely as that floor plus the terms it contains.
4. The L1 distance between two sources is computed from their floors, each source's terms and their common terms.
   Absent terms are never materialized.

All arithmetic uses integers, so results do not depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, expr

from cratekeep.functions.sql import columns
from cratekeep.llm import batches
from cratekeep.llm.batches import TokenizedTexts
from cratekeep.llm.scratch import stored
from cratekeep.operators.skew import HotKeys

# Every non-letter ASCII character is a term separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# Shares are fixed-point values in parts per billion.
SCALE = 10**9

# Each task compares two blocks of sources on one shard of terms. These are the target sources per block and the
# target entries per block in each shard.
SOURCES_PER_BLOCK = 256
ENTRIES_PER_SHARD = 20_000

_SLICE_BYTES = 8 << 20
_ENTRY_BATCH_SIZE = 1 << 21
_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class SourceProfiles:
    """The term distribution of every source in every language.

    ``groups`` has one row per ``lang`` and ``source``, with its ``floor``, its distinct term count (``uses``), and
    the language's ``n_terms`` and ``n_sources``. ``shares`` has one row per group and ``term`` it contains, with the
    term's ``count``, its ``share`` of the group and its ``lang_share``.
    """

    groups: DataFrame
    shares: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 30, smoothing: int = 5) -> Self:
        """Build profiles from rows of ``lang``, ``source`` and ``text``.

        A term is a run of letters and non-ASCII characters, with A-Z lower-cased. Only terms found in at least
        ``min_documents`` texts of a language are used. Given ``V`` terms with ``N`` total occurrences, a term's share
        is ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``.

        A null text, language or source is treated as an empty string, and other columns are ignored. Duplicate rows
        are all counted. Groups without terms are retained, and an empty input yields no groups. A very long text is
        processed by a single task, which needs about 15 times its size in memory.
        """
        if smoothing < 1:
            raise ValueError(
                "smoothing must be at least 1, or a source without terms would have no distribution"
            )
        counts = stored(count_terms(deduplicate_texts(docs), min_documents))
        totals = counts.groupBy(*_GROUP_KEYS).agg(
            *columns(
                "count(*) AS uses",
                "sum(count) AS total",
                "count_if(is_first_user) AS introduced",
            )
        )

        def build_share_expr(count: str, total: str) -> str:
            numerator = f"CAST({count} + {smoothing} AS DECIMAL(20, 0)) * {SCALE}"
            return f"1 + {numerator} DIV nullif({total} + {smoothing} * n_terms, 0)"

        lang_window = "OVER (PARTITION BY lang)"
        groups = stored(
            _select_group_and_text(docs)
            .select(*_GROUP_KEYS)
            .distinct()
            .join(totals, _GROUP_KEYS, "left")
            .fillna(0)
            .selectExpr(
                *_GROUP_KEYS,
                "uses",
                "total",
                f"sum(total) {lang_window} AS lang_total",
                f"sum(introduced) {lang_window} AS n_terms",
                f"count(*) {lang_window} AS n_sources",
            )
            .selectExpr("*", f"coalesce({build_share_expr('0', 'total')}, 0) AS floor")
        )
        shares = _join_on_group(counts, groups).selectExpr(
            *_GROUP_KEYS,
            "term",
            "count",
            f"{build_share_expr('count', 'total')} AS share",
            f"{build_share_expr('lang_count', 'lang_total')} AS lang_share",
        )
        return cls(groups.drop("total", "lang_total"), stored(shares))

    def distances(
        self,
        sources_per_block: int = SOURCES_PER_BLOCK,
        entries_per_slab: int = ENTRIES_PER_SHARD,
    ) -> DataFrame:
        """Return the L1 ``distance`` between the shares of each group and every ``other`` source in its language.

        ``rank`` orders the other sources by descending distance, breaking ties by name. The work is split into tiles
        of two source blocks and one term shard (``slab``), so large sources and common terms do not cause task skew.
        """
        blocked_groups = stored(
            self.groups.selectExpr(
                "*", f"int(ceil(n_sources / {sources_per_block})) AS blocks"
            )
            .selectExpr("*", "int(pmod(xxhash64(source), blocks)) AS block")
            .selectExpr("*", "sum(uses) OVER (PARTITION BY lang, block) AS load")
            .selectExpr(
                "*",
                f"1 + int(max(load) OVER (PARTITION BY lang) DIV {entries_per_slab}) AS slabs",
            )
        )
        block_columns = (*_GROUP_KEYS, "block", "blocks")
        entries = _join_on_group(self.shares, blocked_groups).selectExpr(
            *block_columns, "int(pmod(xxhash64(term), slabs)) AS slab", "share", "term"
        )
        floors = blocked_groups.selectExpr(
            *block_columns,
            "explode(sequence(0, slabs - 1)) AS slab",
            "floor AS share",
            "n_terms",
        )
        return (
            entries.unionByName(floors, allowMissingColumns=True)
            .selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
            .selectExpr(
                "*",
                "least(block, partner) AS low_block",
                "greatest(block, partner) AS high_block",
            )
            .drop("blocks", "partner")
            .groupBy("lang", "slab", "low_block", "high_block")
            .applyInArrow(
                _tile_distances,
                "lang string, source string, other string, distance long",
            )
            .groupBy(*_GROUP_KEYS, "other")
            .agg(F.sum("distance").alias("distance"))
            .selectExpr("*", _rank("distance", "other"))
        )

    def telling_terms(self, top: int = 50) -> DataFrame:
        """Return each group's ``top`` terms by ``excess`` share over the language's share, breaking ties by term."""
        overrepresented = self.shares.selectExpr(
            *_GROUP_KEYS, "term", "share - lang_share AS excess"
        ).where("excess > 0")
        return overrepresented.selectExpr("*", _rank("excess", "term")).where(
            f"rank <= {top}"
        )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` per ``lang``, with ``holders`` listing every ``source`` and its count of ``copies``.

    Duplicates are combined map-side, so even a text that makes up a third of the corpus is shuffled once per task.
    """
    key = ["lang", "digest"]
    hashed_docs = _select_group_and_text(docs).withColumn(
        "digest", expr("unhex(sha2(text, 256))")
    )
    copy_counts = hashed_docs.groupBy(*key, "source").agg(F.count("*").alias("copies"))
    text_sources = copy_counts.groupBy(*key).agg(
        *columns("collect_list(struct(source, copies)) AS holders")
    )
    texts = hashed_docs.groupBy(*key).agg(any_value("text").alias("text"))
    return batches.select_with_text(texts.join(text_sources, key), "lang", "holders")


def count_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return each frequent ``term``'s ``count`` per group and its ``lang_count``, given ``deduplicate_texts`` output."""
    partial_counts = batches.map_batches(
        texts,
        _count_weighted_terms,
        "lang string, source string, term string, documents long, count long",
    )
    term_window = "OVER (PARTITION BY lang, term)"
    # Rows are already pre-aggregated. Repartitioning by term lets the aggregation and the window share one shuffle.
    return (
        partial_counts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(*columns("sum(documents) AS documents", "sum(count) AS count"))
        .selectExpr(
            "*",
            f"sum(documents) {term_window} AS lang_documents",
            f"sum(count) {term_window} AS lang_count",
            f"source = min(source) {term_window} AS is_first_user",
        )
        .where(f"lang_documents >= {min_documents}")
        .drop("documents", "lang_documents")
    )


def sparse_l1_distances(
    floors: np.ndarray,
    owners: np.ndarray,
    terms: np.ndarray,
    shares: np.ndarray,
    n_terms: int,
) -> np.ndarray:
    """Return pairwise L1 distances between sparse vectors of length ``n_terms`` whose fill values are ``floors``."""
    floor_diffs = np.abs(floors[:, None] - floors)
    one_sided = np.zeros_like(floor_diffs)
    overlap_correction = np.zeros_like(floor_diffs)
    term_order = np.argsort(terms)
    sources_per_term = np.bincount(terms)
    term_offsets = batches.lengths_to_offsets(sources_per_term)
    entries_by_source = np.split(
        np.lexsort([shares, owners]),
        np.cumsum(np.bincount(owners, minlength=len(floors)))[:-1],
    )
    for source, entries in enumerate(entries_by_source):
        # Compare this source's entries with every floor, assuming no other source contains these terms.
        prefix_sums = batches.lengths_to_offsets(shares[entries])
        n_below = np.searchsorted(shares[entries], floors)
        one_sided[source] = (
            prefix_sums[-1]
            - 2 * prefix_sums[n_below]
            + floors * (2 * n_below - len(entries))
            - len(entries) * floor_diffs[source]
        )
        # Correct for the terms that other sources do contain.
        matches = term_order[
            batches.concat_ranges(
                term_offsets[terms[entries]], sources_per_term[terms[entries]]
            )
        ]
        source_shares = np.repeat(shares[entries], sources_per_term[terms[entries]])
        other_shares = shares[matches]
        others = owners[matches]
        already_counted = (
            np.abs(source_shares - floors[others])
            + np.abs(other_shares - floors[source])
            - floor_diffs[source, others]
        )
        np.add.at(
            overlap_correction[source],
            others,
            np.abs(source_shares - other_shares) - already_counted,
        )
    return n_terms * floor_diffs + one_sided + one_sided.T + overlap_correction


def _select_group_and_text(docs: DataFrame) -> DataFrame:
    key_exprs = (
        f"make_valid_utf8(coalesce(string({name}), '')) AS {name}"
        for name in _GROUP_KEYS
    )
    return docs.selectExpr(*key_exprs, "coalesce(string(text), '') AS text")


def _join_on_group(entries: DataFrame, groups: DataFrame) -> DataFrame:
    return HotKeys.of(groups, *_GROUP_KEYS, weight="uses").join(
        entries, groups, _GROUP_KEYS, by="term"
    )


def _rank(order_by: str, tiebreaker: str) -> str:
    return f"row_number() OVER (PARTITION BY lang, source ORDER BY {order_by} DESC, {tiebreaker}) AS rank"


def _count_weighted_terms(parts: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the document frequency and occurrence count per group and term for each slice of distinct texts."""
    for batch, texts in batches.iter_slices(parts, _SLICE_BYTES):
        words = TokenizedTexts(pc.ascii_lower(texts), SEPARATORS)
        text_term_keys, occurrences = np.unique(
            words.owner << 32 | words.ids, return_counts=True
        )
        terms_per_text = np.bincount(text_term_keys >> 32, minlength=len(texts))

        text_indices = np.repeat(
            np.arange(len(texts)), batch["holders"].value_lengths().to_numpy()
        )
        sources, copies = batch["holders"].flatten().flatten()
        langs, sources = (
            batch["lang"].take(text_indices).dictionary_encode(),
            sources.dictionary_encode(),
        )
        starts, sizes = (
            batches.lengths_to_offsets(terms_per_text)[text_indices],
            terms_per_text[text_indices],
        )
        for chunk in batches.split_by_size(sizes, _ENTRY_BATCH_SIZE):
            entry_indices = batches.concat_ranges(starts[chunk], sizes[chunk])
            lang, source, weight = (
                np.repeat(column.to_numpy()[chunk], sizes[chunk])
                for column in (langs.indices, sources.indices, copies)
            )
            keys = [lang, source, text_term_keys[entry_indices].astype(np.int32)]
            lang, source, term, *sums = batches.sum_by_key(
                keys, weight, weight * occurrences[entry_indices]
            )
            yield [
                langs.dictionary.take(lang),
                sources.dictionary.take(source),
                words.vocabulary.take(term),
                *sums,
            ]


def _tile_distances(key: tuple, tile: pa.Table) -> pa.Table:
    """Compute one term shard's partial distances between two blocks. The first shard also adds the floor differences."""
    _, shard, low_block, high_block = (scalar.as_py() for scalar in key)
    groups = tile.filter(tile["term"].is_null())
    entries = tile.filter(tile["term"].is_valid())
    distances = sparse_l1_distances(
        floors=groups["share"].to_numpy(),
        owners=pc.index_in(entries["source"], groups["source"]).to_numpy(),
        terms=entries["term"].combine_chunks().dictionary_encode().indices.to_numpy(),
        shares=entries["share"].to_numpy(),
        n_terms=0 if shard else groups["n_terms"][0].as_py(),
    )
    side = (
        np.arange(len(groups))
        if low_block == high_block
        else groups["block"].to_numpy()
    )
    left, right = np.nonzero(side[:, None] != side)
    output_columns = [
        *groups.select(_GROUP_KEYS).take(left).columns,
        groups["source"].take(right),
        distances[left, right],
    ]
    return pa.table(output_columns, [*_GROUP_KEYS, "other", "distance"])
