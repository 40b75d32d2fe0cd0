"""Exact counts of frequent word n-grams, using a prefix-free parse of the corpus (Boucher et al., 2019).

A window of words is a *trigger* if its hash is divisible by the modulus. A chunk runs from the start of one trigger
to the end of the next, or to the end of its clause, so consecutive chunks overlap by one window. Chunk boundaries
are content-defined, so a repeated passage yields the same chunks wherever it occurs, and the corpus deduplicates
to a dictionary of distinct chunks and their frequencies.

A chunk *owns* its words up to the closing trigger, which belongs to the next chunk. Each phrase is counted only in
the chunk that owns its first word. It always fits in that chunk, as it is at most one word longer than the overlap.

Phrases are counted one length at a time with Apriori pruning: an n-gram is shuffled only if both of its (n-1)-grams
may be frequent. This is checked against a bounded-size Bloom filter, whose false positives only reduce the pruning.

As the corpus grows, more unigrams and bigrams become frequent, and that check alone prunes fewer rare phrases.
Bigrams and trigrams are therefore first counted by hash bucket (Park, Chen and Yu, 1995), at a few bytes each.
A bucket's count is an upper bound for its phrases, so only phrases in frequent buckets are materialised and counted
exactly. The frequent buckets are reused as the filter for the next length, so there is still one filter per length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit, make_valid_utf8

from cratekeep.functions.sql import columns
from cratekeep.llm import batches
from cratekeep.llm.batches import TokenizedTexts
from cratekeep.llm.scratch import releasing_shuffles, stored

# Phrases never cross a clause delimiter. Within a clause, spaces and tabs separate words.
CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
SEPARATORS = CLAUSE_DELIMITERS + b" \t"

UNKNOWN_LANGUAGE = "und"

# The Bloom filter uses this many bits per frequent phrase, up to its maximum size.
FILTER_BITS_PER_PHRASE = 64
MAX_FILTER_BYTES = 64 << 20

# Use enough buckets that the average bucket count is at most min_count / BUCKET_HEADROOM.
BUCKET_HEADROOM = 4

# Buckets are shuffled in blocks and indexed by a short within each. A task aggregates a few blocks at any corpus size.
_BUCKETS_PER_BLOCK = 1 << 15
_BLOCKS_PER_TASK = 4
_BUCKET_COUNTS_SCHEMA = "block long, buckets array<short>, counts array<long>"

_SLICE_BYTES = 6 << 20
_CHUNK_SCHEMA = "lang string, text string, owned int, frequency long"


@dataclass(frozen=True)
class ChunkDictionary:
    """The distinct ``chunks`` per ``lang``, with their ``text``, ``owned`` word count and ``frequency``."""

    chunks: DataFrame
    window: int

    @classmethod
    def parse(cls, docs: DataFrame, window: int = 4, modulus: int = 16) -> Self:
        """Parse ``lang`` and ``text`` rows into chunks, lower-casing A-Z. One in ``modulus`` windows is a trigger."""
        if window < 1 or modulus < 1:
            raise ValueError("the window and the modulus must be at least 1")
        lang = make_valid_utf8(
            coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
        )
        text_df = batches.select_with_text(
            docs.select(lang.alias("lang"), "text"), "lang"
        )
        chunks_df = batches.map_batches(
            text_df, partial(_split_into_chunks, window, modulus), _CHUNK_SCHEMA
        )
        return cls(
            stored(
                chunks_df.groupBy("lang", "text", "owned").agg(
                    F.sum("frequency").alias("frequency")
                )
            ),
            window,
        )

    def word_totals(self) -> DataFrame:
        """Return the total word count ``n`` per ``lang``."""
        return self.chunks.groupBy("lang").agg(*columns("sum(owned * frequency) AS n"))

    def frequent_phrases(
        self, min_count: int, max_sieve_bytes: int = MAX_FILTER_BYTES
    ) -> DataFrame:
        """Return ``lang``, ``phrase``, ``size`` (up to ``window + 1`` words) and ``count`` (at least ``min_count``).

        Overlapping occurrences are all counted. The filter size affects shuffle volume but never the result.
        """
        chunks_df = self.chunks
        phrase_filter = None
        bucket_filter = None
        frequent_dfs = []
        for size in range(1, self.window + 2):
            if frequent_dfs:
                phrase_filter = bucket_filter or _PhraseFilter.of(
                    frequent_dfs[-1], size - 1, max_sieve_bytes
                )
                if phrase_filter is None:
                    break
            # Most unigrams are frequent and most bigrams are not, so pruning here shrinks the dictionary the most.
            if size == 3:
                chunks_df = stored(
                    batches.map_batches(
                        chunks_df, partial(_prune_chunks, phrase_filter), _CHUNK_SCHEMA
                    )
                )
            bucket_filter = (
                phrase_filter.of_longer(
                    frequent_dfs[-1], chunks_df, min_count, max_sieve_bytes
                )
                if size in (2, 3)
                else None
            )
            count_fn = partial(_count_phrases, size, phrase_filter, bucket_filter)
            partial_counts_df = batches.map_batches(
                chunks_df, count_fn, "lang string, phrase string, count long"
            )
            totals_df = partial_counts_df.groupBy("lang", "phrase").agg(
                *columns(f"{size} AS size", "sum(count) AS count")
            )
            frequent_dfs.append(stored(totals_df.where(f"count >= {min_count}")))
        return reduce(DataFrame.unionByName, frequent_dfs)


@dataclass(frozen=True)
class _PhraseFilter:
    """A broadcast, single-hash Bloom filter of the frequent phrases of ``size`` words."""

    bits: Broadcast
    size: int

    @classmethod
    def of(cls, frequent_df: DataFrame, size: int, max_bytes: int) -> Self | None:
        """Build a filter, or return None if there are no phrases. Executors set the bits; the driver collects them."""
        if not (n_phrases := frequent_df.count()):
            return None
        n_words = max(1, min(n_phrases * FILTER_BITS_PER_PHRASE // 64, max_bytes // 8))

        def compute_bit_positions(parts):
            for batch, texts in batches.iter_slices(parts):
                keys = batches.window_hashes(
                    _keys(TokenizedTexts(texts), batch["lang"]), size
                )
                yield [_bit_positions(keys[::size], n_words)]

        positions_df = batches.map_batches(
            frequent_df.selectExpr("lang", "phrase AS text"),
            compute_bit_positions,
            "place long",
        )
        return cls._with_bits(positions_df, n_words, size)

    def of_longer(
        self,
        frequent_df: DataFrame,
        chunks_df: DataFrame,
        min_count: int,
        max_bytes: int,
    ) -> Self | None:
        """Build a filter for phrases one word longer, with one bit per bucket, or None if it would prune too little.

        Each such phrase has a prefix in ``frequent_df``, so the prefix counts bound the total of the bucket counts.
        """
        if min_count <= BUCKET_HEADROOM:
            return None
        max_frequent_buckets = (
            frequent_df.agg(F.sum("count")).first()[0] or 0
        ) // min_count
        n_words = min(BUCKET_HEADROOM * max_frequent_buckets // 64 + 1, max_bytes // 8)
        if 64 * n_words <= max_frequent_buckets:
            return None
        frequent_buckets_df = (
            batches.map_batches(
                chunks_df, partial(_count_buckets, self, n_words), _BUCKET_COUNTS_SCHEMA
            )
            .repartition(
                64 * n_words // (_BUCKETS_PER_BLOCK * _BLOCKS_PER_TASK) + 1, "block"
            )
            .selectExpr(
                "block", "inline(arrays_zip(buckets, counts)) AS (bucket, count)"
            )
            .groupBy("block", "bucket")
            .agg(*columns("sum(count) AS count"))
            .where(f"count >= {min_count}")
            .selectExpr(f"block * {_BUCKETS_PER_BLOCK} + bucket AS place")
        )
        return self._with_bits(frequent_buckets_df, n_words, self.size + 1)

    @classmethod
    def _with_bits(cls, positions_df: DataFrame, n_words: int, size: int) -> Self:
        bitmasks_df = positions_df.selectExpr(
            "place DIV 64 AS word", "shiftleft(1L, int(place % 64)) AS bit"
        )
        with releasing_shuffles(positions_df.sparkSession):
            nonzero_words = (
                bitmasks_df.groupBy("word").agg(bit_or("bit").alias("bits")).toArrow()
            )
        bits = np.zeros(n_words, np.int64)
        bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(positions_df.sparkSession.sparkContext.broadcast(bits), size)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the words, given by their ``_keys``, that may start a frequent phrase of this size."""
        bits = self.bits.value
        positions = _bit_positions(batches.window_hashes(keys, self.size), len(bits))
        return (bits[positions >> 6] >> (positions & 63)) & 1 != 0

    def admits(self, words: TokenizedTexts, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the words that may start a frequent phrase of ``size + 1`` words."""
        maybe_frequent = self.holds(keys)
        return (
            maybe_frequent
            & np.roll(maybe_frequent, -1)
            & words.starts_window(self.size + 1)
        )


def _keys(words: TokenizedTexts, langs: pa.StringArray) -> np.ndarray:
    """Hash each word together with its language. A phrase's key is the window hash of its words' keys."""
    encoded_langs = langs.dictionary_encode()
    lang_hashes = batches.hash_strings(encoded_langs.dictionary)[
        encoded_langs.indices.to_numpy()
    ]
    return batches.hash_strings(words.vocabulary)[words.ids] ^ lang_hashes[words.owner]


def _bit_positions(keys: np.ndarray, n_words: int) -> np.ndarray:
    """Map each key to a bit index: the high 32 bits select a 64-bit word, and the low 6 bits select a bit in it."""
    return (((keys >> 32) * n_words >> 32) * 64 + (keys & 63)).view(np.int64)


def _split_into_chunks(
    window: int, modulus: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    is_delimiter = np.isin(np.arange(256), list(CLAUSE_DELIMITERS))
    for batch, texts in batches.iter_slices(parts, _SLICE_BYTES):
        words = TokenizedTexts(pc.ascii_lower(texts), SEPARATORS)
        is_clause_start = np.zeros(len(words.ids) + 1, bool)
        is_clause_start[
            np.searchsorted(words.starts, np.flatnonzero(is_delimiter[words.data]))
        ] = is_clause_start[0] = True
        boundaries = np.flatnonzero(is_clause_start)
        remaining_in_clause = np.repeat(
            boundaries[1:], np.diff(boundaries)
        ) - np.arange(len(words.ids))

        hashes = batches.window_hashes(
            batches.hash_strings(words.vocabulary)[words.ids], window
        )
        starts = np.flatnonzero(
            is_clause_start[:-1]
            | (remaining_in_clause >= window) & (hashes % modulus == 0)
        )
        owned = np.diff(starts, append=len(words.ids))
        chunks = _join_words(
            words, starts, owned + window * ~is_clause_start[starts + owned]
        )
        yield batches.sum_by_key(
            [batch["lang"].take(words.owner[starts]), chunks, owned],
            np.ones_like(owned),
        )


def _count_buckets(
    sieve: _PhraseFilter, n_words: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield weighted bucket counts of the phrases that pass the filter, per dictionary slice and bucket block."""
    for batch, texts in batches.iter_slices(parts, _SLICE_BYTES):
        words = TokenizedTexts(texts)
        keys = _keys(words, batch["lang"])
        starts = np.flatnonzero(
            (_remaining_owned_words(words, batch) > 0) & sieve.admits(words, keys)
        )
        phrase_keys = batches.window_hashes(keys, sieve.size + 1)[starts]
        positions, inverse = np.unique(
            _bit_positions(phrase_keys, n_words), return_inverse=True
        )
        counts = np.zeros_like(positions)
        np.add.at(counts, inverse, batch["frequency"].to_numpy()[words.owner[starts]])
        blocks, buckets = np.divmod(positions, _BUCKETS_PER_BLOCK)
        block_starts = np.flatnonzero(batches.run_start_mask(blocks))
        offsets = np.append(block_starts, len(blocks))
        yield [
            blocks[block_starts],
            batches.to_list_array(buckets.astype(np.int16), offsets),
            batches.to_list_array(counts, offsets),
        ]


def _count_phrases(
    size: int,
    sieve: _PhraseFilter | None,
    buckets: _PhraseFilter | None,
    parts: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """Yield the weighted count of each candidate phrase that starts at an owned word, per dictionary slice."""
    for batch, texts in batches.iter_slices(parts, _SLICE_BYTES):
        words, langs = TokenizedTexts(texts), batch["lang"].dictionary_encode()
        is_candidate = _remaining_owned_words(words, batch) > 0
        if sieve:
            word_keys = _keys(words, batch["lang"])
            is_candidate &= sieve.admits(words, word_keys)
            if buckets:
                is_candidate &= buckets.holds(word_keys)
        starts = np.flatnonzero(is_candidate)
        chunk_indices = words.owner[starts]
        keys = [
            langs.indices.take(chunk_indices),
            *(words.ids[starts + offset] for offset in range(size)),
        ]
        lang_ids, *word_ids, counts = batches.sum_by_key(
            keys, batch["frequency"].take(chunk_indices)
        )
        yield [
            langs.dictionary.take(lang_ids),
            pc.binary_join_element_wise(*map(words.vocabulary.take, word_ids), " "),
            counts,
        ]


def _prune_chunks(
    sieve: _PhraseFilter, parts: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield, as new chunks, the segments of each chunk that may still contain longer frequent phrases."""
    for batch, texts in batches.iter_slices(parts, _SLICE_BYTES):
        words = TokenizedTexts(texts)
        owned = _remaining_owned_words(words, batch)
        run_bounds = np.flatnonzero(
            np.diff(sieve.admits(words, _keys(words, batch["lang"])), prepend=False)
        ).reshape(-1, 2)
        starts, ends = run_bounds[owned[run_bounds[:, 0]] > 0].T
        lengths = ends - starts + sieve.size
        chunk_indices = words.owner[starts]
        keys = [
            batch["lang"].take(chunk_indices),
            _join_words(words, starts, lengths),
            np.minimum(owned[starts], lengths),
        ]
        yield batches.sum_by_key(keys, batch["frequency"].take(chunk_indices))


def _remaining_owned_words(words: TokenizedTexts, chunks: pa.RecordBatch) -> np.ndarray:
    """Count the owned words left in the chunk from each word onwards. The count is zero or negative in the overlap."""
    owned_ends = (
        batches.lengths_to_offsets(words.counts)[:-1] + chunks["owned"].to_numpy()
    )
    return owned_ends[words.owner] - np.arange(len(words.ids))


def _join_words(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.StringArray:
    """Join each range of words into a space-separated string."""
    tokens = words.vocabulary.take(words.ids[batches.concat_ranges(starts, lengths)])
    return pc.binary_join(
        batches.to_list_array(tokens, batches.lengths_to_offsets(lengths)), " "
    )
