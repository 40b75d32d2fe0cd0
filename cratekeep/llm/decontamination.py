"""Detect benchmark contamination in a training corpus using a positional inverted index.

The corpus is split into segments of a few megabytes. The index has one row per segment and term, holding that term's
positions. This bounds posting list length even for the most frequent terms, and a persisted index can be reused for
any number of benchmarks. Each window of benchmark words is routed only to the segments containing its rarest term.
Within a segment, the window's posting lists are intersected, rarest first, each shifted by the term's offset in the
window.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length

from cratekeep.functions.sql import columns, literal
from cratekeep.llm import batches
from cratekeep.llm.batches import TokenizedTexts
from cratekeep.llm.scratch import stored
from cratekeep.operators.skew import HotKeys, skew_join

# After lowercasing A-Z, every non-alphanumeric ASCII character is a word separator.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SEGMENT_BYTES = 6 << 20
BROADCAST_BYTES = 32 << 20

# Batch sizes for searching a segment: the maximum number of windows and the approximate number of anchor occurrences.
WINDOWS_PER_BLOCK = 100_000
_ANCHOR_BATCH_SIZE = 1 << 19

_INDEX_SCHEMA = "segment long, term string, frequency int, positions binary, doc_id long, first_position int, n_words int"
_MATCH_SCHEMA = "segment long, first_position int, doc_id long, item_id string, start int, end int, exact boolean"
_DOCUMENT_KEY = ["segment", "first_position"]


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index, stored as one persistable table of posting rows and document rows (null ``term``).

    Documents are keyed by ``segment`` and ``first_position``, so rows with a null or duplicate ``doc_id`` remain
    distinct and each gets its own result.
    """

    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> Self:
        """Index every word of every document without a shuffle. Only ``doc_id`` and ``text`` are used.

        A document is never split across segments, so a very long text needs about 15 times its size in task memory.
        """

        def index_segments(parts):
            for slice_idx, (batch, texts) in enumerate(
                batches.iter_slices(parts, segment_bytes)
            ):
                yield from _build_segment_rows(
                    TaskContext.get().partitionId() << 32 | slice_idx,
                    batch["doc_id"],
                    texts,
                )

        return cls(
            stored(
                batches.map_batches(
                    batches.select_with_text(docs, "doc_id"),
                    index_segments,
                    _INDEX_SCHEMA,
                )
            )
        )

    @property
    def postings(self) -> DataFrame:
        return self.rows.where("term IS NOT NULL").select(
            "segment", "term", "frequency", "positions"
        )

    @property
    def documents(self) -> DataFrame:
        return self.rows.where("n_words IS NOT NULL").select(
            *_DOCUMENT_KEY, "doc_id", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        windows_per_block: int = WINDOWS_PER_BLOCK,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Find passages matching ``window`` consecutive words of an item's ``text``, or the whole text if shorter.

        Returns the document, ``item_id`` as a string, and the ``start`` and ``end`` word offsets. Overlapping matches
        are merged. In an ``exact`` match the words are adjacent; otherwise they appear in order with up to ``slop``
        extra words in between. Items with no words never match, but items with a null id can.

        If the items' distinct terms fit in ``broadcast_bytes``, only their postings are shuffled. Otherwise all
        postings are shuffled, with hot terms spread across tasks. Each task keeps one segment's postings in memory and
        streams the windows in blocks of ``windows_per_block``, so a larger benchmark never reshuffles a posting.
        """
        windows = stored(_extract_windows(items, window))
        window_terms = windows.selectExpr(
            "window_id", "explode(array_distinct(terms)) AS term"
        )
        query_terms = stored(window_terms.select("term").distinct())
        can_broadcast = (
            query_terms.agg(F.sum(octet_length("term") + 32)).first()[0] or 0
        ) <= broadcast_bytes
        query_terms = broadcast(query_terms) if can_broadcast else query_terms

        segment_terms = stored(
            self.postings.drop("positions").join(query_terms, "term", "left_semi")
        )
        frequencies = stored(
            segment_terms.groupBy("term").agg(F.sum("frequency").alias("frequency"))
        )
        rarest_terms = (
            skew_join(window_terms, frequencies, "term", "left", by="window_id")
            .groupBy("window_id")
            .agg(expr("min(struct(frequency, term)).term AS term"))
        )
        hot_terms = HotKeys.of(frequencies, "term", weight="frequency")
        segment_windows = hot_terms.join(
            segment_terms, windows.join(rarest_terms, "window_id"), "term", by="segment"
        )
        by_segment = (
            (HotKeys() if can_broadcast else hot_terms)
            .join(self.postings, query_terms, "term", by="segment")
            .unionByName(self.documents, allowMissingColumns=True)
            .unionByName(
                segment_windows.select("segment", "item_id", "terms"),
                allowMissingColumns=True,
            )
            .repartition("segment")
            .sortWithinPartitions("segment", col("terms").isNotNull())
        )
        return batches.map_batches(
            by_segment,
            partial(_search_partition, slop, windows_per_block),
            _MATCH_SCHEMA,
        )


def summarize_contamination(index: PositionalIndex, passages: DataFrame) -> DataFrame:
    """Aggregate the matched ``passages`` for every indexed document. A null or empty text has zero words.

    ``n_hit`` is how many of the document's ``n_words`` are covered by an exact match, and ``contaminated`` is true if
    any are. ``item_ids`` lists the exactly matched items and ``near_item_ids`` those with only proximity matches, both
    sorted as strings. Items with a null id count toward ``n_hit`` but appear in neither list.
    """
    window_spec = "PARTITION BY segment, first_position ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    totals = (
        passages.selectExpr(
            "*", f"max(if(exact, end, 0)) OVER ({window_spec}) AS covered"
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            *columns(
                "sum(if(exact, greatest(end - greatest(start, covered), 0), 0)) AS n_hit",
                "sort_array(collect_set(if(exact, item_id, NULL))) AS item_ids",
                "sort_array(collect_set(item_id)) AS all_item_ids",
            )
        )
    )
    return index.documents.join(totals, _DOCUMENT_KEY, "left").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(array_except(all_item_ids, item_ids), array()) AS near_item_ids",
        "coalesce(n_hit, 0) > 0 AS contaminated",
    )


def _extract_windows(items: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding word windows of each item."""
    lowercase_expr = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    starts_expr = f"sequence(1, greatest(size(words) - {window - 1}, 1))"
    return (
        items.selectExpr(
            "string(item_id) AS item_id",
            f"regexp_extract_all({lowercase_expr}, {literal(WORD_PATTERN)}, 0) AS words",
        )
        .where("size(words) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform({starts_expr}, at -> slice(words, at, {window}))) AS terms",
        )
        .distinct()
        .withColumn(
            "window_id", expr("unhex(md5(to_json(array_prepend(terms, item_id))))")
        )
    )


def _build_segment_rows(
    segment: int, doc_ids: pa.Array, texts: pa.StringArray
) -> Iterator[list]:
    words = TokenizedTexts(pc.ascii_lower(texts), SEPARATORS)
    n_terms = len(words.vocabulary)
    n_docs = len(texts)
    # Leave a one-position gap after each document so that even empty documents have unique start positions.
    positions = np.sort(
        words.ids.astype(np.int64) << 32 | (np.arange(len(words.ids)) + words.owner)
    ).astype(np.int32)
    frequencies = np.bincount(words.ids, minlength=n_terms)
    packed_positions = batches.pack_binary(
        positions, batches.lengths_to_offsets(frequencies)
    )
    yield [
        np.full(n_terms, segment),
        words.vocabulary,
        frequencies,
        packed_positions,
        *[pa.nulls(n_terms)] * 3,
    ]
    doc_starts = batches.lengths_to_offsets(words.counts + 1)[:-1]
    yield [
        np.full(n_docs, segment),
        *[pa.nulls(n_docs)] * 3,
        doc_ids,
        doc_starts,
        words.counts,
    ]


def _search_partition(
    slop: int, block: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Search a partition sorted so that each segment's documents and postings precede its windows."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in parts:
            segment = batch["segment"].to_numpy()
            is_window = batch["terms"].is_valid().to_numpy(zero_copy_only=False)
            run_starts = np.flatnonzero(
                batches.run_start_mask(
                    segment, is_window, np.arange(len(batch)) // block
                )
            )
            for start, end in pairwise([*run_starts, len(batch)]):
                yield (segment[start], is_window[start]), batch.slice(
                    start, end - start
                )

    index_rows = None
    for (_, is_window_run), run in groupby(iter_keyed_slices(), itemgetter(0)):
        if is_window_run:
            yield _search_segment(index_rows, map(itemgetter(1), run), slop)
        else:
            index_rows = pa.Table.from_batches(map(itemgetter(1), run))


def _search_segment(
    index_rows: pa.Table, window_blocks: Iterable[pa.RecordBatch], slop: int
) -> list:
    """Match blocks of windows against one segment's documents and query-term postings, and return the passages."""
    docs = index_rows.filter(index_rows["term"].is_null()).sort_by("first_position")
    postings = index_rows.filter(index_rows["term"].is_valid())
    posting_lists = _PostingLists(
        *batches.unpack_binary(postings["positions"], np.int32)
    )
    doc_starts = docs["first_position"].to_numpy()

    spans = [np.empty((3, 0), np.int64)]
    code_by_item = {}
    for windows in window_blocks:
        encoded_items = windows["item_id"].dictionary_encode(null_encoding="encode")
        item_codes = np.array(
            [
                code_by_item.setdefault(item, len(code_by_item))
                for item in encoded_items.dictionary.to_pylist()
            ]
        )
        phrases = windows["terms"]
        lengths = windows["terms"].value_lengths().to_numpy()
        for length in batches.distinct(lengths):
            window_idx = np.flatnonzero(lengths == length)
            term_ids = (
                pc.index_in(phrases.take(window_idx).flatten(), postings["term"])
                .fill_null(-1)
                .to_numpy()
            )
            term_ids = term_ids.astype(np.int64).reshape(-1, length)
            has_all_terms = (term_ids >= 0).all(1)
            phrase_item_codes = item_codes[
                encoded_items.indices.to_numpy()[window_idx[has_all_terms]]
            ]
            for phrase_idx, start, end in posting_lists.occurrences(
                term_ids[has_all_terms], slop
            ):
                in_same_doc = np.searchsorted(
                    doc_starts, start, "right"
                ) == np.searchsorted(doc_starts, end - 1, "right")
                span_key = phrase_item_codes[phrase_idx] * 2 + (end - start == length)
                spans.append(
                    _merge_overlapping_spans(
                        np.stack([span_key, start, end])[:, in_same_doc]
                    )
                )
    span_key, start, end = _merge_overlapping_spans(np.concatenate(spans, axis=1))
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    doc_columns = (
        docs[name].combine_chunks().take(doc_idx) for name in (*_DOCUMENT_KEY, "doc_id")
    )
    item_ids = pa.array(list(code_by_item), pa.string()).take(span_key // 2)
    return [
        *doc_columns,
        item_ids,
        start - doc_starts[doc_idx],
        end - doc_starts[doc_idx],
        span_key % 2 == 1,
    ]


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans that share a key. The input and output arrays have three rows: key, start and end."""
    if not spans.size:
        return spans
    key, start, end = spans[:, np.argsort(spans[0] << 32 | spans[1])]
    running_max_end = np.maximum.accumulate(key << 32 | end)
    run_starts = np.flatnonzero(
        np.insert((key << 32 | start)[1:] >= running_max_end[:-1], 0, True)
    )
    return np.stack(
        [key[run_starts], start[run_starts], np.maximum.reduceat(end, run_starts)]
    )


class _PostingLists:
    """A segment's posting lists, packed into one sorted array of ``term << 32 | position`` for binary search."""

    def __init__(self, positions: np.ndarray, offsets: np.ndarray):
        self._positions = positions
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        keys = np.repeat(np.arange(len(self._sizes)), self._sizes) << 32 | positions
        self._keys = np.concatenate([[-1 << 32], keys, [len(self._sizes) << 32]])

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (phrase index, start, end) for the shortest match around each rarest-term occurrence."""
        rarity_order = np.argsort(self._sizes[phrases], axis=1, kind="stable")
        rarest_terms = np.take_along_axis(phrases, rarity_order[:, :1], 1).ravel()
        batch_ids = np.cumsum(self._sizes[rarest_terms]) // _ANCHOR_BATCH_SIZE
        for batch_rows in np.split(
            np.arange(len(phrases)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            sizes = self._sizes[rarest_terms[batch_rows]]
            row = np.repeat(batch_rows, sizes)
            anchor = self._positions[
                batches.concat_ranges(self._offsets[rarest_terms[batch_rows]], sizes)
            ].astype(np.int64)
            for rank in range(1, phrases.shape[1]):
                term_offset = rarity_order[row, rank]
                shift = term_offset - rarity_order[row, 0]
                min_position = anchor + shift - slop * (shift < 0)
                in_range = (
                    self._next(phrases[row, term_offset], min_position)
                    <= min_position + slop
                )
                row, anchor = row[in_range], anchor[in_range]
            yield self._tightest(phrases, row, rarity_order[row, 0], anchor, slop)

    def _tightest(
        self,
        phrases: np.ndarray,
        row: np.ndarray,
        anchor_offset: np.ndarray,
        anchor: np.ndarray,
        slop: int,
    ):
        """Extend each anchor in both directions, one term at a time, and return the matches within ``slop``."""
        length = phrases.shape[1]
        first = anchor
        last = anchor
        max_span = length + slop
        for right, left in zip(range(length), reversed(range(length))):
            next_pos = np.minimum(
                self._next(phrases[row, right], last + 1), anchor + max_span
            )
            prev_pos = np.maximum(
                self._previous(phrases[row, left], first - 1), anchor - max_span
            )
            last = np.where(right > anchor_offset, next_pos, last)
            first = np.where(left < anchor_offset, prev_pos, first)
        within_slop = last - first < max_span
        return row[within_slop], first[within_slop], last[within_slop] + 1

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the term's first position at or after ``position``, or a large positive sentinel if none exists."""
        return self._keys[np.searchsorted(self._keys, (term << 32) + position)] - (
            term << 32
        )

    def _previous(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the term's last position at or before ``position``, or a large negative sentinel if none exists."""
        return self._keys[
            np.searchsorted(self._keys, (term << 32) + position, "right") - 1
        ] - (term << 32)
