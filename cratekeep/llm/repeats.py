"""Span-level text deduplication across a corpus, by hashing normalised units.

A unit is a line or a paragraph, compared by its lower-cased words. Only digests and offsets are shuffled. The
first-ranked occurrence of each digest is kept, and the others are removed from the original texts.

That alone would miss a passage copied into the middle of a line, so selected word n-grams are also units. Selection
is content-defined (winnowing; Schleimer, Wilkerson and Aiken, 2003), so every copy of a long passage yields the
same fingerprints regardless of its offset.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from cratekeep.functions.sql import columns
from cratekeep.llm import batches, spans
from cratekeep.llm.batches import TokenizedTexts
from cratekeep.llm.scratch import stored
from cratekeep.operators.skew import HotKeys

# 96 bits in total, so a hash collision is unlikely even among a trillion units.
_DIGEST_COLUMNS = ["digest", "digest_end"]
_UNIT_SCHEMA = (
    "digest long, digest_end int, start int, end int, again boolean, passage boolean"
)
_MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class DedupUnits:
    """Configuration for splitting text into deduplication units.

    A unit is a non-blank line, or a run of such lines if ``paragraphs`` is set. Set ``min_chars`` to exempt shorter
    units, such as headings. A passage shared by two documents is always detected if it has at least ``passage_words``
    words, and never below two thirds of that; at most a third of that many words remain at either end. Set
    ``passage_words`` to None to disable passage detection.
    """

    paragraphs: bool = False
    min_chars: int = 0
    passage_words: int | None = 50

    def of(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return each unit's text index, digest, span, within-text duplicate flag and passage flag, as arrays."""
        words = TokenizedTexts(texts)
        lower_vocab = pc.utf8_lower(words.vocabulary)
        hashes = batches.hash_strings(lower_vocab)[words.ids]
        hash_lanes = (hashes, batches.splitmix64(hashes))
        unit_groups = [
            self._blocks(
                words, hash_lanes, pc.utf8_length(lower_vocab).to_numpy()[words.ids]
            )
        ]
        if self.passage_words:
            unit_groups.append(self._passages(words, hash_lanes))
        text_indices, digest, digest_end, start, end, is_duplicate = map(
            np.concatenate, zip(*unit_groups)
        )
        is_passage = np.arange(len(text_indices)) >= len(unit_groups[0][0])

        continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
        text_start, start, end = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (words.offsets[text_indices], start, end)
        )
        return [
            text_indices,
            digest.view(np.int64),
            digest_end.astype(np.int32),
            start - text_start,
            end - text_start,
            is_duplicate,
            is_passage,
        ]

    def _blocks(
        self,
        words: TokenizedTexts,
        hash_lanes: tuple[np.ndarray, ...],
        word_lengths: np.ndarray,
    ) -> list[np.ndarray]:
        """Extract line or paragraph units, including their trailing line breaks."""
        newlines = np.flatnonzero(words.data == ord("\n"))
        min_line_gap = 1 + self.paragraphs
        line_numbers = np.searchsorted(newlines, words.starts)
        block_starts = np.flatnonzero(
            batches.run_start_mask(words.owner)
            | (np.diff(line_numbers, prepend=0) >= min_line_gap)
        )
        lengths = np.diff(block_starts, append=len(line_numbers))
        text_indices = words.owner[block_starts]
        digests = [batches.hash_runs(lane, lengths) for lane in hash_lanes]
        start = np.insert(newlines + 1, 0, 0)[line_numbers[block_starts]]
        last_newline = newlines.take(
            line_numbers[block_starts + lengths - 1] + min_line_gap - 1, mode="clip"
        )
        end = np.minimum(last_newline + 1, words.offsets[text_indices + 1] - 1)
        is_duplicate = np.ones(len(block_starts), bool)
        is_duplicate[
            np.unique(digests[0] ^ batches.splitmix64(text_indices), return_index=True)[
                1
            ]
        ] = False
        char_offsets = batches.lengths_to_offsets(word_lengths + 1)
        meets_min_chars = (
            char_offsets[block_starts + lengths] - char_offsets[block_starts]
            > self.min_chars
        )
        return [
            column[meets_min_chars]
            for column in (text_indices, *digests, start, end, is_duplicate)
        ]

    def _passages(
        self, words: TokenizedTexts, hash_lanes: tuple[np.ndarray, ...]
    ) -> list[np.ndarray]:
        """Extract passage units by winnowing: select the minimum-hash n-gram in each window of ``passage_words``."""
        ngram_size = -(-2 * self.passage_words // 3)
        digests = [batches.window_hashes(lane, ngram_size) for lane in hash_lanes]
        shifts = range(1, self.passage_words - ngram_size + 1)
        window_min = digests[0].copy()
        for shift in shifts:
            np.minimum(window_min[:-shift], digests[0][shift:], out=window_min[:-shift])
        window_min[~words.starts_window(self.passage_words)] = 0
        is_selected = digests[0] == window_min
        for shift in shifts:
            is_selected[shift:] |= digests[0][shift:] == window_min[:-shift]
        indices = np.flatnonzero(is_selected)
        end = words.ends[indices + ngram_size - 1]
        end = end + (words.data[end] == ord(" "))
        return [
            words.owner[indices],
            *(digest[indices] for digest in digests),
            words.starts[indices],
            end,
            np.zeros(len(indices), bool),
        ]


def remove_duplicate_spans(
    docs: DataFrame, units: DedupUnits = DedupUnits(), rank: str | None = None
) -> DataFrame:
    """Return one row per input row with ``doc_id``, the deduplicated ``text`` and the ``removed`` original spans.

    ``removed_chars`` is the total length removed, of which ``passage_chars`` matched long passages in earlier documents.
    Documents are ordered by the ``rank`` expression (nulls first), then by id (nulls last). A line is kept only at its
    first occurrence in the first document containing it; a passage is kept everywhere in that document. Tied rows,
    such as duplicate rows, are not deduplicated against each other. Null and empty texts are unchanged. Each text is
    processed by a single task, which needs about 20 times its size in memory. Other columns are used only by ``rank``.
    """
    id_order = f"coalesce(bigint(doc_id), {_MAX_ID})"
    ranked_df = batches.select_with_text(
        docs.withColumns(
            {"place": expr(f"struct({rank}, {id_order})" if rank else id_order)}
        ),
        "doc_id",
        "place",
    ).withColumn("text_hash", xxhash64("text"))
    join_keys = ["place", "text_hash"]

    def extract_units(record_batches):
        for batch, texts in batches.iter_slices(record_batches):
            text_indices, *unit_columns = units.of(texts)
            yield *(batch[name].take(text_indices) for name in join_keys), *unit_columns

    schema = StructType(
        [
            *(ranked_df.schema[name] for name in join_keys),
            *StructType.fromDDL(_UNIT_SCHEMA),
        ]
    )
    occurrences_df = stored(
        batches.map_batches(ranked_df.drop("doc_id"), extract_units, schema)
    )
    duplicates_df = stored(
        occurrences_df.groupBy(*_DIGEST_COLUMNS)
        .agg(*columns("min(place) AS earliest", "count(*) AS copies"))
        .where("copies > 1")
    )
    removed_spans_df = (
        HotKeys.of(duplicates_df, *_DIGEST_COLUMNS, weight="copies")
        .join(occurrences_df, duplicates_df, _DIGEST_COLUMNS, by="place, start")
        .where("again OR place > earliest")
        .groupBy(*join_keys)
        .agg(*columns("collect_set(struct(start, end, passage)) AS cuts"))
        .selectExpr(
            *join_keys,
            f"{spans.merge_spans('cuts')} AS removed",
            f"{_total_span_length(spans.merge_spans('filter(cuts, cut -> cut.passage)'))} AS passage_chars",
        )
    )
    return (
        ranked_df.join(stored(removed_spans_df), join_keys, "left")
        .withColumn("removed", expr("coalesce(removed, array())"))
        .selectExpr(
            "doc_id",
            f"{spans.mask_spans('text', 'removed', '')} AS text",
            "removed",
            f"{_total_span_length('removed')} AS removed_chars",
            "coalesce(passage_chars, 0) AS passage_chars",
        )
    )


def _total_span_length(disjoint_spans: str) -> str:
    return f"aggregate({disjoint_spans}, 0L, (total, span) -> total + span.end - span.start)"
