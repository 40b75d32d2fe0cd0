import random
import re
from hashlib import sha256

import pytest

from cratekeep.llm import jobs
from cratekeep.llm.decontamination import PositionalIndex, summarize_contamination
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    assert_rows_equal,
    read_stored_rows,
)
from tests.results import rows
from tests.shelf import create_df

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_decontamination(
    docs: list[tuple], items: list[tuple], window_size: int, slop: int
) -> list[tuple]:
    windows_by_first_word = {}
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for i in range(max(len(words) - window_size, 0) + 1):
            windows_by_first_word.setdefault(words[i], []).append(
                (str(item_id), words[i : i + window_size])
            )
    result = []
    non_null_ids = {str(item_id) for item_id, _ in items if item_id is not None}
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        exact_ids = set()
        near_ids = set()
        for i, word in enumerate(words):
            for item_id, window in windows_by_first_word.get(word, []):
                remaining_words = iter(words[i : i + len(window) + slop])
                if words[i : i + len(window)] == window:
                    matched_positions.update(range(i, i + len(window)))
                    exact_ids.add(item_id)
                elif all(term in remaining_words for term in window):
                    near_ids.add(item_id)
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(exact_ids & non_null_ids),
                sorted(near_ids & non_null_ids - exact_ids),
                bool(matched_positions),
            )
        )
    return result


@pytest.mark.parametrize(("slop", "broadcast_bytes"), [(0, 0), (2, 10_000)])
def test_search_across_many_segments_and_blocks_matches_reference(
    crowded, slop, broadcast_bytes
):
    rng = random.Random(13)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice(" ,_\n") for _ in range(num_words)
        )

    docs = [
        (doc_id, random_text(doc_id % 40)) for doc_id in range(150)
    ] + make_edge_case_rows()
    items = [(item_id, random_text(3 + item_id % 9)) for item_id in range(14)]
    items += [
        items[3],
        (20, None),
        (21, "?!"),
        (None, "a"),
        (22, "a word that no text has"),
        (23, "HAS no-id"),
    ]
    index = PositionalIndex.build(documents(crowded, docs), segment_bytes=900)
    passages_df = index.search(
        create_df(crowded, ITEMS_SCHEMA, items), 5, slop, 25, broadcast_bytes
    )
    assert_rows_equal(
        summarize_contamination(index, passages_df),
        reference_decontamination(docs, items, 5, slop),
    )


def test_passages_use_word_offsets_and_do_not_span_documents(spark):
    docs = [
        (1, "x one two"),
        (2, "three four"),
        (3, "x y One, two; three four."),
        (4, "one x two three"),
    ]
    index = PositionalIndex.build(documents(spark, docs).coalesce(1))
    passages_df = index.search(
        create_df(spark, ITEMS_SCHEMA, [(9, "one two three four")]), window=3, slop=1
    )
    assert rows(passages_df, "doc_id", "item_id", "start", "end", "exact") == [
        (3, "9", 2, 6, True),
        (4, "9", 0, 4, False),
    ]


def test_item_with_null_id_still_flags_contamination(spark):
    index = PositionalIndex.build(documents(spark, [(1, "x one two"), (2, "two one")]))
    passages_df = index.search(create_df(spark, ITEMS_SCHEMA, [(None, "one two")]))
    assert_rows_equal(
        summarize_contamination(index, passages_df),
        [(1, 3, 2, [], [], True), (2, 2, 0, [], [], False)],
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    index = PositionalIndex.build(documents(spark, docs))
    assert_rows_equal(
        summarize_contamination(
            index, index.search(create_df(spark, ITEMS_SCHEMA, items))
        ),
        reference_decontamination(docs, items, 10, 0),
    )


def test_sample_corpus_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *id_and_counts,
            len(exact_ids),
            sha256(",".join(exact_ids).encode()).hexdigest(),
            contaminated,
            len(near_ids),
        )
        for *id_and_counts, exact_ids, near_ids, contaminated in reference_decontamination(
            docs, items, 10, 2
        )
    ]
    assert any(row[5] for row in expected)
    assert_rows_equal(jobs.benchmark_contamination(spark, str(data_dir)), expected)
