"""Source divergence tests against a dense pure-Python reference. All texts and source names are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cratekeep.llm import jobs
from cratekeep.llm.source_divergence import (
    SourceProfiles,
    deduplicate_texts,
    sparse_l1_distances,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    assert_rows_equal,
)
from tests.results import assert_results_equal, get_expected_result, rows
from tests.shelf import create_df

WORDS = "the The THE of und É é naïve 中文 😀 x y z ～ ab AB Ab q".split()


def create_sources_df(spark, records):
    """Create a (lang, source, text) DataFrame with extra columns whose names collide with the operator's own."""
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "holders",
        "count",
        "share",
        "rank",
        "copies",
    ]
    return create_df(
        spark, "lang string, source string, text string", records
    ).withColumns(dict.fromkeys(extra_columns, lit(0)))


def make_corpus() -> list[tuple]:
    rng = random.Random(5)
    sources = ["a", "b", "c", "d", "É", "😀", "～", "", None]
    records = []
    for _ in range(150):
        lang = rng.choice(["en", "en", "de", None, ""])
        source = rng.choice(sources)
        words = rng.choices(
            WORDS[: 6 + sources.index(source) * 2], k=rng.randint(0, 12)
        )
        records.append(
            (lang, source, "".join(word + rng.choice(" 1_\n[") for word in words))
        )
    duplicates = [("en", rng.choice("ab"), "one text copied, copied often")] * 40 + [
        ("en", "b", "copied")
    ] * 40
    edge_cases = [("en", "odd", text) for _, text in make_edge_case_rows()]
    return [
        *records,
        *duplicates,
        *edge_cases,
        ("en", "mute", None),
        ("xx", "a", "rare"),
        ("xx", "b", ""),
        ("yy", "alone", "q"),
    ]


def reference_divergence(
    records: list[tuple], min_documents: int, smoothing: int, top: int
) -> tuple[list[tuple], list[tuple]]:
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in records:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        doc_freqs[lang or ""].update(set(terms))
        term_counts[lang or ""][source or ""].update(terms)

    def compute_distribution(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] + smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocabulary
        }

    def rank_items(group_key: tuple, items: dict[str, int]) -> list[tuple]:
        sorted_items = sorted(
            items.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [
            (*group_key, *item, rank) for rank, item in enumerate(sorted_items, start=1)
        ]

    distance_rows, top_term_rows = [], []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_distribution = compute_distribution(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        source_distributions = {
            source: compute_distribution(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in source_distributions.items():
            distances = {
                other: sum(abs(p[term] - q[term]) for term in vocabulary)
                for other, q in source_distributions.items()
                if other != source
            }
            excess_shares = {
                term: p[term] - lang_distribution[term]
                for term in vocabulary
                if counts_by_source[source][term] and p[term] > lang_distribution[term]
            }
            distance_rows += rank_items((lang, source), distances)
            top_term_rows += rank_items((lang, source), excess_shares)[:top]
    return distance_rows, top_term_rows


def test_distances_and_top_terms_match_dense_reference_regardless_of_block_size(
    crowded,
):
    profiles = SourceProfiles.of(
        create_sources_df(crowded, make_corpus()), min_documents=3, smoothing=2
    )
    expected_distances, expected_terms = reference_divergence(
        make_corpus(), 3, 2, top=4
    )
    assert ("xx", "a", "b", 0, 1) in expected_distances
    assert_rows_equal(profiles.distances(), expected_distances)
    assert_rows_equal(
        profiles.distances(sources_per_block=3, entries_per_slab=10), expected_distances
    )
    assert_rows_equal(profiles.telling_terms(4), expected_terms)


def test_deduplicates_identical_texts_within_language(spark):
    records = [("en", "a", "same")] * 3 + [
        ("en", "b", "same"),
        ("de", "a", "same"),
        (None, None, None),
        ("", "", ""),
    ]
    deduplicated_df = deduplicate_texts(create_sources_df(spark, records))
    assert deduplicated_df.count() == 3
    expected = [
        ("", "", "", 2),
        ("de", "same", "a", 1),
        ("en", "same", "a", 3),
        ("en", "same", "b", 1),
    ]
    assert (
        rows(deduplicated_df.selectExpr("lang", "text", "inline(holders)")) == expected
    )


@pytest.mark.parametrize("density", [0, 0.1, 0.6, 1])
def test_sparse_l1_distances_match_dense_reference(density):
    rng = np.random.default_rng(3)
    baselines = rng.integers(1, 50, 7)
    source_ids, term_ids = np.nonzero(rng.random((7, 30)) < density)
    dense = np.repeat(baselines[:, None], 30, axis=1)
    dense[source_ids, term_ids] += rng.integers(0, 60, len(source_ids))
    expected = np.abs(dense[:, None] - dense).sum(2)
    assert (
        sparse_l1_distances(
            baselines, source_ids, term_ids, dense[source_ids, term_ids], 30
        )
        == expected
    ).all()


def test_empty_input_returns_empty_results(spark):
    profiles = SourceProfiles.of(create_sources_df(spark, []))
    assert profiles.distances().isEmpty() and profiles.telling_terms().isEmpty()


def test_report_matches_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    assert_results_equal(
        jobs.source_divergence_report(spark, sf_dir),
        get_expected_result(sf_dir, "source_divergence_report"),
    )
