import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratekeep.llm import jaccard, jobs, token_groups
from cratekeep.llm.jaccard import cluster_near_duplicates
from cratekeep.llm.shingles import find_unique_token_owners
from cratekeep.llm.token_groups import GroupMember, TokenGroup
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    assert_rows_equal,
    read_stored_rows,
)
from tests.results import assert_results_equal, get_expected_result


def reference_jaccard_clusters(
    docs: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        if doc_id is not None:
            shingles[doc_id] = {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size, 0) + 1)
                if words
            }
    components, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        if set_a and 100 * (overlap := len(set_a & set_b)) >= threshold_percent * (
            len(set_a) + len(set_b) - overlap
        ):
            link_counts[id_a], link_counts[id_b] = (
                link_counts[id_a] + 1,
                link_counts[id_b] + 1,
            )
            min_label, max_label = sorted((components[id_a], components[id_b]))
            if min_label != max_label:
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate clusters of exact duplicates and chained edits, with a shared header and shuffled ids."""
    rng, texts = random.Random(seed), []
    header = generate_text(rng, 25)
    for cluster_size in (1, 1, 2, 3, 10, 40, 120):
        cluster = [f"{header} {generate_text(rng, rng.randint(1, 120))}".split()]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster))
            for _ in range(rng.choice([0, 1, 1, 2])):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = generate_text(
                    rng, rng.randint(0, 1)
                ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    return list(zip(rng.sample(range(800), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "members", "counted"),
    [(3, 90, 4, True), (5, 80, 2, False), (1, 50, 7, True)],
)
def test_clusters_match_reference_regardless_of_group_size(
    crowded, monkeypatch, width, percent, members, counted
):
    monkeypatch.setattr(token_groups, "MAX_MEMBERS", members)
    short_docs = [
        (810, "Two words"),
        (811, "two\tWORDS "),
        (812, "words two"),
        (813, "É"),
        (814, "é"),
    ]
    docs = make_near_duplicate_corpus(width) + short_docs + make_edge_case_rows()
    result_df = cluster_near_duplicates(
        documents(crowded, docs), width, percent / 100, counted
    )
    assert_rows_equal(
        result_df,
        [
            row[: 3 + counted]
            for row in reference_jaccard_clusters(docs, width, percent)
        ],
    )


def test_clustering_many_near_duplicates_verifies_about_one_pair_per_group(
    spark, monkeypatch
):
    monkeypatch.setattr(token_groups, "MAX_MEMBERS", 10)
    pair_counts = []
    original_open = jaccard._open
    template = generate_text(random.Random(2), 60)
    monkeypatch.setattr(
        jaccard,
        "_open",
        lambda *args: pair_counts.append(args[1].count()) or original_open(*args),
    )
    docs_df = documents(
        spark, [(doc_id, f"{template} {doc_id}") for doc_id in range(1000)]
    )
    assert_rows_equal(
        cluster_near_duplicates(docs_df, count_links=False),
        [(doc_id, 57, 0) for doc_id in range(1000)],
    )
    assert sum(pair_counts) < 120


def test_counts_links_of_close_duplicates_without_pairwise_verification(
    crowded, monkeypatch
):
    monkeypatch.setattr(token_groups, "MAX_MEMBERS", 10)
    rng = random.Random(3)
    pair_counts = []
    original_open = jaccard._open
    monkeypatch.setattr(
        jaccard,
        "_open",
        lambda *args: pair_counts.append(args[1].count()) or original_open(*args),
    )
    base_words = generate_text(rng, 150).split()

    def make_variant(num_edits: int) -> str:
        edit_positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            generate_text(rng, 1) if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    close_variants = [make_variant(1) for _ in range(500)]
    docs = list(
        enumerate(
            [*close_variants, *close_variants[:20], make_variant(2), make_variant(3)]
        )
    )
    assert_rows_equal(
        cluster_near_duplicates(documents(crowded, docs), 3, 0.9),
        reference_jaccard_clusters(docs, 3, 90),
    )
    # Only the groups with the two less similar variants are compared with the ~50 others; all pairs would exceed 1200.
    assert sum(pair_counts) < 130


def test_scattered_outliers_are_grouped_apart_from_close_duplicates(monkeypatch):
    monkeypatch.setattr(token_groups, "MAX_MEMBERS", 20)
    rng, threshold = random.Random(6), Fraction(9, 10)

    def make_member(set_id: int, num_edits: int) -> GroupMember:
        tokens = [
            *rng.sample(range(100), 100 - num_edits),
            *range(100 * set_id, 100 * set_id + num_edits),
        ]
        return GroupMember(0, set_id, 1, np.sort(tokens))

    members = [
        make_member(set_id, 2 if set_id % 10 else 4) for set_id in range(1, 1001)
    ]
    groups = list(token_groups.partition(members, threshold))
    assert sorted(set_id for group in groups for set_id in group.set_ids) == list(
        range(1, 1001)
    )
    assert sum(not group.surrounds(np.arange(100), threshold) for group in groups) == 5


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sets(st.integers(0, 29), max_size=5), min_size=2, max_size=6),
    st.integers(5, 10),
)
def test_any_two_sets_near_the_same_core_meet_the_threshold(edits, threshold_tenths):
    core = set(range(20))
    threshold = Fraction(threshold_tenths, 10)

    def is_near_core(tokens: set) -> bool:
        return TokenGroup.of(
            [GroupMember(0, 0, 1, np.array(sorted(tokens)))]
        ).surrounds(np.arange(20), threshold)

    assert is_near_core(core)
    for set_a, set_b in combinations(
        filter(is_near_core, (core ^ edit for edit in edits)), 2
    ):
        assert Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold


def test_threshold_is_inclusive_and_group_is_bounded_by_its_union():
    def make_group(*token_sets):
        return TokenGroup.of(
            [
                GroupMember(0, set_id, 1, np.array(tokens))
                for set_id, tokens in enumerate(token_sets)
            ]
        )

    queries = make_group(range(10), range(20), range(30, 40))
    members = make_group(range(9), range(8), range(10, 20))
    assert np.argwhere(queries.links_to(members, Fraction(9, 10))).tolist() == [[0, 0]]


def test_bucket_compaction_preserves_shared_and_unique_tokens():
    chunks = (
        np.array(
            [
                [7, 100 + owner_id // 2 if owner_id < 40 else owner_id],
                [owner_id, owner_id],
            ]
        )
        for owner_id in range(50)
    )
    assert find_unique_token_owners(chunks, thinned_from=4).tolist() == list(
        range(40, 50)
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert_rows_equal(cluster_near_duplicates(documents(spark, [])), [])
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), threshold=0)


def test_sample_corpus_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.001"
    result_df = jobs.similarity_components(spark, str(data_dir), count_links=True)
    assert_rows_equal(
        result_df,
        reference_jaccard_clusters(
            read_stored_rows(data_dir, "documents", "doc_id", "text"), 3, 90
        ),
    )
    assert_results_equal(
        result_df, get_expected_result(str(data_dir), "counted_similarity_links")
    )
    assert_results_equal(
        jobs.similarity_components(spark, str(data_dir)),
        get_expected_result(str(data_dir), "similarity_components"),
    )
