"""Test phrase counts and collocations against a brute-force Python reference. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from cratekeep.llm import collocations, jobs, phrase_counts
from cratekeep.llm.phrase_counts import ChunkDictionary
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
)
from tests.results import (
    assert_results_equal,
    get_expected_result,
    iter_plan_nodes,
    rows,
    session_without_broadcast,
)
from tests.shelf import create_df

PHRASES = [
    "New York",
    "new york city hall",
    "once upon a time there was",
    "É é",
    "ha ha ha ha ha ha ha",
    "😀 a",
    "～ a",
]


def create_texts_df(spark, records):
    """Create a DataFrame of (lang, text) rows, with extra columns whose names collide with the operator's."""
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "owned",
        "frequency",
        "phrase",
        "count",
        "rank",
        "a",
        "n",
    ]
    return create_df(spark, "lang string, text string", records).withColumns(
        dict.fromkeys(extra_columns, lit(0))
    )


def make_corpus() -> list[tuple]:
    rng = random.Random(8)
    separators = [" "] * 25 + ["  ", "\t", *".,;:!?\n\v\f\r", "-", "\N{NO-BREAK SPACE}"]
    records = []
    for _ in range(120):
        words = rng.choices([*"aabbcde", *PHRASES], k=rng.randint(0, 40))
        records.append(
            (
                rng.choice(["en", "de", None, "und"]),
                "".join(w + rng.choice(separators) for w in words),
            )
        )
    return [
        *records,
        *records[:10],
        *(("en", text) for _, text in make_edge_case_rows()),
        ("xx", "alone"),
        ("yy", "..."),
    ]


def count_phrases(records: list[tuple], max_words: int = 5) -> Counter:
    counts = Counter()
    for lang, text in records:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            ngrams = (
                words[i : i + size]
                for size in range(1, max_words + 1)
                for i in range(len(words) - size + 1)
            )
            counts.update((lang or "und", *ngram) for ngram in ngrams)
    return counts


def reference_collocations(
    records: list[tuple], min_count: int, absorbed_percent: int
) -> list[tuple]:
    counts = count_phrases(records)
    totals = Counter()
    results = []
    for (lang, *words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = [
        (key[0], " ".join(key[1:]), freq)
        for key, freq in counts.items()
        if len(key) > 2 and freq >= min_count
    ]
    for lang, phrase, freq in candidates:
        others = (
            (other, other_freq)
            for other_lang, other, other_freq in candidates
            if other_lang == lang and other != phrase
        )
        if all(
            100 * other_freq < absorbed_percent * freq
            for other, other_freq in others
            if f" {phrase} " in f" {other} "
        ):
            words = phrase.split(" ")
            split_counts = [
                (counts[lang, *words[:i]], counts[lang, *words[i:]])
                for i in range(1, len(words))
            ]
            scored_splits = [
                (
                    left,
                    right,
                    totals[lang],
                    1000 * freq * totals[lang] // (left * right),
                )
                for left, right in split_counts
            ]
            results.append(
                (lang, phrase, freq, *min(scored_splits, key=lambda split: split[-1]))
            )
    return results


@pytest.mark.parametrize(
    ("window", "modulus", "sieve_bytes"), [(4, 1, 8), (4, 3, 1 << 20), (2, 2, 16)]
)
def test_counts_are_exact_regardless_of_chunk_boundaries_and_sieve_size(
    spark, window, modulus, sieve_bytes
):
    dictionary = ChunkDictionary.parse(
        create_texts_df(spark, make_corpus()), window, modulus
    )
    counts = count_phrases(make_corpus(), window + 1).items()
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in counts
        if count >= 3
    ]
    assert_rows_equal(dictionary.frequent_phrases(3, sieve_bytes), expected)


@pytest.mark.parametrize(
    ("weight", "sieve_bytes"), [(1, 8), (1, 512), (10**6, 1 << 20)]
)
def test_counts_are_exact_with_few_buckets_or_many_bucket_blocks(
    spark, weight, sieve_bytes
):
    chunks_df = ChunkDictionary.parse(create_texts_df(spark, make_corpus())).chunks
    weighted_chunk_df = create_df(
        spark,
        "lang string, text string, owned int, frequency long",
        [("zz", "la di da", 3, weight)],
    )
    counts = count_phrases(make_corpus()) + Counter(
        dict.fromkeys(count_phrases([("zz", "la di da")]), weight)
    )
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in counts.items()
        if count >= 6
    ]
    assert_rows_equal(
        ChunkDictionary(chunks_df.union(weighted_chunk_df), 4).frequent_phrases(
            6, sieve_bytes
        ),
        expected,
    )


@pytest.mark.parametrize("vocabulary", [200, 18])
def test_rare_bigrams_and_trigrams_with_frequent_subphrases_are_not_shuffled(
    spark, monkeypatch, vocabulary
):
    rng = random.Random(5)
    original_stored = phrase_counts.stored
    shuffle_counts = []
    records = [
        ("en", " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(100)))
        for _ in range(200)
    ]
    dictionary = ChunkDictionary.parse(
        create_texts_df(session_without_broadcast(spark), records)
    )

    def record_shuffle_and_store(df):
        df.toArrow()
        exchanges = (
            node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange"
        )
        shuffle_counts.extend(
            node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
        )
        return original_stored(df)

    monkeypatch.setattr(phrase_counts, "stored", record_shuffle_and_store)
    num_frequent = dictionary.frequent_phrases(40).count()
    assert num_frequent == sum(count >= 40 for count in count_phrases(records).values())
    assert num_frequent <= sum(shuffle_counts) < 4 * num_frequent


def test_repeated_passages_share_chunks_and_chunks_are_prefix_free(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 400)
    records = [
        ("en", f"{generate_text(rng, prefix_length)} {passage} {generate_text(rng, 3)}")
        for prefix_length in range(1, 21)
    ]
    chunks = rows(
        ChunkDictionary.parse(create_texts_df(spark, records), modulus=8).chunks,
        "text",
        "owned",
        "frequency",
    )
    assert sum(owned for _, owned, frequency in chunks if frequency == 20) > 340
    assert sum(owned * frequency for _, owned, frequency in chunks) == sum(
        len(text.split()) for _, text in records
    )
    overlapping_chunks = [
        text for text, owned, _ in chunks if owned < len(text.split())
    ]
    assert not [
        text
        for text in overlapping_chunks
        for other, _, _ in chunks
        if other.startswith(f"{text} ")
    ]


@pytest.mark.parametrize("percent", [100, 60])
def test_scores_and_ranks_match_reference(crowded, percent):
    scored_df = collocations.mine_collocations(
        create_texts_df(crowded, make_corpus()), min_count=5, absorbed_percent=percent
    )
    expected = sorted(
        reference_collocations(make_corpus(), 5, percent),
        key=lambda row: (-row[-1], -row[2], row[1].encode()),
    )
    assert_rows_equal(scored_df, expected)
    top_by_lang = (
        [row for row in expected if row[0] == lang][:7] for lang in ("en", "de", "und")
    )
    expected_top = [
        (row[0], rank, *row[1:])
        for lang_rows in top_by_lang
        for rank, row in enumerate(lang_rows, start=1)
    ]
    assert_rows_equal(collocations.top_collocations(scored_df, 7), expected_top)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 10**13 + 7
    left_count = 3 * 10**14 + 1
    right_count = 10**14 - 1
    total_words = 10**16 + 3
    counts = [
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
        ("en", "x y", 2, phrase_count),
    ]
    frequent_df = create_df(
        spark, "lang string, phrase string, size int, count long", counts
    )
    scored_df = collocations.score_phrases(
        frequent_df, create_df(spark, "lang string, n long", [("en", total_words)])
    )
    assert rows(scored_df, "score") == [
        (1000 * phrase_count * total_words // (left_count * right_count),)
    ]


@pytest.mark.parametrize("values", [[], [("en", None), (None, "")]])
def test_input_without_words_has_no_collocations(spark, values):
    assert collocations.top_collocations(
        collocations.mine_collocations(create_texts_df(spark, values), min_count=1), 5
    ).isEmpty()


def test_ranking_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = get_expected_result(data_dir, "strongest_collocations")
    assert len(expected) > 50
    assert_results_equal(jobs.strongest_collocations(spark, data_dir), expected)
