"""Test that the operators process a synthetic 20 MB document without truncating it."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cratekeep.llm import (
    batches,
    bpe,
    jaccard,
    jobs,
    personal_data,
    repeats,
    secret_scans,
    toxicity,
)
from cratekeep.llm.corpus import get_tokenizer_path
from cratekeep.llm.decontamination import PositionalIndex
from cratekeep.llm.phrase_counts import ChunkDictionary
from cratekeep.llm.scratch import stored
from cratekeep.llm.source_divergence import deduplicate_texts, count_terms
from cratekeep.llm.text_statistics import compute_text_statistics
from cratekeep.llm.token_counts import (
    UnigramTokenCounter,
    UnigramVocabulary,
    count_tokens,
)
from cratekeep.llm.token_ids import TokenEncoder
from cratekeep.llm.token_store import TokenStore
from tests.llm.corpora import generate_text
from tests.results import rows
from tests.shelf import create_df

LINE = generate_text(random.Random(3), 1000) + "\n"
WORDS_PER_LINE = 1000
ENDING = "the very last password=tr0ub4dor"
NUM_LINES = 20_000_000 // len(LINE)


@pytest.fixture(scope="module")
def docs(spark):
    line_df = create_df(
        spark,
        "doc_id long, lang string, source string, line string",
        [(1, "en", "web", LINE)],
    )
    return stored(
        line_df.selectExpr(
            "* EXCEPT (line)", f"concat(repeat(line, {NUM_LINES}), '{ENDING}') AS text"
        )
    )


def test_counts_all_words(docs):
    num_words = NUM_LINES * WORDS_PER_LINE + 4
    assert rows(compute_text_statistics(docs), "n_words", "n_dup_lines") == [
        (num_words, NUM_LINES - 1)
    ]
    assert rows(ChunkDictionary.parse(docs).word_totals()) == [("en", num_words)]
    assert rows(count_terms(deduplicate_texts(docs), 1).selectExpr("sum(count)")) == [
        (num_words + 3,)
    ]


def test_finds_content_at_end_of_text(spark, docs):
    assert rows(repeats.remove_duplicate_spans(docs), "text") == [(LINE + ENDING,)]
    assert rows(secret_scans.mask_secrets(docs).selectExpr("right(text, 13)")) == [
        ("last [SECRET]",)
    ]
    passages_df = PositionalIndex.build(docs).search(
        create_df(spark, "item_id long, text string", [(7, "the very last")])
    )
    assert rows(passages_df, "start") == [(NUM_LINES * WORDS_PER_LINE,)]


def test_preserves_all_bpe_tokens(docs, tmp_path):
    reference_tokenizer = Tokenizer.from_file(path := get_tokenizer_path(jobs.BPE_FILE))
    num_tokens = NUM_LINES * len(reference_tokenizer.encode(LINE)) + len(
        reference_tokenizer.encode(ENDING)
    )
    assert rows(bpe.round_trip(docs, bpe.BytePairTokenizer(path)), "n_tokens") == [
        (num_tokens,)
    ]
    store = TokenStore.write(docs, str(tmp_path), TokenEncoder(path), end_id=2)
    assert rows(store.tokens(num_tokens - 1, num_tokens + 5)) == [
        (num_tokens - 1, reference_tokenizer.encode(ENDING).ids[-1]),
        (num_tokens, 2),
    ]


def test_counts_all_unigram_tokens(docs):
    vocabulary = UnigramVocabulary.load(get_tokenizer_path(jobs.UNIGRAM_FILE))
    one_line_count, two_line_count = UnigramTokenCounter(vocabulary).count(
        pa.array([LINE + ENDING, LINE + LINE + ENDING])
    )
    assert rows(count_tokens(docs, vocabulary), "n_tokens") == [
        (one_line_count + (NUM_LINES - 1) * (two_line_count - one_line_count),)
    ]


def test_toxicity_features_include_lexicon_matches_at_end_of_text(docs):
    lexicon = toxicity.Lexicon(
        ["very", "last"], pa.array([], pa.string()), np.zeros((1, 0))
    )
    features_df = batches.map_texts(
        docs, lambda texts: [lexicon.features(texts)], "features array<double>"
    )
    assert rows(features_df.selectExpr("features[0]")) == [
        (pytest.approx(2 / (NUM_LINES * WORDS_PER_LINE + 4)),)
    ]


def test_compares_all_shingles(spark, docs):
    short_doc_df = create_df(
        spark, "doc_id long, text string", [(2, LINE + LINE + ENDING)]
    )
    clusters_df = jaccard.cluster_near_duplicates(
        docs.select("doc_id", "text").union(short_doc_df), 3, 1.0, False
    )
    assert (
        rows(clusters_df, "n_shingles", "component_id") == [(WORDS_PER_LINE + 4, 1)] * 2
    )


def test_masks_pii_at_end_of_text(docs):
    with_email_df = docs.selectExpr("concat(text, ' from jo@example.org') AS text")
    masked_df = personal_data.fit(with_email_df).mask(with_email_df)
    assert rows(masked_df.selectExpr("substring_index(text, ' from ', -1)")) == [
        ("[PERSONAL]",)
    ]
