import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers
from tokenizers.normalizers import Lowercase

from cratekeep.llm import jobs
from cratekeep.llm.corpus import get_tokenizer_path
from cratekeep.llm.token_counts import (
    UnigramTokenCounter,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    assert_rows_equal,
    read_stored_rows,
)


def build_reference_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    reserved_tokens = [
        (name, 0.0) for name in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*reserved_tokens, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.fixture(scope="module")
def vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary.load(get_tokenizer_path(jobs.UNIGRAM_FILE))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("aabbé ▁😀\n", max_size=14), min_size=1, max_size=5),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, texts
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    tokenizer = build_reference_tokenizer(vocabulary)
    assert UnigramTokenCounter(vocabulary).count(pa.array(texts)).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_tie_break_prefers_path_with_longer_last_piece():
    assert (
        UnigramTokenCounter(
            UnigramVocabulary({"▁": -1, "a": -1, "b": -1, "ab": -2})
        ).count_word("ab")
        == 2
    )
    assert (
        UnigramTokenCounter(
            UnigramVocabulary({"▁": -1, "a": -1, "bc": -1, "▁ab": -2, "c": -1})
        ).count_word("abc")
        == 3
    )


def test_loads_unigram_file_and_rejects_other_models(tmp_path):
    build_reference_tokenizer(UnigramVocabulary({"▁a": -1.0})).save(
        str(tmp_path / "unigram.json")
    )
    counter = UnigramTokenCounter(
        UnigramVocabulary.load(str(tmp_path / "unigram.json"))
    )
    assert counter.count(pa.array(["a axyz"])).tolist() == [3]
    with pytest.raises(ValueError, match="no piece scores"):
        UnigramVocabulary.load(get_tokenizer_path(jobs.BPE_FILE))


def test_rejects_tokenizer_file_with_normalizer(tmp_path):
    tokenizer = build_reference_tokenizer(UnigramVocabulary({"▁hello": -1.0}))
    tokenizer.normalizer = Lowercase()
    tokenizer.save(str(tmp_path / "lowering.json"))
    with pytest.raises(ValueError, match="not supported"):
        UnigramVocabulary.load(str(tmp_path / "lowering.json"))


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary):
    tokenizer = build_reference_tokenizer(vocabulary)
    expected = [
        (doc_id, len(tokenizer.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        count_tokens(documents(spark, make_edge_case_rows()), vocabulary), expected
    )
    assert_rows_equal(count_tokens(documents(spark, []), vocabulary), [])


def test_job_matches_reference_tokenizer_on_sample_corpus(spark, vocabulary, data_root):
    tokenizer = build_reference_tokenizer(vocabulary)
    docs = read_stored_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    expected = [(doc_id, len(tokenizer.encode(text))) for doc_id, text in docs]
    assert_rows_equal(
        jobs.unigram_token_counts(spark, str(data_root / "sf0.001")), expected
    )
