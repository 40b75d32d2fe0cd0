"""Token store and wavelet matrix tests against Python lists and the tokenizers library. All texts are synthetic."""

import json
import random
import string
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cratekeep.llm import jobs
from cratekeep.llm.corpus import get_tokenizer_path
from cratekeep.llm.token_ids import TokenEncoder
from cratekeep.llm.token_store import Shard, TokenStore
from cratekeep.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    assert_rows_equal,
    read_stored_rows,
)
from tests.results import rows

EOS_TOKEN_ID = 2
FRAGMENTS = [
    *" \n\t.,'sStAZ09éÉßÿİΣ中😀\u0085  ",
    "é",
    "'re",
    "<|endoftext|>",
    " Word",
    "  ",
]


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    return TokenEncoder(get_tokenizer_path(jobs.BPE_FILE))


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BPE_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def build_and_verify_matrix(sequence: np.ndarray) -> WaveletMatrix:
    matrix = WaveletMatrix.of(sequence)
    positions = np.arange(len(sequence) + 1)
    assert (
        matrix.decode().tolist()
        == matrix.access(positions[:-1]).tolist()
        == sequence.tolist()
    )
    assert +Counter(
        dict(zip(matrix.symbols.tolist(), matrix.counts().tolist()))
    ) == Counter(sequence.tolist())
    for symbol in {0, 1, 7, 70_001, *sequence[:3].tolist()}:
        assert (
            matrix.occurrences(symbol).tolist()
            == np.flatnonzero(sequence == symbol).tolist()
        )
        assert matrix.rank(symbol, positions).tolist() == [
            0,
            *np.cumsum(sequence == symbol).tolist(),
        ]
    return matrix


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.integers(0, 9) | st.integers(0, 70_000), max_size=80))
def test_wavelet_matrix_queries_match_list_reference(values):
    build_and_verify_matrix(np.array(values, np.int32))


@pytest.mark.parametrize("size", [63, 64, 511, 512, 513, 1024])
def test_bit_planes_at_word_and_block_boundaries(size):
    build_and_verify_matrix(np.full(size, 7))
    build_and_verify_matrix(np.random.default_rng(size).integers(0, 4, size))


def test_wavelet_matrix_size_is_within_one_bit_per_symbol_of_entropy():
    sequence = np.minimum(np.random.default_rng(0).zipf(1.7, 150_000), 5000)
    counts = np.unique(sequence, return_counts=True)[1]
    entropy = -(counts * np.log2(counts / len(sequence))).sum()
    assert (
        entropy
        <= sum(plane.size for plane in build_and_verify_matrix(sequence).planes)
        < entropy + len(sequence)
    )
    with pytest.raises(IndexError):
        WaveletMatrix.of(sequence).access(np.array([len(sequence)]))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "unknown layout"]
)
def test_token_ids_match_reference_tokenizer_on_full_texts(name, tmp_path):
    path = get_tokenizer_path(name)
    if name == "unknown layout":
        spec = json.loads(
            Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
        )
        normalizer = {"type": "Replace", "pattern": {"String": "s "}, "content": "s"}
        Path(path := str(tmp_path / "joining.json")).write_text(
            json.dumps(spec | {"normalizer": normalizer})
        )
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(3000)]
    ids, offsets = TokenEncoder(path).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_punctuation_splitting_matches_reference_tokenizer(name, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.add_special_tokens(["stop!here"])
    tokenizer.save(path := str(tmp_path / name))
    prefixes = [
        "a",
        "Z",
        "é",
        "À",
        "ÿ",
        "×",
        "÷",
        "7",
        "'s",
        "中",
        "\u0301",
        " ",
        "stop",
    ]
    texts = [
        f"{prefix}{punct}{suffix}"
        for prefix in prefixes
        for punct in string.punctuation
        for suffix in (punct, "here")
    ]
    for batch in (texts, ["", "?"], [""]):
        ids, offsets = TokenEncoder(path).encode(pa.array(batch))
        expected = tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]


def test_sharded_store_queries_match_list_reference(spark, encoder, encode, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    docs = [
        (doc_id, f"{generate_text(rng, rng.randint(0, 30))} the end")
        for doc_id in range(80)
    ]
    docs += make_edge_case_rows()
    rng.shuffle(docs)
    TokenStore.write(
        documents(session, docs),
        str(tmp_path / "[ids]"),
        encoder,
        EOS_TOKEN_ID,
        shard_tokens=400,
    )
    store = TokenStore(spark, str(tmp_path / "[ids]"))

    encoded_docs = [
        (doc_id, encode(text))
        for doc_id, text in sorted(docs, key=lambda row: (row[0] is None, row[0]))
    ]
    starts = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    indexed_docs = [
        (doc_id, start, ids) for (doc_id, ids), start in zip(encoded_docs, starts)
    ]
    stream = [token for _, ids in encoded_docs for token in ids]
    assert_rows_equal(
        store.documents(),
        [
            (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
            for doc_id, start, ids in indexed_docs
        ],
    )
    for first, stop in ((390, 4000), (len(stream) - 9, len(stream) + 9)):
        assert_rows_equal(
            store.tokens(first, stop), list(enumerate(stream))[first:stop]
        )
    assert_rows_equal(store.frequencies(), list(Counter(stream).items()))

    the_id, end_id = encode("the end")[:2]
    assert_rows_equal(
        store.count_by_document(the_id),
        [
            (doc_id, start, ids.count(the_id))
            for doc_id, start, ids in indexed_docs
            if the_id in ids
        ],
    )
    for phrase in (
        [the_id, end_id, EOS_TOKEN_ID],
        [EOS_TOKEN_ID, encoded_docs[5][1][0]],
        [60_000],
    ):
        windows = (
            (doc_id, i, start + i, ids[i : i + len(phrase)])
            for doc_id, start, ids in indexed_docs
            for i in range(len(ids))
        )
        assert_rows_equal(
            store.occurrences(*phrase),
            [window[:3] for window in windows if window[3] == phrase],
        )

    shards = rows(store.shards(), "start", "n_tokens", "file")
    assert len({file for *_, file in shards}) == len(shards) > 10
    for start, size, file in shards:
        shard = Shard.read(file)
        assert shard.tokens.decode().tolist() == stream[start : start + size]
        assert size <= 400 or len(shard.doc_ids) == 1


def test_rows_with_duplicate_ids_are_stored_in_deterministic_order(
    spark, encoder, tmp_path
):
    docs = [(1, "one text"), (1, "another, longer text"), (1, None), (0, "first")]
    docs_by_dir = {tmp_path / "forward": docs, tmp_path / "backward": docs[::-1]}
    stores = [
        TokenStore.write(
            documents(spark, input_docs), str(store_dir), encoder, EOS_TOKEN_ID
        )
        for store_dir, input_docs in docs_by_dir.items()
    ]
    assert rows(stores[0].documents()) == rows(stores[1].documents())


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, encoder, tmp_path
):
    store = TokenStore.write(documents(spark, []), str(tmp_path), encoder, EOS_TOKEN_ID)
    assert (
        store.documents().isEmpty()
        and store.frequencies().isEmpty()
        and store.tokens(0, 5).isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(
            documents(spark, [(1, "late")]), str(tmp_path), encoder, EOS_TOKEN_ID
        )


def test_opening_incomplete_store_raises(spark, tmp_path):
    for name in ("shards", "parts"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileNotFoundError, match="no finished token store"):
        TokenStore(spark, str(tmp_path))


def test_job_checksums_match_reference_tokenizer(spark, encode, data_root):
    sf_dir = data_root / "sf0.001"
    start = 0
    expected = []
    for doc_id, text in sorted(read_stored_rows(sf_dir, "documents", "doc_id", "text")):
        ids = encode(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert_rows_equal(jobs.stored_token_ids(spark, str(sf_dir)), expected)
