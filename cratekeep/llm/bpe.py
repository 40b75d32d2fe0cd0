"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library."""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cratekeep.llm import batches
from cratekeep.llm.merge_trees import MergeTable

# Vocabulary files map each printable byte to its own character, and the other bytes to characters from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]

# Pre-tokenization patterns: GPT-2 keeps each word's leading space, while CLIP drops whitespace.
GPT2_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CLIP_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_CLIP_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": CLIP_SPLIT_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Text in this Latin range is already in NFC, and its character classes and casing are stable across Unicode versions.
_LATIN_PATTERN = r"^[\t-\r -~\x{A1}-\x{17F}]*$"


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Two layouts are supported: unnormalized text split by ``GPT2_SPLIT_PATTERN``, and NFC-normalized, lowercased text
    split by ``CLIP_SPLIT_PATTERN``. Special tokens are recognized in the text but never added. No truncation or
    padding is applied.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        self._folds = has_normalizing_layout(spec, path)
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merge_pairs]
        )
        self._inner_ids = np.array([vocabulary[char] for char in BYTE_TO_UNICODE])
        self._final_ids = np.array(
            [vocabulary[char + suffix] for char in BYTE_TO_UNICODE]
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._text_rules = json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )

        # Without a decoder, ``tokenizers`` joins the raw token strings with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        unicode_to_byte = {char: byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        to_bytes = (
            (lambda token: bytes(map(unicode_to_byte.get, token)))
            if spec["decoder"]
            else str.encode
        )
        id_to_bytes = {
            i: to_bytes(token)
            for token, i in vocabulary.items()
            if token not in self._special
        }
        id_to_bytes |= {i: token.encode() for token, i in self._special.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.binary()
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = batches.unpack_binary(texts, np.uint8)
        # No word spans a space that follows a visible character, so split there and encode each distinct chunk once.
        spaces = np.flatnonzero(data[2:] == 0x20) + 2
        follows_visible = ((data[spaces - 1] > 0x20) & (data[spaces - 1] < 0x7F)) | (
            data[spaces - 2] >= 0xC3
        )
        chunk_offsets = batches.distinct(
            np.concatenate([offsets, spaces[follows_visible]])
        )
        chunks = (
            batches.pack_binary(data, chunk_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        encoded = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return _concat_lists(encoded, np.searchsorted(chunk_offsets, offsets))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. Null lists are treated as empty; null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        known = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        known[known] = self._spellings.is_valid().to_numpy(zero_copy_only=False)[
            flat_ids[known]
        ]
        offsets = batches.lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        )
        offsets -= np.searchsorted(np.flatnonzero(~known), offsets)
        return pc.binary_join(
            batches.to_list_array(self._spellings.take(flat_ids[known]), offsets),
            self._separator,
        )

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        fast_path_mask = pc.match_substring_regex(chunks, _LATIN_PATTERN)
        for token in self._special:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(chunks, token)
            )
        find_words = self._word_pattern.findall
        normalize = str.lower if self._folds else str
        pairs = zip(
            chunks.to_numpy(zero_copy_only=False),
            fast_path_mask.to_numpy(zero_copy_only=False),
        )
        word_lists = [
            find_words(normalize(chunk)) if fast_path else self._split_any(chunk)
            for chunk, fast_path in pairs
        ]
        words = pa.array(
            list(chain.from_iterable(word_lists)), pa.string()
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return _concat_lists(
            encoded,
            batches.lengths_to_offsets(np.fromiter(map(len, word_lists), np.int64)),
        )

    def _split_any(self, chunk: str) -> list[str]:
        """Split a chunk in any script into special tokens and words, using the Unicode tables of ``tokenizers``."""
        words = []
        for segment in self._special_pattern.split(chunk):
            if segment in self._special:
                words.append(segment)
                continue
            text = (
                self._library.normalizer.normalize_str(segment)
                if self._folds
                else segment
            )
            words += [
                text[start:end]
                for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                    text
                )
            ]
        return words

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        data, offsets = batches.unpack_binary(words, np.uint8)
        symbols = self._inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        merged = batches.to_list_array(*self._merges.apply(symbols, offsets))
        special_index = (
            pc.index_in(words, pa.array(list(self._special), pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        encodings = pa.concat_arrays(
            [pa.array([[i] for i in self._special.values()], merged.type), merged]
        )
        return encodings.take(
            np.where(
                special_index < 0,
                np.arange(len(words)) + len(self._special),
                special_index,
            )
        )

    @cached_property
    def _word_pattern(self) -> "regex.Pattern":
        return regex.compile(CLIP_SPLIT_PATTERN if self._folds else GPT2_SPLIT_PATTERN)

    @cached_property
    def _special_pattern(self) -> "regex.Pattern":
        longest_first = sorted(self._special, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._text_rules)


def encode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates. Null or empty text yields no ids."""
    return batches.map_texts(
        docs, lambda texts: [tokenizer.encode(texts)], "token_ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids``, replacing invalid UTF-8 with U+FFFD."""
    token_ids_df = encoded.selectExpr("bigint(doc_id) AS doc_id", "token_ids")
    decoded_df = batches.map_batches(
        token_ids_df,
        lambda record_batches: (
            (batch["doc_id"], tokenizer.decode(batch["token_ids"]))
            for batch in record_batches
        ),
        "doc_id long, text binary",
    )
    return batches.select_with_text(decoded_df, "doc_id")


def round_trip(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode and decode every row in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds little-endian 32-bit integers, the format that training jobs memory-map.
    """

    def encode_and_decode(texts):
        ids = tokenizer.encode(texts)
        return (
            ids.value_lengths(),
            batches.pack_binary(ids.values.to_numpy(), ids.offsets.to_numpy()),
            tokenizer.decode(ids),
        )

    schema = "n_tokens long, packed_ids binary, decoded binary"
    result_df = batches.map_texts(docs, encode_and_decode, schema)
    return result_df.withColumn("decoded", col("decoded").cast("string"))


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate each group ``lists[bounds[i]:bounds[i + 1]]`` into a single list."""
    return batches.to_list_array(lists.values, lists.offsets.to_numpy()[bounds])


def has_normalizing_layout(spec: dict, path: str) -> bool:
    """Return True for the CLIP layout and False for the GPT-2 layout.

    Raises ``ValueError`` for any other configuration rather than encoding text incorrectly.
    """
    model = spec["model"]
    layout = (spec["normalizer"], spec["pre_tokenizer"])
    gpt2_layout = (None, _BYTE_LEVEL | {"use_regex": True})
    clip_layout = (
        {"type": "Sequence", "normalizers": _NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_CLIP_PRE_TOKENIZER, _BYTE_LEVEL | {"use_regex": False}],
        },
    )
    has_unsupported_token = any(
        any(token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized"))
        or " " in token["content"]
        or regex.fullmatch(GPT2_SPLIT_PATTERN, token["content"])
        for token in spec["added_tokens"]
    )
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or layout not in (gpt2_layout, clip_layout)
        or (spec["decoder"] or _BYTE_LEVEL)["type"] != "ByteLevel"
        or has_unsupported_token
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer of a supported layout"
        )
    return layout == clip_layout
