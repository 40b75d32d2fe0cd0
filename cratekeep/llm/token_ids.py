"""Encode texts to token ids with the ``tokenizers`` library, tokenizing each distinct word only once per batch."""

import json
import os
from functools import cached_property
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from cratekeep.llm import batches
from cratekeep.llm.bpe import BYTE_TO_UNICODE, has_normalizing_layout

# Precomposed letters whose case mapping is the same in every Unicode version.
_PLAIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"

# Punctuation that starts a new word after a letter. The apostrophe is excluded because it may start a contraction.
_PUNCTUATION = '.,:!?#$%&*")'

_BYTE_TO_CODE_POINT = np.array([ord(letter) for letter in BYTE_TO_UNICODE], "<u2")
_ENCODE_BATCH_SIZE = 1000


class TokenEncoder:
    """Encoder for any ``tokenizers`` JSON file. Does not add special tokens, truncate or pad.

    The two byte-level layouts in ``bpe`` have known boundaries that no token can span, so texts are split into words
    first. Other tokenizers fall back to encoding whole texts, which is several times slower.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self._spec = json.dumps(spec | {"truncation": None, "padding": None})
        reserved_chars = set(
            "".join(token["content"] for token in spec["added_tokens"])
        )
        self._is_mark = bytes(
            chr(byte) in set(_PUNCTUATION) - reserved_chars for byte in range(256)
        )
        try:
            self._folds = has_normalizing_layout(spec, path)
            self._by_word = "\n" not in reserved_chars
        except ValueError:
            self._by_word = False

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets at which each text starts."""
        if not self._by_word:
            ids = self._encode_any(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = batches.unpack_binary(texts, np.uint8)
        word_offsets = batches.distinct(
            np.concatenate([offsets, _find_word_ends(data, self._is_mark)])
        )
        dict_encoded = (
            batches.pack_binary(data, word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        words = dict_encoded.dictionary
        pattern = (
            rf"^[ \n]*{_PLAIN_LETTERS}$" if self._folds else f"^ ?{_PLAIN_LETTERS}$"
        )
        is_plain = pc.match_substring_regex(words, pattern).to_numpy(
            zero_copy_only=False
        )
        id_lists = [
            self._encode_plain(words.filter(is_plain)),
            self._encode_any(words.filter(~is_plain)),
        ]
        concat_idx = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        ids = pa.concat_arrays(id_lists).take(
            concat_idx[dict_encoded.indices.to_numpy()]
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _encode_plain(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words that need no pre-tokenization directly with the model, once per distinct normalized word."""
        dict_encoded = (
            pc.utf8_lower(pc.ascii_ltrim_whitespace(words)) if self._folds else words
        ).dictionary_encode()
        data, offsets = batches.unpack_binary(dict_encoded.dictionary, np.uint8)
        byte_level_text = _BYTE_TO_CODE_POINT[data].tobytes().decode("utf-16-le")
        tokenize = self._library.model.tokenize
        get_id = attrgetter("id")
        ids, id_offsets = [], [0]
        for start, end in pairwise(offsets.tolist()):
            ids.extend(map(get_id, tokenize(byte_level_text[start:end])))
            id_offsets.append(len(ids))
        return batches.to_list_array(
            np.array(ids, np.int32), np.array(id_offsets)
        ).take(dict_encoded.indices)

    def _encode_any(self, texts: pa.StringArray) -> pa.ListArray:
        chunks = (
            texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        results = (
            self._library.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        return pa.array(
            (encoding.ids for encodings in results for encoding in encodings),
            pa.list_(pa.int32()),
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Spark allocates one core per task, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return tokenizers.Tokenizer.from_str(self._spec)


def _find_word_ends(data: np.ndarray, punctuation_table: bytes) -> np.ndarray:
    """Return the offsets where a space or newline follows a visible character or punctuation follows a plain letter."""
    space_idx = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    # No two-byte character at or above U+00C0 is whitespace.
    prev_bytes = data[space_idx - 1]
    after_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F) | (
        data[space_idx - 2] >= 0xC3
    )
    punct_idx = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(punctuation_table), bool)
        )
        + 2
    )
    prev_lower = data[punct_idx - 1] | 0x20
    # All characters with this lead byte are letters, except the multiplication and division signs.
    after_accented = (data[punct_idx - 2] == 0xC3) & (prev_lower != 0xB7)
    return np.concatenate(
        [
            space_idx[after_visible],
            punct_idx[
                (prev_lower >= ord("a")) & (prev_lower <= ord("z")) | after_accented
            ],
        ]
    )
