"""Count tokens under a unigram vocabulary using a Viterbi search that never materializes the tokens.

An Aho-Corasick automaton finds the pieces that end at each character. Each position stores only the best score
so far and the number of pieces on that path, so no lattice or backtracking is needed.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from cratekeep.llm import batches

WORD_BOUNDARY_MARKER = "▁"

# An out-of-vocabulary character scores this much less than the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 500_000
_MAX_WORD_LENGTH = 40
_METASPACE = {
    "type": "Metaspace",
    "replacement": WORD_BOUNDARY_MARKER,
    "prepend_scheme": "always",
    "split": True,
}


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their log scores, following the Metaspace and Unigram semantics of the ``tokenizers`` library.

    A word starts at each space and at the start of the text. Ties between paths to a position go to the one with
    the longest last piece, and an unknown character never wins a tie. Unknown characters count as one token per
    UTF-8 byte with ``byte_fallback``, and otherwise as one token per consecutive run.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a vocabulary from a SentencePiece ``.model`` or a ``tokenizers`` JSON file with a Unigram model.

        Texts are not preprocessed, so a JSON file with a normalizer, a different pre-tokenizer or non-special added
        tokens is rejected to avoid incorrect counts. Only the scored pieces of a SentencePiece file are used, even if
        it is a BPE model, so its own encoder may segment words differently.
        """
        if not path.endswith(".json"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            ids = range(model.get_piece_size())
            reserved_checks = (
                model.is_control,
                model.is_unknown,
                model.is_byte,
                model.is_unused,
            )
            scores = {
                model.id_to_piece(i): model.get_score(i)
                for i in ids
                if not any(check(i) for check in reserved_checks)
            }
            return cls(scores, any(map(model.is_byte, ids)))
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        if model["type"] != "Unigram":
            raise ValueError(
                f"{path} holds a {model['type']} model, which has no piece scores"
            )
        has_added_tokens = any(not token["special"] for token in spec["added_tokens"])
        if (
            spec["normalizer"]
            or spec["pre_tokenizer"] != _METASPACE
            or has_added_tokens
        ):
            raise ValueError(
                f"{path} changes or splits texts before the search in a way that is not supported"
            )
        return cls(dict(model["vocab"]), model.get("byte_fallback", False))


class UnigramTokenCounter:
    """Viterbi token counter for one vocabulary. Keeps a bounded cache of per-word counts, since most words repeat."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._remembered: dict[str, int] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text, searching each distinct word only once."""
        normalized = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        word_lists = pc.split_pattern(normalized, " ")
        encoded = word_lists.flatten().dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = [self._remembered.get(word) or self.count_word(word) for word in words]
        if len(self._remembered) < _WORD_CACHE_SIZE:
            self._remembered.update(
                (word, n)
                for word, n in zip(words, counts)
                if len(word) <= _MAX_WORD_LENGTH
            )
        totals = np.diff(
            batches.lengths_to_offsets(np.array(counts)[encoded.indices.to_numpy()])[
                word_lists.offsets.to_numpy()
            ]
        )
        # Splitting produces a spurious empty word for a text that is empty or starts with a space.
        has_spurious_word = pc.or_(
            pc.starts_with(normalized, " "), pc.equal(normalized, "")
        ).to_numpy(zero_copy_only=False)
        return totals - has_spurious_word * self.count_word("")

    def count_word(self, word: str) -> int:
        """Return the number of pieces in the best segmentation of a word, given without its boundary marker."""
        word = WORD_BOUNDARY_MARKER + word
        best_scores, counts = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        last_unknown = -1
        # Matches are ordered by end position, longest first, so a one-character piece finalizes its position.
        last_scored = last_finalized = 0

        def try_unknown_token(pos: int) -> None:
            nonlocal last_unknown
            score = best_scores[pos - 1] + self._unknown_score
            if pos > last_scored or score > best_scores[pos]:
                cost = (
                    len(word[pos - 1].encode())
                    if self._byte_fallback
                    else last_unknown != pos - 1
                )
                best_scores[pos], counts[pos], last_unknown = (
                    score,
                    counts[pos - 1] + cost,
                    pos,
                )

        for last_char_idx, (length, score) in self._automaton.iter(word):
            while last_finalized < last_char_idx:
                last_finalized += 1
                try_unknown_token(last_finalized)
            end = last_char_idx + 1
            score += best_scores[end - length]
            if end > last_scored or score > best_scores[end]:
                best_scores[end], counts[end], last_scored = (
                    score,
                    counts[end - length] + 1,
                    end,
                )
            if length == 1:
                last_finalized = end
        for pos in range(last_finalized + 1, len(word) + 1):
            try_unknown_token(pos)
        return counts[-1]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every input row, including duplicates. Null or empty texts count as 0.

    Other columns are ignored. Each text is processed by a single task, so a very long one needs about 12 times its
    size in memory.
    """

    def count_partition(record_batches):
        counter = UnigramTokenCounter(vocabulary)
        return (
            (batch["doc_id"], counter.count(texts))
            for batch, texts in batches.iter_slices(record_batches)
        )

    return batches.map_batches(
        batches.select_with_text(docs, "doc_id"),
        count_partition,
        "doc_id long, n_tokens long",
    )
