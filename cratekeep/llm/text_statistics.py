"""Count and ratio features for text quality filtering, and threshold rules over them."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cratekeep.llm import batches
from cratekeep.llm.batches import WHITESPACE, TokenizedTexts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_punctuation",
    "n_distinct_words",
    "n_echoed_words",
    "n_capital_words",
    "n_sentence_ends",
)

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echoed_word_share": ("n_echoed_words", "n_words"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "sentence_end_share": ("n_sentence_ends", "n_words"),
}

FEATURES = ("n_words", *RATIOS)

_NON_SPACE_LEAD_BYTES = [
    byte for byte in range(256) if byte not in WHITESPACE and byte & 0xC0 != 0x80
]


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a DataFrame or a dictionary of arrays."""
        values = statistics[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics) -> Column | np.ndarray:
        """Evaluate the rule on a DataFrame or a dictionary of arrays."""
        return reduce(
            lambda a, b: a & b,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def compute_text_statistics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``COUNT_COLUMNS`` and ``RATIOS`` for every input row.

    All statistics are 0 for a null or empty text. Words are split on ASCII whitespace, and blank lines are ignored.
    ``n_dup_lines`` counts lines equal to an earlier line, ``n_repeat_words`` counts words in a 5-gram that occurs more
    than once in the text, and ``n_echoed_words`` counts words equal to the preceding word.
    """
    counts_df = batches.map_texts(
        docs, _compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS), keep
    )
    return counts_df.withColumns(
        {
            name: expr(f"{num} / greatest({denom}, 1)")
            for name, (num, denom) in RATIOS.items()
        }
    )


def _compute_counts(texts: pa.StringArray) -> list[np.ndarray]:
    words = TokenizedTexts(texts)
    histograms = words.byte_histograms()
    text_word_keys = words.owner << 32 | words.ids

    window_starts = np.flatnonzero(words.starts_window(REPEAT_WINDOW))
    repeat_starts = window_starts[
        batches.is_duplicated(
            batches.window_hashes(batches.splitmix64(text_word_keys), REPEAT_WINDOW)[
                window_starts
            ]
        )
    ]
    in_repeat = np.zeros(len(text_word_keys), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeat[repeat_starts + offset] = True

    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.dictionary), "").take(
        lines.indices
    )
    line_text_indices = (
        pc.list_parent_indices(lines_by_text).filter(is_non_blank).to_numpy()
    )
    distinct_line_keys = batches.distinct(
        line_text_indices << 32 | lines.indices.filter(is_non_blank).to_numpy()
    )
    n_lines = np.bincount(line_text_indices, minlength=len(texts))

    counts = {
        "n_words": words.counts,
        "word_chars": histograms[:, _NON_SPACE_LEAD_BYTES].sum(1),
        "n_symbols": histograms[:, list(SYMBOLS.encode())].sum(1),
        "n_dup_lines": n_lines
        - np.bincount(distinct_line_keys >> 32, minlength=len(texts)),
        "n_repeat_words": words.count(in_repeat),
        "n_lines": n_lines,
        "n_digits": histograms[:, list(string.digits.encode())].sum(1),
        "n_punctuation": histograms[:, list(string.punctuation.encode())].sum(1),
        "n_distinct_words": np.bincount(
            batches.distinct(text_word_keys) >> 32, minlength=len(texts)
        ),
        "n_echoed_words": words.count(~batches.run_start_mask(text_word_keys)),
        "n_capital_words": words.count(words.where(pc.utf8_is_upper(words.vocabulary))),
        "n_sentence_ends": words.count(
            np.isin(words.data[words.ends - 1], list(b".!?"))
        ),
    }
    return [counts[name] for name in COUNT_COLUMNS]
