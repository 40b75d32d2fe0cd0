"""Secret detection in pure Spark SQL, using known patterns and sliding-window entropy.

A candidate is a long run of characters from the key alphabet. Each character class within it is checked separately,
since a smaller alphabet has a lower maximum entropy. Sliding the window changes only two character counts, so the
entropy is updated incrementally.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cratekeep.functions.sql import any_of, literal
from cratekeep.llm import spans

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}+"
HEX_KEY_PATTERN = r"[0-9a-f]{24,}+"

BASE_KINDS = ("assign", "access", "hex")
MASK = "[SECRET]"

KEY_ALPHABET = string.ascii_letters + string.digits + "+/_-"


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for one alphabet.

    A run of ``alphabet`` characters is a secret if it contains a character from each ``needed`` set and any
    ``window`` consecutive characters have an entropy of at least ``min_bits``.
    """

    alphabet: str
    needed: Sequence[str]
    min_bits: float
    window: int = 20


# Hexadecimal, base 32, single-case alphanumeric, mixed-case letters, and base 62 or 64. About 98% of random windows
# in a class reach its threshold. Plain numbers and single-case words match no class.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", ["0-9", "A-Fa-f"], 2.95),
    CharacterClass("A-Z2-7", ["A-Z", "2-7"], 3.4),
    CharacterClass("A-Z0-9", ["A-Z", "0-9"], 3.44),
    CharacterClass("a-z0-9", ["a-z", "0-9"], 3.44),
    CharacterClass("A-Za-z", ["A-Z", "a-z"], 3.62),
    CharacterClass("A-Za-z0-9+/_-", ["A-Z", "a-z", "0-9+"], 3.68),
)

# A camelCase or PascalCase identifier. Each part is an acronym plus a word, a plain word, or a common two-letter word.
_CAMEL_CASE = "(?:[A-Z]{3,5}+[a-z]{3,}+|[A-Z]?[a-z]{2,}+|As|At|By|Id|If|In|Is|No|Of|On|Or|To|Up|Vs)++(?:[A-Z]{2,4}+)?"

# High-entropy false positives: UUIDs, integrity digests, example keys from documentation, and paths or identifiers
# made of ordinary words, abbreviations and numbers.
ALLOW_LIST = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"EXAMPLE(KEY)?$",
    rf"^[/_-]*+(?:(?:(?:{_CAMEL_CASE}|[A-Z]?[a-z]++|[A-Z]++)[0-9]{{0,4}}+|[0-9]++)(?:[/_-]++|$))++$",
)

# Placeholders and alphabet or keyboard sequences. These are stripped from a candidate before the entropy check.
PLACEHOLDER_PATTERN = "(?i)example|placeholder|changeme|dummy|sample|0?12345678(?:90?)?|abcdefgh[i-z]*+|qwertyuiop|asdfghjkl|zxcvbnm"


def find_secrets(
    docs: DataFrame,
    allow: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> DataFrame:
    """Add or replace ``spans``: each secret's ``kind``, ``start``, ``end`` and ``base``, sorted by start, then kind.

    Base spans are matches of the three known patterns; an assignment span includes its keyword. Spans of kind
    ``entropy`` are added for high-entropy candidates that match no ``allow`` pattern and are not covered by a base
    span. All rows, including duplicates, and all other columns are preserved. A null or empty text has no spans.
    Time and memory scale linearly with text length, regardless of the number of spans.
    """
    return docs.withColumn("spans", expr(_secret_spans("text", allow, classes)))


def mask_secrets(
    docs: DataFrame,
    allow: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> DataFrame:
    """Replace each span detected by ``find_secrets`` with ``MASK``. A null text stays null."""
    return docs.withColumn(
        "text",
        expr(spans.mask_spans("text", _secret_spans("text", allow, classes), MASK)),
    )


def max_window_entropy(candidate: str, window: int) -> str:
    """Build SQL for the maximum Shannon entropy, in bits per character, of any full window of a ``KEY_ALPHABET`` string.

    The accumulator holds the sum of ``count * log2(count)``, so the entropy is ``log2(window) - sum / window``. It
    stores the counts as the code points of a short string, so one can be updated without iterating over the others.
    Position 1 counts the padding that initially fills the window. The result is null for a string shorter than the
    window.
    """
    weights = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = f"array({', '.join(f'{upper - lower!r}D' for lower, upper in pairwise(weights))})"
    codes = f"transform(split({candidate}, ''), _char -> 1 + instr({literal(KEY_ALPHABET)}, _char))"
    shift_fields = f"_code AS enters, if(_i < {window}, 1, _codes[_i - {window}]) AS leaves, _i >= {window - 1} AS fills"
    shifts = f"transform(_codes, (_code, _i) -> struct({shift_fields}))"

    in_count, out_count = (
        f"ascii(substring(_state.counts, _move.{field}, 1))"
        for field in ("enters", "leaves")
    )
    counts = f"overlay(overlay(_state.counts, char({in_count} + 1), _move.enters), char({out_count} - 1), _move.leaves)"
    next_state = f"struct({counts} AS counts, _state.total + {deltas}[{in_count}] - {deltas}[{out_count} - 1] AS total"
    min_total = "if(_state.filled, least(_state.lowest, _state.total), NULL)"
    step = f"if(_move.enters = _move.leaves, _state, {next_state}, {min_total} AS lowest, _move.fills AS filled))"
    initial_counts = f"concat(char({window}), repeat(char(0), {len(KEY_ALPHABET)}))"
    initial_state = f"struct({initial_counts} AS counts, {weights[-1]!r}D AS total, double(NULL) AS lowest, false AS filled)"
    max_entropy = f"aggregate({shifts}, {initial_state}, (_state, _move) -> {step}, _state -> log2({window}) - {min_total} / {window})"
    return spans.let("_codes", codes, max_entropy)


def _has_high_entropy(
    candidate: str, classes: Sequence[CharacterClass], window: int
) -> str:
    """Build a SQL predicate for whether any run of a class with this window size reaches its entropy threshold.

    The prefix of each run is checked first, so a match there short-circuits the rest of the scan.
    """

    def extract_runs(char_class: CharacterClass) -> str:
        matches = f"regexp_extract_all({candidate}, {literal(f'[{char_class.alphabet}]{{{window},}}+')}, 0)"
        has_required = (
            " AND ".join(
                f"_text RLIKE {literal(f'[{charset}]')}"
                for charset in char_class.needed
            )
            or "true"
        )
        return f"transform(filter({matches}, _text -> {has_required}), _text -> (_text AS text, {char_class.min_bits}D AS bits))"

    segments = (
        f"array(left(_run.text, {2 * window}), substring(_run.text, {window + 2}))"
    )
    meets_threshold = f"exists({segments}, _part -> {max_window_entropy('_part', window)} >= _run.bits - 1E-9)"
    return f"exists(concat({', '.join(extract_runs(char_class) for char_class in classes if char_class.window == window)}), _run -> {meets_threshold})"


def _secret_spans(
    text: str, allow: Sequence[str], classes: Sequence[CharacterClass]
) -> str:
    def build_spans(kind: str, matches: str, predicate: str = "true") -> str:
        span = f"named_struct('kind', '{kind}', 'start', _m.start, 'end', _m.end, 'base', {kind in BASE_KINDS})"
        return f"transform(filter({matches}, _m -> {predicate}), _m -> {span})"

    has_min_length = f"length(regexp_extract(_m.value, {literal(ASSIGNMENT_PATTERN)}, 2)) >= {MIN_ASSIGNED_LENGTH}"
    has_operator = f"(contains({text}, '=') OR contains({text}, ':'))"
    base_spans = [
        build_spans(
            "assign",
            spans.find_matches(text, ASSIGNMENT_PATTERN, has_operator),
            has_min_length,
        ),
        build_spans(
            "access",
            spans.find_matches(text, ACCESS_KEY_PATTERN, f"contains({text}, 'AKIA')"),
        ),
        build_spans("hex", spans.find_matches(text, HEX_KEY_PATTERN)),
    ]

    key = "rtrim('=', _m.value)"
    is_allowed = any_of(f"{key} RLIKE {literal(pattern)}" for pattern in allow)
    stripped_key = f"regexp_replace({key}, {literal(PLACEHOLDER_PATTERN)}, ' ')"
    min_window, *_ = windows = sorted({char_class.window for char_class in classes})
    is_high_entropy = spans.let(
        "_rest",
        stripped_key,
        any_of(_has_high_entropy("_rest", classes, window) for window in windows),
    )
    candidates = spans.find_matches(
        text, rf"[{KEY_ALPHABET}]{{{min_window},}}+={{0,2}}"
    )
    entropy_spans = build_spans(
        "entropy", candidates, f"if({is_allowed}, false, {is_high_entropy})"
    )

    # In this sort order, a span is contained in another if and only if an earlier span ends at or after its end.
    all_spans = f"concat({', '.join(base_spans)}, {entropy_spans})"
    sorted_spans = spans.sort_spans(
        all_spans, ["_span.start", "-_span.end", "NOT _span.base"]
    )
    running_max_end = spans.prefix_scan(
        "transform(_all, _span -> _span.end)", "greatest({}, {})"
    )
    deduplicated = "filter(_all, (_span, _i) -> _span.base OR _i = 0 OR _span.end > _covered[_i - 1])"
    kinds = ", ".join(map(literal, (*BASE_KINDS, "entropy")))
    return spans.sort_spans(
        spans.let(
            "_all", sorted_spans, spans.let("_covered", running_max_end, deduplicated)
        ),
        ["_span.start", f"array_position(array({kinds}), _span.kind)"],
    )
