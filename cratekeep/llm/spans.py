"""SQL expression builders that find, format and mask text spans within a single row, so scans need no shuffle.

A span is a struct with at least ``kind``, ``start`` and ``end``. The cost is close to linear in the text length,
regardless of the number of spans.
"""

from collections.abc import Sequence

from cratekeep.functions.sql import literal

CONTEXT_CHARS = 40


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated once.

    A plain alias would be inlined into lambdas and re-evaluated for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Build an inclusive scan of an array using a template such as ``"{} + {}"``, doubling the stride on each pass."""
    passes = "sequence(0, int(log2(greatest(size(_values), 1))))"
    combined = combine.format("_sofar[_at - shiftleft(1, _pass)]", "_value")
    step = f"transform(_sofar, (_value, _at) -> if(_at < shiftleft(1, _pass), _value, {combined}))"
    return let(
        "_values", values, f"aggregate({passes}, _values, (_sofar, _pass) -> {step})"
    )


def find_matches(text: str, pattern: str, prefilter: str = "true") -> str:
    """Find leftmost non-overlapping matches, with ``start``, ``end``, ``value`` and context ``before`` and ``after``.

    ``prefilter`` is a cheap predicate that must be true for every text with a match. A null text has no matches.
    """
    regex = literal(pattern)
    matches = f"if({text} IS NOT NULL AND {prefilter}, regexp_extract_all({text}, {regex}, 0), array())"
    ends = prefix_scan(
        "transform(_found, (_match, _i) -> length(_gaps[_i]) + length(_match))",
        "{} + {}",
    )
    match_structs = f"""transform(_found, (_match, _i) -> named_struct(
        'start', _ends[_i] - length(_match), 'end', _ends[_i],
        'value', _match, 'before', right(_gaps[_i], {CONTEXT_CHARS}), 'after', left(_gaps[_i + 1], {CONTEXT_CHARS})))"""
    with_offsets = let(
        "_gaps", f"split({text}, {regex})", let("_ends", ends, match_structs)
    )
    return let("_found", matches, f"if(size(_found) = 0, array(), {with_offsets})")


def sort_spans(spans: str, keys: Sequence[str]) -> str:
    """Sort spans by ``keys``, which are SQL expressions over ``_span``."""
    fields = ", ".join(f"'key{index}', {key}" for index, key in enumerate(keys))
    keyed = f"transform({spans}, _span -> named_struct({fields}, 'span', _span))"
    return f"transform(sort_array({keyed}), _keyed -> _keyed.span)"


def format_spans(spans: str) -> str:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return f"array_join(transform({spans}, _span -> concat_ws(':', _span.kind, _span.start, _span.end)), ',')"


def merge_spans(spans: str) -> str:
    """Merge overlapping or adjacent spans into sorted intervals with ``start`` and ``end``."""
    first_spans = (
        "filter(_sorted, (_span, _i) -> _i = 0 OR _span.start > _reach[_i - 1])"
    )
    interval_ends = "filter(_reach, (_end, _i) -> _i = size(_reach) - 1 OR _sorted[_i + 1].start > _end)"
    intervals = f"zip_with({first_spans}, {interval_ends}, (_span, _end) -> named_struct('start', _span.start, 'end', _end))"
    running_max_end = prefix_scan(
        "transform(_sorted, _span -> _span.end)", "greatest({}, {})"
    )
    return let(
        "_sorted",
        sort_spans(spans, ["_span.start"]),
        let("_reach", running_max_end, intervals),
    )


def mask_spans(text: str, spans: str, mask: str) -> str:
    """Replace each interval from ``merge_spans`` in the text with ``mask``. A null text stays null."""
    gap_start = "if(_i = 0, 0, _runs[_i - 1].end)"
    # A fixed-width encoding allows constant-time access to an offset instead of scanning the text.
    utf32_gap = f"substring(_wide, 4 * {gap_start} + 1, 4 * (_run.start - {gap_start}))"
    # The decoder strips one leading byte order mark, so prepend one to preserve any that is part of the text.
    gap = f"decode(concat(X'0000FEFF', {utf32_gap}), 'UTF-32')"
    segments = f"transform(_runs, (_run, _i) -> concat({gap}, {literal(mask)}))"
    masked = f"concat(array_join({segments}, ''), substring({text}, element_at(_runs, -1).end + 1))"
    masked = let("_wide", f"encode(make_valid_utf8({text}), 'UTF-32')", masked)
    return let("_runs", merge_spans(spans), f"if(size(_runs) = 0, {text}, {masked})")
