"""Helpers for building Spark SQL strings from Python values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(text: str) -> str:
    """Quote text as a SQL string literal that is safe from Spark's unescaping and variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate over string literals; false if ``choices`` is empty."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if ``conditions`` is empty."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def case_when(value: str, cases: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up ``value`` in ``cases``; null if no key matches."""
    branches = " ".join(
        f"WHEN {literal(text)} THEN {result}" for text, result in cases.items()
    )
    return f"CASE {value} {branches} END"


def true_condition_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true."""
    parts = ", ".join(
        f"if({condition}, array({literal(name)}), array())"
        for name, condition in conditions.items()
    )
    return f"concat({parts})"


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]
