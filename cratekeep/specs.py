"""Reference DuckDB SQL queries for validating Spark job results on small datasets.

Each ``.sql`` file next to a job contains one SELECT over the input tables. It can reference another file's result
as a table of the same name. It can also inline another query with a ``$name`` placeholder, which lets it run that
query on modified inputs by shadowing the input table names.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\$([a-z_]+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def has_result_sql(name: str) -> bool:
    """Return whether a reference query exists for the named result."""
    return name in _load_statements()


def get_result_sql(name: str) -> str:
    """Return a self-contained query for the named result."""
    return inline_dependencies(_load_statements()[name], name)


def inline_dependencies(statement: str, name: str = "result") -> str:
    """Make a SELECT self-contained by adding the results it references as CTEs and expanding its placeholders."""
    statements = _load_statements() | {name: statement}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            statements.keys() & _TABLE_REFERENCE_PATTERN.findall(statements[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_PLACEHOLDER_PATTERN.sub(lambda match: get_result_sql(match[1]), statements[cte_name])})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
