"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cratekeep.functions.sql import columns
from cratekeep.operators.skew import skew_join
from cratekeep.sources.workspace import materialize


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``next`` until it is null, returning each ``node``, its ``last`` node and the number of ``steps``.

    Every non-null ``next`` must be a node and the graph must be acyclic. Uses pointer jumping: each iteration
    doubles the distance covered by unresolved nodes, and resolved nodes are not rewritten.
    """
    current = materialize(
        links.selectExpr("node", "next", "node AS last", "0L AS steps")
    )
    resolved = []
    while True:
        resolved.append(current.where("next IS NULL"))
        unresolved = current.where("next IS NOT NULL")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved).drop("next")
        successors = reduce(
            DataFrame.unionByName, [*resolved[:-1], current]
        ).selectExpr("node AS next", "struct(next, last, steps) AS ahead")
        current = materialize(
            skew_join(unresolved, successors, "next", by="node").selectExpr(
                "node", "ahead.next", "ahead.last", "steps + 1 + ahead.steps AS steps"
            )
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a`` - ``b`` with the smallest node in its ``component``.

    Each node points to its smallest neighbour if that is smaller than itself. The resulting trees are contracted
    into their roots, and the process repeats on the remaining edges between trees. A node that is not merged in
    one iteration must be merged in the next, so the graph at least halves every two iterations.
    """
    edges = _deduplicate_edges(edges)
    levels = []
    while not levels or not edges.isEmpty():
        endpoints = edges.selectExpr("stack(2, a, b, b, NULL) AS (node, smaller)")
        roots = find_chain_ends(
            endpoints.groupBy("node").agg(*columns("min(smaller) AS next"))
        )
        levels.append(roots.selectExpr("node", "last AS component"))
        partially_relabeled = materialize(
            _relabel_nodes(edges, "a", levels[-1], "b").distinct()
        )
        edges = _deduplicate_edges(
            _relabel_nodes(partially_relabeled, "b", levels[-1], "a")
        )
    return reduce(
        lambda acc, level: _relabel_nodes(level, "component", acc, "node"),
        reversed(levels),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame, by: str) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS label")
    joined = skew_join(df, lookup, column, "left", by=by)
    return joined.withColumn(column, expr(f"coalesce(label, {column})")).drop("label")
