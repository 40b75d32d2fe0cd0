"""Skew-aware window functions and ordered aggregations that avoid sorting a hot group in a single task.

A hot group is range-partitioned into blocks of consecutive rows. Each block is processed independently, and a summary
table with one row per block propagates counts or values across block boundaries. Without hot keys this is a plain
window. Callers that already know the ``hot`` keys, such as a library's largest folders, can pass them to skip a count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from cratekeep.functions.sql import columns, literal
from cratekeep.operators.skew import HotKeys, as_column_list
from cratekeep.sources.workspace import materialize


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed into four SQL expressions so that it can be evaluated per block.

    ``within`` is a window function over the rows of a block and ``summary`` is an aggregate of those rows. ``across``
    is a window function over the blocks' ``{summary}``, and ``combined`` merges ``{within}`` and ``{across}``.
    """

    within: str
    summary: str
    across: str
    combined: str


def row_position() -> BlockWindowFunction:
    """Return a window function for the 1-based row number within the group."""
    return BlockWindowFunction(
        within="row_number()",
        summary="count(*)",
        across="-{summary} + sum({summary})",
        combined="{within} + coalesce({across}, 0L)",
    )


def previous_non_null(value_expr: str) -> BlockWindowFunction:
    """Return a window function for the nearest preceding non-null value in the group."""
    return _nearest_non_null(value_expr, "lag", "max_by")


def next_non_null(value_expr: str) -> BlockWindowFunction:
    """Return a window function for the nearest following non-null value in the group."""
    return _nearest_non_null(value_expr, "lead", "min_by")


def _nearest_non_null(
    value_expr: str, offset_func: str, boundary_agg: str
) -> BlockWindowFunction:
    return BlockWindowFunction(
        within=f"{offset_func}({value_expr}) IGNORE NULLS",
        summary=f"{boundary_agg}({value_expr}, nvl2({value_expr}, _row, NULL))",
        across=f"{offset_func}({{summary}}) IGNORE NULLS",
        combined="coalesce({within}, {across})",
    )


def with_window_columns(
    rows: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    hot: HotKeys | None = None,
    **outputs: BlockWindowFunction,
) -> DataFrame:
    """Add one column per window function. Within a group, only identical rows may tie on the ascending ``order``."""
    key = as_column_list(key)
    rows, hot = _resolve_hot_keys(rows, key, hot)
    partition_by = ", ".join(key)
    order_by = ", ".join(order)
    if not hot:
        window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        window_exprs = [
            func.combined.format(within=f"{func.within} {window}", across="NULL")
            + f" AS {name}"
            for name, func in outputs.items()
        ]
        return rows.selectExpr("*", *window_exprs)

    block_window = f"OVER (PARTITION BY {partition_by}, _block ORDER BY {order_by})"
    cross_block_window = f"OVER (PARTITION BY {partition_by} ORDER BY _block)"
    within_exprs = []
    summary_exprs = []
    across_exprs = []
    combined_exprs = []
    for name, func in outputs.items():
        within_exprs.append(f"{func.within} {block_window} AS _{name}")
        summary_exprs.append(f"{func.summary} AS {name}")
        across_exprs.append(
            f"{func.across.format(summary=name)} {cross_block_window} AS _across_{name}"
        )
        combined_exprs.append(
            func.combined.format(within=f"_{name}", across=f"_across_{name}")
            + f" AS {name}"
        )

    # Block boundaries come from sampling, so materialize the blocks to keep both reads consistent.
    blocks = _with_block_id(rows, key, order, hot)
    blocks = materialize(
        blocks.selectExpr("*", f"row_number() {block_window} AS _row", *within_exprs)
    )
    # Use a struct as a null-safe join key, since a null key is a valid group.
    join_key_expr = f"struct({partition_by}, _block) AS _piece"
    cross_block_values = (
        blocks.where("_block >= 0")
        .groupBy(*key, "_block")
        .agg(*columns(*summary_exprs))
        .selectExpr(join_key_expr, *across_exprs)
    )
    joined = blocks.selectExpr("*", join_key_expr).join(
        cross_block_values, "_piece", "left"
    )
    return joined.selectExpr(*rows.columns, *combined_exprs)


def concat_in_order(
    rows: DataFrame,
    key: str | Sequence[str],
    order: str,
    separator: str,
    sums: Sequence[str] = (),
    hot: HotKeys | None = None,
    keep: Sequence[str] = (),
    **concat_exprs: str,
) -> DataFrame:
    """Concatenate the non-null values of each expression in order, and total the ``sums`` columns, for each group.

    The string is null if there are no values. A hot group is sorted and concatenated per block, so only the final
    merge runs in a single task. The ``keep`` columns must be constant within a group and are passed through.
    """

    def build_aggregates(exprs: dict[str, str], order_by: str) -> list[Column]:
        order_clause = f"WITHIN GROUP (ORDER BY {order_by})"
        listaggs = (
            f"listagg({expr}, {literal(separator)}) {order_clause} AS {name}"
            for name, expr in exprs.items()
        )
        return columns(*(f"sum({name}) AS {name}" for name in sums), *listaggs)

    key = as_column_list(key)
    rows, hot = _resolve_hot_keys(rows, key, hot)
    if not hot:
        return rows.groupBy(*key, *keep).agg(*build_aggregates(concat_exprs, order))
    partials = (
        _with_block_id(rows, key, [order], hot)
        .groupBy(*key, *keep, "_block")
        .agg(*build_aggregates(concat_exprs, order))
    )
    return partials.groupBy(*key, *keep).agg(
        *build_aggregates({name: name for name in concat_exprs}, "_block")
    )


def _resolve_hot_keys(
    rows: DataFrame, key: list[str], hot: HotKeys | None
) -> tuple[DataFrame, HotKeys]:
    """Return the rows, materialized if they will be read more than once, and their hot keys."""
    if hot is None:
        rows = materialize(rows)
        return rows, HotKeys.of(rows, *key)
    return materialize(rows) if hot else rows, hot


def _with_block_id(
    rows: DataFrame, key: list[str], order: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Add ``_block``, which increases with the sort order within a hot group and is -1 for all other groups."""
    with_slices = hot.with_slices(rows, key)
    # Blocks are hash-partitioned across tasks, so several small blocks per slice balance better than one.
    hot_rows = (
        with_slices.where("_slices > 1")
        .drop("_slices")
        .repartitionByRange(4 * hot.total_slices, *key, *order)
    )
    regular_rows = (
        with_slices.where("_slices = 1").drop("_slices").withColumn("_block", lit(-1))
    )
    return hot_rows.withColumn("_block", spark_partition_id()).unionByName(regular_rows)
