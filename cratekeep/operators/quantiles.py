"""Exact quartiles for a small number of very large groups.

Spark's ``percentile`` collects all distinct values of a group in one task. This module counts each value, aggregates
the counts into narrow buckets, and sorts only the buckets that contain a target rank.
"""

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns
from cratekeep.sources.workspace import materialize

SUMMARY_QUANTILES = {
    "minimum": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "maximum": 1.0,
}

# Bucket width is about 0.001 near zero and 0.1% of the value for larger magnitudes, so the bucket count grows
# only logarithmically with the range.
_LOG_BUCKET = "floor(1024 * signum(value) * log1p(abs(value)))"


def five_number_summary(
    df: DataFrame, group_column: str, value_expr: str, count: str
) -> DataFrame:
    """Compute the non-null count, minimum, maximum and interpolated quartiles for each group."""
    histogram = materialize(
        df.selectExpr(group_column, f"CAST({value_expr} AS DOUBLE) AS value")
        .where("value IS NOT NULL")
        .groupBy(group_column, "value")
        .agg(*columns("count(*) AS weight", f"{_LOG_BUCKET} AS band"))
    )
    ranks = {
        name: f"{quantile}D * (total - 1)"
        for name, quantile in SUMMARY_QUANTILES.items()
    }
    rank_bounds = ", ".join(f"floor({rank}), ceil({rank})" for rank in ranks.values())
    target_buckets = (
        histogram.groupBy(group_column, "band")
        .agg(*columns("sum(weight) AS weight"))
        .selectExpr(
            "*",
            f"sum(weight) OVER (PARTITION BY {group_column} ORDER BY band) - weight AS below_band",
            f"sum(weight) OVER (PARTITION BY {group_column}) AS total",
        )
        .where(
            f"exists(array({rank_bounds}), rank -> rank >= below_band AND rank < below_band + weight)"
        )
        .drop("weight")
    )
    count_below = f"below_band + sum(weight) OVER (PARTITION BY {group_column}, band ORDER BY value) - weight"
    ranked = histogram.join(target_buckets, [group_column, "band"]).selectExpr(
        "*", f"{count_below} AS below"
    )

    def interpolate(rank: str) -> str:
        lower, upper = (
            f"max(value) FILTER (WHERE below <= {round_func}({rank}))"
            for round_func in ("floor", "ceil")
        )
        return f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})"

    return (
        ranked.groupBy(group_column, "total")
        .agg(
            *columns(
                *(f"{interpolate(rank)} AS {name}" for name, rank in ranks.items())
            )
        )
        .withColumnRenamed("total", count)
    )
