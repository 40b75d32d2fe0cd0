"""Single-pass summary statistics for libraries where exact distributions are too expensive to compute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cratekeep.functions.sql import columns, literal
from cratekeep.functions.tags import first_tag_value
from cratekeep.operators.library import Catalog
from cratekeep.operators.profiles import TRACK_MEASURES

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
NAME_TAGS = ("artist", "albumartist", "album", "genre")

# Quantile sketches have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_quantiles_by_format(
    catalog: Catalog, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of every track measure for each album format, using mergeable sketches."""
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in TRACK_MEASURES.items())
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        catalog.tracks.selectExpr(
            "format", f"stack({len(TRACK_MEASURES)}, {stack_args}) AS (measure, value)"
        )
        .where("value IS NOT NULL")
        .groupBy("format", "measure")
        .agg(
            *columns(
                "count(*) AS tracks",
                f"array({', '.join(map(str, percentiles))}) AS percent",
                f"percentile_approx(value, array({probabilities}), {_QUANTILE_ACCURACY}) AS estimate",
            )
        )
        .selectExpr(
            "format", "measure", "tracks", "inline(arrays_zip(percent, estimate))"
        )
        .select("format", "measure", "percent", "tracks", "estimate")
    )


def estimate_tag_cardinality(raw_tags: DataFrame) -> DataFrame:
    """Return the file count, value count and approximate distinct value count for each tag key."""
    # Hash the values first because the sketch ignores empty strings, which count as values here.
    sketch = (
        f"hll_sketch_agg(if(value IS NULL, NULL, xxhash64(value)), {_REGISTER_BITS})"
    )
    return (
        raw_tags.where("error IS NULL")
        .selectExpr("explode(tags) AS (tag_key, tag_values)")
        .selectExpr("tag_key", "posexplode_outer(tag_values) AS (place, value)")
        .groupBy("tag_key")
        .agg(
            *columns(
                "count_if(coalesce(place, 0) = 0) AS files",
                "count(value) AS total_values",
                f"least(hll_sketch_estimate({sketch}), count(value)) AS distinct_estimate",
            )
        )
    )


def find_frequent_values(
    raw_tags: DataFrame, tag_keys: Sequence[str] = NAME_TAGS, min_support: float = 0.005
) -> DataFrame:
    """Find each tag's values that occur in at least a ``min_support`` fraction of the files with that tag.

    Counts are exact, since map-side partial aggregation already reduces each frequent value to one row per task.
    """
    stack_args = ", ".join(
        f"{literal(key)}, {first_tag_value(key)}" for key in tag_keys
    )
    counts = (
        raw_tags.where("error IS NULL")
        .selectExpr(f"stack({len(tag_keys)}, {stack_args}) AS (tag_key, tag_value)")
        .where("tag_key IS NOT NULL AND tag_value IS NOT NULL")
        .groupBy("tag_key", "tag_value")
        .agg(*columns("count(*) AS count_estimate"))
    )
    totals_by_key = counts.groupBy("tag_key").agg(
        *columns("sum(count_estimate) AS files")
    )
    return (
        counts.join(broadcast(totals_by_key), "tag_key")
        .where(f"count_estimate >= {min_support} * files")
        .select("tag_key", "tag_value", "files", "count_estimate")
    )
