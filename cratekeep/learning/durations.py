"""Estimate a track's duration from its file size and the bitrate of similar tracks.

An album's tracks are ripped together, so the other tracks predict the bitrate almost exactly. If there are none,
the model falls back to the format label, then the file type, and finally the whole library.
"""

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns
from cratekeep.learning.evaluation import split
from cratekeep.operators.library import Library
from cratekeep.operators.skew import skew_join

# Grouping keys for a track, from most to least specific.
_SCOPES = "array(concat('album ', ext, album_path), concat('format ', ext, format), concat('type ', ext), 'all')"

# Rates are counted in log-scale bins about 0.1% wide, to approximate the median without sorting a large group's tracks.
_BINS_PER_LOG_UNIT = 1000


def examples(library: Library) -> DataFrame:
    """Return tracks with a positive size, with their ``split`` and their duration as label ``actual`` if known."""
    return (
        library.tracks_with()
        .where("size_bytes > 0")
        .selectExpr(
            "path",
            "album_path",
            "format",
            "ext",
            "size_bytes",
            "if(duration_s > 0, duration_s, NULL) AS actual",
        )
        .selectExpr("*", f"{split('path', '0', 'missing')} AS split")
    )


def fit(tracks: DataFrame) -> DataFrame:
    """Compute the median ``bytes_per_second`` per ``scope`` on the train split, which is robust to truncated files."""
    bin_expr = f"floor({_BINS_PER_LOG_UNIT} * ln(size_bytes / actual)) AS band"
    reaches_median = "2 * sum(count) OVER (PARTITION BY scope ORDER BY band) >= sum(count) OVER (PARTITION BY scope)"
    return (
        tracks.where("split = 'train'")
        .selectExpr(f"explode({_SCOPES}) AS scope", bin_expr)
        .groupBy("scope", "band")
        .count()
        .selectExpr("*", f"{reaches_median} AS past_middle")
        .where("past_middle")
        .groupBy("scope")
        .agg(
            *columns(
                f"exp((min(band) + 0.5D) / {_BINS_PER_LOG_UNIT}) AS bytes_per_second"
            )
        )
    )


def predict(rates: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each track's ``predicted`` duration in seconds, using the most specific scope that has a fitted rate."""
    scopes = (
        tracks.select("album_path", "ext", "format")
        .distinct()
        .selectExpr("album_path", "ext", f"posexplode({_SCOPES}) AS (breadth, scope)")
    )
    album_rates = (
        skew_join(scopes, rates, "scope", by="album_path")
        .groupBy("album_path", "ext")
        .agg(*columns("min_by(bytes_per_second, breadth) AS bytes_per_second"))
    )
    return skew_join(
        tracks, album_rates, ["album_path", "ext"], "left", by="path"
    ).selectExpr(
        "path", "split", "actual", "size_bytes / bytes_per_second AS predicted"
    )
