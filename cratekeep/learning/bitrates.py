"""Find the quality tiers of each audio format by clustering bitrates.

One-dimensional k-means can be solved exactly, without random initialization. Spark aggregates the tracks
into a few thousand narrow histogram bins per format, and tier boundaries are then placed between bins.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cratekeep.functions.sql import columns
from cratekeep.operators.library import Library

MAX_TIERS = 4

# In shorter tracks, tags and embedded images distort the computed bitrate.
MIN_SECONDS = 30

# Bins are 1/128 of a standard deviation wide near the mean and widen in proportion to the distance from it. No value
# is more than sqrt(n) standard deviations from the mean, so even 10^12 tracks produce fewer than 4,000 bins.
_BIN_EXPR = "floor(128 * asinh(try_divide(kbps - middle, spread)))"

_TIER_SCHEMA = (
    "ext string, tier int, from_kbps double, below_kbps double, tier_kbps double"
)


def compute_bitrates(library: Library) -> DataFrame:
    """Return ``path``, ``ext`` and ``kbps`` for tracks whose bitrate can be computed reliably."""
    valid_tracks = library.tracks_with().where(
        f"size_bytes > 0 AND duration_s >= {MIN_SECONDS}"
    )
    return valid_tracks.selectExpr(
        "path", "ext", "size_bytes * 0.008D / duration_s AS kbps"
    )


def fit(bitrates: DataFrame) -> DataFrame:
    """Fit up to MAX_TIERS contiguous tiers per format, returning each tier's bounds and mean bitrate."""
    # Cast to single precision to drop the low-order digits, which depend on summation order.
    format_stats = bitrates.groupBy("ext").agg(
        *columns("float(avg(kbps)) AS middle", "float(stddev_pop(kbps)) AS spread")
    )
    bands = (
        bitrates.join(
            broadcast(format_stats), "ext"
        )  # Small enough to broadcast: one row per format.
        .groupBy("ext", *columns(f"{_BIN_EXPR} AS band"))
        .agg(
            *columns(
                "count(*) AS tracks",
                "double(sum(CAST(kbps AS DECIMAL(38, 16)))) AS total",
                "min(kbps) AS lowest",
                "max(kbps) AS highest",
            )
        )
    )
    return bands.groupBy("ext").applyInPandas(_fit_format_tiers, _TIER_SCHEMA)


def assign_tiers(tiers: DataFrame, bitrates: DataFrame) -> DataFrame:
    """Add ``tier`` and ``tier_kbps`` to tracks, including unseen ones; null for formats missing from the model."""
    tier_lookup = tiers.withColumnRenamed(
        "ext", "tier_ext"
    )  # Small enough to broadcast: a few rows per format.
    join_condition = expr("ext = tier_ext AND kbps >= from_kbps AND kbps < below_kbps")
    return bitrates.join(broadcast(tier_lookup), join_condition, "left").select(
        *bitrates.columns, "tier", "tier_kbps"
    )


def find_optimal_breaks(
    weights: np.ndarray, totals: np.ndarray, num_clusters: int
) -> list[int]:
    """Return the break indexes, from 0 to the number of bins, that cluster sorted bins with minimum squared error."""
    cum_weight = np.concatenate([[0.0], np.cumsum(weights)])
    cum_total = np.concatenate(
        [[0.0], np.cumsum(totals - weights * totals.sum() / weights.sum())]
    )
    # Minimizing within-cluster squared error is equivalent to maximizing the sum of total^2 / weight over clusters.
    gain = np.where(np.arange(len(cum_weight)) == 0, 0.0, -np.inf)
    backpointers = []
    for _ in range(min(num_clusters, len(weights))):
        best_gain = np.full_like(gain, -np.inf)
        best_start = np.zeros(len(gain), dtype=int)
        for end in range(1, len(gain)):
            candidates = gain[:end] + (cum_total[end] - cum_total[:end]) ** 2 / (
                cum_weight[end] - cum_weight[:end]
            )
            best_start[end] = candidates.argmax()
            best_gain[end] = candidates[best_start[end]]
        gain = best_gain
        backpointers.append(best_start)
    breaks = [len(weights)]
    for best_start in reversed(backpointers):
        breaks.append(int(best_start[breaks[-1]]))
    return breaks[::-1]


def _fit_format_tiers(bands: pd.DataFrame) -> pd.DataFrame:
    bands = bands.sort_values("lowest")
    breaks = find_optimal_breaks(
        bands["tracks"].to_numpy(float), bands["total"].to_numpy(), MAX_TIERS
    )
    tiers = [bands.iloc[start:stop] for start, stop in pairwise(breaks)]
    gaps = [
        (lower["highest"].max(), upper["lowest"].min())
        for lower, upper in pairwise(tiers)
    ]
    bounds = [
        -np.inf,
        *(max((low + high) / 2, np.nextafter(low, np.inf)) for low, high in gaps),
        np.inf,
    ]
    return pd.DataFrame(
        {
            "ext": bands["ext"].iloc[0],
            "tier": range(1, len(tiers) + 1),
            "from_kbps": bounds[:-1],
            "below_kbps": bounds[1:],
            "tier_kbps": [tier["total"].sum() / tier["tracks"].sum() for tier in tiers],
        }
    )
