"""Incremental sessionization of each folder's events into bursts of activity.

Time is divided into buckets as long as the session gap, so all events in a bucket belong to the same burst and
buckets can be sessionized in place of events. A folder has at most one bucket per gap interval, so the size of
the per-folder sort is bounded by the time range rather than by the number of events.
"""

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns
from cratekeep.operators.events import filter_events_since_earliest
from cratekeep.operators.skew import skew_join

SESSION_GAP_SECONDS = 600
BURST_KEY = ["parent", "first_time"]

_SESSION_GAP_MICROS = SESSION_GAP_SECONDS * 1_000_000


def _time_bucket_expr(time_col: str) -> str:
    return f"((unix_micros({time_col}) - pmod(unix_micros({time_col}), {_SESSION_GAP_MICROS})) DIV {_SESSION_GAP_MICROS})"


def find_affected_spans(bursts_df: DataFrame, new_events_df: DataFrame) -> DataFrame:
    """Return the buckets of new events (``is_new``) and the bursts they merge with, each with a new ``burst`` ID."""
    buckets_df = (
        new_events_df.groupBy("parent", *columns(_time_bucket_expr("event_time")))
        .agg(*columns("min(event_time) AS first_time", "max(event_time) AS last_time"))
        .selectExpr(*BURST_KEY, "last_time", "true AS is_new")
    )
    existing_df = bursts_df.join(
        buckets_df.select("parent").distinct(), "parent", "left_semi"
    )
    window_prefix = "PARTITION BY parent ORDER BY first_time, is_new ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gap_expr = f"unix_micros(first_time) - unix_micros(max(last_time) OVER ({window_prefix} 1 PRECEDING))"
    return (
        buckets_df.unionByName(
            existing_df.selectExpr(*BURST_KEY, "last_time", "false AS is_new")
        )
        .selectExpr("*", f"{gap_expr} > {_SESSION_GAP_MICROS} AS after_pause")
        .selectExpr(
            "*", f"count_if(after_pause) OVER ({window_prefix} CURRENT ROW) AS burst"
        )
        .selectExpr("*", "bool_or(is_new) OVER (PARTITION BY parent, burst) AS touched")
        .where("touched")
        .drop("after_pause", "touched")
    )


def recompute_bursts(spans_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Merge the spans from ``find_affected_spans`` into bursts, counting both new and earlier events."""
    buckets_df = (
        spans_df.groupBy("parent", "burst")
        .agg(*columns("min(first_time) AS first_time", "max(last_time) AS last_time"))
        .selectExpr(
            "*",
            f"explode(sequence({_time_bucket_expr('first_time')}, {_time_bucket_expr('last_time')})) AS cell",
        )
    )
    bucketed_events_df = filter_events_since_earliest(
        events_df, spans_df, "first_time"
    ).selectExpr("*", f"{_time_bucket_expr('event_time')} AS cell")
    return (
        skew_join(bucketed_events_df, buckets_df, ["parent", "cell"], by="event_id")
        .groupBy(*BURST_KEY, "last_time")
        .agg(
            *columns(
                "count_if(op = 'put') AS puts",
                "count_if(op = 'delete') AS deletes",
                "count(DISTINCT path) AS paths",
            )
        )
    )
