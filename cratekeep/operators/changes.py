"""Builders for the change records that repairs emit.

Repairs never modify media files directly. They emit changes in the schemas of the ``tag_edits`` and ``file_edits``
queues, so the same operators apply repairs and queued edits. If a tag has several changes, the highest ``seq`` wins.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns
from cratekeep.operators.bloom import bloom_semi_join
from cratekeep.operators.skew import skew_join
from cratekeep.sources.tallies import ObservedMetrics, create_metrics_df
from cratekeep.sources.workspace import materialize

# Statuses an automatic repair can report for an item, grouped as: changed, no change needed, could not be changed.
STATUSES = (
    *("fixed", "created", "renamed", "stripped", "deleted"),
    *("fine", "kept"),
    *("skipped", "conflict", "collision", "blocked", "failed", "missing"),
)

_NULL_STRING = "CAST(NULL AS STRING)"
_NULL_BINARY = "CAST(NULL AS BINARY)"


def tag_changes(
    df: DataFrame, tag_key: str, old_value: str, new_value: str, seq: str = "0L"
) -> DataFrame:
    """Build a tag edit per row's ``path``; a null ``new_value`` deletes the tag. Arguments are SQL expressions."""
    return _build_tag_edits(
        df,
        seq,
        tag_key,
        f"if({new_value} IS NULL, 'delete', 'set')",
        old_value,
        new_value,
    )


def build_raw_key_drops(df: DataFrame, tag_key: str) -> DataFrame:
    """Build an edit per row's ``path`` that drops the raw key given by the SQL expression ``tag_key``."""
    return _build_tag_edits(df, "0L", tag_key, "'drop_raw'", _NULL_STRING, _NULL_STRING)


def file_changes(
    df: DataFrame,
    op: str,
    path: str = "path",
    new_path: str = _NULL_STRING,
    content: str = _NULL_BINARY,
    seq: str = "0L",
) -> DataFrame:
    """Build a create, delete, rename or unhide file edit for each row. Arguments are SQL expressions."""
    return df.selectExpr(
        f"{seq} AS seq",
        f"{path} AS path",
        f"{op} AS op",
        f"{new_path} AS new_path",
        f"{content} AS content",
    )


def build_rename_changes(plan_df: DataFrame, seq: str = "0L") -> DataFrame:
    """Build rename edits for the rows whose status is ``renamed``."""
    return file_changes(
        plan_df.where("status = 'renamed'"), "'rename'", new_path="new_path", seq=seq
    )


def with_collision_flag(renames_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add ``collides``, which is true if a row's ``new_path`` is an existing ``path`` or another row's target."""
    renames_df = materialize(renames_df)
    target_counts_df = renames_df.groupBy("new_path").agg(
        *columns("count(*) AS claims")
    )
    existing_targets_df = bloom_semi_join(
        existing_df.selectExpr("path AS new_path", "true AS listed"),
        renames_df,
        "new_path",
    )
    collisions_df = (
        target_counts_df.join(existing_targets_df, "new_path", "left")
        .where("listed OR claims > 1")
        .selectExpr("new_path", "true AS collides")
    )
    return skew_join(renames_df, collisions_df, "new_path", "left", by="path").fillna(
        {"collides": False}
    )


class CountedOutcomes:
    """The outcomes of several repairs, unioned into ``rows``, with status counts observed during the write.

    Each row has ``job``, ``path``, ``status`` and ``unhide``. If a repair has no ``path`` column, its ``album_path``
    is used instead.
    """

    def __init__(self, outcomes_by_job: Mapping[str, DataFrame]):
        metric_exprs = ["count(*) AS total"]
        for status in STATUSES:
            condition = f"status = '{status}'"
            metric_exprs += [
                f"count_if({condition}) AS {status}",
                f"count_if(unhide AND {condition}) AS {status}_unhidden",
            ]
        self._tallies = {}
        for job, outcomes_df in outcomes_by_job.items():
            path_expr = (
                "path" if "path" in outcomes_df.columns else "album_path AS path"
            )
            unhide_expr = (
                "unhide" if "unhide" in outcomes_df.columns else "false AS unhide"
            )
            self._tallies[job] = ObservedMetrics(
                outcomes_df.selectExpr(
                    f"'{job}' AS job", path_expr, "status", unhide_expr
                ),
                *metric_exprs,
            )
        self.rows = reduce(
            DataFrame.unionByName,
            (observation.rows for observation in self._tallies.values()),
        )

    def shares(self) -> DataFrame:
        """Return the ``items`` count, its ``percent`` of the job and the ``unhidden`` count per job and status."""
        records = []
        for job, observation in self._tallies.items():
            metrics = observation.figures()
            if sum(metrics[status] for status in STATUSES) != metrics["total"]:
                raise ValueError(f"{job} gives a status that is not among {STATUSES}")
            for status in filter(metrics.get, STATUSES):
                item_count = metrics[status]
                unhidden_count = metrics[f"{status}_unhidden"]
                percent = 100 * item_count / metrics["total"]
                records.append(
                    {
                        "job": job,
                        "status": status,
                        "items": item_count,
                        "percent": percent,
                        "unhidden": unhidden_count,
                    }
                )
        schema = "job string, status string, items long, percent double, unhidden long"
        return create_metrics_df(self.rows.sparkSession, records, schema)


def _build_tag_edits(
    df: DataFrame, seq: str, tag_key: str, op: str, old_value: str, new_value: str
) -> DataFrame:
    return df.selectExpr(
        f"{seq} AS seq",
        "path",
        f"{tag_key} AS tag_key",
        f"{op} AS op",
        f"{old_value} AS old_value",
        f"{new_value} AS new_value",
    )
