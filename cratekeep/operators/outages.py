"""Merge the results of a partially failed scan with the saved state.

A path missing from a scan is treated as deleted, unless the scan failed on that path or on an ancestor folder. In that
case its state is unknown and the saved rows are carried forward. An outage therefore loses no tags, tracks or
exceptions, while deletions elsewhere are still applied.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from cratekeep.functions import paths
from cratekeep.functions.sql import columns
from cratekeep.operators import bloom
from cratekeep.operators.skew import HotKeys, skew_join
from cratekeep.sources.workspace import materialize


class MergeResult(NamedTuple):
    """The merged ``rows``, and the ``path`` and ``failed_path`` of those that were ``carried`` forward."""

    rows: DataFrame
    carried: DataFrame


class Outage:
    """The ``path`` and ``reason`` of each folder or file on which a scan failed. The number of failures is unbounded.

    Descendants are found without a prefix join: each folder is joined on its ancestors, only at depths that have a
    failure, and the result is propagated to the folder's entries.
    """

    def __init__(self, failures: DataFrame):
        by_path = failures.where("path IS NOT NULL").groupBy(
            *columns("trim(TRAILING '/' FROM path) AS path")
        )
        self._failures = materialize(by_path.agg(*columns("min(reason) AS reason")))
        self._depths = self._failures.selectExpr(
            f"collect_set({paths.path_depth('path')})"
        ).first()[0]

    def __bool__(self) -> bool:
        return bool(self._depths)

    def covering(self, folders: DataFrame, column: str) -> DataFrame:
        """Return the distinct paths in ``column`` at or under a failed path, with the topmost ``failed_path``."""
        if not self:
            return folders.limit(0).selectExpr(column, "string(NULL) AS failed_path")
        ancestor_exprs = ", ".join(
            paths.ancestor_at_depth(column, str(depth)) for depth in self._depths
        )
        ancestors = folders.selectExpr(
            column, f"explode(array({ancestor_exprs})) AS failed_path"
        )
        failed_paths = self._failures.selectExpr("path AS failed_path")
        matched = skew_join(ancestors, failed_paths, "failed_path", by=column)
        return matched.groupBy(column).agg(*columns("min(failed_path) AS failed_path"))

    def merge(self, saved: DataFrame, scanned: DataFrame) -> MergeResult:
        """Merge the saved and scanned versions of a table that is unique on ``path``, such as the listing or the tags.

        Under a failed path only saved rows are used, even if the scan returned partial results. A failed entry itself
        keeps its saved row if the scan has none. Elsewhere only scanned rows are used. Only paths are compared.
        """
        if not self:
            return MergeResult(scanned, self.covering(scanned, "path"))
        all_paths = saved.selectExpr("path", "true AS was_saved").union(
            scanned.selectExpr("path", "false")
        )
        entries = all_paths.selectExpr("*", f"{paths.path_dirname('path')} AS parent")
        folder_counts = materialize(entries.groupBy("parent").count())
        hot_folders = HotKeys.of(folder_counts, "parent", weight="count")
        listed_failures = bloom.bloom_semi_join(
            scanned.select("path"), self._failures, "path"
        )
        unlisted_failures = self._failures.join(
            listed_failures, "path", "left_anti"
        ).selectExpr("path", "false", "path AS failed_path")
        unreachable_folders = self.covering(folder_counts, "parent").selectExpr(
            "parent AS place", "true AS for_contents", "failed_path"
        )
        unreachable = materialize(unreachable_folders.union(unlisted_failures))
        # In a single join, match each entry's parent to the unreachable folders and its path to the unlisted failures.
        lookup_keys = entries.selectExpr(
            "path",
            "was_saved",
            "stack(2, parent, true, path, false) AS (place, is_parent)",
        )
        matched = hot_folders.join(
            bloom.bloom_prefilter(lookup_keys, unreachable, "place"),
            unreachable,
            "place",
            by="path",
        )
        topmost_failure = columns("min(failed_path) AS failed_path")
        affected = materialize(
            matched.where("is_parent = for_contents")
            .groupBy("path", "was_saved")
            .agg(*topmost_failure)
        )
        carried = affected.where("was_saved").select("path", "failed_path")
        carried_rows = bloom.semi_join_by_folder(saved, carried)
        scanned_rows = bloom.apply_rewrites(
            scanned, bloom.build_delete_rewrite(affected.where("NOT was_saved"))
        )
        return MergeResult(scanned_rows.unionByName(carried_rows), carried)

    def report(self, carried: DataFrame) -> DataFrame:
        """Return each failure with its ``carried`` entry count. For nested failures, the topmost gets the count."""
        counts = carried.groupBy(*columns("failed_path AS path")).agg(
            *columns("count(*) AS carried")
        )
        return self._failures.join(counts, "path", "left").fillna({"carried": 0})


def classify_album_status(
    old_albums: DataFrame, new_tables: Mapping[str, DataFrame], outage: Outage
) -> DataFrame:
    """Return ``status``, any ``failed_path``, and current tracks, exceptions and size for albums in either catalog.

    An album is ``removed`` or ``added``, else ``carried`` if it is at or under a failed path, else ``scanned``.
    """
    readable_tracks = "coalesce(tracks, 0) - coalesce(errors, 0) AS tracks"
    previous = old_albums.selectExpr("album_path", "true AS was_known")
    current = new_tables["albums"]
    albums = materialize(
        previous.join(
            current.selectExpr("album_path", readable_tracks, "size"),
            "album_path",
            "full",
        )
    )
    exception_counts = (
        new_tables["exceptions"]
        .groupBy(*columns("path AS album_path"))
        .agg(*columns("count(*) AS exceptions"))
    )
    status_expr = """CASE WHEN tracks IS NULL THEN 'removed'
                     WHEN was_known IS NULL THEN 'added'
                     WHEN failed_path IS NOT NULL THEN 'carried'
                     ELSE 'scanned' END"""
    return (
        albums.join(outage.covering(albums, "album_path"), "album_path", "left")
        .join(exception_counts, "album_path", "left")
        .selectExpr(
            "album_path",
            f"{status_expr} AS status",
            "failed_path",
            "tracks",
            "exceptions",
            "size",
        )
        .fillna({"tracks": 0, "exceptions": 0})
    )
