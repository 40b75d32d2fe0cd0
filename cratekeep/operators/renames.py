"""Validate renames and propagate them to all descendants of the renamed entries."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cratekeep.functions import paths
from cratekeep.functions.sql import columns
from cratekeep.operators.audits import (
    MULTI_DISC_EXCEPTION_TYPE,
    get_multi_disc_exceptions,
)
from cratekeep.operators.bloom import (
    BloomFilter,
    Rewrite,
    bloom_prefilter,
    apply_rewrites,
)
from cratekeep.operators.changes import with_collision_flag
from cratekeep.operators.library import EXCEPTION_COLUMNS, Catalog
from cratekeep.operators.skew import HotKeys, skew_join
from cratekeep.sources.schemas import LISTING_COLUMNS
from cratekeep.sources.workspace import materialize

_NEW_NAME = paths.path_basename("new_path")
_WELL_FORMED_RENAME = f"new_path = concat({paths.path_dirname('path')}, '/', {_NEW_NAME}) AND {_NEW_NAME} <> '' AND new_path <> path"


def get_latest_renames(files: DataFrame, file_edits: DataFrame) -> DataFrame:
    """Return the latest well-formed rename for each listed path, with a ``collides`` flag."""
    latest = (
        file_edits.where(f"op = 'rename' AND {_WELL_FORMED_RENAME}")
        .groupBy("path")
        .agg(*columns("max(seq) AS seq", "max_by(new_path, seq) AS new_path"))
    )
    return with_collision_flag(
        latest.join(bloom_prefilter(files.select("path"), latest, "path"), "path"),
        files,
    )


def find_rejected_renames(
    file_edits: DataFrame, latest_renames: DataFrame
) -> DataFrame:
    """Return the renames that are not applied, with the rejection ``reason``."""
    queued = file_edits.where("op = 'rename'").select("seq", "path", "new_path")
    latest = latest_renames.selectExpr("path", "seq AS winner", "collides")
    reason_expr = f"""CASE WHEN ({_WELL_FORMED_RENAME}) IS NOT TRUE THEN 'malformed'
                      WHEN winner IS NULL THEN 'unknown_path'
                      WHEN seq < winner THEN 'overridden'
                      WHEN collides THEN 'collision' END"""
    joined = HotKeys.of(queued, "path").join(
        queued.distinct(), latest, "path", "left", by="seq"
    )
    return joined.selectExpr(*queued.columns, f"{reason_expr} AS reason").where(
        "reason IS NOT NULL"
    )


class Relocation:
    """Maps each entry of a listing to its new path under a set of collision-free renames.

    Each folder's new path is computed once, by looking up its ancestors, and then joined to its entries. This avoids
    a prefix join, and renaming a large artist folder costs one row per folder rather than one per file.
    Only entries of source or destination folders are shuffled, and their new paths are resolved only once.
    """

    def __init__(
        self, files: DataFrame, renames: DataFrame, hot_folders: HotKeys | None = None
    ):
        self._files = files
        folder_counts = materialize(files.groupBy("parent").count())
        self._hot_folders = (
            HotKeys.of(folder_counts, "parent", weight="count")
            if hot_folders is None
            else hot_folders
        )
        self._new_names = renames.selectExpr("path", f"{_NEW_NAME} AS new_name")
        levels = folder_counts.selectExpr(
            "parent", f"explode(sequence(0, {paths.path_depth('parent')})) AS level"
        )
        ancestors = levels.selectExpr(
            "*", f"{paths.ancestor_at_depth('parent', 'level')} AS path"
        )
        segments_expr = "transform(split(parent, '/'), (segment, index) -> coalesce(replaced[index - 1], segment))"
        self._new_parents = materialize(
            skew_join(
                bloom_prefilter(ancestors, self._new_names, "path"),
                self._new_names,
                "path",
                by="parent",
            )
            .groupBy("parent")
            .agg(
                *columns(
                    "map_from_entries(collect_list(struct(level, new_name))) AS replaced"
                )
            )
            .selectExpr(
                "parent",
                f"array_join({segments_expr}, '/') AS new_parent",
                "size(replaced) AS above",
            )
        )
        affected_folders = (
            self._new_parents.select("parent")
            .union(self._new_parents.select("new_parent"))
            .union(renames.selectExpr(paths.path_dirname("path")))
            # A stale path without a slash resolves to the root folder, whose path is the empty string.
            .union(files.sparkSession.range(1).selectExpr("''"))
        )
        self._involved_folders = BloomFilter.of(affected_folders, ["parent"])

    def moves(self, condition: str = "true") -> DataFrame:
        """Return ``path``, ``new_path`` and the ``renames`` count for moved entries that match ``condition``."""
        return (
            self._placed_entries.where(condition)
            .where("renames > 0")
            .select("path", "new_path", "renames")
        )

    def listing(self) -> DataFrame:
        """Return the listing with the renames applied."""
        overrides = {
            "path": "new_path",
            "parent": "coalesce(new_parent, parent)",
            "name": "coalesce(new_name, name)",
        }
        updated = self._placed_entries.selectExpr(
            *(f"{overrides.get(name, name)} AS {name}" for name in LISTING_COLUMNS)
        )
        if self._involved_folders is None:
            return updated
        _, unaffected = self._involved_folders.split(
            self._files.select(*LISTING_COLUMNS)
        )
        return updated.unionByName(unaffected)

    def tags(
        self,
        raw_tags: DataFrame,
        *pre_rewrites: Rewrite,
        paths_of: DataFrame | None = None,
    ) -> DataFrame:
        """Return the tags table with the renames applied, deduplicated by path.

        A stale row is dropped if a listed entry moves to its path. Moves are computed from paths alone, so only rows
        that move or change are shuffled with their pictures. ``pre_rewrites`` are applied before the moves. If they
        drop rows, ``paths_of`` must be a materialized table that has the remaining paths and none of the dropped stale
        paths. If ``paths_of`` is the listing, no row is stale.
        """
        entries = self._placed_entries.selectExpr(
            "path", "new_path", "renames", "true AS listed"
        )
        if paths_of is not self._files:
            parent_expr = f"{paths.path_dirname('path')} AS parent"
            name_expr = f"{paths.path_basename('path')} AS name"
            tag_paths = (raw_tags if paths_of is None else paths_of).selectExpr(
                "path", parent_expr
            )
            listed = self._files if self._involved_folders is None else entries
            stale = (
                self._involved(tag_paths)
                .join(listed, "path", "left_anti")
                .selectExpr("path", parent_expr, name_expr)
            )
            resolved_stale = _with_new_path(self._with_renames(stale))
            entries = entries.unionByName(
                resolved_stale.selectExpr(
                    "path", "new_path", "renames", "false AS listed"
                )
            )
        is_top_ranked = "row_number() OVER (PARTITION BY new_path ORDER BY listed DESC, renames DESC, path) = 1"
        ranked = entries.selectExpr("path", "new_path", f"{is_top_ranked} AS wins")
        moves = materialize(ranked.where("new_path <> path OR NOT wins"))

        def apply_moves(df: DataFrame) -> DataFrame:
            return df.where("wins IS NOT FALSE").withColumn(
                "path", coalesce("new_path", "path")
            )

        return apply_rewrites(raw_tags, *pre_rewrites, Rewrite(moves, apply_moves))

    def exceptions(
        self, stored: DataFrame, before: Catalog, after: Catalog
    ) -> DataFrame:
        """Return the exceptions updated to apply to the same albums under their new paths and names.

        A multi-disc exception covers all albums with its artist and title. If one moves, each gets its own exception.
        """
        new_names = after.albums.selectExpr(
            "album_path AS new_path", "struct(artist, album) AS new"
        )
        moved_albums = materialize(
            before.albums.selectExpr(
                "album_path AS path", "struct(artist, album) AS old"
            )
            .join(self.moves("is_dir"), "path")
            .join(new_names, "new_path")
        )
        existing_paths = before.albums.selectExpr("album_path AS path")
        active = skew_join(stored, existing_paths, "path", by="artist, album, type")
        titles = get_multi_disc_exceptions(active).join(
            moved_albums.select("old.*").distinct(), ["artist", "album"]
        )
        per_album = before.by_title(before.albums, titles).selectExpr(
            "artist", "album", f"'{MULTI_DISC_EXCEPTION_TYPE}'", "album_path"
        )
        all_exceptions = materialize(
            stored.select(*EXCEPTION_COLUMNS).union(per_album).distinct()
        )
        name_exprs = (
            f"if({name} = old.{name}, new.{name}, {name}) AS {name}"
            for name in ("artist", "album")
        )
        joined = skew_join(
            all_exceptions, moved_albums, "path", "left", by="artist, album, type"
        )
        return joined.selectExpr(
            *name_exprs, "type", "coalesce(new_path, path) AS path"
        )

    def follow(self, df: DataFrame, column: str, by: str) -> DataFrame:
        """Replace the folder paths in ``column`` with their new paths. The ``by`` columns distinguish the rows."""
        folder_moves = self.moves("is_dir").selectExpr(f"path AS {column}", "new_path")
        joined = skew_join(df, folder_moves, column, "left", by=by)
        return joined.withColumn(column, coalesce("new_path", column)).select(
            df.columns
        )

    def _involved(self, entries: DataFrame) -> DataFrame:
        """Prefilter to the entries that move or may be overwritten. The result can include false positives."""
        return (
            entries
            if self._involved_folders is None
            else self._involved_folders.split(entries)[0]
        )

    @cached_property
    def _placed_entries(self) -> DataFrame:
        """The affected entries with their new paths, materialized unless they are the whole listing."""
        entries = self._with_renames(self._involved(self._files))
        return _with_new_path(
            entries if self._involved_folders is None else materialize(entries)
        )

    def _with_renames(self, entries: DataFrame) -> DataFrame:
        with_new_parents = self._hot_folders.join(
            entries, self._new_parents, "parent", "left", by="name"
        )
        return with_new_parents.join(self._new_names, "path", "left")


def _with_new_path(with_renames: DataFrame) -> DataFrame:
    return with_renames.selectExpr(
        "*",
        "concat(coalesce(new_parent, parent), '/', coalesce(new_name, name)) AS new_path",
        "coalesce(above, 0) + int(new_name IS NOT NULL) AS renames",
    )
