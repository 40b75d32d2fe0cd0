"""Builders for the catalog tables: album and artist aggregates, read errors, and paths rejected by the scan."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from cratekeep.functions import paths
from cratekeep.functions.sql import columns, literal, is_in
from cratekeep.functions.tags import total_size
from cratekeep.operators.bloom import bloom_prefilter, bloom_semi_join
from cratekeep.operators.events import merge_latest_events, get_put_entries
from cratekeep.operators.library import ALBUM_COLUMNS, TRACK_COLUMNS, Excerpt, Library
from cratekeep.operators.ordered import concat_in_order
from cratekeep.operators.routing import ROUTING_COLUMNS
from cratekeep.operators.skew import skew_join

CONTENT_COLUMNS = ("tracks", "images", "hidden", "subfolders", "other", "size")

# Metrics observed while writing each catalog table, and the schema of the summary row that combines them.
TOTALS = {
    "artists": ["count(*) AS artists"],
    "albums": ["count(*) AS albums", "count(tracks) AS albums_with_audio"],
    "tracks": ["count(*) AS tracks", f"coalesce({total_size('filesize')}, 0) AS size"],
    "errors": ["count(*) AS errors"],
    "exceptions": ["count(*) AS exceptions"],
}
TOTALS_SCHEMA = """artists long, albums long, albums_with_audio long, tracks long, errors long, exceptions long,
    size double"""

_SUFFIX_OR_NULL = f"nullif({paths.suffix('name')}, '')"


def aggregate_album_stats(
    library: Library, readable_df: DataFrame | None = None
) -> DataFrame:
    """Return each album with its ``size`` and counts of ``tracks``, images and read ``errors``; zero counts are null.

    Pass ``readable_df`` to reuse the ``album_path`` and ``filesize`` of the readable audio files if they are already
    available. All inputs are aggregated per folder before being joined to the albums, so the joins are one-to-one.
    """
    readable_df = library.readable_audio() if readable_df is None else readable_df
    sizes_df = readable_df.groupBy("album_path").agg(
        *columns("count(*) AS readable", f"{total_size('filesize')} AS size")
    )
    return (
        library.albums.join(library.entry_counts, "album_path", "left")
        .join(sizes_df, "album_path", "left")
        .selectExpr(
            *ALBUM_COLUMNS,
            "nullif(audio, 0) AS tracks",
            "nullif(images, 0) AS images",
            "nullif(hidden, 0) AS hidden",
            "size",
            "nullif(audio - coalesce(readable, 0), 0) AS errors",
        )
    )


def build_album_table(
    library: Library, readable_df: DataFrame | None = None
) -> DataFrame:
    """Extend ``aggregate_album_stats`` with lists of each album's ``subfolders`` and ``other`` file suffixes."""
    entry_lists_df = concat_in_order(
        library.entries.where("kind IN ('subfolder', 'other')").select(
            "album_path", "name", "is_dir"
        ),
        "album_path",
        "name",
        ",",
        hot=library.hot_folders,
        subfolders="if(is_dir, name, NULL)",
        other=f"if(is_dir, NULL, {_SUFFIX_OR_NULL})",
    )
    albums_df = aggregate_album_stats(library, readable_df).join(
        entry_lists_df, "album_path", "left"
    )
    return albums_df.select(*ALBUM_COLUMNS, *CONTENT_COLUMNS, "errors")


def build_artist_table(library: Library, albums_df: DataFrame) -> DataFrame:
    """Roll up ``aggregate_album_stats`` by artist and list the suffixes of files directly in each artist folder."""
    totals_df = albums_df.groupBy(
        *columns(f"{paths.path_dirname('folder_path')} AS path")
    ).agg(
        *columns(
            "count(*) AS albums",
            "nullif(sum(tracks - coalesce(errors, 0)), 0) AS tracks",
            f"{total_size('size')} AS size",
        )
    )
    artist_files_df = library.files.where("depth = 2 AND NOT is_dir").selectExpr(
        "parent AS path", "name"
    )
    suffixes_df = concat_in_order(
        artist_files_df,
        "path",
        "name",
        ",",
        hot=library.hot_folders,
        other=_SUFFIX_OR_NULL,
    )
    return (
        library.artists.join(totals_df, "path", "left")
        .join(suffixes_df, "path", "left")
        .select("name", "path", "albums", "tracks", "size", "other", "modified")
    )


def build_error_table(albums_df: DataFrame) -> DataFrame:
    """Filter the output of ``aggregate_album_stats`` to albums with audio read errors."""
    return albums_df.where("errors > 0").select(
        "album_path", "artist", "album", "errors", "tracks"
    )


def rejected_paths(library: Library) -> DataFrame:
    """Return every folder, audio file and tag row excluded from the catalog, with the rejection reason."""
    album_folders_df = library.albums.selectExpr("folder_path AS path").distinct()
    rejected_folders_df = library.artist_subfolders.join(
        album_folders_df, "path", "left_anti"
    ).selectExpr(
        "path",
        f"if({paths.is_album_folder('name')}, 'no_album', 'bad_folder_name') AS reason",
    )
    files_df = _get_audio_read_status(library).selectExpr(
        "path",
        """CASE WHEN is_audio IS NULL THEN 'not_listed'
                WHEN in_album IS NULL THEN 'outside_album'
                WHEN readable IS NULL THEN 'not_read'
                WHEN NOT readable THEN 'unreadable' END AS reason""",
    )
    return rejected_folders_df.unionByName(files_df.where("reason IS NOT NULL"))


def _get_audio_read_status(library: Library) -> DataFrame:
    """Return each audio file and unlisted tag row with nullable ``is_audio``, ``in_album`` and ``readable`` flags."""
    files_df = library.files.selectExpr(
        "path", f"{paths.is_audio(library.conventions)} AS is_audio"
    )
    read_status_df = library.tags.selectExpr("path", "error IS NULL AS readable")
    albums_df = library.albums.selectExpr("album_path AS parent", "true AS in_album")
    if routing := library.routing:
        return (
            routing.deal(files_df)
            .selectExpr("*", f"{paths.path_dirname('path')} AS parent")
            .join(
                routing.repeat(albums_df, "parent"),
                [*ROUTING_COLUMNS, "parent"],
                "left",
            )
            .join(routing.deal(read_status_df), [*ROUTING_COLUMNS, "path"], "full")
            .where("is_audio IS NOT FALSE")
        )
    joined_df = files_df.join(read_status_df, "path", "full").where(
        "is_audio IS NOT FALSE"
    )
    # Hot folder detection does not count tags of unlisted files, so key those rows by their own path to avoid skew.
    keyed_df = joined_df.selectExpr(
        "*", f"if(is_audio, {paths.path_dirname('path')}, path) AS parent"
    )
    return library.by_parent(keyed_df, albums_df, "left")


def rejected_exceptions(exceptions_df: DataFrame) -> DataFrame:
    """Return the stored exceptions that can never apply because their path or type is null, with the reason."""
    return exceptions_df.where("path IS NULL OR type IS NULL").selectExpr(
        "*", "if(path IS NULL, 'no_path', 'no_type') AS reason"
    )


def find_albums_to_rescan(
    library: Library, since: datetime | None, album_names: Iterable[str] = ()
) -> DataFrame:
    """Return albums listed in ``album_names`` or modified at or after ``since``, with their ``changed_entries`` count.

    An album is modified if its folder or any direct child is. A null modification time counts as modified.
    """
    is_modified = (
        f"modified IS NULL OR modified >= timestamp({literal(since.isoformat())})"
        if since
        else "false"
    )
    change_counts_df = (
        library.files.where(f"depth BETWEEN 2 AND 4 AND ({is_modified})")
        .selectExpr(
            "explode(if(is_dir, array(parent, path), array(parent))) AS album_path"
        )
        .groupBy("album_path")
        .agg(*columns("count(*) AS changed_entries"))
    )
    return (
        library.albums.join(change_counts_df, "album_path", "left")
        .where(f"changed_entries > 0 OR {is_in('album', album_names)}")
        .selectExpr("album_path", "coalesce(changed_entries, 0) AS changed_entries")
    )


def find_added_or_removed_albums(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``album_path`` of each album that is present in only one of the two tables."""
    combined_df = old_df.select("album_path").union(new_df.select("album_path"))
    return (
        combined_df.groupBy("album_path")
        .count()
        .where("count = 1")
        .select("album_path")
    )


def filter_tracks_by_albums(tracks_df: DataFrame, albums_df: DataFrame) -> DataFrame:
    """Filter a saved tracks table to the albums in the materialized ``albums_df``."""
    return skew_join(
        bloom_prefilter(tracks_df, albums_df, "album_path"),
        albums_df,
        "album_path",
        "left_semi",
        by="path",
    )


def compute_track_changes(
    saved_df: DataFrame,
    updated_library: Library,
    latest_events_df: DataFrame,
    changed_albums: Excerpt,
) -> DataFrame:
    """Run ``diff_tracks`` between the saved tracks and the library with the latest events applied.

    A track can differ only if it has an event, which carries the full state of the file, or if its album is among
    the added or removed ``changed_albums``. No other tracks are built or compared.
    """
    upsert_library = updated_library.replacing(
        library_files=get_put_entries(latest_events_df),
        raw_tags=latest_events_df.where("op = 'put'"),
    )
    new_df = merge_latest_events(
        changed_albums.tracks,
        latest_events_df,
        upsert_library.with_albums(updated_library.albums).tracks,
    )
    old_df = merge_latest_events(
        filter_tracks_by_albums(saved_df, changed_albums.folders),
        latest_events_df,
        bloom_semi_join(saved_df, latest_events_df, "path"),
    )
    return diff_tracks(old_df, new_df)


def diff_tracks(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``change`` (insert, update or delete) per changed path, with the new row or the deleted one."""
    value_cols = [name for name in TRACK_COLUMNS if name != "path"]
    struct_expr = f"struct({', '.join(value_cols)})"
    return (
        old_df.selectExpr("path", f"{struct_expr} AS old")
        .join(new_df.selectExpr("path", f"{struct_expr} AS new"), "path", "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "path",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
            "coalesce(new, old) AS track",
        )
        .select("path", "change", "track.*")
    )
