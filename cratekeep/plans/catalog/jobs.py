"""Jobs that build the catalog, in full or table by table, and incrementally update a saved one."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.operators import catalog, events
from cratekeep.operators.library import TRACK_COLUMNS, Excerpt, Library, SavedCatalog
from cratekeep.operators.outages import Outage, classify_album_status
from cratekeep.plans.catalog.publishing import (
    bucket_by_path,
    union_exceptions,
    rebuild_catalog,
    save_catalog,
    save_full_catalog,
    load_saved_library,
)
from cratekeep.sources import schemas
from cratekeep.sources.snapshots import (
    Draft,
    find_latest_snapshot,
    resolve_output_folder,
    publish,
    update_snapshot,
)
from cratekeep.sources.tables import InputTables
from cratekeep.sources.tallies import create_metrics_df
from cratekeep.sources.workspace import materialize

# Used as the last scan time when the caller does not provide one.
DEFAULT_CUTOFF = datetime(2024, 5, 1, tzinfo=UTC)


class IncompleteScan(ValueError):
    """Raised when publishing a scan would drop catalog data for folders that the scan could not read."""


def catalog_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Rebuild the full catalog, publish it as one snapshot and return its totals.

    Saves ``artists``, ``albums``, ``tracks``, ``errors``, ``exceptions``, ``rejects`` and the row counts as
    ``totals``; the snapshot's notes record each write's duration in seconds. Only exceptions, from the input and the
    previous snapshot, are preserved across a rebuild. If ``scan_failures`` covers any path that has exceptions,
    nothing is published; use ``merge_scan`` for such scans.
    """
    tables = InputTables(spark, data_dir)

    def build(out: Draft) -> None:
        out.clear()
        save_full_catalog(
            out, _with_saved_exceptions(Library.of(tables, conventions), out)
        )

    return rebuild_catalog(spark, out_dir, build)["totals"]


def catalog_bucketed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    buckets: int | None = None,
) -> DataFrame:
    """Build a catalog with the listing, tags and tracks bucketed by path, and return each track with its album.

    The listing and tags are shuffled once so that later jobs can join them without a shuffle. Saves ``library_files``,
    ``raw_tags`` and the tables of ``catalog_build``; later scans into ``out_dir`` keep the layout. ``buckets`` defaults
    to the number of shuffle partitions; aim for a few hundred megabytes of tags per bucket.
    """
    tables = InputTables(spark, data_dir)

    def build(out: Draft) -> None:
        _check_scan_complete(
            tables, union_exceptions(out.base, tables.get("album_exceptions"))
        )
        out.clear()
        bucket_by_path(
            out, buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        out.save_all(library_files=tables["library_files"], raw_tags=tables["raw_tags"])
        save_full_catalog(
            out, load_saved_library(out, conventions, tables.get("album_exceptions"))
        )

    return SavedCatalog(rebuild_catalog(spark, out_dir, build), conventions).tracks


def merge_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Merge a scan that may have failed on some folders into the catalog, and return each album's status.

    The scan consists of ``library_files``, ``raw_tags`` and, if anything failed, ``scan_failures``. Any
    ``album_exceptions`` are added to the saved ones. See ``merge_into_catalog``.
    """
    tables = InputTables(spark, data_dir)
    scan_tables = (
        tables["library_files"],
        tables["raw_tags"],
        tables.get("scan_failures"),
    )
    return merge_into_catalog(
        out_dir, *scan_tables, tables.get("album_exceptions"), conventions
    )


def merge_into_catalog(
    catalog_dir: str | None,
    files: DataFrame,
    tags: DataFrame,
    failures: DataFrame | None = None,
    exceptions: DataFrame | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Publish a catalog built from a scan, carrying forward the saved rows under the paths in ``failures``.

    Saves the merged ``library_files`` and ``raw_tags``, the tables of ``catalog_build``, and ``outages``, which lists
    each failure with the number of entries carried forward. The next scan that can read a folder replaces those rows.
    The merge is idempotent. Returns the result of ``classify_album_status``.
    """
    spark = files.sparkSession
    outage = Outage(
        create_metrics_df(spark, [], schemas.get_schema_ddl("scan_failures"))
        if failures is None
        else failures
    )

    def build(out: Draft) -> None:
        out.clear()
        save_merged_listing(out, files, outage)
        out.save(
            "raw_tags", outage.merge(out.base.get("raw_tags", tags.limit(0)), tags).rows
        )
        save_full_catalog(out, load_saved_library(out, conventions, exceptions))

    merged = rebuild_catalog(spark, catalog_dir, build)
    return classify_album_status(
        merged.base.get("albums", merged["albums"].limit(0)), merged, outage
    )


def save_merged_listing(
    out: Draft, scanned_files: DataFrame, outage: Outage
) -> DataFrame:
    """Save ``library_files`` and ``outages``, and return the paths carried forward from the previous snapshot."""
    base_snapshot = out.base
    if "library_files" not in base_snapshot:
        for table, column in (("albums", "album_path"), ("exceptions", "path")):
            if table in base_snapshot and (
                failure := outage.covering(base_snapshot[table], column).first()
            ):
                raise IncompleteScan(
                    f"{failure.failed_path} is unreadable, and no listing was saved to fall back on"
                )
    listing = outage.merge(
        base_snapshot.get("library_files", scanned_files.limit(0)), scanned_files
    )
    out.save_all(library_files=listing.rows, outages=outage.report(listing.carried))
    return listing.carried


def catalog_artists(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return one row per top-level folder, with its album and track counts, size and loose files."""
    library = Library.open(spark, data_dir, conventions)
    return catalog.build_artist_table(library, catalog.aggregate_album_stats(library))


def catalog_albums(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return one row per album, with the artist, title, year and format parsed from its folder names."""
    return Library.open(spark, data_dir, conventions).albums


def catalog_album_contents(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Summarize each album folder's contents: audio, visible and hidden images, subfolders, other files and size."""
    albums = catalog.build_album_table(Library.open(spark, data_dir, conventions))
    return albums.select("album_path", *catalog.CONTENT_COLUMNS)


def catalog_tracks(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return one row per readable audio file in an album, with its folder names, first tag values and size."""
    return Library.open(spark, data_dir, conventions).tracks.select(*TRACK_COLUMNS)


def catalog_errors(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return the albums that contain unreadable audio files."""
    return catalog.build_error_table(
        catalog.aggregate_album_stats(Library.open(spark, data_dir, conventions))
    )


def catalog_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the paths excluded from the catalog, with reasons, and save them as ``rejects`` in ``out_dir``."""
    with update_snapshot(spark, out_dir) as out:
        return out.save(
            "rejects",
            catalog.rejected_paths(Library.open(spark, data_dir, conventions)),
        )


def catalog_exceptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the exceptions whose album still exists. Saves ``exceptions`` and ``rejected_exceptions``."""
    with update_snapshot(spark, out_dir) as out:
        library = _with_saved_exceptions(
            Library.open(spark, data_dir, conventions), out
        )
        rejected = catalog.rejected_exceptions(library.tables["album_exceptions"])
        out.save_all(exceptions=library.exceptions, rejected_exceptions=rejected)
    return out["exceptions"]


def catalog_partial_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    since: datetime = DEFAULT_CUTOFF,
    names: Sequence[str] = (),
) -> DataFrame:
    """Rescan and upsert the albums in ``names`` or, if no names are given, those changed since ``since``.

    All other albums of the catalog in ``out_dir`` keep their saved rows. Returns the rescanned albums.
    """
    library = Library(InputTables(spark, data_dir), conventions)
    subset = library.restricted_to(
        catalog.find_albums_to_rescan(library, None if names else since, names)
    )
    tracks = materialize(subset.tracks.select(*TRACK_COLUMNS))
    with update_snapshot(spark, out_dir) as out:
        stale_tracks = (
            catalog.filter_tracks_by_albums(out["tracks"], subset.folders)
            if "tracks" in out
            else None
        )
        out.upsert("tracks", tracks, ["path"], remove=stale_tracks)
        _refresh_aggregates(out, library, subset, tracks)
    return subset.folders.join(out["albums"], "album_path").selectExpr(
        "album_path",
        "changed_entries",
        "coalesce(tracks, 0) - coalesce(errors, 0) AS tracks",
        "coalesce(errors, 0) AS errors",
        "size",
    )


def catalog_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Apply the file watcher's events to the catalog in ``out_dir`` and return the track changes.

    ``library_events`` must contain all events since the listing was taken. The catalog is built first if none exists.
    Only tracks that differ from the saved ones are written, so replaying the same events is idempotent.
    """
    before = Library.open(spark, data_dir, conventions)
    valid_events = before.tables["library_events"].where(events.IS_KNOWN_OP)
    latest_events = materialize(
        events.get_latest_events(
            valid_events, "tags", "raw_keys", "duration_s", "error"
        )
    )
    after = before.replacing(
        library_files=events.merge_latest_events(
            before.files, latest_events, events.get_put_entries(latest_events)
        ),
        raw_tags=events.merge_latest_events(
            before.tags, latest_events, latest_events.where("op = 'put'")
        ),
    )
    folder = resolve_output_folder(spark, out_dir)
    base_snapshot = find_latest_snapshot(spark, folder)
    if base_snapshot is None or "tracks" not in base_snapshot:
        with update_snapshot(spark, folder) as base_snapshot:
            save_catalog(base_snapshot, before)
    with publish(spark, folder, base_snapshot) as out:
        added_or_removed = after.restricted_to(
            catalog.find_added_or_removed_albums(out["albums"], after.albums)
        )
        changes = out.save(
            "track_changes",
            catalog.compute_track_changes(
                out["tracks"], after, latest_events, added_or_removed
            ),
        )
        upserts = changes.where("change <> 'delete'").drop("change")
        out.upsert(
            "tracks", upserts, ["path"], remove=changes.where("change = 'delete'")
        )
        affected = after.restricted_to(
            added_or_removed.folders.union(latest_events.select("parent")).distinct()
        )
        _refresh_aggregates(
            out,
            after,
            affected,
            catalog.filter_tracks_by_albums(out["tracks"], affected.folders),
        )
    return changes.select(
        "path", "change", "album_path", "tagartist", "tagalbum", "tagyear", "filesize"
    )


def _with_saved_exceptions(library: Library, out: Draft) -> Library:
    exceptions = union_exceptions(out.base, library.tables["album_exceptions"])
    _check_scan_complete(library.tables, exceptions)
    return (
        library.replacing(album_exceptions=exceptions)
        if "exceptions" in out.base
        else library
    )


def _check_scan_complete(
    tables: Mapping[str, DataFrame], exceptions: DataFrame
) -> None:
    """Raise if exceptions would be pruned only because the scan could not read their albums."""
    failures = tables.get("scan_failures")
    if failures is None or failures.isEmpty():
        return
    if failure := Outage(failures).covering(exceptions, "path").first():
        raise IncompleteScan(
            f"the scan could not read {failure.failed_path}, which has exceptions; use merge_scan"
        )


def _refresh_aggregates(
    out: Draft, library: Library, subset: Excerpt, tracks: DataFrame
) -> None:
    """Replace the saved albums for a library subset, given its tracks, and recompute the artist and error tables."""
    out.upsert(
        "albums",
        catalog.build_album_table(subset, tracks),
        ["album_path"],
        remove=subset.folders,
    )
    out.save_all(
        artists=catalog.build_artist_table(library, out["albums"]),
        errors=catalog.build_error_table(out["albums"]),
    )
