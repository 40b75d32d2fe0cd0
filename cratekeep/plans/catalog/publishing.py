"""Catalog writes, with optimistic concurrency control between scans and any number of curators.

Exceptions are the only table that cannot be rebuilt. Every writer starts from the latest snapshot, and its commit is
rejected if another has been published since. A review then retries its merge on the newer snapshot. A rebuild that
conflicts only with reviews reuses the tables it already wrote and merges in their exceptions.
"""

from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import Conventions
from cratekeep.operators import catalog
from cratekeep.operators.library import (
    EXCEPTION_COLUMNS,
    TRACK_COLUMNS,
    BucketedLibrary,
    Library,
)
from cratekeep.sources import schemas
from cratekeep.sources.buckets import BucketSpec
from cratekeep.sources.snapshots import (
    Draft,
    Snapshot,
    StaleSnapshotError,
    resolve_output_folder,
    update_snapshot,
)
from cratekeep.sources.tallies import create_metrics_df
from cratekeep.sources.workspace import run_concurrently

# Each conflict means another writer committed, so this many concurrent writers can finish without any failing.
MAX_ATTEMPTS = 20

_EXCEPTION_TABLES = {"exceptions", "rejected_exceptions"}
_PATH_KEYED_TABLES = (*schemas.SCANNED_TABLES, "read_files", "tracks")


def save_catalog(out: Draft, library: Library, **extra_tables: DataFrame) -> None:
    """Write tracks, albums, artists and errors. Each aggregate is computed from the saved upstream table."""
    out.save_all(tracks=library.tracks.select(*TRACK_COLUMNS), **extra_tables)
    albums = out.save("albums", catalog.build_album_table(library, out["tracks"]))
    out.save_all(
        artists=catalog.build_artist_table(library, albums),
        errors=catalog.build_error_table(albums),
    )


def save_full_catalog(out: Draft, library: Library) -> None:
    """Write all catalog tables. The ``totals`` metrics are collected while the other tables are written.

    Nothing depends on exceptions or rejects, so they are written concurrently with the aggregates. The shared album
    table and folder counts are computed first so that the concurrent steps do not each recompute them.
    """
    out.measures = catalog.TOTALS
    library = library.storing_folder_counts()
    library = library.with_albums(library.albums)
    run_concurrently(
        out.spark,
        lambda: save_catalog(out, library),
        lambda: out.save("exceptions", library.exceptions),
        lambda: out.save("rejects", catalog.rejected_paths(library)),
    )
    _save_totals(out)


def bucket_by_path(out: Draft, num_buckets: int) -> None:
    """Bucket this folder's per-file tables by path in all subsequent writes."""
    out.buckets |= dict.fromkeys(_PATH_KEYED_TABLES, BucketSpec("path", num_buckets))


def load_saved_library(
    out: Draft, conventions: Conventions, extra_exceptions: DataFrame | None = None
) -> Library:
    """Build a library from a draft's listing and tags, including the previous snapshot's exceptions."""
    tables = {name: out[name] for name in schemas.SCANNED_TABLES}
    library_cls = BucketedLibrary if all(map(out.buckets_of, tables)) else Library
    return library_cls(
        tables | {"album_exceptions": union_exceptions(out.base, extra_exceptions)},
        conventions,
    )


def union_exceptions(
    snapshot: Snapshot, extra_exceptions: DataFrame | None
) -> DataFrame:
    """Union the snapshot's exceptions, if any, with ``extra_exceptions``."""
    if extra_exceptions is None:
        extra_exceptions = create_metrics_df(
            snapshot.spark, [], schemas.get_schema_ddl("album_exceptions")
        )
    return (
        extra_exceptions.unionByName(snapshot["exceptions"])
        if "exceptions" in snapshot
        else extra_exceptions
    )


def rebuild_catalog(
    spark: SparkSession, folder: str | None, build: Callable[[Draft], None]
) -> Draft:
    """Run ``build`` on the catalog in a folder and publish the result, preserving exceptions added concurrently.

    Raises StaleSnapshotError if any other table has changed in the meantime, for example because of a second scan.
    """
    folder = resolve_output_folder(spark, folder)
    built_draft: Draft | None = None

    def build_or_rebase(out: Draft) -> None:
        nonlocal built_draft
        if built_draft is None:
            build(out)
            built_draft = out
            return
        if (
            conflicting_tables := out.base.changed_since(built_draft.base)
            - _EXCEPTION_TABLES
        ):
            raise StaleSnapshotError(
                f"another job has replaced {sorted(conflicting_tables)} in {folder}; run this one again"
            )
        out.adopt(built_draft)
        library = Library(
            {"album_exceptions": union_exceptions(out.base, built_draft["exceptions"])}
        )
        out.save("exceptions", library.with_albums(out["albums"]).exceptions)
        _save_totals(out)

    return _publish_with_retry(spark, folder, build_or_rebase)


def add_exceptions(
    spark: SparkSession,
    folder: str | None,
    new_exceptions: DataFrame,
    **extra_tables: DataFrame,
) -> Snapshot:
    """Upsert materialized rows into a folder's ``exceptions`` table, retrying on concurrent writes."""
    folder = resolve_output_folder(spark, folder)
    return _publish_with_retry(
        spark,
        folder,
        lambda out: out.save_all(
            exceptions=upsert_exception_rows(out, new_exceptions), **extra_tables
        ),
    )


def upsert_exception_rows(
    tables: Mapping[str, DataFrame], new_exceptions: DataFrame
) -> DataFrame:
    """Return the saved exceptions, if any, with ``new_exceptions`` upserted by path and type."""
    new_exceptions = new_exceptions.select(*EXCEPTION_COLUMNS)
    if "exceptions" not in tables:
        return new_exceptions
    return new_exceptions.unionByName(
        tables["exceptions"].join(new_exceptions, ["path", "type"], "left_anti")
    )


def _publish_with_retry(
    spark: SparkSession, folder: str, apply_change: Callable[[Draft], None]
) -> Draft:
    """Apply a change to the latest snapshot and publish it, retrying on conflict for up to ``MAX_ATTEMPTS`` attempts."""
    for _ in range(MAX_ATTEMPTS - 1):
        with suppress(StaleSnapshotError), update_snapshot(spark, folder) as out:
            apply_change(out)
            return out
    with update_snapshot(spark, folder) as out:
        apply_change(out)
        return out


def _save_totals(out: Draft) -> None:
    metrics = {
        name: value
        for table in catalog.TOTALS
        for name, value in out.notes["figures"][table].items()
    }
    out.save("totals", create_metrics_df(out.spark, [metrics], catalog.TOTALS_SCHEMA))
