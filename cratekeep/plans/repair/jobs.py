"""Jobs that run automatic cleanups, dry-run all automatic repairs, or repair the whole library."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.operators import changes, covers, folder_names, tag_cleanup, years
from cratekeep.operators.library import Library
from cratekeep.operators.lookups import Lookups
from cratekeep.plans.repair.full_repair import FullRepair
from cratekeep.sources.snapshots import publish
from cratekeep.sources.workspace import materialize
from cratekeep.sources.year_sheet import parse_sheet


def fix_placeholder_artists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    delete: bool = False,
) -> DataFrame:
    """Replace album artists such as "Various Artists" with the folder's artist, or ``delete`` the tag.

    Saves ``outcomes`` and ``tag_changes``.
    """
    library = Library.open(spark, data_dir, conventions)
    with publish(spark, out_dir) as out:
        outcomes = out.save(
            "outcomes", tag_cleanup.placeholder_artists(library, delete)
        )
        out.save("tag_changes", tag_cleanup.build_album_artist_changes(outcomes))
    return outcomes


def drop_tag_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    names: Sequence[str] = ("covr",),
    prefixes: Sequence[str] = ("PRIV:",),
) -> DataFrame:
    """Drop raw tag keys from all tracks by name or prefix. Writes ``outcomes`` and ``tag_changes``."""
    library = Library.open(spark, data_dir, conventions)
    with publish(spark, out_dir) as out:
        outcomes = out.save(
            "outcomes", tag_cleanup.find_unwanted_keys(library, names, prefixes)
        )
        out.save("tag_changes", changes.build_raw_key_drops(outcomes, "raw_key"))
    return outcomes


def fix_folder_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Rename album folders with invalid names based on their track tags, so the next catalog build includes them.

    Writes ``outcomes`` and ``file_changes``.
    """
    library = Library.open(spark, data_dir, conventions)
    with publish(spark, out_dir) as out:
        outcomes = out.save("outcomes", folder_names.infer_names_from_tags(library))
        out.save("file_changes", changes.build_rename_changes(outcomes))
    return outcomes


def pending_lookups(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return a fetch queue of the API responses, pages and images that the year and cover repairs still need.

    The ``reason`` is ``never_fetched``, ``failed`` or ``empty``. An ``empty`` item was fetched but lacks the required
    data, so a fetcher is done when only those remain.
    """
    library = Library.open(spark, data_dir, conventions)
    lookups = Lookups(library.tables)
    missing_covers = covers.plan_cover_downloads(
        library, covers.get_artwork(library), lookups.covers()
    ).where("status = 'missing'")
    year_conflicts = (
        years.find_conflicting_dates(library)
        .select("album_path", "artist", "album")
        .distinct()
    )
    return lookups.missing_fetches(library, year_conflicts, missing_covers)


def repair_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Dry-run each automatic repair and count the items it would fix, skip or fail on. Writes all ``outcomes``."""
    library = Library.open(spark, data_dir, conventions)
    library = library.with_tracks(
        library.tracks_with(covers.PICTURE_BYTES)
    ).storing_tracks(
        "artist",
        "ext",
        "year",
        "tagyear",
        "tagalbumartist",
        "tagpicture",
        "picture_bytes",
    )
    tables = library.tables
    artwork = covers.get_artwork(library)
    tracks_with_picture = library.tracks.where("tagpicture = 1")
    sheet_decisions = materialize(
        years.get_latest_sheet_decisions(library, parse_sheet(tables["year_review"]))
    )
    repairs = {
        "fix_year_format": years.plan_long_date_fixes(library),
        "fix_year_mismatch": years.plan_sheet_changes(library, sheet_decisions),
        "fix_year_missing": years.plan_missing_date_fixes(library),
        "fix_embedded_extract": covers.plan_cover_extraction(
            tracks_with_picture, library.tags, artwork
        ),
        "fix_embedded_strip": covers.plan_picture_stripping(
            library, tracks_with_picture, artwork
        ),
        "fix_missing_covers": covers.plan_cover_downloads(
            library, artwork, Lookups(tables).covers()
        ),
        "fix_hidden_images": covers.plan_hidden_image_cleanup(library, artwork),
        "fix_cover_names": covers.plan_single_image_renames(library, artwork),
        "fix_placeholder_artists": tag_cleanup.placeholder_artists(library),
    }
    outcomes = changes.CountedOutcomes(repairs)
    with publish(spark, out_dir) as out:
        out.save("outcomes", outcomes.rows)
    return outcomes.shares()


def repair_library(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    drop_names: Sequence[str] = (),
    drop_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Repair years, artwork, placeholders, artist and album tags, and discs in order; count the changes per stage.

    After each of the five stages, ``out_dir`` contains the repaired ``library_files`` and ``raw_tags``, the applied
    changes and the rebuilt catalog. A restart resumes after the last completed stage. If ``drop_names`` or
    ``drop_prefixes`` is given, a sixth stage drops those raw keys, as in ``drop_tag_keys``.
    """
    return FullRepair(
        spark, data_dir, out_dir, conventions, drop_names, drop_prefixes
    ).run()
