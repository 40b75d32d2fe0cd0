"""Worklists with the details a curator needs to review each finding."""

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns
from cratekeep.operators import audits
from cratekeep.operators.bloom import bloom_prefilter
from cratekeep.operators.library import Catalog, with_album_columns
from cratekeep.operators.ordered import row_position, with_window_columns
from cratekeep.sources.workspace import materialize


def build_untagged_artist_worklist(catalog: Catalog) -> DataFrame:
    """List all artist tags, including valid ones, of albums with an ``artist_untagged`` finding."""
    variants = _count_artist_variants(catalog)
    is_violation = audits.track_violation_conditions(catalog.conventions)[
        "artist_untagged"
    ]
    findings = variants.where(is_violation).select("album_path").distinct()
    return (
        _filter_unexempted_variants(catalog, variants, findings)
        .groupBy("album_path", "artist", "album", "tagartist")
        .agg(*columns("sum(tracks) AS tracks"))
        .selectExpr("*", "tagartist <=> artist AS matches_folder")
    )


def build_artist_tag_worklist(catalog: Catalog) -> DataFrame:
    """List all (artist, album artist) tag pairs, including valid ones, of albums with an ``artist_either`` finding."""
    variants = _count_artist_variants(catalog)
    conditions = audits.track_violation_conditions(catalog.conventions)
    # The distinct counts shuffle each variant three times, so first prune albums that definitely have no violation.
    variants = bloom_prefilter(
        variants, variants.where(conditions["artist_either"]), "album_path"
    )

    def count_distinct_with_null(tag_column: str) -> str:
        return f"count(DISTINCT {tag_column}) + max(int({tag_column} IS NULL))"

    album_stats = variants.groupBy("album_path").agg(
        *columns(
            f"count_if({conditions['artist_either']}) > 0 AS differs",
            f"count_if({conditions['artist_both']}) > 0 AS both_differ",
            f"{count_distinct_with_null('tagartist')} AS artist_values",
            f"{count_distinct_with_null('tagalbumartist')} AS album_artist_values",
        )
    )
    return _filter_unexempted_variants(
        catalog, variants, album_stats.where("differs").drop("differs")
    )


def build_mixed_disc_worklist(catalog: Catalog) -> DataFrame:
    """List the numbered tracks of albums with a ``mixed_discs`` finding; a null or 0 disc number is ``suspect``."""
    findings = materialize(
        audits.get_album_findings(catalog, ["mixed_discs"]).select("album_path")
    )
    return number_album_tracks(
        catalog, findings, "discnum", "tracknum", "tagname"
    ).selectExpr("*", "discnum IS NULL OR discnum = '0' AS suspect")


def number_album_tracks(
    catalog: Catalog, albums: DataFrame, *extra_columns: str
) -> DataFrame:
    """Number each album's tracks in path order; return ``path``, ``album_path``, ``position`` and ``extra_columns``."""
    tracks = catalog.by_album(catalog.tracks, albums).select(
        "path", "album_path", *extra_columns
    )
    numbered = with_window_columns(
        tracks, "album_path", ["path"], catalog.hot_folders, position=row_position()
    )
    return numbered.select("path", "album_path", "position", *extra_columns)


def _count_artist_variants(catalog: Catalog) -> DataFrame:
    """Count tracks per album and tag pair. Folder names are added after aggregating to keep track rows narrow."""
    grouped = catalog.tracks.groupBy("album_path", "tagartist", "tagalbumartist")
    variants = with_album_columns(
        materialize(grouped.agg(*columns("count(*) AS tracks")))
    )
    return variants.select(
        "album_path", "artist", "album", "tagartist", "tagalbumartist", "tracks"
    )


def _filter_unexempted_variants(
    catalog: Catalog, variants: DataFrame, albums: DataFrame
) -> DataFrame:
    exempt_albums = audits.get_exception_flags(catalog.exceptions_by_path).where(
        "artist_excused"
    )
    findings = albums.join(exempt_albums, "album_path", "left_anti")
    return catalog.hot_folders.join(
        variants, findings, "album_path", by="tagartist, tagalbumartist"
    )
