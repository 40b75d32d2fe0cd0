"""Consistency checks that explain or extend the audit rules and have no automatic repair."""

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns, literal, true_condition_names, case_when
from cratekeep.functions.tags import (
    FOLDER_COLUMNS,
    TAG_COLUMNS,
    mismatch_cause,
    parse_tag_number,
)
from cratekeep.functions.text import ascii_lower
from cratekeep.operators.library import Catalog, Library
from cratekeep.operators.skew import HotKeys
from cratekeep.sources.workspace import materialize

# Expected file extension for each format label in a folder name.
FORMAT_LABEL_SUFFIXES = {
    "mp3": ".mp3",
    "m4a": ".m4a",
    "aac": ".m4a",
    "ogg": ".ogg",
    "vorbis": ".ogg",
}


def mismatch_causes(catalog: Catalog) -> DataFrame:
    """Return each album's name tag values that differ from the folder name, with the likely ``cause``."""
    tag_columns = {key: TAG_COLUMNS[key] for key in FOLDER_COLUMNS}
    mismatched_keys = true_condition_names(
        {key: f"{tag_columns[key]} <> {name}" for key, name in FOLDER_COLUMNS.items()}
    )
    value_exprs = (
        f"{case_when('tag_key', tag_columns)} AS tag_value",
        f"{case_when('tag_key', FOLDER_COLUMNS)} AS folder_value",
    )
    return (
        catalog.tracks.selectExpr("*", f"explode({mismatched_keys}) AS tag_key")
        .groupBy("album_path", "tag_key", *columns(*value_exprs))
        .agg(*columns("count(*) AS tracks"))
        .selectExpr("*", f"{mismatch_cause('tag_value', 'folder_value')} AS cause")
    )


def find_format_label_mismatches(library: Library) -> DataFrame:
    """Find albums whose audio files have mixed formats or do not match the folder's format label."""
    count_columns = {
        suffix: f"{suffix[1:]}_files" for suffix in FORMAT_LABEL_SUFFIXES.values()
    }
    label = ascii_lower("substring_index(format, ' ', 1)")
    expected_ext = case_when(
        label, {name: literal(suffix) for name, suffix in FORMAT_LABEL_SUFFIXES.items()}
    )
    format_count = " + ".join(f"int({column} > 0)" for column in count_columns.values())
    return (
        library.audio.groupBy("album_path")
        .agg(
            *columns(
                *(
                    f"count_if(ext = '{suffix}') AS {column}"
                    for suffix, column in count_columns.items()
                )
            )
        )
        .join(library.albums, "album_path")
        .selectExpr(
            "album_path",
            "format",
            f"{expected_ext} AS expected_ext",
            *count_columns.values(),
            f"""CASE WHEN {format_count} > 1 THEN 'mixed'
                     WHEN expected_ext IS NULL THEN 'unknown_label'
                     WHEN {case_when("expected_ext", count_columns)} = 0 THEN 'wrong_label' END AS problem""",
        )
        .where("problem IS NOT NULL")
    )


def find_track_number_errors(catalog: Catalog) -> DataFrame:
    """Find discs with missing or duplicate track numbers, or with gaps below the highest number."""
    return (
        catalog.tracks.selectExpr(
            "album_path",
            f"greatest({parse_tag_number('discnum')}, 1) AS disc",
            f"nullif({parse_tag_number('tracknum')}, 0) AS number",
        )
        .groupBy("album_path", "disc")
        .agg(
            *columns(
                "count(*) AS tracks",
                "count(*) - count(number) AS unnumbered",
                "coalesce(max(number), 0) AS highest",
                "count(number) - count(DISTINCT number) AS repeated",
                "coalesce(max(number), 0) - count(DISTINCT number) AS gaps",
            )
        )
        .where("unnumbered > 0 OR repeated > 0 OR gaps > 0")
    )


def simulate_player_grouping(catalog: Catalog) -> DataFrame:
    """Simulate how a music player would group each non-empty album's tracks by album artist and album tag.

    The album artist falls back to the track artist. A track is ``unfiled`` if either grouping key is null or empty.
    The remaining tracks form ``player_albums``, which may include ``foreign_tracks`` from other album folders; discs
    in the same folder do not count as foreign. The status is the first match of ``lost`` (all tracks are unfiled),
    ``split`` (the tracks are not all in one group), ``merged`` (the group has foreign tracks) and ``intact``.
    """
    album_artist = "coalesce(nullif(tagalbumartist, ''), nullif(tagartist, ''))"
    title = "nullif(tagalbum, '')"
    has_group_keys = f"{album_artist} IS NOT NULL AND {title} IS NOT NULL AS filed"
    group_keys = ["who", "title"]
    track_counts = materialize(
        catalog.tracks.groupBy(
            "album_path",
            "folder_path",
            *columns(f"{album_artist} AS who", f"{title} AS title", has_group_keys),
        ).agg(*columns("count(*) AS tracks"))
    )
    # Count foreign tracks as the group total minus the folder total to avoid a pairwise self-join of albums.
    folder_totals = track_counts.groupBy(*group_keys, "folder_path").agg(
        *columns("sum(tracks) AS in_folder")
    )
    group_totals = track_counts.groupBy(*group_keys).agg(
        *columns("sum(tracks) AS everywhere")
    )
    with_totals = track_counts
    for totals, join_keys in (
        (folder_totals, [*group_keys, "folder_path"]),
        (group_totals, group_keys),
    ):
        with_totals = HotKeys.of(track_counts, *join_keys).join(
            with_totals, totals, join_keys, "left", by="album_path"
        )
    status = """CASE WHEN unfiled = tracks THEN 'lost'
                     WHEN unfiled > 0 OR player_albums > 1 THEN 'split'
                     WHEN foreign_tracks > 0 THEN 'merged'
                     ELSE 'intact' END"""
    albums = with_totals.groupBy("album_path").agg(
        *columns(
            "sum(tracks) AS tracks",
            "sum(if(filed, 0, tracks)) AS unfiled",
            "count_if(filed) AS player_albums",
            "sum(if(filed, everywhere - in_folder, 0)) AS foreign_tracks",
        )
    )
    return albums.selectExpr("*", f"{status} AS status")
