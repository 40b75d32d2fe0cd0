"""Propose names for folders that the catalog rejects for not matching "Title (Year) [Format]"."""

from pyspark.sql import DataFrame

from cratekeep.functions import paths
from cratekeep.functions.sql import columns
from cratekeep.functions.text import ascii_upper, extract_year_string
from cratekeep.operators.changes import with_collision_flag
from cratekeep.operators.library import Library

# SQL expressions for each track's candidate value for each part of the folder name.
_NAME_PART_EXPRS = {
    "title": "nullif(trim(tagalbum), '')",
    "year": extract_year_string("tagyear"),
    "format": "substring(ext, 2)",
}


def infer_names_from_tags(library: Library) -> DataFrame:
    """Propose a new path for each misnamed folder from the most common title, year and format of its tracks.

    Tracks in disc subfolders are included. The title falls back to the current folder name if no track has one.
    The status is ``no_tracks`` or ``no_year`` if no name can be inferred, ``collision`` if the new path conflicts
    with another, and ``renamed`` otherwise.
    """
    misnamed = library.artist_subfolders.where(
        f"NOT {paths.is_album_folder('name')}"
    ).select("path")
    discs = library.by_parent(
        library.files.where("depth = 3 AND is_dir"), misnamed.toDF("parent")
    ).select("path")
    tracks = library.restricted_to(
        misnamed.union(discs).toDF("album_path")
    ).readable_audio()
    stack_args = ", ".join(
        f"'{part}', {expr}" for part, expr in _NAME_PART_EXPRS.items()
    )
    mode_exprs = (
        f"min_by(vote, struct(-count, vote)) FILTER (WHERE part = '{part}') AS {part}"
        for part in _NAME_PART_EXPRS
    )
    title = paths.sanitize_file_name(f"coalesce(title, {paths.path_basename('path')})")
    new_name = f"concat({title}, ' (', year, ') [', {ascii_upper('format')}, ']')"
    folder = paths.ancestor_at_depth("path", "2")
    new_path = f"concat({paths.path_dirname('path')}, '/', {new_name})"
    proposed_renames = (
        tracks.selectExpr(
            f"{folder} AS path",
            f"stack({len(_NAME_PART_EXPRS)}, {stack_args}) AS (part, vote)",
        )
        .where("vote IS NOT NULL")
        .groupBy("path", "part", "vote")
        .count()
        .groupBy("path")
        .agg(
            *columns("sum(count) FILTER (WHERE part = 'format') AS tracks", *mode_exprs)
        )
        .join(misnamed, "path", "right")
        .selectExpr("path", "coalesce(tracks, 0) AS tracks", f"{new_path} AS new_path")
    )
    return with_collision_flag(
        proposed_renames, library.files.where("depth = 2")
    ).selectExpr(
        *proposed_renames.columns,
        """CASE WHEN tracks = 0 THEN 'no_tracks' WHEN new_path IS NULL THEN 'no_year'
                WHEN collides THEN 'collision' ELSE 'renamed' END AS status""",
    )
