"""Repair release years: long dates, dates that conflict with the folder year, and missing dates."""

from pyspark.sql import DataFrame

from cratekeep.functions.paths import replace_folder_year
from cratekeep.functions.sql import columns, is_in
from cratekeep.functions.text import format_year, extract_year_string
from cratekeep.operators import changes
from cratekeep.operators.audits import track_violation_conditions
from cratekeep.operators.library import Catalog, Library
from cratekeep.operators.ordered import concat_in_order
from cratekeep.sources.year_sheet import FAILED_LOOKUP

# The track columns required by each year repair pass.
YEAR_REPAIR_COLUMNS = ("folder_path", "artist", "album", "ext", "year", "tagyear")
_ALBUM_YEAR_COLUMNS = ("album_path", "folder_path", "artist", "album", "year")

IS_CHANGED = "tagyear IS DISTINCT FROM new_tagyear OR year <> new_year"
IS_RESOLVED = "release_year > 0 AND result IN ('Folder', 'Tag')"


def plan_long_date_fixes(catalog: Catalog) -> DataFrame:
    """Plan fixes for date tags longer than a four-digit year.

    A date that starts with the folder year is ``fixed``, or ``skipped`` if the file format does not support
    date edits. Any other date is a ``conflict``.
    """
    return _classify_long_dates(catalog).selectExpr(
        "path",
        "album_path",
        "year",
        "tagyear",
        "status",
        "if(status = 'fixed', year, NULL) AS new_value",
    )


def summarize_long_date_statuses(planned_fixes: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of each ``plan_long_date_fixes`` status.

    Percentages are null for empty input.
    """
    agg_exprs = []
    for status in ("fixed", "skipped", "conflict"):
        count_expr = f"count_if(status = '{status}')"
        agg_exprs += [
            f"{count_expr} AS {status}",
            f"try_divide(100 * {count_expr}, count(*)) AS {status}_percent",
        ]
    return planned_fixes.selectExpr("count(*) AS tracks", *agg_exprs)


def plan_missing_date_fixes(catalog: Catalog) -> DataFrame:
    """Plan to backfill missing dates from folders that name a single year, skipping unsupported file formats."""
    is_date_editable = _supports_date_edit(catalog)
    return catalog.tracks.where(
        track_violation_conditions(catalog.conventions)["year_missing"]
    ).selectExpr(
        "path",
        "album_path",
        f"if({is_date_editable}, 'fixed', 'skipped') AS status",
        f"if({is_date_editable}, year, NULL) AS new_value",
    )


def find_mismatched_dates(catalog: Catalog) -> DataFrame:
    """Find tracks whose date is not four characters long or does not exactly match the folder year."""
    return catalog.tracks.where("length(tagyear) <> 4 OR tagyear <> year").selectExpr(
        "path",
        "album_path",
        "year",
        "tagyear",
        "length(tagyear) > 4 AS too_long",
        "length(tagyear) <> 4 AS wrong_length",
        "tagyear <> year AS differs",
    )


def find_conflicting_dates(catalog: Catalog) -> DataFrame:
    """Count ``tracks`` per album and ``tagyear`` for the dates that ``plan_long_date_fixes`` marks as conflicts."""
    conflicts = _classify_long_dates(catalog).where("status = 'conflict'")
    return conflicts.groupBy(*_ALBUM_YEAR_COLUMNS, "tagyear").agg(
        *columns("count(*) AS tracks")
    )


def build_conflict_report(catalog: Catalog, release_years: DataFrame) -> DataFrame:
    """Report whether the looked-up year confirms the ``Folder`` or a ``Tag`` for each album with conflicting dates."""
    release_year_expr = format_year("release_year")
    concat_exprs = {"tagged": "tagyear", "digits": extract_year_string("tagyear")}
    dates, (album_key, *album_columns) = (
        find_conflicting_dates(catalog),
        _ALBUM_YEAR_COLUMNS,
    )
    albums = concat_in_order(
        dates,
        album_key,
        "tagyear",
        ", ",
        ["tracks"],
        catalog.hot_folders,
        album_columns,
        **concat_exprs,
    )
    return catalog.by_title(albums, release_years, "left").selectExpr(
        *_ALBUM_YEAR_COLUMNS,
        "tracks",
        "tagged",
        "release_year",
        f"""CASE WHEN release_year IS NULL THEN '{FAILED_LOOKUP}'
                 WHEN {release_year_expr} = year THEN 'Folder'
                 WHEN contains(digits, {release_year_expr}) THEN 'Tag'
                 ELSE '<>' END AS result""",
    )


def get_latest_sheet_decisions(catalog: Catalog, sheet: DataFrame) -> DataFrame:
    """Return the last valid line of the parsed year sheet for each album that still exists."""
    latest_line_expr = "max_by(struct(line_no, release_year, result), line_no) AS line"
    latest_lines = (
        sheet.where("valid").groupBy("album_path").agg(*columns(latest_line_expr))
    )
    return latest_lines.join(catalog.albums, "album_path").select(
        "album_path", "folder_path", "year", "line.*"
    )


def plan_sheet_changes(library: Library, sheet_decisions: DataFrame) -> DataFrame:
    """Plan a ``retag`` per track where the sheet confirms the folder, and a ``rename`` per folder where it confirms tags."""
    resolved = sheet_decisions.where(IS_RESOLVED).selectExpr(
        "*", "CAST(release_year AS STRING) AS new_year"
    )
    albums_to_retag = resolved.where("result = 'Folder'").select(
        "album_path", "new_year", "line_no"
    )
    retags = (
        library.by_album(
            library.tracks.where(_supports_date_edit(library)), albums_to_retag
        )
        .where("tagyear IS DISTINCT FROM new_year")
        .selectExpr(
            "path",
            "'retag' AS op",
            "tagyear AS old_value",
            "new_year AS new_value",
            "line_no",
            "'fixed' AS status",
        )
    )
    folders_to_rename = (
        resolved.where("result = 'Tag'")
        .groupBy("folder_path", "year")
        .agg(
            *columns("max(line_no) AS line_no", "max_by(new_year, line_no) AS new_year")
        )
    )
    renames = _plan_folder_year_renames(
        folders_to_rename, library.files.where("depth = 2")
    ).selectExpr(
        "path",
        "'rename' AS op",
        "year AS old_value",
        "new_path AS new_value",
        "line_no",
        "if(collides, 'collision', 'fixed') AS status",
    )
    return retags.unionByName(renames)


def plan_confirmed_renames(
    conflicts: DataFrame, existing_paths: DataFrame
) -> DataFrame:
    """Plan a rename for each folder with confirmed tags, using the release year of its first confirmed album by path."""
    folders_to_rename = (
        conflicts.where("result = 'Tag'")
        .groupBy("folder_path", "year")
        .agg(*columns(f"{format_year('min_by(release_year, album_path)')} AS new_year"))
    )
    return _plan_folder_year_renames(folders_to_rename, existing_paths).selectExpr(
        "folder_path",
        "new_year",
        "path",
        "new_path",
        "if(collides, 'collision', 'renamed') AS status",
    )


def repair_track_dates(
    catalog: Catalog, conflicts: DataFrame, renames: DataFrame
) -> DataFrame:
    """Repair dates in three steps: truncate matching dates, resolve conflicts, backfill from the checked folder year.

    Adds the date after each step (``shortened``, ``settled``, ``new_tagyear``), ``new_year``, and
    ``changed_in``, the last step that modified the date. Returns the changed tracks and those marked ``revisit``.
    Another pass can only produce more changes where a folder's year was found to be wrong, either because the
    year has changed or because a blocked rename has become possible.
    """
    folder_updates = renames.selectExpr(
        "folder_path",
        "if(status = 'renamed', new_year, NULL) AS renamed_year",
        "true AS revisit",
    )
    albums = catalog.albums.select("album_path", "folder_path")
    albums_to_revisit = catalog.hot_folders.join(
        albums, folder_updates, "folder_path", by="album_path"
    ).drop("folder_path")
    confirmed_years = conflicts.where("result = 'Folder'").selectExpr(
        "album_path", "year AS confirmed_year"
    )
    is_date_editable = _supports_date_edit(catalog)
    return (
        catalog.by_album(
            catalog.tracks,
            albums_to_revisit.join(confirmed_years, "album_path", "full"),
            "left",
        )
        .selectExpr(
            "path",
            "album_path",
            *YEAR_REPAIR_COLUMNS,
            "revisit IS TRUE AS revisit",
            "coalesce(renamed_year, year) AS new_year",
            f"if({_long_date_status(catalog)} = 'fixed', year, tagyear) AS shortened",
            f"if({is_date_editable}, coalesce(confirmed_year, shortened), shortened) AS settled",
            f"if({is_date_editable} AND length(new_year) < 5, coalesce(settled, new_year), settled) AS new_tagyear",
            """CASE WHEN new_tagyear IS DISTINCT FROM settled THEN 3
                    WHEN settled IS DISTINCT FROM shortened THEN 2
                    WHEN shortened <> tagyear THEN 1 END AS changed_in""",
        )
        .where(f"revisit OR {IS_CHANGED}")
    )


def get_next_pass_tracks(repaired_tracks: DataFrame) -> DataFrame:
    """Return the input for the next pass. Paths keep their original values; ``year`` is the folder's current year."""
    column_overrides = {"year": "new_year AS year", "tagyear": "new_tagyear AS tagyear"}
    return repaired_tracks.where("revisit").selectExpr(
        "path",
        "album_path",
        *(column_overrides.get(name, name) for name in YEAR_REPAIR_COLUMNS),
    )


def build_date_changes(repaired_tracks: DataFrame) -> DataFrame:
    """Build the tag changes for one pass, using file paths as of the start of that pass. ``seq`` is the repair step."""
    current_path_expr = f"concat({replace_folder_year('folder_path', 'year')}, substring(path, length(folder_path) + 1))"
    unpivot_expr = "stack(3, 1L, tagyear, shortened, 2L, shortened, settled, 3L, settled, new_tagyear)"
    date_changes = (
        repaired_tracks.selectExpr("*", f"{unpivot_expr} AS (step, before, after)")
        .where("before IS DISTINCT FROM after")
        .selectExpr(f"{current_path_expr} AS path", "step", "before", "after")
    )
    return changes.tag_changes(date_changes, "'date'", "before", "after", seq="step")


def find_unresolved_conflicts(
    catalog: Catalog, conflicts: DataFrame, renames: DataFrame
) -> DataFrame:
    """Find conflicts that need manual review.

    Either the lookup confirmed neither the folder nor a tag, or the folder was not renamed to the confirmed year.
    """
    successful_renames = renames.where("status = 'renamed'").select(
        "folder_path", "new_year"
    )
    joined = catalog.hot_folders.join(
        conflicts, successful_renames, "folder_path", "left", by="album_path"
    )
    is_resolved = f"result = 'Folder' OR result = 'Tag' AND new_year <=> {format_year('release_year')}"
    return joined.where(f"NOT ({is_resolved})").select(conflicts.columns)


def get_paths_after_renames(existing_paths: DataFrame, renames: DataFrame) -> DataFrame:
    """Return the paths that exist after applying the renames of a pass."""
    successful_renames = renames.where("status = 'renamed'")
    return (
        existing_paths.select("path")
        .join(successful_renames, "path", "left_anti")
        .union(successful_renames.select("new_path"))
    )


def compute_net_changes(pass_results: DataFrame) -> DataFrame:
    """Compute the net change per track across ``repair_track_dates`` results numbered by ``pass``, dropping no-ops."""
    return (
        pass_results.where(IS_CHANGED)
        .groupBy("path")
        .agg(
            *columns(
                "min_by(tagyear, pass) AS old_tagyear",
                "max_by(new_tagyear, pass) AS new_tagyear",
                "min_by(year, pass) AS old_year",
                "max_by(new_year, pass) AS new_year",
                "max(pass) AS last_pass",
            )
        )
        .where("old_tagyear IS DISTINCT FROM new_tagyear OR old_year <> new_year")
    )


def _supports_date_edit(catalog: Catalog) -> str:
    return is_in("ext", catalog.conventions.redatable_suffixes)


def _long_date_status(catalog: Catalog) -> str:
    return f"""CASE WHEN left(tagyear, 4) IS DISTINCT FROM year THEN 'conflict'
                    WHEN {_supports_date_edit(catalog)} THEN 'fixed'
                    ELSE 'skipped' END"""


def _classify_long_dates(catalog: Catalog) -> DataFrame:
    is_too_long = track_violation_conditions(catalog.conventions)["year_format"]
    return catalog.tracks.where(is_too_long).selectExpr(
        "*", f"{_long_date_status(catalog)} AS status"
    )


def _plan_folder_year_renames(
    folders: DataFrame, existing_paths: DataFrame
) -> DataFrame:
    """Plan a rename for each folder whose ``year`` differs from ``new_year``, and flag path collisions."""
    proposed_renames = folders.where("year <> new_year").selectExpr(
        "*",
        f"{replace_folder_year('folder_path', 'year')} AS path",
        f"{replace_folder_year('folder_path', 'new_year')} AS new_path",
    )
    return changes.with_collision_flag(proposed_renames, existing_paths)
