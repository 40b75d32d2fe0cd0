"""Jobs that find and repair incorrect, overlong and missing release years."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.operators import changes, years
from cratekeep.operators.library import Catalog, Library
from cratekeep.operators.lookups import Lookups
from cratekeep.sources.snapshots import Draft, Stages, publish
from cratekeep.sources.tables import InputTables
from cratekeep.sources.workspace import materialize, run_concurrently
from cratekeep.sources.year_sheet import SHEET_COLUMNS, parse_sheet


def fix_year_format(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Truncate long date tags to the folder's year where the years match, and mark the rest as conflicts.

    Writes ``outcomes``, ``tag_changes`` and a single-row ``summary``.
    """
    with publish(spark, out_dir) as out:
        outcomes = out.save(
            "outcomes",
            years.plan_long_date_fixes(Library.open(spark, data_dir, conventions)),
        )
        out.save_all(
            tag_changes=changes.tag_changes(
                outcomes.where("status = 'fixed'"), "'date'", "tagyear", "new_value"
            ),
            summary=years.summarize_long_date_statuses(outcomes),
        )
    return outcomes


def year_conflict_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Report albums whose date tags conflict with the folder's year, and which of the two the lookup confirms.

    Writes ``conflicts``, and a CSV ``sheet`` for curators to correct and pass to ``import_year_sheet``.
    """
    library = Library.open(spark, data_dir, conventions)
    lookup_years, _ = run_concurrently(
        spark,
        lambda: release_years(library),
        lambda: (library.tracks, library.hot_titles),
    )
    with publish(spark, out_dir) as out:
        report = out.save(
            "conflicts",
            years.build_conflict_report(library, lookup_years).drop("folder_path"),
        )
        out.save("sheet", report.select(*SHEET_COLUMNS), "csv")
    return report


def fix_year_mismatch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Apply the year sheet: retag tracks if the folder is correct, or rename the folder if the tags are correct.

    Writes ``outcomes``, ``tag_changes`` and ``file_changes``, plus collisions as ``rejects`` and albums that the
    sheet leaves unresolved as ``unsettled``.
    """
    library = Library.open(spark, data_dir, conventions)
    sheet_decisions = materialize(
        years.get_latest_sheet_decisions(
            library, parse_sheet(library.tables["year_review"])
        )
    )
    library_to_retag = library.restricted_to(sheet_decisions.where("result = 'Folder'"))
    with publish(spark, out_dir) as out:
        outcomes = out.save(
            "outcomes", years.plan_sheet_changes(library_to_retag, sheet_decisions)
        )
        renames = outcomes.where("op = 'rename' AND status = 'fixed'")
        out.save_all(
            tag_changes=changes.tag_changes(
                outcomes.where("op = 'retag'"), "'date'", "old_value", "new_value"
            ),
            file_changes=changes.file_changes(renames, "op", new_path="new_value"),
            rejects=outcomes.where("status = 'collision'").withColumnRenamed(
                "status", "reason"
            ),
            unsettled=sheet_decisions.where(f"NOT ({years.IS_RESOLVED})"),
        )
    return outcomes


def fix_year_missing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Fill missing date tags with the folder's year. Writes ``outcomes`` and ``tag_changes``."""
    with publish(spark, out_dir) as out:
        outcomes = out.save(
            "outcomes",
            years.plan_missing_date_fixes(Library.open(spark, data_dir, conventions)),
        )
        fixed = outcomes.where("status = 'fixed'")
        out.save(
            "tag_changes",
            changes.tag_changes(fixed, "'date'", "string(NULL)", "new_value"),
        )
    return outcomes


def load_year_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the manually edited year sheet and fill its blank fields. Writes malformed lines to ``quarantine``."""
    sheet = parse_sheet(InputTables(spark, data_dir)["year_review"])
    with publish(spark, out_dir) as out:
        out.save("quarantine", sheet.where("NOT valid").select("line_no", "line"))
    return sheet.drop("line")


def lookup_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album's release date and year from the cached page that its cached API response links to."""
    return Lookups(InputTables(spark, data_dir)).release_dates()


def audit_years_wide(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find all date tags that do not exactly match the folder's four-character year, not just overlong ones."""
    return years.find_mismatched_dates(Library.open(spark, data_dir, conventions))


def year_repair_chain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Truncate long dates, resolve conflicts by lookup, then fill missing dates, and return the changed tracks.

    Writes the ``save_year_pass`` tables with the prefix ``years``.
    """
    library = Library.open(spark, data_dir, conventions).storing_tracks(
        *years.YEAR_REPAIR_COLUMNS
    )
    with publish(spark, out_dir) as out:
        save_year_pass(
            out,
            "years",
            library,
            release_years(library),
            library.files.where("depth = 2"),
        )
    changed_tracks = out["years_tracks"].where(years.IS_CHANGED)
    return changed_tracks.selectExpr(
        "path",
        "tagyear AS old_tagyear",
        "new_tagyear",
        "year AS old_year",
        "new_year",
        "changed_in",
    )


def year_repair_until_stable(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    max_passes: int = 5,
) -> DataFrame:
    """Repeat the year repairs until a pass changes nothing, and return the tracks with a net change.

    Correcting a folder's year can make more tags fixable, so later passes process only those folders. Each pass
    is checkpointed, and a restart resumes after the last completed one. The snapshot's notes record the number of
    ``changed_tracks`` per pass and whether the run converged (``settled``).
    """
    inputs = InputTables(spark, data_dir)
    library = Library(inputs, conventions)
    fingerprint = inputs.fingerprint(
        "library_files", "raw_tags", "album_info", "album_pages"
    )
    stages = Stages(spark, out_dir, fingerprint, conventions)

    def prepare_inputs(out: Draft) -> None:
        dated_tracks = library.tracks.select(
            "path", "album_path", *years.YEAR_REPAIR_COLUMNS
        )
        out.save_all(dated_tracks=dated_tracks, release_years=release_years(library))
        out.notes["changed_tracks"] = []

    def run_pass(
        out: Draft, name: str, tracks: DataFrame, album_listing: DataFrame
    ) -> None:
        save_year_pass(
            out, name, library.with_tracks(tracks), out["release_years"], album_listing
        )
        changed_count = out[f"{name}_tracks"].where(years.IS_CHANGED).count()
        out.notes.update(
            changed_tracks=[*out.notes["changed_tracks"], changed_count],
            settled=changed_count == 0,
        )

    tracks, album_listing = stages.run("prepare", prepare_inputs)[
        "dated_tracks"
    ], library.files.where("depth = 2")
    pass_results = []
    for pass_number in range(1, max_passes + 1):
        name = f"pass{pass_number}"
        snapshot = stages.run(name, run_pass, name, tracks, album_listing)
        pass_results.append(
            snapshot[f"{name}_tracks"].selectExpr("*", f"{pass_number} AS pass")
        )
        if snapshot.notes["changed_tracks"][pass_number - 1] == 0:
            break
        tracks = years.get_next_pass_tracks(pass_results[-1])
        album_listing = years.get_paths_after_renames(
            album_listing, snapshot[f"{name}_renames"]
        )
    return years.compute_net_changes(reduce(DataFrame.unionByName, pass_results))


def release_years(library: Library) -> DataFrame:
    """Return the release years from the library's cached web lookups."""
    return Lookups(library.tables).release_years()


def save_year_pass(
    out: Draft,
    name: str,
    catalog: Catalog,
    lookup_years: DataFrame,
    album_listing: DataFrame,
) -> None:
    """Run one pass of the year repairs and write the results to tables prefixed with ``name``.

    The tables are ``conflicts``, ``renames``, ``tracks``, ``tag_changes`` (with the step that produced each change),
    ``file_changes`` and ``unsettled`` (conflicts that require manual review).
    """
    conflicts = out.save(
        f"{name}_conflicts", years.build_conflict_report(catalog, lookup_years)
    )
    renames = out.save(
        f"{name}_renames", years.plan_confirmed_renames(conflicts, album_listing)
    )
    tracks = out.save(
        f"{name}_tracks", years.repair_track_dates(catalog, conflicts, renames)
    )
    results = {
        f"{name}_tag_changes": years.build_date_changes(tracks),
        f"{name}_file_changes": changes.build_rename_changes(renames),
        f"{name}_unsettled": years.find_unresolved_conflicts(
            catalog, conflicts, renames
        ),
    }
    out.save_all(**results)
