import re
from pathlib import Path

from cratekeep.plans.ingest.jobs import import_year_sheet
from cratekeep.plans.years import jobs
from cratekeep.sources.snapshots import open_snapshot
from cratekeep.sources.year_sheet import SHEET_COLUMNS
from tests import odd_library
from tests.odd_library import (
    RENAME_BLOCKED,
    BOX,
    DATES,
    FOLDER_YEAR_CORRECT,
    NEITHER_YEAR_CORRECT,
    OSCILLATING_YEAR,
    TAG_YEAR_CORRECT,
    RENAME_CHAIN_WAITING,
)
from tests.results import get_expected_result, rows, stopped_at
from tests.shelf import Shelf


def test_truncates_only_long_dates_starting_with_folder_year(odd):
    outcomes = odd.of("fix_year_format", DATES, "tagyear", "status", "new_value")
    assert outcomes == [
        ("1969-01-02", "fixed", "1969"),
        ("01-02-1969", "conflict", None),
        ("1969-01-02", "skipped", None),
    ]
    changes = rows(
        odd.saved("fix_year_format")["tag_changes"],
        "path",
        "op",
        "old_value",
        "new_value",
    )
    assert (f"{DATES}/1.mp3", "set", "1969-01-02", "1969") in changes


def test_wide_audit_includes_mismatched_and_empty_years(odd):
    assert {("1970",), ("",)} <= set(odd.of("audit_years_wide", DATES, "tagyear"))


def test_fills_missing_dates_except_for_ogg_files_and_year_ranges(odd):
    assert odd.of("fix_year_missing", DATES, "status", "new_value") == [
        ("fixed", "1969"),
        ("skipped", None),
    ]
    assert odd.of("fix_year_missing", BOX, "status") == []


def test_lookup_confirms_folder_year_tag_year_or_neither(odd):
    results = [
        odd.of("year_conflict_report", album, "result")
        for album in (
            FOLDER_YEAR_CORRECT,
            TAG_YEAR_CORRECT,
            NEITHER_YEAR_CORRECT,
            DATES,
        )
    ]
    assert results == [[("Folder",)], [("Tag",)], [("<>",)], [("failed lookup",)]]


def test_lookup_handles_malformed_responses_and_pages_gracefully(odd):
    results_by_album = {
        album: (status, date_text)
        for artist, album, status, _, date_text, _ in rows(
            odd.result("lookup_release_dates")
        )
        if artist == "Web" and not album.startswith("shared")
    }
    assert results_by_album == {
        "commented": ("found", "1999"),
        "repeated key": ("found", "3 May&nbsp;1984"),
        **dict.fromkeys(
            ["second member", "second value", "closed early"], ("no_url", None)
        ),
        **dict.fromkeys(
            ["cut off", "trailing", "single quotes", "number", "html", "null"],
            ("no_url", None),
        ),
        "plain": ("found", "3 May&nbsp;1984"),
        "decoys": ("found", "1986"),
        "undated": ("no_year", "to be announced"),
        "gone": ("no_page", None),
        "bare": ("no_date", None),
    }


def test_malformed_sheet_lines_are_quarantined(odd):
    assert odd.of(
        "load_year_review", NEITHER_YEAR_CORRECT, "year", "release_year", "result"
    ) == [(None, 0, "failed lookup")]
    assert ('2000-03-01, "or so"', 1999) in odd.of(
        "load_year_review", FOLDER_YEAR_CORRECT, "tagged", "release_year"
    )
    quarantined = [
        line for (line,) in rows(odd.saved("load_year_review")["quarantine"], "line")
    ]
    assert len(quarantined) == 5 and "# stopped here" in quarantined


def test_review_sheet_round_trips(spark, odd, tmp_path):
    import_year_sheet(
        spark, odd.saved("year_conflict_report").locations("sheet")[0], str(tmp_path)
    )
    sheet_df = jobs.load_year_review(spark, str(tmp_path))
    columns = ("album_path", "year", "tagged", "result")
    assert rows(sheet_df, *columns) == rows(
        odd.result("year_conflict_report"), *columns
    )


def test_rename_replaces_entire_year_group_and_preserves_rest_of_path(odd):
    assert odd.of("fix_year_mismatch", TAG_YEAR_CORRECT, "new_value") == [
        ("/music/Years/1999 (2000) [MP3]",)
    ]
    assert odd.of("fix_year_mismatch", BOX, "new_value") == [
        ("/music/Abc/Box (993) [Vorbis]",)
    ]


def test_uses_last_sheet_line_per_album_and_rejects_collisions(odd):
    assert (
        odd.of("fix_year_mismatch", FOLDER_YEAR_CORRECT, "op", "new_value")
        == [("retag", "1999")] * 2
    )
    snapshot = odd.saved("fix_year_mismatch")
    assert rows(snapshot["rejects"], "path") == [(RENAME_BLOCKED,)]
    assert rows(snapshot["file_changes"], "path") == [(BOX,), (TAG_YEAR_CORRECT,)]
    assert rows(snapshot["unsettled"], "album_path") == [(NEITHER_YEAR_CORRECT,)]


def test_repair_chain_fills_missing_dates_from_corrected_folder_year(odd):
    assert odd.of(
        "year_repair_chain", TAG_YEAR_CORRECT, "new_tagyear", "changed_in"
    ) == [("2000-03-01", None), ("2000", 3)]
    unresolved_paths = {
        path
        for (path,) in rows(
            odd.saved("year_repair_chain")["years_unsettled"], "album_path"
        )
    }
    assert unresolved_paths == {
        DATES,
        NEITHER_YEAR_CORRECT,
        RENAME_BLOCKED,
        f"{RENAME_CHAIN_WAITING}/A",
        f"{OSCILLATING_YEAR}/B",
    }


def test_writes_summary_and_sheet_for_clean_library(spark, tmp_path):
    data_dir = Shelf().write(tmp_path / "data")
    jobs.fix_year_format(spark, data_dir, str(tmp_path / "fix"))
    assert rows(
        open_snapshot(spark, str(tmp_path / "fix"))["summary"], "fixed", "fixed_percent"
    ) == [(0, None)]
    jobs.year_conflict_report(spark, data_dir, str(tmp_path / "report"))
    assert [file.read_text() for file in tmp_path.rglob("*.csv")] == [
        ",".join(SHEET_COLUMNS) + "\n"
    ]


def run_reference_chain(builder: Shelf, work_dir: Path) -> list[tuple]:
    """Run five passes of the repair chain's reference SQL, applying retags and renames to the library between passes."""
    # Drop orphaned tag rows, which would become duplicates if a file were moved to their path.
    listed_paths = {row["path"] for row in builder.tables["library_files"]}
    builder.tables["raw_tags"] = [
        row for row in builder.tables["raw_tags"] if row["path"] in listed_paths
    ]
    original_paths = {row["path"]: row["path"] for row in builder.tables["raw_tags"]}
    history: dict[str, list] = {}
    for pass_number in range(1, 6):
        changed_rows = rows(
            get_expected_result(
                builder.write(work_dir / str(pass_number)), "year_repair_chain"
            )
        )
        new_dates = {path: new_date for path, _, new_date, *_ in changed_rows}
        folder_renames = {}
        for path, old_date, new_date, old_year, new_year, _ in changed_rows:
            record = history.setdefault(
                original_paths[path], [old_date, None, old_year, None, None]
            )
            record[1], record[3], record[4] = new_date, new_year, pass_number
            album_folder = "/".join(path.split("/")[:4])
            folder_renames[album_folder] = re.sub(
                rf"\({re.escape(old_year)}\) \[", f"({new_year}) [", album_folder
            )

        def apply_renames(path: str, folder_renames: dict = folder_renames) -> str:
            parts = path.split("/")
            return "/".join(
                [
                    folder_renames.get("/".join(parts[:4]), "/".join(parts[:4])),
                    *parts[4:],
                ]
            )

        for row in builder.tables["raw_tags"]:
            if row["path"] in new_dates:
                row["tags"] = list(
                    (
                        dict(row.get("tags") or []) | {"date": [new_dates[row["path"]]]}
                    ).items()
                )
            row["path"] = apply_renames(row["path"])
        for row in builder.tables["library_files"]:
            row["path"] = apply_renames(row["path"])
            row["parent"], _, row["name"] = row["path"].rpartition("/")
        original_paths = {
            apply_renames(path): original_path
            for path, original_path in original_paths.items()
        }
    return sorted(
        (path, *r) for path, r in history.items() if r[0] != r[1] or r[2] != r[3]
    )


def test_iterative_repair_matches_full_library_reference_chain(odd, tmp_path):
    job = "year_repair_until_stable"
    assert rows(odd.result(job)) == run_reference_chain(odd_library.build(), tmp_path)
    assert odd.of(
        job, RENAME_CHAIN_WAITING, "new_tagyear", "new_year", "last_pass"
    ) == [("1971", "1971", 3)]
    metadata = odd.saved(job).notes
    assert len(metadata["changed_tracks"]) == 5 and not metadata["settled"]


def test_restart_resumes_after_last_completed_pass(spark, tmp_path):
    builder = Shelf()
    output_dir = str(tmp_path / "out")
    builder.tracks(TAG_YEAR_CORRECT, "date", "2000-03-01")
    builder.answer("Years", "1999", "2000")
    data_dir = builder.write(tmp_path / "data")
    with stopped_at(output_dir, "pass2_conflicts"):
        jobs.year_repair_until_stable(spark, data_dir, output_dir)
    first_pass_locations = open_snapshot(spark, output_dir).locations("pass1_tracks")

    result_df = jobs.year_repair_until_stable(spark, data_dir, output_dir)
    assert rows(result_df) == [
        (f"{TAG_YEAR_CORRECT}/1.mp3", "2000-03-01", "2000", "1999", "2000", 2)
    ]
    snapshot = open_snapshot(spark, output_dir)
    assert snapshot.locations("pass1_tracks") == first_pass_locations
    assert snapshot.notes["changed_tracks"] == [1, 1, 0] and snapshot.notes["settled"]
