from pathlib import Path

import pytest

from cratekeep.plans.catalog.jobs import catalog_albums, catalog_build
from cratekeep.plans.edits.jobs import apply_renames, apply_tag_edits
from cratekeep.plans.repair import jobs
from cratekeep.registry import JOBS
from cratekeep.sources.snapshots import open_snapshot
from tests import odd_library
from tests.odd_library import (
    EMBEDDED_COVER,
    GUEST_ARTISTS,
    OTHER_HITS,
    REISSUE,
    TAG_YEAR_CORRECT,
)
from tests.results import assert_results_equal, assert_unique_paths, rows, stopped_at

RETITLED_ALBUM = "/music/Band/Set (2002) [MP3]"
MOVED_ALBUM = "/music/Old Name/Set (2002) [MP3]"

TAG_REPAIRS = {
    "fix_year_format": "status = 'fixed'",
    "fix_year_missing": "status = 'fixed'",
    "fix_embedded_strip": "true",
    "fix_placeholder_artists": "status = 'fixed'",
    "drop_tag_keys": "true",
}


def test_placeholders_are_replaced_or_deleted(spark, odd):
    assert odd.of(
        "fix_placeholder_artists", "/music/Various", "old_value", "status"
    ) == [
        ("Various Artists", "fine"),
        ("VA", "fixed"),
    ]
    deletions_df = jobs.fix_placeholder_artists(spark, odd.data_dir, delete=True)
    assert set(rows(deletions_df, "new_value", "status")) == {(None, "fixed")}


def test_raw_keys_are_dropped_by_exact_name_or_prefix(spark, odd):
    assert rows(odd.result("drop_tag_keys")) == [
        (f"{REISSUE}/1.m4a", "covr", 1),
        (f"{REISSUE}/2.m4a", "covr", 2),
        (f"{OTHER_HITS}/1.mp3", "PRIV:a", 1),
    ]
    dropped_df = jobs.drop_tag_keys(
        spark, odd.data_dir, names=[], prefixes=["TXXX:", "©"]
    )
    assert rows(dropped_df, "raw_key") == [("TXXX:PRIV:b",), ("©nam",)]


@pytest.mark.parametrize("job", TAG_REPAIRS)
def test_tag_repair_is_idempotent(spark, odd, tmp_path, job):
    apply_tag_edits(spark, f"{odd.out_dir(job)},{odd.data_dir}", str(tmp_path))
    assert (
        JOBS[job](spark, f"{tmp_path},{odd.data_dir}").where(TAG_REPAIRS[job]).isEmpty()
    )


def test_folder_renamed_from_tags_is_cataloged_as_album(spark, odd, tmp_path):
    assert rows(odd.result("fix_folder_names"), "new_path", "status") == [
        (None, "no_tracks"),
        (None, "no_year"),
        ("/music/Abc/Odds_ Ends (1987) [MP3]", "renamed"),
        ("/music/Abc/two discs (1993) [MP3]", "renamed"),
    ]
    apply_renames(
        spark, f"{odd.out_dir('fix_folder_names')},{odd.data_dir}", str(tmp_path)
    )
    assert ("Odds_ Ends", "1987") in rows(
        catalog_albums(spark, str(tmp_path)), "album", "year"
    )


def test_missing_lookups_are_queued_once_with_reason(odd):
    queue = rows(odd.result("pending_lookups"))
    assert ("image", "i:empty", "failed", 1) in queue
    assert ("answer", "artist=Band&album=Double", "never_fetched", 2) in queue
    assert ("answer", "artist=Years&album=Dates", "never_fetched", 1) in queue
    assert ("answer", "artist=Years&album=Neither", "empty", 1) in queue


def test_dry_run_saves_outcome_for_every_item(odd):
    assert odd.saved("repair_summary")["outcomes"].count() == sum(
        odd.result("repair_summary")["items"].to_pylist()
    )


@pytest.fixture(scope="module")
def fully_repaired(spark, tmp_path_factory):
    """Return the output directory and result of a full repair that was interrupted in a late stage and restarted."""
    builder = odd_library.build()
    builder.track(f"{TAG_YEAR_CORRECT}/3.mp3", discnumber="0")
    builder.decide("mixed_discs", TAG_YEAR_CORRECT, "set_disc", "7")
    # Two albums with exceptions and a reissue that is not renamed. Their disc decisions must have no effect,
    # even after the renames.
    for album in (RETITLED_ALBUM, RETITLED_ALBUM.replace("2002", "2012"), MOVED_ALBUM):
        builder.tracks(album, "discnumber", "1", "2", album="Other", artist="Other")
        builder.decide("mixed_discs", album, "set_disc", "9")
    builder.excuse(RETITLED_ALBUM, "Temp MultiDisc", "Band", "Set")
    builder.decide("album_name", RETITLED_ALBUM, "rename_album", "Retitled")
    builder.excuse(MOVED_ALBUM, "Temp MultiDisc", "Old Name", "Set")
    builder.decide("artist_either", MOVED_ALBUM, "rename_artist", "New Name")
    data_dir = builder.write(tmp_path_factory.mktemp("data"))
    out_dir = str(tmp_path_factory.mktemp("out"))
    with stopped_at(out_dir, "discs_tag_changes"):
        jobs.repair_library(spark, data_dir, out_dir, drop_names=["covr"])
    return out_dir, jobs.repair_library(spark, data_dir, out_dir, drop_names=["covr"])


def test_full_repair_runs_and_reports_each_stage_once(fully_repaired):
    report = rows(fully_repaired[1])
    assert [stage for _, stage, _, _ in report] == [
        "years",
        "art",
        "placeholders",
        "names",
        "discs",
        "keys",
    ]
    assert all(tag_changes > 0 for _, _, tag_changes, _ in report)
    assert len(list(Path(fully_repaired[0]).glob("*/names_tag_changes"))) == 1


def test_each_stage_reads_previous_stage_output(spark, fully_repaired):
    snapshot = open_snapshot(spark, fully_repaired[0])
    tracks = {
        path: rest
        for path, *rest in rows(
            snapshot["tracks"], "path", "tagyear", "discnum", "tagalbumartist"
        )
    }
    assert tracks["/music/Years/1999 (2000) [MP3]/2.mp3"] == ["2000", "7", "Years"]
    assert ("/music/Zwei/Untagged (2002) [MP3]", "Artist DirChar") in rows(
        snapshot["exceptions"], "path", "type"
    )
    assert (EMBEDDED_COVER, 1) in rows(snapshot["albums"], "album_path", "images")
    assert snapshot["albums"].where("hidden > 0").isEmpty()


def test_rejects_decision_on_finding_fixed_by_earlier_stage(spark, fully_repaired):
    snapshot = open_snapshot(spark, fully_repaired[0])
    assert (f"{GUEST_ARTISTS}/1.mp3", "Band", "Band") in rows(
        snapshot["tracks"], "path", "tagartist", "tagalbumartist"
    )
    rejected = rows(
        snapshot["names_rejected_decisions"], "album_path", "action", "reason"
    )
    assert (GUEST_ARTISTS, "drop_album_artist", "no_finding") in rejected


def test_final_catalog_matches_rebuild_from_repaired_library(
    spark, fully_repaired, tmp_path
):
    catalog_build(spark, fully_repaired[0], str(tmp_path))
    for table in ("artists", "albums", "tracks", "errors", "exceptions"):
        assert_results_equal(
            open_snapshot(spark, fully_repaired[0])[table],
            open_snapshot(spark, str(tmp_path))[table],
        )


def test_albums_with_exceptions_keep_disc_numbers_after_renames(spark, fully_repaired):
    tracks_df = open_snapshot(spark, fully_repaired[0])["tracks"].where(
        "tagalbum = 'Other'"
    )
    albums = [("Band", "Retitled"), ("Band", "Set"), ("New Name", "Set")]
    assert rows(tracks_df, "artist", "album", "discnum") == [
        (*album, disc) for album in albums for disc in "12"
    ]


def test_repaired_library_has_unique_paths_and_no_dropped_keys(spark, fully_repaired):
    snapshot = open_snapshot(spark, fully_repaired[0])
    assert_unique_paths(snapshot)
    assert snapshot["raw_tags"].where("array_contains(raw_keys, 'covr')").isEmpty()
