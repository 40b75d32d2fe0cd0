import pyarrow.parquet as pq
import pytest

from cratekeep.conventions import Conventions
from cratekeep.plans.audit.jobs import audit_saved_catalog
from cratekeep.plans.catalog import jobs
from cratekeep.plans.years.jobs import fix_year_missing
from cratekeep.sources.snapshots import open_snapshot
from cratekeep.sources.tables import SchemaMismatchError
from tests.odd_library import (
    BOX,
    DELUXE,
    EXCUSED,
    HITS,
    NESTED,
    OTHER_HITS,
    REISSUE,
    WATCHED,
)
from tests.results import assert_results_equal, get_expected_result, rows, stopped_at
from tests.shelf import BASE_TIMESTAMP, MIB, Shelf

CATALOG_TABLES = ("artists", "albums", "tracks", "errors")
ONE = "/music/A/One (2000) [MP3]"
TWO = "/music/A/Two (2000) [MP3]"


def make_two_album_library() -> Shelf:
    builder = Shelf()
    builder.tracks(ONE, "title", "a", "b")
    builder.tracks(TWO, "title", "c")
    return builder


def test_albums_with_same_name_are_sized_separately(odd):
    sizes = [
        odd.of("catalog_album_contents", album, "size")
        for album in (HITS, REISSUE, OTHER_HITS)
    ]
    assert sizes == [[(0.12,)], [(2.0,)], [(4.0,)]]


def test_artists_exclude_tool_folders_and_unlisted_folders(odd):
    assert not {".stfolder", "Playlists", "Orphan"} & set(
        odd.result("catalog_artists")["name"].to_pylist()
    )


def test_files_directly_in_artist_folder_are_listed_by_suffix(odd):
    assert ("Abc", ".txt,.mp3,.txt") in rows(
        odd.result("catalog_artists"), "name", "other"
    )


def test_folder_names_are_parsed_greedily(odd):
    assert odd.of("catalog_albums", DELUXE, "album", "year", "format") == [
        ("Live (Deluxe)", "1999", "MP3 V0")
    ]


def test_folder_without_audio_yields_one_album_per_subfolder(odd):
    assert odd.of("catalog_albums", BOX, "album", "year") == [
        ("Box CD1", "1990-1995"),
        ("Box CD2", "1990-1995"),
    ]


def test_suffix_matching_is_case_sensitive_for_audio_but_not_images(odd):
    contents = odd.of(
        "catalog_album_contents",
        HITS,
        "tracks",
        "images",
        "hidden",
        "subfolders",
        "other",
    )
    assert contents == [(1, 1, None, "Scans,dir.mp3", ".MP3,.log,.log")]


def test_comment_flag_depends_on_format(odd):
    assert odd.of("catalog_tracks", HITS, "tagcomment") == [(0,)]
    assert odd.of("catalog_tracks", OTHER_HITS, "tagcomment", "tagpicture") == [(1, 0)]
    assert odd.of("catalog_tracks", REISSUE, "tagcomment") == [
        (1,),
        (None,),
        (None,),
        (None,),
    ]


def test_rejects_report_every_reason(odd):
    assert odd.of("catalog_rejects", OTHER_HITS, "reason") == [
        ("unreadable",),
        ("not_read",),
        ("not_listed",),
    ]
    assert odd.of("catalog_rejects", "/music/Abc/Empty", "reason") == [("no_album",)]
    assert odd.of("catalog_rejects", "/music/Abc/Untitled", "reason") == [
        ("bad_folder_name",),
        ("outside_album",),
    ]


def test_exceptions_without_path_or_type_are_rejected(odd):
    assert odd.of("catalog_exceptions", EXCUSED, "type") == [
        ("Albums",),
        ("artist mix",),
    ]
    assert odd.of("catalog_exceptions", BOX, "type") == []
    assert rows(odd.saved("catalog_exceptions")["rejected_exceptions"], "reason") == [
        ("no_path",),
        ("no_type",),
    ]


def test_saved_catalog_matches_expected_tables(odd):
    snapshot = odd.saved("catalog_build")
    for table in ("artists", "tracks", "errors", "exceptions", "rejects"):
        assert_results_equal(
            snapshot[table], get_expected_result(odd.data_dir, f"catalog_{table}")
        )
    assert set(snapshot.notes["seconds"]) == set(snapshot)


def test_saved_catalog_can_be_audited_for_selected_rules(spark, odd):
    selected_rules = ["mixed_discs", "no_cover", "year_missing"]
    totals_df = audit_saved_catalog(
        spark, odd.out_dir("catalog_build"), rules=selected_rules
    )
    assert rows(totals_df) == [
        row
        for row in rows(get_expected_result(odd.data_dir, "audit_totals"))
        if row[0] in selected_rules
    ]
    with pytest.raises(ValueError, match="unknown rules"):
        audit_saved_catalog(spark, odd.out_dir("catalog_build"), rules=["genre"])


def test_jobs_use_saved_catalog_unless_overridden_by_newer_inputs(spark, odd, tmp_path):
    catalog_dir = odd.out_dir("catalog_build")
    assert_results_equal(
        fix_year_missing(spark, catalog_dir),
        get_expected_result(odd.data_dir, "fix_year_missing"),
    )
    assert (
        jobs.catalog_tracks(
            spark, f"{make_two_album_library().write(tmp_path)},{catalog_dir}"
        ).count()
        == 3
    )


def test_incremental_update_inserts_and_deletes_tracks_without_direct_events(odd):
    assert odd.of("catalog_incremental", NESTED, "change") == [("delete",), ("insert",)]
    assert odd.of("catalog_incremental", "/music/Orphan", "change") == [("insert",)]
    assert odd.of("catalog_incremental", WATCHED, "change") == [
        ("delete",),
        ("update",),
    ]


def test_conventions_are_configurable(spark, tmp_path):
    builder = make_two_album_library()
    builder.track("/music/Playlists/Mix (2000) [FLAC]/1.flac")
    builder.file("/music/Playlists/Mix (2000) [FLAC]/front.SVG")
    conventions = Conventions(
        excluded_folders=("A",), audio_suffixes=(".flac",), image_suffixes=(".svg",)
    )
    contents_df = jobs.catalog_album_contents(
        spark, builder.write(tmp_path), conventions
    )
    assert rows(contents_df, "tracks", "images", "size") == [(1, 1, 4.0)]


def test_build_raises_on_schema_mismatch(spark, tmp_path):
    data_dir = make_two_album_library().write(tmp_path)
    listing_path = tmp_path / "library_files.parquet"
    pq.write_table(pq.read_table(listing_path).drop_columns("is_hidden"), listing_path)
    with pytest.raises(SchemaMismatchError, match="is_hidden is missing"):
        jobs.catalog_build(spark, data_dir)


def test_interrupted_rebuild_keeps_previous_catalog_and_retry_preserves_exceptions(
    spark, tmp_path
):
    out_dir = str(tmp_path / "catalog")
    builder = make_two_album_library()
    builder.excuse(ONE, "Artist Mix")
    builder.excuse(TWO, "Artist Mix")
    jobs.catalog_build(spark, builder.write(tmp_path / "before"), out_dir)
    smaller_library = Shelf()
    smaller_library.tracks(ONE, "title", "a")
    with stopped_at(out_dir, "artists"):
        jobs.catalog_build(spark, smaller_library.write(tmp_path / "after"), out_dir)
    assert open_snapshot(spark, out_dir)["tracks"].count() == 3

    assert rows(jobs.catalog_build(spark, str(tmp_path / "after"), out_dir)) == [
        (1, 1, 1, 1, 0, 1, 4.0)
    ]
    assert rows(open_snapshot(spark, out_dir)["exceptions"], "path") == [(ONE,)]


def test_partial_scan_replaces_only_selected_albums(spark, tmp_path):
    out_dir = str(tmp_path / "catalog")
    jobs.catalog_build(
        spark, make_two_album_library().write(tmp_path / "before"), out_dir
    )
    updated_library = Shelf()
    updated_library.track(f"{ONE}/1.mp3", title="changed", modified=BASE_TIMESTAMP)
    updated_library.track(f"{TWO}/1.mp3", title="unnoticed")
    data_dir = updated_library.write(tmp_path / "after")
    for _ in range(2):
        assert rows(jobs.catalog_partial_scan(spark, data_dir, out_dir)) == [
            (ONE, 1, 1, 0, 4.0)
        ]
        snapshot = open_snapshot(spark, out_dir)
        assert rows(snapshot["tracks"], "tagname") == [("c",), ("changed",)]
        assert rows(snapshot["artists"], "albums", "tracks", "size") == [(2, 2, 8.0)]

    assert rows(
        jobs.catalog_partial_scan(spark, data_dir, out_dir, names=["Two"]), "album_path"
    ) == [(TWO,)]
    assert rows(open_snapshot(spark, out_dir)["tracks"], "tagname") == [
        ("changed",),
        ("unnoticed",),
    ]


def test_incremental_update_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    initial_library = make_two_album_library()
    final_library = Shelf()
    initial_library.event(f"{TWO}/1.mp3", "delete", 1)
    initial_library.event(f"{ONE}/2.mp3", "put", 2, error="cut off")
    initial_library.event(f"{ONE}/3.mp3", "put", 3, size=MIB, title="new")
    final_library.tracks(ONE, "title", "a")
    final_library.track(f"{ONE}/2.mp3", error="cut off")
    final_library.track(f"{ONE}/3.mp3", size=MIB, title="new")
    data_dir = initial_library.write(tmp_path / "data")
    updated_dir = str(tmp_path / "updated")
    rebuilt_dir = str(tmp_path / "rebuilt")
    jobs.catalog_build(spark, final_library.write(tmp_path / "final"), rebuilt_dir)

    assert jobs.catalog_incremental(spark, data_dir, updated_dir).count() == 3
    assert jobs.catalog_incremental(spark, data_dir, updated_dir).count() == 0
    for table in CATALOG_TABLES:
        assert_results_equal(
            open_snapshot(spark, updated_dir)[table],
            open_snapshot(spark, rebuilt_dir)[table],
        )
    assert_results_equal(
        audit_saved_catalog(spark, updated_dir), audit_saved_catalog(spark, rebuilt_dir)
    )
