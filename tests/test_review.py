import random

import pytest

from cratekeep.plans.catalog.jobs import catalog_build, catalog_tracks
from cratekeep.plans.edits.jobs import apply_tag_edits
from cratekeep.plans.review import jobs
from cratekeep.sources.snapshots import open_snapshot
from tests.odd_library import (
    SPECIAL_CHARS_NOTE,
    MULTI_DISC,
    EXCUSED,
    GUEST_ARTISTS,
    SELF_TITLED,
    WITH_SLASH,
    UNTAGGED,
)
from tests.results import rows
from tests.shelf import Shelf


def test_mismatch_check_ignores_null_tags_and_is_case_sensitive(odd):
    assert odd.of("worklist_album_tags", EXCUSED, "tagalbum") == [("EXCUSED",), ("Ex",)]


def test_exception_type_is_case_insensitive_and_applies_only_to_its_rule_family(odd):
    assert odd.of("worklist_artist_tags", EXCUSED, "tagartist") == []
    assert odd.of("exception_usage", EXCUSED, "type", "copies", "status") == [
        ("Albums", 1, "unknown_type"),
        ("artist mix", 5, "needed"),
    ]


def test_mismatch_causes_are_independent_of_locale_and_unicode_normalization(odd):
    causes = odd.of("mismatch_causes", "/music/Éli", "tag_key", "cause")
    assert causes == [("album", "dirchar"), ("artist", "case"), ("artist", "other")]


def test_worklists_include_tracks_without_mismatches(odd):
    variants = odd.of(
        "worklist_artist_tags",
        GUEST_ARTISTS,
        "tagartist",
        "both_differ",
        "artist_values",
    )
    assert {variant[1:] for variant in variants} == {(True, 4)}
    assert {None, "Band"} <= {variant[0] for variant in variants}


def test_mixed_disc_check_compares_exact_text_and_matches_exceptions_by_name(odd):
    assert set(odd.result("worklist_discs")["album_path"].to_pylist()) == {
        MULTI_DISC,
        WITH_SLASH,
    }
    assert odd.of("worklist_discs", MULTI_DISC, "position", "suspect")[:3] == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_skip_rejects_later_decisions_on_same_finding(odd):
    statuses = [
        status
        for _, status in odd.of("route_decisions", GUEST_ARTISTS, "seq", "status")
    ]
    assert statuses == ["accepted"] * 4 + [
        "invalid",
        "accepted",
        "after_skip",
        "no_finding",
    ]
    rejected = [
        row
        for row in rows(odd.result("route_decisions"), "seq", "status")
        if row[1] != "accepted"
    ]
    assert rows(odd.saved("route_decisions")["rejects"], "seq", "reason") == rejected


def test_latest_decision_per_tag_takes_precedence(odd):
    changes = odd.of("review_artist_tags", GUEST_ARTISTS, "tag_key", "new_value")
    assert sorted(changes) == [("albumartist", None)] * 4 + [("artist", "Band")] * 3


def test_review_saves_all_output_tables(odd):
    snapshot = odd.saved("review_artist_untagged")
    assert rows(snapshot["tag_changes"], "op", "new_value") == [("set", "Duo")] * 4
    assert rows(snapshot["file_changes"], "path", "op", "new_path") == [
        ("/music/Duo", "rename", "/music/Zwei")
    ]
    assert (
        rows(snapshot["exceptions"], "path", "type").count((UNTAGGED, "Artist DirChar"))
        == 1
    )
    assert {reason for (reason,) in rows(snapshot["rejected_decisions"], "reason")} == {
        "invalid",
        "no_finding",
    }

    snapshot = odd.saved("review_artist_tags")
    assert rows(snapshot["refused_renames"], "path", "reason") == [
        ("/music/Band", "collision")
    ]
    assert rows(snapshot["flagged"], "note") == [(SPECIAL_CHARS_NOTE,)]
    pending = rows(snapshot["pending"], "rule", "album_path")
    assert ("artist_either", UNTAGGED) in pending and (
        "artist_either",
        GUEST_ARTISTS,
    ) not in pending


def test_renaming_self_titled_album_does_not_rename_artist(odd):
    assert odd.of("review_album_renames", SELF_TITLED, "new_path") == [
        ("/music/Trio/Trio $1 (2002) [MP3]",)
    ]
    assert odd.of("review_album_renames", EXCUSED, "new_path", "status") == [
        (None, "invalid")
    ]


def test_track_selection_accepts_only_ranges_and_lists(odd):
    assert odd.of("review_disc_numbers", MULTI_DISC, "new_value") == [
        ("3",),
        ("2",),
        ("3",),
        ("4",),
        ("4",),
    ]
    assert odd.of("review_disc_numbers", WITH_SLASH, "old_value", "new_value") == [
        ("1/1", "1")
    ]
    reasons = rows(odd.saved("review_disc_numbers")["malformed"], "reason")
    assert reasons == [("bad_selection",)] * 5 + [("bad_value",)] * 2


def test_overlapping_ranges_match_sequential_application(crowded, tmp_path):
    rng = random.Random(7)
    builder = Shelf()
    expected = {}
    for track_count in (2, 16, 33, 70):
        album = f"/music/A/Of {track_count} (2000) [MP3]"
        for number in range(1, track_count + 1):
            builder.track(f"{album}/{number:02}.mp3", discnumber=f"old {number}")
        for disc in range(12):
            first = rng.randint(1, track_count)
            last = first + rng.randint(0, track_count // (disc // 3 + 1))
            builder.decide(
                "mixed_discs", album, "set_disc_selected", str(disc), f"{first}-{last}"
            )
            expected |= {
                f"{album}/{number:02}.mp3": str(disc)
                for number in range(first, min(last, track_count) + 1)
            }
    assert rows(
        jobs.review_disc_numbers(crowded, builder.write(tmp_path)), "path", "new_value"
    ) == sorted(expected.items())


def test_exceptions_accumulate_across_runs_without_duplicates(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    for run, exception_type in enumerate(
        ["Artist Mix", "Artist DirChar", "Artist DirChar"]
    ):
        builder = Shelf()
        builder.tracks(GUEST_ARTISTS, "artist", "Guest")
        builder.decide("artist_either", GUEST_ARTISTS, "ignore", exception_type)
        jobs.review_exceptions(spark, builder.write(tmp_path / str(run)), out_dir)
    assert rows(open_snapshot(spark, out_dir)["exceptions"], "type") == [
        ("Artist DirChar",),
        ("Artist Mix",),
    ]


def test_exports_preserve_special_characters_in_notes(odd):
    assert (
        odd.of("export_reports", GUEST_ARTISTS, "note") == [(SPECIAL_CHARS_NOTE,)] * 3
    )


def test_reviews_and_rebuild_on_shared_catalog_preserve_changes_and_exceptions(
    spark, tmp_path
):
    builder = Shelf()
    catalog_dir = str(tmp_path / "catalog")
    tags_without_album_artist = {"artist": "X", "albumartist": None}
    reviews = [
        (
            jobs.review_artist_untagged,
            "artist_untagged",
            "set_artist",
            "Artist DirChar",
            tags_without_album_artist,
        ),
        (
            jobs.review_artist_tags,
            "artist_either",
            "set_artist",
            "Artist Mix",
            {"artist": "X"},
        ),
        (
            jobs.review_album_tags,
            "album_name",
            "set_album",
            "Album DirChars",
            {"album": "X"},
        ),
        (
            jobs.review_disc_numbers,
            "mixed_discs",
            "set_disc",
            "Temp MultiDisc",
            {"discnumber": "X"},
        ),
    ]
    for _, rule, action, exception_type, tags in reviews:
        for title, decision in (
            ("Fixed", (action,)),
            ("Ignored", ("ignore", exception_type)),
        ):
            album = f"/music/A/{title} {rule} (2000) [MP3]"
            builder.track(f"{album}/1.mp3")
            builder.track(f"{album}/2.mp3", **tags)
            builder.decide(rule, album, *decision)
    data_dir = builder.write(tmp_path / "data")

    catalog_build(spark, data_dir, catalog_dir)
    for review_job, rule, *_ in reviews:
        review_job(
            spark,
            f"{catalog_dir},{data_dir}",
            str(tmp_path / rule),
            catalog_dir=catalog_dir,
        )
    catalog_build(spark, data_dir, catalog_dir)
    assert rows(open_snapshot(spark, catalog_dir)["exceptions"], "type") == sorted(
        (review[3],) for review in reviews
    )
    for used_dir in (catalog_dir, str(tmp_path / "artist_either")):
        with pytest.raises(FileExistsError, match="folder of its own"):
            jobs.review_album_tags(spark, f"{catalog_dir},{data_dir}", used_dir)

    for _, rule, *_ in reviews:
        apply_tag_edits(
            spark, f"{tmp_path / rule},{data_dir}", str(tmp_path / f"after {rule}")
        )
        data_dir = f"{tmp_path / f'after {rule}'},{data_dir}"
    unfixed_df = catalog_tracks(spark, data_dir).where(
        "'X' IN (tagartist, tagalbum, discnum)"
    )
    assert [album.split()[0] for (album,) in rows(unfixed_df, "album")] == [
        "Ignored"
    ] * 4
