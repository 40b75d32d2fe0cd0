from hashlib import sha256

from cratekeep.conventions import Conventions
from cratekeep.operators import covers
from cratekeep.plans.covers import jobs
from cratekeep.sources.snapshots import open_snapshot
from tests.odd_library import (
    BLANK_COVER,
    BROKEN_PICTURE,
    HAS_COVER,
    DOWNLOADABLE_COVER,
    EMBEDDED_COVER,
    COVER_PATH_CONFLICT,
    COVER_NAME_TAKEN,
    NO_COVER_BYTES,
    DUPLICATE_COVERS,
)
from tests.results import assert_results_equal, get_expected_result, rows, stopped_at
from tests.shelf import JPEG, WEBP


def test_extract_tries_only_first_embedded_picture(odd):
    outcomes = [
        odd.of("fix_embedded_extract", album, "status", "new_path")
        for album in (EMBEDDED_COVER, BROKEN_PICTURE, COVER_PATH_CONFLICT)
    ]
    assert outcomes == [
        [("created", f"{EMBEDDED_COVER}/folder.gif")],
        [("failed", None)],
        [("collision", f"{COVER_PATH_CONFLICT}/folder.jpg")],
    ]
    snapshot = odd.saved("fix_embedded_extract")
    assert (f"{EMBEDDED_COVER}/folder.gif", b"GIF89a made-up picture") in rows(
        snapshot["file_changes"], "path", "content"
    )
    assert rows(snapshot["rejects"], "album_path") == [
        (BROKEN_PICTURE,),
        (COVER_PATH_CONFLICT,),
    ]


def test_pictures_are_stripped_only_when_folder_has_cover(odd):
    assert rows(odd.result("fix_embedded_strip"), "album_path", "freed_bytes") == [
        (HAS_COVER, 0),
        (HAS_COVER, len(JPEG)),
    ]
    assert (
        rows(odd.saved("fix_embedded_strip")["tag_changes"], "op", "tag_key")
        == [("drop_raw", "APIC:")] * 2
    )


def test_empty_download_creates_no_cover(odd):
    assert odd.of(
        "fix_missing_covers", DOWNLOADABLE_COVER, "status", "content_sha256"
    ) == [("created", sha256(WEBP).hexdigest())]
    search_term = "%C3%87a%20va%2A%20~%20a%2Bb"
    assert odd.of("fix_missing_covers", NO_COVER_BYTES, "status", "search_term") == [
        ("missing", search_term)
    ]
    snapshot = odd.saved("fix_missing_covers")
    assert set(rows(snapshot["file_changes"], "content")) == {(WEBP,)}
    assert (NO_COVER_BYTES, covers.SEARCH_URL + search_term) in rows(
        snapshot["still_missing"]
    )


def test_image_deduplication_keeps_first_image_on_size_tie(odd):
    assert odd.of(
        "fix_hidden_images",
        DUPLICATE_COVERS,
        "size_rank",
        "status",
        "new_path",
        "unhide",
    ) == [
        (1, "renamed", f"{DUPLICATE_COVERS}/folder.PNG", True),
        *((rank, "deleted", None, False) for rank in (2, 5, 4, 3)),
    ]
    assert rows(odd.saved("fix_hidden_images")["summary"]) == [
        (False, 1, 1, 3),
        (True, 5, 1, 2),
    ]


def test_retained_image_is_not_renamed_when_folder_has_target_name(odd):
    assert odd.of(
        "fix_hidden_images", COVER_NAME_TAKEN, "status", "new_path", "unhide"
    ) == [("blocked", None, True)]
    assert rows(odd.saved("fix_hidden_images")["rejects"], "path", "reason") == [
        (f"{COVER_NAME_TAKEN}/scan.jpg", "blocked")
    ]


def test_cover_name_is_case_sensitive_for_single_image_but_not_for_deduplicated_image(
    spark, odd
):
    assert odd.of("fix_cover_names", HAS_COVER, "status") == [("renamed",)]
    assert odd.of("fix_hidden_images", f"{BLANK_COVER}/Cover.jpg", "status") == [
        ("kept",)
    ]
    result_df = jobs.fix_cover_names(
        spark, odd.data_dir, conventions=Conventions(cover_names=("Cover",))
    )
    assert (HAS_COVER, "fine") in rows(result_df, "album_path", "status")


def test_empty_cover_is_reported_with_suggested_fix(odd):
    assert rows(odd.result("empty_cover_albums")) == [
        (BLANK_COVER, 1, "hidden", f"{BLANK_COVER}/Cover.jpg")
    ]


def test_repair_chain_strips_pictures_after_extracting_them(odd):
    assert odd.of(
        "cover_repair_chain",
        EMBEDDED_COVER,
        "cover_name",
        "cover_source",
        "stripped_tracks",
    ) == [("folder.gif", "embedded", 2)]


def test_repair_chain_leaves_no_hidden_image_fixes_or_cover_renames(spark, odd):
    repaired_dir = odd.out_dir("cover_repair_chain")
    assert jobs.fix_hidden_images(spark, repaired_dir).isEmpty()
    assert (
        jobs.fix_cover_names(spark, repaired_dir).where("status = 'renamed'").isEmpty()
    )


def test_repair_chain_resumes_after_last_completed_step(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path)
    with stopped_at(out_dir, "hidden_file_changes"):
        jobs.cover_repair_chain(spark, odd_dir, out_dir)
    assert open_snapshot(spark, out_dir).notes["finished"] == [
        "extract",
        "strip",
        "download",
    ]

    assert_results_equal(
        jobs.cover_repair_chain(spark, odd_dir, out_dir),
        get_expected_result(odd_dir, "cover_repair_chain"),
    )
    assert len(list(tmp_path.glob("*/extract_file_changes"))) == 1
