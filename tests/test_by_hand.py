"""Tests that compare reports on a small synthetic library with hand-computed expected rows."""

import pytest

from tests.results import JobRuns, rows
from tests.shelf import JPEG, BASE_TIMESTAMP, OLD_TIMESTAMP, MIB, WEBP, Shelf

ALBUM_ONE = "/music/Ann/One (1999) [MP3]"
ALBUM_ONE_DUPLICATE = "/music/Ann/One (19xx) [aac 256]"
ALBUM_TWO_DISC = "/music/Bob/Two (1990-1995) [FLAC]/CD1"
ALBUM_THREE = "/music/Cy/Three (1999) [Vorbis]"
ALBUM_TWO_FIELDS = (ALBUM_TWO_DISC, "Bob", "Two CD1")


def library() -> Shelf:
    builder = Shelf()
    first_track_tags = {
        "date": "01-02-1969",
        "genre": ["Rock", "Pop"],
        "picture": ("image/png", JPEG),
    }
    builder.track(f"{ALBUM_ONE}/1.mp3", MIB, 60, tracknumber="1/3", **first_track_tags)
    builder.track(
        f"{ALBUM_ONE}/2.mp3", 2 * MIB, 60, tracknumber="01", date=None, genre=" "
    )
    builder.track(f"{ALBUM_ONE}/3.mp3", 6 * MIB, 120, tracknumber="4", date="0000")
    builder.track(f"{ALBUM_ONE}/4.mp3", None, 0, tracknumber=" 5")
    builder.track(f"{ALBUM_ONE}/bad.mp3", error="")
    for name, size in {
        "unread.ogg": 1000,
        "cover.JPG": 10,
        "b.MP3": 20,
        ".mp3": None,
    }.items():
        builder.file(f"{ALBUM_ONE}/{name}", size)
    builder.folder(f"{ALBUM_ONE}/Scans")

    builder.track(
        f"{ALBUM_ONE_DUPLICATE}/1.m4a",
        3 * MIB,
        180,
        tracknumber="1",
        raw_keys=["covr", "covr", "©nam", None],
    )
    builder.track(
        f"{ALBUM_ONE_DUPLICATE}/2.m4a",
        3 * MIB,
        None,
        tracknumber="2",
        raw_keys=["Covr", "©nam"],
    )
    builder.track(
        f"{ALBUM_ONE_DUPLICATE}/3.m4a",
        6 * MIB,
        180,
        tracknumber="3",
        raw_keys=["©cmt"],
        comment="ripped",
    )
    builder.file(f"{ALBUM_ONE_DUPLICATE}/folder.jpg", 30)

    common_kwargs = {"seconds": 240, "albumartist": None}
    builder.track(
        f"{ALBUM_TWO_DISC}/1.mp3",
        artist=None,
        album="two",
        discnumber="0",
        tracknumber="1",
        **common_kwargs,
    )
    builder.track(
        f"{ALBUM_TWO_DISC}/2.mp3",
        artist="bob",
        album=None,
        discnumber="2",
        tracknumber="2",
        **common_kwargs,
    )
    builder.track(f"{ALBUM_TWO_DISC}/3.mp3", seconds=240, tracknumber="2")
    builder.file(f"{ALBUM_TWO_DISC}/.h.png", 5, hidden=True)
    builder.folder(ALBUM_TWO_DISC.replace("CD1", "CD2"))

    builder.track(
        f"{ALBUM_THREE}/1.mp3",
        artist="",
        tracknumber="1",
        discnumber=None,
        **common_kwargs,
    )
    builder.file(f"{ALBUM_THREE}/front.jpg", 40)
    builder.excuse(ALBUM_THREE, "ARTIST anything")

    for url, content, fetched_at in [
        ("1", JPEG, OLD_TIMESTAMP),
        *[("1", WEBP, BASE_TIMESTAMP)] * 2,
        ("2", None, BASE_TIMESTAMP),
        ("3", WEBP, BASE_TIMESTAMP),
    ]:
        builder.add("cover_blobs", url=url, content=content, fetched_at=fetched_at)

    builder.decide("album_name", ALBUM_TWO_DISC, "set_album")
    builder.decide("album_name", ALBUM_TWO_DISC, "flag", note="first")
    builder.decide("album_name", ALBUM_TWO_DISC, "flag", note="")
    builder.decide("artist_untagged", ALBUM_TWO_DISC, "rename_artist", "not used")
    builder.decide("artist_either", ALBUM_TWO_DISC, "flag", note="why")
    builder.decide("artist_either", ALBUM_TWO_DISC, "skip")
    builder.decide("artist_either", ALBUM_TWO_DISC, "rename_artist", "too late")
    return builder


EXPECTED_ROWS = {
    "catalog_errors": [(ALBUM_ONE, "Ann", "One", 2, 6)],
    "player_album_audit": [
        (ALBUM_ONE, 4, 0, 1, 3, "merged"),
        (ALBUM_ONE_DUPLICATE, 3, 0, 1, 4, "merged"),
        (ALBUM_TWO_DISC, 3, 2, 1, 0, "split"),
        (ALBUM_THREE, 1, 1, 0, 0, "lost"),
    ],
    "cover_type_check": [
        ("embedded", "image/png", "jpeg", 1, 1, len(JPEG)),
        ("download", "image/webp", "webp", 2, 1, 2 * len(WEBP)),
        ("download", "image/webp", "empty", 1, 0, 0),
    ],
    "worklist_artist_untagged": [
        (*ALBUM_TWO_FIELDS, None, 1, False),
        (*ALBUM_TWO_FIELDS, "bob", 1, False),
        (*ALBUM_TWO_FIELDS, "Bob", 1, True),
    ],
    "disc_tagged_albums": [
        (ALBUM_ONE, "Ann", "One", 4, 4, 1),
        (ALBUM_ONE_DUPLICATE, "Ann", "One", 3, 3, 1),
        (*ALBUM_TWO_FIELDS, 3, 3, 3),
    ],
    "review_album_tags": [
        (f"{ALBUM_TWO_DISC}/1.mp3", ALBUM_TWO_DISC, "two", "Two CD1", 1),
        (f"{ALBUM_TWO_DISC}/2.mp3", ALBUM_TWO_DISC, None, "Two CD1", 1),
    ],
    "review_artist_renames": [("/music/Bob", 4, "bob", "/music/bob", "renamed")],
    "review_flag_report": [
        ("album_name", *ALBUM_TWO_FIELDS, 3, None, "two", None),
        ("artist_either", *ALBUM_TWO_FIELDS, 5, "why", "Bob|bob", "Bob"),
    ],
    "review_backlog": [
        ("artist_untagged", 1, 0, 1, 0, 0, 0, 0),
        ("artist_both", 0, 0, 0, 0, 0, 0, 0),
        ("artist_either", 1, 0, 0, 1, 0, 0, 0),
        ("album_name", 1, 0, 1, 0, 0, 0, 0),
        ("mixed_discs", 1, 0, 0, 0, 0, 1, 3),
    ],
    "artist_health": [
        ("Ann", 2, 1, 1, 0, 0.5, ALBUM_ONE, 3),
        ("Bob", 2, 1, 2, 1, 0, ALBUM_TWO_DISC, 6),
        ("Cy", 1, 0, 0, 0, 1, None, 0),
    ],
    "format_label_audit": [
        (ALBUM_ONE, "MP3", ".mp3", 5, 0, 1, "mixed"),
        (ALBUM_TWO_DISC, "FLAC", None, 3, 0, 0, "unknown_label"),
        (ALBUM_THREE, "Vorbis", ".ogg", 1, 0, 0, "wrong_label"),
    ],
    "track_number_audit": [
        (ALBUM_ONE, 1, 4, 1, 4, 1, 2),
        (ALBUM_TWO_DISC, 2, 1, 0, 2, 0, 1),
    ],
    "tracks_per_year": [(None, 4), (0, 1), (1969, 1), (1990, 3), (1999, 2)],
    "albums_per_year": [(None, 1, 1), (1990, 2, 1), (1999, 2, 2)],
    "track_size_by_format": [
        ("MP3", 3, 1, 1.5, 2, 4, 6),
        ("aac 256", 3, 3, 3, 3, 4.5, 6),
        ("FLAC", 3, 4, 4, 4, 4, 4),
        ("Vorbis", 1, 4, 4, 4, 4, 4),
    ],
    "mb_per_minute_by_format": [
        ("MP3", 3, 1, 1.5, 2, 2.5, 3),
        ("aac 256", 2, 1, 1.25, 1.5, 1.75, 2),
        ("FLAC", 3, 1, 1, 1, 1, 1),
        ("Vorbis", 1, 1, 1, 1, 1, 1),
    ],
    "duration_by_format": [
        ("MP3", 4, 0, 0.75, 1, 1.25, 2),
        ("aac 256", 2, 3, 3, 3, 3, 3),
        ("FLAC", 3, 4, 4, 4, 4, 4),
        ("Vorbis", 1, 4, 4, 4, 4, 4),
    ],
    "format_histograms": [
        (label, measure, bin_start, bin_start + bin_width, track_count)
        for label, *histograms in [
            ("MP3", {1: 1, 2: 1, 6: 1}, {1: 1, 2: 1, 3: 1}, {0: 1, 1: 2, 2: 1}),
            ("aac 256", {3: 2, 6: 1}, {1: 1, 2: 1}, {3: 2}),
            ("FLAC", {4: 3}, {1: 3}, {4: 3}),
            ("Vorbis", {4: 1}, {1: 1}, {4: 1}),
        ]
        for (measure, bin_width), bin_counts in zip(
            [("size", 1), ("mb_per_minute", 1 / 16), ("minutes", 1 / 4)], histograms
        )
        for bin_start, track_count in bin_counts.items()
    ],
    "library_clutter": [
        ("audio", ".mp3", 9, 3, 29 * MIB),
        ("audio", ".m4a", 3, 1, 12 * MIB),
        ("audio", ".ogg", 1, 1, 1000),
        ("image", ".JPG", 1, 1, 10),
        ("image", ".jpg", 2, 2, 70),
        ("hidden_image", ".png", 1, 1, 5),
        ("other", ".MP3", 1, 1, 20),
        ("other", "", 1, 1, 0),
        ("subfolder", "", 1, 1, 0),
    ],
    "tag_completeness": [
        *((".mp3", key, 8, 0, 0, 8, 0) for key in ("title", "tracknumber")),
        *((".mp3", key, 8, 1, 0, 7, 0) for key in ("album", "date", "discnumber")),
        (".mp3", "artist", 8, 1, 1, 6, 0),
        (".mp3", "albumartist", 8, 3, 0, 5, 0),
        (".mp3", "composer", 8, 8, 0, 0, 0),
        (".mp3", "genre", 8, 6, 1, 1, 1),
        *(
            (".m4a", key, 3, 0, 0, 3, 0)
            for key in "title tracknumber discnumber artist album date albumartist".split()
        ),
        *((".m4a", key, 3, 3, 0, 0, 0) for key in ("composer", "genre")),
    ],
    "mp4_tag_key_counts": [("covr", 1), ("Covr", 1), ("©nam", 2)],
}


@pytest.fixture(scope="module")
def runs(spark, pool, tmp_path_factory) -> JobRuns:
    base_dir = tmp_path_factory.mktemp("by-hand")
    return JobRuns(spark, library().write(base_dir / "data"), base_dir, pool).start(
        EXPECTED_ROWS
    )


@pytest.mark.parametrize("report", EXPECTED_ROWS)
def test_report_matches_expected_rows(runs, report):
    actual = rows(runs.result(report))
    assert set(actual) == set(EXPECTED_ROWS[report]) and len(actual) == len(
        EXPECTED_ROWS[report]
    )


def test_disc_tagged_albums_are_counted_by_path_and_by_name(runs):
    assert rows(runs.saved("disc_tagged_albums")["totals"]) == [(3, 2)]
