"""Tests for audio file parsing and incremental rescans. All files are synthetic, and some are deliberately corrupt."""

import io
import os
import struct

import pytest

from cratekeep.plans.ingest import jobs
from cratekeep.sources.audio import read_mp3, read_mp4, read_ogg
from cratekeep.sources.schemas import get_schema_ddl
from cratekeep.sources.snapshots import open_snapshot, publish
from tests.results import assert_results_equal, rows, stopped_at
from tests.shelf import create_df
from tests.test_ingest import make_id3_tag, make_text_frame

ALBUM = "A/One (2001) [MP3]"

# MPEG-1 stereo frames of 1152 samples at 48 kHz, encoded at 32 and 64 kbps.
LOW_BITRATE_FRAME = b"\xff\xfb\x14\0".ljust(96, b"\0")
HIGH_BITRATE_FRAME = b"\xff\xfb\x54\0".ljust(192, b"\0")


def make_mp3(title: str, audio_data: bytes = LOW_BITRATE_FRAME * 125) -> bytes:
    return make_id3_tag(make_text_frame("TIT2", title)) + audio_data


def make_xing_frame(frame_count: int, size: int) -> bytes:
    return (
        LOW_BITRATE_FRAME[:36] + b"Xing" + struct.pack(">III", 3, frame_count, size)
    ).ljust(96, b"\0")


def make_mp4_box(name: str, *parts: bytes) -> bytes:
    return (
        (8 + sum(map(len, parts))).to_bytes(4)
        + name.encode("latin-1")
        + b"".join(parts)
    )


def make_mp4_item(name: str, *values: bytes) -> bytes:
    return make_mp4_box(
        name, *(make_mp4_box("data", b"\0\0\0\1\0\0\0\0", value) for value in values)
    )


def make_mp4(mdhd_payload: bytes, *items: bytes) -> bytes:
    track = make_mp4_box(
        "trak",
        make_mp4_box(
            "mdia",
            make_mp4_box("mdhd", mdhd_payload),
            make_mp4_box("hdlr", bytes(8), b"soun"),
        ),
    )
    extended_size_mdat = b"\0\0\0\1mdat" + (20).to_bytes(8) + b"moov"
    tags = make_mp4_box(
        "udta", make_mp4_box("meta", bytes(4), make_mp4_box("ilst", *items))
    )
    return (
        make_mp4_box("ftyp", b"M4A ")
        + extended_size_mdat
        + make_mp4_box("moov", track, tags)
    )


def make_ogg(sample_count: int, *comments: bytes) -> bytes:
    """Build an 8 kHz Ogg Vorbis stream with one segment per page, so that long comments span pages."""
    fields = b"".join(
        len(comment).to_bytes(4, "little") + comment for comment in comments
    )
    id_header = b"\1vorbis" + struct.pack("<IBI", 0, 1, 8000)
    packets = [
        id_header,
        b"\3vorbis" + struct.pack("<II", 0, len(comments)) + fields,
        b"\5vorbis",
    ]
    segments = [
        (0, packet[offset : offset + 255])
        for packet in packets
        for offset in range(0, len(packet) + 1, 255)
    ]
    segments += (
        [(sample_count // 2, b"x"), (sample_count, b"y")] if sample_count else []
    )
    return b"".join(
        b"OggS" + struct.pack("<2xq12xBB", position, 1, len(data)) + data
        for position, data in segments
    )


@pytest.mark.parametrize(
    ("sound", "seconds"),
    [
        (b"", None),
        (LOW_BITRATE_FRAME * 124, 2),
        (LOW_BITRATE_FRAME * 100 + HIGH_BITRATE_FRAME * 25, 3),
        (make_xing_frame(124, 96 * 125) + LOW_BITRATE_FRAME * 124, 2),
        (make_xing_frame(9000, 10**6) + LOW_BITRATE_FRAME * 124, 2),
        (make_xing_frame(0, 96), None),
    ],
    ids=[
        "silent",
        "just short",
        "two bit rates",
        "summary",
        "outdated summary",
        "summary only",
    ],
)
@pytest.mark.parametrize(
    "gap",
    [b"", bytes(16), bytes(32_767), b"junk" + HIGH_BITRATE_FRAME[:4] + bytes(200_000)],
    ids=len,
)
def test_mp3_duration_matches_audio_frames_at_any_offset(sound, seconds, gap):
    assert read_mp3(io.BytesIO(make_mp3("a", gap + sound))).duration_s == seconds


@pytest.mark.parametrize("trailing", [0, 1000, 140_000, 3_000_000])
def test_ogg_duration_ignores_trailing_bytes(trailing):
    assert read_ogg(io.BytesIO(make_ogg(17 * 8000) + bytes(trailing))).duration_s == 17


def test_finds_last_ogg_page_at_any_offset_from_headers():
    leading_pages = make_ogg(17 * 8000)[:-29]
    last_page = make_ogg(17 * 8000)[-29:]
    assert {
        read_ogg(io.BytesIO(leading_pages + bytes(gap) + last_page)).duration_s
        for gap in range(32_700, 32_800)
    } == {17}


def test_parses_mp4_items_and_32_and_64_bit_durations():
    freeform_item = make_mp4_box(
        "----",
        make_mp4_box("mean", bytes(4), b"app"),
        make_mp4_box("name", bytes(4), b"note"),
    )
    items = (
        make_mp4_item("©nam", "é".encode(), b""),
        make_mp4_item("trkn", b"\0\0\0\3\0\x0c"),
        make_mp4_item("disk", b"\0\0\0\1\0\0"),
        freeform_item,
    )
    metadata = read_mp4(io.BytesIO(make_mp4(struct.pack(">12xII", 100, 299), *items)))
    assert metadata.tags == {
        "title": ["é", ""],
        "tracknumber": ["3/12"],
        "discnumber": ["1"],
    }
    assert (metadata.raw_keys, metadata.duration_s) == (
        ["©nam", "trkn", "disk", "----:app:note"],
        2,
    )
    assert read_mp4(
        io.BytesIO(make_mp4(struct.pack(">B19xIQ", 1, 1 << 20, 1 << 33)))
    ) == ({}, [], None, 8192)


def test_parses_vorbis_comments_case_insensitively_and_across_pages():
    metadata = read_ogg(
        io.BytesIO(
            make_ogg(
                23_999, b"Title=a=b", b"TITLE=" + b"c" * 600, b"no value", b"comment="
            )
        )
    )
    assert metadata == (
        {"title": ["a=b", "c" * 600], "comment": [""]},
        ["Title", "TITLE", "comment"],
        None,
        2,
    )
    assert read_ogg(io.BytesIO(make_ogg(0))).duration_s is None


@pytest.mark.parametrize(
    ("reader", "content"),
    [
        (read_mp4, make_mp4(bytes(20), make_mp4_item("©nam", b"a"))),
        (read_ogg, make_ogg(0, b"a=b")),
    ],
    ids=["mp4", "ogg"],
)
def test_rejects_truncated_or_wrong_format_files(reader, content):
    for invalid_content in (
        make_mp3("a"),
        *(content[:size] for size in range(len(content))),
    ):
        with pytest.raises(ValueError):
            reader(io.BytesIO(invalid_content))


def write_files(root, files: dict[str, tuple[bytes, int]]) -> str:
    (root / ALBUM).mkdir(parents=True)
    for name, (content, mtime) in files.items():
        (root / ALBUM / name).write_bytes(content)
        os.utime(root / ALBUM / name, (mtime, mtime))
    return str(root)


@pytest.fixture
def states(tmp_path) -> list[str]:
    """Return the roots of a directory tree before and after a set of changes.

    ``kept.mp3`` has the same size and mtime in both, so its new title is only seen if the file is reread.
    """
    before = {
        "kept.mp3": (make_mp3("old"), 1),
        "retagged.mp3": (make_mp3("old"), 1),
        "gone.ogg": (make_ogg(8000), 1),
    }
    after = {
        "kept.mp3": (make_mp3("new"), 1),
        "retagged.mp3": (make_mp3("new"), 2),
        "new.ogg": (make_ogg(8000, b"title=new"), 2),
    }
    before["flaky.mp3"], after["flaky.mp3"] = (bytes(len(make_mp3("new"))), 1), (
        make_mp3("new"),
        1,
    )
    return [
        write_files(tmp_path / "before", before),
        write_files(tmp_path / "after", after),
    ]


def test_incremental_run_reads_only_new_changed_and_failed_files(
    spark, states, tmp_path
):
    scan_dir = str(tmp_path / "scan")
    tags_dir = str(tmp_path / "tags")
    for root in states:
        jobs.scan_folder(spark, root, scan_dir)
        result_df = jobs.read_library_tags(
            spark, scan_dir, tags_dir, music_dir=root, installments=2
        )
    assert [title for _, title in rows(result_df, "path", "title")] == [
        "new",
        "old",
        "new",
        "new",
    ]
    assert open_snapshot(spark, tags_dir)["raw_tags"].count() == 4


def test_rescan_recovers_from_failure_preserves_exceptions_and_matches_full_scan(
    spark, states, tmp_path
):
    catalog_dir = str(tmp_path / "catalog")
    full_scan_dir = str(tmp_path / "fresh")
    album_exception = ("A", "One", "Artist Mix", f"/music/{ALBUM}")
    assert set(rows(jobs.rescan_folder(spark, states[0], catalog_dir), "action")) == {
        ("added",)
    }
    with publish(spark, catalog_dir, open_snapshot(spark, catalog_dir)) as writer:
        writer.save(
            "exceptions",
            create_df(spark, get_schema_ddl("album_exceptions"), [album_exception]),
        )
    with stopped_at(catalog_dir, "read_files"):
        jobs.rescan_folder(spark, states[1], catalog_dir)
    assert rows(open_snapshot(spark, catalog_dir)["tracks"], "filename") == [
        ("gone",),
        ("kept",),
        ("retagged",),
    ]

    result = rows(
        jobs.rescan_folder(spark, states[1], catalog_dir),
        "action",
        "failed",
        "title",
        "duration_s",
    )
    assert result == [
        ("added", False, "new", 1),
        ("kept", False, "old", 3),
        ("removed", None, None, None),
        ("reread", False, "new", 3),
        ("retried", False, "new", 3),
    ]
    snapshot = open_snapshot(spark, catalog_dir)
    assert rows(snapshot["exceptions"]) == [album_exception]
    assert (
        snapshot.notes["files"] == {row[0]: 1 for row in result}
        and len(snapshot.notes["stage_seconds"]) == 4
    )

    jobs.rescan_folder(spark, states[1], full_scan_dir)
    assert_results_equal(
        snapshot["albums"], open_snapshot(spark, full_scan_dir)["albums"]
    )
    assert_results_equal(
        *(
            tables["tracks"].where("filename <> 'kept'")
            for tables in (snapshot, open_snapshot(spark, full_scan_dir))
        )
    )
