"""Tests for scanning real directories and reading tags. The MP3 bytes are synthetic, and some are deliberately corrupt."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratekeep.plans.catalog.jobs import catalog_tracks
from cratekeep.plans.ingest import jobs
from cratekeep.sources.id3 import TEXT_FRAMES, FileTags, read_id3
from cratekeep.sources.schemas import TABLE_SCHEMAS
from cratekeep.sources.snapshots import open_snapshot
from cratekeep.sources.tree import scan_tree
from tests.results import rows
from tests.shelf import JPEG, Shelf

CODECS = ("latin-1", "utf-16", "utf-16-be", "utf-8")
AUDIO_BYTES = b"\xff\xfb\x90\0"


def encode_synchsafe_int(value: int) -> bytes:
    return bytes(value >> shift & 0x7F for shift in (21, 14, 7, 0))


def encode_terminated_string(text: str, encoding: int) -> bytes:
    return text.encode(CODECS[encoding]) + (b"\0\0" if encoding in (1, 2) else b"\0")


def make_id3_frame(
    frame_id: str, payload: bytes, version: int = 4, flags: int = 0
) -> bytes:
    size = (
        encode_synchsafe_int(len(payload)) if version == 4 else len(payload).to_bytes(4)
    )
    return frame_id.encode() + size + flags.to_bytes(2) + payload


def make_text_frame(
    frame_id: str, *values: str, encoding: int = 3, version: int = 4
) -> bytes:
    return make_id3_frame(
        frame_id,
        bytes([encoding])
        + b"".join(encode_terminated_string(value, encoding) for value in values),
        version,
    )


def make_picture_frame(description: str, data: bytes, encoding: int = 0) -> bytes:
    return make_id3_frame(
        "APIC",
        bytes([encoding])
        + b"image/jpeg\0\3"
        + encode_terminated_string(description, encoding)
        + data,
    )


def make_id3_tag(*frames: bytes, version: int = 4, flags: int = 0) -> bytes:
    body = b"".join(frames)
    return b"ID3" + bytes([version, 0, flags]) + encode_synchsafe_int(len(body)) + body


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([3, 4]), st.integers(0, 3), st.integers(0, 20))
def test_text_frames_round_trip(data, version, encoding, padding):
    alphabet = st.characters(
        codec=CODECS[encoding], exclude_characters="\0\N{BYTE ORDER MARK}"
    )
    values_strategy = st.lists(st.text(alphabet, max_size=150), min_size=1, max_size=3)
    values_by_frame = data.draw(
        st.dictionaries(st.sampled_from(sorted(TEXT_FRAMES)), values_strategy)
    )
    frames = [
        make_text_frame(frame_id, *values, encoding=encoding, version=version)
        for frame_id, values in values_by_frame.items()
    ]
    parsed = read_id3(
        make_id3_tag(*frames, bytes(padding), version=version) + AUDIO_BYTES
    )
    assert parsed.tags == {
        TEXT_FRAMES[frame_id]: values for frame_id, values in values_by_frame.items()
    }
    assert parsed.raw_keys == list(values_by_frame)


@settings(deadline=None, database=None)
@given(
    st.sampled_from(["TIT2", "APIC", "COMM", "TXXX", "PRIV"]), st.binary(max_size=30)
)
def test_malformed_frame_payload_does_not_fail_parsing(frame_id, payload):
    assert read_id3(
        make_id3_tag(make_id3_frame(frame_id, payload), make_text_frame("TALB", "x"))
    ).tags["album"] == ["x"]


def test_first_duplicate_frame_is_used_and_legacy_year_frame_is_fallback():
    parsed = read_id3(
        make_id3_tag(
            make_text_frame("TYER", "1990"),
            make_text_frame("TDRC", "1991"),
            make_text_frame("TDRC", "1992"),
            make_picture_frame("back", b"other"),
            make_picture_frame("", b"\0" + JPEG, encoding=1),
            make_picture_frame("", b"later"),
            make_id3_frame("COMM", b"\0eng\0nice"),
        )
    )
    assert parsed.tags == {"date": ["1991"]}
    assert parsed.picture == ("image/jpeg", b"\0" + JPEG)
    assert parsed.raw_keys[3:] == ["APIC:back", "APIC:", "APIC:", "COMM::eng"]
    assert read_id3(make_id3_tag(make_text_frame("TYER", "1990"))).tags == {
        "date": ["1990"]
    }


def test_header_and_frame_flags_are_honoured():
    title_frame = make_text_frame("TIT2", "ÿa", encoding=0, version=3)
    tag_with_header_flags = make_id3_tag(
        (6).to_bytes(4) + bytes(6),
        title_frame.replace(b"\xff", b"\xff\0"),
        version=3,
        flags=0xC0,
    )
    tag_with_frame_flags = make_id3_tag(
        make_id3_frame("TIT2", encode_synchsafe_int(3) + b"\0\xff\0a", flags=0x03),
        make_id3_frame("TALB", b"\0zip", flags=0x08),
    )
    assert (
        read_id3(tag_with_header_flags).tags
        == read_id3(tag_with_frame_flags).tags
        == {"title": ["ÿa"]}
    )


@pytest.mark.parametrize(
    ("head", "reason"),
    [
        (b"", "no ID3"),
        (AUDIO_BYTES * 9, "no ID3"),
        (make_id3_tag(version=2), "no ID3"),
        (make_id3_tag(make_text_frame("TIT2", "abc"))[:-1], "cut off"),
        (make_id3_tag(make_text_frame("TIT2", "abc")[:-1]) + AUDIO_BYTES, "overruns"),
        (make_id3_tag(b"TIT2") + AUDIO_BYTES * 9, "overruns"),
    ],
)
def test_invalid_tags_raise_value_error(head, reason):
    with pytest.raises(ValueError, match=reason):
        read_id3(head)


def test_tag_extraction_records_failures_and_skips_already_processed_files(
    spark, tmp_path
):
    builder, out_dir = Shelf(), str(tmp_path / "out")
    builder.add(
        "mp3_heads",
        path="/inbox/a.mp3",
        head=make_id3_tag(
            make_text_frame("TIT2", "A", "B"), make_picture_frame("", JPEG)
        ),
    )
    builder.add("mp3_heads", path="/inbox/b.mp3", head=None)
    builder.add("mp3_heads", path="/inbox/c.mp3", head=make_id3_tag(bytes(8)))
    builder.add("mp3_heads", path="/inbox/d.ogg", head=b"first")
    readers = {
        ".ogg": lambda head: FileTags({"title": [head.decode()]}, [], duration_s=9)
    }
    expected = [
        ("/inbox/a.mp3", False, "A", False, len(JPEG)),
        ("/inbox/b.mp3", True, None, None, None),
        ("/inbox/c.mp3", False, None, False, None),
        ("/inbox/d.ogg", False, "first", False, None),
    ]
    columns = ("path", "failed", "title", "has_comment", "picture_bytes")
    assert (
        rows(
            jobs.extract_mp3_tags(
                spark, builder.write(tmp_path / "1"), out_dir, readers, 2
            ),
            *columns,
        )
        == expected
    )

    builder.tables["mp3_heads"][-1]["head"] = b"second"
    builder.add("mp3_heads", path="/inbox/e.ogg", head=b"\xff")
    result_df = jobs.extract_mp3_tags(
        spark, builder.write(tmp_path / "2"), out_dir, readers
    )
    assert rows(result_df, *columns) == [
        *expected,
        ("/inbox/e.ogg", True, None, None, None),
    ]
    raw_tags_df = open_snapshot(spark, out_dir)["raw_tags"]
    assert dict(raw_tags_df.dtypes) == TABLE_SCHEMAS["raw_tags"]
    assert rows(raw_tags_df, "path", "error")[-1][1].startswith("UnicodeDecodeError")


def test_most_sample_mp3_headers_are_readable(sample):
    files_pdf = sample.result("extract_mp3_tags").to_pandas()
    assert 0 < files_pdf.failed.mean() < 0.2
    assert (
        files_pdf[files_pdf.failed]
        .drop(columns=["path", "failed"])
        .isna()
        .all(axis=None)
    )


@pytest.fixture
def music(tmp_path) -> Path:
    root = tmp_path / "mount"
    file_contents = {
        "A/...And (1988) [MP3]/_b.mp3": make_id3_tag(make_text_frame("TIT2", "Bee"))
        + AUDIO_BYTES,
        "A/...And (1988) [MP3]/empty.mp3": b"",
        "A/...And (1988) [MP3]/.h.jpg": JPEG,
        "_B/a/b/c/d/é {x}*.txt": b"deep",
    }
    for relative_path, content in file_contents.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
        os.utime(root / relative_path, (1e9, 1e9))
    (root / "A/Empty").mkdir()
    (root / "A/loop").symlink_to(root)
    return root


@pytest.mark.parametrize("names_per_task", [2, 1000])
def test_scan_tree_matches_directory_walk(spark, music, names_per_task):
    walked_paths = [
        dirpath / name
        for dirpath, dirnames, filenames in music.walk()
        for name in dirnames + filenames
    ]
    expected = [
        (
            f"/music/{path.relative_to(music)}",
            path.name.startswith("."),
            None if is_dir else path.lstat().st_size,
        )
        for path in walked_paths
        for is_dir in [path.is_dir() and not path.is_symlink()]
    ]
    assert rows(
        scan_tree(spark, str(music), names_per_task), "path", "is_hidden", "size_bytes"
    ) == sorted(expected)


def test_scan_tree_raises_on_missing_mount(spark, tmp_path):
    with pytest.raises(Exception, match="No such file"):
        scan_tree(spark, str(tmp_path / "unmounted"))


def test_ingest_end_to_end_from_folder_scan_to_tracks(spark, music, tmp_path):
    (music / os.fsdecode(b"A/\xff.txt")).touch()
    out_dir = str(tmp_path / "scan")
    listing_df = jobs.scan_folder(spark, str(music), out_dir)
    assert dict(listing_df.dtypes) == TABLE_SCHEMAS["library_files"]
    assert ("_b.mp3", 3, datetime.fromtimestamp(1e9, UTC)) in rows(
        listing_df, "name", "depth", "modified"
    )
    assert rows(open_snapshot(spark, out_dir)["scan_failures"], "reason") == [
        ("the name is not UTF-8",)
    ]

    assert rows(
        jobs.read_library_tags(spark, out_dir, out_dir, music_dir=str(music)), "failed"
    ) == [(False,), (True,)]
    assert rows(catalog_tracks(spark, out_dir), "album", "tagname") == [
        ("...And", "Bee")
    ]
