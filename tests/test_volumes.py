"""Tests for listing and reading music files by URI, and for reader memory usage. All files are synthetic."""

import io
import os
import random
import struct
import tracemalloc

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from cratekeep.plans.ingest.jobs import rescan_folder
from cratekeep.sources import audio, schemas, tag_reader, volumes
from cratekeep.sources.id3 import FileTags
from cratekeep.sources.snapshots import open_snapshot
from cratekeep.sources.tree import scan_tree
from cratekeep.sources.volumes import RangedFile, UriVolume
from tests.results import assert_results_equal, rows
from tests.shelf import JPEG, MIB, create_arrow_table, create_df
from tests.test_audio import (
    LOW_BITRATE_FRAME,
    make_mp4_box,
    make_mp4_item,
    make_mp3,
    make_mp4,
    make_ogg,
    make_xing_frame,
)
from tests.test_ingest import make_picture_frame, make_id3_tag

ALBUM = "É/...100% (2001) [MP3]"
FILES = {
    f"{ALBUM}/_1.mp3": make_id3_tag(make_picture_frame("", JPEG * 9000))
    + LOW_BITRATE_FRAME * 125,
    f"{ALBUM}/2 #?.m4a": make_mp4(
        struct.pack(">12xII", 100, 299), make_mp4_item("©nam", b"two")
    ),
    f"{ALBUM}/3%20.ogg": make_ogg(8000, b"title=three"),
    f"{ALBUM}/empty.mp3": b"",
    f"{ALBUM}/.hidden.jpg": JPEG,
    "B/a/b/c/{deep}*.txt": b"text",
}


@pytest.fixture
def music(tmp_path):
    root = tmp_path / "my [music]"
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "B/Empty").mkdir()
    return root


def make_remote_volume(root) -> UriVolume:
    """Simulate a remote volume by exposing a local folder only through Arrow's generic file system interface."""
    return UriVolume(root.name, SubTreeFileSystem(str(root.parent), LocalFileSystem()))


class RequestRecorder:
    """Fake remote file that records the size of each read request."""

    def __init__(self, content: bytes):
        self._file = pa.BufferReader(content)
        self.sizes = []
        self.size, self.close = self._file.size, self._file.close

    def read_at(self, size: int, offset: int) -> bytes:
        self.sizes.append(size)
        return self._file.read_at(size, offset)


def test_uri_listing_matches_mounted_listing(spark, music):
    assert_results_equal(
        scan_tree(spark, make_remote_volume(music), names_per_task=2),
        scan_tree(spark, str(music)),
    )
    (music / "B/loop").symlink_to(music)
    (music / os.fsdecode(b"B/\xff.txt")).touch()
    mounted_listing = scan_tree(spark, str(music)).toArrow()
    assert len(mounted_listing) == 15
    for uri in (music.as_uri(), f"file:{music.parent}/my [music]/"):
        assert_results_equal(scan_tree(spark, uri), mounted_listing)


def test_missing_root_uri_raises_error(spark, tmp_path):
    with pytest.raises(Exception, match="No such file"):
        scan_tree(spark, (tmp_path / "no bucket").as_uri())


def test_uri_tags_match_mounted_tags(spark, music):
    paths_df = create_df(
        spark,
        "path string",
        [(f"/music/{name}",) for name in [*list(FILES)[:4], "vanished.mp3"]],
    )
    mounted_df, *uri_dfs = (
        tag_reader.read_tags_from_files(paths_df, root, {}).selectExpr(
            "* EXCEPT (error)", "error IS NULL AS readable"
        )
        for root in (str(music), music.as_uri(), make_remote_volume(music))
    )
    assert rows(mounted_df, "duration_s") == [(None,), (None,), (1,), (2,), (3,)]
    for uri_df in uri_dfs:
        assert_results_equal(uri_df, mounted_df)


def test_builds_catalog_from_uri(spark, music, tmp_path):
    rescan_folder(spark, music.as_uri(), str(tmp_path / "catalog"))
    tracks_df = open_snapshot(spark, str(tmp_path / "catalog"))["tracks"]
    assert rows(tracks_df, "album", "tagname") == [
        ("...100%", None),
        ("...100%", "three"),
        ("...100%", "two"),
    ]


def test_ranged_file_matches_bytesio_on_random_seeks_and_reads():
    rng = random.Random(9)
    content = rng.randbytes(5 * volumes.INITIAL_RANGE_BYTES)
    ranged_file = RangedFile(RequestRecorder(content))
    reference_file = io.BytesIO(content)
    for _ in range(500):
        if rng.random() < 0.3:
            seek_args = rng.choice(
                [
                    (rng.randrange(len(content) + 9),),
                    (-9, io.SEEK_END),
                    (7, io.SEEK_CUR),
                ]
            )
            assert ranged_file.seek(*seek_args) == reference_file.seek(*seek_args)
        size = rng.choice([-1, 0, 1, 1000, 40_000, 100_000])
        assert (ranged_file.read(size), ranged_file.tell()) == (
            reference_file.read(size),
            reference_file.tell(),
        )


NUM_FRAMES = 100_000
LONG_FILES = {
    "mp3": (
        audio.read_mp3,
        make_mp3(
            "a",
            make_xing_frame(NUM_FRAMES, 96 * (NUM_FRAMES + 1))
            + LOW_BITRATE_FRAME * NUM_FRAMES,
        ),
    ),
    "m4a": (
        audio.read_mp4,
        make_mp4_box("ftyp")
        + make_mp4_box("mdat", bytes(96 * NUM_FRAMES))
        + make_mp4(struct.pack(">12xII", 1, 2400)),
    ),
    "ogg": (
        audio.read_ogg,
        make_ogg(0) + bytes(96 * NUM_FRAMES) + make_ogg(2400 * 8000)[-29:],
    ),
}


@pytest.mark.parametrize("suffix", LONG_FILES)
def test_fetches_only_head_and_tail_of_long_file(suffix):
    read_audio, content = LONG_FILES[suffix]
    recorder = RequestRecorder(content)
    assert read_audio(RangedFile(recorder)).duration_s == 2400
    assert len(recorder.sizes) <= 2 and sum(recorder.sizes) < len(content) / 50


def test_full_frame_scan_uses_few_range_requests_of_bounded_size():
    recorder = RequestRecorder(make_mp3("a", LOW_BITRATE_FRAME * NUM_FRAMES))
    assert audio.read_mp3(RangedFile(recorder)).duration_s == 2400
    assert len(recorder.sizes) < 10 and max(recorder.sizes) <= volumes.MAX_RANGE_BYTES


@pytest.mark.usefixtures("spark")
def test_batches_with_large_pictures_are_flushed_to_bound_worker_memory():
    def fake_read_tags(path: str) -> FileTags:
        return FileTags({}, ["APIC:"], ("image/jpeg", bytes(3 * MIB)))

    files = ({"path": str(i)} for i in range(256))
    schema = create_arrow_table([], schemas.get_schema_ddl("raw_tags")).schema
    tracemalloc.start()
    try:
        batch_sizes = [
            (len(batch), batch.nbytes)
            for batch in tag_reader.iter_tag_batches(files, fake_read_tags, schema)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(num_rows for num_rows, _ in batch_sizes) == 256
    assert (
        max(num_bytes for _, num_bytes in batch_sizes)
        < tag_reader.BATCH_BYTES + 3 * MIB
    )
    assert peak_bytes < 4 * tag_reader.BATCH_BYTES
