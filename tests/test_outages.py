"""Tests for scans that fail to read some folders. All libraries and failures are synthetic."""

import errno
from pathlib import Path

import pytest

from cratekeep.operators.outages import Outage
from cratekeep.plans.catalog.jobs import IncompleteScan, catalog_build, merge_scan
from cratekeep.plans.catalog.publishing import add_exceptions
from cratekeep.plans.ingest.jobs import read_library_tags, rescan_folder, scan_folder
from cratekeep.sources.schemas import get_schema_ddl
from cratekeep.sources.snapshots import open_snapshot
from cratekeep.sources.volumes import MountedVolume
from tests.results import assert_unique_paths, rows, stopped_at
from tests.shelf import Shelf, create_df
from tests.test_audio import make_mp3

DARK = "/music/A/Dark (2000) [MP3]"
GONE = "/music/A/Gone (2000) [MP3]"
NEIGHBOUR, DELETED, NEW = (
    f"/music/AB/{title} (2000) [MP3]" for title in ("Neighbour", "Deleted", "New")
)
PERSISTED_TABLES = (
    "library_files",
    "raw_tags",
    "artists",
    "albums",
    "tracks",
    "exceptions",
    "outages",
    "totals",
)


def library(*albums: str, title: str = "old") -> Shelf:
    builder = Shelf()
    for album in albums:
        builder.tracks(album, "title", title, title)
    return builder


def collect_tables(
    spark, catalog_dir: str, table_names=PERSISTED_TABLES
) -> dict[str, list[tuple]]:
    snapshot = open_snapshot(spark, catalog_dir)
    return {name: rows(snapshot[name]) for name in table_names}


def test_merge_uses_saved_rows_under_failed_paths_and_scanned_rows_elsewhere(crowded):
    hot_paths = [f"/music/A/x/{i}" for i in range(9)]
    saved = [
        *hot_paths,
        "/music/A",
        "/music/A/x",
        "/music/AB/1",
        "/music/%/1",
        "/music/B/1",
        "/music/B/2",
        "no slash",
    ]
    scanned = [
        "/music/A",
        "/music/A/x",
        "/music/A/seen before the error",
        "/music/AB/2",
        "/music/B/2",
    ]
    failed = [
        "/music/A",
        "/music/A/",
        "/music/A/x",
        "/music/A/x/1",
        "/music/B/1",
        "/music/B/2",
        "/music/_",
        None,
    ]
    outage = Outage(
        create_df(
            crowded,
            get_schema_ddl("scan_failures"),
            [(path, "timed out") for path in failed],
        )
    )
    versions = (
        [(path, source) for path in paths]
        for paths, source in ((saved, "saved"), (scanned, "scanned"))
    )
    merged = outage.merge(
        *(
            create_df(crowded, "path string, age string", version)
            for version in versions
        )
    )

    carried_rows = [
        (path, "saved") for path in (*hot_paths, "/music/A/x", "/music/B/1")
    ]
    assert rows(merged.rows) == sorted(
        [*carried_rows, *((path, "scanned") for path in ("/music/A", *scanned[3:]))]
    )
    assert rows(outage.report(merged.carried), "path", "carried") == [
        ("/music/A", 10),
        ("/music/A/x", 0),
        ("/music/A/x/1", 0),
        ("/music/B/1", 1),
        ("/music/B/2", 0),
        ("/music/_", 0),
    ]


def test_merge_scan_applies_deletions_but_carries_unreadable_rows_until_complete_scan(
    spark, tmp_path
):
    catalog_dir = str(tmp_path / "catalog")
    before_outage = library(DARK, GONE, NEIGHBOUR, DELETED)
    for album in (DARK, GONE, DELETED):
        before_outage.excuse(album, "Artist Mix")
    merge_scan(spark, before_outage.write(tmp_path / "before"), catalog_dir)

    during_outage = library(NEIGHBOUR, NEW)
    during_outage.folder("/music/A")
    during_outage.add("scan_failures", path="/music/A", reason="Input/output error")
    with stopped_at(catalog_dir, "raw_tags"):
        merge_scan(spark, during_outage.write(tmp_path / "during"), catalog_dir)
    assert open_snapshot(spark, catalog_dir).number == 1
    assert rows(merge_scan(spark, str(tmp_path / "during"), catalog_dir)) == [
        (DARK, "carried", "/music/A", 2, 1, 8.0),
        (GONE, "carried", "/music/A", 2, 1, 8.0),
        (DELETED, "removed", None, 0, 0, None),
        (NEIGHBOUR, "scanned", None, 2, 0, 8.0),
        (NEW, "added", None, 2, 0, 8.0),
    ]
    merged_tables = collect_tables(spark, catalog_dir)
    assert merged_tables["outages"] == [("/music/A", "Input/output error", 6)]
    assert_unique_paths(open_snapshot(spark, catalog_dir))
    merge_scan(spark, str(tmp_path / "during"), catalog_dir)
    assert collect_tables(spark, catalog_dir) == merged_tables

    merge_scan(spark, library(DARK, title="new").write(tmp_path / "after"), catalog_dir)
    snapshot = open_snapshot(spark, catalog_dir)
    assert rows(snapshot["tracks"], "album_path", "tagname") == [(DARK, "new")] * 2
    assert (
        rows(snapshot["exceptions"], "path") == [(DARK,)]
        and snapshot["outages"].isEmpty()
    )


def test_rejects_incomplete_scan_without_saved_scan_to_fall_back_on(spark, tmp_path):
    catalog_dir = str(tmp_path / "catalog")
    before_outage = library(DARK, NEIGHBOUR)
    during_outage = library(NEIGHBOUR)
    before_outage.excuse(DARK, "Artist Mix")
    during_outage.add("scan_failures", path="/music/A", reason="Input/output error")
    catalog_build(spark, before_outage.write(tmp_path / "before"), catalog_dir)
    for job in (catalog_build, merge_scan):
        with pytest.raises(IncompleteScan, match="/music/A"):
            job(spark, during_outage.write(tmp_path / job.__name__), catalog_dir)
    assert rows(open_snapshot(spark, catalog_dir)["exceptions"], "path") == [(DARK,)]


def make_failing_volume(
    root: Path, unlistable_folder: str, inaccessible_file: str
) -> MountedVolume:
    """Return a volume that raises an I/O error when listing one folder, describing one file, or opening any file."""

    class FailingVolume(MountedVolume):
        def children(self, folder):
            return (
                self.open(folder)
                if folder == unlistable_folder
                else super().children(folder)
            )

        def describe(self, relative_path):
            return (
                self.open(relative_path)
                if relative_path == inaccessible_file
                else super().describe(relative_path)
            )

        def open(self, relative_path):
            raise OSError(errno.EIO, "Input/output error")

    return FailingVolume(str(root))


@pytest.fixture
def root(tmp_path) -> Path:
    for path, content in {
        f"{DARK}/1.mp3": make_mp3("a"),
        f"{DARK}/broken.mp3": b"",
        f"{NEIGHBOUR}/1.mp3": make_mp3("b"),
    }.items():
        (file := tmp_path / path[1:]).parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    return tmp_path / "music"


def test_rescan_preserves_catalog_during_and_after_outage(spark, root, tmp_path):
    catalog_dir = str(tmp_path / "catalog")
    rescan_folder(spark, str(root), catalog_dir)
    add_exceptions(
        spark,
        catalog_dir,
        create_df(
            spark,
            get_schema_ddl("album_exceptions"),
            [("A", "Dark", "Artist Mix", DARK)],
        ),
    )
    table_names = ("library_files", "raw_tags", "tracks", "exceptions")
    baseline = collect_tables(spark, catalog_dir, table_names)

    result = rescan_folder(
        spark,
        make_failing_volume(root, "/A", f"{NEIGHBOUR.removeprefix('/music')}/1.mp3"),
        catalog_dir,
    )
    assert rows(result, "action") == [("carried",)] * 3
    assert rows(open_snapshot(spark, catalog_dir)["outages"], "carried") == [(1,), (3,)]
    assert collect_tables(spark, catalog_dir, table_names) == baseline

    assert rows(rescan_folder(spark, str(root), catalog_dir), "action") == [
        ("kept",),
        ("kept",),
        ("retried",),
    ]
    assert collect_tables(spark, catalog_dir, table_names) == baseline


def test_separate_scan_read_and_merge_jobs_preserve_tags_and_support_rescan(
    spark, root, tmp_path
):
    scan_dir, tags_dir, catalog_dir = (
        str(tmp_path / name) for name in ("scan", "tags", "catalog")
    )
    scan_folder(spark, str(root), scan_dir)
    read_library_tags(spark, scan_dir, tags_dir, music_dir=str(root))
    merge_scan(spark, f"{scan_dir},{tags_dir}", catalog_dir)
    baseline = collect_tables(spark, tags_dir, ["raw_tags"])

    scan_folder(spark, make_failing_volume(root, "/A", ""), scan_dir)
    read_library_tags(
        spark, scan_dir, tags_dir, music_dir=make_failing_volume(root, "/A", "")
    )
    assert collect_tables(spark, tags_dir, ["raw_tags"]) == baseline
    assert rows(rescan_folder(spark, str(root), catalog_dir), "action") == [
        ("kept",),
        ("kept",),
        ("retried",),
    ]
