"""Tests for table scan counts and edge-case rows when applying edits. All libraries and edits are synthetic."""

import pytest

from cratekeep.operators.library import Library
from cratekeep.operators.renames import Relocation
from cratekeep.plans.edits.jobs import rescan_after_edits
from cratekeep.sources.snapshots import open_snapshot
from tests.reads import count_table_scans, recorded_scans
from tests.results import rows, session_without_broadcast
from tests.shelf import Shelf

OLD = "/music/A/Old (2000) [MP3]"
NEW = "/music/A/New (2000) [MP3]"
OTHER = "/music/B/Other (2000) [MP3]"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a library with a renamed album, a deleted file, stale tag rows, duplicate rows and null paths."""
    builder = Shelf()
    for path in (f"{OLD}/1.mp3", f"{OLD}/2.mp3", f"{OTHER}/twice.mp3"):
        builder.track(path)
    builder.repeat("library_files")
    builder.repeat("raw_tags")
    for path in (f"{OLD}/stale.mp3", f"{NEW}/1.mp3", None):
        builder.add("raw_tags", path=path)
    builder.excuse(OLD, "Artist Mix")
    builder.edit_file(OLD, "rename", NEW)
    builder.repeat("file_edits")
    builder.edit_file(f"{OLD}/2.mp3", "delete")
    builder.edit_file(None, "delete")
    return builder.write(tmp_path_factory.mktemp("edited"))


def test_rescan_reuses_counts_and_reads_no_input_on_rerun(spark, data_dir, tmp_path):
    session = session_without_broadcast(spark)
    with recorded_scans(session) as scans:
        rescan_after_edits(session, data_dir, str(tmp_path))
    snapshot = open_snapshot(session, str(tmp_path))
    assert rows(snapshot["raw_tags"], "path") == [
        (None,),
        (f"{NEW}/1.mp3",),
        *2 * [(f"{OTHER}/twice.mp3",)],
    ]
    assert rows(snapshot["obsolete_exceptions"], "path", "new_path") == [(OLD, NEW)]
    assert 0 < count_table_scans(scans, "raw_keys") <= 7
    assert count_table_scans(scans, "depth", lacking="new_parent") <= 23

    with recorded_scans(session) as scans:
        rescan_after_edits(session, data_dir, str(tmp_path))
    assert (
        count_table_scans(scans, "raw_keys") == count_table_scans(scans, "depth") == 0
    )


def test_relocation_resolves_paths_once_for_moves_listing_and_tags(spark, data_dir):
    session = session_without_broadcast(spark)
    library = Library.open(session, data_dir)
    with recorded_scans(session) as scans:
        relocation = Relocation(
            library.files,
            library.tables["file_edits"].where("op = 'rename'").distinct(),
        )
        moves_df = relocation.moves("is_dir")
        listing_df = relocation.listing()
        tags_df = relocation.tags(library.tags)
    assert rows(listing_df, "path") == sorted(
        (path.replace(OLD, NEW),) for (path,) in rows(library.files, "path")
    )
    assert rows(moves_df) == [(OLD, NEW, 1)]
    moved_rows = [
        (f"{NEW}/1.mp3", 200),
        (f"{NEW}/2.mp3", 200),
        (f"{NEW}/stale.mp3", None),
    ]
    assert rows(tags_df, "path", "duration_s") == [
        (None, None),
        *moved_rows,
        *2 * [(f"{OTHER}/twice.mp3", 200)],
    ]
    assert count_table_scans(scans, "depth", lacking="new_parent") == 2
