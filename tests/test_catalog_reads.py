"""Tests for table scan counts and edge-case rows when building and merging a catalog. All data is synthetic."""

import pytest

from cratekeep.operators.catalog import build_album_table
from cratekeep.operators.library import Library
from cratekeep.operators.outages import Outage
from cratekeep.plans.catalog.publishing import save_full_catalog
from cratekeep.sources.schemas import get_schema_ddl
from cratekeep.sources.snapshots import publish
from cratekeep.sources.workspace import materialize
from tests.reads import count_table_scans, recorded_scans
from tests.results import rows, session_without_broadcast
from tests.shelf import Shelf, create_df

ALBUM = "/music/A/First (2000) [MP3]"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a library with a duplicate file row, null flags, and tag rows for a folder missing from the listing."""
    builder = Shelf()
    builder.tracks(ALBUM, "title", *"abcde")
    builder.repeat("library_files")
    builder.repeat("raw_tags")
    for name, is_hidden in (
        ("cover.jpg", False),
        ("back.jpg", True),
        ("unsure.jpg", None),
    ):
        builder.file(f"{ALBUM}/{name}", hidden=is_hidden)
    builder.file("/music/A/loose.mp3")
    builder.add("library_files", path="nowhere.jpg", name="nowhere.jpg", depth=3)
    for path in (None, *(f"/music/Gone/{i}.mp3" for i in range(5))):
        builder.add("raw_tags", path=path)
    return builder.write(tmp_path_factory.mktemp("counted"))


def test_full_catalog_computes_folder_counts_in_one_pass(spark, data_dir):
    session = session_without_broadcast(spark)
    with recorded_scans(session) as scans, publish(session, None) as writer:
        save_full_catalog(writer, Library.open(session, data_dir))
    assert count_table_scans(scans, "raw_keys") == 3
    assert count_table_scans(scans, "depth") <= 11


def test_precomputed_folder_counts_match_separately_computed_counts(crowded, data_dir):
    baseline = Library.open(crowded, data_dir)
    precomputed = Library.open(crowded, data_dir).storing_folder_counts()
    assert rows(precomputed.hot_folders.table) == rows(baseline.hot_folders.table)
    assert rows(precomputed.routing.hot.table) == rows(baseline.routing.hot.table)
    assert rows(precomputed.image_counts) == rows(baseline.image_counts)
    assert (
        rows(build_album_table(precomputed)) == rows(build_album_table(baseline)) != []
    )


def test_empty_library_has_no_folder_counts(spark, tmp_path):
    library = Library.open(spark, Shelf().write(tmp_path)).storing_folder_counts()
    assert not library.hot_folders
    assert rows(library.entry_counts) == rows(library.image_counts) == []


def test_merge_combines_folder_and_failure_lookups_and_preserves_edge_case_rows(spark):
    session = session_without_broadcast(spark)
    failed_paths = [
        "/music/A",
        "/music/A/x",
        "/music/B/1",
        "/music/B/2",
        "/music/C",
        None,
    ]
    outage = Outage(
        create_df(
            session,
            get_schema_ddl("scan_failures"),
            [(path, None) for path in failed_paths],
        )
    )
    retained_paths = ["/music/A/x", "/music/A/x/1", "/music/B/1"]
    replaced_paths = ["/music/A", "/music/B/2", "/music/B/3", None, ""]
    accepted_paths = ["/music/A", "/music/B/2", "/music/C", None, "no slash"]
    ignored_paths = ["/music/A/x", "/music/A/y"]
    saved_df, scanned_df = (
        materialize(
            create_df(
                session,
                "path string, age string",
                2 * [(path, source) for path in paths],
            )
        )
        for paths, source in (
            (retained_paths + replaced_paths, "saved"),
            (accepted_paths + ignored_paths, "scanned"),
        )
    )
    with recorded_scans(session) as scans:
        merged = outage.merge(saved_df, scanned_df)
    expected = [(path, "saved") for path in retained_paths] + [
        (path, "scanned") for path in accepted_paths
    ]
    assert rows(merged.rows) == rows(
        create_df(session, "path string, age string", 2 * expected)
    )
    assert rows(merged.carried) == list(
        zip(retained_paths, ["/music/A", "/music/A", "/music/B/1"], strict=True)
    )
    assert count_table_scans(scans, "age") == 5
