"""Tests that shuffle volume scales with the rows a step touches, not library size. All names and tags are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from cratekeep.learning import genres
from cratekeep.operators import skew
from cratekeep.operators.catalog import rejected_paths
from cratekeep.operators.edits import apply_file_effects, compute_file_effects
from cratekeep.operators.events import (
    merge_latest_events,
    get_put_entries,
    get_latest_events,
)
from cratekeep.operators.library import Library
from cratekeep.operators.outages import Outage
from cratekeep.operators.renames import Relocation
from cratekeep.operators.worklists import build_artist_tag_worklist
from cratekeep.sources.snapshots import publish
from cratekeep.sources.workspace import materialize
from tests.results import iter_plan_nodes, rows, session_without_broadcast
from tests.shelf import Shelf

ALBUMS, TRACKS = 40, 20
NUM_FILES = ALBUMS * TRACKS


def make_album_path(album_number: int) -> str:
    return f"/music/A/No. {album_number} (2000) [MP3]"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write a library of mostly clean albums with one change or data quality issue of each kind."""
    builder = Shelf()
    for album_number in range(ALBUMS):
        builder.tracks(make_album_path(album_number), "title", *map(str, range(TRACKS)))
    builder.track(f"{make_album_path(0)}/guest.mp3", artist="B")
    builder.track(f"{make_album_path(0)}/Extras/outside.mp3")
    builder.track(f"{make_album_path(1)}/unlisted.mp3")
    builder.unlist(f"{make_album_path(1)}/unlisted.mp3")
    builder.edit_file(make_album_path(1), "rename", make_album_path(100))
    builder.edit_file(f"{make_album_path(2)}/1.mp3", "delete")
    builder.event(f"{make_album_path(3)}/1.mp3", "put", 1)
    builder.add("scan_failures", path=make_album_path(4), reason="timed out")
    return builder.write(tmp_path_factory.mktemp("clean"))


def get_shuffle_write_rows(df) -> int:
    """Return the total number of shuffle records written by the executed plan."""
    exchanges = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


@pytest.fixture
def shuffled_rows(spark, data_dir, monkeypatch):
    """Return a function that counts the rows shuffled by a step and its table writes with broadcast joins disabled.

    The function also asserts that the step returns the same rows as it does with plain joins.
    """
    session = session_without_broadcast(spark)
    original_write = DataFrameWriter.parquet
    shuffle_counts = []
    session.conf.set(skew.SLICE_ROWS_SETTING, str(2 * TRACKS))

    def count_and_write(writer, *args):
        if writer._spark is session:
            writer._df.toArrow()
            shuffle_counts.append(get_shuffle_write_rows(writer._df))
        original_write(writer, *args)

    def count_shuffled_rows(step) -> int:
        shuffle_counts.clear()
        result_df = step(Library.open(session, data_dir))
        assert rows(result_df) == rows(step(Library.open(spark, data_dir))) != []
        return sum(shuffle_counts) + get_shuffle_write_rows(result_df)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return count_shuffled_rows


def test_tracks_shuffle_listing_and_tags_once(shuffled_rows):
    assert shuffled_rows(lambda library: library.tracks) < 2.5 * NUM_FILES


def test_rename_shuffles_only_affected_folders(shuffled_rows):
    def build_relocation(library):
        return Relocation(
            library.files, library.tables["file_edits"].where("op = 'rename'")
        )

    assert (
        shuffled_rows(lambda library: build_relocation(library).listing()) < NUM_FILES
    )
    assert (
        shuffled_rows(lambda library: build_relocation(library).tags(library.tags))
        < NUM_FILES
    )


def test_read_after_upsert_shuffles_only_upserted_rows(shuffled_rows):
    def upsert_tags(library):
        with publish(library.tags.sparkSession, None) as draft:
            draft.save("tags", library.tags)
            draft.upsert(
                "tags",
                library.tags.where("endswith(path, '/1.mp3')").replace(200, 7),
                ["path"],
            )
        return draft["tags"]

    assert shuffled_rows(upsert_tags) < NUM_FILES / 4


def test_event_merge_shuffles_only_overridden_entries(shuffled_rows):
    def merge_events(library):
        latest_events_df = materialize(
            get_latest_events(library.tables["library_events"])
        )
        return merge_latest_events(
            library.files, latest_events_df, get_put_entries(latest_events_df)
        )

    assert shuffled_rows(merge_events) < NUM_FILES / 4


def test_library_subset_shuffles_only_its_own_files(shuffled_rows):
    def get_subset_tracks(library):
        return library.restricted_to(
            library.tables["library_events"].selectExpr("parent AS album_path")
        ).tracks

    assert shuffled_rows(get_subset_tracks) < NUM_FILES


def test_scan_merge_shuffles_only_rows_under_failed_paths(shuffled_rows):
    def merge_scan(library):
        return (
            Outage(library.tables["scan_failures"])
            .merge(library.tags, library.tags.replace(200, 7))
            .rows
        )

    assert shuffled_rows(merge_scan) < NUM_FILES


def test_rejected_paths_shuffle_listing_and_tags_once(shuffled_rows):
    assert shuffled_rows(rejected_paths) < 3 * NUM_FILES


def test_artist_tag_worklist_does_not_shuffle_clean_albums(spark, data_dir):
    worklist_df = build_artist_tag_worklist(
        Library.open(session_without_broadcast(spark), data_dir)
    )
    assert rows(worklist_df, "tagartist", "tracks", "artist_values") == [
        ("A", TRACKS, 2),
        ("B", 1, 2),
    ]
    assert get_shuffle_write_rows(worklist_df) < ALBUMS


def test_file_edits_shuffle_only_folders_and_edited_entries(shuffled_rows):
    def apply_edits(library):
        return apply_file_effects(
            library.files,
            compute_file_effects(library.files, library.tables["file_edits"]),
        )

    assert shuffled_rows(apply_edits) < NUM_FILES / 4


def test_broadcasting_common_token_weights_reduces_shuffle_and_preserves_sums(
    spark, monkeypatch
):
    session = session_without_broadcast(spark)
    shuffle_counts = []
    tokens_df = session.range(0, 2000, 1, 2).selectExpr(
        "string(id div 100) AS album_path", "string(id % 100) AS token"
    )
    weights_df = session.range(300).selectExpr(
        "string(id % 100) AS token", "string(id div 100) AS genre", "2L AS weight"
    )
    expected = sorted(
        (str(album), str(genre), 200, 100) for album in range(20) for genre in range(3)
    )
    for broadcast_limit in (0, 150, genres.BROADCAST_WEIGHTS):
        monkeypatch.setattr(genres, "BROADCAST_WEIGHTS", broadcast_limit)
        assert (
            rows(sums_df := genres.sum_album_token_weights(weights_df, tokens_df))
            == expected
        )
        shuffle_counts.append(get_shuffle_write_rows(sums_df))
    assert shuffle_counts[0] > 2000 > shuffle_counts[1] > 1000 and shuffle_counts[
        2
    ] == len(expected)
