"""Tests for saving the listing, tag and track tables with the same bucketing."""

import pytest

from cratekeep.operators.library import BucketedLibrary, Library, SavedCatalog
from cratekeep.plans.ingest.jobs import rescan_folder
from cratekeep.sources import snapshots
from cratekeep.sources.buckets import BucketSpec
from cratekeep.sources.snapshots import open_snapshot, publish, update_snapshot
from tests.results import (
    assert_results_equal,
    get_expected_result,
    iter_plan_nodes,
    rows,
    session_without_broadcast,
)
from tests.shelf import create_df
from tests.test_audio import write_files, make_mp3


def get_shuffled_columns(df) -> list[list[str]]:
    """Return the column names of each exchange in the DataFrame's query plan."""
    return [
        list(node.schema().fieldNames())
        for node in iter_plan_nodes(df)
        if node.nodeName().endswith("Exchange")
    ]


def test_bucketed_listing_tags_and_tracks_join_without_shuffle(spark, odd):
    session = session_without_broadcast(spark)
    snapshot = open_snapshot(session, odd.out_dir("catalog_bucketed"))
    snapshot.register_views()
    joined_df = session.sql(
        "SELECT * FROM library_files JOIN raw_tags USING (path) JOIN tracks USING (path)"
    )
    assert get_shuffled_columns(joined_df) == []
    assert rows(joined_df, "path") == rows(
        get_expected_result(odd.data_dir, "catalog_tracks"), "path"
    )
    assert get_shuffled_columns(SavedCatalog(snapshot).tracks) == []


def test_building_tracks_shuffles_only_paths_outside_albums(spark, odd):
    library = Library.open(
        session_without_broadcast(spark), odd.out_dir("catalog_bucketed")
    )
    assert isinstance(
        library.replacing(album_exceptions=library.exceptions), BucketedLibrary
    )
    assert get_shuffled_columns(library.tracks_with("picture")) == [["path"]]


def test_bucketed_catalog_matches_expected_tables(odd):
    snapshot = odd.saved("catalog_bucketed")
    for table in ("artists", "tracks", "errors", "exceptions", "rejects"):
        assert_results_equal(
            snapshot[table], get_expected_result(odd.data_dir, f"catalog_{table}")
        )
    assert_results_equal(
        snapshot["totals"], get_expected_result(odd.data_dir, "catalog_build")
    )


def test_upsert_preserves_bucketing_and_does_not_shuffle_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_INCREMENTS", 2)
    session = session_without_broadcast(spark)
    out_dir = str(tmp_path / "with a blank and 100%")
    expected = {key: "first" for key in range(20)}
    with publish(session, out_dir) as writer:
        writer.buckets = dict.fromkeys(("state", "other"), BucketSpec("id", 3))
        writer.save_all(
            state=create_df(session, "id long, value string", list(expected.items())),
            other=session.range(30),
        )
    for updates, deleted_id, num_increments in (
        ({1: "second", 25: "new"}, 2, 1),
        ({3: "third"}, 25, 0),
    ):
        with update_snapshot(session, out_dir) as writer:
            deletes_df = create_df(session, "id long", [(deleted_id,)])
            writer.upsert(
                "state",
                create_df(session, "id long, value string", list(updates.items())),
                ["id"],
                deletes_df,
            )
        expected = {
            key: value for key, value in expected.items() if key != deleted_id
        } | updates
        for read_session in (spark, session):
            snapshot = open_snapshot(read_session, out_dir)
            joined_df = snapshot["state"].join(snapshot["other"].hint("merge"), "id")
            assert rows(joined_df) == sorted(expected.items())
        assert len(snapshot.locations("state")) == 1 + num_increments
        assert len(get_shuffled_columns(joined_df)) == 2 * num_increments


def test_append_drops_bucketing_and_keeps_all_rows(spark, tmp_path):
    with publish(spark, str(tmp_path)) as writer:
        writer.buckets = {"log": BucketSpec("id", 2)}
        writer.save("log", spark.range(3))
        writer.append("log", spark.range(3, 5))
    assert (
        rows(writer["log"]) == [(i,) for i in range(5)]
        and writer.buckets_of("log") is None
    )


def test_rescan_preserves_bucketing(spark, tmp_path):
    catalog_dir = str(tmp_path / "catalog")
    files_before = {f"{i}.mp3": (make_mp3("old"), 1) for i in range(6)}
    files_after = {name: files_before[name] for name in list(files_before)[1:]} | {
        "5.mp3": (make_mp3("new"), 2)
    }
    rescan_folder(
        spark, write_files(tmp_path / "before", files_before), catalog_dir, buckets=3
    )
    rescan_folder(spark, write_files(tmp_path / "after", files_after), catalog_dir)
    snapshot = open_snapshot(spark, catalog_dir)
    assert {
        snapshot.buckets_of(name)
        for name in ("library_files", "raw_tags", "read_files", "tracks")
    } == {("path", 3)}
    assert rows(snapshot["tracks"], "filename", "tagname") == [
        *((str(n), "old") for n in range(1, 5)),
        ("5", "new"),
    ]


def test_bucketed_write_accepts_empty_table_and_rejects_glob_path(spark, tmp_path):
    bucket_spec = BucketSpec("id", 2)
    empty_df = spark.range(0)
    bucket_spec.write(bucket_spec.deal(empty_df), str(tmp_path / "plain"))
    assert bucket_spec.read(spark, str(tmp_path / "plain"), empty_df.schema).isEmpty()
    with pytest.raises(ValueError, match="pattern"):
        bucket_spec.write(empty_df, str(tmp_path / "[MP3]"))
