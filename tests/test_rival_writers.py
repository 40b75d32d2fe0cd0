"""Tests for concurrent writes to the same folder. All albums and exceptions are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Barrier
from unittest.mock import patch

import pytest

from cratekeep.plans.catalog.jobs import catalog_build
from cratekeep.plans.catalog.publishing import add_exceptions
from cratekeep.sources.schemas import get_schema_ddl
from cratekeep.sources.snapshots import (
    Draft,
    StaleSnapshotError,
    open_snapshot,
    update_snapshot,
)
from cratekeep.sources.storage import Storage
from tests.results import rows
from tests.shelf import create_df
from tests.test_catalog import ONE, TWO, make_two_album_library


def create_exceptions_df(spark, *albums: str):
    return create_df(
        spark,
        get_schema_ddl("album_exceptions"),
        [(None, None, "Artist Mix", album) for album in albums],
    )


@contextmanager
def overtaken(folder: str, rival):
    """Simulate a concurrent write by calling `rival` just before the block's first commit to `folder`."""
    original_commit = Draft._commit
    pending_writers = [rival]

    def commit_after_concurrent_write(draft: Draft) -> None:
        if draft._folder == folder and pending_writers:
            pending_writers.pop()()
        original_commit(draft)

    with patch.object(Draft, "_commit", commit_after_concurrent_write):
        yield


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    storage, barrier = Storage(spark), Barrier(8)

    def try_create(writer_id: int) -> bool:
        barrier.wait()
        try:
            storage.create_text(
                str(tmp_path / f"claim {writer_id // 8}"), str(writer_id)
            )
        except FileExistsError:
            return False
        return True

    with ThreadPoolExecutor(8) as executor:
        successful_ids = [
            writer_id
            for writer_id, created in enumerate(executor.map(try_create, range(80)))
            if created
        ]
    assert [
        storage.read_text(str(file)) for file in sorted(tmp_path.iterdir())
    ] == list(map(str, successful_ids))


@pytest.mark.parametrize("earlier", [0, 1], ids=["new folder", "used folder"])
def test_stale_draft_is_rejected_and_preserves_concurrent_commit(
    spark, tmp_path, earlier
):
    folder = str(tmp_path)
    for _ in range(earlier):
        add_exceptions(spark, folder, create_exceptions_df(spark))
    with pytest.raises(StaleSnapshotError), update_snapshot(
        spark, folder
    ) as stale_draft:
        stale_draft.save("exceptions", create_exceptions_df(spark, ONE))
        add_exceptions(spark, folder, create_exceptions_df(spark, TWO))
    snapshot = open_snapshot(spark, folder)
    assert rows(snapshot["exceptions"], "path") == [(TWO,)]
    assert len(snapshot.obsolete_folders()) == earlier + 1


def test_concurrent_add_exceptions_preserves_both_writes(spark, tmp_path):
    folder = str(tmp_path)
    with overtaken(
        folder, lambda: add_exceptions(spark, folder, create_exceptions_df(spark, TWO))
    ):
        add_exceptions(spark, folder, create_exceptions_df(spark, ONE))
    assert rows(open_snapshot(spark, folder)["exceptions"], "path") == [(ONE,), (TWO,)]


def test_rebuild_merges_concurrently_added_exceptions_without_rewriting_tracks(
    spark, tmp_path
):
    folder = str(tmp_path / "catalog")
    builder = make_two_album_library()
    builder.excuse(ONE, "Artist Mix")
    with overtaken(
        folder,
        lambda: add_exceptions(
            spark,
            folder,
            create_exceptions_df(spark, TWO, "/music/A/Gone (1999) [MP3]"),
        ),
    ):
        totals_df = catalog_build(spark, builder.write(tmp_path / "data"), folder)
    snapshot = open_snapshot(spark, folder)
    assert rows(snapshot["exceptions"], "path") == [(ONE,), (TWO,)]
    assert rows(totals_df, "tracks", "exceptions") == [(3, 2)]
    assert snapshot.number == 2 and snapshot.locations("tracks")[0].startswith(
        f"{folder}/00000001-"
    )


def test_rebuild_is_rejected_after_concurrent_write_to_tracks(spark, tmp_path):
    folder = str(tmp_path / "catalog")

    def write_conflicting_tracks() -> None:
        with update_snapshot(spark, folder) as draft:
            draft.save("tracks", spark.range(1))

    with overtaken(folder, write_conflicting_tracks), pytest.raises(
        StaleSnapshotError, match="tracks"
    ):
        catalog_build(spark, make_two_album_library().write(tmp_path / "data"), folder)
    assert open_snapshot(spark, folder).number == 1
