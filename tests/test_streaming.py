"""Tests that streaming results are independent of arrival order, duplicates, batch boundaries and restarts."""

import os
from concurrent.futures import wait
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from cratekeep.operators import events
from cratekeep.registry import JOBS
from cratekeep.session import ROCKSDB_STATE_STORE
from cratekeep.sources.snapshots import open_snapshot, publish
from cratekeep.streaming import runner
from tests import odd_library
from tests.odd_library import EDITED, WATCHED
from tests.results import (
    assert_results_equal,
    get_expected_result,
    iter_plan_nodes,
    rows,
)
from tests.shelf import Shelf, at, write_rows

STREAMING_JOBS = [job for job in JOBS if job.startswith("stream_")]
STREAMED_TABLES = ("library_events", "tag_edits", "review_decisions")


def write_stream_batch(
    input_dir: Path, builder: Shelf, batch_id: int, row_slice: slice
) -> None:
    """Add a file to each streamed table. Later batches get mtimes that are years older, simulating a backup restore."""
    for table in STREAMED_TABLES:
        file_path = input_dir / f"{table}.parquet" / f"{batch_id}.parquet"
        write_rows(file_path, table, builder.tables[table][row_slice])
        os.utime(file_path, (0, 1e9 - batch_id * 1e8))


@pytest.fixture(scope="module")
def piecemeal(spark, odd, pool, tmp_path_factory):
    """Run each job in three increments of every third row, using the RocksDB state store as on a cluster."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE
    )

    def run_incrementally(job: str, job_dir: Path):
        for batch_id, offset in enumerate((1, 2, 0)):
            write_stream_batch(
                job_dir, odd_library.build(), batch_id, slice(offset, None, 3)
            )
            result_df = JOBS[job](
                session, f"{job_dir},{odd.data_dir}", str(job_dir / "out")
            )
        return result_df, open_snapshot(session, str(job_dir / "out"))

    return {
        job: pool.submit(run_incrementally, job, tmp_path_factory.mktemp(job))
        for job in STREAMING_JOBS
    }


@pytest.mark.parametrize("stream", STREAMING_JOBS)
def test_result_is_independent_of_arrival_order(piecemeal, odd, stream):
    assert_results_equal(
        piecemeal[stream].result()[0], get_expected_result(odd.data_dir, stream)
    )


def test_invalid_rows_are_quarantined_and_failed_edits_are_saved_for_retry(piecemeal):
    assert rows(piecemeal["stream_listing_merge"].result()[1]["quarantine"], "op") == [
        (None,),
        ("PUT",),
    ]
    assert piecemeal["stream_review_state"].result()[1]["quarantine"].count() == 4
    confirmations_df, snapshot = piecemeal["stream_edit_confirmations"].result()
    assert rows(snapshot["retries"], "seq") == rows(
        confirmations_df.where("status <> 'confirmed'"), "seq"
    )


def test_edit_status_uses_first_readable_put_within_one_hour(odd):
    statuses = [
        status
        for _, status in odd.of("stream_edit_confirmations", EDITED, "seq", "status")
    ]
    assert statuses == ["confirmed", "contradicted", "unseen", "unseen", "confirmed"]


def test_gap_of_exactly_ten_minutes_does_not_close_session_window(odd):
    windows = [
        row[1:]
        for row in rows(odd.result("stream_rescan_triggers"))
        if row[0] == WATCHED
    ]
    assert windows[:2] == [
        (at(0), at(1200), 2, 1, 2),
        (at(1800.000001), at(1800.000001), 1, 1, 1),
    ]


def test_late_event_merges_two_session_windows(spark, tmp_path):
    builder = Shelf()
    for seconds in (100, 1200, 650):
        builder.event(f"{WATCHED}/1.mp3", "put", seconds)
    for batch_id, (row_slice, expected_windows) in enumerate(
        [(slice(2), [(at(100), 1), (at(1200), 1)]), (slice(3), [(at(100), 3)])]
    ):
        write_stream_batch(tmp_path, builder, batch_id, row_slice)
        result_df = JOBS["stream_rescan_triggers"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert rows(result_df, "first_time", "puts") == expected_windows


def test_artist_totals_are_removed_when_last_file_is_deleted(spark, tmp_path):
    builder = Shelf()
    builder.event("/music/Fleeting/1.mp3", "put", 1)
    builder.event("/music/Fleeting/1.mp3", "delete", 2)
    data_dir = f"{tmp_path},{Shelf().write(tmp_path / 'empty')}"
    for batch_id, expected_count in enumerate([1, 0]):
        write_stream_batch(tmp_path, builder, batch_id, slice(batch_id, batch_id + 1))
        assert (
            JOBS["stream_artist_tallies"](
                spark, data_dir, str(tmp_path / "out")
            ).count()
            == expected_count
        )


def test_stream_fails_when_existing_output_has_no_checkpoint(spark, odd_dir, tmp_path):
    with publish(spark, str(tmp_path)) as draft:
        draft.notes["batch"] = 3
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        JOBS["stream_daily_activity"](spark, odd_dir, str(tmp_path))


@pytest.fixture(scope="module")
def interrupted(spark, odd_dir, pool, tmp_path_factory):
    """Run each job on two batches, injecting one failure just before the first is published and one just after."""
    root = tmp_path_factory.mktemp("interrupted")
    pending_failures = {
        str(root / job / "out"): ["after", "before"] for job in STREAMING_JOBS
    }

    @contextmanager
    def publish_with_failures(session, folder, base=None):
        failure_point = (
            pending_failures[folder].pop()
            if base is not None and pending_failures.get(folder)
            else None
        )
        with publish(session, folder, base) as draft:
            yield draft
            if failure_point == "before":
                raise InterruptedError("stopped by the test")
        if failure_point == "after":
            raise InterruptedError("stopped by the test")

    def run_with_restarts(job: str):
        output_dir = str(root / job / "out")
        run_job = partial(
            JOBS[job], spark, f"{root / job},{odd_dir}", output_dir, files_per_batch=1
        )
        for batch_id in range(2):
            write_stream_batch(
                root / job, odd_library.build(), batch_id, slice(batch_id, None, 2)
            )
        for published_batch_id in (-1, 0):
            with pytest.raises(Exception, match="stopped by the test"):
                run_job()
            assert open_snapshot(spark, output_dir).notes["batch"] == published_batch_id
        return run_job()

    with patch.object(runner, "publish", publish_with_failures):
        futures = {job: pool.submit(run_with_restarts, job) for job in STREAMING_JOBS}
        wait(futures.values())
    return futures


@pytest.mark.parametrize("stream", STREAMING_JOBS)
def test_output_is_exactly_once_despite_failures_before_and_after_publish(
    interrupted, odd_dir, stream
):
    assert_results_equal(
        interrupted[stream].result(), get_expected_result(odd_dir, stream)
    )


def test_small_batch_scans_only_a_fraction_of_stored_history(spark, tmp_path):
    files_df = spark.range(300_000).selectExpr(
        "concat('/music/A/', id, '.mp3') AS path",
        "'/music/A' AS parent",
        "concat(id, '.mp3') AS name",
        "2 AS depth",
        "false AS is_dir",
        "false AS is_hidden",
        "1L AS size_bytes",
        "timestamp(NULL) AS modified",
    )
    files_df.write.parquet(str(tmp_path / "library_files.parquet"))
    builder = Shelf()
    scanned_row_counts = []
    original_adjust = events.adjusted_tallies
    builder.event("/music/A/7.mp3", "delete", 1)
    write_stream_batch(tmp_path, builder, 0, slice(None))

    def adjust_and_measure(totals_df, added_df, removed_df):
        if str(tmp_path) in str(removed_df.inputFiles()):
            removed_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
            removed_df.toArrow()
            scans = (
                node
                for node in iter_plan_nodes(removed_df)
                if node.nodeName().startswith("Scan")
            )
            scanned_row_counts.extend(
                scan.metrics().apply("numOutputRows").value() for scan in scans
            )
        return original_adjust(totals_df, added_df, removed_df)

    with patch.object(events, "adjusted_tallies", adjust_and_measure):
        result_df = JOBS["stream_artist_tallies"](
            spark.newSession(), str(tmp_path), str(tmp_path / "out")
        )
    assert rows(result_df, "audio_files") == [(299_999,)]
    assert 0 < sum(scanned_row_counts) < 45_000
