"""Tests for Bloom-filtered tag rewrites, which avoid shuffling the pictures of unedited rows. All pictures are synthetic."""

import random

import pytest

from cratekeep.operators import bloom, edits
from cratekeep.operators.renames import Relocation
from cratekeep.sources.tables import InputTables
from cratekeep.sources.workspace import materialize
from tests.results import (
    assert_results_equal,
    iter_plan_nodes,
    rows,
    session_without_broadcast,
)
from tests.shelf import Shelf

ALBUMS, TRACKS, PICTURE_BYTES = 20, 20, 20_000


def make_album_path(album_number: int) -> str:
    return f"/music/A/No. {album_number} (2000) [MP3]"


@pytest.fixture(scope="module")
def pictured(spark, tmp_path_factory) -> str:
    """Write a library with incompressible pictures, a queued tag edit per track and a queued rename per album."""
    builder, rng = Shelf(), random.Random(6)
    for album_number in range(ALBUMS):
        builder.edit_file(
            make_album_path(album_number), "rename", make_album_path(100 + album_number)
        )
        for path in (
            f"{make_album_path(album_number)}/{track}.mp3" for track in range(TRACKS)
        ):
            builder.track(path, picture=("image/jpeg", rng.randbytes(PICTURE_BYTES)))
            builder.edit_tag(path, "genre", "set", new="Folk")
    return builder.write(tmp_path_factory.mktemp("pictured"))


def retagged(tables: InputTables, chosen: str):
    return edits.apply_tag_effects(
        tables["raw_tags"], edits.compute_tag_effects(tables["tag_edits"].where(chosen))
    )


def retagged_and_moved(tables: InputTables, chosen: str):
    tag_rewrite = edits.build_tag_rewrite(
        edits.compute_tag_effects(tables["tag_edits"].where(chosen))
    )
    return Relocation(tables["library_files"], tables["file_edits"].where(chosen)).tags(
        tables["raw_tags"], tag_rewrite
    )


def get_shuffle_write_bytes(df) -> int:
    """Return the total shuffle bytes written by a DataFrame that has already been executed."""
    exchanges = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleBytesWritten").value() for node in exchanges
    )


@pytest.mark.parametrize(
    ("rewrite", "albums"), [(retagged, 1), (retagged, 5), (retagged_and_moved, 2)]
)
def test_shuffle_size_scales_with_edits_and_result_matches_plain_join(
    spark, pictured, rewrite, albums
):
    predicate = f"path RLIKE 'No. [0-{albums - 1}] '"
    result_df = rewrite(
        InputTables(session_without_broadcast(spark), pictured), predicate
    )
    assert_results_equal(result_df, rewrite(InputTables(spark, pictured), predicate))
    assert get_shuffle_write_bytes(result_df) == pytest.approx(
        albums * TRACKS * PICTURE_BYTES, rel=0.15
    )


@pytest.mark.parametrize(
    ("max_bytes", "most_by_chance"), [(1 << 20, 0.005), (4000, 0.05), (2048, 0.35)]
)
def test_filter_has_no_false_negatives_and_respects_size_limit(
    spark, max_bytes, most_by_chance
):
    session = session_without_broadcast(spark)
    session.conf.set(bloom.MAX_BYTES_SETTING, max_bytes)
    paths_df = session.range(40_000).selectExpr("id", "concat('/music/', id) AS path")
    bloom_filter = bloom.BloomFilter.of(paths_df.where("id < 4000"), ["path"])
    matched_counts, unmatched_counts = (
        df.selectExpr("count_if(id < 4000)", "count(*)").first()
        for df in bloom_filter.split(paths_df)
    )
    assert (
        matched_counts[0],
        unmatched_counts[0],
        matched_counts[1] + unmatched_counts[1],
    ) == (4000, 0, 40_000)
    assert (
        matched_counts[1] - 4000 <= most_by_chance * 36_000
        and bloom_filter.size * 64 <= max_bytes
    )


def test_falls_back_to_plain_join_for_too_few_or_too_many_changes(spark):
    limited_session = session_without_broadcast(spark)
    limited_session.conf.set(bloom.MAX_BYTES_SETTING, 64)
    for session in (spark, limited_session):
        paths_df = session.range(1000).selectExpr("string(id) AS path")
        deleted_df = materialize(paths_df.where("path <> '7'"))
        assert bloom.BloomFilter.of(deleted_df, ["path"]) is None
        assert rows(
            bloom.apply_rewrites(paths_df, bloom.build_delete_rewrite(deleted_df))
        ) == [("7",)]
