from collections import Counter, defaultdict

import numpy as np
import pytest

from cratekeep.operators.estimates import (
    NAME_TAGS,
    PERCENTILES,
    estimate_tag_cardinality,
)
from cratekeep.specs import has_result_sql
from tests.odd_library import HITS, REISSUE
from tests.results import (
    JobRuns,
    assert_results_equal,
    get_expected_result,
    rows,
    run_sql,
)
from tests.shelf import Shelf

JOBS_WITH_ROWS_ON_EMPTY_INPUT = [
    "catalog_build",
    "library_overview",
    "audit_totals",
    "review_backlog",
]
ITERATIVE_OR_SKETCH_JOBS = [
    "artist_alias_groups",
    "file_move_origins",
    "duration_by_format",
    "approx_format_quantiles",
]


@pytest.fixture(params=["odd", "sample"])
def runs(request, odd, sample) -> JobRuns:
    return odd if request.param == "odd" else sample


def load_readable_tags(data_dir: str) -> list[dict]:
    return [
        dict(tags or [])
        for (tags,) in rows(
            run_sql(data_dir, "SELECT tags FROM raw_tags WHERE error IS NULL")
        )
    ]


def test_album_mp4_keys_are_union_of_track_keys(odd):
    assert odd.of(
        "mp4_album_tag_keys", REISSUE, "m4a_tracks", "other_tracks", "raw_keys"
    ) == [(2, 1, "Covr|covr|trkn|©nam")]


def test_same_title_albums_reports_name_join_fan_out_for_reissues(odd):
    assert ("Abc", "Hits", 5, 10) in rows(
        odd.result("same_title_albums"), "artist", "album", "tracks", "name_matches"
    )


def test_folder_tree_sizes_include_all_nesting_levels(odd):
    assert odd.of("folder_tree_sizes", f"{HITS}/", "files", "levels") == [
        (1, 3),
        (1, 2),
        (1, 1),
        (0, 0),
    ]


def test_approx_quantiles_are_within_rank_error_bound(runs):
    values = defaultdict(list)
    for album_format, measure, value in rows(
        get_expected_result(runs.data_dir, "track_measures")
    ):
        values[album_format, measure].append(value)
    estimates = rows(runs.result("approx_format_quantiles"))
    assert [row[:3] for row in estimates] == [
        (*group, percent) for group in sorted(values) for percent in PERCENTILES
    ]
    for album_format, measure, percent, track_count, estimate in estimates:
        exact_values = np.array(values[album_format, measure])
        assert track_count == len(exact_values)
        assert (exact_values < estimate).sum() <= (
            percent / 100 + 0.001
        ) * track_count + 1
        assert (exact_values <= estimate).sum() >= (
            percent / 100 - 0.001
        ) * track_count - 1


def test_approx_cardinalities_are_within_tolerance(runs):
    file_counts, values = Counter(), defaultdict(list)
    for tags in load_readable_tags(runs.data_dir):
        file_counts.update(tags.keys())
        for key, tag_values in tags.items():
            values[key] += [value for value in tag_values or [] if value is not None]
    estimates = rows(runs.result("approx_tag_cardinality"))
    assert [row[:3] for row in estimates] == [
        (key, file_counts[key], len(values[key])) for key in sorted(file_counts)
    ]
    for key, _, _, estimate in estimates:
        assert estimate == pytest.approx(len(set(values[key])), rel=0.03)


def test_cardinality_estimate_is_accurate_far_beyond_sketch_size(spark):
    tags_df = spark.range(400_000).selectExpr(
        "map('title', array(string(id % 300000))) AS tags", "NULL AS error"
    )
    assert rows(estimate_tag_cardinality(tags_df), "distinct_estimate")[0][
        0
    ] == pytest.approx(300_000, rel=0.03)


def test_frequent_value_counts_are_exact(runs):
    all_tags = load_readable_tags(runs.data_dir)
    expected = []
    for key in NAME_TAGS:
        counts = Counter(
            tags[key][0]
            for tags in all_tags
            if tags.get(key) and tags[key][0] is not None
        )
        expected += [
            (key, value, counts.total(), n)
            for value, n in counts.items()
            if 200 * n >= counts.total()
        ]
    assert rows(runs.result("frequent_tag_values")) == sorted(expected)


def test_empty_library_returns_only_totals(spark, pool, tmp_path):
    jobs = JOBS_WITH_ROWS_ON_EMPTY_INPUT + ITERATIVE_OR_SKETCH_JOBS
    empty_runs = JobRuns(spark, Shelf().write(tmp_path / "data"), tmp_path, pool).start(
        jobs
    )
    for job in jobs:
        assert (empty_runs.result(job).num_rows > 0) == (
            job in JOBS_WITH_ROWS_ON_EMPTY_INPUT
        )
        if has_result_sql(job):
            assert_results_equal(
                empty_runs.result(job), get_expected_result(empty_runs.data_dir, job)
            )
