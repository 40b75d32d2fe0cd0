from collections import Counter
from hashlib import sha256
from itertools import combinations, pairwise

import numpy as np
import pytest

from cratekeep.learning.bitrates import find_optimal_breaks
from cratekeep.operators.decisions import ALLOWED_ACTIONS
from cratekeep.registry import JOBS
from cratekeep.specs import get_result_sql
from tests.results import (
    JobRuns,
    assert_results_equal,
    get_expected_result,
    rows,
    run_sql,
)
from tests.shelf import MIB, Shelf

ML_JOBS = [job for job in JOBS if job.startswith("learn_")]


@pytest.fixture(scope="module")
def large(spark, pool, data_root, tmp_path_factory) -> JobRuns:
    """Run the ML jobs on the largest shared dataset, which has enough test rows to evaluate the models."""
    return JobRuns(
        spark, str(data_root / "sf0.1"), tmp_path_factory.mktemp("models"), pool
    ).start(ML_JOBS)


def first_digit(key: str) -> str:
    return sha256(key.encode()).hexdigest()[0]


def test_action_model_beats_per_rule_majority_baseline(large):
    findings = large.result("learn_review_actions").to_pandas()
    train = findings[findings.split == "train"]
    test = findings[findings.split == "test"]
    majority_actions = train.groupby("rule").actual.agg(
        lambda actions: actions.mode()[0]
    )
    accuracy = (test.predicted == test.actual).mean()
    assert len(test) >= 200
    assert accuracy >= (test.actual == test.rule.map(majority_actions)).mean() + 0.3
    assert rows(
        large.saved("learn_review_actions")["quality"], "test_rows", "accuracy"
    ) == [(len(test), accuracy)]
    assert set(test.album_path.map(first_digit)) == set("012") and set(
        train.album_path.map(first_digit)
    ) > set("3f")


def test_predicts_allowed_action_for_every_finding(large, odd):
    for runs in (large, odd):
        result = runs.result("learn_review_actions")
        first_actions_sql = f"""SELECT rule, album_path, arg_min(action, seq)
                            FROM ({get_result_sql("open_findings")})
                            LEFT JOIN ({get_result_sql("accepted_decisions")}) USING (rule, album_path) GROUP BY ALL"""
        assert rows(result, "rule", "album_path", "actual") == rows(
            run_sql(runs.data_dir, first_actions_sql)
        )
        for rule, predicted, confidence in rows(
            result, "rule", "predicted", "confidence"
        ):
            assert predicted in ALLOWED_ACTIONS[rule] and 0 <= confidence <= 1


def test_genre_model_beats_majority_baseline(large):
    albums = large.result("learn_missing_genres").to_pandas()
    train = albums[albums.split == "train"]
    test = albums[albums.split == "test"]
    assert len(test) >= 200
    assert (test.predicted == test.actual).mean() >= (
        test.actual == train.actual.mode()[0]
    ).mean() + 0.5
    assert set(albums.predicted) <= set(train.actual)
    assert albums.confidence.between(0, 1).all()


def test_album_genre_label_is_most_common_track_genre(large, odd):
    for runs in (large, odd):
        genre_counts: dict[str, Counter] = {}
        for album, genre in rows(
            get_expected_result(runs.data_dir, "catalog_tracks"), "album_path", "genre"
        ):
            genre_counts.setdefault(album, Counter()).update(
                filter(None, [(genre or "").strip(" ").lower()])
            )
        expected = [
            (album, min(c, key=lambda g, c=c: (-c[g], g), default=None))
            for album, c in genre_counts.items()
        ]
        assert (
            rows(runs.result("learn_missing_genres"), "album_path", "actual")
            == expected
        )


def test_predicted_durations_are_within_tolerance(large):
    tracks = large.result("learn_missing_durations").to_pandas()
    test = tracks[tracks.split == "test"]
    assert len(test) >= 200 and set(test.path.map(first_digit)) == {"0"}
    assert ((test.predicted - test.actual).abs() / test.actual).median() <= 0.02
    assert (tracks.predicted > 0).all() and np.isfinite(tracks.predicted).all()


def test_bitrate_tiers_are_ordered_and_explain_most_variance(large, odd):
    for runs in (large, odd):
        for _, tracks in runs.result("learn_bitrate_tiers").to_pandas().groupby("ext"):
            tiers = tracks.groupby("tier").kbps.agg(["min", "max", "mean"])
            assert list(tiers.index) == list(
                range(1, min(4, tracks.kbps.nunique()) + 1)
            )
            assert (tiers["max"].to_numpy()[:-1] < tiers["min"].to_numpy()[1:]).all()
            assert tracks.tier_kbps.to_numpy() == pytest.approx(
                tracks.tier.map(tiers["mean"]).to_numpy(), rel=1e-12
            )
            residuals = tracks.kbps - tracks.tier.map(tiers["mean"])
            deviations = tracks.kbps - tracks.kbps.mean()
            assert (residuals**2).sum() <= 0.15 * (deviations**2).sum() + 1e-18


def test_optimal_breaks_match_brute_force_search():
    rng = np.random.default_rng(5)
    for _ in range(20):
        values, weights = np.sort(rng.uniform(0, 320, 9)), rng.integers(
            1, 50, 9
        ).astype(float)

        def sum_squared_errors(breaks, values=values, weights=weights) -> float:
            groups = (
                np.repeat(values[a:b], weights[a:b].astype(int))
                for a, b in pairwise(breaks)
            )
            return sum(group.var() * len(group) for group in groups)

        min_error = min(
            sum_squared_errors([0, *inner_breaks, 9])
            for inner_breaks in combinations(range(1, 9), 3)
        )
        assert sum_squared_errors(
            find_optimal_breaks(weights, values * weights, 4)
        ) == pytest.approx(min_error)


@pytest.mark.parametrize("job", ML_JOBS)
def test_predictions_are_independent_of_partitioning_and_retraining(spark, odd, job):
    assert rows(JOBS[job](spark, odd.data_dir)) == rows(odd.result(job))
    assert_results_equal(
        JOBS[job](spark, odd.data_dir, model_dir=odd.out_dir(job)), odd.result(job)
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    album = next(
        path
        for n in range(99)
        if first_digit(path := f"/music/A/{n} (2000) [MP3]") in "012"
    )
    track = next(
        path for n in range(999) if first_digit(path := f"{album}/{n}.mp3") == "0"
    )
    builder = Shelf()
    builder.track(track, size=MIB, genre="Jazz", artist="B")
    builder.decide("artist_either", album, "set_artist")
    data_dir = builder.write(tmp_path)
    expected = {
        "learn_review_actions": "skip",
        "learn_missing_genres": None,
        "learn_missing_durations": None,
    }
    for job, predicted in expected.items():
        assert rows(JOBS[job](spark, data_dir), "split", "predicted") == [
            ("test", predicted)
        ]
