"""Tests that every job with a reference SQL query returns the same result as that query."""

import pytest

from cratekeep.registry import JOBS
from cratekeep.specs import has_result_sql
from tests.results import assert_results_equal, get_expected_result

JOBS_WITH_SQL = [job for job in JOBS if has_result_sql(job)]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(odd, job):
    assert odd.result(job).num_rows > 0
    assert_results_equal(odd.result(job), get_expected_result(odd.data_dir, job))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_library(sample, job):
    assert_results_equal(sample.result(job), get_expected_result(sample.data_dir, job))
