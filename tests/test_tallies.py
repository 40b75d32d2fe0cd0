"""Tests for aggregate metrics observed during table writes."""

from collections import Counter

import pytest
from pyspark import TaskContext

from cratekeep.operators import audits, catalog
from cratekeep.plans.audit.jobs import audit_totals
from cratekeep.plans.catalog.jobs import catalog_build
from cratekeep.sources import tallies
from cratekeep.sources.buckets import BucketSpec
from cratekeep.sources.snapshots import open_snapshot, publish
from tests.results import assert_results_equal, rows
from tests.shelf import Shelf


@pytest.mark.parametrize("buckets", [None, BucketSpec("id", 3)])
def test_table_is_computed_once_for_write_and_metrics(spark, tmp_path, buckets):
    def record_task_attempt(batches):
        (tmp_path / f"task {TaskContext.get().taskAttemptId()}").touch()
        yield from batches

    with publish(spark, str(tmp_path / "out")) as draft:
        draft.buckets, draft.measures = {"numbers": buckets}, {
            "numbers": ["count(*) AS n", "sum(id) AS total"]
        }
        draft.save(
            "numbers",
            spark.range(100, numPartitions=2).mapInArrow(
                record_task_attempt, "id long"
            ),
        )
    assert open_snapshot(spark, str(tmp_path / "out")).notes["figures"] == {
        "numbers": {"n": 100, "total": 4950}
    }
    assert len(list(tmp_path.glob("task *"))) == 2


def test_metrics_are_recomputed_when_observation_times_out(spark, caplog):
    assert tallies.ObservedMetrics(spark.range(5), "count(*) AS n").figures(
        patience=0.1
    ) == {"n": 5}
    assert "counted again" in caplog.text


def test_catalog_totals_match_aggregates_of_saved_tables(odd):
    snapshot = odd.saved("catalog_build")
    table_metrics = (
        snapshot[name].selectExpr(*agg_exprs).first().asDict()
        for name, agg_exprs in catalog.TOTALS.items()
    )
    assert snapshot["totals"].first().asDict() == {
        name: value for metrics in table_metrics for name, value in metrics.items()
    }


def test_audit_totals_match_counts_of_saved_findings(odd):
    assert_results_equal(
        odd.result("audit_totals"),
        audits.count_findings(odd.saved("audit_totals")["findings"]),
    )


def test_repair_summary_matches_counts_of_saved_outcomes(odd):
    counts = Counter(rows(odd.saved("repair_summary")["outcomes"], "job", "status"))
    assert rows(odd.result("repair_summary"), "job", "status", "items") == [
        (*key, n) for key, n in counts.items()
    ]


def test_empty_library_has_zero_totals_without_recomputation(spark, tmp_path, caplog):
    data_dir = Shelf().write(tmp_path)
    assert rows(catalog_build(spark, data_dir)) == [(0, 0, 0, 0, 0, 0, 0.0)]
    assert rows(audit_totals(spark, data_dir)) == [
        (rule, 0, 0) for rule in sorted(audits.ALL_RULES)
    ]
    assert "counted again" not in caplog.text
