"""Helpers for running jobs in tests and comparing their results with each other and with the reference SQL."""

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import Executor, Future
from contextlib import contextmanager
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cratekeep.registry import JOBS
from cratekeep.sources import snapshots
from cratekeep.sources.snapshots import Snapshot, open_snapshot
from cratekeep.specs import get_result_sql


class JobRuns:
    """Runs each job at most once on a data directory and shares its result and output tables across tests."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_root: Path, pool: Executor
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._out_root = out_root
        self._pool = pool
        self._runs: dict[str, Future] = {}

    def start(self, jobs: Iterable[str]) -> "JobRuns":
        for job in jobs:
            if job not in self._runs:
                self._runs[job] = self._pool.submit(self._run, job)
        return self

    def result(self, job: str) -> pa.Table:
        return self.start([job])._runs[job].result()

    def of(self, job: str, prefix: str, *column_names: str) -> list[tuple]:
        """Return the given columns of the result rows whose path starts with ``prefix``, sorted by path."""
        result = self.result(job)
        path_column = "path" if "path" in result.column_names else "album_path"
        return [
            row[1:]
            for row in rows(result, path_column, *column_names)
            if (row[0] or "").startswith(prefix)
        ]

    def out_dir(self, job: str) -> str:
        self.result(job)
        return str(self._out_root / job)

    def saved(self, job: str) -> Snapshot:
        return open_snapshot(self.spark, self.out_dir(job))

    def _run(self, job: str) -> pa.Table:
        writes_output = "out_dir" in signature(JOBS[job]).parameters
        return JOBS[job](
            self.spark,
            self.data_dir,
            *([str(self._out_root / job)] if writes_output else []),
        ).toArrow()


@contextmanager
def stopped_at(out_dir: str, table: str) -> Iterator[None]:
    """Inject a failure when a job writes ``table`` under ``out_dir``, and assert that the block raises it."""
    original_write = snapshots.write_table

    def write_or_fail(df: DataFrame, folder: str, file_format: str) -> None:
        if folder.startswith(out_dir) and folder.endswith(f"/{table}"):
            raise InterruptedError("stopped by the test")
        original_write(df, folder, file_format)

    with patch.object(snapshots, "write_table", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in query:
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def get_expected_result(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query and return its result."""
    return run_sql(data_dir, get_result_sql(name))


def rows(result: DataFrame | pa.Table, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [table[name].to_pylist() for name in column_names or table.column_names]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a small tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if not all(map(_values_equal, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; first difference: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[:3]}"


def assert_unique_paths(snapshot: Snapshot) -> None:
    """Assert that ``path`` is unique in the snapshot's file listing, tags and tracks tables."""
    for name in snapshot.keys() & {"library_files", "raw_tags", "tracks"}:
        assert not rows(snapshot[name].groupBy("path").count().where("count > 1")), name


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Yield the nodes of the physical plan. Requires adaptive query execution to be disabled."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        children = node.children()
        stack += [children.apply(index) for index in range(children.size())]


def session_without_broadcast(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins and adaptive query execution disabled.

    Queries are planned as if every table were large, and their plans can be inspected before execution.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return [_to_sortable(value) for value in non_floats], [
        value for value in row if isinstance(value, float)
    ]


def _to_sortable(value: object) -> tuple:
    if value is None:
        return 0, 0
    return (1, value) if isinstance(value, int) else (2, str(value))


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b
