import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cratekeep.operators.skew import SLICE_ROWS_SETTING
from tests import odd_library
from tests.results import JobRuns


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local session tuned for many small queries. Its time zone and locale expose code that depends on either."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Duser.language=tr",
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Session that simulates large, skewed data: auto-broadcast is disabled and four rows make a hot key."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def pool(spark: SparkSession) -> Iterator[ThreadPoolExecutor]:
    """Thread pool for running small jobs concurrently. It shuts down before the Spark session stops."""
    executor = ThreadPoolExecutor(5)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Data directory of the hand-written edge-case dataset."""
    return odd_library.build().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd(crowded, odd_dir, pool, tmp_path_factory, request) -> JobRuns:
    """Job runs on the edge-case dataset, exercising the code paths for large and skewed data."""
    return JobRuns(crowded, odd_dir, tmp_path_factory.mktemp("odd-out"), pool).start(
        _get_selected_jobs(request)
    )


@pytest.fixture(scope="session")
def sample(spark, pool, data_root, tmp_path_factory, request) -> JobRuns:
    """Job runs on the shared sample dataset, with default settings."""
    runs = JobRuns(
        spark, str(data_root / "sf0.01"), tmp_path_factory.mktemp("sample-out"), pool
    )
    return runs.start(_get_selected_jobs(request))


@pytest.fixture(scope="session", autouse=True)
def head_start(request) -> None:
    """Start the shared job runs eagerly if any selected test needs them."""
    for fixture_name in ("odd", "sample"):
        if any(fixture_name in item.fixturenames for item in request.session.items):
            request.getfixturevalue(fixture_name)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run self-contained tests first, while the shared jobs run in the background."""
    items.sort(key=lambda item: "pool" in item.fixturenames)


def _get_selected_jobs(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``job`` parameters of the selected tests that use the requesting fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return [
        item.callspec.params["job"]
        for item in dependent_tests
        if "job" in item.fixturenames
    ]
