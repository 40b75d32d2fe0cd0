"""Job execution helpers: shared scratch storage that survives executor loss, and concurrent independent steps."""

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cratekeep.sources.formats import write_table
from cratekeep.sources.storage import Storage, escape_glob_path

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="cratekeep-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/cratekeep/{prefix}-{uuid4().hex}"


@cache
def _get_session_folder(spark: SparkSession, shared: str) -> str:
    """Return this session's scratch folder, which is created on first use and deleted when the application exits."""
    folder = f"{shared}/cratekeep/work-{uuid4().hex}"
    Storage(spark).create_temporary_folder(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back. The files last until the application exits.

    Unlike caching, this truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = f"{_get_session_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"
    write_table(rows, folder)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(folder))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that submit Spark jobs concurrently to make use of idle cores, and return their results in order.

    Jobs inherit the caller's job group, tags and scheduler pool. Exceptions are raised only after all steps finish.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
