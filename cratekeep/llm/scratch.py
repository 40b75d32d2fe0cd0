"""Materialization of intermediate tables for operators that shuffle corpus-sized data."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cratekeep.sources.workspace import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, so each write deletes its shuffle files on completion.

    Spark otherwise keeps shuffle files until the next garbage collection, so they accumulate across steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows)
