"""Helpers for counting a job's table scans."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.results import iter_plan_nodes


@contextmanager
def recorded_scans(session: SparkSession) -> Iterator[list[set[str]]]:
    """Record all column names of the source table for each Parquet scan planned by a write or key count (``take``).

    ``session`` must come from ``session_without_broadcast``.
    """
    df_class, scans = type(session.range(0)), []
    original_write = DataFrameWriter.parquet
    original_take = df_class.take

    def record_scans(df: DataFrame) -> None:
        if df.sparkSession is session:
            scan_nodes = (
                node
                for node in iter_plan_nodes(df)
                if node.nodeName().startswith("Scan parquet")
            )
            scans.extend(
                [
                    set(scan_node.relation().schema().fieldNames())
                    for scan_node in scan_nodes
                ]
            )

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        record_scans(writer._df)
        original_write(writer, path)

    def record_and_take(df: DataFrame, num: int) -> list:
        record_scans(df)
        return original_take(df, num)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        monkeypatch.setattr(df_class, "take", record_and_take)
        yield scans


def count_table_scans(
    scans: list[set[str]], column: str, lacking: str | None = None
) -> int:
    """Count the scans of tables that have ``column`` and do not have the column named by ``lacking``."""
    return sum(
        column in table_columns and lacking not in table_columns
        for table_columns in scans
    )
