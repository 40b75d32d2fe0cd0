"""Collect aggregate metrics while a table is being written, avoiding a second scan."""

import logging
from collections.abc import Iterable
from threading import Thread
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratekeep.functions.sql import columns

logger = logging.getLogger(__name__)

# Observed metrics are delivered as a listener event, which an overloaded driver may drop.
METRICS_TIMEOUT_SECONDS = 60


class ObservedMetrics:
    """Named non-DISTINCT aggregates observed on ``rows``, which the caller must write exactly once.

    Do not shuffle between ``rows`` and the write. Spark counts each task in a job's final stage once regardless of
    retries, but double-counts an earlier stage if it is recomputed after an executor is lost.
    """

    def __init__(self, rows: DataFrame, *agg_exprs: str):
        self._observation = Observation()
        self._source, self._measures = rows, agg_exprs
        self.rows = rows.observe(self._observation, *columns(*agg_exprs))

    def figures(self, patience: float = METRICS_TIMEOUT_SECONDS) -> dict[str, Any]:
        """Return the metrics by name after the write, recomputing them if they don't arrive in ``patience`` seconds."""
        metrics: dict[str, Any] = {}
        fetch_thread = Thread(
            target=lambda: metrics.update(self._observation.get), daemon=True
        )
        fetch_thread.start()
        fetch_thread.join(patience)
        if metrics:
            return metrics
        logger.warning("the totals of a write did not arrive and are counted again")
        return self._source.selectExpr(*self._measures).first().asDict()


def create_metrics_df(
    spark: SparkSession, metrics: Iterable[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of metrics via Arrow, so Spark can read it without starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(metrics), to_arrow_schema(StructType.fromDDL(schema)))
    )
