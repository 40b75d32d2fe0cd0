"""Read and write bucketed tables, so that later joins on the bucket key avoid a shuffle.

Spark only gets bucketing metadata from a catalog, so a folder is registered in the session catalog just long enough
to write or open it. The table is external: dropping it leaves the files in place, and a DataFrame created from it
keeps the bucketing metadata. No metastore is needed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratekeep.functions.sql import literal
from cratekeep.sources.formats import PARQUET_OPTIONS
from cratekeep.sources.storage import Storage, escape_glob_path


class BucketSpec(NamedTuple):
    """A layout that hash-partitions rows into ``number`` files by the ``key`` column and sorts each file by it.

    Use a unique key, such as a file path, to avoid skewed buckets when one folder holds many files.
    """

    key: str
    number: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.number, self.key)

    def write(self, partitioned_df: DataFrame, folder: str) -> None:
        """Write a DataFrame repartitioned by ``deal`` to a folder that must not exist yet."""
        spark = partitioned_df.sparkSession
        with _temp_catalog_table(spark) as table_name:
            writer = (
                partitioned_df.write.options(**PARQUET_OPTIONS)
                .bucketBy(self.number, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(
                table_name, format="parquet", path=_table_location(spark, folder)
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a bucketed table saved by ``write``, in any Spark session."""
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                    CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.number} BUCKETS
                    LOCATION {literal(_table_location(spark, folder))}"""
            )
            return spark.table(table_name)


def _table_location(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI, since the catalog resolves relative paths against its warehouse directory."""
    location = Storage(spark).qualified(folder)
    if escape_glob_path(location) != location:
        raise ValueError(
            f"Spark would take {folder} for a pattern; keep bucketed tables under a plainer path"
        )
    return location


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.cratekeep_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
