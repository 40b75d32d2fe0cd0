"""Co-partition large file tables by folder so that joins on ``path`` keep a folder's files together.

A plain join scatters a folder's files across all tasks. Their shared path prefix and tags then compress poorly, both in
the shuffle and in the output, and any later per-folder step needs another shuffle. Here both sides are partitioned by
folder, with hot folders salted, and Spark joins them without reshuffling if the join key includes ROUTING_COLUMNS.

Use outer joins, and an inner join only as the last one: Spark reshuffles for a semi or anti join, and after an inner join.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame

from cratekeep.functions import paths
from cratekeep.operators.skew import HotKeys, get_shuffle_partitions

# The hash comes first because it sorts much faster than paths, which share long prefixes.
ROUTING_COLUMNS = ("_folder_hash", "_partition")

_FOLDER = paths.path_dirname("path")


@dataclass(frozen=True)
class FolderRouting:
    """Assigns each ``path`` to its folder's partition, salting ``hot`` folders across several partitions."""

    hot: HotKeys
    partitions: int

    @classmethod
    def of(cls, *tables: DataFrame) -> Self:
        """Count files per folder to detect skew. Triggers a job, so pass materialized tables or cheap views of them."""
        all_paths = reduce(
            lambda acc, df: acc.union(df), (table.select("path") for table in tables)
        )
        return cls(HotKeys.of(all_paths, _FOLDER), get_shuffle_partitions(all_paths))

    def deal(self, files: DataFrame) -> DataFrame:
        """Repartition rows by the folder of their ``path`` and add ROUTING_COLUMNS."""
        return self._dealt(files, _FOLDER, "pmod(xxhash64(path), _slices)")

    def repeat(self, folder_df: DataFrame, folder_column: str) -> DataFrame:
        """Replicate each row to every partition that may hold files of the folder in ``folder_column``."""
        return self._dealt(
            folder_df,
            folder_column,
            f"explode(sequence(0, least(_slices, {self.partitions}) - 1))",
        )

    def _dealt(self, df: DataFrame, folder_expr: str, salt_expr: str) -> DataFrame:
        # Keep the join key non-nullable, or Spark evaluates it twice, the first time just for a null check.
        partition_expr = (
            f"coalesce(int(pmod(bigint(hash(_folder)) + _slice, {self.partitions})), 0)"
        )
        return (
            self.hot.with_slices(
                df.selectExpr("*", f"{folder_expr} AS _folder"), ["_folder"]
            )
            .selectExpr("*", f"{salt_expr} AS _slice")
            .selectExpr("*", f"{partition_expr} AS _partition")
            .drop("_folder", "_slices", "_slice")
            .repartitionById(self.partitions, "_partition")
            .selectExpr("*", f"xxhash64({folder_expr}) AS _folder_hash")
        )
