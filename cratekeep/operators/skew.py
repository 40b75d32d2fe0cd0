"""Salted joins for skewed data, where one key holds a large share of the rows.

Typical hot keys in a library are the unsorted imports folder, the "Various Artists" folder, or a placeholder
image used for thousands of covers. Hot keys are detected first and only their rows are salted, so the other
side of the join grows by just a few rows and the only overhead for an unskewed table is the count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit

# A key is hot if it has more rows than fit in one slice (salt bucket), and is then split into several. The slice
# size is the configured row count or 1 / SLICES_PER_PARTITION of an average shuffle partition, whichever is
# larger: a smaller key cannot skew a task.
SLICE_ROWS_SETTING = "spark.cratekeep.skew.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 32


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets (``_slices``) of each hot key, keyed by ``_key_hash``. Hash collisions are harmless.

    Regardless of the row count, fewer than SLICES_PER_PARTITION keys per shuffle partition can exceed the slice
    size, so the table is safe to broadcast.
    """

    table: DataFrame | None = None
    total_slices: int = 0

    @classmethod
    def of(cls, df: DataFrame, *key_exprs: str, weight: str = "1") -> Self:
        """Count rows per key to detect hot keys. Triggers a job, so pass a materialized table or a cheap view of one.

        ``weight`` is a SQL expression for each row's contribution to the count, such as its fan-out in a join.
        """
        spark = df.sparkSession
        min_slice_size = int(
            spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        max_hot_keys = SLICES_PER_PARTITION * get_shuffle_partitions(df)
        # The rollup also returns the grand total, under a null hash.
        weight_by_hash = dict(
            df.selectExpr(f"{_hash_expr(key_exprs)} AS key_hash", f"{weight} AS weight")
            .rollup("key_hash")
            .agg(F.sum("weight").alias("weight"))
            .where(f"weight > {min_slice_size}")
            .orderBy(desc("weight"))
            .take(max_hot_keys + 1)
        )
        slice_size = max(min_slice_size, weight_by_hash.pop(None, 0) / max_hot_keys)
        slice_counts = {
            key_hash: ceil(count / slice_size)
            for key_hash, count in weight_by_hash.items()
            if count > slice_size
        }
        if not slice_counts:
            return cls()
        table = pa.table(
            {
                "_key_hash": list(slice_counts),
                "_slices": pa.array(slice_counts.values(), pa.int32()),
            }
        )
        return cls(spark.createDataFrame(table), sum(slice_counts.values()))

    def __bool__(self) -> bool:
        return self.table is not None

    def with_slices(self, df: DataFrame, key_exprs: Sequence[str]) -> DataFrame:
        """Add ``_slices``, the number of salt buckets for each row's key (1 if the key is not hot)."""
        if not self:
            return df.withColumn("_slices", lit(1))
        hashed = df.selectExpr("*", f"{_hash_expr(key_exprs)} AS _key_hash")
        return (
            hashed.join(broadcast(self.table), "_key_hash", "left")
            .drop("_key_hash")
            .fillna({"_slices": 1})
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        *,
        by: str,
        expanding: bool = False,
    ) -> DataFrame:
        """Join ``df`` to ``lookup``, salting hot keys. ``lookup`` should have no more rows per key than ``df``.

        Rows of a hot key are salted by the hash of the ``by`` columns, which should distinguish them, and the key's
        lookup rows are replicated to every salt bucket. ``how`` is inner, left, left_semi or left_anti. Set ``expanding``
        when the output is much larger than the input, to stop Spark from coalescing the small salted partitions.
        """
        join_keys = as_column_list(on)
        if not self:
            return df.join(lookup, join_keys, how)
        salted = self.with_slices(df, join_keys).selectExpr(
            "*", f"int(pmod(xxhash64({by}), _slices)) AS _slice"
        )
        if expanding:
            salted = salted.repartition(
                get_shuffle_partitions(df), *join_keys, "_slice"
            )
        replicated = self.with_slices(lookup, join_keys).selectExpr(
            "*", "explode(sequence(0, _slices - 1)) AS _slice"
        )
        return (
            salted.drop("_slices")
            .join(replicated.drop("_slices"), [*join_keys, "_slice"], how)
            .drop("_slice")
        )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    by: str,
    weight: str = "1",
) -> DataFrame:
    """Detect the hot keys of ``df`` and run a salted join with ``HotKeys.join``."""
    return HotKeys.of(df, *as_column_list(on), weight=weight).join(
        df, lookup, on, how, by=by
    )


def as_column_list(column_names: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [column_names] if isinstance(column_names, str) else list(column_names)


def _hash_expr(key_exprs: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key_exprs)})"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
