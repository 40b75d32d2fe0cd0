"""Cluster a stream's history by key so that each micro-batch reads only the data relevant to its keys.

Rows are written sorted by ``bucket``, a hash of their key. Filtering on a micro-batch's buckets then lets the
Parquet reader skip unrelated files, row groups and pages using their min/max statistics.
"""

from pyspark.sql import DataFrame

NUM_BUCKETS = 1 << 14


def with_bucket(df: DataFrame, *key_cols: str) -> DataFrame:
    """Add a ``bucket`` column computed by hashing the key columns."""
    return df.selectExpr(
        "*", f"int(pmod(xxhash64({', '.join(key_cols)}), {NUM_BUCKETS})) AS bucket"
    )


def cluster_by_bucket(df: DataFrame, *key_cols: str, by: str) -> DataFrame:
    """Add ``bucket`` and sort by it for writing. The secondary sort column ``by`` lets a hot key span several files."""
    return with_bucket(df, *key_cols).orderBy("bucket", by)


def build_bucket_filter(batch_df: DataFrame, *key_cols: str) -> str:
    """Build a SQL predicate matching all saved rows with a key in the batch, plus any that share their buckets."""
    buckets = (
        with_bucket(batch_df, *key_cols)
        .select("bucket")
        .distinct()
        .orderBy("bucket")
        .take(NUM_BUCKETS)
    )
    return (
        f"bucket IN ({', '.join(str(row.bucket) for row in buckets)})"
        if buckets
        else "false"
    )
