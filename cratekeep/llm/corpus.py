"""Helpers for reading corpus tables and selecting labelled training data."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from cratekeep.llm.scratch import stored
from cratekeep.operators.bloom import BloomFilter
from cratekeep.sources.storage import escape_glob_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Hold out 20% of the documents from training, so that every model can be evaluated on them.
IS_HELD_OUT = "coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0, false)"

MAX_TRAINING_ROWS = 20_000

# Training makes many short passes over the bounded sample, which run fastest with few tasks.
TRAINING_TASKS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder of {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any non-null ``doc_id`` is duplicated. Only that column is read and shuffled."""
    return (
        not docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def bloom_anti_join(docs: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti join ``docs`` with ``excluded``, using a Bloom filter so that only possible matches are shuffled.

    Falls back to a plain anti join if the excluded keys do not fit in a Bloom filter.
    """
    excluded = stored(excluded.select(key))
    if (bloom := BloomFilter.of(excluded, [key])) is None:
        return docs.join(excluded, key, "left_anti").select(docs.columns)
    candidates, unmatched = bloom.split(docs)
    return unmatched.unionByName(candidates.join(excluded, key, "left_anti"))


def get_training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``column`` renamed to ``label``, excluding held-out documents."""
    return labels.select("doc_id", col(column).alias("label")).where(
        f"NOT {IS_HELD_OUT}"
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_rows`` documents, sampled by a hash of the id.

    Rows with a null id or a label other than 0 or 1 are skipped. Duplicate ids are resolved by taking the maximum
    label and the maximum text.
    """
    sampled_labels = (
        labels.selectExpr("doc_id", "double(label) AS label")
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
