"""Small test corpora and helpers. All texts, names, addresses and credentials in this directory are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.shelf import create_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """score spans n_words n_tokens tokens digest start end kind label features fold place term segment kept
    reason removed component_id _features _span _m""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random pseudo-words that rarely repeat."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null and empty texts, a null id, a duplicate row, a very long text and a very long word."""
    duplicate_row = (904, generate_text(random.Random(0), 30))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r "),
        (None, "a text that has no id but more than enough words to count"),
        duplicate_row,
        duplicate_row,
        (905, generate_text(random.Random(1), 30_000)),
        (906, "o" * 60_000),
        (-(1 << 63), "Ünïcödé 😀 中文 İΣ\x00 end"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns that expose column name collisions."""
    return create_df(spark, "doc_id long, text string", rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def create_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, label int", rows)


def read_stored_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            data_dir / f"{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def assert_rows_equal(actual_df: DataFrame, expected: list[tuple]) -> None:
    actual = [tuple(row.values()) for row in actual_df.toArrow().to_pylist()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
