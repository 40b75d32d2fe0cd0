"""Tests for splitting a task's Arrow batches into size-bounded slices of texts."""

import pyarrow as pa
import pytest

from cratekeep.llm import batches

TEXTS = [
    None,
    "",
    *("x" * size for size in range(0, 900, 7)),
    "y" * 50_000,
    *[""] * 200,
]


def slice_texts(rows_per_batch: int) -> list[list[str]]:
    table = pa.table({"text": TEXTS})
    record_batches = [
        table.to_batches()[0].slice(0, 0),
        *table.to_batches(rows_per_batch),
    ]
    return [texts.to_pylist() for _, texts in batches.iter_slices(record_batches, 4000)]


@pytest.mark.parametrize("rows_per_batch", [1, 7, 100])
def test_slices_are_bounded_and_independent_of_batch_size(rows_per_batch):
    slices = slice_texts(rows_per_batch)
    assert slices == slice_texts(len(TEXTS))
    assert [text for texts in slices for text in texts] == [
        text or "" for text in TEXTS
    ]
    assert all(len(texts) < 40 and sum(map(len, texts[1:])) < 4000 for texts in slices)
