"""Arrow and NumPy helpers for processing text within a Spark task, in batches of one to a few megabytes."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"

# Spark sends Python workers batches of up to 64 MB, and both sides hold several off-heap copies of each batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead counted toward the slice size, so that a slice of empty texts is also bounded.
_ROW_BYTES = 128

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a generator that yields plain lists of columns.

    Sets the session's maximum Arrow batch size to ``SLICE_BYTES`` unless it is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def _release_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused, so the Arrow and glibc allocators would otherwise retain an earlier operator's peak memory.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    schema: str,
    keep_columns: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``keep_columns`` and the columns that ``func`` computes from each row's text.

    A computed column replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough = [
        name for name in keep_columns if name.lower() not in computed_schema.names
    ]
    df = select_with_text(docs, *(name for name in passthrough if name != "text"))

    def process_batches(batches):
        for batch, texts in iter_slices(batches, slice_bytes):
            yield [*(batch[name] for name in passthrough), *func(texts)]

    return map_batches(
        df,
        process_batches,
        StructType([*(df.schema[name] for name in passthrough), *computed_schema]),
    )


def select_with_text(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``text``, replacing invalid UTF-8 in the text with U+FFFD."""
    return docs.select(
        *columns, make_valid_utf8(col("text").cast("string")).alias("text")
    )


def iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Rebatch whole rows into slices of about ``slice_bytes`` of text.

    Yields each slice with its texts, in which nulls are replaced by empty strings.
    """

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in filter(len, batches):
            row_ends = total_bytes + np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
            )
            slice_ids = row_ends // slice_bytes
            total_bytes = row_ends[-1]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(slice_ids)), len(batch)]
            ):
                yield slice_ids[start], batch.slice(start, end - start)

    for _, group in groupby(split_batches(), itemgetter(0)):
        combined = pa.concat_batches([fragment for _, fragment in group])
        yield combined, combined["text"].fill_null("").cast(pa.string())


class TokenizedTexts:
    """The words of a batch of texts, in flat arrays. A word is a run of bytes other than the ASCII ``separators``.

    ``data`` holds the concatenated texts, each starting at its entry in ``offsets`` and followed by a newline. Word
    ``i`` is ``vocabulary[ids[i]]``, spans ``data[starts[i]:ends[i]]`` and belongs to the text at index ``owner[i]``.
    """

    def __init__(self, texts: pa.StringArray, separators: bytes = WHITESPACE):
        self.data, self.offsets = unpack_binary(
            pc.binary_join_element_wise(texts, "", "\n"), np.uint8
        )
        raw = self.data.tobytes()
        is_word_byte = np.frombuffer(
            raw.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
        encoded = (
            pack_binary(word_bytes, lengths_to_offsets(self.ends - self.starts))
            .view(pa.string())
            .dictionary_encode()
        )
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the words selected by a mask or index array in each text."""
        return np.bincount(self.owner[selection], minlength=len(self.counts))

    def where(self, vocabulary_mask: pa.BooleanArray) -> np.ndarray:
        """Expand a mask over the vocabulary into a mask over all words."""
        return vocabulary_mask.to_numpy(zero_copy_only=False)[self.ids]

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a window of ``width`` words within a single text."""
        return np.arange(len(self.ids)) + width <= np.repeat(
            np.cumsum(self.counts), self.counts
        )

    def byte_histograms(self) -> np.ndarray:
        """Return a histogram of byte values for each text, including its trailing newline."""
        return np.stack(
            [
                np.bincount(self.data[start:end], minlength=256)
                for start, end in pairwise(self.offsets)
            ]
        )


def hash_strings(values: pa.StringArray, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    raw = values.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in raw), np.uint64, len(raw)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position. Results for incomplete windows are undefined."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= _GOLDEN_RATIO
        combined[:-step] += hashes[step:]
    return splitmix64(combined)


def hash_runs(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash for each consecutive run of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = (np.arange(len(hashes)) - np.repeat(offsets[:-1], lengths)).astype(
        np.uint64
    )
    prefix_sums = np.insert(np.cumsum(splitmix64(hashes + positions)), 0, 0)
    return np.diff(prefix_sums[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers this is faster than ``np.unique``, which hashes them."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.insert(np.cumsum(lengths, dtype=np.int64), 0, 0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding each slice's first item, is below ``limit``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def sum_by_key(
    keys: Sequence[np.ndarray | pa.Array], *values: np.ndarray
) -> list[pa.Array]:
    """Group by ``keys`` and return the key columns followed by the sum of each value column."""
    names = [str(index) for index in range(len(keys) + len(values))]
    grouped = pa.table([*keys, *values], names).group_by(
        names[: len(keys)], use_threads=False
    )
    sums = grouped.aggregate([(name, "sum") for name in names[len(keys) :]])
    return [column.combine_chunks() for column in sums.columns]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each run of numbers into one binary value, which Spark can transfer without per-element overhead."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a packed binary array, or the bytes and offsets of a string array."""
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
