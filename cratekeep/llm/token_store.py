"""Compressed storage for a tokenized corpus, with random access, token counts and phrase search.

The tokens of all documents, ordered by document id, form one stream that is split into shards at document boundaries.
Each shard is a single-row Parquet file under ``shards/`` containing the bit planes of a ``WaveletMatrix`` and the ids
and lengths of its documents. Spark writes the files, so any storage backend works, and failed or duplicate task
attempts leave no orphaned files.

Each shard records its ``offset`` within its ``part``, the partition of the stream written by one task. The ``parts/``
table holds the start of each partition. It is written last, so a store without it is incomplete and cannot be opened.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from cratekeep.llm import batches
from cratekeep.llm.scratch import releasing_shuffles
from cratekeep.llm.token_ids import TokenEncoder
from cratekeep.llm.wavelet_matrix import BitPlane, WaveletMatrix
from cratekeep.sources.storage import Storage, escape_glob_path

# Building or decoding a shard takes about 25 bytes of memory per token.
SHARD_TOKENS = 1 << 24

SHARD_SCHEMA = """part int, offset long, n_tokens long, doc_ids array<long>, lengths array<int>,
    symbols array<int>, ending array<int>, plane_sizes array<long>, planes array<binary>"""

# Words repeat, so larger slices have fewer distinct words to encode per byte.
_SLICE_BYTES = 16 << 20
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Shard:
    """The ``tokens`` of consecutive documents. Document ``doc_ids[i]`` spans ``borders[i]`` to ``borders[i + 1]``."""

    tokens: WaveletMatrix
    doc_ids: pa.Array
    borders: np.ndarray

    @classmethod
    def read(cls, path: str) -> Self:
        """Read one shard file without Spark, e.g. from the data loader of a training job."""
        return cls.from_row(pq.read_table(path).to_struct_array()[0])

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Self:
        planes = [
            BitPlane(*plane)
            for plane in zip(row["planes"].as_py(), row["plane_sizes"].as_py())
        ]
        symbols, ending, lengths = (
            row[name].values.to_numpy() for name in ("symbols", "ending", "lengths")
        )
        return cls(
            WaveletMatrix(planes, symbols, ending),
            row["doc_ids"].values,
            batches.lengths_to_offsets(lengths),
        )

    def to_row(self, partition_id: int, offset: int) -> list[list]:
        """Serialize the shard as single-value columns matching ``SHARD_SCHEMA``."""
        tokens = self.tokens
        doc_fields = (self.doc_ids.to_pylist(), np.diff(self.borders).tolist())
        planes = [plane.size for plane in tokens.planes], [
            plane.packed for plane in tokens.planes
        ]
        values = (
            partition_id,
            offset,
            len(tokens),
            *doc_fields,
            tokens.symbols.tolist(),
            tokens.ending.tolist(),
            *planes,
        )
        return [[value] for value in values]

    def find(self, phrase: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's document index and position by looking up the rarest token and verifying the rest."""
        counts = [self.tokens.rank(token, self.borders[-1:])[0] for token in phrase]
        rarest_idx, *other_indices = np.argsort(counts, kind="stable")
        positions = self.tokens.occurrences(phrase[rarest_idx])
        doc_idx = np.searchsorted(self.borders, positions, "right") - 1
        positions = positions - rarest_idx
        within_doc = (positions >= self.borders[doc_idx]) & (
            positions + len(phrase) <= self.borders[doc_idx + 1]
        )
        matches = np.stack([doc_idx, positions])[:, within_doc]
        for i in other_indices:
            matches = matches[:, self.tokens.access(matches[1] + i) == phrase[i]]
        return matches[0], matches[1]


class TokenStore:
    """A token store in a folder. Each query is a single scan in which tasks process their shards independently."""

    def __init__(self, spark: SparkSession, folder: str):
        if not Storage(spark).exists(f"{folder}/parts/_SUCCESS"):
            raise FileNotFoundError(f"{folder} holds no finished token store")
        self._parts = spark.read.schema("part int, first long").parquet(
            escape_glob_path(f"{folder}/parts")
        )
        # Safe to broadcast: the table has one row per write task, regardless of corpus size.
        joined_df = _read_shard_files(spark, folder).join(
            broadcast(self._parts), "part"
        )
        self._shards = joined_df.withColumn("start", expr("first + offset"))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: TokenEncoder,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Encode each ``text``, append ``end_id``, and write the result to a new folder in ascending ``doc_id`` order.

        A null or empty text produces only ``end_id``, and other columns are ignored. Every row is a document: null ids
        sort last, and duplicate ids are ordered by the hash of their text. Empty input produces an empty store. A
        shard holds at most ``shard_tokens`` tokens, unless a single text exceeds that limit. Such a text gets its own
        shard, and its task needs about 15 times the text's size in memory.
        """
        if end_id < 0 or not 0 < shard_tokens < 1 << 31:
            raise ValueError(
                "the end id must not be negative, and a shard holds between 1 and 2^31 tokens"
            )
        spark = docs.sparkSession
        sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
        input_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        build_fn = partial(_build_shards, encoder, end_id, shard_tokens)
        shards_df = batches.map_batches(
            batches.select_with_text(sorted_df, "doc_id"), build_fn, SHARD_SCHEMA
        )
        with releasing_shuffles(spark):
            shards_df.write.options(maxRecordsPerFile=1, compression="zstd").parquet(
                f"{folder}/shards"
            )
        sizes_df = (
            _read_shard_files(spark, folder)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        parts_df = sizes_df.selectExpr(
            "part", "sum(size) OVER (ORDER BY part) - size AS first"
        )
        parts_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(f"{folder}/parts")
        return cls(spark, folder)

    def shards(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` in the stream and ``n_tokens``, without reading any bit planes."""
        return self._shards.select("file", "start", "n_tokens")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``packed_ids`` (little-endian uint32)."""

        def decode_docs(shard: Shard, start: int):
            ids = shard.tokens.decode().astype("<u4")
            lengths = np.diff(shard.borders)
            for chunk in batches.split_by_size(lengths, _VALUES_PER_BATCH):
                doc_offsets = shard.borders[chunk.start : chunk.stop + 1]
                packed_ids = batches.pack_binary(
                    ids[doc_offsets[0] : doc_offsets[-1]], doc_offsets - doc_offsets[0]
                )
                yield shard.doc_ids[chunk], start + doc_offsets[:-1], lengths[
                    chunk
                ], packed_ids

        return _map_shards(
            self._shards,
            decode_docs,
            "doc_id long, start long, n_tokens long, packed_ids binary",
        )

    def tokens(self, first: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each stream ``position`` from ``first`` (inclusive) to ``end`` (exclusive).

        Files from partitions outside the range are skipped using their Parquet footer statistics.
        """

        def read_range(shard: Shard, start: int):
            stop = min(end - start, len(shard.tokens))
            for batch_start in range(max(first - start, 0), stop, _VALUES_PER_BATCH):
                positions = np.arange(
                    batch_start, min(batch_start + _VALUES_PER_BATCH, stop)
                )
                yield start + positions, shard.tokens.access(positions)

        part_range = self._parts.selectExpr(
            *(f"max(if(first <= {pos}, part, -1))" for pos in (first, end - 1))
        ).first()
        overlapping_df = self._shards.where(col("part").between(*part_range))
        overlapping_df = overlapping_df.where(
            f"start < {end} AND start + n_tokens > {first}"
        )
        return _map_shards(overlapping_df, read_range, "position long, token_id int")

    def frequencies(self) -> DataFrame:
        """Return the ``count`` of each ``token_id`` present. Per-shard cost scales with vocabulary size, not length."""

        def count_symbols(shard: Shard, _: int):
            yield shard.tokens.symbols, shard.tokens.counts()

        counts_df = _map_shards(
            self._shards, count_symbols, "token_id int, count long"
        ).where("count > 0")
        return counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def count_by_document(self, token_id: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and the token's ``count`` for each document that contains it."""

        def count_per_doc(shard: Shard, start: int):
            counts = np.diff(shard.tokens.rank(token_id, shard.borders))
            doc_idx = np.flatnonzero(counts)
            yield shard.doc_ids.take(doc_idx), start + shard.borders[doc_idx], counts[
                doc_idx
            ]

        return _map_shards(
            self._shards, count_per_doc, "doc_id long, start long, count long"
        )

    def occurrences(self, *phrase: int) -> DataFrame:
        """Return ``doc_id``, document ``offset`` and stream ``position`` for each phrase match within a document."""
        if not phrase:
            raise ValueError("name at least one token id")

        def find_matches(shard: Shard, start: int):
            doc_indices, positions = shard.find(phrase)
            for i in range(0, len(positions), _VALUES_PER_BATCH):
                doc_idx, pos = (
                    column[i : i + _VALUES_PER_BATCH]
                    for column in (doc_indices, positions)
                )
                yield shard.doc_ids.take(doc_idx), pos - shard.borders[
                    doc_idx
                ], start + pos

        return _map_shards(
            self._shards, find_matches, "doc_id long, offset long, position long"
        )


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    shards_df = spark.read.schema(SHARD_SCHEMA).parquet(
        escape_glob_path(f"{folder}/shards")
    )
    return shards_df.selectExpr("*", "_metadata.file_path AS file")


def _map_shards(
    shards_df: DataFrame, func: Callable[[Shard, int], Iterable[Sequence]], schema: str
) -> DataFrame:
    def process_partition(parts):
        for batch in parts:
            for row in batch.to_struct_array():
                yield from func(Shard.from_row(row), row["start"].as_py())

    return batches.map_batches(shards_df.drop("file"), process_partition, schema)


def _build_shards(
    encoder: TokenEncoder, end_id: int, limit: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    offset = 0
    for chunks in _batch_docs_into_shards(encoder, end_id, limit, parts):
        doc_ids, lengths, ids = zip(*chunks)
        tokens = WaveletMatrix.of(np.concatenate(ids))
        shard = Shard(
            tokens,
            pa.concat_arrays(doc_ids),
            batches.lengths_to_offsets(np.concatenate(lengths)),
        )
        yield shard.to_row(TaskContext.get().partitionId(), offset)
        offset += len(tokens)


def _batch_docs_into_shards(
    encoder: TokenEncoder, end_id: int, limit: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the documents of each shard as a list of (document ids, lengths, token ids) chunks."""
    chunks, capacity = [], limit
    for batch, texts in batches.iter_slices(parts, _SLICE_BYTES):
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        start = 0
        while start < len(texts):
            max_end = np.searchsorted(offsets, offsets[start] + capacity, "right") - 1
            end = max(max_end, start if chunks else start + 1)
            doc_offsets = offsets[start : end + 1]
            chunks.append(
                (
                    batch["doc_id"][start:end],
                    np.diff(doc_offsets),
                    ids[doc_offsets[0] : doc_offsets[-1]],
                )
            )
            capacity = capacity - (doc_offsets[-1] - doc_offsets[0])
            start = end
            if start < len(texts):
                yield chunks
                chunks, capacity = [], limit
    if chunks:
        yield chunks
