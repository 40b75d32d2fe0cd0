"""Word shingle sets, pruned with a cheap, exact bound so that sets which cannot match any other are not stored."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from cratekeep.llm import batches
from cratekeep.llm.batches import TokenizedTexts
from cratekeep.llm.corpus import has_duplicate_ids

SKETCH_SIZE = 4

# Oversampling factor: tokens sampled, relative to the most unique tokens a set can have and still match another.
_MARGIN = Fraction(5, 2)
_MAX_TOKEN_HASH = (1 << 63) - 1

# Each bucket receives the sampled tokens of about this much text, which limits it to tens of megabytes.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_COMPACTION_THRESHOLD = 2 << 20


def hash_shingles(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 63-bit shingle hashes in one flat array, and the hash count per text.

    A-Z are lower-cased and words are split on ASCII whitespace. Fewer than ``width`` words form a single shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = batches.hash_strings(words.vocabulary)[words.ids]
    tokens = batches.window_hashes(hashes, width)
    is_shingle_start = words.starts_window(width)
    is_short = (words.counts > 0) & (words.counts < width)
    short_offsets = batches.lengths_to_offsets(words.counts)[:-1][is_short]
    tokens[short_offsets], is_shingle_start[short_offsets] = (
        batches.hash_runs(hashes[is_short[words.owner]], words.counts[is_short]),
        True,
    )
    tokens = (tokens[is_shingle_start] >> np.uint64(1)).view(np.int64)
    text_indices = words.owner[is_shingle_start]
    for start, end in pairwise(
        batches.lengths_to_offsets(words.count(is_shingle_start))
    ):
        tokens[start:end].sort()
    is_first = batches.run_start_mask(text_indices, tokens)
    return tokens[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``n_shingles``, the packed ``tokens``, their ``digest`` and a bottom-k sketch (``lowest``) per ``doc_id``.

    The last three are null for an empty set, and for a set with so many unique tokens that it would miss the
    threshold even against the union of all others. Duplicate ids are resolved by keeping the greatest text.
    """
    texts = batches.select_with_text(
        docs.where("doc_id IS NOT NULL").selectExpr("bigint(doc_id) AS doc_id", "text"),
        "doc_id",
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    if has_duplicate_ids(texts):
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))

    def encode_shingle_sets(record_batches):
        for batch, batch_texts in batches.iter_slices(record_batches):
            tokens, sizes = hash_shingles(batch_texts, width)
            max_shared = sizes - batch["own"].fill_null(0).to_numpy()
            is_candidate = (sizes > 0) & (
                max_shared * threshold.denominator >= sizes * threshold.numerator
            )
            shingle_sets = [
                hashes if keep else None
                for hashes, keep in zip(
                    np.split(tokens, np.cumsum(sizes)), is_candidate
                )
            ]
            encoders = (
                np.ndarray.tobytes,
                xxhash.xxh3_128_digest,
                lambda hashes: hashes[:SKETCH_SIZE].tolist(),
            )
            yield batch["doc_id"], sizes, *(
                [None if hashes is None else encode(hashes) for hashes in shingle_sets]
                for encode in encoders
            )

    unique_counts = _count_unique_tokens(
        texts, width, min(1, _MARGIN * (1 - threshold)), text_bytes
    )
    schema = (
        "doc_id long, n_shingles long, tokens binary, digest binary, lowest array<long>"
    )
    return batches.map_batches(
        texts.join(unique_counts, "doc_id", "left"), encode_shingle_sets, schema
    )


def find_unique_token_owners(
    chunks: Iterator[np.ndarray], thinned_from: int = _COMPACTION_THRESHOLD
) -> np.ndarray:
    """Return the document id of each token that occurs exactly once across all chunks.

    Each chunk has two rows: tokens and document ids. The buffer is compacted once it exceeds ``thinned_from`` entries.
    """
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + chunk.shape[1]) > thinned_from:
            combined = np.concatenate(buffer, axis=1)
            buffer = [combined[:, _limit_to_two_occurrences(combined[0])]]
            size = buffer[0].shape[1]
            thinned_from = max(thinned_from, 2 * size)
    tokens, doc_ids = np.concatenate(buffer, axis=1)
    return np.sort(doc_ids[~batches.is_duplicated(tokens)])


def _count_unique_tokens(
    texts: DataFrame, width: int, sample_fraction: Fraction, text_bytes: int
) -> DataFrame:
    """Return a lower bound on the tokens unique to each ``doc_id``, counting only ``sample_fraction`` of the hash range.

    Two occurrences prove that a token is shared. Each slice emits at most two, and large buckets are compacted the
    same way, so a bucket's memory scales with its distinct tokens regardless of skew.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        2 * num_partitions, int(text_bytes * sample_fraction / _TEXT_BYTES_PER_BUCKET)
    )
    max_hash = int(_MAX_TOKEN_HASH * sample_fraction)

    def bucket_by_token(record_batches):
        for batch, batch_texts in batches.iter_slices(record_batches):
            tokens, sizes = hash_shingles(batch_texts, width)
            sampled = np.flatnonzero(tokens <= max_hash)
            emitted = sampled[_limit_to_two_occurrences(tokens[sampled])]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)[emitted]
            yield _pack_by_bucket(
                tokens[emitted] % num_buckets, tokens[emitted], doc_ids
            )

    def bucket_unique_by_doc(
        bucket: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        names = ("tokens", "holders")
        doc_ids = find_unique_token_owners(
            np.stack(
                [batches.unpack_binary(batch[name], np.int64)[0] for name in names]
            )
            for batch in bucket
        )
        yield pa.record_batch(
            _pack_by_bucket(
                batches.splitmix64(doc_ids).view(np.int64) % num_buckets, doc_ids
            ),
            ["bucket", "holders"],
        )

    def count_per_doc(bucket: pa.Table) -> pa.Table:
        doc_ids = batches.unpack_binary(bucket["holders"], np.int64)[0]
        return pa.table(list(np.unique(doc_ids, return_counts=True)), ["doc_id", "own"])

    # Assign buckets to partitions round-robin. Hash partitioning so few keys would skew the tasks.
    return (
        batches.map_batches(
            texts, bucket_by_token, "bucket int, tokens binary, holders binary"
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(bucket_unique_by_doc, "bucket long, holders binary")
        .groupBy("bucket")
        .applyInArrow(count_per_doc, "doc_id long, own long")
    )


def _limit_to_two_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the sorted indices of at most two occurrences of each token."""
    order = np.argsort(tokens)
    return np.sort(
        np.delete(order, np.flatnonzero(tokens[order[2:]] == tokens[order[:-2]]))
    )


def _pack_by_bucket(bucket_ids: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return one row per bucket, with the bucket's values from each column packed into a binary value."""
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(batches.run_start_mask(bucket_ids[order]))
    offsets = np.append(starts, len(order))
    return [
        pa.array(bucket_ids[order[starts]]),
        *(batches.pack_binary(column[order], offsets) for column in columns),
    ]
