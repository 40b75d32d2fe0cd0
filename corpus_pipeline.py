"""Turn raw documents into training tokens: drop toxic, duplicate and contaminated documents, mask secrets, tokenize.

Each stage takes the session, the previous stage's output and the input table directory. Stages ignore columns outside
the document schema regardless of name, return empty output for empty input, and treat null text as empty. Duplicate
rows are evaluated independently, so they are all kept or all dropped, except during near-duplicate removal. A very long
text is processed in full by a single task, which needs up to 20 times the text's size in memory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, xxhash64

from cratekeep.llm import bpe, decontamination, jaccard, secret_scans, toxicity
from cratekeep.llm.corpus import (
    DOCUMENT_COLUMNS,
    has_duplicate_ids,
    read_table,
    get_tokenizer_path,
    get_training_labels,
    bloom_anti_join,
)
from cratekeep.llm.jobs import BPE_FILE, TOKEN_DIGESTS, TOXICITY_THRESHOLD
from cratekeep.llm.scratch import releasing_shuffles, stored
from cratekeep.sources.snapshots import Draft, Snapshot, Stages
from cratekeep.sources.storage import Storage

# Smaller segments than usual use more disk but less memory, which helps when earlier stages have filled executor heaps.
INDEX_SEGMENT_BYTES = 3 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and keep rows more likely clean than toxic."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    model = toxicity.fit(read_table(spark, sf_dir, "documents"), labels)
    return (
        model.score(docs, DOCUMENT_COLUMNS)
        .where(col("score") < TOXICITY_THRESHOLD)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by a five-word shingle Jaccard similarity of 0.8 or more.

    Texts with no words never match and are kept. Rows are also deduplicated by id; rows with a null id are all kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    clusters = jaccard.cluster_near_duplicates(
        docs, shingle_words=5, threshold=0.8, count_links=False
    )
    if has_duplicate_ids(docs):
        max_row = F.max(struct(*DOCUMENT_COLUMNS[1:])).alias("row")
        deduplicated = (
            docs.where("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(max_row)
            .select("doc_id", "row.*")
        )
        docs = deduplicated.unionByName(docs.where("doc_id IS NULL"))
    return bloom_anti_join(docs, clusters.where("doc_id <> component_id"), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole item if it is shorter.

    Each row is checked against its own text, even if its id is null or duplicated.
    """
    keyed = docs.select(*DOCUMENT_COLUMNS, xxhash64("doc_id", "text").alias("row_key"))
    index = decontamination.PositionalIndex.build(
        keyed.selectExpr("row_key AS doc_id", "text"), INDEX_SEGMENT_BYTES
    )
    matches = index.search(read_table(spark, sf_dir, "benchmark"))
    return bloom_anti_join(
        keyed, matches.selectExpr("doc_id AS row_key").distinct(), "row_key"
    ).select(*DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` from the masked text. No rows are dropped."""
    masked = secret_scans.mask_secrets(docs.select(*DOCUMENT_COLUMNS))
    return masked.withColumn("n_chars", expr("bigint(length(text))"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``n_tokens`` and ``packed_ids``, with digests of the token ids and the decoded text."""
    tokenizer = bpe.BytePairTokenizer(get_tokenizer_path(BPE_FILE))
    return bpe.round_trip(docs, tokenizer).selectExpr(
        "doc_id", "n_tokens", *TOKEN_DIGESTS, "packed_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out_dir: str) -> Snapshot:
    """Like ``run``, but publish one table per stage in ``out_dir`` and record row counts in the ``rows`` note.

    An interrupted run resumes after the last completed stage. If an input table has changed in the meantime, the
    pipeline restarts from the first stage.
    """

    def save_stage(draft: Draft, name: str, stage: Callable, docs: DataFrame) -> None:
        output_df = draft.save(name, stage(spark, docs, sf_dir))
        draft.notes["rows"] = {**draft.notes.get("rows", {}), name: output_df.count()}

    inputs = (
        Storage(spark).stamp(f"{sf_dir}/{table}.parquet")
        for table in ("documents", "labels", "benchmark")
    )
    checkpoints, docs = Stages(spark, out_dir, *inputs), read_table(
        spark, sf_dir, "documents"
    )
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = checkpoints.run(name, save_stage, name, stage, docs)[name]
    return checkpoints.saved
