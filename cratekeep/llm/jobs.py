"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``benchmark`` tables in a data directory.

Most jobs return one row per document. Large outputs come with a digest so that runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cratekeep.llm import (
    bpe,
    collocations,
    decision_lists,
    decontamination,
    jaccard,
    personal_data,
    repeats,
    rule_ensemble,
    secret_scans,
    spans,
    token_counts,
    toxicity,
)
from cratekeep.llm.corpus import (
    IS_HELD_OUT,
    read_table,
    get_tokenizer_path,
    get_training_labels,
)
from cratekeep.llm.source_divergence import SourceProfiles
from cratekeep.llm.token_ids import TokenEncoder
from cratekeep.llm.token_store import TokenStore
from cratekeep.sources.workspace import new_scratch_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
BPE_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
UNIGRAM_FILE = "piece_bpe_32k.model"
TOKEN_DIGESTS = (
    "sha2(packed_ids, 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model fitted on the training labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(
        docs, get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return _select_predictions(model.score(docs), TOXICITY_THRESHOLD)


def unigram_token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation under a unigram vocabulary."""
    vocabulary = token_counts.UnigramVocabulary.load(
        vocabulary_path or get_tokenizer_path(UNIGRAM_FILE)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and long passages that occur earlier in the corpus, and report the removed spans per document."""
    return repeats.remove_duplicate_spans(read_table(spark, data_dir, "documents"))


def similarity_components(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 3,
    threshold: float = 0.9,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents by word-shingle Jaccard similarity, labelling each cluster with its minimum id.

    ``count_links`` adds each document's link count, which requires comparing all loosely similar duplicates pairwise.
    """
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, threshold, count_links
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = bpe.BytePairTokenizer(tokenizer_path or get_tokenizer_path(BPE_FILE))
    round_trip_df = bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer)
    return round_trip_df.selectExpr("doc_id", "n_tokens", *TOKEN_DIGESTS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data (PII) spans in each document, using labeler reliabilities estimated from the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        personal_data.fit(docs).find(docs), personal_data.BASE_KINDS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, using a rule ensemble fitted on the training labels."""
    docs = read_table(spark, data_dir, "documents")
    model = rule_ensemble.fit(
        docs, get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return _select_predictions(model.score(docs), QUALITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected using the base rules and a learned decision list, with the reason."""
    docs = read_table(spark, data_dir, "documents")
    rules = decision_lists.fit(
        docs, get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rules.judge(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", "reason"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10, slop: int = 2
) -> DataFrame:
    """Count each document's contaminated words and the benchmark items it matches exactly or by proximity."""
    index = decontamination.PositionalIndex.build(
        read_table(spark, data_dir, "documents")
    )
    passages = index.search(read_table(spark, data_dir, "benchmark"), window, slop)
    return decontamination.summarize_contamination(index, passages).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect passwords, keys and other high-entropy strings in each document."""
    secrets_df = secret_scans.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(secrets_df, secret_scans.BASE_KINDS)


def source_divergence_report(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """For each language and source, rank the other sources by distance and its own terms by overrepresentation."""
    profiles = SourceProfiles.of(
        read_table(spark, data_dir, "documents"), min_documents, smoothing
    )

    def build_section(
        name: str, df: DataFrame, item_col: str, value_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "lang",
            "source",
            f"'{name}' AS part",
            f"{item_col} AS item",
            f"{value_col} AS value",
            "rank",
        )

    pairs = build_section("pair", profiles.distances(), "other", "distance")
    return pairs.unionByName(
        build_section("term", profiles.telling_terms(top_terms), "term", "excess")
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Write all token ids to a searchable store, then read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    encoder = TokenEncoder(tokenizer_path or get_tokenizer_path(BPE_FILE))
    store = TokenStore.write(
        docs, store_dir or new_scratch_path(spark, "tokens"), encoder, end_id
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(packed_ids) AS ids_crc32"
    )


def strongest_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 100, top: int = 2000
) -> DataFrame:
    """Rank each language's 2- to 5-word n-grams by observed frequency relative to that expected from their parts."""
    return collocations.top_collocations(
        collocations.mine_collocations(
            read_table(spark, data_dir, "documents"), min_count=min_count
        ),
        top,
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    return scored_df.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )


def _build_span_report(found: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    return found.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({spans.format_spans('filter(spans, s -> s.base)')}, 256) AS base_sha256",
        f"{spans.format_spans('spans')} AS spans",
    )
