"""PII detection in pure Spark SQL, trained by weak supervision without manual labels.

1. Format, gazetteer and context labelers vote on every candidate span in the corpus.
2. Expectation-maximisation (EM) estimates each labeler's reliability from the frequency of each vote combination.
3. The weighted votes give each candidate with a vote a soft label, used to train a naive Bayes span classifier. Its
   features include the context words and the candidate's shape, so it can classify spans on which all labelers abstain.

Both tables collected to the driver are bounded in size. The trained classifier is applied as a Spark SQL expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from cratekeep.functions.sql import columns, is_in, case_when
from cratekeep.llm import spans
from cratekeep.llm.labelers import (
    LABELERS,
    CANDIDATE_FEATURES,
    Gazetteers,
    build_pii_kinds,
)
from cratekeep.llm.scratch import stored

BASE_KINDS = tuple(kind.name for kind in build_pii_kinds(Gazetteers()) if kind.base)
MASK = "[PERSONAL]"

# The reliability prior is 9 correct votes out of 10. Estimates are clipped so that no labeler is fully trusted.
PRIOR_RIGHT, PRIOR_VOTES = 9, 10
RELIABILITY_RANGE = (0.5, 0.99)

# The log-odds of a candidate when the labelers abstain or tie.
PRIOR_LOG_ODDS = -0.5

# Each feature is hashed into this many buckets. Each bucket is smoothed with this many average-label pseudocounts,
# so a value must occur often before it affects the score.
BUCKETS_PER_FEATURE = 1 << 13
PRIOR_PSEUDOCOUNT = 10

# Each bucket weight is quantised to one byte, so the planner sees the whole weight vector as a single literal.
_NEUTRAL_BYTE, _STEPS_PER_UNIT = 128, 16


@dataclass(frozen=True)
class PersonalDataModel:
    """Labeler reliabilities per PII kind, and the log-odds that each feature bucket adds to the weighted votes."""

    gazetteers: Gazetteers
    reliabilities: Mapping[str, Mapping[str, float]]
    cell_weights: bytes = field(default=b"", repr=False)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``spans`` (``kind``, ``start``, ``end``, ``base``, ``score``), ordered by kind, then start.

        Well-formed e-mail and IP addresses, card and international phone numbers are ``base`` and always included.
        Other candidates need a score above 0.5. Spans of different kinds may overlap. All rows are preserved,
        including duplicates, and null or empty text has no spans. Other columns are unchanged. Time and memory are
        linear in the text length, even for very long texts.
        """
        return docs.withColumn("spans", expr(self._spans()))

    def mask(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with ``MASK``. Null text stays null."""
        return docs.withColumn(
            "text", expr(spans.mask_spans("text", self._spans(), MASK))
        )

    def vote_log_odds(self, kind: str, votes: str) -> str:
        """Return a SQL expression for a candidate's log-odds, weighting its votes by labeler reliability."""
        weighted_votes_by_kind = {
            name: " + ".join(
                f"{_log_odds(kind_reliabilities[labeler]):.6f}D * {votes}[{i}]"
                for i, labeler in enumerate(LABELERS)
            )
            for name, kind_reliabilities in self.reliabilities.items()
        }
        return f"({PRIOR_LOG_ODDS}D + {case_when(kind, weighted_votes_by_kind)})"

    def _spans(self) -> str:
        weight_byte = (
            f"conv(hex(substring(X'{self.cell_weights.hex()}', _cell + 1, 1)), 16, 10)"
        )
        weight = (
            f"coalesce(int({weight_byte}) - {_NEUTRAL_BYTE}, 0) / {_STEPS_PER_UNIT}"
        )
        log_odds = f"aggregate(_c.cells, {self.vote_log_odds('_c.kind', '_c.votes')}, (_sum, _cell) -> _sum + {weight})"
        scored_span = f"""named_struct('kind', _c.kind, 'start', _c.start, 'end', _c.end,
            'base', {is_in("_c.kind", BASE_KINDS)} AND _c.votes[0] = 1, 'score', 1 / (1 + exp(-{log_odds})))"""
        candidates = (
            f"transform({_extract_candidates(self.gazetteers)}, _c -> {scored_span})"
        )
        return f"filter({candidates}, _span -> _span.base OR _span.score > 0.5)"


def fit(docs: DataFrame, gazetteers: Gazetteers = Gazetteers()) -> PersonalDataModel:
    """Fit a model on all candidates with at least one vote. If there are none, it falls back to majority voting."""
    labeled_df = docs.selectExpr(f"inline({_extract_candidates(gazetteers)})").where(
        "exists(votes, vote -> vote <> 0)"
    )
    counts_df = stored(
        labeled_df.withColumn("cell", explode("cells"))
        .groupBy("kind", "votes", "cell")
        .count()
    )

    kind_names = [kind.name for kind in build_pii_kinds(gazetteers)]
    vote_counts_df = (
        counts_df.where(f"cell < {BUCKETS_PER_FEATURE}")
        .groupBy("kind", "votes")
        .agg(F.sum("count").alias("total"))
    )
    vote_combinations = vote_counts_df.orderBy("kind", "votes").take(
        len(kind_names) * 3 ** len(LABELERS)
    )
    reliabilities = {}
    for name in kind_names:
        kind_rows = [row for row in vote_combinations if row.kind == name]
        votes = np.array([row.votes for row in kind_rows], float).reshape(
            -1, len(LABELERS)
        )
        kind_reliabilities = estimate_reliabilities(
            votes, np.array([row.total for row in kind_rows], float)
        )
        reliabilities[name] = dict(zip(LABELERS, kind_reliabilities.tolist()))
    label_model = PersonalDataModel(gazetteers, reliabilities)
    return replace(label_model, cell_weights=_train_classifier(counts_df, label_model))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, by EM over vote rows weighted by ``counts``.

    Labeler errors are assumed independent. Rows with a single vote are excluded, as it cannot be cross-checked.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(1000):
        pii_prob = 1 / (1 + np.exp(-votes @ _log_odds(reliabilities)))
        expected_correct = (counts * pii_prob) @ (votes > 0) + (
            counts * (1 - pii_prob)
        ) @ (votes < 0)
        updated = np.clip(
            (expected_correct + PRIOR_RIGHT) / (counts @ (votes != 0) + PRIOR_VOTES),
            *RELIABILITY_RANGE,
        )
        if np.abs(updated - reliabilities).max() < 1e-7:
            break
        reliabilities = updated
    return reliabilities


def _train_classifier(counts_df: DataFrame, label_model: PersonalDataModel) -> bytes:
    """Return each bucket's quantised weight: the log-odds of its soft labels minus the baseline for its PII kinds."""
    soft_label = f"1 / (1 + exp(-{label_model.vote_log_odds('kind', 'votes')}))"
    base_rate = (
        "sum(personal) OVER (PARTITION BY kind) / sum(total) OVER (PARTITION BY kind)"
    )
    bucket_stats = (
        counts_df.groupBy("kind", "cell")
        .agg(*columns(f"sum(count * {soft_label}) AS personal", "sum(count) AS total"))
        .selectExpr("*", f"total * {base_rate} AS expected")
        .groupBy("cell")
        .sum("personal", "expected", "total")
        .take(len(CANDIDATE_FEATURES) * BUCKETS_PER_FEATURE)
    )
    bucket_ids, pii_count, expected, total = (
        np.array(bucket_stats, float).reshape(-1, 4).T
    )
    smoothed_rate = (pii_count + PRIOR_PSEUDOCOUNT * expected / total) / (
        total + PRIOR_PSEUDOCOUNT
    )
    weights = np.zeros(len(CANDIDATE_FEATURES) * BUCKETS_PER_FEATURE)
    weights[bucket_ids.astype(int)] = _log_odds(smoothed_rate) - _log_odds(
        expected / total
    )
    return (
        np.clip(np.rint(weights * _STEPS_PER_UNIT) + _NEUTRAL_BYTE, 0, 255)
        .astype(np.uint8)
        .tobytes()
    )


def _extract_candidates(gazetteers: Gazetteers) -> str:
    """Build a SQL array of the candidates in ``text``: ``kind``, ``start``, ``end``, ``votes``, feature ``cells``."""
    span_fields = "_m.start AS start, _m.end AS end"
    text_fields = "_m.value AS value, _m.before AS before, _m.after AS after"
    matches_per_kind = (
        f"""transform({spans.find_matches("text", kind.pattern, kind.needs)},
            _m -> struct('{kind.name}' AS kind, {kind.votes} AS votes, {span_fields}, {text_fields}))"""
        for kind in build_pii_kinds(gazetteers)
    )
    feature_buckets = (
        f"{i * BUCKETS_PER_FEATURE} + pmod(hash(_m.kind, {feature}), {BUCKETS_PER_FEATURE})"
        for i, feature in enumerate(CANDIDATE_FEATURES)
    )
    matches = spans.let(
        "_has_digit", "text RLIKE '[0-9]'", f"concat({', '.join(matches_per_kind)})"
    )
    candidate_struct = f"struct(_m.kind AS kind, {span_fields}, _m.votes AS votes, array({', '.join(feature_buckets)}) AS cells)"
    return f"transform({matches}, _m -> {candidate_struct})"


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
