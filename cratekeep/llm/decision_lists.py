"""Rule-based quality filtering: fixed base rules followed by a learned decision list of rejection rules.

The list is learned by sequential covering. Each rule is grown one threshold at a time on two thirds of the examples
not covered by earlier rules, then pruned to the prefix that performs best on the remaining third.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from cratekeep.llm.corpus import MAX_TRAINING_ROWS, sample_labelled_docs
from cratekeep.llm.text_statistics import (
    FEATURES,
    Condition,
    Rule,
    compute_text_statistics,
)

BASE_RULES = {
    "too short": "n_words < 10",
    "too repetitive": "100 * n_repeat_words > 20 * n_words",
}


@dataclass(frozen=True)
class DecisionList:
    """Rules for rejecting a text, in evaluation order."""

    rules: Sequence[Rule]

    def reason(self, statistics: DataFrame) -> Column:
        """Build a CASE expression that names the first matching base or learned rule, or is null if none matches."""
        branches = [(expr(predicate), name) for name, predicate in BASE_RULES.items()]
        branches += [(rule.holds(statistics), str(rule)) for rule in self.rules]
        case_expr = when(*branches[0])
        for branch in branches[1:]:
            case_expr = case_expr.when(*branch)
        return case_expr

    def judge(
        self, docs: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Apply the rules to every input row, including duplicates.

        Returns ``keep_columns``, the text statistics, ``base_failed``, ``reason`` and ``kept``; other columns are
        ignored. Null or empty text is rejected as too short. A value equal to a threshold does not count as above it.
        Each text is processed by a single task, so a very long one needs about 20 times its size in memory.
        """
        statistics = compute_text_statistics(docs, keep_columns)
        evaluated = statistics.withColumns(
            {
                "base_failed": expr(" OR ".join(BASE_RULES.values())),
                "reason": self.reason(statistics),
            }
        )
        return evaluated.withColumn("kept", col("reason").isNull())


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    min_support: int = 3,
) -> DecisionList:
    """Fit a decision list on at most ``max_rows`` of the ``labels`` (``doc_id``, ``label``; 1 is good).

    Training stops when the next rule would not cover at least ``min_support`` more bad examples than good ones. The
    list is empty unless both classes are present.
    """
    sample = compute_text_statistics(
        sample_labelled_docs(docs, labels, max_rows), ["doc_id", "label"]
    )
    table = sample.selectExpr(
        "label = 0 AS bad", "pmod(hash(doc_id), 3) > 0 AS grows", *FEATURES
    ).toArrow()
    examples = np.rec.fromarrays(
        [column.to_numpy() for column in table.columns], names=table.column_names
    )
    return DecisionList(learn_covering_rules(examples, min_support))


def learn_covering_rules(examples: np.ndarray, min_support: int) -> list[Rule]:
    """Learn rules that cover the ``bad`` examples. ``grows`` marks the growing set; the rest is the pruning set."""
    rules = []
    while conditions := _grow_rule(examples[examples["grows"]]):
        rule = _prune_rule(conditions, examples[~examples["grows"]])
        if (
            _net_coverage(rule, examples) < min_support
            or _net_coverage(rule, examples[~examples["grows"]]) < 0
        ):
            break
        rules.append(rule)
        examples = examples[~rule.holds(examples)]
    return rules


def _grow_rule(examples: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until no good example is covered or no condition has positive gain."""
    conditions = []
    while examples["bad"].any() and not examples["bad"].all():
        splits = (
            _find_best_threshold(examples, feature, above)
            for feature in FEATURES
            for above in (True, False)
        )
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        examples = examples[condition.holds(examples)]
    return conditions


def _find_best_threshold(
    examples: np.ndarray, feature: str, above: bool
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain of any split between adjacent feature values, and the condition for that split."""
    order = np.argsort(examples[feature])[:: -1 if above else 1]
    values = examples[feature][order]
    cum_bad = np.cumsum(examples["bad"][order])
    candidates = np.flatnonzero((values[1:] != values[:-1]) & (cum_bad[:-1] > 0))
    if not len(candidates):
        return 0.0, None
    gains = cum_bad[candidates] * (
        np.log(cum_bad[candidates] / (candidates + 1))
        - np.log(cum_bad[-1] / len(cum_bad))
    )
    best_index = candidates[gains.argmax()]
    return gains.max(), Condition(
        feature, above, float(values[best_index] + values[best_index + 1]) / 2
    )


def _prune_rule(conditions: list[Condition], examples: np.ndarray) -> Rule:
    """Return the shortest prefix with the highest net coverage, or the full rule if no prefix covers any example."""
    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    if not prefixes[0].holds(examples).any():
        return prefixes[-1]
    return max(prefixes, key=lambda rule: _net_coverage(rule, examples))


def _net_coverage(rule: Rule, examples: np.ndarray) -> int:
    covered_labels = examples["bad"][rule.holds(examples)]
    return int(2 * covered_labels.sum() - len(covered_labels))
