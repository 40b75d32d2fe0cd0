"""A text quality classifier built from a small, weighted set of interpretable rules.

Every path from the root of a shallow tree is a candidate rule over the text statistics. Lasso logistic regression
selects a sparse subset, which is compiled into a single Spark expression, so scoring needs no Spark ML model.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, when

from cratekeep.llm.corpus import MAX_TRAINING_ROWS, TRAINING_TASKS, sample_labelled_docs
from cratekeep.llm.text_statistics import (
    FEATURES,
    Condition,
    Rule,
    compute_text_statistics,
)
from cratekeep.sources.workspace import materialize

_MAX_ITERATIONS = 10_000
_TOLERANCE = 1e-6
_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are ``intercept`` plus the weight of each matching rule."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, statistics: DataFrame) -> Column:
        """Return the predicted probability as an expression over the columns of ``compute_text_statistics``."""
        terms = (
            when(rule.holds(statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and ``score``, the probability of good quality, for every input row.

        Duplicate rows are preserved. The score depends only on the text, which is never truncated; other columns are
        ignored. A null or empty text is scored with all statistics set to 0. A very long text is processed by a single
        task, which needs about 20 times its size in memory.
        """
        keep = [name for name in keep if name != "score"]
        statistics = compute_text_statistics(docs, keep)
        return statistics.select(*keep, self.probability(statistics).alias("score"))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join(
            [
                f"{self.intercept:+.3f}",
                *(f"{weight:+.3f} if {rule}" for rule, weight in ranked),
            ]
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 16,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Train a rule ensemble on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``label``; 1 is good).

    A higher ``penalty`` selects fewer rules. If a class is missing or no statistic distinguishes the classes, the
    model has no rules and scores every text with the positive class prior, using add-one smoothing.
    """
    sample = compute_text_statistics(
        sample_labelled_docs(docs, labels, max_rows), ["label"]
    )
    train_df = materialize(sample.select("label", *FEATURES)).coalesce(TRAINING_TASKS)
    class_counts = dict(train_df.groupBy("label").count().take(2))
    prior = RuleEnsemble(
        log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)), {}
    )
    if len(class_counts) < 2:
        return prior

    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=160,
        minInstancesPerNode=2,
        bootstrap=False,
        seed=0,
    ).fit(train_df.select("label", array_to_vector(array(*FEATURES)).alias("features")))
    rules = sorted(
        {rule for tree in forest.trees for rule in extract_tree_rules(tree)},
        key=lambda r: (len(r.conditions), r),
    )
    if not rules:
        return prior

    # Aggregate before collecting: rows matching the same rules have identical features, and few patterns occur.
    rule_matches = array(*(rule.holds(train_df) for rule in rules)).alias("holds")
    patterns = (
        train_df.groupBy(rule_matches, "label")
        .count()
        .orderBy("holds", "label")
        .take(max_rows)
    )
    x, y, counts = (np.array(column, float) for column in zip(*patterns))
    # Deduplicate rules that agree on every training row, keeping the shortest.
    unique_indices = np.sort(np.unique(x, axis=1, return_index=True)[1])
    intercept, weights = fit_lasso_logistic(
        x[:, unique_indices], y, counts / counts.sum(), penalty
    )
    return RuleEnsemble(
        intercept,
        {
            rules[i]: weight
            for i, weight in zip(unique_indices, weights.tolist())
            if weight
        },
    )


def fit_lasso_logistic(
    x: np.ndarray, y: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the weights' L1 norm.

    Uses accelerated proximal gradient descent (Beck and Teboulle, 2009). Centring the features allows larger steps.
    """
    means = sample_weights @ x
    design = np.column_stack([np.ones(len(x)), x - means])
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_MAX_ITERATIONS):
        errors = (1 + np.tanh(design @ lookahead / 2)) / 2 - y
        updated = lookahead - step_size * ((sample_weights * errors) @ design)
        previous = weights
        weights = updated - np.clip(updated, -shrinkage, shrinkage)
        if np.abs(weights - lookahead).max() < _TOLERANCE * step_size:
            break
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return float(weights[0] - means @ weights[1:]), weights[1:]


def extract_tree_rules(tree: DecisionTreeClassificationModel) -> list[Rule]:
    """Return a rule for the path to each non-root node, keeping only the tightest upper and lower bound per feature."""
    path: list[Condition] = []
    rules = []
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(
        tree.toDebugString
    ):
        path[len(indent) :] = [
            Condition(FEATURES[int(feature)], comparison == ">", float(threshold))
        ]
        tightest_bounds = {
            (condition.feature, condition.above): condition for condition in path
        }
        rules.append(Rule(tuple(sorted(tightest_bounds.values()))))
    if len(rules) != tree.numNodes - 1:
        raise ValueError(
            "this version of Spark describes its trees in a form that is not understood"
        )
    return rules
