"""Tests for text statistics, the rule ensemble and decision lists. The low-quality texts are synthetic."""

import random
import re
import string
import zlib
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector

from cratekeep.llm import decision_lists, jobs, rule_ensemble
from cratekeep.llm.text_statistics import (
    COUNT_COLUMNS,
    FEATURES,
    Condition,
    Rule,
    compute_text_statistics,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    create_labels_df,
    generate_text,
    assert_rows_equal,
    read_stored_rows,
)
from tests.results import rows
from tests.shelf import create_df


def compute_base_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_extended_counts(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text := text or "")
    return (
        sum(bool(re.search(r"[^ \t-\r]", line)) for line in text.split("\n")),
        sum(char in string.digits for char in text),
        sum(char in string.punctuation for char in text),
        len(set(words)),
        sum(word == next_word for word, next_word in pairwise(words)),
        sum(word.isupper() for word in words),
        sum(word[-1] in ".!?" for word in words),
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(10)
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")] * 60
    texts = [
        (doc_id, transform(generate_text(rng, rng.randint(15, 80))))
        for doc_id, transform in enumerate(transforms)
    ]
    labels = [
        (doc_id, int(transform is str)) for doc_id, transform in enumerate(transforms)
    ]
    return (
        documents(spark, texts + make_edge_case_rows()),
        create_labels_df(spark, [*labels, (None, 0), (900, None)]),
        labels,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(11)
    fragments = [
        "a ",
        "a ",
        "é😀 ",
        "A\t",
        "\n",
        "\n",
        " ",
        "#|\r",
        "\xa0",
        "\v",
        "É7. ",
        "?",
        "٣",
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)))
        for doc_id in range(600)
    ] + make_edge_case_rows()
    stats_df = compute_text_statistics(documents(spark, docs)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows_equal(
        stats_df,
        [
            (doc_id, *compute_base_counts(text), *compute_extended_counts(text))
            for doc_id, text in docs
        ],
    )


def test_extracted_tree_rules_include_exact_match_for_each_leaf(spark):
    feature_matrix = np.random.default_rng(16).random((400, len(FEATURES)))
    labels = (np.abs(feature_matrix[:, 0] - 0.5) < 0.25) ^ (feature_matrix[:, 3] > 0.7)
    train_df = create_df(
        spark,
        "id int, label double, values array<double>",
        list(zip(range(400), 1.0 * labels, feature_matrix)),
    )
    train_df = train_df.withColumn("features", array_to_vector("values"))
    tree = DecisionTreeClassifier(maxDepth=4, leafCol="leaf").fit(train_df)
    leaves = np.array(
        [leaf for _, leaf in rows(tree.transform(train_df), "id", "leaf")]
    )
    rule_masks = {
        rule.holds(dict(zip(FEATURES, feature_matrix.T))).tobytes()
        for rule in rule_ensemble.extract_tree_rules(tree)
    }
    assert len(set(leaves)) > 4 and all(
        (leaves == leaf).tobytes() in rule_masks for leaf in set(leaves)
    )
    with pytest.raises(ValueError, match="not understood"):
        rule_ensemble.extract_tree_rules(
            SimpleNamespace(toDebugString="when x0 < 1", numNodes=3)
        )


def test_ensemble_separates_classes_and_scores_every_row(spark, examples):
    docs, labels_df, labels = examples
    model = rule_ensemble.fit(docs, labels_df, trees=6)
    scored = rows(model.score(docs))
    assert len(scored) == docs.count() and all(0 <= score <= 1 for _, score in scored)
    assert [(doc_id, int(dict(scored)[doc_id] > 0.5)) for doc_id, _ in labels] == labels
    assert " if " in str(model)
    assert model.score(documents(spark, [])).isEmpty()


def test_lasso_meets_optimality_conditions_and_drops_uninformative_rules():
    rng = np.random.default_rng(15)
    rule_matrix = (rng.random((4000, 20)) < 0.3).astype(float)
    labels = rng.random(4000) < 1 / (
        1 + np.exp(1 - 3 * rule_matrix[:, 0] + 2 * rule_matrix[:, 1])
    )
    intercept, weights = rule_ensemble.fit_lasso_logistic(
        rule_matrix, labels, np.full(4000, 1 / 4000), 0.01
    )
    gradient = (
        rule_matrix.T
        @ (1 / (1 + np.exp(-intercept - rule_matrix @ weights)) - labels)
        / 4000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.01, 0.01], abs=1e-4)
        and np.abs(gradient[2:]).max() < 0.01
    )


def test_ensemble_logit_is_intercept_plus_matching_rule_weights(spark):
    is_long = Condition("n_words", True, 2)
    has_no_symbols = Condition("symbol_share", False, 0)
    model = rule_ensemble.RuleEnsemble(
        -1.0, {Rule((is_long,)): 1.0, Rule((is_long, has_no_symbols)): 2.0}
    )
    scored = rows(
        model.score(documents(spark, [(1, "a b"), (2, "a b #"), (3, "a b c")]))
    )
    assert [np.log(score / (1 - score)) for _, score in scored] == pytest.approx(
        [-1, 0, 2]
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(904, 1)], 2 / 3), ([(900, 0), (901, 1)], 0.5)]
)
def test_degenerate_training_data_yields_no_rules(spark, marks, score):
    docs = documents(spark, make_edge_case_rows())
    labels_df = create_labels_df(spark, marks)
    assert rows(rule_ensemble.fit(docs, labels_df).score(docs), "score")[
        0
    ] == pytest.approx((score,))
    assert decision_lists.fit(docs, labels_df).rules == []


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(12)
    features = {name: rng.random(3000) for name in FEATURES}
    is_bad = (features["symbol_share"] > 0.8) | (features["digit_share"] > 0.6) & (
        features["word_length"] <= 0.3
    )
    flag_columns = [is_bad ^ (rng.random(3000) < 0.03), np.arange(3000) % 3 > 0]
    rules = decision_lists.learn_covering_rules(
        np.rec.fromarrays(
            [*flag_columns, *features.values()], names=["bad", "grows", *features]
        ),
        5,
    )
    assert {condition.feature for condition in rules[0].conditions} == {"symbol_share"}
    assert len(rules) <= 5
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == is_bad
    ).mean() > 0.99


def test_decision_list_reports_first_match_and_prioritizes_base_rules(spark, examples):
    docs, labels_df, labels = examples
    verdicts = rows(
        decision_lists.fit(docs, labels_df).judge(docs), "doc_id", "kept", "reason"
    )
    assert [
        (doc_id, int(kept))
        for doc_id, kept, _ in verdicts
        if doc_id in range(len(labels))
    ] == labels
    assert {(900, False, "too short"), (901, False, "too short")} <= set(verdicts)

    decision_list = decision_lists.DecisionList(
        [Rule((Condition("n_words", True, threshold),)) for threshold in (11, 10)]
    )
    texts = [
        (size, generate_text(random.Random(size), size)) for size in (9, 10, 11, 12)
    ] + [(13, "a " * 13)]
    reasons = [
        reason
        for _, reason in rows(
            decision_list.judge(documents(spark, texts)), "doc_id", "reason"
        )
    ]
    assert reasons == [
        "too short",
        None,
        "n_words > 10",
        "n_words > 11",
        "too repetitive",
    ]
    assert decision_list.judge(documents(spark, [])).isEmpty()


def test_held_out_accuracy_exceeds_thresholds(spark, data_root):
    sf_dir = data_root / "sf0.1"
    labels = read_stored_rows(sf_dir, "labels", "doc_id", "quality")
    held_out = [
        (doc_id, label)
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    predictions = dict(
        rows(jobs.quality_scores(spark, str(sf_dir)), "doc_id", "predicted")
    )
    verdicts = dict(rows(jobs.quality_verdicts(spark, str(sf_dir)), "doc_id", "kept"))
    assert np.mean([predictions[doc_id] == label for doc_id, label in held_out]) > 0.98
    assert np.mean([verdicts[doc_id] == label for doc_id, label in held_out]) > 0.95
