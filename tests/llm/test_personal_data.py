"""Tests for PII detection and masking. All names, numbers and addresses are synthetic."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pytest

from cratekeep.llm import jobs, personal_data
from cratekeep.llm.labelers import Gazetteers
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    assert_rows_equal,
    read_stored_rows,
)
from tests.llm.planted_people import PiiCase, generate_pii_cases
from tests.results import rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_baseline_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if BASELINE_RULES[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit(documents(spark, []))


def detect_pii_spans(spark, model, texts: list[str]) -> list[list[dict]]:
    return [
        spans
        for _, spans in rows(
            model.find(documents(spark, list(enumerate(texts)))), "doc_id", "spans"
        )
    ]


def test_base_spans_match_regex_baseline(spark, model):
    rng = random.Random(6)
    fragments = [
        *"a_@..+- (é😀\n05",
        "a@b.c",
        "1.2",
        "255.",
        "256",
        "0007.",
        "4111 1111 1111 1111",
        "+1 487",
        "555-7209",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "0" * 13, "0" * 20]
    for text, spans in zip(texts, detect_pii_spans(spark, model, texts), strict=True):
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
        ] == find_baseline_spans(text)


def test_classifier_adds_labeler_supported_spans_and_ignores_hard_negatives(spark):
    cases = {
        "Dear Zorblat Quenby, thank you": [("name", "Zorblat Quenby")],
        "we met María García today": [("name", "María García")],
        "she lives at 12 Quenby Street now": [("address", "12 Quenby Street")],
        "call (487) 555-7209": [("local_phone", "(487) 555-7209")],
        "call +1 (487) 555-7209": [("phone", "+1 (487) 555-7209")],
        "SSN: 219-09-9999": [("national_id", "219-09-9999")],
        "pay to DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "he was born on 1980-02-03": [("birth_date", "1980-02-03")],
        "released on 1980-02-03 under the General Public License": [],
        "order 487-555-7209 and 4111111111111112, see page 12 Annual Report": [],
        "Paul Paul Paul " + "De " * 600: [],
        "The Brown Bear stood by St Paul Cathedral at 12:30:45": [],
        "Zuleika Okonor was admitted": [("name", "Zuleika Okonor")],
        "jane [at] example [dot] org": [
            ("masked_email", "jane [at] example [dot] org")
        ],
        "my phone is 07700 900123": [("local_phone", "07700 900123")],
        "call 4875557209": [("local_phone", "4875557209")],
        "she lives at 12 rue de Quenby": [("address", "12 rue de Quenby")],
        "seen from 2001:db8::8a2e:370:7334": [("ipv6", "2001:db8::8a2e:370:7334")],
    }
    fitted_model = personal_data.fit(documents(spark, list(enumerate(cases))))
    for (text, expected), spans in zip(
        cases.items(), detect_pii_spans(spark, fitted_model, list(cases)), strict=True
    ):
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == expected


def compute_recall_precision(
    spark, model, cases: list[PiiCase]
) -> dict[str, tuple[float, float]]:
    """Return the exact-span recall and precision for each PII kind."""
    counts_by_kind = defaultdict(Counter)
    for case, spans in zip(
        cases,
        detect_pii_spans(spark, model, [case.text for case in cases]),
        strict=True,
    ):
        counts_by_kind[case.kind]["planted"] += case.is_personal
        for span in spans:
            is_true_positive = case.is_personal and (
                span["kind"],
                span["start"],
                span["end"],
            ) == (case.kind, case.start, case.end)
            counts_by_kind[span["kind"]].update(found=1, right=is_true_positive)
    return {
        kind: (counts["right"] / counts["planted"], counts["right"] / counts["found"])
        for kind, counts in counts_by_kind.items()
        if counts["planted"]
    }


def test_trained_classifier_detects_held_out_cases_and_beats_majority_vote(
    spark, model
):
    fitted_model = personal_data.fit(
        documents(
            spark, list(enumerate(case.text for case in generate_pii_cases(1, 500)))
        )
    )
    trained_metrics, majority_metrics = (
        compute_recall_precision(spark, detector, generate_pii_cases(2, 200))
        for detector in (fitted_model, model)
    )
    assert len(trained_metrics) == 8
    assert all(
        recall >= 0.9 and precision >= 0.85
        for recall, precision in trained_metrics.values()
    ), trained_metrics
    assert (
        np.mean(list(trained_metrics.values()))
        > np.mean(list(majority_metrics.values())) + 0.01
    )
    assert (
        max(
            abs(reliability - 0.9)
            for reliability in fitted_model.reliabilities["name"].values()
        )
        > 0.05
    )


def test_gazetteers_are_configurable(spark, model):
    custom_model = replace(
        model, gazetteers=Gazetteers(given_names=["Zorblat"], surnames=[])
    )
    texts = ["we met Zorblat Quenby", "we met Jane Smith"]
    assert [
        list(map(len, detect_pii_spans(spark, detector, texts)))
        for detector in (model, custom_model)
    ] == [[0, 1], [1, 0]]


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(7)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    estimated = personal_data.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(reliabilities, abs=0.02)


def test_handles_long_character_runs_and_many_spans(spark, model):
    texts = [
        "a" * 200_000 + " @",
        "7" * 200_000,
        "a@b" + ".c" * 50_000,
        "é a@b.co" * 10_000,
    ]
    spans_per_text = detect_pii_spans(spark, model, texts)
    assert list(map(len, spans_per_text)) == [0, 0, 1, 10_000]
    assert spans_per_text[3][-1]["end"] == len(texts[3])


def test_masking_merges_overlapping_spans_and_preserves_edge_case_rows(spark, model):
    docs_df = documents(spark, [(1, "😀 a@10.0.0.1 é b@c.de."), *make_edge_case_rows()])
    assert_rows_equal(
        model.mask(docs_df).select("doc_id", "text"),
        [(1, "😀 [PERSONAL] é [PERSONAL]."), *make_edge_case_rows()],
    )
    assert model.find(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_baseline_without_python_udfs_or_shuffle(
    spark, data_root, capsys
):
    expected = []
    for doc_id, text in read_stored_rows(
        data_root / "sf0.01", "documents", "doc_id", "text"
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_baseline_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, BASELINE_RULES),
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = jobs.personal_data_spans(spark, str(data_root / "sf0.01"))
    assert_rows_equal(result_df, expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
