"""Tests for secret detection and masking. All keys and passwords are fake."""

import math
import random
import re
import string
from base64 import b64encode
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyspark
import pytest

from cratekeep.llm import jobs, secret_scans
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    assert_rows_equal,
    read_stored_rows,
)
from tests.results import rows

FAKE_SECRET = "q7Zp2LxV9mKd4RtB8wYc1HsN"
BASELINE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_baseline_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASELINE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_secret_spans(spark, texts: list[str], **options) -> list[list[dict]]:
    secrets_df = secret_scans.find_secrets(
        documents(spark, list(enumerate(texts))), **options
    )
    return [spans for _, spans in rows(secrets_df, "doc_id", "spans")]


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(8)
    fragments = [
        *"=: \"'é😀\nZ.",
        "Token",
        "api_key=",
        "PASSWD: ",
        "ſecret=",
        "AKIA",
        "Q7Z2L9M4",
        "0a1b2c3d4e5f",
        "123456",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)]
    for text, spans in zip(texts, detect_secret_spans(spark, texts), strict=True):
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
        ] == find_baseline_spans(text)


def test_max_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(9)
    texts = [
        "".join(rng.choices("aAb1_-+/Zq"[: size % 10 + 1], k=size))
        for size in range(1, 60)
    ]
    entropy_df = documents(spark, list(enumerate(texts))).selectExpr(
        "doc_id", secret_scans.max_window_entropy("text", 8)
    )
    expected = [
        max(
            (entropy(text[start : start + 8]) for start in range(len(text) - 7)),
            default=None,
        )
        for text in texts
    ]
    assert [max_entropy for _, max_entropy in rows(entropy_df)] == pytest.approx(
        expected, abs=1e-9
    )


def test_flags_high_entropy_strings_unless_allowlisted_or_already_reported(spark):
    cases = {
        f"use {FAKE_SECRET}== here": ["entropy"],
        "x" * 300 + FAKE_SECRET + "x" * 300: ["entropy"],
        "9F3A61C07BE45D28A1C7": ["entropy"],
        f"token = {FAKE_SECRET}": ["assign"],
        "9f3a61c07be45d28a1c7e0b4": ["hex"],
        "9f3a61c0-7be4-5d28-a1c7-e0b49f3a61c0": [],
        f"sha256-{FAKE_SECRET}": [],
        "com/products/2021/winter-jackets_by_size/page3": [],
        "Donaudampfschifffahrtsgesellschaftskapitaen 31415926535897932384": [],
        "AbstractSingletonProxyFactoryBeanBuilder": [],
        "XMLHttpRequestUploadProgressEvent getElementsByTagName Bundesausbildungsfoerderungsgesetz2019": [],
        f"{string.ascii_letters}0123456789 {FAKE_SECRET}EXAMPLEKEY": [],
        f"https://example.com/samples/{FAKE_SECRET}": ["entropy"],
        f"bot-123456789012-{FAKE_SECRET}": ["entropy"],
    }
    assert [
        [span["kind"] for span in spans]
        for spans in detect_secret_spans(spark, list(cases))
    ] == list(cases.values())
    assert detect_secret_spans(spark, [FAKE_SECRET], allow=["^q7Z"]) == [[]]


ALPHABETS = {
    "hexadecimal": "0123456789ABCDEF",
    "base 32": string.ascii_uppercase + "234567",
    "upper case with digits": string.ascii_uppercase + string.digits,
    "lower case with digits": string.ascii_lowercase + string.digits,
    "letters": string.ascii_letters,
    "base 62": string.ascii_letters + string.digits,
    "base 64": string.ascii_letters + string.digits + "+/",
}


def test_random_key_recall_is_at_least_90_percent_per_alphabet_and_length(spark):
    rng = random.Random(10)
    key_formats = [(name, length) for name in ALPHABETS for length in (20, 24, 32)]
    keys = [
        (key_format, "".join(rng.choices(ALPHABETS[key_format[0]], k=key_format[1])))
        for key_format in key_formats * 300
    ]
    detected_spans = detect_secret_spans(spark, [f"use {key} here" for _, key in keys])
    detection_counts = Counter(
        key_format for (key_format, _), spans in zip(keys, detected_spans) if spans
    )
    assert (
        min(detection_counts[key_format] for key_format in key_formats) >= 270
    ), detection_counts


def test_false_positive_rate_is_low_on_source_code_identifiers(spark):
    sources = (
        file.read_text(encoding="utf-8")
        for file in Path(pyspark.__file__).parent.glob("ml/*.py")
    )
    names = sorted(
        {
            name
            for source in sources
            for name in re.findall(r"\b[A-Za-z_]\w{19,}", source, re.ASCII)
        }
    )
    false_positives = [
        name for name, spans in zip(names, detect_secret_spans(spark, names)) if spans
    ]
    assert len(names) > 200 and len(false_positives) <= 0.05 * len(
        names
    ), false_positives


def test_large_base64_blob_yields_single_span(spark):
    blob = b64encode(random.Random(11).randbytes(3_000_000)).decode()
    entropy_spans = [
        (span["start"], span["end"])
        for span in detect_secret_spans(spark, [f"data:{blob}"])[0]
        if not span["base"]
    ]
    assert entropy_spans == [(5, 5 + len(blob))]


def test_masking_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    texts = [
        (1, f"😀 secret: {'0a1b' * 6} é {FAKE_SECRET}."),
        (2, "token=abcdef é " * 10_000),
        (3, "z1" * 20_000),
    ]
    masked_df = secret_scans.mask_secrets(
        documents(spark, texts + make_edge_case_rows())
    ).select("doc_id", "text")
    assert_rows_equal(
        masked_df,
        [
            (1, "😀 [SECRET] é [SECRET]."),
            (2, "[SECRET] é " * 10_000),
            texts[2],
            *make_edge_case_rows(),
        ],
    )
    assert secret_scans.find_secrets(documents(spark, [])).isEmpty()


def test_job_matches_reference_without_python_udf_or_shuffle(spark, data_root, capsys):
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
                *(serialized_spans.count(rule[0]) for rule in BASELINE_RULES),
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = jobs.secret_spans(spark, str(data_root / "sf0.01"))
    assert_rows_equal(result, expected)
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
