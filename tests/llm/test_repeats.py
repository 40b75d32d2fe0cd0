import random
import re

from cratekeep.llm import jobs
from cratekeep.llm.repeats import DedupUnits, remove_duplicate_spans
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    assert_rows_equal,
    read_stored_rows,
)
from tests.results import rows

NOTICE = "Tous droits réservés 😀 pour toujours."


def reference_line_deduplication(docs: list[tuple]) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        deduplicated = ""
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            normalized = " ".join(line.lower().split())
            deduplicated += "" if normalized and normalized in seen else line
            seen.add(normalized)
        result.append((doc_id, deduplicated))
    return result


def test_line_deduplication_matches_sequential_reference(crowded, data_root):
    docs = read_stored_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    result = remove_duplicate_spans(
        documents(crowded, docs), DedupUnits(passage_words=None)
    )
    assert_rows_equal(
        result.select("doc_id", "text"), reference_line_deduplication(docs)
    )


def test_ignores_case_and_whitespace_and_reports_original_offsets(spark):
    upper_notice = "  " + NOTICE.upper().replace(" ", " \t")
    docs = documents(
        spark,
        [(2, f"é😀\n{upper_notice}\nYes.\nYes."), (1, f"{NOTICE}\nYes.\n{NOTICE}")],
    )
    assert rows(remove_duplicate_spans(docs, DedupUnits(min_chars=20))) == [
        (
            1,
            f"{NOTICE}\nYes.\n",
            [{"start": len(NOTICE) + 6, "end": 2 * len(NOTICE) + 6}],
            len(NOTICE),
            0,
        ),
        (
            2,
            "é😀\nYes.\nYes.",
            [{"start": 3, "end": len(upper_notice) + 4}],
            len(upper_notice) + 1,
            0,
        ),
    ]


def test_removes_short_duplicate_lines_and_preserves_bom_outside_spans(spark):
    bom = "\N{BYTE ORDER MARK}"
    docs = [
        (1, "Accept all cookies\n你好"),
        (2, f"{bom}own\naccept all cookies\n{bom}more\n你好\n{bom}last"),
    ]
    expected = [docs[0], (2, f"{bom}own\n{bom}more\n{bom}last")]
    assert_rows_equal(
        remove_duplicate_spans(documents(spark, docs)).select("doc_id", "text"),
        expected,
    )


def test_deduplicates_paragraphs_with_custom_rank(spark):
    paragraph = f"{NOTICE}\nsecond line"
    docs = documents(
        spark,
        [
            (1, f"{paragraph}\n\nown"),
            (2, f"own\n \n{paragraph}"),
            (3, f"{NOTICE}\nanother line"),
        ],
    )
    result = remove_duplicate_spans(
        docs, DedupUnits(paragraphs=True, min_chars=20), rank="-doc_id"
    )
    assert rows(result.where("removed_chars > 0"), "doc_id", "text") == [(1, "own")]


def test_removes_long_mid_line_passages_and_keeps_short_ones(crowded):
    rng, docs = random.Random(5), []
    for n_words in [33] * 10 + [50] * 20 + [200] * 5:
        passage = generate_text(rng, n_words)
        for _ in range(2):
            prefix = generate_text(rng, rng.randint(1, 60))
            suffix = generate_text(rng, rng.randint(1, 60))
            docs.append(
                (len(docs), f"{prefix} {passage} {suffix}", prefix, suffix, n_words)
            )
    result = dict(
        rows(
            remove_duplicate_spans(documents(crowded, [doc[:2] for doc in docs])),
            "doc_id",
            "text",
        )
    )
    for doc_id, text, prefix, suffix, n_words in docs:
        if doc_id % 2 == 0 or n_words == 33:
            assert result[doc_id] == text
        else:
            assert result[doc_id].startswith(prefix) and result[doc_id].endswith(suffix)
            assert len(result[doc_id].split()) - len(
                f"{prefix} {suffix}".split()
            ) <= min(32, n_words - 34)


def test_edge_case_rows_are_unchanged(spark):
    assert_rows_equal(
        remove_duplicate_spans(documents(spark, make_edge_case_rows())),
        [(*row, [], 0, 0) for row in make_edge_case_rows()],
    )
    assert_rows_equal(
        remove_duplicate_spans(documents(spark, [(1, None)])), [(1, None, [], 0, 0)]
    )
    assert_rows_equal(remove_duplicate_spans(documents(spark, [])), [])


def test_removed_spans_reproduce_output_on_sample_corpus(spark, data_root):
    originals = dict(
        read_stored_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    )
    result = rows(jobs.without_repeats(spark, str(data_root / "sf0.001")))
    assert len(result) == len(originals) and any(removed for *_, removed in result)
    for doc_id, text, removed, removed_chars, _ in result:
        remaining = originals[doc_id]
        for span in reversed(removed):
            remaining = remaining[: span["start"]] + remaining[span["end"] :]
        assert (text, removed_chars) == (
            remaining,
            len(originals[doc_id]) - len(remaining),
        )


def test_defaults_remove_required_duplicates_and_keep_unique_text(spark, data_root):
    docs = sorted(
        read_stored_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    )
    removed_spans = dict(
        rows(
            jobs.without_repeats(spark, str(data_root / "sf0.001")), "doc_id", "removed"
        )
    )
    seen_lines, seen_ngrams = set(), set()
    for doc_id, text in docs:
        words = list(re.finditer(r"\S+", text, re.ASCII))
        must_remove = set()
        for line in re.finditer(".+", text):
            if (normalized := tuple(line[0].lower().split())) in seen_lines:
                must_remove |= {
                    word.start()
                    for word in words
                    if line.start() <= word.start() < line.end()
                }
            seen_lines.add(normalized)
        may_remove, lower_words = set(must_remove), [word[0].lower() for word in words]
        doc_ngrams = {
            (start, size): tuple(lower_words[start : start + size])
            for size in (34, 50)
            for start in range(len(words) - size + 1)
        }
        for start, size in (
            window for window, ngram in doc_ngrams.items() if ngram in seen_ngrams
        ):
            may_remove |= {word.start() for word in words[start : start + size]}
            must_remove |= {
                word.start() for word in words[start + 16 : start + 34] if size == 50
            }
        seen_ngrams.update(doc_ngrams.values())
        removed_offsets = {
            offset
            for span in removed_spans[doc_id]
            for offset in range(span["start"], span["end"])
        }
        assert (
            must_remove
            <= removed_offsets & {word.start() for word in words}
            <= may_remove
        )
