"""Pipeline tests on a sample corpus with injected test cases. All texts and credentials are synthetic."""

import random
import shutil
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cratekeep.llm.corpus import DOCUMENT_COLUMNS, read_table, get_tokenizer_path
from cratekeep.llm.jobs import BPE_FILE
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    read_stored_rows,
)
from tests.results import rows

TOXIC, ORIGINAL, COPY, NEAR_COPY, LEAK, SECRET = range(1000, 1006)


def write_modified_corpus(
    source_dir, target_dir, rows_to_add: list[tuple], keep: int | None = None
) -> str:
    base_table = pq.read_table(source_dir / "documents.parquet").slice(0, keep)
    extra_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows_to_add],
        base_table.schema,
    )
    table = pa.concat_tables([base_table, extra_table])
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    pq.write_table(table, target_dir / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copyfile(source_dir / name, target_dir / name)
    return str(target_dir)


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory) -> list[pa.Table]:
    """Run the pipeline once and return each stage's input, followed by the final output."""
    source_dir = data_root / "sf0.01"
    rng = random.Random(14)
    original = generate_text(rng, 200)
    injected_rows = [
        (TOXIC, f"{generate_text(rng, 60)} you stupid worthless idiot"),
        (ORIGINAL, original),
        (COPY, original),
        (NEAR_COPY, f"{original} and then some"),
        (
            LEAK,
            f"{generate_text(rng, 300)} {read_stored_rows(source_dir, 'benchmark', 'text')[0][0]}",
        ),
        (SECRET, "log in with password=tr0ub4dor and wait"),
    ]
    corpus_dir = write_modified_corpus(
        source_dir,
        tmp_path_factory.mktemp("corpus"),
        injected_rows + make_edge_case_rows(),
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs, sf_dir: stage_inputs.append(
            docs.toArrow()
        ) or stage(session, docs, sf_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        result = corpus_pipeline.run(spark, corpus_dir).toArrow()
    return [*stage_inputs, result]


def test_injected_rows_are_dropped_by_expected_stage(stages):
    ids_by_stage = [
        set(table["doc_id"].to_pylist()) & set(range(1000, 1006)) for table in stages
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{TOXIC}, {COPY, NEAR_COPY}, {LEAK}, set(), set()]
    assert all(tuple(table.column_names) == DOCUMENT_COLUMNS for table in stages[1:-1])
    assert len(stages[-1]) > 0.7 * len(stages[0])


def test_secrets_are_masked_before_tokenization(stages):
    assert (SECRET, "log in with [SECRET] and wait", 29) in rows(
        stages[-2], "doc_id", "text", "n_chars"
    )
    ids = (
        Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
        .encode("log in with [SECRET] and wait")
        .ids
    )
    assert (SECRET, struct.pack(f"<{len(ids)}I", *ids)) in rows(
        stages[-1], "doc_id", "packed_ids"
    )


def test_output_ids_are_unique_and_null_id_is_kept(stages):
    ids = stages[-1]["doc_id"].to_pylist()
    assert len(ids) == len(set(ids)) and None in ids


def test_decontamination_keeps_clean_rows_with_duplicate_or_null_id(
    spark, data_root, tmp_path
):
    source_dir = data_root / "sf0.001"
    leaked_text = read_stored_rows(source_dir, "benchmark", "text")[0][0]
    clean_rows = [(1, "clean"), (None, "clean too"), (None, None)]
    corpus_dir = write_modified_corpus(
        source_dir,
        tmp_path,
        [(1, leaked_text), (None, leaked_text), *clean_rows],
        keep=0,
    )
    decontaminated_df = corpus_pipeline.drop_contaminated(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    "name", ["jaccard_join", "decontamination", "secret_scans", "bpe"]
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    crowded, data_root, tmp_path, name
):
    corpus_dir = write_modified_corpus(
        data_root / "sf0.001", tmp_path, make_edge_case_rows(), keep=0
    )
    result = dict(corpus_pipeline.STAGES)[name](
        crowded, read_table(crowded, corpus_dir, "documents"), corpus_dir
    )
    expected = (
        list(dict.fromkeys(make_edge_case_rows()))
        if name == "jaccard_join"
        else make_edge_case_rows()
    )
    if name == "bpe":
        assert_rows_equal(result.select("doc_id"), [row[:1] for row in expected])
    else:
        assert tuple(result.columns) == DOCUMENT_COLUMNS
        assert_rows_equal(result.select("doc_id", "text"), expected)


def test_interrupted_run_resumes_from_checkpoint_unless_input_changed(
    spark, data_root, tmp_path, monkeypatch
):
    corpus_dir = write_modified_corpus(data_root / "sf0.001", tmp_path, [], keep=12)
    out_dir = str(tmp_path / "out")
    calls = []

    def make_filter_stage(divisor: int):
        def stage(session, docs, sf_dir):
            calls.append(divisor)
            if calls == [2, 3]:
                raise InterruptedError("stopped by the test")
            return docs.where(f"doc_id % {divisor} = 0")

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("halves", make_filter_stage(2)), ("thirds", make_filter_stage(3))],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, out_dir)
    checkpoint = corpus_pipeline.run_with_checkpoints(spark, corpus_dir, out_dir)
    assert (calls, checkpoint.notes["rows"], checkpoint["thirds"].count()) == (
        [2, 3, 3],
        {"halves": 6, "thirds": 2},
        2,
    )

    write_modified_corpus(data_root / "sf0.001", tmp_path, [], keep=24)
    assert corpus_pipeline.run_with_checkpoints(spark, corpus_dir, out_dir).notes[
        "rows"
    ] == {"halves": 12, "thirds": 4}


def test_empty_corpus_returns_empty_result(spark, data_root, tmp_path):
    assert corpus_pipeline.run(
        spark, write_modified_corpus(data_root / "sf0.001", tmp_path, [], keep=0)
    ).isEmpty()
