from cratekeep.llm import __main__ as command_line
from cratekeep.llm.jobs import secret_spans
from cratekeep.llm.token_store import TokenStore
from tests.results import assert_results_equal


def test_runs_job_by_name_and_writes_result(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master, settings: spark)
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    command_line.main(["secret_spans", "--data", data_dir, "--result", output_dir])
    assert_results_equal(spark.read.parquet(output_dir), secret_spans(spark, data_dir))
    assert len(command_line.JOBS) == 13


def test_accepts_job_parameters_as_cli_options(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master, settings: spark)
    path_args = [
        "--data",
        str(data_root / "sf0.001"),
        "--result",
        str(tmp_path / "result"),
    ]
    command_line.main(
        [
            "stored_token_ids",
            *path_args,
            "--store-dir",
            str(tmp_path / "ids"),
            "--end-id",
            "49407",
        ]
    )
    end_tokens_df = TokenStore(spark, str(tmp_path / "ids")).occurrences(49407)
    assert end_tokens_df.count() == spark.read.parquet(str(tmp_path / "result")).count()
