import json

import pytest

from cratekeep.cli import main
from cratekeep.registry import JOBS
from tests.shelf import BASE_TIMESTAMP, Shelf


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    builder = Shelf()
    builder.track(
        "/music/A/One (2000) [MP3]/1.mp3",
        albumartist="Sampler",
        modified=BASE_TIMESTAMP,
    )
    return builder.write(tmp_path / "data")


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(len(line.split()) > 5 for line in lines)


def test_explain_prints_job_description_and_options(capsys):
    main(["explain", "drop_tag_keys"])
    explanation = capsys.readouterr().out
    assert "tag_changes" in explanation and "prefixes = ('PRIV:',)" in explanation


def test_run_accepts_options_and_saves_queryable_tables(data_dir, tmp_path, capsys):
    conventions_path = tmp_path / "rules.json"
    out_dir = str(tmp_path / "out")
    conventions_path.write_text(json.dumps({"placeholder_artists": ["Sampler"]}))
    options = [
        "--out",
        out_dir,
        "--conventions",
        str(conventions_path),
        "--option",
        "delete=true",
    ]
    main(["run", "fix_placeholder_artists", "--data", data_dir, *options])
    assert "Sampler" in capsys.readouterr().out
    main(["sql", out_dir, "SELECT op FROM tag_changes"])
    assert "delete" in capsys.readouterr().out
    main(["describe", out_dir])
    assert set(json.loads(capsys.readouterr().out)["tables"]) == {
        "outcomes",
        "tag_changes",
    }


def test_run_writes_result_to_directory(data_dir, tmp_path):
    options = [
        "--option",
        "since=2024-05-31T00:00:00Z",
        "--result",
        str(tmp_path / "result"),
        "--format",
        "csv",
    ]
    main(["run", "catalog_partial_scan", "--data", data_dir, *options])
    assert "/music/A/One (2000) [MP3],1,1,0,4.0" in "".join(
        file.read_text() for file in tmp_path.rglob("*.csv")
    )


def test_unknown_option_is_rejected_before_job_runs():
    with pytest.raises(SystemExit, match="does not take out_dir"):
        main(["run", "tracks_per_year", "--data", "nowhere", "--out", "nowhere"])


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="there is no table library_files"):
        main(["run", "catalog_albums", "--data", str(tmp_path)])
