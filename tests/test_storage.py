"""Tests for snapshots, file formats and the shared workspace."""

import json
from datetime import UTC, datetime
from itertools import product
from types import SimpleNamespace

import pytest

from cratekeep.functions.sql import literal
from cratekeep.plans.review.jobs import export_report
from cratekeep.sources import snapshots
from cratekeep.sources.formats import FILE_FORMATS
from cratekeep.sources.snapshots import (
    Stages,
    find_latest_snapshot,
    open_snapshot,
    publish,
)
from cratekeep.sources.storage import Storage
from cratekeep.sources.tables import InputTables
from cratekeep.sources.workspace import (
    SHARED_FOLDER_CONFIG_KEY,
    materialize,
    get_shared_folder,
)
from cratekeep.streaming.jobs import stream_listing_merge
from tests.results import assert_results_equal, rows
from tests.shelf import BASE_TIMESTAMP, Shelf, create_df

EDGE_CASE_TEXTS = [
    None,
    "null",
    "x" * 50_000,
    "${env:HOME}",
    *(
        "".join(chars)
        for length in range(4)
        for chars in product("a \"',\\\n\r#é", repeat=length)
    ),
]


def create_id_value_df(spark, *records):
    return create_df(spark, "id int, value string", list(records))


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_export_round_trips_edge_case_strings(spark, tmp_path, file_format):
    report_df = create_df(
        spark,
        "first string, id int, last string",
        [(text, i, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    )
    assert_results_equal(
        export_report(report_df, str(tmp_path), [file_format]).drop("file_format"),
        report_df,
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_export_round_trips_collections_timestamps_and_binary(
    spark, tmp_path, file_format
):
    schema = "id int, names array<string>, tags map<string,int>, seen timestamp, share double, content binary"
    populated_row = (
        1,
        ['a,"b"', None, ""],
        [("k", 1)],
        datetime(2024, 6, 1, 1, 2, 3, 456789, UTC),
        1 / 3,
        bytes(range(99)),
    )
    report_df = create_df(
        spark,
        schema,
        [populated_row, (2, [], [], None, None, b""), (3, None, None, None, 0.0, None)],
    )
    assert_results_equal(
        export_report(report_df, str(tmp_path), [file_format]).drop("file_format"),
        report_df,
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    export_report(create_id_value_df(spark, (1, "old")), str(tmp_path))
    export_report(create_id_value_df(spark), str(tmp_path))
    snapshot = open_snapshot(spark, str(tmp_path))
    assert {name: df.count() for name, df in snapshot.items()} == dict.fromkeys(
        FILE_FORMATS, 0
    )


def test_sql_literal_escapes_edge_case_strings(spark):
    texts = EDGE_CASE_TEXTS[1:]
    assert rows(
        spark.range(1).selectExpr(f"array({', '.join(map(literal, texts))})")
    ) == [(texts,)]


def test_failed_write_does_not_publish_snapshot(spark, tmp_path):
    with pytest.raises(Exception, match="broken"), publish(
        spark, str(tmp_path)
    ) as draft:
        draft.save_all(
            good=create_id_value_df(spark, (1, "a")),
            bad=spark.range(1).selectExpr("string(raise_error('broken'))"),
        )
    assert find_latest_snapshot(spark, str(tmp_path)) is None


@pytest.mark.parametrize(
    ("share", "state"), [(100, [1, 4, 5]), (snapshots.FOLDED_SHARE, [4, 5])]
)
def test_increments_accumulate_and_only_large_patches_are_compacted_into_base_table(
    spark, tmp_path, monkeypatch, share, state
):
    monkeypatch.setattr(snapshots, "FOLDED_SHARE", share)
    monkeypatch.setattr(snapshots, "MAX_INCREMENTS", 3)
    output_dir, expected = str(tmp_path), {}
    steps = [
        ({1: "a", 2: "b", 3: "c"}, []),
        ({2: "B"}, [1, 2]),
        ({1: "back"}, [3]),
        ({}, [2]),
        ({4: "d"}, [9]),
    ]
    for version, (upserts, deleted_ids) in enumerate(steps, start=1):
        with publish(
            spark, output_dir, find_latest_snapshot(spark, output_dir)
        ) as draft:
            draft.upsert(
                "state",
                create_id_value_df(spark, *upserts.items()),
                ["id"],
                create_id_value_df(spark, *((key, "") for key in deleted_ids)),
            )
            draft.append("log", create_id_value_df(spark, (version, "step")))
        expected = {
            key: value for key, value in expected.items() if key not in deleted_ids
        } | upserts
        snapshot = open_snapshot(spark, output_dir)
        assert rows(snapshot["state"]) == sorted(expected.items())
        assert snapshot["log"].count() == version

    def parse_versions(locations: list[str]) -> list[int]:
        return [
            int(location.removeprefix(f"{output_dir}/")[:8]) for location in locations
        ]

    assert parse_versions(snapshot.locations("state")) == state
    assert parse_versions(snapshot.locations("log")) == [3, 4, 5]
    assert parse_versions(snapshot.obsolete_folders()) == [
        version for version in (1, 2) if version not in state
    ]


def test_snapshot_with_manifest_in_version_folder_can_be_read_and_updated(
    spark, tmp_path
):
    existing_df = create_id_value_df(spark, (1, "old"))
    version_dir = tmp_path / "00000003-0123abcd"
    existing_df.write.parquet(str(version_dir / "log"))
    table_metadata = {
        "schema": existing_df.schema.jsonValue(),
        "parts": [f"{version_dir.name}/log"],
    }
    (version_dir / "_manifest.json").write_text(
        json.dumps({"tables": {"log": table_metadata}, "notes": {}})
    )
    (tmp_path / "00000004-0123abcd").mkdir()
    with snapshots.update_snapshot(spark, str(tmp_path)) as draft:
        draft.append("log", create_id_value_df(spark, (2, "new")))
    assert rows(open_snapshot(spark, str(tmp_path))["log"]) == [(1, "old"), (2, "new")]


def test_stages_are_skipped_only_when_inputs_are_unchanged(spark, tmp_path):
    processed = []
    for inputs in ("monday", "monday", "tuesday"):
        Stages(spark, str(tmp_path), inputs).run(
            "only", lambda _, day: processed.append(day), inputs
        )
    assert processed == ["monday", "tuesday"]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table raw_tags"):
        InputTables(spark, str(tmp_path))["raw_tags"]


def test_input_tables_accept_narrower_types_and_empty_directories(spark, tmp_path):
    query = "SELECT 'u' AS url, 'page' AS html, TIMESTAMP_NTZ '2024-06-01 00:00:00' AS fetched_at"
    spark.sql(query).write.parquet(str(tmp_path / "album_pages.parquet"))
    spark.sql("SELECT 7 AS line_no, 'text' AS line").write.parquet(
        str(tmp_path / "year_review.parquet")
    )
    (tmp_path / "tag_edits.parquet").mkdir()
    tables = InputTables(spark, str(tmp_path))
    assert rows(tables["album_pages"], "fetched_at") == [(BASE_TIMESTAMP,)]
    assert rows(tables["year_review"]) == [(7, "text")]
    assert tables["tag_edits"].isEmpty()


def test_folder_names_are_not_treated_as_glob_patterns(spark, tmp_path):
    builder = Shelf()
    builder.file("/music/A/a.txt")
    builder.event("/music/A/b.txt", "put", 0)
    assert (
        stream_listing_merge(
            spark, builder.write(tmp_path / "in [1]"), str(tmp_path / "out [1]")
        ).count()
        == 3
    )


def test_materialize_writes_to_shared_folder(spark):
    assert (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY)
        in materialize(spark.range(1)).inputFiles()[0]
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_scratch_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_mounted_path_requires_mounted_storage(spark):
    assert Storage(spark).mounted_path("file:///mnt/shared/a b") == "/mnt/shared/a b"
    with pytest.raises(ValueError, match="not on a mounted"):
        Storage(spark).mounted_path("hdfs:///scratch")
