"""Tests for the operators that mitigate data skew and for the shape of the query plans."""

import random
import re
import time
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from cratekeep.functions.sql import columns
from cratekeep.operators import skew
from cratekeep.operators.library import Library
from cratekeep.operators.ordered import (
    next_non_null,
    concat_in_order,
    row_position,
    previous_non_null,
    with_window_columns,
)
from cratekeep.operators.quantiles import five_number_summary
from cratekeep.operators.skew import HotKeys, skew_join
from cratekeep.registry import JOBS
from cratekeep.sources.workspace import run_concurrently
from tests.results import assert_results_equal, iter_plan_nodes, rows
from tests.shelf import Shelf, create_df


def create_skewed_df(session):
    """Return 60 rows where a third share a hot key, a sixth have a null key, and most values are null."""
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + [f"key{i // 2}" for i in range(30)]
    rng.shuffle(keys)
    data = [
        (key, i, f"v{i}" if rng.random() < 0.3 else None) for i, key in enumerate(keys)
    ]
    return create_df(session, "key string, id int, value string", data)


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_key_salt_buckets_are_proportional_to_row_count_or_weight(crowded):
    assert rows(HotKeys.of(create_skewed_df(crowded), "key").table, "_slices") == [
        (4,),
        (7,),
    ]
    assert rows(
        HotKeys.of(
            create_skewed_df(crowded), "key", weight="if(key = 'key1', 30, 0)"
        ).table,
        "_slices",
    ) == [(20,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(crowded, how):
    lookup_df = create_df(
        crowded,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("key1", 3), (None, 4), ("x", 5)],
    )
    skewed_df = create_skewed_df(crowded)
    assert_results_equal(
        skew_join(skewed_df, lookup_df, "key", how, by="id"),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salt_bucket_size_scales_with_table_to_bound_hot_key_count(crowded):
    skewed_df = crowded.range(64_000).selectExpr("if(id % 2 = 0, -1, id % 1000) AS key")
    assert rows(HotKeys.of(skewed_df, "key").table, "_slices") == [(32,)]


def test_skew_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    settings = {
        skew.SLICE_ROWS_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = skew_join(skewed_df, session.range(30_000).toDF("key"), "key", by="id")
    assert (
        max(count for _, count in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 3_000
    )


@pytest.mark.parametrize(
    ("reissues", "counted"),
    [(2, [("parent",)]), (8, [("parent",), ("artist", "album")])],
)
def test_album_name_skew_is_measured_only_when_a_folder_is_a_hot_key(
    crowded, tmp_path, monkeypatch, reissues, counted
):
    builder = Shelf()
    session = crowded.newSession()
    original_of = HotKeys.of
    measured_keys = []
    session.conf.set(skew.SLICE_ROWS_SETTING, "3")
    for year in range(2000, 2000 + reissues):
        builder.track(f"/music/Band/Live ({year}) [MP3]/01.mp3")

    def record_and_measure(df, *key_columns, **kwargs):
        if df.sparkSession is session:
            measured_keys.append(key_columns)
        return original_of(df, *key_columns, **kwargs)

    monkeypatch.setattr(HotKeys, "of", record_and_measure)
    assert bool(Library.open(session, builder.write(tmp_path)).hot_titles) == (
        reissues > 3
    )
    assert measured_keys == counted


def test_window_columns_match_native_windows_across_block_boundaries(crowded):
    skewed_df = create_skewed_df(crowded)
    window_columns = {
        "place": row_position(),
        "before": previous_non_null("value"),
        "after": next_non_null("value"),
    }
    result_df = with_window_columns(skewed_df, "key", ["id"], **window_columns)
    window = "OVER (PARTITION BY key ORDER BY id"
    expected_df = skewed_df.selectExpr(
        "*",
        f"row_number() {window}) AS place",
        f"last(value, true) {window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before",
        f"first(value, true) {window} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after",
    )
    assert_results_equal(result_df, expected_df)


def test_concat_in_order_matches_listagg_across_blocks(crowded):
    skewed_df = create_skewed_df(crowded)
    expected_df = skewed_df.groupBy("key").agg(
        *columns(
            "sum(id) AS id", "listagg(value, ';') WITHIN GROUP (ORDER BY id) AS text"
        )
    )
    assert_results_equal(
        concat_in_order(skewed_df, "key", "id", ";", sums=["id"], text="value"),
        expected_df,
    )


def test_run_concurrently_runs_steps_in_parallel_and_propagates_local_properties(spark):
    barrier = Barrier(2, timeout=30)
    sc = spark.sparkContext

    def run_step(step_id: int) -> tuple[int, str]:
        barrier.wait()
        return step_id, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "curator")
    try:
        assert run_concurrently(spark, lambda: run_step(0), lambda: run_step(1)) == [
            (0, "curator"),
            (1, "curator"),
        ]
    finally:
        sc.setLocalProperty("owner", None)
    assert run_concurrently(spark) == []


def test_run_concurrently_waits_for_remaining_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert len(finished) == 1


def test_quartiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "single": [5.0],
        "equal": [2.5] * 10,
        "close": [1 + rng.random() / 1e6 for _ in range(50)],
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(402)]
        + [0.0] * 40,
    }
    data = [(name, value) for name, group in groups.items() for value in [*group, None]]
    summary_df = five_number_summary(
        create_df(spark, "name string, x double", data), "name", "x", count="n"
    )
    for name, count, *quantiles in rows(summary_df):
        assert count == len(groups[name])
        assert quantiles == pytest.approx(
            np.percentile(groups[name], [0, 25, 50, 75, 100]), rel=1e-12
        )


@pytest.mark.parametrize(
    "name", ["catalog_tracks", "artist_health", "mismatch_causes", "library_overview"]
)
def test_report_plans_avoid_python_udfs_and_prune_picture_columns(
    spark, data_root, capsys, name
):
    plan = get_explain_output(JOBS[name](spark, str(data_root / "sf0.001")), capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert not re.search("ReadSchema: .*picture", plan)
    assert re.search(r"PushedFilters: .*IsNull\(error\)", plan)


# Expected picture shuffles per job: one for each output table that needs picture bytes from more than a plain scan.
PICTURE_SHUFFLES = {
    "apply_tag_edits": 1,
    "apply_renames": 1,
    "rescan_after_edits": 1,
    "fix_embedded_extract": 1,
    "fix_missing_covers": 1,
    "pending_lookups": 0,
    "repair_summary": 0,
}


def test_picture_bytes_are_shuffled_once_per_rewrite_and_never_for_reports(
    spark, odd_dir, pool, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_dfs = {spark.newSession(): [] for _ in PICTURE_SHUFFLES}

    def record_and_write(writer, *args):
        written_dfs.get(writer._spark, []).append(writer._df)
        original_write(writer, *args)

    def count_picture_shuffles(job: str, session) -> int:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.enabled", "false")
        nodes = [
            node
            for df in (JOBS[job](session, odd_dir), *written_dfs[session])
            for node in iter_plan_nodes(df)
        ]
        exchange_schemas = [
            node.schema().catalogString()
            for node in nodes
            if node.nodeName() == "Exchange"
        ]
        # Exclude the aggregation buffers of list aggregates, which are also binary.
        return sum(
            "binary" in schema.replace("buf:binary", "") for schema in exchange_schemas
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    assert (
        dict(
            zip(
                PICTURE_SHUFFLES,
                pool.map(count_picture_shuffles, PICTURE_SHUFFLES, written_dfs),
            )
        )
        == PICTURE_SHUFFLES
    )
