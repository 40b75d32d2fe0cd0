"""Tests for the incremental refresh of saved lookups. All responses, pages and images are synthetic."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from cratekeep.functions.web import extract_json_string
from cratekeep.operators.lookups import ExtractionSpec
from cratekeep.plans.covers.jobs import fix_missing_covers
from cratekeep.plans.lookups.jobs import refresh_lookups
from cratekeep.plans.repair.jobs import pending_lookups
from cratekeep.plans.years.jobs import year_conflict_report
from cratekeep.sources.snapshots import open_snapshot
from cratekeep.sources.workspace import materialize
from tests import odd_library
from tests.results import assert_results_equal, get_expected_result, rows, stopped_at
from tests.shelf import JPEG, WEBP, Shelf, make_album_page, at, create_df


def add_lookup_response(
    builder: Shelf,
    album: str,
    seconds: int,
    url: str | None,
    image_url: str | None = "stock",
) -> None:
    response = (
        json.dumps({"album": {"url": url, "image": [{}, {}, {"#text": image_url}]}})
        if url
        else "<html>502</html>"
    )
    builder.add(
        "album_info",
        artist="A",
        album=album,
        response_json=response,
        fetched_at=at(seconds),
    )


def test_refresh_applies_new_fetches_to_all_albums_and_ignores_stale_or_duplicate_ones(
    spark, tmp_path
):
    first_batch = Shelf()
    second_batch = Shelf()
    out_dir = str(tmp_path / "lookups")
    for album, image_url in (
        ("redated", None),
        ("recovered", "stock"),
        ("also", "stock"),
        ("failing", ""),
        ("same", ""),
    ):
        add_lookup_response(first_batch, album, 100, album, image_url)
        first_batch.add(
            "album_pages", url=album, html=make_album_page("1999"), fetched_at=at(100)
        )
    first_batch.add("cover_blobs", url="stock", content=JPEG, fetched_at=at(100))
    second_batch.add(
        "album_pages", url="redated", html=make_album_page("2001"), fetched_at=at(200)
    )
    second_batch.add("cover_blobs", url="stock", content=WEBP, fetched_at=at(200))
    add_lookup_response(second_batch, "failing", 200, None)
    add_lookup_response(second_batch, "same", 50, "outdated")
    add_lookup_response(second_batch, "late", 50, "same", None)
    second_batch.repeat("album_info", 5)
    assert set(
        rows(
            refresh_lookups(spark, first_batch.write(tmp_path / "first"), out_dir),
            "change",
        )
    ) == {("added",)}
    with stopped_at(out_dir, "album_lookups"):
        refresh_lookups(spark, second_batch.write(tmp_path / "second"), out_dir)
    assert set(
        rows(open_snapshot(spark, out_dir)["album_lookups"], "release_year")
    ) == {(1999,)}

    digest = hashlib.sha256(WEBP).hexdigest()
    expected = [
        ("A", "also", "also", 1999, "stock", digest, "updated"),
        ("A", "failing", None, None, None, None, "updated"),
        ("A", "late", "same", 1999, None, None, "added"),
        ("A", "recovered", "recovered", 1999, "stock", digest, "updated"),
        ("A", "redated", "redated", 2001, None, None, "updated"),
        ("A", "same", "same", 1999, None, None, "unchanged"),
    ]
    assert rows(refresh_lookups(spark, str(tmp_path / "second"), out_dir)) == expected
    assert rows(refresh_lookups(spark, str(tmp_path / "first"), out_dir)) == [
        (*row[:-1], "unchanged") for row in expected
    ]


@pytest.mark.parametrize("large", [False, True])
def test_already_ingested_fetches_are_not_reparsed(spark, crowded, large):
    session = crowded if large else spark
    spec = ExtractionSpec(
        ["url"], {"text": "if(html = 'old', raise_error('parsed again'), html)"}
    )
    old_rows = [("a", "old", at(1)), ("a", "old", at(2)), ("b", "old", at(9))]
    new_rows = [("a", "late", at(3)), ("c", "late", at(9)), ("b", "new", at(10))]
    fetches_df = materialize(
        create_df(
            session,
            "url string, html string, fetched_at timestamp",
            old_rows + new_rows,
        )
    )
    watermarks_df = (
        fetches_df.where("html = 'old'")
        .groupBy("url")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    assert rows(spec.of_news(fetches_df, watermarks_df), "url", "text") == [
        ("a", "late"),
        ("b", "new"),
        ("c", "late"),
    ]


@pytest.mark.parametrize(
    "repair", [year_conflict_report, fix_missing_covers, pending_lookups]
)
def test_repairs_return_same_rows_from_saved_lookups_without_raw_responses_or_pages(
    spark, odd, tmp_path, repair
):
    builder = odd_library.build()
    builder.tables["album_info"], builder.tables["album_pages"] = [], []
    result = repair(
        spark, f"{odd.out_dir('refresh_lookups')},{builder.write(tmp_path)}"
    )
    assert_results_equal(result, get_expected_result(odd.data_dir, repair.__name__))


def test_extract_json_string_handles_duplicate_keys_and_mixed_arrays_but_ignores_stringified_json(
    spark,
):
    expected_urls = {
        '["s",{"#text":"m"},{"#text":"L"}]': "L",
        '[[1],null,{"size":1,"size":2,"#text":"a\\/b"}]': "a/b",
        '["s","m",{"#text":7}]': None,
        '["s","m","{\\"#text\\":\\"L\\"}"]': None,
        '"[1,2,{\\"#text\\":\\"L\\"}]"': None,
        '["s",{"#text":"m"}]': None,
    }
    responses = [
        (f'{{"a":1,"a":2,"album":{{"image":{image_json}}}}}', url)
        for image_json, url in expected_urls.items()
    ]
    df = create_df(spark, "answer string, address string", responses)
    url_expr = extract_json_string("answer", "album", "image", 2, "#text")
    assert rows(df.selectExpr("answer", f"{url_expr} AS found")) == rows(df)
