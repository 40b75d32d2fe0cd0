"""Incrementally maintain each album's release year and cover lookups so that repairs need not re-parse responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cratekeep.operators.lookups import (
    ALBUM_KEY,
    EXTRACTION_SPECS,
    Lookups,
    diff_lookups,
)
from cratekeep.sources.schemas import EXTRACTED_FIELD_TABLES
from cratekeep.sources.snapshots import update_snapshot
from cratekeep.sources.tables import InputTables


def refresh_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new web fetches into the saved lookups, and return each album's year, cover and change status.

    ``album_info``, ``album_pages`` and ``cover_blobs`` may contain only new fetches or the full history. List ``out_dir``
    first among the data folders of a year or cover repair to make it use the saved fields. See ``ingest_fetches``.
    """
    return ingest_fetches(spark, InputTables(spark, data_dir), out_dir)


def ingest_fetches(
    spark: SparkSession, fetches: Mapping[str, DataFrame], lookups_dir: str | None
) -> DataFrame:
    """Upsert the three fetch tables into the saved lookups and publish the result.

    Saves the fields extracted from the latest fetches as ``answer_fields``, ``page_fields`` and ``image_fields``, the
    per-album results as ``album_lookups``, and this run's ``lookup_changes``. Only changed rows are written. A fetch
    that is no newer than the saved one is skipped without parsing, so duplicate and late-arriving data is safe. A new
    page or image propagates to every album that references it. Returns ``album_lookups`` with each row's ``change``.
    """
    with update_snapshot(spark, lookups_dir) as out:
        for source_table, spec in EXTRACTION_SPECS.items():
            target_table = EXTRACTED_FIELD_TABLES[source_table]
            out.upsert(
                target_table,
                spec.of_news(fetches[source_table], out.get(target_table)),
                spec.key,
            )
        changes = out.save(
            "lookup_changes",
            diff_lookups(out.get("album_lookups"), Lookups(out).albums()),
        )
        out.upsert("album_lookups", changes.drop("change"), ALBUM_KEY)
    lookups_with_changes = out["album_lookups"].join(
        changes.select(*ALBUM_KEY, "change"), ALBUM_KEY, "left"
    )
    return lookups_with_changes.fillna({"change": "unchanged"})
