"""Release dates and covers from the saved API responses, pages and images of an album web service.

Only the latest fetch is used, even if it failed. A few fields are extracted from each fetch before any shuffle, so full
responses, pages and images are not shuffled. The fields can be persisted and updated incrementally from new fetches.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns
from cratekeep.functions.text import percent_encode, extract_year
from cratekeep.functions.web import (
    is_valid_json,
    extract_json_string,
    extract_release_date,
)
from cratekeep.operators.bloom import bloom_prefilter
from cratekeep.operators.library import Catalog
from cratekeep.operators.skew import HotKeys
from cratekeep.sources.schemas import EXTRACTED_FIELD_TABLES
from cratekeep.sources.workspace import materialize

ALBUM_KEY = ["artist", "album"]
LOOKUP_COLUMNS = ("url", "release_year", "image_url", "cover_sha256")

_QUERY_STRING = f"concat('artist=', {percent_encode('artist')}, '&album=', {percent_encode('album')})"


def get_latest_fetches(
    fetches: DataFrame, key: list[str], *value_columns: str
) -> DataFrame:
    """Return ``fetched_at`` and the ``value_columns`` of the latest fetch for each key."""
    latest_exprs = (f"max_by({name}, fetched_at) AS {name}" for name in value_columns)
    return fetches.groupBy(*key).agg(
        *columns("max(fetched_at) AS fetched_at", *latest_exprs)
    )


@dataclass(frozen=True)
class ExtractionSpec:
    """The ``fields`` to extract from a fetch table, and the ``key`` columns that identify the fetched resource."""

    key: list[str]
    fields: Mapping[str, str]

    def of(self, fetches: DataFrame) -> DataFrame:
        """Return ``fetched_at`` and the extracted fields of the latest fetch for each key."""
        field_exprs = (f"{expr} AS {name}" for name, expr in self.fields.items())
        return get_latest_fetches(
            fetches.selectExpr(*self.key, "fetched_at", *field_exprs),
            self.key,
            *self.fields,
        )

    def of_news(self, fetches: DataFrame, existing: DataFrame | None) -> DataFrame:
        """Return the rows to upsert into an ``existing`` result of ``of``, parsing only fetches that supersede it.

        Fetches after the watermark (the latest existing ``fetched_at``) are always new, and the scan skips files that
        contain none. Older fetches are new only if they arrived late. Late arrivals are detected from keys and
        timestamps, so old response bodies are usually not read at all.
        """
        watermark = (
            None
            if existing is None
            else existing.selectExpr("unix_micros(max(fetched_at))").first()[0]
        )
        if watermark is None:
            return self.of(fetches)
        after_watermark = f"fetched_at > timestamp_micros({watermark})"
        new_fetches = fetches.where(after_watermark)
        older_fetches = fetches.where(f"NOT {after_watermark}")
        late_keys = materialize(
            get_latest_fetches(older_fetches, self.key)
            .join(
                existing.selectExpr(*self.key, "fetched_at AS known_at"),
                self.key,
                "left",
            )
            .where("known_at IS NULL OR fetched_at > known_at")
            .drop("known_at")
        )
        if not late_keys.isEmpty():
            candidates = bloom_prefilter(
                older_fetches, late_keys, *late_keys.columns
            ).dropDuplicates(late_keys.columns)
            new_fetches = new_fetches.unionByName(
                candidates.join(late_keys, late_keys.columns, "left_semi")
            )
        return self.of(new_fetches)


EXTRACTION_SPECS = {
    "album_info": ExtractionSpec(
        ALBUM_KEY,
        {
            "has_album": f"{is_valid_json('response_json')} AND get_json_object(response_json, '$.album') LIKE '{{%'",
            "url": extract_json_string("response_json", "album", "url"),
            # Responses list cover images in ascending size; the third displays well in music players.
            "image_url": extract_json_string(
                "response_json", "album", "image", 2, "#text"
            ),
        },
    ),
    "album_pages": ExtractionSpec(
        ["url"],
        {"has_page": "html IS NOT NULL", "release_text": extract_release_date("html")},
    ),
    "cover_blobs": ExtractionSpec(
        ["url"], {"cover_sha256": "if(length(content) > 0, sha2(content, 256), NULL)"}
    ),
}


class Lookups:
    """Album metadata from the web service, using the extracted fields if ``tables`` has them, else the raw fetches."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables

    def release_dates(self) -> DataFrame:
        """Return the release date from the album page and the lookup ``status`` for each artist and album."""
        responses = self._answers("url")
        status_expr = """CASE WHEN url IS NULL THEN 'no_url'
                         WHEN has_page IS NOT TRUE THEN 'no_page'
                         WHEN release_text IS NULL THEN 'no_date'
                         WHEN release_year IS NULL THEN 'no_year'
                         ELSE 'found' END AS status"""
        with_dates = self._with_pages(responses, HotKeys.of(responses, "url"))
        return with_dates.selectExpr(
            *ALBUM_KEY, status_expr, "url", "release_text", "release_year"
        )

    def release_years(self) -> DataFrame:
        """Return ``artist``, ``album`` and ``release_year`` for successful lookups."""
        return (
            self.release_dates()
            .where("release_year IS NOT NULL")
            .select(*ALBUM_KEY, "release_year")
        )

    def covers(self) -> DataFrame:
        """Return each artist and album's ``image_url``, if any, and ``cover_sha256`` if the download is non-empty."""
        responses = self._answers("image_url")
        return self._with_images(responses, HotKeys.of(responses, "image_url"))

    def albums(self) -> DataFrame:
        """Return the LOOKUP_COLUMNS for each requested artist and album."""
        responses = self._answers("url", "image_url")
        with_dates = self._with_pages(responses, HotKeys.of(responses, "url"))
        return self._with_images(with_dates, HotKeys.of(responses, "image_url")).select(
            *ALBUM_KEY, *LOOKUP_COLUMNS
        )

    def missing_fetches(
        self, catalog: Catalog, missing_years: DataFrame, missing_covers: DataFrame
    ) -> DataFrame:
        """Return ``kind``, ``target``, ``reason`` and ``albums`` for each fetch that blocks a lookup.

        ``missing_years`` holds albums that need a release year. ``missing_covers`` holds ``album_path`` and
        ``image_url`` of albums that got no cover. ``kind`` is ``answer`` (an API response), ``page`` or ``image``.
        The target of an API response is its query string.
        """
        page_requests = (
            catalog.by_title(missing_years, self.release_dates(), "left")
            .where("release_year IS NULL")
            .selectExpr("album_path", *ALBUM_KEY, "'page' AS kind", "url")
        )
        image_requests = missing_covers.join(catalog.albums, "album_path").selectExpr(
            "album_path", *ALBUM_KEY, "'image' AS kind", "image_url AS url"
        )
        responses, pages, images = map(
            self._fields, ("album_info", "album_pages", "cover_blobs")
        )
        fetches = (
            responses.selectExpr(
                "'answer' AS kind",
                f"{_QUERY_STRING} AS target",
                "has_album IS TRUE AS worked",
            )
            .union(pages.selectExpr("'page'", "url", "has_page"))
            .union(images.selectExpr("'image'", "url", "false"))
        )
        reason_expr = "CASE WHEN worked IS NULL THEN 'never_fetched' WHEN worked THEN 'empty' ELSE 'failed' END"
        target_exprs = (
            "if(url <> '', kind, 'answer') AS kind",
            f"if(url <> '', url, {_QUERY_STRING}) AS target",
        )
        return (
            page_requests.unionByName(image_requests)
            .selectExpr("album_path", *target_exprs)
            .groupBy("kind", "target")
            .agg(*columns("count(DISTINCT album_path) AS albums"))
            .join(fetches, ["kind", "target"], "left")
            .selectExpr("kind", "target", f"{reason_expr} AS reason", "albums")
        )

    def _fields(self, table_name: str) -> DataFrame:
        saved = self._tables.get(EXTRACTED_FIELD_TABLES[table_name])
        return (
            EXTRACTION_SPECS[table_name].of(self._tables[table_name])
            if saved is None
            else saved
        )

    def _answers(self, *field_names: str) -> DataFrame:
        """Return the given API response fields as a materialized table. Empty image URLs become null."""
        responses = self._fields("album_info").select(*ALBUM_KEY, *field_names)
        responses = (
            responses
            if EXTRACTED_FIELD_TABLES["album_info"] in self._tables
            else materialize(responses)
        )
        return (
            responses.replace("", None, "image_url")
            if "image_url" in field_names
            else responses
        )

    def _with_pages(self, responses: DataFrame, hot_keys: HotKeys) -> DataFrame:
        pages = self._fields("album_pages").drop("fetched_at")
        dates = pages.selectExpr("*", f"{extract_year('release_text')} AS release_year")
        return hot_keys.join(responses, dates, "url", "left", by="artist, album")

    def _with_images(self, responses: DataFrame, hot_keys: HotKeys) -> DataFrame:
        images = self._fields("cover_blobs").selectExpr(
            "url AS image_url", "cover_sha256"
        )
        return hot_keys.join(responses, images, "image_url", "left", by="artist, album")


def diff_lookups(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Return the ``Lookups.albums`` rows that changed since ``before``, with ``change`` as ``added`` or ``updated``."""
    if before is None:
        return after.selectExpr("*", "'added' AS change")
    values_struct = f"struct({', '.join(LOOKUP_COLUMNS)})"
    joined = after.join(
        before.selectExpr(*ALBUM_KEY, f"{values_struct} AS before"), ALBUM_KEY, "left"
    )
    changed = joined.where(f"before IS DISTINCT FROM {values_struct}")
    return changed.selectExpr(
        *after.columns, "if(before IS NULL, 'added', 'updated') AS change"
    )
