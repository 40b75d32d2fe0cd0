"""Cover art repairs that leave each album with one visible image under a file name that players recognize.

Repairs operate on the small subset of the listing returned by ``get_artwork``, so they can be chained
without rewriting the full listing at each step. Picture bytes are joined in last, and only for newly
created covers.
"""

from pyspark.sql import DataFrame

from cratekeep.functions import paths
from cratekeep.functions.images import detect_image_type, mime_suffix
from cratekeep.functions.sql import columns, literal, is_in
from cratekeep.functions.tags import PICTURE_KEY
from cratekeep.functions.text import ascii_lower, percent_encode
from cratekeep.operators import changes
from cratekeep.operators.bloom import bloom_prefilter
from cratekeep.operators.library import IN_ALBUM_DEPTH, Catalog, Library
from cratekeep.operators.lookups import get_latest_fetches
from cratekeep.operators.ordered import row_position, with_window_columns
from cratekeep.operators.skew import skew_join
from cratekeep.sources.schemas import LISTING_COLUMNS
from cratekeep.sources.workspace import materialize

COVER_NAME = "folder"
DOWNLOAD_MIME = "image/webp"
SEARCH_URL = "https://en.wikipedia.org/w/index.php?search="
PICTURE_BYTES = "bigint(coalesce(length(picture.data), 0)) AS picture_bytes"

_MAY_BLOCK_COVER = f"startswith(name, '{COVER_NAME}.')"


def get_artwork(library: Library) -> DataFrame:
    """Return the images in album folders, plus any other entries whose path could collide with a new cover.

    ``source`` is ``folder`` for every row; repairs add files from other sources.
    """
    return library.files.where(_is_artwork(library)).selectExpr(
        *LISTING_COLUMNS,
        "parent AS album_path",
        f"{paths.is_image(library.conventions)} AS is_image",
        "'folder' AS source",
    )


def pictured_tracks(library: Library) -> DataFrame:
    """Return ``path``, ``album_path`` and ``picture_bytes`` for tracks whose tags declare an embedded picture."""
    tracks = library.tracks_with(PICTURE_BYTES)
    return tracks.where("tagpicture = 1").select("path", "album_path", "picture_bytes")


def plan_cover_extraction(
    picture_tracks: DataFrame, raw_tags: DataFrame, artwork: DataFrame
) -> DataFrame:
    """Plan a cover for each album that lacks one, extracted from its first track with an embedded picture."""
    source_tracks = materialize(
        picture_tracks.groupBy("album_path")
        .agg(*columns("min(path) AS source_path"))
        .join(_get_albums_with_cover(artwork), "album_path", "left_anti")
    )
    pictures = raw_tags.where(
        "picture.mime <> '' AND length(picture.data) > 0"
    ).selectExpr(
        "path AS source_path",
        f"{mime_suffix('picture.mime')} AS suffix",
        "bigint(length(picture.data)) AS content_bytes",
        "sha2(picture.data, 256) AS content_sha256",
    )
    candidates = source_tracks.join(pictures, "source_path", "left").selectExpr(
        "*", f"{_cover_path('suffix')} AS new_path"
    )
    return _with_path_taken_flag(candidates, artwork).selectExpr(
        "album_path",
        "source_path",
        "CASE WHEN content_bytes IS NULL THEN 'failed' WHEN taken THEN 'collision' ELSE 'created' END AS status",
        "new_path",
        "content_bytes",
        "content_sha256",
    )


def plan_picture_stripping(
    catalog: Catalog, picture_tracks: DataFrame, artwork: DataFrame
) -> DataFrame:
    """Plan the removal of embedded pictures in albums that have a cover file, with the bytes freed per track."""
    return catalog.by_album(picture_tracks, _get_albums_with_cover(artwork)).selectExpr(
        "path", "album_path", "'stripped' AS status", "picture_bytes AS freed_bytes"
    )


def plan_cover_downloads(
    catalog: Catalog, artwork: DataFrame, cover_lookups: DataFrame
) -> DataFrame:
    """Plan a cover download for each album that lacks one, using its row in ``Lookups.covers``."""
    albums_without_cover = catalog.albums.join(
        _get_albums_with_cover(artwork), "album_path", "left_anti"
    )
    candidates = catalog.by_title(
        albums_without_cover, cover_lookups, "left"
    ).selectExpr(
        "*",
        f"{_cover_path(mime_suffix(literal(DOWNLOAD_MIME)))} AS new_path",
        "cover_sha256 IS NULL AS missing",
    )
    return _with_path_taken_flag(candidates, artwork).selectExpr(
        "album_path",
        "CASE WHEN missing THEN 'missing' WHEN taken THEN 'collision' ELSE 'created' END AS status",
        "image_url",
        "if(missing, NULL, new_path) AS new_path",
        "cover_sha256 AS content_sha256",
        f"if(missing, {percent_encode('album')}, NULL) AS search_term",
    )


def build_missing_cover_report(
    download_plan: DataFrame, search_url: str = SEARCH_URL
) -> DataFrame:
    """List the albums for which ``plan_cover_downloads`` found no cover, each with a manual search link."""
    return download_plan.where("status = 'missing'").selectExpr(
        "album_path", f"concat({literal(search_url)}, search_term) AS search_link"
    )


def plan_hidden_image_cleanup(catalog: Catalog, artwork: DataFrame) -> DataFrame:
    """Plan to keep only the largest image in albums with hidden images, unhiding and renaming it as needed.

    If a directory already exists at the target path, the image is ``blocked`` and keeps its current name.
    """
    images = materialize(
        artwork.where("is_image").select(
            "path", "album_path", "name", "is_hidden", "size_bytes"
        )
    )
    albums = (
        images.groupBy("album_path")
        .agg(
            *columns(
                "bool_or(NOT is_hidden) AS has_cover",
                "bool_or(is_hidden) AS has_hidden",
            )
        )
        .where("has_hidden")
        .join(catalog.albums.select("album_path"), "album_path")
    )
    candidates = catalog.by_album(images, albums).selectExpr(
        "*",
        "size_bytes IS NULL AS unknown",
        "-size_bytes AS smallness",
        f"{_cover_path(paths.suffix('name'))} AS new_path",
    )
    sort_keys = ["unknown", "smallness", "name"]
    ranked = with_window_columns(
        candidates,
        "album_path",
        sort_keys,
        catalog.hot_folders,
        size_rank=row_position(),
    )
    has_cover_name = is_in(
        ascii_lower(paths.stem("name")), catalog.conventions.cover_names
    )
    largest_images = _with_path_taken_flag(
        ranked.where("size_rank = 1"), artwork.where("is_dir")
    )
    return largest_images.unionByName(
        ranked.where("size_rank > 1"), allowMissingColumns=True
    ).selectExpr(
        "path",
        "album_path",
        "has_cover",
        "size_rank",
        f"""CASE WHEN size_rank > 1 THEN 'deleted' WHEN {has_cover_name} THEN 'kept'
                 WHEN taken THEN 'blocked' ELSE 'renamed' END AS status""",
        "if(status = 'renamed', new_path, NULL) AS new_path",
        "size_rank = 1 AND is_hidden AS unhide",
    )


def count_hidden_image_changes(cleanup_plan: DataFrame) -> DataFrame:
    """Count the changes from ``plan_hidden_image_cleanup``, with one row each for albums with and without a cover."""
    counts = cleanup_plan.groupBy("has_cover").agg(
        *columns(
            "count_if(status = 'deleted') AS deleted",
            "count_if(status = 'renamed') AS renamed",
            "count_if(unhide) AS unhidden",
        )
    )
    all_groups = cleanup_plan.sparkSession.sql(
        "SELECT explode(array(true, false)) AS has_cover"
    )
    return all_groups.join(counts, "has_cover", "left").fillna(0)


def plan_single_image_renames(catalog: Catalog, artwork: DataFrame) -> DataFrame:
    """Plan cover renames for albums with exactly one visible image; names that are already valid are ``fine``."""
    has_cover_name = is_in(paths.stem("name"), catalog.conventions.cover_names)
    single_image_albums = (
        _filter_visible_images(artwork)
        .groupBy("album_path")
        .agg(*columns("count(*) AS images", "min(name) AS name"))
        .where("images = 1")
        .join(catalog.albums.select("album_path"), "album_path")
        .selectExpr(
            "*",
            f"if({has_cover_name}, NULL, {_cover_path(paths.suffix('name'))}) AS new_path",
        )
    )
    return _with_path_taken_flag(single_image_albums, artwork).selectExpr(
        "album_path",
        "concat(album_path, '/', name) AS path",
        "CASE WHEN new_path IS NULL THEN 'fine' WHEN taken THEN 'collision' ELSE 'renamed' END AS status",
        "new_path",
    )


def build_extraction_changes(
    extraction_plan: DataFrame, raw_tags: DataFrame
) -> DataFrame:
    """Build file changes, including image bytes, from the materialized output of ``plan_cover_extraction``."""
    pictures = raw_tags.where("picture IS NOT NULL").selectExpr(
        "path AS source_path", "picture.data AS content"
    )
    created = extraction_plan.where("status = 'created'")
    return _build_create_changes(
        created.join(bloom_prefilter(pictures, created, "source_path"), "source_path")
    )


def build_download_changes(download_plan: DataFrame, blobs: DataFrame) -> DataFrame:
    """Build file changes, including image bytes, from the materialized output of ``plan_cover_downloads``.

    A Bloom filter drops most unneeded downloads before their single shuffle, which also deduplicates identical
    images. A skew join then spreads any stock image shared by many albums across several tasks.
    """
    created = download_plan.where("status = 'created'")
    images = (
        bloom_prefilter(blobs, created.selectExpr("image_url AS url"), "url")
        .groupBy(*columns("sha2(content, 256) AS content_sha256"))
        .agg(*columns("any_value(content) AS content"))
        .join(
            created.select("content_sha256").distinct(), "content_sha256", "left_semi"
        )
    )
    return _build_create_changes(
        skew_join(created, images, "content_sha256", by="album_path")
    )


def build_picture_drops(strip_plan: DataFrame) -> DataFrame:
    """Build tag changes from the output of ``plan_picture_stripping``."""
    return changes.build_raw_key_drops(strip_plan, literal(PICTURE_KEY))


def build_image_changes(cleanup_plan: DataFrame) -> DataFrame:
    """Build file changes from the output of ``plan_hidden_image_cleanup``."""
    deletions = changes.file_changes(
        cleanup_plan.where("status = 'deleted'"), "'delete'"
    )
    unhides = changes.file_changes(cleanup_plan.where("unhide"), "'unhide'")
    return deletions.unionByName(unhides).unionByName(
        changes.build_rename_changes(cleanup_plan)
    )


def apply_artwork_changes(
    catalog: Catalog, artwork: DataFrame, file_changes: DataFrame, source: str
) -> DataFrame:
    """Apply the file changes of one cover repair to ``artwork``, labeling created files with ``source``."""
    edits = (
        file_changes.where("op <> 'create'")
        .groupBy("path")
        .agg(
            *columns(
                "bool_or(op = 'delete') AS deleted",
                "bool_or(op = 'unhide') AS unhidden",
                "max(new_path) AS new_path",
            )
        )
    )
    remaining = (
        artwork.join(edits, "path", "left")
        .where("deleted IS NOT TRUE")
        .selectExpr(
            "coalesce(new_path, path) AS path",
            "is_dir",
            "is_hidden AND unhidden IS NOT TRUE AS is_hidden",
            "size_bytes",
            "modified",
            "source",
        )
    )
    created = file_changes.where("op = 'create'").selectExpr(
        "path",
        "false AS is_dir",
        "false AS is_hidden",
        "bigint(length(content)) AS size_bytes",
        f"{literal(source)} AS source",
    )
    return remaining.unionByName(created, allowMissingColumns=True).selectExpr(
        "*",
        f"{paths.path_dirname('path')} AS parent",
        f"{paths.path_basename('path')} AS name",
        f"{paths.path_depth('path')} AS depth",
        "parent AS album_path",
        f"{paths.is_image(catalog.conventions)} AS is_image",
    )


def replace_listing_artwork(library: Library, artwork: DataFrame) -> DataFrame:
    """Return the library's listing with its artwork rows replaced by ``artwork``."""
    non_artwork = library.files.where(f"NOT ({_is_artwork(library)})")
    return non_artwork.unionByName(artwork.select(*LISTING_COLUMNS))


def summarize_final_covers(
    catalog: Catalog,
    artwork: DataFrame,
    picture_drops: DataFrame,
    file_changes: DataFrame,
) -> DataFrame:
    """Return each album's final cover, with counts of stripped embedded pictures and deleted images."""
    album_key = columns(f"{paths.path_dirname('path')} AS album_path")
    covers = (
        _filter_visible_images(artwork)
        .groupBy("album_path")
        .agg(
            *columns(
                "count(*) AS images", "min(struct(name, size_bytes, source)) AS cover"
            )
        )
    )
    stripped_counts = picture_drops.groupBy(*album_key).agg(
        *columns("count(*) AS stripped_tracks")
    )
    deleted_counts = file_changes.groupBy(*album_key).agg(
        *columns("count_if(op = 'delete') AS deleted_images")
    )
    return (
        catalog.albums.join(covers, "album_path", "left")
        .join(stripped_counts, "album_path", "left")
        .join(deleted_counts, "album_path", "left")
        .selectExpr(
            "album_path",
            "coalesce(images, 0) AS images",
            "cover.name AS cover_name",
            "cover.size_bytes AS cover_bytes",
            "coalesce(cover.source, 'none') AS cover_source",
            "coalesce(stripped_tracks, 0) AS stripped_tracks",
            "coalesce(deleted_images, 0) AS deleted_images",
        )
    )


def find_empty_covers(library: Library) -> DataFrame:
    """Find albums whose visible images are all zero-byte files, and suggest a source for a replacement cover."""
    largest_hidden = "min_by(path, struct(-size_bytes, path)) FILTER (WHERE is_hidden AND size_bytes > 0)"
    albums = (
        get_artwork(library)
        .where("is_image")
        .groupBy("album_path")
        .agg(
            *columns(
                "count_if(NOT is_hidden) AS images",
                "count_if(NOT is_hidden AND size_bytes = 0) AS empty_images",
                f"{largest_hidden} AS hidden",
            )
        )
        .where("empty_images > 0 AND empty_images = images")
        .join(library.albums.select("album_path"), "album_path")
    )
    embedded_by_album = (
        pictured_tracks(library).where("picture_bytes > 0").groupBy("album_path")
    )
    return albums.join(
        embedded_by_album.agg(*columns("min(path) AS embedded")), "album_path", "left"
    ).selectExpr(
        "album_path",
        "empty_images",
        """CASE WHEN hidden IS NOT NULL THEN 'hidden'
                WHEN embedded IS NOT NULL THEN 'embedded'
                ELSE 'none' END AS remedy""",
        "coalesce(hidden, embedded) AS source_path",
    )


def summarize_picture_types(raw_tags: DataFrame, blobs: DataFrame) -> DataFrame:
    """Summarize embedded and downloaded pictures by ``declared`` and ``actual`` type, shuffling only digests."""
    metadata_exprs = (
        f"{detect_image_type('content')} AS actual",
        "coalesce(length(content), 0) AS size",
        "if(length(content) > 0, unhex(sha2(content, 256)), NULL) AS digest",
    )
    embedded = (
        raw_tags.where("picture IS NOT NULL")
        .selectExpr(
            "coalesce(picture.mime, 'none') AS declared", "picture.data AS content"
        )
        .selectExpr("'embedded' AS origin", "declared", *metadata_exprs)
    )
    fetched = get_latest_fetches(
        blobs.selectExpr("url", "fetched_at", *metadata_exprs),
        ["url"],
        "actual",
        "size",
        "digest",
    )
    downloads = fetched.selectExpr(
        "'download' AS origin",
        f"'{DOWNLOAD_MIME}' AS declared",
        "actual",
        "size",
        "digest",
    )
    return (
        embedded.unionByName(downloads)
        .groupBy("origin", "declared", "actual")
        .agg(
            *columns(
                "count(*) AS pictures",
                "count(DISTINCT digest) AS distinct_pictures",
                "sum(size) AS bytes",
            )
        )
    )


def _build_create_changes(new_covers: DataFrame) -> DataFrame:
    return changes.file_changes(
        new_covers, "'create'", path="new_path", content="content"
    )


def _is_artwork(library: Library) -> str:
    return f"{IN_ALBUM_DEPTH} AND ({paths.is_image(library.conventions)} OR {_MAY_BLOCK_COVER})"


def _filter_visible_images(artwork: DataFrame) -> DataFrame:
    return artwork.where("is_image AND NOT is_hidden")


def _get_albums_with_cover(artwork: DataFrame) -> DataFrame:
    return _filter_visible_images(artwork).select("album_path").distinct()


def _cover_path(suffix: str) -> str:
    return f"concat(album_path, '/{COVER_NAME}', {suffix})"


def _with_path_taken_flag(albums: DataFrame, artwork: DataFrame) -> DataFrame:
    """Add ``taken``, true if ``new_path`` exists. The join key includes the album to avoid skew on null paths."""
    existing_paths = artwork.where(_MAY_BLOCK_COVER).selectExpr(
        "album_path", "path AS new_path", "true AS taken"
    )
    return albums.join(existing_paths, ["album_path", "new_path"], "left")
