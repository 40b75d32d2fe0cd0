"""Profiling statistics for a collection: years, sizes, durations, tag usage and folder contents."""

from pyspark.sql import DataFrame

from cratekeep.functions import paths
from cratekeep.functions.sql import columns, literal
from cratekeep.functions.tags import TAG_COLUMNS, first_tag_value, total_size
from cratekeep.functions.text import extract_year_string, extract_year
from cratekeep.operators.library import Catalog, Library
from cratekeep.operators.ordered import concat_in_order
from cratekeep.operators.quantiles import five_number_summary

# SQL expression for each track measure; null where the measure does not apply.
TRACK_MEASURES = {
    "size": "filesize",
    "mb_per_minute": "if(duration_s > 0, try_divide(filesize * 60, duration_s), NULL)",
    "minutes": "duration_s / 60",
}

# Histogram bins are 1 MiB, 1/16 MiB per minute and 15 seconds wide.
BINS_PER_UNIT = {"size": 1, "mb_per_minute": 16, "minutes": 4}


def tracks_per_year(catalog: Catalog) -> DataFrame:
    """Count tracks by the first four-digit number in their date tag."""
    by_year = catalog.tracks.groupBy(
        *columns(f"{extract_year('tagyear')} AS release_year")
    )
    return by_year.agg(*columns("count(*) AS tracks"))


def albums_per_year(catalog: Catalog) -> DataFrame:
    """Count albums and album folders by the first four-digit number in the folder's year."""
    by_year = catalog.albums.groupBy(
        *columns(f"{extract_year('year')} AS release_year")
    )
    return by_year.agg(
        *columns("count(*) AS albums", "count(DISTINCT folder_path) AS folders")
    )


def compute_distribution_by_format(catalog: Catalog, measure: str) -> DataFrame:
    """Compute the exact five-number summary of one of TRACK_MEASURES for each album format."""
    return five_number_summary(
        catalog.tracks, "format", TRACK_MEASURES[measure], count="tracks"
    )


def compute_histograms_by_format(catalog: Catalog) -> DataFrame:
    """Count the ``tracks`` in each non-empty bin per album format and measure. BINS_PER_UNIT sets the bin widths."""
    stack_args = ", ".join(
        f"'{name}', {BINS_PER_UNIT[name]}D, floor({BINS_PER_UNIT[name]} * ({expr}))"
        for name, expr in TRACK_MEASURES.items()
    )
    return (
        catalog.tracks.selectExpr(
            "format",
            f"stack({len(TRACK_MEASURES)}, {stack_args}) AS (measure, per_unit, bin)",
        )
        .where("bin IS NOT NULL")
        .groupBy(
            "format",
            "measure",
            *columns("bin / per_unit AS bin_start", "(bin + 1) / per_unit AS bin_end"),
        )
        .agg(*columns("count(*) AS tracks"))
    )


def same_title_albums(library: Library) -> DataFrame:
    """Find artist and title pairs shared by several albums. ``name_matches`` is the row count of a join by name."""
    duplicate_titles = (
        library.albums.groupBy("artist", "album").count().where("count > 1")
    )
    same_title_library = library.restricted_to(
        library.by_title(library.albums, duplicate_titles)
    )
    return (
        same_title_library.folders.join(
            _aggregate_folder_totals(same_title_library), "album_path", "left"
        )
        .groupBy("artist", "album")
        .agg(
            *columns(
                "count(*) AS albums",
                "count(DISTINCT year) AS years",
                "count(DISTINCT format) AS formats",
                "coalesce(sum(tracks), 0) AS tracks",
                "count(*) * coalesce(sum(tracks), 0) AS name_matches",
                f"{total_size('size')} AS size",
            )
        )
    )


def build_overview(library: Library) -> DataFrame:
    """Aggregate artists, albums, tracks, size and duration by format and decade, with subtotals and a grand total."""
    albums = _aggregate_folder_totals(library).join(library.albums, "album_path")
    decade_expr = f"coalesce(concat(left({extract_year_string('year')}, 3), '0s'), 'unknown') AS decade"
    level_expr = (
        "elt(int(grouping_id()) + 1, 'both', 'format', 'decade', 'total') AS level"
    )
    cube = (
        albums.selectExpr("*", decade_expr)
        .cube("format", "decade")
        .agg(
            *columns(
                level_expr,
                "count(DISTINCT artist) AS artists",
                "count(*) AS albums",
                "sum(tracks) AS tracks",
                f"{total_size('size')} AS size",
                "sum(seconds) AS seconds",
            )
        )
    )
    # A cube over empty input returns no rows, but an empty library still needs a grand total row.
    total_row = cube.sparkSession.sql("SELECT 'total' AS level")
    metrics = (
        f"coalesce(max({name}), 0) AS {name}"
        for name in ("artists", "albums", "tracks", "size", "seconds")
    )
    with_total = cube.unionByName(total_row, allowMissingColumns=True)
    return with_total.groupBy("level", "format", "decade").agg(*columns(*metrics))


def tag_completeness(library: Library) -> DataFrame:
    """Count tracks where a tag is missing, blank, filled or multi-valued, per audio format and catalog tag."""
    conditions = {"missing": "state IS NULL", "blank": "NOT state", "filled": "state"}
    tracks = library.tracks_with(
        *(f"trim({first_tag_value(key)}) <> '' AS {key}_state" for key in TAG_COLUMNS),
        *(
            f"array_size(tags[{literal(key)}]) > 1 AS {key}_several"
            for key in TAG_COLUMNS
        ),
    )

    def build_counts(key: str) -> str:
        fields = [
            f"count_if({expr.replace('state', f'{key}_state')}) AS {name}"
            for name, expr in conditions.items()
        ]
        fields.append(f"count_if({key}_several) AS several")
        return f"struct({literal(key)} AS tag_key, count(*) AS tracks, {', '.join(fields)})"

    counts = tracks.groupBy("ext").agg(
        *columns(f"array({', '.join(map(build_counts, TAG_COLUMNS))}) AS tallies")
    )
    return counts.selectExpr("ext", "inline(tallies)")


def count_mp4_keys(library: Library) -> DataFrame:
    """Count how many M4A files without a comment use each raw key."""
    return (
        _get_tracks_without_comment(library)
        .where("endswith(path, '.m4a')")
        .selectExpr("explode(mp4_keys) AS raw_key")
        .groupBy("raw_key")
        .agg(*columns("count(*) AS files"))
    )


def collect_mp4_album_keys(library: Library) -> DataFrame:
    """For each album with uncommented non-MP3 tracks, count those that are M4A and collect their distinct raw keys."""
    album_columns = ["album_path", "artist", "album"]
    is_first_track_row = "coalesce(place, 0) = 0"
    per_key = (
        _get_tracks_without_comment(library)
        .selectExpr(
            *album_columns, "ext", "posexplode_outer(mp4_keys) AS (place, raw_key)"
        )
        .groupBy(*album_columns, "raw_key")
        .agg(
            *columns(
                f"count_if({is_first_track_row} AND ext = '.m4a') AS m4a_tracks",
                f"count_if({is_first_track_row} AND ext <> '.m4a') AS other_tracks",
                "int(raw_key IS NOT NULL) AS key_count",
            )
        )
    )
    sum_columns = ["m4a_tracks", "other_tracks", "key_count"]
    return concat_in_order(
        per_key, album_columns, "raw_key", "|", sum_columns, raw_keys="raw_key"
    ).fillna({"raw_keys": ""})


def summarize_album_entries(library: Library) -> DataFrame:
    """Return the entry count, album count and total bytes of all album entries by ``kind`` and ``suffix``."""
    return (
        library.entries.groupBy(
            "album_path",
            "kind",
            *columns(f"if(is_dir, '', {paths.suffix('name')}) AS suffix"),
        )
        .agg(*columns("count(*) AS entries", "sum(size_bytes) AS bytes"))
        .transform(library.hot_folders.join, library.albums, "album_path", by="suffix")
        .groupBy("kind", "suffix")
        .agg(
            *columns(
                "sum(entries) AS entries",
                "count(*) AS albums",
                "coalesce(sum(bytes), 0) AS bytes",
            )
        )
    )


def folder_tree_sizes(library: Library) -> DataFrame:
    """Compute the file counts, bytes, depth and latest modification time of each directory's subtree.

    Entries are pre-aggregated by parent, so each ancestor receives one row per folder rather than one per file.
    """
    per_folder = library.files.groupBy("parent", "depth").agg(
        *columns(
            "count_if(NOT is_dir) AS files",
            f"count_if({paths.is_audio(library.conventions)}) AS audio_files",
            "sum(size_bytes) FILTER (WHERE NOT is_dir) AS bytes",
            "max(modified) AS newest",
        )
    )
    subtree_totals = (
        per_folder.where("depth > 0")
        .selectExpr("*", "explode(sequence(0, depth - 1)) AS level")
        .groupBy(*columns(f"{paths.ancestor_at_depth('parent', 'level')} AS path"))
        .agg(
            *columns(
                "sum(files) AS files",
                "sum(audio_files) AS audio_files",
                "sum(bytes) AS bytes",
                "max(depth) AS deepest",
                "max(newest) AS newest",
            )
        )
    )
    return (
        library.files.where("is_dir")
        .join(subtree_totals, "path", "left")
        .selectExpr(
            "path",
            "coalesce(files, 0) AS files",
            "coalesce(audio_files, 0) AS audio_files",
            "coalesce(bytes, 0) AS bytes",
            "coalesce(deepest - depth, 0) AS levels",
            "greatest(modified, newest) AS newest",
        )
    )


def _aggregate_folder_totals(library: Library) -> DataFrame:
    agg_exprs = (
        "count(*) AS tracks",
        f"{total_size('filesize')} AS size",
        "sum(duration_s) AS seconds",
    )
    return library.readable_audio().groupBy("album_path").agg(*columns(*agg_exprs))


def _get_tracks_without_comment(library: Library) -> DataFrame:
    mp4_keys_expr = "if(endswith(path, '.m4a'), array_distinct(array_compact(raw_keys)), NULL) AS mp4_keys"
    return library.tracks_with(mp4_keys_expr).where("tagcomment IS NULL")
