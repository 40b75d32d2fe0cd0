"""Jobs that profile a collection by year, format, size, duration and tag usage."""

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.operators import estimates, profiles
from cratekeep.operators.library import Library
from cratekeep.sources.snapshots import publish
from cratekeep.sources.tables import InputTables


def tracks_per_year(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Count tracks per release year, based on their date tags."""
    return profiles.tracks_per_year(Library.open(spark, data_dir, conventions))


def albums_per_year(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Count albums per release year, based on their folder names."""
    return profiles.albums_per_year(Library.open(spark, data_dir, conventions))


def track_size_by_format(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute exact quartiles of track size in MiB for each album format."""
    return profiles.compute_distribution_by_format(
        Library.open(spark, data_dir, conventions), "size"
    )


def mb_per_minute_by_format(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute exact quartiles of MiB per minute of audio for each album format."""
    return profiles.compute_distribution_by_format(
        Library.open(spark, data_dir, conventions), "mb_per_minute"
    )


def duration_by_format(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute exact quartiles of track duration in minutes for each album format."""
    return profiles.compute_distribution_by_format(
        Library.open(spark, data_dir, conventions), "minutes"
    )


def approx_format_quantiles(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute approximate percentiles of size, size per minute and duration per album format in a single pass."""
    return estimates.estimate_quantiles_by_format(
        Library.open(spark, data_dir, conventions)
    )


def format_histograms(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute histograms of track size, size per minute and duration for each album format."""
    return profiles.compute_histograms_by_format(
        Library.open(spark, data_dir, conventions)
    )


def library_overview(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Aggregate the collection by format and decade, with subtotals and a grand total."""
    return profiles.build_overview(Library.open(spark, data_dir, conventions))


def library_clutter(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Summarize disk usage inside album folders by file type."""
    return profiles.summarize_album_entries(Library.open(spark, data_dir, conventions))


def folder_tree_sizes(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Roll up file counts and bytes to every directory, including directories outside the catalog."""
    return profiles.folder_tree_sizes(Library.open(spark, data_dir, conventions))


def same_title_albums(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find reissues and alternate formats that share an artist and title, and the fan-out of joining them by name."""
    return profiles.same_title_albums(Library.open(spark, data_dir, conventions))


def tag_completeness(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Profile the completeness of each tag for each audio format."""
    return profiles.tag_completeness(Library.open(spark, data_dir, conventions))


def approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct value count of each tag key, to distinguish free-text tags from categorical ones."""
    return estimates.estimate_tag_cardinality(InputTables(spark, data_dir)["raw_tags"])


def frequent_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent artist, album artist, album and genre values, to help identify new placeholders."""
    return estimates.find_frequent_values(InputTables(spark, data_dir)["raw_tags"])


def mp4_tag_key_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Count M4A files per raw tag key, since these keys are not standardized. Writes ``key_counts``."""
    with publish(spark, out_dir) as out:
        return out.save(
            "key_counts",
            profiles.count_mp4_keys(Library.open(spark, data_dir, conventions)),
        )


def mp4_album_tag_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Collect raw M4A tag keys per album. Writes ``album_keys``, and mixed-format albums to ``with_other_formats``."""
    with publish(spark, out_dir) as out:
        album_keys = out.save(
            "album_keys",
            profiles.collect_mp4_album_keys(Library.open(spark, data_dir, conventions)),
        )
        out.save(
            "with_other_formats",
            album_keys.where("other_tracks > 0").drop("key_count", "raw_keys"),
        )
    return album_keys
