"""Jobs that audit the whole library and diagnose the findings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.operators import audits, consistency, identities
from cratekeep.operators.library import Catalog, Library, SavedCatalog
from cratekeep.sources.snapshots import open_snapshot, publish
from cratekeep.sources.tables import InputTables


def audit_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    rules: Sequence[str] = audits.ALL_RULES,
) -> DataFrame:
    """Run the audit rules, save all ``findings``, and return the finding and affected album counts per rule."""
    library = Library.open(spark, data_dir, conventions).storing_tracks(
        *audits.AUDITED_COLUMNS
    )
    return _run_audit(spark, library, rules, out_dir)


def audit_saved_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    rules: Sequence[str] = audits.ALL_RULES,
) -> DataFrame:
    """Run the same audit as ``audit_totals`` on a catalog that ``catalog_build`` published to ``data_dir``."""
    return _run_audit(
        spark, SavedCatalog(open_snapshot(spark, data_dir), conventions), rules, out_dir
    )


def artist_health(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Report each artist's share of clean albums and the album most in need of repair."""
    return audits.artist_health(Library.open(spark, data_dir, conventions))


def exception_usage(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Report which saved exceptions still suppress a finding and which can be removed."""
    library = Library.open(spark, data_dir, conventions)
    return audits.exception_usage(library, library.tables["album_exceptions"])


def mismatch_causes(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Classify mismatches between tags and folder names by cause, so they can be resolved in bulk."""
    return consistency.mismatch_causes(Library.open(spark, data_dir, conventions))


def format_label_audit(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find albums whose folder's audio format label does not match the format of the files."""
    return consistency.find_format_label_mismatches(
        Library.open(spark, data_dir, conventions)
    )


def track_number_audit(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find discs with missing, duplicate or unparseable track numbers, which players show in the wrong order."""
    return consistency.find_track_number_errors(
        Library.open(spark, data_dir, conventions)
    )


def player_album_audit(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Report which albums a player that groups by tags would keep intact, split, merge with others or omit."""
    return consistency.simulate_player_grouping(
        Library.open(spark, data_dir, conventions)
    )


def artist_alias_groups(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Group the folder and tag names of the same artist, as linked by accepted "also known as" exceptions."""
    return identities.group_aliases(Library.open(spark, data_dir, conventions))


def similar_artist_folders(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find pairs of artist folders with near-duplicate names that may need to be merged."""
    return identities.find_similar_artists(Library.open(spark, data_dir, conventions))


def duplicate_tracks(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find duplicate tracks, identifying the copy to keep and the redundant ones."""
    return identities.duplicate_tracks(Library.open(spark, data_dir, conventions))


def file_move_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each moved file back to its original path, so earlier findings and edits can be linked to it."""
    return identities.trace_move_origins(InputTables(spark, data_dir)["library_events"])


def _run_audit(
    spark: SparkSession, catalog: Catalog, rules: Sequence[str], out_dir: str | None
) -> DataFrame:
    findings = audits.CountedFindings(catalog, rules)
    with publish(spark, out_dir) as snapshot:
        snapshot.save("findings", findings.rows)
    return findings.totals()
