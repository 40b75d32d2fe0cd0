"""Jobs that merge the ``tag_edits`` and ``file_edits`` queues into new snapshots of the tags and the listing.

The inputs are never modified, so a rerun cannot apply an edit twice.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.operators import audits, edits, renames
from cratekeep.operators.library import Library, SavedCatalog
from cratekeep.operators.skew import skew_join
from cratekeep.plans.catalog.publishing import save_catalog
from cratekeep.sources.schemas import LISTING_COLUMNS
from cratekeep.sources.snapshots import Draft, Stages, publish
from cratekeep.sources.tables import InputTables
from cratekeep.sources.workspace import materialize


def apply_tag_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the queued tag edits and return every file's tags as text. Saves ``raw_tags`` and ``rejects``."""
    tables = InputTables(spark, data_dir)
    raw_tags = tables["raw_tags"]
    tag_edits = tables["tag_edits"]
    effects = edits.compute_tag_effects(tag_edits)
    with publish(spark, out_dir) as out:
        out.save_all(
            raw_tags=edits.apply_tag_effects(raw_tags, effects),
            rejects=edits.find_rejected_tag_edits(raw_tags, tag_edits),
        )
    return edits.format_tags_as_text(out["raw_tags"], effects)


def apply_file_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the queued delete, create and unhide operations and return the resulting listing.

    Saves ``library_files``, the new files' bytes as ``created_files``, and ``rejects``.
    """
    tables = InputTables(spark, data_dir)
    files = tables["library_files"]
    file_edits = tables["file_edits"]
    effects = edits.compute_file_effects(files, file_edits)
    listing = edits.apply_file_effects(files, effects)
    with publish(spark, out_dir) as out:
        out.save_all(
            library_files=listing.select(*LISTING_COLUMNS),
            created_files=edits.get_created_files(file_edits, effects),
            rejects=edits.find_rejected_file_edits(file_edits, effects),
        )
    return listing.select(
        "path", "is_dir", "is_hidden", "size_bytes", "status", "content_sha256"
    )


def apply_renames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the queued renames, cascading to descendant paths, and return the moved entries.

    Saves the updated ``library_files`` and ``raw_tags``, and ``rejects``.
    """
    tables = InputTables(spark, data_dir)
    files = tables["library_files"]
    raw_tags = tables["raw_tags"]
    file_edits = tables["file_edits"]
    latest_renames = materialize(renames.get_latest_renames(files, file_edits))
    relocation = renames.Relocation(files, latest_renames.where("NOT collides"))
    with publish(spark, out_dir) as out:
        out.save_all(
            library_files=relocation.listing(),
            raw_tags=relocation.tags(raw_tags),
            rejects=renames.find_rejected_renames(file_edits, latest_renames),
        )
    tagged_paths = raw_tags.selectExpr("path", "true AS has_tags")
    return (
        relocation.moves()
        .join(tagged_paths, "path", "left")
        .fillna({"has_tags": False})
    )


def tag_edit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which queued tag edits are based on a stale value, are no-ops or are superseded by a later edit."""
    tables = InputTables(spark, data_dir)
    return edits.find_tag_edit_conflicts(tables["raw_tags"], tables["tag_edits"])


def rescan_after_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Apply both edit queues, rebuild the catalog and return each audit's totals before and after.

    Saves the edited ``library_files`` and ``raw_tags``, the catalog tables, and the exceptions whose album has moved
    as ``obsolete_exceptions``. A restarted run resumes after the last completed stage.
    """
    inputs = InputTables(spark, data_dir)
    before = Library(inputs, conventions)
    fingerprint = inputs.fingerprint(
        "library_files", "raw_tags", "album_exceptions", "tag_edits", "file_edits"
    )
    stages = Stages(spark, out_dir, fingerprint, conventions)
    # Compute the folder counts lazily and once: both stages share them, and a restart that skips both avoids the cost.
    get_library_with_counts = cache(before.storing_folder_counts)

    def apply_edits(out: Draft) -> None:
        file_edits = inputs["file_edits"]
        listing = materialize(
            edits.apply_file_effects(
                before.files, edits.compute_file_effects(before.files, file_edits)
            )
        )
        latest_renames = materialize(renames.get_latest_renames(listing, file_edits))
        relocation = renames.Relocation(listing, latest_renames.where("NOT collides"))
        orphan_rewrite = edits.build_orphan_tag_rewrite(
            before.tags, listing, get_library_with_counts().routing
        )
        rewrites = orphan_rewrite, edits.build_tag_rewrite(
            edits.compute_tag_effects(inputs["tag_edits"])
        )
        moved_folders = relocation.moves("is_dir").drop("renames")
        out.save_all(
            library_files=relocation.listing(),
            raw_tags=relocation.tags(before.tags, *rewrites, paths_of=listing),
            obsolete_exceptions=skew_join(
                get_library_with_counts().exceptions, moved_folders, "path", by="type"
            ),
        )

    def rebuild(out: Draft) -> None:
        after = before.replacing(
            library_files=out["library_files"], raw_tags=out["raw_tags"]
        )
        after = after.storing_folder_counts()
        save_catalog(
            out,
            after,
            exceptions=after.exceptions,
            totals_before=audits.compute_rule_totals(get_library_with_counts()),
        )

    stages.run("edit", apply_edits)
    snapshot = stages.run("rebuild", rebuild)
    return _add_column_suffix(snapshot["totals_before"], "before").join(
        _add_column_suffix(
            audits.compute_rule_totals(SavedCatalog(snapshot, conventions)), "after"
        ),
        "rule",
    )


def _add_column_suffix(totals: DataFrame, suffix: str) -> DataFrame:
    return totals.selectExpr(
        "rule", f"findings AS findings_{suffix}", f"albums AS albums_{suffix}"
    )
