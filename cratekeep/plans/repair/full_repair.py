"""Pipeline that runs all repairs in order, with each stage reading the previous stage's output.

Automatic repairs run first. Curator decisions are then applied to the remaining findings, and all other
decisions are written as rejected. Album paths in decisions and exceptions are remapped after folder renames,
so a rename in an early stage cannot orphan the input of a later one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import Conventions
from cratekeep.functions.sql import columns
from cratekeep.operators import (
    audits,
    changes,
    decisions,
    discs,
    edits,
    reviews,
    tag_cleanup,
    years,
)
from cratekeep.operators.bloom import bloom_prefilter
from cratekeep.operators.library import EXCEPTION_COLUMNS, TRACK_COLUMNS, Library
from cratekeep.operators.renames import Relocation
from cratekeep.plans.catalog.publishing import save_catalog
from cratekeep.plans.covers.jobs import repair_covers
from cratekeep.plans.review.jobs import Review
from cratekeep.plans.years.jobs import release_years, save_year_pass
from cratekeep.sources.snapshots import Draft, Snapshot, Stages
from cratekeep.sources.tables import InputTables
from cratekeep.sources.workspace import materialize

_REWRITTEN_TABLES = (
    "library_files",
    "raw_tags",
    "album_exceptions",
    "review_decisions",
)
_LOOKUP_TABLES = ("album_info", "album_pages", "cover_blobs")

# Change tables written by each stage.
CHANGE_TABLES = {
    "years": ("years_tag_changes", "years_file_changes"),
    "art": (
        "extract_file_changes",
        "strip_tag_changes",
        "download_file_changes",
        "hidden_file_changes",
        "naming_file_changes",
    ),
    "placeholders": ("placeholders_tag_changes",),
    "names": ("names_tag_changes", "names_file_changes"),
    "discs": ("discs_tag_changes",),
    "keys": ("keys_tag_changes",),
}


class FullRepair:
    """A resumable run of all repairs. A final stage drops raw tag keys if any names or prefixes are given."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        conventions: Conventions,
        drop_names: Sequence[str] = (),
        drop_prefixes: Sequence[str] = (),
    ):
        inputs = InputTables(spark, data_dir)
        self._original = Library(inputs, conventions)
        self._unwanted = tuple(drop_names), tuple(drop_prefixes)
        self._stages = Stages(
            spark,
            out_dir,
            inputs.fingerprint(*_REWRITTEN_TABLES, *_LOOKUP_TABLES),
            conventions,
            self._unwanted,
        )

    def run(self) -> DataFrame:
        """Run the remaining stages and return the tag and file change counts per stage."""
        years_snapshot = self._stages.run("years", self._repair_years)
        repair_covers(self._stages, self._cataloged(years_snapshot))
        self._stages.run("art", self._rebuild_catalog)
        self._stages.run("placeholders", self._repair_placeholders)
        self._stages.run("names", self._repair_names)
        self._stages.run("discs", self._repair_discs)
        if any(self._unwanted):
            self._stages.run("keys", self._drop_keys)
        return _count_changes(self._stages.saved)

    def _repair_years(self, out: Draft) -> None:
        library = self._original.storing_tracks(*years.YEAR_REPAIR_COLUMNS)
        save_year_pass(
            out,
            "years",
            library,
            release_years(library),
            library.files.where("depth = 2"),
        )
        self._retag_and_rename(
            out, "years", library, library.tables["album_exceptions"]
        )

    def _repair_placeholders(self, out: Draft) -> None:
        library = self._cataloged(out)
        tag_changes = tag_cleanup.build_album_artist_changes(
            tag_cleanup.placeholder_artists(library)
        )
        self._retag(out, library, out.save("placeholders_tag_changes", tag_changes))

    def _repair_names(self, out: Draft) -> None:
        library = self._cataloged(out).storing_tracks(*audits.REVIEWED_COLUMNS)
        review = Review.of(library, [*audits.ARTIST_RULES, "album_name"])
        accepted = review.accepted
        renames = reviews.artist_renames(library, accepted).union(
            reviews.album_renames(library, accepted)
        )
        out.save_all(
            names_tag_changes=reviews.to_tag_changes(
                reviews.compute_name_tag_changes(library, accepted)
            ),
            names_file_changes=changes.build_rename_changes(renames, "seq"),
            names_flagged=reviews.build_flag_report(library, accepted),
            names_rejected_decisions=decisions.get_rejected_decisions(review.routed),
            names_refused_renames=reviews.refused_renames(renames),
            names_exceptions=reviews.merge_exceptions(library, accepted).select(
                *EXCEPTION_COLUMNS
            ),
        )
        self._retag_and_rename(out, "names", library, out["names_exceptions"])

    def _repair_discs(self, out: Draft) -> None:
        library = self._cataloged(out).storing_tracks(*audits.REVIEWED_COLUMNS)
        review = Review.of(library, ["mixed_discs"])
        accepted = review.accepted
        exceptions = reviews.merge_exceptions(library, accepted).select(
            *EXCEPTION_COLUMNS
        )
        out.save_all(
            discs_tag_changes=reviews.to_tag_changes(
                discs.compute_disc_tag_changes(library, accepted)
            ),
            discs_flagged=reviews.build_flag_report(library, accepted),
            discs_rejected_decisions=decisions.get_rejected_decisions(
                review.routed
            ).union(discs.find_malformed_requests(accepted)),
            album_exceptions=exceptions,
            exceptions=exceptions,
        )
        self._retag(out, library, out["discs_tag_changes"])

    def _drop_keys(self, out: Draft) -> None:
        library = self._cataloged(out)
        tag_changes = changes.build_raw_key_drops(
            tag_cleanup.find_unwanted_keys(library, *self._unwanted), "raw_key"
        )
        self._retag(out, library, out.save("keys_tag_changes", tag_changes))

    def _retag(self, out: Draft, library: Library, tag_changes: DataFrame) -> None:
        """Apply tag changes, upserting only the tag rows and catalog tracks of the affected files."""
        updated_tags = materialize(
            edits.get_edited_tag_rows(library.tags, _compute_stage_effects(tag_changes))
        )
        files = bloom_prefilter(library.files, updated_tags, "path")
        tracks = (
            library.replacing(library_files=files, raw_tags=updated_tags)
            .with_albums(library.albums)
            .tracks
        )
        out.upsert("raw_tags", updated_tags, ["path"])
        out.upsert("tracks", tracks.select(*TRACK_COLUMNS), ["path"])

    def _retag_and_rename(
        self, out: Draft, stage: str, library: Library, exceptions: DataFrame
    ) -> None:
        """Apply a stage's tag changes, then its collision-free renames, and rebuild the catalog."""
        relocation = Relocation(
            library.files, out[f"{stage}_file_changes"], library.hot_folders
        )
        tag_rewrite = edits.build_tag_rewrite(
            _compute_stage_effects(out[f"{stage}_tag_changes"])
        )
        out.save_all(
            library_files=relocation.listing(),
            raw_tags=relocation.tags(library.tags, tag_rewrite),
            review_decisions=relocation.follow(
                library.tables["review_decisions"], "album_path", by="seq"
            ),
        )
        updated_library = self._library(out)
        out.save(
            "album_exceptions",
            relocation.exceptions(exceptions, library, updated_library),
        )
        updated_library = self._library(out).with_albums(updated_library.albums)
        save_catalog(out, updated_library, exceptions=updated_library.exceptions)

    def _rebuild_catalog(self, out: Draft) -> None:
        library = self._library(out)
        save_catalog(out, library, exceptions=library.exceptions)

    def _library(self, snapshot: Snapshot) -> Library:
        return self._original.replacing(
            **{name: snapshot[name] for name in _REWRITTEN_TABLES if name in snapshot}
        )

    def _cataloged(self, snapshot: Snapshot) -> Library:
        return self._library(snapshot).with_catalog(snapshot)


def _compute_stage_effects(tag_changes: DataFrame) -> DataFrame:
    """Run ``compute_tag_effects`` with one shuffle by path, which suffices as a stage changes few tags per file."""
    return edits.compute_tag_effects(tag_changes.repartition("path"))


def _count_changes(snapshot: Snapshot) -> DataFrame:
    counts = (
        snapshot[table].selectExpr(
            f"{position} AS position",
            f"'{stage}' AS stage",
            f"count(*) AS {'tag_changes' if table.endswith('tag_changes') else 'file_changes'}",
        )
        for position, (stage, tables) in enumerate(CHANGE_TABLES.items(), start=1)
        for table in tables
        if table in snapshot
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts)
        .groupBy("position", "stage")
        .agg(
            *columns(
                "sum(tag_changes) AS tag_changes", "sum(file_changes) AS file_changes"
            )
        )
        .fillna(0)
    )
