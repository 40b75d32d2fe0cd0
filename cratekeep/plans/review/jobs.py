"""Jobs for findings that require manual review.

Curators receive worklists and submit their responses as ``review_decisions``. The ``review_*`` jobs convert
accepted decisions into changes, exceptions and reports.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.functions.paths import path_dirname
from cratekeep.functions.sql import is_in
from cratekeep.operators import audits, changes, decisions, discs, reviews, worklists
from cratekeep.operators.catalog import rejected_exceptions
from cratekeep.operators.library import Library
from cratekeep.plans.catalog.publishing import add_exceptions, upsert_exception_rows
from cratekeep.sources.formats import FILE_FORMATS
from cratekeep.sources.snapshots import (
    Draft,
    open_snapshot,
    resolve_output_folder,
    publish,
    update_snapshot,
)
from cratekeep.sources.workspace import materialize, run_concurrently

# Audit rules covered by each curator review.
RULES_BY_REVIEW = {
    "artist_untagged": ["artist_untagged"],
    "artist_tags": ["artist_both", "artist_either"],
    "album_tags": ["album_name"],
    "disc_numbers": ["mixed_discs"],
}


class Review(NamedTuple):
    """The findings for a set of rules, and the corresponding decisions classified by status."""

    library: Library
    rules: Sequence[str]
    findings: DataFrame
    routed: DataFrame

    @classmethod
    def of(
        cls, library: Library, rules: Sequence[str] = audits.REVIEW_RULES
    ) -> "Review":
        """Classify the decisions for ``rules``. Decisions with an unknown rule are included and rejected as invalid."""
        is_other_rule = is_in(
            "rule", [rule for rule in audits.REVIEW_RULES if rule not in rules]
        )
        relevant_decisions = library.tables["review_decisions"].where(
            f"{is_other_rule} IS NOT TRUE"
        )
        findings = audits.get_album_findings(library, rules)
        return cls(
            library,
            rules,
            findings,
            materialize(decisions.classify_decisions(relevant_decisions, findings)),
        )

    @property
    def accepted(self) -> DataFrame:
        return self.routed.where(decisions.IS_ACCEPTED)


def worklist_artist_untagged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """List the artist tags of albums where a track has no album artist and its artist differs from the folder's."""
    return _save_worklist(
        worklists.build_untagged_artist_worklist(
            Library.open(spark, data_dir, conventions)
        ),
        out_dir,
    )


def worklist_artist_tags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """List the tag variants of non-exempt albums whose artist or album artist tags do not match the folder."""
    return _save_worklist(
        worklists.build_artist_tag_worklist(Library.open(spark, data_dir, conventions)),
        out_dir,
    )


def worklist_album_tags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """List the album tags that do not match the folder's title, for non-exempt albums."""
    return _save_worklist(
        audits.find_mismatched_album_tags(Library.open(spark, data_dir, conventions)),
        out_dir,
    )


def worklist_discs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """List the tracks of non-exempt albums with mixed disc numbers, numbered so decisions can reference them."""
    library = Library.open(spark, data_dir, conventions)
    library = library.storing_tracks(
        "folder_path", "artist", "album", "discnum", "tracknum", "tagname"
    )
    return _save_worklist(worklists.build_mixed_disc_worklist(library), out_dir)


def disc_tagged_albums(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """List non-exempt albums with any disc number. Writes ``worklist``, and album and name counts to ``totals``."""
    with publish(spark, out_dir) as out:
        albums = out.save(
            "worklist",
            audits.disc_tagged_albums(Library.open(spark, data_dir, conventions)),
        )
        out.save(
            "totals",
            albums.selectExpr(
                "count(*) AS albums", "count(DISTINCT album) AS album_names"
            ),
        )
    return albums


def route_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Classify each decision as accepted, invalid, lacking a finding or following a skip. Writes ``rejects``."""
    classified_decisions = Review.of(Library.open(spark, data_dir, conventions)).routed
    with publish(spark, out_dir) as out:
        out.save("rejects", decisions.get_rejected_decisions(classified_decisions))
    return classified_decisions.select("seq", "rule", "album_path", "action", "status")


def review_artist_untagged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Apply the decisions for ``worklist_artist_untagged`` and return the tag changes.

    Writes the ``save_review`` tables, plus artist folder renames as ``file_changes``, to a dedicated folder.
    Ignored albums are also added to the exceptions of the catalog in ``catalog_dir``.
    """
    review = Review.of(
        _open_for_review(spark, data_dir, conventions),
        RULES_BY_REVIEW["artist_untagged"],
    )
    return _apply_name_decisions(review, reviews.artist_renames, out_dir, catalog_dir)


def review_artist_tags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Apply the decisions for ``worklist_artist_tags`` and return the tag changes.

    Writes the ``save_review`` tables, plus artist folder renames as ``file_changes``, to a dedicated folder.
    Ignored albums are also added to the exceptions of the catalog in ``catalog_dir``.
    """
    review = Review.of(
        _open_for_review(spark, data_dir, conventions), RULES_BY_REVIEW["artist_tags"]
    )
    return _apply_name_decisions(review, reviews.artist_renames, out_dir, catalog_dir)


def review_album_tags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Apply the decisions for ``worklist_album_tags`` and return the album tag changes.

    Writes the ``save_review`` tables, plus album folder renames as ``file_changes``, to a dedicated folder.
    Ignored albums are also added to the exceptions of the catalog in ``catalog_dir``.
    """
    review = Review.of(
        _open_for_review(spark, data_dir, conventions), RULES_BY_REVIEW["album_tags"]
    )
    return _apply_name_decisions(
        review, reviews.album_renames, out_dir, catalog_dir
    ).drop("tag_key")


def review_disc_numbers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Apply the decisions for ``worklist_discs`` and return the disc number changes.

    Writes the ``save_review`` tables, plus decisions with an invalid value or selection as ``malformed``, to a
    dedicated folder. Ignored albums are also added to the exceptions of the catalog in ``catalog_dir``.
    """
    review = Review.of(
        _open_for_review(spark, data_dir, conventions), RULES_BY_REVIEW["disc_numbers"]
    )
    return _apply_disc_decisions(review, out_dir, catalog_dir)


def review_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Run the four reviews concurrently and return the catalog's updated exceptions.

    Each review writes its tables to a subfolder of ``out_dir``: ``artist_untagged``, ``artist_tags``, ``album_tags`` or
    ``disc_numbers``. All add their exceptions to ``catalog_dir``, which defaults to the ``catalog`` subfolder.
    """
    library = _open_for_review(spark, data_dir, conventions)
    base_dir = resolve_output_folder(spark, out_dir)
    catalog_dir = catalog_dir or f"{base_dir}/catalog"

    def run_review(name: str) -> None:
        review = Review.of(library, RULES_BY_REVIEW[name])
        review_dir = f"{base_dir}/{name}"
        if name == "disc_numbers":
            _apply_disc_decisions(review, review_dir, catalog_dir)
        else:
            plan_renames = (
                reviews.album_renames
                if name == "album_tags"
                else reviews.artist_renames
            )
            _apply_name_decisions(review, plan_renames, review_dir, catalog_dir)

    run_concurrently(spark, *(partial(run_review, name) for name in RULES_BY_REVIEW))
    return open_snapshot(spark, catalog_dir)["exceptions"]


def save_review(
    out: Draft, review: Review, tag_updates: DataFrame, **extra_tables: DataFrame
) -> None:
    """Write ``tag_changes``, ``flagged``, ``rejected_decisions`` and ``pending``, and upsert into ``exceptions``."""
    out.save_all(
        tag_changes=reviews.to_tag_changes(tag_updates),
        exceptions=upsert_exception_rows(
            out, reviews.merge_exceptions(review.library, review.accepted)
        ),
        flagged=reviews.build_flag_report(review.library, review.accepted),
        rejected_decisions=decisions.get_rejected_decisions(review.routed),
        pending=decisions.get_pending_findings(review.findings, review.routed),
        **extra_tables,
    )


def review_artist_renames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Plan the artist folder renames requested by curators. Writes ``file_changes`` and ``refused_renames``."""
    review = _build_review_for_action(
        Library.open(spark, data_dir, conventions), audits.ARTIST_RULES, "rename_artist"
    )
    with publish(spark, out_dir) as out:
        out.save("renames", reviews.artist_renames(review.library, review.accepted))
        return _queue_renames(out)


def review_album_renames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Plan the album folder renames requested by curators. Writes ``file_changes`` and ``refused_renames``."""
    review = _build_review_for_action(
        Library.open(spark, data_dir, conventions), ["album_name"], "rename_album"
    )
    with publish(spark, out_dir) as out:
        out.save("renames", reviews.album_renames(review.library, review.accepted))
        return _queue_renames(out)


def review_exceptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Merge the albums ignored by curators into the stored ``exceptions``, deduplicated by path and type.

    Stored rows missing a path or type are written to ``rejected_exceptions``. Other reviews and a scan may write to
    the same folder concurrently.
    """
    review = Review.of(Library.open(spark, data_dir, conventions))
    merged = materialize(reviews.merge_exceptions(review.library, review.accepted))
    rejected = rejected_exceptions(review.library.tables["album_exceptions"])
    add_exceptions(spark, out_dir, merged, rejected_exceptions=rejected)
    return merged


def review_flag_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Report the findings flagged by curators, with their tag variants and notes. Writes ``flagged``."""
    review = _build_review_for_action(
        Library.open(spark, data_dir, conventions), audits.REVIEW_RULES, "flag"
    )
    with publish(spark, out_dir) as out:
        return out.save(
            "flagged", reviews.build_flag_report(review.library, review.accepted)
        )


def review_backlog(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Count handled and pending findings for each rule that requires review."""
    library = Library.open(spark, data_dir, conventions)
    findings = materialize(audits.get_album_findings(library, audits.REVIEW_RULES))
    return decisions.summarize_backlog(
        findings,
        decisions.classify_decisions(library.tables["review_decisions"], findings),
    )


def export_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Export the flagged findings report as CSV, JSON Lines and Parquet, and return the rows read back from each."""
    return export_report(
        review_flag_report(spark, data_dir, conventions=conventions), out_dir
    )


def export_report(
    report: DataFrame, out_dir: str | None, formats: Sequence[str] = FILE_FORMATS
) -> DataFrame:
    """Publish a report to one folder per format, and return the union of the exports with a ``file_format`` column."""
    with publish(report.sparkSession, out_dir) as out:
        exports = [
            out.save(file_format, report, file_format).selectExpr(
                f"'{file_format}' AS file_format", "*"
            )
            for file_format in formats
        ]
    return reduce(DataFrame.unionByName, exports)


def _open_for_review(
    spark: SparkSession, data_dir: str, conventions: Conventions
) -> Library:
    return Library.open(spark, data_dir, conventions).storing_tracks(
        *audits.REVIEWED_COLUMNS
    )


def _build_review_for_action(
    library: Library, rules: Sequence[str], action: str
) -> Review:
    """Build a review restricted to albums with a decision requesting ``action``, usually a small subset."""
    album_paths = (
        library.tables["review_decisions"]
        .where(f"action = '{action}'")
        .select("album_path")
        .distinct()
    )
    return Review.of(
        library.restricted_to(album_paths).storing_tracks(*audits.REVIEWED_COLUMNS),
        rules,
    )


def _save_worklist(worklist: DataFrame, out_dir: str | None) -> DataFrame:
    with publish(worklist.sparkSession, out_dir) as out:
        return out.save("worklist", worklist)


@contextmanager
def _publish_review(
    review: Review, out_dir: str | None, catalog_dir: str | None
) -> Iterator[Draft]:
    """Publish a review's tables, then add its exceptions to the catalog.

    Raises ``FileExistsError`` if the folder contains another job's output. All reviews use the same table names,
    so writing there would hide changes that have not been applied yet.
    """
    spark = review.routed.sparkSession
    with update_snapshot(spark, out_dir) as out:
        if out.base.number and out.notes.get("rules") != list(review.rules):
            raise FileExistsError(
                f"{out_dir} holds the output of another job; give each review a folder of its own"
            )
        out.notes["rules"] = list(review.rules)
        yield out
    if catalog_dir:
        add_exceptions(spark, catalog_dir, out["exceptions"])


def _apply_name_decisions(
    review: Review,
    plan_renames: Callable[[Library, DataFrame], DataFrame],
    out_dir: str | None,
    catalog_dir: str | None,
) -> DataFrame:
    with _publish_review(review, out_dir, catalog_dir) as out:
        tag_updates = reviews.compute_name_tag_changes(review.library, review.accepted)
        save_review(
            out,
            review,
            tag_updates,
            renames=plan_renames(review.library, review.accepted),
        )
        _queue_renames(out)
    return _select_tag_changes(out)


def _apply_disc_decisions(
    review: Review, out_dir: str | None, catalog_dir: str | None
) -> DataFrame:
    with _publish_review(review, out_dir, catalog_dir) as out:
        tag_updates = discs.compute_disc_tag_changes(review.library, review.accepted)
        save_review(
            out,
            review,
            tag_updates,
            malformed=discs.find_malformed_requests(review.accepted),
        )
    return _select_tag_changes(out).drop("tag_key")


def _queue_renames(out: Draft) -> DataFrame:
    renames = out["renames"]
    out.save_all(
        file_changes=changes.build_rename_changes(renames, "seq"),
        refused_renames=reviews.refused_renames(renames),
    )
    return renames


def _select_tag_changes(out: Draft) -> DataFrame:
    album_path_expr = f"{path_dirname('path')} AS album_path"
    return out["tag_changes"].selectExpr(
        "path", "tag_key", album_path_expr, "old_value", "new_value", "seq"
    )
