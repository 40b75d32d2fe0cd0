"""Jobs that give every album one visible, well-named cover file and keep pictures out of the tracks."""

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.operators import changes, covers, edits
from cratekeep.operators.library import Library
from cratekeep.operators.lookups import Lookups
from cratekeep.sources.snapshots import Draft, Snapshot, Stages, publish
from cratekeep.sources.tables import InputTables
from cratekeep.sources.workspace import materialize


def fix_embedded_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Give albums without a cover the picture embedded in their first pictured track.

    Saves ``outcomes``, the new covers with their bytes as ``file_changes``, and ``rejects``.
    """
    library = Library.open(spark, data_dir, conventions)
    extracted = covers.plan_cover_extraction(
        covers.pictured_tracks(library), library.tags, covers.get_artwork(library)
    )
    with publish(spark, out_dir) as out:
        outcomes = out.save("outcomes", extracted)
        out.save_all(
            file_changes=covers.build_extraction_changes(outcomes, library.tags),
            rejects=_get_rejects(outcomes),
        )
    return outcomes


def fix_embedded_strip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Remove embedded pictures where the folder has a cover. Saves ``outcomes`` and ``tag_changes``."""
    library = Library.open(spark, data_dir, conventions)
    stripped = covers.plan_picture_stripping(
        library, covers.pictured_tracks(library), covers.get_artwork(library)
    )
    with publish(spark, out_dir) as out:
        outcomes = out.save("outcomes", stripped)
        out.save("tag_changes", covers.build_picture_drops(outcomes))
    return outcomes


def fix_missing_covers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    search_address: str = covers.SEARCH_URL,
) -> DataFrame:
    """Give albums without a cover the image that the saved web answers point to, never an empty one.

    Saves ``outcomes``, ``file_changes``, ``rejects``, and the albums ``still_missing`` with a search link.
    """
    library = Library.open(spark, data_dir, conventions)
    with publish(spark, out_dir) as out:
        outcomes = out.save(
            "outcomes", _plan_downloads(library, covers.get_artwork(library))
        )
        out.save_all(
            file_changes=covers.build_download_changes(
                outcomes, library.tables["cover_blobs"]
            ),
            rejects=_get_rejects(outcomes),
            still_missing=covers.build_missing_cover_report(outcomes, search_address),
        )
    return outcomes


def fix_hidden_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """In albums with hidden images keep only the largest image, visible and under an accepted name.

    Saves ``outcomes``, ``file_changes``, ``rejects`` and a ``summary`` for albums with and without a visible image.
    """
    library = Library.open(spark, data_dir, conventions)
    with publish(spark, out_dir) as out:
        outcomes = out.save(
            "outcomes",
            covers.plan_hidden_image_cleanup(library, covers.get_artwork(library)),
        )
        out.save_all(
            file_changes=covers.build_image_changes(outcomes),
            rejects=_get_rejects(outcomes),
            summary=covers.count_hidden_image_changes(outcomes),
        )
    return outcomes


def fix_cover_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Rename an album's only image so that players find it. Saves ``outcomes``, ``file_changes``, ``rejects``."""
    library = Library.open(spark, data_dir, conventions)
    with publish(spark, out_dir) as out:
        outcomes = out.save(
            "outcomes",
            covers.plan_single_image_renames(library, covers.get_artwork(library)),
        )
        out.save_all(
            file_changes=changes.build_rename_changes(outcomes),
            rejects=_get_rejects(outcomes),
        )
    return outcomes


def empty_cover_albums(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Albums that only seem to have a cover because failed downloads left empty files, and the remedy."""
    return covers.find_empty_covers(Library.open(spark, data_dir, conventions))


def cover_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many embedded and downloaded pictures are, or are not, of the type they would be saved as."""
    tables = InputTables(spark, data_dir)
    return covers.summarize_picture_types(tables["raw_tags"], tables["cover_blobs"])


def cover_repair_chain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Run the five cover repairs in order and return the cover that each album ends up with.

    Saves the changes of each repair and the repaired ``library_files`` and ``raw_tags``. A restart goes on
    after the last finished repair.
    """
    inputs = InputTables(spark, data_dir)
    library = Library(inputs, conventions)
    fingerprint = inputs.fingerprint(
        "library_files", "raw_tags", "album_info", "cover_blobs"
    )
    saved = repair_covers(Stages(spark, out_dir, fingerprint, conventions), library)
    return covers.summarize_final_covers(
        library,
        saved["artwork"],
        saved["strip_tag_changes"],
        saved["hidden_file_changes"],
    )


def repair_covers(stages: Stages, library: Library) -> Snapshot:
    """The stages ``extract``, ``strip``, ``download``, ``hidden`` and ``naming``, then the repaired tables."""

    def change_files(
        out: Draft,
        stage: str,
        art: DataFrame,
        planned: DataFrame,
        source: str = "folder",
    ) -> None:
        planned = out.save(f"{stage}_file_changes", planned)
        out.save("artwork", covers.apply_artwork_changes(library, art, planned, source))

    def extract(out: Draft) -> None:
        art = covers.get_artwork(library)
        pictured = out.save("pictured_tracks", covers.pictured_tracks(library))
        outcomes = materialize(
            covers.plan_cover_extraction(pictured, library.tags, art)
        )
        change_files(
            out,
            "extract",
            art,
            covers.build_extraction_changes(outcomes, library.tags),
            "embedded",
        )

    def strip(out: Draft) -> None:
        stripped = covers.plan_picture_stripping(
            library, out["pictured_tracks"], out["artwork"]
        )
        out.save("strip_tag_changes", covers.build_picture_drops(stripped))

    def download(out: Draft) -> None:
        art = out["artwork"]
        outcomes = materialize(_plan_downloads(library, art))
        change_files(
            out,
            "download",
            art,
            covers.build_download_changes(outcomes, library.tables["cover_blobs"]),
            "download",
        )

    def hidden(out: Draft) -> None:
        art = out["artwork"]
        change_files(
            out,
            "hidden",
            art,
            covers.build_image_changes(covers.plan_hidden_image_cleanup(library, art)),
        )

    def naming(out: Draft) -> None:
        art = out["artwork"]
        change_files(
            out,
            "naming",
            art,
            changes.build_rename_changes(
                covers.plan_single_image_renames(library, art)
            ),
        )

    def merge_artwork(out: Draft) -> None:
        out.save_all(
            library_files=covers.replace_listing_artwork(library, out["artwork"]),
            raw_tags=edits.apply_tag_effects(
                library.tags, edits.compute_tag_effects(out["strip_tag_changes"])
            ),
        )

    for stage in (extract, strip, download, hidden, naming, merge_artwork):
        stages.run(stage.__name__, stage)
    return stages.saved


def _plan_downloads(library: Library, art: DataFrame) -> DataFrame:
    return covers.plan_cover_downloads(library, art, Lookups(library.tables).covers())


def _get_rejects(outcomes: DataFrame) -> DataFrame:
    refused = outcomes.where("status IN ('failed', 'collision', 'blocked')")
    return refused.selectExpr(
        *(name for name in outcomes.columns if name.endswith("path")),
        "status AS reason",
    )
