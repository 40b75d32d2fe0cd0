"""Jobs that produce input tables from files."""

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.functions.paths import is_audio
from cratekeep.functions.tags import first_tag_value, has_comment_frame
from cratekeep.operators import rescans
from cratekeep.operators.outages import Outage
from cratekeep.plans.catalog.jobs import save_merged_listing
from cratekeep.plans.catalog.publishing import (
    bucket_by_path,
    rebuild_catalog,
    save_full_catalog,
    load_saved_library,
)
from cratekeep.sources.id3 import TEXT_FRAMES
from cratekeep.sources.snapshots import (
    Draft,
    find_latest_snapshot,
    resolve_output_folder,
    publish,
    update_snapshot,
)
from cratekeep.sources.tables import InputTables
from cratekeep.sources.tag_reader import (
    TagReader,
    read_tags_from_files,
    read_tags_from_headers,
)
from cratekeep.sources.tree import LISTED_ROOT, scan_tree
from cratekeep.sources.workspace import materialize
from cratekeep.sources.year_sheet import read_sheet_lines


def scan_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    listed_root: str = LISTED_ROOT,
) -> DataFrame:
    """List the music folder ``data_dir``, which must be a URI or a path mounted on every executor.

    Saves the listing, with paths under ``listed_root``, as ``library_files``, and the unreadable paths as
    ``scan_failures``.
    """
    listing, failures = _scan_tree(spark, data_dir, listed_root)
    with publish(spark, out_dir) as out:
        out.save_all(library_files=listing, scan_failures=failures)
    return out["library_files"]


def extract_mp3_tags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    readers: Mapping[str, TagReader] | None = None,
    installments: int = 1,
) -> DataFrame:
    """Read the tags of the files in ``mp3_heads``, append them to the saved ``raw_tags`` and summarize each file.

    Files that are already saved are skipped. ``installments`` is the number of batches; each is committed separately,
    so an interrupted run loses less work. ``readers`` maps file suffixes to decoders for other formats.
    """
    headers = InputTables(spark, data_dir)["mp3_heads"]
    folder = resolve_output_folder(spark, out_dir)
    for batch_predicate in _build_batch_predicates(installments):
        with update_snapshot(spark, folder) as out:
            unprocessed = (
                headers.join(out["raw_tags"], "path", "left_anti")
                if "raw_tags" in out
                else headers
            )
            out.append(
                "raw_tags",
                read_tags_from_headers(
                    unprocessed.where(batch_predicate), readers or {}
                ),
            )
    return (
        _summarize_tags(out["raw_tags"])
        .drop("duration_s")
        .join(headers, "path", "left_semi")
    )


def read_library_tags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    music_dir: str = LISTED_ROOT,
    readers: Mapping[str, TagReader] | None = None,
    installments: int = 1,
) -> DataFrame:
    """Read the tags, picture and duration of the audio files in ``library_files``, and summarize each file.

    ``music_dir`` is the URI or mounted folder that the first segment of the listed paths maps to.
    Keeps ``raw_tags`` in sync with the listing. A file is read only if it is new, its size or modification time differs
    from ``read_files``, or its last read failed. Saved tags under any path in ``scan_failures`` are left unchanged.
    See ``extract_mp3_tags`` for ``readers`` and ``installments``.
    """
    tables = InputTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    audio_files = (
        tables["library_files"]
        .where(is_audio(conventions))
        .select(*rescans.FINGERPRINT_COLUMNS)
    )
    previous_reads = (find_latest_snapshot(spark, folder) or {}).get("read_files")
    failures = tables.get("scan_failures")
    actions = rescans.classify_file_actions(audio_files, previous_reads)
    if previous_reads is not None and failures is not None:
        actions = rescans.mark_carried_forward(
            actions,
            Outage(failures)
            .merge(previous_reads.select(*rescans.FINGERPRINT_COLUMNS), audio_files)
            .carried,
        )
    actions = materialize(actions)
    for batch_predicate in _build_batch_predicates(installments):
        with update_snapshot(spark, folder) as out:
            _refresh_tags(out, actions.where(batch_predicate), music_dir, readers)
    return _summarize_tags(out["raw_tags"]).join(audio_files, "path", "left_semi")


def rescan_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    listed_root: str = LISTED_ROOT,
    readers: Mapping[str, TagReader] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Refresh the catalog from the music in ``data_dir``, reading only new, changed and previously failed files.

    ``data_dir`` is a URI or a mounted folder. The listing, the tags and the tables of ``catalog_build`` are published
    as one snapshot, preserving existing exceptions. Saved rows under unreadable folders are carried forward, and
    ``outages`` lists those folders. The snapshot's notes record file counts per action and stage durations. ``buckets``
    is for the first run; see ``catalog_bucketed``. Returns the outcome for each audio file.
    """

    def build(out: Draft) -> None:
        if buckets:
            bucket_by_path(out, buckets)
        with _time_stage(out, "list"):
            listing, failures = _scan_tree(spark, data_dir, listed_root)
            carried_paths = save_merged_listing(out, listing, Outage(failures))
        with _time_stage(out, "compare"):
            # A catalog built from input tables has no read_files, so backfill it, assuming its tags match its listing.
            if (
                "read_files" not in out
                and {"library_files", "raw_tags"} <= out.base.keys()
            ):
                out.save(
                    "read_files",
                    rescans.build_read_records(
                        out.base["library_files"], out.base["raw_tags"]
                    ),
                )
            actions = rescans.classify_file_actions(
                out["library_files"].where(is_audio(conventions)), out.get("read_files")
            )
            out.measures = {
                "actions": [
                    f"count_if(action = '{name}') AS {name}" for name in rescans.ACTIONS
                ]
            }
            actions = out.save(
                "actions", rescans.mark_carried_forward(actions, carried_paths)
            )
            out.notes["files"] = {
                name: count
                for name, count in out.notes["figures"]["actions"].items()
                if count
            }
        with _time_stage(out, "read"):
            _refresh_tags(out, actions, data_dir, readers)
        with _time_stage(out, "catalog"):
            save_full_catalog(out, load_saved_library(out, conventions))

    snapshot = rebuild_catalog(spark, out_dir, build)
    return (
        snapshot["actions"]
        .join(snapshot["tracks"].select("path", "album_path"), "path", "left")
        .join(_summarize_tags(snapshot["raw_tags"]), "path", "left")
        .select(
            "path",
            "action",
            "album_path",
            "failed",
            *TEXT_FRAMES.values(),
            "duration_s",
        )
    )


def import_year_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the hand-edited CSV of release years at ``data_dir`` and save its lines as ``year_review``."""
    with publish(spark, out_dir) as out:
        return out.save("year_review", read_sheet_lines(spark, data_dir))


def _scan_tree(
    spark: SparkSession, root: str, listed_root: str
) -> tuple[DataFrame, DataFrame]:
    """Scan a directory tree and return its listing and scan failures."""
    entries = materialize(scan_tree(spark, root, listed_root=listed_root))
    failures = entries.where("error IS NOT NULL").selectExpr("path", "error AS reason")
    return entries.where("error IS NULL").drop("error"), failures


def _refresh_tags(
    out: Draft, actions: DataFrame, root: str, readers: Mapping[str, TagReader] | None
) -> None:
    new_tags = materialize(
        read_tags_from_files(actions.where(rescans.NEEDS_READING), root, readers or {})
    )
    removed_files = actions.where("action = 'removed'")
    out.upsert("raw_tags", new_tags, ["path"], remove=removed_files)
    out.upsert(
        "read_files",
        rescans.build_read_records(actions, new_tags),
        ["path"],
        remove=removed_files,
    )


def _build_batch_predicates(installments: int) -> list[str]:
    return [
        f"pmod(xxhash64(path), {installments}) = {batch_index}"
        for batch_index in range(installments)
    ]


@contextmanager
def _time_stage(out: Draft, stage: str) -> Iterator[None]:
    start_time = time.monotonic()
    yield
    out.notes["stage_seconds"] = {
        **out.notes.get("stage_seconds", {}),
        stage: time.monotonic() - start_time,
    }


def _summarize_tags(raw_tags: DataFrame) -> DataFrame:
    """Return each file's first tag values, flags and duration; these are all null when ``failed`` is true."""
    has_comment = f"map_contains_key(tags, 'comment') OR NOT endswith(path, '.ogg') AND {has_comment_frame('raw_keys')}"
    return raw_tags.selectExpr(
        "path",
        "error IS NOT NULL AS failed",
        *(f"{first_tag_value(key)} AS {key}" for key in TEXT_FRAMES.values()),
        f"if(error IS NULL, {has_comment}, NULL) AS has_comment",
        "picture.mime AS picture_mime",
        "bigint(length(picture.data)) AS picture_bytes",
        "duration_s",
    )
