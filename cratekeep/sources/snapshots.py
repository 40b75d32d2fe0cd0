"""Publish a job's tables atomically as immutable snapshots. Nothing is ever overwritten or deleted.

Each snapshot is a new versioned folder under the job's output folder, with one subfolder per table. It is
committed by writing its manifest last, so an interrupted run leaves the previous snapshot current.
A snapshot may build on the previous one, in which case it writes only new or changed data.
Commits use optimistic concurrency: a manifest is numbered one past the snapshot the job started from and can be created
only once. If two jobs start from the same snapshot, the second commit fails instead of masking the first.
"""

import json
import logging
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import chain
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratekeep.operators.bloom import bloom_anti_join
from cratekeep.sources.buckets import BucketSpec
from cratekeep.sources.formats import read_table, write_table
from cratekeep.sources.storage import Storage
from cratekeep.sources.tallies import ObservedMetrics
from cratekeep.sources.workspace import new_scratch_path, run_concurrently

logger = logging.getLogger(__name__)

_MANIFEST_PATTERN = re.compile(r"[0-9]{8}\.json")
_VERSION_PATTERN = re.compile(r"[0-9]{8}-[0-9a-f]{8}")

# After MAX_INCREMENTS appends or upserts, their small folders are compacted into one. If the patches have by then
# reached FOLDED_SHARE of the table's size, they are merged into the base table, which bounds write amplification.
MAX_INCREMENTS = 32
FOLDED_SHARE = 0.25
_MERGED_SUFFIX = ".merged"


class StaleSnapshotError(FileExistsError):
    """Raised when another job committed to the folder after this job read it. This job's changes are not published."""


@dataclass(frozen=True)
class _TableLocation:
    """A table's manifest entry, with paths relative to the output folder. Rows in ``patches`` override ``parts``."""

    schema: dict[str, Any]
    parts: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    buckets: Sequence | None = None


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames for one published version, with job metadata in ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        number: int,
        tables: dict[str, _TableLocation],
        notes: dict,
    ):
        self.spark = spark
        self._storage = Storage(spark)
        self._folder = folder
        self.number = number
        self._tables = tables
        self.notes = notes

    def __getitem__(self, name: str) -> DataFrame:
        table = self._tables[name]
        buckets = self.buckets_of(name)
        schema = StructType.fromJson(table.schema)
        if buckets:
            base_df = buckets.read(self.spark, self.locations(name)[0], schema)
        else:
            base_df = self._read(table.parts, schema, table.file_format)
        if not table.patches:
            return base_df
        patches_df = self._patches(table)
        unchanged_df = (
            base_df.join(patches_df, table.key, "left_anti")
            if buckets
            else bloom_anti_join(base_df, patches_df, *table.key)
        )
        upserted_df = (
            self._net_patch(table).where("NOT _removed").select(base_df.columns)
        )
        return (buckets.deal(upserted_df) if buckets else upserted_df).unionByName(
            unchanged_df
        )

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def locations(self, name: str) -> list[str]:
        """Return the folders that contain a table's data files."""
        table = self._tables[name]
        return [f"{self._folder}/{part}" for part in table.parts + table.patches]

    def buckets_of(self, name: str) -> BucketSpec | None:
        """Return a table's bucket spec, or None if it is not bucketed."""
        layout = self._tables[name].buckets
        return BucketSpec(*layout) if layout else None

    def changed_since(self, earlier: "Snapshot") -> set[str]:
        """Return the names of tables written or dropped since an earlier snapshot of the same folder."""
        unchanged = {
            name
            for name in self
            if name in earlier and self.locations(name) == earlier.locations(name)
        }
        return {*self, *earlier} - unchanged

    def attachment(self, name: str) -> str | None:
        """Return the folder of a non-table artifact, such as a model, or None if there is none."""
        part = self.notes.get("attachments", {}).get(name)
        return f"{self._folder}/{part}" if part else None

    def obsolete_folders(self) -> list[str]:
        """Return older version folders that this snapshot does not reference. Remove them only while no job is running."""
        table_parts = [
            part
            for table in self._tables.values()
            for part in table.parts + table.patches
        ]
        referenced = {
            part.partition("/")[0]
            for part in [*table_parts, *self.notes.get("attachments", {}).values()]
        }
        unreferenced = (
            set(
                filter(_VERSION_PATTERN.fullmatch, self._storage.children(self._folder))
            )
            - referenced
        )
        return [
            f"{self._folder}/{version}"
            for version in sorted(unreferenced)
            if int(version[:8]) <= self.number
        ]

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def _patches(self, table: _TableLocation) -> DataFrame:
        schema = (
            StructType.fromJson(table.schema)
            .add("_removed", "boolean")
            .add("_patch", "integer")
        )
        return self._read(table.patches, schema)

    def _net_patch(self, table: _TableLocation) -> DataFrame:
        """Return the latest change for each key. Within a patch, an upsert takes precedence over a delete."""
        if len(table.patches) == 1:
            return self._patches(table)
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _patch DESC, _removed) AS _age"
        return (
            self._patches(table)
            .selectExpr("*", rank_expr)
            .where("_age = 1")
            .drop("_age")
        )

    def _read(
        self, parts: list[str], schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        return read_table(
            self.spark,
            [f"{self._folder}/{part}" for part in parts],
            schema,
            file_format,
        )


class Draft(Snapshot):
    """An uncommitted snapshot that follows ``base``. Its writes can be read back immediately.

    Tables listed in ``buckets`` are saved with that bucket spec. ``measures`` lists aggregate expressions per table,
    which are observed during the write and recorded in ``notes["figures"]``.
    """

    def __init__(self, spark: SparkSession, folder: str, base: Snapshot):
        super().__init__(
            spark,
            folder,
            base.number + 1,
            dict(base._tables),
            deepcopy(base.notes) | {"seconds": {}},
        )
        self._version = f"{self.number:08d}-{uuid4().hex[:8]}"
        self.base = base
        self.buckets = {name: base.buckets_of(name) for name in base}
        self.measures: Mapping[str, Sequence[str]] = {}

    def clear(self) -> None:
        """Discard all tables and notes, including those inherited from the base snapshot."""
        self._tables, self.notes = {}, {"seconds": {}}

    def adopt(self, stale_draft: "Draft") -> None:
        """Reuse the tables, notes and measures of another draft of the same folder without rewriting its data."""
        self._tables, self.notes, self.measures = (
            dict(stale_draft._tables),
            dict(stale_draft.notes),
            stale_draft.measures,
        )

    def declare(self, name: str, schema: str) -> None:
        """Create an empty table from a DDL schema."""
        self._tables[name] = _TableLocation(StructType.fromDDL(schema).jsonValue())

    def attach(self, name: str) -> str:
        """Register a non-table artifact to publish with the tables, and return the folder to write it to."""
        self.notes["attachments"] = {
            **self.notes.get("attachments", {}),
            name: f"{self._version}/{name}",
        }
        return self.attachment(name)

    def save(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace a table in full and return the saved rows."""
        buckets = self.buckets.get(name)
        part = self._write(name, rows, file_format, buckets)
        self._tables[name] = _TableLocation(
            rows.schema.jsonValue(), [part], file_format, buckets=buckets
        )
        return self[name]

    def save_all(self, **tables: DataFrame) -> None:
        """Replace several tables concurrently."""
        self._side_by_side(self.save, tables)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as saved. The table must never be upserted."""
        table = self._tables.get(name, _TableLocation(rows.schema.jsonValue()))
        part = self._write(name, rows)
        compacted_parts = [
            folder for folder in table.parts if folder.endswith(_MERGED_SUFFIX)
        ]
        recent_parts = [*table.parts[len(compacted_parts) :], part]
        if len(recent_parts) >= MAX_INCREMENTS:
            recent_parts = [
                self._write(
                    name + _MERGED_SUFFIX, self._read(recent_parts, rows.schema)
                )
            ]
        self._tables[name] = replace(
            table, parts=compacted_parts + recent_parts, buckets=None
        )
        return self._read([part], rows.schema)

    def append_all(self, **tables: DataFrame) -> None:
        """Append to several tables concurrently."""
        self._side_by_side(self.append, tables)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``remove`` from a table, then insert or replace ``rows``.

        The key must be unique and non-null. Only the changes are written; they are merged on read.
        """
        table = self._tables.get(name)
        if table is None or not table.parts:
            self.save(name, rows)
            return
        patch_number_expr = f"{self.number} AS _patch"
        patch_df = rows.selectExpr("*", "false AS _removed", patch_number_expr)
        if remove is not None:
            tombstones_df = remove.selectExpr(
                *key, "true AS _removed", patch_number_expr
            )
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        table = replace(
            table, key=list(key), patches=[*table.patches, self._write(name, patch_df)]
        )
        self._tables[name] = table
        if len(table.patches) < MAX_INCREMENTS:
            return
        if self._size(table.patches) < FOLDED_SHARE * self._size(table.parts):
            self._tables[name] = replace(
                table,
                patches=[self._write(name + _MERGED_SUFFIX, self._net_patch(table))],
            )
        else:
            compacted_part = self._write(
                name + _MERGED_SUFFIX,
                self[name].sort(*key),
                buckets=self.buckets_of(name),
            )
            self._tables[name] = replace(table, parts=[compacted_part], patches=[])

    def _size(self, parts: list[str]) -> int:
        return sum(self._storage.size(f"{self._folder}/{part}") for part in parts)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        buckets: BucketSpec | None = None,
    ) -> str:
        part = f"{self._version}/{name}" + (
            f".{uuid4().hex[:8]}" if name in self.notes["seconds"] else ""
        )
        start_time = time.monotonic()
        rows = buckets.deal(rows) if buckets else rows
        metrics = (
            ObservedMetrics(rows, *self.measures[name])
            if name in self.measures
            else None
        )
        rows = metrics.rows if metrics else rows
        if buckets:
            buckets.write(rows, f"{self._folder}/{part}")
        else:
            write_table(rows, f"{self._folder}/{part}", file_format)
        if metrics:
            self.notes.setdefault("figures", {})[name] = metrics.figures()
        self.notes["seconds"][name] = time.monotonic() - start_time
        logger.info("wrote %s in %.1f s", name, self.notes["seconds"][name])
        return part

    def _side_by_side(
        self, write_fn: Callable[[str, DataFrame], object], tables: dict[str, DataFrame]
    ) -> None:
        run_concurrently(
            self.spark, *(partial(write_fn, name, df) for name, df in tables.items())
        )

    def _commit(self) -> None:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = json.dumps({"tables": tables, "notes": self.notes})
        try:
            self._storage.create_text(
                f"{self._folder}/{self.number:08d}.json", manifest
            )
        except FileExistsError as error:
            raise StaleSnapshotError(
                f"another job has published in {self._folder} meanwhile; run this one again"
            ) from error
        logger.info("published %s/%s", self._folder, self._version)


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return the given output folder, or a new scratch path in the shared workspace if none is given."""
    return str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")


@contextmanager
def publish(
    spark: SparkSession, folder: str | None, base: Snapshot | None = None
) -> Iterator[Draft]:
    """Yield a draft snapshot and commit it only if the block exits without an error.

    The draft inherits the tables and notes of ``base``, which must be the folder's latest snapshot. Raises
    StaleSnapshotError if ``base`` is stale or, without a base, if another job commits to the folder during the block.
    """
    folder = resolve_output_folder(spark, folder)
    draft = Draft(
        spark,
        folder,
        _get_latest_or_empty_snapshot(spark, folder) if base is None else base,
    )
    if base is None:
        draft.clear()
    yield draft
    draft._commit()


def update_snapshot(
    spark: SparkSession, folder: str | None
) -> AbstractContextManager[Draft]:
    """Call ``publish`` with the folder's latest snapshot, if any, as the base."""
    folder = resolve_output_folder(spark, folder)
    return publish(spark, folder, _get_latest_or_empty_snapshot(spark, folder))


def find_latest_snapshot(spark: SparkSession, folder: str | None) -> Snapshot | None:
    """Return the latest committed snapshot in an output folder, or None if there is none."""
    if not folder:
        return None
    snapshot = _get_latest_or_empty_snapshot(
        spark, resolve_output_folder(spark, folder)
    )
    return snapshot if snapshot.number else None


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest committed snapshot in an output folder. Raises FileNotFoundError if there is none."""
    snapshot = find_latest_snapshot(spark, folder)
    if snapshot is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return snapshot


def _get_latest_or_empty_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest snapshot, or an empty snapshot numbered 0 if nothing has been published."""
    storage = Storage(spark)
    names = storage.children(folder)[::-1]
    # Version 0.1 stored each manifest inside the version folder, next to its tables.
    legacy_paths = (
        f"{version}/_manifest.json"
        for version in filter(_VERSION_PATTERN.fullmatch, names)
    )
    legacy_manifests = (
        name for name in legacy_paths if storage.exists(f"{folder}/{name}")
    )
    if (
        name := next(
            chain(filter(_MANIFEST_PATTERN.fullmatch, names), legacy_manifests), None
        )
    ) is None:
        return Snapshot(spark, folder, 0, {}, {})
    manifest = json.loads(storage.read_text(f"{folder}/{name}"))
    tables = {
        table_name: _TableLocation(**fields)
        for table_name, fields in manifest["tables"].items()
    }
    return Snapshot(spark, folder, int(name[:8]), tables, manifest["notes"])


class Stages:
    """Runs a long job in stages, checkpointing each as a snapshot on top of the previous one.

    A restart skips completed stages as long as ``inputs``, the fingerprint of the input tables and the
    job's settings, is unchanged. Otherwise the job starts over.
    """

    def __init__(self, spark: SparkSession, folder: str | None, *inputs: object):
        fingerprint = repr(inputs)
        self._spark = spark
        self._folder = resolve_output_folder(spark, folder)
        previous = _get_latest_or_empty_snapshot(spark, self._folder)
        if previous.notes.get("inputs") != fingerprint:
            previous = Snapshot(
                spark,
                self._folder,
                previous.number,
                {},
                {"inputs": fingerprint, "finished": []},
            )
        self.saved = previous

    def run(self, name: str, stage_fn: Callable[..., None], *args: Any) -> Snapshot:
        """Call ``stage_fn(draft, *args)`` unless the stage has already completed, and return the latest snapshot."""
        if name not in self.saved.notes["finished"]:
            with publish(self._spark, self._folder, self.saved) as draft:
                stage_fn(draft, *args)
                draft.notes["finished"] = [*draft.notes["finished"], name]
            self.saved = draft
        return self.saved
