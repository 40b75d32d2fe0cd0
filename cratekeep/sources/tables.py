"""Load a job's input tables using their declared schemas."""

from collections.abc import Collection, Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cratekeep.sources import schemas
from cratekeep.sources.snapshots import Snapshot, find_latest_snapshot
from cratekeep.sources.storage import Storage, escape_glob_path

# Maps an input table name to the name the upstream job publishes it under, where the two differ.
_PUBLISHED_TABLE_NAMES = {
    "tag_edits": "tag_changes",
    "file_edits": "file_changes",
    "album_exceptions": "exceptions",
}

# Stored types that Spark converts losslessly on read; timestamps without a time zone are treated as UTC.
_COMPATIBLE_TYPES = {"int": "bigint", "timestamp_ntz": "timestamp"}

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"

# (location, modification time) of tables that passed validation, so each version's footers are checked only once.
_validated_schemas: set[tuple[str, int]] = set()


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


class MissingTableError(FileNotFoundError, KeyError):
    """Raised when a table is not found in any data folder."""


class InputTables(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames, resolved from one or more comma-separated data folders.

    A table is stored either as ``<name>.parquet`` (a file or a folder) or in a snapshot published by a job. The first
    folder containing it takes precedence, so ``"fixes,library"`` overlays one job's output on the library for the next.
    Tables are loaded lazily, so only those a job reads need to exist. The tables in ``schemas.EXTRACTED_FIELD_TABLES``
    are also available, provided a snapshot contains them and no earlier folder contains the raw fetch tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._folders = [folder.rstrip("/") for folder in str(data_dir).split(",")]
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in schemas.EXTRACTED_FIELD_TABLES.values():
            return (self._with_extracts() or {})[name]
        if name not in self._opened:
            schema = schemas.get_schema_ddl(name)
            source = self._find(name)
            if isinstance(source, Snapshot):
                self._opened[name] = source[_PUBLISHED_TABLE_NAMES.get(name, name)]
            else:
                self._verify(name, source)
                self._opened[name] = self._spark.read.schema(schema).parquet(
                    escape_glob_path(source)
                )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(schemas.TABLE_SCHEMAS)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the files arriving in ``<name>.parquet``."""
        location = self._find(name)
        if isinstance(location, Snapshot):
            raise ValueError(
                f"{name} is part of a snapshot, to which no files are ever added"
            )
        self._verify(name, location)
        # By default, Spark ignores files more than a week older than the newest one.
        reader = self._spark.readStream.schema(schemas.get_schema_ddl(name)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._storage.is_folder(location):
            return reader.parquet(escape_glob_path(location))
        # The file stream source accepts only folders and globs, so match a single file with a glob.
        return reader.parquet(f"{escape_glob_path(location[:-1])}[{location[-1]}]")

    def fingerprint(self, *names: str) -> list[str]:
        """Return fingerprints that change whenever one of the tables is rewritten."""
        fingerprints = []
        for name in names:
            if name in schemas.EXTRACTED_FIELD_TABLES and (
                extracts_snapshot := self._with_extracts()
            ):
                fingerprints += extracts_snapshot.locations(
                    schemas.EXTRACTED_FIELD_TABLES[name]
                )
            elif isinstance(source := self._find(name), Snapshot):
                fingerprints += source.locations(_PUBLISHED_TABLE_NAMES.get(name, name))
            else:
                fingerprints.append(self._storage.stamp(source))
        return fingerprints

    def current_catalog(self) -> Snapshot | None:
        """Return the published catalog, if any, unless a listing or tags in an earlier folder may make it stale."""
        return self._derived(("albums", "tracks"), schemas.SCANNED_TABLES)

    def are_bucketed(self, *names: str) -> bool:
        """Return whether all the given tables are bucketed."""
        sources = ((name, self._source(name)) for name in names)
        return all(
            isinstance(source, Snapshot) and source.buckets_of(name)
            for name, source in sources
        )

    def _with_extracts(self) -> Snapshot | None:
        return self._derived(
            schemas.EXTRACTED_FIELD_TABLES.values(), schemas.EXTRACTED_FIELD_TABLES
        )

    def _derived(
        self, derived_tables: Collection[str], input_tables: Collection[str]
    ) -> Snapshot | None:
        """Return the first snapshot with all ``derived_tables``, unless any of ``input_tables`` is found first."""
        for folder in self._folders:
            if any(
                self._storage.exists(f"{folder}/{name}.parquet")
                for name in input_tables
            ):
                return None
            snapshot = find_latest_snapshot(self._spark, folder) or {}
            if all(name in snapshot for name in derived_tables):
                return snapshot
            if any(name in snapshot for name in input_tables):
                return None
        return None

    def _find(self, name: str) -> str | Snapshot:
        if (source := self._source(name)) is None:
            raise MissingTableError(
                f"there is no table {name} in {' or '.join(self._folders)}"
            )
        return source

    def _source(self, name: str) -> str | Snapshot | None:
        """Return the table's Parquet path or the snapshot containing it, or None if it is not found."""
        for folder in self._folders:
            if self._storage.exists(location := f"{folder}/{name}.parquet"):
                return location
            snapshot = find_latest_snapshot(self._spark, folder)
            if (
                snapshot is not None
                and _PUBLISHED_TABLE_NAMES.get(name, name) in snapshot
            ):
                return snapshot
        return None

    def _verify(self, name: str, location: str) -> None:
        """Raise on a schema mismatch, since Spark would silently read a missing column as nulls."""
        cache_key = location, self._storage.modified(location)
        if cache_key in _validated_schemas:
            return
        try:
            actual_types = dict(
                self._spark.read.parquet(escape_glob_path(location)).dtypes
            )
        except AnalysisException as error:
            if error.getCondition() == _SCHEMA_INFERENCE_ERROR:
                return
            raise
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in schemas.TABLE_SCHEMAS[name].items()
            if expected_type
            not in (
                actual_types.get(column),
                _COMPATIBLE_TYPES.get(actual_types.get(column)),
            )
        ]
        if mismatches:
            raise SchemaMismatchError(f"{location}: {'; '.join(mismatches)}")
        _validated_schemas.add(cache_key)
